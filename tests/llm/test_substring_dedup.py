"""Tests for substring deduplication against a reference that groups windows by their words."""

import random

import numpy as np
import pyarrow.parquet as pq
import pytest

from lendlake.llm.count_min import (
    hashes_to_addresses,
    merge_and_estimate_counts,
    build_sparse_sketch,
)
from lendlake.llm.queries import passage_removal_digests
from lendlake.llm.substring_dedup import remove_repeated_passages
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_extra_columns_kept,
    documents,
    generate_prose,
    records,
    run_reference_sql,
    words,
)
from tests.support import bag, get_executed_plan


def reference_substring_dedup(rows, window):
    def get_ngrams(text):
        tokens = words(text)
        return [
            tuple(tokens[pos : pos + window]) for pos in range(len(tokens) - window + 1)
        ]

    first_doc_ids = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda r: r[0]
    ):
        for ngram in get_ngrams(text):
            first_doc_ids.setdefault(ngram, doc_id)
    for doc_id, text in rows:
        indexed_ngrams = enumerate(get_ngrams(text))
        duplicate_starts = [
            pos
            for pos, ngram in indexed_ngrams
            if doc_id is not None and first_doc_ids[ngram] < doc_id
        ]
        removed_positions = {
            pos + offset for pos in duplicate_starts for offset in range(window)
        }
        remaining_words = [
            word for pos, word in enumerate(words(text)) if pos not in removed_positions
        ]
        yield doc_id, remaining_words, sorted(removed_positions), len(words(text)), len(
            removed_positions
        )


def outcome(result):
    for row in records(result):
        removed_positions = [
            pos
            for span in row["removed_spans"]
            for pos in range(span["first"], span["last"] + 1)
        ]
        yield row["doc_id"], words(row["text"]), removed_positions, row["n_words"], row[
            "n_removed"
        ]


@pytest.mark.parametrize(
    "window, options",
    [(1, {}), (4, {"block_bytes": 500}), (7, {"sketch_width": 0.001}), (13, {})],
)
def test_matches_reference_on_random_texts(spark, window, options):
    rng = random.Random(window)
    fragments = ["a ", "a ", "a ", "a\n", "A ", "é \t", "a"]
    texts = ("".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(150))
    rows = [(rng.randrange(-50, 90), text) for text in texts]
    expected = bag(reference_substring_dedup(rows, window))
    assert any(0 < n_removed for *_, n_removed in expected)
    result = remove_repeated_passages(documents(spark, rows), window, **options)
    assert bag(outcome(result)) == expected


def test_handles_edge_cases_and_many_duplicates(spark):
    overlapping_text = f"{generate_prose(1, 20)} {generate_prose(10_500, 60)} {generate_prose(908, 70)}"
    rows = [*EDGE_CASE_ROWS, (2**63 - 1, overlapping_text), (None, overlapping_text)]
    rows += [(n, generate_prose(905, 70)) for n in range(99)]
    result = remove_repeated_passages(documents(spark, rows))
    assert bag(outcome(result)) == bag(reference_substring_dedup(rows, 13))
    unchanged_rows = bag(result.filter("n_removed = 0").select("doc_id", "text"))
    assert {(900, None), (901, "")} <= set(unchanged_rows) <= set(rows)
    assert_extra_columns_kept(result)


def test_preserves_whitespace_in_remaining_text(spark):
    rows = [(1, "b c d"), (2, " a\tb  c\nd \n e\n"), (3, "b c d  "), (4, "x y z x y z")]
    result = remove_repeated_passages(documents(spark, rows), window=3)
    assert bag(result.select("doc_id", "text", "n_chars")) == [
        (1, "b c d", 5),
        (2, " a\te\n", 5),
        (3, "", 0),
        (4, "x y z x y z", 11),
    ]


def test_empty_input_returns_no_rows(spark):
    assert records(remove_repeated_passages(documents(spark, []))) == []


def test_merged_sketches_never_undercount_and_have_few_false_positives():
    hashes = np.random.default_rng(0).integers(2**64, size=100_000, dtype=np.uint64)
    partitions = [hashes[:60_000], hashes[50_000:], np.tile(hashes[:10], 1_000)]
    sketches = [
        build_sparse_sketch(hashes_to_addresses(part, n_shards=1), ceiling=2)
        for part in partitions
    ]
    assert len(sketches[-1]) == 20
    probes = np.concatenate(sketches)
    _, inverse, counts = np.unique(probes, return_inverse=True, return_counts=True)
    estimates = merge_and_estimate_counts(probes)
    assert (estimates >= counts[inverse]).all()
    assert (estimates[counts[inverse] == 1] > 1).mean() < 0.02


def test_query_matches_sql_with_one_scan_and_no_broadcast(spark, small):
    result = passage_removal_digests(spark, small)
    docs = pq.read_table(f"{small}/documents.parquet")
    assert bag(result.collect()) == bag(
        run_reference_sql(passage_removal_digests, documents=docs)
    )
    plan = get_executed_plan(result).partition("== Initial Plan ==")[0]
    assert (plan.count("FileScan"), plan.count("Broadcast")) == (1, 0)


def test_duplicate_rows_exceeding_block_size_are_cleaned_once(spark):
    passage = generate_prose(1, 20)
    docs_df = documents(spark, [(1, passage)] + [(2, f"{passage} end")] * 500)
    cleaned_df = remove_repeated_passages(docs_df, block_bytes=10_000)
    assert "count(1)" in get_executed_plan(cleaned_df)
    assert (
        bag(cleaned_df.select("doc_id", "text")) == [(1, passage)] + [(2, "end")] * 500
    )
