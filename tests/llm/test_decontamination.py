"""Test the q-gram filtered, banded search against a full edit-distance computation."""

import random

import numpy as np
import pyarrow.parquet as pq
import pytest

from lendlake.llm.arrays import sizes_to_offsets
from lendlake.llm.decontamination import LeakSearchConfig, drop_contaminated, find_leaks
from lendlake.llm.qgrams import PassageIndex
from lendlake.llm.queries import benchmark_leaks
from lendlake.sources.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_extra_columns_kept,
    documents,
    generate_prose,
    records,
    with_clashing_columns,
)
from tests.support import bag, create_df, get_executed_plan


def benchmark(spark, items):
    return with_clashing_columns(create_df(spark, "item_id bigint, text string", items))


def min_edit_distance(passage, text):
    row = [0] * (len(text) + 1)
    for passage_char in passage:
        prev_row, row = row, [row[0] + 1]
        for j, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (passage_char != text_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return min(row)


def apply_random_edits(codes, n_edits, rng):
    """Return a randomly edited copy, using a single edit type to maximize diagonal drift."""
    codes = list(codes)
    n_removed, n_added = rng.choice([(1, 1), (1, 0), (0, 1)])
    for _ in range(n_edits):
        pos = rng.randrange(len(codes))
        codes[pos : pos + n_removed] = rng.choices(range(4), k=n_added)
    return codes


@pytest.mark.parametrize(("q", "error_rate"), [(3, 0.2), (5, 0.1), (8, 0.1), (4, 0.0)])
@pytest.mark.parametrize("seed", range(3))
def test_index_passage_search_matches_brute_force(monkeypatch, q, error_rate, seed):
    monkeypatch.setattr("lendlake.llm.qgrams._HITS_PER_STEP", [1 << 20, 500, 50][seed])
    rng = random.Random(seed)
    passages = [rng.choices(range(4), k=k) for k in (9, 20, 33, 50, 64)] + [[1, 2] * 12]
    texts = [[]]
    for passage in passages * 7:
        prefix, suffix = (
            rng.choices(range(4), k=rng.choice([0, 0, 25])) for _ in range(2)
        )
        texts.append(
            prefix
            + apply_random_edits(passage, rng.randrange(len(passage) // 4), rng)
            + suffix
        )
    texts += [passages[3][:25], passages[3][25:]]

    index = PassageIndex(
        [np.array(passage, np.uint32) for passage in passages], q, error_rate
    )
    codes = np.array(sum(texts, []), np.uint32)
    actual = {}
    for match in index.search(codes, sizes_to_offsets(np.array(list(map(len, texts))))):
        assert (
            min_edit_distance(passages[match.passage], codes[match.start : match.end])
            <= match.edits
        )
        actual[match[:2]] = min(match.edits, actual.get(match[:2], match.edits))
    expected = {
        (t, p): edits
        for t, text in enumerate(texts)
        for p, passage in enumerate(passages)
        if (edits := min_edit_distance(passage, text)) <= index.budgets[p]
    }
    assert expected and actual == expected


@pytest.mark.parametrize(
    "block_chars", [2_000_000, 500], ids=["one block", "several blocks"]
)
def test_detects_reformatted_edited_and_partial_quotes(spark, block_chars):
    short = generate_prose(1, 25)
    long = generate_prose(2, 100)
    null_id_text = generate_prose(3, 20)
    items = [
        (1, short),
        (1, short),
        (2, long),
        (None, null_id_text),
        (3, None),
        (4, ""),
        (5, "the"),
    ]
    rows = [
        (1, f"😀 -- {short}!"),
        (2, short.upper().replace(" ", " *\n")),
        (3, f"{short[:40]}xy{short[43:90]}{short[93:]}"),
        (4, f"{generate_prose(4, 50)} {long[100:330]} {generate_prose(5, 50)} {short}"),
        (5, f"{generate_prose(6, 120_000)} {null_id_text}"),
        (6, f"{generate_prose(7, 50)} {short[:70]}"),
        (7, " ".join(reversed(short.split()))),
    ]
    config = LeakSearchConfig(block_chars=block_chars)
    results = records(
        find_leaks(
            documents(spark, rows + EDGE_CASE_ROWS), benchmark(spark, items), config
        )
    )
    contaminated = {row["doc_id"]: row for row in results if row["contaminated"]}
    assert len(results) == len(rows + EDGE_CASE_ROWS)
    item_ids_by_doc = {doc_id: row["item_ids"] for doc_id, row in contaminated.items()}
    assert item_ids_by_doc == {1: [1], 2: [1], 3: [1], 4: [1, 2], 5: [None]}
    assert contaminated[1]["leaks"] == [
        {"item_id": 1, "start": 5, "end": 5 + len(short), "edits": 0}
    ]
    assert 0 < contaminated[3]["leaks"][0]["edits"] <= 6


def test_detects_quote_at_every_item_offset(spark):
    item = generate_prose(1, 60).replace(" ", "")
    spans = [
        (start, start + size)
        for size in (80, 130)
        for start in range(len(item) - size + 1)
    ]
    rows = [
        (doc_id, f"123 {item[start:end]} 456")
        for doc_id, (start, end) in enumerate(spans)
    ]
    results = records(find_leaks(documents(spark, rows), benchmark(spark, [(1, item)])))
    assert {row["doc_id"]: row["leaks"] for row in results} == {
        doc_id: [{"item_id": 1, "start": 4, "end": len(text) - 4, "edits": 0}]
        for doc_id, text in rows
    }


def test_reports_separate_quotes_of_one_item_as_separate_leaks(spark):
    item = generate_prose(1, 200).replace(" ", "")
    docs_df = documents(spark, [(1, f"{item[400:800]} 123 {item[35:125]}")])
    (row,) = records(find_leaks(docs_df, benchmark(spark, [(1, item)])))
    assert [(leak["start"], leak["end"]) for leak in row["leaks"]] == [
        (0, 400),
        (405, 495),
    ]


def substring_edit_distances(passage, text, min_chars):
    """Yield (length, minimum edits) per passage substring, using one full DP table per offset."""
    text, columns = np.array(text), np.arange(len(text) + 1)
    for offset in range(len(passage) - min_chars + 1):
        row = np.zeros_like(columns)
        for length, passage_char in enumerate(passage[offset:], 1):
            row = np.append(
                length, np.minimum(row[:-1] + (text != passage_char), row[1:] + 1)
            )
            row = np.minimum.accumulate(row - columns) + columns
            if length >= min_chars:
                yield length, row.min()


@pytest.mark.parametrize(("q", "error_rate"), [(3, 0.2), (5, 0.1), (8, 0.1), (4, 0.0)])
@pytest.mark.parametrize("seed", range(2))
def test_index_substring_search_matches_brute_force(monkeypatch, q, error_rate, seed):
    monkeypatch.setattr("lendlake.llm.qgrams._HITS_PER_STEP", [1 << 20, 50][seed])
    rng = random.Random(seed)
    passages = [rng.choices(range(4), k=k) for k in (18, 33, 70)] + [[1, 2] * 15]
    texts = []
    for passage in passages * 6:
        quote = passage[rng.randrange(len(passage) // 2) :][: rng.randrange(18, 60)]
        prefix, suffix = (
            rng.choices(range(4), k=rng.choice([0, 15])) for _ in range(2)
        )
        texts.append(
            prefix
            + apply_random_edits(quote, rng.randrange(len(quote) // 4), rng)
            + suffix
        )

    index = PassageIndex(
        [np.array(passage, np.uint32) for passage in passages], q, error_rate, 20
    )
    codes = np.array(sum(texts, []), np.uint32)
    actual = {}
    for match in index.search(codes, sizes_to_offsets(np.array(list(map(len, texts))))):
        substring = passages[match.passage][match.offset : match.offset + match.length]
        assert (
            min_edit_distance(substring, codes[match.start : match.end].tolist())
            <= match.edits
        )
        actual[match[:2]] = min(match.edits, actual.get(match[:2], match.edits))
    expected = {}
    for t, text in enumerate(texts):
        for p, passage in enumerate(passages):
            for length, edits in substring_edit_distances(
                passage, text, min(len(passage), 20)
            ):
                if edits <= min(length * error_rate + 1e-9, length // q - 1):
                    expected[t, p] = min(edits, expected.get((t, p), edits))
    assert expected and actual == expected


def test_allows_full_edit_budget_for_every_item_length(spark):
    rng = random.Random(0)
    items = []
    rows = []
    expected = []
    for length in range(1, 101):
        # Items use disjoint alphabets, so each can match only the texts derived from it.
        alphabet = [chr(0x4E00 + 10 * length + n) for n in range(10)]
        item, max_edits = "".join(rng.choices(alphabet, k=length)), length // 10
        items.append((length, item))
        for n_edits in {0, max_edits, max_edits + 1}:
            edit_positions = {(n + 1) * length // (n_edits + 1) for n in range(n_edits)}
            quote = "".join(
                "x" if pos in edit_positions else char for pos, char in enumerate(item)
            )
            for text in (quote, f"a, {quote}. b", f"a{quote} {quote}b"):
                distances = substring_edit_distances(item, list(text), min(length, 80))
                has_leak = length >= 20 and any(
                    edits <= size // 10 for size, edits in distances
                )
                has_word = length < 20 and item in text.replace(".", "").split()
                expected.append(
                    (len(rows), has_leak, [length] * has_leak, [length] * has_word)
                )
                rows.append((len(rows), text))
    result_df = find_leaks(documents(spark, rows), benchmark(spark, items))
    assert bag(result_df.drop("leaks")) == expected


def test_short_items_contaminate_when_enabled(spark):
    docs_df = documents(
        spark, [(1, "Oh, NEW  York!"), (2, "new yorker"), (3, "new"), (4, "york")]
    )
    config = LeakSearchConfig(short_items_contaminate=True)
    result_df = find_leaks(
        docs_df.coalesce(1), benchmark(spark, [(7, "New York")]), config
    )
    leak = {"item_id": 7, "start": 4, "end": 13, "edits": 0}
    assert bag(result_df.filter("contaminated")) == [(1, True, [7], [leak], [7])]


def test_drops_only_contaminated_rows(spark):
    docs_df = documents(
        spark,
        [(906, generate_prose(1, 30)), (None, generate_prose(1, 30)), *EDGE_CASE_ROWS],
    )
    clean_df = drop_contaminated(
        docs_df, benchmark(spark, [(1, generate_prose(1, 30))])
    )
    assert bag(clean_df.select("doc_id", "text")) == bag(EDGE_CASE_ROWS)
    assert_extra_columns_kept(clean_df)


def test_multi_pass_search_materializes_leaks_not_corpus(spark, monkeypatch):
    rows_written = []

    def materialize_and_count(df):
        materialized_df = materialize(df)
        rows_written.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(
        "lendlake.llm.decontamination.materialize", materialize_and_count
    )
    items = [(item_id, generate_prose(item_id, 30)) for item_id in range(3)]
    contaminated = [
        (906, items[0][1]),
        (None, items[1][1]),
        (None, items[1][1]),
        (1, items[2][1]),
    ]
    docs_df = documents(spark, contaminated + EDGE_CASE_ROWS)
    clean_df = drop_contaminated(
        docs_df, benchmark(spark, items), LeakSearchConfig(block_chars=150)
    )
    assert bag(clean_df.select("doc_id", "text")) == bag(EDGE_CASE_ROWS)
    assert_extra_columns_kept(clean_df)
    assert len(rows_written) > 2 and max(rows_written) <= len(contaminated)


def test_empty_tables(spark):
    assert (
        bag(
            find_leaks(
                documents(spark, []), benchmark(spark, [(1, generate_prose(1, 30))])
            )
        )
        == []
    )
    result_df = find_leaks(documents(spark, [(1, "text")]), benchmark(spark, []))
    assert bag(result_df) == [(1, False, [], [], [])]


def test_rejects_config_that_violates_qgram_lemma():
    with pytest.raises(ValueError):
        LeakSearchConfig(error_rate=0.125, q=8)


def test_searches_generated_corpus_without_shuffle(spark, medium):
    docs, items = (
        pq.read_table(f"{medium}/{name}.parquet") for name in ("documents", "benchmark")
    )
    item_texts = [text.lower() for text in items["text"].to_pylist()]
    expected = [
        (doc["doc_id"], any(map(doc["text"].lower().__contains__, item_texts)))
        for doc in docs.to_pylist()
    ]
    result_df = benchmark_leaks(spark, medium)
    assert "Exchange" not in get_executed_plan(result_df)
    assert bag(result_df.select("doc_id", "contaminated")) == bag(expected)
