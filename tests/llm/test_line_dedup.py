"""Tests for line deduplication against a sequential reference that tracks every window seen."""

import random

import pyarrow.parquet as pq
import pytest

from lendlake.llm.line_dedup import remove_repeated_lines
from lendlake.llm.queries import documents_without_repeated_lines
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_extra_columns_kept,
    documents,
    records,
)
from tests.support import (
    LARGE_SCALE_SETTINGS,
    AGGRESSIVE_SKEW_JOIN_SETTINGS,
    bag,
    get_executed_plan,
    settings,
)


def reference_line_dedup(rows, window_size=3):
    seen = set()
    for doc_id, text in sorted(rows):
        lines, removed = text.split("\n"), set()
        non_blank = [
            (n, line.strip(" \t\v\f\r")) for n, line in enumerate(lines) if line.strip()
        ]
        for window in zip(*(non_blank[offset:] for offset in range(window_size))):
            line_numbers, content = zip(*window)
            if content in seen:
                removed.update(range(line_numbers[0], line_numbers[-1] + 1))
            seen.add(content)
        deduped_text = "\n".join(
            line for n, line in enumerate(lines) if n not in removed
        )
        yield doc_id, deduped_text, len(deduped_text), len(removed)


def outcome(deduped_df):
    return bag(deduped_df.select("doc_id", "text", "n_chars", "n_removed_lines"))


@pytest.mark.parametrize("size", [1, 3])
def test_matches_reference_on_random_lines_with_frequent_window(spark, size):
    rng = random.Random(0)
    lines = ["a", "b", "c", "d", "é", " a\r", "a b", "", " "]
    rows = [
        (n, "\n".join(rng.choices(lines, k=n % 17) + ["x", "y", "z"] * (n % 3 == 0)))
        for n in range(120)
    ]
    with settings(spark, LARGE_SCALE_SETTINGS):
        deduped_df = remove_repeated_lines(documents(spark, rows), size)
        assert outcome(deduped_df) == list(reference_line_dedup(rows, size))


def test_window_shared_by_all_documents_triggers_skew_join(spark):
    docs_df = spark.range(0, 20_000, 1, 8).selectExpr(
        "id AS doc_id", "concat('a\nb\nc\n', id) text"
    )
    with settings(spark, LARGE_SCALE_SETTINGS | AGGRESSIVE_SKEW_JOIN_SETTINGS):
        deduped_df = remove_repeated_lines(docs_df)
        assert all(
            row.text == str(row.doc_id or "a\nb\nc\n0") for row in deduped_df.collect()
        )
        assert "skew=true" in get_executed_plan(deduped_df)


def test_overlapping_windows_merge_into_spans(spark):
    rows = [
        (1, "a\nb\nc\nd"),
        (2, "new\na\n\nb\nc\nd\nown\nb\nc\nd"),
        (None, "a\nb\nc"),
    ]
    rows_by_id = {
        row["doc_id"]: row
        for row in records(remove_repeated_lines(documents(spark, rows)))
    }
    assert [rows_by_id[doc_id]["text"] for doc_id in (1, 2, None)] == [
        "a\nb\nc\nd",
        "new\nown",
        "",
    ]
    assert rows_by_id[2]["removed_spans"] == [
        {"first": 1, "last": 5},
        {"first": 7, "last": 9},
    ]
    assert rows_by_id[1]["removed_spans"] == []


def test_shared_window_is_kept_once_for_duplicate_doc_ids(spark):
    deduped_df = remove_repeated_lines(
        documents(spark, [(1, "a\nb\nc\nx"), (1, "a\nb\nc\ny")])
    )
    assert bag(deduped_df.select("n_removed_lines")) == [(0,), (3,)]


def test_preserves_edge_case_rows_and_drops_duplicate_rows(spark):
    deduped_df = remove_repeated_lines(documents(spark, EDGE_CASE_ROWS))
    assert bag(deduped_df.select("doc_id", "text")) == bag(set(EDGE_CASE_ROWS))
    assert_extra_columns_kept(deduped_df)


def test_handles_empty_input(spark):
    assert bag(remove_repeated_lines(documents(spark, []))) == []


def test_matches_reference_on_generated_corpus(spark, medium):
    table = pq.read_table(f"{medium}/documents.parquet").to_pydict()
    expected = list(reference_line_dedup(zip(table["doc_id"], table["text"])))
    assert any(n_removed for *_, n_removed in expected)
    assert outcome(documents_without_repeated_lines(spark, medium)) == expected
