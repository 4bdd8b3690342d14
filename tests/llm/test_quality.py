"""Tests for quality counts against a reference implementation, with a failing text per rule."""

import random
from collections import Counter

import duckdb
import pyarrow.parquet as pq

from lendlake.catalog import get_equivalent_sql
from lendlake.llm.quality import QualityRule, evaluate_quality, filter_by_quality
from lendlake.llm.queries import quality_verdicts
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_extra_columns_kept,
    documents,
    generate_prose,
    words,
)
from tests.support import assert_same_rows, bag, get_executed_plan

COUNT_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]


def reference_counts(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeat_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeat_positions),
    )


def test_counts_match_reference_on_edge_case_and_random_texts(spark):
    rng = random.Random(0)
    fragments = ["a", "b", "A", "é#", "<", " ", " ", " ", "\n", "\r\n", "\v"]
    rows = [
        (n, "".join(rng.choices(fragments, k=n))) for n in range(150)
    ] + EDGE_CASE_ROWS
    expected = [(doc_id, *reference_counts(text)) for doc_id, text in rows]
    assert bag(evaluate_quality(documents(spark, rows)).select(COUNT_COLUMNS)) == bag(
        expected
    )


def test_each_rule_rejects_text_that_violates_it(spark):
    lines = [generate_prose(seed, 12) for seed in range(10)]
    text_by_rule = {
        "length": generate_prose(0, 49),
        "repeat_ratio": f"{generate_prose(0, 26)} {generate_prose(0, 26)} {generate_prose(1, 48)}",
        "mean_word_length": generate_prose(0, 60).replace("a", "a" * 40),
        "symbol_ratio": generate_prose(0, 60).replace(" ", " ### "),
        "stop_word_ratio": " ".join(f"item{n}" for n in range(60)),
        "duplicate_line_ratio": "\nok\nyes\n".join(lines),
        "bullet_line_ratio": "\n".join(f" - {line}" for line in lines),
        "ellipsis_line_ratio": "... \r\n".join(lines),
    }
    rows = [*enumerate(text_by_rule.values()), (99, generate_prose(0, 50))]
    result_df = evaluate_quality(documents(spark, rows)).select(
        "doc_id", "failed_rules", "kept"
    )
    assert bag(result_df) == [
        *((n, [rule], False) for n, rule in enumerate(text_by_rule)),
        (99, [], True),
    ]


def test_supports_custom_rules_and_stop_words(spark):
    docs_df = documents(spark, [(1, "Kuća i more"), (2, "the house")])
    rules = [QualityRule("croatian", "n_stop_words", per="n_words", at_least=1 / 3)]
    assert bag(filter_by_quality(docs_df, rules, {"i"}).select("doc_id")) == [(1,)]
    assert filter_by_quality(docs_df, rules=[]).count() == 2


def test_filter_preserves_columns_and_duplicate_rows(spark):
    filtered_df = filter_by_quality(documents(spark, EDGE_CASE_ROWS))
    assert bag(filtered_df.select("doc_id")) == [
        (None,),
        (903,),
        (905,),
        (905,),
        (906,),
        (906,),
    ]
    assert_extra_columns_kept(filtered_df)


def test_handles_empty_input(spark):
    assert bag(evaluate_quality(documents(spark, []))) == []
    assert bag(filter_by_quality(documents(spark, []))) == []


def test_query_matches_reference_sql_without_shuffles_or_python_udfs(spark, small):
    result_df = quality_verdicts(spark, small)
    assert "Exchange" not in get_executed_plan(
        result_df
    ) and "Python" not in get_executed_plan(result_df)
    with duckdb.connect() as connection:
        connection.register("documents", pq.read_table(f"{small}/documents.parquet"))
        expected = connection.sql(get_equivalent_sql(quality_verdicts))
        assert result_df.columns == expected.columns
        assert_same_rows(bag(result_df), bag(expected.fetchall()))
