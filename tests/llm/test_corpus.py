"""Tests for document keys and for shuffling document text at most once."""

from lendlake.llm.corpus import deduplicate_by_key, document_key
from lendlake.llm.html_text import extract_main_text
from lendlake.sources.scratch import materialize
from tests.llm.support import EDGE_CASE_ROWS, documents
from tests.support import LARGE_SCALE_SETTINGS, bag, get_executed_plan, settings


def test_join_to_materialized_keys_reuses_deduplication_shuffle(spark):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    keys_df = materialize(docs_df.select(document_key().alias("key")))
    with settings(spark, LARGE_SCALE_SETTINGS):
        joined_df = deduplicate_by_key(docs_df, document_key()).join(
            keys_df, "key", "semi"
        )
        assert get_executed_plan(joined_df).count("Exchange hashpartitioning") == 2
    assert bag(joined_df.select("row.doc_id", "row.text")) == bag(set(EDGE_CASE_ROWS))


def test_invalid_utf8_does_not_crash_python_worker(spark):
    invalid_html_expr = "concat('<main>a', string(unhex('FF')), 'b') AS html"
    pages_df = spark.range(1).selectExpr(
        "id AS page_id", "'u' AS url", invalid_html_expr
    )
    assert bag(extract_main_text(pages_df)) == [(0, "u", "a\ufffdb", 3)]
