"""Test that each branch's top books are unchanged when its loans are split across many tasks."""

from lendlake.catalog import get_equivalent_sql
from lendlake.plans.books import top_books_per_library
from tests.support import (
    assert_matches_sql,
    rows_per_task_settings,
    settings,
    find_auto_partitioned_groupings,
)


def test_large_tables_are_aggregated_with_bounded_task_size(spark, small):
    with settings(spark, rows_per_task_settings(2_000)):
        result = top_books_per_library(spark, small)
        assert not find_auto_partitioned_groupings(result) & {"loan_id", "book_id"}
        assert_matches_sql(result, get_equivalent_sql(top_books_per_library), small)
