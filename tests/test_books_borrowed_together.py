"""Tests that book pairs and their lift stay exact when baskets span many tasks."""

from lendlake.catalog import get_equivalent_sql
from lendlake.plans.networks import books_borrowed_together
from lendlake.sources import files
from tests.support import (
    assert_matches_sql,
    rows_per_task_settings,
    settings,
    find_auto_partitioned_groupings,
)


def test_basket_aggregation_limits_rows_per_task(spark, small, monkeypatch):
    original_write = files.write_parquet
    auto_partitioned_keys = set()

    def inspect_and_write(df, *args):
        auto_partitioned_keys.update(
            find_auto_partitioned_groupings(df) if len(df.columns) > 1 else ()
        )
        original_write(df, *args)

    monkeypatch.setattr(files, "write_parquet", inspect_and_write)
    with settings(spark, rows_per_task_settings(2_000)):
        pairs_df = books_borrowed_together(spark, small)
        assert_matches_sql(pairs_df, get_equivalent_sql(books_borrowed_together), small)
    assert not auto_partitioned_keys & {"loan_id", "group"}
