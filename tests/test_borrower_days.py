"""Tests that the `borrower_days` table is aggregated once, in tasks of bounded size."""

from lendlake.jobs.loan_tables import prepare_for_lookups
from lendlake.sources import files
from lendlake.sources.snapshot import Snapshot
from tests.support import (
    bag,
    rows_per_task_settings,
    settings,
    fetch_sql_rows,
    find_auto_partitioned_groupings,
)

BORROWER_DAYS_SQL = "SELECT user_id, loan_date, count(*) FROM loans WHERE user_id IS NOT NULL GROUP BY ALL"


def test_borrower_days_aggregation_limits_rows_per_task(
    spark, small, target, monkeypatch
):
    original_write = files.write_parquet
    auto_partitioned_keys = set()

    def inspect_and_write(df, *args, **kwargs):
        auto_partitioned_keys.update(find_auto_partitioned_groupings(df))
        original_write(df, *args, **kwargs)

    monkeypatch.setattr(files, "write_parquet", inspect_and_write)
    snapshot = Snapshot.continuing(spark, small, target)
    with settings(spark, rows_per_task_settings(2_000)):
        prepare_for_lookups(snapshot)
    assert "user_id" not in auto_partitioned_keys
    assert bag(snapshot["borrower_days"].drop("n_open")) == bag(
        fetch_sql_rows(BORROWER_DAYS_SQL, small)
    )
