"""Report and export jobs: resuming interrupted runs and overwriting individual partitions."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from lendlake.catalog import get_equivalent_sql
from lendlake.jobs import exports, ledger, publishing
from lendlake.policy import DEFAULT_AS_OF
from lendlake.sources import files
from lendlake.sources.snapshot import Snapshot
from tests.support import (
    assert_matches_sql,
    bag,
    fetch_sql_rows,
    stop_before_publishing,
)


def parts_by_partition(spark, folder, table):
    return {part.partition: part.path for part in Snapshot(spark, folder).parts(table)}


def test_publishing_keeps_finished_reports_and_writes_the_manifest_last(
    spark, awkward, target
):
    with stop_before_publishing(after=8):
        publishing.publish_reports(spark, awkward, target)
    interrupted = Snapshot(spark, target)
    assert 8 <= len(interrupted) < 15 and publishing.MANIFEST not in interrupted

    manifest = dict(bag(publishing.publish_reports(spark, awkward, target)))
    published = Snapshot(spark, target)
    assert all(published.parts(name) == interrupted.parts(name) for name in interrupted)
    assert len(manifest) == 15
    for name, report in publishing.standard_reports(DEFAULT_AS_OF).items():
        expected = fetch_sql_rows(
            get_equivalent_sql(getattr(report, "func", report)), awkward
        )
        assert (manifest[name], bag(published[name])) == (len(expected), bag(expected))

    with pytest.raises(ValueError, match="holds the reports of"):
        publishing.publish_reports(spark, awkward, target, as_of=date(2024, 2, 1))


def test_ledger_backfills_missing_dates_and_overwrites_rebooked_dates(
    spark, awkward, empty, target
):
    rebook_date = date(2024, 1, 10)
    ledger.daily_fee_ledger(
        spark, awkward, target, first=date(2024, 1, 6), last=rebook_date
    )
    initial_parts = parts_by_partition(spark, target, ledger.LEDGER)
    backfilled_df = ledger.daily_fee_ledger(spark, awkward, target)
    assert_matches_sql(
        backfilled_df, get_equivalent_sql(ledger.daily_fee_ledger), awkward
    )
    assert (
        initial_parts.items() < parts_by_partition(spark, target, ledger.LEDGER).items()
    )

    ledger.daily_fee_ledger(
        spark, empty, target, first=rebook_date, last=rebook_date, rebook=True
    )
    remaining = [row for row in bag(backfilled_df) if row[0] != rebook_date]
    assert bag(ledger.daily_fee_ledger(spark, awkward, target)) == remaining


def files_by_month(target):
    return {
        month.name: set(month.iterdir())
        for month in Path(target, exports.ARCHIVE).iterdir()
    }


def test_overwriting_one_month_preserves_other_partitions(
    spark, awkward, empty, target
):
    full_export = bag(exports.export_loan_archive(spark, awkward, target))
    before = files_by_month(target)
    assert (
        bag(exports.export_loan_archive(spark, awkward, target, months=["2023-12"]))
        == full_export
    )
    after = files_by_month(target)
    assert [month for month in before if before[month] != after[month]] == [
        "loan_month=2023-12"
    ]

    result_df = exports.export_loan_archive(spark, empty, target, months=["2023-12"])
    assert bag(result_df) == [row for row in full_export if row[0] != "2023-12"]


@pytest.mark.parametrize("renames", [0, 3])
def test_archive_is_readable_as_parquet_after_interruption_and_rerun(
    spark, awkward, target, monkeypatch, renames
):
    n_rows = sum(
        row[1] for row in bag(exports.export_loan_archive(spark, awkward, target))
    )
    moves = iter([files.move] * renames)
    with monkeypatch.context() as patch, pytest.raises(StopIteration):
        patch.setattr(files, "move", lambda *args: next(moves)(*args))
        exports.export_loan_archive(spark, awkward, target)
    n_rows_after_failure = pq.read_table(Path(target, exports.ARCHIVE)).num_rows
    assert n_rows_after_failure < n_rows if renames else n_rows_after_failure == n_rows

    exports.export_loan_archive(spark, awkward, target)
    assert pq.read_table(Path(target, exports.ARCHIVE)).num_rows == n_rows
    assert spark.read.parquet(target, recursiveFileLookup=True).count() == n_rows


def test_notices_are_overwritten_per_date(spark, awkward, target):
    earlier = bag(
        exports.overdue_notices(spark, awkward, target, as_of=date(2023, 6, 1))
    )
    exports.overdue_notices(spark, awkward, target)
    current = bag(exports.overdue_notices(spark, awkward, target))
    stored_df = spark.read.parquet(f"{target}/{exports.NOTICES}").drop("as_of")
    assert earlier and bag(stored_df) == bag(earlier + current)
