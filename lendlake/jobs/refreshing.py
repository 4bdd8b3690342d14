"""Incremental refresh of the published standard reports as their input tables are updated."""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod, when, xxhash64

from lendlake.functions.numbers import or_zero
from lendlake.jobs.publishing import MANIFEST, publish_reports, standard_reports
from lendlake.jobs.updates import apply_updates
from lendlake.operators.day_listings import DAY, FOLDER, DayListing
from lendlake.operators.joins import repeat_rows, union_all
from lendlake.operators.slices import (
    CHANGE_COLUMN,
    Changes,
    diff_row_counts,
    slice_tables,
    distinct_values_across,
    filter_by_values,
)
from lendlake.plans.upkeep import (
    UPDATED_TABLES,
    REFRESH_SPECS,
    ListingAggregate,
    RefreshSpec,
)
from lendlake.policy import DEFAULT_AS_OF
from lendlake.schema import BOOKS
from lendlake.session import map_concurrently
from lendlake.sources.keyed import get_rows_per_folder
from lendlake.sources.scratch import materialize, scratch_scope
from lendlake.sources.snapshot import Snapshot
from lendlake.sources.tables import Tables, read_table

SUMMARY = "refresh_summary"


def refresh_reports(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Apply the source's new update lines and recompute only the affected report partitions.

    The target holds the fifteen reports from `publish_reports`. If missing, they are first
    published as of `as_of`; an existing set keeps its own date and tables. Lines follow the rules
    of `import_row_updates`. Tables, reports and their `report_differences` are published together,
    and a delivery with no new lines is a no-op. No other job may modify this target's tables.

    Returns each report's row counts for the latest refresh: `n_before`, `n_removed`, `n_added`
    and `n_after`.
    """
    snapshot = Snapshot.for_output(spark, target)
    if MANIFEST not in snapshot:
        publish_reports(spark, source, snapshot.folder, as_of)
        snapshot = Snapshot(spark, snapshot.folder)
    progress = snapshot.progress
    if SUMMARY not in snapshot:
        snapshot.point_to(
            Snapshot(spark, progress["source"], progress["source_version"])
        )
        # A source derived from another refresh still lists that refresh's stale tables.
        for stale_table in (
            SUMMARY,
            *map(_diff_table_name, REFRESH_SPECS),
            *map(_totals, REFRESH_SPECS),
        ):
            snapshot.forget(stale_table)
    before = Snapshot(spark, snapshot.folder)
    before.start_from(snapshot)

    applied = apply_updates(snapshot, read_table(spark, source, "import_lines"))
    if applied or SUMMARY not in snapshot:
        refresh_no = progress["refreshes"] = progress.get("refreshes", 0) + 1
        reports = standard_reports(date.fromisoformat(progress["as_of"]))

        def refresh_and_summarize(name: str) -> DataFrame:
            diff = _refresh_report(
                snapshot, name, partial(reports[name], spark), changes
            )
            diff = snapshot.append(
                _diff_table_name(name), diff, by=lit(refresh_no).alias("refresh")
            )
            return _summarize_differences(name, before[name], diff, snapshot[name])

        with scratch_scope(spark):
            changes = applied and Changes(
                before, snapshot, {t: applied[t] for t in UPDATED_TABLES}
            )
            counts = map_concurrently(spark, refresh_and_summarize, reports)
        summary = snapshot.replace(SUMMARY, union_all(counts))
        snapshot.replace(
            MANIFEST, summary.select("report", col("n_after").alias("n_rows"))
        )
        snapshot.publish()
    return snapshot[SUMMARY]


def report_differences(
    snapshot: Snapshot, report: str, refresh_no: int | None = None
) -> DataFrame:
    """Return the rows added or removed by refresh `refresh_no` (1-based, latest by default).

    `change` is the number of times each row was added or, if negative, removed.
    """
    return snapshot.read(
        _diff_table_name(report), [str(refresh_no or snapshot.progress["refreshes"])]
    )


def _diff_table_name(report: str) -> str:
    return f"{report}_differences"


def _totals(report: str) -> str:
    return f"{report}_totals"


def _refresh_report(
    snapshot: Snapshot,
    name: str,
    report: Callable[[Tables], DataFrame],
    changes: Changes | None,
) -> DataFrame:
    """Refresh one report and return its diff."""
    spec, diff = REFRESH_SPECS[name], None
    is_listing = isinstance(spec.totals, ListingAggregate)
    if changes and is_listing:
        diff = _refresh_day_listing(snapshot, name, spec, changes)
    elif changes and spec.totals:
        diff = _refresh_from_totals(snapshot, name, spec, changes)
    elif (
        changes
        and (partition_keys := _find_affected_partitions(spec, changes)) is not None
    ):
        diff = _recompute_partitions(
            report, snapshot[name], partition_keys, spec, changes
        )
    if diff is None:
        return snapshot.read(name, partitions=()).withColumn(
            CHANGE_COLUMN, lit(0).cast("long")
        )
    if not is_listing:
        _apply_differences(snapshot, name, diff)
    return diff


def _find_affected_partitions(spec: RefreshSpec, changes: Changes) -> DataFrame | None:
    """Return the keys of the partitions that may have changed, or None if there are none."""
    partition_keys = distinct_values_across(spec.columns, *spec.affected(changes))
    return None if partition_keys.isEmpty() else partition_keys


def _recompute_partitions(
    compute: Callable[[Tables], DataFrame],
    existing: DataFrame,
    partition_keys: DataFrame,
    spec: RefreshSpec,
    changes: Changes,
) -> DataFrame:
    """Recompute the given partitions and return their diff.

    Old rows are read from `existing` if it has the key columns, and recomputed otherwise.
    """

    def compute_slice(tables: Tables) -> DataFrame:
        return compute(slice_tables(tables, partition_keys, spec.chain))

    if set(partition_keys.columns) <= set(existing.columns):
        old = filter_by_values(existing, partition_keys)
        new = filter_by_values(compute_slice(changes.after), partition_keys)
    else:
        old, new = map_concurrently(
            partition_keys.sparkSession, compute_slice, [changes.before, changes.after]
        )
    return materialize(diff_row_counts(old, new))


def _update_totals(
    snapshot: Snapshot, name: str, spec: RefreshSpec, changes: Changes
) -> bool:
    """Update a report's totals table, if it exists; return whether any partition is affected."""
    partition_keys = _find_affected_partitions(spec, changes)
    totals_table = _totals(name)
    if partition_keys is not None and totals_table in snapshot:
        diff = _recompute_partitions(
            spec.totals.compute, snapshot[totals_table], partition_keys, spec, changes
        )
        _apply_differences(snapshot, totals_table, diff)
    return partition_keys is not None


def _refresh_from_totals(
    snapshot: Snapshot, name: str, spec: RefreshSpec, changes: Changes
) -> DataFrame | None:
    """Refresh a report's totals and return the report's diff, or None if it is unaffected."""
    totals, totals_table = spec.totals, _totals(name)
    is_affected = _update_totals(snapshot, name, spec, changes)
    if not is_affected and all(df.isEmpty() for df in totals.also_read(changes)):
        return None
    if totals_table not in snapshot:
        snapshot.replace(totals_table, totals.compute(changes.after))
    return materialize(
        diff_row_counts(
            snapshot[name], totals.finish(snapshot[totals_table], changes.after)
        )
    )


def _refresh_day_listing(
    snapshot: Snapshot, name: str, spec: RefreshSpec, changes: Changes
) -> DataFrame | None:
    """Refresh a `DayListing` and return its diff, or None if it is unaffected."""
    totals = spec.totals
    totals_table = _totals(name)
    versions = (changes.before, changes.after)
    if totals_table not in snapshot:
        snapshot.replace(totals_table, totals.compute(changes.before))
    old_totals = snapshot[totals_table]
    _update_totals(snapshot, name, spec, changes)
    old, new = (
        DayListing(totals.named(df, tables), tables[BOOKS.name])
        for df, tables in zip((old_totals, snapshot[totals_table]), versions)
    )
    changed_listers = materialize(diff_row_counts(old.listers, new.listers)).drop(
        CHANGE_COLUMN
    )
    changed_listing = DayListing(changed_listers, changes.rows(BOOKS, "title", DAY))
    if all(df.isEmpty() for df in changed_listing):
        return None

    # Rows are bucketed by release date, and only the affected buckets are rewritten.
    columns = snapshot[name].columns
    bucket_count_key = f"{name}_day_folders"
    if bucket_count_key in snapshot.progress:
        affected_buckets = changed_listing.folders(snapshot.progress[bucket_count_key])
        partitions = list(map(str, affected_buckets))
    else:
        snapshot.progress[bucket_count_key] = (
            snapshot[name].count() // get_rows_per_folder(snapshot.spark) + 1
        )
        affected_buckets = list(range(snapshot.progress[bucket_count_key]))
        partitions = None
    rows = new.rows_in(affected_buckets, snapshot.progress[bucket_count_key]).toDF(
        *columns, FOLDER
    )
    snapshot.replace(name, rows, by=FOLDER, partitions=partitions, rebalance=False)

    affected_days = distinct_values_across([DAY], *changed_listing)
    old, new = (
        DayListing(*(filter_by_values(df, affected_days) for df in listing))
        for listing in (old, new)
    )
    return old.differences_to(new).toDF(*columns, CHANGE_COLUMN)


def _apply_differences(snapshot: Snapshot, name: str, diff: DataFrame) -> None:
    """Apply a diff to a table bucketed by row hash, rewriting only the affected buckets."""
    columns = snapshot[name].columns
    bucket_count_key = f"{name}_folders"
    if bucket_count_key not in snapshot.progress:
        snapshot.progress[bucket_count_key] = (
            snapshot[name].count() // get_rows_per_folder(snapshot.spark) + 1
        )
    bucket = pmod(xxhash64(*columns), lit(snapshot.progress[bucket_count_key])).alias(
        "folder"
    )
    if affected_buckets := [
        str(bucket_id) for (bucket_id,) in diff.select(bucket).distinct().collect()
    ]:
        partitions = [*affected_buckets, None]
        row_counts = (
            snapshot.read(name, partitions)
            .withColumn(CHANGE_COLUMN, lit(1))
            .unionByName(diff)
        )
        rows = repeat_rows(
            row_counts.groupBy(columns).agg(F.sum(CHANGE_COLUMN).alias(CHANGE_COLUMN)),
            CHANGE_COLUMN,
        )
        snapshot.replace(name, rows, by=bucket, partitions=partitions)


def _summarize_differences(
    name: str, old: DataFrame, diff: DataFrame, new: DataFrame
) -> DataFrame:
    change = col(CHANGE_COLUMN)
    return diff.agg(
        or_zero(F.sum(when(change < 0, -change))).alias("n_removed"),
        or_zero(F.sum(when(change > 0, change))).alias("n_added"),
    ).select(
        lit(name).alias("report"),
        old.agg(count("*")).scalar().alias("n_before"),
        "n_removed",
        "n_added",
        new.agg(count("*")).scalar().alias("n_after"),
    )
