"""Streaming views of desk activity, built from requests that may arrive out of order.

Offline desks report days late and no request may be dropped, so these streams use neither a
watermark nor Spark's state store. Their tables and the already processed `seq` values are
partitioned by week. A micro-batch reads and rewrites only the affected weeks, and looks up only
the copies, books and loans that it references.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    desc,
    explode,
    lit,
    row_number,
    sequence,
    trunc,
    when,
    window,
)

from lendlake.operators.changes import unseen
from lendlake.operators.joins import fan_out_join, union_all
from lendlake.operators.lending import links_with_book_id
from lendlake.schema import BOOKS, COPIES, LOANS, Table
from lendlake.sources import files
from lendlake.sources.desk import (
    CHECKOUT,
    EXTEND,
    RETURN,
    filter_by_kind,
    deduplicate_requests,
)
from lendlake.sources.keyed import KeyedTable
from lendlake.sources.scratch import materialize
from lendlake.sources.snapshot import Snapshot
from lendlake.streaming.runner import ApplyBatch, TriggerSettings, read_feed, run_stream

HOURLY_COUNTS = "desk_hourly"
VISITS = "user_visits"
DAILY_DEMAND = "daily_book_requests"
TRENDING = "trending_books"
PAIR_CANDIDATES = "extensions_and_returns"
PAIRS = "extend_then_return"

VISIT_GAP = timedelta(minutes=30)
TREND_DAYS = 7
RETURN_WINDOW = timedelta(days=7)

# Partition for the few visits that span a week boundary.
_CROSS_WEEK_PARTITION = "across"


def stream_desk_hourly(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: TriggerSettings = TriggerSettings(),
) -> DataFrame:
    """Maintain request counts per branch, kind and event-time hour, including late requests."""
    requests = read_feed(spark, source, "desk_requests", pace)
    snapshot = Snapshot.for_output(spark, target)
    run_stream(
        HOURLY_COUNTS,
        requests,
        snapshot,
        _with_deduplication(HOURLY_COUNTS, _update_hourly_counts),
        pace,
    )
    return snapshot[HOURLY_COUNTS]


def stream_user_visits(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: TriggerSettings = TriggerSettings(),
) -> DataFrame:
    """Sessionize each borrower's requests into visits, allowing gaps of up to 30 minutes.

    A late request can extend a stored visit or merge two visits.
    """
    requests = read_feed(spark, source, "desk_requests", pace).dropna(subset="user_id")
    snapshot = Snapshot.for_output(spark, target)
    run_stream(
        VISITS, requests, snapshot, _with_deduplication(VISITS, _merge_visits), pace
    )
    return snapshot[VISITS]


def stream_trending_books(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: TriggerSettings = TriggerSettings(),
    k: int = 10,
) -> DataFrame:
    """Maintain the top `k` books by checkout requests for each sliding seven-day window."""

    def apply_batch(snapshot: Snapshot, requests: DataFrame) -> None:
        source_snapshot = Snapshot(spark, source)
        has_prior_batch = TRENDING in snapshot
        copies = _prepare_lookup_table(
            source_snapshot, COPIES, ["book_id"], snapshot, has_prior_batch
        )
        books = _prepare_lookup_table(
            source_snapshot, BOOKS, ["title"], snapshot, has_prior_batch
        )
        _update_trends(snapshot, requests, copies, books, k)

    requests = filter_by_kind(read_feed(spark, source, "desk_requests", pace), CHECKOUT)
    snapshot = Snapshot.for_output(spark, target)
    run_stream(
        TRENDING, requests, snapshot, _with_deduplication(TRENDING, apply_batch), pace
    )
    return snapshot[TRENDING]


def stream_extend_then_return(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: TriggerSettings = TriggerSettings(),
) -> DataFrame:
    """Pair each extension request with the returns of its loan in the following 168 hours.

    A pair is written as soon as both of its requests have arrived, in either order.
    """

    def apply_batch(snapshot: Snapshot, requests: DataFrame) -> None:
        loans = _prepare_lookup_table(
            Snapshot(spark, source), LOANS, [], snapshot, PAIRS in snapshot
        )
        _update_pairs(snapshot, deduplicate_requests(requests), loans)

    requests = filter_by_kind(
        read_feed(spark, source, "desk_requests", pace), EXTEND, RETURN
    )
    requests = requests.dropna(subset="loan_id").select(
        "loan_id", "seq", "kind", "requested_at"
    )
    snapshot = Snapshot.for_output(spark, target)
    run_stream(PAIRS, requests, snapshot, apply_batch, pace)
    return snapshot[PAIRS]


def _prepare_lookup_table(
    source: Snapshot,
    table: Table,
    columns: list[str],
    snapshot: Snapshot,
    has_prior_batch: bool,
) -> KeyedTable:
    """Return a source table as a `KeyedTable` with at least its key and `columns`.

    From the second micro-batch on, a table of plain files is cached as a range-partitioned copy.
    The cache is refreshed whenever one of those files is added, removed or replaced.
    """
    plain_paths = [part.path for part in source.parts(table.name) if part.is_plain]
    if not (plain_paths and has_prior_batch):
        return KeyedTable(source, table.name, table.key)
    cached_table = KeyedTable(snapshot, f"{table.name}_by_key", table.key)
    fingerprint = [
        source.version,
        *(files.fingerprint(source.spark, path) for path in plain_paths),
    ]
    if snapshot.progress.get(cached_table.name) != fingerprint:
        cached_table.write(source[table.name].select(table.key, *columns))
        snapshot.progress[cached_table.name] = fingerprint
    return cached_table


def _week_partition(time_col: Column | str) -> Column:
    """Return the week partition of a date or timestamp: the date of that week's Monday."""
    time_col = col(time_col) if isinstance(time_col, str) else time_col
    return trunc(time_col.cast("date"), "week").alias("week")


def _get_nearby_weeks(
    df: DataFrame, time_col: str, margin: timedelta = timedelta(0)
) -> set[str]:
    """Return the weeks within `margin` of any `time_col` value. `margin` must not exceed a week."""
    nearby_weeks = array(
        [
            _week_partition(col(time_col) + offset)
            for offset in (-margin, timedelta(0), margin)
        ]
    )
    weeks = df.select(explode(nearby_weeks)).distinct().collect()
    return {str(week_start) for (week_start,) in weeks}


def _union_with_stored(
    snapshot: Snapshot, name: str, weeks: set[str], df: DataFrame
) -> DataFrame:
    return df.unionByName(snapshot.read(name, weeks)) if name in snapshot else df


def _with_deduplication(name: str, apply_batch: ApplyBatch) -> ApplyBatch:
    """Wrap `apply_batch` to deduplicate requests within and across micro-batches.

    A duplicate has the same timestamp as the original, so only that week needs to be checked.
    """
    processed_table = f"{name}_counted"

    def apply_deduplicated(snapshot: Snapshot, requests: DataFrame) -> None:
        processed = None
        if processed_table in snapshot:
            processed = snapshot.read(
                processed_table, _get_nearby_weeks(requests, "requested_at")
            )
        new_requests = materialize(
            deduplicate_requests(unseen(requests, processed, "seq"))
        )
        snapshot.append(
            processed_table,
            new_requests.select("seq", "requested_at"),
            by=_week_partition("requested_at"),
        )
        apply_batch(snapshot, new_requests)

    return apply_deduplicated


def _update_hourly_counts(snapshot: Snapshot, requests: DataFrame) -> None:
    weeks = _get_nearby_weeks(requests, "requested_at")
    hour = window("requested_at", "1 hour")["start"].alias("hour_start")
    new_counts = requests.select("library_id", "kind", hour, lit(1).alias("n_requests"))
    counts = (
        _union_with_stored(snapshot, HOURLY_COUNTS, weeks, new_counts)
        .groupBy("library_id", "kind", "hour_start")
        .agg(F.sum("n_requests").alias("n_requests"))
    )
    snapshot.replace(
        HOURLY_COUNTS, counts, by=_week_partition("hour_start"), partitions=weeks
    )


def _merge_visits(snapshot: Snapshot, requests: DataFrame) -> None:
    """Merge new requests into the visits stored in the affected weeks and the cross-week partition.

    Requests in the same half hour always belong to the same visit, so they are pre-aggregated.
    This leaves at most 48 rows per day to sort, even for the most active user.
    """
    half_hour = window("requested_at", f"{VISIT_GAP.seconds} seconds")
    partial_visits = (
        requests.groupBy("user_id", half_hour)
        .agg(
            F.min("requested_at").alias("visit_start"),
            F.max("requested_at").alias("visit_end"),
            count("*").alias("n_requests"),
            count_if(col("kind") == CHECKOUT).alias("n_checkouts"),
        )
        .drop("window")
    )
    weeks = _get_nearby_weeks(requests, "requested_at", VISIT_GAP) | {
        _CROSS_WEEK_PARTITION
    }

    user_window = Window.partitionBy("user_id").orderBy("visit_start")
    previous_end = F.max("visit_end").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    visits = (
        _union_with_stored(snapshot, VISITS, weeks, partial_visits)
        .withColumn("after_gap", col("visit_start") > previous_end + VISIT_GAP)
        .withColumn("visit", count_if("after_gap").over(user_window))
        .groupBy("user_id", "visit")
        .agg(
            F.min("visit_start").alias("visit_start"),
            F.max("visit_end").alias("visit_end"),
            F.sum("n_requests").alias("n_requests"),
            F.sum("n_checkouts").alias("n_checkouts"),
        )
        .drop("visit")
    )
    start_week = _week_partition("visit_start")
    end_week = _week_partition("visit_end")
    partition = when(start_week == end_week, start_week.cast("string")).otherwise(
        _CROSS_WEEK_PARTITION
    )
    snapshot.replace(VISITS, visits, by=partition.alias("week"), partitions=weeks)


def _update_trends(
    snapshot: Snapshot,
    requests: DataFrame,
    copies: KeyedTable,
    books: KeyedTable,
    k: int,
) -> None:
    """Add the requests to each book's daily counts, and re-rank the affected windows."""
    per_copy = requests.groupBy(
        "copy_id", col("requested_at").cast("date").alias("day")
    ).count()
    total = F.sum("count").alias("count")
    per_book = (
        links_with_book_id(per_copy, copies.look_up(requests))
        .groupBy("book_id", "day")
        .agg(total)
    )
    per_book = materialize(per_book)
    new_counts = per_book.join(books.look_up(per_book).select("book_id"), "book_id")
    weeks = _get_nearby_weeks(requests, "requested_at")
    daily_counts = _union_with_stored(snapshot, DAILY_DEMAND, weeks, new_counts)
    daily_counts = daily_counts.groupBy("book_id", "day").agg(total)
    snapshot.replace(
        DAILY_DEMAND, daily_counts, by=_week_partition("day"), partitions=weeks
    )

    window_weeks = weeks | _shift_weeks(weeks, -1)
    window_starts = sequence(date_sub("day", TREND_DAYS - 1), "day")
    rank_window = Window.partitionBy("window_start").orderBy(
        desc("n_requests"), "book_id"
    )
    top_books = materialize(
        snapshot.read(DAILY_DEMAND, window_weeks | _shift_weeks(weeks, 1))
        .withColumn("window_start", explode(window_starts))
        .filter(_week_partition("window_start").cast("string").isin(window_weeks))
        .groupBy("window_start", "book_id")
        .agg(F.sum("count").alias("n_requests"))
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= k)
    )
    top_books = top_books.join(books.look_up(top_books), "book_id").select(
        "window_start", "place", "book_id", "title", "n_requests"
    )
    snapshot.replace(
        TRENDING, top_books, by=_week_partition("window_start"), partitions=window_weeks
    )


def _shift_weeks(weeks: set[str], offset: int) -> set[str]:
    return {str(date.fromisoformat(week) + timedelta(weeks=offset)) for week in weeks}


def _update_pairs(snapshot: Snapshot, requests: DataFrame, loans: KeyedTable) -> None:
    """Store new requests and pair extensions with returns within `RETURN_WINDOW`.

    The stored requests also serve to detect duplicates. Loans are looked up only for new pairs.
    """
    stored = None
    if PAIR_CANDIDATES in snapshot:
        stored = snapshot.read(
            PAIR_CANDIDATES, _get_nearby_weeks(requests, "requested_at", RETURN_WINDOW)
        )
    new = snapshot.append(
        PAIR_CANDIDATES,
        unseen(requests, stored, "seq"),
        by=_week_partition("requested_at"),
    )
    join_inputs = (
        [(new, new)]
        if stored is None
        else [(new, new.unionByName(stored)), (stored, new)]
    )
    pairs = materialize(
        union_all(_join_extensions_to_returns(*inputs) for inputs in join_inputs)
    )
    known_loans = loans.look_up(pairs).select("loan_id")
    snapshot.append(PAIRS, pairs.join(known_loans, "loan_id").select(pairs.columns))


def _join_extensions_to_returns(
    extension_candidates: DataFrame, return_candidates: DataFrame
) -> DataFrame:
    """Join each extension to the returns of the same loan within `RETURN_WINDOW`.

    A matching return falls in the extension's week or the next, so week is part of the join key.
    """
    week = _week_partition("requested_at")
    extensions = filter_by_kind(extension_candidates, EXTEND).select(
        "loan_id",
        explode(array(week, date_add(week, 7))).alias("week"),
        col("seq").alias("extend_seq"),
        col("requested_at").alias("extended_at"),
    )
    returns = filter_by_kind(return_candidates, RETURN).select(
        "loan_id", week, col("seq").alias("return_seq"), "requested_at"
    )
    elapsed = col("requested_at") - col("extended_at")
    return (
        fan_out_join(extensions, returns, ["loan_id", "week"])
        .filter(elapsed.between(timedelta(0), RETURN_WINDOW))
        .select(
            "extend_seq",
            "return_seq",
            "loan_id",
            elapsed.cast("long").alias("seconds_between"),
        )
    )
