"""Anomaly detection for cards whose usage has changed sharply and that may be shared or stolen."""

from collections.abc import Callable
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    count_distinct,
    greatest,
    inline,
    lit,
    percentile,
    sqrt,
    struct,
    when,
)

from lendlake.functions.dates import age_in_years
from lendlake.functions.loans import is_loaned_between
from lendlake.functions.numbers import or_zero
from lendlake.functions.text import age_band
from lendlake.operators.changes import latest_per_key
from lendlake.operators.lending import links_of_period
from lendlake.policy import DEFAULT_AS_OF
from lendlake.sources.desk import CHECKOUT, filter_by_kind, deduplicate_requests
from lendlake.sources.scratch import materialize
from lendlake.sources.tables import Source, read_tables

_BASELINE_PERIOD = timedelta(weeks=52)
_PEER_QUANTILE = 0.99

# Weight of the peer mean in a card's expected usage, which matters for cards with little history.
_PEER_WEIGHT = 0.2

# Typical relative change in a legitimate card's usage from one period to the next.
_DRIFT = 0.25


def unusual_borrowers(
    spark: SparkSession,
    source: Source,
    as_of: date = DEFAULT_AS_OF,
    recent_days: int = 28,
    min_score: float = 4.0,
    request_days: int = 28,
) -> DataFrame:
    """Flag cards whose recent usage far exceeds both their own baseline and their age band's usage.

    Recent usage covers loans in the `recent_days` up to `as_of` plus checkout requests in the
    `request_days` from then on; the baseline is the preceding year. Two signals are measured:
    `copies` borrowed and `branches` used. `expected` scales a card's baseline by the change in peer
    usage, and `score` is the z-score against it. A card is flagged, under its stronger signal, if
    the score reaches `min_score` and its usage exceeds `peer_limit`, the 99th percentile of its
    active peers. Consistently busy accounts, such as a school's, are therefore not flagged, and
    neither are new cards, which have no history.
    """
    users, loans, links, requests = read_tables(
        spark, source, "users", "loans", "loans_copies", "desk_requests"
    )
    peer_group = age_band(age_in_years("date_of_birth", lit(as_of))).alias("age_band")
    recent_start = as_of - timedelta(recent_days - 1)
    users_with_history = (
        loans.filter(col("loan_date") < lit(recent_start)).select("user_id").distinct()
    )
    cards = users.join(users_with_history, "user_id", "semi").select(
        "user_id", peer_group
    )
    last_request_date = as_of + timedelta(request_days - 1)
    requests = requests.filter(
        col("requested_at").cast("date").between(as_of, last_request_date)
    )
    signals = _count_signals(loans, links, requests, recent_start, as_of)
    signals = materialize(signals.join(cards, "user_id"))
    peer_stats = signals.groupBy("age_band", "signal").agg(
        avg("past").alias("peer_past"),
        ((F.sum("recent") + 1) / (F.sum("past") + 1)).alias("peer_change"),
        percentile("recent", _PEER_QUANTILE).alias("peer_limit"),
    )
    baseline = (1 - _PEER_WEIGHT) * col("past") + _PEER_WEIGHT * col("peer_past")
    expected = baseline * col("peer_change")
    # Account for sampling noise in both the recent and baseline counts, plus usage drift.
    stddev = sqrt(1 + expected * (1 + col("peer_change")) + (_DRIFT * expected) ** 2)
    # Broadcast the peer statistics, which have only one row per age band and signal.
    flagged = (
        signals.join(broadcast(peer_stats), ["age_band", "signal"])
        .withColumns(
            {"expected": expected, "score": (col("recent") - expected) / stddev}
        )
        .filter((col("score") >= min_score) & (col("recent") > col("peer_limit")))
    )
    return latest_per_key(flagged, ["user_id"], ["score", "signal"]).select(
        "user_id",
        "age_band",
        "signal",
        "past",
        "recent",
        "expected",
        "peer_limit",
        "score",
    )


def _count_signals(
    loans: DataFrame,
    links: DataFrame,
    requests: DataFrame,
    recent_start: date,
    as_of: date,
) -> DataFrame:
    """Return the `past` and `recent` counts for each active card and `signal`."""
    loans = loans.filter(is_loaned_between(recent_start - _BASELINE_PERIOD, as_of))
    links = links_of_period(links, loans)
    copies_per_loan = links.groupBy("loan_id").agg(count_distinct("copy_id").alias("n"))
    loan_usage = loans.join(copies_per_loan, "loan_id", "left").select(
        "user_id",
        "library_id",
        (col("loan_date") >= lit(recent_start)).alias("is_recent"),
        greatest("n", lit(1)).alias("copies"),
    )
    checkouts = deduplicate_requests(filter_by_kind(requests, CHECKOUT))
    request_usage = checkouts.select("user_id", "library_id", lit(True), lit(1))
    is_recent = col("is_recent")

    def build_signal(
        name: str, agg_func: Callable[[Column], Column], column: str
    ) -> Column:
        past, recent = (
            or_zero(agg_func(when(p, col(column)))) for p in (~is_recent, is_recent)
        )
        return struct(
            lit(name).alias("signal"), past.alias("past"), recent.alias("recent")
        )

    signals = array(
        build_signal("copies", F.sum, "copies"),
        build_signal("branches", count, "library_id"),
    )
    return (
        loan_usage.union(request_usage)
        .groupBy("user_id", "library_id", "is_recent")
        .agg(F.sum("copies").alias("copies"))
        .groupBy("user_id")
        .agg(signals.alias("signals"))
        .select("user_id", inline("signals"))
    )
