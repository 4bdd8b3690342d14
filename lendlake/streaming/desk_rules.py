"""Apply the loan rules to a stream of desk requests that arrives in `seq` order.

The loan tables themselves serve as the streaming state. Each micro-batch uses the same rule as the
batch job, so the result does not depend on batch boundaries. From the second micro-batch on, only
the key ranges referenced by the requests are read and rewritten.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, max_by, when

from lendlake.functions.loans import is_open
from lendlake.jobs.desk import CHECKOUTS, EXTENSIONS, LINKS, RETURNS, DeskRule
from lendlake.jobs.loan_tables import prepare_for_lookups
from lendlake.operators.statuses import ACCEPTED, accepted
from lendlake.sources.guards import open_loans
from lendlake.sources.keyed import KeyedTable
from lendlake.sources.scratch import materialize
from lendlake.sources.snapshot import Snapshot
from lendlake.streaming.runner import ApplyBatch, TriggerSettings, read_feed, run_stream

DUE_DATES = "current_due_dates"
UNKNOWN_LOANS = "unknown_loan_extensions"
BRANCH_RETURNS = "branch_returns"


def stream_checkouts(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: TriggerSettings = TriggerSettings(),
) -> DataFrame:
    """Process checkouts as they arrive, atomically adding a loan and link for each accepted one."""
    snapshot = _run_desk_stream(
        "checkouts", _with_keyed_tables(CHECKOUTS), spark, source, target, pace
    )
    return snapshot[CHECKOUTS.log].select("seq", "copy_id", "user_id", "status")


def stream_link_limit(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: TriggerSettings = TriggerSettings(),
) -> DataFrame:
    """Add copies to loans as requests arrive, limiting each copy to three open loans."""
    return _run_desk_stream(
        "links", _with_keyed_tables(LINKS), spark, source, target, pace
    )[LINKS.log]


def stream_extensions(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: TriggerSettings = TriggerSettings(),
) -> DataFrame:
    """Maintain the due date and accepted and refused counts of each loan with extension requests.

    Requests for unknown loans are quarantined in `unknown_loan_extensions`.
    """
    snapshot = _run_desk_stream(
        "extensions", _apply_extension_batch, spark, source, target, pace
    )
    return snapshot[DUE_DATES]


def stream_returns(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: TriggerSettings = TriggerSettings(),
) -> DataFrame:
    """Close loans as returns arrive, and maintain returned, late and open counts per branch."""
    return _run_desk_stream(
        "returns", _apply_return_batch, spark, source, target, pace
    )[BRANCH_RETURNS]


def _run_desk_stream(
    name: str,
    apply_batch: ApplyBatch,
    spark: SparkSession,
    source: str,
    target: str | None,
    pace: TriggerSettings,
) -> Snapshot:
    snapshot = Snapshot.continuing(spark, source, target)
    run_stream(
        name,
        read_feed(spark, source, "desk_requests", pace),
        snapshot,
        apply_batch,
        pace,
    )
    return snapshot


def _with_keyed_tables(rule: DeskRule) -> ApplyBatch:
    """Wrap `rule` to range-partition the tables by key from the second micro-batch on.

    Partitioning is deferred because it only pays off over multiple batches.
    """

    def apply_batch(snapshot: Snapshot, requests: DataFrame) -> None:
        if rule.log in snapshot:
            prepare_for_lookups(snapshot)
        rule.apply(snapshot, requests)

    return apply_batch


def _apply_extension_batch(snapshot: Snapshot, requests: DataFrame) -> None:
    is_accepted = col("status") == ACCEPTED
    is_unknown = col("status") == "unknown_loan"
    decisions = EXTENSIONS.apply(snapshot, requests)
    snapshot.append(
        UNKNOWN_LOANS, decisions.filter(is_unknown).select("seq", "loan_id", "days")
    )
    updates = (
        decisions.filter(~is_unknown)
        .groupBy("loan_id")
        .agg(
            max_by("due_date", "seq").alias("due_date"),
            count_if(is_accepted).alias("n_accepted"),
            count_if(~is_accepted).alias("n_refused"),
        )
    )
    due_dates = KeyedTable(snapshot, DUE_DATES, "loan_id")
    if DUE_DATES in snapshot:
        stored = due_dates.look_up(decisions).join(updates, "loan_id", "semi")
        updates = (
            updates.withColumn("is_new", lit(True))
            .unionByName(stored.withColumn("is_new", lit(False)))
            .groupBy("loan_id")
            .agg(
                max_by("due_date", "is_new").alias("due_date"),
                F.sum("n_accepted").alias("n_accepted"),
                F.sum("n_refused").alias("n_refused"),
            )
        )
    due_dates.upsert(materialize(updates))


def _apply_return_batch(snapshot: Snapshot, requests: DataFrame) -> None:
    if BRANCH_RETURNS in snapshot:
        prior_counts = snapshot[BRANCH_RETURNS]
    else:
        prior_counts = snapshot["loans"].select(
            "library_id",
            lit(0).alias("n_returned"),
            lit(0).alias("n_late"),
            is_open().cast("int").alias("n_open"),
        )
    loan_branches = open_loans(snapshot, requests).select("loan_id", "library_id")
    deltas = (
        accepted(RETURNS.apply(snapshot, requests))
        .join(loan_branches, "loan_id")
        .select(
            "library_id",
            lit(1).alias("n_returned"),
            when(col("days_late") > 0, 1).otherwise(0).alias("n_late"),
            lit(-1).alias("n_open"),
        )
    )
    totals = [F.sum(name).alias(name) for name in ("n_returned", "n_late", "n_open")]
    snapshot.replace(
        BRANCH_RETURNS,
        prior_counts.unionByName(deltas).groupBy("library_id").agg(*totals),
    )
