"""Purge borrower history that is past the retention period."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import add_months, col, count, count_if, lit, when

from lendlake.functions.numbers import or_zero
from lendlake.jobs.loan_tables import rewrite_rows, update_returned_loans
from lendlake.policy import DEFAULT_AS_OF, RETENTION_MONTHS
from lendlake.schema import USERS
from lendlake.session import run_concurrently
from lendlake.sources.snapshot import Snapshot
from lendlake.sources.tables import read_table

OUTCOMES = "purge_outcomes"
PURGE_LOG = "purged_borrowers"
UNTOUCHED = "untouched"
TRIMMED = "trimmed"
ERASED = "erased"


def purge_borrower_history(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    retention_months: int = RETENTION_MONTHS,
    as_of: date | None = DEFAULT_AS_OF,
) -> DataFrame:
    """Anonymize expired loans and delete the user accounts left with no activity.

    A loan expires if it was both made and returned more than `retention_months` before `as_of`,
    which is today if None or omitted on the command line. Only its `user_id` is set to null, so
    the loan still counts in statistics.

    Returns each user's `n_detached` and `n_kept` loan counts and an `outcome`: `untouched` if no
    loans expired, `erased` if all did and no desk request references the user, and `trimmed`
    otherwise. Trimmed and erased users are also appended to `purged_borrowers` with their `cutoff`,
    so later runs preserve this run's audit trail.

    Only the new version of `loans` and `users` is purged. The data remains in the source, earlier
    versions and other jobs' logs; see `Snapshot.unused_folders`.
    """
    if retention_months < 0:
        raise ValueError("retention_months must not be negative")
    cutoff = add_months(lit(as_of or date.today()), -retention_months)
    is_expired = (col("loan_date") < cutoff) & (col("returned_date") < cutoff)
    snapshot = Snapshot.continuing(spark, source, target)
    users = snapshot["users"]
    loans = snapshot["loans"]
    requests = read_table(spark, source, "desk_requests")

    def anonymize_loans() -> None:
        should_anonymize = is_expired & col("user_id").isNotNull()
        update_returned_loans(snapshot, should_anonymize, {"user_id": lit(None)})

    def erase_users() -> None:
        outcomes = snapshot.replace(
            OUTCOMES, _compute_purge_outcomes(users, loans, requests, is_expired)
        )
        purged = outcomes.filter(col("outcome") != UNTOUCHED).withColumn(
            "cutoff", cutoff
        )
        purged = snapshot.append(PURGE_LOG, purged, by=col("cutoff").alias("before"))
        erased = purged.filter(col("outcome") == ERASED)
        if not erased.isEmpty():
            rewrite_rows(
                snapshot, USERS, erased, lambda df: df.join(erased, "user_id", "anti")
            )

    run_concurrently(spark, anonymize_loans, erase_users)
    snapshot.publish()
    return snapshot[OUTCOMES]


def _compute_purge_outcomes(
    users: DataFrame, loans: DataFrame, requests: DataFrame, is_expired: Column
) -> DataFrame:
    """Compute each user's loan counts and purge outcome.

    Loans and requests are pre-aggregated per user before the shuffle to avoid hot keys.
    """
    loan_counts = loans.groupBy("user_id").agg(
        count_if(is_expired).alias("n_expired"), count("*").alias("n_loans")
    )
    requesters = requests.select("user_id").distinct().withColumn("shown", lit(True))
    n_detached = or_zero("n_expired")
    n_kept = or_zero(col("n_loans") - col("n_expired"))
    outcome = (
        when(n_detached == 0, UNTOUCHED)
        .when((n_kept == 0) & col("shown").isNull(), ERASED)
        .otherwise(TRIMMED)
    )
    joined = users.join(loan_counts, "user_id", "left").join(
        requesters, "user_id", "left"
    )
    return joined.select(
        "user_id",
        n_detached.alias("n_detached"),
        n_kept.alias("n_kept"),
        outcome.alias("outcome"),
    )
