"""Decide requests to add a copy to an existing loan, subject to a limit on open links."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_first,
    coalesce,
    col,
    explode,
    least,
    lit,
    row_number,
    when,
)

from lendlake.operators.joins import skew_join, with_membership_flag
from lendlake.operators.lending import with_loan
from lendlake.operators.statuses import ACCEPTED
from lendlake.policy import OPEN_LINK_LIMIT
from lendlake.sources.scratch import materialize


def decide_links(
    requests: DataFrame,
    loans: DataFrame,
    open_counts: DataFrame,
    copies: DataFrame,
    limit: int = OPEN_LINK_LIMIT,
) -> DataFrame:
    """Decide link requests in `seq` order, allowing each copy `limit` links to open loans.

    A request for a null or returned loan can be rejected by the limit but does not count toward it.
    `open_counts` is the output of `lending.count_open_links_by` for `copy_id`. The input tables
    only need to contain the requested loans and copies.
    """
    decisions = _decide_within_limit(
        requests, loans, copies, occupied_slots(open_counts, limit), limit
    )
    return decisions.select("seq", "loan_id", "copy_id", "status")


def decide_links_per_borrower(
    requests: DataFrame,
    loans: DataFrame,
    open_counts: DataFrame,
    copies: DataFrame,
    limit: int = OPEN_LINK_LIMIT,
) -> DataFrame:
    """Like `decide_links`, but the limit is per borrower and `open_counts` is keyed by user."""
    occupied = occupied_slots(open_counts, limit).withColumnRenamed(
        "user_id", "borrower_id"
    )
    decisions = _decide_within_limit(requests, loans, copies, occupied, limit)
    return decisions.select("seq", "loan_id", "copy_id", "borrower_id", "status")


def occupied_slots(open_counts: DataFrame, limit: int) -> DataFrame:
    """Explode each key into `n_open` rows, one per open link, capped at `limit`."""
    slots = array_repeat(lit(0), least("n_open", lit(limit)).cast("int"))
    return open_counts.withColumn("n_open", explode(slots)).drop("n_open")


def with_link_error(requests: DataFrame, copies: DataFrame) -> DataFrame:
    """Add `fault` (`unknown_loan`, `unknown_copy` or null) to requests enriched by `with_loan`.

    A null id is not an error, since both of a link's foreign keys are nullable.
    """
    unknown_loan = col("loan_id").isNotNull() & ~col("loan_known")
    unknown_copy = col("copy_id").isNotNull() & ~col("copy_known")
    error = when(unknown_loan, "unknown_loan").when(unknown_copy, "unknown_copy")
    return with_membership_flag(
        requests, copies.select("copy_id"), "copy_known"
    ).withColumn("fault", error)


def link_status(limit_reached: Column) -> Column:
    """Return the status of a validated request, given whether the limit was reached."""
    return coalesce("fault", when(limit_reached, "limit_reached"), lit(ACCEPTED))


def _decide_within_limit(
    requests: DataFrame,
    loans: DataFrame,
    copies: DataFrame,
    occupied: DataFrame,
    limit: int,
) -> DataFrame:
    """Find the link that fills each key's last slot, and reject all later requests for that key.

    `occupied` has one row per occupied slot; these rows have no `seq` and rank first. Spark keeps
    at most `limit` rows per key in each task before the shuffle, so hot keys do not cause skew.
    """
    (key,) = occupied.columns
    validated = with_loan(requests.select("seq", "loan_id", "copy_id"), loans)
    validated = materialize(with_link_error(validated, copies))
    slot_requests = validated.filter(
        col("fault").isNull() & col("loan_open") & col("copy_id").isNotNull()
    )
    slot_number = row_number().over(
        Window.partitionBy(key).orderBy(asc_nulls_first("seq"))
    )
    last_slots = (
        occupied.unionByName(slot_requests.select(key, "seq"), allowMissingColumns=True)
        .withColumn("place", slot_number)
        .filter(col("place") == limit)
        .select(
            key, col("seq").isNull().alias("was_full"), col("seq").alias("filled_at")
        )
    )
    at_limit = col("was_full") | (col("filled_at") < col("seq"))
    return skew_join(validated, last_slots, key, "left").withColumn(
        "status", link_status(at_limit)
    )
