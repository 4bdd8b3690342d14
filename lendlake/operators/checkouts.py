"""Validate checkout requests and create the resulting loans."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, lit, when

from lendlake.functions.loans import is_open
from lendlake.functions.numbers import or_zero
from lendlake.operators.changes import ids_in_use, with_new_ids
from lendlake.operators.joins import skew_join, with_membership_flag
from lendlake.operators.matching import match_greedily
from lendlake.operators.statuses import ACCEPTED, accepted
from lendlake.policy import LOAN_TERM_DAYS
from lendlake.sources.scratch import materialize


class CheckoutSnapshot(NamedTuple):
    """Stored state covering at least the copies and users referenced by a batch of requests.

    `holds` is the result of `lending.count_open_links_by` per copy, `loan_days` has the `user_id`
    and `loan_date` of the users' loans, and `used_loan_ids` comes from `loan_ids_in_use`.
    """

    copies: DataFrame
    users: DataFrame
    holds: DataFrame
    loan_days: DataFrame
    used_loan_ids: DataFrame


def with_copy_on_loan(requests: DataFrame, snapshot: CheckoutSnapshot) -> DataFrame:
    """Add `copy_out`, which is true if the requested copy is on an open loan."""
    return with_membership_flag(requests, snapshot.holds.select("copy_id"), "copy_out")


def decide_checkouts(
    requests: DataFrame, snapshot: CheckoutSnapshot, term_days: int = LOAN_TERM_DAYS
) -> DataFrame:
    """Accept or reject checkout requests as if processed sequentially in `seq` order.

    `requests` must include `copy_out`. A request is rejected as `null_argument`, `already_loaned`,
    `unknown_copy`, `unknown_user` or `second_loan_today`, whichever applies first. An accepted
    request makes its copy unavailable and counts as the borrower's one loan for that day. It gets
    an unused `new_loan_id`, the copy's `library_id`, a `loan_date` and a `due_date`.
    """
    prevalidated = materialize(prevalidate_checkouts(requests, snapshot))
    eligible = prevalidated.filter(
        col("copy_known")
        & col("user_known")
        & ~col("copy_out")
        & ~col("borrowed_today")
    )
    matched = match_greedily(eligible, "seq", ["copy_id"], ["user_id", "today"])
    checkouts = with_new_ids(
        matched, "new_loan_id", "seq", snapshot.used_loan_ids
    ).select("copy_id", col("seq").alias("lent_at"), "new_loan_id")

    is_accepted = col("lent_at") == col("seq")
    status = (
        when(is_accepted, ACCEPTED)
        .when(col("copy_id").isNull() | col("user_id").isNull(), "null_argument")
        .when(col("copy_out") | (col("lent_at") < col("seq")), "already_loaned")
        .when(~col("copy_known"), "unknown_copy")
        .when(~col("user_known"), "unknown_user")
        .otherwise("second_loan_today")
    )
    return prevalidated.join(checkouts, "copy_id", "left").select(
        "seq",
        "copy_id",
        "user_id",
        status.alias("status"),
        when(is_accepted, col("new_loan_id")).alias("new_loan_id"),
        when(is_accepted, col("library_id")).alias("library_id"),
        when(is_accepted, col("today")).alias("loan_date"),
        when(is_accepted, date_add("today", term_days)).alias("due_date"),
    )


def new_loans(decisions: DataFrame) -> DataFrame:
    """Return the rows to insert into `loans` for accepted checkouts."""
    return accepted(decisions).select(
        col("new_loan_id").alias("loan_id"),
        "library_id",
        "user_id",
        "loan_date",
        "due_date",
        lit(None).cast("date").alias("returned_date"),
    )


def new_links(decisions: DataFrame) -> DataFrame:
    """Return the rows to insert into `loans_copies` for accepted checkouts."""
    return accepted(decisions).select(col("new_loan_id").alias("loan_id"), "copy_id")


def loan_ids_in_use(loans: DataFrame, links: DataFrame) -> DataFrame:
    """Return used loan ids from the highest open loan id onward, so scans can skip older data."""
    max_open_id = loans.filter(is_open()).agg(or_zero(F.max("loan_id"))).scalar()
    return ids_in_use("loan_id", loans, links).filter(col("id") >= max_open_id)


def prevalidate_checkouts(requests: DataFrame, snapshot: CheckoutSnapshot) -> DataFrame:
    """Add the lookup values and validation flags that do not depend on other requests."""
    request_date = col("requested_at").cast("date")
    requests = requests.select(
        "seq", "copy_id", "user_id", request_date.alias("today"), "copy_out"
    )
    loan_days = (
        snapshot.loan_days.filter(
            col("loan_date") >= requests.agg(F.min("today")).scalar()
        )
        .select("user_id", col("loan_date").alias("today"))
        .distinct()
    )
    copy_lookup = snapshot.copies.select(
        "copy_id", "library_id", lit(True).alias("copy_known")
    )
    flagged = with_membership_flag(
        requests, snapshot.users.select("user_id"), "user_known"
    )
    flagged = with_membership_flag(flagged, loan_days, "borrowed_today")
    return skew_join(flagged, copy_lookup, "copy_id", "left").fillna(
        {"copy_known": False}
    )
