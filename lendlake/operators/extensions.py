"""Validate loan extension requests and compute the new due dates."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, date_from_unix_date, max_by, unix_date, when

from lendlake.operators.state_machine import StateMachine
from lendlake.operators.statuses import ACCEPTED, accepted
from lendlake.policy import EXTENSION_HORIZON_DAYS

_MIN_EPOCH_DAY = (date.min - date(1970, 1, 1)).days


def decide_extensions(
    requests: DataFrame, horizon_days: int = EXTENSION_HORIZON_DAYS
) -> DataFrame:
    """Accept or reject extension requests in `seq` order.

    `requests` must include the columns added by `with_loan`. A request is rejected as
    `unknown_loan`, as `already_returned`, or as `beyond_cap` if the new date would be more than
    `horizon_days` after the request or before year 1. Negative `days` shorten the loan, and null
    `days` permanently clear its due date. `due_date` is the date in effect after each request.

    Rejected requests leave the date unchanged, so this needs a state machine, not a running sum.
    """
    requests = requests.select(
        "seq",
        "loan_id",
        "days",
        "loan_known",
        "loan_open",
        unix_date("due_date").alias("due"),
        (unix_date(col("requested_at").cast("date")) + horizon_days).alias("latest"),
    )
    state_machine = StateMachine("loan_id", "seq", ["due"], _extend, additive=True)
    evaluated = state_machine.run(requests.filter("loan_open"))
    status = (
        when(~col("loan_known"), "unknown_loan")
        .when(~col("loan_open"), "already_returned")
        .when(~col("passed"), "beyond_cap")
        .otherwise(ACCEPTED)
    )
    decisions = evaluated.unionByName(
        requests.filter(~col("loan_open")), allowMissingColumns=True
    )
    due_date = date_from_unix_date("due").alias("due_date")
    return decisions.select("seq", "loan_id", "days", status.alias("status"), due_date)


def new_due_dates(decisions: DataFrame) -> DataFrame:
    """Return the final `due_date` of each loan with an accepted extension."""
    final_due_date = max_by("due_date", "seq").alias("due_date")
    return accepted(decisions).groupBy("loan_id").agg(final_due_date)


def _extend(state: list[Column], request: Column) -> tuple[Column, list[Column]]:
    new_due = state[0] + request["days"]
    return new_due.isNull() | new_due.between(_MIN_EPOCH_DAY, request["latest"]), [
        new_due
    ]
