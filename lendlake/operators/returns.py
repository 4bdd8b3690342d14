"""Validate return requests and close loans."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, when

from lendlake.operators.joins import skew_join
from lendlake.operators.statuses import ACCEPTED, accepted


def decide_returns(requests: DataFrame) -> DataFrame:
    """Accept or reject return requests in `seq` order. Requires the columns from `with_loan`.

    An open loan is closed by the first request dated on or after its loan date. Other requests are
    rejected as `unknown_loan`, `already_returned` or `before_loan`. The accepted request gets its
    request date as `returned_date`, and `days_late` if the loan has a due date.
    """
    request_date = col("requested_at").cast("date")
    days_late = datediff(request_date, "due_date")
    is_before_loan = request_date < col("loan_date")
    first_valid_returns = (
        requests.filter(col("loan_open") & ~is_before_loan)
        .groupBy("loan_id")
        .agg(F.min("seq").alias("closed_at"))
    )
    closes_loan = col("closed_at") == col("seq")
    status = (
        when(closes_loan, ACCEPTED)
        .when(~col("loan_known"), "unknown_loan")
        .when(~col("loan_open") | (col("closed_at") < col("seq")), "already_returned")
        .otherwise("before_loan")
    )
    return skew_join(requests, first_valid_returns, "loan_id", "left").select(
        "seq",
        "loan_id",
        status.alias("status"),
        when(closes_loan, request_date).alias("returned_date"),
        when(closes_loan & (days_late < 0), 0)
        .when(closes_loan, days_late)
        .alias("days_late"),
    )


def new_returned_dates(decisions: DataFrame) -> DataFrame:
    """Return the `returned_date` of each loan closed by an accepted request."""
    return accepted(decisions).select("loan_id", "returned_date")
