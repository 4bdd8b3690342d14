"""The two rules that adjust a loan's dates on write."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, date_add, lit, when

from lendlake.policy import LOAN_TERM_DAYS


def should_clear_returned_date() -> Column:
    """Return whether `clear_returns_after_loan_date` clears the returned date; never null."""
    return coalesce(col("returned_date") > col("loan_date"), lit(False))


def clear_returns_after_loan_date(loans: DataFrame) -> DataFrame:
    """Set `returned_date` to null where it is after `loan_date`. Applies to inserts and updates.

    This reopens every normally returned loan, so it runs only on imported rows and never on load.
    """
    return loans.withColumn(
        "returned_date", when(~should_clear_returned_date(), col("returned_date"))
    )


def fill_due_dates(loans: DataFrame, term_days: int = LOAN_TERM_DAYS) -> DataFrame:
    """Default a null `due_date` to `loan_date` plus `term_days`. Applies to inserts only."""
    return loans.withColumn(
        "due_date", coalesce("due_date", date_add("loan_date", term_days))
    )
