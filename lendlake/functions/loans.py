"""Status and date expressions for the `loans` table."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import col, greatest, lit, when


def is_open() -> Column:
    """Check whether a loan has not been returned yet."""
    return col("returned_date").isNull()


def is_overdue(as_of: date) -> Column:
    """Check whether a loan is open and due before `as_of`. Never true for a null due date."""
    return is_open() & (col("due_date") < lit(as_of))


def is_loaned_between(start: date, end: date) -> Column:
    """Check whether `loan_date` is between `start` and `end` inclusive."""
    return col("loan_date").between(lit(start), lit(end))


def end_date() -> Column:
    """Return the later of `loan_date` and `returned_date`, or null for an open loan."""
    return when(~is_open(), greatest("loan_date", "returned_date"))
