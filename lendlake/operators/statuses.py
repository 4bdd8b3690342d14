"""Row-level validation statuses. Rejected rows record a reason and do not block the others."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

ACCEPTED = "accepted"


class RefusedError(ValueError):
    """Raised when a row is rejected in an all-or-nothing operation."""


def accepted(decisions: DataFrame) -> DataFrame:
    """Return the rows whose `status` is `accepted`."""
    return decisions.filter(col("status") == ACCEPTED)


def refused(decisions: DataFrame) -> DataFrame:
    """Return the rejected rows, whose `status` holds the rejection reason."""
    return decisions.filter(col("status") != ACCEPTED)


def require_accepted(decisions: DataFrame) -> None:
    """Raise `RefusedError` with an example row if any row was rejected."""
    rejected_row = refused(decisions).first()
    if rejected_row is not None:
        raise RefusedError(f"refused as {rejected_row.status}: {rejected_row.asDict()}")
