"""Expressions for monetary amounts, rounding and counts."""

from collections.abc import Iterable
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat, get, lit, split, when

from lendlake.policy import EURO_SUFFIX

AMOUNT_TYPE = "decimal(18,2)"


def or_zero(number: Column | str) -> Column:
    """Replace null with 0, e.g. after an outer join or an empty sum."""
    return coalesce(number, lit(0))


def look_up(values: Iterable[int | None], index: Column) -> Column:
    """Return the constant at zero-based `index` in `values`, or null if out of bounds.

    One string instead of a literal per value keeps the plan small, and Spark parses it only once.
    """
    serialized_values = lit(" ".join(map(str, values)))
    return get(split(serialized_values, " ").try_cast("array<bigint>"), index)


def cents_to_euros(cents: Column) -> Column:
    """Convert integer cents to an exact decimal amount in euros."""
    return (cents.cast("decimal(18,0)") * lit(Decimal("0.01"))).cast(AMOUNT_TYPE)


def format_euros(amount: Column, if_zero: str | None = None) -> Column:
    """Format an amount for borrowers, e.g. `4.30e`. Zero is shown as `if_zero` when provided."""
    formatted = concat(amount.cast("string"), lit(EURO_SUFFIX))
    return (
        formatted
        if if_zero is None
        else when(amount == 0, if_zero).otherwise(formatted)
    )


def round_two_decimals(value: Column) -> Column:
    """Round a double half up to two decimal places.

    Casting to nine decimal places first removes floating-point error. Otherwise a tie such as
    1.005 could round either way depending on summation order.
    """
    return F.round(value.cast("decimal(28,9)"), 2).cast(AMOUNT_TYPE)
