"""Date arithmetic that does not depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_format,
    dayofmonth,
    explode,
    expr,
    greatest,
    month,
    sequence,
    substring,
    trunc,
    weekday,
    when,
    year,
)

from lendlake.functions.fields import is_valid_time

SECONDS_PER_DAY = 86_400


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date_col, "month")


def month_label(date_col: Column | str) -> Column:
    """Format a date as `yyyy-MM`."""
    return date_format(date_col, "yyyy-MM")


def month_index(date_col: Column | str) -> Column:
    """Return a sequential month index for computing differences in calendar months."""
    return year(date_col) * 12 + month(date_col)


def iso_weekday(date_col: Column | str) -> Column:
    """Return the ISO day of the week, from 1 (Monday) to 7 (Sunday)."""
    return weekday(date_col) + 1


def is_weekend(date_col: Column | str) -> Column:
    """Check whether a date is a Saturday or a Sunday."""
    return iso_weekday(date_col) >= 6


def explode_days(start: Column, end: Column) -> Column:
    """Generate one row per day from `start` to `end` inclusive; only `start` if `end < start`."""
    return explode(sequence(start, greatest(start, end)))


def explode_months(start: Column, end: Column) -> Column:
    """Generate one row with the first day of each month from `start`'s month through `end`'s."""
    return explode(
        sequence(month_start(start), month_start(end), expr("INTERVAL 1 MONTH"))
    )


def age_in_years(birth_date: Column | str, as_of: Column | str) -> Column:
    """Return the age on `as_of`. A 29 February birthday falls on 1 March in non-leap years."""

    def to_month_day(date_col: Column | str) -> Column:
        return month(date_col) * 100 + dayofmonth(date_col)

    is_before_birthday = to_month_day(as_of) < to_month_day(birth_date)
    return year(as_of) - year(birth_date) - is_before_birthday.cast("int")


def seconds_of_day(time: Column) -> Column:
    """Convert `HH:mm:ss` to seconds since midnight, or null for any other format."""
    hours, minutes, seconds = (
        substring(time, start, 2).cast("int") for start in (1, 4, 7)
    )
    return when(is_valid_time(time), hours * 3600 + minutes * 60 + seconds)
