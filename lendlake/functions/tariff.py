"""Sum the daily tariff over any date range in constant time.

A fee is the difference between two prefix sums of the daily rates. Within a season the prefix sum
is linear in the number of elapsed days and weekend days, so it reduces to a closed-form expression
plus a per-season offset. This avoids exploding loans into days or joining a calendar table.
"""

from datetime import date
from functools import cache
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import date_add, datediff, floor, lit, pmod, when

from lendlake.functions.dates import is_weekend
from lendlake.functions.numbers import look_up
from lendlake.policy import (
    SCHOOL_READING_RATE,
    STANDARD_RATE,
    SUMMER_FIRST_MONTH,
    SUMMER_LAST_MONTH,
    SUMMER_RATE,
    DailyRate,
)

# The Gregorian calendar, including weekdays, repeats every 400 years. This cycle starts on Monday.
_CYCLE_YEARS = 400
_CYCLE_START = date(2001, 1, 1)
_CYCLE_END = date(_CYCLE_START.year + _CYCLE_YEARS, 1, 1)
_CYCLE_DAYS = (_CYCLE_END - _CYCLE_START).days

# Start months of the three tariff seasons: before, during and after summer.
_SEASON_STARTS = (1, SUMMER_FIRST_MONTH, SUMMER_LAST_MONTH + 1)


def daily_cents(day: Column, school_reading: Column) -> Column:
    """Return the rate in cents for `day`, or null if `school_reading` is null."""

    def get_rate_cents(rate: DailyRate) -> Column:
        return when(is_weekend(day), rate.weekend).otherwise(rate.weekday)

    return (
        when(school_reading.isNull(), None)
        .when(
            F.month(day).between(SUMMER_FIRST_MONTH, SUMMER_LAST_MONTH),
            get_rate_cents(SUMMER_RATE),
        )
        .when(school_reading, get_rate_cents(SCHOOL_READING_RATE))
        .otherwise(get_rate_cents(STANDARD_RATE))
    )


def cumulative_cents_before(day: Column, school_reading: Column) -> Column:
    """Return the prefix sum of daily rates before `day`, or null if `school_reading` is null.

    The origin is arbitrary, so only differences between results are meaningful.
    """
    tariff_index = school_reading.cast("int")
    days = datediff(day, lit(_CYCLE_START))
    cycles = floor(days / _CYCLE_DAYS)
    days_in_cycle = pmod(days, _CYCLE_DAYS)
    year = pmod(F.year(day) - _CYCLE_START.year, _CYCLE_YEARS)
    month_index = tariff_index * 12 + F.month(day) - 1
    lookups = _build_tariff_lookups()
    season_index = year * len(_SEASON_STARTS) + look_up(
        lookups["first_season"], month_index
    )
    return (
        cycles * look_up(lookups["per_cycle"], tariff_index)
        + look_up(lookups["offset"], season_index.cast("int"))
        + days_in_cycle * look_up(lookups["per_day"], month_index)
        + _count_weekend_days(days_in_cycle)
        * look_up(lookups["weekend_extra"], month_index)
    )


def cents_between(start: Column, end: Column, school_reading: Column) -> Column:
    """Sum the daily rates from `start` to `end` inclusive."""
    return cumulative_cents_before(
        date_add(end, 1), school_reading
    ) - cumulative_cents_before(start, school_reading)


def weekend_days_between(start: Column, end: Column) -> Column:
    """Count the Saturdays and Sundays from `start` to `end` inclusive."""
    start_offset, end_offset = (
        datediff(day, lit(_CYCLE_START)) for day in (start, date_add(end, 1))
    )
    return (_count_weekend_days(end_offset) - _count_weekend_days(start_offset)).cast(
        "int"
    )


def _count_weekend_days(n_days: Column) -> Column:
    """Count the Saturdays and Sundays in a span of `n_days` days starting on a Monday."""
    return floor((n_days + 1) / 7) + floor(n_days / 7)


@cache
def _build_tariff_lookups() -> dict[str, list[int]]:
    """Build the prefix-sum lookup tables, with standard entries before school reading entries.

    For each tariff, `offset` has one entry per season in the cycle, `per_cycle` has a single entry,
    and the others have one per month.
    """
    lookups = {
        name: []
        for name in ("first_season", "per_day", "weekend_extra", "offset", "per_cycle")
    }
    years = range(_CYCLE_START.year, _CYCLE_END.year)
    boundaries = [
        *(date(year, month, 1) for year in years for month in _SEASON_STARTS),
        _CYCLE_END,
    ]
    for base_rate in (STANDARD_RATE, SCHOOL_READING_RATE):
        for month in range(1, 13):
            rate = _rate_for_month(month, base_rate)
            season_in_year = sum(start <= month for start in _SEASON_STARTS[1:])
            lookups["first_season"].append(len(lookups["offset"]) + season_in_year)
            lookups["per_day"].append(rate.weekday)
            lookups["weekend_extra"].append(rate.weekend - rate.weekday)
        prefix_sum = 0
        for start, end in pairwise(boundaries):
            rate = _rate_for_month(start.month, base_rate)
            lookups["offset"].append(
                prefix_sum - _cumulative_cents_at_rate(start, rate)
            )
            prefix_sum += _cumulative_cents_at_rate(
                end, rate
            ) - _cumulative_cents_at_rate(start, rate)
        lookups["per_cycle"].append(prefix_sum)
    return lookups


def _rate_for_month(month: int, base_rate: DailyRate) -> DailyRate:
    return (
        SUMMER_RATE if SUMMER_FIRST_MONTH <= month <= SUMMER_LAST_MONTH else base_rate
    )


def _cumulative_cents_at_rate(day: date, rate: DailyRate) -> int:
    """Return the total cents from the cycle start to `day` (exclusive) at a constant `rate`."""
    days = (day - _CYCLE_START).days
    weekend_days = (days + 1) // 7 + days // 7
    return (days - weekend_days) * rate.weekday + weekend_days * rate.weekend
