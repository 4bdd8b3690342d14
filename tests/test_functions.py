"""Tests for column expressions against plain Python reference results."""

import random
from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql.functions import col

from lendlake.functions.dates import age_in_years, seconds_of_day
from lendlake.functions.numbers import round_two_decimals
from lendlake.functions.tariff import cents_between, daily_cents, weekend_days_between
from tests import by_hand
from tests.support import create_df, collect_rows

SPANS_SCHEMA = "first date, last date, school boolean"


def test_tariff_matches_sum_of_daily_rates_across_centuries(spark):
    rng = random.Random(0)
    start_dates = [
        date.fromordinal(rng.randint(1, date.max.toordinal() - 900)) for _ in range(300)
    ]
    start_dates += [
        date(year, 12, 20) for year in (1, 399, 400, 1599, 1899, 1999, 2000, 2099, 2400)
    ]
    spans = [
        (start, start + timedelta(rng.choice([0, 1, 6, 45, 800])), is_school)
        for start in start_dates
        for is_school in (True, False)
    ]
    first_col, last_col, school_col = map(col, ("first", "last", "school"))
    result = create_df(spark, SPANS_SCHEMA, spans).select(
        cents_between(first_col, last_col, school_col),
        weekend_days_between(first_col, last_col),
        daily_cents(first_col, school_col),
    )
    for (start, end, is_school), actual in zip(
        spans, collect_rows(result), strict=True
    ):
        days = [start + timedelta(n) for n in range((end - start).days + 1)]
        rates = [by_hand.get_daily_rate_cents(day, is_school) for day in days]
        assert actual == (sum(rates), sum(day.weekday() > 4 for day in days), rates[0])


def test_tariff_at_summer_boundaries_and_leap_day(spark):
    spans = [
        (date(2024, 5, 31), date(2024, 6, 3)),
        (date(2023, 9, 29), date(2023, 10, 2)),
        (date(2024, 2, 28), date(2024, 3, 1)),
    ]
    df = create_df(
        spark,
        SPANS_SCHEMA,
        [(*span, is_school) for span in spans for is_school in (True, False, None)],
    )
    cents = collect_rows(df.select(cents_between(*map(col, df.columns))))
    assert [value for (value,) in cents] == [
        130,
        110,
        None,
        160,
        110,
        None,
        150,
        90,
        None,
    ]


def test_leap_day_birthday_falls_on_march_first_in_non_leap_years(spark):
    days = [date(2023, 2, 28), date(2023, 3, 1), date(2024, 2, 28), date(2024, 2, 29)]
    df = create_df(
        spark, "born date, day date", [(date(2008, 2, 29), day) for day in days]
    )
    assert collect_rows(df.select(age_in_years("born", "day"))) == [
        (14,),
        (15,),
        (15,),
        (16,),
    ]


def test_rounds_half_up_despite_floating_point_error(spark):
    df = create_df(
        spark, "x double", [(1.005,), (1.0049999999999997,), (1.004999,), (None,)]
    )
    expected = [(Decimal("1.01"),), (Decimal("1.01"),), (Decimal("1.00"),), (None,)]
    assert collect_rows(df.select(round_two_decimals(col("x")))) == expected


def test_seconds_of_day_returns_null_for_invalid_times(spark):
    df = create_df(
        spark,
        "t string",
        [("23:59:59",), ("24:00:00",), ("ab:cd:ef",), ("01:00:00\n",)],
    )
    assert collect_rows(df.select(seconds_of_day(col("t")))) == [
        (86_399,),
        *[(None,)] * 3,
    ]
