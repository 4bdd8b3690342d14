"""Forecast each branch's daily loans for staff planning.

The daily forecast is the branch's recent mean for that weekday, multiplied by the network-wide
monthly seasonality and year-over-year growth. Branch-level data is too noisy to estimate the last
two. Seasonal factors use the network's full history, exponentially weighted towards recent years.
"""

from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, get, lit, month, sequence

from lendlake.functions.dates import explode_days
from lendlake.functions.numbers import or_zero
from lendlake.sources.scratch import materialize
from lendlake.sources.tables import Source, read_tables

_YEAR = timedelta(weeks=52)
_HALF_LIFE = 3 * _YEAR

# Pseudocounts that smooth the factors, so a sparse history has little effect on them.
_PRIOR_NETWORK_LOANS = 30
_PRIOR_BRANCH_LOANS = 500


def forecast_library_demand(
    spark: SparkSession,
    source: Source,
    first: date = date(2023, 10, 2),
    weeks: int = 13,
) -> DataFrame:
    """Return each branch's daily `forecast` and actual `n_loans`, starting on `first`.

    Only loans dated before `first` are used for training.
    """
    libraries, loans = read_tables(spark, source, "libraries", "loans")
    last = first + timedelta(weeks=weeks, days=-1)
    daily_loans = materialize(
        loans.filter(col("loan_date") <= lit(last))
        .groupBy("library_id", col("loan_date").alias("calendar_date"))
        .agg(count("*").alias("n_loans"))
        .join(libraries, "library_id", "semi")
    )
    history = daily_loans.filter(col("calendar_date") < lit(first))
    network = _NetworkDailyLoans(
        dict(history.groupBy("calendar_date").sum("n_loans").collect()), first
    )

    weekday = F.weekday("calendar_date").alias("weekday")
    recent_counts = (
        history.filter(col("calendar_date") >= lit(first - _YEAR))
        .groupBy("library_id", weekday)
        .agg(F.sum("n_loans").alias("n"))
    )
    branch_total = F.sum(or_zero("n")).over(Window.partitionBy("library_id"))
    prior_share = get(lit(network.weekday_factors()), col("weekday")) / 7
    share = (or_zero("n") + _PRIOR_BRANCH_LOANS * prior_share) / (
        branch_total + _PRIOR_BRANCH_LOANS
    )
    levels = (
        libraries.select(
            "library_id", explode(sequence(lit(0), lit(6))).alias("weekday")
        )
        .join(recent_counts, ["library_id", "weekday"], "left")
        .select(
            "library_id",
            "weekday",
            (branch_total * share / network.recent_weeks()).alias("level"),
        )
    )
    seasonal_factor = get(lit(network.month_factors()), month("calendar_date") - 1)
    return (
        libraries.select(
            "library_id", explode_days(lit(first), lit(last)).alias("calendar_date")
        )
        .withColumn("weekday", weekday)
        .join(levels, ["library_id", "weekday"])
        .join(daily_loans, ["library_id", "calendar_date"], "left")
        .select(
            "library_id",
            "calendar_date",
            or_zero("n_loans").alias("n_loans"),
            (col("level") * seasonal_factor * network.growth()).alias("forecast"),
        )
    )


class _NetworkDailyLoans:
    """Network-wide daily loan counts. Driver memory is bounded by the number of days of history."""

    def __init__(self, loans_by_day: dict[date, int], end: date):
        start = min(loans_by_day, default=end - timedelta(1))
        days = [start + timedelta(n) for n in range((end - start).days)]
        self._loans = {day: loans_by_day.get(day, 0) for day in days}
        self._weights = {day: 0.5 ** ((end - day) / _HALF_LIFE) for day in days}

    def recent_weeks(self) -> float:
        return min(len(self._loans), _YEAR.days) / 7

    def weekday_factors(self) -> list[float]:
        return [
            self._factor([d for d in self._loans if d.weekday() == n]) for n in range(7)
        ]

    def month_factors(self) -> list[float]:
        return [
            self._factor([d for d in self._loans if d.month == n]) for n in range(1, 13)
        ]

    def growth(self) -> float:
        """Return the year-over-year growth factor, or 1 with less than two full years of history."""
        counts = list(self._loans.values())
        year_days = _YEAR.days
        if len(counts) < 2 * year_days:
            return 1.0
        latest_total = sum(counts[-year_days:])
        previous_total = sum(counts[-2 * year_days : -year_days])
        return (latest_total + _PRIOR_BRANCH_LOANS) / (
            previous_total + _PRIOR_BRANCH_LOANS
        )

    def _factor(self, days: list[date]) -> float:
        actual, weight = self._weighted_totals(days)
        total_loans, total_weight = self._weighted_totals(self._loans)
        expected = total_loans * weight / total_weight
        return (actual + _PRIOR_NETWORK_LOANS) / (expected + _PRIOR_NETWORK_LOANS)

    def _weighted_totals(self, days: Collection[date]) -> tuple[float, float]:
        weights = [self._weights[day] for day in days]
        return sum(w * self._loans[day] for w, day in zip(weights, days)), sum(weights)
