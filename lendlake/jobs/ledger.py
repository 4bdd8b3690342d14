"""The nightly ledger of standard fees."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    date_sub,
    greatest,
    lead,
    lit,
    stack,
)

from lendlake.functions.dates import explode_days
from lendlake.functions.loans import is_open
from lendlake.functions.numbers import cents_to_euros, or_zero
from lendlake.functions.tariff import cumulative_cents_before, daily_cents
from lendlake.operators.fees import with_branch_tariff
from lendlake.policy import DEFAULT_AS_OF
from lendlake.sources.scratch import scratch_scope
from lendlake.sources.snapshot import Snapshot
from lendlake.sources.tables import Source, read_tables

LEDGER = "fee_ledger"

# Sums of cumulative tariff values can overflow 64 bits, although their differences do not.
_WIDE_DECIMAL = "decimal(20,0)"


def daily_fee_ledger(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    first: date = DEFAULT_AS_OF.replace(day=1),
    last: date = DEFAULT_AS_OF,
    rebook: bool = False,
) -> DataFrame:
    """Write each branch's accrued and outstanding fees for a date range, partitioned by day.

    Dates already in the ledger are skipped, or overwritten if `rebook` is set. Returns the ledger
    rows for the whole range.
    """
    if first > last:
        raise ValueError(f"the range from {first} to {last} is empty")
    snapshot = Snapshot.for_output(spark, target)
    dates = [str(first + timedelta(n)) for n in range((last - first).days + 1)]
    booked_dates = set(snapshot.progress.get("booked_dates", ()))
    pending_dates = [day for day in dates if rebook or day not in booked_dates]
    if pending_dates:
        tables = read_tables(spark, source, "loans", "copies", "books")
        date_range = date.fromisoformat(pending_dates[0]), date.fromisoformat(
            pending_dates[-1]
        )
        day = col("ledger_date").cast("string")
        with scratch_scope(spark):
            entries = ledger_entries(*tables, *date_range).filter(
                day.isin(pending_dates)
            )
            snapshot.replace(
                LEDGER, entries, by=day.alias("day"), partitions=pending_dates
            )
        snapshot.publish(booked_dates=sorted(booked_dates.union(pending_dates)))
    return snapshot.read(LEDGER, dates)


def ledger_entries(
    loans: DataFrame, copies: DataFrame, books: DataFrame, first: date, last: date
) -> DataFrame:
    """Return the loan count, daily fees and outstanding fees per date and branch with open loans.

    Outstanding fees are the loan count times the cumulative tariff, minus the sum of the cumulative
    tariffs at each loan's start. The count and the sum change only when loans start or end, so a
    single scan of `loans` covers any number of dates.
    """
    loan_intervals = (
        loans.filter(col("loan_date") <= lit(last))
        .filter(is_open() | (col("returned_date") > lit(first)))
        .filter(is_open() | (col("returned_date") > col("loan_date")))
        .groupBy("library_id", "loan_date", "returned_date")
        .count()
    )
    n_loans, day, school_reading = map(
        col, ("n_loans", "ledger_date", "school_reading")
    )
    end_of_day_cents = n_loans.cast(_WIDE_DECIMAL) * cumulative_cents_before(
        date_add(day, 1), school_reading
    )
    return _daily_balances(
        with_branch_tariff(loan_intervals, copies, books), first, last
    ).select(
        "ledger_date",
        "library_id",
        "n_loans",
        cents_to_euros(or_zero(n_loans * daily_cents(day, school_reading))).alias(
            "accrued"
        ),
        cents_to_euros(or_zero(end_of_day_cents - col("start_readings"))).alias(
            "outstanding"
        ),
    )


def _daily_balances(loan_intervals: DataFrame, first: date, last: date) -> DataFrame:
    """Return running totals per branch and `ledger_date`.

    `n_loans` counts the open loans; `start_readings` sums the cumulative tariff at their start.
    """
    start_date = greatest("loan_date", lit(first))
    loan_count = col("count")
    events = stack(lit(2), start_date, loan_count, "returned_date", -loan_count).alias(
        "day", "change"
    )
    branch_window = Window.partitionBy("library_id").orderBy("day")
    valid_until = coalesce(date_sub(lead("day").over(branch_window), 1), lit(last))
    return (
        loan_intervals.withColumn(
            "reading", cumulative_cents_before(col("loan_date"), col("school_reading"))
        )
        .select("library_id", "school_reading", "reading", events)
        .filter(col("day") <= lit(last))
        .groupBy("library_id", "school_reading", "day")
        .agg(
            F.sum("change").alias("change"),
            F.sum(col("change").cast(_WIDE_DECIMAL) * col("reading")).alias("readings"),
        )
        .select(
            "library_id",
            "school_reading",
            "day",
            valid_until.alias("until"),
            F.sum("change").over(branch_window).alias("n_loans"),
            F.sum("readings").over(branch_window).alias("start_readings"),
        )
        .filter(col("n_loans") > 0)
        .withColumn("ledger_date", explode_days(col("day"), col("until")))
    )
