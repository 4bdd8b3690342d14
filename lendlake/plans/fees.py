"""Reports on borrower fees. Standard and overdue fees are defined in `operators.fees`."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, greatest, least

from lendlake.functions.dates import explode_months, month_label
from lendlake.functions.loans import is_open, is_overdue
from lendlake.functions.numbers import format_euros, cents_to_euros, or_zero
from lendlake.functions.tariff import cents_between, weekend_days_between
from lendlake.operators.fees import (
    last_charged_day,
    with_branch_tariff,
    with_overdue_fee,
    with_standard_fee,
)
from lendlake.policy import DEFAULT_AS_OF, NOTHING_OWED, ZERO_FEE
from lendlake.sources.tables import Source, read_tables


def loan_fees(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute the standard fee of every loan, open or returned, from its loan date to `as_of`."""
    loans, copies, books = read_tables(spark, source, "loans", "copies", "books")
    loans_with_fees = with_standard_fee(loans, copies, books, as_of)
    return loans_with_fees.select("loan_id", cents_to_euros(col("cents")).alias("fee"))


def user_fee_status(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Sum each borrower's standard fees on open loans, formatted like `4.30e` (`0.0e` if zero)."""
    users, loans, copies, books = read_tables(
        spark, source, "users", "loans", "copies", "books"
    )
    totals = (
        with_standard_fee(loans.filter(is_open()), copies, books, as_of)
        .groupBy("user_id")
        .agg(F.sum("cents").alias("cents"))
    )
    status = format_euros(cents_to_euros(or_zero("cents")), if_zero=ZERO_FEE).alias(
        "fee_status"
    )
    return users.join(totals, "user_id", "left").select(
        "user_id", "name", "surname", status
    )


def monthly_fee_statement(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Break down each chargeable open loan's standard fee by calendar month for reconciliation."""
    loans, copies, books = read_tables(spark, source, "loans", "copies", "books")
    first_day = col("first")
    last_day = col("last")
    return (
        with_branch_tariff(loans.filter(is_open()), copies, books)
        .dropna(subset="school_reading")
        .withColumn("month", explode_months(col("loan_date"), last_charged_day(as_of)))
        .withColumn("first", greatest("month", "loan_date"))
        .withColumn("last", least(F.last_day("month"), last_charged_day(as_of)))
        .select(
            "loan_id",
            month_label("month").alias("fee_month"),
            "user_id",
            (datediff(last_day, first_day) + 1).alias("n_days"),
            weekend_days_between(first_day, last_day).alias("n_weekend_days"),
            cents_to_euros(
                cents_between(first_day, last_day, col("school_reading"))
            ).alias("fee"),
        )
    )


def overdue_fees(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute the overdue fee of each loan kept past its due date, up to its return or `as_of`."""
    tables = read_tables(spark, source, "loans", "loans_copies", "copies", "books")
    return with_overdue_fee(*tables, as_of).select(
        "loan_id", "days_overdue", "n_copies", cents_to_euros(col("cents")).alias("fee")
    )


def user_overdue_balance(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Sum each borrower's overdue fees on open loans, with status `ČISTO` for a zero balance."""
    users, loans, links, copies, books = read_tables(
        spark, source, "users", "loans", "loans_copies", "copies", "books"
    )
    totals = (
        with_overdue_fee(loans.filter(is_overdue(as_of)), links, copies, books, as_of)
        .groupBy("user_id")
        .agg(count("*").alias("n_loans"), F.sum("cents").alias("cents"))
    )
    balance = cents_to_euros(or_zero("cents"))
    return users.join(totals, "user_id", "left").select(
        "user_id",
        or_zero("n_loans").alias("n_overdue_loans"),
        balance.alias("balance"),
        format_euros(balance, if_zero=NOTHING_OWED).alias("fee_status"),
    )
