"""Listings of loans."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    date_add,
    datediff,
    greatest,
    least,
    lit,
    when,
)

from lendlake.functions.dates import explode_days, iso_weekday
from lendlake.functions.loans import is_loaned_between, is_open, is_overdue
from lendlake.functions.numbers import cents_to_euros, round_two_decimals
from lendlake.functions.tariff import daily_cents
from lendlake.operators.fees import last_charged_day, with_branch_tariff
from lendlake.operators.joins import skew_join
from lendlake.operators.lending import copies_with_books, open_links
from lendlake.policy import (
    DEFAULT_AS_OF,
    EXTENSION_HORIZON_DAYS,
    PROFESSIONAL,
    SCHOOL_READING,
    SCIENCE,
)
from lendlake.sources.desk import CHECKOUT, filter_by_kind, deduplicate_requests
from lendlake.sources.tables import Source, read_table, read_tables


def loans_still_out(spark: SparkSession, source: Source) -> DataFrame:
    """Return the open loans, flagging whether each has a due date for follow-up."""
    loans = read_table(spark, source, "loans").filter(is_open()).drop("returned_date")
    return loans.withColumn("has_due_date", col("due_date").isNotNull())


def late_loans(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the loans that were returned after their due date or are overdue on `as_of`."""
    is_returned_late = col("returned_date") > col("due_date")
    return read_table(spark, source, "loans").filter(
        is_returned_late | is_overdue(as_of)
    )


def loans_in_period(
    spark: SparkSession,
    source: Source,
    first: date = date(2023, 12, 1),
    last: date = date(2023, 12, 31),
) -> DataFrame:
    """Return the loans with a loan date between `first` and `last`, inclusive."""
    return read_table(spark, source, "loans").filter(is_loaned_between(first, last))


def loans_due_today(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the open loans due on `as_of`."""
    due = read_table(spark, source, "loans").filter(
        is_open() & (col("due_date") == lit(as_of))
    )
    return due.drop("returned_date")


def loan_states(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Classify each loan as `overdue`, `out`, `returned_late` or `returned`."""
    state = (
        when(is_overdue(as_of), "overdue")
        .when(is_open(), "out")
        .when(col("returned_date") > col("due_date"), "returned_late")
        .otherwise("returned")
    )
    return read_table(spark, source, "loans").select("loan_id", state.alias("state"))


def borrowing_history(spark: SparkSession, source: Source) -> DataFrame:
    """Return the borrower, title and loan date for each loan-copy link.

    Links with no matching loan, user, copy or book are excluded.
    """
    users, loans, links, copies, books = read_tables(
        spark, source, "users", "loans", "loans_copies", "copies", "books"
    )
    return (
        links.join(loans.join(users, "user_id"), "loan_id")
        .join(copies_with_books(copies, books), "copy_id")
        .select("loan_id", "loan_date", "user_id", "surname", "copy_id", "title")
    )


def study_books_out(
    spark: SparkSession,
    source: Source,
    genres: Sequence[str] = (SCHOOL_READING, SCIENCE, PROFESSIONAL),
) -> DataFrame:
    """Return the open loan-copy links for books in `genres`, so they can be recalled for exams."""
    links, loans, copies, books = read_tables(
        spark, source, "loans_copies", "loans", "copies", "books"
    )
    genre_copies = copies_with_books(
        copies, books.filter(col("book_type").isin(*genres))
    )
    return (
        open_links(links, loans)
        .join(genre_copies, "copy_id")
        .select("loan_id", "copy_id", "title", "book_type", "due_date")
    )


def latest_loans(spark: SparkSession, source: Source) -> DataFrame:
    """Return all of each borrower's loans from their most recent loan date."""
    loans = read_table(spark, source, "loans")
    latest = loans.groupBy("user_id").agg(F.max("loan_date").alias("loan_date"))
    return skew_join(loans, latest, latest.columns).select(
        "user_id", "loan_date", "loan_id"
    )


def same_day_loans(spark: SparkSession, source: Source) -> DataFrame:
    """Count the borrower's existing loans made on the date of each checkout request.

    `loan_id` is set only when exactly one loan matches.
    """
    requests, loans = read_tables(spark, source, "desk_requests", "loans")
    checkouts = deduplicate_requests(
        filter_by_kind(requests, CHECKOUT).select("seq", "user_id", "requested_at")
    )
    checkouts = checkouts.withColumn("loan_date", col("requested_at").cast("date"))
    daily_counts = (
        loans.filter(col("loan_date") >= checkouts.agg(F.min("loan_date")).scalar())
        .groupBy("user_id", "loan_date")
        .agg(count("*").alias("n_loans"), F.min("loan_id").alias("loan_id"))
        .withColumn("loan_id", when(col("n_loans") == 1, col("loan_id")))
    )
    joined = skew_join(checkouts, daily_counts, ["user_id", "loan_date"], "left")
    return joined.select("seq", "user_id", "n_loans", "loan_id").fillna({"n_loans": 0})


def renewal_offers(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute the renewed due date for each open loan with a positive term.

    The due date is extended by one term, capped at `EXTENSION_HORIZON_DAYS` after `as_of`. A loan
    that is already due after the cap keeps its due date.
    """
    term_days = datediff("due_date", "loan_date")
    cap = date_add(lit(as_of), EXTENSION_HORIZON_DAYS)
    renewed_due_date = greatest("due_date", least(date_add("due_date", term_days), cap))
    renewable = read_table(spark, source, "loans").filter(is_open() & (term_days > 0))
    return renewable.select(
        "loan_id", "due_date", renewed_due_date.alias("renewed_due_date")
    )


def open_loan_ages(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return each open loan's age in days, or 0 if its loan date is after `as_of`."""
    days_out = greatest(datediff(lit(as_of), "loan_date"), lit(0))
    open_loans = read_table(spark, source, "loans").filter(is_open())
    return open_loans.select("loan_id", days_out.alias("days_out"))


def loans_by_month(spark: SparkSession, source: Source) -> DataFrame:
    """Count loans per branch and month of the year (1 to 12) to show seasonality."""
    loans = read_table(spark, source, "loans")
    month = F.month("loan_date").alias("month")
    return loans.groupBy("library_id", month).agg(count("*").alias("n_loans"))


def loans_by_weekday(spark: SparkSession, source: Source) -> DataFrame:
    """Count loans per branch and ISO weekday (1 = Monday, 7 = Sunday) to show peak days."""
    loans = read_table(spark, source, "loans")
    weekday = iso_weekday("loan_date").alias("weekday")
    return loans.groupBy("library_id", weekday).agg(count("*").alias("n_loans"))


def days_lost_to_lateness(spark: SparkSession, source: Source) -> DataFrame:
    """Return the total days late for each branch with late returns."""
    days_late = datediff("returned_date", "due_date")
    late_returns = read_table(spark, source, "loans").filter(days_late > 0)
    return late_returns.groupBy("library_id").agg(F.sum(days_late).alias("days_late"))


def mean_loan_length(spark: SparkSession, source: Source) -> DataFrame:
    """Return each branch's mean days from loan to return, rounded half up to two decimals."""
    loan_days = datediff("returned_date", "loan_date")
    returned = read_table(spark, source, "loans").filter(loan_days >= 0)
    return returned.groupBy("library_id").agg(
        round_two_decimals(avg(loan_days)).alias("mean_days")
    )


def daily_charges(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the standard rate for each day of every chargeable open loan, from its loan date."""
    loans, copies, books = read_tables(spark, source, "loans", "copies", "books")
    rate = cents_to_euros(daily_cents(col("day"), col("school_reading")))
    return (
        with_branch_tariff(loans.filter(is_open()), copies, books)
        .dropna(subset="school_reading")
        .withColumn("day", explode_days(col("loan_date"), last_charged_day(as_of)))
        .select("loan_id", "day", rate.alias("rate"))
    )
