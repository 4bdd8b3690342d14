"""Reports on branches and their lending over time."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    explode,
    greatest,
    lag,
    least,
    lit,
    product,
    stack,
    struct,
    try_divide,
    when,
)

from lendlake.functions.dates import (
    SECONDS_PER_DAY,
    explode_days,
    explode_months,
    month_label,
    month_start,
    seconds_of_day,
)
from lendlake.functions.loans import end_date, is_loaned_between, is_open, is_overdue
from lendlake.functions.numbers import or_zero
from lendlake.functions.text import band_label
from lendlake.operators.lending import with_genre
from lendlake.operators.sizing import in_tasks
from lendlake.policy import DEFAULT_AS_OF
from lendlake.sources.tables import Source, read_table, read_tables

# Aging buckets, in days overdue, used to organise follow-up.
OVERDUE_BANDS = ((1, 7), (8, 30), (31, 90), (91, 365), (366, None))
TOP_LIBRARIES = 3


def top_libraries_by_copies(
    spark: SparkSession, source: Source, k: int = TOP_LIBRARIES
) -> DataFrame:
    """Return the top `k` branches by number of copies owned, in descending order."""
    libraries, copies = read_tables(spark, source, "libraries", "copies")
    return largest_libraries(_count_per_branch(copies, "n_copies"), libraries, k)


def largest_libraries(
    copy_counts: DataFrame, libraries: DataFrame, k: int = TOP_LIBRARIES
) -> DataFrame:
    """Return the `k` branches in `libraries` with the highest `n_copies`."""
    branch_counts = libraries.join(copy_counts, "library_id").select(
        "library_id", "name", "n_copies"
    )
    return branch_counts.orderBy(desc("n_copies"), "library_id").limit(k)


def overdue_aging(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Count overdue loans and distinct borrowers by branch and aging bucket."""
    days_overdue = datediff(lit(as_of), "due_date")
    return (
        read_table(spark, source, "loans")
        .filter(is_overdue(as_of))
        .groupBy("library_id", band_label(days_overdue, OVERDUE_BANDS).alias("bucket"))
        .agg(
            count("*").alias("n_loans"),
            count_distinct("user_id").alias("n_users"),
            F.max(days_overdue).alias("max_days"),
        )
    )


def circulation_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Compute exact link, loan and reader counts by branch, genre and month, with all subtotals.

    `total_level` is a bitmask of the rolled-up dimensions: 4 for branch, 2 for genre, 1 for month.

    A loan has one branch, month and reader but may have several genres, so genres are rolled up per
    loan first. Loan counts are then additive and only readers need a distinct count. For that, rows
    are shuffled by reader once and exploded into the subtotal levels only after the shuffle.
    """
    loans, links, copies, books = read_tables(
        spark, source, "loans", "loans_copies", "copies", "books"
    )
    n_links, levels = links.count(), [0, 1, 4, 5]
    per_loan = (
        in_tasks(with_genre(links, copies, books), 2 * n_links, "loan_id")
        .withColumn("genre", explode(array("genre", lit(None))))
        .groupBy("loan_id", "genre")
        .agg(count("*").alias("n_links"))
        .join(loans.withColumn("month", month_start("loan_date")), "loan_id")
        .withColumn("reader_or_loan", coalesce("user_id", "loan_id"))
    )
    level = col("level")
    group_keys = ["level", "library_id", "genre", "month"]
    totals = (
        in_tasks(per_loan, len(levels) * n_links, "reader_or_loan")
        .withColumn("level", explode(lit(levels)))
        .withColumn("library_id", when(level < 4, col("library_id")))
        .withColumn("month", when(level % 2 == 0, col("month")))
        .groupBy(*group_keys, "reader_or_loan")
        .agg(
            F.sum("n_links").alias("n_links"),
            count("*").alias("n_loans"),
            F.max("user_id").alias("user_id"),
        )
        .groupBy(group_keys)
        .agg(
            F.sum("n_links").alias("n_links"),
            F.sum("n_loans").alias("n_loans"),
            count("user_id").alias("n_readers"),
        )
    )
    return totals.select(
        (col("level") + col("genre").isNull().cast("int") * 2).alias("total_level"),
        "library_id",
        "genre",
        month_label("month").alias("loan_month"),
        "n_links",
        "n_loans",
        "n_readers",
    )


def daily_open_loans(
    spark: SparkSession,
    source: Source,
    first_day: date = date(2019, 1, 1),
    last_day: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Count the loans started, ended and still open for each branch and day."""
    libraries, loans = read_tables(spark, source, "libraries", "loans")
    events = stack(lit(2), "loan_date", lit(True), end_date(), lit(False))
    # Events before the period are aggregated into its first day as an opening balance.
    in_period = col("day") >= lit(first_day)
    daily_counts = (
        loans.select("library_id", events.alias("day", "begins"))
        .filter(col("day") <= lit(last_day))
        .groupBy("library_id", greatest("day", lit(first_day)).alias("calendar_date"))
        .agg(
            count_if(in_period & col("begins")).alias("n_lent"),
            count_if(in_period & ~col("begins")).alias("n_returned"),
            F.sum(when(col("begins"), 1).otherwise(-1)).alias("change"),
        )
    )
    cumulative_window = Window.partitionBy("library_id").orderBy("calendar_date")
    return (
        libraries.select(
            "library_id",
            explode_days(lit(first_day), lit(last_day)).alias("calendar_date"),
        )
        .join(daily_counts, ["library_id", "calendar_date"], "left")
        .select(
            "library_id",
            "calendar_date",
            or_zero("n_lent").alias("n_lent"),
            or_zero("n_returned").alias("n_returned"),
            F.sum(or_zero("change")).over(cumulative_window).alias("n_out"),
        )
    )


def monthly_loan_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Count loans per branch and month, with year-over-year growth and a rolling 12-month total."""
    libraries, loans = read_tables(spark, source, "libraries", "loans")
    date_range = loans.agg(
        struct(F.min("loan_date").alias("first"), F.max("loan_date").alias("last"))
    )
    monthly_counts = loans.groupBy(
        "library_id", month_start("loan_date").alias("month")
    ).count()
    month_window = Window.partitionBy("library_id").orderBy("month")
    n_loans = or_zero("count")
    n_prior_year = lag(n_loans, 12).over(month_window)
    return (
        libraries.withColumn("span", date_range.scalar())
        .select(
            "library_id",
            explode_months(col("span.first"), col("span.last")).alias("month"),
        )
        .join(monthly_counts, ["library_id", "month"], "left")
        .select(
            "library_id",
            month_label("month").alias("loan_month"),
            n_loans.alias("n_loans"),
            n_prior_year.alias("n_year_before"),
            try_divide(n_loans - n_prior_year, n_prior_year).alias("growth"),
            F.sum(n_loans)
            .over(month_window.rowsBetween(-11, 0))
            .alias("n_last_12_months"),
        )
    )


def return_curve(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Estimate the share of each branch's loans still open after each number of days.

    Uses the Kaplan-Meier estimator: loans not returned by `as_of` are right-censored at that date.
    Loans dated after `as_of`, or returned before their loan date, are excluded.
    """
    is_returned = coalesce(col("returned_date") <= lit(as_of), lit(False))
    duration_days = datediff(least("returned_date", lit(as_of)), "loan_date")
    branch_window = Window.partitionBy("library_id")
    survival_rate = 1 - col("n_returned") / col("n_at_risk")
    return (
        read_table(spark, source, "loans")
        .filter(col("loan_date") <= lit(as_of))
        .filter(is_open() | (col("returned_date") >= col("loan_date")))
        .groupBy("library_id", duration_days.alias("days_out"))
        .agg(count("*").alias("n"), count_if(is_returned).alias("n_returned"))
        .withColumn(
            "n_at_risk", F.sum("n").over(branch_window.orderBy(desc("days_out")))
        )
        .filter(col("n_returned") > 0)
        .withColumn(
            "still_out", product(survival_rate).over(branch_window.orderBy("days_out"))
        )
        .select("library_id", "days_out", "n_at_risk", "n_returned", "still_out")
    )


def branch_flows(spark: SparkSession, source: Source) -> DataFrame:
    """Count how often each branch lent another branch's copies, with the net flow for each pair."""
    loans, links, copies = read_tables(spark, source, "loans", "loans_copies", "copies")
    owner_col = "owner_library_id"
    lender_col = "lender_library_id"
    pair_window = Window.partitionBy(
        least(owner_col, lender_col), greatest(owner_col, lender_col)
    )
    return (
        links.join(
            loans.select("loan_id", col("library_id").alias(lender_col)), "loan_id"
        )
        .groupBy("copy_id", lender_col)
        .count()
        .join(copies.select("copy_id", col("library_id").alias(owner_col)), "copy_id")
        .filter(col(owner_col) != col(lender_col))
        .groupBy(owner_col, lender_col)
        .agg(F.sum("count").alias("n_links"), count("*").alias("n_copies"))
        .withColumn(
            "net_links", 2 * col("n_links") - F.sum("n_links").over(pair_window)
        )
    )


def staff_workload(spark: SparkSession, source: Source, year: int = 2023) -> DataFrame:
    """Compare each branch's loan count in `year` with its staff, inventory and opening hours.

    A closing hour at or before the opening hour is treated as falling on the next day.
    """
    libraries, employees, copies, loans = read_tables(
        spark, source, "libraries", "employees", "copies", "loans"
    )
    first_day = date(year, 1, 1)
    last_day = date(year, 12, 31)
    dfs_by_metric = {
        "n_employees": employees,
        "n_copies": copies,
        "n_loans": loans.filter(is_loaned_between(first_day, last_day)),
    }
    for metric, df in dfs_by_metric.items():
        libraries = libraries.join(_count_per_branch(df, metric), "library_id", "left")
    diff_seconds = seconds_of_day(col("closing_hour")) - seconds_of_day(
        col("opening_hour")
    )
    open_seconds = when(diff_seconds > 0, diff_seconds).otherwise(
        diff_seconds + SECONDS_PER_DAY
    )
    hours_per_year = open_seconds * ((last_day - first_day).days + 1) / 3600
    return libraries.select(
        "library_id",
        *(or_zero(metric).alias(metric) for metric in dfs_by_metric),
        open_seconds.alias("open_seconds"),
        (or_zero("n_loans") / col("n_employees")).alias("loans_per_employee"),
        (or_zero("n_loans") / hours_per_year).alias("loans_per_open_hour"),
    )


def _count_per_branch(df: DataFrame, count_col: str) -> DataFrame:
    return df.groupBy("library_id").agg(count("*").alias(count_col))
