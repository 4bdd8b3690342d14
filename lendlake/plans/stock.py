"""Reports on the location and usage of physical copies."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    ceil,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    greatest,
    least,
    lit,
    row_number,
    shiftright,
    stack,
    when,
    xxhash64,
)

from lendlake.functions.loans import end_date, is_loaned_between, is_open
from lendlake.functions.numbers import or_zero
from lendlake.operators.joins import skew_join
from lendlake.operators.lending import copies_on_loan, loans_per_copy, open_links
from lendlake.operators.sizing import in_tasks
from lendlake.policy import BORROWED, DEFAULT_AS_OF, OPEN_LINK_LIMIT
from lendlake.sources.scratch import materialize
from lendlake.sources.tables import Source, read_tables

_HASH_BUCKET_BITS = 12


def copy_period_flags(
    spark: SparkSession,
    source: Source,
    first: date = date(2023, 12, 1),
    last: date = date(2023, 12, 31),
) -> DataFrame:
    """Count each copy's loans that started in a period and flag copies with any as `Posuđeno`."""
    copies, books, links, loans = read_tables(
        spark, source, "copies", "books", "loans_copies", "loans"
    )
    loan_counts = loans_per_copy(links, loans.filter(is_loaned_between(first, last)))
    return (
        copies.join(loan_counts, "copy_id", "left")
        .join(books, "book_id", "left")
        .select(
            "copy_id",
            "title",
            or_zero("n_loans").alias("n_loans"),
            when(col("n_loans") > 0, BORROWED).alias("loan_status"),
        )
    )


def book_availability(spark: SparkSession, source: Source) -> DataFrame:
    """Return total copies, available copies and the next due date per book and branch."""
    copies, links, loans = read_tables(spark, source, "copies", "loans_copies", "loans")
    checked_out = (
        open_links(links, loans)
        .groupBy("copy_id")
        .agg(F.min("due_date").alias("due_date"), count("*").alias("n_open"))
    )
    return (
        copies.dropna(subset=["book_id", "library_id"])
        .join(checked_out, "copy_id", "left")
        .groupBy("book_id", "library_id")
        .agg(
            count("*").alias("n_copies"),
            count_if(col("n_open").isNull()).alias("n_available"),
            F.min("due_date").alias("next_due_date"),
        )
    )


def copy_utilization(
    spark: SparkSession, source: Source, year: int = 2023
) -> DataFrame:
    """Count the days each copy was on loan in a year, including the loan and return dates.

    Days covered by overlapping loans count once. Loans are aggregated to one interval per start
    date before sorting, so each copy's window partition has at most one row per day of the year.
    """
    copies, links, loans = read_tables(spark, source, "copies", "loans_copies", "loans")
    year_start = date(year, 1, 1)
    year_end = date(year, 12, 31)
    intervals = loans.select(
        "loan_id",
        greatest("loan_date", lit(year_start)).alias("start"),
        least(end_date(), lit(year_end)).alias("end"),
    ).filter(col("start") <= col("end"))
    copy_window = Window.partitionBy("copy_id").orderBy("start")
    preceding_window = copy_window.rowsBetween(Window.unboundedPreceding, -1)
    first_new_day = greatest("start", date_add(F.max("end").over(preceding_window), 1))
    usage = (
        skew_join(links.dropna(), intervals, "loan_id")
        .groupBy("copy_id", "start")
        .agg(F.max("end").alias("end"), count_distinct("loan_id").alias("n_loans"))
        .withColumn("new_days", greatest(datediff("end", first_new_day) + 1, lit(0)))
        .groupBy("copy_id")
        .agg(
            F.sum("n_loans").alias("n_loans"),
            F.sum("new_days").cast("int").alias("days_out"),
        )
    )
    return copies.join(usage, "copy_id", "left").select(
        "copy_id",
        or_zero("n_loans").alias("n_loans"),
        or_zero("days_out").alias("days_out"),
        (or_zero("days_out") / ((year_end - year_start).days + 1)).alias("utilization"),
    )


def copy_double_lending(
    spark: SparkSession, source: Source, limit: int = OPEN_LINK_LIMIT
) -> DataFrame:
    """Return copies with concurrent loans, their peak loan count and the date it first occurred.

    A loan that starts on another loan's return date does not overlap it. Loan and return events
    are summed per copy and day before the running total, so each copy's window partition has at
    most one row per day.
    """
    links, loans = read_tables(spark, source, "loans_copies", "loans")
    eligible_loans = loans.filter(is_open() | (col("returned_date") > col("loan_date")))
    events = stack(lit(2), "loan_date", lit(1), "returned_date", lit(-1))
    copy_window = Window.partitionBy("copy_id")
    n_links = links.count()
    return (
        in_tasks(links.dropna(), n_links, "loan_id")
        .distinct()
        .join(eligible_loans, "loan_id")
        .select("copy_id", events.alias("day", "change"))
        .dropna()
        .transform(in_tasks, 2 * n_links, "copy_id", "day")
        .groupBy("copy_id", "day")
        .agg(F.sum("change").alias("change"))
        .transform(in_tasks, 2 * n_links, "copy_id")
        .withColumn("held", F.sum("change").over(copy_window.orderBy("day")))
        .filter(col("held") >= 2)
        .withColumn("peak_loans", F.max("held").over(copy_window))
        .filter(col("held") == col("peak_loans"))
        .groupBy("copy_id", "peak_loans")
        .agg(F.min("day").alias("first_peak_date"))
        .withColumn("over_limit", col("peak_loans") > limit)
    )


def idle_copies(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF, years: int = 2
) -> DataFrame:
    """Return withdrawal candidates: available copies not lent in the last `years` years.

    `n_other_copies` is the number of other copies of the same book at the same branch.
    """
    copies, links, loans = read_tables(spark, source, "copies", "loans_copies", "loans")
    is_open_or_recent = is_open() | (
        col("loan_date") >= add_months(lit(as_of), -12 * years)
    )
    history = (
        links.join(
            loans.select("loan_id", "loan_date", is_open_or_recent.alias("active")),
            "loan_id",
        )
        .groupBy("copy_id")
        .agg(
            F.max("loan_date").alias("last_loan_date"), F.max("active").alias("active")
        )
    )
    join_keys = ["book_id", "library_id"]
    other_copy_counts = copies.groupBy(join_keys).agg(
        (count("*") - 1).alias("n_other_copies")
    )
    idle = copies.join(history, "copy_id", "left").filter(
        ~col("active").eqNullSafe(True)
    )
    return skew_join(idle, other_copy_counts, join_keys, "left").select(
        "copy_id", *join_keys, "last_loan_date", "n_other_copies"
    )


def stocktake_sample(
    spark: SparkSession, source: Source, one_in: int = 50, seed: int = 0
) -> DataFrame:
    """Randomly sample exactly one in `one_in` of each branch's available copies, rounded up.

    Copies are ranked by a hash of the seed and copy id, and the lowest hashes are selected, so the
    sample is reproducible. Rows are counted per hash bucket first, and only the buckets that
    contribute to the sample are sorted, each in its own window partition.
    """
    copies, links, loans = read_tables(spark, source, "copies", "loans_copies", "loans")
    available_copies = (
        copies.dropna(subset="library_id")
        .join(copies_on_loan(links, loans), "copy_id", "anti")
        .select("copy_id", "library_id")
        .transform(materialize)
        .withColumn("ticket", xxhash64(lit(seed), "copy_id"))
        .withColumn("bucket", shiftright("ticket", 64 - _HASH_BUCKET_BITS))
    )
    branch_window = Window.partitionBy("library_id")
    bucket_keys = ["library_id", "bucket"]
    sample_size = ceil(col("n_shelved") / one_in)
    sampled_buckets = (
        available_copies.groupBy(bucket_keys)
        .count()
        .withColumn(
            "ahead", F.sum("count").over(branch_window.orderBy("bucket")) - col("count")
        )
        .withColumn("n_shelved", F.sum("count").over(branch_window))
        .filter(col("ahead") < sample_size)
    )
    rank_in_bucket = row_number().over(
        Window.partitionBy(bucket_keys).orderBy("ticket", "copy_id")
    )
    return (
        available_copies.join(sampled_buckets, bucket_keys)
        .withColumn("place", col("ahead") + rank_in_bucket)
        .filter(col("place") <= sample_size)
        .select("copy_id", "library_id", "n_shelved")
    )
