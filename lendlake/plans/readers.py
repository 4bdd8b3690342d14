"""Reports on borrowers."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from lendlake.functions.dates import age_in_years, month_label, month_index, month_start
from lendlake.functions.loans import is_open
from lendlake.functions.text import age_band, gender_label
from lendlake.operators.lending import with_genre
from lendlake.sources.tables import Source, read_table, read_tables


def users_with_open_loans(spark: SparkSession, source: Source) -> DataFrame:
    """Return the names of borrowers with an open loan, deduplicated by name and surname."""
    users, loans = read_tables(spark, source, "users", "loans")
    borrower_ids = loans.filter(is_open()).select("user_id").distinct()
    return (
        users.join(borrower_ids, "user_id", "semi").select("name", "surname").distinct()
    )


def reader_demographics(spark: SparkSession, source: Source) -> DataFrame:
    """Count loan-copy links and distinct readers by genre, gender and age band on the loan date."""
    users, loans, links, copies, books = read_tables(
        spark, source, "users", "loans", "loans_copies", "copies", "books"
    )
    borrowers = loans.join(users, "user_id").select(
        "loan_id",
        "user_id",
        age_in_years("date_of_birth", "loan_date").alias("age"),
        "gender",
    )
    return (
        with_genre(links, copies, books)
        .join(borrowers, "loan_id")
        .groupBy(
            age_band(col("age")).alias("age_band"),
            gender_label(col("gender")).alias("gender"),
            "genre",
        )
        .agg(count("*").alias("n_links"), count_distinct("user_id").alias("n_readers"))
    )


def cohort_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Compute monthly borrower retention, with cohorts defined by the month of the first loan."""
    months_since = month_index("month") - month_index("cohort")
    return (
        read_table(spark, source, "loans")
        .dropna(subset="user_id")
        .select("user_id", month_start("loan_date").alias("month"))
        .distinct()
        .withColumn("cohort", F.min("month").over(Window.partitionBy("user_id")))
        .groupBy("cohort", "month")
        .agg(count("*").alias("n_active"))
        .withColumn("cohort_size", F.max("n_active").over(Window.partitionBy("cohort")))
        .select(
            month_label("cohort").alias("cohort_month"),
            months_since.alias("months_since"),
            "n_active",
            "cohort_size",
            (col("n_active") / col("cohort_size")).alias("retention"),
        )
    )
