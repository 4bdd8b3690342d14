"""Read-only reports that evaluate the loan rules against the stored loan history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, lit, when

from lendlake.operators.joins import skew_join
from lendlake.operators.lending import copies_with_books
from lendlake.operators.loan_dates import (
    clear_returns_after_loan_date,
    fill_due_dates,
    should_clear_returned_date,
)
from lendlake.operators.sizing import group_in_tasks, in_tasks
from lendlake.policy import DEFAULT_AS_OF, LOAN_TERM_DAYS
from lendlake.sources.tables import Source, read_table, read_tables


def normalize_returned_date(spark: SparkSession, source: Source) -> DataFrame:
    """Return all loans, nulling return dates after the loan date; `erased` flags reopened loans."""
    loans = read_table(spark, source, "loans")
    return clear_returns_after_loan_date(
        loans.withColumn("erased", should_clear_returned_date())
    )


def default_due_date(
    spark: SparkSession, source: Source, term_days: int = LOAN_TERM_DAYS
) -> DataFrame:
    """Return all loans, filling null due dates from the loan term; `defaulted` flags those rows."""
    loans = read_table(spark, source, "loans")
    return fill_due_dates(
        loans.withColumn("defaulted", col("due_date").isNull()), term_days
    )


def loan_rule_audit(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Audit stored loans for inconsistencies and rule violations, one row per loan and finding."""
    loans, links, copies, books = read_tables(
        spark, source, "loans", "loans_copies", "copies", "books"
    )
    n_links = links.count()
    link_stats = (
        group_in_tasks(links.dropna(), n_links, "loan_id", "copy_id")
        .count()
        .join(copies_with_books(copies, books), "copy_id", "left")
        .transform(in_tasks, n_links, "loan_id")
        .groupBy("loan_id")
        .agg(
            F.max("count").alias("most_repeats"),
            F.max("release_date").alias("latest_release"),
        )
    )
    loan_date = col("loan_date")
    checks = {
        "returned_before_loan": col("returned_date") < loan_date,
        "due_before_loan": col("due_date") < loan_date,
        "no_due_date": col("due_date").isNull(),
        "future_loan": loan_date > lit(as_of),
        "no_copies": col("most_repeats").isNull(),
        "repeated_link": col("most_repeats") > 1,
        "before_release": col("latest_release") > loan_date,
    }
    findings = array([when(condition, name) for name, condition in checks.items()])
    return (
        loans.join(link_stats, "loan_id", "left")
        .select("loan_id", explode(findings).alias("finding"))
        .dropna()
        .union(
            _subsequent_same_day_loans(loans).select(
                "loan_id", lit("second_loan_that_day")
            )
        )
    )


def _subsequent_same_day_loans(loans: DataFrame) -> DataFrame:
    """Return loans whose borrower has another loan with a lower id on the same date."""
    group_keys = ["user_id", "loan_date"]
    multi_loan_days = (
        group_in_tasks(loans, loans.count(), *group_keys)
        .agg(F.min("loan_id").alias("first_loan_id"), count("*").alias("n_loans"))
        .filter(col("n_loans") > 1)
    )
    same_day_loans = skew_join(loans, multi_loan_days, group_keys)
    return same_day_loans.filter(col("first_loan_id") < col("loan_id"))
