"""Low-cost dashboard metrics. Each keeps a bounded summary per group instead of the raw rows."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, when, year

from lendlake.functions.sketches import estimate_distinct_count, build_sketch
from lendlake.operators.lending import (
    links_with_book_id,
    links_per_book,
    registered_links,
)
from lendlake.sources.scratch import materialize
from lendlake.sources.tables import Source, read_table, read_tables

PERCENTILES = (50, 90, 99)


def approx_readers_per_title(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the number of distinct registered borrowers per title, omitting titles with none."""
    books, copies, links, loans, users = read_tables(
        spark, source, "books", "copies", "loans_copies", "loans", "users"
    )
    return (
        links_with_book_id(registered_links(links, loans, users), copies)
        .groupBy("book_id")
        .agg(build_sketch("user_id").alias("readers"))
        .join(books, "book_id")
        .groupBy("title")
        .agg(estimate_distinct_count("readers").alias("approx_readers"))
    )


def approx_loan_length_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the median, 90th and 99th percentiles of days until return, per branch and year.

    Durations are whole days, so a histogram is as compact as a quantile sketch and is exact.
    """
    window = Window.partitionBy("library_id", "loan_year")
    percentiles = [
        F.min(when(col("so_far") * 100 >= col("n_loans") * p, col("days"))).alias(
            f"p{p}"
        )
        for p in PERCENTILES
    ]
    return (
        read_table(spark, source, "loans")
        .filter(col("returned_date") >= col("loan_date"))
        .groupBy(
            "library_id",
            year("loan_date").alias("loan_year"),
            datediff("returned_date", "loan_date").alias("days"),
        )
        .count()
        .withColumn("so_far", F.sum("count").over(window.orderBy("days")))
        .withColumn("n_loans", F.sum("count").over(window))
        .groupBy("library_id", "loan_year", "n_loans")
        .agg(*percentiles)
    )


def approx_popular_books(
    spark: SparkSession, source: Source, one_in: int = 1000
) -> DataFrame:
    """Return the books that account for at least `1 / one_in` of all loan-copy links.

    Links are pre-aggregated per copy before the join to copies. This shuffles less data than
    feeding every link to a frequency sketch, and the counts are exact.
    """
    links, copies = read_tables(spark, source, "loans_copies", "copies")
    counts = materialize(links_per_book(links, copies).select("book_id", "n_links"))
    total = counts.agg(F.sum("n_links")).scalar()
    return counts.filter(col("n_links") * one_in >= total).toDF(
        "book_id", "approx_links"
    )
