"""Listings of branches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, count_distinct, desc

from lendlake.functions.numbers import or_zero, round_two_decimals
from lendlake.functions.text import or_unknown
from lendlake.operators.fees import branch_genres
from lendlake.operators.lending import cross_join_genres
from lendlake.sources.tables import Source, read_table, read_tables


def copies_per_branch(spark: SparkSession, source: Source) -> DataFrame:
    """Count copies per `library_id`, treating null as its own group."""
    copies = read_table(spark, source, "copies")
    return copies.groupBy("library_id").agg(count("*").alias("n_copies"))


def returns_per_branch(spark: SparkSession, source: Source) -> DataFrame:
    """Count returned loans per branch, with 0 for branches that have none."""
    libraries, loans = read_tables(spark, source, "libraries", "loans")
    return_counts = loans.groupBy("library_id").agg(count("returned_date").alias("n"))
    return libraries.join(return_counts, "library_id", "left").select(
        "library_id", "name", or_zero("n").alias("n_returned")
    )


def branch_reach(spark: SparkSession, source: Source) -> DataFrame:
    """Count distinct borrowers and distinct loan dates for each branch with loans."""
    return (
        read_table(spark, source, "loans")
        .groupBy("library_id")
        .agg(
            count_distinct("user_id").alias("n_borrowers"),
            count_distinct("loan_date").alias("n_lending_days"),
        )
    )


def loans_per_borrower(spark: SparkSession, source: Source) -> DataFrame:
    """Return the mean number of loans per borrower at each branch."""
    return (
        read_table(spark, source, "loans")
        .dropna(subset="user_id")
        .groupBy("library_id", "user_id")
        .count()
        .groupBy("library_id")
        .agg(round_two_decimals(avg("count")).alias("mean_loans"))
    )


def branches_by_readership(spark: SparkSession, source: Source) -> DataFrame:
    """Count loans for each branch that has any, sorted by distinct borrowers descending."""
    return (
        read_table(spark, source, "loans")
        .dropna(subset="library_id")
        .groupBy("library_id")
        .agg(
            count("*").alias("n_loans"), count_distinct("user_id").alias("n_borrowers")
        )
        .orderBy(desc("n_borrowers"), "library_id")
        .drop("n_borrowers")
    )


def genre_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Count copies for every branch and genre, including zeros to show collection gaps."""
    libraries, copies, books = read_tables(
        spark, source, "libraries", "copies", "books"
    )
    books = books.withColumn("book_type", or_unknown("book_type"))
    copy_counts = (
        copies.join(books, "book_id").groupBy("library_id", "book_type").count()
    )
    return (
        cross_join_genres(libraries, books)
        .join(copy_counts, ["library_id", "book_type"], "left")
        .select(
            "library_id",
            col("book_type").alias("genre"),
            or_zero("count").alias("n_copies"),
        )
    )


def genre_strengths(spark: SparkSession, source: Source) -> DataFrame:
    """Return the genres each branch holds, sorted by branch and then by copy count descending."""
    libraries, copies, books = read_tables(
        spark, source, "libraries", "copies", "books"
    )
    return (
        copies.join(books, "book_id")
        .groupBy("library_id", or_unknown("book_type").alias("genre"))
        .agg(count("*").alias("n_copies"))
        .join(libraries.select("library_id"), "library_id")
        .orderBy("library_id", desc("n_copies"), "genre")
    )


def tariff_genres(spark: SparkSession, source: Source) -> DataFrame:
    """Return the genre that determines each branch's standard fees, or null if it charges none."""
    return branch_genres(*read_tables(spark, source, "copies", "books"))


def branch_memberships(spark: SparkSession, source: Source) -> DataFrame:
    """Return the distinct (branch, borrower) pairs across all loans, for use as a mailing list."""
    return (
        read_table(spark, source, "loans")
        .select("library_id", "user_id")
        .dropna()
        .distinct()
    )
