"""Reports that identify duplicate book and user records for merging."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.functions.loans import is_open
from lendlake.functions.numbers import or_zero
from lendlake.operators.duplicates import (
    find_duplicate_borrowers,
    find_duplicate_editions,
)
from lendlake.operators.joins import skew_join
from lendlake.sources.tables import Source, read_tables


def duplicate_books(spark: SparkSession, source: Source) -> DataFrame:
    """Find books with the same release date and title, ignoring case and spacing.

    Each row includes the id to keep (the lowest in its group) and the book's own number of copies
    to reassign.
    """
    books, copies = read_tables(spark, source, "books", "copies")
    return (
        find_duplicate_editions(books)
        .join(copies.groupBy("book_id").count(), "book_id", "left")
        .select(
            "book_id", "kept_book_id", "group_size", or_zero("count").alias("n_copies")
        )
    )


def duplicate_user_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Find duplicate accounts, with the account to keep and the open loan count for each group.

    Two accounts match if birth date and name are equal and the surnames are within an edit distance
    of one, ignoring case and leading or trailing spaces. Matches are grouped transitively.
    """
    users, loans = read_tables(spark, source, "users", "loans")
    duplicates = find_duplicate_borrowers(users)
    open_loan_counts = (
        duplicates.join(loans.filter(is_open()).groupBy("user_id").count(), "user_id")
        .groupBy("kept_user_id")
        .agg(F.sum("count").alias("n_open"))
    )
    return skew_join(duplicates, open_loan_counts, "kept_user_id", "left").select(
        *duplicates.columns, or_zero("n_open").alias("group_open_loans")
    )
