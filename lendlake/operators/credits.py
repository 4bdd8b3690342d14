"""Views of the credits that link authors to books."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, sqrt

from lendlake.operators.joins import skew_join


def credited_books(credits: DataFrame, books: DataFrame) -> DataFrame:
    """Return one row per credited author and stored book, with the book columns and `n_credits`."""
    by_author_book = credits.dropna(subset="author_id").groupBy("author_id", "book_id")
    return by_author_book.agg(count("*").alias("n_credits")).join(books, "book_id")


def author_shares(credits: DataFrame, copies: DataFrame) -> DataFrame:
    """Compute the payout `share` per author and book with copies: sqrt(copies / credits).

    Duplicate credits and credits with a null author dilute the share but are not paid.
    """
    shares = (
        credits.groupBy("book_id")
        .agg(count("*").alias("n_credits"))
        .join(copies.groupBy("book_id").agg(count("*").alias("n_copies")), "book_id")
        .select("book_id", sqrt(col("n_copies") / col("n_credits")).alias("share"))
    )
    return skew_join(
        credits.select("author_id", "book_id").dropna().distinct(), shares, "book_id"
    )
