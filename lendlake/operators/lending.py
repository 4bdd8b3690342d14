"""Views of loans, links and copies that many rules and reports start from."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, explode, lit

from lendlake.functions.loans import is_open
from lendlake.functions.text import or_unknown
from lendlake.operators.joins import fan_out_join, skew_join
from lendlake.operators.sizing import in_tasks
from lendlake.sources.scratch import materialize

MAX_LISTED_GENRES = 100


def open_links(links: DataFrame, loans: DataFrame) -> DataFrame:
    """The links of open loans, repeats included, with their loan's columns."""
    return links.join(loans.filter(is_open()), "loan_id")


def count_open_links_by(holder: str, links: DataFrame, loans: DataFrame) -> DataFrame:
    """Per `copy_id` or `user_id` that has any: `n_open`, its links of a copy to an open loan."""
    held = open_links(links.dropna(), loans).dropna(subset=holder)
    return held.groupBy(holder).agg(count("*").alias("n_open"))


def registered_links(links: DataFrame, loans: DataFrame, users: DataFrame) -> DataFrame:
    """The links whose loan belongs to a stored user, with that `user_id`."""
    return links.join(
        loans.select("loan_id", "user_id").join(users, "user_id", "semi"), "loan_id"
    )


def copies_on_loan(links: DataFrame, loans: DataFrame) -> DataFrame:
    """The distinct `copy_id` values that are on an open loan."""
    return open_links(links, loans).select("copy_id").dropna().distinct()


def copies_with_books(copies: DataFrame, books: DataFrame) -> DataFrame:
    """`copy_id` with the columns of its book, for copies whose book is stored."""
    return copies.select("copy_id", "book_id").join(books, "book_id")


def with_genre(links: DataFrame, copies: DataFrame, books: DataFrame) -> DataFrame:
    """Add the `genre` of each link's copy, `Nepoznato` if the copy, book or type is not known."""
    genres = copies_with_books(copies, books).select("copy_id", "book_type")
    joined = links.join(genres, "copy_id", "left")
    return joined.select(*links.columns, or_unknown("book_type").alias("genre"))


def links_with_book_id(links: DataFrame, copies: DataFrame) -> DataFrame:
    """The links whose copy is stored and names a book, with that `book_id`."""
    return links.join(copies.select("copy_id", "book_id").dropna(), "copy_id")


def links_per_book(links: DataFrame, copies: DataFrame) -> DataFrame:
    """Per lent `book_id`: its `n_links`, repeats included, and its `n_lent_copies`."""
    per_copy = links.groupBy("copy_id").agg(count("*").alias("n_links"))
    return (
        links_with_book_id(per_copy, copies)
        .groupBy("book_id")
        .agg(F.sum("n_links").alias("n_links"), count("*").alias("n_lent_copies"))
    )


def filter_by_loan_id_range(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """The loans or links whose `loan_id` lies between the lowest and the highest of `wanted`.

    Loan ids mostly rise with time, so for the loans of a period this skips most rows at the scan.
    """
    # As subqueries the two bounds would be merged into one, which no longer reaches the scan.
    lowest, highest = wanted.agg(F.min("loan_id"), F.max("loan_id")).first()
    return rows.filter(col("loan_id").between(lowest, highest))


def links_of_period(links: DataFrame, loans: DataFrame) -> DataFrame:
    """The links of `loans`, with their loan's columns, for loans that were chosen by date."""
    return skew_join(filter_by_loan_id_range(links, loans), loans, "loan_id")


def loans_per_copy(links: DataFrame, loans: DataFrame) -> DataFrame:
    """Per `copy_id`: `n_loans`, the number of a period's loans that it is on."""
    linked = links_of_period(links, loans)
    return linked.groupBy("copy_id").agg(count_distinct("loan_id").alias("n_loans"))


def readings(loans: DataFrame, links: DataFrame, copies: DataFrame) -> DataFrame:
    """The distinct pairs of `user_id` and a `book_id` that they borrowed."""
    borrowers = loans.select("loan_id", "user_id").dropna()
    borrowed = links_with_book_id(links.join(borrowers, "loan_id"), copies)
    return in_tasks(
        borrowed.select("user_id", "book_id"), links.count(), "user_id"
    ).distinct()


def with_loan(requests: DataFrame, loans: DataFrame) -> DataFrame:
    """Add to each request the state of the loan that it names.

    The new columns are `loan_known`, `loan_open`, `borrower_id`, `loan_date` and `due_date`.
    """
    states = loans.select(
        "loan_id",
        col("user_id").alias("borrower_id"),
        "loan_date",
        "due_date",
        is_open().alias("loan_open"),
    )
    return skew_join(requests, states, "loan_id", "left").withColumns(
        {
            "loan_known": col("loan_open").isNotNull(),
            "loan_open": coalesce("loan_open", lit(False)),
        }
    )


def cross_join_genres(rows: DataFrame, books: DataFrame) -> DataFrame:
    """Each row once per `book_type` in the catalogue, null included.

    A short list of genres is attached as a constant; a longer one is joined in tiles.
    """
    genres = books.select("book_type").distinct()
    listed = [
        genre for (genre,) in genres.orderBy("book_type").take(MAX_LISTED_GENRES + 1)
    ]
    if len(listed) <= MAX_LISTED_GENRES:
        return rows.withColumn("book_type", explode(lit(listed).cast("array<string>")))
    sides = (materialize(side.withColumn("_all", lit(0))) for side in (rows, genres))
    return fan_out_join(*sides, ["_all"]).drop("_all")
