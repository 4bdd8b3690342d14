"""Calculate loan fees under two interpretations of the tariff.

The standard fee charges every day since the loan began, at the rate of one genre per branch.
The overdue fee charges only the days past the due date, for each borrowed copy by its own genre.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    datediff,
    greatest,
    least,
    lit,
    min_by,
)

from lendlake.functions.numbers import or_zero
from lendlake.functions.tariff import cents_between
from lendlake.operators.joins import skew_join
from lendlake.operators.lending import copies_with_books
from lendlake.policy import SCHOOL_READING
from lendlake.sources.scratch import materialize


def branch_genres(copies: DataFrame, books: DataFrame) -> DataFrame:
    """Return each branch's billing `book_type`, from its lowest `copy_id` with a stored book.

    This is nearly always the lowest copy with a non-null `book_id`, which can be found without
    shuffling `copies`. The full join to `books` runs only if such a copy references a missing book.
    """

    def get_first_copy_genres(candidates: DataFrame) -> DataFrame:
        first_books = candidates.groupBy("library_id").agg(
            min_by("book_id", "copy_id").alias("first")
        )
        joined = first_books.join(books, col("first") == col("book_id"), "left")
        return materialize(joined.select("library_id", "book_id", "book_type"))

    copies = copies.dropna(subset=["library_id", "book_id"])
    genres = get_first_copy_genres(copies)
    if not genres.filter(col("book_id").isNull()).isEmpty():
        genres = get_first_copy_genres(copies.join(books, "book_id", "semi"))
    return genres.drop("book_id")


def with_branch_tariff(df: DataFrame, copies: DataFrame, books: DataFrame) -> DataFrame:
    """Add `school_reading` by `library_id`; null where the branch has no genre and charges nothing.

    The genres are materialized, so Spark knows they are small and avoids shuffling `df`.
    """
    school_reading = (col("book_type") == SCHOOL_READING).alias("school_reading")
    tariffs = branch_genres(copies, books).select("library_id", school_reading)
    return df.join(tariffs, "library_id", "left")


def last_charged_day(as_of: date) -> Column:
    """Return a loan's last billable day: the later of `as_of` and `loan_date`."""
    return greatest("loan_date", lit(as_of))


def with_standard_fee(
    loans: DataFrame, copies: DataFrame, books: DataFrame, as_of: date
) -> DataFrame:
    """Add each loan's standard fee in `cents`, ignoring due and returned dates."""
    cents = cents_between(
        col("loan_date"), last_charged_day(as_of), col("school_reading")
    )
    return with_branch_tariff(loans, copies, books).withColumn("cents", or_zero(cents))


def with_overdue_fee(
    loans: DataFrame, links: DataFrame, copies: DataFrame, books: DataFrame, as_of: date
) -> DataFrame:
    """Return loans with overdue days up to `as_of`, adding `days_overdue`, `n_copies` and `cents`.

    Each copy counts once per loan. Copies with an unknown genre are not charged.
    """
    start_date = date_add("due_date", 1)
    end_date = least("returned_date", lit(as_of))
    overdue = loans.filter(col("due_date") < end_date)
    tariffs = copies_with_books(copies, books.dropna(subset="book_type")).select(
        "copy_id", (col("book_type") == SCHOOL_READING).alias("school_reading")
    )
    charged_copies = (
        skew_join(links.join(overdue, "loan_id", "semi"), tariffs, "copy_id")
        .distinct()
        .groupBy("loan_id")
        .agg(count("*").alias("n_copies"), count_if("school_reading").alias("n_school"))
    )
    n_copies = or_zero("n_copies")
    n_school = or_zero("n_school")
    school_cents = n_school * cents_between(start_date, end_date, lit(True))
    other_cents = (n_copies - n_school) * cents_between(
        start_date, end_date, lit(False)
    )
    return overdue.join(charged_copies, "loan_id", "left").select(
        *loans.columns,
        datediff(end_date, "due_date").alias("days_overdue"),
        n_copies.alias("n_copies"),
        (school_cents + other_cents).alias("cents"),
    )
