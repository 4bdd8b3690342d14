"""Reports on authors and their credits."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    desc,
    inline,
    lit,
    row_number,
    sort_array,
    struct,
    transform,
    when,
)

from lendlake.functions.numbers import or_zero, round_two_decimals
from lendlake.functions.text import catalogue_name, gender_label, initial
from lendlake.operators.credits import author_shares, credited_books
from lendlake.operators.joins import fan_out_join, repeat_rows, union_all
from lendlake.policy import ART, MAIN_AUTHOR, SCIENCE
from lendlake.sources.scratch import materialize
from lendlake.sources.tables import Source, read_tables

TOP_AUTHORS = 10


def author_profiles(spark: SparkSession, source: Source) -> DataFrame:
    """Return every author with a gender label, their country and its average salary."""
    authors, countries = read_tables(spark, source, "authors", "countries")
    countries = countries.withColumnRenamed("name", "country_name")
    gender = gender_label(col("gender")).alias("gender")
    return authors.join(countries, "country_id", "left").select(
        "name", "surname", gender, "country_name", "average_salary"
    )


def main_author_citations(
    spark: SparkSession, source: Source, genre: str = SCIENCE, role: str = MAIN_AUTHOR
) -> DataFrame:
    """Each science book with its main authors, cited like `Horvat, A; Novak, Ž; `.

    Entries follow the order of the credits. Books with the same title and date merge, and books
    without a main author are left out.
    """
    books, credits, authors = read_tables(
        spark, source, "books", "book_authors", "authors"
    )
    citation = concat(catalogue_name("surname", initial("name")), lit("; ")).alias(
        "entry"
    )
    citations = sort_array(collect_list(struct("book_author_id", citation)))
    return (
        credits.filter(col("authorship_type") == role)
        .join(books.filter(col("book_type") == genre), "book_id")
        .join(authors, "author_id")
        .groupBy("title", "release_date")
        .agg(array_join(citations["entry"], "").alias("main_authors"))
    )


def authors_published_between(
    spark: SparkSession,
    source: Source,
    first: date = date(2019, 1, 1),
    last: date = date(2022, 12, 31),
) -> DataFrame:
    """Return the authors credited on a book released between `first` and `last`, inclusive."""
    authors, credits, books = read_tables(
        spark, source, "authors", "book_authors", "books"
    )
    books_in_period = books.filter(col("release_date").between(first, last))
    author_ids = (
        credits.join(books_in_period, "book_id", "semi").select("author_id").distinct()
    )
    return authors.join(author_ids, "author_id", "semi").select(
        "author_id", "name", "surname"
    )


def genre_books_by_country(
    spark: SparkSession, source: Source, genre: str = ART
) -> DataFrame:
    """Count books in `genre` per country name, ordered by descending author count in that genre.

    A book counts once for each distinct country among its authors.
    """
    books, credits, authors, countries = read_tables(
        spark, source, "books", "book_authors", "authors", "countries"
    )
    return (
        credits.join(books.filter(col("book_type") == genre), "book_id", "semi")
        .join(authors.select("author_id", "country_id"), "author_id")
        .join(countries, "country_id")
        .groupBy(col("name").alias("country_name"))
        .agg(
            count_distinct("book_id").alias("n_books"),
            count_distinct("author_id").alias("n_authors"),
        )
        .orderBy(desc("n_authors"), "country_name")
        .drop("n_authors")
    )


def first_released_book(spark: SparkSession, source: Source) -> DataFrame:
    """For each author, return all books by any author released on their debut date.

    A book is listed once per credit that the author has on it, and once if they have none. An
    author without books gets a null title. See `own_first_book` for the author's own first book.
    """
    authors, credits, books = read_tables(
        spark, source, "authors", "book_authors", "books"
    )
    author_books = credited_books(credits, books)
    debuts = _author_debuts(authors, author_books)
    same_day_books = fan_out_join(debuts, _book_releases(books), ["release_date"])
    extra_credits = _extra_debut_credits(debuts, author_books)
    authors_without_books = debuts.filter(col("release_date").isNull()).withColumn(
        "title", lit(None).cast("string")
    )
    return union_all(
        df.select("author_id", "name", "surname", col("title").alias("first_title"))
        for df in (
            same_day_books,
            repeat_rows(extra_credits, "times"),
            authors_without_books,
        )
    )


def next_released_book(spark: SparkSession, source: Source) -> DataFrame:
    """For each credit, return all books by anyone released on the date of the author's next credit.

    Rows show the author's country. A book is listed once per credit that the author has on it, and
    once if they have none. Credits with no dated successor, and authors without credits, produce a
    null title. See `second_book_by_country` for one book per country.

    Every dated credit except the author's earliest is the successor of another, so counting
    credits per date avoids sorting them.
    """
    authors, countries, credits, books = read_tables(
        spark, source, "authors", "countries", "book_authors", "books"
    )
    listings = (
        successor_listings(authors, credits, books)
        .groupBy("country_id", "release_date", "title")
        .agg(F.sum("times").alias("times"))
    )
    # Add country names and repeat rows before joining books, to avoid shuffling the far larger result.
    listings = repeat_rows(
        materialize(with_country_name(listings, countries)), "times", "nth"
    )
    dated_listings = listings.dropna(subset="release_date").drop("title")
    same_day_books = fan_out_join(
        dated_listings, _book_releases(books), ["release_date"]
    )
    return union_all(
        df.select("country_id", "country_name", col("title").alias("next_title"))
        for df in (same_day_books, listings.filter(col("release_date").isNull()))
    )


def top_authors_by_wealth(
    spark: SparkSession, source: Source, k: int = TOP_AUTHORS
) -> DataFrame:
    """Return the top `k` authors by earnings, in descending order.

    A book pays each of its authors the square root of its copy count divided by its credit count.
    """
    authors, credits, copies = read_tables(
        spark, source, "authors", "book_authors", "copies"
    )
    return richest_authors(author_wealth(credits, copies), authors, k)


def author_wealth(credits: DataFrame, copies: DataFrame) -> DataFrame:
    """Compute `wealth` for each `author_id` credited on a book that has copies."""
    wealth = round_two_decimals(F.sum("share")).alias("wealth")
    return author_shares(credits, copies).groupBy("author_id").agg(wealth)


def richest_authors(
    wealth: DataFrame, authors: DataFrame, k: int = TOP_AUTHORS
) -> DataFrame:
    """Return the top `k` authors by `author_wealth`, excluding ids missing from `authors`."""
    authors_with_wealth = wealth.join(authors, "author_id").select(
        "author_id", "name", "surname", "wealth"
    )
    return authors_with_wealth.orderBy(desc("wealth"), "author_id").limit(k)


def own_first_book(spark: SparkSession, source: Source) -> DataFrame:
    """Return each author's own earliest book, if any, and their book count."""
    authors, credits, books = read_tables(
        spark, source, "authors", "book_authors", "books"
    )
    first_book = F.min(struct("release_date", "book_id", "title")).alias("first")
    author_stats = (
        credited_books(credits, books)
        .groupBy("author_id")
        .agg(first_book, count("*").alias("n"))
    )
    return authors.join(author_stats, "author_id", "left").select(
        "author_id",
        "name",
        "surname",
        "first.book_id",
        "first.title",
        "first.release_date",
        or_zero("n").alias("n_books"),
    )


def second_book_by_country(spark: SparkSession, source: Source) -> DataFrame:
    """Return each country with the second book released by its authors, if any."""
    countries, authors, credits, books = read_tables(
        spark, source, "countries", "authors", "book_authors", "books"
    )
    release_window = Window.partitionBy("country_id").orderBy("release_date", "book_id")
    second_books = (
        credits.join(authors, "author_id")
        .select("country_id", "book_id")
        .distinct()
        .join(books, "book_id")
        .withColumn("place", row_number().over(release_window))
        .filter(col("place") == 2)
    )
    return countries.join(second_books, "country_id", "left").select(
        "country_id",
        col("name").alias("country_name"),
        "book_id",
        "title",
        "release_date",
    )


def debut_listings(
    authors: DataFrame, credits: DataFrame, books: DataFrame
) -> DataFrame:
    """Return each author's debut listings, with a repeat count in `times`.

    A listing represents either all books with a given `release_date` or a single `title`.
    """
    author_books = credited_books(credits, books)
    debuts = _author_debuts(authors, author_books)
    extra_credits = _extra_debut_credits(debuts, author_books).filter(col("times") > 0)
    extra_credits = extra_credits.select(
        "author_id", "name", "surname", "title", "times"
    )
    return debuts.withColumn("times", lit(1)).unionByName(
        extra_credits, allowMissingColumns=True
    )


def with_country_name(listings: DataFrame, countries: DataFrame) -> DataFrame:
    """Add `country_name` to the output of `successor_listings` and drop the author."""
    return listings.join(countries, "country_id", "left").select(
        "country_id",
        col("name").alias("country_name"),
        "release_date",
        "title",
        "times",
    )


def successor_listings(
    authors: DataFrame, credits: DataFrame, books: DataFrame
) -> DataFrame:
    """Return listings like `debut_listings` for next-credit dates, with the author's `country_id`.

    The array of books collected per author and date is bounded in size by the square root of the
    number of rows it produces.
    """
    release_date = col("release_date")
    n_credits = col("n_credits")
    multi_credit_book = when(col("count") > 1, struct("title", "count"))
    credits_per_date = (
        credits.dropna(subset="author_id")
        .groupBy("author_id", "book_id")
        .count()
        .join(books, "book_id", "left")
        .groupBy("author_id", "release_date")
        .agg(
            F.sum("count").alias("n_credits"),
            collect_list(multi_credit_book).alias("repeated"),
        )
    )
    is_debut = release_date == F.min(release_date).over(Window.partitionBy("author_id"))
    successors_expr = when(
        release_date.isNotNull(), n_credits - is_debut.cast("int")
    ).otherwise(0)

    def build_listing(
        repeat_count: Column, day: Column = lit(None), title: Column = lit(None)
    ) -> Column:
        return struct(day.cast("date"), title.cast("string"), repeat_count.cast("long"))

    n_successors = col("successors")
    date_listing = build_listing(n_successors, day=release_date)
    null_listing = build_listing(coalesce(n_credits, lit(1)) - n_successors)
    extra_credits = transform(
        coalesce("repeated", array()),
        lambda book: build_listing(
            (book["count"] - 1) * n_successors, title=book["title"]
        ),
    )
    exploded_listings = inline(concat(array(date_listing, null_listing), extra_credits))
    return (
        authors.join(credits_per_date, "author_id", "left")
        .withColumn("successors", successors_expr)
        .select(
            "author_id",
            "country_id",
            exploded_listings.alias("release_date", "title", "times"),
        )
        .filter(col("times") > 0)
    )


def _book_releases(books: DataFrame) -> DataFrame:
    return books.select("book_id", "release_date", "title")


def _author_debuts(authors: DataFrame, author_books: DataFrame) -> DataFrame:
    debuts = author_books.groupBy("author_id").agg(
        F.min("release_date").alias("release_date")
    )
    return materialize(
        authors.select("author_id", "name", "surname").join(debuts, "author_id", "left")
    )


def _extra_debut_credits(debuts: DataFrame, author_books: DataFrame) -> DataFrame:
    debut_books = debuts.join(author_books, ["author_id", "release_date"])
    return debut_books.withColumn("times", col("n_credits") - 1)
