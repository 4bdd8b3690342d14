"""Listings of books, their authors and their copies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, desc, isnull, lit

from lendlake.functions.text import catalogue_name, initial, or_unknown
from lendlake.operators.credits import author_shares
from lendlake.operators.lending import copies_on_loan, copies_with_books, links_per_book
from lendlake.operators.ordering import with_lead
from lendlake.sources.tables import Source, read_table, read_tables


def book_genres(spark: SparkSession, source: Source) -> DataFrame:
    """Return every book with its genre label, defaulting to `Nepoznato` (unknown)."""
    books = read_table(spark, source, "books")
    return books.select("book_id", "title", or_unknown("book_type").alias("genre"))


def copy_titles(spark: SparkSession, source: Source) -> DataFrame:
    """Return the title of every copy that has a matching book."""
    copies, books = read_tables(spark, source, "copies", "books")
    return copies_with_books(copies, books).select("copy_id", "book_id", "title")


def inventory(spark: SparkSession, source: Source) -> DataFrame:
    """Return every copy with its title and branch name, each null if unknown."""
    copies, books, libraries = read_tables(
        spark, source, "copies", "books", "libraries"
    )
    return (
        copies.join(books, "book_id", "left")
        .join(libraries, "library_id", "left")
        .select("copy_id", "title", col("name").alias("library_name"))
    )


def lendable_copies(spark: SparkSession, source: Source) -> DataFrame:
    """Return the copies that belong to an existing branch and are not on an open loan."""
    copies, libraries, links, loans = read_tables(
        spark, source, "copies", "libraries", "loans_copies", "loans"
    )
    owned_copies = copies.join(libraries, "library_id", "semi")
    return owned_copies.join(copies_on_loan(links, loans), "copy_id", "anti").select(
        copies.columns
    )


def book_holdings(spark: SparkSession, source: Source) -> DataFrame:
    """Count copies per book, excluding books with no copies."""
    books, copies = read_tables(spark, source, "books", "copies")
    copy_counts = copies.groupBy("book_id").agg(count("*").alias("n_copies"))
    return books.join(copy_counts, "book_id").select("book_id", "title", "n_copies")


def most_lent_books(spark: SparkSession, source: Source, k: int = 10) -> DataFrame:
    """Return the top `k` books by number of times lent, in descending order."""
    books, copies, links = read_tables(spark, source, "books", "copies", "loans_copies")
    counts = links_per_book(links, copies).join(books, "book_id")
    return (
        counts.select("book_id", "title", "n_links")
        .orderBy(desc("n_links"), "book_id")
        .limit(k)
    )


def author_headings(spark: SparkSession, source: Source) -> DataFrame:
    """Format each author's heading as `Surname, Name (Country)`; null if the country is unknown."""
    authors, countries = read_tables(spark, source, "authors", "countries")
    heading = concat(catalogue_name("surname", "name"), lit(" ("), "country", lit(")"))
    countries = countries.withColumnRenamed("name", "country")
    return authors.join(countries, "country_id", "left").select(
        "author_id", heading.alias("heading")
    )


def authors_per_letter(spark: SparkSession, source: Source) -> DataFrame:
    """Count authors by the first character of their surname, for shelf planning."""
    authors = read_table(spark, source, "authors")
    return authors.groupBy(initial("surname").alias("letter")).agg(
        count("*").alias("n_authors")
    )


def bibliographies(spark: SparkSession, source: Source) -> DataFrame:
    """Return deduplicated (author, book) credits where both the author and the book exist."""
    authors, credits, books = read_tables(
        spark, source, "authors", "book_authors", "books"
    )
    return (
        credits.select("author_id", "book_id")
        .distinct()
        .join(authors, "author_id")
        .join(books, "book_id")
        .select("author_id", "surname", "book_id", "title")
    )


def author_debuts(spark: SparkSession, source: Source) -> DataFrame:
    """Return each credited author's earliest release date, or null if no credit matches a book."""
    credits, books = read_tables(spark, source, "book_authors", "books")
    releases = credits.dropna(subset="author_id").join(books, "book_id", "left")
    return releases.groupBy("author_id").agg(F.min("release_date").alias("debut_date"))


def release_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Return each author credit with its release date and that of the author's next credit.

    Ties on release date are broken by credit ID. Credits with no matching book have a null date
    and sort last, so the next date is null both for the row before them and for the final row.
    """
    credits, books = read_tables(spark, source, "book_authors", "books")
    releases = credits.dropna(subset="author_id").join(books, "book_id", "left")
    releases = releases.select("book_author_id", "author_id", "release_date")
    order_by = [isnull("release_date"), "release_date", "book_author_id"]
    return with_lead(
        releases, "next_release_date", col("release_date"), order_by, "author_id"
    )


def credit_earnings(spark: SparkSession, source: Source) -> DataFrame:
    """Return each author's earnings per book with copies: the wealth ranking's detail rows."""
    return author_shares(*read_tables(spark, source, "book_authors", "copies"))
