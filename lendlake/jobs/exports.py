"""Extracts for use outside the analytics cluster."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    lit,
    sort_array,
    struct,
)

from lendlake.functions.dates import month_label
from lendlake.functions.loans import is_open, is_overdue
from lendlake.functions.numbers import or_zero
from lendlake.functions.text import catalogue_name
from lendlake.operators.lending import copies_with_books, filter_by_loan_id_range
from lendlake.policy import DEFAULT_AS_OF, MAIN_AUTHOR
from lendlake.sources.extracts import replace_partitions
from lendlake.sources.snapshot import Snapshot
from lendlake.sources.tables import Source, read_tables

ARCHIVE = "loan_archive"
NOTICES = "overdue_notices"
CATALOGUE = "catalog_records"


def export_loan_archive(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    months: Sequence[str] = (),
) -> DataFrame:
    """Export the loan history, joined with copies and books, partitioned by month.

    Writes plain Parquet to `<target>/loan_archive/loan_month=<yyyy-MM>`. If `months` is given, only
    those partitions are overwritten. Returns the row, loan, open loan and book counts for each
    month in the archive.
    """
    loans, links, copies, books = read_tables(
        spark, source, "loans", "loans_copies", "copies", "books"
    )
    month = month_label("loan_date")
    if months:
        start_date = date.fromisoformat(f"{min(months)}-01")
        loans = loans.filter(
            (col("loan_date") >= lit(start_date)) & month.isin(*months)
        )
        links = filter_by_loan_id_range(links, loans)
    archive_rows = build_archive_rows(loans, links, copies, books)
    archive = replace_partitions(
        archive_rows, target, ARCHIVE, month.alias("loan_month"), months
    )
    return _archive_summary(archive)


def build_archive_rows(
    loans: DataFrame, links: DataFrame, copies: DataFrame, books: DataFrame
) -> DataFrame:
    """Return one row per link to an existing loan, plus one row per loan without links.

    Uses an inner join and an anti join because an outer join could not split a skewed `loan_id`.
    """
    linked_loans = (
        links.join(loans, "loan_id")
        .join(copies_with_books(copies, books), "copy_id", "left")
        .select(*loans.columns, "copy_id", "book_id", "title", "book_type")
    )
    unlinked_loans = loans.join(links.select("loan_id").distinct(), "loan_id", "anti")
    return linked_loans.unionByName(unlinked_loans, allowMissingColumns=True)


def overdue_notices(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Write one notice per borrower with overdue loans, listing all their overdue titles.

    Writes to the partition `<target>/overdue_notices/as_of=<date>`, which a rerun overwrites.
    """
    users, loans, links, copies, books = read_tables(
        spark, source, "users", "loans", "loans_copies", "copies", "books"
    )
    overdue_loans = loans.filter(is_overdue(as_of) & col("user_id").isNotNull())
    user_totals = overdue_loans.groupBy("user_id").agg(
        count("*").alias("n_loans"), F.min("due_date").alias("oldest_due_date")
    )
    # Deduplicate before collect_list so that it buffers only each user's distinct titles.
    user_titles = (
        links.join(overdue_loans, "loan_id")
        .join(copies_with_books(copies, books), "copy_id")
        .select("user_id", "title")
        .distinct()
        .groupBy("user_id")
        .agg(sort_array(collect_list("title")).alias("titles"))
    )
    notices = (
        users.join(user_totals, "user_id")
        .join(user_titles, "user_id", "left")
        .withColumn("titles", coalesce("titles", array()))
        .select("user_id", "name", "surname", "n_loans", "oldest_due_date", "titles")
    )
    day = str(as_of)
    extract = replace_partitions(
        notices, target, NOTICES, lit(day).alias("as_of"), [day]
    )
    return extract.filter(col("as_of") == day).drop("as_of")


def catalog_records(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write one nested record per book with its authors (main authors first) and branches."""
    books, book_authors, authors, copies = read_tables(
        spark, source, "books", "book_authors", "authors", "copies"
    )
    author = struct(
        "secondary", "author_id", catalogue_name("surname", "name").alias("name")
    )
    author_names = (
        book_authors.dropna(subset="book_id")
        .groupBy("book_id", "author_id")
        .agg(F.min(col("authorship_type") != MAIN_AUTHOR).alias("secondary"))
        .join(authors, "author_id")
        .groupBy("book_id")
        .agg(sort_array(collect_list(author))["name"].alias("author_names"))
    )
    holdings = (
        copies.groupBy("book_id", "library_id")
        .count()
        .groupBy("book_id")
        .agg(
            sort_array(collect_list("library_id")).alias("library_ids"),
            F.sum("count").alias("n"),
        )
    )
    records = (
        books.join(author_names, "book_id", "left")
        .join(holdings, "book_id", "left")
        .select(
            *books.columns,
            coalesce("author_names", array()).alias("author_names"),
            coalesce("library_ids", array()).alias("library_ids"),
            or_zero("n").alias("n_copies"),
        )
    )
    snapshot = Snapshot.for_output(spark, target)
    written_records = snapshot.replace(CATALOGUE, records)
    snapshot.publish()
    return written_records


def _archive_summary(archive: DataFrame) -> DataFrame:
    loan_counts = (
        archive.groupBy("loan_month", "loan_id", is_open().alias("open"))
        .count()
        .groupBy("loan_month")
        .agg(
            F.sum("count").alias("n_rows"),
            count("*").alias("n_loans"),
            count_if("open").alias("n_open_loans"),
        )
    )
    book_counts = archive.groupBy("loan_month").agg(
        count_distinct("book_id").alias("n_books")
    )
    return loan_counts.join(book_counts, "loan_month")
