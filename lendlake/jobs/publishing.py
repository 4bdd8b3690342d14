"""Publish the standard set of reports."""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from lendlake.operators.joins import union_all
from lendlake.plans import authors, books, branches, fees, readers
from lendlake.policy import DEFAULT_AS_OF
from lendlake.session import map_concurrently
from lendlake.sources.scratch import scratch_scope
from lendlake.sources.snapshot import Snapshot
from lendlake.sources.tables import Source

MANIFEST = "manifest"


def standard_reports(
    as_of: date,
) -> dict[str, Callable[[SparkSession, Source], DataFrame]]:
    """Return the fifteen standard report functions, keyed by name."""
    return {
        "author_profiles": authors.author_profiles,
        "main_author_citations": authors.main_author_citations,
        "period_loan_status": books.period_loan_status,
        "top_libraries_by_copies": branches.top_libraries_by_copies,
        "readers_per_title": books.readers_per_title,
        "users_with_open_loans": readers.users_with_open_loans,
        "authors_published_between": authors.authors_published_between,
        "genre_books_by_country": authors.genre_books_by_country,
        "author_genre_loans": books.author_genre_loans,
        "user_fee_status": partial(fees.user_fee_status, as_of=as_of),
        "first_released_book": authors.first_released_book,
        "next_released_book": authors.next_released_book,
        "books_with_many_open_loans": books.books_with_many_open_loans,
        "avg_loans_per_copy_by_country": books.avg_loans_per_copy_by_country,
        "top_authors_by_wealth": authors.top_authors_by_wealth,
    }


def publish_reports(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Write the fifteen standard reports of one snapshot, each to its own folder, then a manifest.

    Each report is published as it completes. A restart runs only the remaining reports, pinned to
    the same source version even if a newer one exists. Returns the manifest, which lists each
    report's row count and marks the set as complete. Each report set needs its own target.
    """
    output = Snapshot.for_output(spark, target)
    tables = Snapshot(spark, source, version=output.progress.get("source_version"))
    run_metadata = {
        "source": tables.folder,
        "source_version": tables.version,
        "as_of": str(as_of),
    }
    if output.progress not in ({}, run_metadata):
        raise ValueError(f"{output.folder} holds the reports of {output.progress}")
    if MANIFEST in output:
        return output[MANIFEST]
    reports = standard_reports(as_of)

    def publish_report(name: str) -> None:
        with scratch_scope(spark):
            output.replace(name, reports[name](spark, tables))
        output.publish(**run_metadata)

    map_concurrently(
        spark, publish_report, [name for name in reports if name not in output]
    )
    row_counts = union_all(
        output[name].agg(lit(name).alias("report"), count("*").alias("n_rows"))
        for name in reports
    )
    manifest = output.replace(MANIFEST, row_counts)
    output.publish()
    return manifest
