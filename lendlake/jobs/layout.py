"""Cluster the tables for small batches and run read-only checks on desk requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from lendlake.jobs.loan_tables import (
    get_keyed_table,
    get_referenced_loans,
    prepare_for_lookups,
    replace_table,
    lookup_stored_rows,
)
from lendlake.operators.checkouts import prevalidate_checkouts, with_copy_on_loan
from lendlake.operators.joins import skew_join, union_all
from lendlake.operators.lending import with_loan
from lendlake.operators.links import with_link_error
from lendlake.schema import COPIES, STORED_TABLES, Table
from lendlake.session import map_concurrently
from lendlake.sources.desk import CHECKOUT, LINK, filter_by_kind, deduplicate_requests
from lendlake.sources.guards import lookup_borrower_holds, copy_holds
from lendlake.sources.scratch import materialize
from lendlake.sources.snapshot import Snapshot


def cluster_tables_by_key(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Partition the ten tables into even key ranges and build the guard tables for desk requests.

    Row values are unchanged. Later batches of requests or import lines read and rewrite only the
    key ranges they reference. Rerun this job to compact the small files that batches accumulate.
    Returns each table's `n_rows`, `lowest_key` and `highest_key`; links are keyed by `loan_id`.
    """
    snapshot = Snapshot.continuing(spark, source, target)

    def cluster_table(table: Table) -> DataFrame:
        key = get_keyed_table(snapshot, table).key
        return replace_table(snapshot, table, snapshot[table.name]).agg(
            lit(table.name).alias("table_name"),
            count("*").alias("n_rows"),
            F.min(key).alias("lowest_key"),
            F.max(key).alias("highest_key"),
        )

    summaries = map_concurrently(spark, cluster_table, STORED_TABLES.values())
    prepare_for_lookups(snapshot)
    snapshot.publish()
    return union_all(summaries)


def checkout_guards(spark: SparkSession, source: str) -> DataFrame:
    """Validate each checkout request against the stored tables without modifying them.

    Returns the flags `copy_known`, `user_known`, `copy_out` and `borrowed_today`, which explain a
    rejection in more detail than its status. Only conflicts between requests are not covered.
    """
    tables = Snapshot(spark, source)
    requests = materialize(
        deduplicate_requests(filter_by_kind(tables["desk_requests"], CHECKOUT))
    )
    stored_rows = lookup_stored_rows(tables, requests)
    return prevalidate_checkouts(
        with_copy_on_loan(requests, stored_rows), stored_rows
    ).select(
        "seq",
        "copy_id",
        "user_id",
        "copy_known",
        "user_known",
        "copy_out",
        "borrowed_today",
    )


def link_guards(spark: SparkSession, source: str) -> DataFrame:
    """Return validation flags and hold counts for each link request without modifying any table.

    The flags are `loan_known`, `loan_open` and `copy_known`. `n_copy_holds` counts the copy's links
    to open loans, and `n_borrower_holds` counts the copies checked out by the loan's `borrower_id`.
    Use them to dry-run either limit policy, or a different limit, against the stored tables.
    """
    tables = Snapshot(spark, source)
    requests = deduplicate_requests(filter_by_kind(tables["desk_requests"], LINK))
    requests = materialize(requests.select("seq", "loan_id", "copy_id"))
    copies = get_keyed_table(tables, COPIES).look_up(requests)
    validated = with_link_error(
        with_loan(requests, get_referenced_loans(tables, requests)), copies
    )
    validated = materialize(validated.withColumn("user_id", col("borrower_id")))
    hold_counts = {
        "n_copy_holds": copy_holds(tables, validated),
        "n_borrower_holds": lookup_borrower_holds(tables, validated),
    }
    for name, holds in hold_counts.items():
        join_key = holds.columns[0]
        validated = skew_join(
            validated, holds.toDF(join_key, name), join_key, "left"
        ).fillna({name: 0})
    flags = "loan_known", "loan_open", "copy_known"
    return validated.select(
        "seq", "loan_id", "copy_id", "borrower_id", *flags, *hold_counts
    )
