"""Merge duplicate accounts and catalogue entries into their canonical records.

A change log is first computed from ids alone. The tables are then rewritten from that log, which
keeps the two consistent. Key ranges with no logged changes are not rewritten.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from lendlake.jobs.loan_tables import rewrite_rows
from lendlake.operators.duplicates import (
    find_duplicate_borrowers,
    find_duplicate_editions,
)
from lendlake.operators.joins import skew_join, union_all
from lendlake.schema import (
    BOOK_AUTHORS,
    BOOKS,
    COPIES,
    LOANS,
    STORED_TABLES,
    USERS,
    Table,
)
from lendlake.session import map_concurrently, run_concurrently
from lendlake.sources.scratch import materialize, scratch_scope
from lendlake.sources.snapshot import Snapshot
from lendlake.sources.tables import Tables

MERGE_LOG = "merged_records"
REMOVED, REDIRECTED = "removed", "redirected"

# The foreign key in each table that may reference a duplicate record.
_FOREIGN_KEYS = {LOANS: "user_id", COPIES: "book_id", BOOK_AUTHORS: "book_id"}


def merge_duplicate_records(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Merge the groups found by `duplicate_user_groups` and `duplicate_books`, and log the changes.

    The lowest id in each group is the canonical record and stays unchanged. The duplicates are
    `removed`, and their loans, copies and author credits are `redirected` to it. A credit that
    would duplicate an author and role on the canonical book is removed instead. Loan rules are not
    enforced, and the merge is idempotent.

    Returns every change made in this target: `table_name`, `row_key`, `action`, `duplicate_id` and
    `kept_id`.
    """
    snapshot = Snapshot.continuing(spark, source, target)
    if snapshot.version == 0:
        snapshot.forget(MERGE_LOG)

    def rewrite_table(name: str) -> None:
        table = STORED_TABLES[name]
        changes = merge_log.filter(col("table_name") == name).withColumnRenamed(
            "row_key", table.key
        )
        rewrite_rows(
            snapshot,
            table,
            changes,
            lambda df: _apply_logged_changes(changes, df, table),
        )

    with scratch_scope(spark):
        merge_log = snapshot.append(MERGE_LOG, plan_merge(snapshot))
    changed_tables = [
        name for (name,) in merge_log.select("table_name").distinct().collect()
    ]
    map_concurrently(spark, rewrite_table, changed_tables)
    snapshot.publish()
    return snapshot[MERGE_LOG]


def plan_merge(tables: Tables) -> DataFrame:
    """Return the merge log for these tables without applying it."""
    users, books = run_concurrently(
        tables["users"].sparkSession,
        lambda: find_duplicate_borrowers(tables["users"]),
        lambda: materialize(find_duplicate_editions(tables["books"])),
    )
    users = users.select("user_id", col("kept_user_id").alias("kept_id"))
    books = books.select("book_id", col("kept_book_id").alias("kept_id"))
    return union_all(
        [
            _build_log_entries(USERS, users, lit(REMOVED)),
            _build_log_entries(BOOKS, books, lit(REMOVED)),
            _build_log_entries(
                LOANS, tables["loans"].join(users, "user_id"), lit(REDIRECTED)
            ),
            _build_log_entries(
                COPIES, tables["copies"].join(books, "book_id"), lit(REDIRECTED)
            ),
            _build_credit_log_entries(tables["book_authors"].join(books, "book_id")),
        ]
    )


def _build_log_entries(table: Table, df: DataFrame, action: Column) -> DataFrame:
    """Build log entries for rows that are, or reference, a duplicate of the `kept_id` record."""
    member_id = col(_FOREIGN_KEYS.get(table, table.key))
    return df.filter(member_id != col("kept_id")).select(
        lit(table.name).alias("table_name"),
        col(table.key).alias("row_key"),
        action.alias("action"),
        member_id.alias("duplicate_id"),
        "kept_id",
    )


def _build_credit_log_entries(book_authors: DataFrame) -> DataFrame:
    """Build log entries that deduplicate author credits by canonical book, author and role.

    The canonical book's own credit takes precedence, followed by the lowest `book_author_id`.
    """
    dedup_keys = ["kept_id", "author_id", "authorship_type"]
    precedence = struct(col("book_id") != col("kept_id"), "book_author_id")
    canonical_credits = book_authors.groupBy(dedup_keys).agg(
        F.min(precedence)["book_author_id"].alias("holder")
    )
    action = when(col("book_author_id") != col("holder"), REMOVED).otherwise(REDIRECTED)
    return _build_log_entries(
        BOOK_AUTHORS,
        skew_join(book_authors, canonical_credits, dedup_keys, "left"),
        action,
    )


def _apply_logged_changes(changes: DataFrame, df: DataFrame, table: Table) -> DataFrame:
    """Apply the logged changes to a table. The join is on its primary key, so it is not skewed."""
    changes = changes.select(table.key, "action", "kept_id")
    df = df.join(changes, table.key, "left").filter(~col("action").eqNullSafe(REMOVED))
    if table in _FOREIGN_KEYS:
        df = df.withColumn(
            _FOREIGN_KEYS[table], coalesce("kept_id", _FOREIGN_KEYS[table])
        )
    return df.select(table.columns)
