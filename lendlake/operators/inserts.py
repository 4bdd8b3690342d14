"""Validate import lines against primary keys, foreign keys and the loan rules."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from lendlake.operators.changes import ids_in_use, with_new_ids
from lendlake.operators.joins import skew_join, union_all, with_membership_flag
from lendlake.operators.lending import count_open_links_by
from lendlake.operators.links import decide_links
from lendlake.operators.loan_dates import clear_returns_after_loan_date, fill_due_dates
from lendlake.operators.statuses import ACCEPTED, accepted
from lendlake.schema import COPIES, LINKS, LOANS, STORED_TABLES, Table
from lendlake.sources.guards import copy_holds, lookup_loan_links
from lendlake.sources.import_lines import SOUND, extract_referenced_ids, parse_lines
from lendlake.sources.keyed import highest_key, lookup_by_key
from lendlake.sources.scratch import materialize
from lendlake.sources.tables import Tables

ORPHAN = "orphan"


def screen_lines(
    lines: DataFrame, table: Table, tables: Tables, offered: Tables | None = None
) -> DataFrame:
    """Parse lines for a table with a primary key, and add the `key_stored` and `orphan` flags.

    Pending rows in `offered` are treated as already stored.
    """

    def lookup_keys(table_name: str, key: str) -> DataFrame:
        return _stored_and_pending_rows(
            tables, offered, table_name, extract_referenced_ids(lines, table, key)
        ).select(key)

    flagged = parse_lines(lines, table).withColumn(ORPHAN, lit(False))
    for field in table.foreign_keys:
        flagged = with_membership_flag(
            flagged, lookup_keys(field.parent, field.name), "_found"
        )
        is_orphan = col(field.name).isNotNull() & ~col("_found")
        flagged = flagged.withColumn(ORPHAN, col(ORPHAN) | is_orphan).drop("_found")
    return with_membership_flag(
        flagged, lookup_keys(table.name, table.key), "key_stored"
    )


def decide_inserts(
    lines: DataFrame, table: Table, tables: Tables, offered: Tables | None = None
) -> DataFrame:
    """Accept or reject one table's insert lines as if processed sequentially in `line_id` order.

    Returns the lines with the table's columns and a `status`: the `verdict` of an invalid line,
    `duplicate_key`, `orphan`, `limit_reached` for a link to a copy at its limit, or `accepted`.
    Lines may also reference other tables' `referenceable_rows`, keyed by table name in `offered`.
    """
    decide_fn = _decide_link_inserts if table == LINKS else _decide_keyed_inserts
    decisions = decide_fn(lines, table, tables, offered)
    status = when(col("verdict") == SOUND, col("status")).otherwise(col("verdict"))
    return materialize(
        decisions.select(*lines.columns, status.alias("status"), *table.columns)
    )


def rows_to_insert(
    decisions: DataFrame,
    table: Table,
    tables: Tables,
    reserved_ids: Sequence[DataFrame] = (),
) -> DataFrame:
    """Convert accepted lines to table rows, generating missing ids and applying the loan rules.

    Each row keeps its `line_id`, and `given_id` holds the key supplied in the line. Generated ids
    also avoid `reserved_ids`, which have the same schema as `ids_in_use`.
    """
    new_rows = _accepted_rows(decisions, table)
    if table.key is None:
        return new_rows
    new_rows = new_rows.select(
        "line_id", col(table.key).alias("given_id"), *table.columns
    )
    keyed_rows = new_rows.dropna(subset=table.key)
    keyless_rows = new_rows.filter(col(table.key).isNull())
    if keyless_rows.isEmpty():
        return keyed_rows
    child_dfs = [
        tables[name]
        for name, child in STORED_TABLES.items()
        if name in tables
        and any(field.parent == table.name for field in child.foreign_keys)
    ]
    keys = tables[table.name].select(table.key).union(keyed_rows.select(table.key))
    used_ids = union_all([ids_in_use(table.key, keys, *child_dfs), *reserved_ids])
    # Lower ids cannot collide with new ones, and scans can skip them using Parquet statistics.
    used_ids = used_ids.filter(
        col("id") >= (highest_key(tables, table.name, table.key) or 0)
    )
    return keyed_rows.unionByName(
        with_new_ids(keyless_rows, table.key, "line_id", used_ids)
    )


def referenceable_rows(decisions: DataFrame, table: Table) -> DataFrame:
    """Return accepted rows with an explicit key, which other lines in the import may reference.

    Senders cannot know generated ids, so a foreign key that happens to match one is an orphan.
    """
    return _accepted_rows(decisions, table).dropna(subset=table.key).drop("line_id")


def _stored_and_pending_rows(
    tables: Tables, offered: Tables | None, table_name: str, keys_df: DataFrame
) -> DataFrame:
    stored = lookup_by_key(tables, table_name, keys_df, STORED_TABLES[table_name].key)
    return (
        stored.unionByName(offered[table_name])
        if offered and table_name in offered
        else stored
    )


def _accepted_rows(decisions: DataFrame, table: Table) -> DataFrame:
    df = accepted(decisions).select("line_id", *table.columns)
    return fill_due_dates(clear_returns_after_loan_date(df)) if table == LOANS else df


def _decide_keyed_inserts(
    lines: DataFrame, table: Table, tables: Tables, offered: Tables | None
) -> DataFrame:
    prevalidated = materialize(screen_lines(lines, table, tables, offered))
    first_valid_lines = (
        prevalidated.filter((col("verdict") == SOUND) & ~col(ORPHAN))
        .groupBy(table.key)
        .agg(F.min("line_id").alias("claimed_by"))
    )
    status = (
        when(col("key_stored") | (col("claimed_by") < col("line_id")), "duplicate_key")
        .when(col(ORPHAN), ORPHAN)
        .otherwise(ACCEPTED)
    )
    return skew_join(prevalidated, first_valid_lines, table.key, "left").withColumn(
        "status", status
    )


def _decide_link_inserts(
    lines: DataFrame, table: Table, tables: Tables, offered: Tables | None
) -> DataFrame:
    parsed = materialize(parse_lines(lines, table))
    requests = parsed.filter(col("verdict") == SOUND).withColumnRenamed(
        "line_id", "seq"
    )
    open_link_counts = copy_holds(tables, requests)
    if offered and LOANS.name in offered:
        # Stored links that reference a pending open loan now count toward their copy's limit.
        new_loans = offered[LOANS.name]
        open_link_counts = open_link_counts.union(
            count_open_links_by(
                COPIES.key, lookup_loan_links(tables, new_loans), new_loans
            )
        )
    loans = _stored_and_pending_rows(tables, offered, LOANS.name, requests)
    copies = _stored_and_pending_rows(tables, offered, COPIES.name, requests)
    decisions = decide_links(requests, loans, open_link_counts, copies)
    statuses = decisions.select(col("seq").alias("line_id"), "status").replace(
        ["unknown_loan", "unknown_copy"], ORPHAN, "status"
    )
    return parsed.join(statuses, "line_id", "left")
