"""Dry runs that preview a table after a load or update, without publishing anything."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lendlake.operators.changes import update_by_key
from lendlake.operators.extensions import decide_extensions, new_due_dates
from lendlake.operators.inserts import decide_inserts, rows_to_insert
from lendlake.operators.lending import with_loan
from lendlake.schema import STORED_TABLES, Table
from lendlake.sources.desk import EXTEND, filter_by_kind, deduplicate_requests
from lendlake.sources.import_lines import INSERT, select_lines
from lendlake.sources.scratch import materialize
from lendlake.sources.snapshot import Snapshot
from lendlake.sources.tables import (
    Source,
    Tables,
    open_tables,
    read_tables,
    require_columns,
)


def typed_scan(spark: SparkSession, source: str, table: str = "loans") -> DataFrame:
    """Read a table with its declared schema, after validating the files against that schema."""
    snapshot = Snapshot(spark, source)
    require_columns(snapshot, table)
    return snapshot[table]


def table_after_inserts(
    spark: SparkSession, source: Source, table: str = "copies"
) -> DataFrame:
    """Return the table with its accepted insert lines appended."""
    tables = open_tables(spark, source)
    table_def = STORED_TABLES[table]
    return tables[table].unionByName(
        _preview_inserts(tables, table_def).select(table_def.columns)
    )


def generated_ids(
    spark: SparkSession, source: Source, table: str = "users"
) -> DataFrame:
    """Return the `new_id` that would be generated for each accepted insert line without a key."""
    table_def = STORED_TABLES[table]
    new_rows = _preview_inserts(open_tables(spark, source), table_def).filter(
        col("given_id").isNull()
    )
    return new_rows.select("line_id", col(table_def.key).alias("new_id"))


def loans_after_extensions(spark: SparkSession, source: Source) -> DataFrame:
    """Return the loans table with due dates updated by the accepted extension requests."""
    requests, loans = read_tables(spark, source, "desk_requests", "loans")
    extensions = materialize(
        with_loan(deduplicate_requests(filter_by_kind(requests, EXTEND)), loans)
    )
    return update_by_key(loans, new_due_dates(decide_extensions(extensions)), "loan_id")


def _preview_inserts(tables: Tables, table: Table) -> DataFrame:
    lines = select_lines(tables["import_lines"], table, INSERT)
    decisions = decide_inserts(lines, table, tables)
    return rows_to_insert(decisions, table, tables)
