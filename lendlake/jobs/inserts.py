"""Insert import lines into the stored tables.

Each line is validated once: its status is logged in `insert_decisions`, and rejected lines are
quarantined in full in `refused_inserts`. Both are published together with the new rows.
"""

from collections.abc import Iterator, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from lendlake.jobs.loan_tables import append_rows
from lendlake.operators.changes import unseen
from lendlake.operators.inserts import (
    decide_inserts,
    referenceable_rows,
    rows_to_insert,
)
from lendlake.operators.joins import union_all
from lendlake.operators.statuses import refused, require_accepted
from lendlake.schema import LOANS, STORED_TABLES, Table
from lendlake.session import map_concurrently, run_concurrently
from lendlake.sources.import_lines import INSERT, MALFORMED, select_lines
from lendlake.sources.scratch import materialize, scratch_scope
from lendlake.sources.snapshot import Snapshot
from lendlake.sources.tables import read_table

DECISIONS = "insert_decisions"
QUARANTINE = "refused_inserts"
INSERTED_LOANS = "inserted_loans"


def import_new_rows(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    all_or_nothing: bool = False,
) -> DataFrame:
    """Import rows into all ten tables, enforcing all constraints, and return each line's status.

    Parent tables are processed before child tables, so a line may reference a row inserted by
    another. With `all_or_nothing`, any rejected line fails the job and nothing is published.
    """
    snapshot = Snapshot.continuing(spark, source, target)
    apply_inserts(
        snapshot, read_table(spark, source, "import_lines"), {}, all_or_nothing
    )
    snapshot.publish()
    return snapshot[DECISIONS]


def apply_inserts(
    snapshot: Snapshot,
    lines: DataFrame,
    reserved_ids: Mapping[str, DataFrame],
    all_or_nothing: bool = False,
) -> None:
    """Validate pending inserts and write their decisions and rows without publishing.

    `reserved_ids` maps key columns to additional `ids_in_use` that generated ids must avoid.
    """
    lines = _undecided_inserts(snapshot, lines)
    if DECISIONS in snapshot and lines.isEmpty():
        return
    is_known_table = col("target_table").isin(*STORED_TABLES)
    unknown_table_lines = lines.filter(~is_known_table).withColumn(
        "status", lit(MALFORMED)
    )
    with scratch_scope(snapshot.spark):
        decisions = _decide_all(lines.filter(is_known_table), snapshot)
        lines_with_status = union_all(
            df.select(unknown_table_lines.columns)
            for df in (unknown_table_lines, *decisions.values())
        )
        if all_or_nothing:
            require_accepted(lines_with_status)
        _write(snapshot, decisions, lines_with_status, reserved_ids)


def insert_loans(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Append the imported loans, generating ids where requested and applying both date rules.

    Returns each inserted loan with its import line and the line's original key as `given_id`.
    """
    snapshot = Snapshot.continuing(spark, source, target)
    lines = select_lines(read_table(spark, source, "import_lines"), LOANS)
    lines = _undecided_inserts(snapshot, lines)
    with scratch_scope(spark):
        decisions = decide_inserts(lines, LOANS, snapshot)
        _write(
            snapshot, {LOANS: decisions}, decisions.select(*lines.columns, "status"), {}
        )
    snapshot.publish()
    return snapshot[INSERTED_LOANS]


def _undecided_inserts(snapshot: Snapshot, lines: DataFrame) -> DataFrame:
    return unseen(
        lines.filter(col("change_kind") == INSERT), snapshot.get(DECISIONS), "line_id"
    )


def _iter_dependency_levels() -> Iterator[list[Table]]:
    """Yield the tables in topological levels, each with foreign keys only to earlier levels."""
    pending = dict(STORED_TABLES)
    while pending:
        ready = [
            name
            for name, table in pending.items()
            if not any(field.parent in pending for field in table.foreign_keys)
        ]
        yield [pending.pop(name) for name in ready]


def _decide_all(lines: DataFrame, snapshot: Snapshot) -> dict[Table, DataFrame]:
    # Sort by target table so that each table's scan can skip the other tables' data pages.
    lines = materialize(lines.sortWithinPartitions("target_table"))
    decisions, parent_rows = {}, {}

    def validate_inserts(table: Table) -> None:
        decisions[table] = decide_inserts(
            select_lines(lines, table), table, snapshot, parent_rows
        )
        if table.key:
            parent_rows[table.name] = referenceable_rows(decisions[table], table)

    for level in _iter_dependency_levels():
        map_concurrently(snapshot.spark, validate_inserts, level)
    return decisions


def _write(
    snapshot: Snapshot,
    decisions: dict[Table, DataFrame],
    lines_with_status: DataFrame,
    reserved_ids: Mapping[str, DataFrame],
) -> None:
    """Append each table's accepted rows, log every line's status and quarantine rejected lines."""

    def insert_rows(table: Table) -> None:
        excluded_ids = [reserved_ids[table.key]] if table.key in reserved_ids else []
        new_rows = rows_to_insert(decisions[table], table, snapshot, excluded_ids)
        if table == LOANS:
            new_rows = snapshot.append(INSERTED_LOANS, new_rows)
        append_rows(snapshot, table, new_rows.select(table.columns))

    run_concurrently(
        snapshot.spark,
        lambda: snapshot.append(
            DECISIONS, lines_with_status.select("line_id", "target_table", "status")
        ),
        lambda: snapshot.append(QUARANTINE, refused(lines_with_status)),
        *(partial(insert_rows, table) for table in decisions),
    )
