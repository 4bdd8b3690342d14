"""Merge imported updates, handling late, duplicate and out-of-order lines.

Conflicts are resolved by last-write-wins: the latest `changed_at`, then the highest `line_id`. The
winning line per key is stored in a state table, so late-arriving older lines cannot overwrite it.
The data and state tables are read and rewritten only in the key ranges affected by new lines.
"""

from collections.abc import Sequence
from functools import partial
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, size, struct, when

from lendlake.jobs.loan_tables import rewrite_rows, get_keyed_table
from lendlake.operators.changes import (
    latest_per_key,
    unseen,
    update_sparsely,
    with_changed_columns,
)
from lendlake.operators.inserts import ORPHAN, screen_lines
from lendlake.operators.joins import union_all
from lendlake.operators.loan_dates import clear_returns_after_loan_date
from lendlake.operators.ordering import with_lead, with_row_number
from lendlake.operators.statuses import ACCEPTED, accepted, refused
from lendlake.schema import COPIES, IMPORT_LINES, LOANS, STORED_TABLES, USERS, Table
from lendlake.session import map_concurrently, run_concurrently
from lendlake.sources import files
from lendlake.sources.import_lines import (
    SOUND,
    UPDATE,
    parse_lines,
    select_lines,
    validate_lines,
)
from lendlake.sources.keyed import KeyedTable
from lendlake.sources.scratch import materialize, scratch_scope
from lendlake.sources.snapshot import Snapshot
from lendlake.sources.tables import read_table

COPY_MOVES = "copy_moves"
COPY_HISTORY = "copy_location_history"
KEYLESS_QUARANTINE = "keyless_refused_changes"

APPLIED = "applied"
SUPERSEDED = "superseded"
UNKNOWN_KEY = "unknown_key"

KEYED_TABLES = tuple(table for table in STORED_TABLES.values() if table.key)
MASTER_TABLES = tuple(table for table in KEYED_TABLES if table not in (LOANS, USERS))


def decisions_table(table: Table) -> str:
    """Return the table name for each line's `status`, used to avoid reprocessing lines."""
    return f"{table.name}_change_decisions"


def winners_table(table: Table) -> str:
    """Return the table name for the winning line of each changed key."""
    return f"{table.name}_winning_lines"


def quarantine_table(table: Table) -> str:
    """Return the table name for rejected lines, stored with the reason in `status`."""
    return f"{table.name}_refused_changes"


def applied_table(table: Table) -> str:
    """Return the table name for applied lines, stored with `row_key` and `changed_columns`."""
    return f"{table.name}_applied_changes"


def import_row_updates(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Apply imported updates to the nine keyed tables and report what each line changed.

    A line is quarantined if it is invalid, matches no existing row (`unknown_key`) or has an
    unknown foreign key (`orphan`). Of the remaining lines for a row, the latest is `applied` and
    the rest are `superseded`. An applied line overwrites every column, subject to the returned-date
    rule for loans, and is reported with its `row_key` and `changed_columns`. No rows are inserted
    or deleted.

    Each line is processed once, so it stays `applied` even if a later run overwrites its row. This
    job and `upsert_users` handle users differently; use only one of them on a target.
    """
    snapshot = Snapshot.continuing(spark, source, target)
    apply_updates(snapshot, read_table(spark, source, "import_lines"))
    snapshot.publish()
    return update_statuses(snapshot)


def apply_updates(
    snapshot: Snapshot, lines: DataFrame
) -> dict[Table, DataFrame] | None:
    """Apply unprocessed updates and record their statuses without publishing the snapshot.

    Returns the rows appended to each `applied_table`, or None if there was nothing to do.
    """
    processed = update_statuses(snapshot) if KEYLESS_QUARANTINE in snapshot else None
    lines = unseen(lines.filter(col("change_kind") == UPDATE), processed, "line_id")
    with scratch_scope(snapshot.spark):
        lines = materialize(lines.sortWithinPartitions("target_table"))
        if processed is not None and lines.isEmpty():
            return None
        applied = _merge_all(snapshot, lines, KEYED_TABLES)
        keyless_lines = validate_lines(lines.filter(~_targets_tables(KEYED_TABLES)))
        status = coalesce(_validation_error(), lit(UNKNOWN_KEY)).alias("status")
        snapshot.append(
            KEYLESS_QUARANTINE, keyless_lines.select(*IMPORT_LINES.columns, status)
        )
    return dict(zip(KEYED_TABLES, applied))


def update_statuses(snapshot: Snapshot) -> DataFrame:
    """Return the status of every line processed by `apply_updates`."""
    applied = union_all(snapshot[applied_table(table)] for table in KEYED_TABLES)
    status = (
        when(col("row_key").isNotNull(), APPLIED)
        .when(col("status") == ACCEPTED, SUPERSEDED)
        .otherwise(col("status"))
    )
    decisions = _read_decisions(snapshot, KEYED_TABLES)
    decisions = decisions.union(snapshot[KEYLESS_QUARANTINE].select(decisions.columns))
    return decisions.join(applied, "line_id", "left").withColumn("status", status)


def refused_updates(snapshot: Snapshot) -> DataFrame:
    """Return the full lines quarantined by `apply_updates`, with the reason in `status`."""
    table_names = [*map(quarantine_table, KEYED_TABLES), KEYLESS_QUARANTINE]
    return union_all(snapshot[name] for name in table_names)


def merge_loan_changes(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write a new version of the loans table, replacing each updated loan with its winning line.

    The returned-date rule applies to updated loans only. Lines that are invalid, match no existing
    loan (`unknown_key`) or reference an unknown branch or user (`orphan`) are quarantined.
    """
    snapshot = Snapshot.continuing(spark, source, target)
    with scratch_scope(spark):
        _merge_table(snapshot, read_table(spark, source, "import_lines"), LOANS)
    snapshot.publish()
    return _with_source_line(snapshot, LOANS)


def merge_master_changes(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Apply imported updates to countries, authors, books, credits, branches, staff and copies.

    Each updated row is replaced by its winning line, so a copy that moved is lent by its new branch
    from then on. Lines that are invalid, match no existing row (`unknown_key`) or have an unknown
    foreign key (`orphan`) are quarantined. Returns each line's `target_table` and `status`.
    """
    snapshot = Snapshot.continuing(spark, source, target)
    lines = read_table(spark, source, "import_lines").filter(
        col("change_kind") == UPDATE
    )
    lines = lines.filter(_targets_tables(MASTER_TABLES)).sortWithinPartitions(
        "target_table"
    )
    with scratch_scope(spark):
        _merge_all(snapshot, materialize(lines), MASTER_TABLES)
    snapshot.publish()
    return _read_decisions(snapshot, MASTER_TABLES)


def upsert_users(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    batches_per_step: int | None = None,
) -> DataFrame:
    """Upsert pending nightly batches into the users table.

    Each line inserts a user or overwrites all their columns. Lines that are invalid or have no
    explicit key (`no_key`) are quarantined. The result does not depend on how batches are grouped,
    so by default they are applied in a single upsert; set `batches_per_step` to publish more often.
    A batch is pending while any of its lines is unprocessed, so it may arrive in several files.
    """
    snapshot = Snapshot.continuing(spark, source, target)
    lines = select_lines(read_table(spark, source, "import_lines"), USERS)
    applied_batches = set(snapshot.progress.get("applied_user_batches", ()))
    lines = unseen(lines, snapshot.get(decisions_table(USERS)), "line_id")
    pending = sorted(
        batch_no for (batch_no,) in lines.select("batch_no").distinct().collect()
    )
    error = when(col("user_id").isNull(), "no_key")
    while pending:
        step_batches = pending[:batches_per_step]
        pending = pending[len(step_batches) :]
        batch = lines.filter(col("batch_no").between(step_batches[0], step_batches[-1]))
        with scratch_scope(spark):
            changes = _resolve_winning_updates(
                snapshot, parse_lines(batch, USERS), error, USERS
            )
            get_keyed_table(snapshot, USERS).upsert(changes.drop("line_id"))
        applied_batches.update(step_batches)
        snapshot.publish(applied_user_batches=sorted(applied_batches))
    return _with_source_line(snapshot, USERS)


def copy_location_history(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the branch ownership history of each copy as numbered versions (SCD Type 2).

    Updates accumulate across runs and each copy's versions are derived from all of its updates, so
    a late-arriving line corrects the adjacent versions. Later runs recompute only the copies with
    new lines and rewrite only their key ranges, unless the copies table itself has changed.
    """
    snapshot = Snapshot.for_output(spark, target)
    tables = Snapshot(spark, source)
    moves, history = (
        KeyedTable(snapshot, name, COPIES.key) for name in (COPY_MOVES, COPY_HISTORY)
    )
    lines = select_lines(tables[IMPORT_LINES.name], COPIES, UPDATE)
    parsed = parse_lines(unseen(lines, snapshot.get(COPY_MOVES), "line_id"), COPIES)
    parsed = parsed.select("line_id", "verdict", "changed_at", "copy_id", "library_id")
    is_valid = col("verdict") == SOUND
    new_moves = snapshot.append(COPY_MOVES, parsed).filter(is_valid)
    copies_fingerprint = _table_fingerprint(tables, COPIES)
    with scratch_scope(spark):
        if snapshot.progress.get("history_origin") != copies_fingerprint:
            history.write(
                build_location_history(
                    tables[COPIES.name], moves.read().filter(is_valid)
                )
            )
        elif not new_moves.isEmpty():
            moves.sort_in_loose_rows()
            copies = (
                get_keyed_table(tables, COPIES)
                .look_up(new_moves)
                .join(new_moves, COPIES.key, "semi")
            )
            versions = build_location_history(
                materialize(copies), moves.look_up(new_moves).filter(is_valid)
            )
            history.upsert(materialize(versions))
    snapshot.publish(history_origin=copies_fingerprint)
    return snapshot[COPY_HISTORY]


def build_location_history(copies: DataFrame, moves: DataFrame) -> DataFrame:
    """Return each copy's stored branch as version 1, plus one version per branch change.

    Moves are deduplicated by copy and timestamp, keeping the highest `line_id`. Only copies with
    moves are sorted, and a copy with many moves (a skewed key) can span multiple tasks.
    """
    moves = latest_per_key(moves, ["copy_id", "changed_at"], ["line_id"])
    moves = moves.select("copy_id", "library_id", col("changed_at").alias("valid_from"))
    moves = materialize(moves.join(copies.select("copy_id"), "copy_id"))
    initial_states = copies.select(
        "copy_id", "library_id", lit(None).cast("timestamp_ntz")
    )
    states = moves.union(
        initial_states.join(moves.select("copy_id").distinct(), "copy_id")
    )
    state = struct("library_id", "valid_from")
    is_same_branch = col("next.library_id").eqNullSafe(col("library_id"))
    changes = (
        with_lead(states, "next", state, ["valid_from"], "copy_id")
        .filter(col("next").isNotNull() & ~is_same_branch)
        .select("copy_id", "next.*")
    )
    # The n-th change ends version n and starts version n + 1.
    changes = with_row_number(changes, "n", ["valid_from"], "copy_id")
    starts = changes.union(initial_states.withColumn("n", lit(0))).withColumn(
        "n", col("n") + 1
    )
    ends = changes.select("copy_id", "n", col("valid_from").alias("valid_to"))
    return starts.join(ends, ["copy_id", "n"], "left").select(
        "copy_id",
        col("n").cast("int").alias("version"),
        "library_id",
        "valid_from",
        "valid_to",
    )


def _table_fingerprint(tables: Snapshot, table: Table) -> str:
    """Return a hash that changes with a table's files. Only plain parts can change in place."""
    parts = [
        (part.path, part.is_plain and files.fingerprint(tables.spark, part.path))
        for part in tables.parts(table.name)
    ]
    return sha256(repr(parts).encode()).hexdigest()


def _targets_tables(tables: Sequence[Table]) -> Column:
    return col("target_table").isin([table.name for table in tables])


def _validation_error() -> Column:
    return when(col("verdict") != SOUND, col("verdict"))


def _read_decisions(snapshot: Snapshot, tables: Sequence[Table]) -> DataFrame:
    return union_all(
        snapshot[decisions_table(table)].select(
            "line_id", lit(table.name).alias("target_table"), "status"
        )
        for table in tables
    )


def _merge_all(
    snapshot: Snapshot, lines: DataFrame, tables: Sequence[Table]
) -> list[DataFrame]:
    """Merge tables concurrently. Updates never change keys, so dependency order is irrelevant."""
    return map_concurrently(
        snapshot.spark, lambda table: _merge_table(snapshot, lines, table), tables
    )


def _merge_table(snapshot: Snapshot, lines: DataFrame, table: Table) -> DataFrame:
    """Validate and merge a table's new updates, rewriting only partitions with changed values."""
    lines = select_lines(lines, table, UPDATE)
    lines = unseen(lines, snapshot.get(decisions_table(table)), "line_id")
    error = when(~col("key_stored"), UNKNOWN_KEY).when(col(ORPHAN), ORPHAN)
    changes = _resolve_winning_updates(
        snapshot, screen_lines(lines, table, snapshot), error, table
    )
    if table == LOANS:
        changes = clear_returns_after_loan_date(changes)
    existing_rows = get_keyed_table(snapshot, table).look_up(changes)
    applied = with_changed_columns(changes, existing_rows, table.key).select(
        "line_id", col(table.key).alias("row_key"), "changed_columns"
    )
    applied = snapshot.append(applied_table(table), applied)
    modified = applied.filter(size("changed_columns") > 0).withColumnRenamed(
        "row_key", table.key
    )
    if not modified.isEmpty():
        update_fn = partial(
            update_sparsely, changes=changes.drop("line_id"), key=table.key
        )
        rewrite_rows(snapshot, table, modified, update_fn)
    return applied


def _resolve_winning_updates(
    snapshot: Snapshot, parsed: DataFrame, error: Column, table: Table
) -> DataFrame:
    """Quarantine invalid lines, record each key's winner and return new winners with `line_id`."""
    status = coalesce(_validation_error(), error, lit(ACCEPTED))
    validated = materialize(parsed.withColumn("status", status))
    candidates = accepted(validated).select(
        *table.columns, "changed_at", "line_id", lit(False).alias("merged")
    )
    state_table = KeyedTable(snapshot, winners_table(table), table.key)
    if state_table.name in snapshot:
        previous_winners = state_table.look_up(candidates).withColumn(
            "merged", lit(True)
        )
        candidates = candidates.unionByName(previous_winners, allowMissingColumns=True)
    latest = latest_per_key(
        candidates, [table.key], ["changed_at", "line_id", "merged"]
    )
    winners = materialize(latest.filter(~col("merged")))

    decisions = validated.select("line_id", "status")
    rejected_lines = refused(validated).select(*IMPORT_LINES.columns, "status")
    winning_lines = winners.select(table.key, "changed_at", "line_id")
    run_concurrently(
        snapshot.spark,
        lambda: snapshot.append(decisions_table(table), decisions),
        lambda: snapshot.append(quarantine_table(table), rejected_lines),
        lambda: state_table.upsert(winning_lines),
    )
    return winners.select(*table.columns, "line_id")


def _with_source_line(snapshot: Snapshot, table: Table) -> DataFrame:
    df = snapshot[table.name]
    if winners_table(table) not in snapshot:
        return df.withColumn("source_line_id", lit(None).cast("long"))
    winners = snapshot[winners_table(table)]
    source_lines = winners.select(table.key, col("line_id").alias("source_line_id"))
    return df.join(source_lines, table.key, "left")
