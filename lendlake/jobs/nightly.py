"""Update all ten tables from both feeds and publish them as a single new version."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from lendlake.functions.fields import try_cast_integer
from lendlake.jobs import desk, inserts, updates
from lendlake.operators.changes import boundary_ids, unseen
from lendlake.operators.joins import union_all
from lendlake.schema import ALL_TABLES, DESK_REQUESTS, STORED_TABLES
from lendlake.session import map_concurrently
from lendlake.sources.desk import CHECKOUT
from lendlake.sources.import_lines import (
    CHANGE_KINDS,
    INSERT,
    MALFORMED,
    UPDATE,
    explode_line_fields,
)
from lendlake.sources.scratch import materialize, scratch_scope
from lendlake.sources.snapshot import Snapshot
from lendlake.sources.tables import require_columns

SKIPPED_LINES = "skipped_lines"


def advance_snapshot(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Apply imported inserts, then imported updates, then desk requests, and publish once.

    The stages follow the rules of `import_new_rows`, `import_row_updates` and `replay_desk_log`.
    Each reads the previous stage's output, including loans from earlier runs. Generated ids exclude
    every id referenced in either feed, so that no line or request accidentally matches a new row.

    Changes become visible only after the last stage. A restart resumes after the completed stages,
    and no line or request is ever applied twice.

    Returns the `stage`, `record_id`, `subject` and `status` of each line and request, plus the
    lending `library_id` for accepted checkouts. A line that is neither an insert nor an update is
    `skipped` as malformed.
    """
    source_snapshot = Snapshot(spark, source)
    map_concurrently(
        spark, lambda name: require_columns(source_snapshot, name), ALL_TABLES
    )
    # List input files once, so that a file arriving mid-run is deferred entirely to the next run.
    lines = source_snapshot["import_lines"]
    requests = source_snapshot["desk_requests"]
    snapshot = Snapshot.continuing(spark, source, target)
    snapshot.resume_draft()
    with scratch_scope(spark):
        reserved_ids = _get_reserved_ids(lines, requests)
        inserts.apply_inserts(snapshot, lines, reserved_ids)
        snapshot.save_draft()
        updates.apply_updates(snapshot, lines)
        _skip_other_lines(snapshot, lines)
        snapshot.save_draft()
        desk.apply_requests(snapshot, requests, [reserved_ids["loan_id"]])
        snapshot.save_draft()
    snapshot.publish_if_changed()
    return _summarize_outcomes(snapshot)


def _get_reserved_ids(lines: DataFrame, requests: DataFrame) -> dict[str, DataFrame]:
    """Return the ids in either feed that generated ids must avoid, keyed by column name."""
    keys = {table.key for table in STORED_TABLES.values() if table.key}
    imported_ids = explode_line_fields(lines, lambda field: field.name in keys).select(
        "column.name", try_cast_integer(col("text")).alias("id")
    )
    request_keys = [column for column in DESK_REQUESTS.columns if column in keys]
    referenced_ids = imported_ids.unionByName(
        requests.unpivot([], request_keys, "name", "id")
    )
    referenced_ids = materialize(
        boundary_ids(referenced_ids.withColumn("only_named", lit(True)), "name")
    )
    return {key: referenced_ids.filter(col("name") == key).drop("name") for key in keys}


def _skip_other_lines(snapshot: Snapshot, lines: DataFrame) -> None:
    malformed_lines = lines.filter(~col("change_kind").isin(*CHANGE_KINDS))
    malformed_lines = unseen(malformed_lines, snapshot.get(SKIPPED_LINES), "line_id")
    if SKIPPED_LINES not in snapshot or not malformed_lines.isEmpty():
        snapshot.append(
            SKIPPED_LINES, malformed_lines.withColumn("status", lit(MALFORMED))
        )


def _summarize_outcomes(snapshot: Snapshot) -> DataFrame:
    def select_outcomes(stage: str, df: DataFrame, *columns: Column | str) -> DataFrame:
        output_columns = ("stage", "record_id", "subject", "status", "library_id")
        return df.select(lit(stage), *columns).toDF(*output_columns)

    null_library_id = lit(None).cast("long")
    line_columns = ("line_id", "target_table", "status", null_library_id)
    checkouts = snapshot[desk.CHECKOUTS.log]
    other_requests = desk.request_statuses(snapshot).filter(col("kind") != CHECKOUT)
    return union_all(
        [
            select_outcomes(INSERT, snapshot[inserts.DECISIONS], *line_columns),
            select_outcomes(UPDATE, updates.update_statuses(snapshot), *line_columns),
            select_outcomes("skipped", snapshot[SKIPPED_LINES], *line_columns),
            select_outcomes(
                "desk", checkouts, "seq", lit(CHECKOUT), "status", "library_id"
            ),
            select_outcomes(
                "desk", other_requests, "seq", "kind", "status", null_library_id
            ),
        ]
    )
