"""Streaming data quality checks for import lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from lendlake.session import run_concurrently
from lendlake.sources.import_lines import SOUND, validate_lines
from lendlake.sources.snapshot import Snapshot
from lendlake.streaming.runner import TriggerSettings, read_feed, run_stream

STAGING = "staged_lines"
QUARANTINE = "quarantined_lines"
COUNTS = "import_quality"


def stream_import_quality(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: TriggerSettings = TriggerSettings(),
) -> DataFrame:
    """Stage valid lines by table, quarantine invalid ones, and count verdicts per import batch."""
    lines = validate_lines(read_feed(spark, source, "import_lines", pace))
    snapshot = Snapshot.for_output(spark, target)
    run_stream(COUNTS, lines, snapshot, _route, pace)
    return snapshot[COUNTS]


def _route(snapshot: Snapshot, lines: DataFrame) -> None:
    is_valid = col("verdict") == SOUND
    group_cols = ["batch_no", "target_table", "verdict"]
    partial_counts = lines.select(*group_cols, lit(1).alias("n_lines"))
    if COUNTS in snapshot:
        partial_counts = partial_counts.unionByName(snapshot[COUNTS])
    counts = partial_counts.groupBy(group_cols).agg(F.sum("n_lines").alias("n_lines"))
    partition_col = col("target_table").alias("table")
    run_concurrently(
        snapshot.spark,
        lambda: snapshot.append(
            STAGING, lines.filter(is_valid).drop("verdict"), by=partition_col
        ),
        lambda: snapshot.append(QUARANTINE, lines.filter(~is_valid)),
        lambda: snapshot.replace(COUNTS, counts),
    )
