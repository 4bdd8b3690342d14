"""Run a streaming job over a feed with exactly-once micro-batch processing."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from lendlake.schema import FEEDS
from lendlake.sources.scratch import materialize, scratch_scope
from lendlake.sources.snapshot import Snapshot

ApplyBatch = Callable[[Snapshot, DataFrame], None]


@dataclass(frozen=True)
class TriggerSettings:
    """Micro-batch size and trigger interval for a feed.

    `files_per_batch` limits the files per micro-batch; the oldest are read first. If `every` is
    set, e.g. to "1 minute", the job keeps polling instead of stopping once it has caught up.
    """

    files_per_batch: int | None = None
    every: str | None = None


def read_feed(
    spark: SparkSession, source: str, name: str, settings: TriggerSettings
) -> DataFrame:
    """Read a feed from `source` as a Parquet file stream with its declared schema."""
    reader = spark.readStream.schema(FEEDS[name].schema).option("maxFileAge", "36500d")
    if settings.files_per_batch:
        reader = reader.option("maxFilesPerTrigger", settings.files_per_batch)
    (feed,) = Snapshot(spark, source).parts(name)
    parent, _, basename = feed.path.rpartition("/")
    # A plain streaming source path must be a directory, but a glob can also match a single file.
    return reader.parquet(f"{parent}/{{{basename}}}")


def run_stream(
    name: str,
    stream_df: DataFrame,
    snapshot: Snapshot,
    apply_batch: ApplyBatch,
    settings: TriggerSettings,
) -> None:
    """Write each micro-batch to the snapshot with `apply_batch`, then publish it.

    The query ID and batch ID are published together with the writes, so a batch that Spark replays
    after a restart is skipped if it was already committed.
    """
    spark = snapshot.spark
    progress_key = f"{name}_last_batch"

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_key = [
            spark.sparkContext.getLocalProperty("sql.streaming.queryId"),
            batch_id,
        ]
        if snapshot.progress.get(progress_key) == batch_key:
            return
        with scratch_scope(spark):
            # Read the batch back in the job's own session, where Spark also has size statistics.
            apply_batch(snapshot, materialize(batch_df, spark))
            snapshot.merge_appends()
            snapshot.publish(**{progress_key: batch_key})

    trigger = (
        {"processingTime": settings.every} if settings.every else {"availableNow": True}
    )
    query = (
        stream_df.writeStream.option(
            "checkpointLocation", f"{snapshot.folder}/_streams/{name}"
        )
        .foreachBatch(publish_batch)
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if progress_key not in snapshot.progress:
        # The feed has no files yet. Publish an empty batch to create the job's tables.
        publish_batch(spark.createDataFrame([], stream_df.schema), -1)
