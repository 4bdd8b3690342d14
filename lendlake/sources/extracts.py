"""Partitioned Parquet extracts at stable paths, for consumers that are not snapshot-aware.

New partitions are staged and then renamed into place, so readers never see a partially written or
duplicated partition. Replaced partitions are archived under `_replaced`, which Parquet readers
skip. If a job stops between a partition's two renames, that partition is missing until a rerun.
"""

from collections.abc import Collection
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession

from lendlake.sources import files
from lendlake.sources.scratch import create_scratch_folder


def replace_partitions(
    df: DataFrame,
    target: str | None,
    name: str,
    partition_expr: Column,
    values: Collection[str] = (),
) -> DataFrame:
    """Overwrite `<target>/<name>` with `df`, or only the partitions in `values` if given.

    `partition_expr` is a named string expression that gives each row's partition value. Returns
    the full extract read back from storage, including the partition column. Without a target, the
    extract is written to the shared scratch folder.
    """
    spark = df.sparkSession
    target = target or create_scratch_folder(spark, "output")
    staging_path = f"{target}/_new/{uuid4().hex}"
    df = df.select("*", partition_expr)
    partition_col = df.columns[-1]
    files.write_parquet(
        df if len(values) == 1 else df.hint("rebalance", partition_col),
        staging_path,
        partition_col,
    )
    live_path = commit_staged_partitions(
        spark, staging_path, target, name, partition_col, values
    )
    return spark.read.schema(df.schema).parquet(live_path)


def commit_staged_partitions(
    spark: SparkSession,
    staging_path: str,
    target: str,
    name: str,
    partition_col: str,
    values: Collection[str] = (),
) -> str:
    """Move the staged `<partition_col>=` folders into `<target>/<name>` and return that path.

    All existing partitions are replaced by default. If `values` is given, only those that are
    listed in it or have a staged counterpart are replaced.
    """
    live_path = f"{target}/{name}"
    archive_path = f"{target}/_replaced/{uuid4().hex}"

    def list_partitions(folder: str) -> set[str]:
        return {
            entry
            for entry in files.list_names(spark, folder)
            if entry.startswith(f"{partition_col}=")
        }

    files.make_folder(spark, live_path)
    existing = list_partitions(live_path)
    staged = list_partitions(staging_path)
    outdated = (
        existing & (staged | {f"{partition_col}={value}" for value in values})
        if values
        else existing
    )
    for partition in sorted(outdated | staged):
        if partition in outdated:
            files.move(
                spark, f"{live_path}/{partition}", f"{archive_path}/{name}/{partition}"
            )
        if partition in staged:
            files.move(spark, f"{staging_path}/{partition}", f"{live_path}/{partition}")
    return live_path
