"""Intermediate tables stored in the cluster's shared folder, so that they survive executor loss."""

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from lendlake.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)
_table_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a folder in its warehouse."""
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if folder:
        return folder
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    if warehouse.startswith("file:") and not context.master.startswith("local"):
        raise ValueError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    return f"{warehouse.rstrip('/')}/lendlake-scratch"


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a new folder that is deleted when the enclosing `scratch_scope` or the app exits."""
    scope_folder = _scope_folder.get()
    folder = f"{scope_folder or get_shared_folder(spark)}/{prefix}-{uuid4().hex}"
    if not scope_folder:
        fs, path = files.resolve_hadoop_path(spark, folder)
        fs.mkdirs(path)
        fs.deleteOnExit(path)
    return folder


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write `rows` to a scratch folder and read them back, using the `spark` session if given.

    This truncates the lineage and gives Spark the actual size of the result, so that it broadcasts
    a small one and shuffles a large one.
    """
    spark = spark or rows.sparkSession
    folder = create_scratch_folder(spark, "step")
    files.write_parquet(rows, f"{folder}/rows")
    table = spark.read.schema(rows.schema).parquet(f"{folder}/rows")
    _table_folders[table] = folder
    return table


def materialize_partitions(rows: DataFrame, column: str) -> dict[int, str]:
    """Write `rows` to a scratch folder, partitioned by a non-null integer column.

    Return a mapping from partition value to path.
    """
    spark = rows.sparkSession
    folder = f"{create_scratch_folder(spark, 'step')}/rows"
    files.write_parquet(rows.hint("rebalance", column), folder, column)
    names = (
        name
        for name in files.list_names(spark, folder)
        if name.startswith(f"{column}=")
    )
    return {int(name.partition("=")[2]): f"{folder}/{name}" for name in names}


def release(*tables: DataFrame) -> None:
    """Delete the files of tables returned by `materialize`. The tables must not be read again."""
    for table in tables:
        _remove_folder(table.sparkSession, _table_folders.pop(table))


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Store the block's intermediate tables in a new folder, and delete that folder on exit."""
    folder = create_scratch_folder(spark, "scope")
    token = _scope_folder.set(folder)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        _remove_folder(spark, folder)


@contextmanager
def shuffles_freed_early(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete each query's shuffle files when it ends instead of on garbage collection.

    This suits a series of `materialize` calls, whose shuffles are never read again. Other queries
    in the session remain correct, but cannot reuse a finished query's shuffle output.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING, "false")
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def _remove_folder(spark: SparkSession, scratch_folder: str) -> None:
    fs, path = files.resolve_hadoop_path(spark, scratch_folder)
    fs.delete(path, True)
    fs.cancelDeleteOnExit(path)
