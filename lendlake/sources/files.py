"""File utilities for any Hadoop-compatible file system available to Spark."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

LOOKUP_PAGE_ROWS = 2_000

_LOOKUP_GROUP_ROWS = 100_000


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` as an absolute URI without a trailing slash."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in `folder`, or an empty list if it doesn't exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents if they don't exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, path: str, new_path: str) -> None:
    """Move a file or folder within a file system. Fails if the destination exists."""
    (fs, source), (_, destination) = resolve_hadoop_path(
        spark, path
    ), resolve_hadoop_path(spark, new_path)
    fs.mkdirs(destination.getParent())
    if fs.exists(destination) or not fs.rename(source, destination):
        raise FileExistsError(new_path)


def copy(spark: SparkSession, path: str, new_path: str) -> None:
    """Copy a small file or folder. The destination must not already exist."""
    (fs, source), (_, destination) = resolve_hadoop_path(
        spark, path
    ), resolve_hadoop_path(spark, new_path)
    file_util = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil")
    file_util.copy(fs, source, fs, destination, False, False, fs.getConf())


def get_file_size(spark: SparkSession, path: str) -> int:
    """Return the file size in bytes."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.getFileStatus(hadoop_path).getLen()


def fingerprint(spark: SparkSession, path: str) -> list[int]:
    """Return a path's file count, total size and modification time, for change detection."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    summary = fs.getContentSummary(hadoop_path)
    modified_at = fs.getFileStatus(hadoop_path).getModificationTime()
    return [summary.getFileCount(), summary.getLength(), modified_at]


def write_parquet(
    rows: DataFrame,
    folder: str,
    partition_by: str | None = None,
    sorted_by: str | None = None,
) -> None:
    """Write Parquet to a new folder, failing if it exists. Callers track completion themselves.

    If `sorted_by` is given, files are sorted and optimized for lookups on that column, with small
    pages and a Bloom filter per row group.
    """
    options = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": False}
    if sorted_by:
        rows = rows.sortWithinPartitions(*filter(None, [partition_by, sorted_by]))
        options |= {
            "parquet.block.row.count.limit": _LOOKUP_GROUP_ROWS,
            "parquet.page.row.count.limit": LOOKUP_PAGE_ROWS,
            f"parquet.bloom.filter.enabled#{sorted_by}": True,
            f"parquet.bloom.filter.expected.ndv#{sorted_by}": _LOOKUP_GROUP_ROWS,
        }
    rows.write.options(**options).parquet(
        folder, mode="errorifexists", partitionBy=partition_by
    )


def read_text(spark: SparkSession, path: str) -> str:
    """Return the contents of a UTF-8 file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return stream.readAllBytes().decode()
    finally:
        stream.close()


def create_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a UTF-8 file. Fails if the file exists.

    Object stores cannot check and rename atomically, so two concurrent writers may both succeed.
    """
    temp_path = f"{path}.{uuid4().hex}.draft"
    fs, hadoop_path = resolve_hadoop_path(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    move(spark, temp_path, path)
