"""Read library tables using their declared schemas."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from lendlake.schema import KNOWN_TABLES
from lendlake.sources.snapshot import Snapshot

Tables = Mapping[str, DataFrame]

# A report's input: a folder path, or a mapping from table name to DataFrame.
Source = str | Tables


class SchemaError(ValueError):
    """Raised when stored data does not conform to its table's declared schema."""


def open_tables(spark: SparkSession, source: Source) -> Tables:
    """Return the tables of `source` by name, all from the same version."""
    return source if isinstance(source, Mapping) else Snapshot(spark, source)


def read_tables(spark: SparkSession, source: Source, *names: str) -> list[DataFrame]:
    """Read the named tables, all from the same version of `source`."""
    tables = open_tables(spark, source)
    return [tables[name] for name in names]


def read_table(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Read a single table from `source`."""
    return read_tables(spark, source, name)[0]


def require_columns(snapshot: Snapshot, name: str) -> None:
    """Fail if a table's files lack a declared column, which Spark would read as all null."""
    for part in snapshot.parts(name):
        actual = {
            column.lower() for column in snapshot.spark.read.parquet(part.path).columns
        }
        missing = [
            column for column in KNOWN_TABLES[name].columns if column not in actual
        ]
        if missing:
            raise SchemaError(f"{part.path} lacks the columns {', '.join(missing)}")
