"""Helpers for building small test tables and comparing results. People and books are fictional."""

import math
import os
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lendlake.operators.sizing import ROWS_PER_TASK_CONF_KEY
from lendlake.schema import ALL_TABLES
from lendlake.sources import files
from lendlake.sources.keyed import ROWS_PER_FOLDER_SETTING
from lendlake.sources.snapshot import Snapshot
from tests.by_hand import ReferenceDesk

Rows = Sequence[tuple]

# Disable broadcast joins and partition coalescing so small tables behave like large ones.
LARGE_SCALE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
# Make AQE treat a hot key with only a few thousand rows as skewed.
AGGRESSIVE_SKEW_JOIN_SETTINGS = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


def to_arrow_table(name: str, rows: Rows) -> pa.Table:
    table = ALL_TABLES[name]
    records = [dict(zip(table.columns, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(table.schema))


def write_tables(source_dir: Path, tables: Mapping[str, Rows]) -> str:
    """Write all tables to a source directory and return its path. Omitted tables are empty."""
    for name in ALL_TABLES:
        append_file(source_dir, name, tables.get(name, []))
    return str(source_dir)


def append_file(source_dir: Path | str, name: str, rows: Rows) -> None:
    """Append a Parquet file to a table or feed, with a later mtime than the previous files."""
    table_dir = Path(source_dir, f"{name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    part_number = len(list(table_dir.iterdir()))
    path = table_dir / f"part-{part_number:03d}.parquet"
    pq.write_table(to_arrow_table(name, rows), path)
    os.utime(path, (1_700_000_000 + part_number,) * 2)


def load_tables(source_dir: Path | str) -> dict[str, list[tuple]]:
    return {
        name: _to_tuples(pq.read_table(Path(source_dir, f"{name}.parquet")))
        for name in ALL_TABLES
    }


def create_df(spark: SparkSession, schema: str, rows: Rows) -> DataFrame:
    """Create a small DataFrame through Arrow so that no Python worker is needed."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as tuples, preserving row order."""
    return _to_tuples(df.toArrow())


def bag(rows: DataFrame | Iterable[tuple]) -> list[tuple]:
    """Return rows as sorted tuples, nulls first, for order-insensitive comparison."""
    rows = collect_rows(rows) if isinstance(rows, DataFrame) else map(tuple, rows)
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def run_sql(sql: str, source_dir: Path | str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in ALL_TABLES:
            connection.register(
                name, pq.read_table(Path(source_dir, f"{name}.parquet"))
            )
        return connection.sql(sql).to_arrow_table()


def fetch_sql_rows(sql: str, source_dir: Path | str) -> list[tuple]:
    return _to_tuples(run_sql(sql, source_dir))


def assert_matches_sql(df: DataFrame, sql: str, source_dir: Path | str) -> None:
    """Assert that columns, types and rows match the SQL, in order if it has a final ORDER BY."""
    actual = df.toArrow()
    expected = run_sql(sql, source_dir)
    assert _get_column_types(actual) == _get_column_types(expected), (
        _get_column_types(actual),
        _get_column_types(expected),
    )
    normalize = list if "\nORDER BY" in sql else bag
    assert_same_rows(normalize(_to_tuples(actual)), normalize(_to_tuples(expected)))


def assert_same_rows(actual: Rows, expected: Rows, tolerance: float = 1e-9) -> None:
    def values_match(a: object, b: object) -> bool:
        both_floats = isinstance(a, float) and isinstance(b, float)
        return (
            math.isclose(a, b, rel_tol=tolerance, abs_tol=1e-12)
            if both_floats
            else a == b
        )

    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def collect_statuses(decisions_df: DataFrame) -> dict[int, str]:
    """Return each row's `status` keyed by the first column, which must be unique."""
    rows = collect_rows(decisions_df.select(decisions_df.columns[0], "status"))
    assert len(dict(rows)) == len(rows)
    return dict(rows)


def assert_desk_state(snapshot: Snapshot, reference: ReferenceDesk) -> None:
    """Assert that loans and links match the reference and new loan IDs follow checkout order."""
    loans = bag(snapshot["loans"])
    existing_loans = loans[: len(reference.loans)]
    new_loans = loans[len(reference.loans) :]
    assert existing_loans == bag(reference.loans.values())
    assert [loan[1:] for loan in new_loans] == [
        checkout[1:] for checkout in reference.checkouts
    ]
    assert len({loan[0] for loan in loans}) == len(loans)
    new_links = [
        (loan[0], checkout[0]) for loan, checkout in zip(new_loans, reference.checkouts)
    ]
    assert bag(snapshot["loans_copies"]) == bag(reference.links + new_links)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def find_auto_partitioned_groupings(df: DataFrame) -> set[str]:
    """Return the grouping keys of aggregations that Spark partitions automatically by byte size."""
    grouping_keys = re.findall(
        r"Aggregate\(keys=\[(.*?)\].*\n.*Exchange.*ENSURE_REQ", get_executed_plan(df)
    )
    return set(re.findall(r"(\w+)#", " ".join(grouping_keys)))


def collect_row_metrics(df: DataFrame) -> Counter[str]:
    """Execute a DataFrame and return its `scanned` and `shuffled` row counts."""
    metrics = {
        "FileSourceScanExec": ("scanned", "numOutputRows"),
        "ShuffleExchangeExec": ("shuffled", "shuffleRecordsWritten"),
    }
    df = df.select("*")
    df.collect()
    row_counts = Counter()
    nodes = [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        node_type = node.getClass().getSimpleName()
        if node_type in metrics:
            name, metric = metrics[node_type]
            row_counts[name] += node.metrics().apply(metric).value()
        if node_type == "AdaptiveSparkPlanExec":
            nodes.append(node.executedPlan())
        elif node_type.endswith("QueryStageExec"):
            nodes.append(node.plan())
        for subplans in (node.children(), node.subqueries()):
            nodes += [subplans.apply(n) for n in range(subplans.size())]
    return row_counts


@contextmanager
def work_of_writes() -> Iterator[Counter[str]]:
    """Sum `collect_row_metrics` over all batch writes in the block, including scratch tables."""
    original_write = files.write_parquet
    write_metrics = []
    total = Counter()

    def measure_and_write(rows: DataFrame, *args: object, **kwargs: object) -> None:
        if not rows.isStreaming:
            write_metrics.append(collect_row_metrics(rows))
        original_write(rows, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(files, "write_parquet", measure_and_write)
        yield total
    total.update(sum(write_metrics, Counter()))


@contextmanager
def stop_before_publishing(
    after: int = 0, raised_as: type[Exception] = InterruptedError
) -> Iterator[None]:
    """Allow `after` publishes, interrupt the next, and expect the block to raise `raised_as`."""
    original_publish = Snapshot.publish
    attempts = count()

    def publish_or_raise(snapshot: Snapshot, **progress: object) -> None:
        if next(attempts) >= after:
            raise InterruptedError
        original_publish(snapshot, **progress)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(raised_as):
        patch.setattr(Snapshot, "publish", publish_or_raise)
        yield


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def rows_per_folder_settings(rows: int) -> dict[str, str]:
    """Return settings that give small tables many key ranges and force lookups over full scans."""
    return {
        ROWS_PER_FOLDER_SETTING: str(rows),
        "spark.sql.autoBroadcastJoinThreshold": "1",
    }


def rows_per_task_settings(rows: int) -> dict[str, str]:
    """Return settings that spread aggregations of small tables across many tasks."""
    return LARGE_SCALE_SETTINGS | {ROWS_PER_TASK_CONF_KEY: str(rows)}


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    def format_type(data_type: pa.DataType) -> str:
        return (
            f"list of {data_type.value_type}"
            if pa.types.is_list(data_type)
            else str(data_type)
        )

    return [(field.name, format_type(field.type)) for field in table.schema]
