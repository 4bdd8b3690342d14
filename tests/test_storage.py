"""Tests for snapshot storage and scratch tables."""

import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, floor

from lendlake.sources.scratch import (
    materialize,
    release,
    scratch_scope,
    get_shared_folder,
)
from lendlake.sources.snapshot import Snapshot
from tests.support import bag, create_df


def ids(df):
    return [value for (value,) in bag(df)]


def test_publish_is_atomic_and_readers_are_isolated(spark, target):
    writer = Snapshot(spark, target)
    writer.append("a", spark.range(2))
    writer.append("b", spark.range(1))
    assert not Snapshot(spark, target)
    writer.publish(step=1)
    reader = Snapshot(spark, target)

    writer.append("a", spark.range(5, 6))
    writer.replace("b", spark.range(7, 8))
    writer.publish(step=2)
    latest = Snapshot(spark, target)
    assert (ids(reader["a"]), ids(reader["b"]), reader.progress) == (
        [0, 1],
        [0],
        {"step": 1},
    )
    assert (ids(latest["a"]), ids(latest["b"]), latest.progress) == (
        [0, 1, 5],
        [7],
        {"step": 2},
    )


def test_column_names_can_contain_dots_and_backticks(spark, target):
    names = ["a.b", "c`d"]
    written_df = Snapshot(spark, target).replace(
        "t", spark.range(1).select("id", "id").toDF(*names)
    )
    assert (written_df.columns, list(map(tuple, written_df.collect()))) == (
        names,
        [(0, 0)],
    )


def test_replace_overwrites_or_clears_selected_partitions(spark, target):
    snapshot = Snapshot(spark, target)
    partition_col = floor(col("id") / 10).alias("tens")
    snapshot.replace("t", spark.range(0, 30, 5), by=partition_col)
    snapshot.replace("t", spark.range(11, 12), by=partition_col, partitions=["1", "2"])
    assert ids(snapshot["t"]) == [0, 5, 11]
    assert ids(snapshot.read("t", ["2"])) == []


def test_replaced_and_unpublished_writes_are_listed_as_unused(spark, target):
    snapshot = Snapshot(spark, target)
    partition_col = (col("id") % 2).alias("parity")
    snapshot.replace("t", spark.range(4), by=partition_col)
    snapshot.publish()
    _, odd_part = snapshot.parts("t")
    snapshot.replace("t", spark.range(5, 6), by=partition_col, partitions=["1"])
    snapshot.publish()
    snapshot.append("t", spark.range(1))
    assert Snapshot(spark, target).unused_folders() == [
        odd_part.path,
        snapshot.parts("t")[-1].path,
    ]
    assert ids(Snapshot(spark, target, version=1)["t"]) == [0, 1, 2, 3]


def test_appends_are_compacted_without_rewriting_first_part(spark, target):
    snapshot = Snapshot(spark, target)
    snapshot.append("t", spark.range(0, 1, 1, 1))
    (first_part,) = snapshot.parts("t")
    for n in range(1, 9):
        snapshot.append("t", spark.range(n, n + 1, 1, 1))
        snapshot.merge_appends(at_least=2)
    snapshot.publish()
    published = Snapshot(spark, target)
    assert ids(published["t"]) == list(range(9))
    assert published.parts("t")[0] == first_part and len(published.parts("t")) == 4


def test_second_concurrent_writer_fails_to_publish(spark, target):
    first_writer = Snapshot(spark, target)
    second_writer = Snapshot(spark, target)
    first_writer.publish(by="first")
    with pytest.raises(FileExistsError):
        second_writer.publish(by="second")
    assert Snapshot(spark, target).progress == {"by": "first"}


def test_copied_snapshot_reads_from_new_location(spark, tmp_path, target):
    snapshot = Snapshot(spark, target)
    snapshot.append("t", spark.range(3))
    snapshot.publish()
    copied_snapshot = Snapshot(spark, shutil.copytree(target, tmp_path / "a copy"))
    assert ids(copied_snapshot["t"]) == [0, 1, 2]
    assert all("a copy" in part.path for part in copied_snapshot.parts("t"))


def test_append_supports_partitioned_source_table(spark, tmp_path, target):
    schema = "copy_id bigint, book_id bigint, library_id bigint"
    source = tmp_path / "source"
    copies_df = create_df(spark, schema, [(1, 2, 3)])
    copies_df.write.parquet(f"{source}/copies.parquet", partitionBy="book_id")
    snapshot = Snapshot.continuing(spark, str(source), target)
    snapshot.append("copies", create_df(spark, schema, [(4, 5, 6)]))
    assert bag(snapshot["copies"]) == [(1, 2, 3), (4, 5, 6)]


def test_append_fills_missing_columns_with_null(spark, empty, target):
    snapshot = Snapshot.continuing(spark, empty, target)
    snapshot.append("copies", create_df(spark, "library_id int, copy_id int", [(3, 1)]))
    assert bag(snapshot["copies"]) == [(1, None, 3)]


def test_missing_table_error_includes_table_name(spark, target):
    with pytest.raises(KeyError, match="no table 'loans'"):
        Snapshot(spark, target)["loans"]


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    unscoped_df = materialize(spark.range(2))
    paths_before = set(checkpoint_dir.iterdir())
    with scratch_scope(spark):
        assert all(
            str(checkpoint_dir) in file
            for file in materialize(spark.range(3)).inputFiles()
        )
    assert set(checkpoint_dir.iterdir()) == paths_before
    assert ids(unscoped_df) == [0, 1]


def test_only_materialized_tables_can_be_released(spark, small):
    materialized_df = materialize(spark.range(0, 2, 1, 1))
    (file,) = materialized_df.inputFiles()
    release(materialized_df)
    assert not Path(file.removeprefix("file://")).exists()
    with pytest.raises(KeyError):
        release(Snapshot(spark, small)["loans"])


def session_without_checkpoints(master, warehouse):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(
        sparkContext=context, conf={"spark.sql.warehouse.dir": warehouse}
    )


@pytest.mark.parametrize(
    ("master", "warehouse"), [("local", "file:/a"), ("yarn", "hdfs://b/c")]
)
def test_shared_folder_falls_back_to_warehouse_dir(master, warehouse):
    folder = get_shared_folder(session_without_checkpoints(master, warehouse))
    assert folder == f"{warehouse}/lendlake-scratch"


def test_cluster_with_local_warehouse_requires_checkpoint_dir():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(session_without_checkpoints("yarn", "file:/a"))
