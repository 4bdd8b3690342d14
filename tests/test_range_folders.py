"""Rows are written to their key-range partition without a string column for the partition name."""

from lendlake.sources import files
from lendlake.sources.keyed import Folder, KeyedTable
from lendlake.sources.snapshot import Snapshot
from tests.support import bag, rows_per_folder_settings, settings


def test_rows_are_routed_to_key_ranges_by_numeric_partition_id(
    spark, target, monkeypatch
):
    original_write = files.write_parquet
    seen_dtypes = set()

    def spy_write(df, *args):
        seen_dtypes.update(dtype for _, dtype in df.dtypes)
        original_write(df, *args)

    monkeypatch.setattr(files, "write_parquet", spy_write)
    snapshot = Snapshot(spark, target)
    with settings(spark, rows_per_folder_settings(100)):
        KeyedTable(snapshot, "t", "id").write(spark.range(1_200))
    assert "string" not in seen_dtypes
    assert len(snapshot.parts("t")) > 8 and bag(snapshot["t"]) == bag(
        spark.range(1_200)
    )
    for part in snapshot.parts("t"):
        _, low, high = Folder.named(part.partition)
        assert part.path.endswith(f"/keys={part.partition}")
        assert all(
            low <= key <= high for (key,) in bag(snapshot.read("t", [part.partition]))
        )
