"""Tests that the slot lookup table is balanced and stable, and determines each row's shard."""

from collections import Counter
from hashlib import sha256
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from xxhash import xxh64

from lendlake.llm.sharding import (
    assign_shards,
    build_slot_table,
    repartition_by_shard,
    write_shards,
)
from tests.llm.support import EDGE_CASE_ROWS, assert_extra_columns_kept, documents
from tests.support import bag, get_executed_plan


@pytest.mark.parametrize(
    ("n_shards", "n_slots"), [(1, 2), (7, 7), (10, 1009), (256, 65_537)]
)
def test_slots_are_balanced_across_shards(n_shards, n_slots):
    slot_counts = Counter(build_slot_table(range(n_shards), n_slots))
    assert len(slot_counts) == n_shards and slot_counts.total() == n_slots
    assert max(slot_counts.values()) - min(slot_counts.values()) <= 1


@pytest.mark.parametrize(
    ("shards", "n_slots"), [([0], 2), ([3, 1, 40], 7), (range(5), 101)]
)
def test_slot_table_matches_round_robin_over_preference_lists(shards, n_slots):
    preferences, table = {}, [None] * n_slots
    for shard in sorted(shards):
        stride, offset = divmod(
            int.from_bytes(sha256(b"shard-%d" % shard).digest(), "big"), n_slots
        )
        stride = stride % (n_slots - 1) + 1
        preferences[shard] = [
            slot % n_slots for slot in range(offset, offset + n_slots * stride, stride)
        ]
        assert sorted(preferences[shard]) == list(range(n_slots))
    while None in table:
        for shard, preferred_slots in preferences.items():
            for slot in [slot for slot in preferred_slots if table[slot] is None][:1]:
                table[slot] = shard
    assert build_slot_table(shards, n_slots) == table


def test_removing_a_shard_reassigns_few_slots_between_remaining_shards():
    before = build_slot_table(range(50))
    after = build_slot_table(set(range(50)) - {17})
    n_reassigned = sum(old != new for old, new in zip(before, after) if old != 17)
    assert n_reassigned < 0.01 * len(before)


@pytest.mark.parametrize(
    ("shards", "n_slots"), [([], 7), (range(8), 7), ([1], 9), ([1], 1)]
)
def test_rejects_invalid_slot_table_arguments(shards, n_slots):
    with pytest.raises(ValueError):
        build_slot_table(shards, n_slots)


def test_assigns_rows_to_shards_by_hash_slot(spark):
    rows = [(n, "x") for n in range(200)] + EDGE_CASE_ROWS
    table = build_slot_table(range(5), 101)
    expected = []
    for doc_id, text in rows:
        key = (
            (text or "").encode()
            if doc_id is None
            else doc_id.to_bytes(8, "little", signed=True)
        )
        slot = int.from_bytes(xxh64(key, 42).digest(), "big", signed=True) % 101
        expected.append((doc_id, text, slot, table[slot]))
    sharded_df = repartition_by_shard(documents(spark, rows), range(5), 101)
    assert bag(sharded_df.select("doc_id", "text", "slot", "shard")) == bag(expected)
    assert_extra_columns_kept(sharded_df, replaced=["slot", "shard"])


def test_shard_assignment_uses_broadcast_join_without_python_udfs(spark, small):
    plan = get_executed_plan(
        assign_shards(spark.read.parquet(f"{small}/documents.parquet"))
    )
    assert "BroadcastHashJoin" in plan
    assert not any(
        operator in plan for operator in ("hashpartitioning", "Python", "Arrow", "RDD")
    )


def test_writes_one_directory_per_shard_and_does_not_overwrite(spark, target):
    docs_df = documents(spark, [(n, "x") for n in range(90)])
    shard_sizes = dict(bag(write_shards(docs_df, target, range(3))))
    assert sum(shard_sizes.values()) == 90
    assert {path.name for path in Path(target).glob("shard=*")} == {
        f"shard={n}" for n in range(3)
    }
    with pytest.raises(AnalysisException):
        write_shards(docs_df, target, range(3))


def test_handles_empty_input(spark, target):
    assert bag(write_shards(documents(spark, []), target)) == []
