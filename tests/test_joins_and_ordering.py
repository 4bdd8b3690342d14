"""Test the operators that mitigate data skew by spreading hot keys across tasks."""

import logging
import random
from itertools import accumulate, groupby, pairwise, product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, when, xxhash64

from lendlake.operators.changes import (
    boundary_ids,
    ids_in_use,
    update_by_key,
    with_new_ids,
)
from lendlake.operators.joins import fan_out_join, repeat_rows, skew_join
from lendlake.operators.ordering import with_lead, with_running_totals
from lendlake.operators.state_machine import MAX_GUESSES, StateMachine
from tests.support import (
    LARGE_SCALE_SETTINGS,
    AGGRESSIVE_SKEW_JOIN_SETTINGS,
    bag,
    create_df,
    get_executed_plan,
    settings,
)

KEYED_SCHEMA = "key bigint, seq bigint, value bigint"


def make_skewed_rows(values):
    """Return sorted (key, seq, value) rows, more than half of which have key 5."""
    rng = random.Random(0)
    keys = sorted(rng.choice([5] * 12 + list(range(-2, 9))) for _ in range(400))
    return [(key, seq, rng.choice(values)) for seq, key in enumerate(keys)]


def test_skew_join_lets_spark_split_hot_key(spark):
    key = when(col("id") % 3 == 0, 1).otherwise(col("id") % 500).alias("key")
    df = spark.range(0, 60_000, 1, 8).select(key, xxhash64("id").alias("value"))
    with settings(spark, LARGE_SCALE_SETTINGS | AGGRESSIVE_SKEW_JOIN_SETTINGS):
        joined_df = skew_join(df, df.groupBy("key").count(), "key")
        assert len(joined_df.collect()) == 60_000
        assert "skew=true" in get_executed_plan(joined_df)


def test_skew_join_matches_null_keys_only_when_enabled(spark):
    df = create_df(spark, "key bigint", [(1,), (None,)])
    counts_df = df.groupBy("key").count()
    assert bag(skew_join(df, counts_df, "key", "left")) == [(None, None), (1, 1)]
    assert bag(skew_join(df, counts_df, "key", match_nulls=True)) == [(None, 1), (1, 1)]


@pytest.mark.parametrize(("n_left", "n_right"), [(2, 60), (60, 2), (12, 12)])
def test_fan_out_join_spreads_hot_key_across_partitions(spark, n_left, n_right):
    left_df, right_df = (
        create_df(
            spark,
            f"key long, {name} long",
            [*product([1], range(size)), (2, 0), (None, 0)],
        )
        for name, size in (("a", n_left), ("b", n_right))
    )
    joined_df = fan_out_join(left_df, right_df, ["key"], rows_per_slice=4)
    assert bag(joined_df) == [*product([1], range(n_left), range(n_right)), (2, 0, 0)]
    (max_partition_rows,) = (
        joined_df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()
    )
    assert max_partition_rows < n_left * n_right / 2


def test_repeat_rows_across_chunks(spark):
    df = create_df(
        spark, "name string, n bigint", [("a", 0), ("b", 3), ("c", 7), ("d", None)]
    )
    expected = [("b", n) for n in range(1, 4)] + [("c", n) for n in range(1, 8)]
    assert bag(repeat_rows(df, "n", numbered="nth", chunk=3)) == expected


@pytest.mark.parametrize("key", ["key", None])
def test_running_totals_continue_across_blocks(spark, key):
    rows = make_skewed_rows([-3, 0, 4, 9])
    groups = [list(group) for _, group in groupby(rows, lambda row: key and row[0])]
    expected = [
        total for group in groups for total in accumulate(row[2] for row in group)
    ]
    with settings(spark, LARGE_SCALE_SETTINGS):
        totals_df = with_running_totals(
            create_df(spark, KEYED_SCHEMA, rows), ["seq"], {"sum": col("value")}, key
        )
        assert [row[3] for row in bag(totals_df)] == expected


def test_lead_continues_across_blocks_of_hot_key(spark):
    rows = make_skewed_rows([None, 0, 4, 9])
    expected = [
        (*row, next_row[2] if next_row[0] == row[0] else None)
        for row, next_row in pairwise([*rows, [None]])
    ]
    with settings(spark, LARGE_SCALE_SETTINGS):
        lead_df = with_lead(
            create_df(spark, KEYED_SCHEMA, rows), "next", col("value"), ["seq"], "key"
        )
        actual = bag(lead_df.withColumn("task", spark_partition_id()))
    assert [row[:4] for row in actual] == expected
    assert len({partition_id for key, *_, partition_id in actual if key == 5}) > 2


def make_bounded_sum_machine(ceiling, additive=True):
    def step(state, row):
        return state[0] + row["value"] <= ceiling, [state[0] + row["value"]]

    return StateMachine("key", "seq", ["level"], step, additive)


def reference_levels(rows, ceiling):
    for key, group in groupby(rows, lambda row: row[0]):
        level = key
        for row in group:
            accepted = level + row[2] <= ceiling
            level += row[2] * accepted
            yield *row, level, accepted


def with_initial_level(spark, rows):
    return create_df(spark, KEYED_SCHEMA, rows).withColumn("level", col("key"))


def test_state_machine_processes_small_groups_without_python_udfs(spark):
    rows = make_skewed_rows([-2, 1, 3, 5])
    result_df = make_bounded_sum_machine(10).run(with_initial_level(spark, rows))
    assert bag(result_df) == list(reference_levels(rows, 10))
    assert "Python" not in get_executed_plan(
        result_df
    ) and "Arrow" not in get_executed_plan(result_df)


@pytest.mark.parametrize(
    ("values", "ceiling", "additive", "max_passes"),
    [
        ([-2, 1, 3, 5], 10, True, 8),
        ([-2, 1, 3, 5], 10**6, True, 2),
        ([1] + [99] * 70, 10, True, 3),
        ([-2, 1, 3, 5], 10**6, False, 16),
    ],
    ids=["forgets its start", "never forgets", "mostly refuses", "every guess wrong"],
)
def test_state_machine_is_exact_and_linear_when_key_spans_blocks(
    spark, caplog, values, ceiling, additive, max_passes
):
    rows = make_skewed_rows(values)
    machine = make_bounded_sum_machine(ceiling, additive)
    with settings(spark, LARGE_SCALE_SETTINGS), caplog.at_level(
        logging.INFO, "lendlake"
    ):
        result_df = machine.run(with_initial_level(spark, rows), rows_per_block=15)
        assert bag(result_df) == list(reference_levels(rows, ceiling))
    blocks_per_pass = [record.args[0] for record in caplog.records]
    assert 0 < len(blocks_per_pass) <= max_passes
    assert sum(blocks_per_pass) <= (MAX_GUESSES + 1) * blocks_per_pass[0]


@pytest.mark.parametrize("order", [[-5, 0, 10**12], [-(2**63), 0, 2**63 - 1]])
def test_new_ids_increase_above_max_existing_id(spark, order):
    df = create_df(spark, "seq bigint", [(seq,) for seq in order])
    used_ids_df = ids_in_use("id", spark.range(40, 43))
    new_ids = [new_id for _, new_id in bag(with_new_ids(df, "new", "seq", used_ids_df))]
    assert 42 < new_ids[0] < new_ids[1] < new_ids[2]


def test_new_ids_skip_referenced_ids_of_any_magnitude(spark):
    max_id = 2**62 + 10
    referenced_ids = [(max_id + n,) for n in (-3, 1, 2, 2, 4, 7)] + [
        (None,),
        (2**63 - 1,),
    ]
    used_ids_df = ids_in_use(
        "id",
        create_df(spark, "id long", [(max_id,)]),
        create_df(spark, "id long", referenced_ids),
    )
    df = create_df(spark, "seq long", [(n,) for n in (5, 6, 80, 900)])
    actual = bag(with_new_ids(df, "new", "seq", boundary_ids(used_ids_df)))
    assert actual == [
        (5, max_id + 3),
        (6, max_id + 5),
        (80, max_id + 6),
        (900, max_id + 8),
    ]


def test_update_by_key_can_set_null(spark):
    target_df = create_df(
        spark, "key bigint, value string", [(1, "a"), (2, "b"), (3, "c")]
    )
    changes_df = create_df(
        spark, "key bigint, value string", [(1, None), (2, "x"), (9, "y")]
    )
    assert bag(update_by_key(target_df, changes_df, "key")) == [
        (1, None),
        (2, "x"),
        (3, "c"),
    ]
