"""Join helpers that keep partitions balanced when keys are skewed."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

ROWS_PER_SLICE = 1_000
REPEATS_PER_CHUNK = 10_000


def skew_join(
    rows: DataFrame,
    per_key: DataFrame,
    on: str | list[str],
    how: str = "inner",
    match_nulls: bool = False,
) -> DataFrame:
    """Join so that adaptive query execution (AQE) can split skewed partitions of `rows`.

    Spark splits a skewed join only if both sides come directly from a shuffle and the next
    operator does not rely on its partitioning. A plain join therefore sends a hot key through one
    task when adjacent to an aggregation, window or another join on the same key. Null-safe
    equality hashes differently, which gives this join its own shuffles. In other cases a plain
    join works just as well.
    """
    join_keys = [on] if isinstance(on, str) else on
    if not match_nulls:
        per_key = per_key.dropna(subset=join_keys)
    aliases = {key: f"_other_{key}" for key in join_keys}
    condition = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return rows.join(per_key.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def with_membership_flag(
    rows: DataFrame, keys_df: DataFrame, flag_col: str
) -> DataFrame:
    """Add a boolean `flag_col` marking rows with a match in `keys_df`, which must be distinct."""
    joined = skew_join(
        rows, keys_df.withColumn(flag_col, lit(True)), keys_df.columns, "left"
    )
    return joined.withColumn(flag_col, col(flag_col).isNotNull())


def fan_out_join(
    left: DataFrame,
    right: DataFrame,
    on: list[str],
    rows_per_slice: int = ROWS_PER_SLICE,
) -> DataFrame:
    """Perform a many-to-many inner join, salting hot keys.

    A hot key's rows are hashed into slices on both sides, and each pair of slices is joined
    separately. This distributes one key's output across many tasks, even if its input is small.
    """
    tagged_keys = left.select(*on, lit(True).alias("_left")).union(
        right.select(*on, lit(False))
    )
    side_filters = {"_left_slices": col("_left"), "_right_slices": ~col("_left")}
    hot_keys = (
        tagged_keys.groupBy(on)
        .agg(
            *(
                ceil(count_if(condition) / rows_per_slice).alias(name)
                for name, condition in side_filters.items()
            )
        )
        .filter(greatest(*side_filters) > 1)
    )
    left, right = (
        skew_join(side.dropna(subset=on), hot_keys, on, "left")
        for side in (left, right)
    )
    slice_counts = [greatest(name, lit(1)) for name in side_filters]
    return salted_join(left, right, on, *slice_counts).drop(*side_filters)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: list[str],
    left_slices: Column,
    right_slices: Column,
) -> DataFrame:
    """Perform a `fan_out_join` using precomputed per-key slice counts, equal in both inputs."""
    salt_cols = ["_left_slice", "_right_slice"]

    def assign_salt(rows: DataFrame, n_slices: Column) -> Column:
        return pmod(xxhash64(*rows.columns), n_slices)

    def explode_salts(n_slices: Column) -> Column:
        return explode(sequence(lit(0), n_slices.cast("long") - 1))

    left = left.withColumns(
        dict(
            zip(
                salt_cols, [assign_salt(left, left_slices), explode_salts(right_slices)]
            )
        )
    )
    right = right.withColumns(
        dict(
            zip(
                salt_cols,
                [explode_salts(left_slices), assign_salt(right, right_slices)],
            )
        )
    )
    return (
        spread(left, *on, *salt_cols)
        .join(spread(right, *on, *salt_cols), [*on, *salt_cols])
        .drop(*salt_cols)
    )


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition rows across all shuffle partitions before a step that multiplies them.

    The partition count is explicit because AQE would otherwise coalesce partitions by input size.
    """
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def repeat_rows(
    rows: DataFrame,
    count_col: str,
    numbered: str | None = None,
    chunk: int = REPEATS_PER_CHUNK,
) -> DataFrame:
    """Repeat each row `count_col` times, distributing large repeat counts across tasks.

    `count_col` is dropped. `numbered` optionally names a new column for the 1-based repeat index.
    """
    chunk_starts = sequence(lit(1), col(count_col), lit(chunk))
    chunks = rows.filter(col(count_col) > 0).withColumn("_start", explode(chunk_starts))
    indices = sequence("_start", least(col("_start") + (chunk - 1), col(count_col)))
    repeated = spread(chunks, *chunks.columns).withColumn(
        numbered or "_repeat", explode(indices)
    )
    return repeated.drop(count_col, "_start", "_repeat")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same columns by name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)
