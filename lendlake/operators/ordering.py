"""Row numbers, running totals and lead values, without moving a whole table or key to one task.

Rows are range-partitioned into blocks, so a hot key can span multiple blocks. Each block is
aggregated independently, and only one summary row per block is collected to compute the offsets.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc_nulls_last,
    lead,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
)

from lendlake.functions.numbers import look_up
from lendlake.sources.scratch import materialize

_BLOCK_COLUMN = "_block"


def _range_partition(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Range-partition `df` and add the partition id as `_BLOCK_COLUMN`.

    The range boundaries are sampled, so materialize the result before reusing it.
    """
    return df.repartitionByRange(*order_by).withColumn(
        _BLOCK_COLUMN, spark_partition_id()
    )


def _lookup_by_block(values: Mapping[int, int]) -> Column:
    """Look up the row's block in `values`, returning null if it is missing."""
    return look_up(
        map(values.get, range(max(values, default=0) + 1)), col(_BLOCK_COLUMN)
    )


def with_running_totals(
    df: DataFrame,
    order_by: list[Column | str],
    totals: Mapping[str, Column],
    key: str | None = None,
) -> DataFrame:
    """Add running sums of non-null integers, including the current row.

    The sums span the whole table, or reset for each value of the non-null integer `key`.
    `order_by` must have no ties.
    """
    keys = [key] if key else []
    blocks = materialize(_range_partition(df, *keys, *order_by))
    group_key = col(key) if key else lit(0)
    summaries = sorted(
        blocks.groupBy(_BLOCK_COLUMN, group_key.alias("run"))
        .agg(
            struct([F.sum(value).alias(name) for name, value in totals.items()]).alias(
                "sums"
            )
        )
        .groupBy(_BLOCK_COLUMN)
        .agg(F.min("run"), F.max("run"), max_by("sums", "run"))
        .collect()
    )
    is_first_key = group_key == _lookup_by_block(
        {block: first for block, first, _, _ in summaries}
    )

    def get_block_offset(name: str) -> Column:
        offsets, previous_key, total = {}, None, 0
        for block, first, last, last_sums in summaries:
            offsets[block] = total if first == previous_key else 0
            previous_key = last
            total = last_sums[name] + (offsets[block] if first == last else 0)
        return when(is_first_key, _lookup_by_block(offsets)).otherwise(0)

    block_window = Window.partitionBy(_BLOCK_COLUMN, *keys).orderBy(*order_by)
    frame = block_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running_totals = {
        name: get_block_offset(name) + F.sum(value).over(frame)
        for name, value in totals.items()
    }
    return blocks.withColumns(running_totals).drop(_BLOCK_COLUMN)


def with_row_number(
    df: DataFrame, name: str, order_by: list[Column | str], key: str | None = None
) -> DataFrame:
    """Add a 1-based row number ordered by `order_by`, over the whole table or per `key`."""
    return with_running_totals(df, order_by, {name: lit(1)}, key)


def with_lead(
    df: DataFrame, name: str, value: Column, order_by: list[Column | str], key: str
) -> DataFrame:
    """Add the `value` of the next row with the same `key`, or null on the key's last row.

    `order_by` is ascending, with nulls first. A block's last row uses the next block's first row.
    """
    blocks = materialize(_range_partition(df, key, *order_by))
    block_ids = sorted(
        block for (block,) in blocks.select(_BLOCK_COLUMN).distinct().collect()
    )
    entry = struct(col(key).alias("key"), value.alias("value"))
    boundary_rows = blocks.groupBy(
        _lookup_by_block(dict(zip(block_ids[1:], block_ids))).alias(_BLOCK_COLUMN)
    ).agg(min_by(entry, struct(key, *order_by)).alias("_entry"))
    # Append each block's first entry to the previous block, and drop it after computing the lead.
    data_rows = blocks.withColumns({"_entry": entry, "_own": lit(True)})
    block_window = Window.partitionBy(_BLOCK_COLUMN).orderBy(
        desc_nulls_last("_own"), key, *order_by
    )
    return (
        data_rows.unionByName(boundary_rows, allowMissingColumns=True)
        .withColumn("_next", lead("_entry").over(block_window))
        .filter("_own")
        .withColumn(name, when(col("_next.key") == col(key), col("_next.value")))
        .drop(_BLOCK_COLUMN, "_entry", "_own", "_next")
    )
