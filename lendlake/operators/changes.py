"""Insert and update transformations that derive the next version of a table."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    desc,
    lit,
    row_number,
    struct,
    when,
)

from lendlake.operators.bloom import bloom_anti_join, bloom_semi_join
from lendlake.operators.joins import union_all
from lendlake.operators.lookups import is_broadcastable, prune_by_keys
from lendlake.operators.ordering import with_row_number, with_running_totals

_MAX_ID = 2**63 - 1
# Referenced ids at or above this threshold are skipped individually, because allocating above
# them could exhaust the id range.
_HIGH_ID_THRESHOLD = 2**62


def unseen(df: DataFrame, log_df: DataFrame | None, key: str) -> DataFrame:
    """Return the rows whose `key` is not in `log_df`, or all rows if there is no log yet.

    Keys mostly increase over time, so filtering the log from the minimum key in `df` onward
    skips old files.
    """
    if log_df is None:
        return df
    recent_log = prune_by_keys(log_df, df, key).filter(
        col(key) >= df.agg(F.min(key)).scalar()
    )
    return df.join(recent_log, key, "anti").select(df.columns)


def ids_in_use(key: str, table: DataFrame, *child_dfs: DataFrame) -> DataFrame:
    """Return each `id` used as a primary key in `table` or as a foreign key in `child_dfs`.

    Foreign key values are flagged `only_named`. New rows must avoid these ids too, or they would
    become the parents of existing orphan rows.
    """
    return union_all(
        df.select(col(key).alias("id"), lit(i > 0).alias("only_named"))
        for i, df in enumerate([table, *child_dfs])
    )


def boundary_ids(used_ids: DataFrame, *group_cols: str) -> DataFrame:
    """Reduce `ids_in_use` to the few ids per group that determine which new ids are allocated."""
    grouped = used_ids.groupBy(
        *group_cols,
        "only_named",
        when(_is_high_dangling_id(), col("id")).alias("far_id")
    )
    return grouped.agg(F.max("id").alias("id")).select(*group_cols, "id", "only_named")


def with_new_ids(
    df: DataFrame, id_col: str, order_col: str, used_ids: DataFrame
) -> DataFrame:
    """Add positive ids that increase with `order_col`, exceed every key and avoid `used_ids`.

    `used_ids` comes from `ids_in_use`, and `order_col` must hold unique integers. Ids may have
    gaps, so `order_col` is offset into the free range without a shuffle. Row numbering is used
    only if that range is too small.
    """
    bounds = struct(
        F.max(when(~_is_high_dangling_id(), col("id"))),
        F.min(when(_is_high_dangling_id(), col("id"))),
    )
    min_order, max_order, (base_id, min_high_id) = (
        df.agg(F.min(order_col), F.max(order_col))
        .withColumn("limits", used_ids.agg(bounds).scalar())
        .first()
    )
    min_order = min_order or 0
    max_order = max_order or 0
    base_id = max(base_id or 0, 0)
    if base_id + 1 + (max_order - min_order) < (min_high_id or _MAX_ID + 1):
        return df.withColumn(
            id_col, col(order_col).cast("long") - min_order + (base_id + 1)
        )

    # The n-th free id is at offset n, plus one per reserved id with fewer than n free ids below it.
    reserved_ids = used_ids.filter(col("id") > base_id).select("id").distinct()
    n_free_before = col("id") - base_id - col("rank")
    reserved_ids = with_row_number(reserved_ids, "rank", ["id"]).select(
        n_free_before.alias(id_col), col("rank").alias("_obstacle")
    )
    combined = with_row_number(df, id_col, [order_col]).unionByName(
        reserved_ids, allowMissingColumns=True
    )
    is_reserved = col("_obstacle").isNotNull()
    return (
        with_running_totals(
            combined, [id_col, "_obstacle"], {"_skipped": is_reserved.cast("long")}
        )
        .filter(~is_reserved)
        .withColumn(id_col, col(id_col) + col("_skipped") + base_id)
        .drop("_obstacle", "_skipped")
    )


def update_by_key(table: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Update matching rows with the non-key columns of `changes`, including null values.

    `changes` must have at most one row per key. Columns missing from the table are added and are
    null on unmatched rows. Changes for unknown keys are ignored.
    """
    update_cols = [column for column in changes.columns if column != key]
    change = col("_change")
    joined = table.join(
        changes.select(key, struct(update_cols).alias("_change")), key, "left"
    )
    update_exprs = {
        column: (
            when(change.isNull(), col(column)).otherwise(change[column])
            if column in table.columns
            else change[column]
        )
        for column in update_cols
    }
    new_cols = [column for column in update_cols if column not in table.columns]
    return joined.withColumns(update_exprs).select(*table.columns, *new_cols)


def update_sparsely(table: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Apply `update_by_key` when few rows change. Unchanged rows bypass the join and its shuffle.

    Both DataFrames are scanned more than once, so they should be cheap to read.
    """
    if is_broadcastable(changes):
        return update_by_key(table, changes, key)
    keys = changes.select(col(key).try_cast(table.schema[key].dataType).alias(key))
    n_keys = keys.count()
    updated = update_by_key(bloom_semi_join(table, keys, n_keys), changes, key)
    return bloom_anti_join(table, keys, n_keys).unionByName(
        updated, allowMissingColumns=True
    )


def with_changed_columns(changes: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Add `changed_columns`, listing the columns that differ from the stored row in schema order.

    The comparison is null-safe. Changes for unknown keys are dropped.
    """
    stored = col("_stored")
    diff_exprs = [
        when(~col(name).eqNullSafe(stored[name]), name) for name in table.columns
    ]
    joined = changes.join(table.select(key, struct("*").alias("_stored")), key)
    changed_cols = array_compact(array(diff_exprs))
    return joined.select(*changes.columns, changed_cols.alias("changed_columns"))


def latest_per_key(df: DataFrame, keys: list[str], order_cols: list[str]) -> DataFrame:
    """Return the latest row per key by `order_cols`, treating nulls as earliest.

    Spark keeps only one row per key and task before the shuffle, so hot keys cause no skew.
    """
    newest_first = Window.partitionBy(keys).orderBy(
        [desc(column) for column in order_cols]
    )
    ranked = df.withColumn("_rank", row_number().over(newest_first))
    return ranked.filter(col("_rank") == 1).drop("_rank")


def _is_high_dangling_id() -> Column:
    return col("only_named") & (col("id") >= _HIGH_ID_THRESHOLD)
