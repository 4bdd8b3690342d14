"""Propagate row changes across tables to find the affected slices of a report."""

from collections import ChainMap
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_overlap, col, lit

from lendlake.operators.joins import skew_join, union_all
from lendlake.operators.lookups import prune_by_keys
from lendlake.schema import STORED_TABLES, Table
from lendlake.session import map_concurrently
from lendlake.sources.keyed import lookup_by_key
from lendlake.sources.scratch import materialize
from lendlake.sources.tables import Tables

CHANGE_COLUMN = "change"

# Once a slice exceeds this fraction of its table, filtering the next one costs more than it saves.
_WIDE_SHARE = 0.25


class Changes:
    """Table snapshots `before` and `after` a set of updates, with both versions of each updated row.

    `applied_updates` maps each table to the `row_key` and `changed_columns` of its updated rows.
    """

    def __init__(
        self, before: Tables, after: Tables, applied_updates: Mapping[Table, DataFrame]
    ):
        def load_row_versions(table: Table) -> DataFrame:
            keys = applied_updates[table].select(
                col("row_key").alias(table.key), "changed_columns"
            )
            versions = (
                lookup_by_key(snapshot, table.name, keys, table.key)
                for snapshot in (before, after)
            )
            return materialize(union_all(versions).join(keys, table.key))

        spark = next(iter(applied_updates.values())).sparkSession
        self.before, self.after = before, after
        self._rows = dict(
            zip(
                applied_updates,
                map_concurrently(spark, load_row_versions, applied_updates),
            )
        )

    def rows(self, table: Table, *columns: str) -> DataFrame:
        """Return the old and new versions of each row in which any of `columns` changed."""
        return self._rows[table].filter(
            arrays_overlap("changed_columns", lit(list(columns)))
        )

    def follow(self, table: Table, join_key: str, *key_dfs: DataFrame) -> DataFrame:
        """Return the current rows of `table` that match any of `key_dfs` on `join_key`.

        A row that matched only before the updates has a changed `join_key`, so `rows` reports it.
        """
        return _semi_join_table(
            self.after, table, join_key, distinct_values_across([join_key], *key_dfs)
        )


def distinct_values_across(columns: Sequence[str], *dfs: DataFrame) -> DataFrame:
    """Return the distinct values of `columns` across all the DataFrames."""
    return materialize(union_all(df.select(*columns) for df in dfs).distinct())


def filter_by_values(df: DataFrame, values: DataFrame) -> DataFrame:
    """Filter `df` with a null-safe semi join on all columns of `values`."""
    return skew_join(df, values, values.columns, "semi", match_nulls=True)


def slice_tables(
    tables: Tables, values: DataFrame, join_path: Sequence[Table]
) -> Tables:
    """Return `tables`, with those in `join_path` filtered to the rows related to `values`.

    The first table is filtered by a null-safe match on `values`. Each later table is semi-joined
    to the previous slice on their shared key. Once a slice retains a large fraction of its table,
    the remaining tables are left unfiltered.
    """
    root, *downstream = join_path
    slices = {root.name: materialize(filter_by_values(tables[root.name], values))}
    for i, (previous, table) in enumerate(zip(join_path, downstream)):
        if slices[previous.name].count() > _WIDE_SHARE * tables[previous.name].count():
            return ChainMap(
                {
                    remaining.name: tables[remaining.name]
                    for remaining in downstream[i:]
                },
                slices,
                tables,
            )
        (join_key,) = (
            name
            for name in table.columns
            if name in previous.columns and _is_primary_key(name)
        )
        slices[table.name] = materialize(
            _semi_join_table(tables, table, join_key, slices[previous.name])
        )
    return ChainMap(slices, tables)


def diff_row_counts(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return each row whose count differs between the DataFrames, with the delta as `change`."""
    deltas = old_df.withColumn(CHANGE_COLUMN, lit(-1)).unionByName(
        new_df.withColumn(CHANGE_COLUMN, lit(1))
    )
    return (
        deltas.groupBy(old_df.columns)
        .agg(F.sum(CHANGE_COLUMN).alias(CHANGE_COLUMN))
        .filter(col(CHANGE_COLUMN) != 0)
    )


def _semi_join_table(
    tables: Tables, table: Table, join_key: str, keys: DataFrame
) -> DataFrame:
    if join_key == table.key:
        candidates = lookup_by_key(tables, table.name, keys, join_key)
    else:
        candidates = prune_by_keys(tables[table.name], keys, join_key)
    return skew_join(candidates, keys.select(join_key).distinct(), join_key, "semi")


def _is_primary_key(column: str) -> bool:
    return any(column == table.key for table in STORED_TABLES.values())
