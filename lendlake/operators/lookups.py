"""Prune a large table to a batch's join keys before joining the two.

Outer and anti joins cannot broadcast their preserved side, so checking a small batch against
a large table would otherwise scan and shuffle the whole table.
"""

import re
from itertools import accumulate
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, col, expr, lit

from lendlake.operators.bloom import bloom_semi_join
from lendlake.sources import files

MAX_PUSHDOWN_KEYS = 5_000

_MAX_KEY_RANGES = 64
_MAX_SMALL_FILES = 100


def prune_by_keys(table: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Filter `table` to rows whose integer `key` is in `batch`, allowing a few false positives.

    Up to `MAX_PUSHDOWN_KEYS` keys are pushed down to the scan, where Parquet skips row groups by
    Bloom filter and pages by min/max statistics. Larger key sets are never collected: they build a
    bounded-size Bloom filter that is applied before any shuffle. A small table is not filtered.
    """
    if is_broadcastable(table):
        return table
    keys = batch.select(col(key).try_cast(table.schema[key].dataType).alias(key))
    pushdown_keys = _collect_pushdown_keys(keys)
    if len(pushdown_keys) > MAX_PUSHDOWN_KEYS:
        n_keys, low, high = keys.agg(
            approx_count_distinct(key), F.min(key), F.max(key)
        ).first()
        # Deduplication shuffles every key, so only try it if the result may fit the pushdown limit.
        if n_keys <= 2 * MAX_PUSHDOWN_KEYS:
            pushdown_keys = _collect_pushdown_keys(keys.distinct())
        if len(pushdown_keys) > MAX_PUSHDOWN_KEYS:
            return bloom_semi_join(
                table.filter(col(key).between(low, high)), keys, n_keys
            )
    return table.filter(_build_key_predicate(key, sorted(set(pushdown_keys))))


def is_broadcastable(table: DataFrame) -> bool:
    """Return whether a table has few input files whose total size fits the broadcast threshold."""
    spark = table.sparkSession
    paths = table.inputFiles()
    threshold = _parse_byte_size(spark.conf.get("spark.sql.autoBroadcastJoinThreshold"))
    running_sizes = accumulate(
        files.get_file_size(spark, unquote(path)) for path in paths
    )
    return 0 < len(paths) <= _MAX_SMALL_FILES and all(
        size <= threshold for size in running_sizes
    )


def _collect_pushdown_keys(keys: DataFrame) -> list[int]:
    """Collect up to `MAX_PUSHDOWN_KEYS` + 1 non-null keys to the driver."""
    return keys.dropna().limit(MAX_PUSHDOWN_KEYS + 1).toArrow().column(0).to_pylist()


def _parse_byte_size(size: str) -> int:
    number, unit = re.match(r"\s*(-?\d+)([kmgtp]?)", size.lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")


def _build_key_predicate(key: str, sorted_keys: list[int]) -> Column:
    """Build an IN filter plus dense key ranges; Parquet prunes pages by a long list's min/max."""
    if not sorted_keys:
        return lit(False)
    widest_gaps = sorted(
        range(1, len(sorted_keys)), key=lambda i: sorted_keys[i - 1] - sorted_keys[i]
    )
    starts = [0, *sorted(widest_gaps[: _MAX_KEY_RANGES - 1])]
    range_predicates = [
        f"`{key}` >= {sorted_keys[start]}L AND `{key}` <= {sorted_keys[end - 1]}L"
        for start, end in zip(starts, [*starts[1:], len(sorted_keys)])
    ]
    # Use a SQL string so that the whole list is sent to the JVM in one call.
    values = ", ".join(f"{value}L" for value in sorted_keys)
    return expr(f"`{key}` IN ({values}) AND ({' OR '.join(range_predicates)})")
