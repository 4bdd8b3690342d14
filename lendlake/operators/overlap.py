"""Exact set similarity join on items' groups, avoiding self-joins of large groups.

This uses prefix filtering; see Chaudhuri, Ganti and Kaushik, "A Primitive Operator for Similarity
Joins in Data Cleaning" (ICDE 2006). If an item must share n groups with any match, it can skip its
n - 1 largest groups and still co-occur with that match in a smaller one. The skipped groups are
checked afterwards, for the remaining candidates only. A group that contains nearly every item, such
as a school's account or a bulk loan, therefore generates no pairs.

A similarity threshold gives a tighter overlap bound per pair than per item. So each pair also
defers the largest groups of its smaller item, which cause most false candidates; see Xiao,
Wang, Lin and Yu, "Efficient Similarity Joins for Near Duplicate Detection" (WWW 2008).
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode_outer,
    floor,
    greatest,
    least,
    lit,
    row_number,
    struct,
    when,
)

from lendlake.functions.numbers import or_zero
from lendlake.operators.joins import ROWS_PER_SLICE, skew_join, salted_join
from lendlake.operators.lookups import prune_by_keys
from lendlake.operators.sizing import group_in_tasks, in_tasks
from lendlake.sources.scratch import materialize

LARGE_GROUP_SIZE = 64

# Skipping fewer groups or using fewer salt buckets affects only performance, never the result.
_MAX_SKIPPED = 32
_MAX_SALT_BUCKETS = 256
# Estimated number of candidates per item in a large group. Used only for task sizing.
_TYPICAL_PARTNER_COUNT = 16
# Once an item uses its last skip, a single co-occurrence is enough to require verifying a pair.
# That is only worthwhile for groups above this multiple of the large-group threshold.
_LAST_SKIP_FACTOR = 16
# Groups are deferred from one of these size thresholds, up to this share of the required overlap.
_SIZE_STEPS = (8, 16, 24, 32, 40, 52, 64, 80, 100, 128, 160, 200, 256, 384, 1024)
_DEFERRED_SHARE = 0.85


def overlapping_pairs(
    members: DataFrame,
    min_shared: int = 1,
    min_similarity: Fraction = Fraction(0),
    min_size: int = 1,
    crowded: int = LARGE_GROUP_SIZE,
) -> DataFrame:
    """Find all pairs `item_a` < `item_b` with enough overlap, from distinct (`item`, `group`) rows.

    Both items must be in at least `min_size` groups, share at least `min_shared`, and have a
    Jaccard similarity of at least `min_similarity`. The result includes `size_a`, `size_b` and
    `n_shared`.
    """
    numerator = min_similarity.numerator
    denominator = min_similarity.denominator
    min_size = max(min_size, min_shared)

    def min_jaccard_overlap(size_a: Column, size_b: Column) -> Column:
        return ceil((size_a + size_b) * numerator / (numerator + denominator))

    def required_overlap(size_a: Column, size_b: Column) -> Column:
        return greatest(lit(min_shared), min_jaccard_overlap(size_a, size_b))

    size = col("size")
    min_item_overlap = greatest(
        required_overlap(size, lit(min_size)), ceil(size * numerator / denominator)
    )
    members = materialize(
        _with_sizes(members, min_size, _SIZE_STEPS if numerator else ())
    )
    large_groups = members.filter(col("group_size") > crowded)
    omit_last_skip = lit(numerator > 0) & (
        col("group_size") <= _LAST_SKIP_FACTOR * crowded
    )
    skips = materialize(
        _select_skipped_groups(
            large_groups, min_item_overlap - 1 - omit_last_skip.cast("int")
        )
    )

    size_a, size_b = col("size_a"), col("size_b")
    min_overlap = required_overlap(size_a, size_b)
    max_deferred = floor(min_jaccard_overlap(size_a, size_b) * _DEFERRED_SHARE) - 1
    is_deferred = col("n_as_large_a") <= max_deferred
    n_skipped = col("n_skipped")
    pairs = _find_candidate_pairs(
        members, skips, (size_a >= min_overlap) & ~is_deferred
    )
    if numerator:
        pairs = pairs.filter(
            col("n_met") + greatest(n_skipped, max_deferred) >= min_overlap
        )
        pairs = _add_deferred_counts(materialize(pairs), members, skips, is_deferred)
    candidates = pairs.filter(col("n_met") + n_skipped >= min_overlap)
    overlaps = _with_shared_count(candidates, large_groups, skips)
    return _normalize_pair_order(overlaps.filter(col("n_shared") >= min_overlap))


def _with_sizes(
    members: DataFrame, min_size: int, thresholds: Sequence[int]
) -> DataFrame:
    """Add `size` and `group_size`, dropping singleton groups and items smaller than `min_size`.

    `n_as_large` counts the item's groups that meet the highest size threshold this group meets.
    """
    group_size = col("group_size")
    groups = group_in_tasks(members, members.count(), "group").agg(
        count("*").alias("group_size")
    )
    if thresholds:
        members = materialize(skew_join(members, groups, "group"))
        non_singletons = members.filter(group_size > 1)
    else:
        non_singletons = skew_join(members, groups.filter(group_size > 1), "group")
    threshold_counts = [
        count_if(group_size >= n).alias(f"n_from_{n}") for n in thresholds
    ]
    items = members.groupBy("item").agg(count("*").alias("size"), *threshold_counts)
    count_cases = [
        when(group_size >= n, col(f"n_from_{n}")) for n in reversed(thresholds)
    ]
    return skew_join(
        non_singletons, items.filter(col("size") >= min_size), "item"
    ).select(
        "item",
        "group",
        "group_size",
        "size",
        coalesce(*count_cases, "size").alias("n_as_large"),
    )


def _group_rank() -> Column:
    """Return the sort key that defines the global ordering of groups, smallest first."""
    return struct("group_size", "group")


def _select_skipped_groups(large_groups: DataFrame, max_skips: Column) -> DataFrame:
    """Select each item's largest groups as `skipped`, with their lowest rank as cutoff `cut`."""
    largest_first = Window.partitionBy("item").orderBy(
        desc("group_size"), desc("group")
    )
    return (
        large_groups.withColumn("place", row_number().over(largest_first))
        .filter((col("place") <= _MAX_SKIPPED) & (col("place") <= max_skips))
        .groupBy("item")
        .agg(collect_list("group").alias("skipped"), F.min(_group_rank()).alias("cut"))
    )


def _suffix_columns(df: DataFrame, suffix: str, *columns: str) -> DataFrame:
    return df.withColumnsRenamed({column: f"{column}_{suffix}" for column in columns})


def _is_below_cutoff(cutoff_column: str) -> Column:
    return col(cutoff_column).isNull() | (_group_rank() < col(cutoff_column))


def _find_candidate_pairs(
    members: DataFrame, skips: DataFrame, predicate: Column
) -> DataFrame:
    """Pair items on groups that neither skips, counting those that satisfy `predicate` as `n_met`.

    `item_a` is the item with fewer groups, and `n_skipped` is the larger of the two skip counts.
    """
    prefixes = (
        members.join(skips, "item", "left")
        .filter(_is_below_cutoff("cut"))
        .select(*members.columns, or_zero(array_size("skipped")).alias("n_skipped"))
    )
    a, b = (
        _suffix_columns(prefixes, side, "item", "size", "n_skipped", "n_as_large")
        for side in "ab"
    )
    salt_buckets = least(
        ceil(col("group_size") / ROWS_PER_SLICE), lit(_MAX_SALT_BUCKETS)
    )
    n_partners = least(col("group_size") - 1, lit(_TYPICAL_PARTNER_COUNT))
    (n_pairs,) = members.agg(F.sum(n_partners)).first()
    size_a, size_b = col("size_a"), col("size_b")
    pair_columns = ["item_a", "item_b", "size_a", "size_b"]
    is_ordered = (size_a < size_b) | (
        (size_a == size_b) & (col("item_a") < col("item_b"))
    )
    return (
        salted_join(a, b, ["group", "group_size"], salt_buckets, salt_buckets)
        .filter(is_ordered & predicate)
        .select(
            *pair_columns, greatest("n_skipped_a", "n_skipped_b").alias("n_skipped")
        )
        .transform(in_tasks, (n_pairs or 0) // 2, "item_a")
        .groupBy(*pair_columns, "n_skipped")
        .agg(count("*").alias("n_met"))
    )


def _add_deferred_counts(
    pairs: DataFrame, members: DataFrame, skips: DataFrame, is_deferred: Column
) -> DataFrame:
    """Add to `n_met` the shared groups that the pair deferred and neither item skips."""
    pair_columns = ["item_a", "item_b"]
    candidates = pairs
    for side in "ab":
        cutoffs = _suffix_columns(skips.select("item", "cut"), side, "item", "cut")
        candidates = candidates.join(cutoffs, f"item_{side}", "left")
    a, b = (
        _suffix_columns(members.drop("size"), side, "item", "n_as_large")
        for side in "ab"
    )
    deferred_counts = (
        skew_join(prune_by_keys(a, pairs, "item_a"), candidates, "item_a")
        .filter(is_deferred & _is_below_cutoff("cut_a") & _is_below_cutoff("cut_b"))
        .join(prune_by_keys(b, pairs, "item_b"), ["item_b", "group"], "semi")
        .groupBy(pair_columns)
        .count()
    )
    joined = pairs.join(deferred_counts, pair_columns, "left")
    return joined.withColumn("n_met", col("n_met") + or_zero("count")).drop("count")


def _normalize_pair_order(pairs: DataFrame) -> DataFrame:
    a, b = (
        struct(col(f"item_{x}").alias("item"), col(f"size_{x}").alias("n"))
        for x in "ab"
    )
    low, high = least(a, b), greatest(a, b)
    ordered = pairs.select(low["item"], high["item"], low["n"], high["n"], "n_shared")
    return ordered.toDF("item_a", "item_b", "size_a", "size_b", "n_shared")


def _with_shared_count(
    pairs: DataFrame, large_groups: DataFrame, skips: DataFrame
) -> DataFrame:
    """Compute the exact overlap `n_shared` by adding the skipped shared groups to `n_met`.

    Any shared group not yet counted ranks at or above the lower of the two cutoffs, so it is among
    the groups skipped by the item with that cutoff.
    """
    for side in "ab":
        pairs = pairs.join(
            _suffix_columns(skips, side, *skips.columns), f"item_{side}", "left"
        )
    a_has_lower_cutoff = col("cut_b").isNull() | (col("cut_a") < col("cut_b"))
    lookups = pairs.withColumn(
        "item", when(a_has_lower_cutoff, col("item_b")).otherwise(col("item_a"))
    ).withColumn(
        "group",
        explode_outer(
            when(a_has_lower_cutoff, col("skipped_a")).otherwise(col("skipped_b"))
        ),
    )
    return (
        lookups.join(large_groups, ["item", "group"], "left")
        .groupBy("item_a", "item_b", "size_a", "size_b")
        .agg((F.max("n_met") + count("group_size")).alias("n_shared"))
    )
