"""Mergeable HyperLogLog sketches for distinct counts: at most 8 KB each, with about 1% error."""

from pyspark.sql import Column
from pyspark.sql.functions import hll_sketch_agg, hll_sketch_estimate, hll_union_agg

_PRECISION_BITS = 13


def build_sketch(ids: Column | str) -> Column:
    """Aggregate ids into one sketch."""
    return hll_sketch_agg(ids, _PRECISION_BITS)


def estimate_distinct_count(sketches: Column | str) -> Column:
    """Merge sketches and estimate the number of distinct ids in their union."""
    return hll_sketch_estimate(hll_union_agg(sketches))
