"""Incidental co-occurrences in large groups are pruned without dropping any similar pair."""

import random
from fractions import Fraction
from itertools import combinations

from lendlake.operators.overlap import overlapping_pairs
from tests.support import bag, create_df, collect_row_metrics, work_of_writes


def test_incidental_cooccurrences_in_large_groups_are_not_shuffled(spark):
    rng = random.Random(1)
    groups_by_item = {item: set(rng.sample(range(100), 2)) for item in range(2_000)}
    for item, groups in groups_by_item.items():
        groups.update(-(item // 2 * 10 + n + 1) for n in range(3))
        groups.update(1_000 + item * 10 + n for n in range(7))
    expected = [
        (a, b, len(x), len(y), len(x & y))
        for (a, x), (b, y) in combinations(groups_by_item.items(), 2)
        if 6 * len(x & y) >= len(x) + len(y)
    ]
    memberships = [
        (item, group) for item, groups in groups_by_item.items() for group in groups
    ]
    memberships = create_df(spark, "item bigint, group bigint", memberships)
    with work_of_writes() as metrics:
        pairs_df = overlapping_pairs(memberships, min_similarity=Fraction(1, 5))
    assert expected and bag(pairs_df) == expected
    assert (metrics + collect_row_metrics(pairs_df))["shuffled"] < 80_000
