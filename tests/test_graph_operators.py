"""Test matching, connected components, overlaps and PageRank against brute-force references."""

import logging
import random
from collections import defaultdict
from fractions import Fraction
from itertools import combinations
from pathlib import Path

import hypothesis
import numpy as np
import pytest
from hypothesis import strategies
from pyspark.sql.functions import spark_partition_id

from lendlake.operators.components import connected_components
from lendlake.operators.joins import fan_out_join
from lendlake.operators.matching import match_greedily
from lendlake.operators.network import Network
from lendlake.operators.overlap import overlapping_pairs
from lendlake.plans.networks import author_influence
from tests.support import (
    LARGE_SCALE_SETTINGS,
    assert_same_rows,
    bag,
    create_df,
    load_tables,
    settings,
    work_of_writes,
)


def assert_grants_in_fifo_order(spark, pairs, **options):
    claims = [(seq, *pair) for seq, pair in enumerate(pairs)]
    expected = []
    for claim in claims:
        if all(
            claim[1] != granted[1] and claim[2] != granted[2] for granted in expected
        ):
            expected.append(claim)
    claims_df = create_df(spark, "seq bigint, a bigint, b bigint", claims)
    granted_df = match_greedily(claims_df, "seq", ["a"], ["b"], **options)
    assert bag(granted_df.select(claims_df.columns)) == expected
    return granted_df


@hypothesis.settings(max_examples=6, deadline=None, derandomize=True, database=None)
@hypothesis.given(
    strategies.lists(strategies.tuples(*[strategies.integers(0, 6)] * 2), min_size=12)
)
def test_matching_grants_claims_in_fifo_order(spark, pairs):
    assert_grants_in_fifo_order(spark, pairs)


def test_matching_handles_chain_longer_than_task_limit(spark):
    chain = [(n // 2, (n + 1) // 2) for n in range(300)]
    assert_grants_in_fifo_order(
        spark, chain + [(0, n) for n in range(150)], claims_per_task=120
    )


def test_matching_scales_linearly_with_chain_length(spark):
    def measure_rows_scanned_per_claim(n_claims):
        chain = [(n // 2, (n + 1) // 2) for n in range(n_claims)]
        # Every key is claimed again at the end, so no stage's granted claims can be pruned.
        late_claims = [(n, n_claims + n) for n in range(n_claims // 2)]
        with work_of_writes() as metrics:
            assert_grants_in_fifo_order(spark, chain + late_claims, claims_per_task=150)
        return metrics["scanned"] / n_claims

    assert measure_rows_scanned_per_claim(900) < 1.1 * measure_rows_scanned_per_claim(
        300
    )


@pytest.mark.parametrize("n_chains", [4, 32])
def test_matching_processes_independent_chains_in_parallel(spark, caplog, n_chains):
    starts = range(0, 1_000 * n_chains, 1_000)
    chains = [
        (start + n // 2, start + (n + 1) // 2) for n in range(60) for start in starts
    ]
    with caplog.at_level(logging.INFO, "lendlake.operators.matching"):
        granted_df = assert_grants_in_fifo_order(spark, chains, claims_per_task=60)
    # Expect two parallel passes and one chain traversal, which writes one file per task.
    assert (
        len([record for record in caplog.records if record.name.endswith("matching")])
        == 3
    )
    assert len(granted_df.inputFiles()) >= 2 + min(n_chains // 2, 6)


@pytest.mark.parametrize("edges_per_task", [20, 10_000])
def test_connected_components_handles_long_chain_hub_and_self_loop(
    spark, edges_per_task
):
    chain = random.Random(0).sample(range(1000, 1300), 300)
    edges = [*zip(chain, chain[1:]), *((5, n) for n in range(-3, 100)), (2**40, 2**40)]
    expected = [(n, 1000, 300) for n in chain] + [(n, -3, 103) for n in range(-3, 100)]
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(checkpoint_dir.iterdir())
    components_df = connected_components(
        create_df(spark, "a bigint, b bigint", edges), edges_per_task
    )
    assert len(set(checkpoint_dir.iterdir()) - existing_paths) == 1
    assert bag(components_df) == bag([*expected, (2**40, 2**40, 1)])


def generate_memberships(n_items, n_groups):
    """Return (item, group) pairs for two groups containing most items and many small groups."""
    rng = random.Random(1)
    sizes = [
        n_items - 3,
        n_items * 2 // 3,
        *(rng.randint(1, 9) for _ in range(n_groups)),
    ]
    return [
        (i, group)
        for group, size in enumerate(sizes)
        for i in rng.sample(range(n_items), size)
    ]


@pytest.mark.parametrize(
    "limits",
    [(3, Fraction(0), 1), (1, Fraction(1, 5), 5)],
    ids=["shared", "similarity"],
)
def test_overlapping_pairs_are_exact_when_large_groups_are_skipped(spark, limits):
    min_shared, min_similarity, min_size = limits
    memberships = generate_memberships(60, 70)
    groups_by_item = defaultdict(set)
    for item, group in memberships:
        groups_by_item[item].add(group)
    expected = [
        (a, b, len(x), len(y), len(x & y))
        for (a, x), (b, y) in combinations(sorted(groups_by_item.items()), 2)
        if min(len(x), len(y)) >= min_size
        and len(x & y) >= max(min_shared, min_similarity * len(x | y))
    ]
    pairs = overlapping_pairs(
        create_df(spark, "item bigint, group bigint", memberships), *limits, crowded=4
    )
    assert expected and bag(pairs) == expected


def solve_network_scores(memberships, nodes, damping):
    """Return (node, neighbour count, PageRank score) tuples by solving the linear system."""
    groups = sorted({group for _, group in memberships})
    incidence = np.array(
        [[(node, group) in memberships for group in groups] for node in nodes], float
    )
    weights = incidence @ incidence.T
    np.fill_diagonal(weights, 0)
    transition = damping * weights / np.maximum(weights.sum(axis=0), 1)
    scores = np.linalg.solve(
        np.eye(len(nodes)) - transition, np.full(len(nodes), 1 - damping)
    )
    return list(zip(nodes, (weights > 0).sum(axis=1).tolist(), scores.tolist()))


def test_author_influence_matches_linear_system_solution(spark, medium):
    tables = load_tables(medium)
    authors = sorted(row[0] for row in tables["authors"])
    authorships = {
        (a, book) for _, book, a, _ in tables["book_authors"] if book is not None
    }
    expected = solve_network_scores(authorships, authors, 0.85)
    assert_same_rows(bag(author_influence(spark, medium)), expected, tolerance=1e-7)


def test_network_metrics_with_large_groups_and_hubs_match_explicit_edges(
    spark, monkeypatch
):
    monkeypatch.setattr("lendlake.operators.network._HUB_WEIGHT", 3)
    memberships = generate_memberships(40, 25)
    network = Network(
        create_df(spark, "node bigint, group bigint", memberships), crowded=5
    )
    metrics_df = network.neighbour_counts().join(
        network.page_rank(0.3, tolerance=1e-5), "node"
    )
    expected = solve_network_scores(
        set(memberships), sorted({node for node, _ in memberships}), 0.3
    )
    assert_same_rows(bag(metrics_df), expected, tolerance=1e-5)


def test_join_of_overlapping_large_groups_spans_many_partitions(spark, monkeypatch):
    memberships = [
        (node, bit) for node in range(32, 64) for bit in range(6) if node >> bit & 1
    ]
    joined_dfs = []

    def join_with_small_slices(left, right, on):
        joined_dfs.append(fan_out_join(left, right, on, rows_per_slice=8))
        return joined_dfs[-1]

    monkeypatch.setattr(
        "lendlake.operators.network.fan_out_join", join_with_small_slices
    )
    with settings(spark, LARGE_SCALE_SETTINGS):
        network = Network(
            create_df(spark, "node bigint, group bigint", memberships), crowded=5
        )
        assert bag(network.neighbour_counts()) == [(node, 31) for node in range(32, 64)]
        group_partitions = bag(joined_dfs[0].select("group", spark_partition_id()))
    assert (
        len({partition_id for group, partition_id in group_partitions if group == 5})
        > 4
    )
