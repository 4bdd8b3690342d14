"""Tests for SimHash fingerprints and near-duplicate groups against brute-force references."""

import random
import re
from itertools import combinations

import pyarrow.parquet as pq
import pytest
from xxhash import xxh64_intdigest

from lendlake.llm.bk_trees import find_near_duplicate_edges
from lendlake.llm.queries import near_duplicates
from lendlake.llm.simhash import drop_near_duplicates, near_duplicate_groups
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_extra_columns_kept,
    documents,
    lower_ascii,
    generate_prose,
    words,
)
from tests.support import (
    LARGE_SCALE_SETTINGS,
    AGGRESSIVE_SKEW_JOIN_SETTINGS,
    bag,
    create_df,
    get_executed_plan,
    settings,
)


def reference_fingerprint(text):
    tokens = words(lower_ascii(text))
    shingle_starts = range(max(len(tokens) - 2, 1) if tokens else 0)
    hashes = [
        xxh64_intdigest(" ".join(tokens[i : i + 3]).encode(), 42)
        for i in shingle_starts
    ]
    bit_columns = zip(*(f"{value:064b}" for value in hashes))
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in bit_columns),
        2,
    )


def to_signed_int64(value):
    return value - 2**64 * (value >= 2**63)


def all_close_pairs(values, radius):
    return [
        (a, b)
        for a, b in combinations(values, 2)
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def reference_groups(rows):
    doc_fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    fingerprints = {fingerprint for _, fingerprint in doc_fingerprints}
    components = find_connected_components(
        fingerprints, all_close_pairs(fingerprints, 2)
    )
    for doc_id, fingerprint in doc_fingerprints:
        member_ids = [
            other_id
            for other_id, value in doc_fingerprints
            if value in components[fingerprint] and other_id is not None
        ]
        yield doc_id, fingerprint, min(member_ids, default=None)


@pytest.mark.parametrize(
    ("radius", "tree_nodes", "broadcast_nodes"),
    [(2, 4_096, 10_000), (2, 40, 0), (4, 300, 10_000)],
    ids=["broadcast trees", "crowded shards split again", "wider radius"],
)
def test_bk_tree_components_match_all_pairs_reference(
    spark, radius, tree_nodes, broadcast_nodes
):
    rng = random.Random(radius)
    centers = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(30))]
    fingerprints = set()
    for center in centers * 6 + centers[-1:] * 500:
        flipped_bits = rng.sample([*range(24), 63], rng.randint(0, radius + 3))
        fingerprints.add(
            to_signed_int64(center ^ sum(1 << bit for bit in flipped_bits))
        )
    fingerprints_df = create_df(
        spark, "fingerprint bigint", [(value,) for value in fingerprints]
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        edges_df = find_near_duplicate_edges(
            fingerprints_df, radius, tree_nodes, broadcast_nodes
        )
        assert ("BroadcastHashJoin" in get_executed_plan(edges_df)) == bool(
            broadcast_nodes
        )
        assert find_connected_components(
            fingerprints, bag(edges_df)
        ) == find_connected_components(
            fingerprints, all_close_pairs(fingerprints, radius)
        )


def make_duplicate_and_edge_case_rows():
    original = generate_prose(1, 1_500)
    near_duplicate_rows = [
        (10 + n, f"{original} {generate_prose(n, n)}") for n in range(12)
    ]
    short_rows = [
        (1, "one"),
        (2, "One  TWO"),
        (3, "one two"),
        (4, "a b c d"),
        (5, "É"),
        (6, "é"),
    ]
    return (
        near_duplicate_rows
        + short_rows
        + [(100 + n, generate_prose(2, 60)) for n in range(15)]
        + EDGE_CASE_ROWS
    )


def test_groups_match_reference_on_duplicates_and_edge_cases(spark):
    rows = make_duplicate_and_edge_case_rows()
    expected = [
        (doc_id, to_signed_int64(value), component_id)
        for doc_id, value, component_id in reference_groups(rows)
    ]
    assert len({value for _, value, component_id in expected if component_id == 10}) > 1
    assert bag(near_duplicate_groups(documents(spark, rows))) == bag(expected)


def test_keeps_exactly_one_row_per_group(spark):
    rows = make_duplicate_and_edge_case_rows()
    assignments = list(reference_groups(rows))
    expected = {
        row
        for row, (doc_id, _, component_id) in zip(rows, assignments)
        if doc_id == component_id
    }
    deduped_df = drop_near_duplicates(documents(spark, rows))
    assert bag(deduped_df.select("doc_id", "text")) == bag(expected)
    assert_extra_columns_kept(deduped_df)


def test_large_duplicate_group_triggers_skew_join(spark):
    docs_df = spark.range(0, 30_000, 1, 8).selectExpr(
        "id AS doc_id", "string(id * sign(id % 3)) text"
    )
    with settings(spark, LARGE_SCALE_SETTINGS | AGGRESSIVE_SKEW_JOIN_SETTINGS):
        groups_df = near_duplicate_groups(docs_df)
        assert all(
            row.component_id == (row.doc_id % 3 and row.doc_id)
            for row in groups_df.collect()
        )
        assert re.search(
            r"Join\(skew=true\) \[coalesce\(fingerprint", get_executed_plan(groups_df)
        )


def test_handles_empty_input(spark):
    assert bag(near_duplicate_groups(documents(spark, []))) == []


def test_matches_reference_on_generated_corpus(spark, small):
    table = pq.read_table(f"{small}/documents.parquet").to_pydict()
    assignments = reference_groups(zip(table["doc_id"], table["text"]))
    expected = [
        (doc_id, f"{value:016x}", component_id)
        for doc_id, value, component_id in assignments
    ]
    assert bag(near_duplicates(spark, small)) == bag(expected)
