"""Link 64-bit fingerprints within a Hamming radius using a forest of size-bounded BK-trees.

If the bits are partitioned into radius + 1 blocks, two fingerprints within the radius match on at
least one block. Each value of each block therefore defines a shard that can be searched
independently. Oversized shards are split recursively on their remaining bits, without losing links.

In a tree, a child is keyed by its distance to its parent. By the triangle inequality a probe at
distance d from a node need only follow the edges d - radius to d + radius. See Burkhard and Keller,
"Some Approaches to Best-Match File Searching" (1973).
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    create_map,
    explode,
    lit,
    pmod,
    size,
    sort_array,
    xxhash64,
)

from lendlake.llm.arrays import expand_ranges, sizes_to_offsets, slices_by_size
from lendlake.operators.batches import Batches
from lendlake.operators.joins import skew_join, union_all
from lendlake.sources.scratch import materialize

BITS = 64
MAX_TREE_NODES = 4_096
# A node takes 12 bytes, so a broadcast forest stays within a few tens of megabytes.
MAX_BROADCAST_NODES = 250_000

_SHARD_KEYS = ["mask", "value"]
_PROBES_PER_ROW = 256
_VISITS_PER_STEP = 1 << 20


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    radius: int,
    max_tree_nodes: int = MAX_TREE_NODES,
    max_broadcast_nodes: int = MAX_BROADCAST_NODES,
) -> DataFrame:
    """Return edges (`a`, `b`) with the same connected components as all pairs within `radius`.

    `fingerprints` has one row per distinct `fingerprint`. The trees are broadcast if their total
    node count is within `max_broadcast_nodes`; otherwise each is shuffled to the tasks that probe
    it. Neither size limit affects the resulting components.
    """
    if not 0 <= radius < BITS or max_tree_nodes < 2**radius:
        raise ValueError("need 0 <= radius < 64 and max_tree_nodes >= 2 ** radius")
    sharded = _assign_shards(fingerprints, radius, max_tree_nodes)
    nodes = sort_array(collect_list("fingerprint"))
    tree_udf = arrow_udf(_build_trees, "array<int>")
    forest = materialize(
        sharded.groupBy(_SHARD_KEYS)
        .agg(nodes.alias("nodes"))
        .withColumn("parents", tree_udf("nodes"))
    )
    if (forest.agg(F.sum(size("parents"))).first()[0] or 0) <= max_broadcast_nodes:
        forest = broadcast(forest)
    salt = pmod(xxhash64("fingerprint"), ceil(col("size") / _PROBES_PER_ROW))
    probes = sharded.groupBy(*_SHARD_KEYS, salt).agg(
        collect_list("fingerprint").alias("probes")
    )

    def search_batches(batches: Batches) -> Batches:
        for batch in batches:
            max_visits = _list_lengths(batch["nodes"]) * _list_lengths(batch["probes"])
            for row_slice in slices_by_size(max_visits, _VISITS_PER_STEP):
                pairs = np.hstack(list(_probe_trees(batch[row_slice], radius)))
                yield pa.record_batch(list(_spanning_edges(pairs)), ["a", "b"])

    search_inputs = probes.join(forest, _SHARD_KEYS).select(
        "probes", "nodes", "parents"
    )
    return search_inputs.mapInArrow(search_batches, "a bigint, b bigint")


def _assign_shards(fingerprints: DataFrame, radius: int, max_size: int) -> DataFrame:
    """Return one row per `fingerprint` and shard (`mask`, `value`), with the shard's `size`.

    Singleton shards are dropped.
    """
    to_split = fingerprints.select("fingerprint", lit(0).cast("long").alias("mask"))
    masks, levels = [0], []
    while masks:
        refined = to_split.select(
            "fingerprint", explode(_refine_masks(masks, radius)).alias("mask")
        )
        refined = refined.withColumn(
            "value", col("fingerprint").bitwiseAND(col("mask"))
        )
        if levels:
            refined = refined.distinct()
        sizes = (
            refined.groupBy(_SHARD_KEYS)
            .agg(count("*").alias("size"))
            .filter(col("size") > 1)
        )
        levels.append(materialize(skew_join(refined, sizes, _SHARD_KEYS)))
        to_split = levels[-1].filter(col("size") > max_size)
        masks = [row.mask for row in to_split.select("mask").distinct().collect()]
    return union_all(levels).filter(col("size") <= max_size)


def _refine_masks(masks: list[int], radius: int) -> Column:
    """Map the row's `mask` to radius + 1 masks that each add one block of its unset bits."""
    entries = []
    for mask in masks:
        unset_bits = [
            bit for bit in np.left_shift(1, np.arange(BITS)).tolist() if not mask & bit
        ]
        refined = [
            mask | sum(unset_bits[block :: radius + 1]) for block in range(radius + 1)
        ]
        entries += [lit(mask).cast("long"), lit(refined).cast("array<long>")]
    return create_map(*entries)[col("mask")]


def _build_trees(shards: pa.Array) -> pa.Array:
    return pa.array(
        (_build_parent_indices(nodes.as_py()) for nodes in shards), pa.list_(pa.int32())
    )


def _build_parent_indices(nodes: list[int]) -> list[int]:
    """Insert distinct nodes in order and return their parent indices (-1 for the root, node 0)."""
    children: dict[tuple[int, int], int] = {}
    parents = [-1]
    for node_idx in range(1, len(nodes)):
        parent, child = -1, 0
        while child != node_idx:
            parent = child
            distance = ((nodes[node_idx] ^ nodes[parent]) % 2**BITS).bit_count()
            child = children.setdefault((parent, distance), node_idx)
        parents.append(parent)
    return parents


def _probe_trees(batch: pa.RecordBatch, radius: int) -> Iterator[np.ndarray]:
    """Search each row's tree breadth-first for its probes; yield 2 x n pairs within `radius`."""
    probes, nodes, parents = (column.flatten().to_numpy() for column in batch.columns)
    sizes = _list_lengths(batch["nodes"])
    roots = sizes_to_offsets(sizes)[:-1]
    children = np.flatnonzero(parents >= 0)
    parent_idx = (parents + np.repeat(roots, sizes))[children]
    # Sort edges by (parent, distance) so that a node's candidate edges form a contiguous range.
    stride = 4 * BITS
    edge_keys = parent_idx * stride + _hamming_distance(
        nodes[children], nodes[parent_idx]
    )
    order = np.argsort(edge_keys)
    edge_keys = edge_keys[order]
    children = children[order]

    node_idx = np.repeat(roots, _list_lengths(batch["probes"]))
    while len(node_idx):
        distance = _hamming_distance(probes, nodes[node_idx])
        is_match = (distance <= radius) & (probes < nodes[node_idx])
        yield np.stack([probes[is_match], nodes[node_idx[is_match]]])
        start = np.searchsorted(edge_keys, node_idx * stride + distance - radius)
        end = np.searchsorted(
            edge_keys, node_idx * stride + distance + radius, side="right"
        )
        probe_idx, edge_idx = expand_ranges(start, end - start)
        probes = probes[probe_idx]
        node_idx = children[edge_idx]


def _spanning_edges(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return edges from each connected component's minimum fingerprint to its other members."""
    values, endpoints = np.unique(pairs.ravel(), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(values))
    while (roots[endpoints[0]] != roots[endpoints[1]]).any():
        labels = roots[endpoints]
        np.minimum.at(roots, labels.max(axis=0), labels.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    is_child = roots != np.arange(len(values))
    return values[roots[is_child]], values[is_child]


def _hamming_distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count((a ^ b).view(np.uint64)).astype(np.int64)


def _list_lengths(lists: pa.Array) -> np.ndarray:
    return lists.value_lengths().to_numpy().astype(np.int64)
