"""Connected components by iterative graph contraction.

See Łącki, Mirrokni and Włodarczyk, "Connected Components at Scale via Local Contractions" (2018).
"""

import logging
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from lendlake.operators.batches import Batches, iter_tuples
from lendlake.operators.joins import skew_join
from lendlake.sources.scratch import materialize, release

MAX_EDGES_PER_TASK = 500_000

_log = logging.getLogger(__name__)


def connected_components(
    edges: DataFrame, edges_per_task: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Label each `node` of the edges (`a`, `b`) with its component's `group_id` and `group_size`.

    `group_id` is the component's minimum node id. Each iteration merges every node into the
    neighbour with the lowest hash. This shrinks even a long chain by a constant factor, and a
    high-degree node is just an aggregation key. Once at most `edges_per_task` edges remain,
    a single task finishes with union-find.
    """
    level_mappings, previous_edges = [], []
    for level in count():
        level_mappings.append(materialize(_find_representatives(edges, seed=level)))
        edges = materialize(_contract_edges(edges, level_mappings[-1]))
        release(*previous_edges)
        previous_edges = [edges]
        n_edges = edges.count()
        _log.info("%d edges left after contraction %d", n_edges, level + 1)
        if n_edges <= edges_per_task:
            break
    if n_edges:
        level_mappings.append(materialize(_union_find(edges)))
    release(edges)

    roots = level_mappings.pop()
    for representatives in reversed(level_mappings):
        parent_roots = roots
        resolved = representatives.join(
            parent_roots.toDF("leader", "root"), "leader", "left"
        )
        roots = materialize(
            resolved.select("node", coalesce("root", "leader").alias("leader"))
        )
        release(parent_roots, representatives)

    components = roots.groupBy("leader").agg(
        F.min("node").alias("group_id"), F.count("*").alias("group_size")
    )
    return skew_join(roots, components, "leader").drop("leader")


def _find_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each `node` to its `leader`, the lowest-hash node among itself and its neighbours."""
    hash_a = xxhash64("a", lit(seed))
    hash_b = xxhash64("b", lit(seed))
    candidates = edges.select(
        explode(array("a", "b")).alias("node"),
        when(hash_a <= hash_b, col("a")).otherwise(col("b")).alias("leader"),
        least(hash_a, hash_b).alias("priority"),
    )
    return candidates.groupBy("node").agg(min_by("leader", "priority").alias("leader"))


def _contract_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    """Replace endpoints with their representatives, dropping self-loops and duplicate edges."""
    for endpoint in ("a", "b"):
        edges = skew_join(
            edges, representatives.toDF(endpoint, f"leader_{endpoint}"), endpoint
        )
    endpoints = ("leader_a", "leader_b")
    contracted = edges.select(
        least(*endpoints).alias("a"), greatest(*endpoints).alias("b")
    )
    return contracted.filter(col("a") != col("b")).distinct()


def _union_find(edges: DataFrame) -> DataFrame:
    def merge_components(batches: Batches) -> Batches:
        parent: dict[int, int] = {}

        def find_root(node: int) -> int:
            while parent.setdefault(node, node) != node:
                parent[node] = parent[parent[node]]
                node = parent[node]
            return node

        for batch in batches:
            for a, b in iter_tuples(batch, ["a", "b"]):
                parent[find_root(a)] = find_root(b)
        columns = [
            pa.array(ids, pa.int64())
            for ids in (list(parent), map(find_root, list(parent)))
        ]
        yield pa.RecordBatch.from_arrays(columns, ["node", "leader"])

    return edges.repartition(1).mapInArrow(
        merge_components, "node bigint, leader bigint"
    )
