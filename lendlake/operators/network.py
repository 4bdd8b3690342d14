"""Graph metrics for nodes connected by shared groups, such as authors by their books.

Edges are enumerated only within small groups. Large groups are handled through aggregates, so
their cost is linear rather than quadratic in the group size.
"""

from itertools import count
from math import sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, lit, when, xxhash64

from lendlake.operators.joins import fan_out_join, skew_join
from lendlake.session import run_concurrently
from lendlake.sources.scratch import materialize, release

LARGE_GROUP_SIZE = 64

_CHECKPOINT_INTERVAL = 6

# Weighted degree above which a node has too many edges for one task.
_HUB_WEIGHT = 100_000


class Network:
    """A graph of distinct (`node`, `group`) rows, with edges weighted by shared group count."""

    def __init__(self, members: DataFrame, crowded: int = LARGE_GROUP_SIZE):
        sizes = members.groupBy("group").agg(F.count("*").alias("group_size"))
        self._members = materialize(
            skew_join(members, sizes.filter("group_size > 1"), "group")
        )
        self._in_crowds = self._members.filter(col("group_size") > crowded).select(
            "node", "group"
        )
        small_groups = self._members.filter(col("group_size") <= crowded).select(
            "node", "group"
        )
        self._small_ties = (
            small_groups.join(small_groups.toDF("other", "group"), "group")
            .filter(col("node") != col("other"))
            .groupBy("node", "other")
            .agg(F.count("*").alias("weight"))
        )

    def neighbour_counts(self) -> DataFrame:
        """Return the exact distinct neighbour count `n_neighbours` of each `node` that has edges.

        Nodes in the same set of large groups reach the same neighbours through them, so those are
        computed for one representative per set. A 128-bit fingerprint identifies each set.
        """
        fingerprint = {
            f"hash_{i}": bit_xor(xxhash64(lit(i), "group")) for i in range(2)
        }
        group_sets = self._in_crowds.groupBy("node").agg(
            *(expr.alias(name) for name, expr in fingerprint.items())
        )
        representatives = group_sets.groupBy(*fingerprint).agg(
            F.min("node").alias("delegate")
        )
        node_to_rep = skew_join(group_sets, representatives, list(fingerprint)).drop(
            *fingerprint
        )
        rep_groups = skew_join(
            self._in_crowds.toDF("delegate", "group"),
            representatives,
            "delegate",
            "semi",
        )
        rep_edges = fan_out_join(
            materialize(rep_groups), self._in_crowds.toDF("other", "group"), ["group"]
        )
        rep_neighbours = rep_edges.select("delegate", "other").distinct()
        rep_degrees = rep_neighbours.groupBy("delegate").agg(
            (F.count("*") - 1).alias("n")
        )
        large_group_counts = skew_join(node_to_rep, rep_degrees, "delegate").select(
            "node", "n"
        )
        edges = skew_join(self._small_ties, node_to_rep, "node", "left")
        small_group_counts = skew_join(
            edges, rep_neighbours, rep_neighbours.columns, "anti"
        ).select("node", lit(1))
        return (
            large_group_counts.union(small_group_counts)
            .groupBy("node")
            .agg(F.sum("n").alias("n_neighbours"))
        )

    def page_rank(self, damping: float = 0.85, tolerance: float = 1e-7) -> DataFrame:
        """Compute the weighted PageRank `score` of each `node` that has edges. Scores average 1.

        The graph is undirected, so the iteration can use momentum (second-order Richardson; Golub
        and Varga, 1961). This reaches the relative `tolerance` in a third of the usual iterations.
        The iteration count is known in advance, so no extra pass is needed to check convergence.
        """
        if not 0 <= damping < 1:
            raise ValueError("damping must be at least 0 and below 1")
        degrees = self._members.groupBy("node").agg(
            F.sum(col("group_size") - 1).alias("total")
        )
        # A zero-weight self-loop passes each node's own state along with its outgoing messages.
        self_loops = degrees.select(
            "node", col("node").alias("other"), lit(0).alias("weight")
        )
        edges, has_large_groups, has_hubs = run_concurrently(
            degrees.sparkSession,
            lambda: materialize(self._small_ties.unionByName(self_loops)),
            lambda: not self._in_crowds.isEmpty(),
            lambda: not degrees.filter(col("total") > _HUB_WEIGHT).isEmpty(),
        )
        # Without hubs, the state keeps its partitioning, which saves one shuffle per iteration.
        join = (
            skew_join
            if has_hubs
            else lambda a, b, on: a.join(b.hint("shuffle_hash"), on)
        )

        momentum = 2 / (1 + sqrt(1 - damping**2))
        contribution = col("score") / col("total")
        state_columns = ("total", "score", "earlier")
        message_columns = [
            col("other").alias("node"),
            (contribution * col("weight")).alias("received"),
            *(
                when(col("weight") == 0, col(name)).alias(name)
                for name in state_columns
            ),
        ]
        base_score = (1 - damping) + damping * F.sum("received")
        next_state = [
            F.max("total").alias("total"),
            (momentum * base_score + (1 - momentum) * F.max("earlier")).alias("score"),
            F.max("score").alias("earlier"),
        ]
        state = degrees.withColumns({"score": lit(1.0), "earlier": lit(1.0)})
        checkpoints = []
        for iteration in count(1):
            messages = join(edges, state, "node").select(message_columns)
            if has_large_groups:
                group_messages = self._from_crowds(state, contribution)
                messages = messages.unionByName(
                    group_messages, allowMissingColumns=True
                )
            state = messages.groupBy("node").agg(*next_state)
            if iteration * sqrt(momentum - 1) ** iteration <= tolerance:
                return state.select("node", "score")
            # With large groups, each iteration reads the state more than once, so the query plan
            # would grow exponentially without a checkpoint.
            if has_large_groups or iteration % _CHECKPOINT_INTERVAL == 0:
                state = materialize(state)
                release(*checkpoints)
                checkpoints = [state]

    def _from_crowds(self, state: DataFrame, contribution: Column) -> DataFrame:
        """For each member of a large group, sum the other members' contributions as `received`."""
        contributions = self._in_crowds.join(state, "node").select(
            "node", "group", contribution.alias("own")
        )
        group_totals = contributions.groupBy("group").agg(F.sum("own").alias("pooled"))
        received = (col("pooled") - col("own")).alias("received")
        return skew_join(contributions, group_totals, "group").select("node", received)
