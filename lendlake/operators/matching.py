"""Greedy bipartite matching of ordered claims, each needing exclusive use of two keys.

See Blelloch, Fineman and Shun, "Greedy Sequential Maximal Independent Set and Matching are
Parallel on Average" (SPAA 2012), for why few parallel passes are needed.
"""

import logging
from collections import defaultdict
from math import inf

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lead, lit, xxhash64

from lendlake.operators.batches import Batches, iter_tuples
from lendlake.operators.components import connected_components
from lendlake.operators.joins import skew_join, spread, union_all
from lendlake.operators.ordering import with_row_number
from lendlake.sources.scratch import materialize, materialize_partitions, release

MAX_CLAIMS_PER_TASK = 500_000

_COMPONENT_COLUMN = "_tangle"
_STAGE = "walk_stage"
_NEXT_STAGE = "next_walk_stage"

_log = logging.getLogger(__name__)


def match_greedily(
    claims: DataFrame,
    order_by: str,
    left: list[str],
    right: list[str],
    claims_per_task: int = MAX_CLAIMS_PER_TASK,
) -> DataFrame:
    """Return the claims matched when processed sequentially by the unique column `order_by`.

    A claim is matched unless an earlier match has its `left` or `right` key. Taking the first claim
    per key is not enough: of (a, x), (a, y), (b, y) the third matches because the second does not.

    Each parallel pass accepts claims that are first for both keys, and drops conflicting claims.
    This resolves a hot key at once, but advances only one step along a chain of conflicts, so
    passes continue only while they halve the undecided claims. The rest are split into connected
    components, which are processed in parallel, `claims_per_task` claims of each at a time.
    """
    claims = claims.select(order_by, *left, *right)
    matches, n_previous = [], inf
    while True:
        matches.append(materialize(_first_for_both_keys(claims, order_by, left, right)))
        previous = claims
        claims = materialize(_drop_conflicting_claims(claims, matches[-1], left, right))
        if len(matches) > 1:
            release(previous)
        n_undecided = claims.count()
        _log.info("%d claims undecided after pass %d", n_undecided, len(matches))
        if n_undecided <= claims_per_task or 2 * n_undecided > n_previous:
            break
        n_previous = n_undecided
    if n_undecided > claims_per_task:
        matches += _match_components(claims, order_by, left, right, claims_per_task)
    elif n_undecided:
        single_partition = claims.withColumn(_COMPONENT_COLUMN, lit(0)).repartition(1)
        matches.append(_match_partitions(single_partition, order_by, left, right))
    release(claims)
    return union_all(matches)


def _first_for_both_keys(
    claims: DataFrame, order_by: str, left: list[str], right: list[str]
) -> DataFrame:
    first_left = claims.groupBy(left).agg(F.min(order_by).alias(order_by))
    first_right = claims.groupBy(right).agg(F.min(order_by).alias(order_by))
    return first_left.join(first_right, order_by)


def _drop_conflicting_claims(
    claims: DataFrame, matches: DataFrame, left: list[str], right: list[str]
) -> DataFrame:
    return claims.join(matches, left, "anti").join(matches, right, "anti")


def _match_components(
    claims: DataFrame,
    order_by: str,
    left: list[str],
    right: list[str],
    claims_per_task: int,
) -> list[DataFrame]:
    """Return each stage's matches. Only components above `claims_per_task` need multiple stages."""
    # A hash collision is harmless: it only puts two components into the same task.
    edges = claims.withColumns({"_a": xxhash64(*left), "_b": xxhash64(lit(1), *right)})
    components = connected_components(edges.select("_a", "_b").toDF("a", "b"))
    labelled = skew_join(
        edges, components.select("node", "group_id").toDF("_a", _COMPONENT_COLUMN), "_a"
    )
    numbered = with_row_number(
        labelled.drop("_a", "_b"), "_n", [order_by], _COMPONENT_COLUMN
    )
    stage = expr(f"(_n - 1) div {claims_per_task:d}")
    return _match_in_stages(
        numbered.withColumn(_STAGE, stage).drop("_n"), order_by, left, right
    )


def _match_in_stages(
    staged: DataFrame, order_by: str, left: list[str], right: list[str]
) -> list[DataFrame]:
    """Match the stages in order, each reading only its own claims and their already matched keys.

    A key matched in or before a stage is forwarded only to the next stage that claims it, so each
    claim is read once and each key is forwarded once per claiming stage, for any number of stages.
    """

    def read_partitions(template: DataFrame, *paths: str) -> DataFrame:
        return template.sparkSession.read.schema(template.drop(_STAGE).schema).parquet(
            *paths
        )

    routes = _next_stages(staged, left).unionByName(
        _next_stages(staged, right), allowMissingColumns=True
    )
    claim_paths = materialize_partitions(staged, _STAGE)
    route_paths = materialize_partitions(routes, _STAGE) if len(claim_paths) > 1 else {}
    matches, forwarded_paths = [], defaultdict(list)
    for stage, claim_path in sorted(claim_paths.items()):
        claims, used_keys = read_partitions(staged, claim_path), []
        if stage in forwarded_paths:
            used_keys.append(
                read_partitions(routes.drop(_NEXT_STAGE), *forwarded_paths.pop(stage))
            )
            claims = _drop_conflicting_claims(claims, used_keys[0], left, right)
        matches.append(
            _match_partitions(spread(claims, _COMPONENT_COLUMN), order_by, left, right)
        )
        _log.info("walked stage %d of the tangled claims", len(matches))
        if stage in route_paths:
            used_keys = union_all([matches[-1].select(*left, *right), *used_keys])
            outgoing = read_partitions(routes, route_paths[stage])
            forwarded = union_all(
                outgoing.join(used_keys, keys, "semi") for keys in (left, right)
            )
            for next_stage, path in materialize_partitions(
                forwarded, _NEXT_STAGE
            ).items():
                forwarded_paths[next_stage].append(path)
    return matches


def _next_stages(staged: DataFrame, keys: list[str]) -> DataFrame:
    """Map each (key, stage) pair to the next stage that claims the key, omitting the last stage."""
    next_stage = lead(_STAGE).over(Window.partitionBy(keys).orderBy(_STAGE))
    routes = staged.select(*keys, _STAGE).distinct().withColumn(_NEXT_STAGE, next_stage)
    return routes.dropna(subset=_NEXT_STAGE)


def _match_partitions(
    claims: DataFrame, order_by: str, left: list[str], right: list[str]
) -> DataFrame:
    """Run sequential greedy matching on claims that are already partitioned by component."""

    def filter_matches(batches: Batches) -> Batches:
        current_component = None
        used_left = set()
        used_right = set()
        for batch in batches:
            mask = []
            for component, *keys in zip(
                *(
                    iter_tuples(batch, columns)
                    for columns in ([_COMPONENT_COLUMN], left, right)
                )
            ):
                if component != current_component:
                    current_component = component
                    used_left = set()
                    used_right = set()
                mask.append(keys[0] not in used_left and keys[1] not in used_right)
                if mask[-1]:
                    used_left.add(keys[0])
                    used_right.add(keys[1])
            yield batch.filter(pa.array(mask, pa.bool_()))

    ordered = claims.sortWithinPartitions(_COMPONENT_COLUMN, order_by)
    return materialize(
        ordered.mapInArrow(filter_matches, claims.schema).drop(_COMPONENT_COLUMN)
    )
