"""A K²-treap: a quadtree over a sparse grid in which each cell stores its maximum-weight point.

The remaining points are partitioned into the cell's four quadrants, so there is one node per point
and a node's weight is an upper bound for its subtree. See Brisaboa, de Bernardo, Konow and Navarro,
"K²-Treaps: Range Top-k Queries in Compact Space" (2014).

A serialized level has no pointers or absolute coordinates. It stores a four-bit quadrant occupancy
mask per node (`quarters`), each weight as a delta from its parent's (`drops`), and each point's
offset within its cell (`places`), using the minimum byte width for that level.
"""

import numpy as np

from lendlake.llm.arrays import run_starts

LEVELS_TYPE = "array<struct<quarters: binary, drops: binary, places: binary>>"
MAX_WEIGHT = 2**31 - 1

Level = dict[str, bytes]

_FIRST_STEP_RANGES = 64
# (shift, mask) pairs that spread a 32-bit value over the even bits of a 64-bit value.
_MORTON_MASKS = (
    (16, 0x0000FFFF0000FFFF),
    (8, 0x00FF00FF00FF00FF),
    (4, 0x0F0F0F0F0F0F0F0F),
    (2, 0x3333333333333333),
    (1, 0x5555555555555555),
)


def build_treap(
    rows: np.ndarray, columns: np.ndarray, weights: np.ndarray
) -> tuple[int, list[Level]]:
    """Build a treap from distinct points and return its height and serialized levels.

    The grid's side length is 2 ** height.
    """
    height = int(max(rows.max(), columns.max())).bit_length()
    # Sorting in Z-order makes each cell's points contiguous.
    codes = _spread_bits(rows) << 1 | _spread_bits(columns)
    order = np.argsort(codes)
    codes = codes[order]
    weights = weights[order].astype(np.int64)
    levels = []
    parent_weights = np.array([MAX_WEIGHT])
    cell_bits = 2 * height
    starts = np.zeros(1, np.intp)
    while len(codes):
        top_indices = (
            np.maximum.reduceat(weights << 32 | np.arange(len(codes)), starts)
            & 0xFFFFFFFF
        )
        top_codes = codes[top_indices]
        top_weights = weights[top_indices]
        codes = np.delete(codes, top_indices)
        weights = np.delete(weights, top_indices)
        quadrant_codes = codes >> max(cell_bits - 2, 0)
        starts = run_starts(quadrant_codes)
        occupied = quadrant_codes[starts]
        parents = np.searchsorted(top_codes >> cell_bits, occupied >> 2)
        child_masks = np.zeros((len(top_indices), 4), bool)
        child_masks[parents, occupied & 3] = True
        levels.append(
            {
                "quarters": np.packbits(child_masks).tobytes(),
                "drops": _pack_byte_planes(parent_weights - top_weights),
                "places": _pack_byte_planes(top_codes & (1 << cell_bits) - 1),
            }
        )
        parent_weights = top_weights[parents]
        cell_bits = cell_bits - 2
    return height, levels


class Treap:
    """A treap deserialized for queries. Nodes are numbered from 1 in level order; 0 means empty."""

    def __init__(self, height: int, levels: list[Level]):
        self.height = height
        child_masks = [np.zeros(4, np.uint8)]
        weights = [[0]]
        codes = [np.zeros(1, np.uint64)]
        cells = np.zeros(1, np.uint64)
        parent_weights = np.array([MAX_WEIGHT])
        for depth, level in enumerate(levels):
            size = len(cells)
            child_masks.append(
                np.unpackbits(np.frombuffer(level["quarters"], np.uint8))[: 4 * size]
            )
            weights.append(
                parent_weights
                - _unpack_byte_planes(level["drops"], size).view(np.int64)
            )
            codes.append(
                cells << 2 * (height - depth)
                | _unpack_byte_planes(level["places"], size)
            )
            parents, quadrants = np.divmod(np.flatnonzero(child_masks[-1]), 4)
            cells = cells[parents] << 2 | quadrants.view(np.uint64)
            parent_weights = weights[-1][parents]
        bits = np.concatenate(child_masks)
        codes = np.concatenate(codes)
        # The n-th set bit corresponds to the n-th node after the root.
        self.children = (np.cumsum(bits, dtype=np.int32) + 1) * bits
        self.weights = np.concatenate(weights)
        self.rows = _compact_bits(codes >> 1)
        self.columns = _compact_bits(codes)
        self.n_columns = int(self.columns.max()) + 1

    def best_columns(
        self,
        rows: np.ndarray,
        factors: np.ndarray,
        k: int,
        competing_scores: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top `k` positive-scoring columns and their scores, lowest index first on ties.

        A column's score is the sum of its weights in `rows`, each multiplied by that row's positive
        factor. Columns below the `k`-th best score, including `competing_scores`, are excluded.

        The branch-and-bound search descends for all rows at once. For a column range, each row has
        one current node, and those nodes' weights bound how much any score in the range can still
        increase. Ranges with the highest upper bounds are bisected first, in growing batches, until
        none can reach the `k`-th best score.
        """
        scores = np.zeros(self.n_columns + 1, np.int64)
        starts = np.zeros(1, np.int64)
        heights = np.full(1, self.height)
        nodes = np.ones((1, len(rows)), np.int32)
        # Child offset at each cell height: 2 if the row is in the lower quadrants, otherwise 0.
        child_offsets = (rows << 2 >> np.arange(self.height + 1)[:, None] & 2).astype(
            np.int32
        )
        frontier = self._visit(starts, heights, nodes, rows, factors, scores)
        batch_size = _FIRST_STEP_RANGES
        while True:
            threshold = _kth_largest_score(
                np.concatenate([scores, competing_scores]), k
            )
            candidates = np.flatnonzero(frontier[0] >= threshold)
            if not len(candidates):
                break
            ranked = candidates[np.argsort(-frontier[0][candidates])]
            _, starts, heights, nodes = (
                array[ranked[:batch_size]] for array in frontier
            )
            left_slots = 4 * nodes + child_offsets[heights]
            subranges = self._visit(
                np.concatenate([starts, starts + (1 << heights - 1)]),
                np.concatenate([heights, heights]) - 1,
                self.children.take(np.concatenate([left_slots, left_slots + 1])),
                rows,
                factors,
                scores,
            )
            pending = ranked[batch_size:]
            frontier = [
                np.concatenate([old[pending], new])
                for old, new in zip(frontier, subranges)
            ]
            if len(pending):
                batch_size += batch_size // 2
        columns = np.flatnonzero(scores >= threshold)
        columns = columns[np.argsort(-scores[columns], kind="stable")[:k]]
        return columns, scores[columns]

    def _visit(
        self,
        starts: np.ndarray,
        heights: np.ndarray,
        nodes: np.ndarray,
        rows: np.ndarray,
        factors: np.ndarray,
        scores: np.ndarray,
    ) -> list[np.ndarray]:
        """Add the nodes' contributions to `scores` in place and return the ranges left to expand.

        The result is a list of parallel arrays: score upper bounds, starts, heights and nodes.
        """
        gains = self.weights.take(nodes) * factors
        matches_row = self.rows.take(nodes) == rows
        np.add.at(scores, self.columns.take(nodes[matches_row]), gains[matches_row])
        max_gains = gains.sum(axis=1)
        active = np.flatnonzero((max_gains > 0) & (heights > 0))
        active = active[np.argsort(starts[active])]
        starts, heights = starts[active], heights[active]
        boundaries = np.stack(
            [starts, np.minimum(starts + (1 << heights), self.n_columns)], axis=1
        )
        max_scores = np.maximum.reduceat(scores, boundaries.ravel())[::2]
        return [max_scores + max_gains[active], starts, heights, nodes[active]]


def _kth_largest_score(scores: np.ndarray, k: int) -> int:
    return max(np.partition(scores, -k)[-k], 1) if len(scores) >= k else 1


def _spread_bits(values: np.ndarray) -> np.ndarray:
    values = values.astype(np.uint64)
    for shift, mask in _MORTON_MASKS:
        values = (values | values << shift) & mask
    return values


def _compact_bits(codes: np.ndarray) -> np.ndarray:
    """Extract the even bits of each Morton code into an integer."""
    for shift, mask in reversed(_MORTON_MASKS):
        codes = codes & mask
        codes = codes | codes >> shift
    return (codes & 0xFFFFFFFF).view(np.int64)


def _pack_byte_planes(values: np.ndarray) -> bytes:
    width = (int(values.max()).bit_length() + 7) // 8
    return values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def _unpack_byte_planes(data: bytes, size: int) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8).reshape(-1, size)
    values = np.zeros((size, 8), np.uint8)
    values[:, : len(planes)] = planes.T
    return values.view("<u8").ravel()
