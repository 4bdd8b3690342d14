"""Seed-based prefilter that restricts q-gram counting to candidate regions, with no false negatives.

A frequent q-gram occurs in many passages, and most of its hits are spurious. Passages are therefore
also split into non-overlapping segments, short enough that every match has more complete segments
than edits. A run of segments with this property is *viable*. Any split of a viable run in two
leaves at least one viable part. Every match thus has an exactly matching segment, its *seed*, inside
viable runs of 2 to 3, 4 to 7 and 8 to 15 segments, up to the match length. See Navarro and
Baeza-Yates, "Very Fast and Simple Approximate String Matching" (1999).

Only the segments are looked up, and each hit is checked for those runs, shortest first. The check
needs no alignment: an edit changes at most two bigrams, so a segment's edit count is at least half
the number of its bigrams missing from the nearby text. Bigram sets are hashed to 64-bit masks.
"""

import numpy as np

from lendlake.llm.arrays import expand_ranges, sizes_to_offsets, slices_by_size
from lendlake.llm.gram_table import GramTable

_MIN_RUN_LENGTHS = (2, 4, 8)
_HITS_PER_STEP = 1 << 15
_BIGRAM_FACTORS = 0x85EBCA6B, 0xC2B2AE35
_ALL_BIGRAMS = 2**64 - 1


class SeedIndex:
    """Index of the `size`-character segments of passages concatenated in `codes`.

    `lengths` gives the passage lengths. For each passage, a match has at least `min_segments`
    complete segments, which exceeds its edit count, and spans at most `reach` characters of text.
    """

    def __init__(
        self,
        codes: np.ndarray,
        lengths: np.ndarray,
        size: int,
        min_segments: np.ndarray,
        reach: np.ndarray,
    ):
        self.size = size
        self.fewest_pieces = min_segments
        self.reach = reach
        passage_ids, local_indices = expand_ranges(
            np.zeros_like(lengths), lengths // size
        )
        positions = sizes_to_offsets(lengths)[passage_ids] + local_indices * size
        # Separate passages with a sentinel segment that matches no text.
        segment_ids = np.arange(len(positions)) + passage_ids + 1
        self.bigrams = np.full(
            len(positions) + len(lengths) + 1, _ALL_BIGRAMS, np.uint64
        )
        self.bigrams[segment_ids] = _bigram_sets(codes, size)[positions]
        self.owners = np.zeros(len(self.bigrams), np.int32)
        self.owners[segment_ids] = passage_ids
        self.table = GramTable(codes, size, positions, segment_ids)

    def candidates(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted text positions that may be in a match, and a candidate passage mask."""
        lookup_result = self.table.look_up(codes)
        masks_by_run = {}
        masks = _bigram_sets(codes, self.size)
        drift = 0
        for min_run in _MIN_RUN_LENGTHS:
            masks = _dilate_sets(masks, _max_edits(min_run) - drift, drift)
            drift = _max_edits(min_run)
            masks_by_run[min_run] = masks
        reach = np.zeros(len(codes), np.int64)
        has_seed = np.zeros(len(self.reach), bool)
        for batch in slices_by_size(lookup_result.sizes, _HITS_PER_STEP):
            positions, segment_ids = lookup_result.hits(batch)
            for min_run, masks in masks_by_run.items():
                too_short = (
                    self.fewest_pieces.take(self.owners.take(segment_ids)) < min_run
                )
                valid_hits = np.flatnonzero(
                    too_short
                    | self._in_close_run(positions, segment_ids, min_run, masks)
                )
                positions = positions.take(valid_hits)
                segment_ids = segment_ids.take(valid_hits)
            np.maximum.at(reach, positions, self.reach[self.owners[segment_ids]])
            has_seed[self.owners[segment_ids]] = True
        return _covered_positions(reach), has_seed

    def _in_close_run(
        self,
        positions: np.ndarray,
        segment_ids: np.ndarray,
        min_run: int,
        text_masks: np.ndarray,
    ) -> np.ndarray:
        """Check whether each hit may seed a viable run of `min_run` to `2 * min_run - 1` segments."""
        left, right = (
            self._spare_edits(positions, segment_ids, min_run, text_masks, side)
            for side in (-1, 1)
        )
        for n in reversed(range(len(right) - 1)):
            np.maximum(right[n], right[n + 1], out=right[n])
        min_right_segments = np.maximum(min_run - 1 - np.arange(len(left)), 0)
        return (left + right[min_right_segments]).max(axis=0) >= 0

    def _spare_edits(
        self,
        positions: np.ndarray,
        segment_ids: np.ndarray,
        min_run: int,
        text_masks: np.ndarray,
        side: int,
    ) -> np.ndarray:
        """Return each hit's edit budget: row n is n minus the minimum edits of n segments on `side`."""
        edit_budget = np.zeros((_max_edits(min_run) + 1, len(positions)), np.int16)
        for n in range(1, len(edit_budget)):
            missing_bigrams = self.bigrams.take(segment_ids + side * n, mode="clip")
            missing_bigrams &= ~text_masks.take(
                positions + side * n * self.size, mode="clip"
            )
            edit_budget[n] = (
                edit_budget[n - 1] + 1 - (np.bitwise_count(missing_bigrams) + 1 >> 1)
            )
        return edit_budget


def _max_edits(min_run: int) -> int:
    """Return the maximum edits, and thus drift, of a viable run of under `2 * min_run` segments."""
    return 2 * min_run - 2


def _bigram_sets(codes: np.ndarray, size: int) -> np.ndarray:
    """Return the bigram bitmask of the `size`-character window starting at each position."""
    codes = codes.astype(np.uint32, copy=False)
    hashes = (codes[:-1] * _BIGRAM_FACTORS[0] + codes[1:]) * _BIGRAM_FACTORS[1]
    masks = np.zeros(len(codes), np.uint64)
    n_bigrams = 1
    if size > 1:
        np.left_shift(np.uint64(1), hashes >> 26, out=masks[:-1])
    while (step := min(n_bigrams, size - 1 - n_bigrams)) > 0:
        masks[:-step] |= masks[step:]
        n_bigrams += step
    return masks


def _dilate_sets(masks: np.ndarray, extra_radius: int, radius: int) -> np.ndarray:
    """Dilate bitmasks that already cover `radius` positions on each side by `extra_radius` more."""
    while (step := min(extra_radius, radius + 1)) > 0:
        dilated = masks.copy()
        dilated[step:] |= masks[:-step]
        dilated[:-step] |= masks[step:]
        masks = dilated
        extra_radius = extra_radius - step
        radius = radius + step
    return masks


def _covered_positions(reach: np.ndarray) -> np.ndarray:
    """Return all positions within `reach` of a seed, i.e. a position whose `reach` is nonzero."""
    seeds = np.flatnonzero(reach)
    # Sorting starts and ends independently preserves the union of the ranges.
    starts, ends = (
        np.sort(seeds + side * reach[seeds]).clip(0, len(reach)) for side in (-1, 1)
    )
    starts[1:] = np.maximum(starts[1:], ends[:-1])
    return expand_ranges(starts, ends - starts)[1]
