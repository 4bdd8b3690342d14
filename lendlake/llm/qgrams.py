"""Approximate substring matching of passages against a batch of texts, within a single task.

By the q-gram lemma, if a substring of m characters occurs with at most k edits, then at least
m + 1 - q(k + 1) of its q-grams are preserved, on at most k + 1 adjacent diagonals (text position
minus passage position). Hits are counted in overlapping bands, one starting at each diagonal. Only
bands that reach this threshold are aligned, by extending outwards from each run of hits. See
Rasmussen, Stoye and Myers,
"Efficient q-Gram Filters for Finding All ε-Matches over a Given Length" (2006).

Bands are counted only near the seeds that every match must contain (see `seeds`). Elsewhere, this
avoids pairing a frequent q-gram with every passage that contains it.
"""

from collections.abc import Iterator, Sequence
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lendlake.llm.arrays import expand_ranges, sizes_to_offsets, slices_by_size
from lendlake.llm.gram_table import GramTable
from lendlake.llm.seeds import SeedIndex

_HITS_PER_STEP = 1 << 20
_CELLS_PER_STEP = 1 << 19
_UNREACHABLE = 1 << 40
_MIDDLE = 1 << 31
_TOLERANCE = 1e-9


class Match(NamedTuple):
    """A passage substring (`offset`, `length`) matching [start, end) of the texts with `edits` edits."""

    text: int
    passage: int
    start: int
    end: int
    edits: int
    offset: int
    length: int


def max_lossless_q(length: int, error_rate: float, max_q: int) -> int:
    """Return the largest q <= `max_q` that preserves a q-gram in any match of at least `length`."""
    edits = int(length * error_rate + _TOLERANCE)
    # The bound is tightest at lengths where the edit budget increases, and looser at each later one.
    next_length = (
        ceil((edits + 1) / error_rate - _TOLERANCE) if error_rate else 2 * length
    )
    return min(max_q, length // (edits + 1), next_length // (edits + 2))


class PassageIndex:
    """A q-gram index over passages, each an array of at least `q` character codes.

    Any passage substring of at least `min_chars` characters can match. Shorter passages, or all
    passages if `min_chars` is unset, must match in full. A match may have up to `error_rate` edits
    per character. If `q` exceeds `max_lossless_q`, the edit budget of short matches is reduced so
    that at least one q-gram is preserved.
    """

    def __init__(
        self,
        passages: Sequence[np.ndarray],
        q: int,
        error_rate: float,
        min_chars: int | None = None,
    ):
        self.q, self.error_rate = q, error_rate
        self.codes = np.concatenate(passages)
        self.lengths = np.array([len(passage) for passage in passages])
        self.starts = sizes_to_offsets(self.lengths)[:-1]
        self.shortest = np.minimum(self.lengths, min_chars or self.lengths)
        # One half of any match is also within the error rate, so longer matches need no larger budget.
        half_length = max(self.shortest.max(), ceil(q / (1 - q * error_rate)))
        self.longest = np.minimum(self.lengths, 2 * half_length - 1)
        self.budgets = self._budget(self.longest)
        match_lengths = np.arange(self.longest.max() + 1)
        min_hits = match_lengths + 1 - q * (self._budget(match_lengths) + 1)
        length_ranges = zip(self.shortest, self.longest + 1)
        self.needed = np.array(
            [min_hits[low:high].min() for low, high in length_ranges]
        )
        self.band = int(self.budgets.max())
        # More edits need a longer match, which in turn needs more hits.
        self.hits_for_edits = np.minimum.accumulate(min_hits[::-1])[::-1][
            np.searchsorted(self._budget(match_lengths), np.arange(1, self.band + 1))
        ]

        passage_ids, positions = expand_ranges(self.starts, self.lengths - q + 1)
        # Origin + text position gives the passage id (high 32 bits) and diagonal (low 32 bits).
        origins = (passage_ids << 32) + _MIDDLE - (positions - self.starts[passage_ids])
        self.grams = GramTable(self.codes, q, positions, origins)
        self.seeds = self._seed_index()

    def search(self, codes: np.ndarray, bounds: np.ndarray) -> Iterator[Match]:
        """Yield the best match for each run of hits. Text i is codes[bounds[i]:bounds[i+1]]."""
        for text_pos, origins, n_hits in self._promising_hits(codes):
            passage_ids = origins >> 32
            offsets = _MIDDLE - (origins & 0xFFFFFFFF)
            text_ids = np.searchsorted(bounds[1:-1], text_pos, "right")
            prev_differs = (
                codes[text_pos - 1]
                != self.codes[self.starts[passage_ids] + offsets - 1]
            )
            is_run_start = (
                prev_differs | (offsets == 0) | (text_pos == bounds[text_ids])
            )
            is_seed = is_run_start & (text_pos + self.q <= bounds[text_ids + 1])
            seeds = np.stack([text_ids, text_pos, passage_ids, offsets])[:, is_seed]
            edit_limits = np.searchsorted(self.hits_for_edits, n_hits[is_seed], "right")
            for max_edits in np.unique(edit_limits).tolist():
                seed_group = seeds[:, edit_limits == max_edits]
                chunk_size = max(_CELLS_PER_STEP // (max_edits + 1) ** 2, 1)
                for i in range(0, seed_group.shape[1], chunk_size):
                    yield from self._align(
                        codes, bounds, *seed_group[:, i : i + chunk_size], max_edits
                    )

    def _budget(self, lengths: np.ndarray) -> np.ndarray:
        allowed_edits = np.floor(lengths * self.error_rate + _TOLERANCE).astype(
            np.int64
        )
        return np.minimum(allowed_edits, lengths // self.q - 1)

    def _seed_index(self) -> SeedIndex:
        """Build the seed index. A partial match can start mid-piece, losing up to piece_size - 1 chars."""
        allows_partial = self.shortest < self.lengths
        piece_size = self.q
        if allows_partial.any():
            lengths = np.arange(
                self.shortest[allows_partial].min(), self.longest.max() + 1
            )
            piece_size = min(
                piece_size, int(((lengths + 1) // (self._budget(lengths) + 2)).min())
            )
        min_pieces = (self.shortest - allows_partial * (piece_size - 1)) // piece_size
        return SeedIndex(
            self.codes,
            self.lengths,
            piece_size,
            min_pieces,
            self.longest + self.budgets,
        )

    def _promising_hits(self, codes: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield text positions, origins and nearby hit counts for hits in bands that reach the threshold.

        Hash bucket collisions also count as hits, which can add work but never drops a match.
        """
        positions, has_seed = self.seeds.candidates(codes)
        lookup = self.grams.look_up(codes, positions[positions + self.q <= len(codes)])
        for chunk in slices_by_size(lookup.sizes, _HITS_PER_STEP):
            # Chunks overlap by the longest match, so all hits of a match fall within one chunk.
            end_pos = lookup.places[chunk.stop - 1] + 2 * self.longest.max()
            text_pos, origins = lookup.hits(
                slice(chunk.start, np.searchsorted(lookup.places, end_pos))
            )
            seeded_hits = np.flatnonzero(has_seed.take(origins >> 32))
            text_pos = text_pos.take(seeded_hits)
            origins = origins.take(seeded_hits)
            hit_indexes, n_hits = self._in_full_bands(origins + text_pos)
            yield text_pos[hit_indexes], origins[hit_indexes], n_hits

    def _in_full_bands(self, diagonals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return indexes of hits in bands that reach the threshold, and hit counts within a band of each."""
        sorted_diags = np.sort(diagonals)
        last_needed = self.needed.take(sorted_diags >> 32) + np.arange(
            -1, len(sorted_diags) - 1
        )
        starts = np.flatnonzero(
            sorted_diags.take(last_needed, mode="clip") - sorted_diags <= self.band
        )
        ends = np.searchsorted(sorted_diags, sorted_diags[starts] + self.band, "right")
        ends[:-1] = np.minimum(ends[:-1], starts[1:])
        band_diags = pa.array(sorted_diags[expand_ranges(starts, ends - starts)[1]])
        hit_indexes = pc.indices_nonzero(pc.is_in(diagonals, band_diags)).to_numpy()
        low, high = np.searchsorted(
            sorted_diags, diagonals[hit_indexes] + [[-self.band], [self.band + 1]]
        )
        return hit_indexes, high - low

    def _align(
        self, codes, bounds, text_ids, text_pos, passage_ids, offsets, max_edits
    ) -> Iterator[Match]:
        """Return each seed's best match over all left/right splits of the edit budget.

        The match with the fewest edits is chosen, with ties broken by greatest length.
        """
        passage_pos = self.starts[passage_ids] + offsets
        left_limits = offsets, text_pos - bounds[text_ids]
        right_limits = (
            self.lengths[passage_ids] - offsets,
            bounds[text_ids + 1] - text_pos,
        )
        left, text_left = self._extend(
            codes, passage_pos - 1, text_pos - 1, *left_limits, -1, max_edits
        )
        right, text_right = self._extend(
            codes, passage_pos, text_pos, *right_limits, 1, max_edits
        )

        edits, left_edits = np.tril_indices(max_edits + 1)
        right_edits = edits - left_edits
        lengths = left[left_edits] + right[right_edits]
        allowed_edits = self._budget(np.minimum(lengths, self.longest[passage_ids]))
        valid = (lengths >= self.shortest[passage_ids]) & (
            edits[:, None] <= allowed_edits
        )
        seeds = np.flatnonzero(valid.any(axis=0))
        costs = np.where(valid[:, seeds], edits[:, None], max_edits + 1)
        best = (costs * _UNREACHABLE - lengths[:, seeds]).argmin(axis=0)
        left_edits = left_edits[best]
        right_edits = right_edits[best]
        match_fields = [
            text_ids[seeds],
            passage_ids[seeds],
            text_pos[seeds] - text_left[left_edits, seeds],
            text_pos[seeds] + text_right[right_edits, seeds],
            edits[best],
            offsets[seeds] - left[left_edits, seeds],
            lengths[best, seeds],
        ]
        return map(Match._make, np.stack(match_fields, axis=1).tolist())

    def _extend(
        self,
        codes,
        passage_pos,
        text_pos,
        passage_limit,
        text_limit,
        direction,
        max_edits,
    ) -> np.ndarray:
        """Return each seed's extension length in the passage and text for 0 to `max_edits` edits.

        Only the furthest-reaching point on each diagonal is kept (Ukkonen, 1985). After e edits,
        row r of the frontier has consumed r - e more text characters than passage characters.
        """
        extensions = np.empty((2, max_edits + 1, len(passage_pos)), np.int64)
        frontier = np.zeros((1, len(passage_pos)), np.int64)
        for edits in range(max_edits + 1):
            diagonals = np.arange(-edits, edits + 1)[:, None]
            limit = np.minimum(passage_limit, text_limit - diagonals)
            frontier = np.minimum(frontier, limit)
            reachable = frontier >= np.maximum(-diagonals, 0)
            ends = passage_pos + direction * frontier, text_pos + direction * (
                frontier + diagonals
            )
            frontier += self._agreeing(
                codes, *ends, (limit - frontier) * reachable, direction
            )
            frontier[~reachable] = -_UNREACHABLE
            extensions[0, edits] = frontier.max(axis=0)
            extensions[1, edits] = (
                extensions[0, edits] + frontier.argmax(axis=0) - edits
            )
            padded = np.full((len(frontier) + 4, len(passage_pos)), -_UNREACHABLE)
            padded[2:-2] = frontier
            frontier = np.maximum(np.maximum(padded[2:], padded[1:-1]) + 1, padded[:-2])
        return extensions

    def _agreeing(self, codes, passage_pos, text_pos, limits, direction) -> np.ndarray:
        """Count consecutive matching characters from each passage and text position, up to `limits`."""
        shape = passage_pos.shape
        passage_pos = passage_pos.ravel()
        text_pos = text_pos.ravel()
        limits = limits.ravel()
        is_match = self.codes.take(passage_pos, mode="clip") == codes.take(
            text_pos, mode="clip"
        )
        counts = is_match.astype(np.int64)
        active = np.flatnonzero(is_match & (limits > 1))
        width = 1
        while len(active):
            width = max(min(2 * width, _CELLS_PER_STEP // len(active)), 1)
            offsets = direction * (counts[active] + np.arange(width)[:, None])
            expected = self.codes.take(passage_pos[active] + offsets, mode="clip")
            is_match = expected == codes.take(text_pos[active] + offsets, mode="clip")
            is_match = np.logical_and.accumulate(is_match)
            counts[active] += is_match.sum(axis=0)
            active = active[is_match[-1] & (counts[active] < limits[active])]
        return np.minimum(counts, limits).reshape(shape)
