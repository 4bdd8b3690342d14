"""An array-backed hash table from character q-grams to integers, suitable for broadcasting."""

from typing import NamedTuple

import numpy as np

from lendlake.llm.arrays import expand_ranges, sizes_to_offsets

_HASH_FACTOR = 0x9E3779B1
_MAX_BUCKET_BITS = 23


class LookupResult(NamedTuple):
    """The text positions (`places`) whose q-grams hash to non-empty buckets.

    Each position's entries are a slice of `values`, with offset in `first` and length in `sizes`.
    """

    places: np.ndarray
    first: np.ndarray
    sizes: np.ndarray
    values: np.ndarray

    def hits(self, batch: slice) -> tuple[np.ndarray, np.ndarray]:
        """Expand a batch of positions into parallel arrays of each entry's position and value."""
        position_indices, entry_indices = expand_ranges(
            self.first[batch], self.sizes[batch]
        )
        return self.places[batch].take(position_indices), self.values.take(
            entry_indices
        )


class GramTable:
    """Maps the q-grams of `codes` at the positions in `places` to the corresponding `values`.

    Hash collisions are not resolved, so a lookup also returns other q-grams in the same bucket.
    """

    def __init__(
        self, codes: np.ndarray, q: int, places: np.ndarray, values: np.ndarray
    ):
        self.q = q
        self.bucket_bits = min(len(places).bit_length() + 4, _MAX_BUCKET_BITS)
        buckets = self._buckets(codes, places)
        self.values = values[np.argsort(buckets, kind="stable")]
        sizes = np.bincount(buckets, minlength=1 << self.bucket_bits)
        self.bucket_starts = sizes_to_offsets(sizes).astype(np.int32)
        self.occupied = sizes > 0

    def look_up(
        self, codes: np.ndarray, places: np.ndarray | None = None
    ) -> LookupResult:
        """Look up the q-grams at the given text positions, or at every position by default."""
        buckets = self._buckets(codes, places)
        hit_indices = np.flatnonzero(self.occupied.take(buckets))
        buckets = buckets.take(hit_indices)
        starts = self.bucket_starts.take(buckets)
        sizes = self.bucket_starts.take(buckets + 1) - starts
        return LookupResult(
            hit_indices if places is None else places[hit_indices],
            starts,
            sizes,
            self.values,
        )

    def _buckets(self, codes: np.ndarray, places: np.ndarray | None) -> np.ndarray:
        indexer = slice(max(len(codes) - self.q + 1, 0)) if places is None else places
        hashes = np.zeros(len(codes[indexer]), np.uint32)
        for offset in range(self.q):
            hashes += codes[offset:][indexer]
            hashes *= _HASH_FACTOR
        return (hashes >> (32 - self.bucket_bits)).astype(np.intp)
