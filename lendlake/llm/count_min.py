"""A sharded count-min sketch that scales with corpus size.

An item's hash determines its shard and a 32-bit *probe*, from which its counter in each row is
derived. A partition updates few of a shard's counters, so it sends its local sketch in sparse form,
as the probes to add. See Cormode and Muthukrishnan, "An Improved Data Stream Summary: The Count-Min
Sketch and its Applications" (2005).
"""

import numpy as np

from lendlake.llm.arrays import mix_hash64

DEPTH = 3
# Counters per row for each probe. At depth 3, about 1% of unique items are reported as duplicates.
WIDTH_PER_PROBE = 4


def hashes_to_addresses(hashes: np.ndarray, n_shards: int) -> np.ndarray:
    """Map 64-bit hashes to addresses: the shard in the upper 32 bits, the probe in the lower."""
    return (hashes >> 32) * np.uint64(n_shards) >> 32 << 32 | hashes & 0xFFFFFFFF


def build_sparse_sketch(addresses: np.ndarray, ceiling: int) -> np.ndarray:
    """Return a partition's sorted addresses, keeping at most `ceiling` occurrences of each."""
    sorted_addresses = np.sort(addresses)
    keep_mask = np.ones(len(sorted_addresses), bool)
    keep_mask[ceiling:] = sorted_addresses[ceiling:] != sorted_addresses[:-ceiling]
    return sorted_addresses[keep_mask]


def merge_and_estimate_counts(
    probes: np.ndarray, width_per_probe: float = WIDTH_PER_PROBE
) -> np.ndarray:
    """Merge one shard's probes from all partitions and return an upper bound on each count."""
    width = max(1, int(len(probes) * width_per_probe))
    estimates = np.full(len(probes), len(probes))
    for row in range(1, DEPTH + 1):
        buckets = (mix_hash64(probes | np.uint64(row << 32)) % np.uint64(width)).astype(
            np.intp
        )
        estimates = np.minimum(estimates, np.bincount(buckets)[buckets])
    return estimates
