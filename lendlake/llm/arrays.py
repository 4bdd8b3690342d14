"""NumPy and Arrow steps that several operators use inside their tasks."""

import ctypes
import sys
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def slices_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices that each hold at most `limit` plus the size of their last element."""
    bins = (np.cumsum(sizes) - sizes) // limit
    return (slice(*ends) for ends in pairwise([*run_starts(bins).tolist(), len(sizes)]))


def text_slices(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Slices of whole non-null texts of about `max_bytes`, which bounds a task's working arrays."""
    return slices_by_size(pc.binary_length(texts).to_numpy() + 1, max_bytes)


def run_starts(values: np.ndarray) -> np.ndarray:
    """The positions at which a new run of equal values begins."""
    changes = np.ones(len(values), bool)
    changes[1:] = values[1:] != values[:-1]
    return np.flatnonzero(changes)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where each of some consecutive runs starts, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_ranges(
    starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Every member of every range [start, start + size): the range's number, and the member."""
    owners = np.repeat(np.arange(len(sizes)), sizes)
    return (
        owners,
        np.arange(len(owners)) + (starts - sizes_to_offsets(sizes)[:-1])[owners],
    )


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """A well-mixed one-to-one hash of unsigned 64-bit integers (the SplitMix64 finaliser)."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def release_unused_memory() -> None:
    """Workers outlive their tasks, and Arrow and the C library would keep what arrays took."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct integers in order of first occurrence, and which of them each value is."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy()


def distinct_sorted(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Like `distinct` for unsigned 64-bit integers, but ascending. Faster where few repeat."""
    place_bits = len(values).bit_length()
    if int(values.max(initial=0)).bit_length() + place_bits <= 64:
        # Sorting values that carry their place is several times as fast as sorting the places.
        ordered = values << place_bits
        ordered |= np.arange(len(values), dtype=np.uint32)
        ordered.sort()
        order = (ordered & (1 << place_bits) - 1).view(np.int64)
        ordered >>= place_bits
    else:
        order = np.argsort(values)
        ordered = values.take(order)
    is_new = np.zeros(len(values), bool)
    which = np.empty(len(values), np.int32)
    is_new[1:] = ordered[1:] != ordered[:-1]
    which[order] = np.cumsum(is_new, dtype=np.int32)
    is_new[:1] = True
    return ordered.compress(is_new), which


def pack_runs(entries: np.ndarray, edges: np.ndarray) -> pa.Array:
    """The bytes of the entries between each two edges."""
    offsets = (edges * entries.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(entries.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(edges) - 1, buffers)


def unpack_runs(packed: pa.Array, kind: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """The entries and the edges that `pack_runs` was given."""
    edges = sizes_to_offsets(pc.binary_length(packed).to_numpy() // kind.itemsize)
    return np.frombuffer(b"".join(packed.to_pylist()), kind), edges
