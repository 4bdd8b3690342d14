"""Vectorized byte-level tokenization of a batch of texts within a task."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lendlake.llm.arrays import sizes_to_offsets


class Tokens(NamedTuple):
    """The tokens of a batch of texts, stored as byte ranges [`starts`, `ends`) of `data`.

    Text i starts at offset `edges[i]` in `data` and is followed by one space. `inside` is a mask of
    the bytes that belong to tokens, and `counts` holds the number of tokens per text.
    """

    data: np.ndarray
    edges: np.ndarray
    inside: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, separators: bytes) -> "Tokens":
        """Split binary texts on `separators`, which must include a space. Nulls have no tokens."""
        padded = pc.binary_join_element_wise(
            texts.cast(pa.binary()).fill_null(b""), b"", b" "
        )
        offsets = sizes_to_offsets(pc.binary_length(padded).to_numpy())
        data = np.frombuffer(padded.buffers()[2], np.uint8)[: offsets[-1]]
        token_mask = np.isin(np.arange(256), list(separators), invert=True)[data]
        starts, ends = (
            np.flatnonzero(np.diff(token_mask, prepend=False)).reshape(-1, 2).T
        )
        return cls(
            data,
            offsets,
            token_mask,
            starts,
            ends,
            np.diff(np.searchsorted(starts, offsets)),
        )

    def owners(self) -> np.ndarray:
        """Return the index of the text that each token belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def encode(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the tokens, returning the vocabulary and each token's index into it."""
        offsets = sizes_to_offsets(self.ends - self.starts).astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.data[self.inside])]
        encoded = pa.Array.from_buffers(
            pa.binary(), len(self.starts), buffers
        ).dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()
