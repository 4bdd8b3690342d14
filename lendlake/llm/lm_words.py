"""Tokenization for the language model: lowercased words, then `END`, each with a trailing space."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lendlake.llm.arrays import expand_ranges, sizes_to_offsets, mix_hash64, text_slices

END = b"\n"
# Context lengths in bytes for the within-word predictors. One more uses the whole word prefix.
ORDERS = (1, 2, 3, 4, 6)
PHASES = 3

_SPLIT_BYTES = 1 << 19
_HASHED_BYTES = 1 << 15


class Tokens(NamedTuple):
    """The flattened `words` of a batch of texts; text i covers [offsets[i], offsets[i + 1])."""

    words: pa.DictionaryArray
    offsets: np.ndarray


class ByteEvents(NamedTuple):
    """Bytes to predict, each with its `word` index and `phase` (first, second or later byte).

    `contexts` lazily yields one hash array per within-word predictor, so only one is in memory.
    """

    word: np.ndarray
    byte: np.ndarray
    phase: np.ndarray
    contexts: Iterator[np.ndarray]


def tokenize(texts: pa.Array) -> Tokens:
    """Split non-null texts into words. Every text has at least the token `END`."""
    chunks = [
        _split(texts[row_slice]) for row_slice in text_slices(texts, _SPLIT_BYTES)
    ]
    token_lists = pa.chunked_array(chunks, pa.list_(pa.string()))
    words = (
        pc.list_flatten(token_lists)
        .cast(pa.binary())
        .dictionary_encode()
        .combine_chunks()
    )
    vocabulary = pc.if_else(pc.equal(words.dictionary, b""), END, words.dictionary)
    offsets = sizes_to_offsets(pc.list_value_length(token_lists).to_numpy())
    return Tokens(pa.DictionaryArray.from_arrays(words.indices, vocabulary), offsets)


def build_byte_events(words: pa.Array) -> ByteEvents:
    """Build a prediction event for every byte of each word, including its trailing space."""
    data, offsets, word_ids, positions = _encode_words(words)
    return ByteEvents(
        word_ids,
        data,
        np.minimum(positions, PHASES - 1),
        _iter_context_hashes(data, offsets, word_ids, positions),
    )


def word_hashes(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash per word, in chunks because hashing uses ~50 bytes per input byte."""
    hashes = np.empty(len(words), np.uint64)
    for word_slice in text_slices(words, _HASHED_BYTES):
        data, offsets, _, positions = _encode_words(words[word_slice])
        hashes[word_slice] = mix_hash64(
            np.diff(_prefix_hashes(data, positions)[offsets])
        )
    return hashes


def _split(texts: pa.Array) -> pa.Array:
    """Lowercase and split on whitespace. An appended space yields a final empty word for `END`."""
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts.cast(pa.string())))
    padded = pc.ascii_ltrim_whitespace(pc.binary_join_element_wise(trimmed, "", " "))
    return pc.ascii_split_whitespace(padded)


def _iter_context_hashes(
    data: np.ndarray, offsets: np.ndarray, word_ids: np.ndarray, positions: np.ndarray
) -> Iterator[np.ndarray]:
    context = np.zeros(len(data), np.uint64)
    for order in range(1, max(ORDERS) + 1):
        # Use nine bits per byte, reserving 0 for positions before the start of the word.
        context <<= 9
        context |= (np.roll(data, order) | np.uint16(256)) * (positions >= order)
        if order in ORDERS:
            yield mix_hash64(context << 8 | order)
    prefix_sums = _prefix_hashes(data, positions)
    yield mix_hash64(prefix_sums[:-1] - prefix_sums[offsets[:-1]][word_ids])


def _encode_words(words: pa.Array) -> tuple[np.ndarray, ...]:
    """Return space-terminated word bytes, word offsets, and each byte's word index and position."""
    padded = pc.binary_join_element_wise(words.cast(pa.binary()), b"", b" ")
    sizes = pc.binary_length(padded).to_numpy()
    offsets = sizes_to_offsets(sizes)
    data = np.frombuffer(padded.buffers()[2], np.uint8)[: offsets[-1]]
    return data, offsets, *expand_ranges(np.zeros(len(sizes), np.int64), sizes)


def _prefix_hashes(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return cumulative byte hash sums, starting at 0, whose differences hash word prefixes."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(mix_hash64((positions + 1).view(np.uint64) << 8 | data), out=sums[1:])
    return sums
