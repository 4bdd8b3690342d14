"""Exact substring deduplication across documents, with a count-min sketch prefilter.

Most word windows occur once, and grouping them all would shuffle several times the corpus size.
Instead, documents are partitioned into blocks, and windows are hashed into as many shards:

1. Each block sketches its window counts, at four bytes per window. Each shard merges the sketches
   and reports candidate duplicates back to the blocks. A sketch never underestimates.
2. Each block sends its distinct candidates with their full 128-bit digest and smallest `doc_id`.
   Each shard groups them by exact digest and reports which ones occur in an earlier document.
3. Each block removes the words covered by those windows.

Nothing is broadcast or collected. A passage present in every document costs a shard one entry per
block. The texts are shuffled once, and all three steps reuse that shuffle. Blocks send windows in
hash order, which they can recompute, so a shard's response needs only one bit per window.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct
from xxhash import xxh3_128_digest

from lendlake.llm.arrays import (
    expand_ranges,
    sizes_to_offsets,
    pack_runs,
    run_starts,
    mix_hash64,
    unpack_runs,
)
from lendlake.llm.corpus import TextBlocks, with_new_text
from lendlake.llm.count_min import (
    WIDTH_PER_PROBE,
    hashes_to_addresses,
    merge_and_estimate_counts,
    build_sparse_sketch,
)
from lendlake.llm.tokens import Tokens

WINDOW_WORDS = 13
BLOCK_BYTES = 6_000_000

_WHITE_SPACE = b" \t\n\v\f\r"
_MIN_REPEAT_COUNT = 2

# Messages between blocks and shards. `entries` holds packed records of a dtype below in requests,
# and a bitmap in responses. `suspected` passes the shard's first response through to the last step.
_MESSAGE_SCHEMA = "receiver int, sender int, entries binary, suspected binary"
_PROBE_DTYPE = np.dtype("<u4")
_CANDIDATE_DTYPE = np.dtype([("digest", "V16"), ("first_id", "<i8")])

_CLEANED_SCHEMA = """text binary, removed_spans array<struct<first: long, last: long>>, n_words long,
    n_removed long"""


def remove_repeated_passages(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
    sketch_width: float = WIDTH_PER_PROBE,
) -> DataFrame:
    """Remove sequences of `window` words that also occur in a document with a smaller `doc_id`.

    Words are compared exactly, ignoring the whitespace between them, and always against the input
    texts. Each word is removed with its trailing whitespace; everything else is preserved.
    `removed_spans` holds the zero-based `first` and `last` word index of each removed span,
    `n_words` the original word count, and `n_removed` the number of words removed. `block_bytes`
    and `sketch_width` (counters per window in each sketch row) affect only performance.

    Null and empty texts, and those shorter than a window, are unchanged. A very long text is
    processed whole, in one block. Repeats within a text or between rows with the same id are not
    removed, so duplicate rows are preserved and stay identical. Rows with a null id are neither
    modified nor matched against. Other columns pass through, except that `n_chars` is recomputed
    and the three new columns overwrite any with the same names. Empty input gives empty output.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    df = docs.select(
        col("doc_id").cast("long"),
        col("text").cast("string").cast("binary"),
        struct("*").withField("text", lit("")).alias("row"),
    )
    blocks = TextBlocks.of(df, block_bytes)
    df = blocks.rows.drop("lot")
    make_block = partial(_Block, window=window, n_shards=blocks.n_blocks)

    def apply_per_block(
        func: Callable, responses_df: DataFrame, schema: object
    ) -> DataFrame:
        cogrouped = (
            df.toDF(*df.columns)
            .groupBy("block")
            .cogroup(responses_df.groupBy("receiver"))
        )
        return cogrouped.applyInArrow(
            lambda rows, responses: func(make_block(rows), responses), schema
        )

    def apply_per_shard(func: Callable, messages: DataFrame) -> DataFrame:
        return messages.groupBy("receiver").applyInArrow(
            lambda requests: func(requests), _MESSAGE_SCHEMA
        )

    sketches = df.groupBy("block").applyInArrow(
        lambda rows: make_block(rows).sketch(), _MESSAGE_SCHEMA
    )
    candidates_df = apply_per_shard(
        partial(_find_candidate_duplicates, width=sketch_width), sketches
    )
    confirmed_df = apply_per_shard(
        _confirm_duplicates,
        apply_per_block(_Block.suspects, candidates_df, _MESSAGE_SCHEMA),
    )
    passthrough_ddl = df.select("row", "count").schema.toDDL()
    cleaned_df = blocks.unfold(
        apply_per_block(
            _Block.cut, confirmed_df, f"{_CLEANED_SCHEMA}, {passthrough_ddl}"
        )
    )

    row = with_new_text(col("row"), col("text").cast("string"), docs.columns)
    for name in ("removed_spans", "n_words", "n_removed"):
        row = row.withField(name, col(name))
    return cleaned_df.select(row.alias("row")).select("row.*")


class _Block:
    """A block of documents, with each window's start index, `doc_id`, digest and sketch address."""

    def __init__(self, rows: pa.Table, window: int, n_shards: int):
        self.rows = rows
        self.window = window
        self.number = rows["block"][0].as_py()
        self.n_shards = n_shards
        self.words = Tokens.of(rows["text"].combine_chunks(), _WHITE_SPACE)
        self.owners = self.words.owners()
        words_left = np.cumsum(self.words.counts)[self.owners] - np.arange(
            len(self.owners)
        )
        has_id = rows["doc_id"].is_valid().to_numpy()
        self.starts = np.flatnonzero((words_left >= window) & has_id[self.owners])
        self.ids = rows["doc_id"].fill_null(0).to_numpy()[self.owners[self.starts]]
        self.digests = _window_digests(self.words, window).take(self.starts)
        self.addresses = hashes_to_addresses(
            self.digests.view(np.uint64)[::2], n_shards
        )

    def sketch(self) -> pa.Table:
        """Build this block's sparse sketch and split it into per-shard messages."""
        probes = build_sparse_sketch(self.addresses, _MIN_REPEAT_COUNT)
        return _pack_messages(self.number, probes >> 32, probes.astype(_PROBE_DTYPE))

    def suspects(self, responses: pa.Table) -> pa.Table:
        """Build per-shard messages with the distinct windows each shard flagged as candidates."""
        _, _, candidates = self._group_suspects(
            responses["sender"], responses["entries"]
        )
        shard_bitmaps = responses.sort_by("sender")["entries"]
        return _pack_messages(
            self.number, self._shards_of(candidates), candidates, shard_bitmaps
        )

    def cut(self, responses: pa.Table) -> pa.Table:
        """Remove the words covered by windows that also occur in an earlier document."""
        window_indices, groups, candidates = self._group_suspects(
            responses["sender"], responses["suspected"]
        )
        is_remote_duplicate = _decode_bitmap_responses(
            self._shards_of(candidates), responses["sender"], responses["entries"]
        )
        is_duplicate = is_remote_duplicate[groups] | (
            self.ids[window_indices] > candidates["first_id"][groups]
        )
        duplicate_starts = self.starts[window_indices[is_duplicate]]
        first_words, last_words = self._spans(duplicate_starts)
        doc_indices = self.owners[first_words]
        word_counts = self.words.counts
        doc_offsets = sizes_to_offsets(word_counts)[doc_indices]
        spans = pa.StructArray.from_arrays(
            [first_words - doc_offsets, last_words - doc_offsets], ["first", "last"]
        )
        span_offsets = np.searchsorted(doc_indices, np.arange(len(word_counts) + 1))
        columns = {
            "text": self._texts_without(first_words, last_words, span_offsets),
            "removed_spans": pa.ListArray.from_arrays(
                span_offsets.astype(np.int32), spans
            ),
            "n_words": word_counts,
            "n_removed": np.diff(
                sizes_to_offsets(last_words - first_words + 1)[span_offsets]
            ),
            "row": self.rows["row"],
            "count": self.rows["count"],
        }
        return pa.table(columns)

    def _group_suspects(
        self, shards: pa.Array, bitmaps: pa.Array
    ) -> tuple[np.ndarray, ...]:
        """Return flagged window indices, their candidate indices, and distinct candidates by digest."""
        probes = build_sparse_sketch(self.addresses, _MIN_REPEAT_COUNT)
        flagged_addresses = pa.array(
            probes[_decode_bitmap_responses(probes >> 32, shards, bitmaps)]
        )
        window_indices = np.flatnonzero(
            pc.is_in(self.addresses, flagged_addresses).to_numpy(zero_copy_only=False)
        )
        groups, first_ids = _group_digests(
            self.digests[window_indices], self.ids[window_indices]
        )
        candidates = np.empty(len(first_ids), _CANDIDATE_DTYPE)
        candidates["digest"][groups], candidates["first_id"] = (
            self.digests[window_indices],
            first_ids,
        )
        order = np.lexsort(_split_digests(candidates)[::-1])
        return window_indices, np.argsort(order)[groups], candidates[order]

    def _shards_of(self, candidates: np.ndarray) -> np.ndarray:
        return hashes_to_addresses(_split_digests(candidates)[0], self.n_shards) >> 32

    def _spans(self, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge overlapping or adjacent windows per text; return first and last word indices."""
        is_span_start = np.ones(len(starts), bool)
        is_span_start[1:] = (np.diff(starts) > self.window) | (
            np.diff(self.owners[starts]) > 0
        )
        return starts[is_span_start], starts[np.roll(is_span_start, -1)] + (
            self.window - 1
        )

    def _texts_without(
        self, first_words: np.ndarray, last_words: np.ndarray, span_offsets: np.ndarray
    ) -> pa.Array:
        words, texts = self.words, self.rows["text"]
        text_ends = words.edges[1:] - 1
        next_word_starts = np.append(words.starts, len(words.data))[last_words + 1]
        starts = words.starts[first_words]
        ends = np.minimum(next_word_starts, text_ends[self.owners[last_words]])
        boundaries = np.stack([starts, ends], axis=1).ravel()
        keep_mask = np.repeat(
            np.arange(len(boundaries) + 1) % 2 == 0,
            np.diff([0, *boundaries, len(words.data)]),
        )
        keep_mask[text_ends] = False
        offsets = (
            words.edges
            - np.arange(len(span_offsets))
            - sizes_to_offsets(ends - starts)[span_offsets]
        )
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(words.data[keep_mask])]
        cleaned = pa.Array.from_buffers(pa.large_binary(), len(texts), buffers).cast(
            texts.type
        )
        return pc.if_else(texts.is_valid(), cleaned, None)


def _find_candidate_duplicates(sketches: pa.Table, width: float) -> pa.Table:
    """Merge a shard's sketches and flag each block's probes with an estimated count above one."""
    probes, offsets = unpack_runs(sketches["entries"], _PROBE_DTYPE)
    return _build_bitmap_responses(
        sketches,
        offsets,
        merge_and_estimate_counts(probes, width) >= _MIN_REPEAT_COUNT,
        skip_blank=True,
    )


def _confirm_duplicates(messages: pa.Table) -> pa.Table:
    """Flag each block's candidates that occur in an earlier document in another block."""
    candidates, offsets = unpack_runs(messages["entries"], _CANDIDATE_DTYPE)
    groups, first_ids = _group_digests(candidates["digest"], candidates["first_id"])
    return _build_bitmap_responses(
        messages, offsets, candidates["first_id"] > first_ids[groups], skip_blank=False
    )


def _window_digests(words: Tokens, window: int) -> np.ndarray:
    """Compute a 128-bit digest per sliding window by repeatedly doubling the hashed span."""
    vocabulary, token_ids = words.encode()
    hashes = np.frombuffer(
        b"".join(map(xxh3_128_digest, vocabulary.to_pylist())), "V16"
    )
    lanes = hashes.take(token_ids).view(np.uint64)
    span_length = 1
    while span_length < window:
        step = min(span_length, window - span_length)
        lanes = mix_hash64(lanes[: -2 * step] * 0x9E3779B97F4A7C15 + lanes[2 * step :])
        span_length += step
    return lanes.view("V16")


def _group_digests(
    digests: np.ndarray, ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Group equal digests and return each digest's group index and each group's smallest id."""
    encoded = _digests_to_arrow(digests).dictionary_encode()
    groups = encoded.indices.to_numpy()
    first_ids = np.full(len(encoded.dictionary), np.iinfo(np.int64).max)
    np.minimum.at(first_ids, groups, np.ascontiguousarray(ids))
    return groups, first_ids


def _digests_to_arrow(digests: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(digests.tobytes())]
    return pa.Array.from_buffers(pa.binary(16), len(digests), buffers)


def _split_digests(candidates: np.ndarray) -> np.ndarray:
    """Return the first and second 64 bits of each digest as two rows."""
    return candidates.view(np.uint64).reshape(-1, 3).T[:2]


def _pack_messages(
    sender: int,
    receivers: np.ndarray,
    entries: np.ndarray,
    candidate_bitmaps: pa.Array | None = None,
) -> pa.Table:
    """Pack each run of entries with the same receiver into one message."""
    starts = run_starts(receivers)
    return pa.table(
        {
            "receiver": receivers[starts].astype(np.int32),
            "sender": np.full(len(starts), sender, np.int32),
            "entries": pack_runs(entries, np.append(starts, len(entries))),
            "suspected": (
                pa.nulls(len(starts), pa.binary())
                if candidate_bitmaps is None
                else candidate_bitmaps
            ),
        }
    )


def _build_bitmap_responses(
    requests: pa.Table, offsets: np.ndarray, flags: np.ndarray, skip_blank: bool
) -> pa.Table:
    """Build a bitmap response for each request, with one bit per entry, padded to whole bytes."""
    sizes = np.diff(offsets)
    byte_offsets = sizes_to_offsets((sizes + 7) // 8)
    bits = np.zeros(8 * byte_offsets[-1], bool)
    bits[expand_ranges(8 * byte_offsets[:-1], sizes)[1]] = flags
    bitmaps = pack_runs(np.packbits(bits), byte_offsets)
    columns = [requests["sender"], requests["receiver"], bitmaps, requests["suspected"]]
    responses = pa.table(columns, requests.column_names)
    return (
        responses.filter(np.logical_or.reduceat(flags, offsets[:-1]))
        if skip_blank
        else responses
    )


def _decode_bitmap_responses(
    receivers: np.ndarray, senders: pa.Array, bitmaps: pa.Array
) -> np.ndarray:
    """Decode response bitmaps into a boolean mask over the entries sent to sorted `receivers`."""
    packed, offsets = unpack_runs(bitmaps, np.dtype(np.uint8))
    set_bits = np.flatnonzero(np.unpackbits(packed))
    entry_starts = np.searchsorted(
        receivers, senders.to_numpy().astype(receivers.dtype)
    )
    flags = np.zeros(len(receivers), bool)
    flags[
        set_bits
        + (entry_starts - 8 * offsets[:-1])[
            np.searchsorted(offsets[1:], set_bits // 8, "right")
        ]
    ] = True
    return flags
