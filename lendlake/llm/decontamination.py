"""Detect benchmark contamination in documents, including reformatted or lightly edited text.

Texts are normalized to lowercase letters and digits, with each run of other characters collapsed
to one space. Benchmark items are indexed in full. A document is flagged if it matches any
sufficiently long passage of an item within the error rate, at any offset in that item.

Items are indexed in blocks of bounded size. Each block is broadcast and searched in one pass over
the corpus (see `qgrams`). A single block needs no shuffle. With multiple blocks, each pass writes
only the leaks it found, and a single join attaches them all to their documents.
"""

import sys
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    length,
    lit,
    size,
    sort_array,
    struct,
    transform,
)

from lendlake.llm.arrays import sizes_to_offsets, text_slices
from lendlake.llm.corpus import sanitize_utf8, document_key
from lendlake.llm.qgrams import Match, PassageIndex, max_lossless_q
from lendlake.llm.sharing import share
from lendlake.operators.joins import union_all
from lendlake.operators.ordering import with_running_totals
from lendlake.sources.scratch import materialize, release

_LEAKS_TYPE = "array<struct<item_id: long, start: long, end: long, edits: long, is_short: boolean>>"
_CHUNK_BYTES = 1 << 19
_SPACE = ord(" ")


@dataclass(frozen=True)
class LeakSearchConfig:
    """Match thresholds and index block size for leak detection."""

    error_rate: float = 0.1
    """Edits allowed per character of a passage."""
    q: int = 8
    """Characters per q-gram."""
    passage_chars: int = 80
    """Minimum passage length. A shorter item is treated as a single passage."""
    min_item_chars: int = 20
    """Shorter items, such as "yes", need an exact whole-word match and are reported separately."""
    short_items_contaminate: bool = False
    """Whether short-item matches also count as leaks. Most of them occur by chance."""
    block_chars: int = 2_000_000
    """Benchmark characters per broadcast index. Does not affect results."""

    def __post_init__(self):
        if not 1 <= self.q <= min(self.min_item_chars, self.passage_chars):
            raise ValueError("q must be from 1 to min_item_chars and passage_chars")
        if not 0 <= self.error_rate * self.q < 1:
            raise ValueError("the q-gram lemma needs 0 <= error_rate < 1 / q")


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return `doc_id`, `contaminated`, `item_ids`, `leaks` and `short_item_ids` for each row.

    `benchmark` must have `item_id` and `text` columns. A leak is the best match of one passage: its
    `item_id`, its code point range [`start`, `end`) in the original text, and its edit distance
    `edits`. When passages overlap within an item, the one with the fewest edits is reported, with
    ties going to the longest. `item_ids` lists the leaked items, and `short_item_ids` lists the
    items below `min_item_chars` that have an exact whole-word match.

    Null and empty documents are clean, and null and empty items match nothing. Duplicate items
    count once, and an item without an id is reported with a null id. Each row is searched
    independently and in full, regardless of length. Other columns are ignored. An empty benchmark
    leaves every row clean, and an empty corpus returns an empty result.
    """
    leaks = transform(_counted(config), lambda leak: leak.dropFields("is_short"))
    short_matches = F.filter("leaks", lambda leak: leak["is_short"])
    return _with_leaks(docs, struct("doc_id"), benchmark, config).select(
        "row.doc_id",
        (size(leaks) > 0).alias("contaminated"),
        sort_array(array_distinct(leaks["item_id"])).alias("item_ids"),
        sort_array(array_distinct(leaks)).alias("leaks"),
        sort_array(array_distinct(short_matches["item_id"])).alias("short_item_ids"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Drop the rows that `find_leaks` flags as contaminated, preserving all columns."""
    annotated_df = _with_leaks(docs, struct("*"), benchmark, config)
    return annotated_df.filter(size(_counted(config)) == 0).select("row.*")


def _counted(config: LeakSearchConfig) -> Column:
    return F.filter(
        "leaks", lambda leak: ~leak["is_short"] | lit(config.short_items_contaminate)
    )


def _with_leaks(
    docs: DataFrame, payload: Column, benchmark: DataFrame, config: LeakSearchConfig
) -> DataFrame:
    """Return each input row's `payload` as `row`, along with its `leaks`."""
    key = document_key().alias("key")
    blocks = _iter_item_blocks(benchmark, config.block_chars)
    finder = share(docs.sparkSession, _LeakFinder(next(blocks), config))
    pass_dfs = []
    for items in blocks:
        # Materialize the previous pass so that no task holds more than one index.
        pass_dfs.append(
            materialize(docs.select(key, explode(_leaks_column(finder)).alias("leak")))
        )
        finder.destroy()
        finder = share(docs.sparkSession, _LeakFinder(items, config))
    annotated_df = docs.select(
        key, payload.alias("row"), _leaks_column(finder).alias("leaks")
    )
    if not pass_dfs:
        return annotated_df.drop("key")
    prior_leaks_df = materialize(
        union_all(pass_dfs).groupBy("key").agg(collect_set("leak").alias("more"))
    )
    release(*pass_dfs)
    all_leaks = coalesce(concat("leaks", "more"), "leaks")
    return annotated_df.join(prior_leaks_df, "key", "left").select(
        "row", all_leaks.alias("leaks")
    )


def _iter_item_blocks(benchmark: DataFrame, block_chars: int) -> Iterator[list[Row]]:
    """Yield distinct items in one or more blocks that exceed `block_chars` by at most one item."""
    items = benchmark.select(
        col("item_id").cast("long"), sanitize_utf8().alias("text")
    ).distinct()
    item_chars = length("text") + 1
    total_chars = items.agg(F.sum(item_chars)).first()[0] or 0
    if total_chars <= block_chars:
        yield items.collect()
        return
    items = materialize(
        with_running_totals(items, ["item_id", "text"], {"reach": item_chars})
    )
    for start in range(0, total_chars, block_chars):
        yield items.filter(
            col("reach").between(start + 1, start + block_chars)
        ).collect()


def _leaks_column(finder: Broadcast) -> Column:
    """Build a column of the leaks that a broadcast `_LeakFinder` detects in `text`."""

    @arrow_udf(_LEAKS_TYPE)
    def find_leaks_udf(texts: pa.Array) -> pa.Array:
        leaks = []
        for chunk in text_slices(texts, _CHUNK_BYTES):
            leaks += finder.value.leaks_in(texts[chunk].to_pylist())
        fields = [(name, pa.int64()) for name in ("item_id", "start", "end", "edits")]
        return pa.array(leaks, pa.list_(pa.struct([*fields, ("is_short", pa.bool_())])))

    return find_leaks_udf(sanitize_utf8())


class _LeakFinder:
    """Searches for a block of benchmark items, indexed by the q that each item's length needs."""

    def __init__(self, items: list[Row], config: LeakSearchConfig):
        self.folding, self.indexes = _folding_table(), []
        groups = defaultdict(list)
        for item in items:
            codes = _normalize([item.text], self.folding)[0][:-1]
            if len(codes) >= config.min_item_chars:
                q = max_lossless_q(
                    min(len(codes), config.passage_chars), config.error_rate, config.q
                )
                groups[q, False].append((item.item_id, codes))
            elif len(codes):
                # Pad with spaces so that the item matches only whole words.
                codes = np.pad(codes, 1, constant_values=_SPACE)
                groups[min(len(codes), config.q), True].append((item.item_id, codes))
        for (q, is_short), members in groups.items():
            item_ids, passages = zip(*members)
            tolerance = (
                (0, None) if is_short else (config.error_rate, config.passage_chars)
            )
            self.indexes.append(
                (PassageIndex(passages, q, *tolerance), item_ids, is_short)
            )

    def leaks_in(self, texts: list[str]) -> list[list[tuple]]:
        codes, source_offsets, text_starts = _normalize(texts, self.folding)
        bounds = np.searchsorted(source_offsets, text_starts)
        leaks: list[list[tuple]] = [[] for _ in texts]
        for index, item_ids, is_short in self.indexes:
            search = _find_whole_word_matches if is_short else PassageIndex.search
            for match in _select_best_matches(search(index, codes, bounds)):
                start, last = (
                    source_offsets[[match.start, match.end - 1]]
                    - text_starts[match.text]
                ).tolist()
                span = start, min(last + 1, len(texts[match.text]))
                leaks[match.text].append(
                    (item_ids[match.passage], *span, match.edits, is_short)
                )
        return leaks


def _find_whole_word_matches(
    index: PassageIndex, codes: np.ndarray, bounds: np.ndarray
) -> Iterator[Match]:
    """Search for space-padded passages, excluding the padding from the matched spans."""
    padded_codes = np.insert(codes, bounds[:-1], _SPACE)
    for match in index.search(padded_codes, bounds + np.arange(len(bounds))):
        yield match._replace(
            start=match.start - match.text, end=match.end - match.text - 2
        )


def _select_best_matches(matches: Iterator[Match]) -> Iterator[Match]:
    """Deduplicate a text's matches that overlap in a passage, by fewest edits and then longest."""
    selected_spans = defaultdict(list)
    for match in sorted(matches, key=lambda match: (match.edits, -match.length, match)):
        spans, end = (
            selected_spans[match.text, match.passage],
            match.offset + match.length,
        )
        if not any(
            span_start < end and match.offset < span_end
            for span_start, span_end in spans
        ):
            spans.append((match.offset, end))
            yield match


def _normalize(
    texts: Sequence[str], folding_table: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Concatenate texts with a space after each, then fold case and collapse separators.

    Returns the normalized code points, their offsets in the concatenated text, and the start offset
    of each text.
    """
    joined = np.frombuffer(" ".join([*texts, ""]).encode("utf-32-le"), "<u4")
    folded = folding_table.take(joined)
    keep_mask = folded != _SPACE
    keep_mask[1:] |= keep_mask[:-1].copy()
    source_offsets = np.flatnonzero(keep_mask)
    return (
        folded[source_offsets],
        source_offsets,
        sizes_to_offsets(np.array([len(text) + 1 for text in texts])),
    )


@cache
def _folding_table() -> np.ndarray:
    """Build a table mapping alphanumeric code points to lowercase and all others to a space."""
    characters = map(chr, range(sys.maxunicode + 1))
    return np.array(
        [ord(c.lower()[0]) if c.isalnum() else _SPACE for c in characters], np.uint32
    )
