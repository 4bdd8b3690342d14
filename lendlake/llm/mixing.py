"""Mix sources to target weights by sampling blocks of a fixed number of words.

1. Concatenate each source's documents in hash order and split them into blocks.
2. For each output shard, sample the number of slots per source from a multinomial distribution.
3. Assign a source's n-th slot the n-th block of a keyed permutation, using a new permutation for
   each epoch (pass over the source).
4. Join slots to blocks on the block index.

Only the list of sources is collected, and text is not shuffled until sampling is complete.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    arrays_zip,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    explode_outer,
    expr,
    forall,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    regexp_extract_all,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from lendlake.llm.arrays import expand_ranges, mix_hash64
from lendlake.llm.corpus import (
    WORD_PATTERN,
    deduplicate_by_key,
    document_key,
    or_empty,
    with_new_text,
)
from lendlake.operators.batches import Batches
from lendlake.operators.joins import skew_join
from lendlake.operators.ordering import with_running_totals
from lendlake.sources.scratch import materialize

Weights = Mapping[str | None, float]

# The list of sources is collected to the driver and broadcast, so its size must be bounded.
MAX_SOURCES = 100_000

_SHARDS_PER_GROUP = 16
_FEISTEL_ROUNDS = 4
_SLOT_SCHEMA = "shard bigint, slot bigint, source_no bigint, epoch bigint, block bigint, length bigint"


@dataclass(frozen=True)
class MixSettings:
    """Mix configuration. The output is deterministic for the same settings and input rows."""

    total_words: int | None = None
    """Target size of the mix in words. Defaults to the corpus size."""
    max_epochs: int = 3
    """Maximum number of times any word is sampled."""
    block_words: int = 2_048
    blocks_per_shard: int = 8_192
    seed: int = 0

    def __post_init__(self):
        if min(self.max_epochs, self.block_words, self.blocks_per_shard) < 1:
            raise ValueError(
                "max_epochs, block_words and blocks_per_shard must be positive"
            )
        if min(self.total_words or 0, self.seed) < 0:
            raise ValueError("total_words and seed must not be negative")


def cyclic_weights(
    sources: Sequence[str | None], pattern: Sequence[float] = (1, 2, 3)
) -> Weights:
    """Assign the weights in `pattern` to the sources in round-robin order."""
    return dict(zip(sources, cycle(pattern)))


def allocate_capped_targets(
    weights: Sequence[float], caps: Sequence[int], total: int
) -> list[Fraction]:
    """Allocate `total` in proportion to `weights`, redistributing any excess over `caps` by weight."""
    positive_weights = {
        i: Fraction(weight) for i, weight in enumerate(weights) if weight > 0
    }
    targets = [Fraction(0)] * len(caps)
    words_left = Fraction(total)
    weight_left = sum(positive_weights.values())
    for i in sorted(positive_weights, key=lambda i: caps[i] / positive_weights[i]):
        targets[i] = min(
            Fraction(caps[i]), words_left * positive_weights[i] / weight_left
        )
        words_left = words_left - targets[i]
        weight_left = weight_left - positive_weights[i]
    return targets


class Mix:
    """A weighted mix of `docs` (`doc_id`, `source`, `text`) with exact per-source word targets.

    `weights` is a mapping from source to weight, or a callable that builds one from the distinct
    sources, passed in code point order with null last. Sources without a positive weight are
    excluded.

    Null is treated as a regular source. Null and empty texts have no words and are never sampled;
    a very long text spans many blocks. Duplicate rows and rows with duplicate or null ids count
    separately. Rows are ordered by a seeded hash, so ties are broken deterministically. Other
    columns pass through `documents` regardless of their names. Empty input yields an empty mix.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: Weights | Callable[[Sequence[str | None]], Weights],
        settings: MixSettings = MixSettings(),
    ):
        self._docs, self._settings = docs, settings
        word_count = regexp_count(or_empty(), lit(WORD_PATTERN)).cast("long")
        doc_sizes = docs.select(
            document_key("source").alias("key"), word_count.alias("size")
        )
        # Duplicate rows are interchangeable, so any unique id works as a tiebreaker.
        doc_sizes = materialize(
            doc_sizes.withColumn("serial", monotonically_increasing_id())
        )
        names, sizes = _collect_source_sizes(doc_sizes)
        weights = weights(names) if callable(weights) else weights
        targets = allocate_capped_targets(
            [weights.get(name, 0) for name in names],
            [size * settings.max_epochs for size in sizes],
            sum(sizes) if settings.total_words is None else settings.total_words,
        )
        sources = docs.sparkSession.createDataFrame(
            pa.table(
                {
                    "source": pa.array(names, pa.string()),
                    "source_no": pa.array(range(len(names)), pa.int64()),
                    "source_size": pa.array(sizes, pa.int64()),
                    "target": pa.array(map(float, targets), pa.float64()),
                }
            )
        )
        rows = doc_sizes.join(
            broadcast(sources), _source_column().eqNullSafe(col("source"))
        )
        rows = rows.withColumn("lot", xxhash64("key", lit(settings.seed)))
        # From here on, source and end offset uniquely identify each row that contains words.
        sort_cols = ["lot", "key", "serial"]
        self._rows = with_running_totals(
            rows, sort_cols, {"end": col("size")}, "source_no"
        )
        self._slots = _sample_slots(
            docs.sparkSession, sizes, list(map(round, targets)), settings
        )

    def usage(self) -> DataFrame:
        """Return `doc_id`, `size`, `source_size`, `target`, words `taken` and `source` per row."""
        join_keys = ["source_no", "end", "size"]
        sampled = (
            self._pieces()
            .groupBy(join_keys)
            .agg(F.sum(col("to") - col("from")).alias("taken"))
        )
        return skew_join(self._rows, sampled, join_keys, "left").select(
            "key.doc_id",
            "size",
            "source_size",
            "target",
            coalesce("taken", lit(0)).alias("taken"),
            "source",
        )

    def documents(self) -> DataFrame:
        """Return the mix with the input columns, one row per contiguous document span and epoch.

        A fully sampled document keeps its text unchanged. A document that overlaps an unsampled
        block is cut at the block boundary, and `n_chars` is recomputed if present.
        """
        starts = collect_list("from")
        ends = collect_list("to")
        merged_spans = arrays_zip(
            sort_array(array_except(starts, ends)).alias("from"),
            sort_array(array_except(ends, starts)).alias("to"),
        )
        spans = (
            self._pieces()
            .groupBy("key", "end", "size", "epoch")
            .agg(merged_spans.alias("cuts"))
        )
        row = with_new_text(col("row"), col("text"), self._docs.columns)
        return self._excerpts(spans).select(row.alias("row")).select("row.*")

    def blocks(self) -> DataFrame:
        """Return the mix as training blocks: `shard`, `slot`, `source`, `doc_ids` and `texts`.

        A block is partial only at the end of a source or when the source's target is reached.
        """
        span = struct("from", "to", "shard", "slot", "end")
        spans = (
            self._pieces()
            .groupBy("key", "end", "size")
            .agg(collect_list(span).alias("cuts"))
        )
        excerpts = sort_array(collect_list(struct("cut.end", "row.doc_id", "text")))
        return (
            self._excerpts(spans)
            .groupBy("cut.shard", "cut.slot", "row.source")
            .agg(excerpts["doc_id"].alias("doc_ids"), excerpts["text"].alias("texts"))
        )

    def _pieces(self) -> DataFrame:
        """Return the word range [`from`, `to`) that each slot samples from each row."""
        block_words = self._settings.block_words
        doc_start = col("end") - col("size")
        block_start = col("block") * block_words
        block_ids = expr(
            f"sequence((end - size) div {block_words}, (end - 1) div {block_words})"
        )
        return (
            self._rows.filter(col("size") > 0)
            .select(
                "key", "source_no", "end", "size", explode(block_ids).alias("block")
            )
            .join(self._slots.hint("merge"), ["source_no", "block"])
            .withColumn("from", greatest(block_start - doc_start, lit(0)))
            .withColumn("to", least(block_start + col("length") - doc_start, "size"))
            .filter(col("from") < col("to"))
        )

    def _excerpts(self, spans: DataFrame) -> DataFrame:
        """Return each span (`cut`), its `text` with whitespace preserved, and the rest of its `row`."""

        def is_full_document(span: Column) -> Column:
            return span["to"] - span["from"] == col("size")

        def extract_excerpt(span: Column) -> Column:
            words = F.slice(
                "words", span["from"].cast("int") + 1, span["to"] - span["from"]
            )
            text = when(col("words").isNull(), col("row.text"))
            return struct(
                span.alias("cut"), text.otherwise(concat_ws("", words)).alias("text")
            )

        words_with_whitespace = regexp_extract_all(
            "row.text", lit(rf"\s*{WORD_PATTERN}\s*"), 0
        )
        return (
            deduplicate_by_key(self._docs, document_key("source"))
            .join(spans, "key")
            .withColumn(
                "words", when(~forall("cuts", is_full_document), words_with_whitespace)
            )
            .select("row", transform("cuts", extract_excerpt).alias("excerpts"))
            .withColumn("row", col("row").withField("text", lit("")))
            .select("row", explode_outer("excerpts").alias("excerpt"))
            .select("row", "excerpt.*")
        )


def _source_column() -> Column:
    return col("key.source").cast("string")


def _collect_source_sizes(doc_sizes: DataFrame) -> tuple[list[str | None], list[int]]:
    totals = doc_sizes.groupBy(_source_column().alias("name")).agg(
        F.sum("size").alias("words")
    )
    rows = totals.orderBy(asc_nulls_last("name")).take(MAX_SOURCES + 1)
    if len(rows) > MAX_SOURCES:
        raise ValueError(f"more than {MAX_SOURCES} sources; group them before mixing")
    return [row.name for row in rows], [row.words for row in rows]


def _sample_slots(
    spark: SparkSession, sizes: list[int], targets: list[int], settings: MixSettings
) -> DataFrame:
    """Return one row per shard slot, with its sampled block and the number of words used (`length`).

    Each source's blocks are divided evenly among groups of shards, so tasks can sample the groups
    independently and a retried task produces the same result.
    """
    block_words = settings.block_words
    sizes, targets = np.maximum(np.array(sizes, np.int64), 1), np.array(
        targets, np.int64
    )
    blocks_per_epoch = -(-sizes // block_words)
    quotas = (
        targets // sizes * blocks_per_epoch - (-(targets % sizes) // block_words)
    ).tolist()
    n_shards = -(-sum(quotas) // settings.blocks_per_shard)

    def count_blocks_before(shard: int) -> np.ndarray:
        return np.array([quota * shard // n_shards for quota in quotas])

    def sample_group(first_shard: int) -> Batches:
        shards = range(first_shard, min(first_shard + _SHARDS_PER_GROUP, n_shards))
        rng = np.random.default_rng([settings.seed, first_shard])
        offsets = count_blocks_before(first_shard)
        shard_counts = _multinomial_counts(
            count_blocks_before(shards.stop) - offsets, len(shards), rng
        )
        for shard, counts in zip(shards, shard_counts):
            source_ids, sample_indexes = expand_ranges(offsets, counts)
            offsets += counts
            epoch, rank = np.divmod(sample_indexes, blocks_per_epoch[source_ids])
            size = sizes[source_ids]
            keys = mix_hash64(
                mix_hash64(source_ids.astype(np.uint64) + 1) + settings.seed
            )
            block = permute(
                rank, size // block_words, mix_hash64(keys + epoch.astype(np.uint64))
            )
            words_left = (
                np.minimum(size, targets[source_ids] - epoch * size)
                - rank * block_words
            )
            slots = {
                "shard": np.full(len(sample_indexes), shard),
                "slot": rng.permutation(len(sample_indexes)),
                "source_no": source_ids,
                "epoch": epoch,
                "block": block,
                "length": np.minimum(words_left, block_words),
            }
            yield pa.record_batch(slots)

    def sample_groups(batches: Batches) -> Batches:
        for batch in batches:
            for first_shard in batch["id"].to_pylist():
                yield from sample_group(first_shard)

    return spark.range(0, n_shards, _SHARDS_PER_GROUP).mapInArrow(
        sample_groups, _SLOT_SCHEMA
    )


def _multinomial_counts(
    quotas: np.ndarray, n_shards: int, rng: np.random.Generator
) -> Iterator[np.ndarray]:
    """Yield each shard's per-source block counts, sampled in proportion to the remaining quotas.

    Draws that exceed a quota are resampled, so the last shard exhausts the quotas exactly.
    """
    remaining = quotas.copy()
    for shards_left in range(n_shards, 0, -1):
        shard_size = remaining.sum() // shards_left
        counts = np.zeros_like(remaining)
        while n_missing := shard_size - counts.sum():
            sampled = np.minimum(
                rng.multinomial(n_missing, remaining / remaining.sum()), remaining
            )
            counts = counts + sampled
            remaining = remaining - sampled
        yield counts


def permute(indexes: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each index through a keyed permutation of range(size). Indexes >= size are unchanged.

    Uses cycle walking: a Feistel network over the next power of four is reapplied until the result
    is in range, so the permutation is never materialized. See Black and Rogaway, "Ciphers with
    Arbitrary Finite Domains" (2002).
    """
    values = indexes.astype(np.uint64)
    sizes = sizes.astype(np.uint64)
    half_bits = ((np.frexp(sizes)[1] + 1) // 2).astype(np.uint64)
    pending = np.flatnonzero(values < sizes)
    while len(pending):
        bits = half_bits[pending]
        mask = (1 << bits) - 1
        left = values[pending] >> bits
        right = values[pending] & mask
        for round_no in range(_FEISTEL_ROUNDS):
            left, right = right, left ^ (
                mix_hash64(mix_hash64(keys[pending] + round_no) + right) & mask
            )
        values[pending] = (left << bits) | right
        pending = pending[values[pending] >= sizes[pending]]
    return values.astype(np.int64)
