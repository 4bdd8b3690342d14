"""Train a context-mixing language model on a subset of a corpus and score the whole corpus.

Seven predictors count the bits that follow a hashed context in the training texts. Six use only
the current word's prefix and are combined by the gated mixer in `context_mixing`. Their prediction
for a word does not depend on its position, so it is computed once per distinct word.

The seventh also conditions on the previous word and refines that prediction P for every bit. Of the
n words that followed the previous word, let c(x) start with the bits x. Then bit b follows x with
probability q(xb) / q(x), where q(x) = (1 - t) P(x) + t c(x) / n and t is a learned interpolation
weight. Over a word these ratios telescope to q(word), so word bigram counts are sufficient.

All counts grow with the corpus, so they stay in evenly sized shards (see `shard_lookups`). Only the
fixed-size mixer weights are collected to the driver, and nothing is broadcast.
"""

from functools import partial
from math import log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    length,
    lit,
    pmod,
    xxhash64,
)

from lendlake.functions.numbers import or_zero
from lendlake.llm.arrays import (
    distinct_sorted,
    release_unused_memory,
    mix_hash64,
    slices_by_size,
    text_slices,
)
from lendlake.llm.context_mixing import (
    EVIDENCE_DTYPE,
    ByteContexts,
    Weights,
    sum_evidence,
)
from lendlake.llm.corpus import TextBlocks, or_empty
from lendlake.llm.lm_words import tokenize, word_hashes
from lendlake.llm.shard_lookups import (
    MESSAGE_SCHEMA,
    NO_SENDER,
    Lookup,
    build_requests,
    resolve_requests,
    apply_responses,
)
from lendlake.operators.batches import Batches
from lendlake.operators.joins import spread
from lendlake.sources.scratch import materialize, release, shuffles_freed_early

BASE_SMOOTHING = 0.1
TEXT_BLOCK_BYTES = 12_000_000
WORD_BLOCK_BYTES = 1_000_000
# Candidate weights for the bigram predictor. The one with the lowest leave-one-out loss is used.
INTERPOLATION_WEIGHTS = (0.01, 0.05, 0.15, 0.35, 0.65)

_COUNT_DTYPE = np.dtype("<i8")
_PAIR_COUNT_DTYPE = np.dtype("<f4")
_WORD_STATS_DTYPE = np.dtype([("n", _COUNT_DTYPE), ("bits", "<f4")])
_TEXT_BYTES = 1 << 22
_WORDS_PER_FLUSH = 1_000_000
_TOKENS_PER_STEP = 1 << 15
_FIXED_POINT_SCALE = 1 << 20
_PASSTHROUGH_COLUMNS = ("doc_id", "training", "count")
_SUMS_SCHEMA = """n_tokens long, n_bytes long, n_known long, logs double, bits array<double>,
    unseen_bits array<double>"""


class LanguageModel:
    """A language model that trains on the rows of `docs` matching `training` and scores all rows.

    Each text is tokenized into ASCII-lowercased words plus an end token; a token's length is its
    bytes plus a space. `words` is the vocabulary, with each token's training count `n` and its cost
    in `bits` under the mixer.

    Null and empty texts contain only the end token. Texts and words are never truncated. Duplicate
    rows each count in training. With no training rows, every bit has probability 0.5. A separate
    mixer is trained per `word_block_bytes` of vocabulary, and their weights are averaged.
    """

    def __init__(
        self,
        docs: DataFrame,
        training: Column | None = None,
        word_block_bytes: int = WORD_BLOCK_BYTES,
    ):
        is_training = lit(True) if training is None else coalesce(training, lit(False))
        self._texts = docs.select(
            "doc_id", is_training.alias("training"), or_empty().alias("text")
        )
        with shuffles_freed_early(docs.sparkSession):
            partial_counts = self._texts.drop("doc_id").mapInArrow(
                _count_words, "word binary, n bigint"
            )
            words = materialize(
                spread(partial_counts, "word")
                .groupBy("word")
                .agg(F.sum("n").alias("n"))
            )
            size_aggs = F.sum("n"), count_if(col("n") > 0), F.sum(length("word") + 1)
            self.n_tokens, self.n_distinct_tokens, n_bytes = words.agg(
                *map(or_zero, size_aggs)
            ).first()
            self.weights, self.words = _train_and_score_words(
                words, n_bytes // word_block_bytes + 1
            )
        release(words)

    def scores(self, block_bytes: int = TEXT_BLOCK_BYTES) -> DataFrame:
        """Return `doc_id`, `held_out`, `score` (log10 probability) and `bits_per_byte` per row.

        `n_tokens` is the row's token count, `n_known` counts those seen in training, and
        `train_tokens` is the training set size. `base_score` is the log10 probability under a
        smoothed unigram model. `trust` is the learned interpolation weight; ties go to the lowest.

        Identical texts get identical scores. Duplicate rows and null ids are preserved, other
        columns are ignored, and empty input gives an empty result. `block_bytes` affects only
        performance.
        """
        with shuffles_freed_early(self._texts.sparkSession):
            sums = materialize(self._sum_tokens(block_bytes))
        losses = [
            or_zero(F.sum(col("unseen_bits")[i]))
            for i in range(len(INTERPOLATION_WEIGHTS))
        ]
        best_idx = int(np.argmin(sums.filter("training").agg(*losses).first()))
        bits = col("bits")[best_idx]
        n_tokens = col("n_tokens")
        smoothed_total = self.n_tokens + BASE_SMOOTHING * (self.n_distinct_tokens + 1)
        return sums.select(
            "doc_id",
            (~col("training")).alias("held_out"),
            "n_tokens",
            "n_known",
            lit(self.n_tokens).cast("long").alias("train_tokens"),
            (col("logs") - n_tokens * log10(smoothed_total)).alias("base_score"),
            (-bits * log10(2)).alias("score"),
            (bits / col("n_bytes")).alias("bits_per_byte"),
            lit(INTERPOLATION_WEIGHTS[best_idx]).alias("trust"),
        )

    def _sum_tokens(self, block_bytes: int) -> DataFrame:
        """Aggregate token statistics per text.

        The texts are shuffled once and read twice: to build lookup requests and to apply responses.
        """
        blocks = TextBlocks.of(self._texts, block_bytes)
        rows, n_blocks = blocks.rows, blocks.n_blocks
        word_lookup = Lookup(
            "words",
            n_blocks,
            8,
            _WORD_STATS_DTYPE,
            _WORD_STATS_DTYPE,
            _lookup_word_stats,
        )
        pair_lookup = Lookup(
            "pairs",
            n_blocks,
            6,
            _PAIR_COUNT_DTYPE,
            _PAIR_COUNT_DTYPE,
            _sum_counts_by_key,
        )

        def emit_word_stats(batches: Batches) -> Batches:
            for batch in batches:
                stats = np.rec.fromarrays(
                    [batch["n"], batch["bits"]], _WORD_STATS_DTYPE
                )
                yield from word_lookup.ask(
                    NO_SENDER, word_hashes(batch["word"]), stats
                ).to_batches()

        make_block = partial(_TextBlock, words=word_lookup, pairs=pair_lookup)
        requests = build_requests(rows, lambda table: make_block(table).questions())
        word_stats = self.words.mapInArrow(emit_word_stats, MESSAGE_SCHEMA)
        responses = resolve_requests(
            requests.union(word_stats), word_lookup, pair_lookup
        )
        schema = f"{rows.select(*_PASSTHROUGH_COLUMNS).schema.toNullable().toDDL()}, {_SUMS_SCHEMA}"
        sums = apply_responses(
            rows,
            responses,
            lambda table, results: make_block(table).sums(results),
            schema,
        )
        return blocks.unfold(sums)


def _count_words(batches: Batches) -> Batches:
    """Yield partial training counts `n` for each `word`, pre-aggregated in bounded memory."""
    pending: list[pa.Table] = []

    def flush() -> list[pa.RecordBatch]:
        groups = pa.concat_tables(pending).group_by("word", use_threads=False)
        pending.clear()
        return (
            groups.aggregate([("n", "sum")]).rename_columns({"n_sum": "n"}).to_batches()
        )

    for batch in batches:
        for row_slice in text_slices(batch["text"], _TEXT_BYTES):
            words, offsets = tokenize(batch["text"][row_slice])
            train_word_ids = words.indices.to_numpy()[
                _repeat_per_token(batch["training"][row_slice], offsets)
            ]
            counts = np.bincount(train_word_ids, minlength=len(words.dictionary))
            pending.append(pa.table({"word": words.dictionary, "n": counts}))
            if sum(map(len, pending)) > _WORDS_PER_FLUSH:
                yield from flush()
    if pending:
        yield from flush()
    release_unused_memory()


def _train_and_score_words(
    words: DataFrame, n_blocks: int
) -> tuple[Weights, DataFrame]:
    """Train the mixer and return its weights and the vocabulary with each word's cost in `bits`."""
    words = words.withColumn("block", pmod(xxhash64("word"), lit(n_blocks)).cast("int"))
    context_lookup = Lookup(
        "contexts", 2 * n_blocks, 6, _COUNT_DTYPE, EVIDENCE_DTYPE, sum_evidence
    )

    def build_contexts(block: pa.Table) -> tuple[pa.Table, ByteContexts]:
        block = block.sort_by("word")
        return block, ByteContexts(block["word"].combine_chunks())

    def request_evidence(block: pa.Table) -> pa.Table:
        block, contexts = build_contexts(block)
        counts = contexts.key_counts(block["n"].to_numpy())
        return context_lookup.ask(block["block"][0].as_py(), contexts.keys, counts)

    def train_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        block, contexts = build_contexts(block)
        counts = block["n"].to_numpy()
        weight_vector = np.empty(0)
        if counts.any():
            weight_vector = contexts.learn_online(
                counts, context_lookup.read(contexts.keys, responses)
            ).vector()
        # Use fixed-point integers so the sum does not depend on aggregation order.
        values = np.round(weight_vector * _FIXED_POINT_SCALE).astype(np.int64)
        return pa.table({"at": np.arange(len(values)), "value": values})

    def score_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        block, contexts = build_contexts(block)
        bits = contexts.bits(context_lookup.read(contexts.keys, responses), weights)
        return pa.table({"word": block["word"], "n": block["n"], "bits": bits})

    evidence = materialize(
        resolve_requests(build_requests(words, request_evidence), context_lookup)
    )
    block_weights = apply_responses(
        words, evidence, train_block, "at bigint, value bigint"
    )
    means = (
        block_weights.groupBy("at")
        .agg(avg("value") / _FIXED_POINT_SCALE)
        .toArrow()
        .sort_by("at")[1]
    )
    weights = (
        Weights.from_vector(means.to_numpy()) if len(means) else Weights.untrained()
    )
    scored_words = materialize(
        apply_responses(
            words, evidence, score_block, "word binary, n bigint, bits double"
        )
    )
    release(evidence)
    return weights, scored_words


class _TextBlock:
    """A block of tokenized texts, with a word id (`word`) and a bigram id (`pair`) per token."""

    def __init__(self, rows: pa.Table, words: Lookup, pairs: Lookup):
        self.rows = rows.sort_by("lot")
        self.words = words
        self.pairs = pairs
        tokens, self.offsets = tokenize(self.rows["text"].combine_chunks())
        self.sizes = pc.binary_length(tokens.dictionary).to_numpy().astype(np.int64) + 1
        # NumPy cannot reuse the memory Arrow allocated for tokenization.
        release_unused_memory()
        self.word_keys = word_hashes(tokens.dictionary)
        # np.roll puts an end token before each text's first word, regardless of text order.
        self.word, id_bits = (
            tokens.indices.to_numpy().view(np.uint32),
            len(self.sizes).bit_length(),
        )
        packed_pairs = np.roll(self.word, 1).astype(np.uint64) << id_bits | self.word
        packed_pairs, self.pair = distinct_sorted(packed_pairs)
        self.pair_keys = mix_hash64(~self.word_keys).take(
            packed_pairs.view(np.int64) >> id_bits
        )
        self.pair_keys += self.word_keys.take(
            packed_pairs.view(np.int64) & (1 << id_bits) - 1
        )

    def questions(self) -> pa.Table:
        block_id = self.rows["block"][0].as_py()
        row_weights = pc.if_else(self.rows["training"], self.rows["count"], 0.0)
        counts = np.bincount(
            self.pair, _repeat_per_token(row_weights, self.offsets)
        ).astype(_PAIR_COUNT_DTYPE)
        return pa.concat_tables(
            [
                self.words.ask(block_id, self.word_keys),
                self.pairs.ask(block_id, self.pair_keys, counts),
            ]
        )

    def sums(self, responses: pa.Table) -> pa.Table:
        """Return per-text totals. `unseen_bits` is the cost under leave-one-out bigram counts."""
        word_stats = self.words.read(self.word_keys, responses)
        pair_counts = self.pairs.read(self.pair_keys, responses)
        row_slices = slices_by_size(np.diff(self.offsets), _TOKENS_PER_STEP)
        sums = pa.concat_tables(
            self._sum_texts(row_slice, word_stats, pair_counts)
            for row_slice in row_slices
        )
        return sums.combine_chunks()

    def _sum_texts(
        self, row_slice: slice, facts: np.ndarray, pair_counts: np.ndarray
    ) -> pa.Table:
        token_slice = slice(self.offsets[row_slice.start], self.offsets[row_slice.stop])
        offsets = self.offsets[row_slice.start : row_slice.stop + 1] - token_slice.start
        sum_per_text = partial(np.add.reduceat, indices=offsets[:-1])
        facts = facts.take(self.word[token_slice])
        pair_counts = pair_counts.take(self.pair[token_slice])
        word_counts = facts["n"]
        prev_counts = np.roll(facts["n"], 1)
        bits = facts["bits"].astype(float)
        return pa.table(
            {
                **{name: self.rows[name][row_slice] for name in _PASSTHROUGH_COLUMNS},
                "n_tokens": np.diff(offsets),
                "n_bytes": sum_per_text(self.sizes.take(self.word[token_slice])),
                "n_known": sum_per_text(np.sign(word_counts)),
                "logs": sum_per_text(np.log10(word_counts + BASE_SMOOTHING)),
                "bits": _interpolated_bits(bits, pair_counts, prev_counts, offsets),
                "unseen_bits": _interpolated_bits(
                    bits, pair_counts - 1, prev_counts - 1, offsets
                ),
            }
        )


def _interpolated_bits(
    bits: np.ndarray,
    pair_counts: np.ndarray,
    prev_counts: np.ndarray,
    offsets: np.ndarray,
) -> pa.Array:
    """Return each text's sum of -log2 q(word) for every weight in `INTERPOLATION_WEIGHTS`."""
    is_seen = (pair_counts > 0) & (prev_counts > 0)
    n_unseen = np.add.reduceat(
        ~is_seen & (prev_counts > 0), offsets[:-1], dtype=np.int64
    )
    backoff_bits = np.add.reduceat(np.where(is_seen, 0, bits), offsets[:-1])
    costs = backoff_bits[:, None] - n_unseen[:, None] * np.log2(
        1 - np.array(INTERPOLATION_WEIGHTS)
    )

    seen_idx = np.flatnonzero(is_seen)
    mixer_probs = np.exp2(-bits.take(seen_idx))
    seen_offsets = np.searchsorted(seen_idx, offsets)
    prob_deltas = pair_counts.take(seen_idx) / prev_counts.take(seen_idx) - mixer_probs
    text_idx = np.flatnonzero(np.diff(seen_offsets))
    for cost, weight in zip(costs.T, INTERPOLATION_WEIGHTS):
        cost[text_idx] -= np.add.reduceat(
            np.log2(mixer_probs + weight * prob_deltas), seen_offsets[text_idx]
        )
    return pa.ListArray.from_arrays(
        np.arange(0, costs.size + 1, len(INTERPOLATION_WEIGHTS)), costs.ravel()
    )


def _repeat_per_token(per_text: pa.Array, offsets: np.ndarray) -> np.ndarray:
    return np.repeat(per_text.to_numpy(zero_copy_only=False), np.diff(offsets))


def _lookup_word_stats(keys: np.ndarray, facts: np.ndarray) -> np.ndarray:
    return facts.take(pc.index_in(keys, pa.array(keys[: len(facts)])).to_numpy())


def _sum_counts_by_key(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    _, group_ids = distinct_sorted(keys)
    return np.bincount(group_ids, counts).astype(_PAIR_COUNT_DTYPE).take(group_ids)
