"""Tests for the language model against a normalized bitwise reference and on held-out text."""

from collections import Counter, defaultdict
from functools import cache
from math import exp, log, log2, log10
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from lendlake.llm.context_mixing import Weights
from lendlake.llm.language_model import LanguageModel
from lendlake.llm.lm_words import build_byte_events, tokenize
from lendlake.llm.queries import language_model_scores
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    lower_ascii,
    generate_prose,
    records,
    words,
)
from tests.support import assert_same_rows, bag

UNSEEN_TEXT = generate_prose(5_000, 3_000)
TRAINING_ROWS = [(n, generate_prose(n, 200), "train") for n in range(100)]
TRAINING_ROWS += [(*row, "train") for row in EDGE_CASE_ROWS[:3] + EDGE_CASE_ROWS[5:]]
HELD_OUT_ROWS = [
    (1_001, UNSEEN_TEXT),
    (1_002, " ".join(sorted(UNSEEN_TEXT.split()))),
    (1_003, UNSEEN_TEXT[::-1]),
    (1_004, f"{generate_prose(7, 40)} Novel {generate_prose(5_001, 40)}"),
    *[(1_005, generate_prose(5_002, 100))] * 40,
    *EDGE_CASE_ROWS,
]


@pytest.fixture(scope="module")
def model(spark):
    docs_df = documents(spark, TRAINING_ROWS + HELD_OUT_ROWS)
    return LanguageModel(docs_df, col("source") == "train", word_block_bytes=150_000)


@pytest.fixture(scope="module")
def scores(model):
    return model.scores()


def tokens(text):
    return [*words(lower_ascii(text)), "\n"]


def encode_word_bits(word):
    """Yield (byte prefix, bit-tree node, bit) for each bit of a word and its trailing space."""
    encoded = f"{word} ".encode()
    for i, byte in enumerate(encoded):
        for shift in reversed(range(8)):
            yield encoded[:i], (256 + byte) >> shift + 1, byte >> shift & 1


class ReferenceModel:
    """Reference implementation that stores counts in a dict and predicts one bit at a time."""

    def __init__(self, weights, trust):
        self.weights = weights
        self.trust = trust
        self.counts = defaultdict(lambda: [0, 0])
        self.mixed = cache(self.mixed)
        for _, text, _ in TRAINING_ROWS:
            for prev_word, word in zip(["\n", *tokens(text)], tokens(text)):
                for prefix, node, bit in encode_word_bits(word):
                    for context in [*self.contexts(prefix), (prev_word, prefix)]:
                        self.counts[context, node][bit] += 1

    @staticmethod
    def contexts(prefix):
        return [(order, prefix[-order:]) for order in (1, 2, 3, 4, 6, 0)]

    def mixed(self, prefix, node):
        """Return the probability of a 1 bit after applying the mixer and its correction map."""

        def quantize(count):
            return count if count <= 32 else 32 * 2 ** (round(5 * log2(count / 32)) / 5)

        counts = [
            list(map(quantize, self.counts[context, node]))
            for context in self.contexts(prefix)
        ]
        order4_bucket, prefix_bucket = (
            int(sum(counts[i])).bit_length() for i in (3, 5)
        )
        mixer_index = (min(len(prefix), 2) * 12 + min(prefix_bucket, 11)) * 4 + min(
            (order4_bucket + 2) // 3, 3
        )
        inputs = [log((ones + 0.2) / (zeros + 0.2)) for zeros, ones in counts]
        logit = self.weights.mixer[:, mixer_index] @ inputs
        logit += np.interp(
            logit, range(-12, 13), self.weights.corrections[25 * node :][:25]
        )
        return 1 / (1 + exp(-logit))

    def bits(self, text):
        total = 0
        for prev_word, word in zip(["\n", *tokens(text)], tokens(text)):
            prior = (1 / self.trust - 1) * (sum(self.counts[(prev_word, b""), 1]) or 1)
            for prefix, node, bit in encode_word_bits(word):
                p_one = self.mixed(prefix, node)
                counts = self.counts[(prev_word, prefix), node]
                pseudocounts = [prior * (1 - p_one), prior * p_one]
                total -= log2(
                    (counts[bit] + pseudocounts[bit])
                    / (sum(counts) + sum(pseudocounts))
                )
                prior = pseudocounts[bit]
        return total


def test_each_byte_is_predicted_exactly_once():
    texts = ["", " A  cat\tSat\n", " ", "é\x00 x", "\x00", "abc Ž"]
    tokenized = tokenize(pa.array(texts))
    predicted = (
        build_byte_events(pa.array(tokenized.words.to_pylist())).byte.tobytes().decode()
    )
    assert predicted == "".join(f"{token} " for text in texts for token in tokens(text))
    assert np.diff(tokenized.offsets).tolist() == [len(tokens(text)) for text in texts]


def test_contexts_depend_only_on_preceding_bytes():
    events = build_byte_events(pa.array([b"planet", b"plants", b"slant"]))
    contexts = np.array(list(events.contexts)).T
    planet, plants, slant = (contexts[events.word == n] for n in range(3))
    assert (planet[:5] == plants[:5]).all() and (planet[5] != plants[5]).all()
    assert (plants[5] == slant[5]).tolist() == [True, True, True, True, False, False]


def test_scores_match_normalized_reference_model(model, scores):
    scores_by_id = {row["doc_id"]: row for row in records(scores)}
    reference = ReferenceModel(model.weights, scores_by_id[0]["trust"])
    for doc_id, text, *_ in [
        TRAINING_ROWS[3],
        HELD_OUT_ROWS[3],
        EDGE_CASE_ROWS[0],
        EDGE_CASE_ROWS[5],
        EDGE_CASE_ROWS[-1],
    ]:
        bits = reference.bits(text)
        n_bytes = sum(len(token.encode()) + 1 for token in tokens(text))
        assert scores_by_id[doc_id]["score"] == pytest.approx(
            -bits * log10(2), rel=1e-5
        )
        assert scores_by_id[doc_id]["bits_per_byte"] == pytest.approx(
            bits / n_bytes, rel=1e-5
        )


def test_online_learning_reduces_held_out_loss(scores):
    scores_by_id = {row["doc_id"]: row for row in records(scores)}
    held_out_bpb, sorted_bpb, reversed_bpb = (
        scores_by_id[n]["bits_per_byte"] for n in (1_001, 1_002, 1_003)
    )
    untrained = ReferenceModel(Weights.untrained(), scores_by_id[0]["trust"])
    assert scores_by_id[1_001]["score"] > -untrained.bits(UNSEEN_TEXT) * log10(2)
    # The synthetic language has an entropy of about 1.4 bits per byte.
    assert 1.3 < held_out_bpb < 1.7 and held_out_bpb < sorted_bpb < reversed_bpb
    # Document 905 appears twice in the training set.
    assert scores_by_id[905]["bits_per_byte"] < min(
        scores_by_id[n]["bits_per_byte"] for n in range(100)
    )


def test_edge_case_counts_match_reference_regardless_of_block_size(model, scores):
    counts = Counter(token for _, text, _ in TRAINING_ROWS for token in tokens(text))
    total = counts.total() + 0.1 * (len(counts) + 1)
    expected = []
    for doc_id, text, *source in TRAINING_ROWS + HELD_OUT_ROWS:
        freqs = [counts[token] for token in tokens(text)]
        base_score = sum(log10((count + 0.1) / total) for count in freqs)
        expected.append(
            (
                doc_id,
                not source,
                len(freqs),
                sum(map(bool, freqs)),
                counts.total(),
                base_score,
            )
        )
    assert_same_rows([row[:6] for row in bag(scores)], bag(expected))
    assert_same_rows(bag(model.scores(block_bytes=20_000)), bag(scores))
    assert all(0 < row["bits_per_byte"] < 50 for row in records(scores))


def test_handles_empty_training_set_and_empty_input(spark):
    (row,) = records(
        LanguageModel(documents(spark, [(1, "anything")]), lit(False)).scores()
    )
    assert row["bits_per_byte"] == pytest.approx(8) and row["n_known"] == 0
    assert bag(LanguageModel(documents(spark, [])).scores()) == []


def test_holds_out_ten_percent_of_generated_corpus(spark, medium):
    scores_df = language_model_scores(spark, medium)
    rows = records(scores_df)
    assert all(
        row["held_out"] == (crc32(b"%d" % row["doc_id"]) % 10 == 0) for row in rows
    )
    train_tokens = sum(row["n_tokens"] for row in rows if not row["held_out"])
    assert {row["train_tokens"] for row in rows} == {train_tokens}
    # The model scores higher even though the baseline has no per-byte cost for unseen words.
    model_score, base_score = (
        scores_df.filter("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    )
    assert base_score < model_score < 0
