"""Tests that seeds filter out nearly all unrelated text but no match, wherever its edits occur."""

import random

import numpy as np
import pytest

from lendlake.llm.arrays import sizes_to_offsets
from lendlake.llm.qgrams import PassageIndex
from tests.llm.test_decontamination import substring_edit_distances

LETTERS = range(97, 123)


def build_index(passages, q=8, error_rate=0.1, min_chars=80):
    passages = [np.array(codes, np.uint32) for codes in passages]
    return PassageIndex(passages, q, error_rate, min_chars)


def corrupt_quote(quote, n_edits, rng):
    """Return a copy of the quote with edits one seed length apart, contiguous or at random."""
    step = rng.choice([8, 8, 1, None])
    if step:
        start = rng.randrange(max(len(quote) - step * (n_edits - 1), 1))
        positions = range(start, len(quote), step)[:n_edits]
    else:
        positions = rng.sample(range(len(quote)), n_edits)
    quote = list(quote)
    edit_types = rng.choices([(1, 1), (1, 0), (0, 1)], k=2)
    for pos in sorted(positions, reverse=True):
        n_deleted, n_inserted = rng.choice(edit_types)
        quote[pos : pos + n_deleted] = rng.choices(range(10), k=n_inserted)
    return quote


@pytest.mark.parametrize(
    ("length", "q", "error_rate", "min_chars"),
    [
        (120, 8, 0.1, 80),
        (80, 8, 0.1, 80),
        (41, 8, 0.1, 80),
        (70, 8, 0.1, 40),
        (90, 4, 0.2, 60),
    ],
)
def test_search_matches_reference_at_edit_distance_threshold(
    length, q, error_rate, min_chars
):
    rng = random.Random(length)
    passage = rng.choices(LETTERS, k=length)
    min_length = min(length, min_chars)
    texts = []
    for _ in range(60):
        size = rng.choice([min_length, rng.randint(min_length, length)])
        quote = passage[rng.randint(0, length - size) :][:size]
        prefix, suffix = (
            rng.choices(LETTERS, k=rng.choice([0, 200])) for _ in range(2)
        )
        n_edits = int(size * error_rate) + rng.choice([0, 0, 1])
        texts.append(prefix + corrupt_quote(quote, n_edits, rng) + suffix)

    index = build_index([passage], q, error_rate, min_chars)
    actual = []
    expected = []
    for text in texts:
        matches = index.search(
            np.array(text, np.uint32), sizes_to_offsets(np.array([len(text)]))
        )
        actual.append(min((match.edits for match in matches), default=None))
        distances = substring_edit_distances(passage, text, min_length)
        within_threshold = (
            edits for size, edits in distances if edits <= size * error_rate + 1e-9
        )
        expected.append(min(within_threshold, default=None))
    assert actual == expected and 0 < expected.count(None) < 30


def test_unrelated_text_with_shared_vocabulary_yields_few_candidates():
    rng = random.Random(0)
    vocabulary = [
        [*rng.choices(LETTERS, k=rng.randint(6, 11)), 32] for _ in range(3_000)
    ]
    passages = [sum(rng.choices(vocabulary, k=20), []) for _ in range(2_000)]
    unrelated = [code for word in rng.choices(vocabulary, k=20_000) for code in word]
    text = np.array(unrelated + passages[7][30:115], np.uint32)

    index = build_index(passages)
    positions, passage_mask = index.seeds.candidates(text)
    assert index.grams.look_up(text).sizes.sum() > len(text)
    assert set(range(len(unrelated), len(text))) <= set(positions) and passage_mask[7]
    assert len(positions) < len(text) / 50 and passage_mask.sum() < 20


def test_texts_shorter_than_seed_length_have_no_candidates():
    index = build_index([list(LETTERS)])
    for size in (0, 1, 7):
        positions, passage_mask = index.seeds.candidates(
            np.array(LETTERS[:size], np.uint32)
        )
        assert len(positions) == 0 and not passage_mask.any()
