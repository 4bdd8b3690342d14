"""Detect licence texts and notices in documents using the Dice coefficient of word bigrams.

A licence may span a whole text or a single sentence, so every run of sentences and lines is a
candidate. For sets A and B, Dice = 2|A ∩ B| / (|A| + |B|) can reach t only if |A| lies between
t / (2 - t) and (2 - t) / t times |B|. This size filter prunes most templates per document, and the
rest for most runs, with no false negatives.

A notice may also start or end mid-sentence, so every window of words from a template's first bigram
to its last is a candidate too. If a window could end at any shared bigram, it could omit the
licence name, and "released under the Example License" would match a known licence.

Candidates that are guaranteed to rank below a shorter span they contain are never scored. Runs
therefore start only at a shared bigram and end only after a new one, skipping the rest of the text.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import chain, pairwise, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_min, arrow_udf, coalesce, lit, struct, transform

from lendlake.llm.arrays import run_starts
from lendlake.llm.corpus import sanitize_utf8
from lendlake.llm.license_templates import NO_LICENSE, TAG, TEMPLATES, VERBS, Template
from lendlake.llm.sharing import share

MIN_DICE = 0.85
# Templates are broadcast, so their total size is limited.
MAX_TEMPLATE_CHARS = 10_000_000

_TOKEN = re.compile(r"[^\W\d_]+|\d+")
_SENTENCE = re.compile(r"\S.*?(?:(?<=[.!?])(?=\s)|$)", re.MULTILINE)
# Dropped so that "version 2.0", "v. 2" and "2" normalize to the same tokens.
_STOP_WORDS = frozenset({"version", "v", "0"})
_EPSILON = 1e-9
# Templates this short also occur in ordinary prose, so a match must start or end a clause.
_PHRASE_BIGRAMS = 2
_CLAUSE_BOUNDARY = re.compile(r"[^\w\s]|[\d\n\r]")
# Templates this short are treated as notices, whose matches are discarded if negated.
_NOTICE_BIGRAMS = 20
_NEGATION = re.compile(
    rf"(?:\b(?:not|never|nor|no longer)|n['’]t)\s+(?:(?!only)\w+\s+)?(?:{'|'.join(VERBS)})\s+under"
)
# An SPDX tag may name several licences, as in "MIT OR GPL-3.0-only".
_TAG_LINE = re.compile(f"{TAG.lower()}.*")
_OPERAND = re.compile(r"(?:\(|\s(?:or|and)\s+)([\w.-]+)")


class Finding(NamedTuple):
    """A detected licence with its Dice score and its span [start, end) in code points."""

    license: str
    score: float
    start: int
    end: int


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_dice: float = MIN_DICE,
) -> DataFrame:
    """Return each row's `doc_id`, ordered `findings`, and best finding's `license` and `score`.

    Overlaps are resolved by preferring the higher score, then the larger template, then whole
    sentences, then the shorter and earlier span. `license` comes from the longest finding (the
    earliest on ties); "All rights reserved" is used only if no other licence is found. Negated
    notices are ignored. Texts with no findings, including null and empty ones, get a null `license`
    and a score of 0.

    Rows are scanned independently, without truncation or a shuffle, so duplicate rows and null ids
    are preserved. Other columns are ignored, and empty input gives an empty result.
    """
    if sum(len(template.text) for template in templates) > MAX_TEMPLATE_CHARS:
        raise ValueError(f"templates may hold at most {MAX_TEMPLATE_CHARS} characters")
    broadcast_matcher = share(docs.sparkSession, LicenseMatcher(templates, min_dice))

    @arrow_udf(
        "array<struct<license: string, score: double, start: bigint, end: bigint>>"
    )
    def find_licenses(texts: pa.Array) -> pa.Array:
        fields = zip(
            Finding._fields, [pa.string(), pa.float64(), pa.int64(), pa.int64()]
        )
        findings = [broadcast_matcher.value.find(text.as_py()) for text in texts]
        return pa.array(findings, pa.list_(pa.struct(fields)))

    def with_sort_key(finding: Column) -> Column:
        sort_key = (
            finding["license"] == NO_LICENSE,
            finding["start"] - finding["end"],
            finding["start"],
        )
        return struct(*sort_key, finding.alias("finding"))

    best = array_min(transform("findings", with_sort_key))["finding"]
    return docs.select(
        "doc_id", find_licenses(sanitize_utf8()).alias("findings")
    ).select(
        "doc_id",
        best["license"].alias("license"),
        coalesce(best["score"], lit(0.0)).alias("score"),
        "findings",
    )


def normalized_words(text: str) -> list[str]:
    """Tokenize text into normalized words and numbers, dropping punctuation and stop words."""
    return [
        token
        for token in _TOKEN.findall(_normalize_text(text))
        if token not in _STOP_WORDS
    ]


def _normalize_text(text: str) -> str:
    """Lowercase the text and normalize "licence" to "license", preserving character offsets."""
    return text.replace("İ", "I").lower().replace("licenc", "licens")


class _Pattern(NamedTuple):
    """A compiled template: its bigram ids, the `required` ones, and the first and last."""

    license: str
    bigrams: frozenset[int]
    required: frozenset[int]
    opening: int
    closing: int


class LicenseMatcher:
    """Matches text against template bigram sets, each indexed by a required bigram or by None."""

    def __init__(self, templates: Sequence[Template], min_dice: float):
        if not 0 < min_dice <= 1:
            raise ValueError("min_dice must be above 0 and at most 1")
        self.min_dice = min_dice
        self.min_ratio = min_dice / (2 - min_dice) - _EPSILON
        self.numbers: dict[tuple[str, str], int] = {}
        self.patterns: dict[int | None, list[_Pattern]] = defaultdict(list)

        def encode_bigrams(text: str) -> list[int]:
            bigrams = pairwise(normalized_words(text))
            return [
                self.numbers.setdefault(bigram, len(self.numbers)) for bigram in bigrams
            ]

        for name, text, phrases in templates:
            if bigram_ids := encode_bigrams(text):
                required = frozenset(chain.from_iterable(map(encode_bigrams, phrases)))
                pattern = _Pattern(
                    name, frozenset(bigram_ids), required, bigram_ids[0], bigram_ids[-1]
                )
                self.patterns[max(required, default=None)].append(pattern)

    def find(self, text: str) -> list[Finding]:
        """Return the best non-overlapping findings, ordered by start offset."""
        text_bigrams = set(map(self.numbers.get, pairwise(normalized_words(text)))) | {
            None
        }
        candidate_patterns = [
            pattern
            for bigram in text_bigrams & self.patterns.keys()
            for pattern in self.patterns[bigram]
            if pattern.required <= text_bigrams
            and len(text_bigrams & pattern.bigrams)
            >= self.min_ratio * len(pattern.bigrams)
        ]
        text = _normalize_text(text)
        candidates = list(self._tagged_operands(text))
        if candidate_patterns:
            words = _Words(text, self.numbers)
            candidates += chain.from_iterable(
                self._ranked(words, pattern) for pattern in candidate_patterns
            )
        covered, findings = bytearray(len(text)), []
        for _, finding in sorted(candidates):
            if covered.find(1, finding.start, finding.end) < 0:
                covered[finding.start : finding.end] = b"\1" * (
                    finding.end - finding.start
                )
                findings.append(finding)
        return sorted(findings, key=lambda finding: finding.start)

    def _tagged_operands(self, text: str) -> Iterator[tuple[tuple, Finding]]:
        """Match each additional licence in an SPDX expression as if it had its own tag."""
        for line in _TAG_LINE.finditer(text):
            for operand in _OPERAND.finditer(text, *line.span()):
                for name, score, *_ in self.find(f"{TAG} {operand[1]}"):
                    yield (-score,), Finding(name, score, *operand.span(1))

    def _ranked(
        self, words: "_Words", pattern: _Pattern
    ) -> Iterator[tuple[tuple, Finding]]:
        """Yield (sort key, finding) for each sentence run or word window matching `pattern`."""
        size = len(pattern.bigrams)
        is_shared = np.isin(words.bigrams, list(pattern.bigrams), kind="table")
        sentence_has_shared = np.logical_or.reduceat(is_shared, words.sentence_firsts)
        window_starts = np.flatnonzero(words.bigrams == pattern.opening)
        window_ends = np.flatnonzero(words.bigrams == pattern.closing) + 1
        searches = [
            (False, words.sentence_firsts[sentence_has_shared], words.sentence_lasts)
        ]
        if size > _PHRASE_BIGRAMS:
            searches.append((True, window_starts, window_ends))
        else:
            searches.append((True, words.at_clause_edge(window_starts), window_ends))
            searches.append(
                (True, window_starts, words.at_clause_edge(window_ends + 1) - 1)
            )
        for is_window, starts, ends in searches:
            for first, last, score in self._matches(
                words, pattern, is_shared, starts, ends
            ):
                spans = words.spans if is_window else words.sentence_spans
                start, end = spans[first][0], spans[last][1]
                if size > _NOTICE_BIGRAMS or words.denied.find(1, start, end) < 0:
                    sort_key = (-score, -size, is_window, end - start, start)
                    yield sort_key, Finding(pattern.license, score, start, end)

    def _matches(
        self,
        words: "_Words",
        pattern: _Pattern,
        is_shared: np.ndarray,
        start_positions: np.ndarray,
        end_positions: np.ndarray,
    ) -> Iterator[tuple[int, int, float]]:
        """Yield (first word, last word, score) for each match from a start to an end position.

        The text is scanned backwards. `distinct_pos` tracks the next occurrence of each distinct
        bigram, up to the size bound, so matches are limited by distinct bigrams, not word count.
        """
        size = len(pattern.bigrams)
        distinct_pos = np.empty(0, np.intp)
        cursor = len(is_shared)
        for first in start_positions[::-1].tolist():
            distinct_pos = np.concatenate([np.arange(first, cursor), distinct_pos])
            cursor = first
            distinct_pos = distinct_pos[words.previous[distinct_pos] < first][
                : int(size / self.min_ratio) + 1
            ]
            shared_pos = distinct_pos[is_shared[distinct_pos]]
            if len(shared_pos) < self.min_ratio * size:
                continue
            required_pos = shared_pos[
                np.isin(words.bigrams[shared_pos], list(pattern.required))
            ]
            if len(required_pos) < len(pattern.required):
                continue
            end_idx = np.searchsorted(
                end_positions,
                shared_pos[shared_pos >= required_pos.max(initial=0)],
                "right",
            )
            ends = end_positions[np.unique(end_idx[end_idx < len(end_positions)])]
            scores = (
                2
                * np.searchsorted(shared_pos, ends)
                / (np.searchsorted(distinct_pos, ends) + size)
            )
            is_match = scores >= self.min_dice
            yield from zip(
                repeat(first), ends[is_match].tolist(), scores[is_match].tolist()
            )


class _Words:
    """The tokens of a normalized text, with their character `spans` and sentence spans.

    For the bigram starting at each word, `bigrams` holds its id in the templates and `previous` the
    position of its previous occurrence in the text. Both use -1 when there is none.
    """

    def __init__(self, text: str, bigram_to_id: dict[tuple[str, str], int]):
        tokens = [
            token for token in _TOKEN.finditer(text) if token[0] not in _STOP_WORDS
        ]
        bigrams = list(pairwise([token[0] for token in tokens] + [""]))
        last_seen = {}
        previous = []
        for position, bigram in enumerate(bigrams):
            previous.append(last_seen.get(bigram, -1))
            last_seen[bigram] = position
        self.text = text
        self.spans = [token.span() for token in tokens]
        self.bigrams = np.array(list(map(bigram_to_id.get, bigrams, repeat(-1))))
        self.previous = np.array(previous)
        sentences = [sentence.span() for sentence in _SENTENCE.finditer(text)]
        sentence_ids = np.searchsorted(
            [end for _, end in sentences], [end for _, end in self.spans]
        )
        self.sentence_spans = [
            sentences[sentence_id] for sentence_id in sentence_ids.tolist()
        ]
        self.sentence_firsts = run_starts(sentence_ids)
        self.sentence_lasts = np.append(self.sentence_firsts[1:], len(sentence_ids)) - 1
        self.denied = bytearray(len(text))
        for negation in _NEGATION.finditer(text):
            self.denied[negation.end() - 1] = 1

    def at_clause_edge(self, positions: np.ndarray) -> np.ndarray:
        """Keep word positions at a text boundary or after a line break, punctuation or number."""

        def is_boundary(position: int) -> bool:
            if position in (0, len(self.spans)):
                return True
            search_span = self.spans[position - 1][0], self.spans[position][1]
            return bool(_CLAUSE_BOUNDARY.search(self.text, *search_span))

        return np.array(list(filter(is_boundary, positions.tolist())), np.intp)
