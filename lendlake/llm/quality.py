"""Threshold-based quality rules, compiled into a single projection of built-in expressions.

Requires no shuffle and runs no Python on executors. A text of n words costs O(n log n).
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    arrays_zip,
    btrim,
    coalesce,
    col,
    concat_ws,
    get,
    greatest,
    inline,
    least,
    left,
    length,
    lit,
    ltrim,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from lendlake.llm.corpus import WORD_PATTERN, or_empty, split_words
from lendlake.llm.stop_words import STOP_WORDS

SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW = 3


@dataclass(frozen=True)
class QualityRule:
    """A rule that passes if the `count` column, divided by `per` if set, is within the bounds."""

    name: str
    count: str
    per: str | None = None
    at_least: float = 0.0
    at_most: float = float("inf")

    def value(self) -> Column:
        """Return the count or ratio. A zero denominator yields 0."""
        if self.per is None:
            return col(self.count).cast("double")
        return coalesce(try_divide(self.count, self.per), lit(0.0))

    def fails(self) -> Column:
        return ~self.value().between(self.at_least, self.at_most)


# Reject documents that are too short or too repetitive to keep under any policy.
BASE_RULES = (
    QualityRule("length", "n_words", at_least=50),
    QualityRule("repeat_ratio", "n_repeat_words", per="n_words", at_most=0.5),
)
DEFAULT_RULES = (
    *BASE_RULES,
    QualityRule(
        "mean_word_length", "word_chars", per="n_words", at_least=2.5, at_most=12
    ),
    QualityRule("symbol_ratio", "n_symbols", per="n_words", at_most=0.2),
    QualityRule("stop_word_ratio", "n_stop_words", per="n_words", at_least=0.04),
    QualityRule("duplicate_line_ratio", "n_dup_lines", per="n_lines", at_most=0.5),
    QualityRule("bullet_line_ratio", "n_bullet_lines", per="n_lines", at_most=0.9),
    QualityRule("ellipsis_line_ratio", "n_ellipsis_lines", per="n_lines", at_most=0.5),
)


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Return `doc_id`, text statistics, each rule's value, `failed_rules` and `kept` per row.

    Null text is treated as empty, so all its counts are 0. Every row is evaluated independently and
    in full, so duplicate rows and null ids are preserved. Other columns are ignored, and empty
    input yields an empty result. Pass `stop_words` for languages not covered by `STOP_WORDS`.
    """
    return _judged(docs, col("doc_id"), rules, stop_words).withColumnRenamed(
        "carried", "doc_id"
    )


def filter_by_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, with all columns unchanged."""
    evaluated = _judged(docs, struct("*"), rules, stop_words)
    # Predicate pushdown would move a filter below the counts and re-split the text for every word.
    return evaluated.select(inline(when(col("kept"), array("carried"))))


def _judged(
    docs: DataFrame,
    passthrough: Column,
    rules: Sequence[QualityRule],
    stop_words: Collection[str],
) -> DataFrame:
    rule_names = array(*(when(rule.fails(), rule.name) for rule in rules))
    failed_rules = array_compact(rule_names.cast("array<string>"))
    return _compute_text_stats(docs, passthrough, stop_words).select(
        "*",
        *(rule.value().alias(rule.name) for rule in rules),
        failed_rules.alias("failed_rules"),
        (size(failed_rules) == 0).alias("kept"),
    )


def _compute_text_stats(
    docs: DataFrame, passthrough: Column, stop_words: Collection[str]
) -> DataFrame:
    """Compute the counts that rules can reference. Line counts exclude lines with no words."""
    text = or_empty()
    words = col("words")
    lines = col("lines")
    stop_word_forms = sorted(
        {form for word in stop_words for form in (word, word.capitalize())}
    )
    tokenized = (
        docs.select(
            passthrough.alias("carried"),
            text.alias("text"),
            split_words(text).alias("words"),
            F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
                "lines"
            ),
        )
        .withColumn("windows", _sorted_windows(words))
        .withColumn("repeats", _repeated_starts(col("windows")))
    )
    counts = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": regexp_count("text", lit(SYMBOL_PATTERN)),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_covered_words(col("repeats")),
        "n_stop_words": size(F.filter(words, lambda word: word.isin(stop_word_forms))),
        "n_lines": size(lines),
        "n_bullet_lines": size(F.filter(lines, _is_bullet)),
        "n_ellipsis_lines": size(F.filter(lines, _ends_with_ellipsis)),
    }
    return tokenized.select(
        "carried", *(n.cast("long").alias(name) for name, n in counts.items())
    )


def _sorted_windows(words: Column) -> Column:
    """Return word n-grams with their `start` offsets, sorted so that duplicates are adjacent."""
    ngram_count = greatest(size(words) - (REPEAT_WINDOW - 1), lit(0))
    shifted = [F.slice(words, shift + 1, ngram_count) for shift in range(REPEAT_WINDOW)]
    starts = F.slice(sequence(lit(0), ngram_count), 1, ngram_count)
    return sort_array(
        arrays_zip(arrays_zip(*shifted).alias("words"), starts.alias("start"))
    )


def _repeated_starts(ngrams: Column) -> Column:
    def is_duplicate(ngram: Column, i: Column) -> Column:
        prev_words, next_words = (
            get(ngrams, i + offset)["words"] for offset in (-1, 1)
        )
        return (ngram["words"] == prev_words) | (ngram["words"] == next_words)

    return sort_array(F.filter(ngrams, is_duplicate)["start"])


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the n-grams at the sorted `starts`, counting overlaps once."""
    increments = transform(
        starts, lambda start, i: least(get(starts, i + 1) - start, lit(REPEAT_WINDOW))
    )
    return aggregate(increments, lit(0), lambda acc, words: acc + words)


def _is_bullet(line: Column) -> Column:
    return left(ltrim(line), lit(2)).isin("- ", "* ", "• ")


def _ends_with_ellipsis(line: Column) -> Column:
    line = btrim(line, lit(" \r"))
    return line.endswith("...") | line.endswith("…")
