"""Deduplicate runs of lines across a corpus.

Every sliding window of three lines is hashed. The first occurrence of a window is kept; lines
covered by later occurrences are merged into spans and removed. Only hashes and positions are
shuffled to find duplicates. The texts are shuffled once, to join them with their spans.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_size,
    arrays_zip,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    flatten,
    get,
    greatest,
    inline,
    lit,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from lendlake.llm.corpus import (
    deduplicate_by_key,
    document_key,
    or_empty,
    with_new_text,
)
from lendlake.operators.joins import skew_join

WINDOW_LINES = 3

_SPANS_TYPE = "array<struct<first: int, last: int>>"


def remove_repeated_lines(docs: DataFrame, window: int = WINDOW_LINES) -> DataFrame:
    """Remove duplicate runs of lines and add `removed_spans` and `n_removed_lines` columns.

    Each span holds the `first` and `last` removed line, zero-based in the original text.
    Occurrences are ordered by `doc_id` (nulls last), then by line; different texts with the same id
    are ordered by hash. Lines are compared after trimming whitespace. Blank lines do not count
    towards a window and are removed only if they fall inside a duplicate one.

    Null and empty texts, and texts with fewer than `window` lines, are unchanged. A document with
    every line removed is kept with an empty text. Rows are deduplicated by id and text. Other
    columns are preserved, except that `n_chars` is recomputed and the two new columns overwrite any
    with the same names. Each text is processed in a single task, however long. Empty input gives an
    empty result.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    duplicate_spans = (
        _find_duplicate_windows(docs, window)
        .groupBy("key")
        .agg(sort_array(collect_set(struct("first", "last"))).alias("windows"))
        .select("key", _merge_spans(col("windows")).alias("spans"))
    )
    spans, text = col("spans"), col("row.text")
    cleaned = (
        deduplicate_by_key(docs, document_key())
        .join(duplicate_spans, "key", "left")
        .withColumn("lines", when(spans.isNotNull(), split(text, "\n")))
        .select(
            "row",
            coalesce(_remove_spans(col("lines"), spans), text).alias("text"),
            coalesce(spans, array().cast(_SPANS_TYPE)).alias("spans"),
        )
    )
    n_removed = aggregate(
        spans, lit(0), lambda acc, span: acc + span["last"] - span["first"] + 1
    )
    row = with_new_text(col("row"), col("text"), docs.columns)
    row = row.withField("removed_spans", spans).withField(
        "n_removed_lines", n_removed.cast("long")
    )
    return cleaned.select(row.alias("row")).select("row.*")


def _find_duplicate_windows(docs: DataFrame, window: int) -> DataFrame:
    """Return the `key`, `first` and `last` line of each window that duplicates an earlier one."""
    windows = _hash_line_windows(docs, window)
    duplicate_hashes = (
        windows.groupBy("hash")
        .agg(F.min("place").alias("earliest"), count("*").alias("n"))
        .filter(col("n") > 1)
    )
    duplicates = skew_join(windows, duplicate_hashes, "hash").filter(
        col("place") != col("earliest")
    )
    return duplicates.select("place.*")


def _hash_line_windows(docs: DataFrame, window: int) -> DataFrame:
    """Return the location (`place`) and `hash` of each window.

    The hash has 128 bits, so collisions are unlikely even across a trillion windows.
    """
    lines = col("lines")

    def trim_line(line: Column, line_number: Column) -> Column:
        return struct(
            btrim(line, lit(" \t\v\f\r")).alias("text"), line_number.alias("number")
        )

    def hash_window(line: Column, idx: Column) -> Column:
        texts = [lines[idx + offset]["text"] for offset in range(window)]
        return struct(
            struct(xxhash64(*texts), xxhash64(lit(1), *texts)).alias("hash"),
            line["number"].alias("first"),
            lines[idx + (window - 1)]["number"].alias("last"),
        )

    non_blank_lines = F.filter(
        transform(split(or_empty(), "\n"), trim_line), lambda x: x["text"] != ""
    )
    start_lines = F.slice(lines, 1, greatest(size(lines) - (window - 1), lit(0)))
    return (
        docs.select(document_key().alias("key"), non_blank_lines.alias("lines"))
        .select("key", inline(transform(start_lines, hash_window)))
        .select("hash", struct("key", "first", "last").alias("place"))
    )


def _merge_spans(windows: Column) -> Column:
    """Merge overlapping or adjacent windows into spans. `windows` must be sorted."""

    def has_gap(left: Column, right: Column) -> Column:
        return coalesce(left["last"] + 1 < right["first"], lit(True))

    span_starts = F.filter(windows, lambda x, idx: has_gap(get(windows, idx - 1), x))
    span_ends = F.filter(windows, lambda x, idx: has_gap(x, get(windows, idx + 1)))
    return arrays_zip(
        span_starts["first"].alias("first"), span_ends["last"].alias("last")
    )


def _remove_spans(lines: Column, spans: Column) -> Column:
    """Drop the lines covered by `spans` and join the rest with newlines."""

    def slice_gap(idx: Column) -> Column:
        start = coalesce(get(spans, idx - 1)["last"] + 1, lit(0))
        end = coalesce(get(spans, idx)["first"], size(lines))
        return F.slice(lines, start + 1, end - start)

    gaps = transform(sequence(lit(0), array_size(spans)), slice_gap)
    return array_join(flatten(gaps), "\n")
