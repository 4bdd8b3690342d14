"""Shared helpers for reading corpus tables, splitting words and identifying documents."""

from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    regexp_extract_all,
    row_number,
    struct,
    to_json,
    xxhash64,
)

from lendlake.operators.joins import repeat_rows

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_ROW_BYTES = 64


def read_corpus_table(
    spark: SparkSession, folder: str, name: str = "documents"
) -> DataFrame:
    """Read `<name>.parquet` from a folder on any file system that Spark supports."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def sanitize_utf8(column: str = "text") -> Column:
    """Apply `or_empty` and replace invalid UTF-8 with U+FFFD so that Python can decode the text."""
    return make_valid_utf8(or_empty(column))


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def document_key(*extra_columns: str) -> Column:
    """Build a composite key from the document id, text hash and any `extra_columns`.

    The hash distinguishes documents with duplicate or null ids. The key is never null and sorts
    by id, nulls last.
    """
    return struct(
        col("doc_id").isNull().alias("unnumbered"),
        col("doc_id"),
        xxhash64(or_empty()).alias("text_hash"),
        *extra_columns,
    )


def deduplicate_by_key(docs: DataFrame, key: Column) -> DataFrame:
    """Deterministically keep one input row per `key`, packed into a `row` struct.

    The struct prevents name collisions between the caller's columns and an operator's own.
    Duplicates are dropped map-side before the shuffle, and a join on `key` reuses that shuffle.
    """
    tiebreaker = xxhash64(to_json(col("row").dropFields("text")))
    # A key read back from Parquet has nullable fields. Casting to match it later would reshuffle.
    nullable_key_type = docs.select(key).schema.toNullable()[0].dataType
    keyed = docs.select(
        key.cast(nullable_key_type).alias("key"), struct("*").alias("row")
    )
    rank = row_number().over(Window.partitionBy("key").orderBy(tiebreaker))
    return keyed.withColumn("rank", rank).filter(col("rank") == 1).drop("rank")


def with_new_text(row: Column, text: Column, columns: list[str]) -> Column:
    """Replace `text` in a row struct, and update `n_chars` if it is one of the row's `columns`."""
    row = row.withField("text", text)
    return (
        row.withField("n_chars", length(text).cast("long"))
        if "n_chars" in columns
        else row
    )


class TextBlocks(NamedTuple):
    """Rows with a `text`, hash-partitioned into `n_blocks` blocks.

    `lot` is the row hash and `block` is the block number, so duplicate rows share a block. If they
    could overflow it, `folded` is true and duplicates are collapsed into one row with a `count`.
    """

    rows: DataFrame
    n_blocks: int
    folded: bool

    @classmethod
    def of(cls, df: DataFrame, block_bytes: int) -> "TextBlocks":
        """Assign rows to blocks of about `block_bytes`, with at least one block per core."""
        row_hash = xxhash64("text", to_json(struct(df.drop("text").columns)))
        size = coalesce(octet_length("text"), lit(0)).cast("long") + _ROW_BYTES
        sizes = df.groupBy(row_hash).agg(
            F.sum(size).alias("all"), F.max(size).alias("one")
        )
        total_bytes, max_dup_bytes = sizes.agg(
            F.sum("all"), F.max(col("all") - col("one"))
        ).first()
        n_cores = df.sparkSession.sparkContext.defaultParallelism
        n_blocks = max(ceil((total_bytes or 0) / block_bytes), n_cores)
        needs_dedup = (max_dup_bytes or 0) > block_bytes
        df = (
            df.groupBy(df.columns).count()
            if needs_dedup
            else df.withColumn("count", lit(1))
        )
        block = pmod("lot", lit(n_blocks)).cast("int")
        return cls(
            df.withColumn("lot", row_hash).withColumn("block", block),
            n_blocks,
            needs_dedup,
        )

    def unfold(self, results: DataFrame) -> DataFrame:
        """Restore collapsed duplicates by repeating each result row `count` times."""
        return repeat_rows(results, "count") if self.folded else results.drop("count")
