"""Near-duplicate document detection using SimHash fingerprints.

Fingerprints are deduplicated first, so a million copies of a document add one node to the search.
See Charikar, "Similarity Estimation Techniques from Rounding Algorithms" (2002).
"""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col
from xxhash import xxh64_intdigest

from lendlake.llm.bk_trees import BITS, find_near_duplicate_edges
from lendlake.llm.corpus import deduplicate_by_key, document_key, or_empty
from lendlake.operators.components import connected_components
from lendlake.operators.joins import skew_join
from lendlake.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42

_SHINGLES_PER_STEP = 50_000


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's fingerprint as a signed long: the bits set in over half its shingle hashes.

    Shingles are word n-grams with ASCII letters lowercased, and every occurrence counts. A text
    shorter than one shingle is used as a single shingle. Null texts and texts without words give 0.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")

    @arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        hashes = (
            _compute_simhash(text.as_py() or b"", shingle_words) for text in texts
        )
        return pa.array(hashes, pa.int64())

    return fingerprints(text.cast("binary"))


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id` (the smallest id in its group).

    Groups are the connected components of fingerprints within Hamming distance `max_distance`.
    Null and empty texts have fingerprint 0, which is matched like any other. Duplicate rows are
    preserved, and sharing an id does not link rows. A group with only null ids has a null
    `component_id`. Long texts are not truncated. Other columns are ignored, and empty input gives
    empty output.
    """
    fingerprints_df = _compute_fingerprints(docs, shingle_words)
    representatives_df = _find_representatives(fingerprints_df, max_distance).drop(
        "key"
    )
    return skew_join(fingerprints_df, representatives_df, "fingerprint").select(
        "key.doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, with all its columns unchanged.

    The row with the smallest id is kept, with nulls last and ties broken by hash. Null, empty and
    very long texts are grouped as in `near_duplicate_groups`. Empty input gives empty output.
    """
    representatives_df = _find_representatives(
        _compute_fingerprints(docs, shingle_words), max_distance
    )
    retained_keys_df = representatives_df.filter(col("key") == col("leader")).select(
        "key"
    )
    return (
        deduplicate_by_key(docs, document_key())
        .join(retained_keys_df, "key", "semi")
        .select("row.*")
    )


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    fingerprint = simhash(or_empty(), shingle_words)
    return materialize(
        docs.select(document_key().alias("key"), fingerprint.alias("fingerprint"))
    )


def _find_representatives(fingerprints_df: DataFrame, max_distance: int) -> DataFrame:
    """Return each distinct `fingerprint`, its minimum `key`, and its group's minimum as `leader`."""
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(F.min("key").alias("key"))
    )
    components_df = connected_components(
        materialize(find_near_duplicate_edges(distinct_df, max_distance))
    )
    members_df = materialize(
        distinct_df.join(components_df, col("fingerprint") == col("node"))
    )
    min_keys_df = members_df.groupBy("group_id").agg(F.min("key").alias("leader"))
    representatives_df = skew_join(members_df, min_keys_df, "group_id").select(
        "fingerprint", "leader"
    )
    return distinct_df.join(representatives_df, "fingerprint", "left").withColumn(
        "leader", coalesce("leader", "key")
    )


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    n_shingles = len(words) - width + 1
    shingles = map(
        b" ".join, zip(*(islice(words, shift, None) for shift in range(width)))
    )
    hashes = map(xxh64_intdigest, shingles, repeat(HASH_SEED))
    bit_counts = np.zeros(BITS, np.int64)
    for _ in range(0, n_shingles, _SHINGLES_PER_STEP):
        batch = np.fromiter(islice(hashes, _SHINGLES_PER_STEP), np.uint64)
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.uint16)
        )
    return np.packbits(2 * bit_counts > n_shingles).view(np.int64).item()
