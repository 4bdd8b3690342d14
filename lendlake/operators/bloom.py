"""A Bloom filter implemented with built-in expressions, for filtering rows before a shuffle.

It is a split-block filter: each key hashes to one block of eight 64-bit words and one bit per word.
Blocks are stored as rows, so the filter is built by an aggregation and probed by a broadcast join.
See Putze, Sanders and Singler, "Cache-, Hash- and Space-Efficient Bloom Filters" (2007).
"""

from functools import reduce
from math import ceil
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

# This load gives a false positive rate of about 0.1%.
KEYS_PER_BLOCK = 32
# Caps the broadcast bit array at 32 MB. Additional keys only raise the false positive rate.
MAX_BLOCKS = 2**19

_WORD_COLUMNS = [f"_word_{n}" for n in range(8)]
# Above this many keys per block, most non-matching rows pass and the filter is not worth broadcasting.
_SATURATION_THRESHOLD = 200


def bloom_semi_join(df: DataFrame, keys: DataFrame, n_keys: int) -> DataFrame:
    """Return the rows of `df` that match `keys`, plus some false positives.

    `df` must contain the columns of `keys`, with the same types, and is not shuffled. `n_keys` is
    the estimated number of distinct keys; a poor estimate only affects the false positive rate.
    """
    return _bloom_join(df, keys, n_keys, "semi")


def bloom_anti_join(df: DataFrame, keys: DataFrame, n_keys: int) -> DataFrame:
    """Return exactly the rows of `df` that `bloom_semi_join` drops given the same arguments."""
    return _bloom_join(df, keys, n_keys, "anti")


def _bloom_join(df: DataFrame, keys: DataFrame, n_keys: int, how: str) -> DataFrame:
    n_blocks = min(ceil(max(n_keys, 1) / KEYS_PER_BLOCK), MAX_BLOCKS)
    if n_keys > _SATURATION_THRESHOLD * n_blocks:
        return df if how == "semi" else df.limit(0)
    key_hash = xxhash64(*keys.columns)
    block_index = pmod(xxhash64(key_hash), lit(n_blocks))
    bit_positions = {
        word: shiftright(key_hash, 6 * i).bitwiseAND(63)
        for i, word in enumerate(_WORD_COLUMNS)
    }
    blocks = keys.groupBy(block_index.alias("_block")).agg(
        *(
            bit_or(_bit_mask(position)).alias(word)
            for word, position in bit_positions.items()
        )
    )
    bit_checks = [
        bit_get(word, position.cast("int")) == 1
        for word, position in bit_positions.items()
    ]
    return df.join(
        broadcast(blocks), reduce(and_, bit_checks, block_index == col("_block")), how
    )


def _bit_mask(position: Column) -> Column:
    return call_function("shiftleft", lit(1).cast("long"), position.cast("int"))
