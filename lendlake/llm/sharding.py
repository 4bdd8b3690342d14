"""Assign documents to shards using Maglev consistent hashing.

Each shard has its own preference order over the slots of a prime-sized lookup table, and shards
claim their preferred free slot round-robin. Slot counts differ by at most one, and adding or
removing a shard moves few documents between the others. See Eisenbud et al., "Maglev: A Fast and
Reliable Software Network Load Balancer" (2016).
"""

from collections.abc import Collection, Iterator
from hashlib import sha256
from itertools import cycle, islice
from math import isqrt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    from_json,
    least,
    lit,
    nullif,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from lendlake.llm.corpus import or_empty
from lendlake.operators.joins import REPEATS_PER_CHUNK

DEFAULT_SHARDS = range(256)
DEFAULT_SLOTS = 65_537
# Hard limit on the table size, because the table is broadcast.
MAX_SLOTS = 5_000_000


def build_slot_table(
    shards: Collection[int], n_slots: int = DEFAULT_SLOTS
) -> list[int]:
    """Return the shard for each slot. With 100 or more slots per shard, imbalance is within 1%."""
    shards = sorted(set(shards))
    if not 1 <= len(shards) <= n_slots <= MAX_SLOTS:
        raise ValueError(f"need 1 <= shards <= n_slots <= {MAX_SLOTS}")
    if n_slots < 2 or any(
        n_slots % factor == 0 for factor in range(2, isqrt(n_slots) + 1)
    ):
        raise ValueError(f"n_slots must be prime, not {n_slots}")
    slot_to_shard: dict[int, int] = {}
    round_robin = cycle(
        [(shard, _slot_preferences(shard, n_slots)) for shard in shards]
    )
    for shard, preferences in islice(round_robin, n_slots):
        slot_to_shard[
            next(slot for slot in preferences if slot not in slot_to_shard)
        ] = shard
    return [slot_to_shard[slot] for slot in range(n_slots)]


def assign_shards(
    docs: DataFrame,
    shards: Collection[int] = DEFAULT_SHARDS,
    n_slots: int = DEFAULT_SLOTS,
    scatter_repeats: bool = False,
) -> DataFrame:
    """Add `slot` and `shard` columns, replacing any existing columns with those names.

    The slot is a hash of `doc_id`, so rows with the same id are co-located whatever their text,
    even if it is null or very long. Rows with a null id are hashed by text. Empty input gives empty
    output. There is no shuffle unless `scatter_repeats` is set, which numbers duplicate rows (such
    as a document's epochs in a data mix) and assigns each copy independently.
    """
    df = docs.drop("slot", "shard").select(struct("*").alias("row"))
    df = _number_duplicates(df) if scatter_repeats else df.withColumn("repeat", lit(0))
    # Nulls do not affect the hash, so the first copy gets the same slot as a non-duplicated row.
    salt = nullif("repeat", lit(0))
    text_hash = when(col("row.doc_id").isNull(), xxhash64(or_empty("row.text"), salt))
    slot = pmod(text_hash.otherwise(xxhash64("row.doc_id", salt)), lit(n_slots))
    df = df.select("row.*", slot.cast("int").alias("slot"))
    slots_df = _slot_table_to_df(docs.sparkSession, build_slot_table(shards, n_slots))
    return df.join(broadcast(slots_df), df["slot"] == slots_df["slot"]).drop(
        slots_df["slot"]
    )


def repartition_by_shard(
    docs: DataFrame,
    shards: Collection[int] = DEFAULT_SHARDS,
    n_slots: int = DEFAULT_SLOTS,
    scatter_repeats: bool = False,
) -> DataFrame:
    """Apply `assign_shards` and repartition by shard. A large shard spans multiple tasks."""
    sharded_df = assign_shards(docs, shards, n_slots, scatter_repeats)
    return sharded_df.hint("rebalance", "shard").sortWithinPartitions("shard", "slot")


def write_shards(
    docs: DataFrame,
    output_dir: str,
    shards: Collection[int] = DEFAULT_SHARDS,
    n_slots: int = DEFAULT_SLOTS,
) -> DataFrame:
    """Write Parquet partitioned by `shard` to a new `output_dir` and return `n_docs` per shard."""
    partitioned_df = repartition_by_shard(docs, shards, n_slots)
    partitioned_df.write.parquet(output_dir, mode="errorifexists", partitionBy="shard")
    written_df = docs.sparkSession.read.schema(partitioned_df.schema).parquet(
        output_dir
    )
    return written_df.groupBy("shard").agg(count("*").alias("n_docs"))


def _number_duplicates(df: DataFrame) -> DataFrame:
    """Number duplicates from 0 in `repeat`. They are shuffled as one row and exploded in chunks."""
    last, first = col("count") - 1, col("first")
    chunk_starts = explode(sequence(lit(0), last, lit(REPEATS_PER_CHUNK)))
    repeats = explode(sequence(first, least(first + (REPEATS_PER_CHUNK - 1), last)))
    return (
        df.groupBy("row")
        .count()
        .withColumn("first", chunk_starts)
        .withColumn("repeat", repeats)
    )


def _slot_preferences(shard: int, n_slots: int) -> Iterator[int]:
    """Return all slots in preference order. `n_slots` is prime, so any stride visits each once."""
    digest = int(sha256(f"shard-{shard}".encode()).hexdigest(), 16)
    offset = digest % n_slots
    stride = digest // n_slots % (n_slots - 1) + 1
    return ((offset + step * stride) % n_slots for step in range(n_slots))


def _slot_table_to_df(spark: SparkSession, slot_table: list[int]) -> DataFrame:
    """Build the slot DataFrame from a single literal to avoid starting Python workers."""
    literal = from_json(lit(str(slot_table)), "array<int>")
    return spark.range(0, 1, 1, 1).select(posexplode(literal).alias("slot", "shard"))
