"""Convert rows of chat turns into training examples: text, token ids and a loss mask.

Each conversation is rendered in full and tokenized once, then turn spans are intersected with token
spans (see `chat_template`). This ensures the tokens match those the model sees at inference time.
"""

from collections.abc import Collection, Iterable, Iterator
from hashlib import sha256
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    floor,
    length,
    lit,
    sort_array,
    struct,
    xxhash64,
)

from lendlake.llm.chat_template import ChatTokenizer, encode_turns, parse, unescape
from lendlake.llm.corpus import sanitize_utf8
from lendlake.llm.sharing import share
from lendlake.operators.batches import Batches
from lendlake.operators.joins import with_membership_flag
from lendlake.operators.ordering import with_running_totals
from lendlake.sources.scratch import materialize

PART_CHARS = 1_000_000

# Fixed overhead per turn, so that conversations with very many empty turns are also split.
_CHARS_PER_TURN = 16
_DIGEST_FIELDS = {
    "conv_id": "bigint",
    "n_turns": "bigint",
    "turns_sha256": "string",
    "loss_chars": "bigint",
    "loss_sha256": "string",
    "formatted_chars": "bigint",
    "n_tokens": "bigint",
    "n_loss_tokens": "bigint",
}


def format_conversations(
    turns: DataFrame,
    tokenizer: ChatTokenizer,
    loss_roles: Collection[str] = ("assistant",),
    part_chars: int = PART_CHARS,
    learn_to_stop: bool = False,
) -> DataFrame:
    """Render and tokenize conversations into training examples.

    `turns` has `conv_id`, `turn`, `role` and `text`. The result has `conv_id`, `part`, `split`,
    `text`, `input_ids` and `loss_mask`. The mask covers the text of turns in `loss_roles` and
    excludes markers, unless `learn_to_stop` adds the end marker of each of those turns.

    To bound group size per task, a conversation longer than `part_chars` is split into rows at turn
    boundaries and flagged as `split`. Concatenating them in `part` order reproduces the full text,
    ids and mask exactly. Other conversations produce one row, part 0. A turn is never split, so a
    very long turn produces an equally long row.

    A null text or role is treated as empty. Null turn numbers sort last, ties are broken by role
    and text, and duplicate rows are kept as repeated turns. Rows with a null `conv_id` form one
    conversation. Other columns are ignored, and empty input returns an empty result.
    """
    shared_tokenizer = share(turns.sparkSession, tokenizer)

    @arrow_udf("text string, input_ids array<int>, loss_mask array<boolean>")
    def encode_parts(
        roles: pa.Array, texts: pa.Array, first_part_flags: pa.Array
    ) -> pa.Array:
        parts = (
            list(zip(role.as_py(), text.as_py())) for role, text in zip(roles, texts)
        )
        examples = [
            encode_turns(
                part, shared_tokenizer.value, loss_roles, is_first_part, learn_to_stop
            )
            for part, is_first_part in zip(parts, first_part_flags.to_pylist())
        ]
        types = [pa.string(), pa.list_(pa.int32()), pa.list_(pa.bool_())]
        return pa.array(
            examples, pa.struct(zip(["text", "input_ids", "loss_mask"], types))
        )

    turn_struct = struct(
        col("turn").isNull().alias("unnumbered"),
        "turn",
        sanitize_utf8("role").alias("role"),
        sanitize_utf8().alias("text"),
    )
    packed_turns = turns.select(col("conv_id").cast("long"), turn_struct.alias("said"))
    return (
        _split_conversations(packed_turns, part_chars)
        .groupBy("conv_id", "part", "split")
        .agg(sort_array(collect_list("said")).alias("said"))
        .withColumn("example", encode_parts("said.role", "said.text", col("part") == 0))
        .select("conv_id", "part", "split", "example.*")
    )


def compute_round_trip_digests(
    examples: DataFrame, tokenizer: ChatTokenizer
) -> DataFrame:
    """Decode the token ids from `format_conversations` and compute checksums and counts.

    For each `conv_id`: `n_turns` and `turns_sha256` (over role, newline, text, newline per turn);
    `loss_chars` and `loss_sha256` of the unescaped text selected by the mask; `formatted_chars`,
    `n_tokens` and `n_loss_tokens`. The parts of a split conversation are hashed incrementally.
    """
    shared_tokenizer = share(examples.sparkSession, tokenizer)

    def digest_batches(batches: Batches) -> Batches:
        groups = groupby(_iter_example_rows(batches), itemgetter(0))
        digests = (
            (key, *_digest_conversation(parts, shared_tokenizer.value))
            for key, parts in groups
        )
        types = [
            pa.string() if dtype == "string" else pa.int64()
            for dtype in _DIGEST_FIELDS.values()
        ]
        while rows := list(islice(digests, 10_000)):
            yield pa.record_batch(
                list(map(pa.array, zip(*rows), types)), list(_DIGEST_FIELDS)
            )

    parts = (
        examples.filter("split")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    ordered = examples.filter(~col("split")).unionByName(parts)
    schema = ", ".join(map(" ".join, _DIGEST_FIELDS.items()))
    return ordered.select("conv_id", "input_ids", "loss_mask").mapInArrow(
        digest_batches, schema
    )


def _split_conversations(turns: DataFrame, part_chars: int) -> DataFrame:
    """Add `part` and `split` columns, computing running totals only for oversized conversations."""
    chars = length("said.text") + length("said.role") + _CHARS_PER_TURN
    keyed = turns.withColumn("key", xxhash64(col("conv_id").isNull(), "conv_id"))
    sizes = keyed.groupBy("key").agg(F.sum(chars).alias("chars"))
    oversized = materialize(sizes.filter(col("chars") > part_chars).select("key"))
    if oversized.isEmpty():
        return turns.withColumns({"part": lit(0).cast("long"), "split": lit(False)})
    flagged = with_membership_flag(keyed, oversized, "split")
    ranked = with_running_totals(
        flagged.filter("split"), ["said"], {"reach": chars}, "key"
    )
    parts = ranked.withColumn("part", floor((col("reach") - chars) / part_chars)).drop(
        "reach"
    )
    return parts.unionByName(flagged.filter(~col("split")).withColumn("part", lit(0)))


def _iter_example_rows(batches: Batches) -> Iterator[tuple]:
    for batch in batches:
        for conv_id, ids, mask in zip(*batch.columns):
            yield conv_id.as_py(), ids.values.to_numpy(), mask.values.to_numpy(
                zero_copy_only=False
            )


def _digest_conversation(parts: Iterable[tuple], tokenizer: ChatTokenizer) -> tuple:
    turns_hash, loss_hash = sha256(), sha256()
    n_turns = loss_chars = formatted_chars = n_tokens = n_loss_tokens = 0
    for _, ids, mask in parts:
        formatted = tokenizer.decode(ids)
        loss_text = unescape(tokenizer.decode(ids[mask]))
        for role, text in parse(formatted):
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        loss_hash.update(loss_text.encode())
        loss_chars += len(loss_text)
        formatted_chars += len(formatted)
        n_tokens += len(ids)
        n_loss_tokens += int(mask.sum())
    turns_hex = turns_hash.hexdigest()
    loss_hex = loss_hash.hexdigest()
    return (
        n_turns,
        turns_hex,
        loss_chars,
        loss_hex,
        formatted_chars,
        n_tokens,
        n_loss_tokens,
    )
