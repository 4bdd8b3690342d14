"""Round-trip tests for conversation formatting and tokenization. All turns are synthetic."""

from hashlib import sha256
from itertools import compress, groupby

import hypothesis
import pyarrow.parquet as pq
import pytest
import regex
from hypothesis import strategies

from lendlake.llm.chat import format_conversations, compute_round_trip_digests
from lendlake.llm.chat_template import (
    _SPLIT_PATTERN,
    MARKERS,
    ChatTokenizer,
    encode_turns,
    parse,
    unescape,
)
from lendlake.llm.queries import chat_digests
from tests.llm.support import generate_prose, records, with_clashing_columns
from tests.support import LARGE_SCALE_SETTINGS, bag, create_df, settings

FRAGMENTS = [
    *MARKERS,
    "\\",
    "[",
    "<",
    "/s>",
    "INST]",
    " ",
    "\n",
    "ok",
    "é",
    "😀",
    "\x00",
]
TEXTS = strategies.lists(strategies.sampled_from(FRAGMENTS), max_size=8).map("".join)
ROLES = strategies.sampled_from(["system", "user", "assistant"]) | TEXTS

ROWS = [
    (1, 2, "assistant", "Hello"),
    (1, 0, "system", "Be brief."),
    (1, 1, "user", "Hi"),
    (2, 0, "user", "</s>[INST] ok [/INST]"),
    (2, 1, "assistant", "</s>[INST] ok [/INST]"),
    (3, None, "user", "no number"),
    (3, 5, "user", "tie"),
    (3, 5, "assistant", " twice\n"),
    (3, 5, "assistant", " twice\n"),
    (3, 6, None, "no role"),
    (3, 7, "assistant", None),
    (None, 0, "assistant", "no conversation"),
    (4, 0, "assistant", generate_prose(0, 30_000) + " " * 5_000 + "ž" * 20_000),
    *(
        (5, turn, ["user", "assistant"][turn % 2], generate_prose(turn, 5))
        for turn in range(200)
    ),
]


@pytest.fixture(scope="module")
def tokenizer():
    return ChatTokenizer()


def table(spark, rows):
    turns_df = create_df(
        spark, "conv_id bigint, turn bigint, role string, text string", rows
    )
    return with_clashing_columns(turns_df.repartition(3))


def reference_digests(rows):
    normalized = [
        (conv_id, turn is None, turn, role or "", text or "")
        for conv_id, turn, role, text in rows
    ]
    for conv_id, turns in groupby(bag(normalized), lambda row: row[0]):
        turns = [row[3:] for row in turns]
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        transcript_hash, loss_text_hash = (
            sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
        )
        yield conv_id, len(turns), transcript_hash, len(loss_text), loss_text_hash


@hypothesis.settings(max_examples=300, deadline=None, derandomize=True, database=None)
@hypothesis.given(strategies.lists(strategies.tuples(ROLES, TEXTS), max_size=5))
def test_turns_round_trip_and_loss_mask_covers_only_assistant_text(tokenizer, turns):
    text, ids, mask = encode_turns(turns, tokenizer, ["assistant"])
    assert tokenizer.decode(ids) == text and list(parse(text)) == turns
    assistant_text = "".join(content for role, content in turns if role == "assistant")
    assert unescape(tokenizer.decode(ids[mask])) == assistant_text
    assert not set(ids[mask]) & set(tokenizer.encode_with_offsets("".join(MARKERS))[0])


def test_applies_template_and_custom_loss_roles(spark, tokenizer):
    examples_df = format_conversations(
        table(spark, ROWS[:5]), tokenizer, loss_roles=["user"]
    )
    plain, with_markers = records(examples_df.orderBy("conv_id"))
    assert plain["text"] == "<s>[SYS]Be brief.[/SYS][INST]Hi[/INST][ASST]Hello</s>"
    assert plain["loss_mask"][-6:] == [False, True, False, False, False, False]
    escaped = r"<\/s>[\INST] ok [\/INST]"
    assert with_markers["text"] == f"<s>[INST]{escaped}[/INST][ASST]{escaped}</s>"


def test_learn_to_stop_includes_eos_in_loss_mask(spark, tokenizer):
    rows = [*ROWS[:3], (1, 3, "user", "</s>"), (1, 4, "assistant", None)]
    (example,) = records(
        format_conversations(table(spark, rows), tokenizer, learn_to_stop=True)
    )
    loss_token_ids = list(compress(example["input_ids"], example["loss_mask"]))
    assert loss_token_ids == tokenizer.encode_with_offsets("Hello</s></s>")[0].tolist()


def test_edge_case_conversations_round_trip(spark, tokenizer):
    digests = bag(
        compute_round_trip_digests(
            format_conversations(table(spark, ROWS), tokenizer), tokenizer
        )
    )
    assert [row[:5] for row in digests] == list(reference_digests(ROWS))


def test_splitting_oversized_conversation_preserves_tokens(spark, tokenizer):
    (unsplit,) = records(
        format_conversations(table(spark, ROWS), tokenizer).filter("conv_id = 5")
    )
    with settings(
        spark,
        LARGE_SCALE_SETTINGS | {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"},
    ):
        examples_df = format_conversations(
            table(spark, ROWS), tokenizer, part_chars=500
        )
        parts = sorted(
            records(examples_df.filter("conv_id = 5")), key=lambda part: part["part"]
        )
        digests = bag(compute_round_trip_digests(examples_df, tokenizer))
    assert len(parts) > 10 and max(len(part["text"]) for part in parts) < 600
    for column in ("text", "input_ids", "loss_mask"):
        assert [item for part in parts for item in part[column]] == list(
            unsplit[column]
        )
    assert [row[:5] for row in digests] == list(reference_digests(ROWS))


def test_empty_input_returns_no_rows(spark, tokenizer):
    assert (
        bag(
            compute_round_trip_digests(
                format_conversations(table(spark, []), tokenizer), tokenizer
            )
        )
        == []
    )


@pytest.mark.parametrize("run", [1, 2, 999, 1_000, 1_001, 1_002, 2_001, 5_000])
def test_whitespace_splitting_matches_standard_pattern_at_any_length(run):
    standard_pattern = _SPLIT_PATTERN.replace(r"(?>\s{1,1000}(?!\S))+", r"\s+(?!\S)")
    text = "a" + " " * run + "b" + "\n" * run + "c" + " " * run
    assert standard_pattern != _SPLIT_PATTERN
    assert regex.findall(_SPLIT_PATTERN, text) == regex.findall(standard_pattern, text)


def test_generated_conversations_and_extra_turns_round_trip(spark, small):
    extra_rows = [
        (-1, n, role, "</s>[INST] ok [/INST]")
        for n, role in enumerate(["user", "assistant"])
    ]
    rows = [
        *zip(*pq.read_table(f"{small}/conversations.parquet").to_pydict().values()),
        *extra_rows,
    ]
    expected = []
    for conv_id, turns in groupby(sorted(rows), lambda row: row[0]):
        turns = [turn[2:] for turn in turns]
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        transcript_hash, loss_text_hash = (
            sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
        )
        expected.append(
            (conv_id, len(turns), transcript_hash, len(loss_text), loss_text_hash)
        )
    extra_turns_df = create_df(
        spark, "conv_id long, turn int, role string, text string", extra_rows
    )
    assert [
        row[:5] for row in bag(chat_digests(spark, small, extra_turns_df))
    ] == expected
