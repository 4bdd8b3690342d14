"""Tests that a mix meets its word-count targets and that usage, documents and blocks agree."""

from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64

from lendlake.llm.arrays import mix_hash64
from lendlake.llm.corpus import document_key
from lendlake.llm.mixing import (
    Mix,
    MixSettings,
    allocate_capped_targets,
    cyclic_weights,
    permute,
)
from lendlake.llm.queries import source_mix
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_extra_columns_kept,
    documents,
    records,
    words,
)
from tests.support import LARGE_SCALE_SETTINGS, bag, settings

SMALL_BLOCKS = MixSettings(block_words=16, blocks_per_shard=4)
WEIGHTS = {"hot": 1, "tiny": 9, "even": 2, None: 1, "blank": 5, "absent": 5}
SOURCES = ["hot"] * 60 + ["even"] * 20 + [None] * 15 + ["unweighted"] * 4 + ["tiny"]
# Each word encodes its document ID and position so it can be traced through the mix.
ROWS = [
    (
        n,
        " " + "".join(f"{n}:{pos}" + " \n\t"[pos % 3] for pos in range(1 + n * 7 % 50)),
        source,
    )
    for n, source in enumerate(SOURCES)
] + [(100, "", "blank")]


@pytest.fixture(scope="module")
def mix(spark):
    return Mix(documents(spark, ROWS), WEIGHTS, SMALL_BLOCKS)


def get_usage_by_document(mix):
    return +Counter(dict(bag(mix.usage().select("doc_id", "taken"))))


def test_redistributes_excess_until_no_target_exceeds_its_cap():
    assert allocate_capped_targets([1, 2, 3], [900, 900, 900], 600) == [100, 200, 300]
    assert allocate_capped_targets([1, 2, 3], [900, 300, 30], 600) == [270, 300, 30]
    assert allocate_capped_targets([1, 2, 0], [9, 9, 9], 10) == [
        Fraction(10, 3),
        Fraction(20, 3),
        0,
    ]
    assert allocate_capped_targets([1, 1], [5, 0], 100) == [5, 0]


@pytest.mark.parametrize("size", [0, 1, 2, 3, 16, 17, 1000])
def test_permutations_are_one_to_one(size):
    indexes = np.arange(size + 1)
    sizes = np.full(size + 1, size)
    first, second = (
        permute(indexes, sizes, np.full(size + 1, key, np.uint64)) for key in (1, 2)
    )
    assert sorted(first) == sorted(second) == indexes.tolist() and first[-1] == size
    assert size < 16 or (first != second).mean() > 0.6


def test_each_source_meets_its_target(mix):
    total_words = sum(len(words(row[1])) for row in ROWS)
    tiny_words = len(words(ROWS[99][1]))
    unit_target = (total_words - 3 * tiny_words) / 4
    targets = {
        "hot": unit_target,
        "even": 2 * unit_target,
        None: unit_target,
        "tiny": 3 * tiny_words,
    }
    targets |= {"blank": 0, "unweighted": 0}
    totals_df = mix.usage().groupBy("source", "target").agg(F.sum("taken"))
    assert bag(totals_df) == bag(
        (source, target, round(target)) for source, target in targets.items()
    )


def test_documents_contain_exactly_the_sampled_words(mix):
    rows = records(mix.documents())
    counts = Counter(word for row in rows for word in words(row["text"]))
    assert max(counts.values()) == 3
    assert Counter(
        int(word.split(":")[0]) for word in counts.elements()
    ) == get_usage_by_document(mix)
    assert all(row["text"] in ROWS[row["doc_id"]][1] for row in rows)
    assert all(row["n_chars"] == len(row["text"]) for row in rows)
    assert [row["text"] for row in rows if row["source"] == "tiny"] == [ROWS[99][1]] * 3
    assert_extra_columns_kept(mix.documents())


def test_blocks_form_balanced_shards_with_multiple_sources(mix):
    blocks = records(mix.blocks())
    words_per_doc = Counter()
    for block in blocks:
        words_per_doc.update(
            dict(zip(block["doc_ids"], (len(words(text)) for text in block["texts"])))
        )
    assert words_per_doc == get_usage_by_document(mix)
    lengths = [len(words(" ".join(block["texts"]))) for block in blocks]
    assert max(lengths) == 16 and sum(length < 16 for length in lengths) <= 3 * 4
    shard_sizes = Counter(block["shard"] for block in blocks)
    assert sorted(shard_sizes) == list(range(len(shard_sizes))) and set(
        shard_sizes.values()
    ) <= {3, 4, 5}
    assert len({(block["shard"], block["slot"]) for block in blocks}) == len(blocks)
    assert len({(block["shard"], block["source"]) for block in blocks}) > 2 * len(
        shard_sizes
    )


def test_partitioning_does_not_change_the_mix(spark, mix):
    with settings(spark, LARGE_SCALE_SETTINGS):
        repartitioned_mix = Mix(
            documents(spark, ROWS[::-1]).repartition(5), WEIGHTS, SMALL_BLOCKS
        )
        assert bag(repartitioned_mix.usage()) == bag(mix.usage())


def test_single_source_of_edge_case_rows_is_sampled_once(spark):
    mix = Mix(documents(spark, EDGE_CASE_ROWS), cyclic_weights)
    expected_usage = [
        (doc_id, len(words(text)), len(words(text))) for doc_id, text in EDGE_CASE_ROWS
    ]
    assert bag(mix.usage().select("doc_id", "size", "taken")) == bag(expected_usage)
    non_blank_rows = [row for row in EDGE_CASE_ROWS if words(row[1])]
    assert bag(mix.documents().select("doc_id", "text")) == bag(non_blank_rows)


def reference_targets(weights, sizes):
    """Cap each source at three epochs, redistributing the excess until none exceeds its cap."""
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        unit_target = Fraction(
            sum(sizes.values()) - sum(capped.values()), sum(uncapped.values())
        )
        over_cap = {
            s: 3 * sizes[s]
            for s, weight in uncapped.items()
            if unit_target * weight > 3 * sizes[s]
        }
        if not over_cap:
            return capped | {
                source: unit_target * weight for source, weight in uncapped.items()
            }
        capped |= over_cap


def test_usage_matches_list_based_reference(spark):
    rows = [row for row in ROWS if row[2] in ("even", "hot", "tiny")]
    docs_df = documents(spark, rows)
    block_size = SMALL_BLOCKS.block_words
    sort_keys = dict(
        bag(docs_df.select("doc_id", xxhash64(document_key("source"), lit(0))))
    )
    streams = {"even": [], "hot": [], "tiny": []}
    for doc_id, text, source in sorted(rows, key=lambda row: sort_keys[row[0]]):
        streams[source] += [doc_id] * len(words(text))
    sizes = {source: len(stream) for source, stream in streams.items()}
    targets = reference_targets({"even": 1, "hot": 2, "tiny": 3}, sizes)
    words_per_doc = Counter()
    for source_index, (source, stream) in enumerate(streams.items()):
        blocks = [stream[i : i + block_size] for i in range(0, len(stream), block_size)]
        sampled = []
        keys = mix_hash64(mix_hash64(np.full(len(blocks), source_index + 1, np.uint64)))
        for epoch in range(3):
            n_full_blocks = np.full(len(blocks), len(stream) // block_size)
            for block in permute(
                np.arange(len(blocks)), n_full_blocks, mix_hash64(keys + epoch)
            ):
                sampled += blocks[block]
        words_per_doc.update(sampled[: round(targets[source])])
    usage_df = (
        Mix(docs_df, cyclic_weights, SMALL_BLOCKS)
        .usage()
        .select("doc_id", "target", "taken")
    )
    assert bag(usage_df) == bag(
        (n, float(targets[source]), words_per_doc[n]) for n, _, source in rows
    )


def test_handles_empty_input(spark):
    mix = Mix(documents(spark, []), cyclic_weights)
    assert bag(mix.usage()) == bag(mix.documents()) == bag(mix.blocks()) == []


def test_generated_sources_get_cyclic_weights_in_code_point_order(spark, small):
    usage_df = source_mix(spark, small)
    totals = bag(
        usage_df.groupBy("source", "source_size", "target").agg(F.sum("taken"))
    )
    weights = [1 + n % 3 for n in range(len(totals))]
    sizes = [size for _, size, _, _ in totals]
    expected = allocate_capped_targets(
        weights, [3 * size for size in sizes], sum(sizes)
    )
    assert [row[2:] for row in totals] == [
        (float(target), round(target)) for target in expected
    ]
    assert usage_df.filter(col("taken") > 3 * col("size")).isEmpty()
