"""Tests for treaps against dense matrices, and for rankings against brute-force BM25 scoring."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from lendlake.llm.k2_treap import Treap, build_treap
from lendlake.llm.queries import benchmark_search_hits
from lendlake.llm.search import Bm25Params, build_index, rank_documents, search_index
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    lower_ascii,
    generate_prose,
    run_reference_sql,
    with_clashing_columns,
)
from tests.support import bag, create_df

NO_COMPETITORS = np.empty(0, np.int64)


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower_ascii(text))


def reference_ranking(rows, queries, k, k1=20, b=50):
    docs = [(doc_id, Counter(terms(text))) for doc_id, text in rows if terms(text)]
    n_terms = sum(counts.total() for _, counts in docs)
    doc_freq = Counter(term for _, counts in docs for term in counts)
    terms_by_item = defaultdict(set)
    for item_id, text in queries:
        terms_by_item[item_id].update(terms(text))

    def score(counts, query):
        length_norm = 100 - b + b * counts.total() * len(docs) // n_terms
        return sum(
            math.floor(1000 * math.log((2 * len(docs) + 2) / (2 * doc_freq[term] + 1)))
            * (10**9 * counts[term] // (1000 * counts[term] + k1 * length_norm))
            for term in query & counts.keys()
        )

    for item_id, query in terms_by_item.items():
        scored = [(doc_id, score(counts, query)) for doc_id, counts in docs]
        scored.sort(key=lambda hit: (-hit[1], hit[0] is None, hit[0] or 0))
        yield from (
            (item_id, rank, *hit)
            for rank, hit in enumerate(scored[:k], 1)
            if hit[1] > 0
        )


def items(spark, rows):
    return with_clashing_columns(create_df(spark, "item_id bigint, text string", rows))


def make_treap(matrix):
    rows, columns = np.nonzero(matrix)
    return Treap(*build_treap(rows, columns, matrix[rows, columns]))


@pytest.mark.parametrize("shape", [(1, 1), (1, 70), (70, 1), (33, 900), (500, 40)])
def test_treap_round_trips_matrix_and_finds_top_k_columns(shape):
    rng = np.random.default_rng(0)
    matrix = rng.integers(1, 5, shape) * (rng.random(shape) < 0.2)
    matrix[-1, -1] = 1_000_000
    treap = make_treap(matrix)
    restored = np.zeros_like(matrix)
    restored[treap.rows[1:], treap.columns[1:]] = treap.weights[1:]
    assert (restored == matrix).all() and len(treap.weights) == np.count_nonzero(
        matrix
    ) + 1
    assert (treap.weights[treap.children].reshape(-1, 4).T <= treap.weights).all()
    for k in (1, 3, 50, 2_000):
        rows = rng.permutation(shape[0])[:6]
        factors = rng.integers(1, 4, len(rows))
        scores = factors @ matrix[rows]
        expected = [n for n in np.argsort(-scores, kind="stable")[:k] if scores[n]]
        columns, top_scores = treap.best_columns(rows, factors, k, NO_COMPETITORS)
        assert (columns.tolist(), top_scores.tolist()) == (
            expected,
            scores[expected].tolist(),
        )


def test_prunes_ranges_that_cannot_reach_top_k(monkeypatch):
    matrix = np.ones((4, 50_000), np.int64)
    matrix[:, 31_337] = 100
    visit_counts, original_visit = [], Treap._visit
    monkeypatch.setattr(
        Treap,
        "_visit",
        lambda *args: visit_counts.append(len(args[1])) or original_visit(*args),
    )
    columns, _ = make_treap(matrix).best_columns(
        np.arange(4), np.ones(4, np.int64), 1, NO_COMPETITORS
    )
    assert columns.tolist() == [31_337] and sum(visit_counts) < 100


def test_ranking_matches_reference_on_edge_cases_and_ties(spark):
    rows = [
        *EDGE_CASE_ROWS,
        *((n, generate_prose(905, 70)) for n in range(20)),
        (None, generate_prose(905, 70)),
        (7, "?!"),
    ]
    queries = [
        (1, generate_prose(905, 9)),
        (2, "école ÉCOLE aB-c"),
        (2, "ž" * 100_000),
        (3, None),
        (4, ""),
    ]
    queries += [
        (None, generate_prose(908, 30)),
        (5, "unheard"),
        (6, generate_prose(10_400, 9_000)),
        (1, generate_prose(905, 9)),
    ]
    result_df = rank_documents(documents(spark, rows), items(spark, queries), k=23)
    assert result_df.dtypes[1:] == [
        ("rank", "int"),
        ("doc_id", "bigint"),
        ("score", "bigint"),
    ]
    assert bag(result_df) == bag(reference_ranking(rows, queries, k=23))


def test_searches_stored_multi_shard_index_in_blocks(spark, target):
    rng = random.Random(0)
    rows = [
        (n, generate_prose(n % 170, rng.choice([5, 40, 90])))
        for n in rng.sample(range(999), 400)
    ]
    queries = [(n, generate_prose(n * 7, 12)) for n in range(12)]
    index_df = build_index(
        documents(spark, rows), Bm25Params(12, 75), shard_bytes=4_000
    )
    assert index_df.count() > 20
    index_df.write.parquet(target)
    result_df = search_index(
        spark.read.parquet(target), items(spark, queries), k=5, block_bytes=900
    )
    assert bag(result_df) == bag(reference_ranking(rows, queries, k=5, k1=12, b=75))


@pytest.mark.parametrize(
    "rows, asked", [([], [(1, "a")]), ([(1, "a")], []), ([(1, "")], [(1, "")])]
)
def test_handles_empty_input(spark, rows, asked):
    assert bag(rank_documents(documents(spark, rows), items(spark, asked))) == []


def test_query_matches_reference_sql(spark, small):
    tables = {
        name: pq.read_table(f"{small}/{name}.parquet")
        for name in ("documents", "benchmark")
    }
    expected = run_reference_sql(benchmark_search_hits, **tables)
    assert bag(benchmark_search_hits(spark, small)) == bag(expected)
