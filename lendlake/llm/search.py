"""Ranked lexical search using integer BM25 over an index of K²-treaps.

The index is a table with one row per shard of a few thousand documents. Shards are built within
input partitions, so text is never shuffled and frequent terms do not become hot keys. Each shard's
treap has a row per term and a column per document, with points weighted by the term's *impact* in
that document. Queries are sent to the shards in bounded-size blocks, and only each task's top hits
are shuffled.

For a corpus of N documents and L total terms, and a term with document frequency df that occurs tf
times in a document of length n:

    weight = floor(1000 * ln((2N + 2) / (2df + 1)))
    m      = 100 - b + b * n * N div L
    impact = 10^9 * tf div (1000 * tf + k1 * m)

A document's score is the sum of weight * impact over the query's distinct terms.
"""

from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    asc_nulls_last,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    expr,
    floor,
    inline,
    length,
    lit,
    ln,
    regexp_extract_all,
    row_number,
    size,
    struct,
    translate,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lendlake.llm.arrays import sizes_to_offsets, release_unused_memory, text_slices
from lendlake.llm.corpus import sanitize_utf8
from lendlake.llm.k2_treap import LEVELS_TYPE, Treap, build_treap
from lendlake.llm.sharing import share
from lendlake.llm.tokens import Tokens
from lendlake.operators.batches import Batches
from lendlake.operators.joins import skew_join, union_all
from lendlake.operators.ordering import with_running_totals
from lendlake.sources.scratch import materialize

TOP_K = 50
SHARD_BYTES = 8_000_000
QUERY_BLOCK_BYTES = 16_000_000

# Every non-alphanumeric ASCII character is a term separator.
_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_SPLIT_BYTES = 1_000_000
# Terms are spaced this many rows apart, so a cell spanning this many documents bounds a single term.
_ROW_SPACING = 32

_SHARD_SCHEMA = f"""doc_ids array<long>, terms array<binary>, frequencies array<long>, height int,
    levels {LEVELS_TYPE}"""
_HIT_SCHEMA = "query long, doc_id long, score long"


class Bm25Params(NamedTuple):
    """BM25 parameters for term frequency saturation (k1) and document length normalization (b)."""

    k1_tenths: int = 20
    b_percent: int = 50


def build_index(
    docs: DataFrame, bm25: Bm25Params = Bm25Params(), shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Build a full-text index that can be stored as Parquet and reused across searches.

    Terms are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Texts
    with no terms, including null and empty ones, are excluded from shards and counts. A very long
    text is indexed in full, which enlarges its shard. Each row is a document, including duplicates
    and rows with null ids. Other columns are ignored, and empty input yields an empty index.
    """
    texts = docs.select(col("doc_id").cast("long"), sanitize_utf8().alias("text"))
    lengths = texts.select("text").mapInArrow(_document_lengths, "n long")
    n_docs, n_terms = lengths.agg(count_if(col("n") > 0), F.sum("n")).first()
    schema = to_arrow_schema(StructType.fromDDL(_SHARD_SCHEMA))

    def index_texts(batches: Batches) -> Batches:
        for batch in batches:
            for chunk in text_slices(batch["text"], shard_bytes):
                if shard := _build_shard(
                    batch[chunk].sort_by("doc_id"), bm25, n_docs, n_terms
                ):
                    yield pa.record_batch(shard, schema)
                release_unused_memory()

    return texts.mapInArrow(index_texts, _SHARD_SCHEMA)


def search_index(
    index: DataFrame,
    items: DataFrame,
    k: int = TOP_K,
    block_bytes: int = QUERY_BLOCK_BYTES,
) -> DataFrame:
    """Return each item's top `k` documents with a positive score: `item_id, rank, doc_id, score`.

    Ties are broken by `doc_id`, nulls last, and duplicate documents are ranked separately. Rows
    with the same `item_id`, including null, are merged into one query with all their terms. Items
    with no indexed terms, such as null or empty ones, produce no rows. Long items are not
    truncated. Other columns are ignored.

    The index is scanned once for document frequencies and once per `block_bytes` of query terms,
    so it should be materialized.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries = _weighted_queries(index, items, block_bytes)
    blocks = [block for (block,) in queries.select("block").distinct().collect()] or [0]
    hits = union_all(
        _search_block(index, queries.where(col("block") == n), k) for n in blocks
    )
    return hits.join(queries, "query").select("item_id", "rank", "doc_id", "score")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = TOP_K) -> DataFrame:
    """Build a temporary index of `docs` and query it with `search_index`."""
    return search_index(materialize(build_index(docs)), items, k)


def _extract_terms(text: Column) -> Column:
    lowercased = translate(text, ascii_uppercase, ascii_lowercase)
    return regexp_extract_all(lowercased, lit(_TERM_PATTERN), 0).cast("array<binary>")


def _tokenize_in_chunks(texts: pa.Array) -> Iterator[Tokens]:
    """Tokenize texts in chunks to bound the size of intermediate arrays."""
    for chunk in text_slices(texts, _SPLIT_BYTES):
        yield Tokens.of(pc.ascii_lower(texts[chunk]), _SEPARATORS)


def _document_lengths(batches: Batches) -> Batches:
    for batch in batches:
        yield from (
            pa.record_batch({"n": tokens.counts})
            for tokens in _tokenize_in_chunks(batch["text"])
        )


def _count_terms(
    texts: pa.Array,
) -> tuple[pa.DictionaryArray, np.ndarray, np.ndarray, np.ndarray]:
    """Return each posting's term, column and term frequency, and each text's token count.

    Texts with no terms are not assigned a column.
    """
    terms, chunk_stats, n_columns = [], [], 0
    for tokens in _tokenize_in_chunks(texts):
        vocab, term_ids = tokens.encode()
        lengths = tokens.counts[tokens.counts > 0]
        columns = np.repeat(np.arange(n_columns, n_columns + len(lengths)), lengths)
        postings, term_freqs = np.unique(
            term_ids.astype(np.int64) << 32 | columns, return_counts=True
        )
        terms.append(
            pa.DictionaryArray.from_arrays((postings >> 32).astype(np.int32), vocab)
        )
        chunk_stats.append((postings.astype(np.int32), term_freqs, tokens.counts))
        n_columns += len(lengths)
    unified = pa.chunked_array(terms).unify_dictionaries().combine_chunks()
    return unified, *map(np.concatenate, zip(*chunk_stats))


def _build_shard(
    docs: pa.RecordBatch, bm25: Bm25Params, n_docs: int, n_terms: int
) -> dict | None:
    """Build the columns of one index row, or return None if the documents contain no terms."""
    encoded, columns, term_freqs, token_counts = _count_terms(docs["text"])
    if not len(encoded):
        return None
    vocab = encoded.dictionary
    term_ids = encoded.indices.to_numpy()
    lengths = token_counts[token_counts > 0]

    b = bm25.b_percent
    norms = np.array([100 - b + b * n * n_docs // n_terms for n in lengths.tolist()])
    impacts = (
        10**9 * term_freqs // (1000 * term_freqs + bm25.k1_tenths * norms[columns])
    )

    # Sort by document frequency so that rare terms are adjacent and their cells stay sparse.
    doc_freqs = np.bincount(term_ids)
    order = np.argsort(-doc_freqs, kind="stable")
    rows = np.empty_like(order)
    rows[order] = np.arange(len(order)) * _ROW_SPACING
    height, levels = build_treap(rows[term_ids], columns, impacts)
    arrays = {
        "doc_ids": docs["doc_id"].filter(token_counts > 0),
        "terms": vocab.take(order),
        "frequencies": doc_freqs[order],
    }
    arrays = {
        name: pa.ListArray.from_arrays([0, len(values)], values)
        for name, values in arrays.items()
    }
    return {**arrays, "height": [height], "levels": [levels]}


def _weighted_queries(
    index: DataFrame, items: DataFrame, block_bytes: int
) -> DataFrame:
    """Return a `query` id, the positively weighted `terms` and a `block` for each `item_id`.

    A block can exceed `block_bytes` by at most one item.
    """
    query_terms = items.select(
        "item_id", explode(_extract_terms(sanitize_utf8())).alias("term")
    )
    query_terms = materialize(query_terms.distinct())
    (n_docs,) = index.agg(F.sum(size("doc_ids"))).first()
    idf = floor(
        1000 * ln(lit(2.0 * (n_docs or 0) + 2) / (2 * F.sum("frequencies") + 1))
    )
    weights = (
        index.select(inline(arrays_zip(col("terms").alias("term"), "frequencies")))
        .join(query_terms.select("term").distinct(), "term", "semi")
        .groupBy("term")
        .agg(idf.alias("weight"))
        .where(col("weight") > 0)
    )
    queries = (
        skew_join(query_terms, weights, "term")
        .groupBy("item_id")
        .agg(
            collect_list(struct("term", "weight")).alias("terms"),
            F.sum(length("term") + 12).alias("bytes"),
        )
    )
    totals = {"query": lit(1), "end": col("bytes")}
    numbered = with_running_totals(queries, ["item_id"], totals)
    return materialize(
        numbered.withColumn("block", expr(f"(end - bytes) div {block_bytes:d}"))
    )


def _search_block(index: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Return the top `k` ranked hits for each query in one block."""
    shared_queries = share(
        index.sparkSession, queries.select("query", "terms").toArrow()
    )

    def search_shards(batches: Batches) -> Batches:
        searcher = _Searcher(shared_queries.value, k)
        for batch in batches:
            for shard in batch.to_struct_array():
                yield from searcher.hits_in(shard)
                release_unused_memory()

    candidates = index.drop("frequencies").mapInArrow(search_shards, _HIT_SCHEMA)
    rank_window = Window.partitionBy("query").orderBy(
        desc("score"), asc_nulls_last("doc_id")
    )
    ranked = candidates.withColumn("rank", row_number().over(rank_window))
    hits = materialize(ranked.where(col("rank") <= k))
    shared_queries.destroy()
    return hits


class _Searcher:
    """Per-task searcher that tracks each query's top-k scores to prune hits in later shards."""

    def __init__(self, queries: pa.Table, k: int):
        term_lists = queries["terms"].combine_chunks()
        self.k = k
        self.numbers = queries["query"].to_numpy()
        self.edges = sizes_to_offsets(term_lists.value_lengths().to_numpy())
        self.terms, weights = term_lists.flatten().flatten()
        self.weights = weights.to_numpy()
        self.best = [np.empty(0, np.int64)] * len(queries)

    def hits_in(self, shard: pa.StructScalar) -> Iterator[pa.RecordBatch]:
        treap = Treap(shard["height"].as_py(), shard["levels"].as_py())
        term_ids = (
            pc.index_in(self.terms, shard["terms"].values).fill_null(-1).to_numpy()
        )
        rows = term_ids.astype(np.int64) * _ROW_SPACING
        hits = []
        for i, top_scores in enumerate(self.best):
            matched = self.edges[i] + np.flatnonzero(
                rows[self.edges[i] : self.edges[i + 1]] >= 0
            )
            columns, scores = treap.best_columns(
                rows[matched], self.weights[matched], self.k, top_scores
            )
            self.best[i] = np.sort(np.concatenate([top_scores, scores]))[-self.k :]
            hits.append((np.full(len(columns), self.numbers[i]), columns, scores))
        if hits:
            query_ids, columns, scores = map(np.concatenate, zip(*hits))
            doc_ids = shard["doc_ids"].values.take(columns)
            yield pa.record_batch(
                {"query": query_ids, "doc_id": doc_ids, "score": scores}
            )
