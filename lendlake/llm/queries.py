"""Queries that run each operator with production settings on the full tables in a directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    col,
    crc32,
    get,
    lit,
    lower,
    lpad,
    posexplode,
    sha2,
)

from lendlake.llm.chat import format_conversations, compute_round_trip_digests
from lendlake.llm.chat_template import ChatTokenizer
from lendlake.llm.corpus import or_empty, read_corpus_table, split_words
from lendlake.llm.decontamination import find_leaks
from lendlake.llm.html_text import extract_main_text
from lendlake.llm.language_model import LanguageModel
from lendlake.llm.licenses import scan_licenses
from lendlake.llm.line_dedup import remove_repeated_lines
from lendlake.llm.mixing import Mix, cyclic_weights
from lendlake.llm.quality import BASE_RULES, evaluate_quality
from lendlake.llm.search import rank_documents
from lendlake.llm.sharding import repartition_by_shard
from lendlake.llm.simhash import near_duplicate_groups
from lendlake.llm.substring_dedup import remove_repeated_passages
from lendlake.llm.whitening import (
    fit_whitening,
    identity_error,
    quantize,
    scaled_deviation,
    whiten,
)
from lendlake.sources.scratch import materialize


def document_licenses(spark: SparkSession, source: str) -> DataFrame:
    """Return the licenses declared in each document."""
    return scan_licenses(read_corpus_table(spark, source))


def documents_without_repeated_lines(spark: SparkSession, source: str) -> DataFrame:
    """Remove from each document any three-line sequences that occur earlier in the corpus."""
    return remove_repeated_lines(read_corpus_table(spark, source))


def benchmark_leaks(spark: SparkSession, source: str) -> DataFrame:
    """Report whether and where each document contains text from the `benchmark` table."""
    benchmark = read_corpus_table(spark, source, "benchmark")
    return find_leaks(read_corpus_table(spark, source), benchmark)


def quality_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Return quality metrics and results per document; `base_failed` flags short or repetitive ones."""
    base_rules = lit([rule.name for rule in BASE_RULES])
    evaluated = evaluate_quality(read_corpus_table(spark, source))
    evaluated = evaluated.withColumn(
        "base_failed", arrays_overlap("failed_rules", base_rules)
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    summary_cols = ["doc_id", *count_cols, "base_failed", "kept"]
    return evaluated.select(
        *summary_cols, *(name for name in evaluated.columns if name not in summary_cols)
    )


def near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(read_corpus_table(spark, source))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def sharded_documents(spark: SparkSession, source: str) -> DataFrame:
    """Assign each document a slot and shard, and repartition by shard."""
    return repartition_by_shard(read_corpus_table(spark, source))


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """Return sampled word counts per document, with the sorted sources weighted 1, 2, 3, 1, ..."""
    return Mix(read_corpus_table(spark, source), cyclic_weights).usage()


def language_model_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score every document with a model trained on 90% of the corpus; the rest is `held_out`.

    The split is based on the CRC-32 of the id. Documents with a null id are held out.
    """
    is_training = crc32(col("doc_id").cast("string")) % 10 != 0
    return LanguageModel(read_corpus_table(spark, source), is_training).scores()


def page_texts(spark: SparkSession, source: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read_corpus_table(spark, source, "pages"))


def chat_digests(
    spark: SparkSession, source: str, extra_turns: DataFrame | None = None
) -> DataFrame:
    """Return tokenization round-trip counts and digests per conversation, including `extra_turns`."""
    turns = read_corpus_table(spark, source, "conversations")
    if extra_turns is not None:
        turns = turns.unionByName(extra_turns, allowMissingColumns=True)
    tokenizer = ChatTokenizer()
    return compute_round_trip_digests(format_conversations(turns, tokenizer), tokenizer)


def whitened_embeddings(spark: SparkSession, source: str) -> DataFrame:
    """Quantize embeddings to positive integers and project them onto 32 whitened components.

    Returns one row per embedding and component. `n` is the number of vectors used to fit the model,
    `deviation` is n² times the squared distance from their mean, `explained` is the
    component's explained variance ratio, and `identity_error` is the distance between the output
    covariance and the identity matrix.
    """
    quantized = quantize(col("embedding"), steps=64, offset=1_000_000).alias(
        "embedding"
    )
    vectors = read_corpus_table(spark, source, "embeddings").select("vec_id", quantized)
    vectors = materialize(vectors)
    model = fit_whitening(vectors)
    deviation = scaled_deviation(col("embedding"), model.moments).alias("deviation")
    whitened = materialize(
        whiten(vectors, model).select("vec_id", deviation, "whitened")
    )
    variance_ratios = lit(model.explained.tolist()).cast("array<double>")
    return whitened.select("vec_id", "deviation", posexplode("whitened")).select(
        "vec_id",
        (col("pos") + 1).alias("component"),
        lit(model.moments.n).cast("long").alias("n"),
        "deviation",
        col("col").alias("whitened"),
        get(variance_ratios, "pos").alias("explained"),
        lit(identity_error(whitened)).alias("identity_error"),
    )


def passage_removal_digests(spark: SparkSession, source: str) -> DataFrame:
    """Remove 13-grams seen in earlier documents; return word counts and the remaining text's digest."""
    deduplicated = remove_repeated_passages(
        read_corpus_table(spark, source).select("doc_id", "text")
    )
    digest = sha2(array_join(split_words(or_empty()), " "), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def benchmark_search_hits(spark: SparkSession, source: str) -> DataFrame:
    """Return the top 50 matching documents for each item in the `benchmark` table."""
    benchmark = read_corpus_table(spark, source, "benchmark")
    return rank_documents(read_corpus_table(spark, source), benchmark)
