"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate, mix and shard documents.

Each stage consumes the previous stage's output. Results are materialized as Parquet on shared
storage, so an executor failure never recomputes an earlier stage. `publish_stages` persists them
to a target directory instead, so they also survive an application failure.

Edge cases are handled as in the underlying operators: null and empty texts fail the quality rules,
duplicate rows are reduced to one, null ids and sources pass through, extra columns are preserved
(`slot` and `shard` are overwritten), and empty input gives empty output. Long texts are read in
full at every stage. Ties, such as near-duplicates with the same id, are broken deterministically
by hash.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from lendlake.cli import main
from lendlake.llm.corpus import read_corpus_table
from lendlake.llm.decontamination import drop_contaminated
from lendlake.llm.mixing import Mix, cyclic_weights
from lendlake.llm.quality import filter_by_quality
from lendlake.llm.sharding import repartition_by_shard
from lendlake.llm.simhash import drop_near_duplicates
from lendlake.operators.joins import union_all
from lendlake.operators.statuses import RefusedError
from lendlake.sources.files import qualify_path
from lendlake.sources.scratch import materialize, release, scratch_scope
from lendlake.sources.snapshot import Snapshot


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that fail a quality rule."""
    return filter_by_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each group of near-duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents whose text overlaps the `benchmark` table in `sf_dir`."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat, truncate or drop documents to match cyclic source weights 1, 2, 3, 1, ..."""
    return Mix(docs, cyclic_weights).documents()


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document a `slot` and `shard`, and repartition by shard.

    Each epoch of a repeated document is placed independently to avoid consecutive repeats.
    """
    return repartition_by_shard(docs, scatter_repeats=True)


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the `documents` table in `sf_dir`."""
    docs = read_corpus_table(spark, sf_dir)
    materialized_dfs = []
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
        release(*materialized_dfs)
        materialized_dfs = [docs]
    return docs


def publish_stages(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish each stage's result under its name, and return `n_docs` per `stage`.

    An interrupted run resumes after the last published stage. The source must not change between
    runs. Raises `RefusedError` if the target was initialized from a different source.
    """
    snapshot = Snapshot.for_output(spark, target)
    source = qualify_path(spark, source)
    if snapshot.progress.get("corpus", source) != source:
        raise RefusedError(
            f"{target} holds the stages of {snapshot.progress['corpus']}"
        )
    docs = read_corpus_table(spark, source)
    for name, stage in STAGES:
        if name not in snapshot:
            with scratch_scope(spark):
                snapshot.replace(name, stage(spark, docs, source))
            snapshot.publish(corpus=source)
        docs = snapshot[name]
    return union_all(
        snapshot[name].select(lit(name).alias("stage"), count("*").alias("n_docs"))
        for name, _ in STAGES
    )


if __name__ == "__main__":
    main(queries={"run": run, "publish_stages": publish_stages})
