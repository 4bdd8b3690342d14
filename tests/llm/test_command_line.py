"""Tests for running an operator from the command line."""

from lendlake.cli import main
from lendlake.llm.__main__ import QUERIES


def test_writes_result_to_output_path(spark, small, target):
    main(["sharded_documents", "--source", small, "--output", target], QUERIES)
    output_df, docs_df = map(spark.read.parquet, (target, f"{small}/documents.parquet"))
    assert (output_df.columns, output_df.count()) == (
        [*docs_df.columns, "slot", "shard"],
        docs_df.count(),
    )
