"""Fast paths for large batches return the same rows as the naive implementations."""

import pytest
from pyspark.sql.functions import col

from lendlake.functions.fields import try_cast_integer
from lendlake.operators.bloom import bloom_anti_join, bloom_semi_join
from lendlake.operators.changes import update_sparsely
from lendlake.operators.lookups import MAX_PUSHDOWN_KEYS, prune_by_keys
from lendlake.schema import STORED_TABLES
from lendlake.sources.import_lines import parse_lines, select_lines, validate_lines
from lendlake.sources.snapshot import Snapshot
from tests.support import bag, create_df


@pytest.mark.parametrize("estimate", [1, 300, 10**12])
def test_bloom_semi_and_anti_joins_are_complementary(spark, estimate):
    df = create_df(spark, "id long", [(None,), (7,), *((n,) for n in range(3_000))])
    args = df, spark.range(0, 3_000, 10), estimate
    assert bag(bloom_semi_join(*args).union(bloom_anti_join(*args))) == bag(df)


def test_sparse_update_preserves_null_and_duplicate_keys(spark):
    schema = "key long, value string"
    table_df = create_df(
        spark, schema, [(None, "n"), (1, "a"), (2, "b"), (2, "b"), (3, "c"), (3, "c")]
    )
    changes_df = create_df(
        spark, "key int, value string", [(None, "z"), (1, None), (2, "x"), (9, "y")]
    )
    expected = [(None, "n"), (1, None), (2, "x"), (2, "x"), (3, "c"), (3, "c")]
    assert bag(update_sparsely(table_df, changes_df, "key")) == expected


def test_prune_by_keys_finds_key_after_many_duplicates_and_nulls(spark):
    n_repeats = MAX_PUSHDOWN_KEYS + 2
    batch_df = create_df(
        spark, "id long", [(None,)] * n_repeats + [(5,)] * n_repeats + [(90,)]
    ).coalesce(1)
    assert bag(prune_by_keys(spark.range(100), batch_df, "id")) == [(5,), (90,)]


def test_try_cast_integer_matches_builtin_try_cast(spark):
    # Synthetic field values, most of them deliberately malformed.
    values = [
        "7",
        "-7",
        "+7",
        " 7\n",
        "\x007\x7f",
        "007",
        "7.",
        "7.0",
        "7L",
        "1e3",
        "- 7",
        "٧",
    ]
    values += ["DEFAULT", "", "-", None, str(2**63 - 1), str(2**63)]
    text = col("text")
    df = create_df(spark, "text string", [(value,) for value in values])
    expected = bag(df.select(text, text.try_cast("bigint").alias("id")))
    assert bag(df.select(text, try_cast_integer(text).alias("id"))) == expected


def test_per_table_validation_matches_combined_validation(spark, awkward):
    lines_df = Snapshot(spark, awkward)["import_lines"]
    known_table_lines_df = lines_df.filter(col("target_table").isin(*STORED_TABLES))
    expected = bag(validate_lines(known_table_lines_df).select("line_id", "verdict"))
    assert len({verdict for _, verdict in expected}) == 5
    parsed_dfs = (
        parse_lines(select_lines(lines_df, table), table)
        for table in STORED_TABLES.values()
    )
    assert (
        bag(row for df in parsed_dfs for row in bag(df.select("line_id", "verdict")))
        == expected
    )
