"""Physical plan checks for scans and shuffles."""

import re

import pytest
from pyspark.sql.functions import col, when, xxhash64

from lendlake.plans.books import readers_per_title, top_books_per_library
from lendlake.plans.branches import top_libraries_by_copies
from lendlake.plans.fees import loan_fees
from lendlake.plans.stock import copy_period_flags, idle_copies
from lendlake.sources.colocation import colocate_loans
from tests.support import (
    LARGE_SCALE_SETTINGS,
    AGGRESSIVE_SKEW_JOIN_SETTINGS,
    bag,
    get_executed_plan,
    settings,
)


@pytest.fixture(autouse=True)
def unabridged_plans(spark):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        yield


def test_loan_fees_does_not_shuffle_loans(spark, small):
    assert "hashpartitioning" not in get_executed_plan(loan_fees(spark, small))


def test_top_libraries_prunes_columns_and_avoids_full_sort(spark, small):
    plan = get_executed_plan(top_libraries_by_copies(spark, small))
    assert re.search(r"copies\.parquet.*ReadSchema: struct<library_id:bigint>", plan)
    assert "TakeOrderedAndProject" in plan


def test_top_books_applies_window_group_limit_before_shuffle(spark, small):
    plan = get_executed_plan(top_books_per_library(spark, small))
    assert re.search(r"WindowGroupLimit .* 10, Partial", plan)


def test_period_filter_is_pushed_down_to_loan_and_link_scans(spark, small):
    flags_df = copy_period_flags(spark, small)
    flags_df.collect()
    plan = get_executed_plan(flags_df)
    assert re.search(
        r"loans\.parquet.*GreaterThanOrEqual\(loan_date,2023-12-01\)", plan
    )
    assert re.search(r"loans_copies\.parquet.*GreaterThanOrEqual\(loan_id,", plan)


def test_readers_per_title_uses_skew_join_for_hot_copy_id(spark):
    ids_df = spark.range(0, 60_000, 1, 8)
    book_ids_df = spark.range(500)
    skewed_copy_id = when(col("id") % 3 == 0, 1).otherwise(col("id") % 500)
    tables = {
        "users": ids_df.select(xxhash64("id").alias("user_id")),
        "loans": ids_df.select(
            col("id").alias("loan_id"), xxhash64("id").alias("user_id")
        ),
        "loans_copies": ids_df.select(
            col("id").alias("loan_id"), skewed_copy_id.alias("copy_id")
        ),
        "copies": book_ids_df.selectExpr("id AS copy_id", "id AS book_id"),
        "books": book_ids_df.selectExpr("id AS book_id", "string(id) AS title"),
    }
    with settings(spark, LARGE_SCALE_SETTINGS | AGGRESSIVE_SKEW_JOIN_SETTINGS):
        readers_df = readers_per_title(spark, tables)
        assert dict(readers_df.collect())["1"] == 20_080
        assert re.search(r"Join\(skew=true\) \[copy_id", get_executed_plan(readers_df))


def test_colocated_loans_and_links_join_without_a_shuffle(spark, awkward, target):
    colocated = colocate_loans(spark, awkward, "bucketed", target, buckets=4)
    with settings(spark, LARGE_SCALE_SETTINGS):
        unbucketed_df, bucketed_df = (
            idle_copies(spark, source) for source in (awkward, colocated)
        )
        assert "hashpartitioning(loan_id" in get_executed_plan(unbucketed_df)
        assert "hashpartitioning(loan_id" not in get_executed_plan(bucketed_df)
        assert bag(bucketed_df) == bag(unbucketed_df)
