"""Tests for sketch accuracy, stocktake sampling and copy rebalancing."""

from collections import Counter
from datetime import date, datetime
from math import ceil

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit

from lendlake.catalog import get_equivalent_sql
from lendlake.functions.sketches import estimate_distinct_count, build_sketch
from lendlake.jobs.active_readers import approx_active_readers
from lendlake.plans.books import readers_per_title
from lendlake.plans.dashboards import approx_readers_per_title
from lendlake.plans.rebalancing import rebalance_copies
from lendlake.plans.stock import stocktake_sample
from lendlake.sources.snapshot import Snapshot
from tests.support import bag, fetch_sql_rows, write_tables

ROLLING_READERS_SQL = """
    WITH known AS (FROM loans WHERE library_id IS NOT NULL AND user_id IS NOT NULL)
    SELECT library_id, strftime(month, '%Y-%m'), n, count(DISTINCT user_id)
    FROM (
        SELECT library_id, date_trunc('month', loan_date) AS month, count(*) AS n
        FROM known
        GROUP BY ALL
    )
    JOIN known USING (library_id)
    WHERE date_diff('month', loan_date, month) BETWEEN 0 AND 11
    GROUP BY ALL
"""
SHELVED_COPIES_SQL = """
    SELECT copy_id, library_id
    FROM copies ANTI JOIN (FROM loans_copies JOIN loans USING (loan_id) WHERE returned_date IS NULL)
        USING (copy_id)
    WHERE library_id IS NOT NULL
"""


def assert_close_counts(estimated, exact):
    assert [row[:-1] for row in estimated] == [row[:-1] for row in exact]
    assert all(
        abs(a[-1] - b[-1]) <= max(2, 0.05 * b[-1]) for a, b in zip(estimated, exact)
    )


def test_approx_readers_per_title_within_tolerance(spark, medium, awkward):
    for source in (medium, awkward):
        exact = bag(fetch_sql_rows(get_equivalent_sql(readers_per_title), source))
        assert_close_counts(bag(approx_readers_per_title(spark, source)), exact)


def test_rolling_readers_within_tolerance_after_full_and_incremental_runs(
    spark, medium, target
):
    exact = bag(fetch_sql_rows(ROLLING_READERS_SQL, medium))
    assert_close_counts(bag(approx_active_readers(spark, medium, target)), exact)
    recent_tables = {
        "loans": Snapshot(spark, medium)["loans"].filter("loan_date >= '2023-11-01'")
    }
    refreshed_df = approx_active_readers(
        spark, recent_tables, target, since=date(2023, 11, 20)
    )
    assert_close_counts(bag(refreshed_df), exact)


def test_rolling_readers_within_tolerance_on_edge_cases(spark, awkward):
    exact = bag(fetch_sql_rows(ROLLING_READERS_SQL, awkward))
    assert_close_counts(bag(approx_active_readers(spark, awkward)), exact)


def test_sketches_stay_compact_and_accurate_at_high_cardinality(spark):
    sketch_col = build_sketch(col("id") % 400_000).alias("s")
    sketches_df = spark.range(600_000).groupBy(col("id") % 7).agg(sketch_col)
    max_bytes, estimate = sketches_df.agg(
        F.max(length("s")), estimate_distinct_count("s")
    ).first()
    assert max_bytes < 9_000 and abs(estimate / 400_000 - 1) < 0.03


@pytest.mark.parametrize("library", ["medium", "awkward"])
def test_stocktake_samples_exact_fraction_of_shelved_copies(spark, request, library):
    source = request.getfixturevalue(library)
    shelved_copies = set(fetch_sql_rows(SHELVED_COPIES_SQL, source))
    copy_counts = Counter(library for _, library in shelved_copies)
    sample = bag(stocktake_sample(spark, source))
    assert len(set(sample)) == len(sample)
    assert all(
        (copy, library) in shelved_copies and n == copy_counts[library]
        for copy, library, n in sample
    )
    quotas = {library: ceil(n / 50) for library, n in copy_counts.items()}
    assert Counter(row[1] for row in sample) == quotas

    repartitioned_tables = {
        name: df.repartition(5) for name, df in Snapshot(spark, source).items()
    }
    assert bag(stocktake_sample(spark, repartitioned_tables)) == sample
    assert bag(stocktake_sample(spark, source, seed=1)) != sample


def test_stocktake_sample_is_uniform_within_large_branch(spark, empty):
    copies_df = spark.range(100_001).select(
        col("id").alias("copy_id"), lit(1).alias("library_id")
    )
    sample = bag(
        stocktake_sample(spark, {**Snapshot(spark, empty), "copies": copies_df})
    )
    assert len(sample) == 2_001
    assert all(
        420 < n < 580 for n in Counter(copy // 25_001 for copy, _, _ in sample).values()
    )


def test_rebalancing_moves_distinct_shelved_copies_to_other_branches(spark, awkward):
    moves = rebalance_copies(spark, awkward).collect()
    assert 0 < len(moves) == len({move.copy_id for move in moves})
    assert {(m.copy_id, m.from_library_id) for m in moves} <= set(
        fetch_sql_rows(SHELVED_COPIES_SQL, awkward)
    )
    assert all(move.from_library_id != move.to_library_id for move in moves)


def test_rebalancing_prioritizes_branches_by_unmet_demand(spark, tmp_path):
    loan_date = date(2023, 12, 1)
    requests = (
        [(1, user) for user in range(4)]
        + [(2, user) for user in range(3)]
        + [(4, 9)] * 5
    )
    # Branch 4 already has a copy available, and demand at branch 5 is too low.
    requests += [(4, user) for user in range(9)] + [(5, 1), (5, 2), (5, 2)]
    tables = {
        "libraries": [(n, "Ogranak", "08:00:00", "20:00:00") for n in range(1, 6)],
        # Copy 10 is on loan, 11 has two past loans, 12 has one, and 13 and 14 have none.
        # Copy 15 is in demand at its own branch.
        "copies": [
            (10, 7, 1),
            (11, 7, 3),
            (12, 7, 3),
            (13, 7, 3),
            (14, 7, 3),
            (15, 7, 4),
        ],
        "loans": [
            (1, 1, 1, loan_date, None, None),
            *((n, 3, 1, loan_date, None, loan_date) for n in (2, 3)),
        ],
        "loans_copies": [(1, 10), (2, 11), (3, 11), (2, 12)],
        "desk_requests": [
            (seq, "checkout", datetime(2024, 1, 16), library, user, 10, None, None)
            for seq, (library, user) in enumerate(requests)
        ],
    }
    moves_df = rebalance_copies(spark, write_tables(tmp_path, tables))
    expected = [(1, 13, 3, 1), (2, 14, 3, 2), (3, 12, 3, 1)]
    assert (
        bag(moves_df.select("priority", "copy_id", "from_library_id", "to_library_id"))
        == expected
    )
