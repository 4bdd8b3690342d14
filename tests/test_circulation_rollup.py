"""Tests that subtotals stay exact when loans and readers span many tasks."""

from lendlake.catalog import get_equivalent_sql
from lendlake.plans.branches import circulation_rollup
from tests.support import (
    assert_matches_sql,
    rows_per_task_settings,
    settings,
    find_auto_partitioned_groupings,
)


def test_rollup_limits_rows_per_task(spark, small):
    with settings(spark, rows_per_task_settings(2_000)):
        result = circulation_rollup(spark, small)
        assert not find_auto_partitioned_groupings(result) & {"loan_id", "user_id"}
        assert_matches_sql(result, get_equivalent_sql(circulation_rollup), small)
