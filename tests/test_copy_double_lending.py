"""Tests that a copy's peak concurrent loan count stays exact when its loans span many tasks."""

from lendlake.catalog import get_equivalent_sql
from lendlake.plans.stock import copy_double_lending
from tests.support import (
    assert_matches_sql,
    rows_per_task_settings,
    settings,
    find_auto_partitioned_groupings,
)


def test_double_lending_aggregation_limits_rows_per_task(spark, small):
    with settings(spark, rows_per_task_settings(2_000)):
        result = copy_double_lending(spark, small)
        assert not find_auto_partitioned_groupings(result) & {"loan_id", "copy_id"}
        assert_matches_sql(result, get_equivalent_sql(copy_double_lending), small)
