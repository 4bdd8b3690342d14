"""The audit reports the same violations when loans and links are split across many tasks."""

from lendlake.catalog import get_equivalent_sql
from lendlake.plans.loans import loan_rule_audit
from tests.support import (
    assert_matches_sql,
    rows_per_task_settings,
    settings,
    find_auto_partitioned_groupings,
)


def test_large_tables_are_aggregated_in_bounded_partitions(spark, small):
    with settings(spark, rows_per_task_settings(2_000)):
        result_df = loan_rule_audit(spark, small)
        assert not find_auto_partitioned_groupings(result_df) & {"loan_id", "user_id"}
        assert_matches_sql(result_df, get_equivalent_sql(loan_rule_audit), small)
