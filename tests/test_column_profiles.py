"""Tests that distinct counts are exact even when the values do not fit in a single task."""

from lendlake.operators.constraints import profile_columns
from lendlake.schema import LINKS
from tests.support import (
    bag,
    create_df,
    rows_per_task_settings,
    settings,
    find_auto_partitioned_groupings,
)


def test_high_cardinality_column_is_profiled_separately(spark):
    rows = [([None, 1, n][n % 3], n % 7) for n in range(6_000)]
    with settings(spark, rows_per_task_settings(1_000)):
        profile_df = profile_columns(
            create_df(spark, "loan_id long, copy_id long", rows), LINKS
        )
        assert "loan_id" not in find_auto_partitioned_groupings(profile_df)
        assert bag(profile_df.drop("table_name")) == [
            ("copy_id", 6_000, 0, 7),
            ("loan_id", 6_000, 2_000, 2_001),
        ]
