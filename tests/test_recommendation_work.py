"""Recommendations do not depend on partitioning."""

from lendlake.models import recommendations
from tests.support import (
    bag,
    rows_per_task_settings,
    settings,
    find_auto_partitioned_groupings,
)


def test_candidates_are_grouped_and_ranked_in_one_shuffle(spark, small, monkeypatch):
    expected = bag(recommendations.recommend_books(spark, small))
    monkeypatch.setattr(recommendations, "_HEAD_RANKS", 12, raising=False)
    with settings(spark, rows_per_task_settings(2_000)):
        recommended_df = recommendations.recommend_books(spark, small)
        assert "user_id" not in find_auto_partitioned_groupings(recommended_df)
        assert bag(recommended_df) == expected
