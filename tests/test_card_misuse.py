"""Tests that the misuse model ranks held-out cards well without label leakage."""

from datetime import datetime

from pyspark.sql.functions import col

from lendlake.models.card_misuse import card_misuse_risk
from lendlake.schema import CARD_TABLES
from lendlake.sources.snapshot import Snapshot
from tests.support import bag, create_df


def test_ranks_misused_cards_higher_without_label_leakage(spark, data_dir):
    tables = dict(Snapshot(spark, str(data_dir / "sf0.1")))
    result = card_misuse_risk(spark, tables)
    holdout_pdf = result.where("held_out").dropna().toPandas()
    is_misused = holdout_pdf.outcome != "own"
    mann_whitney_u = (
        holdout_pdf.risk.rank()[is_misused].sum()
        - is_misused.sum() * (is_misused.sum() + 1) / 2
    )
    assert mann_whitney_u / (is_misused.sum() * (~is_misused).sum()) > 0.8
    assert (holdout_pdf.likelier == holdout_pdf.outcome)[is_misused].mean() > 0.7

    tables["card_checks"] = tables["card_checks"].join(
        result.where("held_out"), "user_id", "anti"
    )
    result_without_holdout_labels = card_misuse_risk(spark, tables)
    assert bag(result_without_holdout_labels.drop("outcome")) == bag(
        result.drop("outcome")
    )


def test_scores_only_recently_used_cards_and_handles_sparse_labels(spark, empty):
    recent = datetime(2024, 1, 14, 23)
    old = datetime(2023, 12, 17)
    future = datetime(2024, 1, 15)
    card_uses = [
        (1, recent),
        (1, recent),
        (2, old),
        (3, future),
        (None, recent),
        (4, recent),
    ]
    labels = [(1, "own"), (1, "stolen"), (1, None), (None, "own"), (9, "shared")]
    rows = {
        "card_uses": [
            (n, card, None, None, used_at)
            for n, (card, used_at) in enumerate(card_uses)
        ],
        "card_checks": [
            (n, card, future.date(), label) for n, (card, label) in enumerate(labels)
        ],
    }
    tables = {
        name: create_df(spark, CARD_TABLES[name].schema.toDDL(), rows[name])
        for name in rows
    }
    scored_df = card_misuse_risk(spark, {**Snapshot(spark, empty), **tables})
    actual = scored_df.select("user_id", "outcome", col("risk").between(0, 1))
    assert bag(actual) == [(1, "stolen", True), (4, None, True)]
