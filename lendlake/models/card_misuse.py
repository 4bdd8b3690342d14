"""Detect shared or stolen cards, using the outcomes of staff checks with cardholders as labels.

Features compare a card's recent reading room usage with its own history by branch, time and genre.
Cardholders also move house or change their preferences, so a multinomial logistic regression is
trained on the checked cards to learn which combinations of changes indicate misuse. The model is
stored as one row of weights per outcome.
"""

from datetime import date, timedelta
from math import log

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count_distinct,
    count_if,
    datediff,
    exp,
    floor,
    get,
    hour,
    lit,
    log1p,
    pmod,
    struct,
    weekday,
    when,
    xxhash64,
)

from lendlake.operators.changes import latest_per_key
from lendlake.operators.lending import with_genre
from lendlake.policy import DEFAULT_AS_OF
from lendlake.sources.scratch import materialize
from lendlake.sources.snapshot import Snapshot
from lendlake.sources.tables import Source, Tables, read_tables

WEIGHTS_TABLE = "card_misuse_weights"
OWN, SHARED, STOLEN = OUTCOMES = ("own", "shared", "stolen")

_HABITS = ("branch", "hours", "genre", "weekend")
_HOURS_PER_BUCKET = 3
# Pseudocount that smooths each habit's proportions, so a short history carries little weight.
_PRIOR_USES = 0.3


def card_misuse_risk(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    recent_days: int = 28,
    folds: int = 4,
) -> DataFrame:
    """Score the misuse `risk` of each card used in the `recent_days` before `as_of`.

    `likelier` is the more probable of `shared` and `stolen`, and `outcome` is the result of the
    card's latest resolved check. The model is written to `target`. One in `folds` cards is
    `held_out` from training for evaluation. Staff check suspicious cards more often (selection
    bias), so treat the risk as a ranking: it overestimates the probability for unchecked cards.
    """
    uses, checks, copies, books = read_tables(
        spark, source, "card_uses", "card_checks", "copies", "books"
    )
    resolved_checks = checks.filter(col("outcome").isin(*OUTCOMES))
    outcomes = latest_per_key(resolved_checks, ["user_id"], ["checked_on", "check_id"])
    cards = materialize(
        build_card_features(uses, copies, books, as_of - timedelta(recent_days), as_of)
        .join(outcomes.select("user_id", "outcome"), "user_id", "left")
        .withColumn("held_out", pmod(xxhash64("user_id"), lit(folds)) == 0)
    )
    model = Snapshot.for_output(spark, target)
    train(cards.filter(col("outcome").isNotNull() & ~col("held_out")), model)
    model.publish()
    return score(cards, model).select(
        "user_id", "risk", "likelier", "outcome", "held_out"
    )


def build_card_features(
    uses: DataFrame, copies: DataFrame, books: DataFrame, start: date, end: date
) -> DataFrame:
    """Build `features` for each card used between `start` (inclusive) and `end` (exclusive).

    Usage events are deduplicated, then pre-aggregated by day and habit before any per-card
    aggregation, so the cost of the busiest card is bounded by its distinct habit values.
    """
    uses = uses.dropna(subset="user_id").drop("use_id").distinct()
    day = col("used_at").cast("date")
    habit_exprs = {
        "branch": col("library_id"),
        "hours": floor(hour("used_at") / _HOURS_PER_BUCKET),
        "genre": col("genre"),
        "weekend": weekday(day) >= 5,
    }
    period_counts = [
        count_if(day >= lit(start)).alias("recent"),
        count_if(day < lit(start)).alias("past"),
    ]
    habit_columns = [habit_exprs[name].cast("string").alias(name) for name in _HABITS]
    daily_usage = materialize(
        with_genre(uses.filter(day < lit(end)), copies, books)
        .groupBy("user_id", day.alias("day"), *habit_columns)
        .agg(*period_counts)
    )
    cards = _activity_features(daily_usage).join(
        _habit_change_features(daily_usage), "user_id"
    )
    # Round to mask floating-point differences caused by summation order across tasks.
    rounded_features = [F.round(name, 6) for name in cards.columns[1:]]
    return cards.select("user_id", array(rounded_features).alias("features"))


def train(labelled_cards: DataFrame, model: Snapshot) -> None:
    """Fit the model to cards with `features` and an `outcome`, and write its weights table.

    If any outcome is missing from the training data, all cards get the same class probabilities.
    """
    class_counts = dict(labelled_cards.groupBy("outcome").count().collect())
    rows = [
        (outcome, log(class_counts.get(outcome, 0) + 1), []) for outcome in OUTCOMES
    ]
    if len(class_counts) == len(OUTCOMES):
        label = array_position(lit(list(OUTCOMES)), col("outcome")) - 1
        examples = labelled_cards.select(
            label.alias("label"), array_to_vector("features").alias("vector")
        )
        reg_param = 2 / sum(class_counts.values())
        lr_model = LogisticRegression(
            featuresCol="vector", regParam=reg_param, tol=1e-5
        ).fit(examples)
        # Three decimals are enough, and mask differences in gradient summation order across tasks.
        params = (lr_model.interceptVector, lr_model.coefficientMatrix)
        rows = list(
            zip(OUTCOMES, *(param.toArray().round(3).tolist() for param in params))
        )
    schema = "outcome string, intercept double, weights array<double>"
    model.replace(
        WEIGHTS_TABLE,
        labelled_cards.sparkSession.createDataFrame(rows, schema).coalesce(1),
    )


def score(cards: DataFrame, model: Tables) -> DataFrame:
    """Add `risk` and the more probable misuse type (`likelier`) to cards with `features`."""

    def compute_logit(intercept: float, weights: list[float]) -> Column:
        return sum(
            (get("features", i) * w for i, w in enumerate(weights)), lit(intercept)
        )

    logits = struct(
        [
            compute_logit(*params).alias(outcome)
            for outcome, *params in model[WEIGHTS_TABLE].collect()
        ]
    )
    own, shared, stolen = (col("logs")[outcome] for outcome in OUTCOMES)
    risk = 1 - 1 / (1 + exp(shared - own) + exp(stolen - own))
    misuse_type = when(stolen > shared, STOLEN).otherwise(SHARED)
    scored = cards.withColumn("logs", logits).withColumns(
        {"risk": risk, "likelier": misuse_type}
    )
    return scored.drop("logs")


def _activity_features(daily_usage: DataFrame) -> DataFrame:
    """Compute per-card features for usage volume, active days and multi-branch days."""
    recent, past = col("recent"), col("past")
    is_multi_branch = col("branches") > 1
    metrics = [
        F.sum(recent),
        F.sum(past),
        count_if(recent > 0),
        count_if(past > 0),
        count_if((recent > 0) & is_multi_branch),
        count_if((past > 0) & is_multi_branch),
        F.max(recent),
        datediff(F.max("day"), F.min(when(recent > 0, col("day")))),
        (F.sum(past) == 0).cast("int"),
    ]
    return (
        daily_usage.groupBy("user_id", "day")
        .agg(*_period_sums(), count_distinct("branch").alias("branches"))
        .groupBy("user_id")
        .agg(*(log1p(metric).alias(f"amount_{i}") for i, metric in enumerate(metrics)))
        .filter(col("amount_0") > 0)
    )


def _habit_change_features(daily_usage: DataFrame) -> DataFrame:
    """Compute per-habit drift features: new and dropped value shares, cross-entropy and entropy."""
    recent = col("recent")
    past = col("past")
    habit_window = Window.partitionBy("user_id", "habit")
    shares = (
        daily_usage.unpivot(
            ["user_id", "recent", "past"], list(_HABITS), "habit", "value"
        )
        .groupBy("user_id", "habit", "value")
        .agg(*_period_sums())
        .withColumn("now", recent / (F.sum(recent).over(habit_window) + _PRIOR_USES))
        .withColumn("n_past", F.sum(past).over(habit_window) + _PRIOR_USES)
    )
    recent_share = col("now")
    past_share = past / col("n_past")
    metrics = {
        "new": when(past == 0, recent_share),
        "dropped": when(recent == 0, past_share),
        "surprise": -recent_share * F.log(past_share + _PRIOR_USES / col("n_past")),
        "variety": when(recent > 0, -recent_share * F.log(recent_share)),
    }
    agg_exprs = [
        F.sum(when(col("habit") == habit, metric)).alias(f"{habit}_{name}")
        for habit in _HABITS
        for name, metric in metrics.items()
    ]
    return shares.groupBy("user_id").agg(*agg_exprs).fillna(0.0)


def _period_sums() -> list[Column]:
    return [F.sum(period).alias(period) for period in ("recent", "past")]
