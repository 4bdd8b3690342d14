"""Predict which loans will be returned late, so that reminders can be sent early.

The model is a logistic regression on the historical late-return rates of the borrower and branch,
the borrower's age and the loan's term. It is stored as three tables: one row of weights, borrower
history and branch history.
"""

from datetime import date
from math import log

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    exp,
    lit,
    rint,
    struct,
    when,
)

from lendlake.functions.dates import age_in_years
from lendlake.functions.loans import is_open
from lendlake.functions.numbers import or_zero
from lendlake.operators.joins import skew_join
from lendlake.policy import DEFAULT_AS_OF
from lendlake.session import map_concurrently
from lendlake.sources.scratch import materialize
from lendlake.sources.snapshot import Snapshot
from lendlake.sources.tables import Source, Tables, read_tables

WEIGHTS_TABLE = "late_return_weights"
HISTORY_TABLES = {
    "user_id": "late_return_borrowers",
    "library_id": "late_return_branches",
}

# Pseudocounts that shrink late rates towards the base rate, so a short history carries little weight.
_PRIOR_LOANS = {"user_id": 4, "library_id": 50}
_YOUNG_AGE_THRESHOLD = 25


def late_return_risk(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    score_from: date = date(2023, 1, 1),
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Train on loans dated before `score_from`, store the model, and score the later loans with it.

    `is_late` is the outcome as known on `as_of`, null for a loan that is not yet due.
    """
    loans, users = read_tables(spark, source, "loans", "users")
    is_late = is_open() | (col("returned_date") > col("due_date"))
    loans = loans.withColumn("is_late", when(col("due_date") < lit(as_of), is_late))
    is_training = col("loan_date") < lit(score_from)
    snapshot = Snapshot.for_output(spark, target)
    train(loans.filter(is_training & col("is_late").isNotNull()), users, snapshot)
    snapshot.publish()
    return score(loans.filter(~is_training), users, snapshot).select(
        "loan_id", "is_late", "risk"
    )


def train(labelled_loans: DataFrame, users: DataFrame, model: Snapshot) -> None:
    """Fit the model to loans with a known `is_late`, and write its tables."""
    spark = labelled_loans.sparkSession
    agg_exprs = [count("*").alias("n_loans"), count_if("is_late").alias("n_late")]
    _, branch_history = map_concurrently(
        spark,
        lambda key: model.replace(
            HISTORY_TABLES[key], labelled_loans.groupBy(key).agg(*agg_exprs)
        ),
        HISTORY_TABLES,
    )
    n_loans, n_late = branch_history.agg(
        or_zero(F.sum("n_loans")), or_zero(F.sum("n_late"))
    ).first()
    base_rate = (n_late + 1) / (n_loans + 2)

    # Leave-one-out encoding: exclude each loan from its own history to avoid target leakage.
    label = col("is_late").cast("int")
    features = _feature_columns(base_rate, own_loans=lit(1), own_late=label)
    intercept = log(base_rate / (1 - base_rate))
    weights = [0.0] * len(features)
    if 0 < n_late < n_loans:
        lr_model = LogisticRegression(
            regParam=1 / n_loans, tol=1e-5, weightCol="count"
        ).fit(
            _weighted_examples(
                _with_history(labelled_loans, users, model), label, features
            )
        )
        intercept = lr_model.intercept
        weights = lr_model.coefficients
    # Three decimals are enough, and mask differences in gradient summation order across tasks.
    weights_by_name = {"intercept": intercept, **dict(zip(features, weights))}
    columns = [
        lit(round(float(weight), 3)).alias(name)
        for name, weight in weights_by_name.items()
    ]
    one_row = spark.range(1, numPartitions=1)
    model.replace(
        WEIGHTS_TABLE, one_row.select(lit(base_rate).alias("base_rate"), *columns)
    )


def score(loans: DataFrame, users: DataFrame, model: Tables) -> DataFrame:
    """Add `risk`, the probability of a late return predicted by a stored model."""
    weights = model[WEIGHTS_TABLE].first()
    features = _feature_columns(weights["base_rate"], own_loans=lit(0), own_late=lit(0))
    log_odds = weights["intercept"] + sum(
        weights[name] * value for name, value in features.items()
    )
    risk = 1 / (1 + exp(-log_odds))
    return _with_history(loans, users, model).select(*loans.columns, risk.alias("risk"))


def _weighted_examples(
    loans: DataFrame, label: Column, features: dict[str, Column]
) -> DataFrame:
    """Count loans by label and features rounded to one decimal, so training scans loans only once."""
    rounded_features = [
        (rint(value * 10) / 10).alias(name) for name, value in features.items()
    ]
    examples = materialize(
        loans.groupBy(label.alias("label"), *rounded_features).count()
    )
    return examples.withColumn("features", array_to_vector(array(*features)))


def _with_history(loans: DataFrame, users: DataFrame, model: Tables) -> DataFrame:
    loans = loans.join(users.select("user_id", "date_of_birth"), "user_id", "left")
    for key, table in HISTORY_TABLES.items():
        history = model[table].select(key, struct("n_loans", "n_late").alias(table))
        loans = skew_join(loans, history, key, "left")
    return loans


def _feature_columns(
    base_rate: float, own_loans: Column, own_late: Column
) -> dict[str, Column]:
    def compute_log_odds(key: str) -> Column:
        history = col(HISTORY_TABLES[key])
        pseudocount = _PRIOR_LOANS[key]
        n_late = or_zero(history["n_late"] - own_late) + pseudocount * base_rate
        n_loans = or_zero(history["n_loans"] - own_loans) + pseudocount
        return F.log(n_late / (n_loans - n_late))

    def to_indicator(condition: Column) -> Column:
        return when(condition, 1.0).otherwise(0.0)

    return {
        "borrower": compute_log_odds("user_id"),
        "branch": compute_log_odds("library_id"),
        "young": to_indicator(
            age_in_years("date_of_birth", "loan_date") < _YOUNG_AGE_THRESHOLD
        ),
        "due_before_loan": to_indicator(col("due_date") < col("loan_date")),
    }
