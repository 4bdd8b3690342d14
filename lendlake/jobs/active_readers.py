"""Rolling counts of active borrowers from small monthly summaries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, count, explode, lit, sequence, when

from lendlake.functions.dates import month_label, month_start
from lendlake.functions.sketches import estimate_distinct_count, build_sketch
from lendlake.sources.snapshot import Snapshot
from lendlake.sources.tables import Source, read_table

SUMMARIES_TABLE = "monthly_readers"


def approx_active_readers(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    since: date | None = None,
) -> DataFrame:
    """Store monthly borrower sketches per branch and estimate rolling 12-month distinct counts.

    With `since`, refresh incrementally: reuse earlier months' summaries and skip their loans.
    """
    snapshot = Snapshot.for_output(spark, target)
    loans = read_table(spark, source, "loans")
    if since is None or SUMMARIES_TABLE not in snapshot:
        summaries = monthly_summaries(loans)
    else:
        start = lit(since.replace(day=1))
        history = snapshot[SUMMARIES_TABLE].filter(col("month") < start)
        summaries = history.unionByName(
            monthly_summaries(loans.filter(col("loan_date") >= start))
        )
    stored_summaries = snapshot.replace(SUMMARIES_TABLE, summaries)
    snapshot.publish()
    return rolling_readers(stored_summaries)


def monthly_summaries(loans: DataFrame) -> DataFrame:
    """Aggregate a loan count and a borrower sketch per branch and month, excluding null ids."""
    return (
        loans.dropna(subset=["library_id", "user_id"])
        .groupBy("library_id", month_start("loan_date").alias("month"))
        .agg(count("*").alias("n_loans"), build_sketch("user_id").alias("readers"))
    )


def rolling_readers(summaries: DataFrame) -> DataFrame:
    """Estimate distinct borrowers over the 12-month window ending with each summary's month."""
    return (
        summaries.withColumn("age", explode(sequence(lit(0), lit(11))))
        .groupBy("library_id", add_months("month", "age").alias("month"))
        .agg(
            F.sum(when(col("age") == 0, col("n_loans"))).alias("n_loans"),
            estimate_distinct_count("readers").alias("approx_readers_12m"),
        )
        .dropna(subset="n_loans")
        .select(
            "library_id",
            month_label("month").alias("loan_month"),
            "n_loans",
            "approx_readers_12m",
        )
    )
