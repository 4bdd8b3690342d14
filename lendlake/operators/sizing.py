"""Partition sizing that keeps aggregation tasks bounded as tables grow.

Spark sizes partitions by compressed bytes, so one partition can hold many millions of narrow rows.
With a high-cardinality grouping key, a task then keeps them all in a hash table, on both sides of
the shuffle. These helpers derive the partition count from the row count instead.
"""

from math import ceil

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import broadcast

from lendlake.sources.scratch import materialize

# Session config key for the target number of rows per aggregation task.
ROWS_PER_TASK_CONF_KEY = "spark.lendlake.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 1_000_000

_SAMPLE_SIZE = 1_000


def rows_per_task(spark: SparkSession) -> int:
    """Return the target number of rows per task."""
    return int(spark.conf.get(ROWS_PER_TASK_CONF_KEY, str(DEFAULT_ROWS_PER_TASK)))


def in_tasks(rows: DataFrame, n_rows: int, *by: str) -> DataFrame:
    """Hash-partition on `by`, sized for about `n_rows` rows. No-op if they fit in one task.

    Aggregations, windows and joins on these columns then need no further shuffle. All rows of a
    key land in one partition, so they should form few groups. An inaccurate `n_rows` never affects
    the result.
    """
    spark = rows.sparkSession
    n_partitions = ceil(n_rows / rows_per_task(spark))
    if n_partitions <= 1:
        return rows
    return rows.repartition(
        max(n_partitions, spark.sparkContext.defaultParallelism), *by
    )


def group_in_tasks(rows: DataFrame, n_rows: int, *by: str) -> GroupedData:
    """Group by high-cardinality keys, with partitions sized for about `n_rows` rows."""
    return in_tasks(rows, n_rows, *by).groupBy(*by)


def distinct_values(rows: DataFrame, n_rows: int, column: str) -> DataFrame:
    """Return the distinct non-null values of a column, given about `n_rows` input rows.

    Values found in a small sample are shuffled only once, so hot keys do not skew a partition.
    """
    values = rows.select(column).dropna()
    if n_rows > rows_per_task(rows.sparkSession):
        sampled = materialize(
            values.sample(min(_SAMPLE_SIZE / n_rows, 1.0), seed=0).distinct()
        )
        values = values.join(broadcast(sampled), column, "anti").union(sampled)
    return in_tasks(values, n_rows, column).distinct()
