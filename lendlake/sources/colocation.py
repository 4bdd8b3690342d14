"""An optional bucketed layout for running many reports on the same data."""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pmod

from lendlake.session import map_concurrently
from lendlake.sources.tables import Source, Tables, open_tables


def colocate_loans(
    spark: SparkSession, source: Source, prefix: str, folder: str, buckets: int
) -> Tables:
    """Return the tables of `source`, with loans and links bucketed identically by `loan_id`.

    Joining these two tables is the largest shuffle in most reports. Reports that start with this
    join avoid the shuffle when given the result as their source. The bucketed tables are written
    under `folder` and registered as `<prefix>_loans` and `<prefix>_loans_copies`, which must not
    already exist.

    Spark cannot split a skewed bucket, so use the unbucketed layout if one loan has a large share
    of all links.
    """
    tables = dict(open_tables(spark, source))

    def write_bucketed_table(name: str) -> None:
        bucket = pmod(F.hash("loan_id"), buckets)
        df = (
            tables[name]
            .withColumn("bucket", bucket)
            .hint("rebalance", "bucket")
            .drop("bucket")
        )
        writer = df.write.bucketBy(buckets, "loan_id").sortBy("loan_id")
        writer.saveAsTable(
            f"{prefix}_{name}", "parquet", "errorifexists", path=f"{folder}/{name}"
        )
        tables[name] = spark.table(f"{prefix}_{name}")

    map_concurrently(spark, write_bucketed_table, ["loans", "loans_copies"])
    return tables
