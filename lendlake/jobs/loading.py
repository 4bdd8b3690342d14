"""Ingest the ten tables as a single validated snapshot."""

from pyspark.sql import DataFrame, SparkSession

from lendlake.functions.numbers import or_zero
from lendlake.jobs.loan_tables import replace_table
from lendlake.operators.constraints import find_violations, profile_columns
from lendlake.operators.joins import union_all
from lendlake.schema import STORED_TABLES, Table
from lendlake.session import map_concurrently, run_concurrently
from lendlake.sources.snapshot import Snapshot
from lendlake.sources.tables import SchemaError, require_columns

VIOLATIONS = "violations"
PROFILE = "column_profile"


def load_snapshot(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load the ten tables unchanged into one snapshot and record their constraint violations.

    A missing column or duplicate key fails the load, and nothing is published. Other invalid rows
    are stored and listed in `violations`. Returns the row, null, distinct value and violation
    counts for each stored column.
    """
    source_snapshot = Snapshot(spark, source)
    snapshot = Snapshot.for_output(spark, target)
    snapshot.start_from(source_snapshot)
    tables = {name: source_snapshot[name] for name in STORED_TABLES}
    map_concurrently(spark, lambda name: require_columns(source_snapshot, name), tables)

    def load_and_profile(table: Table) -> DataFrame:
        return profile_columns(
            replace_table(snapshot, table, tables[table.name]), table
        )

    def load_tables() -> DataFrame:
        profiles = map_concurrently(spark, load_and_profile, STORED_TABLES.values())
        return snapshot.replace(PROFILE, union_all(profiles))

    def validate_tables() -> DataFrame:
        table_violations = [
            find_violations(tables, table) for table in STORED_TABLES.values()
        ]
        return snapshot.replace(VIOLATIONS, union_all(table_violations))

    profile, violations = run_concurrently(spark, load_tables, validate_tables)
    _require_unique_keys(profile)
    snapshot.publish()
    join_keys = ["table_name", "column_name"]
    return profile.join(
        violations.groupBy(join_keys).count(), join_keys, "left"
    ).select(*profile.columns, or_zero("count").alias("n_violations"))


def _require_unique_keys(profile: DataFrame) -> None:
    """Raise `SchemaError` on duplicate keys, reusing the profile's counts (one row per column)."""
    for stats in profile.collect():
        n_duplicates = stats.n_rows - stats.n_nulls - stats.n_distinct
        if n_duplicates and stats.column_name == STORED_TABLES[stats.table_name].key:
            raise SchemaError(f"{n_duplicates} rows of {stats.table_name} repeat a key")
