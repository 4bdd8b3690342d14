"""Validate stored rows against the declared constraints, which Parquet does not enforce."""

from collections.abc import Iterator
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    coalesce,
    col,
    count,
    count_distinct,
    inline,
    lit,
    struct,
    when,
    year,
)

from lendlake.functions.fields import is_valid_value
from lendlake.operators.joins import union_all
from lendlake.operators.sizing import distinct_values, rows_per_task
from lendlake.schema import Field, Table
from lendlake.sources.tables import Tables

# Columns with at most this ratio of distinct values to rows per task are counted without
# repartitioning first.
_LOW_CARDINALITY_RATIO = 0.1


def find_violations(tables: Tables, table: Table) -> DataFrame:
    """Return one row per value that violates a constraint, with the first `rule` it violates.

    The rules are `not_null`, `type_limit`, `domain` and `foreign_key`. The other columns are
    `table_name`, `row_key`, `column_name` and the `value` as a string.
    """
    df = tables[table.name]
    row_key = (col(table.key) if table.key else lit(None).cast("long")).alias("row_key")
    rules = {field: coalesce(*_violated_rules(field)) for field in table.fields}
    check_results = array(
        [_violation_struct(field, rule) for field, rule in rules.items()]
    )
    invalid_rows = df.filter(coalesce(*rules.values()).isNotNull())
    violations = [invalid_rows.select(row_key, inline(check_results))]
    for field in table.foreign_keys:
        parent_keys = tables[field.parent].select(field.name)
        orphans = df.dropna(subset=field.name).join(parent_keys, field.name, "anti")
        fk_violation = array(_violation_struct(field, lit("foreign_key")))
        violations.append(orphans.select(row_key, inline(fk_violation)))
    return (
        union_all(violations)
        .dropna(subset="rule")
        .select(lit(table.name).alias("table_name"), "*")
    )


def profile_columns(df: DataFrame, table: Table) -> DataFrame:
    """Compute `n_rows`, `n_nulls` and the exact `n_distinct` per `table_name` and `column_name`.

    Low-cardinality columns share one pass. Each high-cardinality column is counted separately in
    tasks of bounded size.
    """
    n_rows = df.count()
    task_size = rows_per_task(df.sparkSession)
    high_cardinality_cols = []
    if n_rows > task_size:
        estimates = df.agg(
            *(approx_count_distinct(c, 0.2).alias(c) for c in table.columns)
        )
        estimates = estimates.first()
        high_cardinality_cols = [
            name
            for name in table.columns
            if estimates[name] > _LOW_CARDINALITY_RATIO * task_size
        ]
    profiles = [
        struct(
            lit(table.name).alias("table_name"),
            lit(column).alias("column_name"),
            count("*").alias("n_rows"),
            (count("*") - count(column)).alias("n_nulls"),
            (
                lit(0) if column in high_cardinality_cols else count_distinct(column)
            ).alias("n_distinct"),
        )
        for column in table.columns
    ]
    n_distinct = col("n_distinct")
    for column in high_cardinality_cols:
        exact_count = distinct_values(df, n_rows, column).agg(count("*")).scalar()
        n_distinct = when(col("column_name") == column, exact_count).otherwise(
            n_distinct
        )
    profile_df = df.agg(array(profiles).alias("profiles")).select(inline("profiles"))
    return profile_df.withColumn("n_distinct", n_distinct)


def _violation_struct(field: Field, rule: Column) -> Column:
    value = col(field.name).cast("string")
    return struct(
        lit(field.name).alias("column_name"), value.alias("value"), rule.alias("rule")
    )


def _violated_rules(field: Field) -> Iterator[Column]:
    """Yield one expression per value-level rule: the rule name if violated, otherwise null."""
    value = col(field.name)
    yield when(value.isNull() & lit(field.required), "not_null")
    if field.kind in ("text", "time"):
        yield when(~is_valid_value(value, field.kind, field.max_length), "type_limit")
    if field.kind == "date":
        yield when(~year(value).between(date.min.year, date.max.year), "type_limit")
    if field.allowed:
        yield when(~value.isin(*field.allowed), "domain")
