"""Data quality checks that run on an import before it is loaded.

Each `check_` report validates one type of constraint on every well-formed line, regardless of other
errors on that line, so the sender can fix all errors at once. Stored tables are filtered to the ids
referenced by the import before joining, so shuffle size scales with the size of the import.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import char_length, col, count, lit, when

from lendlake.functions.fields import is_valid_value
from lendlake.operators.joins import skew_join, union_all, with_membership_flag
from lendlake.schema import STORED_TABLES
from lendlake.session import map_concurrently
from lendlake.sources.import_lines import (
    INSERT,
    SOUND,
    is_outside_domain,
    explode_line_fields,
    has_type_mismatch,
    validate_lines,
)
from lendlake.sources.keyed import lookup_by_key
from lendlake.sources.scratch import materialize
from lendlake.sources.tables import Source, Tables, open_tables, read_table

# Error code reported for an invalid value, by column type.
ERROR_CODES_BY_TYPE = {
    "text": "too_long",
    "bigint": "bad_number",
    "int": "bad_number",
    "decimal": "bad_number",
    "date": "bad_date",
    "time": "bad_time",
}

_KEYED_TABLES = [name for name, table in STORED_TABLES.items() if table.key]
_PARENT_TABLES = sorted(
    {fk.parent for table in STORED_TABLES.values() for fk in table.foreign_keys}
)


def check_not_null(spark: SparkSession, source: Source) -> DataFrame:
    """Report null values in required non-key fields."""
    lines = read_table(spark, source, "import_lines")
    fields = explode_line_fields(
        lines, lambda field: field.required and not field.is_key
    )
    return fields.filter(col("text").isNull()).select(*_location_columns())


def check_primary_key(spark: SparkSession, source: Source) -> DataFrame:
    """Report primary keys of inserts that are null, already stored, or duplicated across lines."""
    tables = open_tables(spark, source)
    key_counts = materialize(
        _inserted_keys(tables["import_lines"])
        .groupBy("target_table", "row_key")
        .agg(count("*").alias("n_lines"), F.min("line_id").alias("first_line_id"))
    )
    error_code = (
        when(col("row_key").isNull(), "null_key")
        .when(col("stored"), "already_stored")
        .when(col("n_lines") > 1, "repeated")
    )
    return (
        with_membership_flag(
            key_counts, _stored_keys(tables, _KEYED_TABLES, key_counts), "stored"
        )
        .select(
            "target_table",
            "row_key",
            error_code.alias("problem"),
            "n_lines",
            "first_line_id",
        )
        .dropna(subset="problem")
    )


def check_foreign_key(spark: SparkSession, source: Source) -> DataFrame:
    """Report foreign keys with no parent row in either the stored tables or the insert lines."""
    tables = open_tables(spark, source)
    lines = tables["import_lines"]
    foreign_keys = materialize(
        explode_line_fields(lines, lambda field: field.parent)
        .filter(is_valid_value(col("text"), "bigint"))
        .withColumn("missing_id", col("text").try_cast("bigint"))
        .select(
            *_location_columns(),
            col("column.parent").alias("parent_table"),
            "missing_id"
        )
    )
    insert_keys = _inserted_keys(lines).select("target_table", "row_key").distinct()
    lookup_keys = foreign_keys.select("parent_table", "missing_id").toDF(
        *insert_keys.columns
    )
    parent_keys = (
        _stored_keys(tables, _PARENT_TABLES, lookup_keys)
        .union(insert_keys)
        .toDF("parent_table", "missing_id")
    )
    return skew_join(foreign_keys, parent_keys, parent_keys.columns, "anti")


def check_domain(spark: SparkSession, source: Source) -> DataFrame:
    """Report genres and author roles outside the allowed values, with a line count for each."""
    lines = read_table(spark, source, "import_lines")
    return (
        explode_line_fields(lines, lambda field: field.allowed)
        .filter(is_outside_domain(col("text"), col("column")))
        .groupBy(
            col("column.name").alias("column_name"), col("text").alias("bad_value")
        )
        .agg(count("*").alias("n_lines"), F.min("line_id").alias("first_line_id"))
    )


def check_type_limits(spark: SparkSession, source: Source) -> DataFrame:
    """Report fields that are too long, out of range, or not a valid number, date or time."""
    raw_value = col("text")
    data_type = col("column.kind")
    return (
        explode_line_fields(read_table(spark, source, "import_lines"))
        .filter(has_type_mismatch(raw_value, col("column")))
        .select(
            *_location_columns(),
            data_type.alias("problem"),
            char_length(raw_value).alias("field_length")
        )
        .replace(ERROR_CODES_BY_TYPE, subset="problem")
    )


def unsound_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Report invalid lines that no job will load, each with its first rejection reason."""
    validated_lines = validate_lines(read_table(spark, source, "import_lines"))
    return validated_lines.filter(col("verdict") != SOUND).select(
        "line_id", "target_table", "change_kind", "verdict", "payload"
    )


def _location_columns() -> list[Column | str]:
    return ["line_id", "target_table", col("column.name").alias("column_name")]


def _inserted_keys(lines: DataFrame) -> DataFrame:
    """Extract the key as `row_key` from insert lines where it is null or a valid number."""
    raw_value = col("text")
    return (
        explode_line_fields(
            lines.filter(col("change_kind") == INSERT), lambda field: field.is_key
        )
        .filter(raw_value.isNull() | is_valid_value(raw_value, "bigint"))
        .select(
            "line_id", "target_table", raw_value.try_cast("bigint").alias("row_key")
        )
    )


def _stored_keys(
    tables: Tables, table_names: list[str], lookup_keys: DataFrame
) -> DataFrame:
    """Return the stored (`target_table`, `row_key`) pairs in `lookup_keys`, and possibly others."""

    def lookup_table_keys(name: str) -> DataFrame:
        key_col = STORED_TABLES[name].key
        table_keys = lookup_keys.filter(col("target_table") == name).select(
            col("row_key").alias(key_col)
        )
        stored_rows = lookup_by_key(tables, name, table_keys, key_col)
        return stored_rows.select(
            lit(name).alias("target_table"), col(key_col).alias("row_key")
        )

    return union_all(
        map_concurrently(lookup_keys.sparkSession, lookup_table_keys, table_names)
    )
