"""Parsing and validation of raw inserts and updates from the branches.

A line's payload is a full row: unquoted, tab-separated fields in the table's column order. Each
line's `verdict` is the first validation status that applies:

- `malformed`: an unknown table or change kind, no payload, or the wrong number of fields
- `bad_type`: a field is not valid for its column's type
- `missing_value`: a required field is null
- `bad_domain`: a value is not one of its column's allowed values
- `sound`: all checks passed. Primary and foreign keys are not looked up here.
"""

import json
from collections.abc import Callable
from dataclasses import asdict
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_min,
    array_size,
    coalesce,
    col,
    explode,
    from_json,
    get,
    lit,
    size,
    split,
    substring,
    when,
    zip_with,
)

from lendlake.functions.fields import is_valid_value, is_valid_for_declared_type
from lendlake.schema import STORED_TABLES, Field, Table

# The wire format: field separator, null marker, and the placeholder for a generated id.
SEPARATOR = "\t"
NULL_MARKER = "\\N"
NEW_KEY_MARKER = "DEFAULT"

INSERT, UPDATE = CHANGE_KINDS = ("insert", "update")
MALFORMED, SOUND = "malformed", "sound"
_FIELD_VALIDATION_STATUSES = ("bad_type", "missing_value", "bad_domain", SOUND)

_COLUMNS_BY_TABLE = """map<string, array<struct<
    name string, kind string, required boolean, is_key boolean, max_length int, parent string,
    allowed array<string>, position int, width int
>>>"""


def select_lines(
    lines: DataFrame, table: Table, change_kind: str | None = None
) -> DataFrame:
    """Filter lines by target table and, optionally, by change kind."""
    lines = lines.filter(col("target_table") == table.name)
    return (
        lines
        if change_kind is None
        else lines.filter(col("change_kind") == change_kind)
    )


def validate_lines(lines: DataFrame) -> DataFrame:
    """Validate each line against its target table's schema and add the `verdict` column."""
    return _judged(lines).drop("_fields")


def parse_lines(lines: DataFrame, table: Table) -> DataFrame:
    """Add `verdict` and the table's typed columns to lines that target `table`.

    The typed columns are null for invalid lines. On a valid line, a null key requests a new id.
    """
    fields = when(col("verdict") == SOUND, col("_fields"))
    typed_columns = [
        _cast_field(_decode_null_marker(get(fields, position)), field).alias(field.name)
        for position, field in enumerate(table.fields)
    ]
    validated = _with_fields(lines).withColumn("verdict", _build_validation_expr(table))
    return validated.select(*lines.columns, "verdict", *typed_columns)


def extract_referenced_ids(lines: DataFrame, table: Table, column: str) -> DataFrame:
    """Extract the ids in `column` from lines that target `table`, without validating the lines."""
    text = get("_fields", table.columns.index(column))
    ids = when(is_valid_value(text, "bigint"), text.try_cast("bigint"))
    return _with_fields(lines).select(ids.alias(column))


def explode_line_fields(
    lines: DataFrame, predicate: Callable[[Field], object] = bool
) -> DataFrame:
    """Explode each well-formed line into one row per field that matches `predicate`.

    `text` is the raw value (null for the null marker), and `column` is a struct with the
    attributes of `Field`.
    """
    tables = [
        name
        for name, table in STORED_TABLES.items()
        if any(map(predicate, table.fields))
    ]
    return (
        _with_fields(lines.filter(col("target_table").isin(tables)))
        .withColumn("column", explode(_declared_columns(predicate)))
        .filter(_is_well_formed(col("column.width")))
        .withColumn("text", _decode_null_marker(get("_fields", col("column.position"))))
        .drop("_fields")
    )


def has_type_mismatch(text: Column, column: Column) -> Column:
    """Check whether a raw value is invalid for its column's type."""
    requests_new_id = (
        column["is_key"] & (col("change_kind") == INSERT) & (text == NEW_KEY_MARKER)
    )
    return (
        ~is_valid_for_declared_type(text, column["kind"], column["max_length"])
        & ~requests_new_id
    )


def is_outside_domain(text: Column, column: Column) -> Column:
    """Check whether a raw value is outside its column's allowed values."""
    return (size(column["allowed"]) > 0) & ~array_contains(column["allowed"], text)


def _declared_columns(predicate: Callable[[Field], object] = bool) -> Column:
    """Look up metadata for the target table's matching columns, so one check covers all tables."""
    columns_by_table = {
        name: [
            {**asdict(field), "position": position, "width": len(table.fields)}
            for position, field in enumerate(table.fields)
            if predicate(field)
        ]
        for name, table in STORED_TABLES.items()
    }
    return from_json(lit(json.dumps(columns_by_table)), _COLUMNS_BY_TABLE)[
        col("target_table")
    ]


def _with_fields(lines: DataFrame) -> DataFrame:
    return lines.withColumn("_fields", split("payload", SEPARATOR))


def _is_well_formed(width: Column) -> Column:
    n_fields = array_size("_fields")
    return coalesce(
        col("change_kind").isin(*CHANGE_KINDS) & (n_fields == width), lit(False)
    )


def _decode_null_marker(raw: Column) -> Column:
    return when(raw != NULL_MARKER, raw)


def _judged(lines: DataFrame) -> DataFrame:
    def get_status_rank(raw: Column, column: Column) -> Column:
        rank = _FIELD_VALIDATION_STATUSES.index
        return (
            when((raw == NULL_MARKER) & column["required"], rank("missing_value"))
            .when(raw == NULL_MARKER, rank(SOUND))
            .when(has_type_mismatch(raw, column), rank("bad_type"))
            .when(is_outside_domain(raw, column), rank("bad_domain"))
            .otherwise(rank(SOUND))
        )

    columns = _declared_columns()
    min_rank = array_min(zip_with("_fields", columns, get_status_rank))
    status = when(
        _is_well_formed(array_size(columns)),
        lit(list(_FIELD_VALIDATION_STATUSES))[min_rank],
    )
    return _with_fields(lines).withColumn("verdict", status.otherwise(MALFORMED))


def _build_validation_expr(table: Table) -> Column:
    """Build the `_judged` status for one table. Avoids lambdas, which don't support codegen."""
    type_errors, null_errors, domain_errors = error_conditions = [], [], []
    for position, field in enumerate(table.fields):
        raw = get("_fields", position)
        is_present = raw != NULL_MARKER
        type_mismatch = is_present & ~is_valid_value(raw, field.kind, field.max_length)
        if field.is_key:
            type_mismatch &= (col("change_kind") != INSERT) | (raw != NEW_KEY_MARKER)
        type_errors.append(type_mismatch)
        if field.required:
            null_errors.append(~is_present)
        if field.allowed:
            domain_errors.append(is_present & ~raw.isin(*field.allowed))
    status = when(~_is_well_formed(lit(len(table.fields))), MALFORMED)
    for name, conditions in zip(_FIELD_VALIDATION_STATUSES, error_conditions):
        status = status.when(reduce(or_, conditions, lit(False)), name)
    return status.otherwise(SOUND)


def _cast_field(text: Column, field: Field) -> Column:
    if field.max_length is not None:
        return substring(text, 1, field.max_length)
    if field.is_key:
        text = when(text != NEW_KEY_MARKER, text)
    return text.try_cast(field.data_type)
