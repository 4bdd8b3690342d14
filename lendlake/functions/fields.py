"""Validate raw strings against column types. These expressions never raise on malformed data."""

from pyspark.sql import Column
from pyspark.sql.functions import char_length, rtrim, when

# Accepted formats. Anchored with `\z` because `$` would also match before a trailing newline.
_INTEGER = r"\A-?[0-9]+\z"
_DECIMAL = r"\A-?[0-9]{1,8}(\.[0-9]{1,2})?\z"
_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_TIME = r"\A([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
# A superset of what an integer cast accepts: digits with an optional sign and whitespace.
_INTEGER_LIKE = r"\A\W*[0-9]+\W*\z"


def try_cast_integer(text: Column) -> Column:
    """`try_cast` to bigint, with a regex pre-check to avoid exception overhead on non-numbers."""
    return when(text.rlike(_INTEGER_LIKE), text.try_cast("bigint"))


def is_valid_length(text: Column, max_length: Column | int) -> Column:
    """Check whether `text` has at most `max_length` code points, ignoring trailing spaces."""
    return char_length(rtrim(text)) <= max_length


def is_valid_time(text: Column) -> Column:
    """Check whether `text` is a time of day in `HH:mm:ss` format."""
    return text.rlike(_TIME)


def is_valid_value(
    text: Column, data_type: str, max_length: Column | int | None = None
) -> Column:
    """Check whether non-null `text` is a valid value for `data_type`."""
    match data_type:
        case "bigint" | "int":
            return text.rlike(_INTEGER) & text.try_cast(data_type).isNotNull()
        case "decimal":
            return text.rlike(_DECIMAL)
        case "date":
            return text.rlike(_DATE) & text.try_cast(data_type).isNotNull()
        case "time":
            return is_valid_time(text)
        case "text":
            return is_valid_length(text, max_length)
    raise ValueError(f"no text form for columns of kind {data_type!r}")


def is_valid_for_declared_type(
    text: Column, data_type: Column, max_length: Column
) -> Column:
    """Apply `is_valid_value` with a per-row data type. Null values are valid."""
    is_valid = when(text.isNull(), True)
    for name in ("bigint", "text", "date", "time", "int", "decimal"):
        is_valid = is_valid.when(
            data_type == name, is_valid_value(text, name, max_length)
        )
    return is_valid
