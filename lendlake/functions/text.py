"""Labels and string formatting for reports."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, lit, lower, substring, trim, when

from lendlake import policy


def gender_label(gender: Column) -> Column:
    """Map a gender code to its display label. Codes are matched exactly."""
    label = when(gender.isNull(), policy.GENDER_UNKNOWN)
    for code, name in policy.GENDER_LABELS.items():
        label = label.when(gender == code, name)
    return label.otherwise(policy.GENDER_OTHER)


def or_unknown(text: Column | str) -> Column:
    """Replace null with the `policy.UNKNOWN` label."""
    return coalesce(text, lit(policy.UNKNOWN))


def catalogue_name(surname: Column | str, given_name: Column | str) -> Column:
    """Format a name as `Surname, Name`."""
    return concat(surname, lit(", "), given_name)


def initial(name: Column | str) -> Column:
    """Return a name's first code point, or an empty string for an empty name."""
    return substring(name, 1, 1)


def folded(text: Column | str) -> Column:
    """Trim and lowercase user-entered text for comparison."""
    return lower(trim(text))


def band_label(value: Column, bands: tuple[tuple[int, int | None], ...]) -> Column:
    """Bucket `value` as `low-high` (inclusive) or `low+` (open-ended); null if no band matches."""
    labels = [
        (
            when(value >= low, f"{low}+")
            if high is None
            else when(value.between(low, high), f"{low}-{high}")
        )
        for low, high in bands
    ]
    return coalesce(*labels)


def age_band(age: Column) -> Column:
    """Return the age band label, or `policy.UNKNOWN` for a null or out-of-range age."""
    return or_unknown(band_label(age, policy.AGE_BANDS))
