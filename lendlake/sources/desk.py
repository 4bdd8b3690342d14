"""Helpers for the lending desk request feed."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

CHECKOUT, LINK, EXTEND, RETURN = KINDS = ("checkout", "link", "extend", "return")


def filter_by_kind(requests: DataFrame, *kinds: str) -> DataFrame:
    """Return the requests of the given kinds."""
    return requests.filter(col("kind").isin(*kinds))


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Drop duplicate deliveries of a request. Rows with the same `seq` are identical."""
    return requests.distinct()
