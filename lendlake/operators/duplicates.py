"""Find duplicate edition and borrower records. The lowest id in each group is the canonical id."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    char_length,
    col,
    count,
    explode,
    left,
    lit,
    regexp_replace,
    sequence,
    substr,
)

from lendlake.functions.text import folded
from lendlake.operators.components import connected_components
from lendlake.operators.joins import skew_join, union_all
from lendlake.operators.sizing import in_tasks
from lendlake.sources.scratch import materialize

# Blocks (accounts with the same birth date and name) above this size are partitioned by
# surname pattern.
MAX_NAMESAKES_PER_TASK = 1_000

_BLOCKING_KEYS = ["date_of_birth", "name"]
_TYPICAL_PATTERN_COUNT = 20


def find_duplicate_editions(books: DataFrame) -> DataFrame:
    """Find books with the same release date and title, ignoring case and extra spaces.

    Returns `book_id`, `kept_book_id` and `group_size`.
    """
    edition_keys = ["title", "release_date"]
    books = books.withColumn("title", regexp_replace(folded("title"), "  +", " "))
    duplicate_groups = (
        books.groupBy(edition_keys)
        .agg(F.min("book_id").alias("kept_book_id"), count("*").alias("group_size"))
        .filter(col("group_size") > 1)
    )
    duplicates = skew_join(books, duplicate_groups, edition_keys, match_nulls=True)
    return duplicates.select("book_id", "kept_book_id", "group_size")


def find_duplicate_borrowers(users: DataFrame) -> DataFrame:
    """Return `user_id`, `kept_user_id` and `group_size` for transitively matching accounts.

    Two accounts match if birth date and name are equal and the surnames are within edit
    distance 1, ignoring case and leading or trailing spaces.
    """
    accounts = materialize(
        users.select(
            "user_id",
            "date_of_birth",
            *(folded(column).alias(column) for column in ("name", "surname")),
        )
    )
    return materialize(
        connected_components(_build_match_edges(accounts)).toDF(
            "user_id", "kept_user_id", "group_size"
        )
    )


def _build_match_edges(accounts: DataFrame) -> DataFrame:
    """Build edges that connect all matching accounts without pairwise comparisons.

    Each surname is expanded into its wildcard patterns `head?tail`, where `?` matches zero or one
    character. Surnames are within edit distance 1 if and only if they share a pattern, so it is
    enough to link every account to the lowest `user_id` for each of its patterns.

    Accounts are partitioned by blocking key first to avoid shuffling the exploded patterns.
    """
    block_sizes = accounts.groupBy(_BLOCKING_KEYS).count().filter(col("count") > 1)
    candidates = materialize(skew_join(accounts, block_sizes, _BLOCKING_KEYS))
    is_large_block = col("count") > MAX_NAMESAKES_PER_TASK
    pattern_keys = [*_BLOCKING_KEYS, "head", "tail"]

    small_blocks = candidates.filter(~is_large_block).repartition(*_BLOCKING_KEYS)
    small_blocks = in_tasks(
        small_blocks, _TYPICAL_PATTERN_COUNT * candidates.count(), *_BLOCKING_KEYS
    )
    small_block_matches = _explode_surname_patterns(small_blocks).withColumn(
        "a", F.min("user_id").over(Window.partitionBy(pattern_keys))
    )
    large_block_patterns = _explode_surname_patterns(candidates.filter(is_large_block))
    min_ids = (
        large_block_patterns.groupBy(pattern_keys)
        .agg(F.min("user_id").alias("a"), F.max("user_id").alias("highest"))
        .filter(col("a") < col("highest"))
    )
    edges = union_all(
        matches.select("a", col("user_id").alias("b"))
        for matches in (
            small_block_matches,
            skew_join(large_block_patterns, min_ids, pattern_keys),
        )
    )
    return materialize(edges.filter(col("a") != col("b")).distinct())


def _explode_surname_patterns(accounts: DataFrame) -> DataFrame:
    surname = col("surname")
    split_pos = col("cut")
    return (
        accounts.withColumn("cut", explode(sequence(lit(0), char_length(surname))))
        .withColumn(
            "tail",
            explode(
                array(substr(surname, split_pos + 1), substr(surname, split_pos + 2))
            ),
        )
        .select(
            "user_id", *_BLOCKING_KEYS, left(surname, split_pos).alias("head"), "tail"
        )
    )
