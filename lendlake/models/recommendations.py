"""Book recommendations for each borrower.

A book's score estimates the share of similar readers who borrowed it. It is the maximum of:

- branch popularity: the share of readers at the borrower's primary branch who read it;
- adjacent co-occurrence: the share of readers of one of the borrower's books who read it
  immediately before or after that book. This captures series and sequels.

Neither needs pairwise reader comparisons, so the cost scales linearly with the number of reads.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    desc,
    greatest,
    least,
    lit,
    row_number,
    stack,
    struct,
)

from lendlake.functions.numbers import or_zero
from lendlake.operators.joins import repeat_rows, skew_join, union_all
from lendlake.operators.lending import links_with_book_id
from lendlake.operators.ordering import with_lead, with_row_number
from lendlake.operators.sizing import group_in_tasks, in_tasks
from lendlake.session import run_concurrently
from lendlake.sources.scratch import materialize
from lendlake.sources.tables import Source, read_tables

# Pseudocounts that smooth the shares, so a small sample carries little weight.
_PRIOR_BRANCH_READERS = 50
_PRIOR_BOOK_READERS = 20
# These top ranks cover nearly all readers and are few enough for Spark to broadcast.
_HEAD_RANKS = 256


def recommend_books(
    spark: SparkSession,
    source: Source,
    learn_before: date = date(2023, 7, 1),
    k: int = 10,
    min_followers: int = 2,
    min_follow_share: float = 0.03,
) -> DataFrame:
    """Return each borrower's top `k` unread books among those that others have read.

    One book is a follow-up of another if at least `min_followers` readers, and `min_follow_share`
    of the other's readers, read the two consecutively. Each read is adjacent to at most two others,
    so no book has more than 2 / `min_follow_share` follow-ups. Any book can still be recommended
    on popularity alone.
    """
    loans, links, copies = read_tables(spark, source, "loans", "loans_copies", "copies")
    loans = loans.filter(
        (col("loan_date") < lit(learn_before)) & col("user_id").isNotNull()
    )
    user_books = materialize(
        links_with_book_id(links.join(loans, "loan_id"), copies)
        .transform(in_tasks, links.count(), "user_id")
        .groupBy("user_id", "book_id")
        .agg(F.min("loan_date").alias("first_read"))
    )
    readers, network_ranking = run_concurrently(
        spark,
        lambda: materialize(_build_reader_profiles(user_books, loans)),
        lambda: _network_ranking(user_books),
    )
    branch_rankings, follow_ups = run_concurrently(
        spark,
        lambda: _branch_rankings(user_books, readers, network_ranking),
        lambda: materialize(
            _score_adjacent_reads(
                user_books, network_ranking, min_followers, min_follow_share
            )
        ),
    )

    # For a reader of n books, the top n + k of any ranking contain at least k unread ones. Readers
    # whose branch has fewer books than that also get candidates from the network-wide ranking.
    readers = readers.select(
        "user_id", "library_id", (col("n_known") + k).alias("depth")
    )
    fallback_readers = skew_join(
        readers, branch_rankings.groupBy("library_id").count(), "library_id", "left"
    )
    fallback_readers = fallback_readers.filter(or_zero("count") < col("depth"))
    candidates = union_all(
        df.select("user_id", "book_id", "score")
        for df in (
            *_branch_candidates(readers, branch_rankings),
            repeat_rows(fallback_readers, "depth", numbered="rank").join(
                network_ranking, "rank"
            ),
            user_books.withColumnRenamed("book_id", "read").join(follow_ups, "read"),
            user_books.withColumn("score", lit(None)),
        )
    )
    rank_window = Window.partitionBy("user_id").orderBy(desc("score"), "book_id")
    return (
        in_tasks(candidates, 3 * user_books.count() + k * readers.count(), "user_id")
        .groupBy("user_id", "book_id")
        .agg(
            F.max("score").alias("score"),
            bool_or(col("score").isNull()).alias("has_read"),
        )
        .filter(~col("has_read"))
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= k)
        .select("user_id", "place", "book_id", "score")
    )


def _build_reader_profiles(user_books: DataFrame, loans: DataFrame) -> DataFrame:
    """Return each reader's book count (`n_known`) and most-used `library_id`, if any."""
    primary_branches = (
        loans.dropna(subset="library_id")
        .groupBy("user_id", "library_id")
        .count()
        .groupBy("user_id")
        .agg(F.max(struct("count", "library_id"))["library_id"].alias("library_id"))
    )
    book_counts = user_books.groupBy("user_id").agg(count("*").alias("n_known"))
    return book_counts.join(primary_branches, "user_id", "left")


def _branch_candidates(
    readers: DataFrame, branch_rankings: DataFrame
) -> list[DataFrame]:
    """Join each reader to their branch's top `depth` books, split into head and tail ranks."""
    depth = col("depth")
    rank = col("rank")
    join_keys = ["library_id", "rank"]
    head_readers = readers.withColumn("depth", least(depth, lit(_HEAD_RANKS)))
    tail_readers = readers.filter(depth > _HEAD_RANKS).withColumn(
        "depth", depth - _HEAD_RANKS
    )
    max_depths = materialize(
        tail_readers.groupBy("library_id").agg(F.max(depth).alias("depth"))
    )
    tail = branch_rankings.withColumn("rank", rank - _HEAD_RANKS).join(
        max_depths, "library_id"
    )
    head, tail = materialize(branch_rankings.filter(rank <= _HEAD_RANKS)), tail.filter(
        rank.between(1, depth)
    )
    return [
        repeat_rows(reader_group, "depth", numbered="rank").join(books, join_keys)
        for reader_group, books in ((head_readers, head), (tail_readers, tail))
    ]


def _network_ranking(user_books: DataFrame) -> DataFrame:
    """Return each book's `n_readers`, share of all readers (`score`) and popularity `rank`."""
    total_readers = user_books.agg(count_distinct("user_id")).scalar()
    books = user_books.groupBy("book_id").agg(count("*").alias("n_readers"))
    books = books.withColumn("score", col("n_readers") / total_readers)
    return with_row_number(books, "rank", [desc("n_readers"), "book_id"])


def _branch_rankings(
    user_books: DataFrame, readers: DataFrame, network_ranking: DataFrame
) -> DataFrame:
    """Return the per-branch `score` and `rank` of each book read by that branch's readers."""
    readers = readers.dropna(subset="library_id")
    branch_sizes = readers.groupBy("library_id").agg(count("*").alias("size"))
    pseudocount = _PRIOR_BRANCH_READERS
    smoothed_share = (col("count") + pseudocount * col("score")) / (
        col("size") + pseudocount
    )
    reader_counts = (
        user_books.join(readers, "user_id").groupBy("library_id", "book_id").count()
    )
    scored = skew_join(
        reader_counts.join(network_ranking, "book_id"), branch_sizes, "library_id"
    ).select("library_id", "book_id", smoothed_share.alias("score"))
    return with_row_number(scored, "rank", [desc("score"), "book_id"], key="library_id")


def count_adjacent_reads(user_books: DataFrame) -> DataFrame:
    """Count the readers who read each (`read`, `book_id`) pair consecutively, in either order."""
    symmetric_pairs = stack(lit(2), "low", "high", "high", "low").alias(
        "read", "book_id"
    )
    with_next_book = with_lead(
        user_books, "next", col("book_id"), ["first_read", "book_id"], "user_id"
    )
    pairs = with_next_book.dropna(subset="next").select(
        least("book_id", "next").alias("low"), greatest("book_id", "next").alias("high")
    )
    return (
        group_in_tasks(pairs, user_books.count(), "low", "high")
        .count()
        .select(symmetric_pairs, "count")
    )


def _score_adjacent_reads(
    user_books: DataFrame,
    network_ranking: DataFrame,
    min_followers: int,
    min_share: float,
) -> DataFrame:
    return (
        count_adjacent_reads(user_books)
        .filter(col("count") >= min_followers)
        .join(network_ranking.select(col("book_id").alias("read"), "n_readers"), "read")
        .withColumn("score", col("count") / (col("n_readers") + _PRIOR_BOOK_READERS))
        .filter(col("score") >= min_share)
    )
