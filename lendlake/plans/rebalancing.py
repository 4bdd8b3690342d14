"""Inventory rebalancing: transfer underused copies to branches with unmet demand."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count_distinct,
    desc,
    explode,
    floor,
    greatest,
    lit,
    sequence,
)

from lendlake.functions.loans import is_loaned_between
from lendlake.functions.numbers import or_zero
from lendlake.operators.lending import (
    copies_on_loan,
    links_with_book_id,
    loans_per_copy,
)
from lendlake.operators.ordering import with_row_number
from lendlake.policy import DEFAULT_AS_OF
from lendlake.session import map_concurrently, run_concurrently
from lendlake.sources.desk import CHECKOUT, filter_by_kind
from lendlake.sources.scratch import materialize
from lendlake.sources.tables import Source, read_tables

_SHELF_KEYS = ["book_id", "library_id"]


def rebalance_copies(
    spark: SparkSession,
    source: Source,
    as_of: date = DEFAULT_AS_OF,
    readers_per_copy: int = 2,
    max_recent_loans: int = 1,
    min_requesters: int = 3,
) -> DataFrame:
    """Propose transfers of spare copies between branches, one row per copy.

    A branch has a shortage of a book if at least `min_requesters` borrowers requested it there and
    none of its own copies is available. It needs one copy per `readers_per_copy` requesters. A copy
    is spare if it is available, was lent at most `max_recent_loans` times in the year ending on
    `as_of`, and its book has no requests at its own branch. For each book, the least used spare
    copies are allocated first, each to the branch with the most requesters per copy.
    """
    copies, libraries, loans, links, requests = read_tables(
        spark, source, "copies", "libraries", "loans", "loans_copies", "desk_requests"
    )
    checkout_requests = filter_by_kind(requests, CHECKOUT).join(
        libraries, "library_id", "semi"
    )
    n_requesters = count_distinct("user_id").alias("n_asking")
    demand = (
        links_with_book_id(checkout_requests, copies)
        .groupBy(_SHELF_KEYS)
        .agg(n_requesters)
    )
    available = (
        copies.dropna()
        .join(libraries, "library_id", "semi")
        .join(copies_on_loan(links, loans), "copy_id", "anti")
    )
    demand, available = map_concurrently(spark, materialize, [demand, available])
    loan_counts = loans_per_copy(
        links, loans.filter(is_loaned_between(as_of - timedelta(days=364), as_of))
    )
    shortages, spare_copies = run_concurrently(
        spark,
        lambda: _rank_shortages(
            demand.filter(col("n_asking") >= min_requesters),
            available,
            readers_per_copy,
        ),
        lambda: _rank_spare_copies(demand, available, loan_counts, max_recent_loans),
    )
    return spare_copies.join(shortages, ["book_id", "priority"]).select(
        "copy_id",
        "book_id",
        "from_library_id",
        "to_library_id",
        "priority",
        "n_recent_loans",
        "n_asking",
    )


def _rank_shortages(
    demand: DataFrame, available: DataFrame, readers_per_copy: int
) -> DataFrame:
    """Return one row per copy needed, ranked within each book by descending requesters per copy."""
    copies_needed = greatest(floor(col("n_asking") / readers_per_copy), lit(1))
    shortages = (
        demand.join(available.select(_SHELF_KEYS).distinct(), _SHELF_KEYS, "anti")
        .withColumn("nth_copy", explode(sequence(lit(1), copies_needed)))
        .select(
            "book_id",
            col("library_id").alias("to_library_id"),
            "n_asking",
            (col("n_asking") / col("nth_copy")).alias("pressure"),
        )
    )
    return with_row_number(
        shortages, "priority", [desc("pressure"), "to_library_id"], key="book_id"
    )


def _rank_spare_copies(
    demand: DataFrame, available: DataFrame, loan_counts: DataFrame, max_loans: int
) -> DataFrame:
    """Return the spare copies, ranked within each book by ascending recent loan count."""
    spare_copies = (
        available.join(demand, _SHELF_KEYS, "anti")
        .join(loan_counts, "copy_id", "left")
        .withColumn("n_recent_loans", or_zero("n_loans"))
        .filter(col("n_recent_loans") <= max_loans)
        .withColumnRenamed("library_id", "from_library_id")
    )
    return with_row_number(
        spare_copies, "priority", ["n_recent_loans", "copy_id"], key="book_id"
    )
