"""Tests for diffing and rebuilding release-date listings from their factorized representation."""

import random
from collections import Counter
from datetime import date

from lendlake.operators.day_listings import DayListing
from lendlake.operators.slices import slice_tables
from lendlake.schema import AUTHORS, BOOK_AUTHORS
from tests.support import bag, create_df, collect_row_metrics

LISTERS_SCHEMA = "who long, release_date date, title string, times long"
BOOKS_SCHEMA = "book_id long, release_date date, title string"
DAYS = [date(2020, 1, day) for day in range(1, 6)]


def make_day_listing(spark, listers, books):
    return DayListing(
        create_df(spark, LISTERS_SCHEMA, listers), create_df(spark, BOOKS_SCHEMA, books)
    )


def reference_listing(listers, books):
    row_counts = Counter()
    for lister_id, day, own_title, multiplicity in listers:
        for title in (
            [title for _, release_date, title in books if release_date == day]
            if day
            else [own_title]
        ):
            row_counts[lister_id, title] += multiplicity
    return row_counts


def test_rows_and_diffs_match_materialized_listings(spark):
    rng = random.Random(1)
    titles = [None, *"abcdefghijklmnopqrstuvwxyz"]
    listers = [(n % 5 or None, rng.choice(DAYS), None, n % 3 + 1) for n in range(20)]
    listers += [(n % 5, None, rng.choice(titles), n % 2 + 1) for n in range(10)]
    books = [(n, rng.choice(DAYS), rng.choice(titles)) for n in range(30)]
    rng.shuffle(listers)
    old = (listers[6:], books[5:])
    new = (listers[:-6], books[:-5])
    expected_diff = reference_listing(*new)
    expected_diff.subtract(reference_listing(*old))
    diff_df = make_day_listing(spark, *old).differences_to(
        make_day_listing(spark, *new)
    )
    assert bag(diff_df) == bag((*row, n) for row, n in expected_diff.items() if n)
    subset_df, remaining_df = (
        make_day_listing(spark, *new).rows_in(buckets, 3) for buckets in ([1], [0, 2])
    )
    assert Counter(
        bag(subset_df.union(remaining_df).drop("folder"))
    ) == reference_listing(*new)


def test_new_title_on_skewed_date_does_not_shuffle_full_listing(spark):
    listers = [(n, DAYS[0], None, 1) for n in range(1_500)]
    books = [(n, DAYS[0], f"title {n}") for n in range(1_500)]
    diff_df = make_day_listing(spark, listers, books[1:]).differences_to(
        make_day_listing(spark, listers, books)
    )
    assert bag(diff_df) == [(n, "title 0", 1) for n in range(1_500)]
    assert collect_row_metrics(diff_df)["shuffled"] < 100


def test_related_tables_are_sliced_only_for_selective_filters(spark):
    ids_df = spark.range(100).toDF("author_id")
    tables = {"authors": ids_df, "book_authors": ids_df}
    join_path = [AUTHORS, BOOK_AUTHORS]
    assert (
        slice_tables(tables, ids_df.filter("author_id < 5"), join_path)[
            "book_authors"
        ].count()
        == 5
    )
    assert (
        slice_tables(tables, ids_df.filter("author_id < 90"), join_path)["book_authors"]
        is ids_df
    )
