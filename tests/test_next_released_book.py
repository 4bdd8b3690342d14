"""The next-release output is much larger than its input tables and is never shuffled."""

from datetime import date

from lendlake.plans.authors import next_released_book
from tests.support import bag, create_df, collect_row_metrics


def test_only_input_rows_are_shuffled_when_many_books_share_release_date(spark):
    ids = range(1, 201)
    books = [
        (0, "debut", date(2000, 1, 1)),
        *((n, f"title {n}", date(2020, 1, 1)) for n in ids),
    ]
    book_authors = [(n, book) for n in ids for book in (0, n)]
    tables = {
        "authors": create_df(
            spark, "author_id long, country_id long", [(n, n) for n in ids]
        ),
        "countries": create_df(
            spark, "country_id long, name string", [(n, str(n)) for n in ids]
        ),
        "books": create_df(
            spark, "book_id long, title string, release_date date", books
        ),
        "book_authors": create_df(spark, "author_id long, book_id long", book_authors),
    }
    result_df = next_released_book(spark, tables)
    titles = [None, *(f"title {n}" for n in ids)]
    assert bag(result_df) == bag((n, str(n), title) for n in ids for title in titles)
    assert collect_row_metrics(result_df)["shuffled"] < 4_000
