"""Incremental refresh specs: each standard report's keys and which of them a change can affect.

A report is the union of independent groups of rows, keyed by author, title or borrower, for
example. An update's effect is therefore computed by running the report before and after it, on
tables filtered to the affected keys. Rankings and overall means cannot be split this way, so they
are derived from a stored aggregate table that can. The same approach is used for listings of whole
release dates, whose groups are too large.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from lendlake.functions.loans import is_open
from lendlake.operators.fees import branch_genres
from lendlake.operators.slices import Changes, diff_row_counts
from lendlake.plans.authors import (
    author_wealth,
    debut_listings,
    richest_authors,
    successor_listings,
    with_country_name,
)
from lendlake.plans.books import lendings_per_copy, mean_lendings_by_country
from lendlake.plans.branches import largest_libraries
from lendlake.schema import (
    AUTHORS,
    BOOKS,
    COPIES,
    COUNTRIES,
    LIBRARIES,
    LINKS,
    LOANS,
    USERS,
    Table,
)
from lendlake.schema import BOOK_AUTHORS as CREDITS
from lendlake.sources.tables import Tables

UPDATED_TABLES = (COUNTRIES, AUTHORS, BOOKS, CREDITS, LIBRARIES, COPIES, USERS, LOANS)


class IncrementalAggregate(NamedTuple):
    """An aggregate that `finish` turns into a report. `also_read` gives its other input changes."""

    compute: Callable[[Tables], DataFrame]
    finish: Callable[[DataFrame, Tables], DataFrame]
    also_read: Callable[[Changes], list[DataFrame]]


class ListingAggregate(NamedTuple):
    """The aggregate behind a `DayListing`. `named` adds any names that its lister rows need."""

    compute: Callable[[Tables], DataFrame]
    named: Callable[[DataFrame, Tables], DataFrame] = lambda totals, _: totals


class RefreshSpec(NamedTuple):
    """Incremental refresh rules for a report or its `totals`, keyed by `columns` of `chain[0]`.

    `affected` returns rows covering at least the keys whose results may have changed. The rest of
    `chain` lists the tables that can be filtered to related rows; see `slices.slice_tables`.
    """

    columns: Sequence[str]
    chain: Sequence[Table]
    affected: Callable[[Changes], list[DataFrame]]
    totals: IncrementalAggregate | ListingAggregate | None = None


def _name_changes(changes: Changes, table: Table) -> DataFrame:
    return changes.rows(table, "name", "surname")


def _credit_changes(changes: Changes) -> DataFrame:
    return changes.rows(CREDITS, "book_id", "author_id")


def _affected_copies(changes: Changes, loan_column: str) -> list[DataFrame]:
    """Return copies whose `book_id` changed or that are on a loan whose `loan_column` changed."""
    links = changes.follow(LINKS, "loan_id", changes.rows(LOANS, loan_column))
    return [changes.rows(COPIES, "book_id"), changes.follow(COPIES, "copy_id", links)]


def _affected_profiles(changes: Changes) -> list[DataFrame]:
    country_changes = changes.rows(COUNTRIES, "name", "average_salary")
    author_changes = changes.rows(AUTHORS, "name", "surname", "gender", "country_id")
    return [author_changes, changes.follow(AUTHORS, "country_id", country_changes)]


def _affected_cited_books(changes: Changes) -> list[DataFrame]:
    credit_changes = changes.rows(CREDITS, "book_id", "author_id", "authorship_type")
    renamed_author_credits = changes.follow(
        CREDITS, "author_id", _name_changes(changes, AUTHORS)
    )
    book_changes = changes.rows(BOOKS, "title", "release_date", "book_type")
    return [
        book_changes,
        changes.follow(BOOKS, "book_id", credit_changes, renamed_author_credits),
    ]


def _affected_loaned_books(loan_column: str) -> Callable[[Changes], list[DataFrame]]:
    return lambda changes: [
        changes.rows(BOOKS, "title"),
        changes.follow(BOOKS, "book_id", *_affected_copies(changes, loan_column)),
    ]


def _affected_borrowers(changes: Changes) -> list[DataFrame]:
    loan_changes = changes.rows(LOANS, "user_id", "returned_date").filter(is_open())
    return [
        _name_changes(changes, USERS),
        changes.follow(USERS, "user_id", loan_changes),
    ]


def _affected_published_authors(changes: Changes) -> list[DataFrame]:
    affected_credits = changes.follow(
        CREDITS, "book_id", changes.rows(BOOKS, "release_date")
    )
    return [_name_changes(changes, AUTHORS), _credit_changes(changes), affected_credits]


def _affected_genre_countries(changes: Changes) -> list[DataFrame]:
    affected_credits = changes.follow(
        CREDITS, "book_id", changes.rows(BOOKS, "book_type")
    )
    authors = changes.follow(
        AUTHORS, "author_id", _credit_changes(changes), affected_credits
    )
    countries = changes.follow(
        COUNTRIES, "country_id", authors, changes.rows(AUTHORS, "country_id")
    )
    return [changes.rows(COUNTRIES, "name"), countries]


def _affected_genre_authors(changes: Changes) -> list[DataFrame]:
    """Return affected authors. Each has a row per genre, so a new or removed genre affects all."""
    genre_changes = changes.rows(BOOKS, "book_type")
    genres = (
        t[BOOKS.name].select("book_type").distinct()
        for t in (changes.before, changes.after)
    )
    if not genre_changes.isEmpty() and not diff_row_counts(*genres).isEmpty():
        return [changes.after[AUTHORS.name]]
    affected_credits = changes.follow(
        CREDITS, "book_id", genre_changes, changes.rows(COPIES, "book_id")
    )
    return [_name_changes(changes, AUTHORS), _credit_changes(changes), affected_credits]


def _affected_fee_users(changes: Changes) -> list[DataFrame]:
    loan_changes = changes.rows(
        LOANS, "library_id", "user_id", "loan_date", "returned_date"
    )
    affected = [_name_changes(changes, USERS), loan_changes.filter(is_open())]
    stock_changes = [
        changes.rows(COPIES, "book_id", "library_id"),
        changes.rows(BOOKS, "book_type"),
    ]
    if not all(df.isEmpty() for df in stock_changes):
        versions = (changes.before, changes.after)
        tariff_changes = diff_row_counts(
            *(branch_genres(t[COPIES.name], t[BOOKS.name]) for t in versions)
        )
        affected.append(
            changes.follow(LOANS, "library_id", tariff_changes).filter(is_open())
        )
    return affected


def _authors_of_changed_books(changes: Changes) -> list[DataFrame]:
    book_changes = changes.rows(BOOKS, "title", "release_date")
    return [_credit_changes(changes), changes.follow(CREDITS, "book_id", book_changes)]


def _affected_debut_authors(changes: Changes) -> list[DataFrame]:
    return [_name_changes(changes, AUTHORS), *_authors_of_changed_books(changes)]


def _affected_successor_authors(changes: Changes) -> list[DataFrame]:
    return [changes.rows(AUTHORS, "country_id"), *_authors_of_changed_books(changes)]


def _affected_wealth_authors(changes: Changes) -> list[DataFrame]:
    credits = _credit_changes(changes)
    return [
        credits,
        changes.follow(CREDITS, "book_id", credits, changes.rows(COPIES, "book_id")),
    ]


_HOLDINGS_AGGREGATE = IncrementalAggregate(
    lambda t: t[COPIES.name]
    .groupBy("library_id")
    .agg(count("*").alias("n_copies"))
    .join(t[LIBRARIES.name], "library_id", "semi"),
    lambda holdings, t: largest_libraries(holdings, t[LIBRARIES.name]),
    lambda changes: [changes.rows(LIBRARIES, "name")],
)
_LENDINGS_AGGREGATE = IncrementalAggregate(
    lambda t: lendings_per_copy(t[LINKS.name], t[COPIES.name], t[BOOKS.name]),
    lambda lendings, t: mean_lendings_by_country(
        lendings, t[AUTHORS.name], t[COUNTRIES.name]
    ),
    lambda changes: [
        changes.rows(AUTHORS, "country_id"),
        changes.rows(COUNTRIES, "name"),
    ],
)
_WEALTH_AGGREGATE = IncrementalAggregate(
    lambda t: author_wealth(t[CREDITS.name], t[COPIES.name]).join(
        t[AUTHORS.name], "author_id", "semi"
    ),
    lambda wealth, t: richest_authors(wealth, t[AUTHORS.name]),
    lambda changes: [_name_changes(changes, AUTHORS)],
)
_DEBUTS_AGGREGATE = ListingAggregate(
    lambda t: debut_listings(t[AUTHORS.name], t[CREDITS.name], t[BOOKS.name])
)
_SUCCESSORS_AGGREGATE = ListingAggregate(
    lambda t: successor_listings(t[AUTHORS.name], t[CREDITS.name], t[BOOKS.name]),
    lambda listings, t: with_country_name(listings, t[COUNTRIES.name]),
)

_BOOK_LOAN_TABLES = (BOOKS, COPIES, LINKS, LOANS)

REFRESH_SPECS = {
    "author_profiles": RefreshSpec(["author_id"], [AUTHORS], _affected_profiles),
    "main_author_citations": RefreshSpec(
        ["title", "release_date"], [BOOKS, CREDITS], _affected_cited_books
    ),
    "period_loan_status": RefreshSpec(
        ["title"], _BOOK_LOAN_TABLES, _affected_loaned_books("loan_date")
    ),
    "top_libraries_by_copies": RefreshSpec(
        ["library_id"],
        [LIBRARIES, COPIES],
        lambda c: [c.rows(COPIES, "library_id")],
        _HOLDINGS_AGGREGATE,
    ),
    "readers_per_title": RefreshSpec(
        ["title"], _BOOK_LOAN_TABLES, _affected_loaned_books("user_id")
    ),
    "users_with_open_loans": RefreshSpec(
        ["name", "surname"], [USERS, LOANS], _affected_borrowers
    ),
    "authors_published_between": RefreshSpec(
        ["author_id"], [AUTHORS, CREDITS], _affected_published_authors
    ),
    "genre_books_by_country": RefreshSpec(
        ["name"], [COUNTRIES, AUTHORS, CREDITS], _affected_genre_countries
    ),
    "author_genre_loans": RefreshSpec(
        ["author_id"], [AUTHORS, CREDITS, COPIES, LINKS], _affected_genre_authors
    ),
    "user_fee_status": RefreshSpec(["user_id"], [USERS, LOANS], _affected_fee_users),
    "first_released_book": RefreshSpec(
        ["author_id"], [AUTHORS, CREDITS], _affected_debut_authors, _DEBUTS_AGGREGATE
    ),
    "next_released_book": RefreshSpec(
        ["author_id"],
        [AUTHORS, CREDITS],
        _affected_successor_authors,
        _SUCCESSORS_AGGREGATE,
    ),
    "books_with_many_open_loans": RefreshSpec(
        ["book_id"], _BOOK_LOAN_TABLES, _affected_loaned_books("returned_date")
    ),
    "avg_loans_per_copy_by_country": RefreshSpec(
        ["copy_id"],
        [COPIES, LINKS],
        lambda c: [c.rows(COPIES, "book_id")],
        _LENDINGS_AGGREGATE,
    ),
    # CREDITS appears twice because an author's share of a book depends on all of its credits.
    "top_authors_by_wealth": RefreshSpec(
        ["author_id"],
        [AUTHORS, CREDITS, COPIES, CREDITS],
        _affected_wealth_authors,
        _WEALTH_AGGREGATE,
    ),
}
