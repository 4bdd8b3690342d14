"""Test reports and desk jobs on a five-book sample dataset against hand-computed results."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from lendlake.jobs import desk
from lendlake.listings.loans import daily_charges, loans_still_out
from lendlake.plans import authors, books, branches, fees, readers
from lendlake.sources.snapshot import Snapshot
from tests.support import bag, collect_rows, write_tables

day = date.fromisoformat
BIRTH_DATE = day("1980-01-01")
CHECKOUTS = [(1, 1), (1, 2), (4, 2), (5, 1), (5, 3), (2, 4), (9, 4), (5, 9), (5, None)]
LINKS = [(3, 2), (2, 2), (4, 2), (3, 2), (1, None), (9, 1)]
EXTENSIONS = [(2, 50), (2, 6), (2, 5), (3, 1), (9, 1), (1, None)]
REQUESTS = [
    *(("checkout", user_id, copy_id, None, None) for copy_id, user_id in CHECKOUTS),
    *(("link", None, copy_id, loan_id, None) for loan_id, copy_id in LINKS),
    *(("extend", None, None, loan_id, days) for loan_id, days in EXTENSIONS),
]
TABLES = {
    "countries": [
        (1, "Hrvatska", 4, Decimal("1200.50")),
        (2, "Slovenija", 2, Decimal("1450.00")),
        (3, "Austrija", 9, Decimal("2600.00")),
    ],
    "authors": [
        (1, "Ana", "Horvat", BIRTH_DATE, 1, "Ž"),
        (2, "Ivo", "Kovač", BIRTH_DATE, 1, "M"),
        (3, "Željka", "Novak", BIRTH_DATE, 2, "F"),
        (4, "Sam", "Babić", BIRTH_DATE, None, None),
    ],
    "books": [
        (1, "Atlas", day("2019-01-01"), "Znanstvena"),
        (2, "Boje", day("2022-12-31"), "Umjetnička"),
        (3, "Crte", day("2019-01-01"), "Lektira"),
        (4, "Boje", day("2023-01-01"), "Umjetnička"),
        (5, "Dnevnik", day("2018-05-05"), None),
    ],
    "book_authors": [
        (1, 1, 1, "Glavni"),
        (2, 1, 3, "Glavni"),
        (3, 2, 1, "Glavni"),
        (4, 2, 2, "Sporedni"),
        (5, 4, 3, "Glavni"),
        (6, 5, 2, "Glavni"),
    ],
    "libraries": [
        (library_id, name, "08:00:00", "20:00:00")
        for library_id, name in enumerate(["Centar", "Obala", "Brdo"], 1)
    ],
    "copies": [(1, 3, 1), (2, 1, 1), (3, 1, 2), (4, 2, 2), (5, 5, 1)],
    "users": [
        (1, "Mia", "Perić", BIRTH_DATE, None),
        (2, "Mia", "Perić", BIRTH_DATE, None),
        (3, "Luka", "Jurić", BIRTH_DATE, None),
        (4, "Eva", "Marić", BIRTH_DATE, None),
    ],
    "loans": [
        (1, 1, 1, day("2023-12-01"), day("2023-12-21"), None),
        (2, 2, 2, day("2023-12-31"), day("2024-01-20"), None),
        (3, 1, 3, day("2023-11-30"), day("2023-12-20"), day("2023-11-30")),
        (4, 3, 3, day("2024-01-15"), day("2024-02-04"), None),
    ],
    "loans_copies": [(1, 2), (2, 3), (3, 2), (3, 5)],
    "desk_requests": [
        (seq, kind, datetime(2024, 1, 15, 9), 1, *arguments)
        for seq, (kind, *arguments) in enumerate(REQUESTS, 1)
    ],
}
EXPECTED = {
    authors.author_profiles: [
        ("Ana", "Horvat", "ŽENSKI", "Hrvatska", Decimal("1200.50")),
        ("Ivo", "Kovač", "MUŠKI", "Hrvatska", Decimal("1200.50")),
        ("Željka", "Novak", "OSTALO", "Slovenija", Decimal("1450.00")),
        ("Sam", "Babić", "NEPOZNATO", None, None),
    ],
    authors.main_author_citations: [
        ("Atlas", day("2019-01-01"), "Horvat, A; Novak, Ž; ")
    ],
    authors.authors_published_between: [
        (1, "Ana", "Horvat"),
        (2, "Ivo", "Kovač"),
        (3, "Željka", "Novak"),
    ],
    authors.genre_books_by_country: [("Hrvatska", 1), ("Slovenija", 1)],
    authors.first_released_book: [
        (1, "Ana", "Horvat", "Atlas"),
        (1, "Ana", "Horvat", "Crte"),
        (2, "Ivo", "Kovač", "Dnevnik"),
        (3, "Željka", "Novak", "Atlas"),
        (3, "Željka", "Novak", "Crte"),
        (4, "Sam", "Babić", None),
    ],
    authors.next_released_book: [
        *[(1, "Hrvatska", "Boje"), (1, "Hrvatska", None)] * 2,
        (2, "Slovenija", "Boje"),
        (2, "Slovenija", None),
        (None, None, None),
    ],
    authors.top_authors_by_wealth: [
        (1, "Ana", "Horvat", Decimal("1.71")),
        (2, "Ivo", "Kovač", Decimal("1.71")),
        (3, "Željka", "Novak", Decimal("1.00")),
    ],
    books.period_loan_status: [
        *[("Atlas", "Posuđeno")] * 2,
        *[(title, None) for title in ("Atlas", "Boje", "Crte", "Dnevnik")],
    ],
    books.readers_per_title: [("Atlas", 3), ("Dnevnik", 1)],
    books.books_with_many_open_loans: [],
    books.avg_loans_per_copy_by_country: [
        (1, "Hrvatska", Decimal("1.50")),
        (None, "Nepoznato", Decimal("1.00")),
    ],
    branches.top_libraries_by_copies: [(1, "Centar", 3), (2, "Obala", 2)],
    readers.users_with_open_loans: [("Mia", "Perić"), ("Luka", "Jurić")],
    fees.loan_fees: [
        (loan_id, Decimal(fee))
        for loan_id, fee in enumerate(["23.00", "4.30", "23.50", "0"], 1)
    ],
    fees.user_fee_status: [
        (1, "Mia", "Perić", "23.00e"),
        (2, "Mia", "Perić", "4.30e"),
        (3, "Luka", "Jurić", "0.0e"),
        (4, "Eva", "Marić", "0.0e"),
    ],
}


@pytest.fixture(scope="module")
def library(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("example"), TABLES)


@pytest.mark.parametrize("report", EXPECTED, ids=lambda report: report.__name__)
def test_report_returns_expected_rows(spark, library, report):
    assert bag(report(spark, library)) == bag(EXPECTED[report])


def test_unknown_genre_has_zero_loan_count(spark, library):
    rows = collect_rows(books.author_genre_loans(spark, library))
    assert len(rows) == 16
    nonzero_counts = [(row[0], *row[3:]) for row in rows if row[4]]
    assert nonzero_counts == [(1, "Znanstvena", 3), (3, "Znanstvena", 3)]


def test_reports_accept_parameters_and_dataframes(spark, library):
    dataframes = dict(Snapshot(spark, library))
    assert bag(books.books_with_many_open_loans(spark, dataframes, min_loans=2)) == [
        (1, "Atlas", 2)
    ]
    assert bag(fees.loan_fees(spark, dataframes, as_of=day("2023-12-02")))[0] == (
        1,
        Decimal("1.00"),
    )


def test_daily_charges_sum_to_fee_for_each_open_loan(spark, small):
    open_loans_df = loans_still_out(spark, small)
    fees_df = (
        fees.loan_fees(spark, small)
        .join(open_loans_df, "loan_id", "semi")
        .filter("fee > 0")
    )
    assert (
        bag(daily_charges(spark, small).groupBy("loan_id").sum("rate"))
        == bag(fees_df)
        != []
    )


def test_checkouts(spark, library):
    decisions = bag(desk.checkout_copies(spark, library))
    assert [row[3] for row in decisions] == [
        *[
            "accepted",
            "already_loaned",
            "accepted",
            "second_loan_today",
            "second_loan_today",
        ],
        *["already_loaned", "unknown_copy", "unknown_user", "null_argument"],
    ]
    assert [row[4:] for row in decisions if row[4]] == [
        (5, 1, day("2024-01-15"), day("2024-02-04")),
        (7, 2, day("2024-01-15"), day("2024-02-04")),
    ]


def test_links(spark, library):
    statuses = [row[3] for row in bag(desk.admit_loan_copies(spark, library))]
    assert statuses == ["accepted"] * 3 + ["limit_reached", "accepted", "unknown_loan"]


def test_extensions(spark, library):
    assert [row[3:] for row in bag(desk.extend_loans(spark, library))] == [
        ("accepted", day("2024-03-10")),
        ("beyond_cap", day("2024-03-10")),
        ("accepted", day("2024-03-15")),
        ("already_returned", day("2023-12-20")),
        ("unknown_loan", None),
        ("accepted", None),
    ]
