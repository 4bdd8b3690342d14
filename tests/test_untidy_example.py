"""Test reports and listings on `untidy_example` against results hand-computed from their specs."""

from datetime import timedelta
from decimal import Decimal
from itertools import product
from math import sqrt

import pytest

from lendlake.jobs import desk, exports
from lendlake.listings import branches as branch_listings
from lendlake.listings import catalogue, people
from lendlake.listings import loans as loan_listings
from lendlake.plans import (
    authors,
    books,
    branches,
    dashboards,
    duplicates,
    fees,
    import_checks,
    loans,
    networks,
    previews,
    readers,
    stock,
)
from lendlake.policy import ART, BORROWED, SCHOOL_READING, SCIENCE, UNKNOWN
from lendlake.sources.snapshot import Snapshot
from tests.support import assert_same_rows, bag, collect_rows, write_tables
from tests.untidy_example import LINES, LINK_REQUESTS, LOANS, TABLES, day

DECEMBER = "2023-12"
NEW_YEARS_EVE = day("2023-12-31")
DEBUT = day("2019-01-01")
LATEST = day("2024-01-10")
TITLES = {
    1: " ATLAS",
    2: "Atlas",
    3: "Atlas",
    4: "Boje",
    5: "Dnevnik",
    6: "Atlas",
    7: None,
}
HOLDINGS = {
    (1, SCIENCE): 2,
    (1, SCHOOL_READING): 1,
    (1, UNKNOWN): 1,
    (2, ART): 1,
    (2, SCIENCE): 1,
}
CIRCULATION = [
    (1, SCHOOL_READING, DECEMBER, 1, 1, 1),
    (1, SCIENCE, DECEMBER, 4, 2, 1),
    (2, SCIENCE, DECEMBER, 1, 1, 1),
    (2, ART, DECEMBER, 1, 1, 1),
    (2, UNKNOWN, "2022-12", 1, 1, 1),
    (None, UNKNOWN, "2023-11", 1, 1, 0),
]
LINE_IDS_BY_VALIDATION_STATUS = {
    "bad_type": [2, 7, 8],
    "bad_domain": [3],
    "missing_value": [4, 6],
    "malformed": [9],
}

EXPECTED_RULES_AND_CHECKS = {
    loans.normalize_returned_date: [
        (*LOANS[1][:5], None, True),
        *((*LOANS[n], False) for n in (2, 3, 4, 5, 6)),
    ],
    loans.default_due_date: [
        (4, 2, 3, day("2022-12-05"), day("2022-12-25"), day("2022-12-05"), True),
        *((*LOANS[n], False) for n in (1, 2, 3, 5, 6)),
    ],
    loans.loan_rule_audit: [
        (1, "repeated_link"),
        *product([3], ["second_loan_that_day", "before_release"]),
        (4, "no_due_date"),
        *product([5], ["returned_before_loan", "due_before_loan", "no_copies"]),
        *product([6], ["future_loan", "no_copies"]),
    ],
    import_checks.check_not_null: [(2, "users", "name"), (4, "books", "release_date")],
    import_checks.check_primary_key: [
        ("users", 1, "already_stored", 1, 2),
        ("books", 50, "repeated", 2, 3),
        ("copies", None, "null_key", 1, 6),
    ],
    import_checks.check_foreign_key: [
        (5, "copies", "library_id", "libraries", 7),
        (7, "copies", "book_id", "books", 60),
    ],
    import_checks.check_domain: [("book_type", "lektira", 2, 3)],
    import_checks.check_type_limits: [
        (2, "users", "date_of_birth", "bad_date", 10),
        (2, "users", "gender", "too_long", 2),
        (7, "copies", "copy_id", "bad_number", 7),
        (7, "copies", "library_id", "bad_number", 1),
        (8, "libraries", "opening_hour", "bad_time", 8),
    ],
    import_checks.unsound_lines: [
        (n, *LINES[n][:2], status, LINES[n][2])
        for status, line_ids in LINE_IDS_BY_VALIDATION_STATUS.items()
        for n in line_ids
    ],
    previews.typed_scan: TABLES["loans"],
    previews.table_after_inserts: [*TABLES["copies"], (9, 1, None)],
    previews.generated_ids: [(1, 5)],
    previews.loans_after_extensions: [
        (2, 1, 1, NEW_YEARS_EVE, day("2024-01-17"), None),
        *(LOANS[n] for n in (1, 3, 4, 5, 6)),
    ],
    duplicates.duplicate_books: [(1, 1, 2, 3), (2, 1, 2, 1)],
    duplicates.duplicate_user_groups: [(1, 1, 3, 2), (2, 1, 3, 2), (4, 1, 3, 2)],
}
EXPECTED_REPORTS = {
    fees.overdue_fees: [(1, 3, 2, Decimal("2.20")), (2, 3, 2, Decimal("1.40"))],
    fees.user_overdue_balance: [
        (1, 1, Decimal("1.40"), "1.40e"),
        *((user_id, 0, 0, "ČISTO") for user_id in (2, 3, 4)),
    ],
    fees.monthly_fee_statement: [
        (2, DECEMBER, 1, 1, 1, Decimal("0.50")),
        (2, "2024-01", 1, 15, 4, Decimal("7.50")),
        (3, DECEMBER, 1, 1, 1, Decimal("0.20")),
        (3, "2024-01", 1, 15, 4, Decimal("4.10")),
    ],
    authors.own_first_book: [
        (1, "Ana", "Horvat", None, None, None, 0),
        (2, "Ivo", "Kovač", 1, "Atlas", DEBUT, 3),
        (3, "Željka", "Šarić", 1, "Atlas", DEBUT, 1),
        (4, "Sam", "Horvat", None, None, None, 0),
    ],
    authors.second_book_by_country: [
        (1, "Hrvatska", 2, " ATLAS", DEBUT),
        (2, "Slovenija", None, None, None),
        (3, "Austrija", None, None, None),
    ],
    networks.coauthor_groups: [(1, 1, 1), (2, 2, 2), (3, 2, 2), (4, 4, 1)],
    books.loans_per_copy_by_author_country: [
        (1, "Hrvatska", 3, Decimal("1.44")),
        (2, "Slovenija", 1, Decimal("2.33")),
        (None, UNKNOWN, 1, 1),
    ],
    books.top_books_per_library: [
        (1, 2023, 1, 1, "Atlas", 2),
        (1, 2023, 2, 2, " ATLAS", 1),
        (2, 2022, 1, 4, "Dnevnik", 1),
        (2, 2023, 1, 1, "Atlas", 1),
        (2, 2023, 2, 3, "Boje", 1),
    ],
    books.book_demand_classes: [
        (1, 7, 1, 0, "A"),
        (2, 1, 2, 7, "A"),
        (3, 1, 3, 8, "B"),
        (4, 1, 4, 9, "B"),
    ],
    branches.circulation_rollup: [
        *((0, *row) for row in CIRCULATION),
        *(
            (1, library_id, genre, None, *counts)
            for library_id, genre, _, *counts in CIRCULATION
        ),
        (2, 1, None, DECEMBER, 5, 2, 1),
        (2, 2, None, DECEMBER, 2, 1, 1),
        (2, 2, None, "2022-12", 1, 1, 1),
        (2, None, None, "2023-11", 1, 1, 0),
        (3, 1, None, None, 5, 2, 1),
        (3, 2, None, None, 3, 2, 2),
        (3, None, None, None, 1, 1, 0),
        (4, None, SCHOOL_READING, DECEMBER, 1, 1, 1),
        (4, None, SCIENCE, DECEMBER, 5, 3, 1),
        (4, None, ART, DECEMBER, 1, 1, 1),
        (4, None, UNKNOWN, "2022-12", 1, 1, 1),
        (4, None, UNKNOWN, "2023-11", 1, 1, 0),
        (5, None, SCHOOL_READING, None, 1, 1, 1),
        (5, None, SCIENCE, None, 5, 3, 1),
        (5, None, ART, None, 1, 1, 1),
        (5, None, UNKNOWN, None, 2, 2, 1),
        (6, None, None, DECEMBER, 7, 3, 1),
        (6, None, None, "2022-12", 1, 1, 1),
        (6, None, None, "2023-11", 1, 1, 0),
        (7, None, None, None, 9, 5, 2),
    ],
    branches.overdue_aging: [(1, "1-7", 1, 1, 3)],
    branches.return_curve: [(1, 23, 1, 1, 0.0), (2, 0, 2, 1, 0.5)],
    branches.branch_flows: [(1, 2, 2, 2, 1), (2, 1, 1, 1, -1)],
    branches.staff_workload: [
        (1, 2, 4, 2, 12 * 3600, 1.0, 2 / (12 * 365)),
        (2, 0, 2, 1, 4 * 3600, None, 1 / (4 * 365)),
        (3, 0, 0, 0, 24 * 3600, None, 0.0),
    ],
    readers.reader_demographics: [
        ("0-14", "ŽENSKI", SCHOOL_READING, 1, 1),
        ("0-14", "ŽENSKI", SCIENCE, 2, 1),
        ("15-24", "ŽENSKI", SCIENCE, 3, 1),
        ("15-24", "ŽENSKI", ART, 1, 1),
        (UNKNOWN, "MUŠKI", UNKNOWN, 1, 1),
    ],
    readers.cohort_retention: [
        ("2022-12", 0, 1, 1, 1.0),
        ("2022-12", 13, 1, 1, 1.0),
        (DECEMBER, 0, 1, 1, 1.0),
    ],
    stock.copy_period_flags: [
        *(
            (copy_id, TITLES[copy_id], n, BORROWED)
            for copy_id, n in [(1, 1), (2, 3), (3, 1), (4, 1)]
        ),
        *((copy_id, TITLES[copy_id], 0, None) for copy_id in (5, 6, 7)),
    ],
    stock.book_availability: [
        (1, 1, 2, 1, day("2024-01-12")),
        (1, 2, 1, 0, day("2024-01-12")),
        (2, 1, 1, 1, None),
        (3, 2, 1, 0, day("2024-01-15")),
        (4, 1, 1, 1, None),
    ],
    stock.copy_utilization: [
        (copy_id, n_loans, days, days / 365)
        for copy_id, (n_loans, days) in enumerate(
            [(1, 24), (3, 25), (1, 1), (1, 1), *[(0, 0)] * 3], 1
        )
    ],
    stock.copy_double_lending: [(2, 2, NEW_YEARS_EVE, False)],
    stock.idle_copies: [(6, 1, 1, None, 1), (7, None, None, None, None)],
    dashboards.approx_popular_books: [(1, 7), (2, 1), (3, 1), (4, 1)],
    dashboards.approx_loan_length_quantiles: [
        (1, 2023, 1, 23, 23, 23),
        (2, 2022, 1, 0, 0, 0),
    ],
}
EXPECTED_LISTINGS = {
    branch_listings.copies_per_branch: [(1, 4), (2, 2), (None, 1)],
    branch_listings.returns_per_branch: [
        (1, "Centar", 1),
        (2, "Obala", 1),
        (3, "Brdo", 0),
    ],
    branch_listings.branch_reach: [(1, 1, 2), (2, 2, 2), (3, 1, 1), (None, 0, 1)],
    branch_listings.loans_per_borrower: [(1, 2), (2, 1), (3, 1)],
    branch_listings.genre_coverage: [
        (*branch_genre, HOLDINGS.get(branch_genre, 0))
        for branch_genre in product([1, 2, 3], [SCIENCE, SCHOOL_READING, ART, UNKNOWN])
    ],
    branch_listings.tariff_genres: [(1, SCHOOL_READING), (2, SCIENCE)],
    branch_listings.branch_memberships: [(1, 1), (2, 1), (2, 3), (3, 3)],
    catalogue.book_genres: [
        (1, "Atlas", SCIENCE),
        (2, " ATLAS", SCHOOL_READING),
        (3, "Boje", ART),
        (4, "Dnevnik", UNKNOWN),
    ],
    catalogue.copy_titles: [
        (copy_id, book_id, TITLES[copy_id])
        for copy_id, book_id, _ in TABLES["copies"][:6]
    ],
    catalogue.inventory: [
        *((copy_id, TITLES[copy_id], "Centar") for copy_id in (1, 2, 5, 6)),
        *[(3, "Atlas", "Obala"), (4, "Boje", "Obala"), (7, None, None)],
    ],
    catalogue.lendable_copies: [(1, 2, 1), (5, 4, 1), (6, 1, 1)],
    catalogue.book_holdings: [
        (1, "Atlas", 3),
        (2, " ATLAS", 1),
        (3, "Boje", 1),
        (4, "Dnevnik", 1),
    ],
    catalogue.author_headings: [
        (1, "Horvat, Ana (Hrvatska)"),
        (2, "Kovač, Ivo (Hrvatska)"),
        (3, "Šarić, Željka (Slovenija)"),
        (4, None),
    ],
    catalogue.authors_per_letter: [("H", 2), ("K", 1), ("Š", 1)],
    catalogue.bibliographies: [
        (2, "Kovač", 1, "Atlas"),
        (2, "Kovač", 2, " ATLAS"),
        (2, "Kovač", 3, "Boje"),
        (3, "Šarić", 1, "Atlas"),
    ],
    catalogue.author_debuts: [(1, None), (2, DEBUT), (3, DEBUT)],
    catalogue.release_gaps: [
        (7, 1, None, None),
        (1, 2, DEBUT, DEBUT),
        (3, 2, DEBUT, LATEST),
        (5, 2, LATEST, LATEST),
        (6, 2, LATEST, None),
        (4, 2, None, None),
        (2, 3, DEBUT, None),
    ],
    catalogue.credit_earnings: [
        (2, 1, 1.0),
        (2, 2, 1.0),
        (2, 3, sqrt(1 / 2)),
        (3, 1, 1.0),
    ],
    loan_listings.loans_still_out: [(*LOANS[n][:5], True) for n in (2, 3, 6)],
    loan_listings.late_loans: [LOANS[1], LOANS[2]],
    loan_listings.loans_in_period: [LOANS[1], LOANS[2], LOANS[3]],
    loan_listings.loans_due_today: [LOANS[3][:5]],
    loan_listings.loan_states: list(
        enumerate(["returned_late", "overdue", "out", "returned", "returned", "out"], 1)
    ),
    loan_listings.borrowing_history: [
        *(
            (n, LOANS[n][3], 1, "Perić", copy_id, TITLES[copy_id])
            for n, copy_id in TABLES["loans_copies"][:7]
        ),
        (4, day("2022-12-05"), 3, "Jurić", 5, "Dnevnik"),
    ],
    loan_listings.study_books_out: [
        (loan_id, copy_id, "Atlas", SCIENCE, LOANS[loan_id][4])
        for loan_id, copy_id in [(2, 2), (2, 3), (3, 2)]
    ],
    loan_listings.latest_loans: [
        (1, NEW_YEARS_EVE, 2),
        (1, NEW_YEARS_EVE, 3),
        (3, LOANS[6][3], 6),
    ],
    loan_listings.same_day_loans: [(1, 3, 1, 6), (2, 1, 2, None), (3, None, 0, None)],
    loan_listings.renewal_offers: [
        (2, day("2024-01-12"), day("2024-01-24")),
        (3, day("2024-01-15"), day("2024-01-30")),
        (6, day("2024-03-18"), day("2024-03-18")),
    ],
    loan_listings.open_loan_ages: [(2, 15), (3, 15), (6, 0)],
    loan_listings.loans_by_month: [(1, 12, 2), (2, 12, 2), (3, 1, 1), (None, 11, 1)],
    loan_listings.loans_by_weekday: [
        (*branch_weekday, 1)
        for branch_weekday in [(1, 5), (1, 7), (2, 7), (2, 1), (None, 4), (3, 2)]
    ],
    loan_listings.days_lost_to_lateness: [(1, 3)],
    loan_listings.mean_loan_length: [(1, 23), (2, 0)],
    loan_listings.daily_charges: [
        (loan_id, NEW_YEARS_EVE + timedelta(day_offset), Decimal(rate_tenths) / 10)
        for loan_id, rates in {2: "5" * 16, 3: "2" + "3333322" * 2 + "3"}.items()
        for day_offset, rate_tenths in enumerate(rates)
    ],
    people.borrower_directory: [
        (1, "Perić, Mia", "ŽENSKI"),
        (2, "Peric,  mia", "NEPOZNATO"),
        (3, "Jurić, Luka", "MUŠKI"),
        (4, "Perica, MIA", "OSTALO"),
    ],
    people.borrower_trails: [(1, "Centar; Obala"), (3, "Obala; Brdo")],
    people.borrower_accounts: [
        (1, "Perić", 2, day("2024-01-12")),
        (1, "Perić", 3, day("2024-01-15")),
        (2, "Peric", None, None),
        (3, "Jurić", 6, day("2024-03-18")),
        (4, "Perica", None, None),
    ],
    people.heavy_borrowers: [],
    people.author_salary_labels: [
        (1, "1200.50e", 1201),
        (2, "1200.50e", 1201),
        (3, "0.00e", 0),
    ],
    people.author_density: [(1, 0.5, 2401), (2, None, 0)],
}
EXPECTED = EXPECTED_RULES_AND_CHECKS | EXPECTED_REPORTS | EXPECTED_LISTINGS
EXPECTED_IN_ORDER = {
    branch_listings.branches_by_readership: [(2, 2), (1, 2), (3, 1)],
    branch_listings.genre_strengths: [
        (*branch_genre, n) for branch_genre, n in HOLDINGS.items()
    ],
    catalogue.most_lent_books: [
        (1, "Atlas", 7),
        (2, " ATLAS", 1),
        (3, "Boje", 1),
        (4, "Dnevnik", 1),
    ],
}


@pytest.fixture(scope="module")
def library(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("untidy"), TABLES)


@pytest.mark.parametrize("query", EXPECTED, ids=lambda query: query.__name__)
def test_query_returns_expected_rows(spark, library, query):
    assert_same_rows(bag(query(spark, library)), bag(EXPECTED[query]))


@pytest.mark.parametrize("query", EXPECTED_IN_ORDER, ids=lambda query: query.__name__)
def test_query_returns_expected_rows_in_order(spark, library, query):
    assert collect_rows(query(spark, library)) == EXPECTED_IN_ORDER[query]


def test_limits_are_inclusive(spark, library):
    assert bag(people.heavy_borrowers(spark, library, min_loans=2)) == [(1, 2)]
    offers = bag(loan_listings.renewal_offers(spark, library, as_of=day("2023-11-26")))
    assert [offer[2] for offer in offers] == [
        day("2024-01-24"),
        day("2024-01-25"),
        LOANS[6][4],
    ]


def test_genre_coverage_is_unchanged_above_max_listed_genres(
    spark, library, monkeypatch
):
    monkeypatch.setattr("lendlake.operators.lending.MAX_LISTED_GENRES", 2)
    query = branch_listings.genre_coverage
    assert bag(query(spark, library)) == bag(EXPECTED_LISTINGS[query])


def test_daily_open_loan_counts(spark, library):
    daily_rows = bag(branches.daily_open_loans(spark, library))
    assert (
        len(daily_rows) == 3 * 1_841
        and sum(row[4] for row in daily_rows) == 23 + 16 + 16
    )
    assert [row for row in daily_rows if any(row[2:4])] == [
        (1, day("2023-12-01"), 1, 0, 1),
        (1, day("2023-12-24"), 0, 1, 0),
        (1, NEW_YEARS_EVE, 1, 0, 1),
        (2, day("2022-12-05"), 1, 1, 0),
        (2, NEW_YEARS_EVE, 1, 0, 1),
    ]


def test_monthly_loan_trend_compares_year_over_year(spark, library):
    monthly_rows = bag(branches.monthly_loan_trend(spark, library))
    assert (
        len(monthly_rows) == 3 * 14 and (2, "2023-11", 0, None, None, 1) in monthly_rows
    )
    assert [row for row in monthly_rows if row[1] == DECEMBER] == [
        (1, DECEMBER, 2, 0, None, 2),
        (2, DECEMBER, 1, 1, 0.0, 1),
        (3, DECEMBER, 0, 0, None, 0),
    ]


def test_book_pair_lift_and_jaccard_similarity(spark, tmp_path):
    loan_ids_by_book = {1: [1, 2, 3, 4, 5, 5], 2: [3, 4, 5, 6, 7], 3: [1, 2, 8]}
    tables = {
        "copies": [(book_id, book_id, None) for book_id in loan_ids_by_book],
        "loans": [(n, None, n, DEBUT, None, None) for n in range(1, 9)],
        "loans_copies": [
            (loan_id, book_id)
            for book_id, loan_ids in loan_ids_by_book.items()
            for loan_id in loan_ids
        ],
    }
    source = write_tables(tmp_path, tables)
    assert_same_rows(
        bag(networks.books_borrowed_together(spark, source)), [(1, 2, 3, 3 * 8 / 25)]
    )
    assert_same_rows(bag(networks.similar_books(spark, source)), [(1, 2, 3, 3 / 7)])


def test_admit_links_per_user_is_idempotent_and_logs_rejections(spark, library, target):
    limit_reached = "limit_reached"
    accepted = "accepted"
    statuses = [
        limit_reached,
        *[accepted] * 5,
        limit_reached,
        accepted,
        "unknown_loan",
        "unknown_copy",
    ]
    borrower_ids = [1, *[3] * 6, None, None, 3]
    decisions = enumerate(zip(LINK_REQUESTS, borrower_ids, statuses), 10)
    expected = [
        (seq, *link, borrower_id, status)
        for seq, (link, borrower_id, status) in decisions
    ]
    for _ in range(2):
        assert bag(desk.admit_links_per_user(spark, library, target)) == expected
    snapshot = Snapshot(spark, target)
    assert bag(snapshot[desk.BORROWER_LINKS.log]) == expected
    accepted_links = [row[1:3] for row in expected if row[4] == accepted]
    assert bag(snapshot["loans_copies"]) == bag(TABLES["loans_copies"] + accepted_links)


def test_catalog_records_are_written_to_target(spark, library, target):
    book_details = [
        (["Šarić, Željka", "Kovač, Ivo"], [1, 2], 3),
        (["Kovač, Ivo"], [1], 1),
        (["Kovač, Ivo"], [2], 1),
        ([], [1], 1),
    ]
    expected = [
        (*book, *details) for book, details in zip(TABLES["books"], book_details)
    ]
    assert bag(exports.catalog_records(spark, library, target)) == expected
    assert bag(Snapshot(spark, target)[exports.CATALOGUE]) == expected
