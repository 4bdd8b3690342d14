"""Test the deduplication and retention jobs. All people and books are fictional."""

from datetime import date, datetime, timedelta

import pytest

from lendlake.jobs.merging import MERGE_LOG, merge_duplicate_records, plan_merge
from lendlake.jobs.retention import PURGE_LOG, purge_borrower_history
from lendlake.sources.snapshot import Snapshot
from tests.support import (
    LARGE_SCALE_SETTINGS,
    AGGRESSIVE_SKEW_JOIN_SETTINGS,
    bag,
    get_executed_plan,
    settings,
    stop_before_publishing,
    write_tables,
)

BIRTH_DATE = date(1990, 1, 1)
OLD = date(2020, 5, 1)
EVE = date(2022, 1, 14)
CUTOFF = date(2022, 1, 15)


def user(user_id, surname="Kos"):
    return user_id, "Ana", surname, BIRTH_DATE, None


def make_loan(loan_id, user_id, lent=OLD, returned=EVE):
    return loan_id, 1, user_id, lent, None, returned


def assert_snapshot_matches(snapshot, expected_tables):
    assert {name: bag(snapshot[name]) for name in expected_tables} == expected_tables


def test_merge_duplicates_is_idempotent_and_logs_every_change(spark, tmp_path, target):
    books = [(10, "Crni čaj", OLD, None), (13, "Crni čaj", EVE, None)]
    tables = {
        "users": [user(1), user(2, "ROS "), user(3, "Rosa"), user(4, "Horvat")],
        "books": [
            *books,
            (11, " CRNI  ČAJ", OLD, "Lektira"),
            (12, "crni čaj", OLD, None),
        ],
        "loans": [
            make_loan(1, 1),
            make_loan(2, 2),
            make_loan(3, 3, returned=None),
            make_loan(4, 99),
            make_loan(5, None),
        ],
        "copies": [(1, 10, 1), (2, 12, 1), (3, 99, 1), (4, None, 1)],
        "book_authors": [
            (1, 11, 7, "Glavni"),
            (2, 10, 7, "Glavni"),
            (3, 10, 7, "Glavni"),
            (4, 12, 7, "Sporedni"),
            (5, 11, 7, "Sporedni"),
            (6, 11, None, "Glavni"),
            (7, 11, None, "Glavni"),
        ],
    }
    expected_tables = {
        "users": [user(1), user(4, "Horvat")],
        "books": books,
        "loans": [
            make_loan(1, 1),
            make_loan(2, 1),
            make_loan(3, 1, returned=None),
            make_loan(4, 99),
            make_loan(5, None),
        ],
        "copies": [(1, 10, 1), (2, 10, 1), (3, 99, 1), (4, None, 1)],
        "book_authors": [
            (2, 10, 7, "Glavni"),
            (3, 10, 7, "Glavni"),
            (4, 10, 7, "Sporedni"),
            (6, 10, None, "Glavni"),
            (7, 10, None, "Glavni"),
        ],
    }
    expected_log = [
        ("book_authors", 1, "removed", 11, 10),
        ("book_authors", 4, "redirected", 12, 10),
        ("book_authors", 5, "removed", 11, 10),
        ("book_authors", 6, "redirected", 11, 10),
        ("book_authors", 7, "redirected", 11, 10),
        ("books", 11, "removed", 11, 10),
        ("books", 12, "removed", 12, 10),
        ("copies", 2, "redirected", 12, 10),
        ("loans", 2, "redirected", 2, 1),
        ("loans", 3, "redirected", 3, 1),
        ("users", 2, "removed", 2, 1),
        ("users", 3, "removed", 3, 1),
    ]
    source = write_tables(tmp_path, tables)
    with stop_before_publishing():
        merge_duplicate_records(spark, source, target)
    assert not Snapshot(spark, target)
    for _ in range(2):
        assert bag(merge_duplicate_records(spark, source, target)) == expected_log
    first, second = (Snapshot(spark, target, version) for version in (1, 2))
    assert_snapshot_matches(second, expected_tables | {MERGE_LOG: expected_log})
    assert all(first.parts(name) == second.parts(name) for name in expected_tables)
    assert merge_duplicate_records(spark, target).isEmpty()


def test_merge_uses_skew_join_for_duplicate_user_with_many_loans(spark, tmp_path):
    loans = [make_loan(n, 2 if n % 2 else n + 10) for n in range(40_000)]
    source = write_tables(tmp_path, {"users": [user(1), user(2)], "loans": loans})
    tables = dict(Snapshot(spark, source))
    tables["loans"] = tables["loans"].repartition(8)
    with settings(spark, LARGE_SCALE_SETTINGS | AGGRESSIVE_SKEW_JOIN_SETTINGS):
        merge_log_df = plan_merge(tables)
        assert len(merge_log_df.collect()) == 20_001
    assert "skew=true" in get_executed_plan(merge_log_df)


def test_purge_anonymizes_old_loans_and_deletes_inactive_users(spark, tmp_path, target):
    retained_loans = [
        make_loan(5, 2, returned=None),
        make_loan(6, 4, returned=CUTOFF),
        make_loan(7, 4, lent=CUTOFF, returned=OLD),
    ]
    requests = [
        (seq, "typo", datetime(2001, 1, 1), 1, user_id, None, None, None)
        for seq, user_id in enumerate([3, None])
    ]
    tables = {
        "users": [user(n) for n in range(1, 6)],
        "loans": [
            make_loan(1, 1),
            make_loan(2, 2),
            make_loan(3, 3),
            make_loan(4, 99),
            *retained_loans,
        ],
        "desk_requests": requests * 2,
    }
    source = write_tables(tmp_path, tables)
    with stop_before_publishing():
        purge_borrower_history(spark, source, target)
    assert not Snapshot(spark, target)
    assert bag(purge_borrower_history(spark, source, target)) == [
        (1, 1, 0, "erased"),
        (2, 1, 1, "trimmed"),
        (3, 1, 0, "trimmed"),
        (4, 0, 2, "untouched"),
        (5, 0, 0, "untouched"),
    ]
    anonymized_loans = [make_loan(n, None) for n in range(1, 5)]
    purged = Snapshot(spark, target)
    assert_snapshot_matches(
        purged,
        {"users": tables["users"][1:], "loans": anonymized_loans + retained_loans},
    )

    rerun_df = purge_borrower_history(spark, source, target)
    assert {outcome for *_, outcome in bag(rerun_df)} == {"untouched"}
    assert all(
        Snapshot(spark, target).parts(name) == purged.parts(name) for name in tables
    )
    expected_log = [(1, 1, 0, "erased"), (2, 1, 1, "trimmed"), (3, 1, 0, "trimmed")]
    assert bag(Snapshot(spark, target)[PURGE_LOG]) == [
        (*entry, CUTOFF) for entry in expected_log
    ]

    purge_borrower_history(spark, source, target, retention_months=23)
    recent_loans = [
        retained_loans[0],
        make_loan(6, None, returned=CUTOFF),
        make_loan(7, None, lent=CUTOFF, returned=OLD),
    ]
    expected = {
        "users": [user(2), user(3), user(5)],
        "loans": anonymized_loans + recent_loans,
    }
    assert_snapshot_matches(Snapshot(spark, target), expected)


def test_retention_uses_current_date_when_as_of_is_none(spark, tmp_path):
    loans = [make_loan(n, n, returned=date.today() - timedelta(n)) for n in (20, 40)]
    source = write_tables(tmp_path, {"users": [user(20), user(40)], "loans": loans})
    outcomes_df = purge_borrower_history(spark, source, retention_months=1, as_of=None)
    assert bag(outcomes_df) == [(20, 0, 1, "untouched"), (40, 1, 0, "erased")]
    with pytest.raises(ValueError, match="must not be negative"):
        purge_borrower_history(spark, source, retention_months=-1)
