"""Duplicate accounts are matched without shuffling surname patterns. All names are synthetic."""

from datetime import date

from lendlake.operators import duplicates
from tests.support import bag, create_df, work_of_writes

USERS_SCHEMA = "user_id long, date_of_birth date, name string, surname string"
SURNAMES = ["Kovacevic-Horvatinec", "Kovacevic-Horvatinac", "Novakovic-Babicevski"]


def make_accounts(spark, n):
    rows = [(i, date(1990, 1, 1), f"name {i // 3}", SURNAMES[i % 3]) for i in range(n)]
    return create_df(spark, USERS_SCHEMA, rows), [
        (i, i - i % 3, 2) for i in range(n) if i % 3 < 2
    ]


def test_small_name_groups_do_not_shuffle_surname_patterns(spark):
    users_df, expected = make_accounts(spark, 600)
    with work_of_writes() as metrics:
        assert bag(duplicates.find_duplicate_borrowers(users_df)) == expected
    assert metrics["shuffled"] < 10 * 600


def test_oversized_name_groups_yield_same_duplicates(spark, monkeypatch):
    monkeypatch.setattr(duplicates, "MAX_NAMESAKES_PER_TASK", 2)
    users_df, expected = make_accounts(spark, 32)
    assert bag(duplicates.find_duplicate_borrowers(users_df)) == expected
