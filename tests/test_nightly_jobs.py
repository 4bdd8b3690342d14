"""Updates to all tables, run standalone and between the nightly insert and desk request stages."""

from datetime import date, datetime, timedelta

import pytest

from lendlake.jobs import desk, inserts, nightly, updates
from lendlake.schema import STORED_TABLES
from lendlake.sources.snapshot import Snapshot
from tests.by_hand import apply_feeds, apply_latest_updates
from tests.support import (
    bag,
    append_file,
    load_tables,
    stop_before_publishing,
    write_tables,
)

NOON = datetime(2024, 1, 15, 12)
BIRTH_DATE = date(1990, 1, 1)
BRANCHES = [(n, "Centar", "08:00:00", "20:00:00") for n in (1, 2)]


def make_import_lines(*lines):
    return [
        (n, 1, table, kind, NOON, text)
        for n, (table, kind, text) in enumerate(lines, 1)
    ]


def stop(*_):
    raise InterruptedError


def assert_tables_match(snapshot, expected):
    """Assert that keys are unique and each table has the expected rows, ignoring generated ids."""
    for name, table in STORED_TABLES.items():
        explicit_ids = {row[0] for row in expected[name] if not isinstance(row[0], str)}
        stored_rows = bag(snapshot[name])
        assert not table.key or len({row[0] for row in stored_rows}) == len(stored_rows)
        actual_rows, expected_rows = (
            bag(
                (key in explicit_ids, key if key in explicit_ids else None, *rest)
                for key, *rest in rows
            )
            for rows in (stored_rows, expected[name])
        )
        assert actual_rows == expected_rows, name


def test_updates_match_reference(spark, awkward, awkward_rows, target):
    outcomes, tables = apply_latest_updates(awkward_rows)
    statuses = {line_id: status for line_id, _, status, *_ in outcomes}
    assert len(set(statuses.values())) == 8
    with stop_before_publishing():
        updates.import_row_updates(spark, awkward, target)
    assert not Snapshot(spark, target)
    for _ in range(2):
        assert bag(updates.import_row_updates(spark, awkward, target)) == bag(outcomes)

    snapshot = Snapshot(spark, target)
    assert_tables_match(snapshot, tables)
    rejected = [
        (*line, statuses[line[0]])
        for line in awkward_rows["import_lines"]
        if statuses.get(line[0]) not in (None, "applied", "superseded")
    ]
    assert bag(updates.refused_updates(snapshot)) == bag(rejected)


def test_updates_report_changed_columns_and_supersede_stale_lines(
    spark, tmp_path, target
):
    tables = {
        "users": [(5, "Ana", "Kos", BIRTH_DATE, None)],
        "copies": [(7, None, None)],
        "loans": [(3, None, 5, date(2024, 1, 2), date(2024, 1, 22), date(2024, 1, 9))],
        "import_lines": make_import_lines(
            ("users", "update", "5\tIva\tKos\t1990-01-01\t\\N"),
            ("users", "update", "5\tAna \tKos\t1990-01-01\tŽ"),
            ("copies", "update", "7\t\\N\t\\N"),
            ("copies", "update", "7\t\\N\t9"),
            ("loans", "update", "3\t\\N\t5\t2024-01-02\t\\N\t2024-01-09"),
            ("loans_copies", "update", "3\t7"),
        ),
    }
    source = write_tables(tmp_path, tables)
    updates.import_row_updates(spark, source, target)
    stale_line = (
        7,
        2,
        "users",
        "update",
        NOON - timedelta(1),
        "5\tEma\tKos\t1990-01-01\t\\N",
    )
    append_file(source, "import_lines", [stale_line])
    assert bag(updates.import_row_updates(spark, source, target)) == [
        (1, "users", "superseded", None, None),
        (2, "users", "applied", 5, ["name", "gender"]),
        (3, "copies", "applied", 7, []),
        (4, "copies", "orphan", None, None),
        (5, "loans", "applied", 3, ["due_date", "returned_date"]),
        (6, "loans_copies", "unknown_key", None, None),
        (7, "users", "superseded", None, None),
    ]
    snapshot = Snapshot(spark, target)
    assert bag(snapshot["users"]) == [(5, "Ana ", "Kos", BIRTH_DATE, "Ž")]
    assert snapshot.parts("copies") == Snapshot(spark, source).parts("copies")


def test_interrupted_nightly_run_publishes_nothing_and_resumes(
    spark, awkward, awkward_rows, target
):
    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(desk, "apply_requests", stop)
        nightly.advance_snapshot(spark, awkward, target)
    assert not Snapshot(spark, target)

    outcomes, tables = apply_feeds(awkward_rows)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(inserts, "decide_inserts", stop)
        patch.setattr(updates, "screen_lines", stop)
        for _ in range(2):
            assert bag(nightly.advance_snapshot(spark, awkward, target)) == bag(
                outcomes
            )
    snapshot = Snapshot(spark, target)
    assert snapshot.version == 1
    assert_tables_match(snapshot, tables)
    skipped = [
        (*line, "malformed")
        for line in awkward_rows["import_lines"]
        if line[3] == "delete"
    ]
    assert bag(snapshot[nightly.SKIPPED_LINES]) == bag(skipped)


@pytest.mark.parametrize("library", ["small", "empty"])
def test_nightly_run_matches_reference(spark, request, library, target):
    source = request.getfixturevalue(library)
    outcomes, tables = apply_feeds(load_tables(source))
    assert bag(nightly.advance_snapshot(spark, source, target)) == bag(outcomes)
    assert_tables_match(Snapshot(spark, target), tables)


def test_later_stages_see_new_rows_but_cannot_reference_generated_ids(
    spark, tmp_path, target
):
    tables = {
        "libraries": BRANCHES,
        "users": [(5, "Ana", "Kos", BIRTH_DATE, None)],
        "import_lines": make_import_lines(
            ("copies", "update", "7\t\\N\t2"),
            ("copies", "insert", "7\t\\N\t1"),
            ("users", "insert", "6\tIva\tRos\t1991-01-01\t\\N"),
            ("users", "insert", "DEFAULT\tEma\tSok\t1992-01-01\t\\N"),
            ("users", "update", "8\tEma\tKos\t1992-01-01\t\\N"),
            ("loans", "insert", "DEFAULT\t1\t5\t2024-01-15\t\\N\t\\N"),
            ("users", "Insert", "9\tIvo\tRos\t1991-01-01\t\\N"),
        ),
        "desk_requests": [
            (1, "checkout", NOON, 1, 7, 7, None, None),
            (2, "checkout", NOON, 1, 5, 7, None, None),
            (3, "checkout", NOON, 1, 6, 7, None, None),
            (4, "return", NOON, 1, None, None, 1, None),
        ],
    }
    assert bag(
        nightly.advance_snapshot(spark, write_tables(tmp_path, tables), target)
    ) == [
        ("desk", 1, "checkout", "unknown_user", None),
        ("desk", 2, "checkout", "second_loan_today", None),
        ("desk", 3, "checkout", "accepted", 2),
        ("desk", 4, "return", "unknown_loan", None),
        ("insert", 2, "copies", "accepted", None),
        ("insert", 3, "users", "accepted", None),
        ("insert", 4, "users", "accepted", None),
        ("insert", 6, "loans", "accepted", None),
        ("skipped", 7, "users", "malformed", None),
        ("update", 1, "copies", "applied", None),
        ("update", 5, "users", "unknown_key", None),
    ]
    snapshot = Snapshot(spark, target)
    assert bag(snapshot["users"].select("user_id")) == [(5,), (6,), (9,)]
    assert bag(snapshot["loans"].select("loan_id", "user_id")) == [(2, 5), (3, 6)]


def test_draft_is_kept_until_another_version_is_published(spark, target):
    snapshot = Snapshot(spark, target)
    snapshot.replace("numbers", spark.range(1))
    snapshot.publish()
    snapshot.replace("numbers", spark.range(2))
    snapshot.save_draft()

    reader = Snapshot(spark, target)
    resumed = Snapshot(spark, target)
    resumed.resume_draft()
    assert (reader["numbers"].count(), resumed["numbers"].count()) == (1, 2)
    assert reader.unused_folders() == []

    reader.publish()
    reader.resume_draft()
    assert reader["numbers"].count() == 1
    assert reader.unused_folders() == [part.path for part in resumed.parts("numbers")]


@pytest.mark.parametrize(
    ("job", "same_target"),
    [(desk.replay_desk_log, False), (nightly.advance_snapshot, True)],
)
def test_loan_from_previous_run_can_be_extended_and_returned(
    spark, tmp_path, target, job, same_target
):
    tables = {
        "users": [(5, "Ana", "Kos", BIRTH_DATE, None)],
        "copies": [(7, None, None)],
        "desk_requests": [(1, "checkout", NOON, None, 5, 7, None, None)],
    }
    source = write_tables(tmp_path, tables)
    tomorrow = NOON + timedelta(1)
    job(spark, source, target)
    ((loan_id, *_, due_date, _),) = bag(Snapshot(spark, target)["loans"])
    requests = [
        (2, "extend", tomorrow, None, 5, None, loan_id, 3),
        (3, "return", tomorrow, None, 5, None, loan_id, None),
        (4, "checkout", tomorrow, None, 5, 7, None, None),
    ]
    append_file(source, "desk_requests", requests)
    source, target = (source, target) if same_target else (target, f"{target}-next")
    assert bag(job(spark, source, target).select("status")) == [("accepted",)] * 4
    first_loan = bag(Snapshot(spark, target)["loans"])[0]
    assert first_loan == (
        loan_id,
        None,
        5,
        NOON.date(),
        due_date + timedelta(3),
        tomorrow.date(),
    )
