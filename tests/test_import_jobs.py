"""Test the output and rerun behaviour of the load, insert and merge jobs."""

from collections import Counter
from datetime import date, datetime, timedelta
from itertools import pairwise

import pyarrow.parquet as pq
import pytest

from lendlake.catalog import get_equivalent_sql
from lendlake.jobs import desk, inserts, loading, updates
from lendlake.operators.statuses import RefusedError
from lendlake.plans import previews
from lendlake.schema import LOANS, STORED_TABLES, USERS
from lendlake.sources.snapshot import Snapshot
from lendlake.sources.tables import SchemaError
from tests.by_hand import ReferenceImporter, violates_constraint, update_in_order
from tests.support import (
    LARGE_SCALE_SETTINGS,
    assert_matches_sql,
    bag,
    append_file,
    create_df,
    get_executed_plan,
    settings,
    collect_statuses,
    stop_before_publishing,
    write_tables,
)

NOON = datetime(2024, 1, 15, 12)


def test_load_stores_every_row_and_counts_violations(
    spark, awkward, awkward_rows, target
):
    expected = []
    for name, table in STORED_TABLES.items():
        for field, values in zip(table.fields, zip(*awkward_rows[name])):
            n_violations = sum(
                violates_constraint(field, value, awkward_rows) for value in values
            )
            counts = (
                len(values),
                values.count(None),
                len(set(values) - {None}),
                n_violations,
            )
            expected.append((name, field.name, *counts))
    for _ in range(2):
        assert bag(loading.load_snapshot(spark, awkward, target)) == bag(expected)
    snapshot = Snapshot(spark, target)
    assert all(bag(snapshot[name]) == bag(awkward_rows[name]) for name in STORED_TABLES)
    assert {row[-1] for row in bag(snapshot["violations"])} == {
        "type_limit",
        "domain",
        "foreign_key",
    }


def test_load_fails_on_duplicate_key(spark, tmp_path, target):
    source = write_tables(
        tmp_path, {"copies": [(1, None, None), (1, None, None), (None, 1, 1)]}
    )
    with pytest.raises(SchemaError, match="1 rows of copies repeat a key"):
        loading.load_snapshot(spark, source, target)
    assert not Snapshot(spark, target)


def test_load_fails_on_missing_column(spark, tmp_path):
    source = write_tables(tmp_path, {})
    (file,) = (tmp_path / "loans.parquet").iterdir()
    pq.write_table(pq.read_table(file).drop_columns("due_date"), file)
    with pytest.raises(SchemaError, match="lacks the columns due_date"):
        loading.load_snapshot(spark, source)


def test_import_matches_sequential_inserts(spark, awkward, awkward_rows, target):
    reference = ReferenceImporter(awkward_rows)
    expected = reference.insert(awkward_rows["import_lines"])
    assert len(set(expected.values())) == 8
    for _ in range(2):
        assert (
            collect_statuses(inserts.import_new_rows(spark, awkward, target))
            == expected
        )

    snapshot = Snapshot(spark, target)
    for name, table in STORED_TABLES.items():
        rows = bag(snapshot[name])
        if table.key:
            assert len({row[0] for row in rows}) == len(rows)
            max_key = max(reference.keys[name] - {None})
            rows = [(key if key <= max_key else None, *rest) for key, *rest in rows]
        assert bag(rows) == bag([*awkward_rows[name], *reference.added[name].values()])
    rejected_lines = [
        (*line, expected[line[0]])
        for line in awkward_rows["import_lines"]
        if expected.get(line[0], "accepted") != "accepted"
    ]
    assert bag(snapshot[inserts.QUARANTINE]) == bag(rejected_lines)


def test_all_or_nothing_import_fails_on_reference_to_generated_id(spark, tmp_path):
    payloads = [
        ("books", "DEFAULT\tAtlas\t2020-01-01\t\\N"),
        ("copies", "DEFAULT\t1\t\\N"),
    ]
    lines = [
        (n, 1, table, "insert", NOON, payload)
        for n, (table, payload) in enumerate(payloads)
    ]
    source = write_tables(tmp_path, {"import_lines": lines})
    with pytest.raises(RefusedError, match="refused as orphan"):
        inserts.import_new_rows(spark, source, source, all_or_nothing=True)
    assert Snapshot(spark, source).version == 0


def get_rows_added_in_isolation(tables, table_name):
    """Import only this table's lines and return the added rows and the highest explicit key."""
    reference = ReferenceImporter(tables)
    reference.insert(line for line in tables["import_lines"] if line[2] == table_name)
    return reference.added[table_name], max(reference.keys[table_name] - {None})


def test_generated_loan_ids_are_increasing_and_stable_on_rerun(
    spark, awkward, awkward_rows, target
):
    added, max_key = get_rows_added_in_isolation(awkward_rows, "loans")
    rows = bag(inserts.insert_loans(spark, awkward, target))
    assert {
        line_id: (explicit_id, *rest) for line_id, explicit_id, _, *rest in rows
    } == added
    assert all(
        loan_id == explicit_id
        for _, explicit_id, loan_id, *_ in rows
        if explicit_id is not None
    )
    new_ids = [loan_id for _, explicit_id, loan_id, *_ in rows if explicit_id is None]
    assert new_ids == sorted(set(new_ids)) and new_ids[0] > max_key
    assert bag(inserts.insert_loans(spark, awkward, target)) == rows
    expected = awkward_rows["loans"] + [row[2:] for row in rows]
    assert bag(Snapshot(spark, target)["loans"]) == bag(expected)


def test_generated_loan_id_skips_ids_referenced_by_dangling_links(spark, tmp_path):
    payload = "DEFAULT\t\\N\t\\N\t2024-01-02\t\\N\t\\N"
    tables = {
        "loans": [(1, None, None, date(2024, 1, 2), None, None)],
        "loans_copies": [(2, None), (2**63 - 1, None)],
        "import_lines": [(1, 1, "loans", "insert", NOON, payload)],
    }
    inserted_df = inserts.insert_loans(spark, write_tables(tmp_path, tables))
    assert bag(inserted_df.select("loan_id")) == [(3,)]


def test_insert_previews_match_reference_import(spark, awkward, awkward_rows):
    added, max_key = get_rows_added_in_isolation(awkward_rows, "copies")
    preview = bag(previews.table_after_inserts(spark, awkward))
    masked = [(key if key <= max_key else None, *rest) for key, *rest in preview]
    assert bag(masked) == bag([*awkward_rows["copies"], *added.values()])

    added, max_key = get_rows_added_in_isolation(awkward_rows, "users")
    line_ids, new_ids = zip(*bag(previews.generated_ids(spark, awkward)))
    assert list(line_ids) == sorted(
        line_id for line_id, row in added.items() if row[0] is None
    )
    assert list(new_ids) == sorted(set(new_ids)) and new_ids[0] > max_key


@pytest.mark.parametrize(
    "job", [updates.merge_loan_changes, updates.copy_location_history]
)
def test_late_arriving_lines_match_in_order_result(
    spark, awkward_rows, tmp_path, target, job
):
    newest_first = sorted(
        awkward_rows["import_lines"], key=lambda line: line[4], reverse=True
    )
    source = write_tables(tmp_path, awkward_rows | {"import_lines": newest_first[:400]})
    job(spark, source, target)
    append_file(source, "import_lines", newest_first[400:])
    for _ in range(2):
        assert_matches_sql(job(spark, source, target), get_equivalent_sql(job), source)


def test_rejected_loan_updates_are_quarantined_once(spark, awkward, target):
    for _ in range(2):
        updates.merge_loan_changes(spark, awkward, target)
    reasons = collect_statuses(Snapshot(spark, target)[updates.quarantine_table(LOANS)])
    assert {"bad_type", "unknown_key", "orphan"} <= set(reasons.values())


def test_upsert_resumes_at_first_unapplied_batch(spark, awkward, target):
    with stop_before_publishing(after=1):
        updates.upsert_users(spark, awkward, target, batches_per_step=1)
    assert Snapshot(spark, target).progress == {"applied_user_batches": [1]}
    for _ in range(2):
        result_df = updates.upsert_users(spark, awkward, target, batches_per_step=2)
        assert_matches_sql(result_df, get_equivalent_sql(updates.upsert_users), awkward)
    snapshot = Snapshot(spark, target)
    assert (snapshot.version, snapshot.progress) == (
        3,
        {"applied_user_batches": [1, 2, 3, 4]},
    )
    assert (
        Counter(collect_statuses(snapshot[updates.quarantine_table(USERS)]).values())[
            "no_key"
        ]
        > 0
    )


def test_upsert_handles_batch_split_across_two_files(
    spark, awkward_rows, tmp_path, target
):
    lines = awkward_rows["import_lines"]
    source = write_tables(tmp_path, awkward_rows | {"import_lines": lines[::2]})
    updates.upsert_users(spark, source, target)
    append_file(source, "import_lines", lines[1::2])
    folders = target, f"{target}-fresh"
    resumed, fresh = (
        bag(updates.upsert_users(spark, source, folder)) for folder in folders
    )
    assert resumed == fresh
    resumed, fresh = (
        bag(Snapshot(spark, f)[updates.quarantine_table(USERS)]) for f in folders
    )
    assert resumed and resumed == fresh


def test_master_data_merge_matches_sequential_updates(
    spark, awkward_rows, tmp_path, target
):
    newest_first = sorted(
        awkward_rows["import_lines"], key=lambda line: line[4], reverse=True
    )
    source = write_tables(tmp_path, awkward_rows | {"import_lines": newest_first[:400]})
    updates.merge_master_changes(spark, source, target)
    append_file(source, "import_lines", newest_first[400:])
    with stop_before_publishing():
        updates.merge_master_changes(spark, source, target)
    actual = collect_statuses(updates.merge_master_changes(spark, source, target))

    snapshot, expected = Snapshot(spark, target), {}
    for table in updates.MASTER_TABLES:
        statuses, rows = update_in_order(awkward_rows, table.name)
        assert bag(snapshot[table.name]) == bag(rows)
        rejected = {
            line_id: status
            for line_id, status in statuses.items()
            if status != "accepted"
        }
        assert collect_statuses(snapshot[updates.quarantine_table(table)]) == rejected
        expected |= statuses
    assert actual == expected
    assert {"accepted", "bad_type", "unknown_key", "orphan"} <= set(expected.values())


def test_checkout_of_moved_copy_uses_new_branch(spark, tmp_path, target):
    tables = {
        "libraries": [(n, "Centar", "08:00:00", "20:00:00") for n in (1, 2)],
        "copies": [(7, None, 1)],
        "users": [(5, "Ana", "Kos", date(1990, 1, 1), None)],
        "import_lines": [(1, 1, "copies", "update", NOON, "7\t\\N\t2")],
        "desk_requests": [(1, "checkout", NOON, 1, 5, 7, None, None)],
    }
    source = write_tables(tmp_path, tables)
    for _ in range(2):
        decisions_df = updates.merge_master_changes(spark, source, target)
        assert bag(decisions_df) == [(1, "copies", "accepted")]
    assert bag(desk.checkout_copies(spark, source, target).select("library_id")) == [
        (2,)
    ]


def test_location_history_spreads_hot_copy_across_partitions(spark):
    times = [NOON + timedelta(microseconds=n) for n in range(900)]
    schema = "line_id long, changed_at timestamp_ntz, copy_id long, library_id long"
    moves_df = create_df(
        spark,
        schema,
        [(n, t, 7, [1, 2, None][n // 3 % 3]) for n, t in enumerate(times)],
    )
    copies_df = create_df(spark, "copy_id long, library_id long", [(7, 1), (8, None)])
    periods = enumerate(pairwise([None, *times[3::3], None]))
    expected = [(7, n + 1, [1, 2, None][n % 3], *period) for n, period in periods]
    with settings(spark, LARGE_SCALE_SETTINGS):
        history_df = updates.build_location_history(copies_df, moves_df)
        assert bag(history_df) == [*expected, (8, 1, None, None, None)]
    assert "windowspecdefinition(copy_id" not in get_executed_plan(history_df)
    assert len(history_df.inputFiles()) > 4


def test_text_is_truncated_to_max_length_but_not_trimmed(spark, tmp_path):
    payload = f"5\t Ana \t{'k' * 50}  \t0001-01-01\tM  "
    source = write_tables(
        tmp_path, {"import_lines": [(9, 1, "users", "insert", NOON, payload)]}
    )
    assert bag(updates.upsert_users(spark, source)) == [
        (5, " Ana ", "k" * 50, date.min, "M", 9)
    ]
