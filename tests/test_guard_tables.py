"""Test that guard tables stay in sync with loan changes and let small batches avoid full scans."""

from collections import Counter
from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, nullif, when

from lendlake.catalog import get_equivalent_sql
from lendlake.jobs.desk import admit_links_per_user, replay_desk_log
from lendlake.jobs.inserts import import_new_rows, insert_loans
from lendlake.jobs.layout import checkout_guards, link_guards
from lendlake.jobs.loan_tables import append_rows, prepare_for_lookups, replace_table
from lendlake.jobs.merging import merge_duplicate_records
from lendlake.jobs.nightly import advance_snapshot
from lendlake.jobs.retention import purge_borrower_history
from lendlake.jobs.updates import merge_loan_changes
from lendlake.operators.changes import with_new_ids
from lendlake.schema import LINKS
from lendlake.sources.files import LOOKUP_PAGE_ROWS
from lendlake.sources.guards import BORROWER_DAYS, COPY_HOLDS
from lendlake.sources.keyed import KeyedTable
from lendlake.sources.snapshot import Snapshot
from tests.support import (
    assert_matches_sql,
    bag,
    append_file,
    rows_per_folder_settings,
    settings,
    collect_statuses,
    collect_row_metrics,
    work_of_writes,
    write_tables,
)
from tests.test_keyed_tables import BORN, NOON, keys, make_library_network


def prepare_snapshot(spark, source, target):
    snapshot = Snapshot.continuing(spark, source, target)
    replace_table(snapshot, LINKS, snapshot[LINKS.name])
    prepare_for_lookups(snapshot)
    snapshot.publish()
    return snapshot


def assert_guards_equal_a_recount(snapshot):
    recomputed_counts = Counter()
    stored_counts = Counter()
    open_loans = {}
    for loan_id, _, user_id, day, _, return_date in bag(snapshot["loans"]):
        recomputed_counts["loans", user_id, day] += 1
        if return_date is None:
            open_loans[loan_id] = user_id, day
    for loan_id, copy_id in bag(snapshot[LINKS.name]):
        if loan_id in open_loans and copy_id is not None:
            recomputed_counts.update(
                [("copy", copy_id), ("held", *open_loans[loan_id])]
            )
    for copy_id, n_open in bag(snapshot[COPY_HOLDS.name]):
        stored_counts["copy", copy_id] += n_open
    for user_id, day, n_loans, n_open in bag(snapshot[BORROWER_DAYS.name]):
        stored_counts.update(
            {("loans", user_id, day): n_loans, ("held", user_id, day): n_open}
        )
    expected = {key: n for key, n in recomputed_counts.items() if key[1] is not None}
    assert {key: n for key, n in stored_counts.items() if n} == expected


def test_updates_merges_and_purges_refresh_only_affected_guard_partitions(
    spark, tmp_path, target
):
    users = [(n, "Ana", f"Kos {n}", BORN + timedelta(n), None) for n in range(60)]
    users[21] = (21, *users[20][1:])
    days = [date(2019 if n == 40 else 2023, 5, 1) for n in range(60)]
    # Reopen loan 55, reassign it to user 3 and set its loan date to the date of the requests.
    update_line = (1, 1, "loans", "update", NOON, "55\t\\N\t3\t2024-01-15\t\\N\t\\N")
    tables = {
        "users": users,
        "loans": [(n, None, n, day, day, day) for n, day in enumerate(days)],
        "loans_copies": [(55, 7), (55, 7), (55, None), (54, 8)],
        "import_lines": [update_line],
        "desk_requests": [
            (n, "checkout", NOON, None, n, n + 4, None, None) for n in (3, 4)
        ],
    }
    source = write_tables(tmp_path, tables)
    with settings(spark, rows_per_folder_settings(10)):
        snapshot = prepare_snapshot(spark, source, target)
        append_rows(
            snapshot, LINKS, snapshot[LINKS.name].filter("copy_id = 7").limit(1)
        )
        snapshot.publish()
        for job in (
            merge_loan_changes,
            merge_duplicate_records,
            purge_borrower_history,
        ):
            parts_before = {
                part for part in snapshot.parts(BORROWER_DAYS.name) if part.partition
            }
            job(spark, source, target)
            snapshot = Snapshot(spark, target)
            assert len({part.partition for part in parts_before}) == 6
            assert len(parts_before - {*snapshot.parts(BORROWER_DAYS.name)}) == 1
            assert_guards_equal_a_recount(snapshot)
        flags_df = checkout_guards(spark, target).select(
            "seq", "copy_out", "borrowed_today"
        )
    assert bag(flags_df) == [(3, True, True), (4, False, False)]
    assert bag(snapshot[COPY_HOLDS.name]) == [(7, 3)]
    assert bag(snapshot[BORROWER_DAYS.name].filter("user_id in (21, 40)")) == []


def test_guards_match_recount_after_nightly_run_on_dirty_data(spark, awkward, target):
    with settings(spark, rows_per_folder_settings(25)):
        prepare_snapshot(spark, awkward, target)
        assert_matches_sql(
            link_guards(spark, target), get_equivalent_sql(link_guards), awkward
        )
        advance_snapshot(spark, awkward, target)
    assert_guards_equal_a_recount(Snapshot(spark, target))


@pytest.mark.parametrize("with_guards", [False, True])
def test_existing_links_to_imported_loan_count_towards_limit(
    spark, tmp_path, target, with_guards
):
    payloads = [
        ("loans", "9\t\\N\t5\t2024-01-15\t\\N\t\\N"),
        *[("loans_copies", "9\t7")] * 2,
    ]
    tables = {
        "users": [(5, "Ana", "Kos", BORN, None)],
        "copies": [(7, None, None)],
        "loans_copies": [(9, 7)] * 2,
        "import_lines": [
            (n, 1, t, "insert", NOON, text) for n, (t, text) in enumerate(payloads)
        ],
    }
    source = write_tables(tmp_path, tables)
    if with_guards:
        prepare_snapshot(spark, source, target)
    statuses = collect_statuses(import_new_rows(spark, source, target))
    assert statuses == {0: "accepted", 1: "accepted", 2: "limit_reached"}
    if with_guards:
        assert_guards_equal_a_recount(Snapshot(spark, target))


def test_rows_scanned_for_hot_copy_and_borrower_do_not_grow_with_table_size(
    spark, tmp_path
):
    log = [
        ("checkout", 1, 1, None),
        ("link", None, 1, 3),
        ("return", None, None, 3),
        ("link", None, 1, 6),
        ("return", None, None, 4),
        ("checkout", 1, 4, None),
        ("checkout", 1, 0, None),
    ]
    expected = ["already_loaned", "limit_reached", "accepted", "limit_reached"]
    expected += ["accepted", "accepted", "second_loan_today"]
    tables = {
        "users": [(1, "Ana", "Kos", BORN, None)],
        "copies": [(n, None, None) for n in range(5)],
        "desk_requests": [
            (n, k, NOON, None, *ids, None) for n, (k, *ids) in enumerate(log)
        ],
    }

    def measure_rows_scanned(size):
        """Count rows scanned when all loans are open and a third of them lend copy 1 to user 1."""
        source = write_tables(tmp_path / str(size), tables)
        target = f"{tmp_path}/out{size}"
        n, day = col("id"), lit(date(2023, 5, 1))
        skewed_id = when(n % 3 == 0, 1).otherwise(n)
        table_columns = {
            "loans": (n, n, skewed_id, day, day, nullif(day, day)),
            LINKS.name: (n, skewed_id),
        }
        for name, columns in table_columns.items():
            df = spark.range(2, size).select(*columns)
            df = df.toDF(*Snapshot(spark, source)[name].columns)
            df.write.parquet(f"{source}/{name}.parquet", mode="append")
        prepare_snapshot(spark, source, target)
        with work_of_writes() as metrics:
            guards_df = link_guards(spark, target).select(
                "n_copy_holds", "n_borrower_holds"
            )
            statuses = collect_statuses(replay_desk_log(spark, source, target))
        assert bag(guards_df) == [((size - 1) // 3,) * 2] * 2
        assert statuses == dict(enumerate(expected))
        assert_guards_equal_a_recount(Snapshot(spark, target))
        return metrics["scanned"] + collect_row_metrics(guards_df)["scanned"]

    with settings(spark, rows_per_folder_settings(10_000)):
        assert (
            measure_rows_scanned(160_000)
            <= measure_rows_scanned(20_000) + 2 * LOOKUP_PAGE_ROWS
        )


def test_count_deltas_are_compacted_into_one_row(spark, target):
    snapshot = Snapshot(spark, target)
    copy_df = keys(spark, 7).toDF("copy_id")
    for delta in (1, 1, -1, 5):
        COPY_HOLDS.add(snapshot, copy_df.withColumn("n_open", lit(delta)))
    assert bag(COPY_HOLDS.look_up(snapshot, copy_df)) == [(7, 6)]
    with settings(spark, rows_per_folder_settings(10)):
        COPY_HOLDS.sort_in_loose_rows(snapshot)
    assert bag(snapshot[COPY_HOLDS.name]) == [(7, 6)]


def test_borrower_limit_and_id_generation_scan_few_pages(
    spark, tmp_path, target, monkeypatch
):
    source = make_library_network(spark, tmp_path, 160_000)
    size = 160_000
    day = date(2023, 6, 1)
    dangling_loan_id = 2 * size + 9
    append_file(source, "loans", [(300_001, 0, 20, day, day, None)])
    append_file(source, "loans_copies", [(300_001, 4), (dangling_loan_id, 4)])
    links = [(20, 6), (20, 8), (300_001, 8), (22, 8), (21, 8)]
    requests = [
        (n, "link", NOON, None, None, c, loan, None)
        for n, (loan, c) in enumerate(links)
    ]
    append_file(source, "desk_requests", requests)
    insert_line = (
        1,
        1,
        "loans",
        "insert",
        NOON,
        "DEFAULT\t\\N\t2\t2024-01-15\t\\N\t\\N",
    )
    append_file(source, "import_lines", [insert_line])
    id_metrics = Counter()

    def with_new_ids_spy(rows, name, order, used):
        id_metrics.update(collect_row_metrics(used))
        return with_new_ids(rows, name, order, used)

    monkeypatch.setattr("lendlake.operators.inserts.with_new_ids", with_new_ids_spy)
    with settings(spark, rows_per_folder_settings(20_000)):
        prepare_snapshot(spark, source, target)
        with work_of_writes() as link_metrics:
            decisions_df = admit_links_per_user(spark, source, target)
        inserted_df = insert_loans(spark, source, target)
    expected_statuses = [
        "accepted",
        "limit_reached",
        "limit_reached",
        "accepted",
        "unknown_loan",
    ]
    assert collect_statuses(decisions_df) == dict(enumerate(expected_statuses))
    assert bag(inserted_df.select("loan_id")) == [(dangling_loan_id + 1,)]
    assert link_metrics["scanned"] < size / 2
    assert 0 < id_metrics["scanned"] <= 3 * LOOKUP_PAGE_ROWS


def test_lookup_based_borrower_limit_matches_sql_on_dirty_data(spark, awkward, target):
    with settings(spark, rows_per_folder_settings(25)):
        prepare_snapshot(spark, awkward, target)
        decisions_df = admit_links_per_user(spark, awkward, target)
    assert_matches_sql(decisions_df, get_equivalent_sql(admit_links_per_user), awkward)


def test_highest_key_skips_empty_last_partition(spark, target):
    snapshot = Snapshot(spark, target)
    table = KeyedTable(snapshot, "t", "id")
    table.write(keys(spark))
    assert table.highest_key() is None
    with settings(spark, rows_per_folder_settings(10)):
        table.write(spark.range(40))
        assert table.highest_key() == 39
        table.rewrite(spark.range(25, 40), lambda df: df.filter(col("id") < 25))
    snapshot.append("t", keys(spark, -3))
    assert table.highest_key() == 24


def test_merge_appends_preserves_keyed_table_sort_order(spark, target):
    snapshot = Snapshot(spark, target)
    KeyedTable(snapshot, "t", "id").write(keys(spark, 0))
    snapshot.publish()
    snapshot = Snapshot(spark, target)
    for values in ([9], [8, 2], [5, 1]):
        snapshot.append("t", keys(spark, *values))
    snapshot.merge_appends(at_least=2)
    merged = pq.read_table(snapshot.parts("t")[-1].path.removeprefix("file:"))
    assert merged["id"].to_pylist() == [1, 2, 5, 8]
