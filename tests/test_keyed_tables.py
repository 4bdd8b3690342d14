"""Rows scanned, shuffled and rewritten for a small batch do not grow with table size."""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, count, count_if, lit, when

from lendlake.catalog import get_equivalent_sql
from lendlake.jobs import nightly, updates
from lendlake.jobs.layout import cluster_tables_by_key, checkout_guards
from lendlake.jobs.merging import merge_duplicate_records
from lendlake.jobs.retention import purge_borrower_history
from lendlake.operators.bloom import bloom_semi_join
from lendlake.operators.lookups import MAX_PUSHDOWN_KEYS, prune_by_keys
from lendlake.plans.import_checks import check_foreign_key, check_primary_key
from lendlake.sources.files import LOOKUP_PAGE_ROWS
from lendlake.sources.keyed import Folder, KeyedTable
from lendlake.sources.scratch import materialize
from lendlake.sources.snapshot import Snapshot
from lendlake.streaming.desk_activity import stream_trending_books
from lendlake.streaming.desk_rules import stream_checkouts
from tests.by_hand import apply_feeds
from tests.support import (
    LARGE_SCALE_SETTINGS,
    assert_matches_sql,
    bag,
    append_file,
    create_df,
    rows_per_folder_settings,
    settings,
    collect_statuses,
    collect_row_metrics,
    work_of_writes,
    write_tables,
)
from tests.test_nightly_jobs import assert_tables_match

NOON = datetime(2024, 1, 15, 12)
BORN = date(1990, 1, 1)


def keys(spark, *values):
    return create_df(spark, "id long", [(value,) for value in values])


def make_library_network(spark, folder, size):
    """Write `size` unsorted rows per table, with even ids. Every tenth loan is open."""
    row_id = col("id") * 7_919 % size * 2
    past_date = lit(date(2023, 5, 1))
    text = lit("made up")
    tables = {
        "books": (row_id, text, past_date, text),
        "copies": (row_id, row_id, row_id),
        "users": (row_id, text, text, past_date, text),
        "loans": (
            row_id,
            row_id,
            row_id,
            past_date,
            past_date,
            when(row_id % 20 != 0, past_date),
        ),
        "loans_copies": (row_id, row_id),
    }
    source = write_tables(folder, {})
    for name, columns in tables.items():
        df = (
            spark.range(size)
            .select(*columns)
            .toDF(*Snapshot(spark, source)[name].columns)
        )
        df.write.parquet(f"{source}/{name}.parquet", mode="append")
    return source


def test_prune_by_keys_only_filters_large_tables(spark):
    table_df = materialize(spark.range(100_000))
    batch_df = keys(spark, 5, 6, 7, 7, None, -(2**63))
    assert prune_by_keys(table_df, batch_df, "id") is table_df
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        assert bag(prune_by_keys(table_df, batch_df, "id")) == [(5,), (6,), (7,)]
        assert bag(prune_by_keys(table_df, keys(spark), "id")) == []
        assert prune_by_keys(table_df, table_df, "id").count() == 100_000


@pytest.mark.parametrize("estimate", [1, 3_000, 10**12])
def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark, estimate):
    keys_df = spark.range(-150_000, 150_000, 100)
    filtered_df = bloom_semi_join(spark.range(-150_000, 150_000), keys_df, estimate)
    n_matched, n_passed = filtered_df.agg(
        count_if(col("id") % 100 == 0), count("*")
    ).first()
    assert n_matched == 3_000
    assert estimate != 3_000 or n_passed < 3_000 + 300_000 / 400


def test_keyed_table_appends_and_upserts_match_reference_dict(spark, target):
    rng = random.Random(0)
    snapshot = Snapshot(spark, target)
    table = KeyedTable(snapshot, "t", "id")
    schema = "id long, value long"
    expected = dict.fromkeys(
        [-(2**63), 2**63 - 1, *rng.sample(range(-999, 999), 100)], 0
    )
    with settings(spark, rows_per_folder_settings(10)):
        table.write(create_df(spark, schema, [(None, 0), *expected.items()]))
        for step in (1, 2):
            appended = dict.fromkeys(range(1_000 * step, 1_000 * step + 40), step)
            snapshot.append("t", create_df(spark, schema, list(appended.items())))
            upserted = dict.fromkeys(
                [*rng.sample(sorted(expected | appended), 4), -5_000], -step
            )
            table.upsert(create_df(spark, schema, list(upserted.items())))
            expected |= appended | upserted
        lookup_keys = [-(2**63), 2**63 - 1, *rng.sample(sorted(expected), 9)]
        matched_df = table.look_up(keys(spark, None, 77_777, *lookup_keys))
    assert bag(matched_df) == bag({key: expected[key] for key in lookup_keys}.items())
    assert bag(snapshot["t"]) == bag([(None, 0), *expected.items()])
    assert len(snapshot.partitions("t")) >= 16
    for part in snapshot.parts("t"):
        _, low, high = Folder.named(part.partition)
        for file in Path(part.path.removeprefix("file:")).glob("*.parquet"):
            file_keys = pq.ParquetFile(file).read()["id"].drop_null().to_pylist()
            assert file_keys == sorted(file_keys) and all(
                low <= key <= high for key in file_keys
            )


def test_parquet_bloom_filters_skip_scan_for_missing_key(spark, target):
    table = KeyedTable(Snapshot(spark, target), "t", "id")
    table.write(spark.range(0, 400_000, 2, 1))
    with settings(spark, LARGE_SCALE_SETTINGS):
        assert collect_row_metrics(table.look_up(keys(spark, 300_001)))["scanned"] == 0
        assert (
            0
            < collect_row_metrics(table.look_up(keys(spark, 300_000)))["scanned"]
            <= LOOKUP_PAGE_ROWS
        )
    probe_sql = f"FROM parquet_bloom_probe('{target}/t/*/*/*.parquet', 'id', 300001)"
    assert {excluded for *_, excluded in duckdb.sql(probe_sql).fetchall()} == {True}


@pytest.mark.parametrize("stream", [stream_checkouts, stream_trending_books])
def test_micro_batch_scan_does_not_grow_with_table_size(spark, tmp_path, stream):
    def make_checkout(seq, user_id, copy_id):
        return seq, "checkout", NOON, None, user_id, copy_id, None, None

    def count_scanned_rows(size):
        source = make_library_network(spark, tmp_path / str(size), size)
        target = f"{tmp_path}/out{size}"
        stream(spark, source, target)
        append_file(source, "desk_requests", [make_checkout(1, 2, 2)])
        stream(spark, source, target)
        batch = [(2, 4), (4, 2), (6, 20), (8, 7), (9, 6), (30_002, 30_004)]
        append_file(
            source,
            "desk_requests",
            [make_checkout(n, *ids) for n, ids in enumerate(batch, 2)],
        )
        with work_of_writes() as metrics:
            result_df = stream(spark, source, target)
        if stream is stream_checkouts:
            rejections = ["second_loan_today", *["already_loaned"] * 2]
            rejections += ["unknown_copy", "unknown_user"]
            assert collect_statuses(result_df) == dict(
                enumerate(["accepted", *rejections, "accepted"], 1)
            )
        else:
            assert_matches_sql(result_df, get_equivalent_sql(stream), source)
        return metrics["scanned"]

    with settings(spark, rows_per_folder_settings(20_000)):
        assert (
            count_scanned_rows(160_000)
            <= count_scanned_rows(20_000) + 2 * LOOKUP_PAGE_ROWS
        )


@pytest.mark.parametrize("check", [check_primary_key, check_foreign_key])
def test_key_check_shuffle_is_bounded_by_import_size(spark, tmp_path, check):
    source = make_library_network(spark, tmp_path, 200_000)
    n_lines = MAX_PUSHDOWN_KEYS + 1_000
    lines = [
        (n, 1, "copies", "insert", NOON, f"{61 * n}\t{59 * n}\t\\N")
        for n in range(n_lines)
    ]
    append_file(source, "import_lines", lines)
    with settings(spark, LARGE_SCALE_SETTINGS):
        violations_df = check(spark, source)
        assert collect_row_metrics(violations_df)["shuffled"] < 5 * n_lines
    assert_matches_sql(violations_df, get_equivalent_sql(check), source)


def test_single_row_change_rewrites_only_its_partition(spark, tmp_path, target):
    users = [(n, "Ana", f"Kos {n}", BORN + timedelta(n), None) for n in range(60)]
    users[21] = (21, *users[20][1:])
    loan_dates = [date(2019 if n == 40 else 2023, 5, 1) for n in range(60)]
    loans = [(n, None, n, day, day, day) for n, day in enumerate(loan_dates)]
    line = (1, 1, "users", "update", NOON, "3\tIva\tRos\t1991-01-01\t\\N")
    source = write_tables(
        tmp_path, {"users": users, "loans": loans, "import_lines": [line]}
    )

    def count_rewritten_parts(job):
        before = Snapshot(spark, target)
        job(spark, source, target)
        after = Snapshot(spark, target)
        return [
            len({*before.parts(name)} - {*after.parts(name)})
            for name in ("users", "loans")
        ]

    with settings(spark, rows_per_folder_settings(10)):
        cluster_tables_by_key(spark, source, target)
        assert len(Snapshot(spark, target).parts("users")) == 6
        assert count_rewritten_parts(updates.upsert_users) == [1, 0]
        assert count_rewritten_parts(merge_duplicate_records) == [1, 1]
        assert count_rewritten_parts(purge_borrower_history) == [1, 1]
        reopen_line = (
            2,
            2,
            "loans",
            "update",
            NOON,
            "55\t\\N\t55\t2023-05-01\t\\N\t\\N",
        )
        append_file(source, "import_lines", [reopen_line])
        assert count_rewritten_parts(updates.merge_loan_changes) == [0, 1]
    users[3] = (3, "Iva", "Ros", date(1991, 1, 1), None)
    loans[21], loans[40] = (21, None, 20, *loans[21][3:]), (
        40,
        None,
        None,
        *loans[40][3:],
    )
    loans[55] = (*loans[55][:4], None, None)
    snapshot = Snapshot(spark, target)
    assert bag(snapshot["users"]) == [user for user in users if user[0] not in (21, 40)]
    assert bag(snapshot["loans"]) == loans


def test_late_arriving_move_rewrites_one_location_history_partition(
    spark, tmp_path, target
):
    def make_move(line_id, copy_id, library_id, days):
        return (
            line_id,
            1,
            "copies",
            "update",
            NOON + timedelta(days),
            f"{copy_id}\t1\t{library_id}",
        )

    def count_rewritten_parts():
        before = Snapshot(spark, target).parts(updates.COPY_HISTORY)
        history_df = updates.copy_location_history(spark, source, target)
        assert_matches_sql(
            history_df, get_equivalent_sql(updates.copy_location_history), source
        )
        return len({*before} - {*Snapshot(spark, target).parts(updates.COPY_HISTORY)})

    lines = [make_move(1, 33, 2, 1), make_move(2, 33, 2, 5), make_move(3, 50, 4, 1)]
    tables = {"copies": [(n, 1, 1) for n in range(60)], "import_lines": lines}
    source = write_tables(tmp_path, tables)
    with settings(spark, rows_per_folder_settings(10)):
        updates.copy_location_history(spark, source, target)
        assert count_rewritten_parts() == 0
        append_file(
            source,
            "import_lines",
            [make_move(4, 33, 3, 2), make_move(5, 99, 3, 2), make_move(6, 4, "x", 2)],
        )
        assert count_rewritten_parts() == 1
        append_file(source, "copies", [(99, 1, 1)])
        assert count_rewritten_parts() == 6


def test_nightly_run_on_clustered_tables_matches_reference(
    spark, awkward, awkward_rows, target
):
    outcomes, tables = apply_feeds(awkward_rows)
    with settings(spark, rows_per_folder_settings(25)):
        cluster_tables_by_key(spark, awkward, target)
        assert_matches_sql(
            checkout_guards(spark, target), get_equivalent_sql(checkout_guards), awkward
        )
        assert bag(nightly.advance_snapshot(spark, awkward, target)) == bag(outcomes)
    assert_tables_match(Snapshot(spark, target), tables)
