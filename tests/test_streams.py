"""Test that streaming results match batch results across micro-batch boundaries and restarts."""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from lendlake.catalog import get_equivalent_sql
from lendlake.jobs.loan_tables import get_referenced_loans, replace_table
from lendlake.jobs.updates import merge_loan_changes
from lendlake.schema import LOANS
from lendlake.sources.guards import COPY_HOLDS
from lendlake.sources.snapshot import Snapshot
from lendlake.streaming import desk_activity, desk_rules, import_quality
from lendlake.streaming.runner import TriggerSettings
from tests.by_hand import ReferenceDesk
from tests.support import (
    LARGE_SCALE_SETTINGS,
    assert_desk_state,
    assert_matches_sql,
    bag,
    append_file,
    create_df,
    settings,
    collect_statuses,
    stop_before_publishing,
    write_tables,
)

ONE_FILE_PER_BATCH = TriggerSettings(files_per_batch=1)


def run_stream_with_restart(stream, spark, tables, feed, rows, folder, target):
    """Stream the rows as three input files, restarting the job after the first."""
    first_split = len(rows) // 4
    second_split = len(rows) // 2
    source = write_tables(folder, tables | {feed: rows[:first_split]})
    stream(spark, source, target)
    append_file(source, feed, rows[first_split:second_split])
    append_file(source, feed, rows[second_split:])
    return stream(spark, source, target, ONE_FILE_PER_BATCH)


@pytest.mark.parametrize(
    ("stream", "kind"),
    [
        (desk_rules.stream_checkouts, "checkout"),
        (desk_rules.stream_link_limit, "link"),
        (desk_rules.stream_extensions, "extend"),
        (desk_rules.stream_returns, "return"),
    ],
)
def test_rules_are_applied_in_arrival_order(
    spark, awkward_rows, tmp_path, target, stream, kind
):
    requests = awkward_rows["desk_requests"]
    result = run_stream_with_restart(
        stream, spark, awkward_rows, "desk_requests", requests, tmp_path, target
    )
    reference = ReferenceDesk(awkward_rows)
    expected = reference.serve(requests, kind)
    assert_desk_state(Snapshot(spark, target), reference)
    if get_equivalent_sql(stream):
        assert_matches_sql(result, get_equivalent_sql(stream), tmp_path)
    else:
        assert collect_statuses(result) == expected


@pytest.mark.parametrize(
    "stream",
    [
        desk_activity.stream_desk_hourly,
        desk_activity.stream_user_visits,
        desk_activity.stream_trending_books,
        desk_activity.stream_extend_then_return,
    ],
)
def test_views_handle_out_of_order_requests(
    spark, awkward_rows, tmp_path, target, stream
):
    rng = random.Random(0)
    requests = sorted(
        awkward_rows["desk_requests"],
        key=lambda request: request[2] + timedelta(rng.random() * 3),
        reverse=True,
    )
    result = run_stream_with_restart(
        stream, spark, awkward_rows, "desk_requests", requests, tmp_path, target
    )
    assert_matches_sql(result, get_equivalent_sql(stream), tmp_path)
    assert not list(Path(target).glob("_streams/*/state"))


def test_import_lines_are_routed_exactly_once(spark, awkward_rows, tmp_path, target):
    stream = import_quality.stream_import_quality
    lines = awkward_rows["import_lines"]
    result = run_stream_with_restart(
        stream, spark, awkward_rows, "import_lines", lines, tmp_path, target
    )
    assert_matches_sql(result, get_equivalent_sql(stream), tmp_path)
    snapshot = Snapshot(spark, target)
    quarantined_df = snapshot[import_quality.QUARANTINE].drop("verdict")
    assert bag(snapshot[import_quality.STAGING].union(quarantined_df)) == bag(lines)
    assert {
        line[2] for line in bag(snapshot.read(import_quality.STAGING, ["users"]))
    } == {"users"}


def make_return_request(seq, offset_minutes):
    sunday_night = datetime(2024, 1, 21, 23, 15)
    return (
        seq,
        "return",
        sunday_night + timedelta(minutes=offset_minutes),
        1,
        5,
        None,
        9,
        None,
    )


def test_late_request_merges_two_visits_after_restart(spark, tmp_path, target):
    stream = desk_activity.stream_user_visits
    source = write_tables(
        tmp_path,
        {"desk_requests": [make_return_request(1, 0), make_return_request(2, 60)]},
    )
    assert len(bag(stream(spark, source, target))) == 2
    append_file(
        source, "desk_requests", [make_return_request(3, 30), make_return_request(1, 0)]
    )
    with stop_before_publishing(raised_as=StreamingQueryException):
        stream(spark, source, target)
    merged_visit = (
        5,
        datetime(2024, 1, 21, 23, 15),
        datetime(2024, 1, 22, 0, 15),
        3,
        0,
    )
    assert bag(stream(spark, source, target)) == [merged_visit]


def test_very_late_requests_rewrite_only_affected_partitions(spark, tmp_path, target):
    stream = desk_activity.stream_user_visits
    week_minutes = 7 * 24 * 60
    contiguous_requests = [
        make_return_request(100 + n, 30 * n) for n in range(3 * week_minutes // 30)
    ]
    isolated_requests = [make_return_request(n, n * week_minutes - 600) for n in (5, 6)]
    source = write_tables(
        tmp_path, {"desk_requests": contiguous_requests + isolated_requests}
    )
    stream(spark, source, target)
    parts_before = set(Snapshot(spark, target).parts(desk_activity.VISITS))
    append_file(
        source,
        "desk_requests",
        [
            make_return_request(1, -50 * week_minutes),
            make_return_request(2, week_minutes + 3_000),
        ],
    )
    visits = bag(stream(spark, source, target))
    assert [visit[3] for visit in visits] == [1, len(contiguous_requests) + 1, 1, 1]
    rewritten_parts = parts_before - set(
        Snapshot(spark, target).parts(desk_activity.VISITS)
    )
    assert [part.partition for part in rewritten_parts] == ["across"]


def test_loan_lookup_scans_returned_loans_only_for_ids_not_open(
    spark, tmp_path, target
):
    loan_date = date(2024, 1, 2)
    loans = [
        (n, None, None, loan_date, None, loan_date if n < 50 else None)
        for n in range(52)
    ]
    snapshot = Snapshot.continuing(
        spark, write_tables(tmp_path, {"loans": loans}), target
    )
    replace_table(snapshot, LOANS, snapshot["loans"])
    with settings(spark, LARGE_SCALE_SETTINGS):
        open_loans_df = get_referenced_loans(
            snapshot, create_df(spark, "loan_id long", [(50,), (None,)])
        )
        assert all("keys=open" in path for path in open_loans_df.inputFiles())
        mixed_loans_df = get_referenced_loans(
            snapshot, create_df(spark, "loan_id long", [(50,), (7,), (9,)])
        )
    assert [loan[0] for loan in bag(open_loans_df)] == [50]
    assert [loan[0] for loan in bag(mixed_loans_df)] == [7, 9, 50]


def test_batch_replayed_after_publish_is_skipped(spark, tmp_path, target, monkeypatch):
    stream = desk_activity.stream_user_visits
    original_publish = Snapshot.publish
    source = write_tables(tmp_path, {"desk_requests": [make_return_request(1, 0)]})

    def publish_then_fail(snapshot, **progress):
        original_publish(snapshot, **progress)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Snapshot, "publish", publish_then_fail)
        stream(spark, source, target)
    assert [visit[3] for visit in bag(stream(spark, source, target))] == [1]


def test_stream_can_resume_in_new_target(spark, tmp_path, target):
    loan = (9, 1, 5, date(2024, 1, 2), None, None)
    unrelated_request = (0, "link", *make_return_request(0, 0)[2:])
    source = write_tables(
        tmp_path, {"loans": [loan], "desk_requests": [unrelated_request]}
    )
    assert bag(desk_rules.stream_returns(spark, source, target)) == [(1, 0, 0, 1)]
    append_file(source, "desk_requests", [make_return_request(1, 0)])
    assert bag(desk_rules.stream_returns(spark, target, f"{target}-next")) == [
        (1, 1, 0, 0)
    ]


def test_loan_reopened_between_runs_restores_copy_holds(spark, tmp_path, target):
    loan_date = date(2024, 1, 2)
    event_time = datetime(2024, 1, 20, 12)
    tables = {
        "users": [(5, "Ana", "Kos", date(1990, 1, 1), None)],
        "copies": [(7, None, None)],
        "loans": [(9, None, None, loan_date, None, loan_date)],
        "loans_copies": [(9, 7)] * 3,
        "import_lines": [
            (1, 1, "loans", "update", event_time, "9\t\\N\t\\N\t2024-01-02\t\\N\t\\N")
        ],
    }
    source = write_tables(tmp_path, tables)
    append_file(
        source, "desk_requests", [(1, "link", event_time, None, 5, 7, None, None)]
    )
    desk_rules.stream_link_limit(spark, source, target, ONE_FILE_PER_BATCH)
    assert bag(Snapshot(spark, target)[COPY_HOLDS.name]) == []
    merge_loan_changes(spark, source, target)
    assert bag(Snapshot(spark, target)[COPY_HOLDS.name]) == [(7, 3)]
    append_file(
        source, "desk_requests", [(2, "link", event_time, None, 5, 7, None, None)]
    )
    statuses = collect_statuses(desk_rules.stream_link_limit(spark, source, target))
    assert statuses == {1: "accepted", 2: "limit_reached"}


def test_stream_can_start_with_empty_source_directory(spark, tmp_path, target):
    (tmp_path / "desk_requests.parquet").mkdir()
    assert bag(desk_activity.stream_desk_hourly(spark, str(tmp_path), target)) == []
    append_file(tmp_path, "desk_requests", [make_return_request(1, 0)])
    hourly_df = desk_activity.stream_desk_hourly(spark, str(tmp_path), target)
    assert bag(hourly_df) == [(1, "return", datetime(2024, 1, 21, 23), 1)]
