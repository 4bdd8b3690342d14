"""Tests that the batch desk jobs match a reference that processes requests sequentially."""

from datetime import date, datetime, timedelta

import pytest

from lendlake.jobs import desk
from lendlake.sources.snapshot import Snapshot
from tests.awkward import generate_edge_case_tables
from tests.by_hand import ReferenceDesk
from tests.support import (
    LARGE_SCALE_SETTINGS,
    assert_desk_state,
    bag,
    load_tables,
    settings,
    collect_statuses,
    stop_before_publishing,
    write_tables,
)

JOBS = {
    "checkout": desk.checkout_copies,
    "link": desk.admit_loan_copies,
    "extend": desk.extend_loans,
    "return": desk.record_returns,
}


@pytest.mark.parametrize("kind", JOBS)
def test_job_matches_reference_and_is_idempotent(
    spark, awkward, awkward_rows, target, kind
):
    reference = ReferenceDesk(awkward_rows)
    expected = reference.serve(awkward_rows["desk_requests"], kind)
    decisions_df = JOBS[kind](spark, awkward, target)
    assert collect_statuses(decisions_df) == expected
    assert bag(JOBS[kind](spark, awkward, target)) == bag(decisions_df)
    assert_desk_state(Snapshot(spark, target), reference)


def test_checkouts_match_reference_on_generated_data(spark, medium, target):
    tables = load_tables(medium)
    reference = ReferenceDesk(tables)
    expected = reference.serve(tables["desk_requests"], "checkout")
    assert collect_statuses(desk.checkout_copies(spark, medium, target)) == expected
    assert_desk_state(Snapshot(spark, target), reference)


def test_new_loan_does_not_reuse_id_from_orphaned_link(spark, tmp_path):
    tables = {
        "copies": [(7, None, None)],
        "users": [(1, "Ana", "Kos", date(1990, 1, 1), None)],
        "loans_copies": [(1, 8), (2**63 - 1, 8)],
        "desk_requests": [
            (0, "checkout", datetime(2024, 1, 15), None, 1, 7, None, None)
        ],
    }
    decisions_df = desk.checkout_copies(spark, write_tables(tmp_path, tables))
    assert bag(decisions_df.select("status", "new_loan_id")) == [("accepted", 2)]


def test_interrupted_job_publishes_nothing_and_can_be_retried(
    spark, awkward, awkward_rows, target
):
    with stop_before_publishing():
        desk.admit_loan_copies(spark, awkward, target)
    assert not Snapshot(spark, target)
    reference = ReferenceDesk(awkward_rows)
    reference.serve(awkward_rows["desk_requests"], "link")
    desk.admit_loan_copies(spark, awkward, target)
    assert_desk_state(Snapshot(spark, target), reference)


def test_jobs_can_be_chained_without_rewriting_returned_loans(
    spark, awkward, awkward_rows, tmp_path
):
    first_target = str(tmp_path / "first")
    second_target = str(tmp_path / "second")
    desk.record_returns(spark, awkward, first_target)
    desk.extend_loans(spark, first_target, second_target)
    reference = ReferenceDesk(awkward_rows)
    for kind in ("return", "extend"):
        reference.serve(awkward_rows["desk_requests"], kind)
    assert_desk_state(Snapshot(spark, second_target), reference)
    returned_parts = {
        part
        for part in Snapshot(spark, first_target).parts("loans")
        if part.partition == "returned"
    }
    assert returned_parts and returned_parts <= set(
        Snapshot(spark, second_target).parts("loans")
    )


def test_hot_key_extensions_respect_both_limits_across_blocks(
    spark, tmp_path, target, monkeypatch
):
    monkeypatch.setattr("lendlake.operators.state_machine.ROWS_PER_BLOCK", 100)
    extension_days = [
        *[-1] * 450,
        *[7, -2, 30] * 150,
        *[-3_000] * 450,
        None,
        *[5] * 250,
    ]
    tables = {
        "loans": [(1, None, None, date(2024, 1, 2), date(2024, 1, 22), None)],
        "desk_requests": [
            (seq, "extend", datetime(2024, 1, 15), None, None, None, 1, n)
            for seq, n in enumerate(extension_days)
        ],
    }
    source = write_tables(tmp_path, tables)
    reference = ReferenceDesk(load_tables(source))
    expected = reference.serve(tables["desk_requests"])
    assert collect_statuses(desk.extend_loans(spark, source, target)) == expected
    assert_desk_state(Snapshot(spark, target), reference)


def test_replay_with_keys_split_across_partitions(
    spark, awkward, awkward_rows, target, monkeypatch
):
    monkeypatch.setattr("lendlake.operators.state_machine.ROWS_PER_BLOCK", 12)
    reference = ReferenceDesk(awkward_rows)
    expected = reference.serve(awkward_rows["desk_requests"])
    assert len(set(expected.values())) == 12
    with settings(spark, LARGE_SCALE_SETTINGS):
        assert (
            collect_statuses(desk.replay_desk_log(spark, awkward, target)) == expected
        )
    assert_desk_state(Snapshot(spark, target), reference)


def test_replay_resumes_from_last_applied_seq(spark, tmp_path, target):
    tables = generate_edge_case_tables(seed=2)
    source = write_tables(tmp_path, tables)
    reference = ReferenceDesk(tables)
    expected = reference.serve(tables["desk_requests"])
    desk.replay_desk_log(spark, source, target, up_to_seq=200_000)
    assert Snapshot(spark, target).progress == {"last_applied_seq": 200_000}
    for _ in range(2):
        assert collect_statuses(desk.replay_desk_log(spark, source, target)) == expected
    assert Snapshot(spark, target).version == 2
    assert_desk_state(Snapshot(spark, target), reference)


def test_replay_tracks_copy_state_across_many_loans(spark, tmp_path, target):
    today = date(2024, 1, 15)
    requests = []
    for loan_id in range(1, 41):
        requests += [("link", loan_id), ("checkout", None), ("return", loan_id)]
    requests += [("checkout", None), ("return", 41), ("checkout", None)]
    tables = {
        "copies": [(7, None, None)],
        "users": [(1, "Ana", "Kos", date(1990, 1, 1), None)],
        "loans": [
            (n, None, None, today - timedelta(9), today, None) for n in range(1, 41)
        ],
        "desk_requests": [
            (seq, kind, datetime(2024, 1, 15), None, 1, 7, loan_id, None)
            for seq, (kind, loan_id) in enumerate(requests)
        ],
    }
    source = write_tables(tmp_path, tables)
    desk.replay_desk_log(spark, source, target, up_to_seq=120)
    assert bag(Snapshot(spark, target)["loans"])[-1][0] == 41
    statuses = [
        status for _, _, status in bag(desk.replay_desk_log(spark, source, target))
    ]
    cycle_statuses = ["accepted", "already_loaned", "accepted"] * 40
    assert statuses == [*cycle_statuses, "accepted", "unknown_loan", "already_loaned"]
