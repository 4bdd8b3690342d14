"""Expensive nightly stages process only the rows that can affect their results."""

from datetime import date

from pyspark.sql.functions import col, lit, when

from lendlake.jobs.desk import replay_desk_log
from lendlake.jobs.updates import merge_loan_changes
from lendlake.operators.state_machine import StateMachine
from lendlake.sources.guards import copy_holds
from lendlake.sources.scratch import materialize
from lendlake.sources.snapshot import Snapshot
from tests.by_hand import ReferenceDesk
from tests.support import (
    LARGE_SCALE_SETTINGS,
    bag,
    append_file,
    rows_per_folder_settings,
    load_tables,
    settings,
    collect_statuses,
    collect_row_metrics,
    work_of_writes,
    write_tables,
)
from tests.test_keyed_tables import BORN, NOON, make_library_network


def test_unchanged_loans_are_shuffled_only_for_range_partitioning(
    spark, tmp_path, target
):
    source = make_library_network(spark, tmp_path, 6_000)
    size = 6_000
    line = (1, 1, "loans", "update", NOON, "2\t\\N\t4\t2024-01-15\t\\N\t\\N")
    append_file(source, "import_lines", [line])
    with settings(spark, rows_per_folder_settings(2_000)), work_of_writes() as metrics:
        merge_loan_changes(spark, source, target)
    loans = bag(Snapshot(spark, source)["loans"])
    loans[1] = (2, None, 4, NOON.date(), None, None)
    assert bag(Snapshot(spark, target)["loans"]) == loans
    assert size <= metrics["shuffled"] < 1.1 * size


def test_copy_holds_does_not_shuffle_links_of_returned_loans(spark):
    row_id, ids_df = col("id"), spark.range(120_000)
    returned_date = when(row_id % 20 != 0, lit(date(2023, 5, 1))).alias("returned_date")
    links_df = ids_df.select(row_id.alias("loan_id"), (row_id % 6_000).alias("copy_id"))
    loans_df = ids_df.select(row_id.alias("loan_id"), returned_date)
    tables = {"loans": materialize(loans_df), "loans_copies": materialize(links_df)}
    with settings(spark, LARGE_SCALE_SETTINGS):
        holds_df = copy_holds(tables, spark.range(6_000).toDF("copy_id"))
        assert bag(holds_df) == [(copy_id, 20) for copy_id in range(0, 6_000, 20)]
        assert collect_row_metrics(holds_df)["shuffled"] < 60_000


def test_only_requests_contending_for_a_copy_reach_state_machine(
    spark, tmp_path, target, monkeypatch
):
    # Copy 1 is at its open-loan limit until loan 1 is returned. Copy 2 has no link requests.
    log = [("checkout", 1, None), ("link", 1, 4), ("checkout", 2, None)] * 5
    log += [("return", None, 1), ("link", 1, 4), ("link", 1, 4), ("checkout", 1, None)]
    log += [
        ("link", 3, 4),
        ("checkout", 3, None),
        ("return", None, 4),
        ("checkout", 3, None),
    ]
    requests = [
        (n, kind, NOON, None, n, *ids, None) for n, (kind, *ids) in enumerate(log)
    ]
    tables = {
        "copies": [(n, None, None) for n in (1, 2, 3)],
        "users": [(n, "Ana", "Kos", BORN, None) for n in range(len(log))],
        "loans": [(n, None, None, date(2024, 1, 2), None, None) for n in (1, 2, 3, 4)],
        "loans_copies": [(1, 1), (2, 1), (3, 1)],
        "desk_requests": requests,
    }
    source = write_tables(tmp_path, tables)
    original_run = StateMachine.run
    seen_seqs = set()

    def spy_run(machine, df):
        seen_seqs.update(seq for (seq,) in bag(df.select("seq")))
        return original_run(machine, df)

    monkeypatch.setattr(StateMachine, "run", spy_run)
    statuses = collect_statuses(replay_desk_log(spark, source, target))
    assert statuses == ReferenceDesk(load_tables(source)).serve(requests)
    assert seen_seqs == {16, 17, 19, 20, 22}
