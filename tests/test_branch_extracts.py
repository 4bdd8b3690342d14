"""Tests that each branch extract is the referential closure of its rows and a valid source."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from lendlake.jobs import branch_extracts
from lendlake.schema import AUTHORS, STORED_TABLES
from lendlake.sources.snapshot import Snapshot
from lendlake.sources.tables import SchemaError
from tests.support import to_arrow_table, bag


def compute_branch_closure(tables, branch_id):
    """Return a branch's rows and all related rows by following foreign keys to a fixed point."""
    records = {
        name: [dict(zip(table.columns, row)) for row in tables[name]]
        for name, table in STORED_TABLES.items()
    }

    def is_in_closure(name, row):
        key = STORED_TABLES[name].key
        if name == "loans_copies":
            return row["loan_id"] in {loan["loan_id"] for loan in closure["loans"]}
        if name == "book_authors":
            return row["book_id"] in {book["book_id"] for book in closure["books"]}
        return (
            row.get("library_id") == branch_id or (key, row[key]) in referenced_values
        )

    closure, previous_closure = {name: [] for name in records}, None
    while closure != previous_closure:
        referenced_values = {
            cell for rows in closure.values() for row in rows for cell in row.items()
        }
        previous_closure = closure
        closure = {
            name: [r for r in rows if is_in_closure(name, r)]
            for name, rows in records.items()
        }
    return {name: bag(row.values() for row in rows) for name, rows in closure.items()}


def test_extracts_match_closure_and_survive_failed_rerun(
    spark, awkward, awkward_rows, target, monkeypatch
):
    for _ in range(2):
        branch_extracts.export_branch_extracts(spark, awkward, target)

    original_members = branch_extracts._members
    monkeypatch.setattr(
        branch_extracts,
        "_members",
        lambda table, *args: original_members(table, *args).filter(
            str(table != AUTHORS)
        ),
    )
    with pytest.raises(SchemaError, match="of authors"):
        branch_extracts.export_branch_extracts(spark, awkward, target)

    for branch_id, *_ in awkward_rows["libraries"]:
        branch_dir = Path(target, "branches", f"branch={branch_id}")
        expected = compute_branch_closure(awkward_rows, branch_id)
        for name in STORED_TABLES:
            actual = pq.read_table(branch_dir / f"{name}.parquet")
            assert actual.schema.equals(to_arrow_table(name, []).schema)
            assert bag(row.values() for row in actual.to_pylist()) == expected[name]
    assert bag(Snapshot(spark, str(branch_dir))["copies"]) == expected["copies"]
