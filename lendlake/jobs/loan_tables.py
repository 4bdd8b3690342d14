"""Store the tables so that desk jobs read and rewrite only the partitions their requests reference.

Tables are range-partitioned by key. Desk requests target open loans, a few percent of the total, so
loans are also partitioned into open and returned tiers.

Streaming jobs also maintain the guard tables in `sources.guards`. These are updated incrementally
and rebuilt only after a full overwrite of loans or links. Their counts come from a join of loans
and links, so writes to those two tables are serialized while guard tables exist. This ensures that
a loan and its link arriving concurrently are counted exactly once, by whichever write runs second.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from lendlake.functions.loans import is_open
from lendlake.operators.changes import boundary_ids, ids_in_use, update_by_key
from lendlake.operators.checkouts import CheckoutSnapshot, loan_ids_in_use
from lendlake.operators.joins import union_all
from lendlake.schema import COPIES, LINKS, LOANS, USERS, Table
from lendlake.session import run_concurrently
from lendlake.sources.guards import (
    BORROWER_DAYS,
    COPY_HOLDS,
    GUARD_TABLES,
    OPEN,
    RETURNED,
    COUNTER_TABLES,
    USED_LOAN_IDS,
    CounterTable,
    copy_holds,
    has_guard_tables,
    compute_link_deltas,
    lookup_loan_links,
    compute_loan_deltas,
    open_loans,
)
from lendlake.sources.keyed import Folder, KeyedTable
from lendlake.sources.scratch import materialize, scratch_scope
from lendlake.sources.snapshot import Snapshot


def get_keyed_table(snapshot: Snapshot, table: Table) -> KeyedTable:
    """Return a stored table as a `KeyedTable`. Links have no primary key and use `loan_id`."""
    if table == LOANS:
        tier_index = is_open().cast("int")
        return KeyedTable(
            snapshot, LOANS.name, LOANS.key, tier_index, tiers=(RETURNED, OPEN)
        )
    return KeyedTable(snapshot, table.name, table.key or LOANS.key)


def replace_table(snapshot: Snapshot, table: Table, df: DataFrame) -> DataFrame:
    """Overwrite a stored table and return the written rows."""
    _invalidate_guard_tables(snapshot, table)
    return get_keyed_table(snapshot, table).write(df)


def rewrite_rows(
    snapshot: Snapshot,
    table: Table,
    touched: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
) -> None:
    """Apply an arbitrary `transform` to a stored table through `KeyedTable.rewrite`."""
    with _sync_guard_tables(snapshot, table, touched):
        get_keyed_table(snapshot, table).rewrite(touched, transform)


def append_rows(snapshot: Snapshot, table: Table, df: DataFrame) -> None:
    """Append rows to a stored table and update the guard tables if they exist."""
    if table not in (LOANS, LINKS) or not has_guard_tables(snapshot):
        snapshot.append(table.name, df)
        return
    with snapshot.turn:
        new_rows = snapshot.append(table.name, df)
        if table == LINKS:
            deltas = compute_link_deltas(new_rows, open_loans(snapshot, new_rows))
        else:
            # Previously orphaned links may already reference the new loans.
            link_deltas = compute_link_deltas(
                lookup_loan_links(snapshot, new_rows), new_rows
            )
            deltas = compute_loan_deltas(new_rows).union(link_deltas)
            _record_used_loan_ids(snapshot, new_rows)
    _apply_to_count_tables(CounterTable.add, snapshot, deltas)


def update_returned_loans(
    snapshot: Snapshot, condition: Column, updates: dict[str, Column]
) -> None:
    """Update columns of the loans matching `condition`, which must not match any open loan."""
    history = get_keyed_table(snapshot, LOANS).without(OPEN)
    touched = history.read().filter(condition)
    if not touched.isEmpty():
        exprs = {
            name: when(condition, value).otherwise(col(name))
            for name, value in updates.items()
        }
        with _sync_guard_tables(snapshot, LOANS, touched):
            history.rewrite(touched, lambda loans: loans.withColumns(exprs))


def update_open_loans(snapshot: Snapshot, *changes: DataFrame) -> None:
    """Update due or returned dates of open loans by `loan_id`.

    Each updated column must appear in only one of `changes`.
    """

    def apply_changes(loans: DataFrame) -> DataFrame:
        active_loans = loans.filter(is_open())
        for change in changes:
            active_loans = update_by_key(active_loans, change, LOANS.key)
        # Returned loans still stored with open ones bypass the join and move to the returned tier.
        return active_loans.unionByName(loans.filter(~is_open()))

    touched = union_all(change.select(LOANS.key) for change in changes)
    with snapshot.turn:
        for change in changes:
            if "returned_date" in change.columns and has_guard_tables(snapshot):
                _release_copies(snapshot, change.filter(~is_open()))
        get_keyed_table(snapshot, LOANS).without(RETURNED).rewrite(
            touched, apply_changes
        )


def get_referenced_loans(snapshot: Snapshot, requests: DataFrame) -> DataFrame:
    """Return a superset of the loans referenced by `requests`.

    The returned tier is queried only for ids not found elsewhere.
    """
    loans = get_keyed_table(snapshot, LOANS)
    current_loans = loans.without(RETURNED).look_up(requests)
    if all(
        Folder.named(name).tier != RETURNED for name in snapshot.partitions(LOANS.name)
    ):
        return current_loans
    missing_ids = materialize(
        requests.select(LOANS.key).dropna().join(current_loans, LOANS.key, "anti")
    )
    return current_loans.unionByName(
        loans.without(OPEN).without(None).look_up(missing_ids)
    )


def lookup_stored_rows(snapshot: Snapshot, requests: DataFrame) -> CheckoutSnapshot:
    """Look up the stored state of the copies and users referenced by `requests`."""

    def get_loan_history() -> tuple[DataFrame, DataFrame]:
        if has_guard_tables(snapshot):
            return BORROWER_DAYS.look_up(snapshot, requests), snapshot[USED_LOAN_IDS]
        loans = snapshot[LOANS.name]
        return loans, loan_ids_in_use(loans, snapshot[LINKS.name])

    copies, users, holds, (loan_days, used_ids) = run_concurrently(
        snapshot.spark,
        lambda: get_keyed_table(snapshot, COPIES).look_up(requests),
        lambda: get_keyed_table(snapshot, USERS).look_up(requests),
        lambda: copy_holds(snapshot, requests),
        get_loan_history,
    )
    return CheckoutSnapshot(copies, users, holds, loan_days, used_ids)


def prepare_for_lookups(snapshot: Snapshot) -> None:
    """Build the guard tables if missing, and compact tables with many unclustered rows."""
    if not has_guard_tables(snapshot):
        loans = snapshot[LOANS.name]
        links = snapshot[LINKS.name]
        deltas = compute_loan_deltas(loans).union(compute_link_deltas(links, loans))
        # COPY_HOLDS covers only links to open loans, but BORROWER_DAYS has nearly one row per loan.
        run_concurrently(
            snapshot.spark,
            lambda: COPY_HOLDS.write(snapshot, deltas),
            lambda: BORROWER_DAYS.write(snapshot, deltas, loans.count()),
            lambda: snapshot.replace(
                USED_LOAN_IDS, boundary_ids(loan_ids_in_use(loans, links))
            ),
        )
    run_concurrently(
        snapshot.spark,
        *(
            get_keyed_table(snapshot, table).sort_in_loose_rows
            for table in (COPIES, USERS, LOANS, LINKS)
        ),
        *(
            partial(counter_table.sort_in_loose_rows, snapshot)
            for counter_table in COUNTER_TABLES
        ),
    )


@contextmanager
def _sync_guard_tables(
    snapshot: Snapshot, table: Table, touched: DataFrame
) -> Iterator[None]:
    """Sync the guard tables with changes made to the `touched` keys inside the `with` block."""
    if table != LOANS or not has_guard_tables(snapshot):
        _invalidate_guard_tables(snapshot, table)
        yield
        return
    with snapshot.turn, scratch_scope(snapshot.spark):
        touched = materialize(touched.select(LOANS.key))
        before = _lookup_loans_by_id(snapshot, touched)
        yield
        after = _lookup_loans_by_id(snapshot, touched)
        links = lookup_loan_links(snapshot, before.unionByName(after).filter(is_open()))
        deltas = union_all(
            compute_loan_deltas(loans, sign).union(
                compute_link_deltas(links, loans, sign)
            )
            for loans, sign in ((before, -1), (after, 1))
        )
        run_concurrently(
            snapshot.spark,
            lambda: _apply_to_count_tables(CounterTable.correct, snapshot, deltas),
            lambda: _record_used_loan_ids(snapshot, after),
        )


def _lookup_loans_by_id(snapshot: Snapshot, ids: DataFrame) -> DataFrame:
    return materialize(
        get_keyed_table(snapshot, LOANS).look_up(ids).join(ids, LOANS.key, "semi")
    )


def _release_copies(snapshot: Snapshot, returns: DataFrame) -> None:
    """Decrement the counter tables for the links of loans that are about to be closed."""
    closing_loans = open_loans(snapshot, returns).join(returns, LOANS.key, "semi")
    _apply_to_count_tables(
        CounterTable.add,
        snapshot,
        compute_link_deltas(lookup_loan_links(snapshot, returns), closing_loans, -1),
    )


def _apply_to_count_tables(
    operation: Callable[[CounterTable, Snapshot, DataFrame], None],
    snapshot: Snapshot,
    deltas: DataFrame,
) -> None:
    tasks = (
        partial(operation, counter_table, snapshot, deltas)
        for counter_table in COUNTER_TABLES
    )
    run_concurrently(snapshot.spark, *tasks)


def _record_used_loan_ids(snapshot: Snapshot, loans: DataFrame) -> None:
    used_ids = snapshot[USED_LOAN_IDS].unionByName(ids_in_use(LOANS.key, loans))
    snapshot.replace(USED_LOAN_IDS, boundary_ids(used_ids))


def _invalidate_guard_tables(snapshot: Snapshot, changed_table: Table) -> None:
    if changed_table in (LOANS, LINKS):
        for name in GUARD_TABLES:
            snapshot.forget(name)
