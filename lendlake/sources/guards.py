"""Precomputed guard tables that serve lending desk lookups without scanning loans or links.

- `copy_holds`, keyed by copy: `n_open` counts its links to open loans.
- `borrower_days`, keyed by user and loan date: `n_loans` counts loans and `n_open` counts their
  unreturned copies.
- `used_loan_ids`: the small set of ids that determines which ids are available for new loans.

The first two store counts, so a lookup for a hot key is as cheap as any other. Changes are appended
as signed deltas and summed on read. `jobs.loan_tables` builds and maintains the tables. When they
are not available, lookups fall back to the loans and links.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit

from lendlake.functions.loans import is_open
from lendlake.operators.lending import count_open_links_by, open_links
from lendlake.operators.lookups import prune_by_keys
from lendlake.operators.sizing import in_tasks
from lendlake.schema import COPIES, LINKS, LOANS, USERS
from lendlake.sources.keyed import KeyedTable, lookup_by_key
from lendlake.sources.scratch import materialize, scratch_scope
from lendlake.sources.snapshot import Snapshot
from lendlake.sources.tables import Tables

# Storage tiers of the loans table.
OPEN, RETURNED = "open", "returned"


@dataclass(frozen=True)
class CounterTable:
    """Counters keyed on `by`, range-partitioned on its first column. A total may span many rows."""

    name: str
    by: tuple[str, ...]
    counts: tuple[str, ...]

    def look_up(self, snapshot: Snapshot, keys_df: DataFrame) -> DataFrame:
        """Return nonzero totals for the keys in `keys_df`. Totals for other keys may be partial."""
        return self._summed(self._table(snapshot).look_up(keys_df))

    def write(self, snapshot: Snapshot, entries: DataFrame, n_groups: int = 0) -> None:
        """Rebuild the table from all entries. Pass an estimated `n_groups` if few share a key."""
        entries = in_tasks(entries.dropna(subset=self.by[0]), n_groups, *self.by)
        with scratch_scope(snapshot.spark):
            self._table(snapshot).write(materialize(self._summed(entries)))

    def add(self, snapshot: Snapshot, entries: DataFrame) -> None:
        """Append positive or negative deltas without rewriting existing data."""
        snapshot.append(self.name, self._summed(entries))

    def correct(self, snapshot: Snapshot, entries: DataFrame) -> None:
        """Like `add`, but rewrite the key ranges where a total decreases to purge its old rows."""
        deltas = materialize(self._summed(entries))
        decrements = deltas.filter(least(lit(0), *self.counts) < 0)
        if not decrements.isEmpty():
            table = self._table(snapshot)
            table.rewrite(
                decrements, lambda stored: self._summed(stored.unionByName(deltas))
            )
        elif not deltas.isEmpty():
            snapshot.append(self.name, deltas)

    def sort_in_loose_rows(self, snapshot: Snapshot) -> None:
        """Sum appended deltas and compact them into their key ranges once enough accumulate."""
        self._table(snapshot).sort_in_loose_rows(self._summed)

    def _table(self, snapshot: Snapshot) -> KeyedTable:
        return KeyedTable(snapshot, self.name, self.by[0])

    def _summed(self, entries: DataFrame) -> DataFrame:
        groups = entries.dropna(subset=self.by[0]).groupBy(*self.by)
        totals = groups.agg(*(F.sum(name).alias(name) for name in self.counts))
        return totals.filter(greatest(lit(0), *map(F.abs, self.counts)) > 0)


COPY_HOLDS = CounterTable("copy_holds", ("copy_id",), ("n_open",))
BORROWER_DAYS = CounterTable(
    "borrower_days", ("user_id", "loan_date"), ("n_loans", "n_open")
)
COUNTER_TABLES = (COPY_HOLDS, BORROWER_DAYS)
USED_LOAN_IDS = "used_loan_ids"
GUARD_TABLES = (*(table.name for table in COUNTER_TABLES), USED_LOAN_IDS)


def has_guard_tables(tables: Tables) -> bool:
    """Check for a snapshot with all guard tables. Plain DataFrames may be out of sync with them."""
    return isinstance(tables, Snapshot) and all(name in tables for name in GUARD_TABLES)


def compute_loan_deltas(loans: DataFrame, sign: int = 1) -> DataFrame:
    """Return `COUNTER_TABLES` deltas for loans, excluding their links. Use sign -1 for removals."""
    return _select_deltas(loans.withColumn("copy_id", lit(None).cast("long")), sign, 0)


def compute_link_deltas(links: DataFrame, loans: DataFrame, sign: int = 1) -> DataFrame:
    """Return `COUNTER_TABLES` deltas for links to open loans. Use sign -1 for removals."""
    return _select_deltas(open_links(links.dropna(), loans), 0, sign)


def open_loans(tables: Tables, keys_df: DataFrame) -> DataFrame:
    """Return a superset of the open loans referenced by `keys_df`, skipping the returned tier."""
    return lookup_by_key(tables, LOANS.name, keys_df, LOANS.key, RETURNED).filter(
        is_open()
    )


def lookup_loan_links(tables: Tables, keys_df: DataFrame) -> DataFrame:
    """Return a superset of the links for the loans referenced by `keys_df`."""
    return lookup_by_key(tables, LINKS.name, keys_df, LOANS.key)


def copy_holds(tables: Tables, keys_df: DataFrame) -> DataFrame:
    """Count open links per copy. Counts are only guaranteed for the copies in `keys_df`."""
    if has_guard_tables(tables):
        return COPY_HOLDS.look_up(tables, keys_df).filter(col("n_open") > 0)
    # Start from the few open loans, since a large batch's copies match much of the link history.
    loans = _read_current_loans(tables).filter(is_open())
    return count_open_links_by(
        COPIES.key,
        prune_by_keys(lookup_loan_links(tables, loans), keys_df, COPIES.key),
        loans,
    )


def lookup_borrower_holds(snapshot: Snapshot, keys_df: DataFrame) -> DataFrame:
    """Count open links per user. Counts are only guaranteed for the users in `keys_df`."""
    if has_guard_tables(snapshot):
        daily_counts = BORROWER_DAYS.look_up(snapshot, keys_df).filter(
            col("n_open") > 0
        )
        return daily_counts.groupBy(USERS.key).agg(F.sum("n_open").alias("n_open"))
    loans = materialize(
        prune_by_keys(_read_current_loans(snapshot), keys_df, USERS.key).filter(
            is_open()
        )
    )
    return count_open_links_by(USERS.key, lookup_loan_links(snapshot, loans), loans)


def _read_current_loans(tables: Tables) -> DataFrame:
    """Return a superset of all open loans, skipping the returned tier."""
    if isinstance(tables, Snapshot):
        return KeyedTable(tables, LOANS.name, LOANS.key).without(RETURNED).read()
    return tables[LOANS.name]


def _select_deltas(df: DataFrame, n_loans: int, n_open: int) -> DataFrame:
    counts = lit(n_loans).alias("n_loans"), lit(n_open).alias("n_open")
    return df.select("copy_id", "user_id", "loan_date", *counts)
