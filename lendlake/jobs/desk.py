"""Apply desk requests to the loan tables in bulk.

Every request is recorded in a decision log, with a reason if rejected. Decisions are published
together with the resulting table changes. Processing is idempotent: a request that already has a
decision is never applied again.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from lendlake import schema
from lendlake.jobs.loan_tables import (
    append_rows,
    get_referenced_loans,
    lookup_stored_rows,
    update_open_loans,
)
from lendlake.operators.changes import unseen
from lendlake.operators.checkouts import (
    decide_checkouts,
    new_links,
    new_loans,
    with_copy_on_loan,
)
from lendlake.operators.extensions import decide_extensions, new_due_dates
from lendlake.operators.joins import union_all
from lendlake.operators.lending import with_loan
from lendlake.operators.links import decide_links, decide_links_per_borrower
from lendlake.operators.lookups import prune_by_keys
from lendlake.operators.replay import decide_log
from lendlake.operators.returns import decide_returns, new_returned_dates
from lendlake.operators.statuses import accepted
from lendlake.session import map_concurrently, run_concurrently
from lendlake.sources.desk import (
    CHECKOUT,
    EXTEND,
    KINDS,
    LINK,
    RETURN,
    filter_by_kind,
    deduplicate_requests,
)
from lendlake.sources.guards import lookup_borrower_holds, copy_holds, lookup_loan_links
from lendlake.sources.keyed import lookup_by_key
from lendlake.sources.scratch import materialize, scratch_scope
from lendlake.sources.snapshot import Snapshot
from lendlake.sources.tables import read_table

UNKNOWN_KIND_LOG = "unknown_kind_decisions"
REPLAYED_LOANS = "replayed_loans"


@dataclass(frozen=True)
class DeskRule:
    """The decision logic, log table and table updates for one kind of request."""

    kind: str
    log: str
    decide: Callable[[DataFrame, Snapshot], DataFrame]
    take_effect: Callable[[DataFrame, Snapshot], None]

    def apply(self, snapshot: Snapshot, requests: DataFrame) -> DataFrame:
        """Write decisions and table changes for pending requests, and return the new decisions."""
        pending = deduplicate_requests(
            unseen(filter_by_kind(requests, self.kind), snapshot.get(self.log), "seq")
        )
        if self.log in snapshot:
            pending = materialize(pending)
            if pending.isEmpty():
                return snapshot.read(self.log, partitions=())
        decisions = snapshot.append(self.log, self.decide(pending, snapshot))
        self.take_effect(decisions, snapshot)
        return decisions


def _decide_checkouts(requests: DataFrame, tables: Snapshot) -> DataFrame:
    stored_rows = lookup_stored_rows(tables, requests)
    return decide_checkouts(with_copy_on_loan(requests, stored_rows), stored_rows)


def _decide_links(requests: DataFrame, tables: Snapshot) -> DataFrame:
    loans = get_referenced_loans(tables, requests)
    holds = copy_holds(tables, requests)
    return decide_links(
        requests, loans, holds, lookup_by_key(tables, "copies", requests, "copy_id")
    )


def _decide_links_per_borrower(requests: DataFrame, tables: Snapshot) -> DataFrame:
    loans = materialize(
        get_referenced_loans(tables, requests).join(requests, "loan_id", "semi")
    )
    copies = lookup_by_key(tables, "copies", requests, "copy_id")
    return decide_links_per_borrower(
        requests, loans, lookup_borrower_holds(tables, loans), copies
    )


def _decide_extensions(requests: DataFrame, tables: Snapshot) -> DataFrame:
    return decide_extensions(
        materialize(with_loan(requests, get_referenced_loans(tables, requests)))
    )


def _decide_returns(requests: DataFrame, tables: Snapshot) -> DataFrame:
    return decide_returns(
        materialize(with_loan(requests, get_referenced_loans(tables, requests)))
    )


def _apply_checkouts(decisions: DataFrame, snapshot: Snapshot) -> None:
    run_concurrently(
        snapshot.spark,
        lambda: append_rows(snapshot, schema.LOANS, new_loans(decisions)),
        lambda: append_rows(snapshot, schema.LINKS, new_links(decisions)),
    )


def _link(decisions: DataFrame, snapshot: Snapshot) -> None:
    append_rows(
        snapshot, schema.LINKS, accepted(decisions).select("loan_id", "copy_id")
    )


def _extend(decisions: DataFrame, snapshot: Snapshot) -> None:
    update_open_loans(snapshot, new_due_dates(decisions))


def _close(decisions: DataFrame, snapshot: Snapshot) -> None:
    update_open_loans(snapshot, new_returned_dates(decisions))


CHECKOUTS = DeskRule(
    CHECKOUT, "checkout_decisions", _decide_checkouts, _apply_checkouts
)
LINKS = DeskRule(LINK, "link_decisions", _decide_links, _link)
BORROWER_LINKS = DeskRule(
    LINK, "borrower_link_decisions", _decide_links_per_borrower, _link
)
EXTENSIONS = DeskRule(EXTEND, "extension_decisions", _decide_extensions, _extend)
RETURNS = DeskRule(RETURN, "return_decisions", _decide_returns, _close)

_REPLAY_RULES = (CHECKOUTS, LINKS, EXTENSIONS, RETURNS)


def checkout_copies(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Check out the requested copies that are available, adding one loan and one link for each."""
    return _run_rule(CHECKOUTS, spark, source, target)


def admit_loan_copies(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Add the requested copies to loans, rejecting copies already on three open loans."""
    return _run_rule(LINKS, spark, source, target)


def admit_links_per_user(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Add the requested copies to loans, rejecting borrowers who already have three copies.

    This is an alternative policy to `admit_loan_copies`; use only one of them on a target.
    """
    return _run_rule(BORROWER_LINKS, spark, source, target)


def extend_loans(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Update due dates as requested, rejecting returned loans and dates over 60 days ahead."""
    return _run_rule(EXTENSIONS, spark, source, target)


def record_returns(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Close returned loans and report how late each return was."""
    return _run_rule(RETURNS, spark, source, target)


def replay_desk_log(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    up_to_seq: int | None = None,
) -> DataFrame:
    """Replay interdependent requests of all kinds against the loan and link tables.

    `up_to_seq` stops the replay early, and a later run resumes from there. Requests can reference
    any loan in the source, whichever job created it, but not loans created by this target's replay.
    The result is therefore independent of how the log is batched. Returns each request's status.
    """
    snapshot = Snapshot.continuing(spark, source, target)
    if snapshot.version == 0:
        snapshot.forget(REPLAYED_LOANS)
    requests = read_table(spark, source, "desk_requests")
    if up_to_seq is not None:
        requests = requests.filter(col("seq") <= up_to_seq)
    created_loans = apply_requests(
        snapshot, requests, hidden_loans=snapshot.get(REPLAYED_LOANS)
    )
    if created_loans is not None:
        snapshot.append(REPLAYED_LOANS, created_loans.select("loan_id"))
    snapshot.publish_if_changed()
    return request_statuses(snapshot)


def apply_requests(
    snapshot: Snapshot,
    requests: DataFrame,
    reserved_ids: Sequence[DataFrame] = (),
    hidden_loans: DataFrame | None = None,
) -> DataFrame | None:
    """Write decisions and table changes for pending requests without publishing them.

    Requests can reference any stored loan except `hidden_loans`. New loans skip `reserved_ids`,
    which have the same columns as `ids_in_use`. Returns the new loans, or None if there was nothing
    to process.
    """
    requests = unseen(requests, request_statuses(snapshot), "seq")
    with scratch_scope(snapshot.spark):
        requests = materialize(
            deduplicate_requests(requests).sortWithinPartitions("kind")
        )
        (last_seq,) = requests.agg(F.max("seq")).first()
        if last_seq is None and UNKNOWN_KIND_LOG in snapshot:
            return None
        applied_seqs = {last_seq, snapshot.progress.get("last_applied_seq")} - {None}
        snapshot.progress["last_applied_seq"] = max(applied_seqs, default=None)
        return _replay_requests(snapshot, requests, reserved_ids, hidden_loans)


def request_statuses(snapshot: Snapshot) -> DataFrame | None:
    """Return `seq`, `kind` and `status` of processed requests, or None if no log exists yet."""
    kind_by_log = {rule.log: lit(rule.kind) for rule in _REPLAY_RULES} | {
        UNKNOWN_KIND_LOG: col("kind")
    }
    logs = [
        snapshot[log].select("seq", kind.alias("kind"), "status")
        for log, kind in kind_by_log.items()
        if log in snapshot
    ]
    return union_all(logs) if logs else None


def _run_rule(
    rule: DeskRule, spark: SparkSession, source: str, target: str | None
) -> DataFrame:
    snapshot = Snapshot.continuing(spark, source, target)
    with scratch_scope(spark):
        rule.apply(snapshot, read_table(spark, source, "desk_requests"))
    snapshot.publish()
    return snapshot[rule.log]


def _replay_requests(
    snapshot: Snapshot,
    requests: DataFrame,
    reserved_ids: Sequence[DataFrame],
    hidden_loans: DataFrame | None,
) -> DataFrame:
    loans = get_referenced_loans(snapshot, requests)
    if hidden_loans is not None:
        loans = loans.join(
            prune_by_keys(hidden_loans, requests, "loan_id"), "loan_id", "anti"
        )
    stored_rows = lookup_stored_rows(snapshot, filter_by_kind(requests, CHECKOUT, LINK))
    stored_rows = stored_rows._replace(
        used_loan_ids=union_all([stored_rows.used_loan_ids, *reserved_ids])
    )
    decisions = decide_log(
        requests,
        loans,
        lookup_loan_links(snapshot, filter_by_kind(requests, RETURN)),
        stored_rows,
    )
    unknown_requests = requests.filter(~col("kind").isin(*KINDS))
    unknown_requests = unknown_requests.withColumn("status", lit("unknown_kind"))
    logs = [
        *zip((rule.log for rule in _REPLAY_RULES), decisions),
        (UNKNOWN_KIND_LOG, unknown_requests),
    ]
    checkouts, links, extensions, returns, _ = map_concurrently(
        snapshot.spark, lambda log: snapshot.append(*log), logs
    )
    run_concurrently(
        snapshot.spark,
        lambda: update_open_loans(
            snapshot, new_due_dates(extensions), new_returned_dates(returns)
        ),
        lambda: _link(links, snapshot),
    )
    _apply_checkouts(checkouts, snapshot)
    return new_loans(checkouts)
