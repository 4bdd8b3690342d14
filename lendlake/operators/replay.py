"""Replay a log of mixed desk requests, where each request sees the effects of all earlier ones.

The log is sequential, but its dependencies are acyclic, so it splits into parallelizable steps:

1. Returns have no dependencies, and determine when each loan closes.
2. Extensions depend only on when loans close.
3. A loan created by a checkout stays open, so a copy is checked out at most once. Until then its
   links are independent of checkouts, and determine the copy's availability for each checkout.
4. Those checkouts compete for copies and for each borrower's limit of one loan per day.
5. Links are decided with each accepted checkout occupying a slot on its copy.

A copy has one slot per allowed open link. A link needs one free slot and occupies it until its
loan closes. A checkout needs all slots to be free.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    get,
    lit,
    row_number,
    sort_array,
    struct,
    when,
)

from lendlake.operators.checkouts import CheckoutSnapshot, decide_checkouts
from lendlake.operators.extensions import decide_extensions
from lendlake.operators.joins import skew_join
from lendlake.operators.lending import with_loan
from lendlake.operators.links import link_status, occupied_slots, with_link_error
from lendlake.operators.returns import decide_returns
from lendlake.operators.state_machine import StateMachine
from lendlake.operators.statuses import accepted
from lendlake.policy import OPEN_LINK_LIMIT
from lendlake.session import map_concurrently, run_concurrently
from lendlake.sources.desk import CHECKOUT, EXTEND, LINK, RETURN, filter_by_kind
from lendlake.sources.scratch import materialize

# Sentinel `seq` values that sort before and after every request.
_ALWAYS, _NEVER = -(2**63), 2**63 - 1
# Flags the copies referenced by at least one link request.
_LINK_REQUESTED_COLUMN = "asked_for_link"


class LogDecisions(NamedTuple):
    """The decisions for each kind of request, in the output schema of that kind's operator."""

    checkouts: DataFrame
    links: DataFrame
    extensions: DataFrame
    returns: DataFrame


def decide_log(
    requests: DataFrame,
    loans: DataFrame,
    links: DataFrame,
    snapshot: CheckoutSnapshot,
    limit: int = OPEN_LINK_LIMIT,
) -> LogDecisions:
    """Decide requests of all four kinds as if processed sequentially in `seq` order.

    Requests can reference only `loans`, never loans created by the log itself. `links` must
    contain at least the links of the loans referenced by returns.
    """
    spark = requests.sparkSession
    loan_requests = materialize(
        with_loan(filter_by_kind(requests, LINK, EXTEND, RETURN), loans)
    )
    returns = materialize(decide_returns(filter_by_kind(loan_requests, RETURN)))
    closed_loans = accepted(returns).select("loan_id", col("seq").alias("closed_at"))

    def replay_extensions() -> DataFrame:
        extension_requests = filter_by_kind(loan_requests, EXTEND).join(
            closed_loans, "loan_id", "left"
        )
        return decide_extensions(
            extension_requests.withColumn("loan_open", _open_until() > col("seq"))
        )

    def replay_checkouts_and_links() -> tuple[DataFrame, DataFrame]:
        link_requests = with_link_error(
            filter_by_kind(loan_requests, LINK), snapshot.copies
        )
        link_requests = link_requests.join(closed_loans, "loan_id", "left").withColumn(
            "until", _open_until()
        )
        requested_copies = (
            filter_by_kind(loan_requests, LINK)
            .select("copy_id", lit(True).alias(_LINK_REQUESTED_COLUMN))
            .distinct()
        )
        slots = _initial_slot_releases(snapshot.holds, links, closed_loans, limit).join(
            requested_copies, "copy_id", "full"
        )
        link_requests, slots = map_concurrently(
            spark, materialize, [link_requests, slots]
        )
        checkout_requests = _with_copy_on_loan(
            filter_by_kind(requests, CHECKOUT), link_requests, slots, limit
        )
        checkouts = materialize(
            decide_checkouts(materialize(checkout_requests), snapshot)
        )
        return checkouts, _decide_links(link_requests, checkouts, slots)

    (checkouts, link_decisions), extensions = run_concurrently(
        spark, replay_checkouts_and_links, replay_extensions
    )
    return LogDecisions(checkouts, link_decisions, extensions, returns)


def _open_until() -> Column:
    """Return the `seq` at which the request's loan closes."""
    return when(col("loan_open"), coalesce("closed_at", lit(_NEVER))).otherwise(_ALWAYS)


def _initial_slot_releases(
    open_counts: DataFrame, links: DataFrame, closed_loans: DataFrame, limit: int
) -> DataFrame:
    """Compute when the existing links release each of a copy's `limit` slots, earliest first.

    If a copy has more than `limit` existing links, only those that close last are used.
    """
    latest_first = Window.partitionBy("copy_id").orderBy(desc("until"))
    slot_columns = [
        F.max(when(col("rank") == limit - i, col("until"))).alias(f"place_{i}")
        for i in range(limit)
    ]
    closing_links = materialize(
        skew_join(links.dropna(), closed_loans, "loan_id").select(
            "copy_id", "closed_at"
        )
    )
    remaining_counts = (
        open_counts.union(closing_links.select("copy_id", lit(-1)))
        .groupBy("copy_id")
        .agg(F.sum("n_open").alias("n_open"))
    )
    return (
        occupied_slots(remaining_counts, limit)
        .withColumn("until", lit(_NEVER))
        .union(closing_links)
        .withColumn("rank", row_number().over(latest_first))
        .filter(col("rank") <= limit)
        .groupBy("copy_id")
        .agg(*slot_columns)
    )


def _with_copy_on_loan(
    checkouts: DataFrame, link_requests: DataFrame, slots: DataFrame, limit: int
) -> DataFrame:
    """Add `copy_out` to checkout requests: whether the copy has an open link at that `seq`."""
    checkouts = checkouts.select("seq", "copy_id", "user_id", "requested_at")
    probes = checkouts.dropna(subset="copy_id").withColumns(
        {"needs": lit(limit), "until": lit(_ALWAYS)}
    )
    slot_requests = link_requests.filter(col("until") > col("seq"))
    probe_results = _allocate_slots(slot_requests, probes, slots).filter(
        col("requested_at").isNotNull()
    )
    without_copy = checkouts.filter(col("copy_id").isNull()).withColumn(
        "copy_out", lit(False)
    )
    with_copy = probe_results.select(
        *checkouts.columns, (~col("passed")).alias("copy_out")
    )
    return with_copy.unionByName(without_copy)


def _decide_links(
    link_requests: DataFrame, checkouts: DataFrame, slots: DataFrame
) -> DataFrame:
    checkout_events = accepted(checkouts).select(
        "seq", "copy_id", lit(0).alias("needs"), lit(_NEVER).alias("until")
    )
    allocations = _allocate_slots(link_requests, checkout_events, slots).filter(
        col("needs") == 1
    )
    decisions = allocations.unionByName(
        link_requests.filter(~_needs_slot()), allowMissingColumns=True
    )
    return decisions.select(
        "seq", "loan_id", "copy_id", link_status(~col("passed")).alias("status")
    )


def _needs_slot() -> Column:
    return col("fault").isNull() & col("copy_id").isNotNull()


def _allocate_slots(
    link_requests: DataFrame, other_events: DataFrame, slots: DataFrame
) -> DataFrame:
    """Allocate each copy's slots to its link requests and other events.

    Events never release a slot, so an event blocked by existing links stays rejected and leaves the
    state unchanged. `other_events` are independent of each other, so existing links also decide
    them for copies with no link requests. Only the remaining events need ordered processing.
    """
    state_columns = slots.drop("copy_id", _LINK_REQUESTED_COLUMN).columns
    events = materialize(
        link_requests.filter(_needs_slot())
        .select("seq", "copy_id", "loan_id", lit(1).alias("needs"), "until")
        .unionByName(other_events, allowMissingColumns=True)
        .join(slots, "copy_id", "left")
        .withColumns({slot: coalesce(slot, lit(_ALWAYS)) for slot in state_columns})
    )
    has_capacity, _ = _try_acquire_slot(
        [*map(col, state_columns)], struct("seq", "needs", "until")
    )
    needs_replay = coalesce(col(_LINK_REQUESTED_COLUMN) & has_capacity, lit(False))
    resolved = (
        events.filter(~needs_replay)
        .drop(_LINK_REQUESTED_COLUMN)
        .withColumn("passed", has_capacity)
    )
    machine = StateMachine("copy_id", "seq", state_columns, _try_acquire_slot)
    return (
        machine.run(events.filter(needs_replay).drop(_LINK_REQUESTED_COLUMN))
        .unionByName(resolved)
        .drop(*state_columns)
    )


def _try_acquire_slot(
    freed_at: list[Column], event: Column
) -> tuple[Column, list[Column]]:
    """Return whether `needs` slots are free, and the state with one slot occupied up to `until`."""
    seq = event["seq"]
    n_required = event["needs"]
    until = event["until"]
    slots = array(freed_at)
    passed = (n_required == 0) | (get(slots, n_required - 1) <= seq)
    next_slots = when(until > seq, sort_array(array(*freed_at[1:], until))).otherwise(
        slots
    )
    return passed, [next_slots[i] for i in range(len(freed_at))]
