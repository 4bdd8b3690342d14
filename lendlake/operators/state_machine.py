"""Run a state machine over each key's rows in order, regardless of key skew.

Rows are collected into sorted blocks of bounded size, and each block is folded with built-in
expressions. A regular key fits in one block. A hot key spans several, and each block must start
from the end state of the previous one. These blocks are first run speculatively in parallel from
predicted start states, for a few attempts at most, which usually resolves them all. After that, a
block runs only once its start state is confirmed. The result is exact, and the work is linear in
the row count regardless of prediction accuracy.
"""

import logging
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import dist
from operator import add, sub

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    arrays_zip,
    col,
    collect_list,
    count,
    element_at,
    explode,
    expr,
    lit,
    min_by,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from lendlake.operators.joins import skew_join
from lendlake.operators.ordering import with_row_number
from lendlake.sources.scratch import materialize

ROWS_PER_BLOCK = 100_000
MAX_GUESSES = 4

# Appending each state copies the accumulated array, so blocks are scanned in small chunks.
_ROWS_PER_CHUNK = 64

State = tuple[int | None, ...]
BlockId = tuple[int, int]
# Maps each start state a block was run from to the resulting end state.
StateTransitions = dict[State, State]

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class StateMachine:
    """A stateful rule that evaluates the rows of each `key` sequentially, sorted by `order`.

    `step(state, row)` receives the `state` columns and the row as a struct. It returns whether the
    row passes, and the next state if it does. The columns named here must be integers, and `key`
    must be non-null. Set `additive` if passing rows add to the state, which improves predictions.
    """

    key: str
    order: str
    state: list[str]
    step: Callable[[list[Column], Column], tuple[Column, list[Column]]]
    additive: bool = False

    def run(self, df: DataFrame, rows_per_block: int | None = None) -> DataFrame:
        """Add a `passed` column. `df` is scanned more than once, so it should be cheap to read.

        The `state` columns hold the key's initial state on input and the post-row state on output.
        """
        block_size = rows_per_block or ROWS_PER_BLOCK
        hot_keys = (
            df.groupBy(self.key)
            .count()
            .filter(col("count") > block_size)
            .select(self.key)
        )
        if hot_keys.isEmpty():
            return self._judged(self._blocks(df, df.columns, lit(0)), df.columns)
        hot_keys = materialize(hot_keys)
        regular_blocks = self._blocks(
            skew_join(df, hot_keys, self.key, "anti"), df.columns, lit(0)
        )
        hot_rows = with_row_number(
            skew_join(df, hot_keys, self.key), "_n", [self.order], self.key
        )
        hot_blocks = materialize(
            self._blocks(hot_rows, df.columns, expr(f"(_n - 1) div {block_size}"))
        )
        resolved_blocks = _with_start_states(hot_blocks, self._true_starts(hot_blocks))
        return self._judged(regular_blocks.unionByName(resolved_blocks), df.columns)

    def _blocks(
        self, df: DataFrame, columns: list[str], block_index: Column
    ) -> DataFrame:
        """Collect sorted `rows` per `key` and `block`, with the key's initial state as `start`."""
        row = struct(self.order, *(name for name in columns if name != self.order))
        initial_state = array(
            [col("rows")[0][name].cast("long") for name in self.state]
        )
        return (
            df.select(
                col(self.key).alias("key"), block_index.alias("block"), row.alias("row")
            )
            .repartition("key", "block")
            .groupBy("key", "block")
            .agg(sort_array(collect_list("row")).alias("rows"))
            .withColumn("start", initial_state)
        )

    def _outcome(self, state: Column, row: Column) -> tuple[Column, Column]:
        passed, next_state = self.step([state[i] for i in range(len(self.state))], row)
        return passed, when(passed, array(next_state).cast("array<long>")).otherwise(
            state
        )

    def _after_row(self, state: Column, row: Column) -> Column:
        return self._outcome(state, row)[1]

    def _after_rows(self, state: Column, rows: Column) -> Column:
        return aggregate(rows, state, self._after_row)

    def _judged(self, blocks: DataFrame, columns: list[str]) -> DataFrame:
        offsets = sequence(lit(1), size("rows"), lit(_ROWS_PER_CHUNK))
        chunks = transform(
            offsets, lambda offset: F.slice("rows", offset, _ROWS_PER_CHUNK)
        )
        chunks = _explode_with_state(
            blocks.select("start", chunks.alias("items")), self._after_rows
        )
        passed, state = self._outcome(col("start"), col("items"))
        output_columns = {name: col("items")[name] for name in columns}
        output_columns |= {name: state[i] for i, name in enumerate(self.state)} | {
            "passed": passed
        }
        return _explode_with_state(chunks, self._after_row).select(
            [column.alias(name) for name, column in output_columns.items()]
        )

    def _true_starts(self, blocks: DataFrame) -> dict[BlockId, State]:
        """Resolve each block's exact start state. Collects states to the driver, never rows."""
        key_summaries = (
            blocks.groupBy("key").agg(count("*"), min_by("start", "block")).collect()
        )
        transitions: dict[BlockId, StateTransitions] = defaultdict(dict)
        while True:
            start_states, pending = {}, {}
            for key, n_blocks, initial_state in key_summaries:
                block_ids = [(key, block) for block in range(n_blocks)]
                predictions = self._expected_starts(
                    [transitions[block] for block in block_ids], tuple(initial_state)
                )
                for block, (start, is_confirmed) in zip(block_ids, predictions):
                    start_states[block] = start
                    if start not in transitions[block] and (
                        is_confirmed or len(transitions[block]) < MAX_GUESSES
                    ):
                        pending[block] = start
                pending.pop(block_ids[-1], None)
            if not pending:
                return start_states
            _log.info("running %d blocks of hot keys", len(pending))
            end_state = self._after_rows(col("start"), col("rows"))
            end_states = _with_start_states(blocks, pending).select(
                "key", "block", end_state
            )
            for key, block, state in end_states.collect():
                transitions[key, block][pending[key, block]] = tuple(state)

    def _expected_starts(
        self, block_transitions: list[StateTransitions], state: State
    ) -> Iterator[tuple[State, bool]]:
        """Yield each block's predicted start state and whether it is confirmed."""
        is_confirmed = True
        for transitions in block_transitions:
            yield state, is_confirmed
            is_confirmed = is_confirmed and state in transitions
            state = (
                transitions[state]
                if state in transitions
                else self._likely_end(transitions, state)
            )

    def _likely_end(self, transitions: StateTransitions, state: State) -> State:
        """Predict a block's end state when started from `state`, using its observed transitions.

        A block usually converges to a fixed state, leaves the state unchanged, or adds a constant.
        """
        transitions = {
            start: end for start, end in transitions.items() if None not in start
        }
        if not transitions or None in state:
            return state
        nearest_start = min(transitions, key=lambda start: dist(start, state))
        if self.additive and not any(None in end for end in transitions.values()):
            deltas = {tuple(map(sub, end, start)) for start, end in transitions.items()}
            if len(deltas) == 1:
                return tuple(map(add, state, deltas.pop()))
        return (
            state
            if transitions[nearest_start] == nearest_start
            else transitions[nearest_start]
        )


def _explode_with_state(
    df: DataFrame, advance_state: Callable[[Column, Column], Column]
) -> DataFrame:
    """Explode `items`, keeping the column name, with the state before each element as `start`."""

    def append_next_state(states: Column, item: Column) -> Column:
        return array_append(states, advance_state(element_at(states, -1), item))

    all_but_last = F.slice("items", 1, size("items") - 1)
    start_states = aggregate(
        all_but_last, array("start").cast("array<array<long>>"), append_next_state
    )
    pairs = explode(arrays_zip(start_states.alias("start"), "items"))
    return df.select(pairs.alias("pair")).select("pair.*")


def _with_start_states(
    blocks: DataFrame, start_states: dict[BlockId, State]
) -> DataFrame:
    """Filter to the blocks in `start_states` and set `start` to the given state."""
    keys, block_indices = zip(*start_states)
    states = pa.array(start_states.values(), pa.list_(pa.int64()))
    state_table = pa.table({"key": keys, "block": block_indices, "start": states})
    candidate_blocks = blocks.filter(
        col("block").between(min(block_indices), max(block_indices))
    ).drop("start")
    return candidate_blocks.join(
        blocks.sparkSession.createDataFrame(state_table), ["key", "block"]
    )
