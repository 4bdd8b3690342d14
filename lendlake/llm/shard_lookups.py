"""Distributed lookups of hashed keys in corpus-scale count tables that no single process holds.

Rows are partitioned into blocks and keys into shards. Each block sends its distinct keys and local
counts to their shards, and each shard resolves all its requests in one batch. A hot key present in
every row therefore costs its shard only one entry per block. Keys are packed into binary values,
since one row per key would be several times larger. Responses keep request order and omit the keys.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lendlake.llm.arrays import (
    pack_runs,
    release_unused_memory,
    run_starts,
    unpack_runs,
)

MESSAGE_SCHEMA = "topic string, receiver int, sender int, keys binary, values binary"
# Sentinel sender for messages that only supply data and need no response.
NO_SENDER = -1


@dataclass(frozen=True)
class Lookup:
    """One type of sharded lookup. Only the lowest `key_bytes` bytes of each 64-bit key are sent.

    `resolve` receives a shard's keys and their values (dtype `sent`), with those from `NO_SENDER`
    first, and returns one result per key (dtype `returned`).
    """

    topic: str
    n_shards: int
    key_bytes: int
    sent: np.dtype
    returned: np.dtype
    resolve: Callable[[np.ndarray, np.ndarray], np.ndarray]

    def ask(
        self, sender: int, keys: np.ndarray, values: np.ndarray | None = None
    ) -> pa.Table:
        """Build a block's requests: one `MESSAGE_SCHEMA` row per shard that owns any of the keys."""
        shards, order = self._route(keys)
        starts = run_starts(shards)
        offsets = np.append(starts, len(keys))
        truncated_keys = (
            keys.take(order).view(np.uint8).reshape(-1, 8)[:, : self.key_bytes]
        )
        empty_values = pa.array([b""] * len(starts), pa.binary())
        return pa.table(
            {
                "topic": pa.repeat(self.topic, len(starts)),
                "receiver": shards[starts].astype(np.int32),
                "sender": np.full(len(starts), sender, np.int32),
                "keys": pack_runs(truncated_keys.view(f"V{self.key_bytes}"), offsets),
                "values": (
                    empty_values
                    if values is None
                    else pack_runs(values.take(order), offsets)
                ),
            }
        )

    def answer(self, requests: pa.Table) -> pa.Table:
        """Resolve all requests sent to one shard and return the responses."""
        requests = requests.sort_by("sender")
        truncated_keys, offsets = unpack_runs(
            requests["keys"], np.dtype(f"V{self.key_bytes}")
        )
        keys = truncated_keys.astype("V8").view(np.uint64)
        values = pack_runs(
            self.resolve(keys, unpack_runs(requests["values"], self.sent)[0]), offsets
        )
        null_keys = pa.nulls(len(requests), pa.binary())
        columns = [
            requests["topic"],
            requests["sender"],
            requests["receiver"],
            null_keys,
            values,
        ]
        return pa.table(columns, requests.column_names).filter(
            requests["sender"].to_numpy() != NO_SENDER
        )

    def read(self, keys: np.ndarray, responses: pa.Table) -> np.ndarray:
        """Return the response value for each key. `keys` must be in the order passed to `ask`."""
        topic_responses = responses.filter(
            responses["topic"].to_numpy() == self.topic
        ).sort_by("sender")
        inverse_order = np.empty(len(keys), np.intp)
        inverse_order[self._route(keys)[1]] = np.arange(len(keys))
        return unpack_runs(topic_responses["values"], self.returned)[0].take(
            inverse_order
        )

    def _route(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the keys' sorted shard ids and the permutation that sorts them."""
        shards = ((keys >> 32) * self.n_shards >> 32).astype(
            np.min_scalar_type(self.n_shards)
        )
        order = np.argsort(shards, kind="stable")
        return shards[order], order


def build_requests(
    df: DataFrame, request_fn: Callable[[pa.Table], pa.Table]
) -> DataFrame:
    """Build lookup requests by applying `request_fn` to each `block` of rows."""
    return df.groupBy("block").applyInArrow(
        lambda block: _release_memory(request_fn(block)), MESSAGE_SCHEMA
    )


def resolve_requests(requests_df: DataFrame, *lookups: Lookup) -> DataFrame:
    """Resolve requests per topic and shard, and return the responses."""
    handlers = {lookup.topic: lookup.answer for lookup in lookups}
    return requests_df.groupBy("topic", "receiver").applyInArrow(
        lambda key, requests: _release_memory(handlers[key[0].as_py()](requests)),
        MESSAGE_SCHEMA,
    )


def apply_responses(
    df: DataFrame,
    responses_df: DataFrame,
    apply_fn: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup each `block` of rows with its responses and apply `apply_fn`."""
    cogrouped = (
        df.toDF(*df.columns).groupBy("block").cogroup(responses_df.groupBy("receiver"))
    )
    return cogrouped.applyInArrow(
        lambda block, responses: _release_memory(apply_fn(block, responses)), schema
    )


def _release_memory(result: pa.Table) -> pa.Table:
    """Release a step's working memory for the next step and return `result` unchanged."""
    release_unused_memory()
    return result
