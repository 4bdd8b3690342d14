"""Helpers for reading Arrow batches in the few places that need row-by-row iteration."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

Batches = Iterator[pa.RecordBatch]


def iter_tuples(batch: pa.RecordBatch, columns: Sequence[str]) -> Iterator[tuple]:
    """Iterate over rows as tuples of the given columns. Only integer columns may contain nulls."""
    return zip(*(_column_to_list(batch[column]) for column in columns))


def _column_to_list(column: pa.Array) -> list:
    """Convert an Arrow array to a list via NumPy, which is ten times faster than `to_pylist`."""
    if not column.null_count:
        return column.to_numpy(zero_copy_only=False).tolist()
    null_mask = column.is_null().to_numpy(zero_copy_only=False)
    return np.ma.array(column.fill_null(0).to_numpy(), mask=null_mask).tolist()
