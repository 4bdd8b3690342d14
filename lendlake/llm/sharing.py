"""Broadcast models and indexes to executors that do not have this package installed."""

import pickle
from collections.abc import Callable

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


def share(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast `value` in compressed form. The caller is responsible for bounding its size.

    A plain broadcast pickles classes by reference and is stored uncompressed on every executor's
    disk. This one pickles classes by value and stays compressed until a worker loads it.
    """
    serialized = cloudpickle.dumps(value)
    compressed = pa.compress(serialized, "zstd", asbytes=True)
    lazy_decompress = _CallOnLoad(pa.decompress, compressed, len(serialized), "zstd")
    return spark.sparkContext.broadcast(_CallOnLoad(pickle.loads, lazy_decompress))


class _CallOnLoad:
    """A deferred call that unpickles to the result of `func(*args)`."""

    def __init__(self, func: Callable, *args: object):
        self._call = func, args

    def __reduce__(self) -> tuple:
        return self._call
