"""Tables range-partitioned by key, so that cost scales with the request rather than the table.

Each partition's name encodes its key range. A lookup prunes to the partitions of the requested
keys and reads only the matching pages, since files are sorted by key and have Bloom filters.
An update rewrites only the partitions of the affected keys.

Plain source files and appended rows are *uncompacted*: they may contain any key, so they are always
scanned. The next update compacts them into the ranges and splits any oversized range it finds.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Callable, Collection
from dataclasses import dataclass, replace
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from lendlake.functions.numbers import look_up
from lendlake.operators.lookups import prune_by_keys
from lendlake.sources.snapshot import Snapshot
from lendlake.sources.tables import Tables

# Session config for the target row count per key range. A range is split at twice this size.
ROWS_PER_FOLDER_SETTING = "spark.lendlake.rowsPerFolder"
ROWS_PER_FOLDER = 4_000_000

_LOWEST_KEY, _HIGHEST_KEY = -(2**63), 2**63 - 1
_RANGE, _FOLDER = "_range", "keys"
_SAMPLES_PER_FOLDER = 32
# Compaction pays off once uncompacted rows exceed this fraction of the target partition size.
_UNCOMPACTED_FRACTION = 0.1


class Folder(NamedTuple):
    """The tier and key range of a partition named `<tier>_<low>_<high>`.

    A partition named after its tier alone may contain any key.
    """

    tier: str | None
    low: int = _LOWEST_KEY
    high: int = _HIGHEST_KEY

    @classmethod
    def named(cls, partition: str | None) -> "Folder":
        tier, *bounds = partition.split("_") if partition else [None]
        return cls(tier, *map(int, bounds))


@dataclass(frozen=True)
class KeyedTable:
    """A snapshot table keyed by an integer column, which may contain duplicates and nulls.

    `tiers` names groups of partitions, such as those of open loans, and `tier` evaluates to each
    row's index into `tiers`.
    """

    snapshot: Snapshot
    name: str
    key: str
    tier: Column | None = None
    skipped_tiers: tuple[str | None, ...] = ()
    tiers: tuple[str, ...] = ("all",)

    def without(self, tier: str | None) -> "KeyedTable":
        """Return a view that excludes one tier. Uncompacted rows always belong to tier None."""
        return replace(self, skipped_tiers=(*self.skipped_tiers, tier))

    def read(self) -> DataFrame:
        """Read all rows outside the skipped tiers."""
        return self.snapshot.read(self.name, self._folders())

    def look_up(self, keys_df: DataFrame) -> DataFrame:
        """Return the stored rows matching a key in `keys_df`, possibly with a few extra rows."""
        return prune_by_keys(
            self.snapshot.read(self.name, self._partitions_for(keys_df)),
            keys_df,
            self.key,
        )

    def highest_key(self) -> int | None:
        """Return the maximum key, if any. Lower ranges are read only if the last one is empty."""
        last_lower_bound = self._lows()[-1]
        partitions = [
            name
            for name, folder in self._folders().items()
            if folder.high >= last_lower_bound
        ]
        max_key = _get_max_key(self.snapshot.read(self.name, partitions), self.key)
        is_in_last_range = max_key is not None and max_key >= last_lower_bound
        return max_key if is_in_last_range else _get_max_key(self.read(), self.key)

    def write(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with `df` using new key ranges, and return the written rows."""
        return self._store(df, self._split([_LOWEST_KEY], df), None)

    def rewrite(
        self, keys_df: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Apply `transform` to the partitions of the keys in `keys_df`, leaving others untouched.

        `transform` may update, delete or insert rows with those keys, and must preserve all others.
        """
        partitions = self._partitions_for(keys_df)
        stored = self.snapshot.read(self.name, partitions)
        self._store(transform(stored), self._split(self._lows(), stored), partitions)

    def upsert(self, df: DataFrame) -> None:
        """Insert `df`, replacing any rows with the same keys. Create the table if it is missing."""
        if self.name in self.snapshot:
            self.rewrite(
                df, lambda stored: stored.join(df, self.key, "anti").unionByName(df)
            )
        else:
            self.write(df)

    def sort_in_loose_rows(
        self, pre_aggregate: Callable[[DataFrame], DataFrame] | None = None
    ) -> None:
        """Move uncompacted rows into their key ranges if there are enough to slow down lookups.

        If given, `pre_aggregate` first reduces them to a smaller, equivalent set of rows.
        """
        if None in self.snapshot.partitions(self.name):
            uncompacted = self.snapshot.read(self.name, [None])
            if uncompacted.count() > _UNCOMPACTED_FRACTION * get_rows_per_folder(
                self.snapshot.spark
            ):
                uncompacted = (
                    pre_aggregate(uncompacted) if pre_aggregate else uncompacted
                )
                self._store(uncompacted, self._split(self._lows(), uncompacted), [None])

    def _folders(self) -> dict[str | None, Folder]:
        folders = {
            name: Folder.named(name) for name in self.snapshot.partitions(self.name)
        }
        return {
            name: folder
            for name, folder in folders.items()
            if folder.tier not in self.skipped_tiers
        }

    def _lows(self) -> list[int]:
        """Return the lower bound of each key range.

        Ranges are only ever split, so a partition always spans whole ranges.
        """
        folders = map(Folder.named, self.snapshot.partitions(self.name))
        bounds = {
            bound for folder in folders for bound in (folder.low, folder.high + 1)
        }
        return sorted({_LOWEST_KEY, *bounds} - {_HIGHEST_KEY + 1})

    def _partitions_for(self, keys_df: DataFrame) -> set[str | None]:
        """Return the partitions that may contain the keys in `keys_df`.

        Only one index per matched range is collected to the driver, regardless of the key count.
        """
        lower_bounds = self._lows()
        folders = self._folders()
        if len(lower_bounds) == 1:
            return set(folders)
        ranges = _with_key_range(
            keys_df.select(self.key).dropna(), self.key, lower_bounds
        ).select(_RANGE)
        matched_bounds = sorted(
            lower_bounds[index] for (index,) in ranges.distinct().collect()
        )
        return {
            name
            for name, folder in folders.items()
            if bisect_left(matched_bounds, folder.low)
            < bisect_right(matched_bounds, folder.high)
        }

    def _split(self, lower_bounds: list[int], df: DataFrame) -> list[int]:
        """Return `lower_bounds` plus split points for oversized ranges, found by sampling `df`."""
        rows_per_folder = get_rows_per_folder(self.snapshot.spark)
        samples_per_folder = min(_SAMPLES_PER_FOLDER, rows_per_folder)
        sample = (
            df.select(self.key)
            .dropna()
            .sample(samples_per_folder / rows_per_folder, seed=0)
        )
        keys = sorted(sample.toArrow()[self.key].to_pylist())
        bounds = set(lower_bounds)
        for _, range_keys in groupby(keys, lambda key: bisect_right(lower_bounds, key)):
            range_keys = list(range_keys)
            n_splits = len(range_keys) // samples_per_folder
            bounds.update(
                range_keys[i * len(range_keys) // n_splits] for i in range(1, n_splits)
            )
        return sorted(bounds)

    def _store(
        self,
        df: DataFrame,
        lower_bounds: list[int],
        replaced_partitions: Collection[str | None] | None,
    ) -> DataFrame:
        """Write `df` partitioned by tier and key range, and return the written rows.

        A single-range table is sorted within its Spark partitions, without a shuffle. Shuffling and
        sorting use the partition index, since the partition name can be larger than the row itself.
        """
        upper_bounds = [*(low - 1 for low in lower_bounds[1:]), _HIGHEST_KEY]
        suffixes = (
            [f"_{low}_{high}" for low, high in zip(lower_bounds, upper_bounds)]
            if len(lower_bounds) > 1
            else [""]
        )
        names = [tier + suffix for tier in self.tiers for suffix in suffixes]
        partition_index = col(_RANGE) + (
            0 if self.tier is None else self.tier * len(lower_bounds)
        )
        df = (
            _with_key_range(df, self.key, lower_bounds)
            .withColumn(_FOLDER, partition_index)
            .drop(_RANGE)
        )
        return self.snapshot.replace(
            self.name,
            df,
            _FOLDER,
            replaced_partitions,
            len(lower_bounds) > 1,
            sorted_by=self.key,
            names=names,
        )


def get_rows_per_folder(spark: SparkSession) -> int:
    """Return the target row count per partition. Changing one row rewrites its whole partition."""
    return int(spark.conf.get(ROWS_PER_FOLDER_SETTING, str(ROWS_PER_FOLDER)))


def lookup_by_key(
    tables: Tables, name: str, keys_df: DataFrame, key: str, *skipped_tiers: str
) -> DataFrame:
    """Look up rows by partition `key` like `KeyedTable.look_up`, also for plain DataFrames."""
    if isinstance(tables, Snapshot):
        return KeyedTable(tables, name, key, skipped_tiers=skipped_tiers).look_up(
            keys_df
        )
    return prune_by_keys(tables[name], keys_df, key)


def highest_key(tables: Tables, name: str, key: str) -> int | None:
    """Return the maximum primary `key` like `KeyedTable.highest_key`, also for plain DataFrames."""
    if isinstance(tables, Snapshot):
        return KeyedTable(tables, name, key).highest_key()
    return _get_max_key(tables[name], key)


def _get_max_key(df: DataFrame, key: str) -> int | None:
    return df.agg(F.max(key)).first()[0]


def _with_key_range(df: DataFrame, key: str, lower_bounds: list[int]) -> DataFrame:
    """Add the index of the range containing each key, using binary search. Null keys get index 0.

    Each step is a separate projection, which Spark compiles; a fold would be interpreted.
    """
    df = df.withColumn(_RANGE, lit(0))
    range_index = col(_RANGE)
    for power in reversed(range((len(lower_bounds) - 1).bit_length())):
        candidate_index = range_index + (1 << power)
        should_advance = look_up(lower_bounds, candidate_index) <= col(key)
        df = df.withColumn(
            _RANGE, when(should_advance, candidate_index).otherwise(range_index)
        )
    return df
