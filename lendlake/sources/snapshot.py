"""A folder of versioned Parquet tables with atomic multi-table commits.

Every write goes to a new subfolder, and nothing is overwritten. `Snapshot.publish` then adds a
small manifest to `_versions/` that lists the subfolders of each table. Readers use the latest
manifest, so they never see an interrupted job's uncommitted writes. A long-running job can
checkpoint its manifest to `_drafts/` after each stage and resume from there.
"""

import json
import logging
from collections import defaultdict
from collections.abc import Collection, Iterator, Mapping, Sequence
from copy import copy
from functools import reduce
from threading import Lock
from typing import Any, NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from lendlake.schema import KNOWN_TABLES
from lendlake.sources import files
from lendlake.sources.scratch import create_scratch_folder

_VERSIONS_FOLDER = "_versions"
_DRAFTS_FOLDER = "_drafts"

_log = logging.getLogger(__name__)


class MissingTableError(KeyError):
    """Raised when a folder does not contain the requested table."""


class Part(NamedTuple):
    """A folder of table data, with its merge count and optional partition and sort column."""

    path: str
    partition: str | None = None
    merges: int = 0
    sorted_by: str | None = None

    @property
    def is_plain(self) -> bool:
        """Whether this is a source's unversioned `<table>.parquet`."""
        return self.path.endswith(".parquet")


class _TableManifest(NamedTuple):
    schema: StructType
    parts: tuple[Part, ...]


class Snapshot(Mapping[str, DataFrame]):
    """One version of a folder's tables (the latest by default), plus this instance's own writes.

    A folder without published versions is read as plain `<table>.parquet` files or folders using
    their declared schemas. `progress` holds job bookmarks and is published with the tables.
    Only one job may write to a folder at a time. Its threads acquire the `turn` lock for changes
    that must not run concurrently.
    """

    def __init__(self, spark: SparkSession, folder: str, version: int | None = None):
        self.spark = spark
        self.folder = files.qualify_path(spark, str(folder))
        self.progress: dict[str, Any] = {}
        self._tables: dict[str, _TableManifest] = {}
        self._lock, self.turn = Lock(), Lock()
        self.version = self._newest(_VERSIONS_FOLDER) if version is None else version
        if self.version:
            self._load(self._path(_VERSIONS_FOLDER, self.version))
        else:
            self._load_plain_folder()

    @classmethod
    def for_output(cls, spark: SparkSession, target: str | None) -> "Snapshot":
        """Open a job's output snapshot at `target`, or in a new scratch folder if none is given."""
        return cls(spark, target or create_scratch_folder(spark, "output"))

    @classmethod
    def continuing(
        cls, spark: SparkSession, source: str, target: str | None
    ) -> "Snapshot":
        """Open the latest version of `target`, initializing it from `source` if there is none."""
        snapshot = cls.for_output(spark, target)
        if snapshot.version == 0:
            snapshot.start_from(cls(spark, source))
        return snapshot

    def start_from(self, source: "Snapshot") -> None:
        """Shallow-clone another snapshot's tables and bookmarks, without copying its files."""
        self._tables, self.progress = dict(source._tables), dict(source.progress)

    def point_to(self, source: "Snapshot") -> None:
        """Shallow-clone the tables of `source` that are missing from this snapshot."""
        self._tables = source._tables | self._tables

    def __getitem__(self, name: str) -> DataFrame:
        return self.read(name)

    def __contains__(self, name: object) -> bool:
        return name in self._tables

    def __iter__(self) -> Iterator[str]:
        return iter(self._tables)

    def __len__(self) -> int:
        return len(self._tables)

    def parts(self, name: str) -> tuple[Part, ...]:
        """Return the parts that store a table's data."""
        if name not in self:
            raise MissingTableError(f"no table {name!r} in {self.folder}")
        return self._tables[name].parts

    def partitions(self, name: str) -> set[str | None]:
        """Return a table's partitions, or an empty set if the table does not exist."""
        return {part.partition for part in self.parts(name)} if name in self else set()

    def read(
        self, name: str, partitions: Collection[str | None] | None = None
    ) -> DataFrame:
        """Read a table, optionally restricted to the given partitions."""
        parts = self.parts(name)
        if partitions is not None:
            parts = [part for part in parts if part.partition in partitions]
        return self._scan(self._tables[name].schema, parts)

    def append(self, name: str, df: DataFrame, by: Column | None = None) -> DataFrame:
        """Append `df` to a table, creating the table if needed, and return the written rows.

        Columns are matched by name, and missing columns are filled with nulls.
        """
        return self.replace(name, df, by=by, partitions=())

    def replace(
        self,
        name: str,
        df: DataFrame,
        by: Column | str | None = None,
        partitions: Collection[str | None] | None = None,
        rebalance: bool = True,
        sorted_by: str | None = None,
        names: Sequence[str] | None = None,
    ) -> DataFrame:
        """Overwrite a table, or only the given partitions, with `df` and return the written rows.

        `by` partitions the output into one folder per value. It is an aliased expression, or the
        name of a column that is not stored. `rebalance` shuffles on it first so that each partition
        gets a few evenly sized files. `sorted_by` optimizes the files for lookups on that column.

        If `names` is given, `by` is an index into it, so rows need not carry the partition name.
        """
        partition_fields = [df.schema[by]] if isinstance(by, str) else []
        is_incremental = partitions is not None and name in self
        if is_incremental:
            df = df.to(StructType([*self._tables[name].schema, *partition_fields]))
        schema = (df.drop(by) if partition_fields else df).schema.toNullable()
        new_parts = self._write(name, df, by, rebalance, sorted_by)
        if names:
            new_parts = [
                self._named(part, names[int(part.partition)]) for part in new_parts
            ]
        with self._lock:
            existing_parts = self.parts(name) if is_incremental else ()
            retained_parts = [
                part for part in existing_parts if part.partition not in partitions
            ]
            self._tables[name] = _TableManifest(schema, (*retained_parts, *new_parts))
        return self._scan(schema, new_parts)

    def forget(self, name: str) -> None:
        """Drop a table from later versions if it exists, without deleting its files."""
        with self._lock:
            self._tables.pop(name, None)

    def merge_appends(self, at_least: int = 24) -> None:
        """Compact similarly sized appends into one part so that small files do not accumulate.

        If a table is sorted for lookups, the compacted files are sorted by the same key.
        """
        for name, (schema, parts) in list(self._tables.items()):
            sort_key = next((part.sorted_by for part in parts if part.sorted_by), None)
            compaction_groups = defaultdict(list)
            for part in parts:
                if not part.is_plain:
                    compaction_groups[part.partition, part.merges].append(part)
            # Skip the oldest part in each group, since it may be a bulk write.
            for _, *appends in compaction_groups.values():
                if len(appends) >= at_least:
                    df = self._scan(schema, appends).hint("rebalance")
                    (merged,) = self._write(name, df, sorted_by=sort_key)
                    merged = Part(
                        merged.path,
                        appends[0].partition,
                        appends[0].merges + 1,
                        sort_key,
                    )
                    parts = (*(part for part in parts if part not in appends), merged)
            self._tables[name] = _TableManifest(schema, parts)

    def publish(self, **progress: Any) -> None:
        """Atomically commit all pending writes together with the given bookmarks."""
        with self._lock:
            self.progress.update(progress)
            files.create_text_file(
                self.spark,
                self._path(_VERSIONS_FOLDER, self.version + 1),
                self._as_text(),
            )
            self.version += 1
            _log.info(
                "published version %d of %s %s",
                self.version,
                self.folder,
                progress or "",
            )

    def publish_if_changed(self) -> None:
        """Publish a new version unless it would be identical to the current one."""
        manifest_path = self._path(_VERSIONS_FOLDER, self.version)
        if (
            not self.version
            or files.read_text(self.spark, manifest_path) != self._as_text()
        ):
            self.publish()

    def save_draft(self) -> None:
        """Checkpoint pending writes for `resume_draft` without making them visible to readers."""
        draft_number = self._newest(self._drafts) + 1
        files.create_text_file(
            self.spark, self._path(self._drafts, draft_number), self._as_text()
        )

    def resume_draft(self) -> None:
        """Restore the latest draft, if one was saved since this version was published."""
        if draft_number := self._newest(self._drafts):
            self._load(self._path(self._drafts, draft_number))

    def unused_folders(self) -> list[str]:
        """List the subfolders that neither this version nor its draft references.

        These are left behind by superseded or interrupted writes.
        """
        draft = copy(self)
        draft.resume_draft()
        referenced = {
            part.path
            for snapshot in (self, draft)
            for name in snapshot
            for part in snapshot.parts(name)
        }
        parent_paths = {path.rpartition("/")[0] for path in referenced}
        table_paths = [f"{self.folder}/{name}" for name in self]
        search_paths = {
            *table_paths,
            *(path for path in parent_paths if path.rpartition("/")[0] in table_paths),
        }
        found = {
            f"{f}/{name}"
            for f in search_paths
            for name in files.list_names(self.spark, f)
        }
        return sorted(found - referenced - parent_paths)

    @property
    def _drafts(self) -> str:
        return f"{_DRAFTS_FOLDER}/{self.version + 1:010d}"

    def _path(self, manifest_folder: str, number: int) -> str:
        return f"{self.folder}/{manifest_folder}/{number:010d}.json"

    def _newest(self, manifest_folder: str) -> int:
        names = files.list_names(self.spark, f"{self.folder}/{manifest_folder}")
        numbers = (
            name.removesuffix(".json") for name in names if name.endswith(".json")
        )
        return max(map(int, numbers), default=0)

    def _as_text(self) -> str:
        tables = {
            name: {
                "schema": schema.jsonValue(),
                "parts": list(map(self._relative, parts)),
            }
            for name, (schema, parts) in self._tables.items()
        }
        return json.dumps({"progress": self.progress, "tables": tables})

    def _relative(self, part: Part) -> Part:
        return part._replace(path=part.path.removeprefix(f"{self.folder}/"))

    def _absolute(self, part: Part) -> Part:
        return (
            part
            if ":/" in part.path
            else part._replace(path=f"{self.folder}/{part.path}")
        )

    def _load(self, path: str) -> None:
        manifest = json.loads(files.read_text(self.spark, path))
        self._tables, self.progress = {}, manifest["progress"]
        for name, table in manifest["tables"].items():
            parts = tuple(self._absolute(Part(*part)) for part in table["parts"])
            self._tables[name] = _TableManifest(
                StructType.fromJson(table["schema"]), parts
            )

    def _load_plain_folder(self) -> None:
        file_names = files.list_names(self.spark, self.folder)
        for name, table in KNOWN_TABLES.items():
            if f"{name}.parquet" in file_names:
                part = Part(f"{self.folder}/{name}.parquet")
                self._tables[name] = _TableManifest(table.schema, (part,))

    def _write(
        self,
        name: str,
        df: DataFrame,
        by: Column | str | None = None,
        rebalance: bool = False,
        sorted_by: str | None = None,
    ) -> list[Part]:
        path = f"{self.folder}/{name}/v{self.version + 1}-{uuid4().hex[:12]}"
        if by is None:
            files.write_parquet(df, path, sorted_by=sorted_by)
            return [Part(path, sorted_by=sorted_by)]
        df = df if isinstance(by, str) else df.select("*", by)
        partition_col = by if isinstance(by, str) else df.columns[-1]
        if rebalance:
            df = df.hint("rebalance", partition_col)
        files.write_parquet(df, path, partition_col, sorted_by)
        return [
            Part(
                f"{path}/{folder}",
                folder.removeprefix(f"{partition_col}="),
                sorted_by=sorted_by,
            )
            for folder in files.list_names(self.spark, path)
            if folder.startswith(f"{partition_col}=")
        ]

    def _named(self, part: Part, partition: str) -> Part:
        """Rename a newly written folder from its partition index to its partition name."""
        path = part.path.removesuffix(part.partition) + partition
        files.move(self.spark, part.path, path)
        return part._replace(path=path, partition=partition)

    def _scan(self, schema: StructType, parts: Collection[Part]) -> DataFrame:
        if not parts:
            null_columns = [
                lit(None).cast(field.dataType).alias(field.name) for field in schema
            ]
            return self.spark.range(0).select(null_columns)
        # Scan plain tables separately, since they may have their own partition layout.
        plain_paths = [part.path for part in parts if part.is_plain]
        versioned_paths = [part.path for part in parts if not part.is_plain]
        quoted_columns = [f"`{name.replace('`', '``')}`" for name in schema.names]
        scans = [
            self.spark.read.schema(schema).parquet(*paths).select(quoted_columns)
            for paths in (plain_paths, versioned_paths)
            if paths
        ]
        return reduce(DataFrame.union, scans)
