"""Append-only tables of named entries, where appending an entry is idempotent.

Each entry is a published folder. A hidden sibling folder, ``_index``, holds a manifest listing the
most recent entries, and the segments into which all earlier entries have been compacted. Every eight
segments at one level are merged into one segment at the next. A read therefore opens the manifest and a
number of folders that grows logarithmically with the table's history, and never lists the entries.

Entries are added to the manifest before they are written, and segments after, so a crash at any step leaves
the table consistent. Threads may share a table, but only one process at a time may write to it.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from threading import RLock
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from geoherald.session import scan_parquet
from geoherald.sources import commits, folders
from geoherald.sources.tables import Schema, to_ddl

_SEGMENTS_PER_LEVEL = 8
_writer_locks: dict[str, RLock] = defaultdict(RLock)


@dataclass
class _Manifest:
    """Index of a log's entries and segments.

    A ``recent`` entry becomes visible once published. ``unfolding`` names a segment whose entries
    have yet to be written to their own folders.
    """

    recent: list[str]
    levels: list[list[str]] = field(default_factory=lambda: [[]])
    unfolding: str | None = None


def _is_published(folder: str, entry_column: str) -> Column:
    def check_published(entries: pa.Array) -> pa.Array:
        entries = entries.dictionary_encode()
        published_flags = [
            folders.is_published(f"{folder}/{name}")
            for name in entries.dictionary.to_pylist()
        ]
        return pa.array(published_flags, pa.bool_()).take(entries.indices)

    return arrow_udf(check_published, "boolean").asNondeterministic()(entry_column)


@dataclass(frozen=True)
class AppendLog:
    """An append-only table with one folder per entry.

    Recent entries are compacted when their count exceeds ``most_recent``. ``arrange`` transforms the rows
    of each compacted segment. Segments are stored in ``segment_folder``, which defaults to the index folder. If
    entries also contain other data, ``rows_at`` is the subpath of the table's rows within each, such as ``/rows``.
    """

    spark: SparkSession
    path: str
    schema: Schema
    most_recent: int = 16
    arrange: Callable[[DataFrame], DataFrame] = lambda rows: rows.hint("rebalance")
    segment_folder: str | None = None
    rows_at: str = ""

    def has(self, entry: str) -> bool:
        return folders.is_published(f"{self._uri}/{entry}")

    def append(self, entry: str, rows: DataFrame) -> bool:
        """Append the rows atomically unless the entry already exists."""
        with self.adding(entry) as folder:
            return folders.write_once(_cast_to_schema(rows, self.schema), folder)

    @contextmanager
    def adding(self, entry: str) -> Iterator[str]:
        """Register an entry in the manifest and yield its folder for the caller to publish."""
        with self._writing() as manifest:
            if entry not in manifest.recent and not self.has(entry):
                manifest.recent.append(entry)
                self._save(manifest)
            yield f"{self.path}/{entry}"

    def append_each(self, entry_column: str, rows: DataFrame) -> None:
        """Bulk :meth:`append` one entry per distinct value of ``entry_column``, initially stored as a single segment."""
        entries_df = _cast_to_schema(
            rows.withColumn("_entry", rows[entry_column]),
            self.schema | {"_entry": "string"},
        )
        with self._writing() as manifest:
            manifest.unfolding = self._new_segment(
                entries_df.filter(~_is_published(self._uri, "_entry"))
            )
            manifest.levels[0].append(manifest.unfolding)
            self._save(manifest)
            self._unfold(manifest)

    def append_new(self, rows: DataFrame, key: str) -> None:
        """Append only the rows whose key isn't already in the table."""
        self.append(uuid4().hex, rows.join(self.read(), key, "left_anti"))

    def read(self) -> DataFrame:
        """Read the rows of all entries."""
        manifest = self._manifest()
        segment_paths = [
            self._segment(name) for level in manifest.levels for name in level
        ]
        return read_folders(
            self.spark, segment_paths + self._published(manifest.recent), self.schema
        )

    def read_entry(self, entry: str) -> DataFrame:
        return read_folders(self.spark, self._published([entry]), self.schema)

    @property
    def _uri(self) -> str:
        return folders.qualify_path(self.spark, self.path)

    def _segment(self, name: str) -> str:
        return f"{self.segment_folder or f'{self.path}/_index'}/{name}"

    def _published(self, entries: list[str]) -> list[str]:
        uri = self._uri
        return [
            f"{uri}/{entry}{self.rows_at}"
            for entry in entries
            if folders.is_published(f"{uri}/{entry}")
        ]

    def _manifest(self) -> _Manifest:
        """Load the manifest. If there is none, treat existing entries as recent, for the next write to compact."""
        record = folders.read_json(f"{self._uri}/_index/manifest.json")
        return (
            _Manifest(**record)
            if record
            else _Manifest(folders.children(self.spark, self.path))
        )

    def _save(self, manifest: _Manifest) -> None:
        folders.write_json_atomic(f"{self._uri}/_index/manifest.json", asdict(manifest))

    @contextmanager
    def _writing(self) -> Iterator[_Manifest]:
        with _writer_locks[self._uri]:
            manifest = self._manifest()
            self._unfold(manifest)
            yield manifest
            self._compact(manifest)

    def _new_segment(self, rows: DataFrame) -> str:
        name = f"segment-{uuid4().hex}"
        folders.write_once(rows, self._segment(name))
        return name

    def _unfold(self, manifest: _Manifest) -> None:
        if manifest.unfolding:
            rows = read_folders(
                self.spark,
                [self._segment(manifest.unfolding)],
                self.schema | {"_entry": "string"},
            )
            commits.commit_small_groups(rows, "_entry", self.path)
            manifest.unfolding = None
            self._save(manifest)

    def _compact(self, manifest: _Manifest) -> None:
        def merge_into_segment(
            source_names: list[str], paths: list[str], target_level: int
        ) -> None:
            segment = self._new_segment(
                self.arrange(read_folders(self.spark, paths, self.schema))
            )
            if target_level == len(manifest.levels):
                manifest.levels.append([])
            manifest.levels[target_level].append(segment)
            source_names.clear()
            self._save(manifest)

        if len(manifest.recent) > self.most_recent:
            merge_into_segment(manifest.recent, self._published(manifest.recent), 0)
        for level, segments in enumerate(manifest.levels):
            if len(segments) >= _SEGMENTS_PER_LEVEL:
                merge_into_segment(
                    segments, list(map(self._segment, segments)), level + 1
                )


@dataclass(frozen=True)
class MergedTable:
    """A keyed merge-on-read table that upserts loads using an aggregation.

    ``combine`` reduces rows of the table's schema to one per key, and must be commutative and
    associative. A merge then writes only its own aggregated load, regardless of table size,
    and readers combine a few snapshots with subsequent loads.
    """

    spark: SparkSession
    path: str
    schema: Schema
    combine: Callable[[DataFrame], DataFrame]
    loads_per_snapshot: int = 16

    def merge(self, load: str, rows: DataFrame) -> bool:
        """Upsert the rows atomically unless a load with this name was already merged."""
        return self._loads.append(
            load, self._combined(_cast_to_schema(rows, self.schema))
        )

    def read(self) -> DataFrame:
        return self._combined(self._loads.read())

    @property
    def _loads(self) -> AppendLog:
        loads_path = f"{self.path}/loads"
        snapshots_path = f"{self.path}/snapshots"
        return AppendLog(
            self.spark,
            loads_path,
            self.schema,
            self.loads_per_snapshot,
            self._combined,
            snapshots_path,
        )

    def _combined(self, rows: DataFrame) -> DataFrame:
        return _cast_to_schema(self.combine(rows), self.schema)


def _cast_to_schema(rows: DataFrame, schema: Schema) -> DataFrame:
    return rows.selectExpr(
        *(
            f"CAST(`{name}` AS {data_type}) AS `{name}`"
            for name, data_type in schema.items()
        )
    )


def read_folders(spark: SparkSession, paths: list[str], schema: Schema) -> DataFrame:
    """Read folders written by this library, which need no validation."""
    return (
        scan_parquet(spark, paths, to_ddl(schema))
        if paths
        else folders.empty_table(spark, to_ddl(schema))
    )
