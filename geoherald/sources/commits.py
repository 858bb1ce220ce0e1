"""Commit output folders with a manifest, avoiding renames and copies on object stores.

On an object store, tasks write directly to the target folder, using unique file names per attempt, and
report the files they wrote. The commit marker is written last and lists the files from successful attempts.
Until then, :func:`read_committed` ignores the folder and no notification references it. Files from failed
attempts are quarantined before the commit, so a plain Parquet reader also reads a committed folder correctly.

On file systems with atomic rename, the same steps run in a hidden staging folder, which is then renamed.
"""

import re
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import chain
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, expr, lit
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from geoherald.functions import paths
from geoherald.session import materialize, materialize_compressed, scan_parquet
from geoherald.sources import folders, listing, tile_checks
from geoherald.sources.parquet_files import (
    MANY_FILES,
    SMALL_FILE_BYTES,
    group_batches_by_key,
    coalesce_batches,
    part_name,
    run_tasks,
    write_file,
)

_MANAGED_FILE_PATTERN = re.compile(r"(^|/)(part-\d+|empty)-[0-9a-f]{32}\.parquet$")
_HIDDEN_PATH_PATTERN = re.compile(r"(^|/)[_.]")
_VERIFICATION_SCHEMA = pa.schema(
    dict.fromkeys(("key", "file", "state"), pa.string()) | {"row_count": pa.int64()}
)


def _claim_folder(folder: str) -> None:
    if folders.is_missing(f"{folder}/{folders.CLAIM}"):
        folders.require_managed_folder(folder)
        folders.write_json_atomic(
            f"{folder}/{folders.CLAIM}", {"names": _MANAGED_FILE_PATTERN.pattern}
        )


def _write(
    folder: str, prefix: str, schema: pa.Schema, batches: Iterable[pa.RecordBatch]
) -> str:
    file_name = f"{prefix}-{uuid4().hex}.parquet"
    write_file(f"{folder}/{file_name}", schema, batches)
    return file_name


def _quarantine_orphan_files(folder: str, files: list[str]) -> None:
    folders.quarantine_files(
        folder,
        filter(
            _MANAGED_FILE_PATTERN.search,
            set(folders.list_relative_paths(folder)).difference(files),
        ),
    )


def _seal(folder: str, files: list[str]) -> None:
    _quarantine_orphan_files(folder, files)
    folders.write_json_atomic(f"{folder}/{folders.MARKER}", {"files": sorted(files)})


def _write_in_place(rows: DataFrame, folder: str, subfolder: str) -> list[str]:
    """Write one file per non-empty partition, or a single empty file if there are no rows."""
    schema = to_arrow_schema(rows.schema)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for first_batch in batches:
            yield pa.record_batch(
                {
                    "file": [
                        _write(
                            folder,
                            subfolder + part_name(),
                            schema,
                            chain([first_batch], batches),
                        )
                    ]
                }
            )

    written_files = [
        row.file for row in rows.mapInArrow(write_partition, "file string").collect()
    ]
    return written_files or [_write(folder, f"{subfolder}empty", schema, [])]


def commit_table(rows: DataFrame, target: str, **extra_tables: DataFrame) -> bool:
    """Publish rows as zstd Parquet unless ``target`` is already published. ``extra_tables`` are written to subfolders."""
    spark = rows.sparkSession
    tables = {"": rows} | {f"{name}/": table for name, table in extra_tables.items()}
    target = folders.qualify_path(spark, target)

    def write_tables(folder: str) -> None:
        for subfolder, table in tables.items():
            table.write.options(**folders.PARQUET_OPTIONS).parquet(
                f"{folder}/{subfolder}"
            )

    if folders.supports_atomic_rename(target):
        return folders.publish(spark, target, write_tables)
    if folders.is_published(target):
        return False
    _claim_folder(target)
    _seal(
        target,
        [
            file
            for subfolder, table in tables.items()
            for file in _write_in_place(table, target, subfolder)
        ],
    )
    return True


def abort_commit(spark: SparkSession, target: str) -> None:
    """Quarantine files left by incomplete attempts in a folder that will never be committed."""
    target = folders.qualify_path(spark, target)
    if not folders.is_published(target) and not folders.is_missing(
        f"{target}/{folders.CLAIM}"
    ):
        _quarantine_orphan_files(target, [])


@dataclass(frozen=True)
class _KeyedCommitter:
    """Task-side commit protocol for ``<folder>/<key>``. ``staged`` is the staging folder, if one is used."""

    folder: str
    staged: str | None
    schema: pa.Schema

    def is_open(self, key: str) -> bool:
        return not folders.is_published(f"{self.folder}/{key}")

    def _workplace(self, key: str) -> str:
        if self.staged and folders.is_missing(f"{self.folder}/{key}"):
            return f"{self.staged}/{key}"
        _claim_folder(f"{self.folder}/{key}")
        return f"{self.folder}/{key}"

    def write(self, key: str, batches: Iterable[pa.RecordBatch]) -> str:
        return _write(self._workplace(key), part_name(), self.schema, batches)

    def commit(self, key: str, files: list[str]) -> None:
        if not self.is_open(key):
            return
        work_folder = self._workplace(key)
        target = f"{self.folder}/{key}"
        _seal(work_folder, files or [self.write(key, [])])
        if work_folder != target:
            (filesystem, source_path), (_, target_path) = folders.arrow_location(
                work_folder
            ), folders.arrow_location(target)
            filesystem.move(source_path, target_path)


@contextmanager
def _open_keyed_committer(
    rows: DataFrame, key: str, folder: str
) -> Iterator[_KeyedCommitter]:
    folder = folders.qualify_path(rows.sparkSession, folder)
    schema = to_arrow_schema(rows.drop(key).schema)
    with folders.staging_folder(rows.sparkSession, folder) as staging_path:
        yield _KeyedCommitter(
            folder,
            staging_path if folders.supports_atomic_rename(folder) else None,
            schema,
        )


def commit_per_key(
    rows: DataFrame, keys_df: DataFrame, folder: str, max_keys: int | None = None
) -> None:
    """Publish ``<folder>/<key>`` for each key in ``keys_df``, containing that key's rows, if any.

    ``keys_df`` has a single column, which must also be in ``rows``. Already published folders are skipped. A key
    with many rows is split across tasks. Pass ``max_keys``, if known, to avoid scheduling empty tasks.
    """
    (key,), parallelism = (
        keys_df.columns,
        rows.sparkSession.sparkContext.defaultParallelism,
    )
    with _open_keyed_committer(rows, key, folder) as committer:

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for key_value, key_batches in group_batches_by_key(batches, key):
                if committer.is_open(key_value):
                    yield pa.record_batch(
                        {
                            "key": [key_value],
                            "file": [committer.write(key_value, key_batches)],
                        }
                    )

        def commit_manifests(batches: Iterator[pa.RecordBatch]) -> None:
            for manifest in chain.from_iterable(batch.to_pylist() for batch in batches):
                committer.commit(manifest["key"], manifest["files"])

        sorted_df = rows.hint("rebalance", key).sortWithinPartitions(key)
        written_files_df = materialize(
            sorted_df.mapInArrow(write_partition, "key string, file string")
        )
        entries_df = written_files_df.union(keys_df.select(key, lit(None))).repartition(
            min(max_keys or parallelism, parallelism), "key"
        )
        manifests_df = entries_df.groupBy("key").agg(
            expr("collect_list(file) AS files"), expr("any(file IS NULL) AS due")
        )
        run_tasks(manifests_df.where("due"), commit_manifests)


def commit_small_groups(rows: DataFrame, key: str, folder: str) -> None:
    """Like :func:`commit_per_key`, but commit the keys in ``rows`` in a single job. Each key should have few rows."""
    with _open_keyed_committer(rows, key, folder) as committer:

        def write_and_commit(batches: Iterator[pa.RecordBatch]) -> None:
            for key_value, key_batches in group_batches_by_key(batches, key):
                if committer.is_open(key_value):
                    committer.commit(
                        key_value, [committer.write(key_value, key_batches)]
                    )

        run_tasks(rows.repartition(key).sortWithinPartitions(key), write_and_commit)


def _list_subfolders(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``uri`` of each non-hidden subfolder, repartitioned to the default parallelism."""

    def list_subfolders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _ in batches:
            uris = (
                e["uri"]
                for e in listing.walk(folder, recursive=False)
                if not _HIDDEN_PATH_PATTERN.search(e["relative_path"])
            )
            yield pa.record_batch({"uri": pa.array(uris, pa.string())})

    subfolders_df = spark.range(1, numPartitions=1).mapInArrow(
        list_subfolders, "uri string"
    )
    return subfolders_df.repartition(spark.sparkContext.defaultParallelism, "uri")


def _list_committed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the subfolder manifests on the executors and return ``_path`` and ``is_small`` for each data file."""

    def is_small(uri: str) -> bool | None:
        filesystem, path = folders.arrow_location(uri)
        file_info = filesystem.get_file_info(path)
        return file_info.size <= SMALL_FILE_BYTES if file_info.is_file else None

    def read_manifests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            file_uris = []
            for uri in batch["uri"].to_pylist():
                if (
                    manifest := folders.read_json(f"{uri}/{folders.MARKER}")
                ) is not None:
                    names = manifest.get("files") or folders.list_relative_paths(uri)
                    file_uris += [
                        f"{uri}/{name}"
                        for name in names
                        if not _HIDDEN_PATH_PATTERN.search(name)
                    ]
            is_small_flags = pa.array(map(is_small, file_uris), pa.bool_())
            yield pa.record_batch(
                {"_path": pa.array(file_uris, pa.string()), "is_small": is_small_flags}
            )

    return materialize(
        _list_subfolders(spark, folder).mapInArrow(
            read_manifests, "_path string, is_small boolean"
        )
    )


def _read_with_compaction(committed_files_df: DataFrame, schema: str) -> DataFrame:
    """Compact small files into one intermediate table on the executors, so the driver lists only large files."""
    spark = committed_files_df.sparkSession
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for uri in chain.from_iterable(batch["_path"] for batch in batches):
            for file_batch in tile_checks.read_columns(uri.as_py(), arrow_schema):
                yield file_batch.append_column("_path", pa.repeat(uri, len(file_batch)))

    small_files_df = committed_files_df.where("is_small").repartition(
        spark.sparkContext.defaultParallelism, "_path"
    )
    compacted_df = materialize_compressed(
        small_files_df.mapInArrow(
            lambda batches: coalesce_batches(read_files(batches)),
            f"{schema}, _path string",
        )
    )
    large_file_uris = [
        f"file:{uri}" if uri.startswith("/") else uri
        for uri, _ in committed_files_df.where("NOT is_small").collect()
    ]
    return (
        compacted_df.union(_scan(spark, large_file_uris, schema))
        if large_file_uris
        else compacted_df
    )


def _scan(spark: SparkSession, places: list[str], schema: str) -> DataFrame:
    return scan_parquet(spark, places, schema).withColumn(
        "_path", paths.from_file_uri("_metadata.file_path")
    )


def read_committed(
    spark: SparkSession, folder: str, schema: str, key_column: str | None = None
) -> DataFrame:
    """Read only the committed files of all published subfolders. ``key_column`` holds each row's subfolder name."""
    committed_files_df = _list_committed_files(
        spark, folders.qualify_path(spark, folder)
    )
    file_count, small_file_count = committed_files_df.agg(
        count("*"), count_if("is_small")
    ).first()
    if not file_count:
        rows = folders.empty_table(spark, f"{schema}, _path string")
    elif small_file_count > MANY_FILES:
        rows = _read_with_compaction(committed_files_df, schema)
    else:
        rows = _scan(spark, [folder], schema)
        # The scan lists files last, so it includes every committed file. Extra files appear only while a commit is incomplete.
        if len(rows._jdf.inputFiles()) > file_count:
            rows = rows.join(committed_files_df, "_path", "left_semi")
    if key_column:
        rows = rows.withColumn(key_column, expr("split_part(_path, '/', -2)"))
    return rows.drop("_path")


def _verify_against_manifest(uri: str) -> Iterator[dict]:
    """Compare a folder with its manifest, which is read first so a concurrent commit can't make a file appear lost."""
    manifest = folders.read_json(f"{uri}/{folders.MARKER}")
    existing_files = {entry["relative_path"][1:] for entry in listing.walk(uri)}
    states = dict.fromkeys(
        existing_files, "uncommitted" if manifest is None else "stray"
    )
    if manifest is not None:
        states |= {
            name: "ok" if name in existing_files else "lost"
            for name in manifest.get("files") or existing_files
        }
    key = uri.rpartition("/")[2]
    return (
        {"key": key, "file": name, "state": state}
        for name, state in states.items()
        if not _HIDDEN_PATH_PATTERN.search(name)
    )


def verify_committed(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``state`` of every existing or expected data ``file`` in each subfolder (``key``).

    Tasks read every committed file in full and report it as 'ok' (with a ``row_count``), 'damaged' or 'lost'.
    Any other file is 'uncommitted', or 'stray' if its folder is published, where a plain reader would include its rows.
    """
    folder = folders.qualify_path(spark, folder)

    def check_manifests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for uri in chain.from_iterable(batch["uri"].to_pylist() for batch in batches):
            yield pa.RecordBatch.from_pylist(
                list(_verify_against_manifest(uri)), _VERIFICATION_SCHEMA
            )

    def verify_file(record: dict) -> dict:
        read_result = (
            tile_checks.count_rows(f"{folder}/{record['key']}/{record['file']}")
            if record["state"] == "ok"
            else {}
        )
        state = {"not_found": "lost", "damaged": "damaged"}.get(
            read_result.get("refusal"), record["state"]
        )
        return record | read_result | {"state": state}

    def verify_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.RecordBatch.from_pylist(
                list(map(verify_file, batch.to_pylist())), _VERIFICATION_SCHEMA
            )
            for batch in batches
        )

    files_df = _list_subfolders(spark, folder).mapInArrow(
        check_manifests, from_arrow_schema(_VERIFICATION_SCHEMA)
    )
    return files_df.repartition(
        spark.sparkContext.defaultParallelism, "key", "file"
    ).mapInArrow(verify_files, files_df.schema)
