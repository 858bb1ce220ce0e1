"""Publish folders atomically.

A folder is published once it contains the ``_PUBLISHED`` marker, a manifest of its files. On file systems
with atomic rename, it is staged next to its target and renamed with the marker inside. Object stores
move files individually, so a claim file is written to the target first. The claim lists the staged
files and marks the folder as managed by this library. The marker is written last.

Publishing is idempotent: a retry skips a published folder and completes a claimed one. Any other non-empty
folder is unmanaged and is rejected. Only staging folders created by this module are ever deleted.
"""

import json
import re
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from uuid import uuid4

import pyarrow.fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession

ROW_GROUP_ROWS = 100_000
PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.block.row.count.limit": str(ROW_GROUP_ROWS),
}

MARKER, CLAIM = "_PUBLISHED", "_GEOHERALD_CLAIM"
# Matches folders containing in-progress or abandoned output.
UNCOMMITTED_PATH_PATTERN = re.compile(r"(^|/)_(staging|abandoned)-[0-9a-f]{32}(/|$)")
ATOMIC_RENAME_FILESYSTEMS = ("local", "hdfs")

_MAX_CONCURRENT_MOVES = 16
_filesystem_cache: dict[str, tuple[arrow_fs.FileSystem, str]] = {}


class ForeignFolderError(FileExistsError):
    """Raised when an output path contains files that this library didn't write."""


def literal(path: str) -> str:
    """Escape the characters that Spark's readers would interpret as a glob pattern."""
    return re.sub(r"[\\\[\]{}*?]", r"\\\g<0>", path)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Fully qualify a path using the session's configuration, so all tasks resolve it to the same location."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def arrow_location(uri: str) -> tuple[arrow_fs.FileSystem, str]:
    """Return the PyArrow file system and path for an unescaped URI, for use inside tasks."""
    scheme, authority, path = re.fullmatch(
        r"(?:(\w+):)?(?://([^/]*))?(.*)", uri, re.DOTALL
    ).groups()
    if scheme in (None, "file"):
        return arrow_fs.LocalFileSystem(), path
    root_uri = f"{'s3' if scheme == 's3a' else scheme}://{authority or ''}/"
    if root_uri not in _filesystem_cache:
        _filesystem_cache[root_uri] = arrow_fs.FileSystem.from_uri(root_uri)
    filesystem, root_path = _filesystem_cache[root_uri]
    return filesystem, root_path.rstrip("/") + path


def exists(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.getFileStatus(hadoop_path).isDirectory()


def make_folder(spark: SparkSession, path: str) -> None:
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    filesystem.mkdirs(hadoop_path)


def children(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names in a folder, excluding hidden and staging entries."""
    filesystem, path = arrow_location(qualify_path(spark, folder))
    entries = filesystem.get_file_info(
        arrow_fs.FileSelector(path, allow_not_found=True)
    )
    return sorted(
        entry.base_name
        for entry in entries
        if not entry.base_name.startswith(("_", "."))
    )


def is_published(uri: str) -> bool:
    filesystem, path = arrow_location(uri)
    return filesystem.get_file_info(f"{path}/{MARKER}").is_file


def supports_atomic_rename(uri: str) -> bool:
    return arrow_location(uri)[0].type_name in ATOMIC_RENAME_FILESYSTEMS


def is_missing(uri: str) -> bool:
    filesystem, path = arrow_location(uri)
    return filesystem.get_file_info(path).type == arrow_fs.FileType.NotFound


def list_relative_paths(uri: str) -> list[str]:
    """Recursively list the files in a folder as sorted relative paths."""
    filesystem, path = arrow_location(uri)
    entries = filesystem.get_file_info(
        arrow_fs.FileSelector(path, allow_not_found=True, recursive=True)
    )
    return sorted(
        entry.path.removeprefix(f"{path}/") for entry in entries if entry.is_file
    )


def read_json(uri: str) -> dict | None:
    """Read a small JSON file, or return ``None`` if it doesn't exist."""
    filesystem, path = arrow_location(uri)
    try:
        with filesystem.open_input_stream(path) as file:
            return json.loads(file.read() or "{}")
    except (FileNotFoundError, NotADirectoryError):
        return None


def write_json_atomic(uri: str, record: dict) -> None:
    """Atomically create or overwrite a small JSON file, so readers never see a partial write."""
    filesystem, path = arrow_location(uri)
    folder, _, name = path.rpartition("/")
    filesystem.create_dir(folder)
    write_path = (
        f"{folder}/.{name}-{uuid4().hex}.draft" if supports_atomic_rename(uri) else path
    )
    with filesystem.open_output_stream(write_path) as file:
        file.write(json.dumps(record).encode())
    if write_path != path:
        filesystem.move(write_path, path)


def require_managed_folder(uri: str) -> None:
    """Raise if the path contains files but has no claim or marker showing that this library manages it."""
    filesystem, path = arrow_location(uri)
    files = (
        [path] if filesystem.get_file_info(path).is_file else list_relative_paths(uri)
    )
    if any(not name.startswith(f".{CLAIM}") for name in files):
        if is_missing(f"{uri}/{CLAIM}") and not is_published(uri):
            raise ForeignFolderError(
                f"{uri} holds files that weren't published there; choose another name."
            )


def _move_files(source_uri: str, target_uri: str, names: Iterable[str]) -> None:
    (filesystem, source), (_, target) = arrow_location(source_uri), arrow_location(
        target_uri
    )

    def move_file(name: str) -> None:
        filesystem.create_dir(f"{target}/{name}".rpartition("/")[0])
        filesystem.move(f"{source}/{name}", f"{target}/{name}")

    with ThreadPoolExecutor(_MAX_CONCURRENT_MOVES) as pool:
        list(pool.map(move_file, names))


def quarantine_files(uri: str, names: Iterable[str]) -> None:
    """Move files left in a claimed folder by an incomplete attempt to a hidden sibling folder."""
    _move_files(uri, f"{uri.rpartition('/')[0]}/_abandoned-{uuid4().hex}", names)


def _complete_publish(target: str) -> bool:
    """Move the claim's pending files and write the marker. If any are missing, quarantine those already moved instead."""
    claim = read_json(f"{target}/{CLAIM}") or {}
    if "staged" not in claim:
        return False
    staging_path = f"{target.rpartition('/')[0]}/{claim['staged']}"
    claimed_files = set(claim["files"])
    pending_files, moved_files = (
        claimed_files.intersection(list_relative_paths(folder))
        for folder in (staging_path, target)
    )
    if pending_files | moved_files != claimed_files:
        quarantine_files(target, moved_files)
        return False
    _move_files(staging_path, target, sorted(pending_files))
    write_json_atomic(f"{target}/{MARKER}", {"files": claim["files"]})
    return True


def rename(spark: SparkSession, source: str, target: str) -> None:
    filesystem, target_path = _resolve_hadoop_path(spark, target)
    filesystem.mkdirs(target_path.getParent())
    if filesystem.exists(target_path) or not filesystem.rename(
        _resolve_hadoop_path(spark, source)[1], target_path
    ):
        raise OSError(f"Could not rename {source} to {target}")


@contextmanager
def staging_folder(
    spark: SparkSession, parent: str, is_needed: Callable[[], bool] = lambda: False
) -> Iterator[str]:
    """Yield a unique hidden staging path under ``parent`` and delete it on exit unless ``is_needed()`` is true."""
    staging_path = f"{parent}/_staging-{uuid4().hex}"
    try:
        yield staging_path
    finally:
        if not is_needed():
            filesystem, hadoop_path = _resolve_hadoop_path(spark, staging_path)
            filesystem.delete(hadoop_path, True)


def publish(spark: SparkSession, target: str, write: Callable[[str], None]) -> bool:
    """Call ``write`` on a staging folder and publish it as ``target``. Skip and return ``False`` if already published.

    If a previous attempt was interrupted while moving files, resume that move instead of rewriting the data.
    """
    target, move_in_progress = qualify_path(spark, target), False
    if is_published(target):
        return False
    require_managed_folder(target)
    if _complete_publish(target):
        return True
    with staging_folder(
        spark, target.rpartition("/")[0], lambda: move_in_progress
    ) as staging_path:
        write(staging_path)
        manifest = {"files": list_relative_paths(staging_path)}
        if supports_atomic_rename(target) and is_missing(target):
            write_json_atomic(f"{staging_path}/{MARKER}", manifest)
            rename(spark, staging_path, target)
        else:
            require_managed_folder(target)
            move_in_progress = True
            write_json_atomic(
                f"{target}/{CLAIM}",
                manifest | {"staged": staging_path.rpartition("/")[2]},
            )
            if not _complete_publish(target):
                raise OSError(
                    f"Files of {staging_path} were lost before they were moved to {target}"
                )
            move_in_progress = False
    return True


def require_new_path(spark: SparkSession, path: str) -> None:
    """Raise if a user-supplied output path already exists."""
    if exists(spark, path):
        raise FileExistsError(path)


def write_once(rows: DataFrame, target: str, *partition_by: str) -> bool:
    """Publish rows as zstd Parquet unless ``target`` is already published. Empty tables are also written."""
    writer = rows.write.options(**PARQUET_OPTIONS).partitionBy(*partition_by)
    return publish(rows.sparkSession, target, writer.parquet)


def write_table(rows: DataFrame, target: str) -> DataFrame:
    """Write rows with :func:`write_once` and read back the stored table."""
    write_once(rows, target)
    return rows.sparkSession.read.schema(rows.schema).parquet(literal(target))


def single_row_df(spark: SparkSession) -> DataFrame:
    """Return a DataFrame with one row and no columns, for selecting literals."""
    return spark.range(1, numPartitions=1).drop("id")


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    return (
        spark.range(0)
        .selectExpr(f"inline(CAST(NULL AS array<struct<{schema}>>))")
        .filter("false")
    )
