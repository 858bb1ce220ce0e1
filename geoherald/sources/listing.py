"""List every file under a path. Spark's own listing skips empty files and names starting with ``_`` or ``.``."""

import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from geoherald.sources import folders

# Matches metadata and temporary paths that Spark, Hadoop, Parquet tools and this library write alongside table data.
METADATA_PATH_PATTERN = re.compile(
    r"(^|/)(\.[^/]*\.(crc|draft)|_(SUCCESS|PUBLISHED|(common_|spark_)?metadata|temporary|quarantine"
    r"|(started|committed)_[^/]*))(/|$)"
)
_ENTRY_SCHEMA = pa.schema(
    dict.fromkeys(("uri", "relative_path", "stamp"), pa.string())
    | {"is_file": pa.bool_(), "landed_at": pa.timestamp("us")}
)


def file_fingerprint(file_info: arrow_fs.FileInfo) -> str:
    """Identify a file version by its size and modification time, at the precision the store reports."""
    return f"{file_info.size}@{file_info.mtime_ns}"


def _find_unpublished_files(uri: str, relative_paths: set[str]) -> set[str]:
    """Return the files listed in the claims of folders that aren't published yet."""
    claimed_folders = (
        path.removesuffix(folders.CLAIM)
        for path in relative_paths
        if path.endswith(f"/{folders.CLAIM}")
    )
    return {
        folder + name
        for folder in claimed_folders
        if folder + folders.MARKER not in relative_paths
        for name in (folders.read_json(uri + folder + folders.CLAIM) or {}).get(
            "files", ()
        )
    }


def walk(uri: str, relative_path: str = "", recursive: bool = True) -> Iterator[dict]:
    """Yield files at or under ``uri``, skipping markers and uncommitted output. Include subfolders if not ``recursive``."""
    filesystem, path = folders.arrow_location(uri)
    root_info = filesystem.get_file_info(path)
    selector = arrow_fs.FileSelector(path, allow_not_found=True, recursive=recursive)
    file_infos = (
        [root_info] if root_info.is_file else filesystem.get_file_info(selector)
    )
    entries = {entry.path.removeprefix(path): entry for entry in file_infos}
    unpublished_files = _find_unpublished_files(uri, set(entries))
    for subpath, entry in entries.items():
        is_internal = entry.base_name in (
            folders.MARKER,
            folders.CLAIM,
        ) or folders.UNCOMMITTED_PATH_PATTERN.search(subpath)
        if (
            (entry.is_file or not recursive)
            and not is_internal
            and subpath not in unpublished_files
        ):
            path_fields = {
                "uri": uri.removeprefix("file:") + subpath,
                "relative_path": relative_path + subpath,
            }
            yield path_fields | {
                "stamp": file_fingerprint(entry),
                "is_file": entry.is_file,
                "landed_at": entry.mtime,
            }


def list_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Return ``uri``, ``relative_path``, ``stamp`` and ``landed_at`` (UTC) for the files at or under ``paths``.

    ``stamp`` is the :func:`file_fingerprint`. Subfolders are listed in parallel across tasks. A relative
    path starts with a slash, or is empty for a file passed directly in ``paths``.
    """

    def list_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for uri in (uri for batch in batches for uri in batch["uri"].to_pylist()):
            yield pa.RecordBatch.from_pylist(
                list(walk(uri, recursive=False)), _ENTRY_SCHEMA
            )

    def expand_subfolders(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(batch["is_file"])
            for folder in (
                entry for entry in batch.to_pylist() if not entry["is_file"]
            ):
                yield pa.RecordBatch.from_pylist(
                    list(walk(folder["uri"], folder["relative_path"])), _ENTRY_SCHEMA
                )

    schema = from_arrow_schema(_ENTRY_SCHEMA, prefer_timestamp_ntz=True)
    roots_df = spark.createDataFrame(
        pa.table({"uri": [folders.qualify_path(spark, path) for path in paths]})
    )
    entries_df = roots_df.mapInArrow(list_roots, schema).repartition(
        spark.sparkContext.defaultParallelism, "uri"
    )
    return entries_df.mapInArrow(expand_subfolders, schema).drop("is_file")
