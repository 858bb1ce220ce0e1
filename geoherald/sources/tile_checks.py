"""Read and validate tile files on executors. Validation returns only its results, never the data rows.

Files are read in splits (``share``) of about :data:`SHARE_BYTES`, so that tasks can divide a large file by row group.
"""

import errno
import io
import re
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from geoherald.functions import wkb
from geoherald.functions.boxes import BOX_FIELDS
from geoherald.sources import folders, listing
from geoherald.sources.tables import conform

SHARE_BYTES = 16 << 20

_ROWS_AT_ONCE, _BYTES_AT_ONCE = 65_536, 16 << 20
_LIST_BATCH_SIZE = 1024
# The required Parquet columns of a tile file and their allowed types.
_REQUIRED_COLUMN_TYPES = {"pk_and_model": ["STRING"], "geometry": ["BYTE_ARRAY"]}
_REQUIRED_COLUMN_TYPES |= {
    f"geometry_bbox.{field}": ["FLOAT", "DOUBLE"] for field in BOX_FIELDS
}
# Spark's reader skips hidden files, normalizes paths, can't open certain others, and lacks a few codecs.
_SPARK_UNSUPPORTED_PATH = re.compile(
    r"/[_.][^/]*$|\._COPYING_$|/\.{0,2}/|[:\\\x00-\x1f]|\s$"
)
_SPARK_CODECS = {"UNCOMPRESSED", "SNAPPY", "GZIP", "ZSTD"}


class StoreError(RuntimeError):
    """A storage I/O operation failed. This doesn't imply an invalid file, so the task fails and is retried."""


class _StoredBytes(io.RawIOBase):
    """File wrapper that raises :class:`StoreError` on I/O failure, since PyArrow also uses ``OSError`` for corrupt data."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        self._size = file.size()
        self._position = 0

    def readable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        self._position = (0, self._position, self._size)[whence] + offset
        return self._position

    def read(self, size: int = -1) -> bytes:
        if not 0 <= self._position < self._size:
            return b""
        remaining = self._size - self._position
        try:
            data = self._file.read_at(
                remaining if size < 0 else min(size, remaining), self._position
            )
        except OSError as error:
            raise StoreError(str(error)) from error
        self._position += len(data)
        return data


def _locate(path: str, bucket: str | None, root: str) -> str:
    """Resolve an S3 path under ``root``. Keys are literal: empty, ``.`` or ``..`` segments and other buckets are not found."""
    if not (bucket and path.startswith("s3://")):
        return path
    path_bucket, *segments = path.removeprefix("s3://").split("/")
    if path_bucket != bucket or {"", ".", ".."} & set(segments) or "\0" in path:
        raise FileNotFoundError(path)
    return "/".join([root.rstrip("/"), *segments])


def find(path: str, bucket: str | None, root: str) -> dict:
    """Return a file's current ``uri``, ``stamp`` (fingerprint) and ``size_bytes``, or an empty dict if it doesn't exist."""
    try:
        uri = _locate(path, bucket, root)
        filesystem, fs_path = folders.arrow_location(uri)
        file_info = filesystem.get_file_info(fs_path)
    except OSError as error:
        if (
            not isinstance(error, FileNotFoundError)
            and error.errno != errno.ENAMETOOLONG
        ):
            raise StoreError(str(error)) from error
        return {}
    return (
        {
            "uri": uri,
            "stamp": listing.file_fingerprint(file_info),
            "size_bytes": file_info.size,
        }
        if file_info.is_file
        else {}
    )


@contextmanager
def _parquet_file(uri: str) -> Iterator[pq.ParquetFile]:
    filesystem, path = folders.arrow_location(uri)
    try:
        file = filesystem.open_input_file(path)
    except FileNotFoundError:
        raise
    except OSError as error:
        raise StoreError(str(error)) from error
    with file:
        yield pq.ParquetFile(_StoredBytes(file))


@contextmanager
def _capture_file_error(finding: dict) -> Iterator[None]:
    """Catch errors caused by a missing or corrupt file and record the rejection reason in ``finding["refusal"]``."""
    try:
        yield
    except FileNotFoundError:
        finding["refusal"] = "not_found"
    except (OSError, ValueError, pa.ArrowNotImplementedError) as error:
        finding |= {"refusal": "damaged", "detail": " ".join(str(error).split())}


def _column_types(file: pq.ParquetFile) -> dict[str, str]:
    return {
        leaf.path: (
            "STRING" if leaf.logical_type.type == "STRING" else leaf.physical_type
        )
        for leaf in file.schema
    }


def _row_groups(file: pq.ParquetFile, share: dict) -> range:
    return range(
        share["share"], file.num_row_groups, share["size_bytes"] // SHARE_BYTES + 1
    )


def _rows(file: pq.ParquetFile, share: dict) -> Iterator[pa.RecordBatch]:
    for index in _row_groups(file, share):
        row_group = file.metadata.row_group(index)
        rows_per_batch = (
            row_group.num_rows * _BYTES_AT_ONCE // (row_group.total_byte_size + 1)
        )
        yield from file.iter_batches(
            min(rows_per_batch + 1, _ROWS_AT_ONCE), [index], use_threads=False
        )


def _get_origins(
    rows: pa.RecordBatch, column_types: dict[str, str], path: str
) -> pa.Array:
    source_files = (
        rows["source_file"]
        if column_types.get("source_file") == "STRING"
        else pa.nulls(len(rows))
    )
    return source_files.cast(pa.string()).fill_null(path)


def _is_spark_compatible(
    file: pq.ParquetFile, share: dict, column_types: dict[str, str]
) -> bool:
    """Return whether Spark's native reader would produce the same rows as PyArrow."""
    filesystem, path = folders.arrow_location(share["uri"])
    if _SPARK_UNSUPPORTED_PATH.search(path):
        return False
    if filesystem.type_name == "local":
        # The JVM may fail to decode a local file name, and it trusts a stale checksum file left by an overwrite.
        parent, _, name = path.rpartition("/")
        if not path.isascii() or len(name) > 250:
            return False
        file_info, checksum_info = filesystem.get_file_info(
            [path, f"{parent}/.{name}.crc"]
        )
        if checksum_info.is_file and checksum_info.mtime_ns < file_info.mtime_ns:
            return False
    row_groups = map(file.metadata.row_group, _row_groups(file, share))
    codecs = {
        group.column(index).compression
        for group in row_groups
        for index in range(group.num_columns)
    }
    # Spark resolves column names case-insensitively.
    matching_columns = [
        name
        for name in column_types
        if name.lower().partition(".")[0] == "source_file"
        or name.lower() in _REQUIRED_COLUMN_TYPES
    ]
    expected_count = len(_REQUIRED_COLUMN_TYPES) + (
        column_types.get("source_file") == "STRING"
    )
    return codecs <= _SPARK_CODECS and len(matching_columns) == expected_count


def validate_split(share: dict, with_origins: bool) -> dict:
    """Read a split in full, unless it was already rejected, and return its metadata with the validation results."""
    result = share | {"tile_rows": 0, "unreadable_rows": 0}
    origins = set()
    if share["refusal"]:
        return result
    with _capture_file_error(result), _parquet_file(share["uri"]) as file:
        column_types = _column_types(file)
        if missing := [
            name
            for name, allowed in _REQUIRED_COLUMN_TYPES.items()
            if column_types.get(name) not in allowed
        ]:
            result |= {
                "refusal": "missing_column",
                "detail": f"no column {', '.join(missing)}",
            }
        # Read all columns even if a required one is missing, since corruption anywhere takes precedence.
        for rows in (rows for rows in _rows(file, share) if not missing):
            encoded = (
                rows["geometry"]
                .cast(pa.binary())
                .dictionary_encode(null_encoding="encode")
            )
            states = wkb.GeometryBatch(encoded.dictionary).state[
                encoded.indices.to_numpy()
            ]
            result["tile_rows"] += len(rows)
            result["unreadable_rows"] += np.count_nonzero(states == wkb.UNREADABLE)
            if with_origins:
                origins.update(
                    _get_origins(rows, column_types, share["source_file"])
                    .unique()
                    .to_pylist()
                )
        result |= {
            "suits_spark": _is_spark_compatible(file, share, column_types),
            "origins": list(origins),
        }
    return result


def count_rows(uri: str) -> dict:
    """Read any Parquet file in full and return its ``row_count``, or its rejection reason as ``refusal``."""
    result = {}
    with _capture_file_error(result), _parquet_file(uri) as file:
        result["row_count"] = sum(map(len, _rows(file, {"share": 0, "size_bytes": 0})))
    return result


def read_columns(uri: str, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Read a small Parquet file with an explicit schema, filling missing columns with nulls as Spark does."""
    filesystem, path = folders.arrow_location(uri)
    with filesystem.open_input_file(path) as input_file:
        file = pq.ParquetFile(pa.BufferReader(input_file.read_buffer()))
    # Keep batches small: a row may hold a long list that takes almost no space on disk.
    for rows in file.iter_batches(_LIST_BATCH_SIZE, use_threads=False):
        names = rows.schema.names
        columns = [
            rows[f.name] if f.name in names else pa.nulls(len(rows), f.type)
            for f in schema
        ]
        yield pa.RecordBatch.from_arrays(columns, schema=schema)


def read_split(share: dict, feature_schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Yield the features of a validated split, with their ``source_file`` and ``origin``."""
    with _parquet_file(share["uri"]) as file:
        column_types = _column_types(file)
        path = share["source_file"]
        for rows in _rows(file, share):
            tiles = conform(rows, feature_schema).add_column(
                0, "source_file", pa.repeat(path, len(rows))
            )
            yield tiles.append_column("origin", _get_origins(rows, column_types, path))
