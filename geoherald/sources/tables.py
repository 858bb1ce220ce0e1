"""Declared schemas of the input tables, and batch and streaming readers for them.

An explicit schema lets Spark read float and double bounding boxes together, and Parquet's GEOMETRY type
as binary. It would also read a missing column as nulls, so the readers validate the file footers first.
"""

import re
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, explode, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from geoherald.functions import paths as path_functions
from geoherald.functions.boxes import BOX_TYPE
from geoherald.sources import folders, listing

Schema = dict[str, str]

FEATURE_SCHEMA: Schema = {
    "pk_and_model": "string",
    "geometry": "binary",
    "geometry_bbox": BOX_TYPE,
}

SCHEMAS: dict[str, Schema] = {
    "tiles": FEATURE_SCHEMA | {"source_file": "string", "landed_at": "timestamp_ntz"},
    "pending_tiles": FEATURE_SCHEMA | {"source_file": "string", "uploader": "string"},
    "subscriptions": FEATURE_SCHEMA,
    "territories": FEATURE_SCHEMA,
    "subscription_changes": {
        "change_id": "bigint",
        "change_type": "string",
        **FEATURE_SCHEMA,
        "changed_at": "timestamp_ntz",
    },
    "city_boundaries": {"id": "string", "city_name": "string", "geometry": "binary"},
    "uploads": {
        "upload_id": "bigint",
        "object_path": "string",
        "size_bytes": "bigint",
        "etag": "string",
        "uploader": "string",
        "uploaded_at": "timestamp_ntz",
    },
    "queue_messages": {
        "receipt_handle": "string",
        "message_id": "string",
        "batch_id": "bigint",
        "batch_pos": "int",
        "body": "string",
        "attributes": "struct<sent_timestamp:string>",
        "event_source_arn": "string",
        "received_at": "timestamp_ntz",
    },
    "notices": {"message_id": "string", "body": "string", "sent_at": "timestamp_ntz"},
    "invocations": {
        "run_id": "bigint",
        "function_name": "string",
        "started_at": "timestamp_ntz",
        "memory_limit_mb": "int",
        "cold_start": "boolean",
        "message_count": "int",
        "input_bytes": "bigint",
        "duration_ms": "double",
        "failed": "boolean",
        "out_of_memory": "boolean",
    },
}

_MAX_DRIVER_FOOTER_READS = 64
_BACKLOG_BYTES_PER_CORE = 256 << 20
_HIDDEN_PATH_PATTERN = re.compile(r"(^|/)(\.|_[^/=]*(/|$))")


class MissingColumnError(ValueError):
    """An input is missing a required column."""


class HiddenFileError(ValueError):
    """An input contains a file that Spark would skip because of its name."""


def to_ddl(schema: Schema) -> str:
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


def require_columns(rows: DataFrame, *names: str) -> None:
    missing = [name for name in names if name not in rows.columns]
    if missing:
        raise MissingColumnError(
            f"Missing column {', '.join(missing)}; the input has {', '.join(rows.columns)}"
        )


def missing_columns(file_schema: pa.Schema, schema: Schema) -> list[str]:
    """Return the declared columns and struct fields that are missing from a file's schema."""
    missing = []
    for name, data_type in schema.items():
        if name not in file_schema.names:
            missing.append(name)
        else:
            actual_fields = [field.name for field in file_schema.field(name).flatten()]
            expected_fields = [
                f"{name}.{field}" for field in re.findall(r"(\w+):", data_type)
            ]
            missing += [
                field for field in expected_fields if field not in actual_fields
            ]
    return missing


def conform(rows: pa.RecordBatch, schema: pa.Schema) -> pa.RecordBatch:
    """Select columns and struct fields by name, and cast them to the declared types."""

    def cast_column(values: pa.Array, target_type: pa.DataType) -> pa.Array:
        if not pa.types.is_struct(target_type):
            return values.cast(target_type)
        fields = [values.field(field.name).cast(field.type) for field in target_type]
        return pa.StructArray.from_arrays(
            fields, fields=list(target_type), mask=values.is_null()
        )

    return pa.record_batch(
        [cast_column(rows[field.name], field.type) for field in schema], schema=schema
    )


def _find_file_errors(files: Iterable[dict], schema: Schema) -> Iterator[str]:
    """Yield an error message for each data file that Spark would skip or that is missing a non-partition column."""
    for file in (
        file
        for file in files
        if not listing.METADATA_PATH_PATTERN.search(file["relative_path"])
    ):
        filesystem, path = folders.arrow_location(file["uri"])
        data_schema = {
            name: data_type
            for name, data_type in schema.items()
            if f"/{name}=" not in path
        }
        if _HIDDEN_PATH_PATTERN.search(file["relative_path"]):
            yield f"Hidden file {path}; rename it, or give its own path"
        elif missing := missing_columns(
            pq.read_schema(path, filesystem=filesystem), data_schema
        ):
            yield f"Missing column {', '.join(missing)} in {path}"


def _check_files(
    spark: SparkSession, paths: Sequence[str], schema: Schema, in_tasks: bool
) -> None:
    def validate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                [
                    pa.array(
                        list(_find_file_errors(batch.to_pylist(), schema)), pa.string()
                    )
                ],
                ["fault"],
            )

    if in_tasks:
        files = listing.list_files(spark, paths).repartition(
            spark.sparkContext.defaultParallelism, "uri"
        )
        error = (
            files.mapInArrow(validate_partition, "fault string")
            .agg(F.min("fault"))
            .first()[0]
        )
    else:
        error = next(
            _find_file_errors(
                (
                    f
                    for path in paths
                    for f in listing.walk(folders.qualify_path(spark, path))
                ),
                schema,
            ),
            None,
        )
    if error:
        raise (HiddenFileError if error.startswith("Hidden") else MissingColumnError)(
            error
        )


def read_parquet(
    spark: SparkSession, paths: Sequence[str], schema: Schema, *added: Column
) -> DataFrame:
    """Read files, or directories recursively, as one table. Paths are not globbed, and one listed twice is read twice.

    Spark skips names that start with ``_`` or ``.``, so such files raise an error unless they are writer metadata.
    The ``added`` columns may reference ``_metadata``.
    """
    if not paths:
        return folders.empty_table(spark, to_ddl(schema)).select("*", *added)
    if hidden_path := next(
        (path for path in paths if _is_hidden_file(spark, path)), None
    ):
        raise HiddenFileError(f"Hidden file {hidden_path}; rename it")
    child_names = (
        folders.children(spark, paths[0]) if folders.is_folder(spark, paths[0]) else []
    )
    is_partitioned = any(
        name.startswith(f"{column}=") for name in child_names for column in schema
    )
    reader = spark.read.schema(to_ddl(schema)).option(
        "recursiveFileLookup", not is_partitioned
    )

    def read_paths_with_count(count: int) -> DataFrame:
        """Read the paths listed ``count`` times, replicating their rows because a recursive reader deduplicates paths."""
        df = reader.parquet(
            *(
                folders.literal(path)
                for path in path_counts
                if path_counts[path] == count
            )
        )
        df = df.select("*", *added) if added else df
        return (
            df
            if count == 1
            else df.withColumn("_copy", explode(lit([0] * count))).drop("_copy")
        )

    path_counts = Counter(paths)
    combined_df = reduce(
        DataFrame.union, map(read_paths_with_count, sorted(set(path_counts.values())))
    )
    _check_files(
        spark,
        list(path_counts),
        schema,
        in_tasks=len(combined_df._jdf.inputFiles()) > _MAX_DRIVER_FOOTER_READS,
    )
    return combined_df


def _is_hidden_file(spark: SparkSession, path: str) -> bool:
    return bool(
        _HIDDEN_PATH_PATTERN.match(path.rpartition("/")[2])
    ) and not folders.is_folder(spark, path)


def _read_hidden_tile_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(to_ddl(FEATURE_SCHEMA)))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for uri in (uri for batch in batches for uri in batch["uri"].to_pylist()):
            filesystem, path = folders.arrow_location(uri)
            for rows in pq.ParquetFile(path, filesystem=filesystem).iter_batches(
                columns=arrow_schema.names
            ):
                yield conform(rows, arrow_schema).append_column(
                    "source_file", pa.repeat(uri, len(rows))
                )

    _check_files(
        spark, paths, FEATURE_SCHEMA, in_tasks=len(paths) > _MAX_DRIVER_FOOTER_READS
    )
    return listing.list_files(spark, paths).mapInArrow(
        read_partition, f"{to_ddl(FEATURE_SCHEMA)}, source_file string"
    )


def read_tile_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read features with their ``source_file``. Like :func:`read_parquet`, but accepts explicitly listed hidden files."""
    hidden_paths = {path for path in paths if _is_hidden_file(spark, path)}
    visible_paths = [path for path in paths if path not in hidden_paths]
    source_file_col = (
        path_functions.from_file_uri("_metadata.file_path")
        if visible_paths
        else lit(None).cast("string")
    )
    df = read_parquet(
        spark, visible_paths, FEATURE_SCHEMA, source_file_col.alias("source_file")
    )
    return (
        df.union(
            _read_hidden_tile_files(
                spark, [path for path in paths if path in hidden_paths]
            )
        )
        if hidden_paths
        else df
    )


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the file or directory ``<data_dir>/<name>.parquet``."""
    return read_parquet(spark, [table_path(data_dir, name)], SCHEMAS[name])


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def stream_parquet(
    spark: SparkSession, path: str, schema: Schema, files_per_batch: int | None = None
) -> DataFrame:
    """Read the Parquet files that arrive in a directory, or a single file, as a stream."""
    # By default Spark skips files a week older than the newest, but late-arriving files must be processed.
    reader = spark.readStream.schema(to_ddl(schema)).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option(
            "maxBytesPerTrigger",
            spark.sparkContext.defaultParallelism * _BACKLOG_BYTES_PER_CORE,
        )
    if folders.is_folder(spark, path):
        return reader.option("recursiveFileLookup", True).parquet(folders.literal(path))
    # The file source requires a directory or a glob, so wrap a single file name in a glob that matches only it.
    parent, _, name = folders.literal(path).rpartition("/")
    return reader.parquet(f"{parent}/{{{name}}}")


def require_in_files(stream_df: DataFrame, schema: Schema) -> DataFrame:
    """Fail a file stream on rows from a file missing a ``schema`` column, which Spark would otherwise read as nulls."""

    def validate_file_schemas(uris: pa.Array) -> pa.Array:
        for error in _find_file_errors(
            (
                {"uri": unquote(uri), "relative_path": ""}
                for uri in uris.unique().to_pylist()
            ),
            schema,
        ):
            raise MissingColumnError(error)
        return pa.repeat(True, len(uris))

    return stream_df.where(
        arrow_udf(validate_file_schemas, "boolean").asNondeterministic()(
            "_metadata.file_path"
        )
    )


def stream_queue(
    spark: SparkSession, path: str, max_messages: int, messages_per_file: int = 1
) -> DataFrame:
    """Stream queue deliveries in micro-batches of at most ``max_messages``, or a single file if that is larger.

    ``messages_per_file`` is the maximum number of messages that the producer writes to one file.
    """
    return stream_parquet(
        spark,
        path,
        SCHEMAS["queue_messages"],
        max(1, max_messages // messages_per_file),
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return stream_parquet(spark, table_path(data_dir, name), SCHEMAS[name])
