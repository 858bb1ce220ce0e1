"""Fetch tiles by source file, and report which files are missing or invalid."""

import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial, reduce
from typing import Protocol

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, concat, expr, lit, substr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from geoherald.deployment import Deployment
from geoherald.functions import geometry
from geoherald.functions.paths import from_file_uri
from geoherald.operators.skew import look_up, is_broadcastable
from geoherald.session import (
    materialize,
    scan_parquet,
    shuffle_partitions,
    repartition_if_small,
    collect_aggregates,
)
from geoherald.sources import folders, tile_checks
from geoherald.sources.parquet_files import (
    MANY_FILES,
    SMALL_FILE_BYTES,
    coalesce_batches,
)
from geoherald.sources.tables import FEATURE_SCHEMA, to_ddl

_MAX_FILTER_PATHS = 200
# The driver holds a scan's entire file list in memory.
_MOST_FILES_IN_A_SCAN = 100_000
# Predicate pushdown on the path skips whole row groups and pages, so keep them small.
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.row.count.limit": "20000",
    "parquet.page.row.count.limit": "1000",
}
_TILE_SCHEMA = f"source_file string, {to_ddl(FEATURE_SCHEMA)}, origin string"
_FILE_METADATA_SCHEMA = "uri string, stamp string, size_bytes bigint"
_VALIDATION_SCHEMA = (
    f"source_file string, {_FILE_METADATA_SCHEMA}, refusal string, detail string, tile_rows bigint, unreadable_rows bigint,"
    " suits_spark boolean, origins array<string>"
)
# Paths that Spark reports back unchanged.
_PLAIN_PATH = re.compile(r"/|(?!file:)[a-z0-9]+://")


class FileChangedError(RuntimeError):
    """A file was overwritten or deleted after validation, so the data read from it can't be trusted."""


@dataclass(frozen=True)
class FetchResult:
    """Materialized validation results, one row per file in ``files``, with access to the files' tiles.

    Each row has ``source_file``, ``tile_rows`` and the first applicable ``state`` of 'not_found',
    'replaced', 'damaged', 'missing_column', 'bad_geometry', 'empty' and 'ok'. All but the last two
    also have an ``error`` and a ``fault``: 'missing' for the first two, otherwise 'unreadable'.

    Given a subset of these rows, ``tiles_of`` returns their tiles, and ``first_changed`` returns the
    path of a file that has changed since validation, if any.
    """

    files: DataFrame
    tiles_of: Callable[[DataFrame], DataFrame]
    first_changed: Callable[[DataFrame], str | None] = lambda files: None

    @property
    def usable_files(self) -> DataFrame:
        return self.files.where("fault IS NULL")

    @property
    def readable_files(self) -> DataFrame:
        """The files whose rows could all be read, though some geometries may be malformed."""
        return self.files.where("state IN ('bad_geometry', 'empty', 'ok')")

    @property
    def tiles(self) -> DataFrame:
        return self.tiles_of(self.readable_files)

    @contextmanager
    def unchanged(self, files: DataFrame) -> Iterator[None]:
        """Raise :class:`FileChangedError` on exit if any of the files has changed, even if the block raised."""
        try:
            yield
        finally:
            if path := self.first_changed(files):
                raise FileChangedError(path)


class TileStore(Protocol):
    def fetch(self, paths: DataFrame) -> FetchResult:
        """Look up the files in the ``source_file`` column, which may contain duplicates."""


def _aggregate_validation_results(
    results_df: DataFrame, **extra_aggs: str
) -> DataFrame:
    """Aggregate partial validation results into one row per file, including the ``extra_aggs`` expressions."""
    files = results_df.groupBy("source_file").agg(
        expr("coalesce(sum(tile_rows), 0) AS tile_rows"),
        expr("sum(unreadable_rows) AS unreadable_rows"),
        expr("min(refusal) AS refusal"),
        expr("min_by(detail, refusal) AS detail"),
        *(expr(agg_expr).alias(name) for name, agg_expr in extra_aggs.items()),
    )
    return materialize(
        files.selectExpr(
            "source_file",
            "tile_rows",
            "coalesce(refusal, if(unreadable_rows > 0, 'bad_geometry', if(tile_rows = 0, 'empty', 'ok'))) AS state",
            "CASE WHEN state IN ('not_found', 'replaced') THEN 'missing'"
            " WHEN state NOT IN ('empty', 'ok') THEN 'unreadable' END AS fault",
            "CASE WHEN state = 'not_found' THEN concat('MissingFile: ', source_file)"
            " WHEN state = 'replaced' THEN concat('ReplacedFile: ', source_file, ' was overwritten before its turn')"
            " WHEN refusal IS NOT NULL THEN concat('UnreadableFile: ', source_file, ': ', detail)"
            " WHEN unreadable_rows > 0 THEN concat('UnreadableGeometry: ', unreadable_rows, ' rows of ', source_file)"
            " END AS error",
            *extra_aggs,
        )
    )


def _collect_filter_paths(paths: DataFrame) -> list[str] | None:
    """Collect the paths for a pushdown filter that skips other files' row groups, or return None if there are too many."""
    filter_paths = [
        path for (path,) in paths.select("source_file").take(_MAX_FILTER_PATHS + 1)
    ]
    return filter_paths if len(filter_paths) <= _MAX_FILTER_PATHS else None


def _filter_tiles_by_files(tiles: DataFrame, files: DataFrame) -> DataFrame:
    """Filter tiles to the materialized ``files``. If that needs a shuffle, materialize the result so it runs only once."""
    if (filter_paths := _collect_filter_paths(files)) is not None:
        return tiles.where(tiles.source_file.isin(filter_paths))
    paths = files.select("source_file")
    min_path, max_path = collect_aggregates(
        paths, F.min("source_file"), F.max("source_file")
    )
    filtered_df = look_up(
        tiles.where(tiles.source_file.between(min_path, max_path)),
        paths,
        "source_file",
        "left_semi",
    )
    return filtered_df if is_broadcastable(paths) else materialize(filtered_df)


@dataclass(frozen=True)
class TileTable:
    """Tile store backed by one table, with the upload log determining which files exist. Both are scanned once."""

    uploads: DataFrame
    tiles: DataFrame

    def fetch(self, paths: DataFrame) -> FetchResult:
        requested_df, filter_paths = paths.select(
            "source_file"
        ).distinct(), _collect_filter_paths(paths)
        if use_join := filter_paths is None:
            requested_df = materialize(requested_df)

        def filter_to_requested(rows: DataFrame) -> DataFrame:
            if use_join:
                return look_up(rows, requested_df, "source_file", "left_semi")
            return rows.where(rows.source_file.isin(filter_paths))

        tiles = filter_to_requested(self.tiles.select("source_file", *FEATURE_SCHEMA))
        tiles = repartition_if_small(tiles) if use_join else tiles
        tiles = materialize(
            tiles.withColumn(
                "is_bad", geometry.describe("geometry").state == "unreadable"
            )
        )
        uploaded_df = filter_to_requested(
            self.uploads.selectExpr("object_path AS source_file", "true AS is_uploaded")
        ).distinct()
        file_results_df = requested_df.join(
            uploaded_df, "source_file", "left"
        ).selectExpr(
            "source_file",
            "if(is_uploaded, NULL, 'not_found') AS refusal",
            "'' AS detail",
        )
        row_results_df = tiles.selectExpr(
            "source_file", "1 AS tile_rows", "int(is_bad) AS unreadable_rows"
        )
        results_df = row_results_df.unionByName(
            file_results_df, allowMissingColumns=True
        )
        return FetchResult(
            _aggregate_validation_results(results_df),
            partial(_filter_tiles_by_files, tiles.drop("is_bad")),
        )


@dataclass(frozen=True)
class TrustedTiles:
    """Table-backed tile store without validation or row counts: every file is 'ok', and malformed geometries never match."""

    tiles: DataFrame

    def sorted_by_file(self) -> "TrustedTiles":
        """Materialize the tiles sorted by source file, so that fetching adjacent paths skips nearly all other rows.

        Worthwhile when there are many fetches, as in crash recovery. Sorting within partitions avoids a shuffle.
        """
        sorted_df = self.tiles.select(
            "source_file", *FEATURE_SCHEMA
        ).sortWithinPartitions("source_file")
        return TrustedTiles(
            materialize(
                sorted_df, options=folders.PARQUET_OPTIONS | _SMALL_ROW_GROUP_OPTIONS
            )
        )

    def fetch(self, paths: DataFrame) -> FetchResult:
        status_exprs = (
            "bigint(NULL) AS tile_rows",
            "'ok' AS state",
            "string(NULL) AS fault",
            "string(NULL) AS error",
        )
        files = materialize(paths.selectExpr("source_file", *status_exprs).distinct())
        return FetchResult(
            files,
            partial(
                _filter_tiles_by_files,
                self.tiles.select("source_file", *FEATURE_SCHEMA),
            ),
        )


def _repartition_for_tasks(rows: DataFrame, *partition_cols: str) -> DataFrame:
    """Repartition with an explicit count: each row is expensive to process, so parallelism mustn't depend on data size."""
    spark = rows.sparkSession
    return rows.repartition(
        min(shuffle_partitions(spark), spark.sparkContext.defaultParallelism),
        *partition_cols,
    )


def _plan_splits(files: DataFrame) -> DataFrame:
    last_split_expr = f"coalesce(size_bytes, 0) DIV {tile_checks.SHARE_BYTES}"
    return _repartition_for_tasks(
        files.selectExpr("*", f"explode(sequence(0, {last_split_expr})) AS share"),
        "source_file",
        "share",
    )


@dataclass(frozen=True)
class TileFiles:
    """Tile store backed by individual Parquet files. Paths in the deployment's bucket resolve under its root.

    Executors validate the files and return only the results, so a corrupt file is reported without failing the
    others. Spark's native reader then scans the valid files in place, with predicate pushdown.
    PyArrow tasks read the files it can't, such as hidden ones, or all files if there are too many to list.
    Large numbers of small files are compacted into one intermediate table, so that a join doesn't keep reopening them.

    If a path comes with the fingerprint (``stamp``) from its listing, a file overwritten since then is 'replaced'.
    ``with_origin`` adds an ``origin`` column to the tiles, and each file's distinct ``origins``. The origin is the
    row's own ``source_file`` if it has one, as in repacked files, and otherwise the path of its file.
    """

    deployment: Deployment
    with_origin: bool = False

    def fetch(self, paths: DataFrame) -> FetchResult:
        schema = to_arrow_schema(StructType.fromDDL(_VALIDATION_SCHEMA))
        with_origin = self.with_origin

        def validate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                results = [
                    tile_checks.validate_split(split, with_origin)
                    for split in batch.to_pylist()
                ]
                yield pa.RecordBatch.from_pylist(results, schema)

        requested_df = paths.selectExpr(
            "source_file",
            f"{'stamp' if 'stamp' in paths.columns else 'string(NULL)'} AS listed",
        )
        files = _repartition_for_tasks(requested_df, "source_file").dropDuplicates(
            ["source_file"]
        )
        rejection_expr = "CASE WHEN found.uri IS NULL THEN 'not_found' WHEN found.stamp != listed THEN 'replaced' END"
        files = self._find(files).selectExpr(
            "source_file", "found.*", f"{rejection_expr} AS refusal"
        )
        results_df = _aggregate_validation_results(
            _plan_splits(files).mapInArrow(validate_partition, _VALIDATION_SCHEMA),
            **{name: f"max({name})" for name in ("uri", "stamp", "size_bytes")},
            suits_spark="every(suits_spark)",
            origins="sort_array(array_distinct(flatten(collect_list(origins))))",
        )
        return FetchResult(results_df, self._tiles_of, self._first_changed)

    def _find(self, files: DataFrame) -> DataFrame:
        bucket = self.deployment.bucket
        root = folders.qualify_path(files.sparkSession, self.deployment.root)
        metadata_type = pa.struct(
            to_arrow_schema(StructType.fromDDL(_FILE_METADATA_SCHEMA))
        )

        def get_metadata(paths: pa.Array) -> pa.Array:
            return pa.array(
                [tile_checks.find(path, bucket, root) for path in paths.to_pylist()],
                metadata_type,
            )

        return files.withColumn(
            "found",
            arrow_udf(
                get_metadata, f"struct<{_FILE_METADATA_SCHEMA}>"
            ).asNondeterministic()("source_file"),
        )

    def _first_changed(self, files: DataFrame) -> str | None:
        validated_df = _repartition_for_tasks(
            files.where("fault IS DISTINCT FROM 'missing'").select(
                "source_file", "stamp"
            ),
            "source_file",
        )
        return (
            self._find(validated_df)
            .where("found.stamp IS DISTINCT FROM stamp")
            .agg(F.min("source_file"))
            .first()[0]
        )

    def _tiles_of(self, files: DataFrame) -> DataFrame:
        spark = files.sparkSession
        files = files.where("tile_rows > 0")
        is_small = F.col("size_bytes") <= SMALL_FILE_BYTES
        compacted_dfs = []
        file_rows = files.select("source_file", "uri", "suits_spark").take(
            MANY_FILES + 1
        )
        if len(file_rows) > MANY_FILES:
            if files.where(is_small).count() > MANY_FILES:
                small_file_tiles = _read_in_tasks(files.where(is_small))
                compacted_dfs = [
                    materialize(small_file_tiles, options=folders.PARQUET_OPTIONS)
                ]
                files = files.where(~is_small)
            file_rows = files.select("source_file", "uri", "suits_spark").take(
                _MOST_FILES_IN_A_SCAN + 1
            )
        if len(file_rows) > _MOST_FILES_IN_A_SCAN:
            tile_dfs = [_read_in_tasks(files)]
        else:
            bucket_uris = [
                uri
                for path, uri, is_compatible in file_rows
                if is_compatible and path != uri
            ]
            direct_uris = [
                uri
                for path, uri, is_compatible in file_rows
                if is_compatible and path == uri and _PLAIN_PATH.match(uri)
            ]
            root = (
                folders.qualify_path(spark, self.deployment.root)
                .removeprefix("file:")
                .rstrip("/")
            )
            path_col = from_file_uri("_metadata.file_path")
            s3_path_col = concat(
                lit(f"s3://{self.deployment.bucket}"),
                substr(path_col, lit(len(root) + 1)),
            )
            tile_dfs = [
                self._scan(spark, uris, col)
                for uris, col in ((bucket_uris, s3_path_col), (direct_uris, path_col))
                if uris
            ]
            if len(bucket_uris) + len(direct_uris) < len(file_rows):
                has_supported_path = (files.source_file != files.uri) | files.uri.rlike(
                    f"^(?:{_PLAIN_PATH.pattern})"
                )
                tile_dfs.append(
                    _read_in_tasks(
                        files.where(~(files.suits_spark & has_supported_path))
                    )
                )
        tiles = reduce(
            DataFrame.union,
            compacted_dfs + tile_dfs or [folders.empty_table(spark, _TILE_SCHEMA)],
        )
        return tiles if self.with_origin else tiles.drop("origin")

    @staticmethod
    def _scan(spark: SparkSession, uris: list[str], source_file: Column) -> DataFrame:
        uris = [f"file:{uri}" if uri.startswith("/") else uri for uri in uris]
        df = scan_parquet(spark, uris, f"{to_ddl(FEATURE_SCHEMA)}, source_file string")
        origin_col = coalesce("source_file", source_file)
        return df.select(
            source_file.alias("source_file"),
            *FEATURE_SCHEMA,
            origin_col.alias("origin"),
        )


def _read_in_tasks(files: DataFrame) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(to_ddl(FEATURE_SCHEMA)))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splits = (split for batch in batches for split in batch.to_pylist())
        return coalesce_batches(
            rows
            for split in splits
            for rows in tile_checks.read_split(split, arrow_schema)
        )

    return _plan_splits(files.select("source_file", "uri", "size_bytes")).mapInArrow(
        read_partition, _TILE_SCHEMA
    )
