"""Streaming jobs that consume tile rows. None sets a watermark, because late-arriving rows must not be dropped."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnull
from pyspark.sql.streaming import StreamingQuery

from geoherald.deployment import Deployment
from geoherald.functions import paths, times
from geoherald.operators import matching, subscription_changes
from geoherald.session import materialize
from geoherald.sources import folders, tables
from geoherald.sources.logs import AppendLog, MergedTable
from geoherald.streaming.runner import Pace, TableReader, start

_PAIR_SCHEMA = {"aoi_key": "string", "tile_key": "string"}


def landed_tiles(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream rows from tile files as they land. ``source_file`` and ``landed_at`` default to the file's metadata.

    These jobs send no notifications, so a file that is missing a feature column fails the stream.
    """
    tiles = tables.stream_parquet(
        spark, folder, tables.SCHEMAS["tiles"], files_per_batch
    )
    return tables.require_in_files(tiles, tables.FEATURE_SCHEMA).withColumns(
        {
            "source_file": coalesce(
                "source_file", paths.from_file_uri("_metadata.file_path")
            ),
            "landed_at": coalesce(
                "landed_at", times.as_utc("_metadata.file_modification_time")
            ),
        }
    )


def versioned_matches(spark: SparkSession, deployment: Deployment) -> AppendLog:
    schema = _PAIR_SCHEMA | {"source_file": "string", "change_id": "bigint"}
    return AppendLog(spark, deployment.path("versioned_matches"), schema)


def compare_as_of_landing(
    tiles: DataFrame,
    deployment: Deployment,
    read_subscriptions: TableReader,
    read_changes: TableReader,
    config: Pace = Pace(),
) -> StreamingQuery:
    """Match each tile against the AOIs active as of its landing time and append to :func:`versioned_matches`."""

    def process_batch(batch_df: DataFrame, batch_key: str) -> None:
        history = subscription_changes.subscription_history(
            read_subscriptions(), read_changes()
        )
        min_landed_at, max_landed_at = (
            batch_df.select(agg_func("landed_at")).scalar()
            for agg_func in (F.min, F.max)
        )
        has_started = isnull("valid_from") | (col("valid_from") <= max_landed_at)
        has_not_ended = isnull("valid_to") | (col("valid_to") > min_landed_at)
        matches = subscription_changes.match_as_of_landing(
            materialize(history.filter(has_started & has_not_ended)), batch_df
        )
        versioned_matches(tiles.sparkSession, deployment).append(batch_key, matches)

    return start(tiles, deployment, "versioned", process_batch, config)


class FirstMatches:
    """Deduplicates matches so that each tile is reported to each subscriber only once.

    Two streaming queries are chained through a persisted log of match pairs: :meth:`match` appends to it,
    and :meth:`announce` emits the pairs that are not yet in its state store. The cost of a batch is
    therefore independent of the size of the history.
    """

    def __init__(self, spark: SparkSession, deployment: Deployment):
        self._spark, self._deployment = spark, deployment
        self._feed = AppendLog(spark, deployment.path("match_feed"), _PAIR_SCHEMA)
        self._announced = AppendLog(
            spark, deployment.path("first_matches"), _PAIR_SCHEMA
        )

    def match(
        self, tiles: DataFrame, read_subscriptions: TableReader, config: Pace = Pace()
    ) -> StreamingQuery:
        def process_batch(batch_df: DataFrame, batch_key: str) -> None:
            keyed_dfs = (
                df.filter("pk_and_model IS NOT NULL")
                for df in (read_subscriptions(), batch_df)
            )
            self._feed.append(batch_key, matching.match_pairs(*keyed_dfs))

        return start(
            tiles.select(*tables.FEATURE_SCHEMA),
            self._deployment,
            "feed",
            process_batch,
            config,
        )

    def announce(self, config: Pace = Pace()) -> StreamingQuery:
        def process_batch(batch_df: DataFrame, batch_key: str) -> None:
            self._announced.append(batch_key, batch_df)

        folders.make_folder(self._spark, self._feed.path)
        pairs = tables.stream_parquet(self._spark, self._feed.path, _PAIR_SCHEMA)
        return start(
            pairs.dropDuplicates(), self._deployment, "first", process_batch, config
        )

    def read(self) -> DataFrame:
        return self._announced.read()


class DailyDigests:
    """Aggregates each subscriber's new tiles by day. Stores one row per tile, so a late file adds only its own rows."""

    _SCHEMA = _PAIR_SCHEMA | {
        "landed_date": "date",
        "pair_count": "bigint",
        "last_landed_at": "timestamp_ntz",
    }
    _TOTALS = ("sum(pair_count) AS pair_count", "max(last_landed_at) AS last_landed_at")

    def __init__(self, spark: SparkSession, deployment: Deployment):
        self._deployment = deployment
        self._table = MergedTable(
            spark, deployment.path("digests"), self._SCHEMA, self._per_tile
        )

    def _per_tile(self, df: DataFrame) -> DataFrame:
        return df.groupBy("aoi_key", "landed_date", "tile_key").agg(
            *map(expr, self._TOTALS)
        )

    def follow(
        self, tiles: DataFrame, read_subscriptions: TableReader, config: Pace = Pace()
    ) -> StreamingQuery:
        def process_batch(batch_df: DataFrame, batch_key: str) -> None:
            pairs = matching.match_pairs(read_subscriptions(), batch_df, "landed_at")
            updates = pairs.selectExpr(
                "*",
                "date(landed_at) AS landed_date",
                "1 AS pair_count",
                "landed_at AS last_landed_at",
            )
            self._table.merge(batch_key, updates)

        return start(
            tiles.select(*tables.FEATURE_SCHEMA, "landed_at"),
            self._deployment,
            "digests",
            process_batch,
            config,
        )

    def read(self) -> DataFrame:
        tile_keys_expr = "sort_array(collect_list(tile_key)) AS tile_keys"
        digests = (
            self._table.read()
            .groupBy("aoi_key", "landed_date")
            .agg(*map(expr, (*self._TOTALS, tile_keys_expr)))
        )
        return digests.select(
            "aoi_key", "landed_date", "pair_count", "tile_keys", "last_landed_at"
        )
