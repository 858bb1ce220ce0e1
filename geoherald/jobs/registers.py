"""Persistent tables that are updated incrementally by loads.

Loads may arrive late, more than once or out of order: each table stores enough state to make merges
idempotent and order-independent. ``merge`` applies a named load and ``read`` returns the current table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from geoherald.operators import events, features, matching, subscription_changes
from geoherald.sources import folders, tables
from geoherald.sources.logs import MergedTable

_LANDINGS_SCHEMA = {
    "source_file": "string",
    "first_landed_at": "timestamp_ntz",
    "last_landed_at": "timestamp_ntz",
}
_LANDING_EXPRS = ("*", "landed_at AS first_landed_at", "landed_at AS last_landed_at")


class SubscriptionRegistry:
    """Subscriptions with changes applied. Deletes are kept as tombstones, so a late, older upsert can't undo one."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._base = spark, f"{path}/base"
        schema = tables.SCHEMAS["subscription_changes"]
        self._changes = MergedTable(
            spark, f"{path}/changes", schema, subscription_changes.deciding_changes
        )

    def start_from(self, subscriptions: DataFrame) -> bool:
        return folders.write_once(
            subscriptions.select(*tables.FEATURE_SCHEMA), self._base
        )

    def merge(self, load_id: str, changes: DataFrame) -> bool:
        return self._changes.merge(load_id, changes)

    def read(self) -> DataFrame:
        base = tables.read_parquet(self._spark, [self._base], tables.FEATURE_SCHEMA)
        return subscription_changes.apply_changes(base, self._changes.read())


class MatchLedger:
    """Match history per area and tile: the number of source files and the first and last landing times."""

    _SCHEMA = {"aoi_key": "string", "tile_key": "string", **_LANDINGS_SCHEMA}

    def __init__(self, spark: SparkSession, path: str):
        self._table = MergedTable(spark, path, self._SCHEMA, self._per_file)

    @staticmethod
    def _per_file(df: DataFrame) -> DataFrame:
        return df.groupBy("aoi_key", "tile_key", "source_file").agg(
            F.min("first_landed_at").alias("first_landed_at"),
            F.max("last_landed_at").alias("last_landed_at"),
        )

    def merge(self, load_id: str, subscriptions: DataFrame, tiles: DataFrame) -> bool:
        keyed_dfs = (
            df.filter("pk_and_model IS NOT NULL") for df in (subscriptions, tiles)
        )
        pairs = matching.match_pairs(*keyed_dfs, "source_file", "landed_at")
        return self._table.merge(load_id, pairs.selectExpr(*_LANDING_EXPRS))

    def read(self) -> DataFrame:
        return (
            self._table.read()
            .groupBy("aoi_key", "tile_key")
            .agg(
                expr("count(*) AS file_count"),
                expr("min(first_landed_at) AS first_landed_at"),
                expr("max(last_landed_at) AS last_landed_at"),
                expr(
                    "max(struct(last_landed_at, source_file)).source_file AS last_source_file"
                ),
            )
        )


class TileCatalog:
    """The latest valid footprint of each tile. An invalid redelivery never overwrites a valid footprint."""

    _SCHEMA = {"pk_and_model": "string", "geometry": "binary", **_LANDINGS_SCHEMA}

    def __init__(self, spark: SparkSession, path: str):
        self._table = MergedTable(spark, path, self._SCHEMA, self._per_file)

    @staticmethod
    def _per_file(df: DataFrame) -> DataFrame:
        return df.groupBy("pk_and_model", "source_file").agg(
            expr("max(struct(last_landed_at, geometry)).geometry AS geometry"),
            expr("min(first_landed_at) AS first_landed_at"),
            expr("max(last_landed_at) AS last_landed_at"),
        )

    def merge(self, load_id: str, tiles: DataFrame) -> bool:
        valid_tiles = features.validate_features(
            tiles.filter("pk_and_model IS NOT NULL")
        ).filter("state = 'ok'")
        return self._table.merge(load_id, valid_tiles.selectExpr(*_LANDING_EXPRS))

    def read(self) -> DataFrame:
        return (
            self._table.read()
            .groupBy("pk_and_model")
            .agg(
                expr(
                    "max(struct(last_landed_at AS landed_at, source_file, geometry)) AS latest"
                ),
                expr("min(first_landed_at) AS first_landed_at"),
                expr("count(*) AS file_count"),
            )
            .select(
                "pk_and_model",
                "latest.geometry",
                "latest.source_file",
                "latest.landed_at",
                "first_landed_at",
                "file_count",
            )
        )


class ObjectInventory:
    """The current state of the object store, derived from its creation and removal events."""

    _ORDER = "struct<digits:int,sequencer:string,batch_id:bigint,batch_pos:int,record_pos:int>"
    _SCHEMA = {
        "object_path": "string",
        "order": _ORDER,
        "is_present": "boolean",
        "size_bytes": "bigint",
        "etag": "string",
    }

    def __init__(self, spark: SparkSession, path: str):
        self._table = MergedTable(spark, path, self._SCHEMA, self._latest)

    @staticmethod
    def _latest(df: DataFrame) -> DataFrame:
        latest = expr("max(struct(order, is_present, size_bytes, etag)) AS latest")
        return df.groupBy("object_path").agg(latest).select("object_path", "latest.*")

    def merge(self, load_id: str, messages: DataFrame) -> bool:
        records = events.explode_storage_records(events.classify_messages(messages))
        changes = records.filter(
            col("event_name").rlike(
                f"^({'|'.join((events.CREATED_EVENT_PREFIX, *events.REMOVED_EVENT_PREFIXES))})"
            )
        )
        # Sequencers are variable-length hex numbers, so strip leading zeros and compare by length first.
        updates = changes.filter(col("sequencer").rlike(r"^\p{XDigit}+\z")).selectExpr(
            "object_path",
            "upper(ltrim('0', sequencer)) AS number",
            "struct(length(number), number, batch_id, batch_pos, record_pos) AS order",
            f"startswith(event_name, '{events.CREATED_EVENT_PREFIX}') AS is_present",
            "if(is_present, size_bytes, NULL) AS size_bytes",
            "if(is_present, etag, NULL) AS etag",
        )
        return self._table.merge(load_id, updates)

    def read(self) -> DataFrame:
        return self._table.read().drop("order")
