"""Queries that build persistent tables incrementally. Each ``_SQL`` constant is a DuckDB reference query."""

from pyspark.sql import DataFrame, SparkSession

from geoherald.jobs.registers import (
    MatchLedger,
    ObjectInventory,
    SubscriptionRegistry,
    TileCatalog,
)
from geoherald.operators import subscription_changes
from geoherald.plans.messages import DECODED_MESSAGES_SQL
from geoherald.plans.workspace import split_into_two_loads, new_deployment
from geoherald.sources.tables import read_table, read_tables

CHANGED_SUBSCRIPTIONS_SQL = """
WITH deciding AS (
    SELECT * FROM subscription_changes WHERE change_type IN ('put', 'delete')
    QUALIFY row_number() OVER (PARTITION BY pk_and_model ORDER BY changed_at DESC, change_id DESC) = 1)
SELECT pk_and_model, geometry, change_id FROM deciding WHERE change_type = 'put'
UNION ALL
SELECT pk_and_model, geometry, NULL FROM subscriptions ANTI JOIN deciding USING (pk_and_model)
"""

SUBSCRIPTION_VERSIONS_SQL = """
WITH deciding AS (
    SELECT * FROM subscription_changes WHERE change_type IN ('put', 'delete')
    QUALIFY row_number() OVER (PARTITION BY pk_and_model, changed_at ORDER BY change_id DESC) = 1)
SELECT pk_and_model, geometry, change_id, changed_at AS valid_from,
    lead(changed_at) OVER (PARTITION BY pk_and_model ORDER BY changed_at) AS valid_to
FROM deciding QUALIFY change_type = 'put'
UNION ALL
SELECT pk_and_model, geometry, NULL, NULL, (SELECT min(changed_at) FROM deciding WHERE pk_and_model = s.pk_and_model)
FROM subscriptions AS s
"""

OBJECT_INVENTORY_SQL = f"""{DECODED_MESSAGES_SQL},
changes AS (
    SELECT *, starts_with(event_name, 'ObjectCreated:') AS is_present,
        upper(ltrim(record ->> '$.s3.object.sequencer', '0')) AS number
    FROM records
    WHERE regexp_full_match(record ->> '$.s3.object.sequencer', '[0-9A-Fa-f]+')
        AND regexp_matches(event_name, '^(ObjectCreated|ObjectRemoved|LifecycleExpiration):'))
SELECT object_path, is_present,
    CASE WHEN is_present THEN try_cast(record ->> '$.s3.object.size' AS BIGINT) END AS size_bytes,
    CASE WHEN is_present THEN record ->> '$.s3.object.eTag' END AS etag
FROM changes
QUALIFY row_number() OVER (PARTITION BY object_path
    ORDER BY length(number) DESC, number DESC, batch_id DESC, batch_pos DESC, record_pos DESC) = 1
"""


def apply_subscription_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge inserts, updates and deletes into the stored subscription table."""
    registry = SubscriptionRegistry(
        spark, new_deployment(spark, "changes").path("subscription_register")
    )
    registry.start_from(read_table(spark, data_dir, "subscriptions"))
    for load_id, changes in split_into_two_loads(
        read_table(spark, data_dir, "subscription_changes"), "change_id"
    ):
        registry.merge(load_id, changes)
    return registry.read().select("pk_and_model", "geometry", "change_id")


def subscription_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subscription version with its validity period, to explain why a tile was or wasn't announced."""
    tables = read_tables(spark, data_dir, "subscriptions", "subscription_changes")
    return subscription_changes.subscription_history(*tables).drop("geometry_bbox")


def backfill_changed_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the historical tile matches that each inserted, updated or deleted subscription gains or loses."""
    tables = read_tables(
        spark, data_dir, "subscriptions", "subscription_changes", "tiles"
    )
    return subscription_changes.backfill_changes(*tables)


def merge_match_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the matches from successive loads into one table of matched tile-AOI pairs."""
    ledger = MatchLedger(spark, new_deployment(spark, "ledger").path("match_ledger"))
    subscriptions = read_table(spark, data_dir, "subscriptions")
    for load_id, tiles in split_into_two_loads(
        read_table(spark, data_dir, "tiles"), "source_file"
    ):
        ledger.merge(load_id, subscriptions, tiles)
    return ledger.read()


def upsert_tile_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert tiles into the catalog, keeping the latest usable footprint for each tile."""
    catalog = TileCatalog(spark, new_deployment(spark, "catalog").path("tile_catalog"))
    for load_id, tiles in split_into_two_loads(
        read_table(spark, data_dir, "tiles"), "source_file"
    ):
        catalog.merge(load_id, tiles)
    return catalog.read()


def current_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain an object store inventory from events that may be late, duplicated or out of order."""
    inventory = ObjectInventory(
        spark, new_deployment(spark, "inventory").path("object_inventory")
    )
    for load_id, messages in split_into_two_loads(
        read_table(spark, data_dir, "queue_messages"), "batch_id"
    ):
        inventory.merge(load_id, messages)
    return inventory.read()
