"""Subscription change log processing: a 'put' upserts a key, replacing all its rows, and a 'delete' removes them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from geoherald.operators.matching import as_aois, as_tiles
from geoherald.operators.ordered import with_next_event
from geoherald.operators.skew import look_up
from geoherald.operators.spatial_join import intersects_join
from geoherald.session import materialize
from geoherald.sources.tables import FEATURE_SCHEMA


def deciding_changes(changes: DataFrame, *per: str) -> DataFrame:
    """Return the latest change for each key and ``per`` group, breaking ties by the highest ``change_id``.

    Deletes are kept as tombstones so that they override older puts.
    """
    group_keys = ["pk_and_model", *per]
    value_columns = ", ".join(
        column for column in changes.columns if column not in group_keys
    )
    return (
        changes.filter("change_type IN ('put', 'delete')")
        .groupBy(*group_keys)
        .agg(
            expr(
                f"max_by(struct({value_columns}), struct(changed_at, change_id)) AS latest"
            )
        )
        .select(*group_keys, "latest.*")
    )


def apply_changes(subscriptions: DataFrame, latest_changes: DataFrame) -> DataFrame:
    """Merge the output of :func:`deciding_changes` into the subscriptions; ``change_id`` is null on unchanged rows."""
    unchanged = look_up(
        subscriptions,
        latest_changes.select("pk_and_model"),
        "pk_and_model",
        "left_anti",
    )
    upserts = latest_changes.filter("change_type = 'put'").select(
        *FEATURE_SCHEMA, "change_id"
    )
    return upserts.unionByName(unchanged, allowMissingColumns=True)


def subscription_history(subscriptions: DataFrame, changes: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history, with each version valid in [``valid_from``, ``valid_to``); null is unbounded."""
    effective_changes = deciding_changes(changes, "changed_at")
    change_times = effective_changes.selectExpr(
        "pk_and_model", "changed_at AS valid_to"
    )
    upserts = effective_changes.filter("change_type = 'put'").selectExpr(
        *FEATURE_SCHEMA,
        "change_id",
        "changed_at AS valid_from",
        "changed_at + INTERVAL '0.000001' SECOND AS just_after",
    )
    versions = with_next_event(
        upserts, change_times, "pk_and_model", "just_after", "valid_to"
    ).drop("just_after")
    first_changes = change_times.groupBy("pk_and_model").agg(
        F.min("valid_to").alias("valid_to")
    )
    initial_versions = look_up(subscriptions, first_changes, "pk_and_model", "left")
    return versions.unionByName(initial_versions, allowMissingColumns=True)


def match_as_of_landing(history: DataFrame, tiles: DataFrame) -> DataFrame:
    """Point-in-time join: match each tile to the :func:`subscription_history` versions valid at its ``landed_at``."""
    is_active = expr(
        "coalesce(valid_from <= landed_at, true) AND coalesce(landed_at < valid_to, true)"
    )
    versions = as_aois(history, "change_id", "valid_from", "valid_to")
    pairs = intersects_join(
        versions, as_tiles(tiles, "source_file", "landed_at"), is_active
    )
    return pairs.select("aoi_key", "tile_key", "source_file", "change_id")


def backfill_changes(
    subscriptions: DataFrame, changes: DataFrame, tiles: DataFrame
) -> DataFrame:
    """Return the historical tiles that each changed key has 'gained' or 'lost'. Unchanged keys are skipped."""
    latest_changes = deciding_changes(changes)
    changed = look_up(
        subscriptions,
        latest_changes.select("pk_and_model"),
        "pk_and_model",
        "left_semi",
    )
    old_aois = as_aois(changed, "false AS is_new")
    new_aois = as_aois(latest_changes.filter("change_type = 'put'"), "true AS is_new")
    return (
        intersects_join(
            materialize(old_aois.union(new_aois)),
            as_tiles(tiles.filter("pk_and_model IS NOT NULL")),
        )
        .groupBy("aoi_key", "tile_key")
        .agg(
            expr(
                "CASE WHEN every(is_new) THEN 'gained' WHEN NOT any(is_new) THEN 'lost' END AS effect"
            )
        )
        .filter("effect IS NOT NULL")
    )
