"""Match subscriptions with tiles, and summarise the matches."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct

from geoherald.functions import aggregates, boxes
from geoherald.operators.features import union_feature_tables, with_exact_boxes
from geoherald.operators.grid import Measured, measure
from geoherald.operators.ordered import with_row_index
from geoherald.operators.skew import JoinLimits, look_up
from geoherald.operators.spatial_join import (
    checked_intersects_join,
    flag_candidates,
    intersects_join,
    self_join,
)
from geoherald.session import materialize

# A feature table, either raw or profiled by :func:`profile_subscriptions`.
Subscriptions = DataFrame | Measured


def as_aois(features: DataFrame, *extra_columns: str) -> DataFrame:
    """Select features as a join input keyed by ``aoi_key``, plus any extra columns or SQL expressions."""
    return features.selectExpr(
        "pk_and_model AS aoi_key", "geometry", "geometry_bbox", *extra_columns
    )


def as_tiles(features: DataFrame, *extra_columns: str) -> DataFrame:
    """Select features as a join input keyed by ``tile_key``, plus any extra columns or SQL expressions."""
    return features.selectExpr(
        "pk_and_model AS tile_key", "geometry", "geometry_bbox", *extra_columns
    )


def profile_subscriptions(
    subscriptions: Subscriptions, keep: Callable[[DataFrame], DataFrame] = materialize
) -> Measured:
    """Compute the subscriptions' join statistics once for reuse across joins. ``keep`` persists them."""
    if isinstance(subscriptions, Measured):
        return subscriptions
    return measure(
        [as_aois(subscriptions)], JoinLimits.of(subscriptions.sparkSession), keep=keep
    )[0]


def match_pairs(
    subscriptions: Subscriptions, tiles: DataFrame, *tile_columns: str
) -> DataFrame:
    """Return ``aoi_key``, ``tile_key`` and the given tile columns for every matching pair of rows."""
    aois = (
        subscriptions if isinstance(subscriptions, Measured) else as_aois(subscriptions)
    )
    pairs = intersects_join(aois, as_tiles(tiles, *tile_columns))
    return pairs.select("aoi_key", "tile_key", *tile_columns)


def match_and_quarantine(
    subscriptions: DataFrame, tiles: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the :func:`match_pairs` result and the features with unreadable geometry from both tables.

    ``tiles`` must have a ``source_file`` column.
    """
    pairs, unreadable_aois, unreadable_tiles = checked_intersects_join(
        as_aois(subscriptions), as_tiles(tiles, "source_file")
    )
    unreadable = union_feature_tables(
        subscriptions=unreadable_aois.withColumnRenamed("aoi_key", "pk_and_model"),
        tiles=unreadable_tiles.withColumnRenamed("tile_key", "pk_and_model"),
    )
    return pairs.select("aoi_key", "tile_key"), unreadable


def build_tile_lists(pairs: DataFrame, *batch_columns: str) -> DataFrame:
    """Build the consumer-facing output: a sorted ``tiles`` list per batch and subscription key (``aois``)."""
    grouped = pairs.groupBy(*batch_columns, col("aoi_key").alias("aois"))
    return grouped.agg(aggregates.collect_sorted_list("tile_key").alias("tiles"))


def merge_tile_lists(tile_lists: DataFrame, *batch_columns: str) -> DataFrame:
    """Merge :func:`build_tile_lists` rows with the same batch and subscription key into one sorted list."""
    return tile_lists.groupBy(*batch_columns, "aois").agg(
        expr("sort_array(flatten(collect_list(tiles))) AS tiles")
    )


def build_paged_tile_lists(pairs: DataFrame, page_size: int) -> DataFrame:
    """Like :func:`build_tile_lists`, but paginate each list into rows of ``page_size`` tiles, numbered by ``page``.

    No task holds more than one page of any list, even if the matches are heavily skewed towards one AOI.
    """
    indexed_df = with_row_index(
        materialize(pairs.select("aoi_key", "tile_key")),
        ["aoi_key", "tile_key"],
        "place",
    )
    # Wrap the join key in a struct to make the join null-safe.
    indexed_df = indexed_df.withColumn("aoi", struct("aoi_key"))
    start_offsets = indexed_df.groupBy("aoi").agg(F.min("place").alias("start"))
    paged_df = look_up(indexed_df, start_offsets, "aoi").withColumn(
        "page", expr(f"(place - start) DIV {page_size}")
    )
    return build_tile_lists(paged_df, "page").select("aois", "page", "tiles")


def tiles_per_aoi(
    subscriptions: DataFrame, tiles: DataFrame, page_size: int | None = None
) -> DataFrame:
    """List the tile keys for each matched subscription key, with one entry per matching pair of rows."""
    pairs = match_pairs(subscriptions, tiles)
    return (
        build_paged_tile_lists(pairs, page_size)
        if page_size
        else build_tile_lists(pairs)
    )


def aois_per_tile(subscriptions: DataFrame, tiles: DataFrame) -> DataFrame:
    """Return the row count (``tile_rows``) and distinct matching ``aoi_keys``, if any, per file and tile key."""
    pairs = match_pairs(subscriptions, tiles, "source_file")
    df = pairs.selectExpr("source_file", "tile_key", "struct(aoi_key) AS aoi")
    df = df.union(tiles.selectExpr("source_file", "pk_and_model", "NULL"))
    return df.groupBy("source_file", "tile_key").agg(
        expr("count_if(aoi IS NULL) AS tile_rows"),
        expr("sort_array(collect_set(aoi).aoi_key) AS aoi_keys"),
    )


def subscription_activity(subscriptions: DataFrame, tiles: DataFrame) -> DataFrame:
    """Aggregate match statistics per subscription key, including keys with no matches."""
    pairs = match_pairs(subscriptions, tiles, "source_file", "landed_at").withColumn(
        "is_pair", lit(True)
    )
    keys = subscriptions.selectExpr("pk_and_model AS aoi_key", "false AS is_pair")
    return (
        pairs.unionByName(keys, allowMissingColumns=True)
        .groupBy("aoi_key")
        .agg(
            expr("count_if(NOT is_pair) AS subscription_rows"),
            expr("count_if(is_pair) AS pair_count"),
            expr("count(DISTINCT tile_key) AS tile_count"),
            expr("count(DISTINCT source_file) AS file_count"),
            expr("min(landed_at) AS first_landed_at"),
            expr("max(landed_at) AS last_landed_at"),
        )
    )


def file_match_profile(subscriptions: DataFrame, tiles: DataFrame) -> DataFrame:
    """Report the join cost (candidate pairs and their bytes) and match counts per tile file."""
    size_expr = "coalesce(bigint(octet_length(geometry)), 0)"
    candidates = flag_candidates(
        as_aois(subscriptions, f"{size_expr} AS aoi_bytes"),
        as_tiles(tiles, "source_file", f"{size_expr} AS tile_bytes"),
    )
    return (
        candidates.unionByName(tiles.select("source_file"), allowMissingColumns=True)
        .groupBy("source_file")
        .agg(
            expr("count_if(is_match IS NULL) AS tile_rows"),
            expr("count(is_match) AS box_pairs"),
            expr("count_if(is_match) AS match_pairs"),
            expr("coalesce(sum(aoi_bytes + tile_bytes), 0) AS candidate_bytes"),
            expr("count(DISTINCT if(is_match, struct(aoi_key), NULL)) AS aoi_count"),
        )
    )


def territory_tile_counts(territories: DataFrame, tiles: DataFrame) -> DataFrame:
    """Count tile rows per territory and model.

    A tile counts towards every territory it matches, or towards a null territory if it matches none.
    """
    tiles = as_tiles(
        tiles, "source_file", "landed_at", "xxhash64(geometry, geometry_bbox) AS shape"
    )
    # Rows with equal values in these columns are duplicates, so they match the same territories.
    dedup_columns = ["tile_key", "source_file", "landed_at", "shape"]
    tile_territories = (
        intersects_join(as_aois(territories, "true AS is_pair"), tiles)
        .unionByName(tiles.select(*dedup_columns), allowMissingColumns=True)
        .groupBy(*dedup_columns)
        .agg(
            expr("count_if(is_pair IS NULL) AS copies"),
            expr("collect_set(aoi_key) AS territory_keys"),
        )
    )
    model_expr = "if(contains(tile_key, '_'), substring(tile_key, instr(tile_key, '_') + 1), NULL)"
    return (
        tile_territories.selectExpr(
            "*",
            "explode_outer(territory_keys) AS territory_key",
            f"{model_expr} AS model",
        )
        .groupBy("territory_key", "model")
        .agg(
            expr("sum(copies) AS tile_rows"),
            expr("count(DISTINCT source_file) AS file_count"),
            expr("max(landed_at) AS last_landed_at"),
        )
    )


def overlapping_subscriptions(subscriptions: DataFrame) -> DataFrame:
    """Return each pair of keys whose AOIs overlap or touch, with the number of matching ``row_pairs``."""
    keyed_df = subscriptions.filter("pk_and_model IS NOT NULL").withColumnRenamed(
        "pk_and_model", "key"
    )
    deduped_df = keyed_df.groupBy("key", "geometry", "geometry_bbox").agg(
        expr("count(*) AS copies")
    )
    pairs = self_join(
        materialize(with_exact_boxes(deduped_df)), expr("first_key < second_key")
    )
    return pairs.groupBy("first_key", "second_key").agg(
        expr("sum(first_copies * second_copies) AS row_pairs")
    )


def find_bbox_false_negatives(subscriptions: DataFrame, tiles: DataFrame) -> DataFrame:
    """Find intersecting pairs that the join misses because a stored bounding box is wrong or missing."""

    def flag_invalid_boxes(features: DataFrame, side: str) -> DataFrame:
        is_invalid = boxes.fault("stored_box", "geometry_bbox").isNotNull()
        flagged_df = with_exact_boxes(features).withColumn(
            f"{side}_box_bad", is_invalid
        )
        return materialize(flagged_df.withColumnRenamed("stored_box", f"{side}_box"))

    stored_boxes_overlap = (
        boxes.is_complete("aoi_box")
        & boxes.is_complete("tile_box")
        & boxes.overlaps("aoi_box", "tile_box")
    )
    aois = flag_invalid_boxes(as_aois(subscriptions), "aoi")
    tiles = flag_invalid_boxes(as_tiles(tiles, "source_file"), "tile")
    false_negatives = intersects_join(aois, tiles, ~stored_boxes_overlap)
    return false_negatives.select(
        "aoi_key", "tile_key", "source_file", "aoi_box_bad", "tile_box_bad"
    )
