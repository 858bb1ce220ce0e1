"""Queries that match tiles against areas of interest (AOIs)."""

from pyspark.sql import DataFrame, SparkSession

from geoherald.jobs import compare
from geoherald.jobs.outbox import RESULT_SCHEMA
from geoherald.operators import (
    components,
    coverage,
    matching,
    mosaics,
    nearest,
    spatial_join,
    splitting,
)
from geoherald.operators.matching import as_aois, as_tiles
from geoherald.plans.workspace import new_deployment
from geoherald.sources import folders
from geoherald.sources.tables import read_parquet, read_table, read_tables, table_path

TILES_PER_PAGE = 1_000

BOX_PAIRS_SQL = """
WITH a AS MATERIALIZED (
    SELECT pk_and_model AS aoi_key, geometry_bbox.* FROM subscriptions
    WHERE NOT (isnan(geometry_bbox.xmin) OR isnan(geometry_bbox.ymin)
        OR isnan(geometry_bbox.xmax) OR isnan(geometry_bbox.ymax))),
t AS MATERIALIZED (
    SELECT pk_and_model AS tile_key, geometry_bbox.* FROM tiles
    WHERE NOT (isnan(geometry_bbox.xmin) OR isnan(geometry_bbox.ymin)
        OR isnan(geometry_bbox.xmax) OR isnan(geometry_bbox.ymax)))
SELECT aoi_key, tile_key
FROM a JOIN t ON a.xmin <= t.xmax AND a.xmax >= t.xmin AND a.ymin <= t.ymax AND a.ymax >= t.ymin
"""


def _read_subscriptions_and_tiles(
    spark: SparkSession, data_dir: str
) -> list[DataFrame]:
    return read_tables(spark, data_dir, "subscriptions", "tiles")


def tiles_per_aoi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match all tiles against the subscriptions and write the matching tiles for each AOI."""
    output_path = f"{new_deployment(spark, 'compare').results}/all"
    compare.compare_files(
        spark,
        table_path(data_dir, "subscriptions"),
        [table_path(data_dir, "tiles")],
        output_path,
    )
    return read_parquet(spark, [output_path], RESULT_SCHEMA)


def tiles_per_aoi_paged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each AOI's tiles in pages of 1,000 to bound the row size for AOIs with many matches."""
    return matching.tiles_per_aoi(
        *_read_subscriptions_and_tiles(spark, data_dir), TILES_PER_PAGE
    )


def bbox_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return candidate pairs of subscriptions and tiles whose stored bounding boxes overlap."""
    subscriptions, tiles = _read_subscriptions_and_tiles(spark, data_dir)
    return spatial_join.bbox_join(as_aois(subscriptions), as_tiles(tiles)).select(
        "aoi_key", "tile_key"
    )


def intersects_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per match, for backfills too large for one array per AOI."""
    return matching.match_pairs(
        *_read_subscriptions_and_tiles(spark, data_dir), "source_file"
    )


def classify_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each matched tile as covered by the AOI, overlapping it or only touching it."""
    subscriptions, tiles = _read_subscriptions_and_tiles(spark, data_dir)
    return spatial_join.relate_join(as_aois(subscriptions), as_tiles(tiles)).select(
        "aoi_key", "tile_key", "relation"
    )


def matches_lost_to_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find matches that are missed because a stored bounding box is incorrect or missing."""
    return matching.find_bbox_false_negatives(
        *_read_subscriptions_and_tiles(spark, data_dir)
    )


def match_territory_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match the territories, as very large and detailed tiles, against the subscriptions."""
    return matching.tiles_per_aoi(
        *read_tables(spark, data_dir, "subscriptions", "territories")
    )


def match_city_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the city boundaries as tile files and list the matching cities for each territory."""
    cities, territories = read_tables(spark, data_dir, "city_boundaries", "territories")
    return compare.match_boundaries(
        new_deployment(spark, "cities"), "cities", cities, territories
    )


def territory_tile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tiles per territory and model, including tiles outside all territories."""
    return matching.territory_tile_counts(
        *read_tables(spark, data_dir, "territories", "tiles")
    )


def aois_per_tile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matching AOIs for each delivered tile, including unmatched tiles."""
    return matching.aois_per_tile(*_read_subscriptions_and_tiles(spark, data_dir))


def subscription_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the matches per subscription, including subscriptions with no matches."""
    return matching.subscription_activity(
        *_read_subscriptions_and_tiles(spark, data_dir)
    )


def overlapping_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find subscribed AOIs that overlap or touch each other."""
    return matching.overlapping_subscriptions(
        read_table(spark, data_dir, "subscriptions")
    )


def file_match_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the matching workload and resulting matches for each tile file."""
    return matching.file_match_profile(*_read_subscriptions_and_tiles(spark, data_dir))


def nearest_tile_for_idle_aois(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest tile for each subscription with no matches."""
    return nearest.nearest_tile_for_idle_aois(
        *_read_subscriptions_and_tiles(spark, data_dir)
    )


def tile_mosaics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group touching or overlapping tiles into connected components."""
    return mosaics.tile_mosaics(read_table(spark, data_dir, "tiles"))


def subscription_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group subscriptions linked by common tiles into connected components that can share a delivery."""
    return components.subscription_groups(
        *_read_subscriptions_and_tiles(spark, data_dir)
    )


def aoi_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of each subscribed AOI that is covered by tiles."""
    return coverage.aoi_coverage(*_read_subscriptions_and_tiles(spark, data_dir))


def aoi_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the uncovered geometry of each subscribed AOI."""
    gaps = coverage.coverage_gaps(*_read_subscriptions_and_tiles(spark, data_dir))
    return gaps.select("aoi_key", "window.*", "area", "gap_area", "geometry")


def split_impact_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the impacted AOIs and tiles as messages of at most 256 KB and summarize each message."""
    entries = splitting.split_impact_list(
        matching.match_pairs(*_read_subscriptions_and_tiles(spark, data_dir))
    )
    stored_entries = folders.write_table(
        entries, new_deployment(spark, "impact").path("impact_messages")
    )
    return splitting.summarize_messages(stored_entries)
