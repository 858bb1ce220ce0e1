"""Queries that prepare, validate, publish and archive features."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from geoherald.functions import paths
from geoherald.jobs import housekeeping, publishing
from geoherald.operators import features, splitting
from geoherald.plans.workspace import new_deployment
from geoherald.sources.tables import FEATURE_SCHEMA, read_parquet, read_table

SIMPLIFY_DEGREES = 0.001
ARCHIVE_REQUEST = ((-100.25, 34.25), (-100.25, -40), (0, 0), (60, 60))
ARCHIVE_PERIOD = (datetime(2025, 3, 8), datetime(2025, 3, 22))


def _read_feature_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        name: read_table(spark, data_dir, name) for name in ("tiles", "subscriptions")
    }


def prepare_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert city boundaries to features with the key and bounding box required for matching."""
    prepared = features.prepare_features(
        read_table(spark, data_dir, "city_boundaries"), "id", "geometry"
    )
    return prepared.select("pk_and_model", "geometry", "geometry_bbox.*")


def validate_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each geometry as ok, null, empty or unreadable, and quarantine those that are not ok."""
    quarantine_path = new_deployment(spark, "validate").path("quarantine", "features")
    validated = housekeeping.quarantine_features(
        quarantine_path, **_read_feature_tables(spark, data_dir)
    )
    return validated.select("table_name", "pk_and_model", "source_file", "state")


def repair_stored_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write copies of both tables in which every bounding box contains its geometry, and return the repaired rows."""
    output_path = new_deployment(spark, "repair").path("mended")
    repaired = housekeeping.repair_tables(
        output_path, **_read_feature_tables(spark, data_dir)
    )
    return repaired.select(
        "table_name", "pk_and_model", "source_file", "fault", "geometry_bbox.*"
    )


def publish_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the subscriptions as GeoParquet, and read them back as the matcher does."""
    deployment = new_deployment(spark, "subscriptions")
    publishing.publish_subscriptions(
        deployment, read_table(spark, data_dir, "subscriptions")
    )
    return publishing.load_subscriptions(spark, deployment).select(
        "pk_and_model", "geometry", "geometry_bbox.*"
    )


def write_geoparquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the tiles as GeoParquet files of at most 1,000 rows, and read them back."""
    tiles = read_table(spark, data_dir, "tiles").select(
        "pk_and_model", "source_file", "geometry"
    )
    output_dir = publishing.publish_tiles(
        new_deployment(spark, "repack"), "repacked", tiles
    )
    written = read_parquet(
        spark, [output_dir], FEATURE_SCHEMA | {"source_file": "string"}
    )
    output_file = paths.from_file_uri("_metadata.file_path").alias("output_file")
    return written.select(
        "pk_and_model", "source_file", "geometry", "geometry_bbox.*", output_file
    )


def search_tile_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the tiles by date and location, then query the archive for an area and time range."""
    archive_path = new_deployment(spark, "archive").path("archive")
    housekeeping.write_archive(read_table(spark, data_dir, "tiles"), archive_path)
    return housekeeping.search_archive(
        spark, archive_path, ARCHIVE_REQUEST, *ARCHIVE_PERIOD
    )


def duplicate_footprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find footprints that were ingested under multiple tile keys."""
    return features.find_duplicate_footprints(read_table(spark, data_dir, "tiles"))


def simplify_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify the subscription geometries with a tolerance of 0.001 degrees."""
    subscriptions = read_table(spark, data_dir, "subscriptions").select(
        "pk_and_model", "geometry"
    )
    return features.simplify_features(subscriptions, SIMPLIFY_DEGREES)


def split_dense_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition the map into quadtree cells of at most 1,000 tiles."""
    return splitting.split_dense_cells(read_table(spark, data_dir, "tiles"))
