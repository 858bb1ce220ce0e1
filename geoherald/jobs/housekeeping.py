"""Validate, repair, archive and expire the stored tables."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, struct

from geoherald.deployment import Deployment
from geoherald.functions import boxes, wkb
from geoherald.operators import features, matching, traffic
from geoherald.operators.spatial_join import intersects_join
from geoherald.operators.skew import look_up
from geoherald.session import materialize
from geoherald.sources import folders, tables


def quarantine_features(quarantine_path: str, **named_tables: DataFrame) -> DataFrame:
    """Label every row of the tables with its geometry's ``state``, and copy those that aren't ok to quarantine."""
    validated = features.validate_features(
        features.union_feature_tables(**named_tables)
    )
    validated = materialize(
        validated.withColumn("geometry", expr("if(state = 'ok', NULL, geometry)"))
    )
    folders.write_once(validated.filter("state != 'ok'"), quarantine_path)
    return validated.drop("geometry")


def repair_tables(output_folder: str, **named_tables: DataFrame) -> DataFrame:
    """Write ``<name>.parquet`` copies of the tables with invalid bounding boxes repaired; return the repaired rows."""
    repaired = materialize(
        features.repair_boxes(features.union_feature_tables(**named_tables))
    )
    for name, table in named_tables.items():
        repaired_table = repaired.filter(col("table_name") == name).select(
            table.columns
        )
        folders.write_once(repaired_table, tables.table_path(output_folder, name))
    return repaired.filter("fault IS NOT NULL")


def expire_objects(
    deployment: Deployment, uploads: DataFrame, tiles: DataFrame, output_path: str
) -> DataFrame:
    """Return the tile files and results past their retention period, and write the tiles of all other files."""
    can_expire = deployment.is_submitted() | deployment.in_folder(
        "object_path", "intersects"
    )
    expired = materialize(traffic.expired_objects(uploads, can_expire))
    expired_files = expired.withColumn("source_file", col("object_path"))
    folders.write_once(
        look_up(tiles, expired_files, "source_file", "left_anti").select(tiles.columns),
        output_path,
    )
    with_tile_counts = expired_files.join(
        tiles.groupBy("source_file").count(), "source_file", "left"
    )
    return with_tile_counts.selectExpr(
        *expired.columns, "coalesce(count, 0) AS tile_rows"
    )


def write_archive(tiles: DataFrame, archive_path: str) -> None:
    """Write tiles partitioned by day and Z-ordered, so that a search can prune partitions, files and row groups."""
    with_sort_keys = tiles.withColumns(
        {
            "landed_date": expr("date(landed_at)"),
            "_place": boxes.z_order("geometry_bbox"),
        }
    )
    sort_cols = ["landed_date", "_place", "pk_and_model"]
    sorted_tiles = with_sort_keys.repartitionByRange(*sort_cols).sortWithinPartitions(
        *sort_cols
    )
    folders.write_once(sorted_tiles.drop("_place"), archive_path, "landed_date")


def search_archive(
    spark: SparkSession,
    archive_path: str,
    vertices: Sequence[tuple[float, float]],
    start: datetime,
    end: datetime,
) -> DataFrame:
    """Return the archived tiles that intersect the polygon and landed in ``[start, end)`` (UTC)."""
    xs, ys = zip(*vertices)
    envelope = tuple(map(float, (min(xs), min(ys), max(xs), max(ys))))
    bbox = struct(
        *(lit(value).alias(field) for field, value in zip(boxes.BOX_FIELDS, envelope))
    )
    search_area = folders.single_row_df(spark).withColumns(
        {"geometry": lit(wkb.polygon(vertices)), "geometry_bbox": bbox}
    )
    schema = tables.to_ddl(tables.SCHEMAS["tiles"] | {"landed_date": "date"})
    candidates = (
        spark.read.schema(schema)
        .parquet(folders.literal(archive_path))
        .filter(col("landed_date").between(start.date(), end.date()))
        .filter(
            f"landed_at >= TIMESTAMP_NTZ '{start}' AND landed_at < TIMESTAMP_NTZ '{end}'"
        )
        .filter(boxes.overlaps_total_bounds("geometry_bbox", [envelope]))
    )
    return intersects_join(
        search_area, matching.as_tiles(candidates, "source_file", "landed_at")
    )
