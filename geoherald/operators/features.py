"""Prepare, validate and repair features: rows of ``pk_and_model``, ``geometry`` and ``geometry_bbox``."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, when

from geoherald.functions import boxes, geometry
from geoherald.session import repartition_if_small
from geoherald.sources.tables import FEATURE_SCHEMA, require_columns


def union_feature_tables(**named_tables: DataFrame) -> DataFrame:
    """Union feature tables by column name, adding ``table_name`` and filling missing columns with null."""
    for table in named_tables.values():
        require_columns(table, *FEATURE_SCHEMA)
    labelled = [
        table.select(lit(name).alias("table_name"), "*")
        for name, table in named_tables.items()
    ]
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), labelled)


def describe_features(features: DataFrame) -> DataFrame:
    """Add each geometry's ``state``, exact ``envelope`` and number of ``vertices``."""
    described = repartition_if_small(features).withColumn(
        "_described", geometry.describe("geometry")
    )
    return described.select("*", "_described.*").drop("_described")


def prepare_features(
    df: DataFrame, key_column: str = "id", geometry_column: str = "geometry"
) -> DataFrame:
    """Build features from any table with a key and WKB. The bounding box is null unless the geometry's state is 'ok'."""
    require_columns(df, key_column, geometry_column)
    renamed = df.select(
        df[f"`{key_column}`"].alias("pk_and_model"),
        df[f"`{geometry_column}`"].alias("geometry"),
    )
    return describe_features(renamed).selectExpr(
        "pk_and_model", "geometry", "envelope AS geometry_bbox"
    )


def validate_features(features: DataFrame) -> DataFrame:
    """Add ``state``: 'ok', 'null', 'empty' or 'unreadable'."""
    require_columns(features, *FEATURE_SCHEMA)
    return describe_features(features).drop("envelope", "vertices")


def with_exact_boxes(features: DataFrame) -> DataFrame:
    """Keep rows with an 'ok' geometry and use its envelope as the bounding box; the original becomes ``stored_box``."""
    described = (
        describe_features(features).filter("state = 'ok'").drop("state", "vertices")
    )
    return described.withColumnsRenamed(
        {"geometry_bbox": "stored_box", "envelope": "geometry_bbox"}
    )


def normalize_features(features: DataFrame) -> DataFrame:
    """Rewrite geometries as little-endian ISO WKB, recompute their bounding boxes, and add their ``state``."""
    normalized = repartition_if_small(features).withColumn(
        "_normal", geometry.normalize("geometry")
    )
    fields = {
        "geometry": "_normal.geometry",
        "geometry_bbox": "_normal.envelope",
        "state": "_normal.state",
    }
    return normalized.withColumns(
        {name: col(field) for name, field in fields.items()}
    ).drop("_normal")


def repair_boxes(features: DataFrame) -> DataFrame:
    """Replace each bounding box that doesn't contain its 'ok' geometry. ``fault`` is the reason, or null if unchanged."""
    fault = when(col("state") == "ok", boxes.fault("geometry_bbox", "envelope"))
    validated = describe_features(features).withColumn("fault", fault)
    repaired = validated.withColumn(
        "geometry_bbox", expr("if(fault IS NULL, geometry_bbox, envelope)")
    )
    return repaired.drop("state", "envelope", "vertices")


def simplify_features(features: DataFrame, tolerance: float) -> DataFrame:
    """Simplify the 'ok' geometries with Douglas-Peucker, adding ``vertices_before`` and ``vertices_after``."""
    simplified = (
        repartition_if_small(features)
        .withColumn("_thinned", geometry.simplify("geometry", tolerance))
        .drop("geometry")
    )
    return (
        simplified.select("*", "_thinned.*")
        .drop("_thinned")
        .filter("vertices_before > 0")
    )


def find_duplicate_footprints(tiles: DataFrame) -> DataFrame:
    """Find footprints, compared as vertex sets, that occur under multiple keys and so cause duplicate notices."""
    keyed = repartition_if_small(
        tiles.filter("pk_and_model IS NOT NULL").select("pk_and_model", "geometry")
    )
    footprints = keyed.select(
        "pk_and_model", geometry.footprint("geometry").alias("footprint")
    )
    return (
        footprints.select("pk_and_model", "footprint.*")
        .filter("vertex_count > 0")
        .groupBy(expr("unhex(sha2(vertices, 256))"), "vertex_count", "xmin", "ymin")
        .agg(
            expr("sort_array(collect_set(pk_and_model)) AS tile_keys"),
            expr("count(*) AS tile_rows"),
        )
        .filter("size(tile_keys) > 1")
        .select("tile_keys", "tile_rows", "vertex_count", "xmin", "ymin")
    )


def split_into_chains(
    features: DataFrame, edges_per_chain: int, with_chain_id: bool = False
) -> DataFrame:
    """Explode ``geometry`` into short vertex chains, so that Spark can distribute a complex geometry across tasks.

    Each chain has ``xs``, ``ys``, their bounding ``box``, the ``part`` of the geometry that it comes from,
    ``is_ring``, and ``path_ymax``, the maximum y of its whole line or ring. ``with_chain_id`` adds ``link``,
    a chain id that is unique within the geometry.
    """
    paths = features.withColumn("_paths", geometry.paths("geometry")).drop("geometry")
    paths = paths.selectExpr("*", "posexplode_outer(_paths) AS (_number, _path)").drop(
        "_paths"
    )
    paths = paths.select("*", "_path.*").drop("_path").filter("part IS NOT NULL")
    starts = (
        f"explode(sequence(1, greatest(size(xs) - 1, 1), {edges_per_chain})) AS _start"
    )
    chains = paths.selectExpr("*", "array_max(ys) AS path_ymax").selectExpr("*", starts)
    chains = chains.withColumns(
        {
            axis: expr(f"slice({axis}, _start, {edges_per_chain + 1})")
            for axis in ("xs", "ys")
        }
    )
    if with_chain_id:
        chains = chains.withColumn(
            "link", expr("shiftleft(bigint(_number), 32) + _start")
        )
    return chains.withColumn("box", boxes.bounding_box("xs", "ys")).drop(
        "_number", "_start"
    )
