"""Group tiles into mosaics: connected components of touching or overlapping tiles.

Repeated imaging of one location produces many tiles that all intersect each other. Tiles that share
a common point form a clique (``pile`` in column and parameter names) and need no intersection test,
so they are connected as a star graph. Only a sample of each clique enters the spatial join; its
other tiles are tested only against neighbours that the sample failed to connect. Tiles that all
intersect but share no common point, such as crossing lines, are tested pairwise, and each task
keeps only a spanning forest of its matches.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, monotonically_increasing_id

from geoherald.functions import boxes, geometry
from geoherald.operators.components import (
    connected_components,
    build_spanning_forests,
    with_component_stats,
)
from geoherald.operators.features import with_exact_boxes
from geoherald.operators.skew import join_many_to_many, look_up
from geoherald.operators.spatial_join import bbox_join, self_join
from geoherald.session import materialize, materialize_compressed
from geoherald.sources.tables import FEATURE_SCHEMA

_SHAPE_COLUMNS = ["geometry", "geometry_bbox", "stored_box"]


def tile_mosaics(tiles: DataFrame, pile_depth: int = 16) -> DataFrame:
    """Return each valid ``tile_key`` with its mosaic's minimum key (``mosaic_key``) and key count.

    More than ``pile_depth`` tiles sharing a point are treated as a clique. This affects only performance.
    """
    valid_df = with_exact_boxes(
        tiles.filter("pk_and_model != ''").select(*FEATURE_SCHEMA)
    )
    valid_df = materialize_compressed(
        valid_df.withColumnRenamed("pk_and_model", "node")
    )
    components = with_component_stats(
        valid_df.select("node").distinct(), build_mosaic_edges(valid_df, pile_depth)
    )
    return components.selectExpr(
        "node AS tile_key", "least_key AS mosaic_key", "size AS mosaic_size"
    )


def build_mosaic_edges(valid_df: DataFrame, pile_depth: int) -> DataFrame:
    """Build an edge list with the same connected components as the full match graph.

    A ``unit`` is either a clique or a single shape that belongs to no clique.
    """
    # Deduplicate shapes to one representative key, since duplicates would all join with each other.
    shapes = valid_df.groupBy(*_SHAPE_COLUMNS).agg(
        expr("min(node) AS key"), expr("min(node) != max(node) AS is_shared")
    )
    shapes = shapes.filter(boxes.is_complete("stored_box"))
    shapes = shapes.withColumn(
        "anchor", geometry.find_common_point("geometry", "stored_box")
    )
    shapes = materialize_compressed(
        shapes.withColumn("shape", monotonically_increasing_id())
    )
    cliques = shapes.filter("anchor IS NOT NULL").groupBy("anchor")
    cliques = cliques.agg(
        *map(expr, ("min(shape) AS pile", "min(key) AS pile_key", "count(*) AS depth"))
    )
    cliques = materialize(cliques.filter(col("depth") > pile_depth))
    max_clique_size = cliques.agg(F.max("depth")).first()[0] or 0
    members = look_up(shapes, cliques, "anchor", "left").selectExpr(
        *_SHAPE_COLUMNS,
        "coalesce(pile, shape) AS unit",
        "coalesce(pile_key, key) AS key",
        "if(coalesce(pile, shape) = shape, 0, pmod(xxhash64(shape), depth)) AS rank",
        "is_shared OR pile IS NOT NULL AS is_shared",
    )
    members = materialize_compressed(members) if max_clique_size else members

    sampled_df = members.filter(col("rank") < pile_depth).drop("rank")
    pairs = self_join(sampled_df, expr("first_key < second_key OR first_is_shared"))
    pairs = pairs.selectExpr(
        "first_key", "second_key", "if(first_is_shared, first_unit, NULL) AS unit"
    )
    edges = materialize(build_spanning_forests(pairs))
    sample_size = pile_depth
    while (
        sample_size < max_clique_size
        and not (neighbours := _find_unconnected_neighbours(members, edges)).isEmpty()
    ):
        sample_size *= 8
        edges = edges.union(
            materialize(
                _match_neighbours(neighbours, members.filter(col("rank") < sample_size))
            )
        )

    # Connect a shape's other keys to its representative only if it has a match: a shape with an
    # invalid bounding box may not even match itself.
    matched_df = look_up(
        members,
        materialize(edges.select("unit").dropna().distinct()),
        "unit",
        "left_semi",
    )
    join_key_exprs = (
        "unhex(substring(sha2(geometry, 256), 1, 32)) AS digest",
        "stored_box",
    )
    nodes = valid_df.selectExpr("node", *join_key_exprs)
    representatives = materialize(matched_df.selectExpr("key", *join_key_exprs))
    return edges.drop("unit").union(
        look_up(nodes, representatives, ["digest", "stored_box"]).select("key", "node")
    )


def _find_unconnected_neighbours(members: DataFrame, edges: DataFrame) -> DataFrame:
    """Pair each clique with the units whose bounds overlap its own, unless already matched and connected."""
    units = members.groupBy("unit", "key").agg(
        boxes.hull("geometry_bbox").alias("geometry_bbox"),
        expr("count(*) AS depth"),
        expr("any(is_shared) AS shared"),
    )
    components = materialize(
        connected_components(edges.drop("unit")).toDF("key", "component")
    )
    units = look_up(units, components, "key", "left")
    units = units.join(
        edges.selectExpr("unit", "true AS has_match").dropna().distinct(),
        "unit",
        "left",
    )
    is_unresolved_expr = "shared AND has_match IS NULL AS is_open"
    units = materialize(
        units.selectExpr("*", "coalesce(component, key) AS mosaic", is_unresolved_expr)
    )
    cliques = units.filter("depth > 1").selectExpr(
        "geometry_bbox", "unit AS pile", "mosaic AS pile_mosaic"
    )
    candidates = units.select("geometry_bbox", "unit", "mosaic", "is_open", "depth")
    join_condition = expr(
        "(pile_mosaic != mosaic OR is_open) AND (depth = 1 OR pile < unit)"
    )
    return materialize(
        bbox_join(cliques, candidates, join_condition).select("pile", "unit")
    )


def _match_neighbours(neighbours: DataFrame, members: DataFrame) -> DataFrame:
    """Return one edge for each pair of neighbours with at least one pair of matching members."""
    clique_members = members.selectExpr(
        "unit AS pile", *(f"{name} AS pile_{name}" for name in ("key", *_SHAPE_COLUMNS))
    )
    neighbour_members = materialize(join_many_to_many(members, neighbours, "unit"))
    pairs = join_many_to_many(clique_members, neighbour_members, "pile")
    for box_column in ("geometry_bbox", "stored_box"):
        pairs = pairs.filter(boxes.overlaps(f"pile_{box_column}", box_column))
    intersects = geometry.INTERSECTS.column("pile_geometry", "geometry", None)
    flagged_df = pairs.select("pile_key", "key", "unit", intersects.alias("met"))
    return flagged_df.filter("met").drop("met").distinct()
