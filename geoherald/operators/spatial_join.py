"""Spatial joins: generate candidate pairs with a grid join, then refine them with an exact predicate.

Both inputs have the columns ``geometry`` (WKB) and ``geometry_bbox``. All other columns pass through
to the result, so their names must be distinct. Stored bounding boxes are assumed correct, and null,
empty or unreadable geometries never match. Inputs are read more than once, so they should be
materialized or cheap to compute.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import approx_count_distinct, xxhash64

from geoherald.functions import boxes
from geoherald.functions.geometry import INTERSECTS, RELATION
from geoherald.operators.grid import (
    BBOX_COLUMN,
    Measured,
    JoinSide,
    join_sides,
    profile_join_inputs,
)
from geoherald.operators.refinement import refine_candidates
from geoherald.operators.skew import JoinLimits


def _prepare_join_sides(
    left: DataFrame | Measured, right: DataFrame, find_unreadable: bool = False
) -> tuple[JoinSide, JoinSide]:
    return profile_join_inputs(
        left, right, JoinLimits.of(right.sparkSession), find_unreadable
    )


def bbox_join(
    left: DataFrame, right: DataFrame, condition: Column | None = None
) -> DataFrame:
    """Join rows whose stored bounding boxes overlap, without reading their geometries."""
    sides = _prepare_join_sides(left.drop("geometry"), right.drop("geometry"))
    return join_sides(*sides, JoinLimits.of(left.sparkSession), condition)


def intersects_join(
    left: DataFrame | Measured, right: DataFrame, condition: Column | None = None
) -> DataFrame:
    """Join rows whose bounding boxes overlap and whose geometries intersect.

    ``condition`` is an extra join condition on the passthrough columns, applied before geometries are compared.
    """
    return refine_candidates(
        _prepare_join_sides(left, right), INTERSECTS, "is_match", condition
    ).drop("is_match")


def checked_intersects_join(
    left: DataFrame, right: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the :func:`intersects_join` result and each input's rows with unreadable geometry, with no extra scan."""
    sides = _prepare_join_sides(left, right, find_unreadable=True)
    return (
        refine_candidates(sides, INTERSECTS, "is_match").drop("is_match"),
        sides[0].unreadable,
        sides[1].unreadable,
    )


def flag_candidates(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return pairs whose bounding boxes overlap, with ``is_match`` indicating whether their geometries intersect."""
    return refine_candidates(_prepare_join_sides(left, right), INTERSECTS, "true")


def relate_join(areas: DataFrame, tiles: DataFrame) -> DataFrame:
    """Return intersecting pairs, with ``relation`` classifying the tile as 'covered', 'overlapping' or 'touching'."""
    return refine_candidates(
        _prepare_join_sides(areas, tiles), RELATION, "relation IS NOT NULL"
    )


def self_join(shapes: DataFrame, condition: Column) -> DataFrame:
    """Return intersecting pairs within one table, with columns prefixed ``first_`` and ``second_``.

    ``shapes`` has exact bounding boxes, plus the stored ones in ``stored_box``. A match must overlap on
    both, so the grid join uses whichever has higher cardinality. This avoids an all-pairs comparison
    when many rows share a default bounding box or the same geometry.
    """
    shapes = shapes.filter(boxes.is_complete("stored_box"))
    exact_cardinality, stored_cardinality = shapes.agg(
        *(approx_count_distinct(xxhash64(box)) for box in (BBOX_COLUMN, "stored_box"))
    ).first()
    grid_box, other_box = (
        ("stored_box", BBOX_COLUMN)
        if stored_cardinality > exact_cardinality
        else (BBOX_COLUMN, "stored_box")
    )
    passthrough_columns = [
        column
        for column in shapes.columns
        if column not in ("geometry", BBOX_COLUMN, "stored_box")
    ]

    def select_side(prefix: str) -> DataFrame:
        aliases = (f"{column} AS {prefix}_{column}" for column in passthrough_columns)
        return shapes.selectExpr(
            "geometry",
            f"{grid_box} AS {BBOX_COLUMN}",
            f"{other_box} AS _{prefix}_box",
            *aliases,
        )

    sides = _prepare_join_sides(select_side("first"), select_side("second"))
    other_boxes = ("_first_box", "_second_box")
    return refine_candidates(
        sides,
        INTERSECTS,
        "is_match",
        condition & boxes.overlaps(*other_boxes),
        other_boxes,
    ).drop("is_match")
