"""Column expressions for bounding boxes: structs of ``xmin``, ``ymin``, ``xmax`` and ``ymax``."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, when

BOX_FIELDS = ("xmin", "ymin", "xmax", "ymax")
BOX_TYPE = "struct<xmin:double,ymin:double,xmax:double,ymax:double>"


def is_complete(box: str) -> Column:
    """Check that all four bounds are non-null. NaN is also rejected because Spark orders it above every number."""
    return expr(
        " AND ".join(
            f"{box}.{field} IS NOT NULL AND NOT isnan({box}.{field})"
            for field in BOX_FIELDS
        )
    )


def is_finite(box: str) -> Column:
    return expr(
        " AND ".join(f"abs({box}.{field}) < double('inf')" for field in BOX_FIELDS)
    )


def is_inverted(box: str) -> Column:
    return expr(f"{box}.xmin > {box}.xmax OR {box}.ymin > {box}.ymax")


def overlaps(a: str, b: str) -> Column:
    """Check whether two complete boxes overlap, including at a shared edge or corner."""
    return expr(
        f"{a}.xmin <= {b}.xmax AND {a}.xmax >= {b}.xmin AND {a}.ymin <= {b}.ymax AND {a}.ymax >= {b}.ymin"
    )


def overlaps_total_bounds(box: str, literal_boxes: Sequence[Sequence[float]]) -> Column:
    """Check whether a complete box overlaps the total bounds of ``literal_boxes``. Supports Parquet predicate pushdown."""
    if not literal_boxes:
        return lit(False)
    xmin, ymin, xmax, ymax = (
        f"double('{agg(coords)}')"
        for agg, coords in zip((min, min, max, max), zip(*literal_boxes))
    )
    return expr(
        f"{box}.xmin <= {xmax} AND {box}.xmax >= {xmin} AND {box}.ymin <= {ymax} AND {box}.ymax >= {ymin}"
    )


def fault(box: str, envelope: str) -> Column:
    """Return why a stored box could miss matches: 'missing', 'inverted' or 'too_small'; null if it is valid."""
    too_small = expr(
        f"{box}.xmin > {envelope}.xmin OR {box}.ymin > {envelope}.ymin"
        f" OR {box}.xmax < {envelope}.xmax OR {box}.ymax < {envelope}.ymax"
    )
    return (
        when(~is_complete(box), "missing")
        .when(is_inverted(box), "inverted")
        .when(too_small, "too_small")
    )


def hull(box: str) -> Column:
    """Aggregate the boxes of a group into their overall bounding box."""
    return expr(
        f"struct({', '.join(f'{field[1:]}({box}.{field}) AS {field}' for field in BOX_FIELDS)})"
    )


def bounding_box(xs: str, ys: str) -> Column:
    """Return the bounding box of the vertices given by two coordinate arrays."""
    return expr(
        f"struct(array_min({xs}) AS xmin, array_min({ys}) AS ymin, array_max({xs}) AS xmax, array_max({ys}) AS ymax)"
    )


def min_distance(a: str, b: str) -> Column:
    """Return the minimum distance between two boxes."""
    return expr(
        f"hypot(greatest({a}.xmin - {b}.xmax, {b}.xmin - {a}.xmax, 0D),"
        f" greatest({a}.ymin - {b}.ymax, {b}.ymin - {a}.ymax, 0D))"
    )


def z_order(box: str, bits: int = 20) -> Column:
    """Return the Z-order index of a box's lower left corner on a global grid; close indices indicate nearby boxes."""

    def spread_bits(coord: str, half_span: int) -> str:
        normalized = (
            f"least(greatest(nanvl({coord}, 0D) / {2 * half_span} + 0.5D, 0D), 1D)"
        )
        # Parsing binary digits as base 4 interleaves them with zero bits.
        return f"bigint(conv(bin(bigint({normalized} * {2**bits - 1})), 4, 10))"

    return expr(
        f"{spread_bits(f'{box}.xmin', 180)} * 2 + {spread_bits(f'{box}.ymin', 90)}"
    )
