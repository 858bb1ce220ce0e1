"""Cheap estimates from sketches and samples."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count, expr, lit, percentile_approx

from geoherald.functions import boxes
from geoherald.operators.spatial_join import flag_candidates
from geoherald.session import materialize

_HLL_BITS = 14
_MAX_REPEATED_SHAPES = 100_000


def estimate_daily_reach(pairs: DataFrame) -> DataFrame:
    """Count matches and estimate distinct subscribers and tiles (within about 1%) per day.

    The row with a null date holds the grand total.
    """
    # Keys are hashed first because the sketch would ignore the empty string.
    daily = pairs.groupBy(expr("date(landed_at) AS day")).agg(
        expr("count(*) AS pairs"),
        expr(
            f"hll_sketch_agg(xxhash64(aoi_key), {_HLL_BITS}) FILTER (WHERE aoi_key IS NOT NULL) AS aois"
        ),
        expr(
            f"hll_sketch_agg(xxhash64(tile_key), {_HLL_BITS}) FILTER (WHERE tile_key IS NOT NULL) AS tiles"
        ),
    )
    default_total = pairs.sparkSession.range(1, numPartitions=1).selectExpr(
        "0L AS pairs"
    )
    return (
        daily.selectExpr("*", "explode(array(day, NULL)) AS landed_date")
        .unionByName(default_total, allowMissingColumns=True)
        .groupBy("landed_date")
        .agg(
            expr("sum(pairs) AS pair_count"),
            expr("hll_sketch_estimate(hll_union_agg(aois, true)) AS aoi_count"),
            expr("hll_sketch_estimate(hll_union_agg(tiles, true)) AS tile_count"),
        )
    )


def extent_quantiles(
    features: DataFrame, *group_columns: str, percents: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of bbox width, bbox height and geometry bytes over rows with a finite, non-inverted bbox."""
    measures = {
        "width": "double(geometry_bbox.xmax) - geometry_bbox.xmin",
        "height": "double(geometry_bbox.ymax) - geometry_bbox.ymin",
        "bytes": "double(coalesce(octet_length(geometry), 0))",
    }
    quantiles = [percent / 100 for percent in percents]
    sketches = [
        percentile_approx(expr(value), quantiles, 10_000).alias(name)
        for name, value in measures.items()
    ]
    return (
        features.filter(
            boxes.is_finite("geometry_bbox") & ~boxes.is_inverted("geometry_bbox")
        )
        .groupBy(*group_columns)
        .agg(expr("count(*) AS row_count"), *sketches)
        .unpivot([*group_columns, "row_count"], list(measures), "measure", "estimates")
        .selectExpr("*", "posexplode(estimates) AS (place, estimate)")
        .select(
            *group_columns,
            "measure",
            lit(list(percents))[col("place")].alias("percent"),
            "row_count",
            "estimate",
        )
    )


def estimate_match_volume(
    subscriptions: DataFrame,
    tiles: DataFrame,
    sample_fraction: float = 0.1,
    min_row_budget: int = 5_000,
) -> DataFrame:
    """Estimate the candidate and match counts of a full backfill from a sample of the tiles.

    The sample is capped at ``sample_fraction`` of the tiles or ``min_row_budget`` rows, whichever is larger.
    Rows are sampled by geometry hash, so the estimate doesn't depend on row order. That selects all copies
    of a geometry or none, so heavily duplicated geometries are always included, compared once and counted exactly.
    """
    shapes = tiles.selectExpr(
        "geometry", "geometry_bbox", "xxhash64(geometry, geometry_bbox) AS shape"
    )
    tile_rows = shapes.count()
    row_budget = max(min_row_budget, int(tile_rows * sample_fraction))
    repeat_threshold = max(
        math.ceil(2 * tile_rows / row_budget),
        math.ceil(tile_rows / _MAX_REPEATED_SHAPES),
    )
    repeated = materialize(
        shapes.groupBy("shape")
        .agg(expr("count(*) AS repeats"))
        .filter(f"repeats > {repeat_threshold}")
    )
    repeated_shapes, repeated_rows = repeated.agg(
        count("*"), expr("coalesce(sum(repeats), 0)")
    ).first()

    other_rows = tile_rows - repeated_rows
    remaining_budget = row_budget - repeated_shapes
    rate = (
        1.0
        if other_rows <= remaining_budget
        else max(
            remaining_budget - 3 * math.sqrt(remaining_budget), remaining_budget / 2
        )
        / other_rows
    )
    flagged = shapes.join(broadcast(repeated), "shape", "left").selectExpr(
        "*", "repeats IS NULL AS is_drawn"
    )
    while True:
        selected = flagged.filter(
            f"NOT is_drawn OR shape / {2.0**64}D + 0.5D <= {rate}D"
        )
        sample = materialize(
            selected.groupBy("geometry", "geometry_bbox", "is_drawn").agg(
                expr("count(*) AS copies")
            )
        )
        sampled_rows, drawn_rows = sample.agg(
            count("*"), expr("sum(copies) FILTER (WHERE is_drawn)")
        ).first()
        if sampled_rows <= row_budget:
            break
        rate *= 0.95

    weight = f"copies * if(is_drawn, {other_rows / (drawn_rows or 1)}D, 1D)"
    return flag_candidates(
        subscriptions.select("geometry", "geometry_bbox"), sample
    ).selectExpr(
        f"{tile_rows}L AS tile_rows",
        f"{subscriptions.count()}L AS subscription_rows",
        f"{sampled_rows}L AS sampled_rows",
        f"bigint(rint(coalesce(sum({weight}), 0))) AS box_pairs",
        f"bigint(rint(coalesce(sum({weight}) FILTER (WHERE is_match), 0))) AS match_pairs",
    )
