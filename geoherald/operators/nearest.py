"""Exact nearest neighbours without a search radius."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, percentile_approx, when, xxhash64

from geoherald.functions import boxes
from geoherald.operators.features import split_into_chains, with_exact_boxes
from geoherald.operators.matching import as_aois, as_tiles, match_pairs
from geoherald.operators.skew import look_up
from geoherald.operators.spatial_join import intersects_join
from geoherald.session import materialize, materialize_compressed

_EDGES_PER_CHAIN = 16
_SPLITS_PER_AXIS = 16
_CHAINS_PER_LEAF = 128
_RANGE_COLUMNS = ("x_range", "y_range")
# Avoids pruning a candidate whose lower bound exceeds the upper bound only by rounding error.
_BOUND_TOLERANCE_FACTOR = 1 + 1e-9


def nearest_tile_for_idle_aois(subscriptions: DataFrame, tiles: DataFrame) -> DataFrame:
    """Return the nearest tile's key and ``distance`` for each subscription key with no matches."""
    matched_keys = materialize(
        match_pairs(subscriptions, tiles).select("aoi_key").distinct()
    )
    unmatched_df = look_up(
        as_aois(subscriptions).filter("aoi_key IS NOT NULL"),
        matched_keys,
        "aoi_key",
        "left_anti",
    )
    unmatched_df = materialize(with_exact_boxes(unmatched_df).drop("stored_box"))
    return nearest_join(
        unmatched_df,
        materialize_compressed(with_exact_boxes(as_tiles(tiles)).drop("stored_box")),
    )


def nearest_join(aois: DataFrame, tiles: DataFrame) -> DataFrame:
    """Return each ``aoi_key`` with the ``distance`` and ``tile_key`` of its nearest tile.

    Both inputs must have geometries in the ``ok`` state and exact bounding boxes.
    """
    intersecting_pairs = intersects_join(aois, tiles).selectExpr(
        "aoi_key", "0D AS distance", "tile_key"
    )
    sources = split_into_chains(
        aois.select("aoi_key", "geometry").distinct(), _EDGES_PER_CHAIN
    )
    targets = split_into_chains(tiles.select("tile_key", "geometry"), _EDGES_PER_CHAIN)
    boundary_distances = _find_nearest_chains(
        sources.select("aoi_key", "xs", "ys", "box"),
        targets.selectExpr("tile_key", "xs AS tile_xs", "ys AS tile_ys"),
    )
    return (
        intersecting_pairs.union(boundary_distances)
        .union(aois.selectExpr("aoi_key", "NULL", "NULL"))
        .groupBy("aoi_key")
        .agg(
            expr(
                "min(struct(distance, tile_key)) FILTER (WHERE distance IS NOT NULL) AS closest"
            )
        )
        .select("aoi_key", "closest.*")
    )


def _find_nearest_chains(sources: DataFrame, targets: DataFrame) -> DataFrame:
    """Return candidate distances between source and target chains, including the minimum for each ``aoi_key``.

    Uses branch and bound over successively finer cells of the targets: any vertex in a cell gives an
    upper bound on the key's distance, and cells whose bounding box is farther away are pruned. Each
    iteration keeps only the targets in the remaining cells, until none of them needs splitting.
    Iterations carry only IDs and boxes; vertices are joined back for the chains left at the end.
    """
    sources = materialize(
        sources.selectExpr("*", "monotonically_increasing_id() AS chain", "0L AS cell")
    )
    targets = materialize_compressed(
        targets.selectExpr("*", "monotonically_increasing_id() AS target")
    )
    targets = targets.withColumn("tile_box", boxes.bounding_box("tile_xs", "tile_ys"))
    targets = targets.selectExpr("*", "tile_xs[0] AS x", "tile_ys[0] AS y")
    frontier = sources.selectExpr(
        "aoi_key", "chain", "box", "cell", "double('inf') AS bound"
    )
    assignments = targets.selectExpr(
        "target", "tile_box", "x", "y", "0L AS cell", "0L AS child"
    )
    active_cells = materialize(_summarize_child_cells(assignments))
    while not active_cells.filter("x_range IS NOT NULL").isEmpty():
        assignments = look_up(
            assignments,
            active_cells.select("child", *_RANGE_COLUMNS).distinct(),
            "child",
        )
        assignments = assignments.withColumn("cell", assignments.child).withColumn(
            "child", _child_cell()
        )
        assignments = materialize_compressed(assignments.drop(*_RANGE_COLUMNS))
        expanded_df = _expand_frontier(
            frontier, materialize(_summarize_child_cells(assignments))
        )
        active_cells = materialize(
            expanded_df.select(
                "aoi_key", "chain", "box", "bound", "child", *_RANGE_COLUMNS
            )
        )
        frontier = active_cells.drop(*_RANGE_COLUMNS).withColumnRenamed("child", "cell")

    leaf_assignments = look_up(
        assignments, active_cells.select("child").distinct(), "child", "left_semi"
    )
    targets = targets.join(
        leaf_assignments.selectExpr("target", "child AS cell"), "target"
    ).drop("target")
    deduped_targets = targets.groupBy(*targets.drop("tile_key").columns).agg(
        F.min("tile_key").alias("tile_key")
    )
    pairs = _expand_frontier(frontier, materialize(deduped_targets)).select(
        "aoi_key", "chain", "tile_key", "tile_xs", "tile_ys"
    )
    return _chain_distances(pairs.join(sources.select("chain", "xs", "ys"), "chain"))


def _summarize_child_cells(assignments: DataFrame) -> DataFrame:
    """Return each ``child`` cell's bounds, one vertex and, if it needs splitting, its range of chain start points.

    A cell needs splitting if it has too many chains and they don't all start at the same point. Ranges
    exclude outliers where possible. Those fall into edge subcells, which get their own ranges next.
    """
    cells = assignments.groupBy("cell", "child").agg(
        boxes.hull("tile_box").alias("tile_box"),
        *map(expr, ("min(x) AS x", "min_by(y, x) AS y", "count(*) AS chains")),
        *(
            percentile_approx(axis, [0.0, 0.01, 0.99, 1.0], 200).alias(f"{axis}s")
            for axis in "xy"
        ),
    )
    needs_split = expr(
        f"chains > {_CHAINS_PER_LEAF} AND (xs[0] < xs[3] OR ys[0] < ys[3])"
    )
    spans = (
        expr(
            f"if({axis}s[1] < {axis}s[2], array({axis}s[1], {axis}s[2]), array({axis}s[0], {axis}s[3]))"
        )
        for axis in "xy"
    )
    ranges = {
        name: when(needs_split, span) for name, span in zip(_RANGE_COLUMNS, spans)
    }
    return cells.withColumns(ranges).drop("chains", "xs", "ys")


def _child_cell() -> Column:
    """Return the ID of the subcell where a chain starts. The two ends of a range always map to different subcells."""
    bucket_exprs = (
        f"CASE WHEN {axis} <= {axis}_range[0] THEN 0 WHEN {axis} >= {axis}_range[1] THEN {_SPLITS_PER_AXIS}"
        f" ELSE floor(({axis} - {axis}_range[0]) / ({axis}_range[1] - {axis}_range[0]) * {_SPLITS_PER_AXIS}) END"
        for axis in "xy"
    )
    return xxhash64("cell", *map(expr, bucket_exprs))


def _chain_distances(pairs: DataFrame) -> DataFrame:
    """Compute the minimum distance between chains for each AOI and tile.

    Chains that don't cross are closest at a vertex of one, so test each vertex against each edge of the other.
    """
    both_directions_expr = """inline(array(
        (xs AS px, ys AS py, tile_xs AS ex, tile_ys AS ey),
        (tile_xs AS px, tile_ys AS py, xs AS ex, ys AS ey)))"""
    offsets = (
        pairs.selectExpr("aoi_key", "tile_key", both_directions_expr)
        .selectExpr("*", "posexplode(px) AS (i, x)")
        .selectExpr("*", "posexplode(ex) AS (j, x0)")
        .selectExpr(
            "aoi_key",
            "tile_key",
            "x - x0 AS ox",
            "py[i] - ey[j] AS oy",
            "coalesce(get(ex, j + 1) - x0, 0D) AS dx",
            "coalesce(get(ey, j + 1) - ey[j], 0D) AS dy",
            "least(greatest(try_divide(ox * dx + oy * dy, dx * dx + dy * dy), 0D), 1D) AS along",
        )
    )
    min_distance = expr("min(hypot(ox - along * dx, oy - along * dy)) AS distance")
    return (
        offsets.groupBy("aoi_key", "tile_key")
        .agg(min_distance)
        .select("aoi_key", "distance", "tile_key")
    )


def _expand_frontier(frontier: DataFrame, cell_contents: DataFrame) -> DataFrame:
    """Join chains to their cells' contents, tighten each key's ``bound``, and prune candidates beyond it."""
    near_x, near_y = (
        f"least(abs({axis} - box.{axis}min), abs({axis} - box.{axis}max))"
        for axis in "xy"
    )
    far_x, far_y = (
        f"greatest(abs({axis} - box.{axis}min), abs({axis} - box.{axis}max))"
        for axis in "xy"
    )
    # MINMAXDIST: each side of a chain's box contains one of its vertices (Roussopoulos, Kelley and Vincent, 1995).
    upper_bound = expr(
        f"min(least(hypot({near_x}, {far_y}), hypot({far_x}, {near_y}), bound)) AS bound"
    )
    is_within_bound = (
        boxes.min_distance("box", "tile_box") <= col("bound") * _BOUND_TOLERANCE_FACTOR
    )
    candidates = look_up(frontier, cell_contents, "cell").filter(is_within_bound)
    bounds = materialize(candidates.groupBy("aoi_key").agg(upper_bound))
    return look_up(
        candidates.drop("bound"), bounds, "aoi_key", skewed_like=frontier
    ).filter(is_within_bound)
