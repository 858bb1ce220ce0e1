"""Join overlapping bounding boxes as an equi-join on grid cells.

Inequality predicates alone would be planned as a nested loop join. Instead, each row is replicated
to the cells its box covers (Patel and DeWitt, 1996), and a pair is kept only in the cell containing
the lower left corner of its intersection (Dittrich and Seeger, 2000). This removes duplicates caused
by replication while preserving duplicates in the input.

Boxes range from centimetres to the whole world, so the grid has a few levels of cell size, chosen
from statistics on both inputs. Each row is assigned a level based on its size, and a pair is joined
at the coarser of its two levels. Few boxes are assigned to the coarse levels, so those are broadcast
even when both inputs are large, which avoids shuffling the other rows once per level.
"""

import math
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, replace
from functools import partial, reduce
from itertools import accumulate, groupby, product

from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import broadcast, col, expr, lit, struct, when, xxhash64
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from geoherald.functions import boxes, geometry
from geoherald.operators import skew
from geoherald.operators.skew import JoinLimits
from geoherald.session import estimated_bytes, materialize, repartition_if_small

BBOX_COLUMN = "geometry_bbox"
_CELL_KEYS = ["_lane", "_cell_x", "_cell_y"]
EXTENT_COLUMNS = ["_x0", "_y0", "_x1", "_y1", "_size"]

# Box sizes and cell sizes ("levels") are powers of two, identified by their exponents.
_MIN_SIZE_CLASS = -20
_BASE_LEVEL_OFFSET = 3
_LEVEL_STEP = 4
_MAX_LEVEL_SPAN = 7

_MAX_COORDINATE = 2.0**38
_ROW_OVERHEAD_BYTES = 32

# Maps each size class to the lanes its rows are replicated to. A lane is a level plus a flag for
# whether it is the assigned level of the larger input's row. The flag prevents two rows from being
# joined at a level that neither is assigned to.
Lanes = dict[int, list[tuple[int, bool]]]


@dataclass(frozen=True)
class SizeClass:
    """Statistics for the rows of one input whose longer box side is in ``(2 ** (size - 1), 2 ** size]``.

    ``repeats`` counts the rows whose large geometry duplicates that of an earlier row.
    """

    size: int
    rows: int
    total_bytes: int
    outline_bytes: int
    area: float
    half_perimeter: float
    repeats: int = 0

    def extra_bytes(self, level: int) -> float:
        """Estimate the bytes that replication at ``level`` adds beyond one copy per row."""
        return (
            (self.area / 4.0**level + self.half_perimeter / 2.0**level)
            * self.total_bytes
            / self.rows
        )

    def most_bytes(self, level: int) -> int:
        """Return an upper bound on the total bytes after replication at ``level``."""
        return (int(2.0 ** (self.size - level)) + 2) ** 2 * self.total_bytes


@dataclass(frozen=True)
class JoinSide:
    """One join input: its candidate rows and its size class statistics (``census``).

    ``outlines`` holds each distinct large ``geometry`` with its ``_size``. ``unreadable`` holds the rows
    with an unreadable geometry, if requested during profiling. ``table`` is the full input.
    """

    rows: DataFrame
    census: list[SizeClass]
    outlines: DataFrame
    unreadable: DataFrame | None
    table: "Measured"

    @property
    def total_bytes(self) -> int:
        return sum(size_class.total_bytes for size_class in self.census)

    @property
    def outline_bytes(self) -> int:
        return sum(size_class.outline_bytes for size_class in self.census)

    @property
    def is_mostly_repeats(self) -> bool:
        return (
            sum(2 * size_class.repeats - size_class.rows for size_class in self.census)
            > 0
        )


@dataclass(frozen=True)
class Measured:
    """A profiled table, reusable across joins as long as the underlying data doesn't change.

    ``hulls`` holds the total bounds of each size class. ``outlines`` and ``unreadable`` are as in
    :class:`JoinSide`, and each outline has the total bounds of its rows as ``box``. ``broadcasts`` caches
    the outlines broadcast by earlier joins, keyed by their size classes.
    """

    rows: DataFrame
    census: list[SizeClass]
    hulls: list[Row]
    outlines: DataFrame
    unreadable: DataFrame | None
    broadcasts: dict[frozenset[int], Broadcast] = field(
        default_factory=dict, compare=False
    )

    def facing(self, other: "Measured") -> JoinSide:
        """Filter to the bounds of ``other``. Predicate pushdown skips most of a spatially clustered table."""
        pruned_df = self.rows.filter(
            boxes.is_complete(BBOX_COLUMN)
            & boxes.overlaps_total_bounds(BBOX_COLUMN, other.hulls)
        )
        outlines = self.outlines.filter(
            boxes.overlaps_total_bounds("box", other.hulls)
        ).drop("box")
        return JoinSide(
            _with_extent(pruned_df), self.census, outlines, self.unreadable, self
        )


def measure(
    tables: Sequence[DataFrame],
    limits: JoinLimits,
    find_unreadable: bool = False,
    keep: Callable[[DataFrame], DataFrame] = materialize,
) -> list[Measured]:
    """Profile tables into at most 60 size classes each and extract their large geometries, in a single pass.

    ``keep`` persists the aggregates from that pass, or returns previously persisted ones.
    """
    row_stats = (
        _compute_row_stats(df, index, limits, find_unreadable)
        for index, df in enumerate(tables)
    )
    combined_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), row_stats
    )
    stats_df = combined_df.groupBy(
        *combined_df.drop(*EXTENT_COLUMNS, "box", "row_bytes").columns, "_size"
    ).agg(
        expr("count(*) AS rows"),
        expr("sum(row_bytes) AS bytes"),
        expr("sum((_x1 - _x0) * (_y1 - _y0)) AS area"),
        expr("sum(_x1 - _x0 + _y1 - _y0) AS half_perimeter"),
        boxes.hull("box").alias("box"),
    )
    if any("geometry" in df.columns for df in tables):
        stats_df = keep(stats_df)
    totals = expr(
        "struct(_size, sum(rows), sum(bytes), sum(coalesce(octet_length(outline), 0)), sum(area), sum(half_perimeter),"
        " sum(if(outline IS NULL, 0, rows - 1)))"
    )
    with_bbox_df = stats_df.filter("has_box")
    size_stats = (
        with_bbox_df.groupBy("side", "_size")
        .agg(totals.alias("totals"), boxes.hull("box").alias("hull"))
        .collect()
    )

    def build_profile(index: int) -> Measured:
        table_stats = [row for row in size_stats if row.side == index]
        unreadable_column = f"unreadable_{index}"
        outlines = with_bbox_df.filter(f"side = {index} AND outline IS NOT NULL")
        outlines = outlines.selectExpr("_size", "outline AS geometry", "box")
        unreadable = None
        if find_unreadable:
            exploded_df = stats_df.filter(
                f"{unreadable_column} IS NOT NULL"
            ).selectExpr(unreadable_column, "explode(sequence(1, rows))")
            unreadable = exploded_df.select(f"{unreadable_column}.*")
        size_classes = [SizeClass(*row.totals) for row in table_stats]
        return Measured(
            tables[index],
            size_classes,
            [row.hull for row in table_stats],
            outlines,
            unreadable,
        )

    return [build_profile(index) for index in range(len(tables))]


def profile_join_inputs(
    left: DataFrame | Measured,
    right: DataFrame,
    limits: JoinLimits,
    find_unreadable: bool = False,
) -> tuple[JoinSide, JoinSide]:
    """Profile both inputs and filter each to the other's bounds. An existing profile of ``left`` is reused."""
    if isinstance(left, Measured):
        (right,) = measure(
            [right if find_unreadable else _prune_to_bounds(right, left.rows, limits)],
            limits,
            find_unreadable,
        )
    else:
        inputs = (
            (left, right)
            if find_unreadable
            else (
                _prune_to_bounds(left, right, limits),
                _prune_to_bounds(right, left, limits),
            )
        )
        left, right = measure(inputs, limits, find_unreadable)
    return left.facing(right), right.facing(left)


def _prune_to_bounds(
    df: DataFrame, other_df: DataFrame, limits: JoinLimits
) -> DataFrame:
    """Filter a large input to the bounds of a much smaller one, so that profiling also skips most of it."""
    size_bytes = estimated_bytes(df)
    if size_bytes <= limits.broadcast_bytes or size_bytes <= 16 * estimated_bytes(
        other_df
    ):
        return df
    (bounds,) = (
        other_df.filter(boxes.is_complete(BBOX_COLUMN))
        .agg(boxes.hull(BBOX_COLUMN))
        .first()
    )
    return df.filter(
        boxes.overlaps_total_bounds(
            BBOX_COLUMN, [] if bounds.xmin is None else [bounds]
        )
    )


def _compute_row_stats(
    df: DataFrame, side: int, limits: JoinLimits, find_unreadable: bool
) -> DataFrame:
    columns = [
        lit(side).alias("side"),
        *EXTENT_COLUMNS,
        col(BBOX_COLUMN).alias("box"),
        *map(expr, _byte_size_exprs(df, limits)),
    ]
    if find_unreadable:
        is_unreadable = geometry.describe("geometry").state == "unreadable"
        columns.append(
            when(is_unreadable, struct(*df.columns)).alias(f"unreadable_{side}")
        )
    return _with_extent(df).select(
        *columns, boxes.is_complete(BBOX_COLUMN).alias("has_box")
    )


def _with_extent(df: DataFrame) -> DataFrame:
    """Add the extent and size class of each complete bounding box.

    An inverted box can only overlap a box containing its minimum, so its extent collapses to that
    minimum. Out-of-range and infinite coordinates are clamped, which preserves their order.
    """

    def clamp(value: str) -> str:
        return (
            f"least(greatest(double({value}), {-_MAX_COORDINATE}D), {_MAX_COORDINATE}D)"
        )

    return df.selectExpr(
        "*",
        *(f"{clamp(f'{BBOX_COLUMN}.{axis}min')} AS _{axis}0" for axis in "xy"),
        *(
            f"{clamp(f'greatest({BBOX_COLUMN}.{axis}min, {BBOX_COLUMN}.{axis}max)')} AS _{axis}1"
            for axis in "xy"
        ),
        f"int(ceil(log2(greatest(_x1 - _x0, _y1 - _y0, {2.0**_MIN_SIZE_CLASS}D)))) AS _size",
    )


def _byte_size_exprs(df: DataFrame, limits: JoinLimits) -> tuple[str, str]:
    """Return SQL expressions for a row's payload size in the join, and for its geometry if too large to inline."""

    def build_size_expr(name: str, data_type: DataType) -> str:
        if isinstance(data_type, StructType):
            return " + ".join(
                build_size_expr(f"{name}.`{field.name}`", field.dataType)
                for field in data_type
            )
        if isinstance(data_type, (ArrayType, MapType)):
            return build_size_expr(f"to_json({name})", StringType())
        return (
            f"8L + coalesce(octet_length({name}), 0)"
            if isinstance(data_type, (StringType, BinaryType))
            else "8L"
        )

    row_size_expr = " + ".join(
        build_size_expr(f"`{column.name}`", column.dataType) for column in df.schema
    )
    outline_expr = "binary(NULL)"
    if "geometry" in df.columns:
        outline_expr = (
            f"if(octet_length(geometry) > {limits.inline_bytes}, geometry, NULL)"
        )
    payload_size_expr = f"{_ROW_OVERHEAD_BYTES} + {row_size_expr} - coalesce(octet_length({outline_expr}), 0)"
    return f"{payload_size_expr} AS row_bytes", f"{outline_expr} AS outline"


def _base_level(size_classes: list[SizeClass]) -> int:
    """Return a grid level at which the median box usually fits in a single cell."""
    by_size = sorted(size_classes, key=lambda size_class: size_class.size)
    cumulative_counts = list(accumulate(size_class.rows for size_class in by_size))
    median = next(
        (
            size_class.size
            for size_class, count in zip(by_size, cumulative_counts)
            if 2 * count >= cumulative_counts[-1]
        ),
        0,
    )
    return median + _BASE_LEVEL_OFFSET


def assign_grid_levels(
    small: list[SizeClass],
    large: list[SizeClass],
    level_bytes: float,
    coarse_bytes: float = math.inf,
) -> dict[int, int]:
    """Map each size class to a grid level.

    Larger boxes stay on a level while replicating them costs no more than ``level_bytes``, the cost
    of an additional level. Smaller boxes get finer levels only when both inputs have enough of them
    to overload a cell. Above the base level, a size class moves to a coarser level if it would exceed
    ``coarse_bytes``.
    """
    size_classes = small + large
    sizes = sorted({c.size for c in size_classes})
    total_rows = sum(c.rows for c in size_classes)

    def fits_budget(size: int, level: int) -> bool:
        matching_classes = [c for c in size_classes if c.size == size]
        if (
            size - level > _MAX_LEVEL_SPAN
            or sum(c.extra_bytes(level) for c in matching_classes) > level_bytes
        ):
            return False
        return (
            level == base_level
            or sum(c.most_bytes(level) for c in matching_classes) <= coarse_bytes
        )

    def needs_finer_level(max_size: int) -> bool:
        small_count, large_count = (
            sum(c.rows for c in side if c.size <= max_size) for side in (small, large)
        )
        return small_count * large_count > 32 * total_rows

    level_by_size = {}
    level = base_level = _base_level(size_classes)
    for size in (size for size in sizes if size >= base_level):
        if not fits_budget(size, level):
            level = next(
                (
                    candidate
                    for candidate in range(level + _LEVEL_STEP, size + 2)
                    if fits_budget(size, candidate)
                ),
                size + 2,
            )
        level_by_size[size] = level
    level = base_level
    for size in (size for size in reversed(sizes) if size < base_level):
        while size < level - _LEVEL_STEP and needs_finer_level(size):
            level -= _LEVEL_STEP
        level_by_size[size] = level
    return level_by_size


def _assign_lanes(
    small: JoinSide, large: JoinSide, level_bytes: float, coarse_bytes: float = math.inf
) -> tuple[Lanes, Lanes]:
    level_by_size = assign_grid_levels(
        small.census, large.census, level_bytes, coarse_bytes
    )
    small_lanes, large_lanes = (
        {c.size: set() for c in side.census} for side in (small, large)
    )
    for small_size in small_lanes:
        for large_size in large_lanes:
            level = max(level_by_size[small_size], level_by_size[large_size])
            lane = (level, level == level_by_size[large_size])
            small_lanes[small_size].add(lane)
            large_lanes[large_size].add(lane)
    return tuple(
        {size: sorted(lanes[size]) for size in sorted(lanes)}
        for lanes in (small_lanes, large_lanes)
    )


def _explode_to_cells(df: DataFrame, lanes: Lanes, side_name: str) -> DataFrame:
    """Replicate each row per lane and cell. The ``_<side_name>_rim`` bitmask flags its first grid column and row."""
    cases = "".join(
        f" WHEN _size IN ({', '.join(map(str, sizes))}) THEN array("
        + ", ".join(
            f"({2 * level + is_large_side_level} AS _lane, {2.0**-level}D AS _scale)"
            for level, is_large_side_level in class_lanes
        )
        + ")"
        for class_lanes, sizes in groupby(lanes, lanes.get)
        if class_lanes
    )
    if cases:
        cases += " ELSE raise_error('An input of the spatial join changed while it was being read.')"
    payload_columns = [
        f"`{column}`"
        for column in df.columns
        if column not in (BBOX_COLUMN, *EXTENT_COLUMNS)
    ]
    return (
        df.selectExpr(
            "*",
            f"inline(CASE{cases or ' WHEN false THEN array((0 AS _lane, 1D AS _scale))'} END)",
        )
        .selectExpr(
            "*",
            "posexplode(sequence(floor(_x0 * _scale), floor(_x1 * _scale))) AS (_column, _cell_x)",
        )
        .selectExpr(
            "*",
            "posexplode(sequence(floor(_y0 * _scale), floor(_y1 * _scale))) AS (_row, _cell_y)",
        )
        .selectExpr(
            *payload_columns,
            *_CELL_KEYS,
            f"{BBOX_COLUMN} AS _{side_name}_box",
            f"int(_column = 0) + 2 * int(_row = 0) AS _{side_name}_rim",
        )
    )


def join_sides(
    left: JoinSide, right: JoinSide, limits: JoinLimits, condition: Column | None = None
) -> DataFrame:
    """Return each pair of rows with overlapping boxes exactly once, with all columns except the boxes."""
    small, large = sorted((left, right), key=lambda side: side.total_bytes)
    # An additional level costs only a lookup per row in a broadcast join, but a copy in a shuffle join.
    small_lanes, large_lanes = _assign_lanes(small, large, small.total_bytes / 2)
    if (
        sum(
            c.most_bytes(level)
            for c in small.census
            for level, _ in small_lanes[c.size]
        )
        <= limits.broadcast_bytes
    ):
        candidates = _broadcast_join(small, large, small_lanes, large_lanes)
    else:
        candidates = _join_with_best_plan(small, large, limits)

    # Deduplicate by reference point: the intersection's corner is in the cell that lies in the
    # first column of either box and the first row of either box.
    predicate = expr("(_small_rim | _large_rim) = 3") & boxes.overlaps(
        "_small_box", "_large_box"
    )
    pairs = candidates.filter(predicate if condition is None else predicate & condition)
    return pairs.drop(
        *_CELL_KEYS, "_small_box", "_large_box", "_small_rim", "_large_rim"
    )


def _broadcast_join(
    small: JoinSide, large: JoinSide, small_lanes: Lanes, large_lanes: Lanes
) -> DataFrame:
    # Sort spatially so that consecutive pairs share geometries and each is decoded less often.
    x_bucket = expr(f"floor(_x0 / {2.0 ** _base_level(large.census)}D)")
    sorted_df = repartition_if_small(
        large.rows, size_bytes=large.total_bytes
    ).sortWithinPartitions(x_bucket, "_y0")
    small_cells = _explode_to_cells(small.rows, small_lanes, "small")
    return _explode_to_cells(sorted_df, large_lanes, "large").join(
        broadcast(small_cells), _CELL_KEYS
    )


def _assign_join_strategies(
    sides: tuple[JoinSide, JoinSide], lanes: tuple[Lanes, Lanes], broadcast_budget: int
) -> dict[str | None, tuple[Lanes, Lanes]]:
    """Group lanes by the side to broadcast: 'small', 'large', or None once ``broadcast_budget`` is exhausted."""
    small_bytes, large_bytes = bytes_by_side = Counter(), Counter()
    for side, side_lanes, lane_bytes in zip(sides, lanes, bytes_by_side):
        for size_class in side.census:
            lane_bytes.update(
                {
                    lane: size_class.most_bytes(lane[0])
                    for lane in side_lanes[size_class.size]
                }
            )
    strategy_by_lane = {}
    for min_bytes, lane in sorted(
        (min(small_bytes[lane], large_bytes[lane]), lane) for lane in small_bytes
    ):
        broadcast_budget -= min_bytes
        strategy_by_lane[lane] = (
            None
            if broadcast_budget < 0
            else "small" if min_bytes == small_bytes[lane] else "large"
        )

    def filter_lanes(strategy: str | None, side_lanes: Lanes) -> Lanes:
        return {
            size: [
                lane for lane in side_lanes[size] if strategy_by_lane[lane] == strategy
            ]
            for size in side_lanes
        }

    return {
        strategy: (filter_lanes(strategy, lanes[0]), filter_lanes(strategy, lanes[1]))
        for strategy in dict.fromkeys(strategy_by_lane.values())
    }


def _join_with_best_plan(
    small: JoinSide, large: JoinSide, limits: JoinLimits
) -> DataFrame:
    """Compare a few grid level assignments and join with the one that has the smallest estimated shuffle."""
    sides = (small, large)
    broadcast_budget = limits.broadcast_bytes

    def estimate_shuffle_bytes(plan: dict[str | None, tuple[Lanes, Lanes]]) -> float:
        shuffled_classes = (
            (c, lanes[c.size])
            for side, lanes in zip(sides, plan.get(None, ()))
            for c in side.census
        )
        return sum(
            c.total_bytes + c.extra_bytes(level)
            for c, class_lanes in shuffled_classes
            for level, _ in class_lanes
        )

    def filter_to_lanes(side: JoinSide, lanes: Lanes) -> JoinSide:
        return replace(
            side,
            rows=side.rows.filter(
                ~col("_size").isin([size for size in lanes if not lanes[size]])
            ),
        )

    def join_lanes(broadcast_side: str | None, lanes: tuple[Lanes, Lanes]) -> DataFrame:
        filtered_sides = list(map(filter_to_lanes, sides, lanes))
        if broadcast_side is None:
            return _shuffle_join(*filtered_sides, *lanes)
        cell_dfs = {
            name: _explode_to_cells(side.rows, side_lanes, name)
            for name, side, side_lanes in zip(("small", "large"), filtered_sides, lanes)
        }
        return cell_dfs["large" if broadcast_side == "small" else "small"].join(
            broadcast(cell_dfs[broadcast_side]), _CELL_KEYS
        )

    budgets = product(
        (large.total_bytes / 4, large.total_bytes / 32),
        (math.inf, broadcast_budget / 16),
    )
    best_plan = min(
        (
            _assign_join_strategies(
                sides, _assign_lanes(small, large, *budget), broadcast_budget
            )
            for budget in budgets
        ),
        key=estimate_shuffle_bytes,
    )
    return reduce(
        DataFrame.unionByName, (join_lanes(*subplan) for subplan in best_plan.items())
    )


def _shuffle_join(
    small: JoinSide, large: JoinSide, small_lanes: Lanes, large_lanes: Lanes
) -> DataFrame:
    inputs = (large.rows, large_lanes, "large"), (small.rows, small_lanes, "small")
    fraction = skew.get_sample_fraction(small.rows.sparkSession)
    hot_keys = skew.find_hot_keys(
        _CELL_KEYS,
        *(
            _explode_to_cells(df.sample(fraction, seed=0), *layout)
            for df, *layout in inputs
        ),
    )
    cell_dfs = [_explode_to_cells(*side) for side in inputs]
    if not all(
        is_large_side_level
        for lanes in large_lanes.values()
        for _, is_large_side_level in lanes
    ):
        cell_dfs = _prune_unmatched_cells(cell_dfs)
    # Force a sort-merge join: Catalyst's size estimate ignores cell replication, so it must not auto-broadcast.
    return skew.salted_join(*cell_dfs, _CELL_KEYS, hot_keys, strategy="merge")


def _prune_unmatched_cells(cell_dfs: list[DataFrame]) -> list[DataFrame]:
    """Keep only cells present in both inputs, in lanes coarser than the larger input's assigned level.

    Pruning is skipped if there are too many shared cells to broadcast cheaply.
    """
    is_coarser_lane = expr("_lane % 2 = 0")
    cell_hash = xxhash64(*_CELL_KEYS)
    left_keys, right_keys = (
        df.filter(is_coarser_lane).select(cell_hash.alias("_met")).distinct()
        for df in cell_dfs
    )
    shared_keys = materialize(left_keys.join(right_keys.hint("merge"), "_met"))
    if (
        estimated_bytes(shared_keys)
        > JoinLimits.of(shared_keys.sparkSession).broadcast_bytes // 8
    ):
        return cell_dfs
    flagged_dfs = (
        df.join(broadcast(shared_keys), cell_hash == col("_met"), "left")
        for df in cell_dfs
    )
    return [
        df.filter(~is_coarser_lane | col("_met").isNotNull()).drop("_met")
        for df in flagged_dfs
    ]
