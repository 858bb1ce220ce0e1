"""Split data into size-limited units for delivery: the map into quadtree cells, and impact lists into messages."""

import math
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, shiftright

from geoherald.operators.ordered import with_row_index
from geoherald.session import materialize

MAX_MESSAGE_BYTES = 256 * 1024
_ENTRY_OVERHEAD_BYTES = 8
_DEPTHS_PER_PASS = 8


def split_dense_cells(
    tiles: DataFrame, max_rows: int = 1_000, max_depth: int = 24
) -> DataFrame:
    """Build a quadtree over the bounding box centres and return one row per non-empty leaf cell.

    Cells are split until they hold at most ``max_rows`` centres or reach ``max_depth``. Each pass
    resolves eight levels from one count, and only rows in oversized cells continue to the next pass.
    """

    def cell_index_expr(axis: str, half_span: int) -> str:
        # Cell edges are exact doubles, so comparing against them corrects a division that rounded across an edge.
        width = f"{2 * half_span / 2**max_depth}D"
        approx_index = f"floor(({axis} + {half_span}) / {width})"
        return f"{approx_index} - int({axis} < {approx_index} * {width} - {half_span}) AS {axis}"

    def get_cell_columns(depth: int) -> list:
        return [
            shiftright(axis, max_depth - depth).alias(f"cell_{axis}") for axis in "xy"
        ]

    centres = tiles.selectExpr(
        *(
            f"(double(geometry_bbox.{a}min) + geometry_bbox.{a}max) / 2 AS {a}"
            for a in "xy"
        )
    )
    points = centres.filter("x >= -180 AND x < 180 AND y >= -90 AND y < 90")
    points = points.selectExpr(cell_index_expr("x", 180), cell_index_expr("y", 90))

    leaf_dfs, start_depth = [], 0
    while True:
        end_depth = min(start_depth + _DEPTHS_PER_PASS, max_depth)
        counts = materialize(
            points.groupBy(*get_cell_columns(end_depth)).agg(
                expr("count(*) AS tile_rows")
            )
        )
        cells = (
            counts.selectExpr(
                "*", f"explode(sequence({start_depth}, {end_depth})) AS depth"
            )
            .groupBy(
                "depth",
                *(
                    expr(f"shiftright(cell_{a}, {end_depth} - depth) AS cell_{a}")
                    for a in "xy"
                ),
            )
            .agg(F.sum("tile_rows").alias("tile_rows"))
        )
        sibling_window = Window.partitionBy(
            "depth", shiftright("cell_x", 1), shiftright("cell_y", 1)
        )
        cells = cells.withColumn("parent_rows", F.sum("tile_rows").over(sibling_window))
        is_leaf = f"(tile_rows <= {max_rows} OR depth = {max_depth}) AND (parent_rows > {max_rows} OR depth = 0)"
        leaf_dfs.append(cells.filter(is_leaf).drop("parent_rows"))
        oversized_cells = counts.filter(f"tile_rows > {max_rows}")
        if end_depth == max_depth or oversized_cells.isEmpty():
            return reduce(DataFrame.union, leaf_dfs)
        points = points.select("x", "y", *get_cell_columns(end_depth)).join(
            oversized_cells, ["cell_x", "cell_y"], "left_semi"
        )
        start_depth = end_depth + 1


def split_impact_list(
    pairs: DataFrame, max_bytes: int = MAX_MESSAGE_BYTES
) -> DataFrame:
    """Assign ``entry_no``, ``size_bytes`` and ``message_no`` to each distinct (``aoi_key``, ``tile_key``).

    The sorted list is bisected until each chunk fits ``max_bytes`` or has one entry. Split points depend
    only on the list's length, so one aggregation sizes all possible chunks, without recursion.
    """
    size_expr = " + ".join(
        f"coalesce(bigint(octet_length({key})), 0)" for key in ("aoi_key", "tile_key")
    )
    entries = pairs.select("aoi_key", "tile_key").distinct()
    entries = materialize(
        entries.selectExpr("*", f"{size_expr} + {_ENTRY_OVERHEAD_BYTES} AS size_bytes")
    )
    entry_count, max_entry_bytes = entries.agg(count("*"), F.max("size_bytes")).first()
    block_size = max(1, max_bytes // (max_entry_bytes or 1))
    max_depth = (math.ceil(entry_count / block_size) - 1).bit_length()

    def chunk_range_expr(depth: int | str) -> str:
        """Build SQL for the chunk containing a leaf at ``depth``; each bit of the leaf index selects a half."""
        return f"""aggregate(
            transform(array_repeat(0, {depth}), (_, step) -> bit_get(leaf, {max_depth} - 1 - step)),
            (0L AS start, {entry_count}L AS length),
            (part, half) -> (part.start + half * (part.length DIV 2) AS start, (part.length + half) DIV 2 AS length))"""

    # No leaf is longer than a block, so entries can be matched to leaves with an equi-join on the block.
    leaves = pairs.sparkSession.range(2**max_depth).toDF("leaf")
    leaves = leaves.selectExpr("leaf", f"inline(array({chunk_range_expr(max_depth)}))")
    blocks = leaves.filter("length > 0").selectExpr(
        "*",
        f"explode(sequence(start DIV {block_size}, (start + length - 1) DIV {block_size})) AS block",
    )
    entries = (
        with_row_index(entries, ["aoi_key", "tile_key"], "entry_no")
        .withColumn("block", expr(f"entry_no DIV {block_size}"))
        .join(blocks.hint("shuffle_hash"), "block")
        .filter("entry_no >= start AND entry_no < start + length")
    )
    ancestors = (
        entries.groupBy("leaf")
        .agg(F.sum("size_bytes").alias("leaf_bytes"))
        .selectExpr("*", f"explode(sequence(0, {max_depth})) AS depth")
        .selectExpr("*", f"inline(array({chunk_range_expr('depth')}))")
    )
    chunk_sizes = ancestors.groupBy("depth", "start").agg(
        F.sum("leaf_bytes").alias("part_bytes")
    )
    valid_chunks = ancestors.join(chunk_sizes, ["depth", "start"]).filter(
        f"part_bytes <= {max_bytes} OR length = 1"
    )
    start_offsets = materialize(
        valid_chunks.groupBy("leaf").agg(expr("min_by(start, depth) AS opening"))
    )
    messages = with_row_index(
        start_offsets.select("opening").distinct(), ["opening"], "message_no"
    )
    numbered_entries = entries.join(start_offsets.join(messages, "opening"), "leaf")
    return numbered_entries.select(
        "message_no", "entry_no", "aoi_key", "tile_key", "size_bytes"
    )


def summarize_messages(entries: DataFrame) -> DataFrame:
    """Return the entry count, size and first entry of each message from :func:`split_impact_list`."""
    return entries.groupBy("message_no").agg(
        expr("count(*) AS entry_count"),
        expr("sum(size_bytes) AS size_bytes"),
        expr("min_by(aoi_key, entry_no) AS first_aoi_key"),
        expr("min_by(tile_key, entry_no) AS first_tile_key"),
    )
