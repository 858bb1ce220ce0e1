"""Refinement step of the spatial join: evaluate the exact predicate on the grid join's candidate pairs.

Small geometries are inlined in each pair. A large geometry (an "outline") is replaced by its
digest and is never copied per pair. Outlines are broadcast up to the broadcast limit, and
the rest are cogrouped with their pairs in groups of bounded size.

If most rows of an input have duplicate outlines, each distinct shape is joined and tested once,
and the original rows are joined back afterwards.
"""

import math
from collections.abc import Sequence
from dataclasses import replace
from functools import reduce
from threading import Lock

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when
from pyspark.sql.types import StructType

from geoherald.functions.geometry import SpatialPredicate, merge_broadcast_geometries
from geoherald.operators.grid import (
    BBOX_COLUMN,
    EXTENT_COLUMNS,
    Measured,
    JoinSide,
    join_sides,
)
from geoherald.operators.skew import JoinLimits, join_many_to_many, look_up
from geoherald.session import materialize, materialize_compressed, shuffle_partitions

_DIGEST_EXPR = "unhex(sha2(geometry, 256))"
# Each side's geometry or digest, and the size in bytes of any geometry still to be fetched.
_GEOMETRY_COLUMNS = ("_left", "_right", "_left_bytes", "_right_bytes")
_PAIR_OVERHEAD_BYTES = 512
_broadcast_lock = Lock()


def refine_candidates(
    sides: tuple[JoinSide, JoinSide],
    test: SpatialPredicate,
    keep: str,
    condition: Column | None = None,
    drop_columns: Sequence[str] = (),
) -> DataFrame:
    """Return pairs with overlapping bounding boxes whose ``test`` result satisfies the SQL filter ``keep``.

    ``drop_columns`` are only needed by ``condition`` and are dropped after the grid join.
    """
    spark = sides[0].rows.sparkSession
    limits = JoinLimits.of(spark)
    is_outline = f"octet_length(geometry) > {limits.inline_bytes}"
    max_cogroup_size = _max_non_broadcast_size(sides, limits)
    needs_cogroup = f"{is_outline} AND _size <= double('{max_cogroup_size}')"

    def replace_outlines_with_digests(side: JoinSide, name: str) -> JoinSide:
        rows = side.rows.selectExpr(
            "* EXCEPT (geometry)",
            f"if({is_outline}, {_DIGEST_EXPR}, geometry) AS _{name}",
            f"if({needs_cogroup}, octet_length(geometry), 0) AS _{name}_bytes",
        )
        return replace(side, rows=rows)

    def select_outlines(filter_expr: str) -> DataFrame:
        outline_dfs = [
            side.outlines.filter(filter_expr).select("geometry")
            for side in sides
            if side.outline_bytes
        ]
        return reduce(DataFrame.union, outline_dfs).selectExpr(
            f"{_DIGEST_EXPR} AS digest", "geometry"
        )

    broadcasts = [
        broadcast
        for side in sides
        if (broadcast := _broadcast_outlines(side.table, max_cogroup_size))
    ]
    compact_sides = {
        name: replace_outlines_with_digests(side, name)
        for side, name in zip(sides, ("left", "right"))
    }
    original_rows = {}
    for name, side in compact_sides.items():
        if condition is None and side.is_mostly_repeats:
            compact_sides[name], original_rows[name] = _deduplicate_shapes(side, name)

    pairs = join_sides(*compact_sides.values(), limits, condition).drop(*drop_columns)
    pairs = pairs.withColumn(
        test.outcome.name, test.column("_left", "_right", broadcasts)
    )
    if max_cogroup_size == -math.inf:
        return _restore_duplicate_rows(
            pairs.filter(keep).drop(*_GEOMETRY_COLUMNS), original_rows
        )

    # Materialize evaluated pairs (without geometries) together with pending ones, so the grid join runs only once.
    is_pending = expr("_left_bytes + _right_bytes > 0")
    pairs = pairs.filter(is_pending | expr(keep))
    pairs = pairs.withColumns(
        {side: when(is_pending, col(side)) for side in ("_left", "_right")}
    )
    pairs = materialize_compressed(pairs)
    grouped_pairs = _assign_groups(
        pairs.filter(is_pending).drop(test.outcome.name), limits
    )
    evaluated = _evaluate_groups(
        grouped_pairs,
        _replicate_outlines(select_outlines(needs_cogroup), grouped_pairs),
        test,
        broadcasts,
    )
    return _restore_duplicate_rows(
        pairs.filter(~is_pending)
        .drop(*_GEOMETRY_COLUMNS)
        .unionByName(evaluated.filter(keep)),
        original_rows,
    )


def _deduplicate_shapes(side: JoinSide, name: str) -> tuple[JoinSide, DataFrame]:
    """Split a side into distinct geometry/box rows and every row's other columns, both keyed by ``_<name>_shape``."""
    shape_key = f"_{name}_shape"
    shape_columns = [f"_{name}", f"_{name}_bytes", BBOX_COLUMN, *EXTENT_COLUMNS]
    rows = materialize(
        side.rows.withColumn(
            shape_key,
            expr(f"unhex(sha2(to_json(struct(_{name}, {BBOX_COLUMN})), 256))"),
        )
    )
    return replace(
        side, rows=rows.select(shape_key, *shape_columns).distinct()
    ), rows.drop(*shape_columns)


def _restore_duplicate_rows(
    pairs: DataFrame, original_rows: dict[str, DataFrame]
) -> DataFrame:
    for name, rows in original_rows.items():
        pairs = join_many_to_many(materialize(pairs), rows, f"_{name}_shape").drop(
            f"_{name}_shape"
        )
    return pairs


def _max_non_broadcast_size(
    sides: tuple[JoinSide, JoinSide], limits: JoinLimits
) -> float:
    """Return the largest size class that doesn't fit the broadcast budget, or ``-inf`` if all fit.

    Outlines with the largest bounding boxes appear in the most pairs, so they are broadcast first.
    """
    # Every Python worker holds its own copy, hence the lower limit.
    remaining_bytes = limits.broadcast_bytes // 4
    for size_class in sorted(sides[0].census + sides[1].census, key=lambda c: -c.size):
        remaining_bytes -= size_class.outline_bytes
        if remaining_bytes < 0:
            return size_class.size
    return -math.inf


def _broadcast_outlines(table: Measured, max_cogroup_size: float) -> Broadcast | None:
    """Broadcast any outlines above ``max_cogroup_size``, caching the result so repeated joins collect them once."""
    sizes = frozenset(
        c.size for c in table.census if c.outline_bytes and c.size > max_cogroup_size
    )
    with _broadcast_lock:
        if sizes and sizes not in table.broadcasts:
            outlines = table.outlines.filter(col("_size").isin(*sizes)).selectExpr(
                f"{_DIGEST_EXPR} AS digest", "geometry"
            )
            table.broadcasts[sizes] = outlines.sparkSession.sparkContext.broadcast(
                _index_by_digest(outlines.toArrow())
            )
    return table.broadcasts.get(sizes)


def _index_by_digest(outlines: pa.Table) -> dict[bytes, bytes]:
    return dict(zip(outlines["digest"].to_pylist(), outlines["geometry"].to_pylist()))


def _assign_groups(pairs: DataFrame, limits: JoinLimits) -> DataFrame:
    """Assign each pair a ``_group`` by hashing the digest of its larger outline (``_host``).

    Outlines with many pairs are salted so that each salt fits ``group_bytes``, while those with few
    pairs share a group. The source file name and row index spread identical pairs across salts.
    """
    pairs = pairs.selectExpr(
        "*",
        "if(_left_bytes >= _right_bytes, _left, _right) AS _host",
        f"least(_left_bytes, _right_bytes) + {limits.inline_bytes + _PAIR_OVERHEAD_BYTES} AS _weight",
        "xxhash64(_metadata.file_name, _metadata.row_index) AS _pair",
    )
    outline_stats = pairs.groupBy("_host").agg(
        expr("sum(_weight) + max(greatest(_left_bytes, _right_bytes)) AS _load"),
        expr(f"ceil(sum(_weight) / {limits.group_bytes}) AS _salts"),
    )
    outline_stats = materialize(outline_stats)
    num_groups = (
        outline_stats.agg(F.sum("_load")).first()[0] or 0
    ) // limits.group_bytes + 1
    return (
        look_up(
            pairs, outline_stats.filter("_salts > 1").drop("_load"), "_host", "left"
        )
        .withColumn(
            "_group",
            expr(
                f"pmod(xxhash64(_host, pmod(_pair, coalesce(_salts, 1))), {num_groups})"
            ),
        )
        .drop("_host", "_weight", "_pair", "_salts")
    )


def _replicate_outlines(outlines: DataFrame, grouped_pairs: DataFrame) -> DataFrame:
    """Replicate each outline once per group that references it (``_needed_by``).

    An outline needed by n groups fans out in two stages of about sqrt(n), so no single task writes all copies.
    """
    digests_expr = "array_compact(array(if(_left_bytes > 0, _left, NULL), if(_right_bytes > 0, _right, NULL)))"
    references = materialize(
        grouped_pairs.selectExpr(
            "_group AS _needed_by", f"explode({digests_expr}) AS digest"
        ).distinct()
    )
    salt_counts = references.groupBy("digest").agg(
        expr("ceil(sqrt(count(*))) AS relays")
    )
    replicas = outlines.dropDuplicates(["digest"]).join(salt_counts, "digest")
    replicas = replicas.selectExpr(
        "digest", "geometry", "explode(sequence(0, relays - 1)) AS relay"
    )
    salted_references = references.join(salt_counts, "digest").withColumn(
        "relay", expr("pmod(xxhash64(_needed_by), relays)")
    )
    join_keys = ["digest", "relay"]
    return salted_references.repartition(*join_keys).join(
        replicas.repartition(*join_keys).hint("merge"), join_keys
    )


def _evaluate_groups(
    grouped_pairs: DataFrame,
    outlines: DataFrame,
    test: SpatialPredicate,
    broadcasts: list[Broadcast],
) -> DataFrame:
    passthrough_schema = grouped_pairs.drop("_group", *_GEOMETRY_COLUMNS).schema

    def evaluate_group(pairs: pa.Table, group_outlines: pa.Table) -> pa.Table:
        geometry_by_digest = _index_by_digest(
            group_outlines
        ) | merge_broadcast_geometries(broadcasts)
        outcomes = test.run(
            pairs["_left"].combine_chunks(),
            pairs["_right"].combine_chunks(),
            geometry_by_digest,
        )
        return pairs.append_column(test.outcome, outcomes).select(
            [*passthrough_schema.names, test.outcome.name]
        )

    # Digests make the shuffle look small, so AQE would otherwise coalesce it into too few partitions.
    num_partitions = shuffle_partitions(grouped_pairs.sparkSession)
    grouped_pairs = grouped_pairs.repartition(num_partitions, "_group")
    outlines = outlines.repartition(num_partitions, "_needed_by")
    cogroups = grouped_pairs.groupBy("_group").cogroup(outlines.groupBy("_needed_by"))
    return cogroups.applyInArrow(
        evaluate_group,
        StructType([*passthrough_schema]).add(test.outcome.name, test.data_type),
    )
