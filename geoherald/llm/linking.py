"""Find connected components of similar members in groups of any size, without materializing all pairs.

Groups are split into slices that fit in a task. A *tile* is a single slice, or two slices compared against
each other. A task tests only the pairs in a tile that it has not already connected, and emits at most
one edge per row. A pair is skipped only if its members are known to be connected.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
)

from geoherald.llm import arrays
from geoherald.llm.frames import join_by_id, store
from geoherald.operators.components import connected_components, merge_labels
from geoherald.operators.skew import look_up

# Takes a table and returns a vectorized similarity predicate over pairs of its row indices.
PairPredicate = Callable[[pa.Table], Callable[[np.ndarray, np.ndarray], np.ndarray]]
# Takes document ids and returns rows of ``group``, ``doc_id`` and ``leads``. Any two similar
# documents must share a group in which at least one of them is a leader (``leads`` is true).
RegroupFn = Callable[[DataFrame], DataFrame]

_TILE_KEY_COLUMNS = ("group", "left", "right")
# With up to this many slices outside the main component, comparing them with all members is cheaper than regrouping.
_SMALL_GROUP_SLICES = 4
# For each member kind, the kinds it must be compared with: leaders outside the group's main
# component (0), leaders inside it (1), non-leaders outside it (2), and non-leaders inside it (3).
_PARTNER_KINDS = ((0, 1, 2, 3), (0, 2), (0, 1), (0,))


def _runs(rows: pa.Table, *names: str) -> np.ndarray:
    return arrays.find_run_offsets(*(rows[name].to_numpy() for name in names))


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch input sorted by tile so that no tile is split across batches."""
    buffered = []
    for batch in filter(len, batches):
        rows = pa.Table.from_batches([*buffered, batch])
        if last_tile_start := _runs(rows, *_TILE_KEY_COLUMNS)[-2]:
            yield rows.slice(0, last_tile_start)
        buffered = rows.slice(last_tile_start).to_batches()
    if buffered:
        yield pa.Table.from_batches(buffered)


def _link_tiles(rows: pa.Table, pair_predicate: PairPredicate) -> pa.RecordBatch:
    """Link similar rows by comparing each, in vectorized steps, with the later rows of its slice or the tile's other slice."""
    tile_offsets = _runs(rows, *_TILE_KEY_COLUMNS)
    slice_offsets = _runs(rows, *_TILE_KEY_COLUMNS, "slice")
    tile_ends, slice_ends = (
        np.repeat(offsets[1:], np.diff(offsets))
        for offsets in (tile_offsets, slice_offsets)
    )
    node_ids, node_indices = arrays.dictionary(rows["node"].to_numpy())
    labels = np.arange(len(node_ids))
    are_similar = pair_predicate(rows)

    first = np.arange(len(rows))
    second = np.where(
        rows["left"].to_numpy() == rows["right"].to_numpy(), first + 1, slice_ends
    )
    while (in_tile := second < tile_ends[first]).any():
        first, second = first[in_tile], second[in_tile]
        unconnected = np.flatnonzero(
            labels[node_indices[first]] != labels[node_indices[second]]
        )
        matched = unconnected[are_similar(first[unconnected], second[unconnected])]
        labels = merge_labels(
            labels, node_indices[first[matched]], node_indices[second[matched]]
        )
        second = second + 1
    relabeled = np.flatnonzero(labels != np.arange(len(node_ids)))
    return pa.record_batch(
        {"node": node_ids[relabeled], "joined": node_ids[labels[relabeled]]}
    )


def _find_links(tiled: DataFrame, pair_predicate: PairPredicate) -> DataFrame:
    def link_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_link_tiles(rows, pair_predicate) for rows in _rebatch_by_tile(batches))

    sorted_tiles = tiled.repartition(*_TILE_KEY_COLUMNS).sortWithinPartitions(
        *_TILE_KEY_COLUMNS, "slice"
    )
    return store(sorted_tiles.mapInArrow(link_partition, "node long, joined long"))


def _tile_within_slices(members: DataFrame) -> DataFrame:
    """Build single-slice tiles. Multi-slice groups are split twice, independently, so edges within slices connect the group."""
    n_slices_expr = "bigint(ceil(group_load))"
    slice_id_expr = (
        f"cut * {n_slices_expr} + pmod(xxhash64(cut, group, doc_id), {n_slices_expr})"
    )
    assignments_expr = (
        f"transform(sequence(0, int(group_load > 1)), cut -> {slice_id_expr})"
    )
    sliced = members.selectExpr(
        "*", "doc_id AS node", f"explode({assignments_expr}) AS slice"
    )
    return sliced.withColumns({"left": col("slice"), "right": col("slice")})


def _tile_across_slices(members: DataFrame, plans: DataFrame) -> DataFrame:
    """Pair each slice with every slice of the kinds it must be compared with. Slice ids are interleaved by kind."""
    n_kinds = len(_PARTNER_KINDS)
    sliced = look_up(members, plans, "group").selectExpr(
        "*",
        "if(leads, 0, 2) + int(node = main) AS kind",
        f"kind + {n_kinds} * pmod(xxhash64(doc_id), slices[kind]) AS slice",
    )
    with_partner_kinds = sliced.withColumn(
        "other", explode(lit(list(map(list, _PARTNER_KINDS)))[col("kind")])
    )
    partners_expr = (
        f"explode(sequence(other, {n_kinds} * slices[other] - 1, {n_kinds})) AS partner"
    )
    tiled = with_partner_kinds.filter("slices[other] > 0").selectExpr(
        *members.columns, "slice", partners_expr
    )
    return tiled.withColumns(
        {"left": least("slice", "partner"), "right": greatest("slice", "partner")}
    )


def _plan_tiles(members: DataFrame) -> DataFrame:
    """Return the ``main`` component, ``slices`` per kind and total replicated load (``copies``) of each multi-component group."""
    component_loads = members.groupBy("group", "node").agg(
        expr("sum(if(leads, load, 0)) AS leaders"),
        expr("sum(if(leads, 0, load)) AS others"),
    )
    group_stats = component_loads.groupBy("group").agg(
        count("*").alias("parts"),
        expr("max(struct(leaders + others, node, leaders, others)) AS top"),
        *(F.sum(name).alias(name) for name in ("leaders", "others")),
    )
    cost_terms = (
        f"loads[{kind}] * slices[{partner}]"
        for kind, partners in enumerate(_PARTNER_KINDS)
        for partner in partners
    )
    plans = group_stats.filter("parts > 1").selectExpr(
        "group",
        "top.node AS main",
        "array(leaders - top.leaders, top.leaders, others - top.others, top.others) AS loads",
    )
    plans = plans.withColumn(
        "slices", expr("transform(loads, load -> ceil(round(load, 9)))")
    )
    return store(
        plans.selectExpr(
            "group", "main", "slices", f"{' + '.join(cost_terms)} AS copies"
        )
    )


def _regroup_members(
    large_group_members: DataFrame, regroup: RegroupFn
) -> tuple[DataFrame, DataFrame]:
    """Return the members that can still match and their tile plans, using the old or new grouping, whichever replicates less."""
    new_groups = store(regroup(store(large_group_members.select("doc_id").distinct())))
    original_members = store(
        join_by_id(
            large_group_members, new_groups.select("doc_id").distinct(), "left_semi"
        )
    )
    regrouped_members = join_by_id(
        original_members.drop("group", "leads").dropDuplicates(["doc_id"]), new_groups
    )
    options = [
        (members, _plan_tiles(members))
        for members in (original_members, regrouped_members)
    ]
    return min(
        options, key=lambda option: option[1].agg(F.sum("copies")).first()[0] or 0
    )


def connect_similar(
    members: DataFrame, pair_predicate: PairPredicate, regroup: RegroupFn | None = None
) -> DataFrame:
    """Return ``doc_id`` and ``component`` for each document that is similar to another in one of its groups.

    ``members`` is a materialized DataFrame with ``group``, ``doc_id``, the columns the predicate needs, ``load``
    (the fraction of a slice's capacity that the row uses) and ``group_load`` (the total load of its group).

    Edges within slices connect almost all of a large group of near duplicates in linear time. Only the
    members outside its largest component are then compared with all the others. If there are many
    such members, ``regroup`` first prunes the candidate pairs.
    """
    edges = _find_links(_tile_within_slices(members), pair_predicate)
    components = store(connected_components(edges).toDF("doc_id", "component"))
    large_group_members = members.filter("group_load > 1")
    if large_group_members.isEmpty():
        return components

    large_group_members = look_up(large_group_members, components, "doc_id", "left")
    large_group_members = large_group_members.withColumns(
        {"node": coalesce("component", "doc_id"), "leads": lit(True)}
    )
    plans = _plan_tiles(large_group_members)
    if regroup and not plans.filter(col("slices")[0] > _SMALL_GROUP_SLICES).isEmpty():
        large_group_members, plans = _regroup_members(large_group_members, regroup)
    if plans.isEmpty():
        return components
    edges = edges.union(
        _find_links(_tile_across_slices(large_group_members, plans), pair_predicate)
    )
    return store(connected_components(edges).toDF("doc_id", "component"))
