"""Connected components, and the subscriber grouping built on them."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, collect_set, expr

from geoherald.operators.matching import match_pairs
from geoherald.operators.skew import look_up
from geoherald.session import materialize

_EDGES_PER_CHUNK = 500_000


def merge_labels(labels: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Run union-find over the ``src``-``dst`` edges. Input and output labels are the smallest node of each set."""
    src, dst = labels[src], labels[dst]
    while (unmerged := src != dst).any():
        src, dst = src[unmerged], dst[unmerged]
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while (labels != (parent_labels := labels[labels])).any():
            labels = parent_labels
        src, dst = labels[src], labels[dst]
    return labels


def _build_spanning_forest(edges: pa.Table) -> pa.Table:
    src, dst, tags = edges.columns
    endpoints = (
        pa.chunked_array(src.chunks + dst.chunks).combine_chunks().dictionary_encode()
    )
    labels = merge_labels(
        np.arange(len(endpoints.dictionary)),
        *endpoints.indices.to_numpy().reshape(2, -1),
    )
    non_roots = np.flatnonzero(labels != np.arange(len(labels)))
    forest = [
        endpoints.dictionary.take(non_roots),
        endpoints.dictionary.take(labels[non_roots]),
        pa.nulls(len(non_roots), tags.type),
    ]
    tagged = edges.filter(tags.is_valid())
    first_edge_per_tag = tagged.take(
        np.unique(tagged[2].to_numpy(), return_index=True)[1]
    )
    return pa.concat_tables([pa.table(forest, schema=edges.schema), first_edge_per_tag])


def build_spanning_forests(
    edges: DataFrame, links_per_chunk: int = _EDGES_PER_CHUNK
) -> DataFrame:
    """Reduce each partition to about one edge per node, so that a dense graph is never materialized.

    The first two columns are the edge's endpoints, and connectivity is preserved. The third is a nullable
    tag; one original edge is kept for each tag value. To bound memory, a task flushes its forest early
    if it fills half a chunk.
    """

    def sparsify_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in filter(len, batches):
            buffer.append(batch)
            if sum(map(len, buffer)) >= links_per_chunk:
                buffer = _build_spanning_forest(
                    pa.Table.from_batches(buffer)
                ).to_batches()
                if 2 * sum(map(len, buffer)) >= links_per_chunk:
                    yield from buffer
                    buffer = []
        if any(map(len, buffer)):
            yield from _build_spanning_forest(
                pa.Table.from_batches(buffer)
            ).to_batches()

    return edges.mapInArrow(sparsify_partition, edges.schema)


def _label_chunk(chunk: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Label each node with the lowest-ranked node of its connected component within this chunk of edges."""
    edges = pa.Table.from_batches(chunk)
    endpoints = (
        pa.chunked_array(edges["a"].chunks + edges["b"].chunks)
        .combine_chunks()
        .dictionary_encode()
    )
    ranks = np.empty(len(endpoints.dictionary), np.int64)
    ranks[endpoints.indices.to_numpy()] = np.r_[
        edges["a_rank"].to_numpy(), edges["b_rank"].to_numpy()
    ]
    by_rank = np.argsort(ranks)
    src, dst = np.argsort(by_rank)[endpoints.indices.to_numpy()].reshape(2, -1)
    labels = merge_labels(np.arange(len(ranks)), src, dst)
    nodes = endpoints.dictionary.take(by_rank)
    return pa.record_batch([nodes, nodes.take(labels)], ["node", "label"])


def connected_components(
    edges: DataFrame, links_per_chunk: int = _EDGES_PER_CHUNK
) -> DataFrame:
    """Return each ``node`` in the two-column ``edges`` with its ``component``, identified by an arbitrary member.

    Tasks process edges in chunks and assign one label per local component. Labels that share a node
    are connected, which contracts the graph to a much smaller one for the next pass. Edges are repartitioned
    by node between passes and labels are chosen by a reseeded hash, so even a long path needs only a
    logarithmic number of passes, and a high-degree node never has to fit in one task. Iteration ends
    once the edges fit in a single chunk. ``edges`` is read twice, so it should be materialized.
    """
    node_type = edges.schema[0].dataType.simpleString()

    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, edge_count = [], 0
        for batch in batches:
            for start in range(0, len(batch), links_per_chunk):
                chunk.append(batch.slice(start, links_per_chunk))
                edge_count += len(chunk[-1])
                if edge_count >= links_per_chunk:
                    yield _label_chunk(chunk)
                    chunk, edge_count = [], 0
        if chunk:
            yield _label_chunk(chunk)

    edges, passes = edges.toDF("a", "b"), []
    while True:
        ranked = edges.selectExpr(
            "a",
            "b",
            *(
                f"xxhash64({len(passes)}, {endpoint}) AS {endpoint}_rank"
                for endpoint in "ab"
            ),
        )
        if is_last_pass := edges.count() <= links_per_chunk:
            ranked = ranked.coalesce(1)
        elif passes:
            ranked = ranked.hint("rebalance", "a").sortWithinPartitions("a")
        # Chunks depend on row order, which can change on task retry, so materialize labels before any shuffle.
        labels = materialize(
            ranked.mapInArrow(label_partition, f"node {node_type}, label {node_type}")
        )
        if is_last_pass:
            break
        nodes = labels.groupBy("node").agg(collect_set("label").alias("labels"))
        nodes = materialize(
            nodes.selectExpr(
                "node",
                "array_min(labels) AS component",
                "array_remove(labels, component) AS others",
            )
        )
        passes.append(nodes.drop("others"))
        contracted_edges = nodes.selectExpr("component AS a", "explode(others) AS b")
        edges = materialize(
            contracted_edges.distinct().selectExpr(
                "inline(array((a, b), (b AS a, a AS b)))"
            )
        )

    components = labels
    for earlier_pass in reversed(passes):
        label_mapping = materialize(components.toDF("component", "merged_into"))
        components = look_up(
            earlier_pass, label_mapping, "component", "left"
        ).selectExpr("node", "coalesce(merged_into, component)")
    return components.toDF("node", "component")


def with_component_stats(
    nodes: DataFrame, edges: DataFrame, *agg_exprs: str
) -> DataFrame:
    """Add the component's ``least_key``, ``size`` and ``agg_exprs`` to each row. An isolated ``node`` is a singleton."""
    members = nodes.join(connected_components(materialize(edges)), "node", "left")
    members = materialize(
        members.withColumn("component", coalesce("component", "node"))
    )
    stats = members.groupBy("component").agg(
        *map(expr, ("min(node) AS least_key", "count(*) AS size", *agg_exprs))
    )
    return look_up(members, stats, "component")


def subscription_groups(subscriptions: DataFrame, tiles: DataFrame) -> DataFrame:
    """Group subscription keys into connected components, where keys that match the same tile are connected."""
    subscriptions, tiles = (
        table.filter("pk_and_model != ''") for table in (subscriptions, tiles)
    )
    pairs = materialize(match_pairs(subscriptions, tiles))
    # An edge from each of a tile's subscribers to the smallest key connects them without enumerating all pairs.
    min_keys = pairs.groupBy("tile_key").agg(F.min("aoi_key").alias("node"))
    edges = (
        look_up(pairs, min_keys, "tile_key")
        .filter("aoi_key != node")
        .select("aoi_key", "node")
        .distinct()
    )
    nodes = min_keys.selectExpr("node", "1 AS tiles").union(
        subscriptions.selectExpr("pk_and_model", "0")
    )
    grouped = with_component_stats(
        nodes.groupBy("node").agg(F.sum("tiles").alias("tiles")),
        edges,
        "sum(tiles) AS tile_count",
    )
    return grouped.selectExpr(
        "node AS aoi_key", "least_key AS group_key", "size AS group_size", "tile_count"
    )
