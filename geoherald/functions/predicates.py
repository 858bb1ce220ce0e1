"""Exact geometry intersection test for an Arrow batch of candidate pairs."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from geoherald.functions.orientation import orientation_sign
from geoherald.functions.wkb import POINT, POLYGON, GeometryBatch, concat_ranges

_FANOUT_BITS = 3
_QUERY_BATCH_SIZE = 16_384


class PointLocation(NamedTuple):
    """Point-in-polygon results: whether each of a point's two ``sides`` is in a polygon, and whether it is ``on_edge``.

    The sides differ only for a point on an edge, where they refer to the two sides of that edge.
    """

    sides: np.ndarray
    on_edge: np.ndarray

    @property
    def is_held(self) -> np.ndarray:
        return self.sides[0] | self.on_edge


def _edges_intersect(edge: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Check whether edges with overlapping boxes intersect, i.e. neither lies strictly on one side of the other."""
    straddles_edge = (
        orientation_sign(*edge, *other[:2]) * orientation_sign(*edge, *other[2:]) <= 0
    )
    return straddles_edge & (
        orientation_sign(*other, *edge[:2]) * orientation_sign(*other, *edge[2:]) <= 0
    )


def _keys_with_odd_count(keys: np.ndarray) -> np.ndarray:
    distinct, counts = np.unique(keys, return_counts=True)
    return distinct[counts & 1 == 1]


class EdgeIndex:
    """Spatial index for a batch of geometries, built as a bounding box tree over consecutive edges.

    A point is stored as a zero-length edge. The tree allows a small tile to be tested against a
    complex geometry in logarithmic time.
    """

    def __init__(self, batch: GeometryBatch):
        self.envelopes = batch.envelopes()
        edge_counts = np.maximum(batch.count - 1, 1)
        path, start_vertex = concat_ranges(batch.start, edge_counts)
        end_vertex = start_vertex + (batch.kind[path] != POINT)
        self.ends = np.stack(
            [
                batch.x[start_vertex],
                batch.y[start_vertex],
                batch.x[end_vertex],
                batch.y[end_vertex],
            ]
        )
        self.opens_path = start_vertex == batch.start[path]
        self.polygon = np.where(batch.kind == POLYGON, batch.part, -1)[path]
        self.parts = int(batch.part.max(initial=0)) + 1
        self.bounds = np.searchsorted(batch.row[path], np.arange(len(batch.state) + 1))
        self.tree = [
            np.vstack(
                [
                    np.minimum(self.ends[:2], self.ends[2:]),
                    np.maximum(self.ends[:2], self.ends[2:]),
                ]
            )
        ]
        while self.tree[-1].shape[1] > 1:
            boxes = self.tree[-1]
            starts = np.arange(0, boxes.shape[1], 1 << _FANOUT_BITS)
            mins = np.minimum.reduceat(boxes[:2], starts, 1)
            maxs = np.maximum.reduceat(boxes[2:], starts, 1)
            self.tree.append(np.vstack([mins, maxs]))

    def search(
        self, rows: np.ndarray, boxes
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (query, edge) indices for the edges of geometry ``rows[query]`` whose boxes intersect the query box."""
        first = self.bounds[rows]
        last = self.bounds[rows + 1] - 1
        start_level = (
            np.log2(np.maximum(last - first, 1)).astype(np.int64) // _FANOUT_BITS
        )
        stack = []
        for level in np.unique(start_level).tolist():
            query = np.flatnonzero((start_level == level) & (last >= first))
            stack.append(
                (
                    level,
                    query,
                    first[query] >> level * _FANOUT_BITS,
                    last[query] >> level * _FANOUT_BITS,
                )
            )
        while stack:
            level, query, low, high = stack.pop()
            if len(query) > _QUERY_BATCH_SIZE:
                stack.append(
                    (
                        level,
                        *(column[_QUERY_BATCH_SIZE:] for column in (query, low, high)),
                    )
                )
                query, low, high = (
                    column[:_QUERY_BATCH_SIZE] for column in (query, low, high)
                )
            range_index, node = concat_ranges(low, high - low + 1)
            query, node_boxes = query[range_index], self.tree[level]
            for lower, upper in ((1, 3), (0, 2)):
                overlaps = (node_boxes[lower][node] <= boxes[upper][query]) & (
                    node_boxes[upper][node] >= boxes[lower][query]
                )
                query, node = query[overlaps], node[overlaps]
            if len(query) and level == 0:
                yield query, node
            elif len(query):
                child_shift = (level - 1) * _FANOUT_BITS
                low = np.maximum(node << _FANOUT_BITS, first[query] >> child_shift)
                high = np.minimum(
                    (node + 1 << _FANOUT_BITS) - 1, last[query] >> child_shift
                )
                stack.append((level - 1, query, low, high))

    def locate(
        self, rows: np.ndarray, x: np.ndarray, y: np.ndarray, get_exact=None
    ) -> PointLocation:
        """Locate each point relative to its geometry by casting a ray to the right and applying the even-odd rule per polygon.

        If ``x`` and ``y`` are approximate, ``get_exact(query, edge)`` returns the edges and points as exact integers.
        """
        crossing_keys = boundary_keys = np.empty(0, np.int64)
        location = PointLocation(
            np.zeros((2, len(rows)), bool), np.zeros(len(rows), bool)
        )
        for query, edge in self.search(rows, (x, y, np.full_like(x, np.inf), y)):
            (ax, ay, bx, by), px, py = (
                get_exact(query, edge)
                if get_exact
                else (self.ends[:, edge], x[query], y[query])
            )
            sign = orientation_sign(ax, ay, bx, by, px, py)
            key = query * self.parts + self.polygon[edge]
            is_ring = self.polygon[edge] >= 0
            crosses = np.where(
                ay <= py, (by > py) & (sign > 0), (by <= py) & (sign < 0)
            )
            crossing_keys = _keys_with_odd_count(
                np.concatenate([crossing_keys, key[crosses & is_ring]])
            )
            on_edge = sign == 0
            for a, b, p in ((ax, bx, px), (ay, by, py)):
                on_edge[on_edge] = (
                    np.minimum(a[on_edge], b[on_edge]) <= p[on_edge]
                ) & (p[on_edge] <= np.maximum(a[on_edge], b[on_edge]))
            boundary_keys = np.concatenate([boundary_keys, key[on_edge & is_ring]])
            location.on_edge[query[on_edge]] = True
        location.sides[0, crossing_keys // self.parts] = True
        location.sides[
            1,
            _keys_with_odd_count(np.concatenate([crossing_keys, boundary_keys]))
            // self.parts,
        ] = True
        return location

    def starts_inside(self, inner: np.ndarray, outer: np.ndarray) -> np.ndarray:
        """Count the paths of each ``inner`` geometry that start inside or on the boundary of its ``outer`` geometry."""
        counts = np.zeros(len(inner), np.int64)
        for pair, edge in self.search(inner, self.envelopes[:, outer]):
            pair = pair[self.opens_path[edge]]
            edge = edge[self.opens_path[edge]]
            is_covered = self.locate(outer[pair], *self.ends[:2, edge]).is_held
            counts += np.bincount(pair[is_covered], minlength=len(inner))
        return counts

    def contacts(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check whether any edge of each left geometry intersects an edge of the corresponding right geometry."""
        result = np.zeros(len(left), bool)
        for pair, edge in self.search(left, self.envelopes[:, right]):
            pair, edge = pair[~result[pair]], edge[~result[pair]]
            for query, other_edge in self.search(right[pair], self.tree[0][:, edge]):
                result[
                    pair[
                        query[
                            _edges_intersect(
                                self.ends[:, edge[query]], self.ends[:, other_edge]
                            )
                        ]
                    ]
                ] = True
        return result


def intersects(edges: EdgeIndex, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Check whether each pair intersects: a path of one geometry starts inside the other, or their edges intersect."""
    result = edges.starts_inside(right, left) > 0
    remaining = np.flatnonzero(~result)
    result[remaining] = edges.contacts(left[remaining], right[remaining])
    remaining = np.flatnonzero(~result)
    result[remaining] = edges.starts_inside(left[remaining], right[remaining]) > 0
    return result
