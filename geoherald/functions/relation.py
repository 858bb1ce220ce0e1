"""Compute the exact spatial relation (covered, overlapping or touching) for one Arrow batch of area-tile pairs.

The edges of a pair split each other into fragments, and every face between them is bounded by a
fragment. It is therefore enough to test one point on each fragment, and its left and right sides.
"""

from collections.abc import Iterator

import numpy as np

from geoherald.functions.orientation import (
    as_integers,
    cross_product,
    integer_shift,
    orientation_sign,
)
from geoherald.functions.predicates import EdgeIndex


def relation(edges: EdgeIndex, area: np.ndarray, tile: np.ndarray) -> np.ndarray:
    """Return 'covered' (tile by area), 'overlapping', 'touching' or None (disjoint) for each pair."""
    paths_inside = edges.starts_inside(tile, area)
    total_paths = np.diff(np.r_[0, np.cumsum(edges.opens_path)][edges.bounds])[tile]
    labels = np.full(len(area), None, object)
    labels[paths_inside > 0] = "covered"

    meets_area_boundary = edges.contacts(area, tile) | (
        edges.starts_inside(area, tile) > 0
    )
    needs_refinement = meets_area_boundary | (paths_inside > 0) & (
        paths_inside < total_paths
    )
    flags = _RelationFlags(edges, area[needs_refinement], tile[needs_refinement])
    flags.look_near_corners()
    flags.look_at_fragments()
    uncovered_labels = np.where(flags.shares_area, "overlapping", "touching")
    labels[needs_refinement] = np.where(flags.sticks_out, uncovered_labels, "covered")
    return labels


class _RelationFlags:
    """Tracks, per pair, whether the tile is known to extend outside the area and whether their interiors overlap."""

    def __init__(self, edges: EdgeIndex, area: np.ndarray, tile: np.ndarray):
        self.edges = edges
        self.area = area
        self.tile = tile
        area_bbox = edges.envelopes[:, area]
        self.window = edges.envelopes[:, tile]
        self.sticks_out = (
            (self.window[:2] < area_bbox[:2]) | (self.window[2:] > area_bbox[2:])
        ).any(0)
        self.may_share_area = (
            np.maximum(self.window[:2], area_bbox[:2])
            < np.minimum(self.window[2:], area_bbox[2:])
        ).all(0)
        self.shares_area = np.zeros(len(area), bool)
        self.shift = integer_shift(edges.ends)
        # Split points on an edge are more than 2 ** -bits of its length apart, so one such step stays in the fragment.
        self.bits = 4 * (self.shift + int(np.frexp(edges.ends)[1].max(initial=1))) + 8

    def is_open(self) -> np.ndarray:
        return ~self.sticks_out | self.may_share_area & ~self.shares_area

    def look_near_corners(self) -> None:
        """Test a point slightly inward of each tile vertex. This is cheap and resolves most pairs."""
        centres = self.window[:2] / 2 + self.window[2:] / 2
        for pair, edge in self.edges.search(self.tile, self.window):
            x, y = 0.99 * self.edges.ends[:2, edge] + 0.01 * centres[:, pair]
            in_area, in_tile = (
                self.edges.locate(rows[pair], x, y) for rows in (self.area, self.tile)
            )
            self.sticks_out[pair[in_tile.is_held & ~in_area.is_held]] = True
            self.shares_area[
                pair[
                    in_tile.is_held
                    & in_area.is_held
                    & ~in_tile.on_edge
                    & ~in_area.on_edge
                ]
            ] = True

    def look_at_fragments(self) -> None:
        """Test fragments in rounds of doubling size, skipping pairs that are already resolved."""
        pairs = np.flatnonzero(self.is_open())
        for pair_idx, edge, splitter in _find_fragment_starts(
            self.edges, self.area[pairs], self.tile[pairs]
        ):
            rounds = np.log2(
                np.arange(len(pair_idx)) - np.searchsorted(pair_idx, pair_idx) + 1
            ).astype(np.int64)
            for round_idx in range(rounds.max(initial=-1) + 1):
                active = (rounds == round_idx) & self.is_open()[pairs[pair_idx]]
                if active.any():
                    self._probe(
                        pairs[pair_idx[active]], edge[active], splitter[:, active]
                    )

    def _probe(self, pair: np.ndarray, edge: np.ndarray, splitter: np.ndarray) -> None:
        """Test the point just past each splitter along its edge, using exact integer arithmetic."""
        shift, bits = self.shift, self.bits
        (ax, ay, bx, by), splitter = as_integers(
            self.edges.ends[:, edge], shift
        ), as_integers(splitter, shift)
        start_cross = cross_product(*splitter, ax, ay)
        end_cross = cross_product(*splitter, bx, by)
        has_length = start_cross != end_cross
        step = (start_cross << bits) // np.where(
            has_length, start_cross - end_cross, 1
        ) + 1
        px = (ax << bits) + step * (bx - ax)
        py = (ay << bits) + step * (by - ay)
        x, y = ((value / (1 << shift + bits)).astype(float) for value in (px, py))

        def get_exact_coords(query: np.ndarray, nearby_edges: np.ndarray):
            return (
                as_integers(self.edges.ends[:, nearby_edges], shift + bits),
                px[query],
                py[query],
            )

        in_area, in_tile = (
            self.edges.locate(rows[pair], x, y, get_exact_coords)
            for rows in (self.area, self.tile)
        )
        self.sticks_out[pair[in_tile.on_edge & ~in_area.is_held]] = True
        self.sticks_out[pair[has_length & (in_tile.sides & ~in_area.sides).any(0)]] = (
            True
        )
        self.shares_area[pair[has_length & (in_tile.sides & in_area.sides).any(0)]] = (
            True
        )


def _find_fragment_starts(
    edges: EdgeIndex, area: np.ndarray, tile: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield (pair, edge, splitter), sorted by pair. A fragment starts where the splitter's line intersects the edge."""
    tile_bbox = edges.envelopes[:, tile]
    for owner, others in ((tile, (area, tile)), (area, (tile, area))):
        for pair, edge in edges.search(owner, tile_bbox):
            bbox = edges.tree[0][:, edge]
            bbox = np.vstack(
                [
                    np.maximum(bbox[:2], tile_bbox[:2, pair]),
                    np.minimum(bbox[2:], tile_bbox[2:, pair]),
                ]
            )
            for query, candidate in (
                hits for other in others for hits in edges.search(other[pair], bbox)
            ):
                for is_split, splitter in _find_line_splits(
                    edges.ends[:, edge[query]], edges.ends[:, candidate]
                ):
                    yield pair[query[is_split]], edge[query[is_split]], splitter
            yield pair, edge, _splitter_through_point(
                edges.ends[:, edge], *edges.ends[:2, edge]
            )


def _find_line_splits(
    line: np.ndarray, other: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (mask, splitters) for lines split in their interior by a crossing edge or a collinear edge's endpoint."""
    start_side = orientation_sign(*line, *other[:2])
    end_side = orientation_sign(*line, *other[2:])
    is_split = (start_side * end_side <= 0) & (
        orientation_sign(*other, *line[:2]) * orientation_sign(*other, *line[2:]) < 0
    )
    yield is_split, other[:, is_split]
    for endpoint in (other[:2], other[2:]):
        between = (np.minimum(line[:2], line[2:]) < endpoint) & (
            endpoint < np.maximum(line[:2], line[2:])
        )
        is_split = (start_side == 0) & (end_side == 0) & between.any(0)
        yield is_split, _splitter_through_point(
            line[:, is_split], *endpoint[:, is_split]
        )


def _splitter_through_point(
    line: np.ndarray, x: np.ndarray, y: np.ndarray
) -> np.ndarray:
    zero, one = np.zeros_like(x), np.ones_like(x)
    return np.where(line[0] == line[2], [zero, y, one, y], [x, zero, x, one])
