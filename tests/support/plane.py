"""Reference planar geometry using exact rational arithmetic. Shares no code or algorithms with the library."""

import io
import math
import struct
from fractions import Fraction
from functools import cache, cached_property
from itertools import pairwise

import numpy as np

from tests.support.shapes import COLLECTION, LINE, POINT, POLYGON


class Geometry:
    """A parsed WKB geometry with its parse ``state``, ``parts`` as (type, paths), ``layout`` and ``iso`` WKB bytes."""

    def __init__(self, wkb):
        self.parts = []
        self.layout = []
        self.iso = None
        self.state = "null"
        if wkb is not None:
            stream, self._iso = io.BytesIO(wkb), []
            try:
                self._read(stream, None)
                _require(not stream.read(1))
                self.state, self.iso = "ok" if self.parts else "empty", b"".join(
                    self._iso
                )
            except (ValueError, struct.error):
                self.state, self.parts = "unreadable", []
        self.ok = self.state == "ok"

    def _read(self, stream, expected_type):
        byte_order = {b"\x00": ">", b"\x01": "<"}.get(stream.read(1))
        _require(byte_order)

        def read_values(fmt):
            values = struct.unpack(
                byte_order + fmt, stream.read(struct.calcsize(byte_order + fmt))
            )
            self._iso.append(struct.pack("<" + fmt, *values))
            return values

        (type_code,) = struct.unpack(byte_order + "I", stream.read(4))
        dim_code, geom_type = divmod(type_code & 0x1FFFFFFF, 1000)
        has_z = bool(type_code >> 31) or dim_code in (1, 3)
        has_m = bool(type_code >> 30 & 1) or dim_code in (2, 3)
        _require(
            dim_code < 4 and 1 <= geom_type <= 7 and expected_type in (None, geom_type)
        )
        stream.read(4 * (type_code >> 29 & 1))
        self._iso.append(struct.pack("<BI", 1, geom_type + 1000 * (has_z + 2 * has_m)))
        count = read_values("I")[0] if geom_type >= POLYGON else 1
        self.layout.append((geom_type, count))
        if geom_type > POLYGON:
            for _ in range(count):
                self._read(stream, None if geom_type == COLLECTION else geom_type - 3)
            return
        paths = [
            [
                read_values("d" * (2 + has_z + has_m))[:2]
                for _ in range(geom_type == POINT or read_values("I")[0])
            ]
            for _ in range(count)
        ]
        if (
            not paths
            or geom_type == LINE
            and not paths[0]
            or geom_type == POINT
            and all(map(math.isnan, paths[0][0]))
        ):
            return
        for path in paths:
            _require(all(math.isfinite(value) for vertex in path for value in vertex))
            _require(
                {
                    POINT: True,
                    LINE: len(path) > 1,
                    POLYGON: len(path) > 3 and path[:1] == path[-1:],
                }[geom_type]
            )
        self.parts.append((geom_type, paths))

    @cached_property
    def paths(self):
        return [path for _, paths in self.parts for path in paths]

    @cached_property
    def vertices(self):
        return [vertex for path in self.paths for vertex in path]

    @cached_property
    def envelope(self):
        if not self.ok:
            return (None,) * 4
        xs, ys = zip(*self.vertices)
        return min(xs), min(ys), max(xs), max(ys)

    @cached_property
    def edges(self):
        """All edges as (start, end, polygon index or None). A point is represented as a zero-length edge."""
        return [
            (start, end, part_index if geom_type == POLYGON else None)
            for part_index, (geom_type, paths) in enumerate(self.parts)
            for path in paths
            for start, end in pairwise(path * 2 if geom_type == POINT else path)
        ]

    @cached_property
    def ends(self):
        return np.array([(*start, *end) for start, end, _ in self.edges]).T

    @cached_property
    def _arrangement(self):
        return _Arrangement(self.edges)

    def edges_near(self, *bbox):
        return self._arrangement.near(*bbox)

    def holds(self, point):
        containing_polygons = set()
        for start, end, polygon_index in self.edges_near(
            float(point[0]), float(point[1]), float(point[0]), math.inf
        ):
            if _is_on_segment(start, end, point):
                return True
            left, right = sorted((start, end))
            if (
                polygon_index is not None
                and left[0] <= point[0] < right[0]
                and _orientation(left, right, point) < 0
            ):
                containing_polygons ^= {polygon_index}
        return bool(containing_polygons)


parse = cache(Geometry)


def _require(condition):
    if not condition:
        raise ValueError


def _orientation(a, b, c):
    ax, ay, bx, by, cx, cy = map(Fraction, (*a, *b, *c))
    return (bx - ax) * (cy - ay) - (by - ay) * (cx - ax)


def _is_on_segment(a, b, point):
    return (
        all(min(a[i], b[i]) <= point[i] <= max(a[i], b[i]) for i in (0, 1))
        and _orientation(a, b, point) == 0
    )


def _segments_cross(a, b, c, d):
    return (
        _orientation(a, b, c) * _orientation(a, b, d) < 0
        and _orientation(c, d, a) * _orientation(c, d, b) < 0
    )


def boxes_overlap(a, b):
    return (
        None not in (*a, *b)
        and a[0] <= b[2]
        and a[2] >= b[0]
        and a[1] <= b[3]
        and a[3] >= b[1]
    )


@cache
def intersects(first, second):
    if not boxes_overlap(first.envelope, second.envelope):
        return False
    for inner, outer in ((second, first), (first, second)):
        if any(
            boxes_overlap(path[0] * 2, outer.envelope) and outer.holds(path[0])
            for path in inner.paths
        ):
            return True
    return any(
        _is_on_segment(a, b, c)
        or _is_on_segment(a, b, d)
        or _is_on_segment(c, d, a)
        or _is_on_segment(c, d, b)
        or _segments_cross(a, b, c, d)
        for a, b, _ in first.edges_near(*second.envelope)
        for c, d, _ in second.edges_near(*map(min, a, b), *map(max, a, b))
    )


class _Arrangement:
    """A line segment arrangement that supports bounding box queries and vertical slab decomposition."""

    def __init__(self, edges):
        self.edges = edges
        self.boxes = (
            np.array([(*map(min, a, b), *map(max, a, b)) for a, b, _ in edges])
            .reshape(-1, 4)
            .T.copy()
        )

    def near(self, xmin, ymin, xmax, ymax):
        left, bottom, right, top = self.boxes
        overlap_mask = (
            (left <= xmax) & (right >= xmin) & (bottom <= ymax) & (top >= ymin)
        )
        return [self.edges[index] for index in np.flatnonzero(overlap_mask)]

    def lines(self, xmin, xmax):
        """Return the sorted slab boundaries: ``xmin``, ``xmax`` and every x between them where edges end or cross."""
        xs = {Fraction(x) for a, b, _ in self.edges for x in (a[0], b[0])} | {
            Fraction(xmin),
            Fraction(xmax),
        }
        for (a, b, _), bbox in zip(self.edges, self.boxes.T):
            for c, d, _ in self.near(*bbox):
                if not {a, b} & {c, d} and _segments_cross(a, b, c, d):
                    ratio = _orientation(c, d, a) / (
                        _orientation(c, d, a) - _orientation(c, d, b)
                    )
                    xs.add(Fraction(a[0]) + ratio * (Fraction(b[0]) - Fraction(a[0])))
        return sorted(x for x in xs if xmin <= x <= xmax)

    def heights(self, x):
        ys = set()
        for a, b, _ in self.near(float(x), -math.inf, float(x), math.inf):
            if min(a[0], b[0]) <= x <= max(a[0], b[0]):
                ax, ay, bx, by = map(Fraction, (*a, *b))
                ys |= {ay, by} if ax == bx else {ay + (by - ay) * (x - ax) / (bx - ax)}
        return sorted(ys)


def relation(aoi, tile):
    """Classify the spatial relation by testing a point on every vertex, edge and face of the shapes' arrangement."""
    if not intersects(aoi, tile):
        return None
    if not aoi.edges_near(*tile.envelope) and all(
        aoi.holds(path[0]) for path in tile.paths
    ):
        return "covered"
    # The shapes can only intersect where their envelopes overlap, and a tile extending beyond that is not covered.
    overlap_bbox = (
        *map(max, aoi.envelope[:2], tile.envelope[:2]),
        *map(min, aoi.envelope[2:], tile.envelope[2:]),
    )
    arrangement = _Arrangement(
        tile.edges_near(*overlap_bbox) + aoi.edges_near(*overlap_bbox)
    )
    slab_bounds = arrangement.lines(overlap_bbox[0], overlap_bbox[2])
    is_covered = overlap_bbox == tile.envelope
    shares_area = False
    for x, in_slab in [((a + b) / 2, True) for a, b in pairwise(slab_bounds)] + [
        (x, False) for x in slab_bounds
    ]:
        ys = arrangement.heights(x)
        for y, is_face in [((a + b) / 2, in_slab) for a, b in pairwise(ys)] + [
            (y, False) for y in ys
        ]:
            if (is_covered or is_face) and tile.holds((x, y)):
                in_aoi = aoi.holds((x, y))
                is_covered = is_covered and in_aoi
                shares_area = shares_area or in_aoi and is_face
                if shares_area and not is_covered:
                    return "overlapping"
    return "covered" if is_covered else "touching"


def covered_area(region, tiles):
    """Return the exact area of the union of the ``region`` geometries and of the part covered by ``tiles``."""
    arrangement = _Arrangement(
        [edge for geometry in (*region, *tiles) for edge in geometry.edges]
    )
    slab_bounds = arrangement.lines(
        min(g.envelope[0] for g in region), max(g.envelope[2] for g in region)
    )
    total = covered = 0
    for left, right in pairwise(slab_bounds):
        x = (left + right) / 2
        for low, high in pairwise(arrangement.heights(x)):
            if any(geometry.holds((x, (low + high) / 2)) for geometry in region):
                total += (right - left) * (high - low)
                covered += (
                    (right - left)
                    * (high - low)
                    * any(tile.holds((x, (low + high) / 2)) for tile in tiles)
                )
    return float(total), float(covered)


def scanned_area(region, tiles, n_scanlines=400):
    """Approximate :func:`covered_area` using evenly spaced vertical scanlines in each slab of the region."""

    def compute_intervals(geometries, xs):
        intervals = [[] for _ in xs]
        for rings in (
            paths
            for geometry in geometries
            for geom_type, paths in geometry.parts
            if geom_type == POLYGON
        ):
            x0, y0, x1, y1 = np.array(
                [sum(sorted(edge), ()) for ring in rings for edge in pairwise(ring)]
            ).T
            for index in np.flatnonzero((x0.min() <= xs) & (xs < x1.max())):
                crosses = (x0 <= xs[index]) & (xs[index] < x1)
                ys = np.sort(
                    y0[crosses]
                    + (y1 - y0)[crosses]
                    * (xs[index] - x0[crosses])
                    / (x1 - x0)[crosses]
                )
                intervals[index] += ys.reshape(-1, 2).tolist()
        return intervals

    def union_length(intervals):
        total, max_end = 0.0, -math.inf
        for low, high in sorted(intervals):
            total = total + max(0.0, high - max(low, max_end))
            max_end = max(max_end, high)
        return total

    slab_bounds = sorted(
        {
            agg(x for x, _ in path)
            for geometry in region
            for path in geometry.paths
            for agg in (min, max)
        }
    )
    xs = np.array(
        [
            a + (b - a) * (i + 0.5) / n_scanlines
            for a, b in pairwise(slab_bounds)
            for i in range(n_scanlines)
        ]
    )
    total = covered = 0.0
    for width, region_intervals, tile_intervals in zip(
        np.repeat(np.diff(slab_bounds) / n_scanlines, n_scanlines),
        compute_intervals(region, xs),
        compute_intervals(tiles, xs),
    ):
        total += width * union_length(region_intervals)
        covered += width * (
            union_length(region_intervals)
            + union_length(tile_intervals)
            - union_length(region_intervals + tile_intervals)
        )
    return total, covered


def point_to_edge_distances(point, endpoints):
    x0, y0, x1, y1 = endpoints
    dx = x1 - x0
    dy = y1 - y0
    px = point[0] - x0
    py = point[1] - y0
    projection = np.clip(
        (px * dx + py * dy) / np.maximum(dx * dx + dy * dy, 1e-300), 0, 1
    )
    return np.hypot(px - projection * dx, py - projection * dy)


def distance(first, second):
    if intersects(first, second):
        return 0.0
    return min(
        point_to_edge_distances(v, b.ends).min()
        for a, b in ((first, second), (second, first))
        for v in a.vertices
    )


def douglas_peucker_count(path, tolerance):
    vertex_count = min(len(path), 2)
    stack = [(0, len(path) - 1)]
    points = np.array(path)
    while stack:
        first, last = stack.pop()
        distances = point_to_edge_distances(
            points[first + 1 : last].T, (*path[first], *path[last])
        )
        if len(distances) and distances.max() > tolerance:
            split_index = first + 1 + int(distances.argmax())
            vertex_count = vertex_count + 1
            stack = [*stack, (first, split_index), (split_index, last)]
    return vertex_count
