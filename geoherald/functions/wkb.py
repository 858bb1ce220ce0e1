"""Decode one Arrow batch of WKB values into flat coordinate arrays, and encode geometries as WKB."""

import struct
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# OGC type codes, and the flag bits that EWKB adds to them.
POINT, LINE, POLYGON, MULTIPOINT, MULTILINE, MULTIPOLYGON, COLLECTION = range(1, 8)
EWKB_Z = 0x80000000
EWKB_M = 0x40000000
EWKB_SRID = 0x20000000

STATES = ("ok", "null", "empty", "unreadable")
OK, NULL, EMPTY, UNREADABLE = range(4)


class GeometryHeader(NamedTuple):
    """A parsed geometry header. ``runs`` holds the byte offset and point count of each of its paths."""

    kind: int
    has_z: bool
    has_m: bool
    order: str
    children: int
    runs: list[tuple[int, int]]

    @property
    def dimensions(self) -> int:
        return 2 + self.has_z + self.has_m


def parse_headers(value: bytes) -> list[GeometryHeader] | None:
    """Return the headers of a WKB value in stored order, or None unless it is exactly one complete geometry."""
    headers, offset = [], 0
    stack = [[None, 1]]
    try:
        while stack:
            byte_order = "><"[value[offset]]
            (type_code,) = struct.unpack_from(byte_order + "I", value, offset + 1)
            offset += 9 if type_code & EWKB_SRID else 5
            dim_code, kind = divmod(type_code & ~(EWKB_Z | EWKB_M | EWKB_SRID), 1000)
            if (
                dim_code > 3
                or not POINT <= kind <= COLLECTION
                or stack[-1][0] not in (None, kind)
            ):
                return None
            has_z, has_m = bool(type_code & EWKB_Z or dim_code & 1), bool(
                type_code & EWKB_M or dim_code & 2
            )
            count, runs = 1, []
            if kind >= POLYGON:
                (count,) = struct.unpack_from(byte_order + "I", value, offset)
                offset += 4
            for _ in range(count if kind <= POLYGON else 0):
                num_points = 1
                if kind != POINT:
                    (num_points,) = struct.unpack_from(byte_order + "I", value, offset)
                    offset += 4
                runs.append((offset, num_points))
                offset += 8 * (2 + has_z + has_m) * num_points
            headers.append(GeometryHeader(kind, has_z, has_m, byte_order, count, runs))
            stack[-1][1] -= 1
            if kind > POLYGON:
                stack.append([None if kind == COLLECTION else kind - 3, count])
            while stack and not stack[-1][1]:
                stack.pop()
    except (IndexError, struct.error):
        return None
    return headers if offset == len(value) else None


def to_iso_wkb(
    value: bytes, simplify: Callable[[np.ndarray], np.ndarray] | None = None
) -> bytes:
    """Convert a well-formed value to little-endian ISO WKB without an SRID.

    With ``simplify``, the output is two-dimensional, and each path holds the points that ``simplify`` returns for it.
    """
    chunks = []
    for header in parse_headers(value):
        dim_code = 0 if simplify else header.has_z + 2 * header.has_m
        chunks.append(struct.pack("<BI", 1, 1000 * dim_code + header.kind))
        if header.kind >= POLYGON:
            chunks.append(struct.pack("<I", header.children))
        for offset, count in header.runs:
            points = np.frombuffer(
                value, header.order + "f8", count * header.dimensions, offset
            )
            points = points.reshape(count, header.dimensions).astype("<f8")
            if simplify:
                points = simplify(points[:, :2])
            if header.kind != POINT:
                chunks.append(struct.pack("<I", len(points)))
            chunks.append(points.tobytes())
    return b"".join(chunks)


def polygon(vertices: Sequence[tuple[float, float]]) -> bytes:
    """Encode the polygon with the given vertices as WKB."""
    ring = np.array([*vertices, vertices[0]], "<f8")
    return struct.pack("<BIII", 1, POLYGON, 1, len(ring)) + ring.tobytes()


def concat_ranges(
    starts: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate integer ranges, returning each element's range index and the elements themselves."""
    range_idx = np.repeat(np.arange(len(counts)), counts)
    return (
        range_idx,
        np.arange(len(range_idx)) + (starts - np.cumsum(counts) + counts)[range_idx],
    )


class GeometryBatch:
    """The points, lines and rings ("paths") of a batch of geometries.

    Per row: ``state`` and ``plain`` (already little-endian ISO). Per path, in row order: ``row``,
    ``part`` (its member index within the row), ``kind``, ``start`` and ``count`` (its slice of ``x`` and
    ``y``). Only rows whose state is ok have paths.
    """

    def __init__(self, values: pa.Array):
        values = values.cast(pa.large_binary())
        row_offsets = np.frombuffer(
            values.buffers()[1], np.int64, len(values) + 1, 8 * values.offset
        )
        data = bytes(
            memoryview(values.buffers()[2] or b"")[row_offsets[0] : row_offsets[-1]]
        ) + bytes(16)
        self.state = np.where(values.is_null().to_numpy(zero_copy_only=False), NULL, OK)
        row, part, kind, offset, count, stride, is_big_endian = self._locate_paths(
            data, row_offsets - row_offsets[0]
        )

        path, position = concat_ranges(np.zeros_like(count), count)
        point_offsets = offset[path] + position * stride[path]
        doubles = np.ndarray(len(data) - 7, "<f8", data, strides=(1,))
        x = doubles[point_offsets]
        y = doubles[point_offsets + 8]
        swap_idx = np.flatnonzero(is_big_endian[path])
        x[swap_idx], y[swap_idx] = x[swap_idx].byteswap(), y[swap_idx].byteswap()

        first = np.cumsum(count) - count
        last = first + count - 1
        is_empty_point = (kind == POINT) & np.isnan(x[first]) & np.isnan(y[first])
        is_invalid = (kind == LINE) & (count < 2)
        is_invalid |= (kind == POLYGON) & (
            (count < 4) | (x[first] != x[last]) | (y[first] != y[last])
        )
        is_invalid[path[~(np.isfinite(x) & np.isfinite(y))]] = True
        self.state[row[is_invalid & ~is_empty_point]] = UNREADABLE

        keep = (self.state[row] == OK) & ~is_empty_point
        self.row = row[keep]
        self.part = part[keep]
        self.kind = kind[keep]
        self.count = count[keep]
        self.start = np.cumsum(self.count) - self.count
        self.x, self.y = x[keep[path]], y[keep[path]]
        self.vertices = np.bincount(self.row, self.count, len(values)).astype(np.int64)
        self.state[(self.state == OK) & (self.vertices == 0)] = EMPTY

    def _locate_paths(self, data: bytes, row_offsets: np.ndarray) -> np.ndarray:
        """Locate every path's coordinates. Single-ring 2D polygons, the typical tile, skip per-row header parsing."""
        starts = row_offsets[:-1]
        sizes = np.diff(row_offsets)
        words = np.ndarray(len(data) - 3, "<u4", data, strides=(1,))
        num_points = words[starts + 9].astype(np.int64)
        self.plain = (
            (self.state == OK)
            & (words[starts] & 0xFF == 1)
            & (words[starts + 1] == POLYGON)
        )
        self.plain &= (
            (words[starts + 5] == 1)
            & (num_points > 0)
            & (sizes == 13 + 16 * num_points)
        )
        plain_rows = np.flatnonzero(self.plain)
        paths = np.stack(
            np.broadcast_arrays(
                plain_rows,
                0,
                POLYGON,
                starts[plain_rows] + 13,
                num_points[plain_rows],
                16,
                0,
            )
        )

        parsed_paths = []
        other_rows = np.flatnonzero((self.state == OK) & ~self.plain)
        for row, start, end in zip(
            other_rows.tolist(),
            starts[other_rows].tolist(),
            row_offsets[other_rows + 1].tolist(),
        ):
            headers = parse_headers(data[start:end])
            if headers is None:
                self.state[row] = UNREADABLE
            for part, header in enumerate(headers or ()):
                for offset, count in header.runs:
                    if count:
                        stride = 8 * header.dimensions
                        is_big_endian = header.order == ">"
                        parsed_paths.append(
                            (
                                row,
                                part,
                                header.kind,
                                start + offset,
                                count,
                                stride,
                                is_big_endian,
                            )
                        )
                    elif header.kind == POLYGON:
                        self.state[row] = UNREADABLE
        paths = np.hstack([paths, np.array(parsed_paths, np.int64).reshape(-1, 7).T])
        return paths[:, np.argsort(paths[0], kind="stable")]

    def envelopes(self) -> np.ndarray:
        """Return rows xmin, ymin, xmax, ymax, with one column per geometry and NaN where its state is not ok."""
        boxes = np.full((4, len(self.state)), np.nan)
        ok = self.state == OK
        starts = (np.cumsum(self.vertices) - self.vertices)[ok]
        boxes[:, ok] = [
            ufunc.reduceat(axis, starts)
            for ufunc in (np.minimum, np.maximum)
            for axis in (self.x, self.y)
        ]
        return boxes
