"""Column functions for WKB geometries, implemented as Arrow UDFs because Spark has no equivalent built-ins."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from itertools import groupby, pairwise, product
from operator import or_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import DataType

from geoherald.functions import wkb
from geoherald.functions.boxes import BOX_FIELDS, BOX_TYPE
from geoherald.functions.orientation import cross_product
from geoherald.functions.predicates import EdgeIndex, intersects
from geoherald.functions.relation import relation

_DESCRIPTION_FIELDS = f"state:string,envelope:{BOX_TYPE},vertices:bigint"
# Once decoded and indexed, geometries use about 15 times as much memory as their WKB.
_MAX_DECODE_BYTES = 2 << 20


def _make_arrow_udf(function: Callable, return_type: DataType | str):
    # Mark the UDF nondeterministic so Catalyst does not inline it into filters and evaluate it twice.
    return arrow_udf(function, return_type).asNondeterministic()


def _describe_shapes(batch: wkb.GeometryBatch) -> dict[str, pa.Array]:
    not_ok = pa.array(batch.state != wkb.OK)
    return {
        "state": pa.array(wkb.STATES).take(batch.state),
        "envelope": pa.StructArray.from_arrays(
            list(batch.envelopes()), BOX_FIELDS, mask=not_ok
        ),
        "vertices": pa.array(batch.vertices),
    }


def _to_struct_array(fields: dict[str, pa.Array]) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def describe(geometry: str) -> Column:
    """Return a struct of ``state`` (ok, null, empty or unreadable), exact ``envelope`` and number of ``vertices``."""

    def describe_geometry(values: pa.Array) -> pa.Array:
        return _to_struct_array(_describe_shapes(wkb.GeometryBatch(values)))

    return _make_arrow_udf(describe_geometry, f"struct<{_DESCRIPTION_FIELDS}>")(
        geometry
    )


def normalize(geometry: str) -> Column:
    """Return the :func:`describe` fields plus ``geometry`` as little-endian ISO WKB. Unreadable bytes are unchanged."""

    def normalize_geometry(values: pa.Array) -> pa.Array:
        batch = wkb.GeometryBatch(values)
        encoded = values.to_pylist()
        for row in np.flatnonzero(
            np.isin(batch.state, (wkb.OK, wkb.EMPTY)) & ~batch.plain
        ):
            encoded[row] = wkb.to_iso_wkb(encoded[row])
        return _to_struct_array(
            _describe_shapes(batch) | {"geometry": pa.array(encoded, pa.binary())}
        )

    return _make_arrow_udf(
        normalize_geometry, f"struct<{_DESCRIPTION_FIELDS},geometry:binary>"
    )(geometry)


def paths(geometry: str) -> Column:
    """Extract a geometry's points, lines and rings for processing in Spark; the array is empty unless its state is ok.

    Rings of the same polygon have the same ``part``.
    """

    def geometry_paths(values: pa.Array) -> pa.Array:
        batch = wkb.GeometryBatch(values)
        vertex_offsets = np.r_[batch.start, len(batch.x)].astype(np.int32)
        fields = {
            "part": pa.array(batch.part, pa.int32()),
            "is_ring": pa.array(batch.kind == wkb.POLYGON),
            "xs": pa.ListArray.from_arrays(vertex_offsets, batch.x),
            "ys": pa.ListArray.from_arrays(vertex_offsets, batch.y),
        }
        row_offsets = np.searchsorted(batch.row, np.arange(len(values) + 1)).astype(
            np.int32
        )
        return pa.ListArray.from_arrays(row_offsets, _to_struct_array(fields))

    return _make_arrow_udf(
        geometry_paths,
        "array<struct<part:int,is_ring:boolean,xs:array<double>,ys:array<double>>>",
    )(geometry)


def footprint(geometry: str) -> Column:
    """Return a struct of the distinct ``vertices`` in a canonical encoding, ``vertex_count``, ``xmin`` and ``ymin``."""

    def geometry_footprint(values: pa.Array) -> pa.Array:
        batch = wkb.GeometryBatch(values)
        # Adding zero normalizes -0.0 to 0.0.
        points = np.stack(
            [batch.y + 0.0, batch.x + 0.0, np.repeat(batch.row, batch.count)]
        )
        points = points[:, np.lexsort(points)]
        points = points[:, np.diff(points, prepend=np.nan).any(0)]
        counts = np.bincount(points[2].astype(np.int64), minlength=len(values))
        buffers = [
            None,
            pa.py_buffer(16 * np.r_[0, np.cumsum(counts)]),
            pa.py_buffer(points[:2].T.tobytes()),
        ]
        vertices = pa.Array.from_buffers(pa.large_binary(), len(values), buffers).cast(
            pa.binary()
        )
        xmin, ymin, _, _ = batch.envelopes() + 0.0
        return _to_struct_array(
            {"vertices": vertices, "vertex_count": counts, "xmin": xmin, "ymin": ymin}
        )

    return _make_arrow_udf(
        geometry_footprint,
        "struct<vertices:binary,vertex_count:bigint,xmin:double,ymin:double>",
    )(geometry)


def find_common_point(geometry: str, box: str) -> Column:
    """Return a point (``x``, ``y``) in both a geometry with state ok and a complete box, or null if no candidate is.

    Candidates come from a grid scaled to the geometry's size, starting near the center, so
    geometries of similar size and location tend to get the same point.
    """

    def find_anchor(values: pa.Array, boxes: pa.Array) -> pa.Array:
        edges = EdgeIndex(wkb.GeometryBatch(values))
        bounds = np.stack([field.to_numpy() for field in boxes.flatten()])
        low = np.maximum(edges.envelopes[:2], bounds[:2])
        high = np.minimum(edges.envelopes[2:], bounds[2:])
        anchors = np.full(low.shape, np.nan)
        pending_rows = np.flatnonzero((low <= high).all(0))
        for offset in sorted(product((0, -1, 1), repeat=2), key=np.count_nonzero):
            start = low[:, pending_rows]
            end = high[:, pending_rows]
            step = np.ldexp(0.5, np.frexp(end / 2 - start / 2)[1])
            points = (
                np.clip(
                    (np.rint((start / 2 + end / 2) / step) + np.c_[list(offset)])
                    * step,
                    start,
                    end,
                )
                + 0.0
            )
            is_covered = edges.locate(pending_rows, *points).is_held
            anchors[:, pending_rows[is_covered]], pending_rows = (
                points[:, is_covered],
                pending_rows[~is_covered],
            )
        return pa.StructArray.from_arrays(
            list(anchors), ["x", "y"], mask=pa.array(np.isnan(anchors[0]))
        )

    return _make_arrow_udf(find_anchor, "struct<x:double,y:double>")(geometry, box)


def _edges_cancel(rings: list[np.ndarray]) -> bool:
    """Check whether every segment is traversed an even number of times, i.e. endpoints of collinear edges pair up."""
    unpaired_endpoints = set()
    for a, b in (
        edge
        for ring in rings
        for edge in pairwise(map(tuple, ring.tolist()))
        if edge[0] != edge[1]
    ):
        slope = (
            None
            if a[0] == b[0]
            else (Fraction(b[1]) - Fraction(a[1])) / (Fraction(b[0]) - Fraction(a[0]))
        )
        unpaired_endpoints ^= {(a, slope), (b, slope)}
    return not unpaired_endpoints


def has_area(geometry: str) -> Column:
    """Check whether any polygon in the geometry has nonzero area under the even-odd rule. The test is exact."""

    def encloses_area(values: pa.Array) -> pa.Array:
        batch = wkb.GeometryBatch(values)
        result = np.zeros(len(values), bool)
        points = np.column_stack([batch.x, batch.y])
        polygons = groupby(
            np.flatnonzero(batch.kind == wkb.POLYGON),
            lambda i: (batch.row[i], batch.part[i]),
        )
        for (row, _), path_indices in polygons:
            rings = [
                points[batch.start[path] :][: batch.count[path]]
                for path in path_indices
            ]
            # Fast path: a non-collinear vertex shared with no other edge implies nonzero area.
            occurrences = sum((ring[1:] == rings[0][1]).all(1).sum() for ring in rings)
            is_corner = (
                occurrences == 1
                and cross_product(*map(Fraction, rings[0][:3].flat)) != 0
            )
            result[row] = result[row] or is_corner or not _edges_cancel(rings)
        return pa.array(result)

    return _make_arrow_udf(encloses_area, "boolean")(geometry)


def _douglas_peucker(batch: wkb.GeometryBatch, tolerance: float) -> np.ndarray:
    """Return a mask of vertices to keep. Each pass splits all pending segments in the batch at their farthest vertex."""
    points = batch.x + 1j * batch.y
    keep_mask = np.zeros(len(batch.x), bool)
    first = batch.start
    last = batch.start + batch.count - 1
    path = np.arange(len(batch.start))
    keep_mask[first] = keep_mask[last] = True
    splits_needed = np.where(batch.kind == wkb.POLYGON, 2, 0)
    while (is_splittable := last - first > 1).any():
        first = first[is_splittable]
        last = last[is_splittable]
        path = path[is_splittable]
        segment, vertex = wkb.concat_ranges(first + 1, last - first - 1)
        offset = points[vertex] - points[first][segment]
        chord = (points[last] - points[first])[segment]
        projection = np.clip((offset / np.where(chord == 0, 1, chord)).real, 0, 1)
        distance = np.nan_to_num(np.abs(offset - projection * chord), nan=np.inf)
        max_distance = np.maximum.reduceat(
            distance, np.searchsorted(segment, np.arange(len(first)))
        )
        max_indices = np.flatnonzero(distance == max_distance[segment])
        farthest = vertex[
            max_indices[np.searchsorted(segment[max_indices], np.arange(len(first)))]
        ]
        split = max_distance > tolerance
        splits_needed -= np.bincount(path[split], minlength=len(splits_needed))
        # Force one split in any ring that would otherwise have fewer than four points.
        forced = np.flatnonzero(
            ~split & (splits_needed[path] > 0) & ~np.isin(path, path[split])
        )
        forced = forced[np.unique(path[forced], return_index=True)[1]]
        split[forced] = True
        splits_needed[path[forced]] -= 1
        keep_mask[farthest[split]] = True
        first = np.r_[first[split], farthest[split]]
        last = np.r_[farthest[split], last[split]]
        path = np.tile(path[split], 2)
    return keep_mask


def simplify(geometry: str, tolerance: float) -> Column:
    """Return a struct of ``vertices_before``, the simplified 2D ``geometry`` (null unless ok) and ``vertices_after``."""

    def simplify_geometry(values: pa.Array) -> pa.Array:
        batch = wkb.GeometryBatch(values)
        keep_mask = _douglas_peucker(batch, tolerance)
        path_masks = iter(np.split(keep_mask, batch.start[1:]))

        def simplify_path(points: np.ndarray) -> np.ndarray:
            return (
                points[next(path_masks)]
                if len(points) and not np.isnan(points[0, 0])
                else points
            )

        rows = zip(values.to_pylist(), batch.state)
        simplified = [
            wkb.to_iso_wkb(value, simplify_path) if state == wkb.OK else None
            for value, state in rows
        ]
        vertices_after = np.bincount(
            np.repeat(batch.row, batch.count)[keep_mask], minlength=len(values)
        )
        return _to_struct_array(
            {
                "vertices_before": batch.vertices,
                "geometry": pa.array(simplified, pa.binary()),
                "vertices_after": vertices_after,
            }
        )

    return _make_arrow_udf(
        simplify_geometry,
        "struct<vertices_before:bigint,geometry:binary,vertices_after:bigint>",
    )(geometry)


def merge_broadcast_geometries(broadcasts: Sequence[Broadcast]) -> dict[bytes, bytes]:
    """Merge broadcasts of large geometries into one lookup keyed by digest."""
    return reduce(or_, (broadcast.value for broadcast in broadcasts), {})


def _split_pairs_by_size(pairs: np.ndarray, sizes: np.ndarray) -> list[np.ndarray]:
    """Split pair indices into slices to limit the WKB bytes per slice, grouping pairs by their larger geometry."""
    if sizes.sum() <= _MAX_DECODE_BYTES:
        return [np.arange(pairs.shape[1])]
    smaller, larger = np.take_along_axis(pairs, np.argsort(sizes[pairs], 0), 0)
    order = np.argsort(larger, kind="stable")
    added_bytes = sizes[smaller[order]] + sizes[larger[order]] * (
        np.diff(larger[order], prepend=-1) != 0
    )
    return np.split(
        order, np.flatnonzero(np.diff(np.cumsum(added_bytes) // _MAX_DECODE_BYTES)) + 1
    )


@dataclass(frozen=True)
class SpatialPredicate:
    """A binary spatial predicate, with the name and type of its result field."""

    decide: Callable[[EdgeIndex, np.ndarray, np.ndarray], np.ndarray]
    outcome: pa.Field

    @property
    def data_type(self) -> DataType:
        return from_arrow_type(self.outcome.type)

    def run(
        self, left: pa.Array, right: pa.Array, geometry_lookup: dict[bytes, bytes]
    ) -> pa.Array:
        """Evaluate a batch of pairs, resolving digests via ``geometry_lookup``. Values and pairs are deduplicated first."""
        combined = pa.concat_arrays(
            [left.cast(pa.large_binary()), right.cast(pa.large_binary())]
        )
        encoded = combined.dictionary_encode(null_encoding="encode")
        distinct, codes = encoded.dictionary, encoded.indices.to_numpy().astype(
            np.int64
        )
        if geometry_lookup:
            values = distinct.to_numpy(zero_copy_only=False)
            distinct = pa.array(
                list(map(geometry_lookup.get, values, values)), pa.large_binary()
            )
        pairs, inverse = np.unique(
            codes[: len(left)] * len(distinct) + codes[len(left) :], return_inverse=True
        )
        pairs = np.stack(np.divmod(pairs, len(distinct)))
        slices = _split_pairs_by_size(
            pairs, pc.binary_length(distinct).fill_null(0).to_numpy()
        )
        results = np.concatenate(
            [self._decide_slice(distinct, pairs[:, indices]) for indices in slices]
        )
        return pa.array(
            results[np.argsort(np.concatenate(slices))[inverse]], self.outcome.type
        )

    def _decide_slice(self, geometries: pa.Array, pairs: np.ndarray) -> np.ndarray:
        geometry_indices, rows = np.unique(pairs, return_inverse=True)
        return self.decide(
            EdgeIndex(wkb.GeometryBatch(geometries.take(geometry_indices))),
            *rows.reshape(2, -1),
        )

    def column(
        self, left: str, right: str, broadcasts: Sequence[Broadcast] | None
    ) -> Column:
        """Apply the predicate to two geometry columns, which may contain digests of geometries in ``broadcasts``."""

        def compare_geometries(
            left_values: pa.Array, right_values: pa.Array
        ) -> pa.Array:
            return self.run(
                left_values, right_values, merge_broadcast_geometries(broadcasts or ())
            )

        return _make_arrow_udf(compare_geometries, self.data_type)(left, right)


INTERSECTS = SpatialPredicate(intersects, pa.field("is_match", pa.bool_()))
RELATION = SpatialPredicate(relation, pa.field("relation", pa.string()))
