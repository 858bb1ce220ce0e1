"""Exact k-means on integer vectors, with PCA-based pruning of candidate centroids.

Each vector is stored with a sketch (the ``outline`` column): its leading coordinates after rotation onto the
principal axes, plus the norm of the residual. The squared distance between two sketches, which is the
projected distance plus the squared difference of the residual norms, is a lower bound on that between the vectors.
An exact distance is therefore only computed if its lower bound doesn't exceed an exact distance already found.
Exact distances use integer arithmetic, so floating-point error doesn't affect the result.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from geoherald.llm import arrays
from geoherald.llm.frames import broadcast_model, store

_VALUES_AT_ONCE = 1 << 20
# Below this norm, every squared distance fits in 63 bits.
_MAX_VECTOR_NORM = 2.0**30
# Sketches are stored as float32. This tolerance, relative to their squared norms, is well above the rounding error.
_TOLERANCE = 1e-5


@dataclass(frozen=True)
class Clustering:
    """The k-means result, as two materialised tables.

    ``assignments`` has ``vec_id``, ``cluster``, the squared ``distance`` to the centroid, and ``verified``,
    the number of exact distances computed. ``clusters`` has ``cluster``, ``centroid``, ``size``
    and ``inertia``: the sum of squared distances, stored as a decimal because it may overflow 64 bits.
    """

    assignments: DataFrame
    clusters: DataFrame


@dataclass(frozen=True)
class Rotation:
    """A PCA rotation: the ``mean``, the principal ``axes`` as columns, and the number of ``leading`` axes to keep."""

    mean: np.ndarray
    axes: np.ndarray
    leading: int

    def outline(self, points: np.ndarray) -> np.ndarray:
        rotated = (points - self.mean) @ self.axes
        residual = np.linalg.norm(rotated[:, self.leading :], axis=1, keepdims=True)
        return np.hstack([rotated[:, : self.leading], residual])


def _quantize_batches(
    batches: Iterable[pa.RecordBatch], scale: int
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Yield ids and quantized vectors, skipping vectors with non-finite components."""
    for batch in batches:
        vectors = (
            batch["embedding"]
            .flatten()
            .to_numpy(zero_copy_only=False)
            .astype(np.float64)
            .reshape(len(batch), -1)
        )
        is_finite = np.isfinite(vectors).all(axis=1)
        points = np.floor(scale * vectors[is_finite])
        if (np.linalg.norm(points, axis=1) >= _MAX_VECTOR_NORM).any():
            raise ValueError(
                f"At scale {scale} a vector is too long for 64-bit distances; choose a smaller scale."
            )
        if len(points):
            yield batch["vec_id"].filter(is_finite), points


def _pack_rows(matrix: np.ndarray) -> pa.Array:
    return arrays.pack_binary(
        matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
    )


def _sum_matrices(
    partial_sums: DataFrame, shape: tuple[int, int], data_type: str
) -> np.ndarray:
    """Sum the flattened per-task matrices in the ``cells`` column into a matrix of Python numbers."""
    cells = (
        partial_sums.selectExpr("posexplode(cells) AS (cell, value)")
        .filter("value != 0")
        .groupBy("cell")
    )
    total = np.zeros(shape, object)
    for cell, value in cells.agg(F.sum(col("value").cast(data_type))).collect():
        total.flat[cell] = value if data_type == "double" else int(value)
    return total


def _fit_rotation(
    vectors: DataFrame, dimensions: int, scale: int, leading: int
) -> Rotation:
    """Fit PCA on all vectors. Appending a 1 to each lets a single Gram matrix hold the count, sums and products."""
    shape = dimensions + 1, dimensions + 1

    def compute_gram_matrix(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros(shape)
        for _, points in _quantize_batches(batches, scale):
            augmented = np.hstack([points, np.ones((len(points), 1))])
            gram += augmented.T @ augmented
        yield pa.record_batch({"cells": [gram.ravel()]})

    gram = _sum_matrices(
        vectors.mapInArrow(compute_gram_matrix, "cells array<double>"), shape, "double"
    ).astype(np.float64)
    moments = gram / max(gram[-1, -1], 1)
    mean = moments[-1, :-1]
    return Rotation(
        mean,
        np.linalg.eigh(moments[:-1, :-1] - np.outer(mean, mean)).eigenvectors[:, ::-1],
        leading,
    )


def nearest_centroids(
    points: np.ndarray,
    sketches: np.ndarray,
    centroids: np.ndarray,
    centroid_sketches: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each point's nearest centroid (first on ties), squared distance, and number of exact comparisons."""

    def compute_exact_distances(rows: np.ndarray, columns: np.ndarray) -> None:
        chunk_size = max(1, _VALUES_AT_ONCE // points.shape[1])
        for chunk in (
            slice(start, start + chunk_size)
            for start in range(0, len(rows), chunk_size)
        ):
            differences = centroids[columns[chunk]] - points[rows[chunk]]
            distances[rows[chunk], columns[chunk]] = np.einsum(
                "ij,ij->i", differences, differences
            )

    sketches = sketches.astype(np.float64)
    sentinel = np.iinfo(np.int64).max
    norms = np.square(sketches).sum(axis=1)[:, None] + np.square(centroid_sketches).sum(
        axis=1
    )
    bounds = (1 - _TOLERANCE) * norms - 2 * sketches @ centroid_sketches.T - 0.5
    distances = np.full(bounds.shape, sentinel)
    rows = np.arange(len(points))
    best_candidates = bounds.argmin(axis=1)
    compute_exact_distances(rows, best_candidates)
    compute_exact_distances(
        *np.nonzero(
            (bounds <= distances[rows, best_candidates][:, None])
            & (distances == sentinel)
        )
    )
    return (
        distances.argmin(axis=1),
        distances.min(axis=1),
        np.count_nonzero(distances != sentinel, axis=1),
    )


def _assign_clusters(
    batches: Iterable[pa.RecordBatch],
    centroids: np.ndarray,
    centroid_sketches: np.ndarray,
) -> Iterator[tuple[np.ndarray, pa.RecordBatch]]:
    """Yield the stored points and their cluster assignments in chunks of bounded size."""
    chunk_size = _VALUES_AT_ONCE // (len(centroids) + 1) + 1
    for chunk in (
        batch.slice(start, chunk_size)
        for batch in batches
        for start in range(0, len(batch), chunk_size)
    ):
        points = arrays.unpack_binary(chunk["point"], np.int32)[0].reshape(
            len(chunk), -1
        )
        sketches = arrays.unpack_binary(chunk["outline"], np.float32)[0].reshape(
            len(chunk), -1
        )
        clusters, distances, verified = nearest_centroids(
            points, sketches, centroids, centroid_sketches
        )
        columns = {
            "cluster": clusters.astype(np.int32),
            "distance": distances,
            "verified": verified.astype(np.int32),
        }
        yield points, pa.record_batch({"vec_id": chunk["vec_id"]} | columns)


def _update_centroids(
    points_df: DataFrame, centroids: np.ndarray, rotation: Rotation
) -> np.ndarray:
    """Run one k-means iteration. Each task emits a single matrix of sums and counts, regardless of cluster size."""
    broadcast_centroids = broadcast_model(
        points_df.sparkSession, (centroids, rotation.outline(centroids))
    )
    shape = len(centroids), centroids.shape[1] + 1

    def sum_by_cluster(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape, np.int64)
        for points, assignments in _assign_clusters(
            batches, *broadcast_centroids.value
        ):
            clusters = assignments["cluster"].to_numpy()
            order = np.argsort(clusters)
            starts = arrays.find_run_offsets(clusters[order])[:-1]
            sums[clusters[order[starts]], :-1] += np.add.reduceat(
                points[order], starts, dtype=np.int64
            )
            sums[:, -1] += np.bincount(clusters, minlength=len(sums))
        yield pa.record_batch({"cells": [sums.ravel()]})

    sums = _sum_matrices(
        points_df.mapInArrow(sum_by_cluster, "cells array<long>"),
        shape,
        "decimal(28, 0)",
    )
    broadcast_centroids.destroy()
    sizes = sums[:, -1:]
    return np.where(sizes > 0, sums[:, :-1] // np.maximum(sizes, 1), centroids).astype(
        np.int64
    )


def _settled(
    points_df: DataFrame, centroids: np.ndarray, rotation: Rotation
) -> Clustering:
    """Compute the final assignments and each cluster's size and inertia."""
    spark = points_df.sparkSession
    broadcast_centroids = broadcast_model(
        spark, (centroids, rotation.outline(centroids))
    )

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            assignments
            for _, assignments in _assign_clusters(batches, *broadcast_centroids.value)
        )

    assignments = store(
        points_df.mapInArrow(
            assign, "vec_id long, cluster int, distance long, verified int"
        )
    )
    totals = assignments.groupBy("cluster").agg(
        expr("count(*) AS size"),
        expr("sum(CAST(distance AS decimal(28, 0))) AS inertia"),
    )
    cluster_ids = np.arange(len(centroids), dtype=np.int32)
    components = pa.array(list(centroids), pa.list_(pa.int64()))
    clusters = spark.createDataFrame(
        pa.table({"cluster": cluster_ids, "centroid": components})
    )
    clusters = clusters.join(totals, "cluster", "left").selectExpr(
        "cluster",
        "centroid",
        "coalesce(size, 0) AS size",
        "coalesce(inertia, 0) AS inertia",
    )
    return Clustering(assignments, store(clusters))


def cluster_vectors(
    vectors: DataFrame,
    k: int,
    dimensions: int,
    rounds: int = 10,
    seed: int = 0,
    scale: int = 1024,
    leading: int = 0,
) -> Clustering:
    """Group ``vec_id`` and ``embedding`` rows into ``k`` clusters, with the same result on any Spark cluster.

    Each component ``x`` is quantized to ``floor(scale * x)``. The initial centroids are the vectors
    with the lowest SHA-256 of ``<seed>:<vec_id>``, in that order. Each iteration assigns every vector to the
    nearest centroid (the first on ties) and updates each centroid to the floored mean of its vectors; empty
    clusters keep their centroid. A final assignment pass follows. Sketches keep ``leading`` principal
    components, half of them by default, which only affects performance. Vectors are never shuffled.

    Rows with a null ``vec_id`` are dropped, as are vectors that are null, don't have ``dimensions``
    components, or contain a null or non-finite value. A scaled norm of 2**30 or more raises an
    error. Duplicate rows are kept, including as initial centroids. With fewer than ``k`` vectors there are
    as many clusters as vectors, so empty input yields none. Other columns are ignored, regardless of name.
    """
    if min(k, dimensions, scale) < 1 or min(rounds, leading) < 0:
        raise ValueError(
            "k, dimensions and scale must be positive, and rounds and leading can't be negative."
        )
    vectors = vectors.selectExpr("bigint(vec_id)", "embedding")
    vectors = vectors.filter(f"vec_id IS NOT NULL AND size(embedding) = {dimensions}")
    rotation = _fit_rotation(vectors, dimensions, scale, leading or dimensions // 2)

    def compute_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, points in _quantize_batches(batches, scale):
            sketches = _pack_rows(rotation.outline(points).astype(np.float32))
            yield pa.record_batch(
                {
                    "vec_id": ids,
                    "point": _pack_rows(points.astype(np.int32)),
                    "outline": sketches,
                }
            )

    points_df = store(
        vectors.mapInArrow(
            compute_sketches, "vec_id long, point binary, outline binary"
        )
    )
    hashed_points = points_df.selectExpr(
        f"sha2(concat('{int(seed)}:', vec_id), 256) AS lot", "point"
    )
    centroid_bytes = b"".join(
        row.point for row in hashed_points.orderBy("lot", "point").take(k)
    )
    centroids = (
        np.frombuffer(centroid_bytes, np.int32).astype(np.int64).reshape(-1, dimensions)
    )
    for _ in range(rounds if len(centroids) else 0):
        centroids, prev_centroids = (
            _update_centroids(points_df, centroids, rotation),
            centroids,
        )
        if np.array_equal(centroids, prev_centroids):
            break
    return _settled(points_df, centroids, rotation)
