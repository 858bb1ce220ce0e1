import math
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from geoherald.llm import clustering, queries
from geoherald.llm.clustering import Rotation, cluster_vectors, nearest_centroids
from tests.support.tables import assert_same_rows

CONFLICTING_COLUMNS = (
    "cluster",
    "distance",
    "point",
    "outline",
    "lot",
    "inertia",
    "odd.name",
)
SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())}
    | dict.fromkeys(CONFLICTING_COLUMNS, pa.string())
)


def reference_k_means(rows, k=8, dimensions=64, seed=3, rounds=10):
    def is_valid(vec_id, vector):
        return (
            len(vector or []) == dimensions
            and None not in (vec_id, *vector)
            and all(map(math.isfinite, vector))
        )

    quantized_rows = [
        (vec_id, [math.floor(1024 * x) for x in vector])
        for vec_id, vector in rows
        if is_valid(vec_id, vector)
    ]
    quantized_rows.sort(key=lambda row: sha256(f"{seed}:{row[0]}".encode()).hexdigest())
    points = np.array([point for _, point in quantized_rows])
    centroids = points[:k].copy()
    for iteration in range(rounds + 1):
        distances = np.square(points[:, None] - centroids).sum(axis=2)
        clusters, distances = distances.argmin(axis=1), distances.min(axis=1)
        for cluster in set(clusters) if iteration < rounds else ():
            centroids[cluster] = points[clusters == cluster].sum(
                axis=0
            ) // np.count_nonzero(clusters == cluster)
    digests = [
        sha256(",".join(map(str, centroid)).encode()).hexdigest()
        for centroid in centroids
    ]
    return [
        (
            vec_id,
            cluster,
            distance,
            int(distances[clusters == cluster].sum()),
            int(distances.sum()),
            digests[cluster],
        )
        for (vec_id, _), cluster, distance in zip(
            quantized_rows, clusters.tolist(), distances.tolist()
        )
    ]


@pytest.fixture
def embeddings_folder(tmp_path_factory):
    def write_embeddings(rows):
        folder = tmp_path_factory.mktemp("vectors")
        (folder / "embeddings.parquet").mkdir()
        for part in range(3):
            part_rows = [
                dict(zip(SCHEMA.names, (*row, *CONFLICTING_COLUMNS)))
                for row in rows[part::3]
            ]
            pq.write_table(
                pa.Table.from_pylist(part_rows, SCHEMA),
                folder / "embeddings.parquet" / f"{part}.parquet",
            )
        return str(folder)

    return write_embeddings


def test_sample_clusters_match_reference_k_means(spark, sample_folder):
    embeddings = pq.read_table(f"{sample_folder}/embeddings.parquet").to_pydict()
    result = queries.embedding_clusters(spark, sample_folder)
    assert [dtype for _, dtype in result.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
        "bigint",
        "string",
    ]
    assert_same_rows(
        result, reference_k_means(zip(embeddings["vec_id"], embeddings["embedding"]))
    )


def test_handles_invalid_vectors_duplicates_ties_and_empty_clusters(
    spark, embeddings_folder, as_on_large_input, monkeypatch
):
    monkeypatch.setattr(clustering, "_VALUES_AT_ONCE", 200)
    grid_points = np.random.default_rng(0).integers(-1, 2, (150, 3)) / 1024
    vectors = [[*point, *[0.0] * 61] for point in grid_points] + [[-0.5] * 64] * 150
    vectors += [
        None,
        [],
        [1.0] * 63,
        [1.0] * 65,
        *(
            [edge_value] + [1.0] * 63
            for edge_value in (None, math.nan, -math.inf, 9000.0)
        ),
    ]
    rows = [*enumerate(vectors, -5), (0, vectors[5]), (None, vectors[0])]
    assert_same_rows(
        queries.embedding_clusters(spark, embeddings_folder(rows)),
        reference_k_means(rows),
    )


@pytest.mark.parametrize("count", [0, 1, 5])
def test_fewer_vectors_than_clusters(spark, embeddings_folder, count):
    rows = [(vec_id, [vec_id // 2 / 7] * 64) for vec_id in range(count)]
    assert_same_rows(
        queries.embedding_clusters(spark, embeddings_folder(rows)),
        reference_k_means(rows) if rows else [],
    )


@pytest.mark.parametrize("leading", [0, 3, 12])
@pytest.mark.parametrize("far", [0, 10**8])
def test_centroid_pruning_matches_brute_force_under_any_rotation(leading, far):
    rng = np.random.default_rng(leading)
    points, centroids = (far + rng.integers(-1, 2, (count, 12)) for count in (3000, 40))
    rotation = Rotation(
        rng.normal(size=12), np.linalg.qr(rng.normal(size=(12, 12))).Q, leading
    )
    projections = rotation.outline(points).astype(np.float32)
    clusters, distances, _ = nearest_centroids(
        points, projections, centroids, rotation.outline(centroids)
    )
    exact_distances = np.square(points[:, None] - centroids).sum(axis=2)
    assert np.array_equal(clusters, exact_distances.argmin(axis=1)) and np.array_equal(
        distances, exact_distances.min(axis=1)
    )


def test_nearly_low_rank_data_needs_few_exact_distance_checks(spark, embeddings_folder):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(3000, 5)) @ rng.normal(size=(5, 48)) + rng.normal(
        3, 0.05, (3000, 48)
    )
    rows = list(enumerate(vectors.tolist()))
    embeddings = queries.read_embeddings(spark, embeddings_folder(rows))
    result = cluster_vectors(embeddings, 50, 48, rounds=3, seed=1, leading=6)
    expected = reference_k_means(rows, 50, 48, seed=1, rounds=3)
    assert_same_rows(result.assignments.drop("verified"), [row[:3] for row in expected])
    assert result.assignments.groupBy().avg("verified").first()[0] < 1.2
    assert sum(cluster.size for cluster in result.clusters.collect()) == 3000


def test_rejects_vector_with_norm_too_large_for_exact_distances(
    spark, embeddings_folder
):
    with pytest.raises(Exception, match="smaller scale"):
        queries.embedding_clusters(spark, embeddings_folder([(1, [1e30] * 64)]))
