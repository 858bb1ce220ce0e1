import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from geoherald.llm import neighbours, queries
from tests.support.tables import assert_same_rows, group_by


@pytest.fixture
def vectors(spark):
    def make_vectors_df(rows):
        ids, embeddings = (list(column) for column in zip(*rows)) if rows else ([], [])
        columns = {
            "vec_id": pa.array(ids, pa.int64()),
            "embedding": pa.array(embeddings, pa.list_(pa.float32())),
        }
        conflicting_columns = dict.fromkeys(
            ["cell", "score", "rank", "shard"],
            pa.array(["extra"] * len(ids), pa.string()),
        )
        return spark.createDataFrame(pa.table(columns | conflicting_columns))

    return make_vectors_df


def check_and_compute_recall(results, matrix, query_ids, k):
    """Validate ranks and scores, and return recall@k against the exact nearest neighbours."""
    by_query = group_by(sorted(results), lambda row: row.query_id)
    hits = 0
    assert list(by_query) == list(query_ids)
    for query_id, rows in by_query.items():
        dot_products = (matrix * matrix[query_id]).sum(axis=1)
        assert [row.rank for row in rows] == list(range(1, k + 1))
        assert [row.score for row in rows] == pytest.approx(
            [dot_products[row.vec_id] for row in rows], rel=1e-12
        )
        assert rows == sorted(rows, key=lambda row: (-row.score, row.vec_id))
        dot_products[query_id] = -np.inf
        hits += len(
            {row.vec_id for row in rows}
            & set(np.argsort(-dot_products, kind="stable")[:k])
        )
    return hits / len(results)


def test_cells_are_probed_by_summed_distance_until_candidate_count_is_reached():
    rng = np.random.default_rng(0)
    codebooks = rng.normal(size=(2, 9, 3))
    query = rng.normal(size=6)
    expected = np.argsort(
        -np.add.outer(codebooks[0] @ query[:3], codebooks[1] @ query[3:]).ravel()
    ).tolist()
    assert neighbours.nearest_cells(query, codebooks, [2] * 81, 1000) == expected
    assert neighbours.nearest_cells(query, codebooks, [2] * 81, 9) == expected[:5]


@pytest.mark.parametrize("block_side", [1, 4, 32])
def test_block_traversal_returns_nearest_non_empty_cells(block_side):
    rng = np.random.default_rng(2)
    codebooks = rng.normal(size=(2, 70, 3))
    query = rng.normal(size=6)
    sizes = rng.integers(3, size=4900)
    order = np.argsort(
        -np.add.outer(codebooks[0] @ query[:3], codebooks[1] @ query[3:]).ravel()
    )
    non_empty_cells = order[sizes[order] > 0]
    for n_candidates in (1, 50, 2000, 10_000):
        expected = non_empty_cells[
            np.cumsum(sizes[non_empty_cells]) - sizes[non_empty_cells] < n_candidates
        ]
        assert (
            neighbours.nearest_cells(query, codebooks, sizes, n_candidates, block_side)
            == expected.tolist()
        )


def test_target_recall_of_one_is_exact_for_all_queries(vectors):
    matrix = (
        np.random.default_rng(3).normal(size=(1500, 8)).astype(np.float32).astype(float)
    )
    df = vectors(list(enumerate(matrix.tolist())))
    results = neighbours.search(
        neighbours.build_index(df),
        df,
        5,
        recall=1,
        calibration_queries=1,
        shard_rows=400,
    )
    assert check_and_compute_recall(results.collect(), matrix, range(1500), 5) == 1


def test_recall_on_sample_embeddings(spark, sample_folder):
    table = pq.read_table(f"{sample_folder}/embeddings.parquet").sort_by("vec_id")
    matrix = np.array(table["embedding"].to_pylist())
    results = queries.nearest_embeddings(spark, sample_folder).collect()
    assert (
        check_and_compute_recall(results, matrix, range(0, len(matrix), 20), 20) >= 0.95
    )


def test_sharded_search_scans_few_candidates_for_clustered_vectors_with_duplicates(
    vectors, as_on_large_input
):
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(60, 15))[rng.integers(60, size=6000)] + 0.2 * rng.normal(
        size=(6000, 15)
    )
    matrix[::3] = 3 * matrix[0]
    matrix = matrix.astype(np.float32).astype(float)
    df = vectors(list(enumerate(matrix.tolist())))
    index = neighbours.build_index(df, sample_rows=2000)
    query_df = df.filter("vec_id % 10 = 0")
    results = neighbours.search(
        index, query_df, 10, calibration_queries=150, shard_rows=400
    ).collect()
    assert (
        index.cell_sizes.sum() == 6000
        and check_and_compute_recall(results, matrix, range(0, 6000, 10), 10) >= 0.9
    )
    assert [row.vec_id for row in sorted(results)[:10]] == list(range(3, 33, 3))
    assert neighbours.calibrate(index, query_df.toArrow(), 10, 0.95) < 3000


def test_handles_invalid_and_duplicate_rows_short_vectors_and_fewer_than_k_candidates(
    vectors,
):
    invalid_embeddings = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, np.nan],
        [-np.inf, 1.0],
    ]
    valid_rows = [
        (10, [1.0, 2.0, 4.0]),
        (11, [-1.0]),
        (12, [0.0, -0.5, 0.0]),
        (12, [0.0, -0.5, 0.0]),
    ]
    df = vectors([*enumerate(invalid_embeddings), *valid_rows, (None, [1.0, 1.0, 1.0])])
    expected = [
        (10, 1, 11, -1.0),
        (10, 2, 12, -1.0),
        (11, 1, 12, 0.0),
        (11, 2, 10, -1.0),
    ]
    expected += [(12, 1, 11, 0.0), (12, 2, 10, -1.0)]
    assert_same_rows(neighbours.search(neighbours.build_index(df), df, 5), expected)


def test_empty_index_single_vector_or_no_queries_returns_no_rows(vectors):
    single_df = vectors([(1, [1.0])])
    empty_df = vectors([])
    for indexed_df, query_df in (
        (empty_df, single_df),
        (single_df, single_df),
        (single_df, empty_df),
    ):
        assert neighbours.search(
            neighbours.build_index(indexed_df), query_df, 5
        ).isEmpty()
