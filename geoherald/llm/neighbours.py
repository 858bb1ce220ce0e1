"""Nearest neighbours by inner product, with an inverted multi-index (Babenko and Lempitsky, CVPR 2012).

Each half of a vector is quantised with its own codebook, and the pair of centroids identifies its cell.
A query probes cells in order of its summed distance to their centroids, where distance is the
negated inner product, and the candidates in those cells are reranked on their original vectors. The
number of candidates per query is calibrated against brute-force search.
"""

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    col,
    count,
    count_distinct,
    desc,
    expr,
    row_number,
    size,
)

from geoherald.llm import arrays
from geoherald.llm.frames import store, uniform
from geoherald.operators.skew import look_up
from geoherald.session import shuffle_partitions

_ENTRIES_PER_CELL, _MOST_CENTROIDS = 16, 512
_KMEANS_ITERATIONS = 15
_BLOCK_SIDE = 32
_QUERY_BATCH_SIZE = 256
_PAIR_BATCH_SIZE = 8192
_NEIGHBOUR_DDL = "query_id long, vec_id long, cell long, score double"
_NEIGHBOUR_ARROW_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "vec_id": pa.int64(),
        "cell": pa.int64(),
        "score": pa.float64(),
    }
)


@dataclass(frozen=True)
class MultiIndex:
    """``codebooks`` has the centroids of both halves. ``entries`` is materialised: ``vec_id``, ``embedding`` and ``cell``."""

    codebooks: np.ndarray
    cell_sizes: np.ndarray
    entries: DataFrame


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    return vectors.selectExpr("bigint(vec_id)", "embedding").filter(
        "vec_id IS NOT NULL AND forall(embedding, x -> abs(x) < double('inf')) AND exists(embedding, x -> x != 0)"
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert vectors to rows of doubles, zero-padded to ``width``. Extra components would multiply zeros and are dropped."""
    vectors = pc.list_slice(vectors, 0, width)
    matrix = np.zeros((len(vectors), width))
    matrix[np.arange(width) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        pc.list_flatten(vectors).to_numpy()
    )
    return matrix


def _sample_rows(df: DataFrame, total_rows: int, sample_size: int) -> pa.Table:
    """Return a deterministic sample of up to ``sample_size`` rows."""
    sample_key = uniform("vec_id")
    return (
        df.filter(sample_key * total_rows < 2 * sample_size + 20)
        .orderBy(sample_key, "vec_id")
        .limit(sample_size)
        .toArrow()
    )


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (np.square(centroids).sum(axis=1) - 2 * points @ centroids.T).argmin(axis=1)


def _fit_kmeans(points: np.ndarray, num_clusters: int) -> np.ndarray:
    centroids = np.resize(
        np.random.default_rng(0).permutation(np.unique(points, axis=0)),
        (num_clusters, points.shape[1]),
    )
    for _ in range(_KMEANS_ITERATIONS):
        labels = _nearest_centroids(points, centroids)
        sizes = np.bincount(labels, minlength=num_clusters)[:, None]
        sums = np.column_stack(
            [np.bincount(labels, column, num_clusters) for column in points.T]
        )
        centroids = np.where(sizes > 0, sums / np.maximum(sizes, 1), centroids)
    return centroids


def build_index(
    vectors: DataFrame, centroids: int | None = None, sample_rows: int = 20_000
) -> MultiIndex:
    """Index every valid row of ``vec_id`` and ``embedding`` into ``centroids`` squared cells.

    The codebooks are fitted on at most ``sample_rows`` rows. By default they have enough centroids
    for cells of about 16 entries, capped at 512 to bound the broadcast size.

    Rows with a null ``vec_id`` are dropped, as are vectors that are null, zero, or contain a null or
    non-finite component. Short vectors are padded with zeros. Rows are deduplicated, and other
    columns are ignored.
    """
    valid_vectors = _filter_valid_vectors(vectors)
    total, max_dim = valid_vectors.agg(
        count_distinct("vec_id"), F.max(size("embedding"))
    ).first()
    width = 2 * math.ceil((max_dim or 1) / 2)
    centroids = centroids or min(
        math.isqrt(total // _ENTRIES_PER_CELL) + 8, _MOST_CENTROIDS
    )
    sample = (
        _to_matrix(_sample_rows(valid_vectors, total, sample_rows)["embedding"], width)
        if total
        else np.zeros((1, width))
    )
    codebooks = np.array(
        [_fit_kmeans(half, centroids) for half in np.hsplit(sample, 2)]
    )

    @arrow_udf("long")
    def assign_cell(embeddings: pa.Array) -> pa.Array:
        first_codes, second_codes = map(
            _nearest_centroids, np.hsplit(_to_matrix(embeddings, width), 2), codebooks
        )
        return pa.array(first_codes * centroids + second_codes)

    entries = store(
        valid_vectors.distinct().withColumn("cell", assign_cell("embedding"))
    )
    cell_counts = entries.groupBy("cell").count().toArrow()
    cell_sizes = np.zeros(centroids**2, np.int64)
    cell_sizes[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
    return MultiIndex(codebooks, cell_sizes, entries)


def _codebook_distances(query: np.ndarray, codebooks: np.ndarray) -> np.ndarray:
    return -np.einsum("hcd,hd->hc", codebooks, query.reshape(2, -1))


def _iter_cell_blocks(
    distances: np.ndarray, block_side: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield square blocks of cells with their summed distances, ordered by each block's first (nearest) cell.

    Both halves' centroids are sorted by distance, and a heap holds the next block of each block row reached so far.
    """
    (rows, columns), (row_dists, column_dists) = distances.argsort(
        kind="stable"
    ), np.sort(distances)
    frontier = [(row_dists[0] + column_dists[0], 0, 0)]
    num_centroids = len(rows)
    while frontier:
        _, row, column = heapq.heappop(frontier)
        row_idx = np.s_[row : row + block_side, None]
        col_idx = np.s_[column : column + block_side]
        yield (rows[row_idx] * num_centroids + columns[col_idx]).ravel(), (
            row_dists[row_idx] + column_dists[col_idx]
        ).ravel()
        if column + block_side < num_centroids:
            heapq.heappush(
                frontier,
                (
                    row_dists[row] + column_dists[column + block_side],
                    row,
                    column + block_side,
                ),
            )
        if column == 0 and row + block_side < num_centroids:
            heapq.heappush(
                frontier,
                (row_dists[row + block_side] + column_dists[0], row + block_side, 0),
            )


def nearest_cells(
    query: np.ndarray,
    codebooks: np.ndarray,
    cell_sizes: ArrayLike,
    num_candidates: int,
    block_side: int = _BLOCK_SIDE,
) -> list[int]:
    """Return non-empty cells in order of summed distance, until they contain ``num_candidates`` entries.

    Once the visited blocks contain that many, the distance to the farthest required cell bounds the remaining traversal.
    """
    sizes, visited, entry_count, max_dist = np.asarray(cell_sizes), [], 0, np.inf

    def select_nearest() -> tuple[np.ndarray, np.ndarray]:
        cells, dists = map(np.concatenate, zip(*visited))
        order = np.argsort(dists)
        order = order[
            : np.searchsorted(np.cumsum(sizes[cells[order]]), num_candidates) + 1
        ]
        return cells[order], dists[order]

    for cells, dists in _iter_cell_blocks(
        _codebook_distances(query, codebooks), block_side
    ):
        if dists[0] > max_dist:
            break
        non_empty = sizes[cells] > 0
        visited.append((cells[non_empty], dists[non_empty]))
        previous_count = entry_count
        entry_count = entry_count + sizes[cells].sum()
        if previous_count < num_candidates <= entry_count:
            visited = [select_nearest()]
            max_dist = visited[0][1][-1]
    return select_nearest()[0].tolist()


class _Shard:
    """A subset of entries, sorted by cell. Among identical vectors, only the ``k + 1`` smallest ids can be in the top ``k``."""

    def __init__(self, entries: pa.Table | pa.RecordBatch, width: int, k: int):
        ids = entries["vec_id"].to_numpy()
        cells = entries["cell"].to_numpy()
        vectors = _to_matrix(entries["embedding"], width)
        dedup_keys = (
            arrays.pack_binary(vectors.ravel(), width * np.arange(len(ids) + 1))
            .dictionary_encode()
            .indices.to_numpy()
        )
        order = np.lexsort((ids, dedup_keys, cells))
        runs = arrays.find_run_offsets(dedup_keys[order])
        order = order[arrays.concat_ranges(runs[:-1], np.minimum(np.diff(runs), k + 1))]
        self.ids = ids[order]
        self.cells = cells[order]
        self.vectors = vectors[order]
        self.k = k

    def products(
        self, queries: np.ndarray, probe_mask: np.ndarray, first_cell: int
    ) -> np.ndarray:
        """Return inner products with the entries in each query's probed cells, and negative infinity elsewhere."""
        products = np.full((len(queries), len(self.ids)), -np.inf)
        for start, end in pairwise(arrays.find_run_offsets(self.cells)):
            query_idx = np.flatnonzero(probe_mask[:, self.cells[start] - first_cell])
            products[query_idx, start:end] = (
                queries[query_idx] @ self.vectors[start:end].T
            )
        return products

    def best(
        self, query_ids: np.ndarray, queries: np.ndarray, products: np.ndarray
    ) -> pa.RecordBatch:
        """Return the ``k`` nearest neighbours of each query.

        Rounding error in a matrix product varies by position, so all candidates at or above the ``k``-th score,
        allowing for that error, are rescored with a left-to-right sum. Identical vectors then get identical scores.
        """
        products[query_ids[:, None] == self.ids] = -np.inf
        kth = max(0, len(self.ids) - self.k)
        tolerance = (
            4
            * queries.shape[1]
            * np.finfo(float).eps
            * np.abs(queries).sum(axis=1)
            * np.abs(self.vectors).max()
        )
        threshold = np.partition(products, kth, axis=1)[:, kth] - tolerance
        query, entry = np.nonzero(
            (products >= threshold[:, None]) & (products > -np.inf)
        )
        scores = np.empty(len(query))
        for batch in (
            slice(start, start + _PAIR_BATCH_SIZE)
            for start in range(0, len(query), _PAIR_BATCH_SIZE)
        ):
            scores[batch] = np.cumsum(
                queries[query[batch]] * self.vectors[entry[batch]], axis=1
            )[:, -1]
        runs = arrays.find_run_offsets(query)
        top = np.lexsort((self.ids[entry], -scores, query))[
            arrays.concat_ranges(runs[:-1], np.minimum(np.diff(runs), self.k))
        ]
        columns = [
            query_ids[query[top]],
            self.ids[entry[top]],
            self.cells[entry[top]],
            scores[top],
        ]
        return pa.record_batch(columns, schema=_NEIGHBOUR_ARROW_SCHEMA)


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.withColumn("rank", rank).filter(col("rank") <= k)


def exact_neighbours(index: MultiIndex, queries: pa.Table, k: int) -> DataFrame:
    """Run a brute-force search over all entries for a small set of queries, as the ground truth for recall."""
    width = 2 * index.codebooks.shape[2]
    query_ids = queries["vec_id"].to_numpy()
    matrix = _to_matrix(queries["embedding"], width)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (_Shard(batch, width, k) for batch in filter(len, batches)):
            yield shard.best(query_ids, matrix, matrix @ shard.vectors.T)

    return _select_top_k(index.entries.mapInArrow(score_batches, _NEIGHBOUR_DDL), k)


def calibrate(index: MultiIndex, queries: pa.Table, k: int, recall: float) -> int:
    """Return the minimum number of candidates per query needed to reach the target ``recall`` on ``queries``."""
    ground_truth = (
        exact_neighbours(index, queries, k).select("query_id", "cell").toArrow()
    )
    query_ids = ground_truth["query_id"].to_numpy()
    true_cells = ground_truth["cell"].to_numpy()
    matrix = _to_matrix(queries["embedding"], 2 * index.codebooks.shape[2])
    required_counts = []
    for query_id, query in zip(queries["vec_id"].to_numpy(), matrix):
        cells = np.add.outer(*_codebook_distances(query, index.codebooks)).argsort(
            axis=None
        )
        entries_before = np.zeros_like(index.cell_sizes)
        entries_before[cells] = arrays.lengths_to_offsets(index.cell_sizes[cells])[:-1]
        required_counts.extend(entries_before[true_cells[query_ids == query_id]] + 1)
    return max(k + 1, int(np.quantile(required_counts or [0], recall, method="higher")))


def _shard_entries(index: MultiIndex, shard_rows: int) -> DataFrame:
    """Assign entries to equal-sized shards in cell order, so a large cell spans several shards."""
    starts = arrays.lengths_to_offsets(index.cell_sizes)[:-1]
    layout = pa.table(
        {"cell": np.arange(len(starts)), "start": starts, "size": index.cell_sizes}
    )
    joined = index.entries.join(
        broadcast(index.entries.sparkSession.createDataFrame(layout)), "cell"
    )
    return joined.selectExpr(
        *index.entries.columns,
        f"(start + pmod(hash(vec_id), size)) DIV {shard_rows} AS shard",
    )


def _build_probes(
    index: MultiIndex, queries: DataFrame, num_candidates: int, shard_rows: int
) -> DataFrame:
    """Return one row per query and probed shard. ``visits`` is a bitmask of the shard's cells, starting at ``first_cell``."""
    codebooks = index.codebooks
    sizes = index.cell_sizes
    offsets = arrays.lengths_to_offsets(index.cell_sizes)
    shard_starts = np.arange(0, offsets[-1], shard_rows)
    first_cells = np.searchsorted(offsets, shard_starts, "right") - 1
    end_cells = np.searchsorted(offsets[:-1], shard_starts + shard_rows)

    def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (
            chunk
            for input_batch in batches
            for chunk in pa.table(input_batch).to_batches(_QUERY_BATCH_SIZE)
        ):
            query_idx, shards, bitmasks = [], [], []
            for row, query in enumerate(
                _to_matrix(batch["embedding"], 2 * codebooks.shape[2])
            ):
                is_probed = np.zeros(len(sizes), bool)
                is_probed[nearest_cells(query, codebooks, sizes, num_candidates)] = True
                probed_offsets = arrays.lengths_to_offsets(is_probed * sizes)
                for shard in np.flatnonzero(
                    probed_offsets[end_cells] > probed_offsets[first_cells]
                ):
                    query_idx.append(row)
                    shards.append(shard)
                    bitmasks.append(
                        np.packbits(
                            is_probed[first_cells[shard] : end_cells[shard]]
                        ).tobytes()
                    )
            if shards:
                routes = {
                    "shard": shards,
                    "first_cell": first_cells[shards],
                    "visits": bitmasks,
                }
                yield pa.record_batch(
                    {name: batch[name].take(query_idx) for name in batch.schema.names}
                    | routes
                )

    return queries.mapInArrow(
        route_queries,
        f"{queries.schema.toDDL()}, shard long, first_cell long, visits binary",
    )


def search(
    index: MultiIndex,
    queries: DataFrame,
    k: int,
    recall: float = 0.97,
    calibration_queries: int = 256,
    shard_rows: int = 8192,
) -> DataFrame:
    """Return ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score`` of the top ``k`` inner products found per query.

    ``queries`` has ``vec_id`` and ``embedding``, cleaned as in :func:`build_index`. A query never matches
    the entry with its own id, and matches all others if there are no more than ``k``. Scores are exact
    in double precision, and ties go to the smaller id. The result is empty if the index or ``queries`` is empty.

    Up to ``calibration_queries`` queries are first run by brute force over all entries, to estimate how many
    candidates a query needs for the target ``recall``. A ``recall`` of 1 is exact: calibration is skipped,
    and every query probes every cell. A task compares up to about ``shard_rows`` entries with as many queries.
    """
    queries = store(_filter_valid_vectors(queries).distinct())
    width = 2 * index.codebooks.shape[2]
    num_queries = queries.count()
    num_candidates = num_entries = max(1, int(index.cell_sizes.sum()))
    if num_queries and recall < 1:
        num_candidates = calibrate(
            index, _sample_rows(queries, num_queries, calibration_queries), k, recall
        )

    def rerank(entries: pa.Table, probes: pa.Table) -> pa.Table:
        if not len(entries) or not len(probes):
            return _NEIGHBOUR_ARROW_SCHEMA.empty_table()
        shard, results = _Shard(entries, width, k), []
        for batch in probes.to_batches(_QUERY_BATCH_SIZE):
            matrix = _to_matrix(batch["embedding"], width)
            probe_mask = np.unpackbits(
                arrays.unpack_binary(batch["visits"])[0]
            ).reshape(len(batch), -1)
            products = shard.products(
                matrix, probe_mask, batch["first_cell"][0].as_py()
            )
            results.append(shard.best(batch["vec_id"].to_numpy(), matrix, products))
        return pa.Table.from_batches(results)

    shard_size = math.ceil(num_entries / math.ceil(num_entries / shard_rows))
    # Cell traversal is expensive relative to a query's size in bytes, so partition queries by row count.
    num_tasks = max(
        1,
        num_queries // shard_rows,
        min(shuffle_partitions(queries.sparkSession), num_queries // _QUERY_BATCH_SIZE),
    )
    probes = store(
        _build_probes(
            index, queries.repartition(num_tasks, "vec_id"), num_candidates, shard_size
        )
    )

    # Replicate each shard once per block of queries that probe it. Unprobed shards are dropped.
    block_counts = store(
        probes.groupBy("shard").agg(ceil(count("*") / shard_rows).alias("blocks"))
    )
    entries = look_up(_shard_entries(index, shard_size), block_counts, "shard")
    entries = entries.withColumn(
        "block", expr("explode(sequence(0, blocks - 1))")
    ).drop("blocks")
    probes = look_up(probes, block_counts, "shard")
    probes = probes.withColumn("block", expr("pmod(hash(vec_id), blocks)")).drop(
        "blocks"
    )
    candidates = (
        entries.groupBy("shard", "block")
        .cogroup(probes.groupBy("shard", "block"))
        .applyInArrow(rerank, _NEIGHBOUR_DDL)
    )
    return _select_top_k(candidates, k).select("query_id", "rank", "vec_id", "score")
