"""Find near-duplicate documents using MinHash LSH, odd sketches and exact verification.

1. Each text is converted to a set of word shingles. Identical sets are deduplicated to one representative.
2. LSH banding of the MinHash samples assigns potentially similar representatives to the same buckets.
3. The samples are also compressed into a parity bitmap, an odd sketch (Mitzenmacher, Pagh and Pham,
   WWW 2014). Samples shared by two documents cancel under XOR, so the remaining bits estimate
   how many differ. This filters out a bucket's false positives using 64 bytes per document.
4. Only documents that still have a candidate match are shingled again and compared on their full sets.

Pages generated from the same template collide in buckets without being near duplicates. Two exact filters
prune these pairs: a bitmap of all shingles within a task, and prefix filtering on the rarest shingles across tasks.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, greatest, least, lit, row_number

from geoherald.llm import arrays
from geoherald.llm.frames import (
    join_by_id,
    filter_by_ids,
    store,
    unnest_columns,
    nest_columns,
)
from geoherald.llm.linking import PairPredicate, connect_similar
from geoherald.operators.skew import look_up

_SKETCH_BITS = 512
# A candidate is dropped only if its estimated similarity is this many standard deviations below the threshold.
_SKETCH_MARGIN = 5.5
_ROWS_PER_SLICE = 512
_SHINGLES_PER_SLICE = 1_000_000
_BITS_PER_SHINGLE = 8
_VERSION_EXPR = "xxhash64(text) AS version"


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching documents whose ``shingle_words``-word shingles have a Jaccard similarity of at least ``percent``.

    With the defaults, the probability that a pair shares no band is 3 in a million at exactly 80%, and 2 in a billion at 85%.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 42
    band_samples: int = 6

    @property
    def samples(self) -> int:
        return self.bands * self.band_samples

    @property
    def least_estimate(self) -> float:
        threshold = self.percent / 100
        diffs_per_bit = 2 * self.samples * (1 - threshold) / _SKETCH_BITS
        sketch_variance = (
            _SKETCH_BITS
            * (math.expm1(4 * diffs_per_bit) - 4 * diffs_per_bit)
            / (4 * self.samples) ** 2
        )
        return threshold - _SKETCH_MARGIN * math.sqrt(
            threshold * (1 - threshold) / self.samples + sketch_variance
        )


def build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes and their offsets. A short text yields a single shingle."""
    word_hashes, offsets = arrays.hash_lowercase_words(texts)
    hashes, positions = arrays.hash_word_windows(word_hashes, offsets, width)
    is_shingle = positions >= width - 1
    is_shingle[offsets[1:][np.diff(offsets) > 0] - 1] = True
    hashes = hashes[is_shingle]
    offsets = arrays.lengths_to_offsets(is_shingle)[offsets]
    for start, end in pairwise(offsets):
        hashes[start:end].sort()
    unique_indices = arrays.find_run_offsets(
        hashes, arrays.offsets_to_row_indices(offsets)
    )[:-1]
    return hashes[unique_indices], np.searchsorted(unique_indices, offsets)


def compute_minhash_samples(
    shingles: np.ndarray, offsets: np.ndarray, count: int
) -> np.ndarray:
    """Return a row of ``count`` MinHash samples per set. Each hashes a permutation's index and the set's minimum under it."""
    values = shingles.astype(np.uint32) | 1
    non_empty = np.diff(offsets) > 0
    starts = offsets[:-1][non_empty]
    permuted = np.empty_like(values)
    minima = np.zeros((count, len(non_empty)), np.uint64)
    for row, multiplier in zip(
        minima, arrays.mix64(np.arange(count)).astype(np.uint32) | 1
    ):
        row[non_empty] = np.minimum.reduceat(
            np.multiply(values, multiplier, out=permuted), starts
        )
    return arrays.mix64(
        np.ascontiguousarray(minima.T) << 32 | np.arange(count, dtype=np.uint64)
    )


def build_odd_sketches(samples: np.ndarray) -> np.ndarray:
    """Build one bitmap per row, packed into 64-bit words, in which each sample flips one bit."""
    bit_indices = (samples % _SKETCH_BITS).view(np.int64) + _SKETCH_BITS * np.arange(
        len(samples)
    )[:, None]
    parities = (
        np.bincount(bit_indices.ravel(), minlength=_SKETCH_BITS * len(samples)) & 1
    )
    return np.packbits(parities).view(np.uint64).reshape(len(samples), -1)


def estimate_similarity(
    first: np.ndarray, second: np.ndarray, samples: int
) -> np.ndarray:
    """Estimate Jaccard similarity from the XOR of each pair of odd sketches."""
    set_bit_fraction = np.bitwise_count(first ^ second).sum(axis=1) / _SKETCH_BITS
    return 1 + _SKETCH_BITS / (4 * samples) * np.log(
        np.maximum(1 - 2 * set_bit_fraction, 1 / _SKETCH_BITS)
    )


def build_parity_bitmaps(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build odd sketches of full sets. Their Hamming distance is a lower bound on the number of differing shingles."""
    n_rows = len(offsets) - 1
    n_bits = 64 * (_BITS_PER_SHINGLE * len(shingles) // (64 * n_rows) + 1)
    counts = np.zeros(n_rows * n_bits, np.uint8)
    np.add.at(
        counts,
        (shingles % n_bits).view(np.int64)
        + n_bits * arrays.offsets_to_row_indices(offsets),
        np.uint8(1),
    )
    return np.packbits(counts & 1).view(np.uint64).reshape(n_rows, -1)


def common_shingles(first: np.ndarray, second: np.ndarray) -> int:
    return np.count_nonzero(
        first.take(first.searchsorted(second), mode="clip") == second
    )


def _compute_signatures(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def compute_batch_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_text_batches(batches, 512 << 10):
            shingles, offsets = build_shingle_sets(
                batch["text"], similarity.shingle_words
            )
            hash_sums = [
                arrays.row_sums(hashes, offsets, np.uint64)
                for hashes in (shingles, arrays.mix64(shingles))
            ]
            samples = compute_minhash_samples(shingles, offsets, similarity.samples)
            row_offsets = np.arange(len(offsets))
            buckets = (
                samples.reshape(-1, similarity.band_samples).sum(axis=1).view(np.int64)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "version": batch["version"],
                    "n_shingles": np.diff(offsets),
                    "digest": arrays.pack_binary(
                        np.column_stack(hash_sums).ravel(), row_offsets * len(hash_sums)
                    ),
                    "sketch": arrays.pack_binary(
                        build_odd_sketches(samples).ravel(),
                        row_offsets * _SKETCH_BITS // 64,
                    ),
                    "buckets": pa.ListArray.from_arrays(
                        row_offsets * similarity.bands, buckets
                    ),
                }
            )

    signature_schema = (
        "n_shingles long, digest binary, sketch binary, buckets array<long>"
    )
    return texts.mapInArrow(
        compute_batch_signatures, f"doc_id long, version long, {signature_schema}"
    )


def _deduplicate_by_id(
    texts: DataFrame, signatures: DataFrame
) -> tuple[DataFrame, ...]:
    """Filter both DataFrames to the text version with the most shingles for each ``doc_id``."""
    versions = signatures.groupBy("doc_id").agg(
        expr("max_by(version, (n_shingles, version)) AS chosen"),
        expr("min(version) < max(version) AS differ"),
    )
    conflicts = store(versions.filter("differ").drop("differ"))
    if conflicts.isEmpty():
        return texts, signatures
    joined_dfs = (join_by_id(df, conflicts, "left") for df in (texts, signatures))
    return tuple(
        df.filter("chosen IS NULL OR chosen = version").drop("chosen")
        for df in joined_dfs
    )


def _make_sketch_predicate(similarity: SimilarityConfig) -> PairPredicate:
    def build_predicate(rows: pa.Table):
        sketches = arrays.unpack_binary(rows["sketch"], np.uint64)[0].reshape(
            len(rows), -1
        )
        sizes = rows["n_shingles"].to_numpy()

        def may_be_similar(a: np.ndarray, b: np.ndarray) -> np.ndarray:
            mask = 100 * np.minimum(
                sizes[a], sizes[b]
            ) >= similarity.percent * np.maximum(sizes[a], sizes[b])
            estimates = estimate_similarity(
                sketches[a[mask]], sketches[b[mask]], similarity.samples
            )
            mask[mask] = estimates >= similarity.least_estimate
            return mask

        return may_be_similar

    return build_predicate


def _make_exact_predicate(similarity: SimilarityConfig) -> PairPredicate:
    def build_predicate(rows: pa.Table):
        may_be_similar = _make_sketch_predicate(similarity)(rows)
        shingles, offsets = arrays.unpack_binary(rows["shingles"], np.uint64)
        sets = np.split(shingles, offsets[1:-1])
        sizes = np.diff(offsets)
        bitmaps = build_parity_bitmaps(shingles, offsets)

        def meets_threshold(
            n_differing: np.ndarray, a: np.ndarray, b: np.ndarray
        ) -> np.ndarray:
            return (100 + similarity.percent) * n_differing <= (
                100 - similarity.percent
            ) * (sizes[a] + sizes[b])

        def are_similar(first: np.ndarray, second: np.ndarray) -> np.ndarray:
            mask = may_be_similar(first, second)
            a, b = first[mask], second[mask]
            mask[mask] = meets_threshold(
                np.bitwise_count(bitmaps[a] ^ bitmaps[b]).sum(axis=1, dtype=np.int64),
                a,
                b,
            )
            a, b = first[mask], second[mask]
            intersection_sizes = np.array(
                [common_shingles(sets[i], sets[j]) for i, j in zip(a, b)], np.int64
            )
            mask[mask] = meets_threshold(
                sizes[a] + sizes[b] - 2 * intersection_sizes, a, b
            )
            return mask

        return are_similar

    return build_predicate


def _group_by_prefix(
    texts: DataFrame, similarity: SimilarityConfig, ids: DataFrame
) -> DataFrame:
    """Group the given documents by their rarest shingles using lossless prefix filtering (Xiao, Wang, Lin and Yu, WWW 2008).

    The overlap of two documents is limited to their rarest common shingle and the more frequent ones. A document
    therefore joins a shingle's group only if enough of those remain to meet the threshold, and is a leader if they
    also suffice to match a document of at least its own size. Groups with identical members are deduplicated.
    """

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_text_batches(batches):
            shingles, offsets = build_shingle_sets(
                batch["text"], similarity.shingle_words
            )
            row_indices = arrays.offsets_to_row_indices(offsets)
            doc_columns = {
                "doc_id": batch["doc_id"].take(row_indices),
                "size": np.diff(offsets)[row_indices],
            }
            yield pa.record_batch(doc_columns | {"group": shingles.view(np.int64)})

    texts = join_by_id(texts, ids, "left_semi").dropDuplicates(["doc_id"])
    doc_shingles = store(
        texts.mapInArrow(explode_shingles, "doc_id long, size long, group long")
    )
    shared_shingles = look_up(
        doc_shingles,
        store(doc_shingles.groupBy("group").count().filter("count > 1")),
        "group",
    )
    remaining = (
        row_number()
        .over(Window.partitionBy("doc_id").orderBy(desc("count"), "group"))
        .cast("long")
    )
    prefixes = shared_shingles.withColumn("remaining", remaining).filter(
        f"100 * remaining >= {similarity.percent} * size"
    )
    is_leader_expr = f"{100 + similarity.percent} * remaining >= {2 * similarity.percent} * size AS leads"
    prefixes = store(prefixes.selectExpr("group", "doc_id", is_leader_expr))

    groups = prefixes.groupBy("group").agg(
        expr("count(*) > 1 AND any(leads) AS has_pairs"),
        expr(
            "struct(bit_xor(xxhash64(doc_id, leads)), bit_xor(xxhash64(leads, doc_id))) AS members"
        ),
    )
    distinct_groups = store(
        groups.filter("has_pairs")
        .groupBy("members")
        .agg(F.min("group").alias("group"))
        .drop("members")
    )
    return look_up(prefixes, distinct_groups, "group", "left_semi")


def _get_bucket_members(representatives: DataFrame, slice_rows: int) -> DataFrame:
    """Return the members and their sketches for each LSH bucket with more than one document."""
    entries = representatives.selectExpr("doc_id", "explode(buckets) AS group")
    shared_buckets = entries.groupBy("group").count().filter("count > 1")
    shared_buckets = store(
        shared_buckets.select("group", (col("count") / slice_rows).alias("group_load"))
    )
    members = look_up(entries, shared_buckets, "group").join(
        representatives.select("doc_id", "n_shingles", "sketch"), "doc_id"
    )
    return store(members.withColumn("load", lit(1 / slice_rows)))


def _get_cluster_members(
    texts: DataFrame,
    candidates: DataFrame,
    similarity: SimilarityConfig,
    slice_rows: int,
) -> DataFrame:
    """Return the members of each candidate cluster with their sketches and full shingle sets."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_text_batches(batches):
            shingle_sets = arrays.pack_binary(
                *build_shingle_sets(batch["text"], similarity.shingle_words)
            )
            yield batch.drop_columns("text").append_column("shingles", shingle_sets)

    load = least(
        lit(0.5), greatest(col("n_shingles") / _SHINGLES_PER_SLICE, lit(1 / slice_rows))
    )
    members = store(
        candidates.selectExpr("doc_id", "component AS group", "n_shingles", "sketch")
    )
    members = members.withColumn("load", load)
    group_loads = store(members.groupBy("group").agg(F.sum("load").alias("group_load")))
    members = store(look_up(members, group_loads, "group"))
    with_text = (
        join_by_id(texts, members)
        .dropDuplicates(["doc_id"])
        .select(*members.columns, "text")
    )
    return store(
        with_text.mapInArrow(
            shingle_batches, f"{members.schema.toDDL()}, shingles binary"
        )
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    slice_rows: int = _ROWS_PER_SLICE,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the component's minimum id) and ``kept`` (true for that id).

    Texts are tokenized on ASCII whitespace with A-Z lowercased, and are never truncated.
    The similarity threshold is inclusive. Buckets and groups have no size limit: tasks process them
    ``slice_rows`` rows at a time, which does not affect the result.

    A null, empty or blank text has no shingles and matches nothing. Duplicate rows are treated as one
    document, and each produces the same output row. If different texts share an id, the one with the most
    shingles is used (ties go to the largest hash) and the others are dropped, as are rows without
    ``doc_id``. Empty input produces no rows. Other columns are ignored, regardless of their names.
    """
    return _find_versioned_groups(docs, similarity, slice_rows).drop("version")


def _find_versioned_groups(
    docs: DataFrame, similarity: SimilarityConfig, slice_rows: int
) -> DataFrame:
    texts = docs.selectExpr("bigint(doc_id)", "text", _VERSION_EXPR).filter(
        "doc_id IS NOT NULL"
    )
    texts, signatures = _deduplicate_by_id(
        texts, store(_compute_signatures(texts, similarity))
    )
    representative_ids = store(
        signatures.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    representatives = store(
        join_by_id(
            signatures, representative_ids.select("doc_id"), "left_semi"
        ).dropDuplicates(["doc_id"])
    )

    # The sketch filter errs toward false positives, so every true component is contained in one candidate cluster.
    regroup = partial(_group_by_prefix, texts, similarity)
    clusters = connect_similar(
        _get_bucket_members(representatives, slice_rows),
        _make_sketch_predicate(similarity),
        regroup,
    )
    candidates = _get_cluster_members(
        texts, join_by_id(representatives, clusters), similarity, slice_rows
    )
    components = connect_similar(candidates, _make_exact_predicate(similarity), regroup)

    min_ids = store(components.groupBy("component").agg(F.min("doc_id").alias("least")))
    digest_components = representative_ids.join(
        look_up(components, min_ids, "component"), "doc_id", "left"
    )
    digest_components = store(
        digest_components.selectExpr("digest", "coalesce(least, doc_id) AS least")
    )
    rows = look_up(
        signatures.select("doc_id", "version", "n_shingles", "digest"),
        digest_components,
        "digest",
        "left",
    )
    return rows.selectExpr(
        "doc_id",
        "version",
        "n_shingles",
        "coalesce(least, doc_id) AS component_id",
        "doc_id = component_id AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row of ``docs``, with all its columns, for each group found by :func:`find_near_duplicate_groups`."""
    retained_ids = (
        _find_versioned_groups(docs, similarity, _ROWS_PER_SLICE)
        .filter("kept")
        .selectExpr("doc_id", "version AS chosen")
    )
    if docs.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return filter_by_ids(docs, retained_ids)
    rows = join_by_id(
        nest_columns(docs, "doc_id", expr(_VERSION_EXPR)),
        store(retained_ids.distinct()),
    )
    return unnest_columns(rows.filter("version = chosen").dropDuplicates(["doc_id"]))
