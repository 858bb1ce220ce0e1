"""Score documents with an n-gram model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

A token's probability is a mixture of the uniform distribution and the maximum-likelihood estimates
of each order. The weights depend on the longest context seen in training and on its frequency.
They are learned by expectation-maximisation, with each training document held out in turn.

The model is never collected or broadcast. The corpus is stored as blocks of token ids; each block
sends its distinct n-grams and their local counts to hash-partitioned shards, and receives the
corpus-wide counts. Each n-gram is shuffled once per block regardless of its frequency. When the
number of blocks exceeds a shard's fan-in, relays first pre-aggregate the requests of each region
(a subset of the blocks), so group sizes stay bounded as the corpus grows.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
)

from geoherald.llm import arrays
from geoherald.llm.frames import store
from geoherald.session import shuffle_partitions

_END_TOKEN = np.uint64(0)
_GRAMS_PER_SHARD = 1_000_000
_REQUESTS_PER_SHARD = 16_384
_OVERFLOW_COUNT = 255
_BUCKETS_PER_ORDER = 64
_MAX_ORDER = 6
_EM_MAX_ITERATIONS = 200
_EM_TOLERANCE = 1e-7

_BLOCK_SCHEMA = "doc_ids array<long>, training array<boolean>, offsets array<long>, vocabulary binary, tokens binary"
_BLOCK_TOTALS_SCHEMA = "all_tokens long, train_tokens long, train_docs long"
_COUNTS = "counts binary, large_counts binary"
_REQUEST_SCHEMA = f"sender long, region long, shard long, grams binary, {_COUNTS}"
_RELAY_SCHEMA = f"region long, shard long, senders binary, cuts binary, places binary, grams binary, {_COUNTS}"
_RESPONSE_SCHEMA = f"sender long, shard long, {_COUNTS}, distinct_grams long"


def _to_block(batch: pa.RecordBatch) -> pa.RecordBatch:
    word_hashes, word_offsets = arrays.hash_lowercase_words(batch["text"])
    vocabulary, tokens = arrays.dictionary(
        np.insert(word_hashes, word_offsets[1:], _END_TOKEN)
    )
    offsets = word_offsets + np.arange(len(word_offsets))
    is_training = batch["training"].to_numpy(zero_copy_only=False)
    list_columns = {
        "doc_ids": batch["doc_id"],
        "training": batch["training"],
        "offsets": pa.array(offsets),
    }
    return pa.record_batch(
        {
            name: pa.ListArray.from_arrays([0, len(values)], values)
            for name, values in list_columns.items()
        }
        | {
            "vocabulary": [vocabulary.tobytes()],
            "tokens": [tokens.tobytes()],
            "all_tokens": [len(tokens)],
        }
        | {
            "train_tokens": [np.diff(offsets)[is_training].sum()],
            "train_docs": [is_training.sum()],
        }
    )


def _pack_counts(counts: np.ndarray, offsets: np.ndarray) -> dict[str, pa.Array]:
    """Encode each count as one byte, since nearly all are small. Store overflowing counts separately at full width."""
    is_large = counts >= _OVERFLOW_COUNT
    return {
        "counts": arrays.pack_binary(
            np.minimum(counts, _OVERFLOW_COUNT).astype(np.uint8), offsets
        ),
        "large_counts": arrays.pack_binary(
            counts[is_large],
            arrays.lengths_to_offsets(arrays.row_sums(is_large, offsets)),
        ),
    }


def _unpack_counts(table: pa.Table) -> np.ndarray:
    counts = arrays.unpack_binary(table["counts"])[0].astype(np.int64)
    counts[counts == _OVERFLOW_COUNT] = arrays.unpack_binary(
        table["large_counts"], np.int64
    )[0]
    return counts


class _Block:
    """The tokenized documents in one row of the blocks table."""

    def __init__(self, row: pa.Table | pa.RecordBatch):
        self.doc_ids = row["doc_ids"][0].values
        self.training = row["training"][0].values.to_numpy(zero_copy_only=False)
        self.offsets = row["offsets"][0].values.to_numpy()
        self.documents = arrays.offsets_to_row_indices(self.offsets)
        self.tokens = arrays.unpack_binary(row["vocabulary"], np.uint64)[0][
            arrays.unpack_binary(row["tokens"], np.int32)[0]
        ]

    def grams(self, order: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the sorted distinct n-gram hashes, their end positions grouped by hash, and the group offsets."""
        hashes, _ = arrays.hash_word_windows(self.tokens, self.offsets, order)
        positions = arrays.argsort_hashes(hashes)
        hashes = hashes[positions]
        run_offsets = arrays.find_run_offsets(hashes)
        return hashes[run_offsets[:-1]], positions, run_offsets

    def counts(
        self, responses: pa.Table, order: int, leave_one_out: bool
    ) -> np.ndarray:
        """Return the training count of the n-gram ending at each token, optionally excluding the token's document."""
        responses = responses.filter(responses["order"].to_numpy() == order).sort_by(
            "shard"
        )
        _, positions, run_offsets = self.grams(order)
        totals = np.repeat(_unpack_counts(responses), np.diff(run_offsets))
        if leave_one_out:
            doc_indices = self.documents[positions]
            per_doc_counts = np.diff(
                arrays.find_run_offsets(
                    arrays.offsets_to_row_indices(run_offsets), doc_indices
                )
            )
            totals -= (
                np.repeat(per_doc_counts, per_doc_counts) * self.training[doc_indices]
            )
        counts = np.empty_like(totals)
        counts[positions] = totals
        return counts


def _iter_single_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.slice(index, 1) for batch in batches for index in range(len(batch)))


def _build_requests(
    row: pa.RecordBatch, ngrams: np.ndarray, counts: np.ndarray, num_shards: int
) -> pa.RecordBatch:
    """Partition the sorted n-grams of the sender in ``row`` into one request per target shard."""
    shard_ids = ((ngrams >> 32) * np.uint64(num_shards) >> 32).view(np.int64)
    offsets = arrays.find_run_offsets(shard_ids)
    keys = {
        name: pa.repeat(row[name][0], len(offsets) - 1) for name in ("sender", "region")
    }
    payload = {
        "shard": shard_ids[offsets[:-1]],
        "grams": arrays.pack_binary(ngrams, offsets),
    }
    return pa.record_batch(keys | payload | _pack_counts(counts, offsets))


def _aggregate_requests(
    requests: pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct n-grams, their totals, each requested n-gram's index into them, and the request offsets."""
    ngrams, offsets = arrays.unpack_binary(requests["grams"], np.uint64)
    sort_idx = arrays.argsort_hashes(ngrams * arrays.GOLDEN_GAMMA)
    runs = arrays.find_run_offsets(ngrams[sort_idx])
    inverse = np.empty(len(ngrams), np.int32)
    inverse[sort_idx] = arrays.offsets_to_row_indices(runs)
    return (
        ngrams[sort_idx[runs[:-1]]],
        arrays.row_sums(_unpack_counts(requests)[sort_idx], runs),
        inverse,
        offsets,
    )


def _build_responses(
    senders: np.ndarray,
    shard: pa.Scalar,
    counts: np.ndarray,
    offsets: np.ndarray,
    num_distinct: int,
) -> pa.Table:
    keys = {"sender": senders, "shard": pa.repeat(shard, len(senders))}
    return pa.table(
        keys
        | _pack_counts(counts, offsets)
        | {"distinct_grams": [num_distinct] + [0] * (len(senders) - 1)}
    )


def _resolve_requests(
    requests: DataFrame, num_regions: int, num_shards: int, fan_in: int
) -> DataFrame:
    """Resolve requests to counts summed over all regions, each of which has ``num_shards`` shards.

    This is a tree aggregation. With multiple regions, each shard is a relay that merges its senders'
    requests and forwards them to the parent level. That level combines up to ``fan_in`` regions into
    one, with proportionally more shards.
    """
    num_parent_regions = math.ceil(num_regions / fan_in)
    num_parent_shards = num_shards * math.ceil(num_regions / num_parent_regions)

    def resolve_shard(group: pa.Table) -> pa.Table:
        _, totals, inverse, offsets = _aggregate_requests(group)
        return _build_responses(
            group["sender"].to_numpy(),
            group["shard"][0],
            totals[inverse],
            offsets,
            np.count_nonzero(totals),
        )

    def build_relay(group: pa.Table) -> pa.Table:
        ngrams, totals, inverse, offsets = _aggregate_requests(group)
        sort_idx = np.argsort(ngrams)
        inverse = np.argsort(sort_idx).astype(np.int32)[inverse]
        state = {
            "senders": group["sender"].to_numpy(),
            "cuts": offsets,
            "places": inverse,
            "grams": ngrams[sort_idx],
        }
        keys = {name: group[name][:1] for name in ("region", "shard")}
        packed = {name: [values.tobytes()] for name, values in state.items()}
        return pa.table(
            keys | packed | _pack_counts(totals[sort_idx], np.array([0, len(sort_idx)]))
        )

    def forward_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _iter_single_rows(batches):
            yield _build_requests(
                row,
                arrays.unpack_binary(row["grams"], np.uint64)[0],
                _unpack_counts(row),
                num_parent_shards,
            )

    def fan_out_responses(relay: pa.Table, responses: pa.Table) -> pa.Table:
        counts = _unpack_counts(responses.sort_by("shard"))[
            arrays.unpack_binary(relay["places"], np.int32)[0]
        ]
        senders, offsets = (
            arrays.unpack_binary(relay[name], np.int64)[0]
            for name in ("senders", "cuts")
        )
        return _build_responses(
            senders,
            relay["shard"][0],
            counts,
            offsets,
            responses["distinct_grams"].to_numpy().sum(),
        )

    if num_regions == 1:
        return (
            requests.drop("region")
            .groupBy("shard")
            .applyInArrow(resolve_shard, _RESPONSE_SCHEMA)
        )
    relays = requests.groupBy("region", "shard").applyInArrow(
        build_relay, _RELAY_SCHEMA
    )
    relays = store(
        relays.withColumn("sender", col("region") * num_shards + col("shard"))
    )
    subtotals = relays.selectExpr(
        "sender",
        f"region % {num_parent_regions} AS region",
        "grams",
        "counts",
        "large_counts",
    )
    resolved = _resolve_requests(
        subtotals.mapInArrow(forward_requests, _REQUEST_SCHEMA),
        num_parent_regions,
        num_parent_shards,
        fan_in,
    )
    routing = relays.select("sender", "shard", "senders", "cuts", "places")
    return (
        routing.groupBy("sender")
        .cogroup(store(resolved).groupBy("sender"))
        .applyInArrow(fan_out_responses, _RESPONSE_SCHEMA)
    )


def _exchange_counts(
    blocks: DataFrame, order: int, num_regions: int, num_shards: int, fan_in: int
) -> DataFrame:
    """Return one row per block and shard with the corpus-wide counts of the block's n-grams, in hash order."""

    def request_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _iter_single_rows(batches):
            block = _Block(row)
            ngrams, positions, runs = block.grams(order)
            yield _build_requests(
                row,
                ngrams,
                arrays.row_sums(block.training[block.documents][positions], runs),
                num_shards,
            )

    senders = blocks.selectExpr(
        "*", "block AS sender", f"pmod(xxhash64(block), {num_regions}) AS region"
    )
    responses = _resolve_requests(
        senders.mapInArrow(request_counts, _REQUEST_SCHEMA),
        num_regions,
        num_shards,
        fan_in,
    )
    return responses.withColumnRenamed("sender", "block").withColumn(
        "order", lit(order)
    )


@dataclass(frozen=True)
class CountedCorpus:
    """A materialized corpus with the training counts of all its n-grams up to ``order``."""

    blocks: DataFrame
    answers: DataFrame
    totals: "Totals"

    def map_blocks(
        self, func: Callable[[_Block, pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        cogrouped = self.blocks.groupBy("block").cogroup(self.answers.groupBy("block"))
        return cogrouped.applyInArrow(
            lambda row, responses: func(_Block(row), responses), schema
        )


@dataclass(frozen=True)
class Totals:
    """The model order and the number of documents, tokens and distinct tokens in the training set."""

    order: int
    documents: int
    tokens: int
    distinct_tokens: int


def count_ngrams(
    docs: DataFrame,
    is_training: Column,
    order: int = 3,
    block_bytes: int = 4 << 20,
    fan_in: int = _REQUESTS_PER_SHARD,
) -> CountedCorpus:
    """Count the n-grams of the documents where ``is_training`` is true, and look up the counts for all documents.

    Text is split on ASCII whitespace, A-Z is lowercased, and one end token is appended. N-grams are
    identified by 64-bit hashes. Each block holds ``block_bytes`` of text, and each shard receives requests
    from at most about ``fan_in`` senders. Both settings bound memory use and don't affect the result.
    """
    if not 1 <= order <= _MAX_ORDER:
        raise ValueError(f"The order must be from 1 to {_MAX_ORDER}.")
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2.")

    def to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(_to_block, arrays.split_text_batches(batches, block_bytes))

    texts = docs.select(
        col("doc_id").cast("long"),
        "text",
        coalesce(is_training, lit(False)).alias("training"),
    )
    blocks = texts.mapInArrow(to_blocks, f"{_BLOCK_SCHEMA}, {_BLOCK_TOTALS_SCHEMA}")
    blocks = store(blocks.withColumn("block", monotonically_increasing_id()))
    sums = blocks.agg(
        count("*"), *map(F.sum, ("all_tokens", "train_docs", "train_tokens"))
    ).first()
    num_blocks, num_tokens, num_train_docs, num_train_tokens = (
        total or 0 for total in sums
    )
    num_regions = max(1, math.ceil(num_blocks / fan_in))
    num_shards = max(
        shuffle_partitions(docs.sparkSession),
        num_tokens // (num_regions * _GRAMS_PER_SHARD),
    )

    # Materialize one order at a time, so that only one order's shuffle files take up disk space.
    responses = [
        store(_exchange_counts(blocks, n, num_regions, num_shards, fan_in))
        for n in range(1, order + 1)
    ]
    vocab_size = responses[0].agg(F.sum("distinct_grams")).first()[0] or 0
    return CountedCorpus(
        blocks,
        reduce(DataFrame.union, responses),
        Totals(order, num_train_docs, num_train_tokens, vocab_size),
    )


def _estimate_probabilities(
    block: _Block, responses: pa.Table, totals: Totals, deleted: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's probability under the uniform distribution and each order, and its context bucket.

    If ``deleted`` is true, estimates for a training document exclude its own counts (leave-one-out).
    """
    is_held_out = block.training & deleted
    estimates = np.zeros((totals.order + 1, len(block.tokens)))
    estimates[0] = 1 / (totals.distinct_tokens + 1)
    buckets = np.zeros(len(block.tokens), np.int64)
    context_counts = (totals.tokens - is_held_out * np.diff(block.offsets))[
        block.documents
    ]
    for order in range(1, totals.order + 1):
        counts = block.counts(responses, order, deleted)
        is_seen = context_counts > 0
        np.divide(counts, context_counts, out=estimates[order], where=is_seen)
        buckets = np.where(
            is_seen, order * _BUCKETS_PER_ORDER + np.frexp(context_counts)[1], buckets
        )
        # Every word has a successor, so an n-gram's count is also its count as the next token's context.
        context_counts = np.roll(counts, 1)
        context_counts[block.offsets[:-1]] = totals.documents - is_held_out
    return estimates, buckets


def _uniform_weights(order: int) -> np.ndarray:
    """Return equal weights per bucket for the uniform distribution and the orders whose context was seen."""
    mask = np.repeat(np.tri(order + 1), _BUCKETS_PER_ORDER, axis=0)
    return mask / mask.sum(axis=1, keepdims=True)


def maximize_likelihood(
    estimates: np.ndarray, token_counts: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Fit mixture weights by EM, weighting the rows of ``estimates`` by ``token_counts``.

    Every component with a positive initial weight gets a pseudocount of one, so that none collapses to zero.
    """
    prior = weights > 0
    for _ in range(_EM_MAX_ITERATIONS):
        expected_counts = (
            weights * ((token_counts / (estimates @ weights)) @ estimates) + prior
        )
        previous_weights = weights
        weights = expected_counts / expected_counts.sum()
        if np.abs(weights - previous_weights).max() < _EM_TOLERANCE:
            break
    return weights


def learn_weights(corpus: CountedCorpus) -> np.ndarray:
    """Learn the mixture weights for each context bucket.

    Row ``64 * n + b`` is for order ``n`` with a ``b``-bit context count. The uniform component comes first.

    All training tokens are used. Tokens whose held-out estimates agree within a factor of two are
    binned and averaged, so a single pass produces a table of bounded size for the EM iterations.
    """
    totals = corpus.totals
    estimate_cols = [f"estimate_{order}" for order in range(totals.order + 1)]

    def bin_estimates(block: _Block, responses: pa.Table) -> pa.Table:
        estimates, bins = _estimate_probabilities(
            block, responses, totals, deleted=True
        )
        for estimate in estimates[1:]:
            bins = bins * _BUCKETS_PER_ORDER + np.where(
                estimate > 0, 2 - np.frexp(estimate)[1], 0
            )
        is_training = block.training[block.documents]
        bins, bin_idx = arrays.dictionary(bins[is_training])
        sums = {
            name: np.bincount(bin_idx, row[is_training]).astype(float)
            for name, row in zip(estimate_cols, estimates)
        }
        return pa.table({"cell": bins, "tokens": np.bincount(bin_idx)} | sums)

    def fit_bucket(bins: pa.Table) -> pa.Table:
        bins, bucket = bins.sort_by("cell"), bins["bucket"][0].as_py()
        token_counts = bins["tokens"].to_numpy()
        means = np.column_stack(
            [bins[name].to_numpy() / token_counts for name in estimate_cols]
        )
        fitted = maximize_likelihood(
            means, token_counts, _uniform_weights(totals.order)[bucket]
        )
        return pa.table({"bucket": [bucket], "weights": [fitted]})

    bins = corpus.map_blocks(
        bin_estimates,
        ", ".join(
            ["cell long, tokens long", *(f"{name} double" for name in estimate_cols)]
        ),
    )
    bins = bins.groupBy("cell").agg(
        *(F.sum(name).alias(name) for name in ("tokens", *estimate_cols))
    )
    by_bucket = bins.withColumn(
        "bucket", expr(f"cell DIV {_BUCKETS_PER_ORDER**totals.order}")
    ).groupBy("bucket")
    weights = _uniform_weights(totals.order)
    for bucket, fitted in store(
        by_bucket.applyInArrow(fit_bucket, "bucket long, weights array<double>")
    ).collect():
        weights[bucket] = fitted
    return weights


def score_corpus(corpus: CountedCorpus, weights: np.ndarray) -> DataFrame:
    """Score the corpus with the given mixture weights. See :func:`score_documents` for the output schema."""
    totals = corpus.totals

    def score_block(block: _Block, responses: pa.Table) -> pa.Table:
        estimates, buckets = _estimate_probabilities(
            block, responses, totals, deleted=False
        )
        interpolated = sum(
            estimate * weight[buckets] for estimate, weight in zip(estimates, weights.T)
        )
        unigram_counts = np.rint(estimates[1] * totals.tokens)
        smoothed = (unigram_counts + 0.5) / (
            totals.tokens + 0.5 * (totals.distinct_tokens + 1)
        )
        return pa.table(
            {
                "doc_id": block.doc_ids,
                "is_training": block.training,
                "n_tokens": np.diff(block.offsets),
                "n_known": arrays.row_sums(unigram_counts > 0, block.offsets),
                "train_tokens": np.full(len(block.training), totals.tokens),
                "unigram_score": arrays.row_sums(
                    np.log10(smoothed), block.offsets, float
                ),
                "score": arrays.row_sums(np.log10(interpolated), block.offsets, float),
            }
        )

    count_fields = "n_tokens long, n_known long, train_tokens long"
    return corpus.map_blocks(
        score_block,
        f"doc_id long, is_training boolean, {count_fields}, unigram_score double, score double",
    )


def score_documents(docs: DataFrame, is_training: Column, order: int = 3) -> DataFrame:
    """Train on the documents where ``is_training`` is true, then score all documents without truncation.

    Returns ``doc_id``, ``is_training``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    and two log10 probabilities: ``unigram_score``, with additive smoothing of 0.5, and the model's ``score``.

    A null or empty text is just the end token, and a null ``is_training`` is treated as false. Without
    training documents, every token maps to the unknown token and scores are 0. Each input row is counted
    and produces one output row, including duplicates and rows with a null ``doc_id``, so empty input gives
    empty output. Identical texts get identical scores. Other columns are ignored regardless of their names.
    """
    corpus = count_ngrams(docs, is_training, order)
    return score_corpus(corpus, learn_weights(corpus))
