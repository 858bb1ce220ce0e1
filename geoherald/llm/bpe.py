"""Byte-level byte-pair encoding (BPE) and decoding with a given table of merge ranks.

Texts are pre-tokenised with a regex, and a batch's distinct pieces are bucketed by length into padded matrices.
In each iteration every row merges its leftmost lowest-rank pair and shifts the remaining tokens left. Rows with
no merges remaining are removed from the matrix.
"""

import heapq
from base64 import b64decode
from collections.abc import Callable, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from geoherald.llm import arrays
from geoherald.llm.frames import broadcast_model
from geoherald.sources.tables import to_ddl

# The pre-tokenisation pattern used to train the published 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Sentinel used for row padding and as the rank of a pair that can't be merged.
_NO_TOKEN = np.iinfo(np.int32).max
# A row needs up to one iteration per byte, so longer pieces use an equivalent heap-based merge.
_MAX_MATRIX_WIDTH = 256
_TEXT_PER_SLICE, _IDS_PER_SLICE = 2 << 20, 500_000


class _PairTable:
    """An open-addressing hash table that maps a pair of token ids to the id of their concatenation."""

    def __init__(self, pairs: list[tuple[int, int, int]]):
        left, right, merged = np.array(pairs, np.int32).reshape(-1, 3).T
        self.bits = (4 * len(pairs) + 1).bit_length()
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.merged = np.full(1 << self.bits, _NO_TOKEN, np.int32)
        keys, slots = self._locate(left, right)
        while len(keys):
            is_free = self.keys[slots] < 0
            self.keys[slots[is_free]] = keys[is_free]
            is_inserted = self.keys[slots] == keys
            self.merged[slots[is_inserted]] = merged[is_inserted]
            keys = keys[~is_inserted]
            merged = merged[~is_inserted]
            slots = (slots[~is_inserted] + 1) % len(self.keys)

    def _locate(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        keys = (left.astype(np.int64) << 32 | right).ravel()
        return keys, (
            keys.view(np.uint64) * arrays.GOLDEN_GAMMA >> 64 - self.bits
        ).view(np.int64)

    def look_up(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys, slots = self._locate(left, right)
        pending = np.arange(len(keys))
        while len(pending):
            slot_keys = self.keys[slots[pending]]
            pending = pending[(slot_keys != keys[pending]) & (slot_keys >= 0)]
            slots[pending] = (slots[pending] + 1) % len(self.keys)
        return self.merged[slots].reshape(left.shape)


class Vocabulary:
    """Byte-string tokens and their ranks, which also serve as token ids. Must include all 256 single-byte tokens."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks, self.pattern = ranks, pattern
        self.byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        id_to_token = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array(
            [id_to_token.get(rank) for rank in range(max(id_to_token) + 1)], pa.binary()
        )
        splits = (
            (token[:pos], token[pos:], rank)
            for token, rank in ranks.items()
            for pos in range(1, len(token))
        )
        self.pairs = _PairTable(
            [
                (ranks[a], ranks[b], rank)
                for a, b, rank in splits
                if a in ranks and b in ranks
            ]
        )

    @classmethod
    def read(cls, path: str, pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Read a local file with a base64-encoded token and its rank on each line. Executors don't need the file."""
        lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        return cls({b64decode(token): int(rank) for token, rank in lines}, pattern)


def _merge_rows(ids: np.ndarray, pairs: _PairTable) -> np.ndarray:
    """Apply all BPE merges to a padded matrix of token ids. The last column must be padding."""
    result, rows = np.full_like(ids, _NO_TOKEN), np.arange(len(ids))
    ranks = pairs.look_up(ids[:, :-1], ids[:, 1:])
    while len(rows):
        merge_pos = ranks.argmin(axis=1)
        merged = ranks[np.arange(len(rows)), merge_pos]
        is_active = merged != _NO_TOKEN
        result[rows[~is_active], : ids.shape[1]] = ids[~is_active]
        rows, ids, ranks, merge_pos, merged = (
            values[is_active] for values in (rows, ids, ranks, merge_pos, merged)
        )

        before_merge = np.arange(ranks.shape[1]) < merge_pos[:, None]
        ids = np.where(before_merge, ids[:, :-1], ids[:, 1:])
        ranks = np.where(before_merge[:, :-1], ranks[:, :-1], ranks[:, 1:])
        row_idx = np.arange(len(rows))
        rows_with_prev = np.flatnonzero(merge_pos)
        ids[row_idx, merge_pos] = merged
        ranks[row_idx, merge_pos] = pairs.look_up(merged, ids[row_idx, merge_pos + 1])
        ranks[rows_with_prev, merge_pos[rows_with_prev] - 1] = pairs.look_up(
            ids[rows_with_prev, merge_pos[rows_with_prev] - 1], merged[rows_with_prev]
        )
    return result


def _merge_long_piece(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Apply BPE merges to one long piece with a heap. Tokens are indexed by start; an end of 0 marks a removed one."""
    token_ends = list(range(1, len(piece) + 1))
    prev_starts = list(range(-1, len(piece)))
    heap = []

    def push_candidate(boundary: int) -> None:
        if 0 < boundary < len(piece):
            start = prev_starts[boundary]
            end = token_ends[boundary]
            if (rank := ranks.get(piece[start:end])) is not None:
                heapq.heappush(heap, (rank, start, boundary, end))

    for boundary in range(len(piece)):
        push_candidate(boundary)
    while heap:
        _, start, boundary, end = heapq.heappop(heap)
        if token_ends[start] == boundary and token_ends[boundary] == end:
            token_ends[start], token_ends[boundary], prev_starts[end] = end, 0, start
            push_candidate(start)
            push_candidate(end)
    return [ranks[piece[start:end]] for start, end in enumerate(token_ends) if end]


def _encode_pieces(pieces: pa.Array, vocabulary: Vocabulary) -> pa.ListArray:
    """Return the token ids of each piece. Pieces that are already in the vocabulary skip merging."""
    data, offsets = arrays.unpack_binary(pieces)
    starts, lengths = offsets[:-1], np.diff(offsets)
    ids = np.full(len(data), _NO_TOKEN, np.int32)
    ids[starts] = (
        pc.index_in(pieces.cast(pa.binary()), vocabulary.tokens)
        .fill_null(_NO_TOKEN)
        .to_numpy()
    )

    widths = np.where(
        lengths <= 16, (lengths + 3) // 4 * 4, 1 << np.frexp(lengths - 1)[1]
    )
    widths[ids[starts] != _NO_TOKEN] = 0
    for width in np.unique(widths[(widths > 0) & (widths <= _MAX_MATRIX_WIDTH)]):
        bucket = widths == width
        positions = arrays.concat_ranges(starts[bucket], lengths[bucket])
        mask = np.arange(width + 1) < lengths[bucket, None]
        matrix = np.full(mask.shape, _NO_TOKEN, np.int32)
        matrix[mask] = vocabulary.byte_ids[data[positions]]
        ids[positions] = _merge_rows(matrix, vocabulary.pairs)[mask]
    for start, length in zip(
        starts[widths > _MAX_MATRIX_WIDTH], lengths[widths > _MAX_MATRIX_WIDTH]
    ):
        merged = _merge_long_piece(
            data[start : start + length].tobytes(), vocabulary.ranks
        )
        ids[start : start + len(merged)] = merged

    is_token = ids != _NO_TOKEN
    return pa.ListArray.from_arrays(
        arrays.lengths_to_offsets(is_token)[offsets], ids[is_token]
    )


def _encode_texts(texts: pa.Array, vocabulary: Vocabulary) -> pa.ListArray:
    split = regex.compile(vocabulary.pattern).findall
    raw_texts = texts.cast(pa.binary()).fill_null(b"").to_pylist()
    pieces = [
        split(text.decode(errors="replace"), concurrent=False) for text in raw_texts
    ]
    distinct = pa.array(
        list(chain.from_iterable(pieces)), pa.string()
    ).dictionary_encode()
    encoded = _encode_pieces(distinct.dictionary, vocabulary).take(distinct.indices)
    return pa.ListArray.from_arrays(
        encoded.offsets.take(arrays.lengths_to_offsets(list(map(len, pieces)))),
        encoded.values,
    )


def _decode_lists(id_lists: pa.ListArray, tokens: pa.Array) -> pa.Array:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    token_bytes = tokens.take(pa.array(ids, mask=(ids < 0) | (ids >= len(tokens))))
    offsets = arrays.lengths_to_offsets(
        pc.list_value_length(id_lists).fill_null(0).to_numpy()
    )
    return pc.binary_join(
        pa.ListArray.from_arrays(offsets, token_bytes, mask=id_lists.is_null()), b""
    )


def _append_arrow_columns(
    df: DataFrame, input_col: str, append_fn: Callable, **types: str
) -> DataFrame:
    """Add columns with ``append_fn``. All but ``input_col`` get positional aliases, as tasks reject some names."""
    df = df.drop(*types)
    aliased = df.toDF(
        *(
            column if column == input_col else f"_{index}"
            for index, column in enumerate(df.columns)
        )
    )
    return aliased.mapInArrow(
        append_fn, f"{aliased.schema.toDDL()}, {to_ddl(types)}"
    ).toDF(*df.columns, *types)


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode ``text`` into a ``token_ids`` column, without special tokens. No shuffle is required.

    Null or empty text yields an empty list, and neither texts nor long pieces are truncated. Rank
    ties are broken by merging the leftmost pair first. Duplicate rows and all other columns are
    preserved, but an existing ``token_ids`` column is overwritten. Empty input returns no rows.
    """
    broadcast_vocab = broadcast_model(docs.sparkSession, vocabulary)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_text_batches(batches, _TEXT_PER_SLICE):
            yield batch.append_column(
                "token_ids", _encode_texts(batch["text"], broadcast_vocab.value)
            )

    return _append_arrow_columns(docs, "text", encode_batches, token_ids="array<int>")


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column, overwriting it if it exists.

    The result is null if the list is null or contains a null or out-of-vocabulary id, and empty for an empty
    list. Lists may have any length. Duplicate rows and all other columns are preserved. Empty input returns no rows.
    """
    broadcast_tokens = broadcast_model(df.sparkSession, vocabulary.tokens)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in arrays.split_batch(
                batch, pc.list_value_length(batch["token_ids"]), _IDS_PER_SLICE
            ):
                yield chunk.append_column(
                    "decoded", _decode_lists(chunk["token_ids"], broadcast_tokens.value)
                )

    return _append_arrow_columns(df, "token_ids", decode_batches, decoded="binary")


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Compute ``decode(encode(docs))`` and drop ``text``. Both steps share one Python worker to save memory.

    Null or empty text yields no ids and decodes to empty bytes. Duplicate rows are kept. Empty input returns no rows.
    """
    broadcast_vocab = broadcast_model(docs.sparkSession, vocabulary)

    def round_trip_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_text_batches(batches, _TEXT_PER_SLICE):
            ids = _encode_texts(batch["text"], broadcast_vocab.value)
            decoded = _decode_lists(ids, broadcast_vocab.value.tokens)
            without_text = batch.set_column(
                batch.schema.get_field_index("text"), "text", pa.repeat("", len(batch))
            )
            yield without_text.append_column("token_ids", ids).append_column(
                "decoded", decoded
            )

    return _append_arrow_columns(
        docs, "text", round_trip_batches, token_ids="array<int>", decoded="binary"
    ).drop("text")
