"""Encode texts with the ``tokenizers`` library, caching the token ids of each distinct word.

Tokenizing a word costs far more than a cache lookup. A byte-level tokenizer never merges across
matches of its pre-tokenizer regex, so a text can be split at any guaranteed match boundary and
the parts encoded independently.
"""

import json
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from geoherald.llm import arrays

_CACHE_BYTES = 96 << 20
_BYTES_PER_CALL, _WORDS_PER_TEXT = 16 << 10, 100


def _token_bytes(config: dict) -> np.ndarray | None:
    """Return the byte length of each token id, or None if the tokenizer is not plain byte-level BPE."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    unsupported = [
        config.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    unsupported += [
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    ]
    unsupported += [not token["special"] for token in config.get("added_tokens", ())]
    if (pre_tokenizer.get("type"), model.get("type")) != ("ByteLevel", "BPE") or any(
        unsupported
    ):
        return None
    if not model["vocab"].keys() >= set(pre_tokenizers.ByteLevel.alphabet()):
        return None
    lengths = np.zeros(max(model["vocab"].values()) + 1, np.int64)
    lengths[list(model["vocab"].values())] = list(map(len, model["vocab"]))
    return lengths


def _leading_space_mask(data: np.ndarray) -> np.ndarray:
    """Mark spaces followed by a known non-whitespace character. The mask has an extra entry for the end offset."""
    # In UTF-8, non-ASCII whitespace starts with one of the bytes C2, E1, E2 and E3.
    is_non_whitespace = arrays.between(data, "!", "~") | (
        (data > 0xC2) & ~arrays.between(data, "\xe1", "\xe3")
    )
    is_leading = np.zeros(len(data) + 1, bool)
    is_leading[:-2] = (data[:-1] == ord(" ")) & is_non_whitespace[1:]
    return is_leading


def _find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the offsets of text boundaries, leading spaces, and any newline, comma, hyphen or period after a-z."""
    is_delimiter = (data == ord("\n")) | arrays.between(data, ",", ".")
    is_boundary = _leading_space_mask(data)
    is_boundary[1:-1] |= arrays.between(data[:-1], "a", "z") & is_delimiter[1:]
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


class CachingEncoder:
    """Produces the same ids as tokenizing whole texts, with no special tokens added or recognised.

    Texts are only split into words for plain byte-level BPE. The tokenizer is loaded lazily. The cache is
    bounded and lives as long as the object: when broadcast, across all tasks run by one Python worker.
    """

    def __init__(self, tokenizer_json: str):
        self._json = tokenizer_json
        self._token_bytes = _token_bytes(json.loads(tokenizer_json))
        self._forget()

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._json)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _forget(self) -> None:
        self._words, self._ids, self._offsets = (
            pa.array([], pa.binary()),
            np.zeros(0, np.int32),
            np.zeros(1, np.int64),
        )

    def _ask(self, texts: pa.Array) -> pa.ListArray:
        ids = [pa.array([], pa.list_(pa.int32()))]
        for batch in arrays.split_text_batches(
            [pa.record_batch({"text": texts.cast(pa.string())})], _BYTES_PER_CALL
        ):
            encodings = self._tokenizer.encode_batch_fast(
                batch["text"].to_pylist(), add_special_tokens=False
            )
            ids.append(pa.array([encoding.ids for encoding in encodings], ids[0].type))
        return pa.concat_arrays(ids)

    def _learn(self, words: pa.Array) -> None:
        """Tokenize and cache ``words``.

        Words with a leading space are concatenated, which halves tokenization time, and their
        tokens are then split back into words by byte length.
        """
        if self._token_bytes is None:
            token_ids = self._ask(words)
            ends = token_ids.offsets.to_numpy()[1:]
        else:
            data, offsets = arrays.unpack_binary(words)
            is_boundary = ~_leading_space_mask(data)[offsets] | (
                np.diff(offsets, append=0) < 2
            )
            is_boundary[::_WORDS_PER_TEXT] = True
            token_ids = self._ask(arrays.pack_binary(data, offsets[is_boundary]))
            ends = np.searchsorted(
                arrays.lengths_to_offsets(
                    self._token_bytes[token_ids.values.to_numpy()]
                ),
                offsets[1:],
            )
        self._words = pa.concat_arrays([self._words, words])
        self._offsets = np.append(self._offsets, len(self._ids) + ends)
        self._ids = np.append(self._ids, token_ids.values.to_numpy())

    def _entries(self, distinct_words: pa.Array) -> np.ndarray:
        """Return the cache index of each word, adding any cache misses."""
        if self._words.nbytes + self._ids.nbytes + self._offsets.nbytes > _CACHE_BYTES:
            self._forget()
        positions = pc.index_in(self._words, distinct_words).fill_null(-1).to_numpy()
        entries = np.full(len(distinct_words), -1)
        entries[positions[positions >= 0]] = np.flatnonzero(positions >= 0)
        misses = np.flatnonzero(entries < 0)
        entries[misses] = len(self._words) + np.arange(len(misses))
        self._learn(distinct_words.take(misses))
        return entries

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's offset into them. Nulls are treated as empty."""
        data, offsets = arrays.unpack_binary(texts)
        boundaries = (
            np.unique(offsets)
            if self._token_bytes is None
            else _find_word_boundaries(data, offsets)
        )
        words = arrays.pack_binary(data, boundaries).dictionary_encode()
        entries = self._entries(words.dictionary)
        indices = words.indices.to_numpy()
        starts = self._offsets[entries]
        lengths = self._offsets[entries + 1] - self._offsets[entries]
        ids_by_word = pa.LargeListArray.from_arrays(
            arrays.lengths_to_offsets(lengths),
            self._ids[arrays.concat_ranges(starts, lengths)],
        )
        token_ids = ids_by_word.take(indices)
        return (
            token_ids.values.to_numpy(),
            token_ids.offsets.to_numpy()[np.searchsorted(boundaries, offsets)],
        )
