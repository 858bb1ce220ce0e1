"""Compute exact counts of a corpus's frequent phrases using the stripes pattern (Lin and Dyer, 2010).

A stripe holds a prefix's ``total`` count and a map from each ``next`` word to its count. Stripes are
built locally for each block of text, shuffled by prefix, and summed element-wise.

Counting takes one pass per prefix length, starting with the empty prefix. A phrase can only be
frequent if the subphrases without its first word and without its last word are both frequent, so each
pass prunes candidates with a Bloom filter of the previous pass's phrases. Hashes are only used for
partitioning and pruning. Aggregation groups by the actual words, so a false positive only costs time.

A block's stripes with the same ``route`` (the shuffle key) are packed into one row of newline-delimited
strings. This is much smaller than one row per stripe, where Spark pads every word and count to eight bytes.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, unhex

from geoherald.llm import arrays
from geoherald.llm.frames import broadcast_model, store
from geoherald.session import shuffle_partitions

PIECE_ENDS, BLANKS = b".,;:!?\n\x0b\x0c\r", b" \t"

_STRIPE_HEADER_SCHEMA = pa.schema(
    {
        "lang": pa.string(),
        "prefix": pa.string(),
        "segment": pa.int64(),
        "total": pa.int64(),
    }
)
_STRIPE_SCHEMA = "route long, lang string, prefix string, segment long, total long, next map<string, long>"
_PACKED_STRIPE_SCHEMA = ", ".join(
    [
        "route long",
        *(
            f"{name} string"
            for name in (*_STRIPE_HEADER_SCHEMA.names, "sizes", "words", "counts")
        ),
    ]
)
_BLOCK_TEXT_BYTES = 8 << 20
_PARCEL_BYTES_AT_ONCE = 2 << 20
_MERGED_BYTES = 16 << 20
_WORDS_PER_ROUTE = 1 << 20
_FEWEST_ROUTES = 1 << 10
# Broadcast size limits per pass: 32 MiB for the Bloom filter and 16 MiB for the hot prefixes.
_MOST_FILTER_SLOTS = 1 << 22
_MOST_BUSY_PREFIXES = 1 << 20


def _hash_strings(strings: pa.Array) -> np.ndarray:
    data, offsets = arrays.unpack_binary(strings)
    # Pad with one byte so that a trailing empty string has a valid start index.
    return arrays.hash_spans(np.append(data, np.uint8(0)), offsets[:-1], offsets[1:])


def _hash_phrases(langs: np.ndarray, words: Iterable[np.ndarray]) -> np.ndarray:
    return arrays.mix64(
        reduce(
            lambda acc, word_hash: acc * arrays.GOLDEN_GAMMA + word_hash, words, langs
        )
    )


def _bloom_filter_masks(hashes: np.ndarray) -> np.ndarray:
    """Return a 64-bit mask per hash, with four bit positions taken from its high bits. The low bits select the slot."""
    return reduce(
        np.bitwise_or,
        (np.uint64(1) << (hashes >> shift & 63) for shift in (40, 46, 52, 58)),
    )


def _factorize_rows(
    first: np.ndarray, *others: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's group id, in order of appearance, and one row index per group. Values must fit in 31 bits."""
    group_ids = first
    for column in others:
        group_ids = arrays.dictionary(group_ids.astype(np.int64) << 32 | column)[1]
    unique_rows = np.zeros(group_ids.max(initial=-1) + 1, np.int64)
    unique_rows[group_ids] = np.arange(len(group_ids))
    return group_ids.astype(np.int64), unique_rows


def _build_count_maps(
    n_stripes: int, stripe_ids: np.ndarray, words: pa.Array, counts: np.ndarray
) -> pa.MapArray:
    """Build one word-to-count map per stripe from entries sorted by ``stripe_ids``."""
    return pa.MapArray.from_arrays(
        np.searchsorted(stripe_ids, np.arange(n_stripes + 1)).astype(np.int32),
        words,
        counts,
    )


@dataclass(frozen=True)
class _PrefixStats:
    """A pass's Bloom filter of frequent prefixes, and the number of ``segments`` for each hot prefix in ``busy``."""

    slots: np.ndarray
    busy: np.ndarray
    segments: np.ndarray
    usual_segments: int = 1

    def may_be_frequent(self, hashes: np.ndarray) -> np.ndarray:
        masks = _bloom_filter_masks(hashes)
        return self.slots[hashes.view(np.int64) & len(self.slots) - 1] & masks == masks

    def segments_of(self, hashes: np.ndarray) -> np.ndarray:
        indices = pc.index_in(hashes, pa.array(self.busy)).fill_null(-1).to_numpy()
        return np.append(self.segments, self.usual_segments)[indices]


def _words(
    block: pa.RecordBatch,
) -> tuple[pa.DictionaryArray, pa.DictionaryArray, np.ndarray]:
    """Tokenize a block, returning each word, its language, and whether another word follows in the same clause."""
    data, offsets = arrays.unpack_binary(block["text"])
    data = data | arrays.between(data, "A", "Z").view(np.uint8) << 5
    is_clause_end, is_blank = (
        reduce(np.logical_or, (data == byte for byte in delimiters))
        for delimiters in (PIECE_ENDS, BLANKS)
    )
    in_word = ~(is_clause_end | is_blank)
    starts, ends, word_offsets = arrays.find_spans(in_word, offsets)
    starts_clause = np.zeros(len(starts) + 1, bool)
    starts_clause[np.searchsorted(starts, np.flatnonzero(is_clause_end))] = (
        starts_clause[word_offsets]
    ) = True
    words = (
        arrays.pack_binary(data[in_word], arrays.lengths_to_offsets(ends - starts))
        .view(pa.string())
        .dictionary_encode()
    )
    return (
        words,
        block["lang"]
        .dictionary_encode()
        .take(arrays.offsets_to_row_indices(word_offsets)),
        ~starts_clause[1:],
    )


def _build_block_stripes(
    block: pa.RecordBatch, length: int, stats: _PrefixStats, n_routes: int
) -> pa.RecordBatch:
    """Build stripes for a block's prefixes of ``length`` words. Hot prefixes are salted into segments by next word."""
    words, langs, has_next = _words(block)
    vocabulary = words.dictionary
    word_ids = words.indices.to_numpy()
    lang_ids = langs.indices.to_numpy()
    word_hashes = _hash_strings(vocabulary)[word_ids]

    shifted_hashes = (np.roll(word_hashes, -offset) for offset in range(length))
    prefix_hashes = _hash_phrases(
        _hash_strings(langs.dictionary)[lang_ids], shifted_hashes
    )
    is_candidate = stats.may_be_frequent(prefix_hashes)
    for offset in range(length - 1):
        is_candidate &= np.roll(has_next, -offset)
    starts = np.flatnonzero(is_candidate)
    next_positions = (starts + length) % len(word_ids)
    is_extended = (has_next[next_positions - 1] & np.roll(is_candidate, -1)[starts]) | (
        length == 0
    )

    segments = (
        (word_hashes[next_positions] >> 1).view(np.int64)
        % stats.segments_of(prefix_hashes[starts])
        * is_extended
    )
    stripe_ids, unique_rows = _factorize_rows(
        lang_ids[starts],
        segments,
        *(word_ids[starts + offset] for offset in range(length)),
    )
    pair_keys, counts = np.unique(
        (stripe_ids << 32 | word_ids[next_positions])[is_extended], return_counts=True
    )
    prefix_starts = starts[unique_rows]
    segments = segments[unique_rows]
    prefix_words = [
        vocabulary.take(word_ids[prefix_starts + offset]) for offset in range(length)
    ] or [pa.repeat("", len(prefix_starts))]
    return pa.record_batch(
        {
            "route": (prefix_hashes[prefix_starts].view(np.int64) % n_routes + segments)
            % n_routes,
            "lang": langs.dictionary.take(lang_ids[prefix_starts]),
            "prefix": pc.binary_join_element_wise(*prefix_words, " "),
            "segment": segments,
            "total": np.bincount(stripe_ids),
            "next": _build_count_maps(
                len(prefix_starts),
                pair_keys >> 32,
                vocabulary.take(pair_keys & 0xFFFFFFFF),
                counts,
            ),
        }
    )


def _pack_stripes(stripes: pa.RecordBatch) -> pa.RecordBatch:
    def join_lines(values: pa.Array, offsets: np.ndarray) -> pa.Array:
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, values.cast(pa.string())), "\n"
        )

    stripes = stripes.sort_by("route")
    run_offsets = arrays.find_run_offsets(stripes["route"].to_numpy())
    count_maps = stripes["next"]
    offsets = count_maps.offsets.to_numpy()
    packed = {"route": stripes["route"].take(run_offsets[:-1])} | {
        name: join_lines(stripes[name], run_offsets)
        for name in _STRIPE_HEADER_SCHEMA.names
    }
    packed["sizes"] = join_lines(pa.array(np.diff(offsets)), run_offsets)
    packed |= {
        "words": join_lines(count_maps.keys, offsets[run_offsets]),
        "counts": join_lines(count_maps.items, offsets[run_offsets]),
    }
    return pa.record_batch(packed)


def _unpack_stripes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lengths = pc.add(
            pc.binary_length(batch["prefix"]), pc.binary_length(batch["words"])
        )
        for packed in arrays.split_batch(batch, lengths, _PARCEL_BYTES_AT_ONCE):
            lines = {
                name: pc.split_pattern(packed[name], "\n")
                for name in packed.column_names[1:]
            }
            stripes = {
                "route": packed["route"].take(lines["total"].value_parent_indices())
            }
            stripes |= {
                field.name: lines[field.name].flatten().cast(field.type)
                for field in _STRIPE_HEADER_SCHEMA
            }
            # A packed row with no next words splits into one empty line, which must be dropped.
            is_entry = pc.not_equal(lines["counts"].flatten(), "")
            words, counts = (
                lines[name].flatten().filter(is_entry) for name in ("words", "counts")
            )
            offsets = arrays.lengths_to_offsets(
                lines["sizes"].flatten().cast(pa.int64()).to_numpy()
            )
            yield pa.record_batch(
                stripes
                | {
                    "next": pa.MapArray.from_arrays(
                        offsets, words, counts.cast(pa.int64())
                    )
                }
            )


def _sum_stripes(
    batches: list[pa.RecordBatch], min_count: int, pending_route: int | None = None
) -> pa.RecordBatch:
    """Sum stripes element-wise and drop next words below ``min_count``, except in the incomplete ``pending_route``."""
    (batch,) = pa.Table.from_batches(batches).combine_chunks().to_batches()
    key_codes = (
        batch[name].dictionary_encode().indices.to_numpy()
        for name in ("lang", "prefix")
    )
    stripe_ids, unique_rows = _factorize_rows(*key_codes, batch["segment"].to_numpy())
    merged = batch.drop_columns(["total", "next"]).take(unique_rows)
    totals = np.zeros(len(unique_rows), np.int64)
    np.add.at(totals, stripe_ids, batch["total"].to_numpy())

    offsets = batch["next"].offsets.to_numpy()
    words, counts = (
        values[offsets[0] : offsets[-1]]
        for values in (batch["next"].keys, batch["next"].items)
    )
    words = words.dictionary_encode()
    pair_keys = np.repeat(stripe_ids, np.diff(offsets)) << 32 | words.indices.to_numpy()
    order = np.argsort(pair_keys)
    run_offsets = arrays.find_run_offsets(pair_keys[order])
    pair_keys = pair_keys[order[run_offsets[:-1]]]
    counts = arrays.row_sums(counts.to_numpy()[order], run_offsets)
    keep_mask = (counts >= min_count) | (merged["route"].to_numpy() == pending_route)[
        pair_keys >> 32
    ]
    count_maps = _build_count_maps(
        len(unique_rows),
        pair_keys[keep_mask] >> 32,
        words.dictionary.take(pair_keys[keep_mask] & 0xFFFFFFFF),
        counts[keep_mask],
    )
    return merged.append_column("total", pa.array(totals)).append_column(
        batch.schema.field("next"), count_maps
    )


def _merge_sorted_stripes(
    batches: Iterator[pa.RecordBatch], min_count: int
) -> Iterator[pa.RecordBatch]:
    """Merge a stream of stripes sorted by route. Only a running sum is buffered for a route that spans many batches."""
    buffered, remaining_bytes = [], _MERGED_BYTES
    for batch in batches:
        buffered.append(batch)
        remaining_bytes -= batch.nbytes
        if remaining_bytes < 0:
            last_route = batch["route"][-1]
            merged = _sum_stripes(buffered, min_count, last_route.as_py())
            is_pending = pc.equal(merged["route"], last_route)
            yield merged.filter(pc.invert(is_pending))
            buffered = [merged.filter(is_pending)]
            remaining_bytes = max(_MERGED_BYTES, buffered[0].nbytes)
    if buffered:
        yield _sum_stripes(buffered, min_count)


def _run_count_pass(
    texts: DataFrame, length: int, stats: _PrefixStats, min_count: int, n_routes: int
) -> DataFrame:
    broadcast_stats = broadcast_model(texts.sparkSession, stats)
    n_partitions = shuffle_partitions(texts.sparkSession)

    def emit_stripes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in arrays.split_text_batches(batches, _BLOCK_TEXT_BYTES):
            yield _pack_stripes(
                _build_block_stripes(block, length, broadcast_stats.value, n_routes)
            )

    shuffled = (
        texts.mapInArrow(emit_stripes, _PACKED_STRIPE_SCHEMA)
        .repartition(n_partitions, "route")
        .sortWithinPartitions("route")
    )
    merged = shuffled.mapInArrow(
        lambda packed: _merge_sorted_stripes(_unpack_stripes(packed), min_count),
        _STRIPE_SCHEMA,
    )
    return store(
        merged.select("lang", "prefix", lit(length).alias("length"), "total", "next")
    )


def explode_stripes(stripes: DataFrame) -> DataFrame:
    """Explode stripes into one row per prefix and next word, with ``lang``, ``phrase``, ``length`` and ``count``."""
    return stripes.selectExpr("*", "explode(next) AS (word, count)").selectExpr(
        "lang",
        "if(length = 0, word, concat(prefix, ' ', word)) AS phrase",
        "length + 1 AS length",
        "count",
    )


def _build_prefix_stats(
    phrases: DataFrame,
    n_phrases: int,
    length: int,
    segment_size: int,
    max_segments: int,
) -> _PrefixStats:
    """Build a bounded-size summary of one pass's frequent phrases, which are the next pass's prefixes."""
    slots = np.zeros(
        min(1 << (n_phrases // 2).bit_length(), _MOST_FILTER_SLOTS), np.uint64
    )

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            word_hashes = _hash_strings(
                pc.split_pattern(batch["phrase"], " ").flatten()
            ).reshape(-1, length)
            hashes = _hash_phrases(_hash_strings(batch["lang"]), word_hashes.T)
            columns = {
                "hash": hashes.view(np.int64),
                "bits": _bloom_filter_masks(hashes).view(np.int64),
            }
            yield pa.record_batch(columns | {"count": batch["count"]})

    hashed = phrases.mapInArrow(hash_batches, "hash long, bits long, count long")
    slot_masks = (
        hashed.groupBy(expr(f"hash & {len(slots) - 1} AS slot"))
        .agg(expr("bit_or(bits) AS bits"))
        .toArrow()
    )
    slots[slot_masks["slot"].to_numpy()] = slot_masks["bits"].to_numpy().view(np.uint64)
    hot_prefixes = (
        phrases.filter(f"count > {segment_size}")
        .mapInArrow(hash_batches, hashed.schema)
        .toArrow()
    )
    segment_counts = np.minimum(
        hot_prefixes["count"].to_numpy() // segment_size + 1, max_segments
    )
    return _PrefixStats(
        slots, hot_prefixes["hash"].to_numpy().view(np.uint64), segment_counts
    )


def count_stripes(
    docs: DataFrame, min_count: int, max_words: int, words_per_segment: int = 1 << 17
) -> DataFrame:
    """Return stripes with ``lang``, ``prefix``, its ``length`` in words, its ``total``, and its frequent ``next`` words.

    Texts are lowercased (A-Z only), split into clauses at :data:`PIECE_ENDS`, and then into words at
    :data:`BLANKS`. Every prefix with fewer than ``max_words`` words and at least ``min_count`` occurrences
    has a stripe, as does the empty prefix, whose total is its language's word count. A few less frequent
    prefixes may also appear.

    To avoid skew from common words, a prefix with more than ``words_per_segment`` occurrences is split
    across several rows, each with disjoint next words and a partial total. This threshold scales with the
    corpus once over a million prefixes could exceed it. Each pass rereads ``docs``, so it should be persisted.
    """
    # Hex-encode the language so that it can't contain a newline, the delimiter in packed stripes.
    texts = docs.selectExpr(
        "hex(coalesce(string(lang), 'und')) AS lang", "make_valid_utf8(text) AS text"
    )
    n_routes = max(_FEWEST_ROUTES, shuffle_partitions(docs.sparkSession))
    initial_stats = _PrefixStats(
        ~np.zeros(1, np.uint64),
        np.zeros(0, np.uint64),
        np.zeros(0, np.int64),
        usual_segments=n_routes,
    )
    pass_results = [_run_count_pass(texts, 0, initial_stats, min_count, n_routes)]

    n_words = pass_results[0].agg(F.sum("total")).first()[0] or 0
    n_routes = max(n_routes, n_words // _WORDS_PER_ROUTE)
    segment_size = max(words_per_segment, n_words // _MOST_BUSY_PREFIXES + 1)
    for length in range(1, max_words):
        phrases = explode_stripes(pass_results[-1])
        if not (n_phrases := phrases.count()):
            break
        stats = _build_prefix_stats(phrases, n_phrases, length, segment_size, n_routes)
        pass_results.append(_run_count_pass(texts, length, stats, min_count, n_routes))
    return reduce(DataFrame.union, pass_results).withColumn(
        "lang", unhex("lang").cast("string")
    )
