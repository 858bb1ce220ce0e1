"""Identify languages by cross-parsing (Ziv and Merhav, 1993).

A suffix automaton accepts the substrings of one language's sample. Running a text through it splits
the text into phrases, each consisting of the longest match in the sample plus the next byte. A phrase
costs the bits needed to encode a position in the sample plus that byte, which makes samples of
different sizes comparable. The predicted language is the one with the lowest total cost.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_distinct,
    greatest,
    lit,
    make_valid_utf8,
    octet_length,
    row_number,
)

from geoherald.llm import arrays
from geoherald.llm.frames import broadcast_model, store, uniform

UNDETERMINED = "und"

_LETTER_PATTERN = r"\p{L}"
# Segment size for vectorized parsing. Affects performance only, not results.
_SEGMENT_BYTES = 256
_NUM_PASSES = 3
_PADDING = 256


@dataclass(frozen=True)
class Automaton:
    """The suffix automaton of a sample. ``edges`` has rows of (state, byte, next state); 0 is the start state."""

    lang: str
    sample_bytes: int
    edges: np.ndarray


def build_suffix_automaton(sample: bytes) -> np.ndarray:
    """Return the edges of the minimal automaton that accepts all suffixes of ``sample`` (Blumer et al., 1985)."""
    transitions = [{}]
    links = [-1]
    lengths = [0]
    last = 0

    def add_state(outgoing: dict[int, int], link: int, length: int) -> int:
        transitions.append(outgoing)
        links.append(link)
        lengths.append(length)
        return len(transitions) - 1

    for byte in sample:
        state, last = last, add_state({}, 0, lengths[last] + 1)
        while state >= 0 and byte not in transitions[state]:
            transitions[state][byte] = last
            state = links[state]
        if state < 0:
            continue
        target = links[last] = transitions[state][byte]
        if lengths[target] > lengths[state] + 1:
            links[last] = links[target] = clone = add_state(
                dict(transitions[target]), links[target], lengths[state] + 1
            )
            while state >= 0 and transitions[state][byte] == target:
                transitions[state][byte] = clone
                state = links[state]
    edges = [
        (state, byte, target)
        for state, outgoing in enumerate(transitions)
        for byte, target in outgoing.items()
    ]
    return np.array(edges, np.int32).reshape(-1, 3)


def _normalize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase texts and collapse each run of ASCII non-letters to one space. Return UTF-8 bytes and text offsets."""
    data, offsets = arrays.unpack_binary(pc.utf8_lower(texts))
    is_letter = arrays.between(data, "a", "z") | (data >= 0x80)
    follows_letter = np.concatenate([[True], is_letter])
    follows_letter[offsets] = True
    mask = is_letter | follows_letter[:-1]
    return np.where(is_letter, data, np.uint8(ord(" ")))[
        mask
    ], arrays.lengths_to_offsets(arrays.row_sums(mask, offsets))


class _Parser:
    """An automaton stored as a transition table. A missing edge resets to the start state, which ends a phrase."""

    def __init__(self, edges: np.ndarray):
        sources, symbols, targets = edges.T
        alphabet = np.flatnonzero(np.bincount(symbols))
        self._columns = np.zeros(_PADDING + 1, np.int32)
        self._columns[alphabet] = 1 + np.arange(len(alphabet))
        width = len(alphabet) + 1
        self._table = np.zeros((targets.max(initial=0) + 1) * width, np.int32)
        self._table[sources * width + self._columns[symbols]] = targets * width

    def run_all(
        self, segments: np.ndarray, states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the end state and number of phrases started for each segment (a column of a padded byte matrix)."""
        phrase_counts = np.zeros_like(states)
        for symbols in segments:
            phrase_counts += (states == 0) & (symbols != _PADDING)
            states = self._table.take(states + self._columns.take(symbols))
        return states, phrase_counts

    def run_one(self, segment: np.ndarray, state: int) -> tuple[int, int]:
        phrase_count = 0
        for column in self._columns[segment[segment != _PADDING]].tolist():
            phrase_count += state == 0
            state = self._table.item(state + column)
        return state, phrase_count

    def count(self, segments: np.ndarray, is_continuation: np.ndarray) -> np.ndarray:
        """Count the phrases per segment. A segment that continues a text starts in the previous segment's end state.

        Parses from different states converge quickly, so a few passes from guessed start states resolve
        nearly all segments. The rest, which lie inside very long matches, are then parsed sequentially.
        """
        start_states, end_states, phrase_counts = np.zeros(
            (3, len(is_continuation)), np.int32
        )
        stale = np.arange(len(is_continuation))
        for _ in range(_NUM_PASSES):
            start_states[stale] = end_states[stale - 1] * is_continuation[stale]
            end_states[stale], phrase_counts[stale] = self.run_all(
                segments.take(stale, axis=1), start_states[stale]
            )
            stale = np.flatnonzero(
                start_states != np.roll(end_states, 1) * is_continuation
            )
        for i in stale.tolist():
            while (
                i < len(is_continuation)
                and is_continuation[i]
                and start_states[i] != end_states[i - 1]
            ):
                start_states[i] = end_states[i - 1]
                end_states[i], phrase_counts[i] = self.run_one(
                    segments[:, i], int(start_states[i])
                )
                i += 1
        return phrase_counts


def count_phrases(
    data: np.ndarray, offsets: np.ndarray, automata: list[np.ndarray]
) -> np.ndarray:
    """Count the phrases in each text for each automaton, given as an array of edges."""
    lengths = np.diff(offsets)
    segment_offsets = arrays.lengths_to_offsets(-(-lengths // _SEGMENT_BYTES))
    padded = np.full(segment_offsets[-1] * _SEGMENT_BYTES, _PADDING, np.uint16)
    padded[arrays.concat_ranges(segment_offsets[:-1] * _SEGMENT_BYTES, lengths)] = data
    segments = np.ascontiguousarray(padded.reshape(-1, _SEGMENT_BYTES).T)
    is_continuation = ~np.isin(np.arange(segment_offsets[-1]), segment_offsets)
    return np.array(
        [
            arrays.row_sums(
                _Parser(edges).count(segments, is_continuation), segment_offsets
            )
            for edges in automata
        ]
    )


def _predict(
    texts: pa.Array, automata: list[Automaton]
) -> tuple[np.ndarray, np.ndarray]:
    if not automata:
        return np.full(len(texts), UNDETERMINED), np.zeros(len(texts))
    data, offsets = _normalize(texts)
    lengths = np.diff(offsets)
    phrase_counts = count_phrases(
        data, offsets, [automaton.edges for automaton in automata]
    )
    bits = phrase_counts * (
        np.log2([[automaton.sample_bytes + 1] for automaton in automata]) + 8
    )
    # Random variation in cost grows with the square root of the text length, so normalize the margins by it.
    confidence = 1 / np.exp2(
        (bits.min(axis=0) - bits) / np.sqrt(np.maximum(lengths, 1))
    ).sum(axis=0)
    predictions = np.array([automaton.lang for automaton in automata], object)[
        bits.argmin(axis=0)
    ]
    has_letter = (
        pc.match_substring_regex(texts, _LETTER_PATTERN)
        .fill_null(False)
        .to_numpy(zero_copy_only=False)
    )
    return np.where(has_letter, predictions, UNDETERMINED), confidence * has_letter


def _sample_texts(
    labelled: DataFrame, doc_counts: DataFrame, max_rows: int, max_bytes: int
) -> DataFrame:
    # Downsample using the known counts first, so each language's window partition is only a few times max_rows.
    sampled = labelled.join(broadcast(doc_counts), "lang").filter(
        uniform("doc_id") * col("count") < 3 * max_rows
    )
    texts = sampled.groupBy("lang", make_valid_utf8("text").alias("text")).agg(
        F.min(uniform("doc_id")).alias("lot")
    )
    text_bytes = octet_length("text")
    window = Window.partitionBy("lang").orderBy(
        greatest(text_bytes, lit(max_bytes)), "lot", "text"
    )
    texts = texts.withColumns(
        {
            "place": row_number().over(window),
            "before": F.sum(text_bytes).over(window) - text_bytes,
        }
    )
    within_limits = (
        (col("place") <= max_rows)
        & (col("before") < max_bytes)
        & (text_bytes <= max_bytes)
    )
    return texts.filter(within_limits | (col("place") == 1))


def learn_languages(
    labelled: DataFrame,
    rows_per_language: int = 256,
    most_languages: int = 256,
    bytes_per_language: int = 128 << 10,
) -> list[Automaton]:
    """Build one automaton per ``lang`` from whole texts that have a non-null ``lang`` and at least one letter.

    The sample size is bounded. Rows are sampled uniformly by a hash of ``doc_id`` and deduplicated by text,
    until ``rows_per_language`` or ``bytes_per_language`` is reached. Texts over the byte limit are skipped
    unless nothing else was sampled, in which case the shortest is used. With the defaults an automaton
    takes about 4 MB. To bound the model size, more than ``most_languages`` labels raise a ``ValueError``.
    """
    labelled = labelled.selectExpr("doc_id", "string(lang)", "text")
    labelled = labelled.filter(
        col("lang").isNotNull() & col("text").rlike(_LETTER_PATTERN)
    )
    doc_counts = store(
        labelled.groupBy("lang").agg(
            greatest(count_distinct("doc_id"), lit(1)).alias("count")
        )
    )
    if doc_counts.count() > most_languages:
        raise ValueError(
            f"The labels name more than {most_languages} languages; raise most_languages to learn them."
        )

    def build_automaton(group: pa.Table) -> pa.Table:
        sample, _ = _normalize(
            pa.array([" ".join(group.sort_by("place")["text"].to_pylist())])
        )
        edges = build_suffix_automaton(sample.tobytes()).tobytes()
        return pa.table(
            {"lang": group["lang"][:1], "sample_bytes": [len(sample)], "edges": [edges]}
        )

    by_language = _sample_texts(
        labelled, doc_counts, rows_per_language, bytes_per_language
    ).groupBy("lang")
    rows = sorted(
        by_language.applyInArrow(
            build_automaton, "lang string, sample_bytes long, edges binary"
        ).collect()
    )
    return [
        Automaton(lang, size, np.frombuffer(edges, np.int32).reshape(-1, 3))
        for lang, size, edges in rows
    ]


def identify_languages(docs: DataFrame, automata: list[Automaton]) -> DataFrame:
    """Predict the language of each document without a shuffle.

    Returns ``doc_id``, ``lang_pred`` and a ``score`` from 0 to 1 that grows with the margin over other languages.

    Predictions depend only on ``text``, which is never truncated. A text that is null or has no
    letters gets ``und`` and 0, as does every text if ``automata`` is empty. Ties are broken by
    language name. Each input row produces one output row, including duplicates and rows with a null
    ``doc_id``, so empty input gives empty output. Other columns are ignored regardless of their names.
    """
    broadcast_automata = broadcast_model(docs.sparkSession, automata)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_text_batches(batches, 4 << 20):
            languages, scores = _predict(batch["text"], broadcast_automata.value)
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "lang_pred": languages, "score": scores}
            )

    texts = docs.selectExpr("bigint(doc_id)", "make_valid_utf8(text) AS text")
    return texts.mapInArrow(predict, "doc_id long, lang_pred string, score double")
