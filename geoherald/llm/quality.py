"""Quality rules whose thresholds are learned per language and source.

Several signals are computed per document. Their distributions are summarised in quantile sketches with logarithmic
buckets (Masson, Rim and Lee, VLDB 2019), which merge by adding counts and don't depend on row order.
A document violates a rule if its signal lies far outside the quartiles of its language and source.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrow_udf,
    col,
    count,
    explode,
    expm1,
    expr,
    greatest,
    lit,
    log1p,
    map_from_arrays,
    struct,
    when,
)

from geoherald.llm import arrays
from geoherald.llm.frames import store, unnest_columns
from geoherald.operators.skew import look_up

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "dup_line_words",
    "n_stutters",
    "n_capitals",
    "n_non_letters",
)
_SYMBOLS = b"#*$%&|<>"
_REPEAT_WINDOW = 5
# Sketched values are accurate to within 1% of (value + unit).
_SKETCH_UNIT = 0.001
_SKETCH_STEP = math.log(1.02)
_QUARTILES = {"low": 0.25, "median": 0.5, "high": 0.75}


@dataclass(frozen=True)
class Rule:
    """An outlier rule. ``signal`` is a non-negative SQL expression over :data:`COUNT_COLUMNS`.

    ``min_spread`` is a lower bound on the interquartile range, e.g. for a signal that is mostly zero.
    """

    name: str
    signal: str
    min_spread: float
    two_sided: bool = False


RULES = (
    Rule("word_length", "word_chars / n_words", 0.4, two_sided=True),
    Rule("symbols", "n_symbols / n_words", 0.02),
    Rule("capitals", "n_capitals / word_chars", 0.03),
    Rule("non_letters", "n_non_letters / word_chars", 0.03),
    Rule("duplicate_lines", "dup_line_words / n_words", 0.04),
    Rule("stutter", "n_stutters / n_words", 0.02),
)


def _find_duplicate_indices(
    hashes: np.ndarray, doc_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of values that recur later in their document, and of those that occurred earlier."""
    keys = hashes + arrays.mix64(doc_indices)
    order = arrays.argsort_hashes(keys)
    duplicates = np.flatnonzero(np.diff(keys[order]) == 0)
    return order[duplicates], order[duplicates + 1]


def _compute_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    data, offsets = arrays.unpack_binary(texts)
    in_word = arrays.non_whitespace_mask(data)
    starts, ends, word_offsets = arrays.find_spans(in_word, offsets)

    word_hashes = arrays.hash_spans(data, starts, ends)
    ngram_hashes, positions = arrays.hash_word_windows(
        word_hashes, word_offsets, _REPEAT_WINDOW
    )
    ngram_ends = np.flatnonzero(positions >= _REPEAT_WINDOW - 1)
    duplicate_ends = ngram_ends[
        np.concatenate(
            _find_duplicate_indices(
                ngram_hashes[ngram_ends],
                arrays.offsets_to_row_indices(word_offsets)[ngram_ends],
            )
        )
    ]
    is_repeated = np.zeros(len(starts), bool)
    is_repeated[duplicate_ends[:, None] - np.arange(_REPEAT_WINDOW)] = True

    line_starts, line_ends, line_offsets = arrays.find_spans(data != ord("\n"), offsets)
    _, dup_lines = _find_duplicate_indices(
        arrays.hash_spans(data, line_starts, line_ends),
        arrays.offsets_to_row_indices(line_offsets),
    )
    dup_line_words = np.zeros(len(line_starts), np.int64)
    dup_line_words[dup_lines] = np.searchsorted(
        starts, line_ends[dup_lines]
    ) - np.searchsorted(starts, line_starts[dup_lines])

    is_uppercase = arrays.between(data, "A", "Z")
    is_letter = is_uppercase | arrays.between(data, "a", "z") | (data >= 0x80)
    return {
        "n_words": np.diff(word_offsets),
        "word_chars": arrays.row_sums(
            in_word & ~arrays.between(data, "\x80", "\xbf"), offsets
        ),
        "n_symbols": arrays.row_sums(
            np.logical_or.reduce([data == symbol for symbol in _SYMBOLS]), offsets
        ),
        "n_dup_lines": arrays.row_sums(dup_line_words > 0, line_offsets),
        "n_repeat_words": arrays.row_sums(is_repeated, word_offsets),
        "dup_line_words": arrays.row_sums(dup_line_words, line_offsets),
        "n_stutters": arrays.row_sums(
            (word_hashes == np.roll(word_hashes, 1)) & (positions > 0), word_offsets
        ),
        "n_capitals": arrays.row_sums(is_uppercase, offsets),
        "n_non_letters": arrays.row_sums(in_word & ~is_letter, offsets),
    }


def _counts_column(text_col: str) -> Column:
    def count_batch(texts: pa.Array) -> pa.Array:
        batches = arrays.split_text_batches([pa.record_batch({"text": texts})])
        return pa.concat_arrays(
            [
                pa.record_batch(_compute_counts(batch["text"])).to_struct_array()
                for batch in batches
            ]
        )

    # Mark the UDF nondeterministic so Catalyst doesn't inline it into filters, which would run it twice.
    return arrow_udf(
        count_batch, ", ".join(f"{name} long" for name in COUNT_COLUMNS)
    ).asNondeterministic()(text_col)


def compute_text_counts(docs: DataFrame, *passthrough_cols: Column | str) -> DataFrame:
    """Return ``lang``, ``source``, ``passthrough_cols`` and the :data:`COUNT_COLUMNS` for each text.

    Words are delimited by ASCII whitespace, and ``word_chars`` counts their code points. A duplicate
    line is a non-blank line equal to an earlier one. ``n_repeat_words`` counts words in 5-grams that occur
    more than once in the text, and ``n_stutters`` counts words equal to the previous word. Uppercase and
    non-letter counts cover ASCII only.
    """
    with_counts = docs.select(
        "lang", "source", *passthrough_cols, _counts_column("text").alias("counts")
    )
    return with_counts.select("*", "counts.*").drop("counts")


def _get_signal_exprs(rules: Sequence[Rule]) -> dict[str, str]:
    return {"n_words": "n_words"} | {rule.name: rule.signal for rule in rules}


def sketch_signals(counts: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Build sketches of ``n_words`` and the rules' signals: ``lang``, ``source``, ``signal``, ``bucket``, ``docs``."""
    signals = _get_signal_exprs(rules)
    values = map_from_arrays(
        lit(list(signals)), array(*(expr(f"double({sql})") for sql in signals.values()))
    )
    bucket = F.round(log1p(col("value") / _SKETCH_UNIT) / _SKETCH_STEP).cast("int")
    return (
        counts.filter("n_words > 0")
        .select("lang", "source", explode(values).alias("signal", "value"))
        .groupBy("lang", "source", "signal", bucket.alias("bucket"))
        .agg(count("*").alias("docs"))
    )


def merge_sketch_quartiles(sketches: DataFrame, *keys: str) -> DataFrame:
    """Merge sketches by ``keys`` and ``signal``, and return ``low``, ``median``, ``high`` and ``docs`` for each group."""
    merged = sketches.groupBy(*keys, "signal", "bucket").agg(
        F.sum("docs").alias("docs")
    )
    window = Window.partitionBy(*keys, "signal")
    ranked = merged.withColumn(
        "rank",
        F.sum("docs").over(window.orderBy("bucket")) / F.sum("docs").over(window),
    )
    value = expm1(col("bucket") * _SKETCH_STEP) * _SKETCH_UNIT
    quartiles = (
        F.min(when(col("rank") >= rank, value)).alias(name)
        for name, rank in _QUARTILES.items()
    )
    return ranked.groupBy(*keys, "signal").agg(*quartiles, F.sum("docs").alias("docs"))


def compute_signal_baselines(
    sketches: DataFrame, rules: Sequence[Rule] = RULES, prior_docs: float = 50
) -> DataFrame:
    """Return each signal's quartiles as ``norms`` per ``lang`` and ``source``. Sketches of several loads may be unioned.

    A source's quartiles are shrunk towards its language's, which are weighted as ``prior_docs`` documents, and
    widened in proportion to the difference between their medians. This keeps a few bad documents from setting
    their own baseline, while a large enough source can differ freely from its language.
    """
    source_stats = merge_sketch_quartiles(sketches, "lang", "source").alias("own")
    lang_stats = merge_sketch_quartiles(sketches, "lang").alias("wider")
    weight = col("own.docs") / (col("own.docs") + prior_docs)
    extra_spread = (
        weight * (1 - weight) * F.abs(col("own.median") - col("wider.median"))
    )
    blended = struct(
        *(
            (
                weight * col(f"own.{name}")
                + (1 - weight) * col(f"wider.{name}")
                + (2 * rank - 1) * extra_spread
            ).alias(name)
            for name, rank in _QUARTILES.items()
        )
    )
    baselines = (
        F.max(when(col("own.signal") == name, blended)).alias(name)
        for name in _get_signal_exprs(rules)
    )
    joined = source_stats.join(
        lang_stats, expr("own.lang <=> wider.lang AND own.signal = wider.signal")
    )
    return joined.groupBy("own.lang", "source").agg(struct(*baselines).alias("norms"))


def _violates_rule(rule: Rule, tolerance: float) -> Column:
    baseline = col("norms")[rule.name]
    value = expr(rule.signal)
    # A mean over fewer words has higher variance, so short documents get wider bounds.
    length_factor = expr("sqrt(greatest(1, norms['n_words'].median / n_words))")
    margin = (
        tolerance
        * length_factor
        * greatest(baseline.high - baseline.low, lit(rule.min_spread))
    )
    return (value > baseline.high + margin) | (
        lit(rule.two_sided) & (value < baseline.low - margin)
    )


def _verdicts(
    counts: DataFrame, groups: DataFrame, rules: Sequence[Rule], tolerance: float
) -> DataFrame:
    """Evaluate ``counts`` against baselines learned from them. ``groups`` has the same join keys and is cheaper to scan."""
    join_key = struct("lang", "source").alias("group")
    baselines = store(
        compute_signal_baselines(store(sketch_signals(counts, rules)), rules).select(
            join_key, "norms"
        )
    )
    violations = array_compact(
        array(*(when(_violates_rule(rule, tolerance), rule.name) for rule in rules))
    )
    return (
        look_up(
            counts.select("*", join_key),
            baselines,
            "group",
            "left",
            skewed_like=groups.select(join_key),
        )
        .withColumn(
            "broken_rules",
            when(col("n_words") > 0, violations)
            .otherwise(array())
            .cast("array<string>"),
        )
        .withColumn(
            "base_failed", expr("n_words < 10 OR 100 * n_repeat_words > 20 * n_words")
        )
        .withColumn("kept", expr("NOT base_failed AND size(broken_rules) = 0"))
    )


def evaluate_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, tolerance: float = 4.0
) -> DataFrame:
    """Return ``doc_id``, the :data:`COUNT_COLUMNS`, ``base_failed``, ``kept`` and the names of the ``broken_rules``.

    A document fails outright if it has fewer than ten words, or more than 20% of them are in repeated 5-grams.
    It violates a rule if its signal is more than ``tolerance`` interquartile ranges beyond a quartile of
    its language and source; values exactly on the threshold pass. Each text is read once, without truncation.

    A null or empty text has no words and fails. A null ``lang`` or ``source`` forms its own group.
    There is one output row per input row, including duplicates and null ``doc_id``, so empty input returns no rows.
    Other columns are ignored, regardless of their names.
    """
    counts = store(compute_text_counts(docs, "doc_id"))
    return _verdicts(counts, counts, rules, tolerance).select(
        "doc_id", *COUNT_COLUMNS, "base_failed", "kept", "broken_rules"
    )


def drop_low_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, tolerance: float = 4.0
) -> DataFrame:
    """Return the rows of ``docs`` that pass :func:`evaluate_quality`, with all their columns.

    Counts are computed once to learn the baselines and again to filter, so no text is materialised or shuffled.
    """
    return unnest_columns(
        _verdicts(
            compute_text_counts(docs, struct("*").alias("row")), docs, rules, tolerance
        ).filter("kept")
    )
