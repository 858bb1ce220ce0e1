import random
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from geoherald.llm import quality, queries
from tests.llm.corpora import Doc, make_edge_case_corpus, generate_text, split_words
from tests.support.tables import assert_same_rows


def plain_counts(doc):
    words = split_words(doc.text)
    lines = [line for line in (doc.text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeated = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in doc.text or "")
    failed = len(words) < 10 or 100 * n_repeated > 20 * len(words)
    return (
        doc.doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def with_symbols(text):
    return text.replace(" ", " | ")


def test_counts_match_reference(spark, corpus_folder, as_on_large_input):
    filler = " ".join(f"w{number}" for number in range(40))
    boundary_cases = [
        f"a b c d e {filler} a b c d e",
        f"a b c d e {filler[3:]} a b c d e",
        "a b c d e f g h i j",
    ]
    docs = (
        make_edge_case_corpus()
        + [Doc(1000 + i, text) for i, text in enumerate(boundary_cases)] * 2
        + [Doc(None, "nameless")]
    )
    report = queries.quality_report(spark, corpus_folder(docs))
    assert_same_rows(report.drop("kept", "broken_rules"), map(plain_counts, docs))
    assert report.filter("kept IS NULL OR kept AND base_failed").isEmpty()


def test_thresholds_adapt_to_language_and_source(documents):
    rng = random.Random(1)

    def generate_long_words():
        return " ".join(
            generate_text(rng, 4, "de").replace(" ", "") for _ in range(100)
        )

    inliers = [(generate_text(rng, 100), "en", "essays") for _ in range(400)]
    inliers += [
        (with_symbols(generate_text(rng, 100)), "en", "tables") for _ in range(80)
    ]
    inliers += [(generate_long_words(), None, None) for _ in range(80)]
    outliers = [
        (with_symbols(generate_text(rng, 100)), "en", "essays"),
        (with_symbols(generate_text(rng, 100)), "en", "a source of one"),
        (generate_long_words(), "en", "essays"),
        (generate_text(rng, 100).upper(), "en", "tables"),
        (
            " ".join(f"{word} {word}" for word in split_words(generate_text(rng, 50))),
            "en",
            "essays",
        ),
    ]
    docs = documents((i, *doc) for i, doc in enumerate(outliers + inliers))
    violations = dict(
        quality.evaluate_quality(docs)
        .filter("NOT kept")
        .select("doc_id", "broken_rules")
        .collect()
    )
    assert (
        sorted(violations) == [0, 1, 2, 3, 4]
        and "symbols" in violations[0]
        and "symbols" in violations[1]
    )
    assert (violations[2], violations[3], violations[4]) == (
        ["word_length"],
        ["capitals"],
        ["stutter"],
    )
    assert_same_rows(
        quality.drop_low_quality(docs), docs.filter("doc_id >= 5").collect()
    )


def test_merged_sketches_estimate_quartiles_of_combined_batches(documents):
    rng = random.Random(2)
    sizes = [int(rng.lognormvariate(4, 1)) + 1 for _ in range(301)]
    counts = quality.compute_text_counts(
        documents(enumerate("w " * size for size in sizes))
    )
    first, second = (
        quality.sketch_signals(counts.filter(predicate))
        for predicate in ("n_words < 40", "n_words >= 40")
    )
    merged = (
        quality.merge_sketch_quartiles(first.union(second), "lang")
        .filter("signal = 'n_words'")
        .first()
    )
    exact = np.quantile(sizes, [0.25, 0.5, 0.75], method="inverted_cdf")
    assert [merged.low, merged.high, merged.docs] == pytest.approx(
        [exact[0], exact[2], 301], rel=0.01
    )
    assert merged.median == pytest.approx(exact[1], rel=0.01)


def test_quality_filter_agrees_with_labels(spark, sample_folder):
    kept_by_id = dict(
        queries.quality_report(spark, sample_folder).select("doc_id", "kept").collect()
    )
    labels = pq.read_table(f"{sample_folder}/labels.parquet").to_pylist()
    bad_pass_rate, good_pass_rate = (
        np.mean(
            [kept_by_id[row["doc_id"]] for row in labels if row["quality"] == label]
        )
        for label in (0, 1)
    )
    assert good_pass_rate > 0.98 and bad_pass_rate < 0.05


def test_empty_input_returns_no_rows(documents):
    assert quality.drop_low_quality(documents([])).isEmpty()
