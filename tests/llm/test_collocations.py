import random
import re
from collections import Counter, defaultdict

import pytest

from geoherald.llm import queries, stripes
from geoherald.llm.collocations import (
    mine_collocations,
    score_stripes,
    top_collocations,
)
from geoherald.llm.stripes import count_stripes, explode_stripes
from tests.llm.corpora import Doc, lower, make_edge_case_corpus
from tests.support.tables import assert_same_rows

COLUMNS = "lang rank phrase count first_count rest_count lang_words score".split()


def phrase_counts(docs, max_words=5):
    counts = defaultdict(Counter)
    for doc in docs:
        lang_counts = counts["und" if doc.lang is None else doc.lang]
        for segment in re.split(r"[.,;:!?\x0A-\x0D]", lower(doc.text)):
            words = re.findall(r"[^\x20\x09]+", segment)
            lang_counts[()] += len(words)
            for length in range(1, max_words + 1):
                lang_counts.update(zip(*(words[offset:] for offset in range(length))))
    return counts


def reference_collocations(docs, min_count=100, subsumed_percent=100, limit=2000):
    for lang, freq in phrase_counts(docs).items():
        candidates = [
            phrase
            for phrase, count in freq.items()
            if len(phrase) > 1 and count >= min_count
        ]
        subphrases = (
            (parent, parent[i:j])
            for parent in candidates
            for j in range(len(parent) + 1)
            for i in range(j)
        )
        subsumed = {
            sub
            for parent, sub in subphrases
            if sub != parent and 100 * freq[parent] >= subsumed_percent * freq[sub]
        }
        rows = []
        for phrase in set(candidates) - subsumed:
            split_counts = [
                (freq[phrase[:k]], freq[phrase[k:]]) for k in range(1, len(phrase))
            ]
            scores = [
                1000 * freq[phrase] * freq[()] // (first * rest)
                for first, rest in split_counts
            ]
            rows.append(
                (
                    " ".join(phrase),
                    freq[phrase],
                    *split_counts[scores.index(min(scores))],
                    freq[()],
                    min(scores),
                )
            )
        rows.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        yield from ((lang, rank, *row) for rank, row in enumerate(rows[:limit], 1))


def make_phrase_corpus(seed=0):
    """Generate small-vocabulary documents with fixed phrases inside and at the boundaries of longer phrases."""
    rng = random.Random(seed)
    words = [
        *"a a a b c d é É 漢 x y \x00".split(" "),
        "New York",
        "new\tYORK  city",
        "one two three four five six",
    ]
    separators = [" "] * 12 + list(".,;:!?\n\x0b\x0c\r") + [" . ", "\t"]
    texts = [
        "".join(
            rng.choice(words) + rng.choice(separators)
            for _ in range(rng.randint(0, 60))
        )
        for _ in range(300)
    ]
    languages = ["en", "", "two\nlines", "und", None]
    return [
        Doc(doc_id, text[: -rng.randint(1, 2)], rng.choice(languages))
        for doc_id, text in enumerate(texts)
    ]


def test_sample_collocations_match_reference(spark, sample_folder, sample_docs):
    result = queries.strongest_collocations(spark, sample_folder)
    assert result.columns == "lang rank phrase a l r n score".split()
    assert {
        dtype for name, dtype in result.dtypes if name not in ("lang", "phrase")
    } == {"bigint"}
    expected = list(reference_collocations(sample_docs))
    assert expected
    assert_same_rows(result, expected)


@pytest.mark.parametrize(("percent", "limit"), [(100, 100_000), (60, 40)])
def test_handles_edge_cases_overlaps_ties_and_subsumed_phrases(
    documents, as_on_large_input, percent, limit
):
    docs = [
        *make_phrase_corpus(),
        *make_edge_case_corpus(),
        *make_phrase_corpus()[:9],
        Doc(None, "a b a b a b"),
    ]
    result = top_collocations(
        mine_collocations(documents(docs), 4, subsumed_percent=percent), limit
    )
    assert_same_rows(
        result.select(COLUMNS), reference_collocations(docs, 4, percent, limit)
    )


def test_counts_are_exact_with_saturated_filter_split_stripes_and_running_sums(
    documents, as_on_large_input, monkeypatch
):
    limits = {
        "_MOST_FILTER_SLOTS": 2,
        "_BLOCK_TEXT_BYTES": 2000,
        "_MERGED_BYTES": 1,
        "_FEWEST_ROUTES": 50,
    }
    for name, value in limits.items():
        monkeypatch.setattr(stripes, name, value)
    docs = make_phrase_corpus(1)
    stripes_df = count_stripes(documents(docs), 3, 4, words_per_segment=50)
    counts = phrase_counts(docs, 4)
    frequent = [
        (lang, " ".join(p), len(p), n)
        for lang in counts
        for p, n in counts[lang].items()
        if p and n >= 3
    ]
    assert_same_rows(explode_stripes(stripes_df), frequent)

    totals, row_counts = Counter(), Counter()
    for stripe in stripes_df.collect():
        totals[
            stripe.lang, tuple(stripe.prefix.split(" ")[: stripe.length])
        ] += stripe.total
        row_counts[stripe.lang, stripe.prefix] += 1
    assert all(
        total == counts[lang][prefix] for (lang, prefix), total in totals.items()
    )
    assert row_counts["en", "a"] > 2 and row_counts["en", ""] > 2


def test_results_are_unchanged_after_shuffle_output_loss(documents, with_lost_shuffles):
    docs = make_phrase_corpus(2)
    rows = with_lost_shuffles(
        lambda: top_collocations(mine_collocations(documents(docs), 9), 50).collect()
    )
    assert sorted(tuple(row[name] for name in COLUMNS) for row in rows) == sorted(
        reference_collocations(docs, 9, limit=50)
    )


def test_scores_are_exact_beyond_64_bits(spark):
    total_words = 9 * 10**16 + 7
    first_count = 3 * 10**15 + 1
    rest_count = 3 * 10**15 + 2
    phrase_count = 10**14
    stripe_rows = [
        ("", 0, total_words, {"x": first_count, "y": rest_count}),
        ("x", 1, first_count, {"y": phrase_count}),
        ("y", 1, rest_count, {}),
    ]
    schema = (
        "lang string, prefix string, length int, total long, next map<string, long>"
    )
    (row,) = score_stripes(
        spark.createDataFrame([("en", *stripe) for stripe in stripe_rows], schema)
    ).collect()
    assert (
        row.score
        == 1000 * phrase_count * total_words // (first_count * rest_count)
        == 999
    )


def test_input_without_frequent_phrases_returns_no_rows(documents):
    for docs in ([], [Doc(1, None), Doc(2, " ., ")], [Doc(1, "word. " * 200)]):
        assert (
            top_collocations(mine_collocations(documents(docs)), 5)
            .select(COLUMNS)
            .isEmpty()
        )
