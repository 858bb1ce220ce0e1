import random
from itertools import combinations

import pyarrow as pa
import pytest

from geoherald.llm import linking, near_duplicates, queries
from geoherald.llm.frames import store
from geoherald.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.corpora import Doc, lower, make_edge_case_corpus, split_words
from tests.support.expected import connected_components
from tests.support.tables import assert_same_rows


def reference_groups(docs, shingle_size):
    def build_shingles(words):
        return {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }

    def are_similar(a, b):
        return (
            a
            and 100 * min(len(a), len(b)) >= 80 * max(len(a), len(b))
            and 100 * len(a & b) >= 80 * len(a | b)
        )

    shingles = {
        doc.doc_id: build_shingles(split_words(lower(doc.text))) for doc in docs
    }
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if are_similar(shingles[a], shingles[b])
    ]
    return [
        (i, len(shingles[i]), min(group), i == min(group))
        for group in connected_components(set(shingles), edges)
        for i in group
    ]


def make_word_sequence(prefix, start, end):
    return " ".join(f"{prefix}{number}" for number in range(start, end))


def apply_random_edits(rng, text, n_edits):
    words = text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{rng.random()}"
    return " ".join(words)


def test_groups_match_all_pairs_comparison(spark, corpus_folder, sample_docs):
    texts = [
        make_word_sequence("at", 0, 103),
        make_word_sequence("at", 0, 83),
        make_word_sequence("under", 0, 103),
        make_word_sequence("under", 0, 82),
    ]
    texts += [
        make_word_sequence("chain", 8 * step, 8 * step + 103) for step in range(30)
    ]
    texts += ["a b c", "A\tb  C", "a b", "a b c d", "a b c d e f g", "a b c d e f g h"]
    texts += [doc.text for doc in sample_docs]
    docs = make_edge_case_corpus() + [
        Doc(1000 + i, text) for i, text in enumerate(texts)
    ]
    assert_same_rows(
        queries.near_duplicate_report(spark, corpus_folder(docs)),
        reference_groups(docs, 4),
    )


def test_slicing_large_groups_preserves_all_links(documents, as_on_large_input):
    rng = random.Random(9)
    texts = [
        apply_random_edits(
            rng, make_word_sequence("common", 0, 150), rng.choice([1, 1, 2, 3, 4])
        )
        for _ in range(120)
    ]
    texts += [
        f"{make_word_sequence('form', 0, 70)} {make_word_sequence(f'field{i // 2}_', i % 2, 20)}"
        for i in range(60)
    ]
    # A template plus 20 unique words just meets the similarity threshold with the blank template; 21 falls below it.
    texts += [
        f"{make_word_sequence('blank', 0, 84)} {make_word_sequence(f'own{i}_', 0, n)}"
        for i, n in enumerate([0] + [20, 21, 22] * 50)
    ]
    texts += [make_word_sequence("copy", 0, 30)] * 90
    docs = [
        Doc(doc_id, text)
        for doc_id, text in zip(rng.sample(range(1000), len(texts)), texts)
    ]
    assert_same_rows(
        find_near_duplicate_groups(documents(docs), slice_rows=8),
        reference_groups(docs, 5),
    )


def test_large_group_of_similar_members_needs_few_comparisons(spark):
    comparisons = spark.sparkContext.accumulator(0)

    def make_similarity_predicate(rows):
        ids = rows["doc_id"].to_numpy()

        def are_similar(a, b):
            comparisons.add(len(a))
            return (ids[a] > 0) & (ids[b] > 0)

        return are_similar

    columns = "7L AS group", "id AS doc_id", "0.01D AS load", "200D AS group_load"
    members = store(spark.range(20_000).selectExpr(*columns))
    component_sizes = (
        linking.connect_similar(members, make_similarity_predicate)
        .groupBy("component")
        .count()
    )
    assert [row["count"] for row in component_sizes.collect()] == [
        19_999
    ] and comparisons.value < 4 * 20_000


def test_comparison_count_is_linear_for_pages_just_below_threshold(
    spark, documents, monkeypatch
):
    sketch_comparisons = spark.sparkContext.accumulator(0)
    exact_comparisons = spark.sparkContext.accumulator(0)
    estimate = near_duplicates.estimate_similarity
    intersect = near_duplicates.common_shingles
    monkeypatch.setattr(
        near_duplicates,
        "estimate_similarity",
        lambda a, *args: sketch_comparisons.add(len(a)) or estimate(a, *args),
    )
    monkeypatch.setattr(
        near_duplicates,
        "common_shingles",
        lambda *sets: exact_comparisons.add(1) or intersect(*sets),
    )

    # Any two pages share 40 of 54 shingles (74%). Every hundredth page has a near-duplicate with one extra word.
    n_pages = 50_000
    template = make_word_sequence("form", 0, 44)
    docs = [
        Doc(i, f"{template} {make_word_sequence(f'own{i}_', 0, 7)}")
        for i in range(n_pages)
    ]
    docs += [Doc(n_pages + doc.doc_id, f"{doc.text} more") for doc in docs[::100]]
    duplicates = (
        find_near_duplicate_groups(documents(docs), slice_rows=64)
        .filter("NOT kept")
        .select("doc_id", "component_id")
    )
    assert_same_rows(duplicates, [(n_pages + i, i) for i in range(0, n_pages, 100)])
    assert (
        n_pages // 100 <= exact_comparisons.value < 3 * n_pages
        and sketch_comparisons.value < 200 * n_pages
    )


@pytest.mark.parametrize("choose", [min, max])
def test_finds_all_links_with_and_without_regrouping(documents, monkeypatch, choose):
    monkeypatch.setattr(linking, "min", choose, raising=False)
    rng = random.Random(4)
    fields = [
        make_word_sequence(f"field{number}_", 0, rng.randint(2, 9))
        for number in range(40)
    ]
    texts = [
        " ".join(
            [make_word_sequence("form", rng.randint(0, 6), 60), *rng.sample(fields, 3)]
        )
        for _ in range(400)
    ]
    docs = [
        Doc(*row)
        for row in enumerate(
            texts + [apply_random_edits(rng, texts[0], 1) for _ in range(40)]
        )
    ]
    assert_same_rows(
        find_near_duplicate_groups(documents(docs), slice_rows=16),
        reference_groups(docs, 5),
    )


def test_uses_largest_text_for_duplicate_id(documents):
    long = make_word_sequence("long", 0, 50)
    short = make_word_sequence("short", 0, 20)
    docs = documents(
        [(1, short), (1, long), (1, None), (2, f"{long} more"), (3, short)]
    )
    assert_same_rows(
        find_near_duplicate_groups(docs),
        [(1, 46, 1, True), (2, 47, 1, False), (3, 16, 3, True)],
    )
    assert_same_rows(
        drop_near_duplicates(docs).select("doc_id", "text"), [(1, long), (3, short)]
    )


@pytest.mark.parametrize("common", [800, 900, 980])
def test_odd_sketches_estimate_high_similarities(common):
    texts = [
        make_word_sequence(f"set{number}_", 0, size)
        for number in range(100)
        for size in (1000, common)
    ]
    samples = near_duplicates.compute_minhash_samples(
        *near_duplicates.build_shingle_sets(pa.array(texts), 1),
        SimilarityConfig().samples,
    )
    sketches = near_duplicates.build_odd_sketches(samples)
    estimates = near_duplicates.estimate_similarity(
        sketches[::2], sketches[1::2], SimilarityConfig().samples
    )
    assert (
        estimates.mean() == pytest.approx(common / 1000, abs=0.01)
        and estimates.std() < 0.035
    )
    assert estimates.min() > SimilarityConfig().least_estimate


def test_keeps_one_row_per_group_with_all_columns(documents):
    docs = documents(
        [(2, "a b"), (2, "a b"), (3, "A B"), (4, None), (5, None), (None, "c")]
    )
    assert_same_rows(
        drop_near_duplicates(docs),
        docs.filter("doc_id IN (2, 4, 5)").distinct().collect(),
    )


def test_empty_input_returns_no_rows(documents):
    assert drop_near_duplicates(documents([])).isEmpty()
