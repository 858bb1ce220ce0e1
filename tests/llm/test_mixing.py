import random
import struct
from collections import Counter
from dataclasses import replace
from fractions import Fraction
from itertools import accumulate

import pytest
from xxhash import xxh64_intdigest

from geoherald.llm import queries
from geoherald.llm.mixing import (
    MixtureLevel,
    MixtureConfig,
    compute_leaf_budgets,
    mix_documents,
    plan_mixture,
)
from tests.llm.corpora import Doc, make_edge_case_corpus, split_words
from tests.support.tables import assert_same_rows, group_by

RECIPE = MixtureConfig(
    (
        MixtureLevel("left(source, 1)", {"w": 3, "b": 1}),
        MixtureLevel("lang", {"en": 2, "xx": 0}),
        MixtureLevel("source", {"w1": 5}),
    ),
    total_tokens=9_000,
    max_epochs=2.5,
)


def leaf_of(doc):
    return doc.source and doc.source[0], doc.lang, doc.source


def reference_budgets(capacities, budget, depth=0, recipe=RECIPE):
    """Allocate the budget by weight, cap each child at its capacity, and redistribute the remainder."""
    if depth == len(recipe.levels):
        return dict.fromkeys(capacities, budget)
    level = recipe.levels[depth]
    children = group_by(capacities, lambda leaf: leaf[depth])
    child_capacity = {
        name: sum(capacities[leaf] for leaf in leaves)
        for name, leaves in children.items()
    }
    weights, shares = {
        name: Fraction(level.weights.get(name, level.default)) for name in children
    }, {}
    while weights:
        targets = {
            name: (budget - sum(shares.values())) * w / sum(weights.values())
            for name, w in weights.items()
        }
        shares |= {
            name: child_capacity[name]
            for name in targets
            if child_capacity[name] < targets[name]
        } or targets
        weights = {
            name: weight for name, weight in weights.items() if name not in shares
        }
    subtrees = {
        name: {leaf: capacities[leaf] for leaf in leaves}
        for name, leaves in children.items()
    }
    subtree_budgets = (
        reference_budgets(subtrees[name], share, depth + 1, recipe)
        for name, share in shares.items()
    )
    return {
        leaf: share
        for leaf_budgets in subtree_budgets
        for leaf, share in leaf_budgets.items()
    }


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(7)
    sources = ["w0"] * 12 + ["w1", "w2", "b0", "b0", "b1", None]
    languages = ["en"] * 6 + ["de", "de", "xx", None]
    return [
        Doc(i, "word " * rng.randint(0, 30), rng.choice(languages), rng.choice(sources))
        for i in range(600)
    ]


def test_sample_mixture_matches_reference_budgets_and_order(
    spark, sample_folder, sample_docs
):
    def compute_sort_key(epoch, doc_id):
        state = 42
        for fmt, value in (("<i", queries.MIXTURE.seed), ("<i", epoch), ("<q", doc_id)):
            state = xxh64_intdigest(struct.pack(fmt, value), state)
        return state >> 11

    domains = {
        f"src{number}": "books" if number < 15 else "news" for number in range(10, 20)
    }
    sizes = {doc.doc_id: len(split_words(doc.text)) for doc in sample_docs}
    non_empty_docs = (doc for doc in sample_docs if sizes[doc.doc_id])
    leaves = group_by(
        non_empty_docs,
        lambda doc: (domains.get(doc.source, "web"), doc.lang, doc.source),
    )
    capacities = {
        leaf: 2 * sum(sizes[doc.doc_id] for doc in docs)
        for leaf, docs in leaves.items()
    }
    expected = []
    for leaf, share in reference_budgets(
        capacities, sum(sizes.values()), recipe=queries.MIXTURE
    ).items():
        budget, offset = int(share + Fraction(1, 2)), 0
        for epoch, _, doc_id in sorted(
            (e, compute_sort_key(e, doc.doc_id), doc.doc_id)
            for e in (0, 1)
            for doc in leaves[leaf]
        ):
            if offset < budget:
                expected.append(
                    (
                        doc_id,
                        *leaf,
                        epoch,
                        offset,
                        sizes[doc_id],
                        min(sizes[doc_id], budget - offset),
                    )
                )
            offset += sizes[doc_id]
    assert_same_rows(queries.source_mixture(spark, sample_folder), expected)


def test_each_leaf_fills_its_exact_budget_in_epoch_order(
    documents, corpus, as_on_large_input
):
    leaves = group_by((doc for doc in corpus if doc.lang != "xx" and doc.text), leaf_of)
    capacities = {
        leaf: int(2.5 * sum(len(split_words(doc.text)) for doc in docs))
        for leaf, docs in leaves.items()
    }
    budgets = reference_budgets(capacities, 9_000)
    assert 0 < sum(budgets[leaf] == capacities[leaf] for leaf in leaves) < len(leaves)

    rows_by_leaf = group_by(
        plan_mixture(documents(corpus), RECIPE).orderBy("token_offset").collect(),
        lambda r: tuple(r.leaf),
    )
    assert rows_by_leaf.keys() == budgets.keys()
    for leaf, rows in rows_by_leaf.items():
        assert abs(sum(row.tokens_taken for row in rows) - budgets[leaf]) <= 0.5
        assert [row.token_offset for row in rows] == [
            0,
            *accumulate(row.n_tokens for row in rows[:-1]),
        ]
        *full_epochs, last_epoch = (
            [row.doc_id for row in epoch]
            for epoch in group_by(rows, lambda row: row.epoch).values()
        )
        assert all(
            sorted(epoch) == [doc.doc_id for doc in leaves[leaf]]
            for epoch in full_epochs
        )
        assert len(set(last_epoch)) == len(last_epoch) and (
            len(full_epochs) < 2
            or len(full_epochs[0]) < 8
            or full_epochs[0] != full_epochs[1]
        )


def test_unused_budget_is_redistributed_to_siblings_before_other_branches(documents):
    sizes = {("en", "a"): 10, ("en", "b"): 100, ("de", "a"): 1000}
    docs = documents(
        (i, "w " * size, *leaf) for i, (leaf, size) in enumerate(sizes.items())
    )
    for total, expected in {
        200: (10, 90, 100),
        400: (10, 100, 290),
        5000: (10, 100, 1000),
    }.items():
        budgets = compute_leaf_budgets(
            docs, MixtureConfig((MixtureLevel("lang"), MixtureLevel("source")), total)
        )
        assert_same_rows(budgets.select("leaf", "budget"), zip(sizes, expected))


def test_sampling_depends_on_seed_but_not_row_order_or_duplicates(documents, corpus):
    def collect_plan(docs, recipe):
        return sorted(plan_mixture(documents(docs), recipe).drop("leaf").collect())

    assert (
        collect_plan(corpus[::-1] + corpus[:50], RECIPE)
        == collect_plan(corpus, RECIPE)
        != collect_plan(corpus, replace(RECIPE, seed=1))
    )


def test_returns_full_row_each_time_document_is_sampled(documents):
    docs = documents([*make_edge_case_corpus(), (None, "nameless")])
    mixed_rows = mix_documents(
        docs, MixtureConfig((MixtureLevel("lang"),), total_tokens=10**9, max_epochs=2)
    ).collect()
    assert Counter(mixed_rows) == {
        row: 2
        for row in docs.collect()
        if split_words(row.text) and row.doc_id is not None
    }


def test_handles_over_budget_document_empty_input_and_invalid_config(documents):
    recipe = MixtureConfig((MixtureLevel("lang"),), total_tokens=3)
    assert_same_rows(
        plan_mixture(documents([(1, "a b c d e")]), recipe), [(1, ["en"], 0, 0, 5, 3)]
    )
    assert mix_documents(
        documents([]), MixtureConfig((MixtureLevel("lang"),))
    ).isEmpty()
    with pytest.raises(ValueError, match="negative"):
        MixtureConfig((MixtureLevel("lang", {"en": -1}),))
