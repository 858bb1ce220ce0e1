import random
from collections import Counter

import pytest

import corpus_pipeline
from geoherald.llm import queries
from geoherald.llm.frames import store
from tests.llm.corpora import Doc, make_edge_case_corpus, generate_text


def test_each_stage_transforms_previous_stage_output(spark, documents):
    rng = random.Random(10)
    passage = generate_text(rng, 360)
    one_line = generate_text(rng, 300, per_line=300)
    (
        low_quality_id,
        first_use_id,
        second_use_id,
        original_id,
        near_dup_id,
        exact_dup_id,
    ) = range(1000, 1006)
    injected = {
        low_quality_id: generate_text(rng, 100).replace(" ", " ### "),
        first_use_id: f"{generate_text(rng, 60)}\n{passage}",
        second_use_id: f"{generate_text(rng, 240)}\n{passage}",
        original_id: one_line,
        near_dup_id: f"{one_line} and more",
    }
    injected[exact_dup_id] = injected[first_use_id]
    rows = [
        *make_edge_case_corpus(),
        *injected.items(),
        (original_id, one_line),
        (None, generate_text(rng, 50)),
    ]
    rows.append(Doc(2000, generate_text(rng, 80), "en", "src10"))
    docs = documents(rows).selectExpr("*", "bigint(length(text)) AS n_chars")

    schema, outputs = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == schema
        docs = store(stage(spark, docs, ""))
        outputs.append(docs.collect())
    filtered, line_deduped, doc_deduped, mixed, _ = (
        {row.doc_id: row for row in rows} for rows in outputs
    )

    assert injected.keys() - filtered.keys() == {low_quality_id} and all(
        row.text for row in outputs[0]
    )
    assert (
        injected.keys() - line_deduped.keys() == {low_quality_id, exact_dup_id}
        and line_deduped[first_use_id] == filtered[first_use_id]
    )
    assert (
        len(line_deduped[second_use_id].text)
        == line_deduped[second_use_id].n_chars
        < 0.6 * filtered[second_use_id].n_chars
    )
    assert line_deduped.keys() - doc_deduped.keys() == {near_dup_id, None} and len(
        outputs[2]
    ) == len(doc_deduped)
    assert (
        mixed.items() <= doc_deduped.items()
        and Counter(row.doc_id for row in outputs[3])[2000] == 2
    )
    assert sorted(row.doc_id for row in outputs[4]) == sorted(
        row.doc_id for row in outputs[3]
    )
    assert all(
        row.round_trips and row.n_tokens == len(row.token_ids) > 0 for row in outputs[4]
    )


def test_short_passage_shared_by_unrelated_documents_is_kept_once(spark, documents):
    rng, texts, expected = random.Random(12), [], []
    passages = [
        generate_text(rng, 60, per_line=60 // n_lines) for n_lines in range(1, 6)
    ]
    for passage in passages:
        for occurrence in range(4):
            top = generate_text(rng, 60 + 12 * occurrence)
            bottom = generate_text(rng, 60)
            texts.append(f"{top}\n{passage}\n{bottom}")
            expected.append(f"{top}\n{bottom}" if occurrence else texts[-1])
    docs = documents(enumerate(texts)).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )

    rows = sorted(corpus_pipeline.deduplicate_lines(spark, docs, "").collect())
    assert [sum(row.text.count(passage) for row in rows) for passage in passages] == [
        1
    ] * 5
    assert [(row.text, row.n_chars) for row in rows] == [
        (text, len(text)) for text in expected
    ]


def test_line_deduplication_drops_leftover_fragments_of_near_duplicates(
    spark, documents
):
    original = generate_text(random.Random(13), 240, per_line=40)
    texts = [
        original,
        original.replace(" ", " edited ", 1),
        "one\ntwo",
        "one\ntwo\njust a few words",
        "short, whole",
    ]
    result = corpus_pipeline.deduplicate_lines(
        spark, documents(enumerate(texts)), ""
    ).select("doc_id", "text")
    assert sorted(result.collect()) == [(doc_id, texts[doc_id]) for doc_id in (0, 2, 4)]


@pytest.mark.parametrize(
    ("stage", "ids"),
    [
        (corpus_pipeline.filter_quality, []),
        (corpus_pipeline.deduplicate_lines, [1, 2, 3, 3, None]),
        (corpus_pipeline.deduplicate_documents, [1, 2, 3]),
        (corpus_pipeline.mix_sources, [3, 3]),
        (corpus_pipeline.tokenize, [1, 2, 3, 3, None]),
    ],
)
def test_each_stage_handles_nulls_and_duplicates_in_isolation(
    spark, documents, stage, ids
):
    docs = documents(
        [
            (1, None),
            (2, ""),
            (3, "word", None, None),
            (3, "word", None, None),
            (None, "nameless"),
        ]
    )
    assert Counter(row.doc_id for row in stage(spark, docs, "").collect()) == Counter(
        ids
    )


def test_unhashable_columns_pass_through_shuffle_and_salted_joins(
    spark, documents, as_on_large_input
):
    rng = random.Random(11)
    extra_columns = ("map('id', doc_id) AS tags", "parse_json(string(doc_id)) AS notes")
    docs = documents(
        (doc_id, generate_text(rng, 60)) for doc_id in range(50)
    ).selectExpr("*", *extra_columns)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = store(stage(spark, docs, ""))
    rows = docs.selectExpr("doc_id", "tags.id", "bigint(notes)").collect()
    assert sorted(rows) == [(doc_id,) * 3 for doc_id in range(50)]


def test_results_are_unchanged_after_repeated_shuffle_output_loss(
    spark, sample_folder, with_lost_shuffles
):
    def collect_token_digests():
        return sorted(
            corpus_pipeline.run(spark, sample_folder)
            .selectExpr("doc_id", "xxhash64(token_ids)")
            .collect()
        )

    baseline = collect_token_digests()
    assert baseline and with_lost_shuffles(collect_token_digests) == baseline


def test_empty_corpus_returns_no_rows(spark, corpus_folder):
    assert corpus_pipeline.run(spark, corpus_folder([])).isEmpty()


@pytest.mark.parametrize(
    "query",
    [
        queries.license_report,
        queries.pseudonymized_documents,
        queries.documents_without_repeats,
    ],
)
def test_built_in_operators_do_not_start_python_workers(
    spark, corpus_folder, monkeypatch, query
):
    monkeypatch.setattr(spark.sparkContext, "pythonExec", "no such program")
    assert query(spark, corpus_folder([(1, "a\nb"), (2, "a\nb")])).collect()
