import random
import re
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from geoherald.llm import arrays, language_id, queries
from tests.llm.corpora import EDGE_CASE_TEXTS, SYLLABLES, Doc, generate_text
from tests.support.tables import assert_same_rows


def reference_phrases(text, sample):
    phrase_count = start = 0
    while start < len(text):
        end = start + 1
        while end <= len(text) and text[start:end] in sample:
            end += 1
        phrase_count, start = phrase_count + 1, end
    return phrase_count


@settings(deadline=None, database=None)
@given(
    st.text("abc", max_size=40),
    st.lists(st.text("abcd", max_size=40), min_size=1),
    st.integers(1, 120),
)
def test_automaton_phrase_counts_match_longest_match_search(sample, texts, repeats):
    sample, texts = sample * (repeats // 3 + 1), [
        text * repeats for text in (*texts, sample)
    ]
    automaton = language_id.build_suffix_automaton(sample.encode())
    counts = language_id.count_phrases(
        *arrays.unpack_binary(pa.array(texts)), [automaton]
    )
    assert counts.tolist() == [[reference_phrases(text, sample) for text in texts]]


def test_predictions_and_scores_match_reference_full_text_cross_parsing(
    spark, corpus_folder
):
    def normalize(text):
        return re.sub(rb"[^a-z\x80-\xff]+", b" ", text.lower().encode())

    rng = random.Random(3)
    held_out_ids, train_ids = (
        [i for i in range(99) if (crc32(b"%d" % i) % 4 == 2) == is_held_out]
        for is_held_out in (True, False)
    )
    samples = {
        lang: generate_text(rng, 700, "de" if lang == "de" else "en")
        for lang in ("de", "en", "en2")
    }
    texts = [
        *samples.values(),
        samples["en"][-900:] + samples["en2"][-1000:],
        *(generate_text(rng, 600) for _ in range(4)),
    ]
    expected = []
    for doc_id, text in zip(held_out_ids, map(normalize, texts)):
        bits = [
            reference_phrases(text, sample) * (np.log2(len(sample) + 1) + 8)
            for sample in map(normalize, samples.values())
        ]
        score = 1 / sum(2 ** ((min(bits) - cost) / len(text) ** 0.5) for cost in bits)
        expected.append((doc_id, True, list(samples)[np.argmin(bits)], float(score)))
    docs = [*zip(held_out_ids, texts), *zip(train_ids, samples.values(), samples)]
    assert_same_rows(
        queries.predicted_languages(spark, corpus_folder(docs)).filter("held_out"),
        expected,
        digits=9,
    )


def test_accuracy_on_held_out_sample_documents(spark, sample_folder, sample_docs):
    labels = {doc.doc_id: doc.lang for doc in sample_docs}
    rows = queries.predicted_languages(spark, sample_folder).collect()
    assert len(rows) == len(labels) and all(0 <= row.score <= 1 for row in rows)
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.98
    )


def test_prediction_ignores_held_out_labels_and_uses_full_text(spark, corpus_folder):
    rng = random.Random(5)
    held_out_ids, train_ids = (
        [i for i in range(900) if (crc32(b"%d" % i) % 4 == 2) == is_held_out]
        for is_held_out in (True, False)
    )
    languages = ["en"] * 300 + ["de"] * 40 + ["fr"] * 40 + ["ru"] * 2
    docs = [
        Doc(doc_id, generate_text(rng, 60, lang), lang)
        for doc_id, lang in zip(train_ids, languages)
    ]
    docs += [
        Doc(train_ids[-1], "q", "tiny"),
        Doc(train_ids[-2], "123", "digits"),
        Doc(train_ids[-3], "qq", None),
    ]
    cases = [(generate_text(rng, 15, lang).upper(), lang) for lang in SYLLABLES]
    cases += [
        (generate_text(rng, 2000, "en") + generate_text(rng, 50_000, "fr"), "fr"),
        ("12 + 3 🙂", "und"),
    ]
    cases += [(text, "und") for text in EDGE_CASE_TEXTS[:4]]
    docs += [
        Doc(doc_id, text, "misleading", None)
        for doc_id, (text, _) in zip(held_out_ids, cases)
    ]
    predictions = queries.predicted_languages(spark, corpus_folder(docs)).filter(
        "held_out"
    )
    expected = [
        (doc_id, lang, lang != "und") for doc_id, (_, lang) in zip(held_out_ids, cases)
    ]
    assert_same_rows(
        predictions.selectExpr("doc_id", "lang_pred", "score > 0"), expected
    )


def test_handles_ties_duplicate_rows_and_training_sample_limits(documents):
    docs = documents(
        [(1, "abc", "zz"), (2, "abc", "aa"), (2, "abc", "aa"), (None, "abc", "aa")]
    )
    predictions = language_id.identify_languages(
        docs, language_id.learn_languages(docs)
    )
    assert_same_rows(predictions, [(doc_id, "aa", 0.5) for doc_id in (1, 2, 2, None)])
    with pytest.raises(ValueError, match="most_languages"):
        language_id.learn_languages(docs, most_languages=1)
    train_docs = documents(
        (i, "".join(random.Random(i).choices("abc", k=999))) for i in range(100)
    )
    for row_limit, byte_limit, expected_doc_count in [
        (5, 9999, 5),
        (99, 2500, 3),
        (99, 10, 1),
    ]:
        (automaton,) = language_id.learn_languages(
            train_docs, row_limit, bytes_per_language=byte_limit
        )
        assert automaton.sample_bytes == 1000 * expected_doc_count - 1


def test_empty_training_set_predicts_undetermined_language(documents):
    automata = language_id.learn_languages(documents([]))
    assert_same_rows(
        language_id.identify_languages(documents([(1, "text")]), automata),
        [(1, "und", 0.0)],
    )
    assert language_id.identify_languages(documents([]), automata).isEmpty()
