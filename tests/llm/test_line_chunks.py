import random
from itertools import pairwise

from pyspark.sql.functions import lit
from xxhash import xxh64_digest

from geoherald.llm import queries
from geoherald.llm.line_chunks import (
    extract_line_chunks,
    remove_duplicate_chunks,
    find_duplicate_chunks,
)
from tests.llm.corpora import Doc, make_edge_case_corpus, generate_text, split_words
from tests.support.tables import assert_same_rows, group_by


def make_numbered_lines(prefix, count):
    return [f"{prefix} {number}" for number in range(count)]


def reference_chunks(lines):
    """Return chunk spans, splitting after each local minimum of the rolling hash (the earlier line wins ties)."""
    modulus = 2**31 - 1
    hashes = [
        int.from_bytes(xxh64_digest(line.encode(), 42), signed=True) % modulus
        for line in lines
    ]
    rolling = [
        (previous * 1_000_003 + current) % modulus
        for previous, current in pairwise([0, *hashes])
    ]
    boundaries = [
        i + 1
        for i in range(1, len(lines) - 2)
        if rolling[i - 1] > rolling[i] <= rolling[i + 1]
    ]
    spans = pairwise([0, *boundaries, len(lines)])
    return {
        (start, end)
        for start, end in spans
        if sum(bool(split_words(line)) for line in lines[start:end]) > 1
    }


def reference_deduplicate(docs):
    """Scan the corpus in order, removing every previously seen chunk, line pair and long line."""
    first_end = {}
    for doc in sorted(docs):
        lines, removed = (doc.text or "").split("\n"), set()
        spans = reference_chunks(lines)
        spans |= {
            (first, last + 1)
            for first, last in pairwise(
                i for i, line in enumerate(lines) if split_words(line)
            )
        }
        spans |= {
            (i, i + 1) for i, line in enumerate(lines) if len(split_words(line)) > 50
        }
        for start, end in sorted(spans):
            if first_end.setdefault(tuple(lines[start:end]), (doc.doc_id, end)) <= (
                doc.doc_id,
                start,
            ):
                removed.update(range(start, end))
        yield doc.doc_id, doc.text and "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        ), len(removed)


def test_chunking_and_deduplication_match_reference(
    spark, corpus_folder, as_on_large_input
):
    rng = random.Random(6)
    repetitive_texts = [
        "\n".join(rng.choices(["a", "b", "A", "a ", ""], k=rng.randint(1, 40)))
        for _ in range(100)
    ]
    docs = make_edge_case_corpus() + [
        Doc(1000 + i, text)
        for i, text in enumerate(repetitive_texts + ["top\nbottom"] * 100)
    ]
    folder = corpus_folder(docs)
    chunks = extract_line_chunks(queries.read_documents(spark, folder))
    expected_spans = [
        (doc.doc_id, *span)
        for doc in docs
        for span in reference_chunks((doc.text or "").split("\n"))
    ]
    assert_same_rows(
        chunks.selectExpr("doc_id", "first_line", "first_line + n_lines"),
        expected_spans,
    )
    assert_same_rows(
        queries.documents_without_repeats(spark, folder), reference_deduplicate(docs)
    )


def test_chunks_are_contiguous_and_shift_resistant(documents):
    passage = make_numbered_lines("shared", 300)
    docs = documents(
        (shift, "\n".join(make_numbered_lines(f"own {shift}", shift) + passage))
        for shift in range(8)
    )
    boundaries = []
    for shift, chunks in group_by(
        sorted(extract_line_chunks(docs).collect()), lambda chunk: chunk.doc_id
    ).items():
        ends = [chunk.first_line + chunk.n_lines for chunk in chunks]
        assert [0, *ends] == [*(chunk.first_line for chunk in chunks), shift + 300]
        boundaries.append([end - shift for end in ends if end - shift > 2])
    assert (
        len(boundaries) == 8
        and all(offsets == boundaries[0] for offsets in boundaries)
        and 80 < len(boundaries[0]) < 120
    )


def test_deduplicates_passages_and_keeps_isolated_lines(documents):
    passage = make_numbered_lines("shared", 60)
    texts = [
        "\n".join(
            [
                *make_numbered_lines(f"own {i}", i + 5),
                *passage,
                *make_numbered_lines(f"own end {i}", 5),
            ]
        )
        for i in range(3)
    ]
    texts += [
        texts[0],
        "banner\nown text",
        "banner\nown words",
        "banner",
        "banner",
        *["banner\n", "\nbanner\n \n"] * 2,
    ]
    rows = sorted(remove_duplicate_chunks(documents(enumerate(texts))).collect())
    assert [row.text for row in (rows[0], *rows[3:])] == [texts[0], "", *texts[4:]]
    for row in rows[1:3]:
        assert row.removed_lines > 48 and row.text.count("own") == texts[
            row.doc_id
        ].count("own")


def test_fully_removes_duplicate_passages_of_one_to_eight_lines_in_any_context(
    documents,
):
    rng, texts, expected = random.Random(12), [], []
    for length in range(1, 9):
        for line_break in ("\n", "\n\n", "\n \n\n"):
            passage = (
                generate_text(rng, 56, per_line=-(-56 // length))
                .replace("\n", line_break)
                .split("\n")
            )
            for occurrence, (n_above, n_below) in enumerate(
                [(2, 3), (0, 4), (1, 1), (3, 2), (5, 0), (0, 0)]
            ):
                top = make_numbered_lines(f"top {len(texts)}", n_above)
                bottom = make_numbered_lines(f"bottom {len(texts)}", n_below)
                text = "\n".join(top + passage + bottom)
                expected.append(
                    (len(texts), "\n".join(top + bottom), len(passage))
                    if occurrence
                    else (len(texts), text, 0)
                )
                texts.append(text)
    result = remove_duplicate_chunks(documents(enumerate(texts)))
    assert_same_rows(result.select("doc_id", "text", "removed_lines"), expected)


def test_removes_isolated_duplicate_line_only_above_word_threshold(documents):
    short = " word" * 50 + " "
    long = "\t".join("w" * 51)
    result = remove_duplicate_chunks(
        documents(enumerate([short, short, f"{long}\nbetween\n{long}", long]))
    )
    assert_same_rows(
        result.select("doc_id", "text"),
        enumerate([short, short, f"{long}\nbetween", ""]),
    )
    strict_result = remove_duplicate_chunks(
        documents(enumerate([short, short])), lone_line_words=49
    )
    assert_same_rows(strict_result.select("doc_id", "text"), enumerate([short, ""]))


def test_removes_duplicate_half_of_large_document(documents):
    half = "\n".join(make_numbered_lines("line", 100_000))
    (row,) = remove_duplicate_chunks(documents([(1, f"{half}\n{half}")])).collect()
    assert (row.text == half, row.removed_lines) == (True, 100_000)


def test_overlapping_passages_are_not_duplicates(documents):
    result = remove_duplicate_chunks(documents(enumerate(["a\na\na", "top\na\na\na"])))
    assert_same_rows(
        result.select("doc_id", "text", "removed_lines"),
        [(0, "a\na\na", 0), (1, "top", 3)],
    )


def test_hash_collisions_do_not_cause_false_duplicates(documents):
    docs = documents(enumerate(["a\nb", "c\nd", "c\nd"]))
    colliding_chunks = extract_line_chunks(docs).withColumn("digest", lit(0))
    assert_same_rows(
        find_duplicate_chunks(docs, colliding_chunks).drop("version"), [(2, 0, 2)]
    )


def test_handles_duplicate_rows_null_ids_extra_columns_and_empty_input(documents):
    docs = documents(
        [(1, "a\nb"), (1, "a\nb"), (2, "a\nb"), (2, "a\nb"), (None, "a\nb")]
    )
    result = remove_duplicate_chunks(docs)
    assert result.columns == docs.columns
    expected = [(1, "a\nb", 0, "extra"), (2, "", 2, "extra")] * 2 + [
        (None, "a\nb", 0, "extra")
    ]
    assert_same_rows(result.select("doc_id", "text", "removed_lines", "gaps"), expected)
    assert remove_duplicate_chunks(documents([])).isEmpty()


def test_removals_do_not_affect_other_texts_with_same_id(documents):
    result = remove_duplicate_chunks(
        documents([(1, "a\nb\nc"), (2, "a\nb\nc"), (2, "short")])
    )
    assert_same_rows(
        result.select("doc_id", "text"), [(1, "a\nb\nc"), (2, ""), (2, "short")]
    )
