import os
import random
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from tokenizers import Tokenizer

from geoherald.llm import queries, token_shards, wavelet, word_cache
from geoherald.llm.token_shards import TokenShards, write_token_shards
from geoherald.llm.wavelet import BLOCK_BITS, CorruptShardError, Shard
from geoherald.llm.word_cache import CachingEncoder
from tests.llm.corpora import EDGE_CASE_TEXTS, Doc, make_edge_case_corpus, generate_text
from tests.support.tables import assert_same_rows

TOKENIZER_DIR = Path(os.environ["TOKENIZER_DIR"])
TOKENIZER_PATH = str(TOKENIZER_DIR / queries.TOKENIZER_FILE)
END = queries.EOD_TOKEN_ID


def reference_encoder(tokenizer_path=TOKENIZER_PATH):
    tokenizer = Tokenizer.from_file(str(tokenizer_path))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def encode_texts(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [part.tolist() for part in np.split(ids, offsets[1:-1])]


def tokenize_corpus(docs):
    """Return (position, token_id, doc_id, offset within the document) for every token in the corpus."""
    encode = reference_encoder()
    sorted_docs = sorted(
        (doc for doc in docs if doc.doc_id is not None), key=lambda doc: doc.doc_id
    )
    tokens = [
        (token, doc.doc_id, offset)
        for doc in sorted_docs
        for offset, token in enumerate([*encode(doc.text), END])
    ]
    return [(position, *token) for position, token in enumerate(tokens)]


def digests(docs):
    tokens = tokenize_corpus(docs)
    starts = [position for position, _, _, offset in tokens if offset == 0]
    for start, end in zip(starts, [*starts[1:], len(tokens)]):
        ids = np.array([token[1] for token in tokens[start:end]], "<u4")
        yield tokens[start][2], start, end - start, zlib.crc32(ids.tobytes())


def shard_bytes(tokens):
    sink = pa.BufferOutputStream()
    wavelet.write_shard(sink, np.array([7]), np.array([len(tokens)]), tokens)
    return sink.getvalue().to_pybytes()


@pytest.fixture(scope="module")
def encoders():
    return CachingEncoder(Path(TOKENIZER_PATH).read_text("utf-8")), reference_encoder()


@pytest.mark.parametrize(
    "length", [1, 63, 64, BLOCK_BITS - 1, BLOCK_BITS, 3 * BLOCK_BITS + 5]
)
@pytest.mark.parametrize("symbols", [1, 2, 256, 257, 200_000])
def test_access_rank_and_select_match_reference_array(length, symbols):
    rng = np.random.default_rng(length)
    tokens = 3 * rng.integers(symbols, size=length)
    shard = Shard(pa.BufferReader(shard_bytes(tokens)))
    positions = np.append(rng.integers(length, size=99), length - 1)
    assert np.array_equal(shard.tokens(), tokens) and np.array_equal(
        shard.access(positions), tokens[positions]
    )

    query_ids = np.append(tokens[positions[:5]], 1)
    for start, end in [
        (0, length),
        (-5, 2 * length),
        (length // 3, length // 2),
        (length, 0),
    ]:
        hits = [
            pos
            for pos in np.flatnonzero(np.isin(tokens, query_ids))
            if start <= pos < end
        ]
        assert dict(zip(*shard.count(query_ids, start, end))) == Counter(tokens[hits])
        assert sorted(zip(*shard.locate(query_ids, start, end))) == sorted(
            zip(tokens[hits], hits)
        )


def test_shard_size_is_near_entropy_and_lookup_avoids_full_scan():
    class ByteCountingReader(pa.BufferReader):
        fetched = 0

        def read_at(self, size, offset):
            ByteCountingReader.fetched += size
            return super().read_at(size, offset)

    tokens = np.random.default_rng(0).zipf(1.3, 2_000_000) % 50_000
    probabilities = np.unique(tokens, return_counts=True)[1] / len(tokens)
    serialized = shard_bytes(tokens)
    assert (
        8 * len(serialized) / len(tokens)
        < 1.2 * -(probabilities * np.log2(probabilities)).sum()
    )
    assert (
        Shard(ByteCountingReader(serialized)).access(np.array([1_234_567]))
        == tokens[1_234_567]
    )
    assert ByteCountingReader.fetched < len(serialized) / 8


def test_rejects_corrupt_or_non_shard_files():
    data = shard_bytes(np.arange(1000))
    # Simulate corruption with overwritten bytes, truncation and an empty file.
    for corrupted in (
        data[:9] + b"\xff" + data[10:],
        data[:-60] + bytes(8) + data[-52:],
        data[:-1],
        b"",
    ):
        with pytest.raises(CorruptShardError):
            Shard(pa.BufferReader(corrupted)).tokens()


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.none() | st.text(" \n\t'.,-sdtA1é€\x85\xa0  　\x1c漢🙂") | st.text(),
        min_size=1,
    )
)
def test_caching_encoder_matches_reference_encoder(encoders, texts):
    caching_encoder, reference_encode = encoders
    assert encode_texts(caching_encoder, texts) == list(map(reference_encode, texts))


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "word_bpe_49k.json"])
def test_each_tokenizer_matches_reference_on_cache_overflow(name, monkeypatch):
    monkeypatch.setattr(word_cache, "_CACHE_BYTES", 2000)
    caching_encoder = CachingEncoder((TOKENIZER_DIR / name).read_text("utf-8"))
    reference_encode = reference_encoder(TOKENIZER_DIR / name)
    for texts in [
        EDGE_CASE_TEXTS,
        *([generate_text(random.Random(seed), 40, "de")] for seed in range(6)),
    ]:
        assert encode_texts(caching_encoder, texts) == list(
            map(reference_encode, texts)
        )


def test_sample_digests_match_reference_encoder(spark, sample_folder, sample_docs):
    result_df = queries.stored_token_digests(spark, sample_folder)
    assert result_df.dtypes == [
        (name, "bigint") for name in ("doc_id", "start", "n_tokens", "ids_crc32")
    ]
    assert_same_rows(result_df, digests(sample_docs))


def test_digests_handle_edge_cases_duplicates_and_empty_input(
    spark, corpus_folder, as_on_large_input
):
    docs = make_edge_case_corpus()
    docs += [docs[3]] * 30 + [Doc(None, "nameless")]
    assert_same_rows(
        queries.stored_token_digests(spark, corpus_folder(docs)), digests(docs)
    )
    assert queries.stored_token_digests(spark, corpus_folder([])).isEmpty()


def test_lookup_count_and_search_across_shards(
    spark, documents, tmp_path, as_on_large_input
):
    docs = make_edge_case_corpus(1)
    output_dir = str(tmp_path / "tokens [1]")
    write_token_shards(
        documents(docs), output_dir, TOKENIZER_PATH, END, tokens_per_shard=1000
    )
    shards = TokenShards(spark, output_dir)
    tokens = tokenize_corpus(docs)
    manifest = shards.manifest().orderBy("start").collect()
    assert len(manifest) > 8 and all(
        Path(output_dir, row.file).stat().st_size == row.n_bytes for row in manifest
    )
    assert all(
        row.last_doc_id < next_row.first_doc_id
        for row, next_row in zip(manifest, manifest[1:])
    )

    positions = {
        0,
        len(tokens) - 1,
        manifest[1].start,
        *random.Random(0).sample(range(len(tokens)), 300),
    }
    positions_df = spark.createDataFrame(
        zip([*positions, 0, None, -1, len(tokens)]), "position long"
    )
    assert_same_rows(
        shards.tokens_at(positions_df), [tokens[position] for position in positions]
    )
    query_ids = [END, tokens[5][1], tokens[5000][1], 49_999]
    for bounds in [(0, len(tokens)), (1500, 40_000)]:
        hits = [token for token in tokens[slice(*bounds)] if token[1] in query_ids]
        assert_same_rows(shards.occurrences(query_ids, *bounds), hits)
        assert_same_rows(
            shards.count(query_ids, *bounds), Counter(hit[1] for hit in hits).items()
        )
    with pytest.raises(FileExistsError):
        write_token_shards(documents(docs), output_dir, TOKENIZER_PATH, END)


def test_ignores_shards_from_failed_task_attempts(spark, corpus_folder, monkeypatch):
    original_write = token_shards._write_shards

    def write_then_fail_first_attempt(shards, folder):
        yield from original_write(shards, folder)
        if TaskContext.get().attemptNumber() == 0:
            raise InterruptedError("stopped for the test")

    monkeypatch.setattr(token_shards, "_write_shards", write_then_fail_first_attempt)
    docs = make_edge_case_corpus()[:20]
    assert_same_rows(
        queries.stored_token_digests(spark, corpus_folder(docs)), digests(docs)
    )


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.lists(st.integers(0, 2), min_size=1), min_size=1),
    st.lists(st.integers(0, 3), min_size=1, max_size=4),
)
def test_phrase_search_finds_all_matches_within_document_boundaries(docs, phrase):
    sink = pa.BufferOutputStream()
    lengths = np.array(list(map(len, docs)))
    wavelet.write_shard(sink, np.arange(len(docs)), lengths, np.concatenate(docs))
    windows = [
        doc[offset : offset + len(phrase)] for doc in docs for offset in range(len(doc))
    ]
    hits = Shard(pa.BufferReader(sink.getvalue())).find(np.array(phrase))
    assert sorted(hits) == [
        position for position, window in enumerate(windows) if window == phrase
    ]


def test_phrases_and_training_sequences_span_all_shards(documents, tmp_path):
    texts = [
        generate_text(random.Random(seed), 40, "en") for seed in (0, 1, 2, 3, 0)
    ] + [None, "", "ha" + " ha" * 150]
    docs = [Doc(doc_id, text) for doc_id, text in enumerate(texts)]
    shards = write_token_shards(
        documents(docs),
        str(tmp_path / "tokens"),
        TOKENIZER_PATH,
        END,
        tokens_per_shard=50,
    )
    tokens = tokenize_corpus(docs)
    ids = [token[1] for token in tokens]
    for phrase in (ids[3:9], ids[-4:-1]):
        hits = [
            (pos, doc_id, offset)
            for pos, _, doc_id, offset in tokens
            if ids[pos : pos + len(phrase)] == phrase
        ]
        assert len(hits) > 1
        assert_same_rows(shards.find(phrase), hits)
    for length in (1, 16, len(ids) - 1):
        sequences = [
            np.array(ids[start : start + length], "<u4")
            for start in range(0, len(ids), length)
        ]
        expected = [
            (index, len(sequence), sequence.tobytes())
            for index, sequence in enumerate(sequences)
        ]
        assert sorted(shards.sequences(length).collect()) == expected


def test_empty_corpus_has_no_phrases_or_sequences(documents, tmp_path):
    shards = write_token_shards(
        documents([]), str(tmp_path / "tokens"), TOKENIZER_PATH, END
    )
    assert shards.find([END]).isEmpty() and shards.sequences(8).isEmpty()
    with pytest.raises(ValueError, match="at least one token"):
        shards.find([])
    with pytest.raises(ValueError, match="positive"):
        shards.sequences(0)
