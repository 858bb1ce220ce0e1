import random
import subprocess
import sys
from hashlib import sha256
from pathlib import Path

import tiktoken

from geoherald.llm import bpe, queries
from geoherald.llm.frames import broadcast_model
from tests.llm.corpora import Doc, make_edge_case_corpus
from tests.support.tables import assert_same_rows

BYTES = {bytes([byte]): byte for byte in range(256)}


def make_tiktoken_encoder(vocabulary):
    return tiktoken.Encoding(
        "test",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )


def test_token_ids_match_tiktoken_and_round_trip(spark, corpus_folder, sample_docs):
    rng = random.Random(3)
    fragments = [
        *"aeinst '0.-\n\t\r",
        "  ",
        "'ll",
        "'S",
        "é",
        "漢",
        "🙂",
        " ",
        "\x1c",
        "\x85",
        "٣",
        "Ⅷ",
        "́",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 80))) for _ in range(500)]
    texts += [
        unit * length
        for unit in (*"a 0=é", "ab")
        for length in (2, 3, 16, 17, 128, 256, 257, 3001)
    ]
    texts += [
        "".join(rng.choices("etaoinshr", k=length))
        for length in (*range(1, 300, 7), 30_000)
    ]
    texts += [doc.text for doc in sample_docs[:200]]
    docs = make_edge_case_corpus() + [
        Doc(1000 + i, text) for i, text in enumerate(texts)
    ]
    encoder = make_tiktoken_encoder(queries.read_vocabulary())

    def build_expected_row(doc):
        token_ids = encoder.encode_ordinary(doc.text or "")
        text_bytes = (doc.text or "").encode()
        return (
            doc.doc_id,
            len(token_ids),
            sha256(" ".join(map(str, token_ids)).encode()).hexdigest(),
            sha256(text_bytes).hexdigest(),
        )

    assert_same_rows(
        queries.token_digests(spark, corpus_folder(docs)), map(build_expected_row, docs)
    )


def test_encoding_with_random_merge_ranks_matches_tiktoken(documents):
    rng = random.Random(4)
    tokens = sorted(
        {bytes(rng.choices(b"abc", k=rng.randint(2, 5))) for _ in range(150)}
    )
    vocabulary = bpe.Vocabulary(
        BYTES | dict(zip(tokens, rng.sample(range(256, 900), len(tokens))))
    )
    texts = ["".join(rng.choices("abc", k=length)) for length in range(1, 400)] + [
        token.decode() for token in tokens
    ]
    encoded = bpe.encode(documents(enumerate(texts)), vocabulary).select(
        "doc_id", "token_ids"
    )
    assert_same_rows(
        encoded,
        enumerate(map(make_tiktoken_encoder(vocabulary).encode_ordinary, texts)),
    )


def test_ties_merge_leftmost_pair_and_rows_and_columns_are_preserved(documents):
    vocabulary = bpe.Vocabulary(BYTES | {b"aa": 256})
    docs = documents([(1, "aaa"), (1, "aaa"), (None, None, None, None)])
    result = bpe.decode(bpe.encode(docs, vocabulary), vocabulary)
    assert sorted(result.columns) == sorted(docs.columns)
    expected = [(1, [256, 97], b"aaa", "extra")] * 2 + [(None, [], b"", "extra")]
    assert_same_rows(
        result.select("doc_id", "token_ids", "decoded", "`odd.name`"), expected
    )
    assert_same_rows(bpe.round_trip(docs, vocabulary), result.drop("text").collect())
    assert bpe.decode(bpe.encode(documents([]), vocabulary), vocabulary).isEmpty()


def test_broadcast_vocabulary_unpickles_without_package_installed(spark):
    broadcast = broadcast_model(spark, bpe.Vocabulary(BYTES))
    script = "import pickle, sys; sys.modules['geoherald'] = None; print(len(pickle.load(sys.stdin.buffer).ranks))"
    assert (
        subprocess.check_output(
            [sys.executable, "-c", script], input=Path(broadcast._path).read_bytes()
        )
        == b"256\n"
    )


def test_unknown_ids_decode_to_null(spark):
    token_id_lists = [[104, 105], None, [104, None], [-1], [256], [301], [195]]
    df = spark.createDataFrame(
        [(token_ids,) for token_ids in token_id_lists], "token_ids array<int>"
    )
    decoded = bpe.decode(df, bpe.Vocabulary(BYTES | {b"aa": 300}))
    assert_same_rows(
        decoded, zip(token_id_lists, [b"hi", None, None, None, None, None, b"\xc3"])
    )
