"""Small corpora with odd rows. All texts are made up for the tests."""

import random
import re
from collections import namedtuple
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa

Doc = namedtuple("Doc", "doc_id text lang source", defaults=("en", "src0"))
SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

# Column names that collide with those the operators create, plus one that needs quoting.
CONFLICTING_COLUMNS = """row rest group count words place width score kept digest leaf epoch lot gaps lines block training
    replaced removed_lines token_ids decoded n_words n_tokens cell shard odd.name""".split()

SYLLABLES = {
    "en": "th he in er an re on at en nd ing ly".split(),
    "de": "sch ein ung keit ge be ü ä ß ich tz au".split(),
    "fr": "eau é è ou oi ment que ç aux elle ier ai".split(),
    "ru": "ст но то на ен ов ни ра во ко".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n\n",
    "one",
    "Two WORDS",
    "12 345 #$% <|endoftext|>",
    "no break em\x85next\x1cfile \x00 nul line",
    "İstanbul Kelvin ÉCOLE école 🙂🙂 漢字かな é",
    "again and again and " * 40,
    "same line\nsame line\n \n \nsame line\r\nsame line",
    "x" * 5000,
]


def generate_text(rng, num_words, lang="en", per_line=12):
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(words[start : start + per_line]) + "."
        for start in range(0, num_words, per_line)
    )


def make_edge_case_corpus(seed=0):
    """Build a corpus with regular documents, edge-case texts, a very long text, duplicates and null metadata."""
    rng = random.Random(seed)
    texts = [generate_text(rng, rng.randint(20, 200)) for _ in range(40)]
    texts += [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 60_000),
        texts[0],
        texts[0].upper(),
        None,
        "",
    ]
    languages = ["en", "en", None]
    sources = ["src0", None]
    return [
        Doc(3 * i - 7, text, rng.choice(languages), rng.choice(sources))
        for i, text in enumerate(texts)
    ]


def as_arrow(docs):
    """Convert documents to an Arrow table with an extra column for each name in ``CONFLICTING_COLUMNS``."""
    table = pa.Table.from_pylist([Doc(*doc)._asdict() for doc in docs], SCHEMA)
    for name in CONFLICTING_COLUMNS:
        table = table.append_column(name, pa.array(["extra"] * len(table), pa.string()))
    return table


def lower(text):
    return (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")
