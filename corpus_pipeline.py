"""Pipeline that turns raw documents into the token ids of a training mixture.

Each stage takes ``(spark, docs, sf_dir)``. All but the last preserve the input schema, including
extra columns of any name or type. Every stage processes texts of any length without truncation
and returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, when

from geoherald.llm import bpe
from geoherald.llm.frames import WIDE_ROW_OPTIONS, unnest_columns, nest_columns
from geoherald.llm.line_chunks import remove_duplicate_chunks
from geoherald.llm.mixing import mix_documents
from geoherald.llm.near_duplicates import drop_near_duplicates
from geoherald.llm.quality import drop_low_quality
from geoherald.llm.queries import MIXTURE, read_documents, read_vocabulary
from geoherald.session import new_workspace, scratch_space

_MIN_TEN_WORDS_PATTERN = r"^\s*+(?:\S++\s++){9}\S"


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text.

    A null ``lang`` or ``source`` forms its own group, and a signal exactly at its threshold passes.
    Duplicate rows and rows with a null ``doc_id`` are evaluated like any other row.
    """
    return drop_low_quality(docs)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate chunks, update ``n_chars`` of shortened documents, and drop those reduced to a fragment.

    A chunk is two or more non-blank lines, or one line of over 50 words, regardless of the surrounding text.
    The first occurrence in the lowest ``doc_id`` is kept. Rows with null or empty text or a null
    ``doc_id`` pass through unchanged, and duplicate rows are not deduplicated against each other.

    A fragment has under ten words, or under a third of the original characters. Fragments are left when
    a near-duplicate loses its unedited lines, and the next stage could no longer detect them as duplicates.
    """
    nested_df = nest_columns(
        docs, "doc_id", "text", length("text").alias("full_length")
    )
    nested_df = nested_df.withColumn("row", col("row").withField("text", lit("")))
    updates = {"text": col("text")}
    is_unchanged = col("removed_lines") == 0
    if "n_chars" in docs.columns:
        updates["n_chars"] = when(is_unchanged, col("row.n_chars")).otherwise(
            length("text")
        )
    is_fragment = (length("text") < col("full_length") / 3) | ~col("text").rlike(
        _MIN_TEN_WORDS_PATTERN
    )
    return unnest_columns(
        remove_duplicate_chunks(nested_df).filter(is_unchanged | ~is_fragment),
        **updates,
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ``doc_id`` of each near-duplicate cluster, linked by at least 80% five-word shingle overlap.

    Null and empty texts never match and are kept. Duplicate rows are collapsed, and rows with a null ``doc_id`` are dropped.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to match the target weights. A document sampled in two epochs appears twice.

    Rows with null or empty text or a null ``doc_id`` are never sampled, and a null ``lang`` or ``source`` gets the
    default weight. Ties within an epoch are broken by ``doc_id``. Duplicate rows count once and are sampled together.
    """
    return mix_documents(docs, MIXTURE)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``token_ids``, token count, and whether the tokens decode back to the original text.

    A null or empty text has no tokens, and among pairs of equal rank the leftmost merges first. Duplicate
    rows are preserved. Of the other columns only ``doc_id``, ``lang`` and ``source`` are kept, even when null.
    """
    texts = docs.selectExpr(
        "doc_id",
        "lang",
        "source",
        "text",
        "sha2(coalesce(text, ''), 256) AS text_sha256",
    )
    return bpe.round_trip(texts, read_vocabulary()).selectExpr(
        "doc_id",
        "lang",
        "source",
        "token_ids",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(decoded, 256) = text_sha256 AS round_trips",
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("source_mixing", mix_sources),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result in the shared workspace.

    A stage's temporary tables are deleted as soon as its result is written.
    """
    docs = read_documents(spark, sf_dir)
    workspace = new_workspace(spark, "corpus")
    for name, stage in STAGES:
        with scratch_space(spark):
            stage(spark, docs, sf_dir).write.options(**WIDE_ROW_OPTIONS).parquet(
                f"{workspace}/{name}"
            )
        docs = spark.read.parquet(f"{workspace}/{name}")
    return docs
