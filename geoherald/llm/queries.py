"""Named queries that run the corpus operators on the ``documents`` and ``embeddings`` tables in a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, expr

from geoherald.llm import bpe, language_id, language_model, neighbours
from geoherald.llm.clustering import cluster_vectors
from geoherald.llm.collocations import mine_collocations, top_collocations
from geoherald.llm.license_templates import BASE_PHRASES
from geoherald.llm.licenses import scan_licenses
from geoherald.llm.line_chunks import remove_duplicate_chunks
from geoherald.llm.mixing import MixtureLevel, MixtureConfig, plan_mixture
from geoherald.llm.near_duplicates import SimilarityConfig, find_near_duplicate_groups
from geoherald.llm.pseudonyms import pseudonymize
from geoherald.llm.quality import evaluate_quality
from geoherald.llm.token_shards import write_token_shards
from geoherald.session import new_workspace, repartition_if_small
from geoherald.sources import folders
from geoherald.sources.tables import table_path

PSEUDONYM_KEY_SETTING = "spark.geoherald.llm.pseudonym.secret"
# This key is public, so its pseudonyms offer no protection against anyone with access to this library.
DEMO_PSEUDONYM_KEY = "geoherald demonstration key"
VOCABULARY_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
EOD_TOKEN_ID = 2

# The documents have no domain column, so this config derives one from the source number.
MIXTURE = MixtureConfig(
    levels=(
        MixtureLevel(
            "CASE WHEN source RLIKE '^src1[0-4]$' THEN 'books'"
            " WHEN source RLIKE '^src1[5-9]$' THEN 'news' ELSE 'web' END",
            {"web": 0.5, "books": 0.3, "news": 0.2},
        ),
        MixtureLevel("lang", {"en": 0.55}, default=0.15),
        MixtureLevel("source"),
    ),
    max_epochs=2,
    seed=1,
)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table, repartitioning a single small file so that it uses all cores instead of one."""
    docs = spark.read.parquet(folders.literal(table_path(data_dir, "documents")))
    return (
        repartition_if_small(docs, "doc_id")
        if len(docs._jdf.inputFiles()) == 1
        else docs
    )


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(folders.literal(table_path(data_dir, "embeddings")))


def read_vocabulary(folder: str | None = None) -> bpe.Vocabulary:
    """Load the 50k byte-level BPE vocabulary from ``folder``, defaulting to ``$TOKENIZER_DIR``."""
    return bpe.Vocabulary.read(
        os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def _in_fold(n_folds: int, fold: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds == fold


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where each document mentions the MIT, Apache or GPL license, and all licenses it mentions or quotes."""
    base_names = [template.name for template in BASE_PHRASES]
    scanned = scan_licenses(read_documents(spark, data_dir))
    return scanned.withColumn(
        "base", F.filter("spans", lambda span: span.template.isin(base_names))
    ).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "array_min(base.first_word) AS first_word",
        "array_max(base.first_word) AS last_word",
        "array_join(array_sort(array_distinct(base.label)), ',') AS base_labels",
        "array_join(array_sort(array_distinct(spans.label)), ',') AS labels",
        "coalesce(array_max(spans.score), 0) AS score",
        "to_json(spans) AS spans",
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics, whether it is kept, and the language and source rules it violates."""
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return evaluate_quality(read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        *metric_cols,
        "base_failed",
        "kept",
        "array_join(broken_rules, ',') AS broken_rules"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the 20 nearest neighbours of each one whose id is divisible by 20."""
    vectors = read_embeddings(spark, data_dir)
    return neighbours.search(
        neighbours.build_index(vectors), vectors.filter("vec_id % 20 = 0"), k=20
    )


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymize the PII in each document using the key in the session's :data:`PSEUDONYM_KEY_SETTING`."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return pseudonymize(
        docs, spark.conf.get(PSEUDONYM_KEY_SETTING, DEMO_PSEUDONYM_KEY)
    ).selectExpr(
        "doc_id",
        "text",
        "bigint(size(replaced)) AS n_replaced",
        "array_join(array_sort(array_distinct(replaced)), ',') AS kinds",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a trigram model trained on 80% of the documents."""
    return language_model.score_documents(
        read_documents(spark, data_dir), ~_in_fold(5, 1)
    ).selectExpr(
        "doc_id",
        "NOT is_training AS held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "unigram_score AS base_score",
        "score",
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per document copy sampled for :data:`MIXTURE`, with its epoch and position in its leaf's stream."""
    return plan_mixture(read_documents(spark, data_dir), MIXTURE).selectExpr(
        "doc_id",
        "leaf[0] AS domain",
        "leaf[1] AS lang",
        "leaf[2] AS source",
        "* EXCEPT (doc_id, leaf)",
    )


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate group, based on four-word shingles, and whether deduplication keeps it."""
    return find_near_duplicate_groups(
        read_documents(spark, data_dir), SimilarityConfig(shingle_words=4)
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded bytes."""
    return bpe.round_trip(
        read_documents(spark, data_dir).select("doc_id", "text"), read_vocabulary()
    ).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(concat_ws(' ', CAST(token_ids AS array<string>)), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate line chunks across the corpus, keeping the first occurrence of each."""
    return remove_duplicate_chunks(
        read_documents(spark, data_dir).select("doc_id", "text")
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on the labels of 75% of the documents."""
    docs = read_documents(spark, data_dir)
    held_out = _in_fold(4, 2)
    predictions = language_id.identify_languages(
        docs, language_id.learn_languages(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def stored_token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token shards, then read back each document's start position, token count and checksum."""
    docs = read_documents(spark, data_dir)
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    shards = write_token_shards(
        docs, new_workspace(spark, "tokens"), tokenizer_file, EOD_TOKEN_ID
    )
    return shards.documents().selectExpr(
        "doc_id", "start", "n_tokens", "crc32(tokens) AS ids_crc32"
    )


def strongest_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 collocations per language.

    ``a`` is the phrase count, ``l`` and ``r`` are the counts of its left and right parts, and ``n`` is
    the language's total word count.
    """
    return top_collocations(
        mine_collocations(read_documents(spark, data_dir)), 2000
    ).selectExpr(
        "lang",
        "rank",
        "phrase",
        "count AS a",
        "first_count AS l",
        "rest_count AS r",
        "lang_words AS n",
        "score",
    )


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each embedding to one of eight clusters, with its distance, cluster and total inertia, and centroid digest."""
    clustering = cluster_vectors(
        read_embeddings(spark, data_dir), k=8, dimensions=64, seed=3
    )
    clusters = clustering.clusters.select(
        "cluster",
        col("inertia").try_cast("long").alias("cluster_inertia"),
        clustering.clusters.select(F.sum("inertia").try_cast("long"))
        .scalar()
        .alias("inertia"),
        expr(
            "sha2(array_join(CAST(centroid AS array<string>), ','), 256) AS centroid_sha256"
        ),
    )
    assignments = clustering.assignments.join(broadcast(clusters), "cluster")
    return assignments.select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
