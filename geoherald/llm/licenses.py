"""Find license names and notices by diagonal voting, using only built-in Spark functions.

When word ``i`` of a document starts the same n-gram as word ``j`` of a template, the match counts as a
vote for the diagonal ``i - j``. A verbatim copy puts all its votes on one diagonal, and each inserted or
deleted word shifts the remaining votes to an adjacent one.
"""

import re
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_max,
    broadcast,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    get,
    greatest,
    inline,
    lag,
    least,
    lit,
    regexp_extract_all,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from geoherald.llm.frames import let, store
from geoherald.llm.license_templates import TEMPLATES, Template
from geoherald.operators.skew import look_up
from geoherald.sources.folders import single_row_df

# Matches runs of digits, a-z and non-ASCII characters. Expects lowercased text.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_MAX_BROADCAST_WORDS = 500_000


def _words(text_col: str) -> Column:
    lowercased = translate(
        coalesce(text_col, lit("")), ascii_uppercase, ascii_lowercase
    )
    return regexp_extract_all(lowercased, lit(WORD_PATTERN), 0)


def _hash_ngram(widths: Sequence[int]) -> Column:
    """Hash the ``width`` elements of ``words`` starting at index ``place``."""
    words = [get("words", col("place") + offset) for offset in range(max(widths))]
    return coalesce(
        *(
            when(col("width") == width, xxhash64("width", *words[:width]))
            for width in widths
        )
    )


def _build_template_ngrams(
    spark: SparkSession, templates: Sequence[Template], widths: Sequence[int]
) -> DataFrame:
    rows = [
        struct(*(lit(value).alias(name) for name, value in vars(template).items()))
        for template in templates
    ]
    return (
        single_row_df(spark)
        .select(inline(array(*rows)))
        .withColumn("words", _words("text"))
        .selectExpr("*", f"least(size(words), {max(widths)}) AS width")
        .selectExpr("*", "explode(sequence(0, size(words) - width)) AS place")
        .select(
            _hash_ngram(widths).alias("gram"),
            expr("slice(words, place + 1, width) AS gram_words"),
            expr("place AS template_place"),
            expr(
                "struct(name, label, min_score, width, size(words) AS length) AS template"
            ),
        )
    )


def _build_document_ngrams(docs: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Return one row per position and width, holding only the n-gram's words to avoid copying long texts per row.

    A sentinel position after the last word matches nothing and carries the word count, avoiding a second scan.
    """
    return (
        docs.select("doc_id", _words("text").alias("words"))
        .selectExpr("*", "explode(sequence(0, size(words))) AS place")
        .withColumn("width", explode(lit(list(widths))))
        .select(
            "doc_id",
            "place",
            _hash_ngram(widths).alias("gram"),
            expr("bigint(size(words)) AS n_words"),
            expr("slice(words, place + 1, width) AS own_words"),
        )
    )


def _group_votes_by_diagonal(matches: DataFrame) -> DataFrame:
    """Group votes by document, template and diagonal. Every document also gets a row with a null template."""
    votes = matches.filter("place = n_words OR gram_words IS NOT NULL").filter(
        "coalesce(gram_words = own_words, true)"
    )
    return votes.groupBy(
        "doc_id", "n_words", "template", expr("place - template_place AS diagonal")
    ).agg(expr("collect_set(struct(place, template_place)) AS votes"))


def _merge_nearby_diagonals(diagonals: DataFrame) -> DataFrame:
    """Merge diagonals into a band when their gap is at most the number of unmatched words the template allows."""
    window = Window.partitionBy("doc_id", "n_words", "template").orderBy("diagonal")
    gap = col("diagonal") - lag("diagonal").over(window)
    return (
        diagonals.withColumn(
            "is_apart", gap > expr("template.length * (1 - template.min_score)")
        )
        .withColumn("band", count_if("is_apart").over(window))
        .groupBy("doc_id", "n_words", "template", "band")
        .agg(expr("array_sort(flatten(collect_list(votes))) AS votes"))
    )


def _find_best_chain(votes: Column, template: Column) -> Column:
    """Return ``score``, ``first_word`` and ``end_word`` of the best chain of votes.

    Positions in a chain increase in both the text and the template. For each vote, keep the chain ending
    there that matches the most words, breaking ties by latest start so that a nearby spurious vote can't
    degrade an alignment. Chains too far back to be extended are pruned.
    """
    empty_chains = array().cast(
        "array<struct<matched:int,first:int,place:int,template_place:int>>"
    )
    null_span = lit(None).cast("struct<score:double,first_word:bigint,end_word:bigint>")

    def build_state(chains: Column, best: Column) -> Column:
        return struct(chains.alias("chains"), best.alias("best"))

    def merge_vote(acc: Column, vote: Column) -> Column:
        def build_chain(num_matched: Column, start: Column) -> Column:
            end_positions = (
                vote[name].alias(name) for name in ("place", "template_place")
            )
            return struct(
                num_matched.alias("matched"), start.alias("first"), *end_positions
            )

        def extend_chain(prev: Column) -> Column:
            num_added = least(
                template.width,
                vote.place - prev.place,
                vote.template_place - prev.template_place,
            )
            return when(
                num_added > 0, build_chain(prev.matched + num_added, prev.first)
            )

        def update_state(chain: Column) -> Column:
            start = chain.first.cast("long")
            end = (vote.place + template.width).cast("long")
            score = chain.matched / greatest(template.length, end - start)
            span = struct(
                score.alias("score"), start.alias("first_word"), end.alias("end_word")
            )
            active = F.filter(
                acc.chains,
                lambda x: (vote.place - x.place) * template.min_score
                <= template.length,
            )
            return build_state(array_append(active, chain), greatest(acc.best, span))

        longest = greatest(
            build_chain(template.width, vote.place),
            array_max(transform(acc.chains, extend_chain)),
        )
        return let(longest, update_state)

    return aggregate(votes, build_state(empty_chains, null_span), merge_vote).best


def _verify_spans(bands: DataFrame) -> DataFrame:
    """Align each band with enough votes to reach ``min_score``, and return its span, or null if it scores too low."""
    upper_bound = expr(
        "size(array_distinct(votes.template_place)) * template.width / template.length"
    )
    best = when(
        upper_bound >= col("template.min_score"),
        _find_best_chain(col("votes"), col("template")),
    )
    return bands.withColumn("best", best).selectExpr(
        "doc_id",
        "n_words",
        "if(best.score >= template.min_score,"
        " struct(best.first_word, best.end_word, template.name AS template, template.label, best.score), NULL) AS span",
    )


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES, gram_words: int = 3
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and the sorted ``spans`` where the text matches a license template.

    A span has ``first_word`` (zero-based), ``end_word`` (exclusive), ``template``, ``label`` and ``score``:
    the number of words matched in order, divided by the larger of the template and span lengths.
    Matching ignores ASCII case and ASCII punctuation. A template shorter than ``gram_words`` is one n-gram.
    Texts are scanned once regardless of length, and only votes are shuffled. If the templates are too
    large to broadcast, a shuffle join is used instead, with salting for frequent n-grams.

    A null or empty text has no words or spans. Overlapping spans from different templates are all kept,
    even when their scores tie. Duplicate rows are deduplicated, rows with a null ``doc_id`` are dropped,
    and empty input gives empty output. Other columns are ignored regardless of their names.
    """
    lengths = [
        len(re.findall(WORD_PATTERN, template.text.lower())) for template in templates
    ]
    if not lengths or min(*lengths, gram_words) < 1:
        raise ValueError(
            "Give at least one template, each with a word, and a positive gram_words."
        )
    widths = sorted({min(length, gram_words) for length in lengths})
    template_ngrams = _build_template_ngrams(docs.sparkSession, templates, widths)
    doc_ngrams = _build_document_ngrams(docs.filter("doc_id IS NOT NULL"), widths)
    if sum(lengths) <= _MAX_BROADCAST_WORDS:
        matches = doc_ngrams.join(broadcast(template_ngrams), "gram", "left")
    else:
        matches = look_up(doc_ngrams, store(template_ngrams), "gram", "left")
    spans = _verify_spans(
        _merge_nearby_diagonals(_group_votes_by_diagonal(matches).repartition("doc_id"))
    )
    return spans.groupBy("doc_id", "n_words").agg(
        expr("array_sort(collect_list(span)) AS spans")
    )
