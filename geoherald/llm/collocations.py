"""Find collocations: phrases whose words co-occur far more often than expected by chance.

Scores are computed entirely from the corpus's :mod:`stripes <geoherald.llm.stripes>`. Stripe entries
are the candidate phrases, stripe totals give the counts of a candidate's parts, and the largest entries
determine whether a candidate is subsumed by a longer phrase.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, pmod, row_number, xxhash64

from geoherald.llm.frames import store
from geoherald.llm.stripes import count_stripes, explode_stripes
from geoherald.operators.skew import look_up
from geoherald.session import shuffle_partitions

_SPLIT_POSITIONS_EXPR = "sequence(1, length - 1)"
_FIRST_PART = "substring_index(phrase, ' ', k)"
_REST = "substring_index(phrase, ' ', k - length)"


def _drop_subsumed(stripes: DataFrame, subsumed_percent: int) -> DataFrame:
    """Drop candidates subsumed by a longer phrase. Counts never grow with length, so one-word extensions suffice."""
    candidates = explode_stripes(stripes.filter("length > 0"))
    right_extensions = stripes.filter("length > 1").selectExpr(
        "lang", "prefix AS phrase", "array_max(map_values(next)) AS longer"
    )
    left_extensions = candidates.filter("length > 2").selectExpr(
        "lang", "substring_index(phrase, ' ', 1 - length) AS phrase", "count AS longer"
    )
    phrases = candidates.unionByName(
        right_extensions.union(left_extensions), allowMissingColumns=True
    ).groupBy("lang", "phrase")
    phrases = phrases.agg(
        *(F.max(name).alias(name) for name in ("length", "count", "longer"))
    )
    return phrases.filter(
        f"100 * coalesce(longer, 0) < {subsumed_percent} * count"
    ).drop("longer")


def score_stripes(stripes: DataFrame, subsumed_percent: int = 100) -> DataFrame:
    """Compute the result of :func:`mine_collocations` from precomputed stripes."""
    totals = store(
        stripes.groupBy("lang", col("prefix").alias("part")).agg(
            F.sum("total").alias("total")
        )
    )
    parts = f"array_distinct(flatten(transform({_SPLIT_POSITIONS_EXPR}, k -> array('', {_FIRST_PART}, {_REST}))))"
    phrase_parts = store(_drop_subsumed(stripes, subsumed_percent)).selectExpr(
        "*", f"explode({parts}) AS part"
    )
    with_totals = look_up(phrase_parts, totals, ["lang", "part"]).groupBy(
        "lang", "phrase", "length", "count"
    )
    with_totals = with_totals.agg(
        F.expr("map_from_entries(collect_list(struct(part, total))) AS totals")
    )

    def to_decimal(expr: str) -> str:
        return f"CAST({expr} AS decimal(18, 0))"

    first = f"totals[{_FIRST_PART}]"
    rest = f"totals[{_REST}]"
    words = "totals['']"
    score = f"(1000 * {to_decimal('count')} * {to_decimal(words)}) DIV ({to_decimal(first)} * {to_decimal(rest)})"
    split = f"struct({score} AS score, k AS cut, {first} AS first_count, {rest} AS rest_count, {words} AS lang_words)"
    scored = with_totals.withColumn(
        "weakest",
        F.expr(f"array_min(transform({_SPLIT_POSITIONS_EXPR}, k -> {split}))"),
    )
    return scored.select("lang", "phrase", "length", "count", "weakest.*")


def mine_collocations(
    docs: DataFrame,
    min_count: int = 100,
    max_words: int = 5,
    subsumed_percent: int = 100,
) -> DataFrame:
    """Find and score the phrases of 2 to ``max_words`` words that occur at least ``min_count`` times per ``lang``.

    Matching is case-insensitive for A-Z, and phrases never span a line break or any of ``.,;:!?``. Each row has
    the space-joined ``phrase``, its ``length`` and its ``count``, including overlaps. Splitting it after
    ``cut`` words gives parts with ``first_count`` and ``rest_count`` occurrences among ``lang_words``
    words. The ``score`` is 1000 times the ratio of the count to that expected for independent parts, computed
    exactly and rounded down. The lowest-scoring split is reported, the first on ties. A phrase
    is dropped if a longer frequent phrase contains it and has at least ``subsumed_percent`` of its count.

    Texts are never truncated, and null or empty texts contribute nothing. A null ``lang`` is treated as
    ``und``. All rows are counted, including duplicates and those without a ``doc_id``. Other columns are ignored,
    regardless of name. Empty input returns no rows.
    """
    if min(min_count, subsumed_percent) < 1 or max_words < 2:
        raise ValueError(
            "min_count and subsumed_percent must be positive, and a phrase has at least two words."
        )
    return score_stripes(count_stripes(docs, min_count, max_words), subsumed_percent)


def top_collocations(collocations: DataFrame, top_n: int) -> DataFrame:
    """Return each language's ``top_n`` rows by score, with a 1-based ``rank``. Break ties by count, then phrase bytes."""

    def select_top_n(df: DataFrame, *group_cols: str) -> DataFrame:
        rank = row_number().over(
            Window.partitionBy(*group_cols).orderBy(
                desc("score"), desc("count"), "phrase"
            )
        )
        return df.withColumn("rank", rank.cast("long")).filter(col("rank") <= top_n)

    # Rank within salted buckets first, so only each bucket's top rows reach the single task for a language.
    salt = pmod(xxhash64("phrase"), lit(shuffle_partitions(collocations.sparkSession)))
    return select_top_n(
        select_top_n(collocations.withColumn("heat", salt), "lang", "heat").drop(
            "heat"
        ),
        "lang",
    )
