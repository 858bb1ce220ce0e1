"""Sample a corpus to target mixture weights using hierarchical token budgets.

The budget is allocated top-down through a hierarchy, such as domain, language and source. Each node splits
its budget among its children by weight, capped at each child's available tokens. A child's shortfall is
redistributed to its siblings first, and only their combined shortfall goes to the ancestors' other branches.
Each leaf then samples its documents in seeded, shuffled epochs until its budget is exhausted.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    expr,
    floor,
    least,
    lit,
    when,
)

from geoherald.llm.frames import (
    join_by_id,
    store,
    uniform,
    unnest_columns,
    nest_columns,
)
from geoherald.operators.skew import look_up

WORD_COUNT_EXPR = r"regexp_count(text, '[^\\x20\\x09-\\x0D]+')"


@dataclass(frozen=True)
class MixtureLevel:
    """One level of the hierarchy. ``key`` is a SQL expression over the documents whose values identify the nodes.

    Weights are relative among siblings. Unlisted and null values use ``default``; a weight of 0 excludes the node.
    """

    key: str
    weights: Mapping[str, float] = field(default_factory=dict)
    default: float = 1.0

    def weight(self, value: Column) -> Column:
        cases = (
            when(value == name, float(weight)) for name, weight in self.weights.items()
        )
        return coalesce(*cases, lit(float(self.default)))


@dataclass(frozen=True)
class MixtureConfig:
    """Settings for sampling ``total_tokens`` (default: the corpus total), with at most ``max_epochs`` epochs per leaf.

    ``tokens`` is a SQL expression for a document's token count.
    """

    levels: Sequence[MixtureLevel]
    total_tokens: int | None = None
    max_epochs: float = 1
    seed: int = 0
    tokens: str = WORD_COUNT_EXPR

    def __post_init__(self):
        weights = [
            weight
            for level in self.levels
            for weight in (level.default, *level.weights.values())
        ]
        if (
            not self.levels
            or min(*weights, self.max_epochs, self.total_tokens or 0) < 0
        ):
            raise ValueError(
                "A recipe needs a level, and no negative weights, epochs or tokens."
            )


def _count_document_tokens(docs: DataFrame, config: MixtureConfig) -> DataFrame:
    leaf = array(*(expr(level.key).cast("string") for level in config.levels))
    token_counts = docs.select(
        "doc_id", leaf.alias("leaf"), expr(config.tokens).cast("long").alias("n_tokens")
    )
    return store(token_counts.distinct()).filter("doc_id IS NOT NULL AND n_tokens > 0")


def _allocate_child_budgets(children: DataFrame) -> DataFrame:
    """Allocate by water-filling: each child gets ``min(supply, level * weight)`` at the level that exhausts ``parent_budget``.

    Assuming that only the k children with the lowest supply-to-weight ratio are saturated never
    overestimates that level and is exact for some k, so the maximum over all k is used.
    """
    sibling_window = Window.partitionBy("parent")
    supply_ratio_window = sibling_window.orderBy(col("supply") / col("weight"), "node")
    saturated_supply = F.sum("supply").over(supply_ratio_window) - col("supply")
    remaining_weight = F.sum("weight").over(
        sibling_window.orderBy(desc(col("supply") / col("weight")), desc("node"))
    )
    levels = children.withColumn(
        "level", (col("parent_budget") - saturated_supply) / remaining_weight
    )
    return levels.select(
        "node",
        least("supply", col("weight") * F.max("level").over(sibling_window)).alias(
            "budget"
        ),
    )


def _compute_budgets(token_counts: DataFrame, config: MixtureConfig) -> DataFrame:
    weights = array(
        *(level.weight(col("leaf")[depth]) for depth, level in enumerate(config.levels))
    )
    leaves = token_counts.groupBy("leaf").agg(
        count("*").alias("leaf_docs"), F.sum("n_tokens").alias("leaf_tokens")
    )
    leaves = store(leaves.withColumn("weights", weights))
    total_tokens = config.total_tokens
    if total_tokens is None:
        total_tokens = leaves.agg(F.sum("leaf_tokens")).first()[0] or 0

    included_leaves = leaves.filter("array_min(weights) > 0")
    budgets = None
    for depth in range(len(config.levels)):
        children = included_leaves.groupBy(
            F.slice("leaf", 1, depth + 1).alias("node")
        ).agg(
            F.sum(floor(col("leaf_tokens") * float(config.max_epochs))).alias("supply"),
            F.max(col("weights")[depth]).alias("weight"),
        )
        children = children.withColumn("parent", F.slice("node", 1, depth))
        if budgets is None:
            budgets = _allocate_child_budgets(
                children.withColumn("parent_budget", lit(float(total_tokens)))
            )
        else:
            budgets = _allocate_child_budgets(
                children.join(budgets.toDF("parent", "parent_budget"), "parent")
            )
    return leaves.join(budgets.toDF("leaf", "budget"), "leaf", "left").selectExpr(
        "leaf",
        "leaf_docs",
        "leaf_tokens",
        "coalesce(bigint(round(budget)), 0) AS budget",
    )


def compute_leaf_budgets(docs: DataFrame, config: MixtureConfig) -> DataFrame:
    """Return each ``leaf`` (an array of its keys) with its ``leaf_docs``, ``leaf_tokens`` and token ``budget``."""
    return _compute_budgets(_count_document_tokens(docs, config), config)


def plan_mixture(docs: DataFrame, config: MixtureConfig) -> DataFrame:
    """Return one row per sample: ``doc_id``, ``leaf``, ``epoch``, ``token_offset``, ``n_tokens`` and ``tokens_taken``.

    Each leaf is a sequence of epochs, each a new seeded shuffle of all its documents, and the mixture takes that
    sequence's first ``budget`` tokens. ``tokens_taken`` can be less than ``n_tokens`` only for the last sample. If
    all leaves are exhausted, the mixture is smaller than requested. Ties are broken by ``doc_id``, and
    the result does not depend on partitioning.

    Documents with no tokens (such as null or empty text) or no ``doc_id`` are never sampled. A document
    longer than the budget is sampled once. A null key is treated as a regular node. Duplicate rows count
    once, and empty input produces no rows. Columns not used by ``config`` are ignored, regardless of their names.
    """
    token_counts = _count_document_tokens(docs, config)
    samples = look_up(
        token_counts,
        store(_compute_budgets(token_counts, config).filter("budget > 0")),
        "leaf",
    )
    samples = samples.selectExpr(
        "*", "explode(sequence(0, int((budget - 1) DIV leaf_tokens))) AS epoch"
    )
    samples = samples.withColumn("lot", uniform(lit(config.seed), "epoch", "doc_id"))

    # Split each epoch of n documents into sqrt(n) buckets to limit window partitions to about sqrt(n) rows.
    bucket_keys = ["leaf", "epoch", "stretch"]
    samples = samples.withColumn("stretch", expr("floor(lot * sqrt(leaf_docs))"))
    bucket_totals = samples.groupBy(bucket_keys).agg(F.sum("n_tokens").alias("tokens"))
    bucket_offset = F.sum("tokens").over(
        Window.partitionBy("leaf", "epoch").orderBy("stretch")
    ) - col("tokens")
    running_total = F.sum("n_tokens").over(
        Window.partitionBy(bucket_keys).orderBy("lot", "doc_id", "n_tokens")
    )
    return (
        samples.join(
            bucket_totals.select(*bucket_keys, bucket_offset.alias("start")),
            bucket_keys,
        )
        .filter("epoch * leaf_tokens + start < budget")
        .withColumn(
            "token_offset",
            expr("epoch * leaf_tokens + start - n_tokens") + running_total,
        )
        .filter("token_offset < budget")
        .withColumn("tokens_taken", expr("least(n_tokens, budget - token_offset)"))
        .select("doc_id", "leaf", "epoch", "token_offset", "n_tokens", "tokens_taken")
    )


def mix_documents(docs: DataFrame, config: MixtureConfig) -> DataFrame:
    """Return each row of ``docs``, untruncated and with all columns, as many times as :func:`plan_mixture` samples its document."""
    sample_counts = store(plan_mixture(docs, config).groupBy("doc_id").count())
    return unnest_columns(
        join_by_id(nest_columns(docs, "doc_id"), sample_counts).selectExpr(
            "row", "explode(sequence(1, count))"
        )
    )
