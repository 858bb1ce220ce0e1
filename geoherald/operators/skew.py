"""Equi-joins that handle skewed join keys.

Spark's adaptive skew handling doesn't apply when one side comes directly from an aggregation, or
when both sides are skewed, so hot keys are detected from a sample and salted. Sampling only
affects load balancing, never the join result.
"""

from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    lit,
    pmod,
    spark_partition_id,
    when,
    xxhash64,
)

from geoherald.session import estimated_bytes, materialize, shuffle_partitions

_SAMPLES_PER_SALT = 200
_MAX_HOT_KEYS = 100_000
_SALTS_PER_PARTITION = 4


@dataclass(frozen=True)
class JoinLimits:
    """Size limits of the joins. Each is read from the session setting ``spark.geoherald.join.<name>``."""

    # Maximum measured size that a spatial join broadcasts, after replication across grid cells.
    broadcast_bytes: int = 128 << 20
    # Salting threshold: rows per key or grid cell on one side of the join.
    rows_per_salt: int = 20_000
    # Geometries up to this size are inlined in each candidate pair; larger ones are looked up.
    inline_bytes: int = 1024
    # Target input size per cogroup when large geometries exceed the broadcast limit.
    group_bytes: int = 16 << 20

    @classmethod
    def of(cls, spark: SparkSession) -> "JoinLimits":
        return cls(
            *(
                int(spark.conf.get(f"spark.geoherald.join.{f.name}", str(f.default)))
                for f in fields(cls)
            )
        )


def look_up(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: str | list[str],
    how: str = "inner",
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows``, which may be skewed, to a lookup table with few rows per key.

    A lookup table within the session's broadcast threshold needs no shuffle, so salting is skipped.
    Pass ``skewed_like`` to sample it instead of ``rows`` when ``rows`` is expensive to compute twice.
    """
    keys = [keys] if isinstance(keys, str) else keys
    if is_broadcastable(lookup_df):
        return rows.join(lookup_df, keys, how)
    sample = _sample_keys(skewed_like or rows, keys)
    return salted_join(
        rows, lookup_df, keys, find_hot_keys(keys, sample, sample.filter("false")), how
    )


def join_many_to_many(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Inner join like :func:`look_up`, but handle hot keys on either or both sides."""
    if is_broadcastable(right):
        return left.join(right, key)
    samples = (_sample_keys(side, [key]) for side in (left, right))
    return salted_join(left, right, [key], find_hot_keys([key], *samples))


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the session's broadcast threshold."""
    return estimated_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def _sample_keys(rows: DataFrame, keys: list[str]) -> DataFrame:
    return rows.select(keys).sample(get_sample_fraction(rows.sparkSession), seed=0)


def get_sample_fraction(spark: SparkSession) -> float:
    """Return the sampling fraction that :func:`find_hot_keys` assumes for its inputs."""
    return min(1.0, _SAMPLES_PER_SALT / JoinLimits.of(spark).rows_per_salt)


def find_hot_keys(
    keys: list[str], left_sample: DataFrame, right_sample: DataFrame
) -> DataFrame:
    """Return the hashes of the hottest keys, with the number of salts that each side needs.

    The result is capped so that it can be broadcast. Other keys are still joined, without salting.
    """
    spark = left_sample.sparkSession
    samples_per_salt = get_sample_fraction(spark) * JoinLimits.of(spark).rows_per_salt
    max_salts = _SALTS_PER_PARTITION * shuffle_partitions(spark)
    left, right = (
        sample.select(xxhash64(*keys).alias("_key"), lit(side).alias("side"))
        for side, sample in (("left", left_sample), ("right", right_sample))
    )
    salt_counts = (
        expr(
            f"int(least(count_if(side = '{side}') / {samples_per_salt} + 1, {max_salts})) AS _{side}_salts"
        )
        for side in ("left", "right")
    )
    salt_combinations = expr("bigint(_left_salts) * _right_salts")
    hot_keys = (
        left.union(right)
        .groupBy("_key")
        .agg(*salt_counts)
        .filter(salt_combinations > 1)
    )
    return materialize(hot_keys.orderBy(salt_combinations.desc()).limit(_MAX_HOT_KEYS))


def _hashable_columns(rows: DataFrame) -> list[str]:
    """Return the columns that contain no map or variant, since Spark cannot hash those types."""
    return [
        name
        for name, dtype in rows.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    busy: DataFrame,
    how: str = "inner",
    strategy: str | None = None,
) -> DataFrame:
    """Join with salting to spread the hot keys in ``busy`` (from :func:`find_hot_keys`) across tasks.

    Each row is assigned one salt for its own side and replicated across all salts of the other side.
    """

    def add_salts(rows: DataFrame, side: str, other_side: str) -> DataFrame:
        # The partition ID spreads identical rows across salts and, unlike a random salt, is stable on retry.
        row_hash = xxhash64(spark_partition_id(), *_hashable_columns(rows))
        salt = when(
            col(f"_{side}_salts") > 1, pmod(row_hash, col(f"_{side}_salts")).cast("int")
        ).otherwise(0)
        return (
            rows.join(broadcast(busy), xxhash64(*keys) == col("_key"), "left")
            .withColumn(f"_{side}_salt", salt)
            .selectExpr(
                "*",
                f"explode(sequence(0, coalesce(_{other_side}_salts, 1) - 1)) AS _{other_side}_salt",
            )
            .drop(*busy.columns)
        )

    left = add_salts(left, "left", "right")
    right = add_salts(right, "right", "left")
    salt_columns = ["_left_salt", "_right_salt"]
    return left.join(
        right.hint(strategy) if strategy else right, keys + salt_columns, how
    ).drop(*salt_columns)
