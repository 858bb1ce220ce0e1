"""Distributed versions of ordered computations that a single window would run in one task."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    desc_nulls_first,
    expr,
    spark_partition_id,
)

from geoherald.functions import times
from geoherald.operators.skew import look_up
from geoherald.session import materialize

_TIME_BUCKET_SECONDS = 5


def with_row_index(df: DataFrame, order_by: list[str], index_column: str) -> DataFrame:
    """Add a global zero-based row index: range-partition, sort, then offset each partition by the preceding row count.

    ``df`` is read twice, so it should be materialized or cheap to compute.
    """
    # Break ties by input partition ID, so that many equal rows can still be split across ranges.
    sorted_df = df.withColumn("_origin", spark_partition_id()).repartitionByRange(
        *order_by, "_origin"
    )
    sorted_df = sorted_df.sortWithinPartitions(*order_by).drop("_origin")
    sorted_df = materialize(
        sorted_df.selectExpr(
            "*", "spark_partition_id() AS _part", "monotonically_increasing_id() AS _id"
        )
    )
    partition_stats = sorted_df.groupBy("_part").agg(F.min("_id"), count("*")).collect()
    offsets = [0] * (
        max((partition_id for partition_id, _, _ in partition_stats), default=0) + 1
    )
    preceding_rows = 0
    for partition_id, first_id, row_count in sorted(partition_stats):
        offsets[partition_id], preceding_rows = (
            preceding_rows - first_id,
            preceding_rows + row_count,
        )
    offset_expr = f"array({', '.join(f'{offset}L' for offset in offsets)})[_part]"
    return sorted_df.withColumn(index_column, expr(f"_id + {offset_expr}")).drop(
        "_part", "_id"
    )


def aggregate_following_events(
    df: DataFrame,
    events: DataFrame,
    key: str,
    time_column: str,
    agg_func: Callable[[str], Column],
) -> DataFrame:
    """Add each value column of ``events``, aggregated over events with the row's ``key`` at or after its timestamp.

    Both inputs have ``key`` and ``time_column``. ``agg_func`` must be able to merge its own partial results,
    like ``F.sum`` or ``F.min``. Rows are never joined to individual events. Timestamps are pre-aggregated,
    so a window partition holds either a few seconds of distinct timestamps or one summary per time bucket.
    """
    value_columns = [name for name in events.columns if name not in (key, time_column)]
    agg_exprs = [agg_func(name).alias(name) for name in value_columns]
    by_time = (
        df.select(key, time_column)
        .unionByName(events, allowMissingColumns=True)
        .groupBy(key, time_column)
        .agg(*agg_exprs)
    )
    by_time = materialize(
        by_time.withColumn(
            "_stretch", times.floor_to(time_column, _TIME_BUCKET_SECONDS)
        )
    )

    later_buckets = (
        Window.partitionBy(key)
        .orderBy(desc("_stretch"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    bucket_aggs = by_time.groupBy(key, "_stretch").agg(*agg_exprs)
    bucket_aggs = bucket_aggs.withColumns(
        {name: agg_func(name).over(later_buckets) for name in value_columns}
    )

    within_bucket = Window.partitionBy(key, "_stretch").orderBy(
        desc_nulls_first(time_column)
    )
    running_aggs = by_time.unionByName(bucket_aggs, allowMissingColumns=True)
    running_aggs = running_aggs.withColumns(
        {name: agg_func(name).over(within_bucket) for name in value_columns}
    )
    running_aggs = materialize(
        running_aggs.filter(col(time_column).isNotNull()).drop("_stretch")
    )
    return look_up(df, running_aggs, [key, time_column], "left").select(
        *df.columns, *value_columns
    )


def with_next_event(
    df: DataFrame, events: DataFrame, key: str, time_column: str, event_time: str
) -> DataFrame:
    """Forward as-of join: add the earliest ``event_time`` for the row's key at or after its ``time_column``."""
    return aggregate_following_events(
        df,
        events.select(key, col(event_time).alias(time_column), event_time),
        key,
        time_column,
        F.min,
    )
