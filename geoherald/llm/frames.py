"""DataFrame helpers shared by the corpus operators."""

import pickle
from collections.abc import Callable

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from geoherald.session import materialize

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Rows can be megabytes wide, so keep row groups small and check their size starting from the first row.
WIDE_ROW_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}


def store(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a table in the shared folder and clean up the upstream shuffle files."""
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(rows, options=WIDE_ROW_OPTIONS)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def join_by_id(
    docs: DataFrame, annotations: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join wide rows to a narrow table on ``doc_id``, using a shuffle hash join to avoid sorting or spilling text.

    The narrow table is never broadcast: it grows with the corpus, and ids compress so well that its
    file size understates its size in memory.
    """
    return docs.join(annotations.hint("shuffle_hash"), "doc_id", how)


def filter_by_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``doc_id`` is in ``ids``, with all columns unchanged."""
    return unnest_columns(
        join_by_id(
            nest_columns(docs, "doc_id"), store(ids.select("doc_id")), "left_semi"
        )
    )


def nest_columns(docs: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Nest all columns in the struct ``row`` to avoid name collisions with temporary columns."""
    return docs.select(struct("*").alias("row"), *extra_columns)


def unnest_columns(rows: DataFrame, **overrides: Column) -> DataFrame:
    """Undo :func:`nest_columns`, replacing or adding the columns in ``overrides``."""
    columns = {
        name: col("row")[name] for name in rows.schema["row"].dataType.names
    } | overrides
    return rows.select(*(column.alias(name) for name, column in columns.items()))


class _PickleByValue:
    """Wrapper that unpickles as the model. Broadcasts use plain pickle, which serializes classes by reference."""

    def __init__(self, model: object):
        self._pickled = cloudpickle.dumps(model)

    def __reduce__(self):
        return pickle.loads, (self._pickled,)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size together with its classes, since executors don't have this package."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark doesn't eliminate common subexpressions in lambdas."""
    return transform(array(value), lambda x: body(x))[0]


def uniform(*seeds: Column | str) -> Column:
    """Return a pseudorandom number in [0, 1) derived only from ``seeds``, so it is stable across task retries."""
    return shiftrightunsigned(xxhash64(*seeds), 11) / float(1 << 53)
