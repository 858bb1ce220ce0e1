"""Run a handler on each micro-batch of a stream, with batch keys that are stable across restarts."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, expr, lit
from pyspark.sql.streaming import StreamingQuery

from geoherald.deployment import Deployment
from geoherald.jobs.steps import MAX_CONCURRENT_STEPS
from geoherald.operators.deliveries import MAX_ATTEMPTS
from geoherald.operators.matching import Subscriptions
from geoherald.operators.ordered import with_row_index
from geoherald.session import materialize, scratch_space

BatchHandler = Callable[[DataFrame, str], None]
TableReader = Callable[[], DataFrame]
SubscriptionReader = Callable[[], Subscriptions]


@dataclass(frozen=True)
class Pace:
    """Batching, trigger and retry settings for a streaming query.

    Attributes:
        max_messages: Maximum number of messages per batch.
        seconds: Maximum time to wait before closing a batch.
        until_idle: Stop the stream once all available data has been processed.
        max_attempts: Number of times a file may crash matching in isolation before it is marked as failed.
        settle_seconds: How long a file in a watched folder must remain unchanged before it is ingested.
        batches_at_once: Number of file batches a watched folder emits per micro-batch. A micro-batch with
            at most this many batches is matched in one shared join.
        parts_at_once: Maximum number of parts of those batches to retry concurrently after a crash.
    """

    max_messages: int = 100
    seconds: float = 5
    until_idle: bool = False
    max_attempts: int = MAX_ATTEMPTS
    settle_seconds: float = 0
    batches_at_once: int = 1
    parts_at_once: int = MAX_CONCURRENT_STEPS

    def __post_init__(self):
        if min(self.max_messages, self.max_attempts) < 1:
            raise ValueError("max_messages and max_attempts must be positive.")
        if self.settle_seconds < 0:
            raise ValueError("settle_seconds can't be negative.")
        if self.batches_at_once < 1:
            raise ValueError("batches_at_once must be positive.")
        if self.parts_at_once < 1:
            raise ValueError("parts_at_once must be positive.")


RUN_UNTIL_IDLE = Pace(until_idle=True)


def with_batch_keys(
    df: DataFrame, row_count: int, order_by: list[str], key_prefix: str, config: Pace
) -> DataFrame:
    """Add a ``batch_key`` column that splits a materialized micro-batch into batches. ``order_by`` must be unique per row."""
    if row_count <= config.max_messages:
        return df.withColumn("batch_key", lit(f"{key_prefix}-0"))
    batch_key = concat(lit(f"{key_prefix}-"), expr(f"place DIV {config.max_messages}"))
    return (
        with_row_index(df, order_by, "place")
        .withColumn("batch_key", batch_key)
        .drop("place")
    )


def start(
    stream: DataFrame,
    deployment: Deployment,
    query_name: str,
    handler: BatchHandler,
    config: Pace,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``handler(batch_df, batch_key)`` on each micro-batch.

    The checkpoint is stored in the deployment's ``checkpoints/<query_name>``. A batch replayed after a
    restart has the same rows and key, so a handler that publishes under that key gets exactly-once writes.
    """
    spark = stream.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        # Materialize the batch so its stateful operators run only once, however often the handler reads it.
        with scratch_space(spark):
            handler(
                materialize(batch_df, reader=spark),
                f"{query_name}-{query_id[:8]}-{batch_id:08d}",
            )

    interval = f"{int(config.seconds * 1000)} milliseconds"
    trigger = (
        {"availableNow": True} if config.until_idle else {"processingTime": interval}
    )
    return (
        stream.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", deployment.path("checkpoints", query_name))
        .trigger(**trigger)
        .start()
    )
