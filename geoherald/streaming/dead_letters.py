"""Count delivery attempts per message in a stream, and dead-letter messages that reach the limit."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import StreamingQuery

from geoherald.deployment import Deployment
from geoherald.operators.deliveries import MAX_ATTEMPTS
from geoherald.operators.traffic import exhausted_messages
from geoherald.sources.logs import MergedTable
from geoherald.streaming.runner import Pace, start

_DEAD_LETTER_SCHEMA = {"message_id": "string", "deliveries": "bigint", "body": "string"}
_DELIVERY_SCHEMA = {"message_id": "string", "received_at": "timestamp_ntz"}


class DeadLetters:
    """Dead-letter table with one row per message that has reached ``max_attempts`` deliveries, updated as more arrive.

    State is bounded however often a message is delivered: a count and one body, and only its
    earliest ``max_attempts`` delivery timestamps are stored.
    """

    def __init__(
        self,
        spark: SparkSession,
        deployment: Deployment,
        max_attempts: int = MAX_ATTEMPTS,
    ):
        self._deployment = deployment
        self._max_attempts = max_attempts
        self._table = MergedTable(
            spark,
            deployment.path("dead_letters", "messages"),
            _DEAD_LETTER_SCHEMA,
            self._newest,
        )
        self._times = MergedTable(
            spark, deployment.path("delivery_times"), _DELIVERY_SCHEMA, self._earliest
        )

    @staticmethod
    def _newest(df: DataFrame) -> DataFrame:
        latest_df = df.groupBy("message_id").agg(
            expr("max(struct(deliveries, body)) AS newest")
        )
        return latest_df.select("message_id", "newest.*")

    def _earliest(self, deliveries: DataFrame) -> DataFrame:
        # Spark also applies this limit before the shuffle, so a heavily redelivered message doesn't cause skew.
        row_number = F.row_number().over(
            Window.partitionBy("message_id").orderBy("received_at")
        )
        return deliveries.withColumn("place", row_number).filter(
            col("place") <= self._max_attempts
        )

    def follow(
        self, messages: DataFrame, stream_config: Pace = Pace()
    ) -> StreamingQuery:
        def process_batch(batch_df: DataFrame, batch_key: str) -> None:
            self._times.merge(batch_key, batch_df.filter("deliveries IS NULL"))
            self._table.merge(batch_key, batch_df.filter("deliveries IS NOT NULL"))

        exhausted_df = exhausted_messages(messages, self._max_attempts)
        updates_df = exhausted_df.unionByName(
            messages.select(*_DELIVERY_SCHEMA), allowMissingColumns=True
        )
        return start(
            updates_df,
            self._deployment,
            "deliveries",
            process_batch,
            stream_config,
            output_mode="update",
        )

    def read(self) -> DataFrame:
        timestamp_aggs = F.min("received_at").alias("first_received_at"), F.max(
            "received_at"
        ).alias("exhausted_at")
        joined_df = self._table.read().join(
            self._times.read().groupBy("message_id").agg(*timestamp_aggs), "message_id"
        )
        return joined_df.select(
            "message_id", "deliveries", "first_received_at", "exhausted_at", "body"
        )
