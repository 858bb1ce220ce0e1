"""Streaming jobs that consume queue messages.

A message can be redelivered arbitrarily late, so deduplication state is kept without a watermark.
Run these jobs with the RocksDB state store, as configured by :func:`geoherald.session.build_session`.
"""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from geoherald.deployment import Deployment
from geoherald.jobs.outbox import RESULT_SCHEMA, Outbox
from geoherald.jobs.publishing import CurrentSubscriptions
from geoherald.jobs.recovery import match_with_recovery, rerun_if_files_change
from geoherald.operators import events, notices
from geoherald.operators.skew import join_many_to_many, look_up
from geoherald.session import materialize
from geoherald.sources.logs import AppendLog
from geoherald.sources.tile_stores import TileStore
from geoherald.streaming.runner import Pace, SubscriptionReader, start, with_batch_keys

MESSAGE_RESULT_SCHEMA = {
    "message_id": "string",
    "source_file": "string",
    **RESULT_SCHEMA,
}


def _deduplicate_arrivals(
    messages: DataFrame, prefix: str, *key_columns: str
) -> DataFrame:
    """Return one row per delivery, plus one ``is_arrival`` row per arrival, deduplicated on ``key_columns``.

    Only the arrival keys are kept in the state store.
    """
    deliveries = events.classify_messages(messages).selectExpr(
        *("receipt_handle", "event_source_arn", "message_id", "received_at", "reason"),
        "if(kind = 'malformed', body, NULL) AS body",
        "false AS is_arrival",
    )
    arrivals = events.arrivals(messages, prefix).select(*key_columns).dropDuplicates()
    return deliveries.unionByName(
        arrivals.withColumn("is_arrival", lit(True)), allowMissingColumns=True
    )


def compare_announced(
    messages: DataFrame,
    deployment: Deployment,
    store: TileStore,
    read_subscriptions: SubscriptionReader | None = None,
    pace: Pace = Pace(),
) -> StreamingQuery:
    """Start the service that matches each file once per message, in batches of ``pace.max_messages`` deliveries.

    Each batch writes its result, sends its notifications and then acknowledges its messages.
    Subscriptions (the published ones by default) are reloaded for every micro-batch. With
    :func:`geoherald.sources.tables.stream_queue`, a micro-batch is a single batch unless one input file
    exceeds the limit, in which case it is split into batches that are matched concurrently.

    A file that repeatedly crashes matching, or the whole service, is listed in its batch's failure
    notification and dead-lettered. The remaining files are still processed.
    """
    outbox = Outbox.open(messages.sparkSession, deployment)
    read_subscriptions = read_subscriptions or CurrentSubscriptions(
        outbox.spark, deployment
    )

    @rerun_if_files_change
    def match_arrivals(
        arrivals: DataFrame, deliveries: DataFrame, num_batches: int
    ) -> None:
        matched = match_with_recovery(
            outbox, store.fetch(arrivals), None, read_subscriptions(), pace.max_attempts
        )
        # A message delivered twice in one micro-batch must be assigned to the same batch on replay.
        message_batches = deliveries.groupBy("message_id").agg(
            F.min("batch_key").alias("batch_key")
        )
        outcomes = materialize(
            look_up(
                look_up(arrivals, message_batches, "message_id"),
                matched.files,
                "source_file",
            )
        )
        valid_arrivals = outcomes.filter("fault IS NULL").select(
            "batch_key", "message_id", "source_file"
        )
        results = join_many_to_many(matched.lists, valid_arrivals, "source_file")
        outbox.deliver(
            results.select("batch_key", *MESSAGE_RESULT_SCHEMA),
            notices.split_outcomes(outcomes),
            num_batches,
        )

    def process_batch(batch_df: DataFrame, batch_key: str) -> None:
        count_exprs = [
            "count_if(is_arrival) AS arrivals",
            "count_if(NOT is_arrival) AS deliveries",
        ]
        counts = batch_df.selectExpr(*count_exprs, "count(reason) AS malformed").first()
        if counts.malformed:
            outbox.malformed_messages.append(
                batch_key, batch_df.filter("reason IS NOT NULL")
            )
        deliveries = batch_df.filter("NOT is_arrival").drop("body")
        deliveries = with_batch_keys(
            deliveries,
            counts.deliveries,
            ["received_at", "receipt_handle"],
            batch_key,
            pace,
        )
        if counts.arrivals:
            arrivals = batch_df.filter("is_arrival").selectExpr(
                "message_id", "object_path AS source_file"
            )
            with outbox.logging_errors(batch_key):
                match_arrivals(
                    arrivals,
                    deliveries,
                    math.ceil(counts.deliveries / pace.max_messages),
                )
        outbox.acknowledge(deliveries)

    message_events = _deduplicate_arrivals(
        messages, deployment.prefix, "message_id", "object_path"
    )
    return start(message_events, deployment, "compare", process_batch, pace)


def arrival_log(spark: SparkSession, deployment: Deployment) -> AppendLog:
    return AppendLog(
        spark,
        deployment.path("arrivals"),
        {"object_path": "string", "sequencer": "string"},
    )


def log_unique_arrivals(
    messages: DataFrame, deployment: Deployment, pace: Pace = Pace()
) -> StreamingQuery:
    """Append one row per upload to the :func:`arrival_log`. An overwrite has a new sequencer, so it is logged too."""
    outbox = Outbox.open(messages.sparkSession, deployment)

    def process_batch(batch_df: DataFrame, batch_key: str) -> None:
        outbox.malformed_messages.append(
            batch_key, batch_df.filter("reason IS NOT NULL")
        )
        arrival_log(outbox.spark, deployment).append(
            batch_key, batch_df.filter("is_arrival")
        )

    message_events = _deduplicate_arrivals(
        messages, deployment.prefix, "object_path", "sequencer"
    )
    return start(message_events, deployment, "arrivals", process_batch, pace)
