"""Operational metrics from the run log, the queue and the upload log."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, expr

from geoherald.functions import aggregates, times
from geoherald.operators.deliveries import MAX_ATTEMPTS

RETENTION_DAYS = 14
SESSION_GAP_SECONDS = 300


def deduplicate_runs(invocations: DataFrame) -> DataFrame:
    """Deduplicate by ``run_id``, since the log may contain duplicate rows."""
    return invocations.dropDuplicates(["run_id"])


def run_metrics(invocations: DataFrame, window_seconds: int = 60) -> DataFrame:
    """Aggregate run counts, errors and durations per function and tumbling window of ``started_at``."""
    return (
        deduplicate_runs(invocations)
        .withColumn("duration_ms", aggregates.finite_or_null("duration_ms"))
        .groupBy(
            "function_name",
            times.floor_to("started_at", window_seconds).alias("window_start"),
        )
        .agg(
            expr("count(*) AS runs"),
            expr("count_if(failed) AS errors"),
            expr("count(duration_ms) AS sample_count"),
            expr("sum(duration_ms) AS sum_duration_ms"),
            expr("avg(duration_ms) AS avg_duration_ms"),
        )
    )


def run_summary(metrics: DataFrame) -> DataFrame:
    """Roll up :func:`run_metrics` per function: errors, total duration, and first and last window with durations."""
    return metrics.groupBy("function_name").agg(
        expr("sum(errors) AS errors"),
        expr("coalesce(sum(sum_duration_ms), 0D) AS total_duration_ms"),
        expr("min(window_start) FILTER (WHERE sample_count > 0) AS first_window"),
        expr("max(window_start) FILTER (WHERE sample_count > 0) AS last_window"),
    )


def exhausted_messages(
    messages: DataFrame, max_attempts: int = MAX_ATTEMPTS
) -> DataFrame:
    """Return messages whose ``deliveries`` reached ``max_attempts``, with the ``body`` of the last delivery."""
    delivery_counts = messages.groupBy("message_id").agg(
        expr("count(*) AS deliveries"),
        expr("max_by(body, struct(batch_id, batch_pos)) AS body"),
    )
    return delivery_counts.filter(f"deliveries >= {max_attempts}")


def queue_wait_by_hour(messages: DataFrame) -> DataFrame:
    """Aggregate deliveries, batches, redeliveries and wait times per hour."""
    hour = times.floor_to("received_at", 3600).alias("hour_start")
    sent_ms = expr(
        r"if(attributes.sent_timestamp RLIKE '^[0-9]{1,15}\\z', bigint(attributes.sent_timestamp), NULL)"
    )
    hourly_stats = (
        messages.withColumn("wait_ms", times.epoch_millis("received_at") - sent_ms)
        .groupBy(hour)
        .agg(
            expr("count(*) AS deliveries"),
            expr("count(DISTINCT batch_id) AS batches"),
            expr("avg(wait_ms) AS avg_wait_ms"),
            expr("max(wait_ms) AS max_wait_ms"),
        )
    )
    first_deliveries = messages.groupBy("message_id").agg(
        F.min("received_at").alias("received_at")
    )
    return hourly_stats.join(
        first_deliveries.groupBy(hour).agg(expr("count(*) AS firsts")),
        "hour_start",
        "left",
    ).selectExpr(
        "hour_start",
        "deliveries",
        "batches",
        "deliveries - coalesce(firsts, 0) AS redeliveries",
        "avg_wait_ms",
        "max_wait_ms",
    )


def deployment_traffic(uploads: DataFrame) -> DataFrame:
    """Aggregate daily upload volume per bucket, deployment and folder."""
    return (
        uploads.withColumn(
            "segments", expr("split(regexp_replace(object_path, '^s3://', ''), '/', 4)")
        )
        .groupBy(
            expr("segments[0] AS bucket"),
            expr("if(size(segments) > 2, segments[1], NULL) AS deployment"),
            expr("if(size(segments) > 3, segments[2], NULL) AS folder"),
            expr("date(uploaded_at) AS upload_date"),
        )
        .agg(
            expr("count(*) AS upload_count"),
            expr("count(DISTINCT object_path) AS object_count"),
            expr("coalesce(sum(size_bytes), 0) AS total_bytes"),
            expr("count(DISTINCT uploader) AS uploader_count"),
        )
    )


def expired_objects(
    uploads: DataFrame, can_expire: Column, retention_days: int = RETENTION_DAYS
) -> DataFrame:
    """Return paths last written at least ``retention_days`` before the latest upload; an overwrite resets the TTL."""
    latest_upload_time = uploads.select(F.max("uploaded_at")).scalar()
    return (
        uploads.filter(can_expire)
        .groupBy("object_path")
        .agg(expr("max(struct(uploaded_at, upload_id, size_bytes)) AS latest"))
        .selectExpr(
            "object_path",
            "latest.uploaded_at AS last_uploaded_at",
            "latest.size_bytes AS size_bytes",
        )
        .filter(
            expr(f"last_uploaded_at + INTERVAL {retention_days} DAYS")
            <= latest_upload_time
        )
    )


def merge_sessions(
    sessions: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Merge each uploader's sessions, or single uploads, that are at most ``gap_seconds`` apart.

    Sessions starting in the same ``gap_seconds`` time bucket always merge, so they are pre-aggregated.
    The window then processes at most one row per bucket, regardless of the uploader's volume.
    """
    agg_exprs = [
        expr("min(first_uploaded_at) AS first_uploaded_at"),
        expr("max(last_uploaded_at) AS last_uploaded_at"),
        expr("sum(upload_count) AS upload_count"),
        expr("sum(total_bytes) AS total_bytes"),
    ]
    time_bucket = times.floor_to("first_uploaded_at", gap_seconds).alias("stretch")
    bucket_aggs = sessions.groupBy("uploader", time_bucket).agg(*agg_exprs)
    window = Window.partitionBy("uploader").orderBy("stretch")
    previous_end = F.max("last_uploaded_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = (
        expr(f"first_uploaded_at - INTERVAL {gap_seconds} SECONDS") > previous_end
    )
    sessionized = bucket_aggs.withColumn("opens", is_new_session).withColumn(
        "session", count_if("opens").over(window)
    )
    return sessionized.groupBy("uploader", "session").agg(*agg_exprs).drop("session")
