"""Queries over notices, uploads and runs. Each ``_SQL`` constant is a DuckDB reference query."""

from pyspark.sql import DataFrame, SparkSession

from geoherald.jobs import audit, housekeeping
from geoherald.operators import deliveries, traffic
from geoherald.plans.workspace import (
    BUCKET,
    PREFIX,
    new_deployment,
    read_status_history,
    read_submitted_uploads,
)
from geoherald.sources import folders
from geoherald.sources.tables import read_table, read_tables

STATUS_SQL = f"""
WITH parsed AS (
    SELECT DISTINCT message_id, sent_at, json_extract(try_cast(body AS JSON), '$.MessageAttributes') AS attributes
    FROM notices),
listed AS (
    SELECT *, attributes ->> '$.status.Value' AS status,
        CASE WHEN json_type(attributes, '$.source_files.Value') = 'VARCHAR'
            THEN try_cast(attributes ->> '$.source_files.Value' AS JSON) END AS files
    FROM parsed),
valid AS (
    SELECT message_id, sent_at, status, json_extract_string(files, '$[*]') AS source_files,
        attributes ->> '$.s3_output_path.Value' AS output_path, attributes ->> '$.error.Value' AS error
    FROM listed
    WHERE status IN ('succeeded', 'failed') AND json_type(files) = 'ARRAY'
        AND len(list_filter(json_type(files, '$[*]'), lambda kind: kind != 'VARCHAR')) = 0),
namings AS (SELECT * EXCLUDE (source_files), unnest(source_files) AS source_file FROM valid),
named AS (SELECT DISTINCT * FROM namings),
submitted_uploads AS (SELECT * FROM uploads WHERE starts_with(object_path, 's3://{BUCKET}/{PREFIX}/compare/')),
submitted AS (
    SELECT object_path AS source_file, count(*) AS upload_count, max(uploaded_at) AS last_uploaded_at
    FROM submitted_uploads GROUP BY object_path)
"""

DECODED_NOTICES_SQL = f"""{STATUS_SQL}
SELECT message_id, sent_at, status IS NOT NULL AS is_valid, status, source_files, output_path, error
FROM parsed LEFT JOIN valid USING (message_id, sent_at)
"""

UNREPORTED_FILES_SQL = (
    STATUS_SQL + "SELECT * FROM submitted ANTI JOIN named USING (source_file)"
)

DEAD_LETTERS_SQL = f"""{STATUS_SQL}
SELECT source_file, count(*) AS failures, max(sent_at) AS last_failed_at,
    last(error ORDER BY sent_at, message_id) AS last_error
FROM named GROUP BY source_file HAVING count(*) >= 10 AND bool_and(status = 'failed')
"""

FILE_STATUS_SQL = f"""{STATUS_SQL}
SELECT source_file, upload_count,
    count(*) FILTER (status = 'succeeded') AS successes, count(*) FILTER (status = 'failed') AS failures,
    coalesce(last(status ORDER BY sent_at, message_id), 'unreported') AS last_status,
    last(output_path ORDER BY sent_at, message_id) FILTER (status = 'succeeded') AS last_output_path
FROM submitted LEFT JOIN named USING (source_file) GROUP BY source_file, upload_count
"""

UPLOAD_OUTCOMES_SQL = f"""{STATUS_SQL},
versions AS (
    SELECT upload_id, object_path AS source_file, uploaded_at,
        (SELECT min(later.uploaded_at) FROM submitted_uploads later
            WHERE later.object_path = own.object_path AND later.uploaded_at > own.uploaded_at) AS overwritten_at
    FROM submitted_uploads own)
SELECT versions.*, coalesce(status, if(overwritten_at IS NULL, 'waiting', 'replaced')) AS outcome,
    sent_at AS answered_at
FROM versions LEFT JOIN named ON named.source_file = versions.source_file
    AND sent_at >= uploaded_at AND sent_at < coalesce(overwritten_at, 'infinity')
QUALIFY row_number() OVER (PARTITION BY upload_id ORDER BY status = 'failed', sent_at) = 1
"""

DUPLICATE_RESULTS_SQL = f"""{STATUS_SQL}
SELECT source_file, upload_count, count(*) AS times_matched, list_sort(list_distinct(list(output_path))) AS output_paths
FROM submitted JOIN namings USING (source_file) WHERE status = 'succeeded'
GROUP BY source_file, upload_count HAVING count(*) > upload_count
"""

FAILURE_CAUSES_SQL = rf"""{STATUS_SQL},
classed AS (
    SELECT sent_at::DATE AS sent_date, source_files, trim(split_part(list_filter(string_split(error, e'\n'),
        lambda line: trim(line, e' \t\r') != '')[-1], ':', 1), e' \t\r') AS error_class,
        trim(error, e' \t\r\n') != '' AS has_error
    FROM valid WHERE status = 'failed')
SELECT sent_date, CASE WHEN has_error THEN error_class END AS error_class, count(*) AS notice_count,
    len(list_distinct(flatten(list(source_files)))) AS file_count
FROM classed GROUP BY 1, 2
"""

DELIVERY_AUDIT_SQL = f"""{STATUS_SQL},
runs AS (SELECT DISTINCT * FROM invocations WHERE function_name = '{PREFIX}_compare'),
timed AS (SELECT * FROM runs WHERE isfinite(duration_ms)),
exhausted AS (SELECT message_id FROM queue_messages GROUP BY message_id HAVING count(*) >= 10)
SELECT *, unreported_files = 0 AND exhausted_messages = 0 AS passed FROM (SELECT
    (SELECT count(*) FROM submitted) AS submitted_files,
    (SELECT count(*) FROM submitted ANTI JOIN named USING (source_file)) AS unreported_files,
    (SELECT count(*) FROM valid WHERE status = 'succeeded') AS succeeded_notices,
    (SELECT count(*) FROM valid WHERE status = 'failed') AS failed_notices,
    (SELECT count(*) FROM exhausted) AS exhausted_messages,
    (SELECT count(*) FROM runs WHERE failed) AS errors,
    (SELECT coalesce(sum(duration_ms), 0) FROM timed) AS total_duration_ms,
    (SELECT date_trunc('minute', min(started_at)) FROM timed) AS first_window,
    (SELECT date_trunc('minute', max(started_at)) FROM timed) AS last_window)
"""

RUN_METRICS_SQL = """
SELECT function_name, date_trunc('minute', started_at) AS window_start, count(*) AS runs,
    count(*) FILTER (failed) AS errors, count(timed) AS sample_count,
    sum(timed) AS sum_duration_ms, avg(timed) AS avg_duration_ms
FROM (SELECT DISTINCT *, CASE WHEN isfinite(duration_ms) THEN duration_ms END AS timed FROM invocations)
GROUP BY ALL
"""

HOURLY_QUEUE_WAIT_SQL = """
SELECT date_trunc('hour', received_at) AS hour_start, count(*) AS deliveries, count(DISTINCT batch_id) AS batches,
    count(*) FILTER (attempt > 1) AS redeliveries, avg(wait_ms) AS avg_wait_ms, max(wait_ms) AS max_wait_ms
FROM (
    SELECT *, row_number() OVER (PARTITION BY message_id ORDER BY received_at, batch_id, batch_pos) AS attempt,
        CASE WHEN regexp_full_match(attributes.sent_timestamp, '[0-9]{1,15}')
            THEN epoch_us(received_at) // 1000 - try_cast(attributes.sent_timestamp AS BIGINT) END AS wait_ms
    FROM queue_messages)
GROUP BY ALL
"""

DAILY_TRAFFIC_SQL = """
SELECT parts[1] AS bucket, CASE WHEN len(parts) > 2 THEN parts[2] END AS deployment,
    CASE WHEN len(parts) > 3 THEN parts[3] END AS folder, uploaded_at::DATE AS upload_date,
    count(*) AS upload_count, count(DISTINCT object_path) AS object_count,
    coalesce(sum(size_bytes), 0)::BIGINT AS total_bytes, count(DISTINCT uploader) AS uploader_count
FROM (SELECT *, string_split(regexp_replace(object_path, '^s3://', ''), '/') AS parts FROM uploads)
GROUP BY ALL
"""

EXPIRED_OBJECTS_SQL = f"""
SELECT object_path, uploaded_at AS last_uploaded_at, size_bytes,
    (SELECT count(*) FROM tiles WHERE source_file = object_path) AS tile_rows
FROM (SELECT * FROM uploads
    QUALIFY row_number() OVER (PARTITION BY object_path ORDER BY uploaded_at DESC, upload_id DESC) = 1)
WHERE regexp_matches(object_path, '^s3://{BUCKET}/{PREFIX}/(compare|intersects)/')
    AND uploaded_at <= (SELECT max(uploaded_at) FROM uploads) - INTERVAL 14 DAY
"""


def decode_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw notices into a typed status table and quarantine the invalid ones."""
    deployment = new_deployment(spark, "notices")
    notices = read_table(spark, data_dir, "notices")
    return audit.load_notices(
        notices,
        deployment.path("received_status"),
        deployment.path("quarantine", "notices"),
    )


def reconcile_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find submitted files that are not referenced by any notice."""
    return deliveries.unreported_files(
        read_submitted_uploads(spark, data_dir), read_status_history(spark, data_dir)
    )


def dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write files that failed at least ten times and never succeeded to the dead-letter table."""
    output_path = new_deployment(spark, "dead-letters").path("dead_letters", "files")
    return folders.write_table(
        deliveries.dead_letters(read_status_history(spark, data_dir)), output_path
    )


def file_delivery_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delivery status and latest output path of each submitted file."""
    return deliveries.file_delivery_status(
        read_submitted_uploads(spark, data_dir), read_status_history(spark, data_dir)
    )


def upload_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome of each upload, including uploads overwritten before any notice was sent."""
    return deliveries.upload_outcomes(
        read_submitted_uploads(spark, data_dir), read_status_history(spark, data_dir)
    )


def duplicate_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files that were matched more times than they were uploaded."""
    return deliveries.duplicate_results(
        read_submitted_uploads(spark, data_dir), read_status_history(spark, data_dir)
    )


def failure_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failure notices by day and error class."""
    return deliveries.count_failures_by_cause(read_status_history(spark, data_dir))


def subscriber_notice_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize matching files, unannounced files and the maximum notice delay per subscriber."""
    subscriptions, tiles = read_tables(spark, data_dir, "subscriptions", "tiles")
    return deliveries.subscriber_notice_delay(
        subscriptions, tiles, read_status_history(spark, data_dir)
    )


def audit_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the full load for unreported files, messages with exhausted retries, and run errors and duration."""
    messages, invocations = read_tables(
        spark, data_dir, "queue_messages", "invocations"
    )
    return audit.audit_deliveries(
        read_submitted_uploads(spark, data_dir),
        read_status_history(spark, data_dir),
        messages,
        invocations.filter(invocations.function_name == f"{PREFIX}_compare"),
        new_deployment(spark, "audit").path("audit_report"),
    )


def batch_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return error and duration metrics per function and minute. Also write a per-function summary."""
    deployment = new_deployment(spark, "metrics")
    metrics = traffic.run_metrics(read_table(spark, data_dir, "invocations"))
    metrics = folders.write_table(metrics, deployment.path("run_metrics"))
    folders.write_once(traffic.run_summary(metrics), deployment.path("run_summary"))
    return metrics


def queue_wait_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly queue metrics: deliveries, batches, redeliveries and wait times."""
    return traffic.queue_wait_by_hour(read_table(spark, data_dir, "queue_messages"))


def deployment_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily upload volume per deployment and folder in the object store."""
    return traffic.deployment_traffic(read_table(spark, data_dir, "uploads"))


def expire_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the 14-day retention policy: list the expired objects and write the retained tiles."""
    deployment = new_deployment(spark, "expiry")
    uploads, tiles = read_tables(spark, data_dir, "uploads", "tiles")
    return housekeeping.expire_objects(
        deployment, uploads, tiles, deployment.path("retained_tiles")
    )
