"""Queries that decode queue messages. Each ``_SQL`` constant is a DuckDB reference query."""

from pyspark.sql import DataFrame, SparkSession

from geoherald.jobs.outbox import Outbox
from geoherald.operators import deliveries, events
from geoherald.plans.workspace import (
    BUCKET,
    PREFIX,
    new_deployment,
    read_submitted_uploads,
)
from geoherald.sources.tables import read_table

DECODED_MESSAGES_SQL = f"""
WITH enveloped AS (
    SELECT *, CASE WHEN json_type(try_cast(body AS JSON)) = 'OBJECT' THEN try_cast(body AS JSON) END AS envelope
    FROM queue_messages),
unwrapped AS (
    SELECT *, CASE WHEN json_type(envelope, '$.Message') = 'VARCHAR'
        THEN try_cast(envelope ->> '$.Message' AS JSON) END AS event
    FROM enveloped),
judged AS (
    SELECT *, json_extract(event, '$.Records[*]') AS records, CASE
        WHEN envelope IS NULL THEN 'bad_body'
        WHEN json_type(event) IS DISTINCT FROM 'OBJECT' THEN 'bad_message'
        WHEN (event ->> '$.Event') = 's3:TestEvent' THEN 'test'
        WHEN json_type(event, '$.Records') IS DISTINCT FROM 'ARRAY' THEN 'no_records'
        WHEN len(list_filter(json_extract(event, '$.Records[*]'), lambda r:
            json_type(r, '$.s3.bucket.name') IS DISTINCT FROM 'VARCHAR'
            OR json_type(r, '$.s3.object.key') IS DISTINCT FROM 'VARCHAR')) > 0 THEN 'bad_record'
        ELSE 'event' END AS verdict
    FROM unwrapped),
records AS (
    SELECT batch_id, batch_pos, record_pos, message_id, record,
        record ->> '$.eventName' AS event_name,
        record ->> '$.s3.bucket.name' AS bucket,
        record ->> '$.s3.object.key' AS object_key,
        's3://' || bucket || '/' || object_key AS object_path
    FROM (SELECT *, unnest(records) AS record, (generate_subscripts(records, 1) - 1)::INT AS record_pos
        FROM judged WHERE verdict = 'event')),
arrivals AS (
    SELECT * FROM records
    WHERE starts_with(event_name, 'ObjectCreated:') AND starts_with(object_key, '{PREFIX}/compare/'))
"""

STORAGE_RECORDS_SQL = DECODED_MESSAGES_SQL + "SELECT * EXCLUDE (record) FROM records"

EVENT_MESSAGES_SQL = f"""{DECODED_MESSAGES_SQL}
SELECT batch_id, batch_pos, message_id, len(records)::INT AS record_count FROM judged WHERE verdict = 'event'
"""

ARRIVALS_SQL = (
    DECODED_MESSAGES_SQL
    + "SELECT batch_id, batch_pos, record_pos, event_name, object_path FROM arrivals"
)

MALFORMED_MESSAGES_SQL = f"""{DECODED_MESSAGES_SQL}
SELECT batch_id, batch_pos, message_id, verdict AS reason, body FROM judged WHERE verdict NOT IN ('event', 'test')
"""

BATCH_FILES_SQL = f"""{DECODED_MESSAGES_SQL}
SELECT batch_id, message_count, coalesce(source_files, []) AS source_files
FROM (SELECT batch_id, count(*) AS message_count FROM queue_messages GROUP BY batch_id)
LEFT JOIN (SELECT batch_id, list(object_path ORDER BY batch_pos, record_pos) AS source_files
    FROM arrivals GROUP BY batch_id) USING (batch_id)
"""

ANNOUNCED_FILE_READS_SQL = f"""{DECODED_MESSAGES_SQL}
SELECT source_file, times_named, times_named * count(landed_at) AS rows_read,
    min(nullif(geometry_bbox.xmin::DOUBLE, 'NaN')) AS xmin, min(nullif(geometry_bbox.ymin::DOUBLE, 'NaN')) AS ymin,
    max(nullif(geometry_bbox.xmax::DOUBLE, 'NaN')) AS xmax, max(nullif(geometry_bbox.ymax::DOUBLE, 'NaN')) AS ymax
FROM (SELECT object_path AS source_file, count(*) AS times_named FROM arrivals GROUP BY object_path)
LEFT JOIN tiles USING (source_file)
GROUP BY source_file, times_named
"""

EVENT_MISMATCHES_SQL = f"""{DECODED_MESSAGES_SQL},
submitted AS (
    SELECT DISTINCT object_path FROM uploads WHERE starts_with(object_path, 's3://{BUCKET}/{PREFIX}/compare/')),
announced AS (
    SELECT DISTINCT object_path, 's3://' || bucket || '/' || CASE
        WHEN contains(regexp_replace(object_key, '%[0-9A-Fa-f]{{2}}', '', 'g'), '%') THEN object_key
        ELSE coalesce(try(url_decode(replace(object_key, '+', ' '))), object_key) END AS decoded
    FROM arrivals)
SELECT object_path, CASE WHEN decoded IN (FROM submitted) THEN 'encoded' ELSE 'no_upload' END AS finding
FROM announced WHERE object_path NOT IN (FROM submitted)
UNION ALL
SELECT object_path, 'no_event' FROM submitted
WHERE object_path NOT IN (SELECT unnest([object_path, decoded]) FROM announced)
"""


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "queue_messages")


def decode_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the double-encoded JSON messages into one row per storage record."""
    records = events.explode_storage_records(
        events.classify_messages(_messages(spark, data_dir))
    )
    return records.select(
        "batch_id",
        "batch_pos",
        "record_pos",
        "message_id",
        "event_name",
        "bucket",
        "object_key",
        "object_path",
    )


def drop_test_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid event messages, excluding S3 test events."""
    event_messages = events.drop_test_events(_messages(spark, data_dir))
    return event_messages.select("batch_id", "batch_pos", "message_id", "record_count")


def filter_created_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records that trigger matching: object creation events in the landing folder."""
    arrivals = events.arrivals(_messages(spark, data_dir), PREFIX)
    return arrivals.select(
        "batch_id", "batch_pos", "record_pos", "event_name", "object_path"
    )


def reject_malformed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine messages that can't be decoded, along with the rejection reason."""
    malformed = events.malformed_messages(_messages(spark, data_dir))
    rejected = malformed.select("batch_id", "batch_pos", "message_id", "reason", "body")
    return Outbox(spark, new_deployment(spark, "malformed")).quarantine(
        "messages", "all", rejected
    )


def batch_source_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batch's tile file paths in message order."""
    return events.batch_source_files(
        events.with_source_files(_messages(spark, data_dir), PREFIX)
    ).drop("error")


def scan_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event count, total rows read and bounding box extent for each path in the arrival events."""
    arrivals = events.arrivals(_messages(spark, data_dir), PREFIX)
    return deliveries.summarize_announced_reads(
        arrivals, read_table(spark, data_dir, "tiles")
    )


def reconcile_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find uploads with no event, events with no upload, and keys that only match after URL decoding."""
    arrivals = events.arrivals(_messages(spark, data_dir), PREFIX)
    return deliveries.reconcile_events(
        read_submitted_uploads(spark, data_dir), arrivals
    )
