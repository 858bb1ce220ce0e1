"""Queries that run a streaming service until all available input is processed, then return its stored output.

Each ``_SQL`` constant is a DuckDB reference query for cross-checking that final result.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from geoherald.jobs.outbox import Outbox
from geoherald.jobs.publishing import CurrentSubscriptions
from geoherald.plans.messages import DECODED_MESSAGES_SQL
from geoherald.plans.reporting import STATUS_SQL
from geoherald.plans.workspace import new_deployment, tile_store
from geoherald.sources.tables import read_table, stream_table, table_path
from geoherald.streaming import landing, messages, monitors, tiles
from geoherald.streaming.dead_letters import DeadLetters
from geoherald.streaming.runner import RUN_UNTIL_IDLE, TableReader

UNIQUE_ARRIVALS_SQL = f"""{DECODED_MESSAGES_SQL}
SELECT DISTINCT object_path, record ->> '$.s3.object.sequencer' AS sequencer FROM arrivals
"""

FAILURE_WINDOWS_SQL = """
SELECT function_name, date_trunc('minute', started_at) - to_minutes(back) AS window_start, count(*) AS runs,
    count(*) FILTER (failed) AS errors, max(duration_ms) FILTER (isfinite(duration_ms)) AS max_duration_ms
FROM (SELECT *, unnest(range(5)) AS back FROM (SELECT DISTINCT * FROM invocations))
GROUP BY ALL HAVING errors > 0
"""

OVERDUE_UPLOADS_SQL = f"""{STATUS_SQL}
SELECT upload_id, object_path, uploaded_at, count(status) AS failed_notices
FROM submitted_uploads
LEFT JOIN named ON source_file = object_path AND sent_at BETWEEN uploaded_at AND uploaded_at + INTERVAL 300 SECOND
GROUP BY ALL HAVING count(*) FILTER (status = 'succeeded') = 0
"""

EXHAUSTED_MESSAGES_SQL = """
SELECT message_id, count(*) AS deliveries, min(received_at) AS first_received_at,
    list(received_at ORDER BY received_at)[10] AS exhausted_at, last(body ORDER BY batch_id, batch_pos) AS body
FROM queue_messages GROUP BY message_id HAVING count(*) >= 10
"""

UPLOAD_SESSIONS_SQL = f"""{STATUS_SQL},
gapped AS (
    SELECT *, uploaded_at - lag(uploaded_at) OVER (PARTITION BY uploader ORDER BY uploaded_at) AS gap
    FROM submitted_uploads),
numbered AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 300 SECOND) OVER (PARTITION BY uploader ORDER BY uploaded_at) AS number
    FROM gapped)
SELECT uploader, min(uploaded_at) AS first_uploaded_at, max(uploaded_at) AS last_uploaded_at,
    count(*) AS upload_count, coalesce(sum(size_bytes), 0)::BIGINT AS total_bytes
FROM numbered GROUP BY uploader, number
"""


def _make_table_reader(
    spark: SparkSession, data_dir: str, name: str = "subscriptions"
) -> TableReader:
    return partial(read_table, spark, data_dir, name)


def _read_tile_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return tiles.landed_tiles(spark, table_path(data_dir, "tiles"))


def stream_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match tile files as their queue messages arrive, writing results and notices."""
    deployment = new_deployment(spark, "service")
    store = tile_store(spark, data_dir)
    # Each micro-batch scans all tiles, so read the pending files together and split them into batches afterwards.
    queue = stream_table(spark, data_dir, "queue_messages")
    messages.compare_announced(
        queue, deployment, store, _make_table_reader(spark, data_dir), RUN_UNTIL_IDLE
    ).awaitTermination()
    return Outbox(spark, deployment).read_results(messages.MESSAGE_RESULT_SCHEMA)


def stream_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match tile files as they arrive in a landing directory, without a queue."""
    deployment = new_deployment(spark, "landed")
    landing_dir = table_path(data_dir, "tiles")
    subscriptions = CurrentSubscriptions(
        spark, deployment, table_path(data_dir, "subscriptions")
    )
    landing.compare_landed(
        spark, landing_dir, deployment, subscriptions, RUN_UNTIL_IDLE
    ).awaitTermination()
    return landing.results_per_file(spark, deployment)


def stream_compare_current_subscriptions(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Match each incoming tile against the subscriptions valid as of its landing time."""
    deployment = new_deployment(spark, "versioned")
    readers = _make_table_reader(spark, data_dir), _make_table_reader(
        spark, data_dir, "subscription_changes"
    )
    tiles.compare_as_of_landing(
        _read_tile_stream(spark, data_dir), deployment, *readers, RUN_UNTIL_IDLE
    ).awaitTermination()
    return tiles.versioned_matches(spark, deployment).read()


def stream_first_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Notify each subscriber once per matching tile, even if the tile is redelivered."""
    service = tiles.FirstMatches(spark, new_deployment(spark, "first-matches"))
    service.match(
        _read_tile_stream(spark, data_dir),
        _make_table_reader(spark, data_dir),
        RUN_UNTIL_IDLE,
    ).awaitTermination()
    service.announce(RUN_UNTIL_IDLE).awaitTermination()
    return service.read()


def stream_aoi_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a daily digest of new tiles per subscriber, updating it for late-arriving files."""
    digests = tiles.DailyDigests(spark, new_deployment(spark, "digests"))
    digests.follow(
        _read_tile_stream(spark, data_dir),
        _make_table_reader(spark, data_dir),
        RUN_UNTIL_IDLE,
    ).awaitTermination()
    return digests.read()


def stream_unique_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the at-least-once event stream to one arrival per upload."""
    deployment = new_deployment(spark, "arrivals")
    queue = stream_table(spark, data_dir, "queue_messages")
    messages.log_unique_arrivals(queue, deployment, RUN_UNTIL_IDLE).awaitTermination()
    return messages.arrival_log(spark, deployment).read()


def stream_exhausted_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count delivery attempts and dead-letter each message that reaches ten."""
    dead_letters = DeadLetters(spark, new_deployment(spark, "deliveries"))
    dead_letters.follow(
        stream_table(spark, data_dir, "queue_messages"), RUN_UNTIL_IDLE
    ).awaitTermination()
    return dead_letters.read()


def stream_failure_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor the run log for failures over a sliding five-minute window."""
    monitor = monitors.FailureWindows(spark, new_deployment(spark, "failures"))
    monitor.follow(
        stream_table(spark, data_dir, "invocations"), RUN_UNTIL_IDLE
    ).awaitTermination()
    return monitor.read()


def stream_overdue_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag uploads with no success notice within 300 seconds."""
    monitor = monitors.OverdueUploads(spark, new_deployment(spark, "overdue"))
    uploads, notices = (
        stream_table(spark, data_dir, name) for name in ("uploads", "notices")
    )
    monitor.follow(uploads, notices, RUN_UNTIL_IDLE).awaitTermination()
    return monitor.read()


def stream_upload_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group incoming tile file uploads into sessions per uploader."""
    monitor = monitors.UploadSessions(spark, new_deployment(spark, "sessions"))
    monitor.follow(
        stream_table(spark, data_dir, "uploads"), RUN_UNTIL_IDLE
    ).awaitTermination()
    return monitor.read()
