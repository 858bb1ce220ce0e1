"""Track tile files from upload to notice. ``submitted`` holds the uploads that were submitted for matching."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from geoherald.functions import boxes, times
from geoherald.operators.events import with_decoded_path
from geoherald.operators.matching import match_pairs
from geoherald.operators.notices import explode_source_files
from geoherald.operators.ordered import aggregate_following_events, with_next_event
from geoherald.operators.skew import look_up
from geoherald.session import materialize

MAX_ATTEMPTS = 10


def submitted_files(submitted: DataFrame) -> DataFrame:
    """Return one row per path (``source_file``) with its ``upload_count`` and ``last_uploaded_at``."""
    return submitted.groupBy(col("object_path").alias("source_file")).agg(
        expr("count(*) AS upload_count"), expr("max(uploaded_at) AS last_uploaded_at")
    )


def _succeeded_files(status: DataFrame, keep_repeats: bool = False) -> DataFrame:
    return explode_source_files(status.filter("status = 'succeeded'"), keep_repeats)


def unreported_files(submitted: DataFrame, status: DataFrame) -> DataFrame:
    """Return submitted files that don't appear in any success or failure notice."""
    reported = explode_source_files(status).select("source_file").distinct()
    return submitted_files(submitted).join(reported, "source_file", "left_anti")


def unfinished_files(submitted: DataFrame, status: DataFrame) -> DataFrame:
    """Return submitted files with no success notice since their latest upload."""
    finished = (
        _succeeded_files(status)
        .groupBy("source_file")
        .agg(F.max("sent_at").alias("finished_at"))
    )
    files = submitted_files(submitted).join(finished, "source_file", "left")
    return files.filter("finished_at IS NULL OR finished_at < last_uploaded_at").drop(
        "finished_at"
    )


def file_delivery_status(submitted: DataFrame, status: DataFrame) -> DataFrame:
    """Return the delivery status and latest output path of each submitted file."""
    reported = (
        explode_source_files(status)
        .groupBy("source_file")
        .agg(
            expr("count_if(status = 'succeeded') AS successes"),
            expr("count_if(status = 'failed') AS failures"),
            expr("max(struct(sent_at, message_id, status)) AS latest"),
            expr(
                "max(struct(sent_at, message_id, output_path)) FILTER (WHERE status = 'succeeded') AS result"
            ),
        )
    )
    return (
        submitted_files(submitted)
        .join(reported, "source_file", "left")
        .selectExpr(
            "source_file",
            "upload_count",
            "coalesce(successes, 0) AS successes",
            "coalesce(failures, 0) AS failures",
            "coalesce(latest.status, 'unreported') AS last_status",
            "result.output_path AS last_output_path",
        )
    )


def upload_outcomes(submitted: DataFrame, status: DataFrame) -> DataFrame:
    """Determine each upload's outcome from the notices sent between ``uploaded_at`` and ``overwritten_at``.

    The ``outcome`` is 'succeeded' if any of them reports success, otherwise 'failed', and ``answered_at`` is
    the time of the first notice with that status. An upload with no notice is 'replaced' or 'waiting'.
    Simultaneous uploads to the same path get the same outcome.
    """
    uploads = submitted.selectExpr(
        "upload_id", "object_path AS source_file", "uploaded_at"
    )
    notices = explode_source_files(status).selectExpr(
        "source_file",
        "sent_at AS uploaded_at",
        *(
            f"if(status = '{name}', sent_at, NULL) AS {name}_at"
            for name in ("succeeded", "failed")
        ),
    )
    # Shift overwrite events back by a microsecond, so an upload overwrites earlier uploads but not itself.
    shifted_time = expr("uploaded_at - INTERVAL 1 MICROSECOND")
    overwrites = uploads.drop("upload_id").withColumns(
        {"overwritten_at": col("uploaded_at"), "uploaded_at": shifted_time}
    )
    events = notices.unionByName(overwrites, allowMissingColumns=True)
    outcome = """CASE WHEN coalesce(succeeded_at < overwritten_at, succeeded_at IS NOT NULL) THEN 'succeeded'
        WHEN coalesce(failed_at < overwritten_at, failed_at IS NOT NULL) THEN 'failed'
        WHEN overwritten_at IS NOT NULL THEN 'replaced' ELSE 'waiting' END AS outcome"""
    return aggregate_following_events(
        uploads, events, "source_file", "uploaded_at", F.min
    ).selectExpr(
        *uploads.columns,
        "overwritten_at",
        outcome,
        "CASE outcome WHEN 'succeeded' THEN succeeded_at WHEN 'failed' THEN failed_at END AS answered_at",
    )


def duplicate_results(submitted: DataFrame, status: DataFrame) -> DataFrame:
    """Return files that were matched more times than they were uploaded, with their output paths."""
    matched = (
        _succeeded_files(status, keep_repeats=True)
        .groupBy("source_file")
        .agg(
            expr("count(*) AS times_matched"),
            expr("sort_array(collect_set(output_path)) AS output_paths"),
        )
    )
    files = submitted_files(submitted).drop("last_uploaded_at")
    return files.join(matched, "source_file").filter("times_matched > upload_count")


def dead_letters(status: DataFrame, max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """Return files that failed at least ``max_attempts`` times and never succeeded, with their latest error."""
    return (
        explode_source_files(status)
        .groupBy("source_file")
        .agg(
            expr("count(*) AS failures"),
            expr("every(status = 'failed') AS never_succeeded"),
            expr("max(struct(sent_at, message_id, error)) AS latest"),
        )
        .filter(f"never_succeeded AND failures >= {max_attempts}")
        .selectExpr(
            "source_file",
            "failures",
            "latest.sent_at AS last_failed_at",
            "latest.error AS last_error",
        )
    )


def count_failures_by_cause(status: DataFrame) -> DataFrame:
    """Count failure notices by day and error class, which is parsed from the last line of the traceback."""
    last_line = r"substring_index(nullif(rtrim(' \t\r\n', error), ''), '\n', -1)"
    failures = status.filter("status = 'failed'").selectExpr(
        "date(sent_at) AS sent_date",
        rf"btrim(substring_index({last_line}, ':', 1), ' \t\r') AS error_class",
        "source_files",
    )
    return (
        failures.selectExpr(
            "sent_date",
            "error_class",
            "posexplode_outer(source_files) AS (place, source_file)",
        )
        .groupBy("sent_date", "error_class")
        .agg(
            expr("count_if(coalesce(place, 0) = 0) AS notice_count"),
            expr("count(DISTINCT source_file) AS file_count"),
        )
    )


def summarize_announced_reads(arrivals: DataFrame, tiles: DataFrame) -> DataFrame:
    """Return each path's arrival count (``times_named``), total ``rows_read`` across arrivals, and bounding box."""
    arrival_counts = arrivals.groupBy(col("object_path").alias("source_file")).agg(
        expr("count(*) AS times_named")
    )
    extent = (
        f"{field[1:]}(nanvl(double(geometry_bbox.{field}), NULL)) AS {field}"
        for field in boxes.BOX_FIELDS
    )
    file_stats = tiles.groupBy("source_file").agg(
        expr("count(*) AS tile_rows"), *map(expr, extent)
    )
    return arrival_counts.join(file_stats, "source_file", "left").selectExpr(
        "source_file",
        "times_named",
        "times_named * coalesce(tile_rows, 0) AS rows_read",
        *boxes.BOX_FIELDS,
    )


def reconcile_events(submitted: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Return the paths that don't match between uploads and events.

    The ``finding`` is 'no_event', 'no_upload', or 'encoded' if the event's key only matches after decoding.
    """
    uploaded = submitted.select("object_path").distinct()
    event_paths = with_decoded_path(
        arrivals.select("object_path", "bucket", "object_key").distinct()
    )
    event_paths = materialize(event_paths.select("object_path", "decoded_path"))
    path_variants = event_paths.selectExpr(
        "explode(array(object_path, decoded_path)) AS object_path"
    )
    unmatched_uploads = uploaded.join(
        path_variants, "object_path", "left_anti"
    ).selectExpr("object_path", "'no_event' AS finding")
    unmatched_events = (
        event_paths.join(uploaded, "object_path", "left_anti")
        .join(
            uploaded.selectExpr("object_path AS decoded_path", "'encoded' AS finding"),
            "decoded_path",
            "left",
        )
        .groupBy("object_path")
        .agg(expr("coalesce(max(finding), 'no_upload')"))
    )
    return unmatched_uploads.union(unmatched_events)


def subscriber_notice_delay(
    subscriptions: DataFrame, tiles: DataFrame, status: DataFrame
) -> DataFrame:
    """Count matched files and those with no success notice per subscription key, along with the maximum delay."""
    landing_times = tiles.groupBy("source_file").agg(
        F.max("landed_at").alias("landed_at")
    )
    delays = (
        look_up(
            _succeeded_files(status).select("source_file", "sent_at"),
            landing_times,
            "source_file",
        )
        .filter("sent_at >= landed_at")
        .groupBy("source_file")
        .agg(F.min(times.millis_between("landed_at", "sent_at")).alias("delay_ms"))
    )
    matched = (
        match_pairs(subscriptions, tiles, "source_file")
        .select("aoi_key", "source_file")
        .distinct()
    )
    return (
        look_up(matched, materialize(delays), "source_file", "left", skewed_like=tiles)
        .groupBy("aoi_key")
        .agg(
            expr("count(*) AS matched_files"),
            expr("count_if(delay_ms IS NULL) AS unannounced_files"),
            expr("max(delay_ms) AS max_delay_ms"),
        )
    )


def notice_latency(
    submitted: DataFrame, status: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Compute daily percentiles of the latency from upload to success notice, with a rank error of ``1 / accuracy``."""
    successes = _succeeded_files(status).selectExpr(
        "source_file AS object_path", "sent_at"
    )
    uploads = submitted.select("object_path", "uploaded_at")
    uploads_with_notice = with_next_event(
        uploads, successes, "object_path", "uploaded_at", "sent_at"
    )
    daily = (
        uploads_with_notice.withColumn(
            "latency_ms", times.millis_between("uploaded_at", "sent_at")
        )
        .groupBy(expr("date(uploaded_at) AS upload_date"))
        .agg(
            expr("count(*) AS upload_count"),
            expr("count(latency_ms) AS answered_count"),
            expr(
                f"percentile_approx(latency_ms, array(0.5, 0.95, 0.99), {accuracy}) AS cuts"
            ),
        )
    )
    return daily.selectExpr(
        "* EXCEPT (cuts)", "cuts[0] AS p50_ms", "cuts[1] AS p95_ms", "cuts[2] AS p99_ms"
    )
