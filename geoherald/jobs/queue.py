"""Process queue messages in batches, retry them individually, and redrive those that exhausted their deliveries.

Regardless of the number of batches, each required file is matched once in a single spatial join, and
its tile lists are then fanned out to the batches that reference it. If the join crashes, its input is
bisected to isolate the offending files, which are then treated as invalid.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from geoherald.deployment import Deployment
from geoherald.jobs.compare import deliver_per_file
from geoherald.jobs.outbox import RESULT_SCHEMA, Outbox
from geoherald.jobs.publishing import CurrentSubscriptions
from geoherald.jobs.recovery import (
    MatchResult,
    match_with_recovery,
    rerun_if_files_change,
)
from geoherald.operators import events, matching, notices, traffic
from geoherald.operators.skew import join_many_to_many, look_up
from geoherald.session import materialize
from geoherald.sources.logs import AppendLog
from geoherald.sources.tile_stores import TileStore

MAX_BATCH_TILES = 1_000
UNRECOVERED_MESSAGE_SCHEMA = {
    "message_id": "string",
    "source_file": "string",
    "outcome": "string",
    "body": "string",
}


def _decode_file_events(messages: DataFrame, prefix: str) -> DataFrame:
    deliveries = messages.select(
        "receipt_handle",
        "event_source_arn",
        "message_id",
        "batch_id",
        "batch_pos",
        "body",
    )
    file_events = events.with_source_files(deliveries, prefix)
    return materialize(
        file_events.withColumn("body", expr("if(kind = 'malformed', body, NULL)"))
    )


def _get_file_references(df: DataFrame, *key_columns: str) -> DataFrame:
    """Return one row per ``source_file`` reference in each unit of work, as identified by ``key_columns``."""
    return df.selectExpr(*key_columns, "explode(source_files) AS source_file")


def _get_tile_lists_per_unit(matched: MatchResult, file_refs: DataFrame) -> DataFrame:
    """Merge tile lists per unit of work. Repeated references to a file are not deduplicated."""
    key_columns = [column for column in file_refs.columns if column != "source_file"]
    joined_lists = join_many_to_many(matched.lists, file_refs, "source_file")
    return materialize(matching.merge_tile_lists(joined_lists, *key_columns))


def _compute_batch_outcomes(file_events: DataFrame, files: DataFrame) -> DataFrame:
    """Return the outcome of each batch with files or an error. Any malformed message or invalid file fails its batch."""
    file_errors = (
        look_up(
            _get_file_references(file_events, "batch_id"),
            files.filter("fault IS NOT NULL"),
            "source_file",
        )
        .groupBy("batch_id")
        .agg(F.min("error").alias("file_error"))
    )
    outcomes = (
        events.batch_source_files(file_events, stop_at_malformed=True)
        .filter("error IS NOT NULL OR size(source_files) > 0")
        .join(file_errors, "batch_id", "left")
        .selectExpr("batch_id", "source_files", "coalesce(error, file_error) AS error")
        .withColumn("batch_key", expr("concat('batch-', batch_id)"))
    )
    return materialize(outcomes)


@rerun_if_files_change
def handle_batches(
    root: str,
    prefix: str | None,
    messages: DataFrame,
    store: TileStore,
    subscriptions: DataFrame | None = None,
) -> DataFrame:
    """Write each batch's result and notice, and acknowledge the messages of batches that didn't fail.

    ``subscriptions`` defaults to the deployment's published table. Returns ``batch_id``, ``aois``
    and ``tiles`` for the batches completed by this run.
    """
    outbox = Outbox.open(messages.sparkSession, Deployment(root, prefix))
    with outbox.logging_errors("batches"):
        if subscriptions is None:
            subscriptions = CurrentSubscriptions(outbox.spark, outbox.deployment)()
        file_events = _decode_file_events(messages, prefix)
        fetched = store.fetch(_get_file_references(file_events))
        outcomes = _compute_batch_outcomes(file_events, fetched.files)
        pending_files = _get_file_references(
            outbox.unsent(outcomes).filter("error IS NULL")
        )
        matched = match_with_recovery(outbox, fetched, pending_files, subscriptions)
        if matched.has_crashed_files:
            outcomes = _compute_batch_outcomes(file_events, matched.files)
        unsent = outbox.unsent(outcomes)
        results = _get_tile_lists_per_unit(
            matched,
            _get_file_references(
                unsent.filter("error IS NULL"), "batch_id", "batch_key"
            ),
        )
        outbox.write_results(results.drop("batch_id"), unsent)
    outbox.notify(unsent)
    outbox.acknowledge(
        file_events.join(outcomes.filter("error IS NOT NULL"), "batch_id", "left_anti")
    )
    return results.drop("batch_key")


@rerun_if_files_change
def compare_sound_files(
    root: str,
    prefix: str | None,
    messages: DataFrame,
    store: TileStore,
    subscriptions: DataFrame | None = None,
) -> DataFrame:
    """Like :func:`handle_batches`, but fail invalid files individually and quarantine malformed messages.

    Each batch gets one result and one success notice for its valid files and a failure notice for its
    invalid files, and all its messages are acknowledged. Returns ``batch_id`` with either a ``failed_file``
    and its ``cause``, or ``aois`` and ``tiles`` read back from the notice's output path, including for batches
    completed by earlier runs. The time from messages to notices is logged to the deployment's ``run_times``.
    """
    outbox = Outbox.open(messages.sparkSession, Deployment(root, prefix))
    with outbox.logging_errors("sound-files"), outbox.logging_time("sound-files"):
        if subscriptions is None:
            subscriptions = CurrentSubscriptions(outbox.spark, outbox.deployment)()
        file_events = _decode_file_events(messages, prefix)
        outbox.malformed_messages.append_new(
            file_events.filter("kind = 'malformed'"), "receipt_handle"
        )
        file_refs = _get_file_references(
            file_events, "batch_id", "concat('files-of-batch-', batch_id) AS batch_key"
        )
        pending_files = outbox.unsent(
            file_refs.withColumn("error", lit(None).cast("string"))
        )
        matched = match_with_recovery(
            outbox, store.fetch(file_refs), pending_files, subscriptions
        )
        file_statuses = matched.files.select("source_file", "state", "fault", "error")
        file_refs = materialize(look_up(file_refs, file_statuses, "source_file"))
        valid_files = file_refs.filter("fault IS NULL")
        invalid_files = file_refs.filter("fault IS NOT NULL").distinct()
        unsent = materialize(
            outbox.unsent(notices.split_outcomes(valid_files.union(invalid_files)))
        )
        outbox.write_results(
            _get_tile_lists_per_unit(
                matched,
                _get_file_references(unsent.filter("error IS NULL"), "batch_key"),
            ),
            unsent,
        )
        outbox.notify(unsent)
    outbox.acknowledge(file_events)

    matches = look_up(
        outbox.announced_results(),
        valid_files.select("batch_key", "batch_id").distinct(),
        "batch_key",
    )
    failures = invalid_files.selectExpr(
        "batch_id",
        "source_file AS failed_file",
        "state AS cause",
        "NULL AS aois",
        "array() AS tiles",
    )
    return failures.unionByName(matches.drop("batch_key"), allowMissingColumns=True)


def publish_batch_status(
    deployment: Deployment, messages: DataFrame, store: TileStore
) -> DataFrame:
    """Compute each batch's outcome without matching, write its notice idempotently, and return the notices.

    Notices go to the separate ``batch_status`` table so :func:`handle_batches` doesn't treat the batches as completed.
    """
    outbox = Outbox(messages.sparkSession, deployment, status_table="batch_status")
    file_events = _decode_file_events(messages, deployment.prefix)
    outcomes = _compute_batch_outcomes(
        file_events, store.fetch(_get_file_references(file_events)).files
    )
    outbox.notify(outbox.unsent(outcomes))
    stored_notices = outbox.status.read().join(
        outcomes.select("batch_id", "batch_key"), "batch_key"
    )
    return stored_notices.select("batch_id", "status", "source_files", "notice")


@rerun_if_files_change
def retry_by_message(
    deployment: Deployment,
    messages: DataFrame,
    store: TileStore,
    subscriptions: DataFrame,
    max_batch_tiles: int = MAX_BATCH_TILES,
) -> DataFrame:
    """Retry failed or oversized batches, writing a separate result and notice for each message.

    Messages are evaluated in order: the first with an error is 'failed' and later ones stay 'untried' for
    the queue to redeliver. Returns every message in those batches with its ``status`` and match counts.
    """
    outbox = Outbox(messages.sparkSession, deployment)
    file_events = _decode_file_events(messages, deployment.prefix)
    fetched = store.fetch(_get_file_references(file_events))
    retried = materialize(
        _get_retried_messages(file_events, fetched.files, max_batch_tiles)
    )
    with outbox.logging_errors("retry"):
        matched = match_with_recovery(
            outbox,
            fetched,
            _get_file_references(retried.filter("status = 'succeeded'")),
            subscriptions,
        )
        if matched.has_crashed_files:
            retried = materialize(
                _get_retried_messages(
                    retried.select(file_events.columns), matched.files, 0
                )
            )
        succeeded = retried.filter("status = 'succeeded'")
        results = _get_tile_lists_per_unit(
            matched, _get_file_references(succeeded, "batch_key")
        )
        outbox.write_results(results.select("batch_key", *RESULT_SCHEMA), succeeded)

    failures = events.batch_source_files(retried).drop("error")
    failures = failures.join(
        retried.filter("status = 'failed'").drop("source_files"), "batch_id"
    )
    outcome_columns = ["batch_key", "source_files", "error"]
    outbox.notify(
        outbox.unsent(
            succeeded.select(outcome_columns).union(failures.select(outcome_columns))
        )
    )
    outbox.acknowledge(
        retried.filter("status IN ('succeeded', 'skipped')").drop("batch_key")
    )

    match_counts = results.groupBy("batch_key").agg(
        expr("sum(size(tiles)) AS pairs"), expr("count(*) AS keys")
    )
    return retried.join(match_counts, "batch_key", "left").selectExpr(
        "batch_id",
        "batch_pos",
        "status",
        "source_files",
        "if(status = 'succeeded', coalesce(pairs, 0), NULL) AS pair_count",
        "if(status = 'succeeded', coalesce(keys, 0), NULL) AS aoi_count",
    )


def _get_retried_messages(
    file_events: DataFrame, files: DataFrame, max_batch_tiles: int
) -> DataFrame:
    message_stats = (
        look_up(
            _get_file_references(file_events, "batch_id", "batch_pos"),
            files,
            "source_file",
        )
        .groupBy("batch_id", "batch_pos")
        .agg(F.sum("tile_rows").alias("tile_rows"), F.min("error").alias("error"))
    )
    enriched_events = file_events.join(message_stats, ["batch_id", "batch_pos"], "left")
    enriched_events = enriched_events.withColumn(
        "error", expr("coalesce(concat('MalformedMessage: ', reason), error)")
    )
    batches = enriched_events.groupBy("batch_id").agg(
        expr("min(batch_pos) FILTER (WHERE error IS NOT NULL) AS first_bad"),
        expr(
            f"count(*) > 1 AND (count(error) > 0 OR sum(tile_rows) > {max_batch_tiles}) AS is_retried"
        ),
    )
    status_expr = """CASE WHEN batch_pos = first_bad THEN 'failed' WHEN batch_pos > first_bad THEN 'untried'
        WHEN size(source_files) = 0 THEN 'skipped' ELSE 'succeeded' END AS status"""
    return enriched_events.join(batches.filter("is_retried"), "batch_id").selectExpr(
        "*",
        status_expr,
        "concat('batch-', batch_id, '-message-', batch_pos) AS batch_key",
    )


@rerun_if_files_change
def redrive_exhausted(
    deployment: Deployment,
    messages: DataFrame,
    store: TileStore,
    subscriptions: DataFrame,
) -> DataFrame:
    """Replay messages that exhausted their delivery attempts, this time with decoded object keys.

    Each recovered file gets a result and a notice; everything else goes to ``dead_letters/unrecovered``.
    Returns an ``outcome`` per message and file: 'recovered', 'missing', 'unreadable', 'crashed' or 'malformed'.
    """
    outbox = Outbox(messages.sparkSession, deployment)
    classified = events.filter_arrivals(
        events.classify_messages(traffic.exhausted_messages(messages)),
        deployment.prefix,
    )
    records = events.with_decoded_path(
        events.explode_storage_records(classified, keep_messages_without=True)
    )
    replayed = records.filter("kind = 'malformed' OR decoded_path IS NOT NULL")
    replayed = materialize(
        replayed.selectExpr(
            "message_id", "decoded_path AS source_file", "body"
        ).distinct()
    )

    paths = replayed.filter("source_file IS NOT NULL").selectExpr(
        "source_file", "message_id AS version"
    )
    fetched = store.fetch(paths)
    matched = deliver_per_file(
        outbox, replace(fetched, files=fetched.usable_files), paths, subscriptions
    )
    report = (
        replayed.join(
            matched.files.unionByName(fetched.files.filter("fault IS NOT NULL")),
            "source_file",
            "left",
        )
        .join(
            matched.lists.groupBy("source_file").agg(expr("sum(size(tiles)) AS pairs")),
            "source_file",
            "left",
        )
        .withColumn(
            "outcome",
            expr("if(source_file IS NULL, 'malformed', coalesce(fault, 'recovered'))"),
        )
    )
    dead_letters = AppendLog(
        outbox.spark,
        deployment.path("dead_letters", "unrecovered"),
        UNRECOVERED_MESSAGE_SCHEMA,
    )
    dead_letters.append_new(report.filter("outcome != 'recovered'"), "message_id")
    return report.selectExpr(
        "message_id",
        "source_file",
        "outcome",
        "if(outcome = 'recovered', coalesce(pairs, 0), NULL) AS pair_count",
    )
