"""Queries that run the batch handler and its recovery jobs, with results, notices and acknowledgements."""

from pyspark.sql import DataFrame, SparkSession

from geoherald.functions.paths import decode_key
from geoherald.jobs import compare, queue, redrive, verification
from geoherald.jobs.outbox import DEAD_LETTER_FILE_SCHEMA, Outbox
from geoherald.jobs.publishing import CurrentSubscriptions
from geoherald.operators import deliveries
from geoherald.plans.workspace import (
    new_deployment,
    read_status_history,
    read_submitted_uploads,
    tile_store,
)
from geoherald.sources.tables import read_table, read_tables, table_path


def handle_queue_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each delivered batch's files together; one invalid input fails the whole batch."""
    deployment = new_deployment(spark, "queue")
    store = tile_store(spark, data_dir)
    messages, subscriptions = read_tables(
        spark, data_dir, "queue_messages", "subscriptions"
    )
    return queue.handle_batches(
        deployment.root, deployment.prefix, messages, store, subscriptions
    )


def result_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the delivered batches, then reconcile each written result against its manifest and notice."""
    deployment = new_deployment(spark, "receipts")
    store = tile_store(spark, data_dir)
    messages, subscriptions = read_tables(
        spark, data_dir, "queue_messages", "subscriptions"
    )
    queue.handle_batches(
        deployment.root, deployment.prefix, messages, store, subscriptions
    )
    return verification.reconcile_results(Outbox(spark, deployment))


def status_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine each batch's status, and publish the notice that consumers expect."""
    messages = read_table(spark, data_dir, "queue_messages")
    return queue.publish_batch_status(
        new_deployment(spark, "status"), messages, tile_store(spark, data_dir)
    )


def retry_batches_by_message(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retry failed or oversized batches one message at a time."""
    messages, subscriptions = read_tables(
        spark, data_dir, "queue_messages", "subscriptions"
    )
    deployment = new_deployment(spark, "retry")
    store = tile_store(spark, data_dir)
    return queue.retry_by_message(deployment, messages, store, subscriptions)


def redrive_exhausted_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redrive messages that exhausted their delivery attempts, using decoded keys, and report which are recoverable."""
    messages, subscriptions = read_tables(
        spark, data_dir, "queue_messages", "subscriptions"
    )
    deployment = new_deployment(spark, "redrive")
    store = tile_store(spark, data_dir)
    return queue.redrive_exhausted(deployment, messages, store, subscriptions)


def redrive_dead_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redrive files dead-lettered by earlier runs, using decoded paths, and report each file's outcome."""
    deployment = new_deployment(spark, "dead-files")
    dead_letters = deliveries.dead_letters(read_status_history(spark, data_dir))
    dead_letters = dead_letters.select(
        decode_key("source_file"), "failures", "last_error", "last_failed_at"
    )
    Outbox(spark, deployment).dead_files.append(
        "past", dead_letters.toDF(*DEAD_LETTER_FILE_SCHEMA)
    )
    subscriptions = CurrentSubscriptions(
        spark, deployment, table_path(data_dir, "subscriptions")
    )
    return redrive.redrive_dead_files(
        spark, deployment, tile_store(spark, data_dir), subscriptions
    )


def compare_isolated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each submitted file independently, so that only invalid files get a failure notice."""
    paths = read_submitted_uploads(spark, data_dir).selectExpr(
        "object_path AS source_file", "uploaded_at AS version"
    )
    subscriptions = read_table(spark, data_dir, "subscriptions")
    deployment = new_deployment(spark, "isolated")
    store = tile_store(spark, data_dir)
    return compare.compare_isolated(deployment, paths, store, subscriptions)


def resume_unfinished_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume processing of submitted files whose latest upload has no success notice."""
    uploads, tiles, subscriptions = read_tables(
        spark, data_dir, "uploads", "tiles", "subscriptions"
    )
    status = read_status_history(spark, data_dir)
    return compare.resume_unfinished(
        new_deployment(spark, "resume"), uploads, status, tiles, subscriptions
    )
