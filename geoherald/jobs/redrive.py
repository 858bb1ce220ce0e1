"""Reprocess dead-lettered files, for example after increasing worker memory.

A redrive first logs the dead letters it claims and their batch assignments. These batches have new keys,
so their crash counts start at zero. Dead letters are never deleted: each is *pending* until a redrive
claims it or its file succeeds in some other way. A file that exhausts its attempts again gets a new one.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from geoherald.deployment import Deployment
from geoherald.jobs.batches import (
    BatchMatcher,
    read_file_outcomes,
    get_finished_files_log,
)
from geoherald.jobs.outbox import DEAD_LETTER_FILE_SCHEMA, Outbox
from geoherald.jobs.publishing import CurrentSubscriptions
from geoherald.operators.deliveries import MAX_ATTEMPTS
from geoherald.operators.matching import Subscriptions
from geoherald.operators.notices import explode_source_files
from geoherald.operators.ordered import with_row_index
from geoherald.session import materialize
from geoherald.sources import folders
from geoherald.sources.logs import AppendLog
from geoherald.sources.tile_stores import TileStore

FILES_PER_BATCH = 100

_REDRIVE_LOG_SCHEMA = {
    "source_file": "string",
    "version": "int",
    "given_up_at": "timestamp_ntz",
    "batch": "bigint",
}


def _get_redrive_log(outbox: Outbox) -> AppendLog:
    return AppendLog(
        outbox.spark,
        outbox.deployment.path("dead_letters", "redriven"),
        _REDRIVE_LOG_SCHEMA,
    )


def get_pending_dead_letters(outbox: Outbox) -> DataFrame:
    """Return the latest dead letter for each file still awaiting a redrive."""
    latest_record = expr("max(struct(given_up_at, attempts, error)) AS latest")
    dead_letters = (
        outbox.dead_files.read()
        .groupBy("source_file")
        .agg(latest_record)
        .select("source_file", "latest.*")
    )
    dead_letters = dead_letters.join(
        _get_redrive_log(outbox).read(), ["source_file", "given_up_at"], "left_anti"
    )
    successes = explode_source_files(
        outbox.status.read().filter("status = 'succeeded'")
    )
    successes = successes.groupBy("source_file").agg(
        F.max("sent_at").alias("succeeded_at")
    )
    dead_letters = dead_letters.join(successes, "source_file", "left")
    return dead_letters.filter(
        "succeeded_at IS NULL OR succeeded_at < given_up_at"
    ).select(*DEAD_LETTER_FILE_SCHEMA)


def _batch_dead_letters(outbox: Outbox, batch_size: int) -> DataFrame:
    """Assign each pending dead letter to a ``batch``, oldest first, and add its file's latest known ``version``."""
    finished_files = get_finished_files_log(outbox.spark, outbox.deployment).read()
    latest_versions = finished_files.groupBy("source_file").agg(
        F.max("version").alias("version")
    )
    dead_letters = materialize(
        get_pending_dead_letters(outbox).join(latest_versions, "source_file", "left")
    )
    indexed_dead_letters = with_row_index(
        dead_letters, ["given_up_at", "source_file"], "place"
    )
    return indexed_dead_letters.withColumn("batch", expr(f"place DIV {batch_size}"))


def redrive_dead_files(
    spark: SparkSession,
    deployment: Deployment,
    store: TileStore,
    read_subscriptions: Callable[[], Subscriptions] | None = None,
    batch_size: int = FILES_PER_BATCH,
    max_attempts: int = MAX_ATTEMPTS,
) -> DataFrame:
    """Match the current version of each file in :func:`get_pending_dead_letters`, writing the usual results and notices.

    Returns ``source_file``, ``state``, ``crashes``, ``aois`` and ``tiles``; a file without matches has one
    row with no tiles. Files in state 'ok' or 'empty' are recovered, and 'crashed' files are dead-lettered
    again. Any other state describes a problem with the file itself, which must then be re-uploaded.

    If the previous redrive was interrupted, this call only resumes it, without repeating its side effects.
    """
    if min(batch_size, max_attempts) < 1:
        raise ValueError("batch_size and max_attempts must be positive.")
    outbox = Outbox.open(spark, deployment)
    read_subscriptions = read_subscriptions or CurrentSubscriptions(spark, deployment)
    checkpoint_uri = folders.qualify_path(
        spark, deployment.path("dead_letters", "redrives.json")
    )
    num_completed = (folders.read_json(checkpoint_uri) or {"completed": 0})["completed"]
    redrive_id = f"redrive-{num_completed:06d}"
    log = _get_redrive_log(outbox)
    matcher = BatchMatcher(outbox, store, max_attempts)
    if not log.has(redrive_id):
        log.append(redrive_id, _batch_dead_letters(outbox, batch_size))

    claimed_files = log.read_entry(redrive_id)
    num_batches = claimed_files.agg(F.max("batch") + 1).first()[0] or 0
    matcher.match_many(
        redrive_id, claimed_files.drop("given_up_at"), num_batches, read_subscriptions
    )
    folders.write_json_atomic(checkpoint_uri, {"completed": num_completed + 1})
    return (
        read_file_outcomes(spark, deployment)
        .filter(col("batch_key").startswith(redrive_id))
        .drop("batch_key", "version")
    )
