"""Streaming jobs that match tile files by path, from a watched folder or from any stream of file paths."""

import math
from collections.abc import Callable, Iterator
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, expr, row_number
from pyspark.sql.streaming import StreamingQuery

from geoherald.deployment import Deployment
from geoherald.jobs.batches import BatchMatcher
from geoherald.jobs.ingest import landed_files
from geoherald.jobs.outbox import Outbox
from geoherald.jobs.publishing import CurrentSubscriptions
from geoherald.jobs.recovery import FILE_RESULT_SCHEMA
from geoherald.operators import matching
from geoherald.sources import folders, listing
from geoherald.sources.tile_stores import TileFiles, TileStore
from geoherald.streaming.intake import FolderIntake
from geoherald.streaming.runner import (
    Pace,
    SubscriptionReader,
    TableReader,
    start,
    with_batch_keys,
)


def _split_by_file_version(
    df: DataFrame, batch_key: str
) -> Iterator[tuple[str, DataFrame, int]]:
    """Split a micro-batch into groups with at most one version per file, yielding (key, rows, row count) for each."""
    df = df.filter("source_file IS NOT NULL").repartition("source_file").distinct()
    df = df.withColumn(
        "turn", row_number().over(Window.partitionBy("source_file").orderBy("version"))
    )
    for rank, row_count in sorted(df.groupBy("turn").count().collect()):
        yield batch_key if rank == 1 else f"{batch_key}-turn{rank}", df.filter(
            df.turn == rank
        ).drop("turn"), row_count


def _start_matching_query(
    files: DataFrame,
    query_name: str,
    matcher: BatchMatcher,
    read_subscriptions: SubscriptionReader | None,
    config: Pace,
    when_idle: Callable[[], None] = lambda: None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch to ``matcher``, splitting any that exceed the batch size limit."""
    outbox, matcher = matcher.outbox, replace(
        matcher, parts_at_once=config.parts_at_once
    )
    read_subscriptions = read_subscriptions or CurrentSubscriptions(
        outbox.spark, outbox.deployment
    )

    def process_batch(batch_df: DataFrame, batch_key: str) -> None:
        version_groups = list(_split_by_file_version(batch_df, batch_key))
        for group in version_groups:
            match_group(*group)
        if not version_groups and not config.until_idle:
            when_idle()

    def match_group(group_key: str, group_df: DataFrame, row_count: int) -> None:
        # Persist the batch size limit so a replay splits the micro-batch identically, even if the config has changed.
        limits_path = folders.qualify_path(
            outbox.spark, outbox.deployment.path("attempts", f"{group_key}.json")
        )
        limits = folders.read_json(limits_path) or {"max_messages": config.max_messages}
        folders.write_json_atomic(limits_path, limits)
        batches = with_batch_keys(
            group_df, row_count, ["source_file"], group_key, replace(config, **limits)
        )
        batches = batches.withColumn(
            "batch", expr("bigint(substring_index(batch_key, '-', -1))")
        )
        num_batches = math.ceil(row_count / limits["max_messages"])
        matcher.match_many(
            group_key,
            batches,
            num_batches,
            read_subscriptions,
            may_share=num_batches <= config.batches_at_once,
        )

    return start(files, outbox.deployment, query_name, process_batch, config)


def compare_named_files(
    messages: DataFrame,
    deployment: Deployment,
    store: TileStore,
    read_subscriptions: SubscriptionReader | None = None,
    config: Pace = Pace(),
) -> StreamingQuery:
    """Match the files in a stream's ``source_file`` column, in batches of up to ``config.max_messages``.

    Subscriptions (the published ones by default) are reloaded for each batch. Each batch writes its result,
    sends its notifications and then marks its files as processed. A batch that crashes during matching is
    split, and each successful part goes through those steps independently. A file that crashes
    ``config.max_attempts`` times in isolation gets a failure notification and is dead-lettered, and the
    stream continues. See :func:`geoherald.jobs.batches.read_file_outcomes` for the outcome of each file.
    """
    matcher = BatchMatcher(
        Outbox.open(messages.sparkSession, deployment), store, config.max_attempts
    )
    files = messages.selectExpr("source_file", "int(NULL) AS version")
    return _start_matching_query(files, "named", matcher, read_subscriptions, config)


def _watch_folder(
    query_name: str,
    list_files: TableReader,
    matcher: BatchMatcher,
    read_subscriptions: SubscriptionReader | None,
    config: Pace,
) -> StreamingQuery:
    """Match a folder's files, listing it at startup and, in a long-running query, whenever no batch is pending."""
    intake = FolderIntake(
        matcher.outbox.spark,
        matcher.outbox.deployment.path("intake", query_name),
        list_files,
        config,
    )
    intake.look()
    # One trigger discovers a file and the next matches it, so halve the interval to stay within the latency budget.
    config = replace(config, seconds=config.seconds / 2)
    return _start_matching_query(
        intake.stream(),
        query_name,
        matcher,
        read_subscriptions,
        config,
        when_idle=intake.look,
    )


def watch_landing_folder(
    spark: SparkSession,
    deployment: Deployment,
    config: Pace = Pace(),
    read_subscriptions: SubscriptionReader | None = None,
) -> StreamingQuery:
    """Like :func:`compare_named_files`, but for every upload to the landing folder, regardless of name, depth or size.

    Overwriting a file, even with identical content, creates a new version with its own result and
    notification; earlier ones are retained. Each detected version appears in exactly one notification.
    The notification reports a failure if the file is corrupt, is missing a column, contains an invalid
    geometry, or was overwritten or deleted before it could be processed.
    """
    matcher = BatchMatcher(
        Outbox.open(spark, deployment), TileFiles(deployment), config.max_attempts
    )
    return _watch_folder(
        "watch",
        lambda: landed_files(spark, deployment),
        matcher,
        read_subscriptions,
        config,
    )


def compare_landed(
    spark: SparkSession,
    folder: str,
    deployment: Deployment,
    read_subscriptions: SubscriptionReader | None = None,
    config: Pace = Pace(),
) -> StreamingQuery:
    """Like :func:`watch_landing_folder`, but for any folder and with row-level validation.

    Rows with an invalid geometry are quarantined without failing the file. Rows that have their own
    ``source_file`` value, such as those in repacked files, are reported under that name.
    """

    def list_files() -> DataFrame:
        files = listing.list_files(spark, [folder]).filter(
            ~col("relative_path").rlike(listing.METADATA_PATH_PATTERN.pattern)
        )
        return files.selectExpr("uri AS source_file", "stamp", "landed_at")

    store = TileFiles(deployment, with_origin=True)
    matcher = BatchMatcher(
        Outbox.open(spark, deployment), store, config.max_attempts, row_by_row=True
    )
    return _watch_folder("landed", list_files, matcher, read_subscriptions, config)


def results_per_file(spark: SparkSession, deployment: Deployment) -> DataFrame:
    """Return all results of :func:`compare_landed`, merging the tile lists of files that span multiple batches."""
    return matching.merge_tile_lists(
        Outbox(spark, deployment).read_results(FILE_RESULT_SCHEMA), "source_file"
    )
