"""Match tile files against the subscriptions, without a queue."""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, from_json, greatest, lit

from geoherald.deployment import Deployment
from geoherald.functions import times
from geoherald.jobs.outbox import RESULT_SCHEMA, Outbox
from geoherald.jobs.publishing import publish_tiles
from geoherald.jobs.recovery import (
    MatchResult,
    match_with_recovery,
    rerun_if_files_change,
)
from geoherald.operators import deliveries, matching, notices
from geoherald.operators.matching import Subscriptions
from geoherald.operators.skew import look_up
from geoherald.session import materialize
from geoherald.sources import commits, folders, listing, tables
from geoherald.sources.tile_stores import FetchResult, TileStore


def compare_files(
    spark: SparkSession,
    subscriptions_path: str,
    tile_paths: Sequence[str],
    output_path: str,
    page_size: int | None = None,
) -> dict:
    """Match the tile files as one batch, write the tiles per area to a new folder, and return the notice.

    Rows with unreadable geometry are written to the output's hidden ``_quarantine`` folder.
    ``page_size`` paginates long lists across rows, for batches in which one area has millions of tiles.
    """
    subscriptions = tables.read_parquet(
        spark, [subscriptions_path], tables.FEATURE_SCHEMA
    )
    tiles = tables.read_tile_files(spark, tile_paths)
    output_uri = folders.qualify_path(spark, output_path)
    folders.require_managed_folder(output_uri)
    if folders.is_published(output_uri):
        raise FileExistsError(output_path)

    pairs, unreadable = matching.match_and_quarantine(subscriptions, tiles)
    result = (
        matching.build_paged_tile_lists(pairs, page_size)
        if page_size
        else matching.build_tile_lists(pairs)
    )
    commits.commit_table(result, output_uri, _quarantine=unreadable)
    outcome = folders.single_row_df(spark).select(
        lit("succeeded").alias("status"),
        from_json(lit(json.dumps(list(tile_paths))), "array<string>").alias(
            "source_files"
        ),
        lit(output_path).alias("output_path"),
        lit(None).cast("string").alias("error"),
    )
    return json.loads(outcome.select(notices.render_notice()).first()[0])


@rerun_if_files_change
def compare_isolated(
    deployment: Deployment,
    paths: DataFrame,
    store: TileStore,
    subscriptions: Subscriptions,
    max_attempts: int = deliveries.MAX_ATTEMPTS,
) -> DataFrame:
    """Publish a separate result and notice for each ``source_file``, so an invalid file doesn't fail the others.

    A file also fails if it crashes the match ``max_attempts`` times when matched in isolation.
    Returns ``source_file``, ``status``, ``aois`` and ``tiles``. A file without matches gets one row with no tiles.
    An optional ``version`` column distinguishes uploads of the same path, so that an overwritten file is matched again.
    """
    paths = (
        paths if "version" in paths.columns else paths.withColumn("version", lit(""))
    )
    outbox = Outbox(paths.sparkSession, deployment)
    matched = deliver_per_file(
        outbox, store.fetch(paths), paths, subscriptions, max_attempts
    )
    unmatched = matched.files.join(
        matched.lists.select("source_file").distinct(), "source_file", "left_anti"
    )
    return matched.lists.selectExpr(
        "source_file", "'succeeded' AS status", *RESULT_SCHEMA
    ).union(
        unmatched.selectExpr(
            "source_file", "if(fault IS NULL, 'succeeded', 'failed')", "NULL", "array()"
        )
    )


def deliver_per_file(
    outbox: Outbox,
    fetched: FetchResult,
    versions: DataFrame,
    subscriptions: Subscriptions,
    max_attempts: int = deliveries.MAX_ATTEMPTS,
) -> MatchResult:
    """Match all usable files, in one join unless that crashes, and publish per file and ``version``."""
    batch_key = expr(
        "concat('file-', md5(concat_ws('@', source_file, max(version)))) AS batch_key"
    )
    with outbox.logging_errors("files"):
        matched = match_with_recovery(
            outbox, fetched, None, subscriptions, max_attempts
        )
        outcomes = matched.files.join(
            versions.groupBy("source_file").agg(batch_key), "source_file"
        )
        outcomes = materialize(
            outbox.unsent(
                outcomes.selectExpr("*", "array(source_file) AS source_files")
            )
        )
        outbox.write_results(
            look_up(matched.lists, outcomes, "source_file").select(
                "batch_key", *RESULT_SCHEMA
            ),
            outcomes,
        )
    outbox.notify(outcomes)
    return matched


def resume_unfinished(
    deployment: Deployment,
    uploads: DataFrame,
    status_history: DataFrame,
    tiles: DataFrame,
    subscriptions: DataFrame,
) -> DataFrame:
    """Backfill after an outage by matching, as one batch, the submitted files that have no success notice yet.

    The deployment's own notices are combined with ``status_history``, so a second run is a no-op.
    """
    outbox = Outbox(uploads.sparkSession, deployment)
    status = status_history.unionByName(outbox.status.read(), allowMissingColumns=True)
    files = materialize(
        deliveries.unfinished_files(uploads.filter(deployment.is_submitted()), status)
    )
    # Timestamp the notice with the start time, so that files uploaded during the run aren't treated as processed.
    started_at = greatest(times.utc_now(), F.max("last_uploaded_at")).cast("string")
    digest, started_at = files.agg(
        expr("hex(bit_xor(xxhash64(source_file, last_uploaded_at)))"), started_at
    ).first()
    if digest is None:
        return folders.empty_table(outbox.spark, tables.to_ddl(RESULT_SCHEMA))

    batch_key = f"resume-{digest}"
    batch_tiles = materialize(look_up(tiles, files, "source_file", "left_semi"))
    with outbox.logging_errors(batch_key):
        pairs, unreadable = matching.match_and_quarantine(subscriptions, batch_tiles)
        outbox.quarantine("features", batch_key, unreadable)
        result = outbox.write_result(batch_key, matching.build_tile_lists(pairs))
    outbox.notify_success(batch_key, files, lit(started_at).cast("timestamp_ntz"))
    return result


def match_boundaries(
    deployment: Deployment, name: str, boundaries: DataFrame, subscriptions: DataFrame
) -> DataFrame:
    """Publish external boundaries (``id``, ``geometry``) as tile files in ``compare/<name>``, and match those files."""
    outbox = Outbox(boundaries.sparkSession, deployment)
    tables.require_columns(boundaries, "id", "geometry")
    folder = publish_tiles(
        deployment, name, boundaries.selectExpr("id AS pk_and_model", "geometry")
    )
    files = listing.list_files(outbox.spark, [folder]).selectExpr("uri AS source_file")
    with outbox.logging_errors(name):
        tiles = tables.read_tile_files(outbox.spark, [folder])
        result = outbox.write_result(name, matching.tiles_per_aoi(subscriptions, tiles))
    outbox.notify_success(name, files)
    return result
