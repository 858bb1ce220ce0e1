"""Publish subscriptions and tiles as GeoParquet to a deployment's standard paths, and load subscriptions."""

import json
import re
from datetime import UTC, datetime
from functools import partial
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession

from geoherald.deployment import Deployment
from geoherald.jobs.outbox import Outbox
from geoherald.operators.features import normalize_features
from geoherald.operators.grid import Measured
from geoherald.operators.matching import profile_subscriptions
from geoherald.operators.skew import JoinLimits
from geoherald.session import materialize
from geoherald.sources import folders, listing, tables
from geoherald.sources.geoparquet import write_geoparquet
from geoherald.sources.logs import read_folders

TILES_PER_FILE = 1_000
_VERSIONED_FILE_PATTERN = re.compile(r"-edition-(\d{8}T\d{12})\.parquet$")


def _filter_readable_features(
    deployment: Deployment, kind: str, entry_name: str, features: DataFrame
) -> DataFrame:
    tables.require_columns(features, "pk_and_model", "geometry")
    normalized = materialize(normalize_features(features))
    Outbox(features.sparkSession, deployment).quarantine(
        kind, entry_name, normalized.filter("state = 'unreadable'")
    )
    return normalized.filter("state != 'unreadable'").drop("state")


def publish_tiles(
    deployment: Deployment,
    name: str,
    tiles: DataFrame,
    tiles_per_file: int = TILES_PER_FILE,
) -> str:
    """Atomically write tiles as evenly sized files to ``compare/<name>`` and return that folder.

    If the folder already contains unmanaged files, raise an error without writing or moving anything.
    """
    folder = f"{deployment.landing_folder}/{name}"
    folders.require_managed_folder(folders.qualify_path(tiles.sparkSession, folder))
    write_geoparquet(
        _filter_readable_features(deployment, "tiles", name, tiles),
        folder,
        tiles_per_file,
    )
    return folder


def publish_subscriptions(deployment: Deployment, subscriptions: DataFrame) -> None:
    """Replace the deployment's subscription table, archiving the previous version in ``subs/earlier``.

    An immutable, versioned copy is also written to ``subs/editions`` so in-flight batches have a stable path to read.
    """
    spark = subscriptions.sparkSession
    version = f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}"
    readable_features = _filter_readable_features(
        deployment, "subscriptions", version, subscriptions
    )
    write_geoparquet(readable_features, deployment.path("subs", "editions", version))
    with folders.staging_folder(spark, deployment.path("subs")) as staging_path:
        write_geoparquet(
            readable_features, f"{staging_path}/table", label=f"edition-{version}"
        )
        if folders.exists(spark, deployment.subscriptions):
            folders.rename(
                spark,
                deployment.subscriptions,
                deployment.path("subs", "earlier", version),
            )
        folders.rename(spark, f"{staging_path}/table", deployment.subscriptions)


def _resolve_subscriptions_path(spark: SparkSession, deployment: Deployment) -> str:
    """Return the subscription table path, or the latest archived version if a publish is between its two renames."""
    if not folders.exists(spark, deployment.subscriptions):
        for version in folders.children(spark, deployment.path("subs", "earlier"))[-1:]:
            return deployment.path("subs", "earlier", version)
    return deployment.subscriptions


def _list_file_versions(uri: str) -> list[tuple[str, str]]:
    files = (
        file
        for file in listing.walk(uri)
        if not listing.METADATA_PATH_PATTERN.search(file["relative_path"])
    )
    return sorted((file["uri"], file["stamp"]) for file in files)


def _get_or_create_snapshot(
    spark: SparkSession, deployment: Deployment, path: str | None
) -> str:
    """Return the path of the version encoded in the table's file names, or else of a snapshot of its current files."""
    uri = folders.qualify_path(
        spark, path or _resolve_subscriptions_path(spark, deployment)
    )
    file_versions = _list_file_versions(uri)
    table_versions = {
        match and match[1]
        for match in (_VERSIONED_FILE_PATTERN.search(file) for file, _ in file_versions)
    }
    if not path and len(table_versions) == 1 and None not in table_versions:
        return deployment.path("subs", "editions", *table_versions)

    def write_snapshot(folder: str) -> None:
        tables.read_parquet(spark, [uri], tables.FEATURE_SCHEMA).write.options(
            **folders.PARQUET_OPTIONS
        ).parquet(folder)
        if _list_file_versions(uri) != file_versions:
            raise OSError(f"{uri} was replaced while it was being copied")

    snapshot_path = deployment.path(
        "subs", "snapshots", sha256(json.dumps(file_versions).encode()).hexdigest()[:32]
    )
    try:
        folders.publish(spark, snapshot_path, write_snapshot)
    except Exception:
        if _list_file_versions(uri) == file_versions:
            raise
        return _get_or_create_snapshot(spark, deployment, path)
    return snapshot_path


def load_subscriptions(spark: SparkSession, deployment: Deployment) -> DataFrame:
    """Load an immutable copy of the deployment's subscription table, so reads are repeatable even if it is replaced.

    Uses the published version, or a snapshot if another tool wrote the table. Each version is copied only once.
    """
    return read_folders(
        spark, [_get_or_create_snapshot(spark, deployment, None)], tables.FEATURE_SCHEMA
    )


class CurrentSubscriptions:
    """Callable that returns the subscriptions at ``path`` (default: the deployment's table), profiled for matching.

    Each call lists the table's files, so a replaced table is picked up immediately. Each version is copied
    and profiled only once, even across restarts, so a call runs no Spark job if the table is unchanged.
    """

    def __init__(
        self, spark: SparkSession, deployment: Deployment, path: str | None = None
    ):
        self._spark = spark
        self._deployment = deployment
        self._path = path
        self._latest: dict[str, Measured] = {}

    def __call__(self) -> Measured:
        snapshot_path = _get_or_create_snapshot(
            self._spark, self._deployment, self._path
        )
        cache_key = f"{snapshot_path.rpartition('/')[2]}-{JoinLimits.of(self._spark).inline_bytes}"
        if cache_key not in self._latest:
            write_stats = partial(
                folders.write_table,
                target=self._deployment.path("subs", "censuses", cache_key),
            )
            self._latest = {
                cache_key: profile_subscriptions(
                    read_folders(self._spark, [snapshot_path], tables.FEATURE_SCHEMA),
                    write_stats,
                )
            }
        return self._latest[cache_key]
