"""Ingest many small, heterogeneous tile files into the single tile table used by backfills and reports."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, expr, lit

from geoherald.deployment import Deployment
from geoherald.jobs.outbox import Outbox
from geoherald.jobs.recovery import rerun_if_files_change
from geoherald.operators.skew import look_up
from geoherald.session import materialize
from geoherald.sources import folders, listing
from geoherald.sources.logs import AppendLog, read_folders
from geoherald.sources.tables import SCHEMAS
from geoherald.sources.tile_stores import TileFiles

_FILE_RECORD_SCHEMA = {
    "source_file": "string",
    "landed_at": "timestamp_ntz",
    "state": "string",
    "is_loaded": "boolean",
    "tile_rows": "bigint",
    "error": "string",
    "load": "string",
}


def landed_files(spark: SparkSession, deployment: Deployment) -> DataFrame:
    """Return ``source_file``, ``landed_at`` and ``stamp`` (the fingerprint) for each file in the landing folder.

    If the deployment has a bucket, paths use the same S3 URI format as storage events.
    """
    files = listing.list_files(spark, [deployment.landing_folder])
    s3_uri = concat(
        lit(f"s3://{deployment.bucket}/{deployment.prefix}/compare"), "relative_path"
    )
    return files.select(
        (s3_uri if deployment.bucket else files.uri).alias("source_file"),
        "landed_at",
        "stamp",
    )


class IngestedTiles:
    """The deployment's ``tile_table``. Each load commits its tiles and its file manifest atomically.

    An interrupted load therefore leaves the table unchanged, and no file is loaded twice.
    """

    def __init__(self, spark: SparkSession, deployment: Deployment):
        self._outbox = Outbox.open(spark, deployment)
        self._spark = spark
        self._deployment = deployment
        self._path = deployment.path("tile_table")
        self._loads = AppendLog(
            spark, self._path, _FILE_RECORD_SCHEMA, rows_at="/files"
        )

    @rerun_if_files_change
    def load(self, load_name: str, files: DataFrame | None = None) -> bool:
        """Incrementally load new ``files`` (default: :func:`landed_files`), unless ``load_name`` is already committed.

        A file that is corrupt or missing a column contributes no rows and is listed in ``quarantine/files``.
        It is retried once its ``landed_at`` changes. Rows with invalid geometries are loaded as is.
        """
        candidate_files = (
            landed_files(self._spark, self._deployment) if files is None else files
        )
        with self._loads.adding(load_name) as folder:
            is_new = folders.publish(
                self._spark, folder, partial(self._write, load_name, candidate_files)
            )
        rejected_files = self._loads.read_entry(load_name).filter("NOT is_loaded")
        self._outbox.quarantine(
            "files", load_name, rejected_files.drop("is_loaded", "tile_rows", "load")
        )
        return is_new

    def _write(self, load_name: str, candidate_files: DataFrame, folder: str) -> None:
        processed_files = self.files().selectExpr(
            "source_file AS path", "if(is_loaded, NULL, landed_at) AS refused_at"
        )
        is_processed = expr(
            "source_file = path AND (refused_at IS NULL OR refused_at = landed_at)"
        )
        latest_files = candidate_files.groupBy("source_file").agg(
            F.max("landed_at").alias("landed_at")
        )
        new_files = materialize(
            latest_files.join(processed_files, is_processed, "left_anti")
        )
        fetched = TileFiles(self._deployment).fetch(new_files)

        loaded_files = fetched.readable_files.select(
            "source_file", "tile_rows", lit(True).alias("is_loaded")
        )
        manifest = new_files.join(fetched.files.drop("tile_rows"), "source_file").join(
            loaded_files, "source_file", "left"
        )
        manifest = manifest.fillna({"is_loaded": False, "tile_rows": 0}).withColumn(
            "load", lit(load_name)
        )
        manifest = folders.write_table(
            manifest.select(*_FILE_RECORD_SCHEMA), f"{folder}/files"
        )
        tiles = look_up(
            fetched.tiles,
            manifest.filter("is_loaded").select("source_file", "landed_at"),
            "source_file",
        )
        with fetched.unchanged(fetched.files):
            folders.write_once(
                tiles.select(*SCHEMAS["tiles"]).hint("rebalance", "source_file"),
                f"{folder}/tiles",
            )

    def files(self) -> DataFrame:
        """Return every file processed by a load, with its ``state``, ``is_loaded`` flag and ``tile_rows`` count."""
        return self._loads.read()

    def read(self) -> DataFrame:
        load_paths = [
            f"{self._path}/{row.load}/tiles"
            for row in self.files().select("load").distinct().collect()
        ]
        return read_folders(self._spark, load_paths, SCHEMAS["tiles"])
