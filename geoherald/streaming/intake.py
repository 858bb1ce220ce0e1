"""Stream the uploads to a directory, with one row per file version and a limit per micro-batch.

Spark's file source can't monitor the directory directly. It tracks only paths, so it misses
overwrites, and it skips empty files and names that start with ``_``. Instead, executors list the
directory and compare each file's size and modification time with a log of known versions. New versions
are logged and written to manifest files under ``pages``, one per batch, and the file source reads whole
manifests per micro-batch. Offsets therefore track (path, version), and a replayed batch has the same rows.

If ``settle_seconds`` is set, a version is accepted only if it is unchanged in two listings that far apart. This
skips files still being written. If the interval covers the store's timestamp resolution, every later overwrite
has a different fingerprint, so none is missed. The store's clock is never compared with any other clock.
"""

from time import sleep

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from geoherald.session import materialize, scratch_space
from geoherald.sources import folders, parquet_files
from geoherald.sources.logs import AppendLog
from geoherald.sources.tables import to_ddl
from geoherald.streaming.runner import Pace, TableReader, with_batch_keys

UPLOAD_SCHEMA = {
    "source_file": "string",
    "version": "int",
    "stamp": "string",
    "landed_at": "timestamp_ntz",
}


def _latest_versions(seen: DataFrame) -> DataFrame:
    """Keep only each file's latest version, which is all polling needs, so that frequent overwrites don't slow it down."""
    latest_agg = expr("max(struct(version, stamp, landed_at, batch_key)) AS latest")
    return seen.groupBy("source_file").agg(latest_agg).select("source_file", "latest.*")


class FolderIntake:
    """Track file versions under ``path``. ``list_files`` must return ``source_file``, ``stamp`` and ``landed_at``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        list_files: TableReader,
        pace: Pace = Pace(),
    ):
        self._spark = spark
        self._list_files = list_files
        self._pace = pace
        self._path = folders.qualify_path(spark, path)
        self._seen = AppendLog(
            spark,
            f"{path}/seen",
            UPLOAD_SCHEMA | {"batch_key": "string"},
            arrange=_latest_versions,
        )

    def look(self) -> None:
        """Poll the directory once and enqueue all new file versions. An interrupted poll is completed first."""
        poll_id = (folders.read_json(f"{self._path}/looks.json") or {"queued": 0})[
            "queued"
        ]
        if self._seen.has(f"{poll_id:010d}"):
            self._queue(poll_id)
            poll_id += 1
        with scratch_space(self._spark):
            new_versions = self._settled(materialize(self._new_versions()))
            entry_key = f"{poll_id:010d}"
            if count := new_versions.count():
                self._seen.append(
                    entry_key,
                    with_batch_keys(
                        new_versions,
                        count,
                        ["landed_at", "source_file"],
                        entry_key,
                        self._pace,
                    ),
                )
                self._queue(poll_id)

    def stream(self) -> DataFrame:
        """Stream the queued versions, numbered from 1 per path, up to ``pace.batches_at_once`` manifests per micro-batch.

        Every trigger also emits an all-null heartbeat row, so the consumer can call :meth:`look` when the queue is empty.
        """
        folders.make_folder(self._spark, f"{self._path}/pages")
        # Archive processed manifests so that each trigger lists only the backlog.
        options = {
            "cleanSource": "archive",
            "sourceArchiveDir": f"{self._path}/archive",
        }
        options["maxFilesPerTrigger"] = self._pace.batches_at_once
        manifests = self._spark.readStream.schema(to_ddl(UPLOAD_SCHEMA)).options(
            **options
        )
        manifests = manifests.parquet(folders.literal(f"{self._path}/pages"))
        heartbeats = (
            self._spark.readStream.format("rate-micro-batch")
            .options(rowsPerBatch=1, numPartitions=1)
            .load()
        )
        return manifests.unionByName(heartbeats.select(), allowMissingColumns=True)

    def _new_versions(self) -> DataFrame:
        latest_df = (
            self._seen.read()
            .groupBy("source_file")
            .agg(expr("max(struct(version, stamp)) AS latest"))
        )
        changed_df = (
            self._list_files()
            .join(latest_df, "source_file", "left")
            .filter("stamp IS DISTINCT FROM latest.stamp")
        )
        return changed_df.withColumn(
            "version", expr("coalesce(latest.version, 0) + 1")
        ).select(*UPLOAD_SCHEMA)

    def _settled(self, versions: DataFrame) -> DataFrame:
        if not self._pace.settle_seconds or versions.isEmpty():
            return versions
        sleep(self._pace.settle_seconds)
        return materialize(
            versions.join(self._list_files(), ["source_file", "stamp"], "left_semi")
        )

    def _queue(self, poll_id: int) -> None:
        parquet_files.write_file_per_key(
            self._seen.read_entry(f"{poll_id:010d}"), "batch_key", f"{self._path}/pages"
        )
        folders.write_json_atomic(f"{self._path}/looks.json", {"queued": poll_id + 1})
