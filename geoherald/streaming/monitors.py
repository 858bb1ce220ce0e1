"""Streaming monitors for the run log, the upload log and notifications.

Each monitor merges its input streams into a persisted table that ``read`` can query at any time.
Late-arriving rows update the table rather than being dropped.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, window
from pyspark.sql.streaming import StreamingQuery

from geoherald.deployment import Deployment
from geoherald.functions import aggregates
from geoherald.operators import notices, traffic
from geoherald.operators.ordered import aggregate_following_events
from geoherald.session import materialize
from geoherald.sources.logs import MergedTable
from geoherald.streaming.runner import Pace, start


class FailureWindows:
    """Counts failed runs per function over a sliding window with a one-minute slide interval."""

    _SCHEMA = {
        "function_name": "string",
        "window_start": "timestamp_ntz",
        "runs": "bigint",
        "errors": "bigint",
        "max_duration_ms": "double",
    }

    def __init__(
        self, spark: SparkSession, deployment: Deployment, window_seconds: int = 300
    ):
        self._deployment = deployment
        self._window_seconds = window_seconds
        self._table = MergedTable(
            spark, deployment.path("failure_windows"), self._SCHEMA, self._newest
        )

    @staticmethod
    def _newest(df: DataFrame) -> DataFrame:
        # A window's metrics never decrease, so the maximum is the latest value.
        max_metrics = (
            F.max(name).alias(name) for name in ("runs", "errors", "max_duration_ms")
        )
        return df.groupBy("function_name", "window_start").agg(*max_metrics)

    def follow(self, invocations: DataFrame, config: Pace = Pace()) -> StreamingQuery:
        def process_batch(batch_df: DataFrame, batch_key: str) -> None:
            self._table.merge(batch_key, batch_df)

        windows = (
            traffic.deduplicate_runs(
                invocations.select(
                    "run_id", "function_name", "started_at", "failed", "duration_ms"
                )
            )
            .groupBy(
                "function_name",
                window("started_at", f"{self._window_seconds} seconds", "1 minute"),
            )
            .agg(
                expr("count(*) AS runs"),
                expr("count_if(failed) AS errors"),
                F.max(aggregates.finite_or_null("duration_ms")).alias(
                    "max_duration_ms"
                ),
            )
            .filter("errors > 0")
            .withColumn("window_start", col("window.start"))
        )
        return start(
            windows,
            self._deployment,
            "failures",
            process_batch,
            config,
            output_mode="update",
        )

    def read(self) -> DataFrame:
        return self._table.read()


class OverdueUploads:
    """Tracks submitted uploads with no success notification within ``deadline_seconds``.

    Both streams are merged into one timeline per path, and running totals give each upload's count of on-time
    notifications. This avoids a many-to-many join on high-volume paths and still accounts for late-arriving rows.
    """

    _COUNTS = ("succeeded", "failed")
    _MOMENT = {"object_path": "string", "at": "timestamp_ntz", "upload_id": "bigint"}

    def __init__(
        self, spark: SparkSession, deployment: Deployment, deadline_seconds: int = 300
    ):
        self._deployment = deployment
        self._deadline = deadline_seconds
        schema = self._MOMENT | dict.fromkeys(self._COUNTS, "bigint")
        self._table = MergedTable(
            spark, deployment.path("upload_timeline"), schema, self._per_moment
        )

    def _per_moment(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self._MOMENT).agg(
            *(F.sum(name).alias(name) for name in self._COUNTS)
        )

    def follow(
        self, uploads: DataFrame, raw_notifications: DataFrame, config: Pace = Pace()
    ) -> StreamingQuery:
        def process_batch(batch_df: DataFrame, batch_key: str) -> None:
            self._table.merge(batch_key, batch_df)

        submitted = uploads.filter(self._deployment.is_submitted())
        submitted = submitted.selectExpr(
            "object_path", "uploaded_at AS at", "upload_id"
        )
        notifications = notices.explode_source_files(
            notices.status_table(raw_notifications)
        ).selectExpr(
            "source_file AS object_path",
            "sent_at AS at",
            *(f"int(status = '{name}') AS {name}" for name in self._COUNTS),
        )
        return start(
            submitted.unionByName(notifications, allowMissingColumns=True),
            self._deployment,
            "overdue",
            process_batch,
            config,
        )

    def read(self) -> DataFrame:
        timeline = materialize(self._table.read())
        uploads = timeline.filter("upload_id IS NOT NULL").drop(*self._COUNTS)
        notifications = timeline.filter("upload_id IS NULL").drop("upload_id")
        # A notification counts toward all earlier uploads; a negative delta cancels it for those whose deadline it missed.
        cutoff_expr = (
            f"at - INTERVAL {self._deadline} SECONDS - INTERVAL '0.000001' SECOND"
        )
        deltas = notifications.union(
            notifications.selectExpr(
                "object_path", cutoff_expr, *(f"-{name}" for name in self._COUNTS)
            )
        )
        overdue = aggregate_following_events(
            uploads, deltas, "object_path", "at", F.sum
        ).filter("coalesce(succeeded, 0) = 0")
        failed_count_expr = "coalesce(failed, 0) AS failed_notices"
        return overdue.selectExpr(
            "upload_id", "object_path", "at AS uploaded_at", failed_count_expr
        )


class UploadSessions:
    """Sessionizes each uploader's tile files by inactivity gap. A late-arriving upload can merge two sessions."""

    _SCHEMA = {
        "uploader": "string",
        "first_uploaded_at": "timestamp_ntz",
        "last_uploaded_at": "timestamp_ntz",
        "upload_count": "bigint",
        "total_bytes": "bigint",
    }

    def __init__(self, spark: SparkSession, deployment: Deployment):
        self._deployment = deployment
        self._table = MergedTable(
            spark,
            deployment.path("upload_sessions"),
            self._SCHEMA,
            traffic.merge_sessions,
        )

    def follow(self, uploads: DataFrame, config: Pace = Pace()) -> StreamingQuery:
        def process_batch(batch_df: DataFrame, batch_key: str) -> None:
            self._table.merge(batch_key, batch_df)

        single_upload_sessions = uploads.filter(
            self._deployment.is_submitted()
        ).selectExpr(
            "uploader",
            "uploaded_at AS first_uploaded_at",
            "uploaded_at AS last_uploaded_at",
            "1 AS upload_count",
            "coalesce(size_bytes, 0) AS total_bytes",
        )
        return start(
            single_upload_sessions, self._deployment, "sessions", process_batch, config
        )

    def read(self) -> DataFrame:
        return self._table.read()
