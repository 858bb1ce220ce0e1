"""Write a deployment's outputs: results, notices, acknowledgements and quarantined input.

Jobs write these in that order, and each step skips work completed by an earlier attempt. A job
interrupted at any point can therefore be rerun without data loss or duplicates.
"""

import time
import traceback
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, concat, concat_ws, expr, isnull, lit, when

from geoherald.deployment import Deployment, MissingSettingError
from geoherald.functions import times
from geoherald.operators.features import validate_features
from geoherald.operators.notices import render_notice, split_outcomes
from geoherald.operators.skew import look_up
from geoherald.sources import commits, folders
from geoherald.sources.logs import AppendLog
from geoherald.sources.tables import Schema, to_ddl

RESULT_SCHEMA: Schema = {"aois": "string", "tiles": "array<string>"}
STATUS_SCHEMA: Schema = {
    "message_id": "string",
    "batch_key": "string",
    "sent_at": "timestamp_ntz",
    "status": "string",
    "source_files": "array<string>",
    "output_path": "string",
    "error": "string",
    "notice": "string",
}
ACKNOWLEDGEMENT_SCHEMA: Schema = {
    "receipt_handle": "string",
    "event_source_arn": "string",
}
RUN_ERROR_SCHEMA: Schema = {
    "step": "string",
    "raised_at": "timestamp_ntz",
    "error": "string",
}
RUN_TIME_SCHEMA: Schema = {
    "step": "string",
    "ended_at": "timestamp_ntz",
    "duration_ms": "double",
}
MALFORMED_MESSAGE_SCHEMA: Schema = {
    "receipt_handle": "string",
    "message_id": "string",
    "reason": "string",
    "body": "string",
}
DEAD_LETTER_FILE_SCHEMA: Schema = {
    "source_file": "string",
    "attempts": "int",
    "error": "string",
    "given_up_at": "timestamp_ntz",
}


@dataclass(frozen=True)
class Outbox:
    """Reads and writes a deployment's output tables.

    An *outcome* is a row of ``batch_key``, ``source_files`` and ``error`` (null on success).
    """

    spark: SparkSession
    deployment: Deployment
    status_table: str = "status"

    @classmethod
    def open(cls, spark: SparkSession, deployment: Deployment) -> "Outbox":
        """Validate the deployment settings at job startup and return the outbox.

        If the prefix is missing, write a single failure notice under the root and raise ``MissingSettingError``.
        """
        if not (deployment.root or "").strip():
            raise MissingSettingError(
                "The setting root is missing, so there is nowhere to send a notice."
            )
        if (deployment.prefix or "").strip():
            return cls(spark, deployment)
        error = MissingSettingError("The setting prefix is missing.")
        outcome = folders.single_row_df(spark).select(
            lit("setup").alias("batch_key"),
            array().cast("array<string>").alias("source_files"),
            lit(f"{type(error).__name__}: {error}").alias("error"),
        )
        cls(spark, Deployment(deployment.root, "")).notify(outcome, "setup")
        raise error

    @property
    def status(self) -> AppendLog:
        return AppendLog(
            self.spark, self.deployment.path(self.status_table), STATUS_SCHEMA
        )

    @property
    def acknowledgements(self) -> AppendLog:
        return AppendLog(
            self.spark, self.deployment.path("acknowledged"), ACKNOWLEDGEMENT_SCHEMA
        )

    @property
    def run_errors(self) -> AppendLog:
        return AppendLog(
            self.spark, self.deployment.path("run_errors"), RUN_ERROR_SCHEMA
        )

    @property
    def run_times(self) -> AppendLog:
        return AppendLog(self.spark, self.deployment.path("run_times"), RUN_TIME_SCHEMA)

    @property
    def malformed_messages(self) -> AppendLog:
        return AppendLog(
            self.spark,
            self.deployment.path("quarantine", "messages"),
            MALFORMED_MESSAGE_SCHEMA,
        )

    @property
    def dead_files(self) -> AppendLog:
        """The dead-letter log of files that repeatedly crashed the matching job."""
        return AppendLog(
            self.spark,
            self.deployment.path("dead_letters", "files"),
            DEAD_LETTER_FILE_SCHEMA,
        )

    def has_result(self, batch_key: str) -> bool:
        return folders.is_published(
            folders.qualify_path(self.spark, f"{self.deployment.results}/{batch_key}")
        )

    def write_result(self, batch_key: str, result: DataFrame) -> DataFrame:
        """Commit one batch's result and read it back from storage."""
        folder = f"{self.deployment.results}/{batch_key}"
        commits.commit_table(result, folder)
        return self.spark.read.schema(result.schema).parquet(folders.literal(folder))

    def write_results(
        self, results: DataFrame, outcomes: DataFrame, num_batches: int | None = None
    ) -> None:
        """Split ``results`` by ``batch_key`` and commit one result, possibly empty, per successful outcome."""
        succeeded_keys = outcomes.filter("error IS NULL").select("batch_key")
        commits.commit_per_key(
            results, succeeded_keys, self.deployment.results, num_batches
        )

    def read_results(
        self, schema: Schema = RESULT_SCHEMA, key_column: str | None = None
    ) -> DataFrame:
        """Read all committed results, optionally adding each row's batch key as ``key_column``."""
        return commits.read_committed(
            self.spark, self.deployment.results, to_ddl(schema), key_column
        )

    def announced_results(self) -> DataFrame:
        """Read the results at the output paths of success notices, adding each notice's ``batch_key``."""
        success_notices = self.status.read().filter("status = 'succeeded'")
        success_notices = success_notices.selectExpr(
            "batch_key", "substring_index(output_path, '/', -1) AS folder"
        )
        return look_up(
            self.read_results(key_column="folder"), success_notices, "folder"
        ).drop("folder")

    def unsent(self, outcomes: DataFrame) -> DataFrame:
        """Return outcomes with no notice in the status table. A failure notice doesn't suppress a later success."""
        sent_notices = self.status.read().selectExpr(
            "batch_key AS sent_key", "status AS sent_status"
        )
        is_sent = expr(
            "batch_key = sent_key AND (sent_status = 'succeeded' OR error IS NOT NULL)"
        )
        return outcomes.join(sent_notices, is_sent, "left_anti")

    def _notices(self, outcomes: DataFrame, sent_at: Column | None = None) -> DataFrame:
        notices = outcomes.withColumns(
            {
                "status": expr("if(error IS NULL, 'succeeded', 'failed')"),
                "sent_at": times.utc_now() if sent_at is None else sent_at,
                "output_path": when(
                    isnull("error"),
                    concat(lit(f"{self.deployment.results}/"), "batch_key"),
                ),
            }
        )
        message_id = concat_ws(":", "batch_key", "status")
        return notices.withColumns(
            {"message_id": message_id, "notice": render_notice()}
        )

    def notify(
        self,
        outcomes: DataFrame,
        entry_name: str | None = None,
        sent_at: Column | None = None,
    ) -> None:
        """Atomically append one notice per outcome to the status table, unless ``entry_name`` already exists."""
        self.status.append(entry_name or uuid4().hex, self._notices(outcomes, sent_at))

    def notify_success(
        self, batch_key: str, files: DataFrame, sent_at: Column | None = None
    ) -> None:
        """Write a single success notice for a batch, listing every file in the ``source_file`` column."""
        batch_files = files.withColumns(
            {"batch_key": lit(batch_key), "error": lit(None).cast("string")}
        )
        self.notify(split_outcomes(batch_files), batch_key, sent_at)

    def deliver(
        self, results: DataFrame, outcomes: DataFrame, num_batches: int | None = None
    ) -> None:
        """Commit the batch results, then append each batch's notices as a separate log entry."""
        self.write_results(results, outcomes, num_batches)
        self.status.append_each("batch_key", self._notices(outcomes))

    @contextmanager
    def logging_errors(self, step: str) -> Iterator[None]:
        """Log any exception from the block to ``run_errors``, once per step and exception type, and re-raise it.

        No notice is sent: the input is unacknowledged, so a restart reprocesses it, and its files may be valid.
        """
        try:
            yield
        except Exception as error:
            columns = {
                "step": lit(step),
                "raised_at": times.utc_now(),
                "error": lit(traceback.format_exc()),
            }
            self.run_errors.append(
                f"{step}-{type(error).__name__}",
                folders.single_row_df(self.spark).withColumns(columns),
            )
            raise

    @contextmanager
    def logging_time(self, step: str) -> Iterator[None]:
        """Log the block's duration to ``run_times`` if it completes successfully."""
        start_time = time.monotonic()
        yield
        duration_ms = 1000 * (time.monotonic() - start_time)
        columns = {
            "step": lit(step),
            "ended_at": times.utc_now(),
            "duration_ms": lit(duration_ms),
        }
        self.run_times.append(
            uuid4().hex, folders.single_row_df(self.spark).withColumns(columns)
        )

    def acknowledge(self, messages: DataFrame) -> None:
        """Mark messages as processed so the queue can delete them, with one entry per ``batch_key`` if present."""
        if "batch_key" in messages.columns:
            self.acknowledgements.append_each("batch_key", messages)
        else:
            self.acknowledgements.append_new(messages, "receipt_handle")

    def quarantine(self, kind: str, entry_name: str, df: DataFrame) -> DataFrame:
        """Write rows to ``quarantine/<kind>`` and read them back from storage."""
        return folders.write_table(
            df, self.deployment.path("quarantine", kind, entry_name)
        )

    def quarantine_unreadable(
        self, kind: str, entry_name: str, features: DataFrame
    ) -> None:
        self.quarantine(
            kind, entry_name, validate_features(features).filter("state = 'unreadable'")
        )
