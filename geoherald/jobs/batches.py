"""Process a bounded batch of files: match them, commit the result, send notices and log them as finished.

An attempt validates and matches the files without side effects, then persists the file statuses and commits
its result. Later steps depend only on persisted state, so a restart sends the right notices even if
the files have since been overwritten. After a crash, each part of the batch is processed independently.

Batches that are pending at the same time share one join, so that a backlog doesn't scan the subscriptions
once per batch. Each still gets its own result and notices.

Parts split off after a crash are retried concurrently. A single-file part runs last and in isolation,
since its crashes count towards dead-lettering and so must be attributable to that file.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial
from threading import Lock
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, collect_set, concat, lit, when

from geoherald.deployment import Deployment
from geoherald.jobs.outbox import RESULT_SCHEMA, Outbox
from geoherald.jobs.recovery import (
    FILE_RESULT_SCHEMA,
    RetryRunner,
    Outcome,
    Part,
    write_dead_letter,
    rerun_if_files_change,
)
from geoherald.jobs.steps import MAX_CONCURRENT_STEPS, Step, run_steps
from geoherald.operators import matching, notices
from geoherald.operators.deliveries import MAX_ATTEMPTS
from geoherald.operators.features import validate_features
from geoherald.operators.skew import look_up
from geoherald.session import is_tiny, materialize, scratch_space, collect_aggregates
from geoherald.sources import commits, folders
from geoherald.sources.logs import AppendLog, read_folders
from geoherald.sources.tables import FEATURE_SCHEMA
from geoherald.sources.tile_stores import TileStore

_FINISHED_FILE_SCHEMA = {
    "source_file": "string",
    "version": "int",
    "batch_key": "string",
    "state": "string",
    "crashes": "int",
}
# A file's notice lists its ``names``, and reports a failure if ``error`` is set.
_FILE_STATUS_SCHEMA = {
    "source_file": "string",
    "version": "int",
    "state": "string",
    "error": "string",
    "names": "array<string>",
}
_BATCH_KEY_SCHEMA = {"batch_key": "string"}


def get_finished_files_log(spark: SparkSession, deployment: Deployment) -> AppendLog:
    """Return the log of finished file versions, with their batch, ``state`` and ``crashes`` when matched alone."""
    return AppendLog(spark, deployment.path("finished_files"), _FINISHED_FILE_SCHEMA)


def read_file_outcomes(spark: SparkSession, deployment: Deployment) -> DataFrame:
    """Join :func:`get_finished_files_log` to the tile lists. A file without matches gets one row with no tiles."""
    results = Outbox(spark, deployment).read_results(FILE_RESULT_SCHEMA, "batch_key")
    files = get_finished_files_log(spark, deployment).read()
    join_keys = ["batch_key", "source_file"]
    unmatched = files.join(results.select(join_keys).distinct(), join_keys, "left_anti")
    matched = look_up(results, files, join_keys).select(
        *_FINISHED_FILE_SCHEMA, *RESULT_SCHEMA
    )
    return matched.union(
        unmatched.selectExpr(*_FINISHED_FILE_SCHEMA, "NULL", "array()")
    )


def _join_on_source_file(df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Join on ``source_file``. Tiny tables use a merge join, as a broadcast costs a job and a page of driver heap."""
    if is_tiny(df) and is_tiny(lookup_df):
        return df.coalesce(1).join(lookup_df.coalesce(1).hint("merge"), "source_file")
    return look_up(df, lookup_df, "source_file")


@dataclass(frozen=True)
class BatchMatcher:
    """Matches batches: valid and empty files share one result and success notice, and the rest get a failure notice.

    With ``row_by_row``, invalid geometries are quarantined without failing their file, and rows are reported under
    their ``origin``, which the store must then provide. After a crash, up to ``parts_at_once`` threads use the store.
    """

    outbox: Outbox
    store: TileStore
    max_attempts: int = MAX_ATTEMPTS
    row_by_row: bool = False
    parts_at_once: int = MAX_CONCURRENT_STEPS

    def match(
        self, batch_key: str, files: pa.Table, subscriptions: matching.Subscriptions
    ) -> None:
        """Process a batch of distinct ``source_file`` and ``version`` rows. This call is idempotent."""
        run_steps(
            self.outbox.spark,
            self._first_step(batch_key, files, subscriptions),
            self.parts_at_once,
        )

    def _first_step(
        self, batch_key: str, files: pa.Table, subscriptions: matching.Subscriptions
    ) -> Step:
        """Build the initial step, which attempts the whole batch."""
        spark, files = self.outbox.spark, files.sort_by(
            [(name, "ascending") for name in ("source_file", "version")]
        )
        areas = matching.profile_subscriptions(subscriptions)
        finished_log = get_finished_files_log(spark, self.outbox.deployment)

        def get_part_files(part: Part) -> DataFrame:
            return spark.createDataFrame(files.slice(part.start, part.size)).coalesce(1)

        def run_attempt(part: Part) -> None:
            with scratch_space(spark):
                self._attempt(part.key, get_part_files(part), areas)

        def build_step(part: Part) -> Step:
            return Step(partial(process_part, part), is_lone=part.size == 1)

        def process_part(part: Part) -> list[Step]:
            if not (outcome := retry_runner.settle(part)):
                return [build_step(half) for half in part.halves()]
            entry_key = f"{part.key}-given-up" if outcome.error else part.key
            if not finished_log.has(entry_key):
                statuses = self._verdicts(outcome, get_part_files(part)).withColumn(
                    "batch_key", lit(entry_key)
                )
                notice_files = statuses.selectExpr(
                    "batch_key", "explode(names) AS source_file", "error"
                )
                self.outbox.notify(
                    notices.split_outcomes(notice_files.coalesce(1).distinct()),
                    entry_key,
                )
                finished_log.append(
                    entry_key, statuses.withColumn("crashes", lit(outcome.crashes))
                )
            return []

        retry_runner = RetryRunner(
            self.outbox,
            run_attempt,
            self.max_attempts,
            is_done=self._settle_last_attempt,
        )
        return build_step(Part(batch_key, 0, len(files)))

    def _logging_errors(self, batch_key: str, step: Step) -> Step:
        """Wrap a step and all its follow-up steps so that their errors are logged under ``batch_key``."""

        def run() -> list[Step]:
            with self.outbox.logging_errors(batch_key):
                return [
                    self._logging_errors(batch_key, next_step)
                    for next_step in step.run()
                ]

        return replace(step, run=run)

    def match_many(
        self,
        key: str,
        files: DataFrame,
        num_batches: int,
        read_subscriptions: Callable[[], matching.Subscriptions],
        may_share: bool = True,
    ) -> None:
        """Like :meth:`match`, for persisted rows of distinct files, each in batch ``<key>-<batch>`` (zero-based).

        The subscriptions are read for every batch, and if all reads return the same object, the batches may share a
        join. After a crash they are bisected, down to single batches. A rerun resumes in the mode it started in.
        """
        root_part, areas, read_lock = Part(f"{key}-all", 0, num_batches), None, Lock()
        files = files.withColumn("batch_key", concat(lit(f"{key}-"), "batch"))

        def get_part_files(part: Part) -> DataFrame:
            return files.filter(col("batch").between(part.start, part.end - 1))

        def read_batch_inputs(batch: int) -> tuple[pa.Table, matching.Subscriptions]:
            with read_lock:
                return (
                    files.filter(files.batch == batch).toArrow(),
                    read_subscriptions(),
                )

        def run_attempt(part: Part) -> None:
            with scratch_space(self.outbox.spark):
                self._attempt(part.key, get_part_files(part), areas, is_shared=True)

        def is_matched(part: Part) -> bool:
            return bool(folders.read_json(self._record_uri(part.key)))

        def process_part(part: Part) -> list[Step]:
            if part.size == 1:
                batch_key = f"{key}-{part.start}"
                with self.outbox.logging_errors(batch_key):
                    return [
                        self._logging_errors(
                            batch_key,
                            self._first_step(batch_key, *read_batch_inputs(part.start)),
                        )
                    ]
            if not RetryRunner(self.outbox, run_attempt, is_done=is_matched).settle(
                part
            ):
                return [Step(partial(process_part, half)) for half in part.halves()]
            self._deliver_shared(part)
            return []

        if num_batches > 1 and not self.row_by_row:
            with self.outbox.logging_errors(root_part.key):
                areas = self._shared_subscriptions(
                    root_part, f"{key}-0", read_subscriptions, may_share
                )
        if areas is None:
            for batch in range(num_batches):
                with self.outbox.logging_errors(f"{key}-{batch}"):
                    self.match(f"{key}-{batch}", *read_batch_inputs(batch))
            return
        with self.outbox.logging_errors(root_part.key):
            run_steps(
                self.outbox.spark,
                Step(partial(process_part, root_part)),
                self.parts_at_once,
            )

    def _shared_subscriptions(
        self,
        root_part: Part,
        first_batch_key: str,
        read: Callable[[], matching.Subscriptions],
        may_share: bool,
    ) -> matching.Subscriptions | None:
        """Return the subscriptions for a shared join, or None if disabled, they differ or batches began separately."""

        def has_started(key: str) -> bool:
            return folders.exists(
                self.outbox.spark, self.outbox.deployment.path("attempts", key)
            )

        if has_started(root_part.key):
            return matching.profile_subscriptions(read())
        if not may_share or has_started(first_batch_key):
            return None
        first = read()
        return (
            matching.profile_subscriptions(first)
            if all(read() is first for _ in range(1, root_part.size))
            else None
        )

    def _deliver_shared(self, part: Part) -> None:
        """For each batch of a shared join, write its result, then send its notices, then log its files as finished."""
        spark = self.outbox.spark
        finished_log = get_finished_files_log(self.outbox.spark, self.outbox.deployment)
        if finished_log.has(part.key):
            return
        record = folders.read_json(self._record_uri(part.key))
        statuses = read_folders(
            spark,
            [f"{record['folder']}/verdicts"],
            _FILE_STATUS_SCHEMA | _BATCH_KEY_SCHEMA,
        )
        outcomes = notices.split_outcomes(statuses)
        if record["has_result"]:
            tile_lists = read_folders(
                spark,
                [f"{record['folder']}/lists"],
                FILE_RESULT_SCHEMA | _BATCH_KEY_SCHEMA,
            )
            with scratch_space(spark):
                self.outbox.write_results(tile_lists, outcomes, part.size)
        self.outbox.notify(outcomes, part.key)
        finished_log.append(part.key, statuses.withColumn("crashes", lit(0)))

    def _record_uri(self, key: str) -> str:
        return folders.qualify_path(
            self.outbox.spark,
            self.outbox.deployment.path("attempts", key, "matched.json"),
        )

    def _settle_last_attempt(self, part: Part) -> bool:
        """Return whether the part is committed. If its result was only partially written, abort that commit."""
        record = folders.read_json(self._record_uri(part.key))
        if record and record["has_result"] and not self.outbox.has_result(part.key):
            commits.abort_commit(
                self.outbox.spark, f"{self.outbox.deployment.results}/{part.key}"
            )
            return False
        return bool(record)

    @rerun_if_files_change
    def _attempt(
        self,
        key: str,
        files: DataFrame,
        areas: matching.Subscriptions,
        is_shared: bool = False,
    ) -> None:
        """Run one attempt. Multiple batches can't commit atomically, so their tile lists are staged with the statuses."""
        fetched = self.store.fetch(files)
        folder = self.outbox.deployment.path("attempts", key, uuid4().hex)
        accepted_states = (
            {"ok", "empty", "bad_geometry"} if self.row_by_row else {"ok", "empty"}
        )
        present_states = accepted_states.intersection(
            collect_aggregates(fetched.files, collect_set("state"))[0]
        )
        record = {
            "folder": folder,
            "has_result": bool(present_states),
            "has_bad_rows": "bad_geometry" in present_states,
        }

        def read_tiles(states: set[str]) -> DataFrame:
            tiles = fetched.tiles_of(
                fetched.files.filter(col("state").isin(sorted(states)))
            )
            return (
                tiles.selectExpr(*FEATURE_SCHEMA, "origin AS source_file")
                if self.row_by_row
                else tiles
            )

        with fetched.unchanged(fetched.files):
            if record["has_result"]:
                pairs = matching.match_pairs(
                    areas, read_tiles(accepted_states), "source_file"
                )
                tile_lists = materialize(
                    matching.build_tile_lists(pairs, "source_file")
                )
            if record["has_bad_rows"]:
                bad_rows = validate_features(read_tiles({"bad_geometry"})).filter(
                    "state = 'unreadable'"
                )
                folders.write_once(bad_rows, f"{folder}/bad_rows")

        is_accepted = col("state").isin(sorted(accepted_states))
        names = array("source_file")
        if self.row_by_row:
            names = when(
                is_accepted & (col("tile_rows") > 0), col("origins")
            ).otherwise(names)
        statuses = fetched.files.withColumns(
            {"error": when(~is_accepted, col("error")), "names": names}
        )
        batch_key_cols = list(_BATCH_KEY_SCHEMA) if is_shared else []
        file_keys = files.select("source_file", "version", *batch_key_cols)
        file_keys = materialize(file_keys) if is_shared else file_keys
        folders.write_once(
            _join_on_source_file(statuses, file_keys).select(
                *_FILE_STATUS_SCHEMA, *batch_key_cols
            ),
            f"{folder}/verdicts",
        )
        if record["has_result"] and is_shared:
            folders.write_once(
                _join_on_source_file(tile_lists, file_keys.drop("version")),
                f"{folder}/lists",
            )
        folders.write_json_atomic(self._record_uri(key), record)
        if record["has_result"] and not is_shared:
            self.outbox.write_result(key, tile_lists)

    def _verdicts(self, outcome: Outcome, files: DataFrame) -> DataFrame:
        """Write the part's dead letter or quarantined rows, if any, and return the statuses of its files."""
        if outcome.error:
            return write_dead_letter(self.outbox, outcome, files).withColumn(
                "names", array("source_file")
            )
        spark = self.outbox.spark
        record = folders.read_json(self._record_uri(outcome.part.key))
        if record["has_bad_rows"]:
            bad_rows = spark.read.parquet(
                folders.literal(f"{record['folder']}/bad_rows")
            )
            self.outbox.quarantine("tiles", outcome.part.key, bad_rows)
        return read_folders(
            spark, [f"{record['folder']}/verdicts"], _FILE_STATUS_SCHEMA
        )
