"""Recover from crashes during matching, for example when one file causes a worker to run out of memory.

A batch is first matched as a whole. After a crash it is bisected recursively, down to single files,
so isolating one offending file among n takes about 2 log2(n) extra attempts. A single file is retried
until it succeeds or reaches the attempt limit, at which point it is dead-lettered.

Each attempt is recorded in the deployment's ``attempts`` folder before it starts. An attempt that kills
the whole service is therefore still counted, and a restart resumes with the halves instead of repeating it.
"""

import re
from collections.abc import Callable, Iterator
from contextlib import suppress
from dataclasses import dataclass
from functools import cache, reduce, wraps
from typing import ParamSpec, TypeVar

from py4j.protocol import Py4JJavaError
from pyspark.errors import PythonException, SparkRuntimeException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, concat, count, lit, xxhash64

from geoherald.functions import times
from geoherald.jobs.outbox import RESULT_SCHEMA, Outbox
from geoherald.operators import matching
from geoherald.operators.deliveries import MAX_ATTEMPTS
from geoherald.operators.ordered import with_row_index
from geoherald.session import materialize
from geoherald.sources import folders
from geoherald.sources.tables import to_ddl
from geoherald.sources.tile_stores import FetchResult, FileChangedError

FILE_RESULT_SCHEMA = {"source_file": "string", **RESULT_SCHEMA}

# Errors unrelated to the input files: the store was unavailable or the job was cancelled.
_NON_CRASH_ERROR_PATTERN = re.compile(
    r"\bStoreError: |SPARK_JOB_CANCELLED|java\.lang\.InterruptedException"
)
_INTERRUPTED_ATTEMPT_MESSAGE = "The service ended during the attempt."
_MAX_ERROR_CHARS = 4000

_Arguments = ParamSpec("_Arguments")
_Value = TypeVar("_Value")


@dataclass(frozen=True)
class Part:
    """A slice of a batch's deterministically ordered files, from index ``start`` to ``end`` (exclusive)."""

    key: str
    start: int
    end: int

    @property
    def size(self) -> int:
        return self.end - self.start

    def halves(self) -> tuple["Part", "Part"]:
        midpoint = self.start + self.size // 2
        return Part(f"{self.key}a", self.start, midpoint), Part(
            f"{self.key}b", midpoint, self.end
        )


@dataclass(frozen=True)
class Outcome:
    """A part's final outcome and its own crash count. ``error`` is set if a file exhausted its attempts."""

    part: Part
    crashes: int
    error: str | None = None


def _is_failed_job(error: Exception) -> bool:
    """Return whether the error is a Spark job failure that leaves the session usable."""
    cause = error.java_exception if isinstance(error, Py4JJavaError) else None
    while cause is not None and not cause.getClass().getName().startswith(
        "org.apache.spark."
    ):
        cause = cause.getCause()
    return cause is not None or isinstance(
        error, (PythonException, SparkRuntimeException, MemoryError)
    )


class RetryRunner:
    """Runs ``process_part`` on the parts of a batch and persists each part's crash count.

    ``is_done`` checks whether an attempt from an earlier run already took effect, even if it never returned.
    """

    def __init__(
        self,
        outbox: Outbox,
        process_part: Callable[[Part], None],
        max_attempts: int = MAX_ATTEMPTS,
        is_done: Callable[[Part], bool] = lambda part: False,
    ):
        self._folder = folders.qualify_path(
            outbox.spark, outbox.deployment.path("attempts")
        )
        self._attempt = process_part
        self._max_attempts = max_attempts
        self._is_done = is_done

    def work_through(self, part: Part) -> Iterator[Outcome]:
        """Yield outcomes as they become available, covering each of the part's files exactly once."""
        if outcome := self.settle(part):
            yield outcome
        else:
            for half in part.halves():
                yield from self.work_through(half)

    def settle(self, part: Part) -> Outcome | None:
        """Process a part and return its outcome, or None if it crashed and should be bisected.

        A failed Spark job counts as a crash and processing continues. Other errors abort the run and count
        as a crash on the next run, except errors unrelated to the files, which abort it without being counted.
        """
        state_uri = f"{self._folder}/{part.key}/count.json"
        while True:
            state = folders.read_json(state_uri) or {
                "crashes": 0,
                "error": None,
                "is_open": False,
            }
            if self._is_done(part):
                return Outcome(part, state["crashes"])
            state |= {"crashes": state["crashes"] + state["is_open"], "is_open": False}
            if state["crashes"] and part.size > 1:
                return None
            if state["crashes"] >= self._max_attempts:
                return Outcome(part, state["crashes"], state["error"])
            if self._succeeds(part, state_uri, state):
                return Outcome(part, state["crashes"])

    def _succeeds(self, part: Part, state_uri: str, state: dict) -> bool:
        folders.write_json_atomic(
            state_uri, state | {"is_open": True, "error": _INTERRUPTED_ATTEMPT_MESSAGE}
        )
        try:
            self._attempt(part)
        except Exception as error:
            error_message = f"{type(error).__name__}: {str(error).strip()}"
            if isinstance(error, FileChangedError) or _NON_CRASH_ERROR_PATTERN.search(
                error_message
            ):
                folders.write_json_atomic(state_uri, state)
                raise
            folders.write_json_atomic(
                state_uri,
                state | {"is_open": True, "error": error_message[:_MAX_ERROR_CHARS]},
            )
            if not _is_failed_job(error):
                raise
            return False
        folders.write_json_atomic(state_uri, state)
        return True


def rerun_if_files_change(
    job: Callable[_Arguments, _Value],
) -> Callable[_Arguments, _Value]:
    """Decorate an idempotent job to restart and revalidate its input files if one is overwritten mid-run."""

    @wraps(job)
    def wrapper(*args: _Arguments.args, **kwargs: _Arguments.kwargs) -> _Value:
        while True:
            with suppress(FileChangedError):
                return job(*args, **kwargs)

    return wrapper


def write_dead_letter(
    outbox: Outbox, outcome: Outcome, failed_file: DataFrame
) -> DataFrame:
    """Write a single dead letter for a file that exhausted its attempts, and return its row with ``error`` set."""
    reason = lit(f" was given up after {outcome.crashes} attempts. {outcome.error}")
    failed_file = failed_file.withColumn(
        "error", concat(lit("MatchCrashed: "), "source_file", reason)
    )
    dead_letter = failed_file.withColumns(
        {"attempts": lit(outcome.crashes), "given_up_at": times.utc_now()}
    )
    outbox.dead_files.append(outcome.part.key, dead_letter)
    return failed_file.withColumns({"state": lit("crashed"), "fault": lit("crashed")})


@dataclass(frozen=True)
class MatchResult:
    """Materialized tile ``lists`` per ``source_file`` and the fetched ``files``. Dead-lettered files are 'crashed'."""

    lists: DataFrame
    files: DataFrame
    has_crashed_files: bool


def match_with_recovery(
    outbox: Outbox,
    fetched: FetchResult,
    requested_files: DataFrame | None,
    subscriptions: matching.Subscriptions,
    max_attempts: int = MAX_ATTEMPTS,
) -> MatchResult:
    """Match the usable files, optionally limited to ``requested_files``, in one join, bisecting them after a crash.

    This scales to any number of files because a part is just an index range over a materialized table.
    Crash counts are keyed by the current set of file versions, so overwriting a file resets them.
    Subscriptions are read first so that their errors are never attributed to a file.
    """
    files = fetched.usable_files.filter("state = 'ok'")
    if requested_files is not None:
        files = materialize(
            files.join(
                requested_files.select("source_file").distinct(),
                "source_file",
                "left_semi",
            )
        )
    num_files, digest = files.agg(
        count("*"), F.hex(bit_xor(xxhash64(*files.columns)))
    ).first()
    root_part = Part(f"files-{digest}-", 0, num_files)
    profiled_subscriptions = matching.profile_subscriptions(subscriptions)
    get_indexed_files = cache(lambda: with_row_index(files, ["source_file"], "place"))
    tile_list_dfs = []
    crashed_dfs = []

    def get_part_files(part: Part) -> DataFrame:
        return (
            files
            if part == root_part
            else get_indexed_files().filter(
                col("place").between(part.start, part.end - 1)
            )
        )

    def match_part(part: Part) -> None:
        with fetched.unchanged(get_part_files(part)):
            pairs = matching.match_pairs(
                profiled_subscriptions,
                fetched.tiles_of(get_part_files(part)),
                "source_file",
            )
            tile_lists = materialize(matching.build_tile_lists(pairs, "source_file"))
        tile_list_dfs.append(tile_lists)

    for outcome in (
        RetryRunner(outbox, match_part, max_attempts).work_through(root_part)
        if num_files
        else ()
    ):
        if outcome.error:
            crashed_dfs.append(
                write_dead_letter(outbox, outcome, get_part_files(outcome.part)).select(
                    fetched.files.columns
                )
            )

    file_statuses = fetched.files
    if crashed_dfs:
        crashed_files = reduce(DataFrame.union, crashed_dfs)
        file_statuses = materialize(
            file_statuses.join(crashed_files, "source_file", "left_anti").unionByName(
                crashed_files
            )
        )
    all_tile_lists = reduce(
        DataFrame.union,
        tile_list_dfs
        or [folders.empty_table(outbox.spark, to_ddl(FILE_RESULT_SCHEMA))],
    )
    return MatchResult(all_tile_lists, file_statuses, bool(crashed_dfs))
