"""Spark session configuration and the shared directory for intermediate data."""

import atexit
import shutil
import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from threading import Lock
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Row, SparkSession

from geoherald.sources import folders

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # A micro-batch generates more classes than the default codegen cache holds, which would force recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Input size per task at which Python processing outweighs the task startup overhead.
_BYTES_PER_TASK = 512 << 10
# Above this input size per core, file splits alone keep every core busy.
_BYTES_PER_SPLIT = 128 << 20

_scratch_dir: ContextVar[str | None] = ContextVar("scratch", default=None)
_listing_lock = Lock()


def build_session(
    app_name: str = "geoherald", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's defaults; ``settings`` override them."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=SESSION_DEFAULTS | (settings or {}))
        .getOrCreate()
    )


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured by ``spark.checkpoint.dir``.

    Only a local session may omit the setting; it falls back to a temporary directory deleted when Python exits.
    """
    sc = spark.sparkContext
    if not spark.conf.get(CHECKPOINT_SETTING, None) and not sc.getCheckpointDir():
        if not sc.master.startswith("local"):
            raise ValueError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        temp_dir = tempfile.mkdtemp(prefix="geoherald-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        sc.setCheckpointDir(temp_dir)
    return (spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()).rstrip(
        "/"
    )


def new_workspace(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{label}-{uuid4().hex}"


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """Direct :func:`materialize` output to a scratch directory that is deleted when the context exits."""
    with folders.staging_folder(spark, get_shared_dir(spark)) as staging_dir:
        token = _scratch_dir.set(staging_dir)
        try:
            yield
        finally:
            _scratch_dir.reset(token)


def materialize(
    rows: DataFrame,
    reader: SparkSession | None = None,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Write ``rows`` to Parquet in the shared directory and read it back. The result survives executor loss.

    Unlike a checkpoint, Parquet supports column pruning and gives the optimizer accurate size statistics.
    """
    spark = reader or rows.sparkSession
    path = f"{_scratch_dir.get() or get_shared_dir(spark)}/scratch-{uuid4().hex}"
    rows.write.options(**({"compression": "snappy"} | (options or {}))).parquet(path)
    return spark.read.schema(rows.schema).parquet(folders.literal(path))


def materialize_compressed(rows: DataFrame) -> DataFrame:
    """Call :func:`materialize` with zstd, whose higher compression ratio is worthwhile for coordinate data."""
    return materialize(rows, options={"compression": "zstd"})


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, based on the underlying file sizes. Does not trigger a Spark job."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_tiny(rows: DataFrame) -> bool:
    """Return whether a stored table is cheaper to process in one task than to shuffle or broadcast."""
    return estimated_bytes(rows) <= _BYTES_PER_TASK


def collect_aggregates(rows: DataFrame, *aggregates: Column) -> Row:
    """Collect global aggregates over a stored table. Tiny tables need only a single job, with no shuffle."""
    return (rows.coalesce(1) if is_tiny(rows) else rows).agg(*aggregates).collect()[0]


def repartition_if_small(
    rows: DataFrame, *partition_cols: str, size_bytes: int | None = None
) -> DataFrame:
    """Repartition a small input to parallelize expensive per-row work; return a large input unchanged.

    A Parquet row group is read by one task, so a small table would otherwise use a single core.
    Hashes on ``partition_cols`` if given, else on all columns unless the input files give enough parallelism.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    if rows.isStreaming:
        size_bytes = num_cores * _BYTES_PER_TASK
    elif size_bytes is None:
        size_bytes = estimated_bytes(rows)
    num_partitions = min(num_cores, size_bytes // _BYTES_PER_TASK)
    if num_partitions < 2 or size_bytes >= num_cores * _BYTES_PER_SPLIT:
        return rows
    if not partition_cols and not rows.isStreaming:
        if (
            num_partitions // 2
            < len(rows._jdf.inputFiles())
            <= estimated_bytes(rows) // _BYTES_PER_TASK
        ):
            return rows
    return rows.repartition(num_partitions, *(partition_cols or rows.columns))


def scan_parquet(spark: SparkSession, paths: Sequence[str], schema: str) -> DataFrame:
    """Read Parquet files or directories recursively with Spark's native reader, without globbing or validation."""
    # Cap file listing parallelism; Spark would otherwise launch one task per path.
    with _listing_lock:
        previous_parallelism = spark.conf.get(_LISTING_PARALLELISM_SETTING)
        spark.conf.set(
            _LISTING_PARALLELISM_SETTING, spark.sparkContext.defaultParallelism
        )
        try:
            return (
                spark.read.schema(schema)
                .option("recursiveFileLookup", True)
                .parquet(*map(folders.literal, paths))
            )
        finally:
            spark.conf.set(_LISTING_PARALLELISM_SETTING, previous_parallelism)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
