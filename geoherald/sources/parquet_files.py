"""Write Parquet from tasks with PyArrow, since Spark's writer doesn't support custom footer metadata or file names."""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from uuid import uuid4

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from geoherald.sources import folders

_ROW_GROUP_BYTES = 128 << 20
_COALESCED_BATCH_BYTES = 1 << 20
# Spark's reader takes milliseconds to list and open each file, so tasks read small files directly when there are many.
SMALL_FILE_BYTES, MANY_FILES = 1 << 20, 256


def _slice_batches(
    batches: Iterable[pa.RecordBatch], rows: int
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Split a stream of batches at every multiple of ``rows``, yielding each slice with its zero-based chunk index."""
    offset = 0
    for batch in batches:
        while len(batch):
            batch_slice = batch.slice(0, rows - offset % rows)
            yield offset // rows, batch_slice
            offset = offset + len(batch_slice)
            batch = batch.slice(len(batch_slice))


def _runs(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[tuple[str, pa.RecordBatch]]:
    """Split a stream of batches into runs of equal ``column`` values, and drop that column."""
    for batch in batches:
        runs = pc.run_end_encode(batch[column])
        data_batch = batch.drop_columns([column])
        run_ends = runs.run_ends.to_pylist()
        for value, start, end in zip(runs.values.to_pylist(), [0, *run_ends], run_ends):
            yield value, data_batch.slice(start, end - start)


def _iter_row_groups(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Buffer batches into full row groups, flushing early when wide rows exceed the byte limit."""
    buffer, buffered_bytes, current_index = [], 0, 0
    for group_index, batch in _slice_batches(batches, folders.ROW_GROUP_ROWS):
        if group_index != current_index or buffered_bytes > _ROW_GROUP_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer = []
            buffered_bytes = 0
            current_index = group_index
        buffer.append(batch)
        buffered_bytes += batch.nbytes
    if buffer:
        yield pa.Table.from_batches(buffer)


def coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Combine small batches into larger ones, since each batch sent to Spark has a fixed overhead."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.get_total_buffer_size()
        if buffered_bytes >= _COALESCED_BATCH_BYTES:
            yield from pa.Table.from_batches(buffer).combine_chunks().to_batches()
            buffer, buffered_bytes = [], 0
    if buffer:
        yield from pa.Table.from_batches(buffer).combine_chunks().to_batches()


def group_batches_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[str, Iterator[pa.RecordBatch]]]:
    """Yield each key value with its batches, dropping the key column. The input must be sorted by ``key``."""
    return (
        (value, map(itemgetter(1), runs))
        for value, runs in groupby(_runs(batches, key), itemgetter(0))
    )


def write_file(uri: str, schema: pa.Schema, batches: Iterable[pa.RecordBatch]) -> None:
    filesystem, path = folders.arrow_location(uri)
    filesystem.create_dir(path.rpartition("/")[0])
    with pq.ParquetWriter(path, schema, filesystem, compression="zstd") as writer:
        for row_group in _iter_row_groups(batches):
            writer.write_table(row_group.cast(schema))


def _write_file_atomic(
    folder: str, name: str, schema: pa.Schema, batches: Iterable[pa.RecordBatch]
) -> None:
    """Write a file atomically. A retried task reuses the same name and overwrites its previous output."""
    (filesystem, path), temp_name = (
        folders.arrow_location(folder),
        f".{name}-{uuid4().hex}.draft",
    )
    write_file(f"{folder}/{temp_name}", schema, batches)
    filesystem.move(f"{path}/{temp_name}", f"{path}/{name}")


def part_name() -> str:
    return f"part-{TaskContext.get().partitionId():05d}"


def run_tasks(
    rows: DataFrame, task: Callable[[Iterator[pa.RecordBatch]], None]
) -> None:
    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        task(batches)
        yield from ()

    rows.mapInArrow(process_partition, "done boolean").collect()


def write_partitions(
    rows: DataFrame,
    folder: str,
    metadata: dict[str, str],
    rows_per_file: int,
    label: str = "rows",
) -> None:
    """Write each partition to files of at most ``rows_per_file`` rows. An empty table produces one empty file."""
    schema = to_arrow_schema(rows.schema).with_metadata(metadata)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> None:
        for file_index, slices in groupby(
            _slice_batches(batches, rows_per_file), itemgetter(0)
        ):
            _write_file_atomic(
                folder,
                f"{part_name()}-{file_index:05d}-{label}.parquet",
                schema,
                map(itemgetter(1), slices),
            )

    run_tasks(rows, write_partition)
    if not folders.exists(rows.sparkSession, folder):
        _write_file_atomic(folder, f"empty-{label}.parquet", schema, [])


def write_file_per_key(rows: DataFrame, key: str, folder: str) -> None:
    """Write ``<folder>/<key>.parquet`` for each distinct key in ``rows``. Each key should have few rows."""
    folder, schema = folders.qualify_path(rows.sparkSession, folder), to_arrow_schema(
        rows.drop(key).schema
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> None:
        for key_value, key_batches in group_batches_by_key(batches, key):
            _write_file_atomic(folder, f"{key_value}.parquet", schema, key_batches)

    run_tasks(rows.repartition(key).sortWithinPartitions(key), write_partition)
