"""Store a tokenized corpus in shard files that support full reads, random access, counting and search.

Documents are range-partitioned by ``doc_id``. Each task encodes its partition and writes it as one or
more :mod:`wavelet matrices <geoherald.llm.wavelet>`. Every task attempt uses unique file names, and a file
is only committed once the folder's ``manifest`` table lists it, so a lost executor never exposes a partial shard.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, groupby, pairwise
from operator import itemgetter
from pathlib import Path
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    ceil,
    col,
    expr,
    spark_partition_id,
    xxhash64,
)

from geoherald.llm import arrays
from geoherald.llm.frames import broadcast_model, store
from geoherald.llm.wavelet import Shard, write_shard
from geoherald.llm.word_cache import CachingEncoder
from geoherald.operators.skew import look_up
from geoherald.session import shuffle_partitions
from geoherald.sources import folders

TOKENS_PER_SHARD = 1 << 22
_SHARD_SCHEMA = "file string, start long, n_tokens long, n_docs long, first_doc_id long, last_doc_id long, n_bytes long"
_TEXT_BYTES_PER_BATCH = 4 << 20
_MAX_POSITION = (1 << 63) - 1

# Document ids, per-document token counts, and the concatenated tokens.
_EncodedDocs = tuple[np.ndarray, np.ndarray, np.ndarray]


def _open_shard_file(folder: str, name: str) -> pa.NativeFile:
    filesystem, path = folders.arrow_location(f"{folder}/{name}")
    return filesystem.open_input_file(path)


def _locate_tokens(
    shard: Shard, start: int, token_ids: np.ndarray, positions: np.ndarray
) -> dict:
    doc_indices = np.searchsorted(shard.offsets, positions, "right") - 1
    return {
        "position": start + positions,
        "token_id": token_ids,
        "doc_id": shard.doc_ids[doc_indices],
        "place": positions - shard.offsets[doc_indices],
    }


@dataclass(frozen=True)
class TokenShards:
    """Reader for a folder of shards. A token's 0-based offset is ``position`` in the corpus and ``place`` in its document."""

    spark: SparkSession
    folder: str

    _PLACE = "position long, token_id long, doc_id long, place long"

    def manifest(self) -> DataFrame:
        """Read the manifest: each shard's ``file``, ``start`` position, sizes, and first and last ``doc_id``."""
        return self.spark.read.schema(_SHARD_SCHEMA).parquet(
            folders.literal(f"{self.folder}/manifest")
        )

    def _ask(
        self, query_fn: Callable[[Shard, int], dict], schema: str, start: int, end: int
    ) -> DataFrame:
        """Run ``query_fn(shard, shard_start)`` on every shard that overlaps the position range ``[start, end)``."""
        folder = folders.qualify_path(self.spark, self.folder)

        def query_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for entry in (entry for batch in batches for entry in batch.to_pylist()):
                with _open_shard_file(folder, entry["file"]) as file:
                    yield pa.record_batch(query_fn(Shard(file), entry["start"]))

        shards = (
            self.manifest()
            .filter(f"start < {end} AND start + n_tokens > {start}")
            .select("file", "start")
        )
        return shards.repartition(shuffle_partitions(self.spark)).mapInArrow(
            query_shards, schema
        )

    def documents(self) -> DataFrame:
        """Return each document's ``doc_id``, ``start``, ``n_tokens`` and ``tokens`` (ids packed as little-endian uint32)."""

        def decode_shard(shard: Shard, start: int) -> dict:
            return {
                "doc_id": shard.doc_ids,
                "start": start + shard.offsets[:-1],
                "n_tokens": np.diff(shard.offsets),
                "tokens": arrays.pack_binary(shard.tokens(), shard.offsets),
            }

        return self._ask(
            decode_shard,
            "doc_id long, start long, n_tokens long, tokens binary",
            0,
            _MAX_POSITION,
        )

    def count(
        self, token_ids: Sequence[int], start: int = 0, end: int = _MAX_POSITION
    ) -> DataFrame:
        """Return ``token_id`` and ``count`` for each of ``token_ids`` that occurs in positions ``[start, end)``."""
        query_ids = np.array(token_ids, np.int64)

        def count_in_shard(shard: Shard, shard_start: int) -> dict:
            return dict(
                zip(
                    ("token_id", "count"),
                    shard.count(query_ids, start - shard_start, end - shard_start),
                )
            )

        counts = self._ask(count_in_shard, "token_id long, count long", start, end)
        return counts.groupBy("token_id").agg(F.sum("count").alias("count"))

    def occurrences(
        self, token_ids: Sequence[int], start: int = 0, end: int = _MAX_POSITION
    ) -> DataFrame:
        """Return ``position``, ``token_id``, ``doc_id`` and ``place`` for every occurrence counted by :meth:`count`."""
        query_ids = np.array(token_ids, np.int64)

        def locate_in_shard(shard: Shard, shard_start: int) -> dict:
            return _locate_tokens(
                shard,
                shard_start,
                *shard.locate(query_ids, start - shard_start, end - shard_start),
            )

        return self._ask(locate_in_shard, self._PLACE, start, end)

    def find(self, phrase: Sequence[int]) -> DataFrame:
        """Return ``position``, ``doc_id`` and ``place`` for every match of ``phrase`` within a document, including overlaps.

        Shards are not decoded, so the cost scales with the frequency of the phrase's rarest token.
        Raises ``ValueError`` if the phrase is empty.
        """
        query_ids = np.array(phrase, np.int64)
        if not len(query_ids):
            raise ValueError("A phrase has at least one token.")

        def find_in_shard(shard: Shard, shard_start: int) -> dict:
            starts = shard.find(query_ids)
            return _locate_tokens(
                shard, shard_start, np.full(len(starts), query_ids[0]), starts
            )

        return self._ask(find_in_shard, self._PLACE, 0, _MAX_POSITION).drop("token_id")

    def sequences(self, length: int) -> DataFrame:
        """Split the corpus into training sequences of ``length`` tokens: ``sequence`` (0-based), ``n_tokens``, ``tokens``.

        Sequences span document and shard boundaries, and only the last can be shorter. ``tokens`` is packed
        as in :meth:`documents`. Only fragments at shard boundaries are shuffled, to be concatenated with adjacent ones.
        """
        if length < 1:
            raise ValueError("length must be positive.")

        def read_full_sequences(shard: Shard, shard_start: int) -> dict:
            bounds = np.arange(
                min(-shard_start % length, len(shard)), len(shard) + 1, length
            )
            tokens = arrays.pack_binary(
                shard.tokens()[bounds[0] : bounds[-1]], bounds - bounds[0]
            )
            return {"sequence": (shard_start + bounds[:-1]) // length, "tokens": tokens}

        def read_boundary_fragments(shard: Shard, shard_start: int) -> dict:
            head_size = min(-shard_start % length, len(shard))
            sizes = np.array([head_size, (len(shard) - head_size) % length])
            starts = np.array([0, len(shard) - sizes[1]])
            tokens = (
                shard.access(arrays.concat_ranges(starts, sizes))
                if sizes.any()
                else np.empty(0)
            )
            return {
                "start": shard_start + starts,
                "piece": arrays.pack_binary(
                    tokens.astype("<u4"), arrays.lengths_to_offsets(sizes)
                ),
            }

        fragments = self._ask(
            read_boundary_fragments, "start long, piece binary", 0, _MAX_POSITION
        ).filter("length(piece) > 0")
        boundary_sequences = fragments.groupBy(
            expr(f"start DIV {length} AS sequence")
        ).agg(expr("listagg(piece) WITHIN GROUP (ORDER BY start) AS tokens"))
        all_sequences = self._ask(
            read_full_sequences, "sequence long, tokens binary", 0, _MAX_POSITION
        ).union(boundary_sequences)
        return all_sequences.selectExpr(
            "sequence", "length(tokens) DIV 4 AS n_tokens", "tokens"
        )

    def tokens_at(self, positions: DataFrame) -> DataFrame:
        """Look up the token at each distinct, in-range ``position``. Returns the same columns as :meth:`occurrences`."""
        folder = folders.qualify_path(self.spark, self.folder)

        def read_tokens(lookups: pa.Table) -> pa.Table:
            start = lookups["start"][0].as_py()
            local_positions = lookups["position"].to_numpy() - start
            with _open_shard_file(folder, lookups["file"][0].as_py()) as file:
                shard = Shard(file)
                return pa.table(
                    _locate_tokens(
                        shard, start, shard.access(local_positions), local_positions
                    )
                )

        # Bucket positions by the mean shard length to turn the range join with shards into an equi-join.
        bucket_size = self.manifest().agg(ceil(avg("n_tokens"))).first()[0] or 1
        bucket_expr = f"explode(sequence(start DIV {bucket_size}, (start + n_tokens - 1) DIV {bucket_size})) AS stretch"
        shards = store(
            self.manifest().selectExpr("file", "start", "n_tokens", bucket_expr)
        )
        lookups = positions.selectExpr(
            "bigint(position)", f"position DIV {bucket_size} AS stretch"
        ).distinct()
        lookups = look_up(lookups, shards, "stretch").filter(
            "position >= start AND position < start + n_tokens"
        )
        return lookups.groupBy("file").applyInArrow(read_tokens, self._PLACE)


def _encode_batches(
    batches: Iterable[pa.RecordBatch], encoder: CachingEncoder, eod_token_id: int
) -> Iterator[_EncodedDocs]:
    for batch in arrays.split_text_batches(batches, _TEXT_BYTES_PER_BATCH):
        tokens, offsets = encoder.encode(batch["text"])
        yield np.array(batch["doc_id"]), np.diff(offsets) + 1, np.insert(
            tokens, offsets[1:], eod_token_id
        )


def _group_into_shards(
    encoded: Iterable[_EncodedDocs], tokens_per_shard: int
) -> Iterator[_EncodedDocs]:
    """Group documents into shards by their start offset divided by ``tokens_per_shard``."""

    def assign_shard_ids() -> Iterator[tuple[int, _EncodedDocs]]:
        batch_offset = 0
        for doc_ids, lengths, tokens in encoded:
            offsets = arrays.lengths_to_offsets(lengths)
            shard_ids = (batch_offset + offsets[:-1]) // tokens_per_shard
            for start, end in pairwise(arrays.find_run_offsets(shard_ids)):
                yield shard_ids[start], (
                    doc_ids[start:end],
                    lengths[start:end],
                    tokens[offsets[start] : offsets[end]],
                )
            batch_offset += len(tokens)

    for _, chunks in groupby(assign_shard_ids(), itemgetter(0)):
        yield tuple(map(np.concatenate, zip(*map(itemgetter(1), chunks))))


def _write_shards(
    shards: Iterable[_EncodedDocs], folder: str
) -> Iterator[pa.RecordBatch]:
    """Write a partition's shards and yield a manifest entry for each, with ``start`` relative to the partition."""
    (filesystem, path), partition_id, start = (
        folders.arrow_location(folder),
        TaskContext.get().partitionId(),
        0,
    )
    for shard_index, (doc_ids, lengths, tokens) in enumerate(shards):
        name = f"{partition_id:06d}-{shard_index:04d}-{uuid4().hex}.tokens"
        with filesystem.open_output_stream(
            f"{path}/{name}", buffer_size=1 << 20
        ) as file:
            write_shard(file, doc_ids, lengths, tokens)
            entry = {
                "file": name,
                "start": start,
                "n_tokens": len(tokens),
                "n_docs": len(doc_ids),
            }
            entry |= {
                "first_doc_id": doc_ids[0],
                "last_doc_id": doc_ids[-1],
                "n_bytes": file.tell(),
                "task": partition_id,
            }
        yield pa.RecordBatch.from_pylist([entry])
        start += len(tokens)


def write_token_shards(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    eod_token_id: int,
    tokens_per_shard: int = TOKENS_PER_SHARD,
) -> TokenShards:
    """Tokenize each ``text``, append ``eod_token_id``, and write the ids to a new folder in ascending ``doc_id`` order.

    ``tokenizer_file`` is a JSON file for the ``tokenizers`` library and is only read on the driver. No other
    special tokens are added, and special token strings in the input are encoded as plain text. Documents are
    never split across shards, so a shard may exceed ``tokens_per_shard`` by less than its last document's length.

    Texts are never truncated, and a null or empty text encodes to just ``eod_token_id``. Invalid UTF-8 is
    replaced with U+FFFD. Rows are not deduplicated, and texts with the same ``doc_id`` are ordered by hash.
    Rows with a null ``doc_id`` can't be ordered and are dropped. All other columns are ignored, regardless
    of their names. An empty input produces an empty manifest.
    """
    if eod_token_id < 0 or tokens_per_shard < 1:
        raise ValueError(
            "end_id can't be negative, and tokens_per_shard must be positive."
        )
    spark = docs.sparkSession
    folder = folders.qualify_path(spark, folder)
    folders.require_new_path(spark, folder)
    encoder = broadcast_model(
        spark, CachingEncoder(Path(tokenizer_file).read_text("utf-8"))
    )
    folders.make_folder(spark, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _write_shards(
            _group_into_shards(
                _encode_batches(batches, encoder.value, eod_token_id), tokens_per_shard
            ),
            folder,
        )

    # Use the input partition id as a tiebreaker so that heavily duplicated rows can still be split across ranges.
    sort_keys = {
        "doc_id": col("doc_id").cast("long"),
        "content": xxhash64("text"),
        "origin": spark_partition_id(),
    }
    texts = (
        docs.select("doc_id", "text")
        .filter("doc_id IS NOT NULL")
        .withColumns(sort_keys)
    )
    texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    texts = texts.selectExpr("doc_id", "make_valid_utf8(text) AS text")
    shards = store(texts.mapInArrow(write_partition, f"{_SHARD_SCHEMA}, task long"))

    partition_totals = dict(
        sorted(shards.groupBy("task").agg(F.sum("n_tokens")).collect())
    )
    partition_offsets = {
        "task": [-1, *partition_totals],
        "shift": [0, *accumulate(partition_totals.values(), initial=0)][:-1],
    }
    shards = shards.join(
        broadcast(spark.createDataFrame(pa.table(partition_offsets))), "task"
    )
    folders.write_once(
        shards.withColumn("start", expr("start + shift")).drop("task", "shift"),
        f"{folder}/manifest",
    )
    return TokenShards(spark, folder)
