"""Store a shard of token ids as a wavelet matrix (Claude, Navarro and Ordóñez, 2015) in one compressed file.

Tokens are assigned codes in descending order of frequency. Bit plane 0 holds the most significant bit
of each code, in text order. Each subsequent plane holds the next bit, after the codes are stably
partitioned by the previous plane's bit, zeros first. Rank maps a position down through the planes and
select maps it back up, so reading, counting or locating a token takes one step per bit of its code.

The file layout is as follows, with all integers stored as little-endian 64-bit values:

- the bit planes, split into blocks of :data:`BLOCK_BITS` bits, each a separate zstd frame;
- a metadata frame with the token id of each code, the document ids, the document lengths, and then
  the popcounts, compressed sizes and CRC-32s of the blocks;
- a footer with the symbol and document counts, the metadata frame's uncompressed size, compressed size
  and CRC-32, and :data:`MAGIC`.

A query reads and decompresses only the blocks it needs.
"""

import struct
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from geoherald.llm import arrays

MAGIC = b"WAVELET1"
BLOCK_BITS = 1 << 16
_FOOTER_FORMAT = "<5q8s"
_BLOCK_WORDS = BLOCK_BITS // 64


class CorruptShardError(ValueError):
    """Raised when a file is not a shard or fails checksum validation."""


def _num_levels(n_symbols: int) -> int:
    return max(1, (n_symbols - 1).bit_length())


def _iter_plane_blocks(codes: np.ndarray, n_levels: int) -> Iterator[np.ndarray]:
    """Yield the bytes of each block, plane by plane. Planes are padded to include the one-past-the-end position."""
    for level in reversed(range(n_levels)):
        bits = (codes & 1 << level) != 0
        packed = np.packbits(bits, bitorder="little")
        plane = np.zeros((len(codes) // BLOCK_BITS + 1, BLOCK_BITS // 8), np.uint8)
        plane.ravel()[: len(packed)] = packed
        yield from plane
        codes = np.concatenate([codes.compress(~bits), codes.compress(bits)])


def write_shard(
    file: pa.NativeFile, doc_ids: np.ndarray, lengths: np.ndarray, tokens: np.ndarray
) -> None:
    """Write the concatenated ``tokens`` of the given documents to ``file`` as one shard."""
    frequencies = np.bincount(tokens)
    alphabet = np.argsort(-frequencies, kind="stable")[: np.count_nonzero(frequencies)]
    token_to_code = np.zeros(len(frequencies), np.min_scalar_type(len(alphabet)))
    token_to_code[alphabet] = np.arange(len(alphabet))

    block_stats = []
    for block in _iter_plane_blocks(token_to_code[tokens], _num_levels(len(alphabet))):
        frame = pa.compress(block, "zstd")
        file.write(frame)
        block_stats.append(
            (
                int(np.bitwise_count(block.view("<u8")).sum()),
                len(frame),
                zlib.crc32(frame),
            )
        )
    metadata = np.concatenate(
        [alphabet, doc_ids, lengths, *np.array(block_stats).T]
    ).astype("<i8")
    frame = pa.Codec("zstd", compression_level=9).compress(metadata)
    sizes = len(alphabet), len(doc_ids), metadata.nbytes, len(frame)
    file.write(frame)
    file.write(struct.pack(_FOOTER_FORMAT, *sizes, zlib.crc32(frame), MAGIC))


def _decompress_block(
    frame: bytes | memoryview, size: int, checksum: int
) -> np.ndarray:
    if zlib.crc32(frame) != checksum:
        raise CorruptShardError("A part of the shard doesn't match its checksum.")
    return np.frombuffer(pa.decompress(frame, size, "zstd"), "<u8")


@dataclass(frozen=True)
class _BitPlane:
    """A bit vector with one bit per token. Per block, ``ones`` is the preceding popcount and ``places`` the file offset."""

    file: pa.NativeFile
    length: int
    ones: np.ndarray
    places: np.ndarray
    checksums: np.ndarray

    @property
    def zeros(self) -> int:
        return self.length - self.ones[-1]

    def _words(self, block_ids: np.ndarray) -> np.ndarray:
        """Read one row of 64-bit words for each of the sorted ``block_ids``, coalescing reads of adjacent blocks."""
        words = np.empty((len(block_ids), _BLOCK_WORDS), "<u8")
        for run_start, run_end in pairwise(
            arrays.find_run_offsets(block_ids - np.arange(len(block_ids)))
        ):
            offsets = self.places[block_ids[run_start] : block_ids[run_end - 1] + 2]
            compressed = memoryview(
                self.file.read_at(offsets[-1] - offsets[0], offsets[0])
            )
            for row, (start, stop) in enumerate(
                pairwise(offsets - offsets[0]), run_start
            ):
                words[row] = _decompress_block(
                    compressed[start:stop],
                    BLOCK_BITS // 8,
                    self.checksums[block_ids[row]],
                )
        return words

    def bits(self, block_ids: np.ndarray) -> np.ndarray:
        return np.unpackbits(
            self._words(block_ids).view(np.uint8), bitorder="little"
        ).view(bool)

    def rank(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the bit at each position and the number of set bits before it."""
        block_ids, rows = np.unique(positions // BLOCK_BITS, return_inverse=True)
        words = self._words(block_ids)
        columns = positions % BLOCK_BITS // 64
        cumulative_ones = np.bitwise_count(words).cumsum(axis=1, dtype=np.int64)[
            rows, columns
        ]
        shifted_words = words[rows, columns] >> (positions % 64).astype(np.uint64)
        return (shifted_words & 1).astype(bool), self.ones[
            block_ids[rows]
        ] + cumulative_ones - np.bitwise_count(shifted_words)

    def select(self, bit: bool, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the k-th occurrence of ``bit`` for each 0-based k in ``ranks``."""
        block_ranks = (
            self.ones if bit else np.arange(len(self.ones)) * BLOCK_BITS - self.ones
        )
        block_ids, rows = np.unique(
            np.searchsorted(block_ranks, ranks, "right") - 1, return_inverse=True
        )
        skipped_counts = (
            block_ranks[block_ids]
            - arrays.lengths_to_offsets(np.diff(block_ranks)[block_ids])[:-1]
        )
        bit_indices = np.flatnonzero(self.bits(block_ids) == bit)[
            ranks - skipped_counts[rows]
        ]
        return block_ids[rows] * BLOCK_BITS + bit_indices % BLOCK_BITS

    def down(
        self, positions: np.ndarray, bits: np.ndarray, ones_before: np.ndarray
    ) -> np.ndarray:
        return np.where(bits, self.zeros + ones_before, positions - ones_before)

    def up(self, positions: np.ndarray) -> np.ndarray:
        parent_positions = np.empty_like(positions)
        is_one = positions >= self.zeros
        parent_positions[~is_one] = self.select(False, positions[~is_one])
        parent_positions[is_one] = self.select(True, positions[is_one] - self.zeros)
        return parent_positions


class Shard:
    """Reader for an open shard file. Document ``doc_ids[i]`` occupies positions ``[offsets[i], offsets[i + 1])``."""

    def __init__(self, file: pa.NativeFile):
        footer_offset = file.size() - struct.calcsize(_FOOTER_FORMAT)
        footer = (
            file.read_at(struct.calcsize(_FOOTER_FORMAT), footer_offset)
            if footer_offset > 0
            else b""
        )
        if not footer.endswith(MAGIC):
            raise CorruptShardError("The file doesn't end like a shard.")
        n_symbols, n_docs, size, compressed_size, checksum, _ = struct.unpack(
            _FOOTER_FORMAT, footer
        )
        metadata = _decompress_block(
            file.read_at(compressed_size, footer_offset - compressed_size),
            size,
            checksum,
        ).view("<i8")
        self._alphabet, self.doc_ids, lengths, block_stats = np.split(
            metadata, np.cumsum([n_symbols, n_docs, n_docs])
        )
        self.offsets = arrays.lengths_to_offsets(lengths)

        popcounts, sizes, checksums = block_stats.reshape(3, _num_levels(n_symbols), -1)
        self._planes = [
            _BitPlane(
                file,
                len(self),
                arrays.lengths_to_offsets(popcounts[i]),
                start + arrays.lengths_to_offsets(sizes[i]),
                checksums[i],
            )
            for i, start in enumerate(arrays.lengths_to_offsets(sizes.sum(axis=1))[:-1])
        ]

    def __len__(self) -> int:
        return int(self.offsets[-1])

    def tokens(self) -> np.ndarray:
        """Decode all token ids as little-endian uint32 by inverting each plane's permutation, last plane first."""
        codes = np.zeros(len(self), np.min_scalar_type(len(self._alphabet)))
        for level, plane in enumerate(reversed(self._planes)):
            bits = plane.bits(np.arange(len(plane.checksums)))[: len(self)]
            partitioned_codes = codes
            codes = np.empty_like(partitioned_codes)
            codes[np.flatnonzero(~bits)] = partitioned_codes[: plane.zeros]
            codes[np.flatnonzero(bits)] = partitioned_codes[plane.zeros :] | 1 << level
        return self._alphabet.astype("<u4")[codes]

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the token id at each position."""
        codes = np.zeros(len(positions), np.int64)
        for plane in self._planes:
            bits, ones_before = plane.rank(positions)
            codes = 2 * codes + bits
            positions = plane.down(positions, bits, ones_before)
        return self._alphabet[codes]

    def _runs(
        self, token_ids: np.ndarray, start: int, end: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the ``token_ids`` present in the shard, with the start and length of each one's run.

        After the last plane's permutation, a token's occurrences in ``[start, end)`` form a contiguous run.
        """
        codes = np.flatnonzero(np.isin(self._alphabet, token_ids))
        bounds = np.repeat(np.clip([start, max(start, end)], 0, len(self)), len(codes))
        for level, plane in zip(reversed(range(len(self._planes))), self._planes):
            bounds = plane.down(
                bounds, np.tile(codes >> level & 1, 2), plane.rank(bounds)[1]
            )
        run_starts, run_ends = bounds.reshape(2, len(codes))
        return self._alphabet[codes], run_starts, run_ends - run_starts

    def count(
        self, token_ids: np.ndarray, start: int, end: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``token_ids`` that occur in ``[start, end)`` and their counts."""
        matched_ids, _, counts = self._runs(token_ids, start, end)
        return matched_ids[counts > 0], counts[counts > 0]

    def locate(
        self, token_ids: np.ndarray, start: int, end: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the token id and position of every occurrence counted by :meth:`count`."""
        matched_ids, run_starts, counts = self._runs(token_ids, start, end)
        positions = arrays.concat_ranges(run_starts, counts)
        for plane in reversed(self._planes):
            positions = plane.up(positions)
        return np.repeat(matched_ids, counts), positions

    def find(self, phrase: np.ndarray) -> np.ndarray:
        """Return the start position of every match of ``phrase`` that lies within a single document.

        Uses select on the rarest token to find candidates, then access to verify the other tokens, rarest first.
        """
        counts = dict(zip(*self.count(phrase, 0, len(self))))
        rarest_offset, *other_offsets = np.argsort(
            [counts.get(token_id, 0) for token_id in phrase]
        )
        starts = (
            self.locate(phrase[[rarest_offset]], rarest_offset, len(self))[1]
            - rarest_offset
        )
        starts = starts[
            starts + len(phrase)
            <= self.offsets[np.searchsorted(self.offsets, starts, "right")]
        ]
        for offset in other_offsets:
            if len(starts):
                starts = starts[self.access(starts + offset) == phrase[offset]]
        return starts
