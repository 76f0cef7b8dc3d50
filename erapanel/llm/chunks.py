"""Batch documents into byte arrays and tokenize them into 64-bit word and shingle hashes."""

import itertools
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from erapanel.llm.arrays import (
    GOLDEN_GAMMA,
    mark_run_starts,
    combine_hashes,
    lengths_to_offsets,
    concat_ranges,
    mix64,
)
from erapanel.runtime.shipping import ship_package

# Small enough that a chunk's intermediate arrays fit in the CPU cache.
CHUNK_BYTES = 2**18
BATCH_BYTES = 2**23

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_LOW_BYTE_MASKS = np.array([2 ** (8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def prepare_workers(spark: SparkSession) -> None:
    """Ship the package and cap Arrow batches at `BATCH_BYTES` unless a limit is already set.

    Processing a text batch takes several times its size in worker memory. The setting is not
    restored afterwards because Spark only reads it at execution time. It does not affect results.
    """
    ship_package(spark)
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, BATCH_BYTES)


def slice_by_size(lengths: pa.Array, target_size: int) -> Iterator[slice]:
    """Return slices of whole rows whose lengths sum to roughly `target_size`."""
    starts = lengths_to_offsets(lengths.fill_null(0).to_numpy())[:-1]
    boundaries = np.flatnonzero(mark_run_starts(starts // target_size))
    return itertools.starmap(slice, itertools.pairwise([*boundaries, len(lengths)]))


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 at each offset from 0 to `len(data)`, padding with zeros."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def keep_leading_bytes(blocks: np.ndarray, byte_counts: np.ndarray) -> np.ndarray:
    """Zero all but the first `byte_counts` bytes of each little-endian uint64 block."""
    return blocks & _LOW_BYTE_MASKS.take(byte_counts, mode="clip")


@dataclass(frozen=True)
class Tokens:
    """Hashes, byte ranges and per-document counts of the words or shingles in a chunk."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray

    def shingles(self, width: int) -> Self:
        """Return shingles of `width` tokens. A shorter, non-empty document yields one shingle."""
        padded_offsets = lengths_to_offsets(self.counts + width)
        padded_hashes = np.zeros(padded_offsets[-1], np.uint64)
        padded_hashes[concat_ranges(padded_offsets[:-1], self.counts)] = self.hashes
        counts = np.maximum(self.counts - width + 1, self.counts > 0)
        hashes = combine_hashes(
            padded_hashes[shift : shift - width] for shift in range(width)
        )
        offsets = lengths_to_offsets(self.counts)
        return type(self)(
            hashes[concat_ranges(padded_offsets[:-1], counts)],
            self.starts[concat_ranges(offsets[:-1], counts)],
            self.ends[concat_ranges(offsets[1:] - counts, counts)],
            counts,
        )


@dataclass(frozen=True)
class Chunk:
    """A batch of `rows` whose UTF-8 texts are concatenated in `data` and indexed by `offsets`."""

    rows: pa.RecordBatch
    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, rows: pa.RecordBatch, column: str = "text") -> Self:
        texts = rows[column].cast(pa.large_binary())
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]]
        return cls(rows, data, offsets - offsets[0])

    @property
    def doc_ids(self) -> np.ndarray:
        return self.rows["doc_id"].to_numpy()

    def words(self) -> Tokens:
        """Tokenize on ASCII whitespace and hash each word after ASCII lowercasing."""
        data = self.data
        is_space = (data == ord(" ")) | (
            data - np.uint8(ord("\t")) <= ord("\r") - ord("\t")
        )
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = is_space[1:] != is_space[:-1]
        is_boundary[self.offsets] = True
        starts = np.flatnonzero(is_boundary[:-1] & ~is_space)
        ends = np.flatnonzero(is_boundary[1:] & ~is_space) + 1
        is_upper = data - np.uint8(ord("A")) < 26
        lowercased = data + is_upper.view(np.uint8) * np.uint8(ord("a") - ord("A"))
        counts = np.diff(np.searchsorted(starts, self.offsets))
        return Tokens(
            _hash_byte_ranges(sliding_uint64_view(lowercased), starts, ends),
            starts,
            ends,
            counts,
        )


def _hash_byte_ranges(
    blocks: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Hash byte ranges of any length, eight bytes at a time."""
    lengths = ends - starts
    hashes = mix64(
        keep_leading_bytes(blocks[starts], lengths)
        - lengths.view(np.uint64) * GOLDEN_GAMMA
    )
    long_ranges = np.flatnonzero(lengths > 8)
    n_tail_blocks = (lengths[long_ranges] - 1) // 8
    range_idx = np.repeat(long_ranges, n_tail_blocks)
    block_idx = concat_ranges(1, n_tail_blocks)
    tail_blocks = keep_leading_bytes(
        blocks[starts[range_idx] + 8 * block_idx], lengths[range_idx] - 8 * block_idx
    )
    np.add.at(
        hashes, range_idx, mix64(tail_blocks + block_idx.view(np.uint64) * GOLDEN_GAMMA)
    )
    return hashes


def iter_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[Chunk]:
    """Split record batches into chunks. The `text` column must not contain nulls."""
    for batch in batches:
        for row_slice in slice_by_size(pc.binary_length(batch["text"]), CHUNK_BYTES):
            yield Chunk.of(batch[row_slice])


def map_chunks(
    docs: DataFrame,
    func: Callable[[Iterator[Chunk]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply `func` to the chunks of each partition."""
    prepare_workers(docs.sparkSession)
    return docs.mapInArrow(lambda batches: func(iter_chunks(batches)), schema)


def total_text_bytes(docs: DataFrame) -> int:
    """Return the total text size in bytes, which operators use to choose a shard count."""
    return docs.agg(F.sum(octet_length("text"))).first()[0] or 0
