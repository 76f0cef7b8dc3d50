"""Group billions of small integer records, such as one per shingle, with a Spark shuffle.

One Spark row per record would cost several times the record's size, so each task packs a shard's
records into one compressed row, a shuffle block. Records are the columns of an `int64` matrix.

With very many shards, a task would hold only a record or two per shard. The shuffle then runs in
stages: a block covers a range of shards and is sent to any one of them, which repartitions the
records it receives into narrower ranges.
"""

import functools
import itertools
import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from erapanel.llm.arrays import mark_run_starts, rebatch_arrays, argsort_hashes, mix64
from erapanel.llm.chunks import Chunk, map_chunks

# Number of values a task buffers before partitioning them, and target number of records per shard.
BUFFER_VALUES = 2**21
SHARD_RECORDS = 2**19
# Maximum number of shuffle blocks a task splits its buffer into.
MAX_FAN_OUT = 2**14

PARCELS = "shard bigint, n_fields int, n_records int, content binary"

_CODEC = "zstd"


@dataclass(frozen=True)
class ShardLayout:
    """The shard count, and the number of shards one block covers at each shuffle stage."""

    count: int
    spans: tuple[int, ...]

    @classmethod
    def of(cls, spark: SparkSession, needed: float) -> Self:
        """Create a layout with at least `needed` shards and at least one per shuffle partition."""
        count = max(
            math.ceil(needed), int(spark.conf.get("spark.sql.shuffle.partitions"))
        )
        n_stages = next(n for n in itertools.count(1) if MAX_FAN_OUT**n >= count)
        fan_out = math.ceil(count ** (1 / n_stages))
        return cls(
            count, tuple(fan_out**remaining for remaining in reversed(range(n_stages)))
        )

    def choose(self, keys: np.ndarray) -> np.ndarray:
        """Return the shard id for each 64-bit key."""
        return (mix64(keys) % np.uint64(self.count)).view(np.int64)

    def parcels(self, records: np.ndarray, shard_ids: np.ndarray) -> pa.RecordBatch:
        """Pack records by destination shard into shuffle blocks with the `PARCELS` schema."""
        return _build_shuffle_blocks(records, shard_ids, self.spans[0])

    def apply(
        self,
        blocks_df: DataFrame,
        func: Callable[[np.ndarray], np.ndarray],
        fields: Sequence[str],
    ) -> DataFrame:
        """Apply `func` to all records of each shard and return its output records as rows."""

        def reshuffle(stage_df: DataFrame, shards_per_block: int) -> DataFrame:
            def repack(blocks: pa.Table) -> pa.Table:
                records = _read_shuffle_blocks(blocks)
                return pa.table(
                    _build_shuffle_blocks(records[:-1], records[-1], shards_per_block)
                )

            return stage_df.groupBy("shard").applyInArrow(repack, PARCELS)

        def process_shard(blocks: pa.Table) -> pa.Table:
            return pa.table(
                dict(zip(fields, func(_read_shuffle_blocks(blocks)), strict=True))
            )

        grouped = functools.reduce(reshuffle, self.spans[1:], blocks_df).groupBy(
            "shard"
        )
        return grouped.applyInArrow(
            process_shard, ", ".join(f"{name} bigint" for name in fields)
        )


def _build_shuffle_blocks(
    records: np.ndarray, shard_ids: np.ndarray, shards_per_block: int
) -> pa.RecordBatch:
    """Build one block per shard range, appending the shard id to records that need another stage."""
    range_ids = shard_ids // shards_per_block
    order = np.argsort(
        range_ids.astype(np.min_scalar_type(range_ids.max(initial=0))), kind="stable"
    )
    starts = np.flatnonzero(mark_run_starts(range_ids[order]))
    groups = np.split(order, starts)[1:]
    shard_offsets = (
        mix64(np.add.reduceat(shard_ids[order], starts)) % np.uint64(shards_per_block)
    ).view(np.int64)
    if shards_per_block > 1:
        records = np.vstack([records, shard_ids])
    return pa.record_batch(
        {
            "shard": range_ids[order[starts]] * shards_per_block + shard_offsets,
            "n_fields": np.full(len(groups), len(records), np.int32),
            "n_records": np.array([len(group) for group in groups], np.int32),
            "content": pa.array(
                (_serialize_records(records.take(group, axis=1)) for group in groups),
                pa.binary(),
            ),
        }
    )


def _serialize_records(records: np.ndarray) -> bytes:
    """Byte-shuffle and compress records. Grouping bytes by significance improves compression."""
    byte_planes = records.view(np.uint8).reshape(*records.shape, 8).transpose(0, 2, 1)
    return pa.compress(byte_planes.copy().tobytes(), _CODEC, asbytes=True)


def _deserialize_records(n_fields: int, n_records: int, content: bytes) -> np.ndarray:
    byte_planes = np.frombuffer(
        pa.decompress(content, 8 * n_fields * n_records, _CODEC), np.uint8
    )
    return (
        byte_planes.reshape(n_fields, 8, n_records)
        .transpose(0, 2, 1)
        .copy()
        .view(np.int64)[:, :, 0]
    )


def _read_shuffle_blocks(blocks: pa.Table) -> np.ndarray:
    return np.hstack(
        [
            _deserialize_records(**block)
            for block in blocks.drop_columns("shard").to_pylist()
        ]
    )


def find_duplicate_key_records(
    docs: DataFrame,
    extract: Callable[[Chunk], np.ndarray],
    fields: Sequence[str],
    expected: float,
) -> DataFrame:
    """Extract records from a corpus and return those whose key occurs more than once.

    The first field must be a well-distributed hash key and the second the `doc_id`; `expected` is
    the estimated record count. Most keys are unique, so the result is cheap to handle as plain rows.

    Hot keys do not cause skew. A task sends only its first record for each key to that key's shard.
    The rest are known duplicates, so they are flagged and salted across all shards. Input rows are
    sorted, so a retried task sends every record to the same shard.
    """
    layout = ShardLayout.of(docs.sparkSession, expected / SHARD_RECORDS)

    def partition_records(chunks: Iterator[Chunk]) -> Iterator[pa.RecordBatch]:
        for records in rebatch_arrays(map(extract, chunks), BUFFER_VALUES):
            is_first, is_duplicated = _mark_first_and_duplicated(records[0])
            keys = records[0] + np.where(is_first, 0, records[1])
            yield layout.parcels(
                np.vstack([records, is_duplicated]), layout.choose(keys)
            )

    def keep_duplicates(records: np.ndarray) -> np.ndarray:
        return records[:-1].compress(
            records[-1] | _mark_first_and_duplicated(records[0])[1], axis=1
        )

    blocks_df = map_chunks(
        docs.sortWithinPartitions(*docs.columns), partition_records, PARCELS
    )
    return layout.apply(blocks_df, keep_duplicates, fields)


def _mark_first_and_duplicated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return masks for the first occurrence of each key and for keys that occur more than once."""
    order, is_run_start = argsort_hashes(keys)
    starts = np.flatnonzero(is_run_start)
    is_first = np.zeros(len(keys), bool)
    is_duplicated = np.ones(len(keys), bool)
    is_first[order[starts]] = True
    is_duplicated[order[starts[np.diff(starts, append=len(keys)) == 1]]] = False
    return is_first, is_duplicated
