"""Tree aggregation of NumPy arrays across the partitions of a DataFrame, with bounded fan-in."""

import math
import pickle
from collections.abc import Callable, Iterable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, spark_partition_id

from erapanel.runtime.shipping import ship_package

# Maximum number of partial sums per merge. Exceeding it adds a level to the aggregation tree.
MERGE_FAN_IN = 32
# Partial sums up to this total size are collected directly to the driver to avoid a shuffle.
DIRECT_FETCH_BYTES = 8 * 2**20

ArraySums = list[np.ndarray]
PartitionAggregator = Callable[
    [Iterator[pa.RecordBatch]], Iterable[tuple[int, ArraySums]]
]

_PARTIALS = "key int, payload binary"


def sum_over_batches(
    df: DataFrame,
    tally: PartitionAggregator,
    finalize: Callable[[int, ArraySums], Any],
    *,
    partitions: int,
    tally_bytes: int,
) -> dict[int, Any]:
    """Sum arrays by key over all batches, and collect the result of `finalize` for each total.

    `tally` maps a partition's batches to (key, arrays) pairs. Array shapes must be constant for a
    given key, and `tally_bytes` is the combined size of the arrays across all keys. Each task
    pre-aggregates its own partition. The partial sums are then merged by key, with the tree depth
    determined by `partitions`. `finalize` runs wherever the last merge does: on the driver for
    small results, otherwise on the executors.
    """

    def merge_and_finalize(group: pa.Table) -> pa.Table:
        key, sums = merge_partial_sums(group)
        return pa.table(_serialize(key, finalize(key, sums)))

    if partitions * tally_bytes <= DIRECT_FETCH_BYTES:
        totals = _sum_by_key(_deserialize(_sum_partitions(df, tally).toArrow()))
        return {key: finalize(key, sums) for key, sums in totals.items()}
    grouped = partial_sums(df, tally, partitions).groupBy("key")
    return dict(
        _deserialize(grouped.applyInArrow(merge_and_finalize, _PARTIALS).toArrow())
    )


def partial_sums(
    df: DataFrame, tally: PartitionAggregator, partitions: int
) -> DataFrame:
    """Return a distributed DataFrame of partial sums with at most `MERGE_FAN_IN` rows per `key`."""

    def merge(group: pa.Table) -> pa.Table:
        return pa.table(_serialize(*merge_partial_sums(group))).append_column(
            "lane", group["lane"][:1]
        )

    partials_df = _sum_partitions(df, tally).withColumn("lane", spark_partition_id())
    while partitions > MERGE_FAN_IN:
        partitions = math.ceil(partitions / MERGE_FAN_IN)
        regrouped_df = partials_df.withColumn(
            "lane", expr(f"int(lane DIV {MERGE_FAN_IN})")
        )
        partials_df = regrouped_df.groupBy("key", "lane").applyInArrow(
            merge, f"{_PARTIALS}, lane int"
        )
    return partials_df


def merge_partial_sums(group: pa.Table) -> tuple[int, ArraySums]:
    """Merge the `partial_sums` rows for a single key."""
    return _sum_by_key(_deserialize(group)).popitem()


def _sum_partitions(df: DataFrame, tally: PartitionAggregator) -> DataFrame:
    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = _sum_by_key(tally(batches))
        return (
            _serialize(key, list(map(_downcast_counts, sums)))
            for key, sums in totals.items()
        )

    ship_package(df.sparkSession)
    return df.mapInArrow(sum_partition, _PARTIALS)


def _downcast_counts(array: np.ndarray) -> np.ndarray:
    """Downcast a non-negative integer array to the smallest dtype that fits its values."""
    is_count = array.dtype.kind == "i" and array.min(initial=0) >= 0
    return array.astype(np.min_scalar_type(array.max(initial=0))) if is_count else array


def _add_arrays(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.add(a, b, dtype=float if a.dtype.kind == "f" else np.int64)


def _sum_by_key(partials: Iterable[tuple[int, ArraySums]]) -> dict[int, ArraySums]:
    totals: dict[int, ArraySums] = {}
    for key, sums in partials:
        totals[key] = (
            list(map(_add_arrays, totals[key], sums)) if key in totals else sums
        )
    return totals


def _serialize(key: int, value: Any) -> pa.RecordBatch:
    payload = pickle.dumps(value, pickle.HIGHEST_PROTOCOL)
    return pa.record_batch({"key": pa.array([key], pa.int32()), "payload": [payload]})


def _deserialize(table: pa.Table) -> Iterator[tuple[int, Any]]:
    for key, payload in zip(table["key"], table["payload"]):
        yield key.as_py(), pickle.loads(payload.as_buffer())
