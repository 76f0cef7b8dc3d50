"""NumPy utilities for processing a partition's Arrow batches.

A SQL aggregate incurs a hash lookup for every value in a wide row. It is many times cheaper to
pre-aggregate each partition as a matrix and let Spark merge the partial results.
"""

import itertools
from collections.abc import Callable, Iterable, Iterator, Sequence
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from erapanel.runtime.shipping import ship_package

Summarizer = Callable[[Iterator[np.ndarray]], Iterable[Sequence[np.ndarray]]]


def pack_columns(columns: Sequence[str]) -> Column:
    """Pack numeric columns into one array column, which transfers to Python much faster."""
    quoted_cols = ", ".join(f"`{name}`" for name in columns)
    return expr(
        f"array({quoted_cols})" if columns else "CAST(array() AS array<double>)"
    ).alias("cells")


def as_doubles(values: pa.Array) -> np.ndarray:
    """Convert a numeric Arrow array to NumPy doubles, mapping nulls to NaN."""
    return values.to_numpy(zero_copy_only=False).astype(float, copy=False)


def as_matrix(list_array: pa.Array) -> np.ndarray:
    """Convert equal-length arrays, such as the output of `pack_columns`, to a matrix of doubles."""
    values = as_doubles(list_array.flatten())
    return values.reshape(len(list_array), len(values) // max(len(list_array), 1))


def rebatch(
    batches: Iterable[pa.RecordBatch], batch_size: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches of `batch_size`. Only the last batch may be smaller."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        while (rows_needed := batch_size - sum(map(len, buffer))) <= len(batch):
            yield pa.concat_batches([*buffer, batch[:rows_needed]])
            buffer, batch = [], batch[rows_needed:]
        if len(batch):
            buffer.append(batch)
    if buffer:
        yield pa.concat_batches(buffer)


def partial_summaries(
    df: DataFrame,
    group_keys: Sequence[str],
    columns: Sequence[str],
    summarize: Summarizer,
    schema: str,
    is_sorted: bool = False,
) -> DataFrame:
    """Compute partial aggregates for each group within each partition, without a shuffle.

    `summarize` receives a group's rows in chunks, each a matrix with one row per input column, and
    yields tables as lists of arrays matching `schema`. The result has the `group_keys` columns
    followed by those in `schema`. Set `is_sorted` to skip the sort when each group's rows are
    already contiguous.
    """
    output_schema = StructType(
        [*(df.schema[key] for key in group_keys), *StructType.fromDDL(schema)]
    )
    arrow_schema = to_arrow_schema(output_schema)
    ship_package(df.sparkSession)

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = (
            chunk
            for batch in batches
            for chunk in _split_by_key(batch, len(group_keys))
        )
        for key, group in itertools.groupby(chunks, itemgetter(0)):
            for arrays in summarize(map(itemgetter(1), group)):
                key_arrays = [pa.repeat(value, len(arrays[0])) for value in key]
                yield pa.record_batch([*key_arrays, *arrays], arrow_schema.names).cast(
                    arrow_schema
                )

    # Pack each run of same-typed columns into its own array to avoid upcasting narrow types.
    dtype_runs = itertools.groupby(columns, dict(df.dtypes).get)
    packed_df = df.select(
        *group_keys,
        *(
            pack_columns(list(run)).alias(f"_{i}")
            for i, (_, run) in enumerate(dtype_runs)
        ),
    )
    if group_keys and not is_sorted:
        packed_df = packed_df.sortWithinPartitions(*group_keys)
    return packed_df.mapInArrow(summarize_partition, output_schema)


def _split_by_key(
    batch: pa.RecordBatch, n_keys: int
) -> Iterator[tuple[tuple, np.ndarray]]:
    """Split a batch into runs of consecutive rows with the same key."""
    keys = batch.columns[:n_keys]
    values = np.hstack(
        [as_matrix(column) for column in batch.columns[n_keys:]]
    ).T.copy()
    is_group_start = np.arange(len(batch)) == 0
    for key in keys:
        is_group_start[1:] |= np.diff(key.dictionary_encode("encode").indices) != 0
    for start, end in itertools.pairwise([*np.flatnonzero(is_group_start), len(batch)]):
        yield tuple(key[start] for key in keys), values[:, start:end]
