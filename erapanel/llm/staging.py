"""Helpers to materialize, clean up and join the intermediate tables of the text operators."""

import functools
import json
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    from_json,
    inline,
    lit,
    octet_length,
    struct,
)

from erapanel.runtime.limits import BROADCAST_ROW_LIMIT
from erapanel.runtime.workspace import ScratchTable, materialize, scratch_scope

# Maximum size of a broadcast table, measured with its rows cast to strings.
BROADCAST_BYTES = 2**24

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily configure Spark to delete each query's shuffle files when the query ends.

    Steps exchange data through tables in the shared directory, so no later step needs those files.
    A job's peak disk usage is then that of its largest step instead of the sum of all steps.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


def stores_result[**Arguments](
    build: Callable[Arguments, DataFrame],
) -> Callable[Arguments, DataFrame]:
    """Decorate a transformation to materialize its result eagerly and delete intermediate files."""

    @functools.wraps(build)
    def wrapper(df: DataFrame, /, *args, **kwargs) -> DataFrame:
        with freeing_shuffles(df.sparkSession), scratch_scope():
            result = ScratchTable(build(df, *args, **kwargs))
        return result.for_scope()

    return wrapper


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Broadcast a materialized table if it is within `BROADCAST_ROW_LIMIT` and `BROADCAST_BYTES`."""
    if df.count() > BROADCAST_ROW_LIMIT.of(df.sparkSession):
        return df
    n_bytes = df.agg(F.sum(octet_length(struct("*").cast("string")))).first()[0] or 0
    return broadcast(df) if n_bytes <= BROADCAST_BYTES else df


def join_summary(
    rows: DataFrame, summary: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join a summary with one row per key to rows whose join keys may be skewed.

    The summary is materialized first, then broadcast if small. Otherwise both sides of the join are
    plain shuffles, the only case in which adaptive query execution splits hot keys across tasks.
    """
    return rows.join(broadcast_if_small(materialize(summary)), on, how)


def sample_by_hash(
    rows: DataFrame, hash_col: Column, n_rows: int, *tiebreakers: str
) -> DataFrame:
    """Return the `n_rows` rows with the lowest 64-bit hash `hash_col`, in ascending order.

    A sort with a limit sends `n_rows` rows from every task to a single task. To reduce this, rows
    whose hash is far too high to qualify are filtered out first, leaving about twice `n_rows`.
    """
    frac = (2 * n_rows + 100) / max(rows.count(), 1)
    return (
        rows.filter(hash_col / 2.0**64 + 0.5 <= frac)
        .orderBy(hash_col, *tiebreakers)
        .limit(n_rows)
    )


def literal_table(spark: SparkSession, rows: Sequence[dict], schema: str) -> DataFrame:
    """Build a DataFrame from a small set of model rows using only SQL functions."""
    parsed = from_json(lit(json.dumps(rows)), f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(inline(parsed))
