"""Exact, tie-aware ranks within groups of any size.

Groups that fit in one task are ranked with a single window. Larger groups are range-partitioned
into slices. Each slice is ranked independently, then offset by the row count of the lower slices.
A boundary value gets its own slice, whose rows all share one rank and need no sorting. Any very
frequent value becomes a boundary and its slice is salted, so even a constant era is distributed
across many tasks. The choice of boundaries affects only load balancing, never the ranks.
"""

import math
from collections.abc import Sequence
from functools import partial

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    collect_set,
    expr,
    isnotnull,
    lit,
    sort_array,
    when,
)

from erapanel.operators.groups import Grouping, Groups, join_lookup
from erapanel.runtime.limits import collect_bounded, collect_if_small
from erapanel.runtime.threads import map_concurrently
from erapanel.runtime.workspace import materialize

MAX_SLICES = 100_000
PROBES_PER_SLICE = 16
TIE_BLOCK_ROWS = 256

# A sort column, optionally followed by copies of it with additional nulls that reuse its sort.
RankKey = str | tuple[str, ...]


def with_ranks(
    df: DataFrame, by: Grouping, *columns: RankKey, weight: str | None = None
) -> DataFrame:
    """Rank each of the columns within its group.

    Adds `<column>_rank`, the 1-based rank (averaged for ties, null for null values), and
    `<column>_count`, the number of non-null values in the group. Columns may be of any orderable
    type. `weight` names a frequency weight column: each row counts as that many identical rows.
    """
    return Groups.of(df, by).by_size(
        df, partial(_rank, list(map(names_of, columns)), weight)
    )


def _rank(
    sorts: list[tuple], weight: str | None, df: DataFrame, groups: Groups
) -> DataFrame:
    if not groups.oversized:
        df = groups.gather(df)
        for columns in sorts:
            df = _with_window_ranks(df, groups.keys, columns, weight)
        return df
    # Block IDs salt tied rows. Materialize them so that task retries partition rows identically.
    block_id = expr(f"monotonically_increasing_id() DIV {TIE_BLOCK_ROWS}")
    df = materialize(df.withColumn("_block", block_id))
    for range_partitions in map_concurrently(
        df.sparkSession, partial(_RangePartitions, df, groups, weight), sorts
    ):
        df = range_partitions.rank(df)
    return df.drop("_block")


def names_of(ranked: RankKey) -> tuple[str, ...]:
    """Return the column names in a rank key, with the sort column first."""
    return (ranked,) if isinstance(ranked, str) else ranked


def with_bucket_index(df: DataFrame, column: str, max_boundaries: int) -> DataFrame:
    """Add `_below`, the number of elements in the sorted array `_cuts` less than the column.

    Implemented as a binary search, unrolled into one projection per iteration.
    """
    df = df.withColumn("_below", lit(0))
    for bit in reversed(range(max_boundaries.bit_length())):
        pivot_sql = f"get(_cuts, _below + {2**bit - 1})"
        df = df.withColumn(
            "_below", expr(f"_below + if({pivot_sql} < `{column}`, {2**bit}, 0)")
        )
    return df


def _count(column: str, weight: str | None) -> Column:
    if weight is None:
        return F.count(column)
    return F.sum(when(isnotnull(column), col(weight)).otherwise(0))


def _with_window_ranks(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], weight: str | None
) -> DataFrame:
    cumulative_window = Window.partitionBy(*keys).orderBy(asc_nulls_last(columns[0]))
    tie_window = cumulative_window.rangeBetween(Window.currentRow, Window.currentRow)
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    rank_cols = {}
    for name in columns:
        count = _count(name, weight)
        max_rank = count.over(cumulative_window)
        use_builtin_rank = weight is None and name == columns[0]
        min_rank = (
            F.rank().over(cumulative_window)
            if use_builtin_rank
            else max_rank - count.over(tie_window) + 1
        )
        rank_cols[f"{name}_rank"] = when(isnotnull(name), (min_rank + max_rank) / 2)
        rank_cols[f"{name}_count"] = count.over(full_window)
    return df.withColumns(rank_cols)


def _compute_range_boundaries(
    materialized_df: DataFrame, groups: Groups, column: str
) -> tuple[DataFrame, int]:
    """Return each large group's sorted boundaries as `_cuts`, and the maximum array length.

    As in Spark's range partitioning, the boundaries come from a few sampled rows per slice. They
    are collected to the driver so that all tasks and retries see the same values. The slice size
    grows with the table to stay within `MAX_SLICES`, which limits the number of samples and
    boundaries.
    """
    rows_per_slice = max(groups.task_rows // 4, math.ceil(groups.rows / MAX_SLICES), 2)
    samples_per_slice = min(PROBES_PER_SLICE, rows_per_slice)
    row_number = F.row_number().over(Window.partitionBy(*groups.keys).orderBy(column))
    boundaries_df = (
        materialized_df.select(*groups.keys, column)
        .filter(isnotnull(column))
        .sample(samples_per_slice / rows_per_slice, seed=0)
        .withColumn("_position", row_number)
        .filter(col("_position") % samples_per_slice == 0)
        .groupBy(*groups.keys)
        .agg(sort_array(collect_set(column)).alias("_cuts"))
    )
    table = collect_bounded(boundaries_df, 2 * MAX_SLICES, "groups with cut points")
    max_boundaries = pc.max(pc.list_value_length(table["_cuts"])).as_py() or 0
    return (
        broadcast(
            materialized_df.sparkSession.createDataFrame(table, boundaries_df.schema)
        ),
        max_boundaries,
    )


class _RangePartitions:
    """Range boundaries for one rank key, with each column's non-null count and offset per slice."""

    def __init__(
        self,
        materialized_df: DataFrame,
        groups: Groups,
        weight: str | None,
        columns: Sequence[str],
    ):
        self._keys = groups.keys
        self._names = columns
        self._weight = weight
        self._partitions = groups.least_partitions
        self._cuts, self._most_cuts = _compute_range_boundaries(
            materialized_df, groups, columns[0]
        )
        group_window = Window.partitionBy(*groups.keys)
        totals = {}
        for name in columns:
            size = col(f"_{name}_size")
            totals[f"_{name}_offset"] = (
                F.sum(size).over(group_window.orderBy("_slice")) - size
            )
            totals[f"_{name}_total"] = F.sum(size).over(group_window)
        self._sizes = collect_if_small(
            self._with_slice(materialized_df)
            .groupBy(*groups.keys, "_slice")
            .agg(*(_count(name, weight).alias(f"_{name}_size") for name in columns))
            .withColumns(totals)
        )

    def rank(self, df: DataFrame) -> DataFrame:
        """Add ranks and counts to the materialized rows, regardless of their partitioning."""
        keys = ["_slice", *self._keys]
        is_tied_slice = col("_slice") % 2 != 0
        salt = when(is_tied_slice, col("_block")).otherwise(0)
        salted_df = self._with_slice(df).withColumn("_slice_salt", salt)
        if self._partitions > int(
            df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        ):
            salted_df = salted_df.repartition(self._partitions, *keys, "_slice_salt")
        salted_df = _with_window_ranks(
            salted_df, [*keys, "_slice_salt"], self._names, self._weight
        )
        rank_cols = {}
        for name in self._names:
            tied_rank = when(isnotnull(name), (col(f"_{name}_size") + 1) / 2)
            local_rank = when(is_tied_slice, tied_rank).otherwise(col(f"{name}_rank"))
            rank_cols[f"{name}_rank"] = col(f"_{name}_offset") + local_rank
            rank_cols[f"{name}_count"] = col(f"_{name}_total")
        return (
            join_lookup(salted_df, self._sizes, keys)
            .withColumns(rank_cols)
            .select(*df.columns, *rank_cols)
        )

    def _with_slice(self, df: DataFrame) -> DataFrame:
        """Add `_slice`: even for values between boundaries, odd for a boundary, -1 for nulls."""
        column = self._names[0]
        slice_id_sql = f"if(`{column}` IS NULL, -1, 2 * _below + int(get(_cuts, _below) <=> `{column}`))"
        bucketed_df = with_bucket_index(
            join_lookup(df, self._cuts, self._keys), column, self._most_cuts
        )
        return bucketed_df.withColumn("_slice", expr(slice_id_sql)).drop(
            "_cuts", "_below"
        )
