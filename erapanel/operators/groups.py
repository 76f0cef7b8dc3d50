"""Group size statistics that let operators choose a plan that tolerates skewed eras.

A window partitioned by era is the cheapest plan, but it processes each era in a single task.
Operators use it only for groups whose row counts are known to be small enough.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from erapanel.runtime.limits import (
    BROADCAST_ROW_LIMIT,
    GROUP_ROW_LIMIT,
    broadcast_if_collected,
)
from erapanel.runtime.workspace import materialize

MIN_PARTITION_ROWS = 5_000
# With more oversized groups than this, all groups are treated as oversized.
MAX_LISTED_GROUPS = 1_000


def join_lookup(df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join `lookup_df`, which must have at most one row per key, using null-safe equality."""
    key_aliases = {key: f"_key_{i}" for i, key in enumerate(keys)}
    join_condition = " AND ".join(
        f"`{key}` <=> {alias}" for key, alias in key_aliases.items()
    )
    right_df = broadcast_if_collected(lookup_df).withColumnsRenamed(key_aliases)
    return df.join(right_df, F.expr(join_condition), "left").drop(*key_aliases.values())


@dataclass(frozen=True)
class Groups:
    """Upper bounds on the number and size of a DataFrame's groups.

    The bounds remain valid after filtering, deduplicating or adding columns. A job can therefore
    compute them once on the raw input, where it is cheap, and reuse them in every downstream step.

    Attributes:
        keys: the grouping columns.
        count: the number of groups.
        largest: the row count of the largest group.
        rows: the total row count across all groups.
        limit: the maximum number of rows from one group that a task may process.
        cores: the number of tasks that run concurrently.
        is_large: a SQL predicate matching the oversized groups, set only if some but not all are.
    """

    keys: tuple[str, ...]
    count: int
    largest: int
    rows: int
    limit: int
    cores: int
    is_large: str | None = None

    @classmethod
    def of(cls, df: DataFrame, by: "Grouping") -> "Groups":
        """Compute group statistics in one scan of the key columns, unless `by` already holds them."""
        return (
            by
            if isinstance(by, Groups)
            else cls.from_sizes(df.groupBy(*by).count(), by)
        )

    @classmethod
    def from_sizes(cls, sizes_df: DataFrame, keys: Sequence[str]) -> "Groups":
        """Build statistics from a DataFrame with each group's keys and its size in `count`."""
        spark = sizes_df.sparkSession
        summary = sizes_df.agg(F.count("*"), F.max("count"), F.sum("count")).first()
        n_groups, max_size, n_rows = (value or 0 for value in summary)
        cores = spark.sparkContext.defaultParallelism
        groups = cls(
            tuple(keys), n_groups, max_size, n_rows, GROUP_ROW_LIMIT.of(spark), cores
        )
        if not groups.oversized or n_groups == 1:
            return groups
        hash_expr = f"xxhash64({', '.join(f'`{key}`' for key in keys)})"
        oversized_df = sizes_df.filter(col("count") > groups.task_rows)
        hashes = [
            f"{row[0]}L"
            for row in oversized_df.selectExpr(hash_expr).take(MAX_LISTED_GROUPS + 1)
        ]
        if len(hashes) in (n_groups, MAX_LISTED_GROUPS + 1):
            return groups
        return replace(groups, is_large=f"{hash_expr} IN ({', '.join(hashes)})")

    @property
    def task_rows(self) -> int:
        """The row count above which a group is split across multiple tasks.

        A large group within the limit still causes a straggler if it exceeds one core's share.
        """
        return min(self.limit, max(self.limit // 4, self.rows // self.cores, 1))

    @property
    def oversized(self) -> bool:
        """Whether any group must be split across multiple tasks."""
        return self.largest > self.task_rows

    def repeated(self, key: str, n_copies: int) -> "Groups":
        """Return the statistics after exploding each row into `n_copies`, distinguished by `key`."""
        return replace(
            self,
            keys=(key, *self.keys),
            count=self.count * n_copies,
            rows=self.rows * n_copies,
        )

    def tightened(self) -> "Groups":
        """Return statistics with a row limit up to four times smaller, without splitting a group."""
        reduced = replace(
            self, limit=min(self.limit, max(self.limit // 4, self.largest))
        )
        return self if reduced.oversized else reduced

    @property
    def least_partitions(self) -> int:
        """The minimum number of partitions needed to keep each within the row limit."""
        return math.ceil(self.rows / max(self.limit, MIN_PARTITION_ROWS))

    def by_size(
        self, df: DataFrame, transform: Callable[[DataFrame, "Groups"], DataFrame]
    ) -> DataFrame:
        """Apply `transform` to oversized groups separately, so only they use the costlier plan."""
        if self.is_large is None:
            return transform(df, self)
        large_groups = replace(self, is_large=None)
        small_df = transform(
            df.filter(f"NOT {self.is_large}"),
            replace(large_groups, largest=self.task_rows),
        )
        return small_df.unionByName(transform(df.filter(self.is_large), large_groups))

    def gather(self, df: DataFrame) -> DataFrame:
        """Repartition by the group keys. Assumes that no group is oversized."""
        parallelism = max(
            int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), self.cores
        )
        n_partitions = max(
            min(parallelism, self.rows // MIN_PARTITION_ROWS), self.least_partitions
        )
        return df.repartition(max(1, min(n_partitions, self.count)), *self.keys)

    def distinct(self, df: DataFrame) -> DataFrame:
        """Deduplicate rows, reusing the shuffle needed for ranking where possible."""
        return (df if self.oversized else self.gather(df)).distinct()

    def join(
        self, df: DataFrame, per_group_df: DataFrame, weight: int = 1
    ) -> DataFrame:
        """Left join a DataFrame with one row per group, broadcasting it if it is small enough.

        Each of its rows counts as `weight` narrow rows toward the broadcast limit. If it is too
        large to broadcast, it is materialized first so that both join inputs are plain shuffles,
        the only case in which adaptive query execution splits a skewed key.
        """
        can_broadcast = self.count * weight <= BROADCAST_ROW_LIMIT.of(df.sparkSession)
        return join_lookup(
            df,
            broadcast(per_group_df) if can_broadcast else materialize(per_group_df),
            self.keys,
        )

    def with_totals(self, df: DataFrame, **aggregates: Column) -> DataFrame:
        """Add group-level aggregates to each row."""
        if self.oversized:
            agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
            return self.join(df, df.groupBy(*self.keys).agg(*agg_exprs))
        window = Window.partitionBy(*self.keys)
        return df.withColumns(
            {name: expr.over(window) for name, expr in aggregates.items()}
        )


Grouping = Groups | Sequence[str]

BY_ERA = ("era",)
BY_EXPERIMENT_AND_ERA = ("experiment", "era")
