"""Parquet tables partitioned by a non-null key column.

An update reads and writes only the affected partitions, so its cost does not grow with the
table. Rows are staged first, and each partition directory is then moved into place as a whole.
"""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit

from erapanel.runtime import files
from erapanel.runtime.limits import (
    BROADCAST_ROW_LIMIT,
    collect_bounded,
    create_local_df,
)


@dataclass(frozen=True)
class _FolderTable:
    spark: SparkSession
    path: str
    schema: str
    key: str

    def keys_in(self, df: DataFrame) -> list:
        """Return the distinct partition key values in `df`."""
        return self._fetch(df.select(self.key).distinct())[0]

    def _fetch(self, per_key_df: DataFrame) -> list[list]:
        table = collect_bounded(
            per_key_df, BROADCAST_ROW_LIMIT.of(self.spark), f"{self.key} values"
        )
        return list(table.to_pydict().values())

    def _scan(self, schema: str, keys: Sequence | None) -> DataFrame:
        empty_df = create_local_df(self.spark, [], schema)
        paths = [self.path]
        if not files.exists(self.spark, self.path):
            return empty_df
        if keys is not None:
            partition_paths = (
                files.partition_path(self.spark, self.path, self.key, key)
                for key in keys
            )
            paths = [path for path in partition_paths if files.exists(self.spark, path)]
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*paths).select(empty_df.columns) if paths else empty_df

    def _write(self, rows: DataFrame, subpartition_col: str) -> None:
        writer = rows.hint("rebalance", self.key).write.partitionBy(
            self.key, subpartition_col
        )
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
            self.path
        )


class AppendOnlyTable(_FolderTable):
    """An append-only table whose stored rows also serve as its deduplication state."""

    def read(self, keys: Sequence | None = None) -> DataFrame:
        """Read the partitions in `keys` (default: all). A missing table reads as empty."""
        return self._scan(self.schema, keys)

    def unseen(
        self, rows: DataFrame, dedup_cols: Sequence[str], keys: Sequence
    ) -> DataFrame:
        """Deduplicate on `dedup_cols` and drop rows already stored in the partitions in `keys`."""
        existing_df = self.read(keys).select(*dedup_cols)
        return rows.dropDuplicates(list(dedup_cols)).join(
            existing_df, list(dedup_cols), "left_anti"
        )

    def append(self, rows: DataFrame) -> None:
        """Append rows. If interrupted, each partition has either all of its new rows or none."""
        self._write(rows.withColumn("part", lit(f"p{uuid.uuid4().hex}")), "part")


class UpsertTable(_FolderTable):
    """A table whose partitions are replaced as a whole and stay readable during the write.

    Each partition has two slots. A new version overwrites the older slot, and readers use the
    newer one.
    """

    def read(self, keys: Sequence | None = None) -> DataFrame:
        """Read the partitions in `keys` (default: all). A missing table reads as empty."""
        versions = self._versions(keys)
        in_second_slot = col(self.key).isin(
            [key for key, version in versions.items() if version % 2]
        )
        stored_df = self._scan(f"{self.schema}, slot int", keys)
        return stored_df.filter(col("slot") == in_second_slot.cast("int")).drop("slot")

    def replace(self, rows: DataFrame, keys: Sequence) -> None:
        """Replace the partitions in `keys` with `rows`, which must have exactly those keys."""
        versions = self._versions(keys)
        schema = f"{rows.select(self.key).schema.toDDL()}, version bigint"
        next_versions_df = create_local_df(
            self.spark, [(k, versions.get(k, -1) + 1) for k in keys], schema
        )
        rows = rows.join(broadcast(next_versions_df), self.key)
        self._write(rows.withColumn("slot", col("version") % 2), "slot")

    def _versions(self, keys: Sequence | None) -> dict:
        latest_df = (
            self._scan(f"{self.schema}, version bigint", keys)
            .groupBy(self.key)
            .max("version")
        )
        return dict(zip(*self._fetch(latest_df)))
