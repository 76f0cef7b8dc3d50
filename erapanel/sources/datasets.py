"""Published datasets: prepared splits and their meta model, stored by version.

    <root>/splits/data_version=<version>/split=<name>/
    <root>/meta_model/data_version=<version>/

The layout uses Hive-style partitioning, so `<root>/splits` can also be read as a single table.
"""

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from erapanel.runtime.threads import map_concurrently


def validate_folder_name(name: str) -> str:
    """Validate that `name` is a single safe path segment, to prevent path traversal."""
    if not re.fullmatch(r"[A-Za-z0-9][\w.-]*", name):
        raise ValueError(f"{name!r} cannot be used as the name of a folder.")
    return name


def _split_path(root: str, version: str, split: str) -> str:
    return f"{root}/splits/data_version={validate_folder_name(version)}/split={validate_folder_name(split)}"


def _meta_path(root: str, version: str) -> str:
    return f"{root}/meta_model/data_version={validate_folder_name(version)}"


def publish_splits(
    splits: Mapping[str, DataFrame], meta_df: DataFrame, root: str, version: str
) -> None:
    """Write a dataset version. Reruns, even after an interruption, overwrite only that version."""
    dfs_by_path = {_split_path(root, version, name): df for name, df in splits.items()}
    dfs_by_path[_meta_path(root, version)] = meta_df

    def write_table(path: str) -> None:
        dfs_by_path[path].write.mode("overwrite").parquet(path)

    map_concurrently(meta_df.sparkSession, write_table, dfs_by_path)


def scan_split(spark: SparkSession, root: str, version: str, split: str) -> DataFrame:
    """Read one split of a published dataset version."""
    return spark.read.parquet(_split_path(root, version, split))


def scan_meta_model(spark: SparkSession, root: str, version: str) -> DataFrame:
    """Read the meta model of a published dataset version."""
    return spark.read.parquet(_meta_path(root, version))
