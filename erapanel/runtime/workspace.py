"""Scratch space on shared storage, so that intermediate results survive executor loss.

Each application creates a uniquely named directory under `spark.checkpoint.dir`. Only that
directory is deleted when the application ends. The setting is required except in local mode,
which falls back to the system temp directory.
"""

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from erapanel.runtime import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_lock = threading.Lock()
_application_dirs: dict[tuple[str, str], str] = {}
_scratch_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def is_single_machine(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode rather than on a cluster."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def _get_shared_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if not is_single_machine(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach."
        )
    return Path(tempfile.gettempdir()).as_uri()


def _get_application_dir(spark: SparkSession) -> str:
    with _lock:
        root = _get_shared_root(spark)
        key = (spark.sparkContext.applicationId, root)
        if key not in _application_dirs:
            fs, hadoop_path = files.resolve(
                spark, f"{root}/erapanel-{uuid.uuid4().hex}"
            )
            fs.mkdirs(hadoop_path)
            fs.deleteOnExit(hadoop_path)
            _application_dirs[key] = fs.makeQualified(hadoop_path).toString()
        return _application_dirs[key]


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path on shared storage that is cleaned up when the application ends."""
    return f"{_get_application_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


class ScratchTable:
    """A DataFrame materialized as a temporary Parquet table, which truncates its lineage."""

    def __init__(self, df: DataFrame):
        self._spark = df.sparkSession
        self.path = new_scratch_path(self._spark, "table")
        df.write.parquet(self.path)
        self.rows = self._spark.read.schema(df.schema).parquet(self.path)

    def drop(self) -> None:
        """Delete the table's files without waiting for the application to end."""
        fs, hadoop_path = files.resolve(self._spark, self.path)
        fs.delete(hadoop_path, True)

    def for_scope(self) -> DataFrame:
        """Return the DataFrame, and register cleanup with the enclosing `scratch_scope`, if any."""
        if (scope := _scratch_scope.get()) is not None:
            scope.callback(self.drop)
        return self.rows


class BucketedTable(ScratchTable):
    """A scratch table bucketed by `key`, so that joins on that key avoid reshuffling it.

    The other side of the join should have the same number of buckets or partitions on that key.
    """

    def __init__(self, df: DataFrame, key: str, n_buckets: int):
        self._spark = df.sparkSession
        self.path = new_scratch_path(self._spark, "buckets")
        # Bucketing metadata is stored only in the catalog. Dropping an external table keeps its files.
        table_name = f"erapanel_{uuid.uuid4().hex}"
        writer = df.repartition(n_buckets, key).write.bucketBy(n_buckets, key)
        writer.saveAsTable(table_name, format="parquet", path=self.path)
        try:
            self.rows = self._spark.table(table_name)
        finally:
            self._spark.sql(f"DROP TABLE {table_name}")


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly write `df` to scratch storage, so that later actions do not recompute it.

    The data is deleted when the enclosing `scratch_scope` exits or, without one, when the
    application ends.
    """
    return ScratchTable(df).for_scope()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Drop the tables materialized in the block on exit. Required in loops and streaming jobs."""
    with ExitStack() as scope:
        scope.callback(_scratch_scope.reset, _scratch_scope.set(scope))
        yield
