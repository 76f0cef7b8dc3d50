"""Reading arriving files, and starting a stream on them."""

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from erapanel.runtime import files

FILES_PER_BATCH = 1000

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
    # RocksDB would otherwise preallocate megabytes of disk for every partition, however small.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}

_start_lock = threading.Lock()


def read_parquet_stream(
    spark: SparkSession, path: str, schema: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Read a Parquet directory or a single Parquet file as a stream."""
    if files.is_file(spark, path):
        # The file source rejects a plain file path, but accepts a glob that matches only that file.
        path = f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(path)


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Start a streaming query, resuming from its checkpoint if one exists.

    If `every` is set to a trigger interval such as "5 minutes", the query keeps polling for new
    files. Otherwise it processes the available files and stops. The state store defaults to
    RocksDB unless the session configures another provider.
    """
    trigger = {"availableNow": True} if every is None else {"processingTime": every}
    writer = writer.option("checkpointLocation", checkpoint_dir).trigger(**trigger)
    with _start_lock:
        unset_keys = [
            key for key in _STATE_STORE_DEFAULTS if spark.conf.get(key, None) is None
        ]
        try:
            for key in unset_keys:
                spark.conf.set(key, _STATE_STORE_DEFAULTS[key])
            return writer.start()
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
