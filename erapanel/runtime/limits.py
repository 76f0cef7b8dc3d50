"""Size limits for data held by a single task or process, and the checks that enforce them."""

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


class LimitExceeded(RuntimeError):
    """Raised when data that must fit in a single process exceeds its size limit."""


@dataclass(frozen=True)
class Limit:
    """A size limit that can be overridden in the Spark session config."""

    setting: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.setting, str(self.default)))


GROUP_ROW_LIMIT = Limit("spark.erapanel.maxGroupRows", 1_000_000)
BROADCAST_ROW_LIMIT = Limit("spark.erapanel.maxBroadcastRows", 250_000)
MODEL_NODE_LIMIT = Limit("spark.erapanel.maxModelNodes", 4_000_000)


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> pa.Table:
    """Collect a small DataFrame as an Arrow table, raising `LimitExceeded` above `max_rows`."""
    table = df.limit(max_rows + 1).toArrow()
    if table.num_rows > max_rows:
        raise LimitExceeded(
            f"Expected at most {max_rows} {description}, but there are more."
        )
    return table


def create_local_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small local DataFrame that Spark can read without starting a Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def collect_if_small(df: DataFrame) -> DataFrame:
    """Collect `df` into a local DataFrame, or return it as is above `BROADCAST_ROW_LIMIT` rows."""
    spark = df.sparkSession
    try:
        table = collect_bounded(df, BROADCAST_ROW_LIMIT.of(spark), "rows to broadcast")
    except LimitExceeded:
        return df
    return spark.createDataFrame(table, df.schema)


def broadcast_if_collected(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if `df` is local and thus small. Otherwise leave it to a shuffle join."""
    return broadcast(df) if df.isLocal() else df
