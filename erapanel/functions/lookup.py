"""Lookups into small lists, so rows can be shuffled with an index and resolved to a name later."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import from_json, get, lit

PAIRS_PER_TASK = 1_000_000


def literal_array(values: Sequence, element_type: str) -> Column:
    """Build an array literal from a single JSON string to avoid one JVM call per element."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def name_at(names: Sequence[str], index_col: str) -> Column:
    """Return the name at a zero-based index, or null if the index is out of range."""
    return get(literal_array(names, "string"), index_col)


def index_pairs(spark: SparkSession, length: int) -> DataFrame:
    """Return all (`row`, `col`) index pairs of a square matrix, scaling partitions to its size."""
    cells = spark.range(length**2, numPartitions=length**2 // PAIRS_PER_TASK + 1)
    return cells.selectExpr(
        f"int(id DIV {length}) AS row", f"int(id % {length}) AS col"
    )
