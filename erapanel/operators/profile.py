"""Data profiling for wide panels: row counts, missing values, value distributions and drift."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count_if,
    expr,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnull,
    least,
    lit,
    percentile_approx,
    posexplode,
    when,
    xxhash64,
)

from erapanel.functions.lookup import name_at
from erapanel.functions.missing import is_present
from erapanel.operators.groups import join_lookup
from erapanel.runtime.batches import partial_summaries

PROFILE_QUANTILES = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}
QUANTILE_ACCURACY = 2_000
DISTINCT_SKETCH_BITS = 14


def row_count(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count rows as `n_rows`, overall or grouped by `by`."""
    return df.groupBy(*by).agg(F.count("*").alias("n_rows"))


def missing_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count each column's missing values and the eras in which it is entirely missing."""
    present_counts_sql = ", ".join(
        f"count(nanvl(double(`{name}`), double(NULL)))" for name in columns
    )
    era_counts_df = df.groupBy("era").agg(
        F.count("*").alias("n_rows"),
        expr(f"array({present_counts_sql})").alias("present"),
    )
    zero_counts_df = df.sparkSession.range(1, numPartitions=1).select(
        col("id").alias("n_rows"), array_repeat("id", len(columns)).alias("present")
    )
    return (
        era_counts_df.drop("era")
        .unionByName(zero_counts_df)
        .select("n_rows", posexplode("present").alias("position", "n_present"))
        .groupBy("position")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum(col("n_rows") - col("n_present")).alias("n_missing"),
            count_if((col("n_rows") > 0) & (col("n_present") == 0)).alias(
                "n_empty_eras"
            ),
        )
        .select(name_at(columns, "position").alias("column_name"), "*")
        .drop("position")
    )


def _count_values(pieces: Iterator[np.ndarray]) -> Iterator[list]:
    for values in pieces:
        sorted_values = np.sort(values, axis=1)
        is_run_start = np.ones(sorted_values.shape, dtype=bool)
        is_run_start[:, 1:] = (
            sorted_values[:, 1:] != sorted_values[:, :-1]
        ) & ~np.isnan(sorted_values[:, :-1])
        run_offsets = np.flatnonzero(is_run_start)
        distinct_values = pa.array(sorted_values[is_run_start], from_pandas=True)
        yield [
            run_offsets // sorted_values.shape[1],
            distinct_values,
            np.diff(run_offsets, append=sorted_values.size),
        ]


def value_counts(
    df: DataFrame, features: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count rows as `copies` per `by`, `feature` and `value`, including null values.

    Binned features have low cardinality, so each task pre-aggregates its counts before the shuffle.
    """
    schema = "position int, value double, copies long"
    return (
        partial_summaries(df, by, features, _count_values, schema)
        .groupBy(*by, "position", "value")
        .agg(F.sum("copies").alias("copies"))
        .select(*by, name_at(features, "position").alias("feature"), "value", "copies")
    )


def feature_drift(
    df: DataFrame, baseline_df: DataFrame, features: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Compute each binned feature's total variation `distance` from a baseline, per `by` group.

    Both distributions sum to 1, so half the sum of their absolute differences equals the sum of
    the positive differences. Values that occur only in the baseline can therefore be omitted.
    """
    count = col("copies")
    expected_df = value_counts(baseline_df, features).select(
        "feature",
        "value",
        (count / F.sum(count).over(Window.partitionBy("feature"))).alias("expected"),
    )
    proportion = count / F.sum(count).over(Window.partitionBy(*by, "feature"))
    excess = greatest(proportion - coalesce("expected", lit(0.0)), lit(0.0))
    return (
        join_lookup(value_counts(df, features, by), expected_df, ["feature", "value"])
        .withColumn("excess", excess)
        .groupBy(*by, "feature")
        .agg(
            F.sum(count).alias("n_rows"),
            F.sum(when(isnull("value"), count).otherwise(0)).alias("n_missing"),
            least(F.sum("excess"), lit(1.0)).alias("distance"),
        )
    )


def sketch_profile(df: DataFrame, column: str, by: Sequence[str]) -> DataFrame:
    """Compute a column's exact count, and estimate its cardinality and quantiles with sketches."""
    sketch = hll_sketch_agg(xxhash64(col(column) + 0.0), DISTINCT_SKETCH_BITS)
    quantiles = percentile_approx(
        column, list(PROFILE_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        df.where(is_present(column))
        .groupBy(*by)
        .agg(
            F.count("*").alias("n_rows"),
            hll_sketch_estimate(sketch).alias("n_distinct"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(PROFILE_QUANTILES)
            ),
        )
    )
