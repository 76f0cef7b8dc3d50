"""Custom per-era metrics, plus two built-in ones: tail spread and mean target by decile."""

from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, floor, greatest, lit, struct, when
from pyspark.sql.types import StructType

from erapanel.operators.groups import BY_ERA, Grouping, Groups
from erapanel.operators.ranking import with_ranks
from erapanel.runtime.shipping import ship_package

DECILES = 10

# A metric for eras of any size: a function of the full DataFrame and its groups, written with
# `groupBy`, `with_ranks` and `Groups.with_totals`, none of which needs an era to fit in one task.
EraMetric = Callable[[DataFrame, Groups], DataFrame]
# A metric as a function of one era's rows, which must fit in memory.
PandasMetric = Callable[[pd.DataFrame], pd.DataFrame]


def apply_per_era(
    df: DataFrame,
    func: PandasMetric,
    schema: StructType | str,
    by: Sequence[str] = BY_ERA,
) -> DataFrame:
    """Apply a pandas function to each group and prepend the grouping keys to its result.

    Each group is loaded in full, regardless of size. For eras that exceed executor memory,
    write the metric as an `EraMetric` instead.
    """
    fields = (StructType.fromDDL(schema) if isinstance(schema, str) else schema).fields
    output_schema = StructType([*(df.schema[key] for key in by), *fields])
    ship_package(df.sparkSession)

    def apply_with_keys(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        return func(pdf).assign(**dict(zip(by, key)))

    return df.groupBy(*by).applyInPandas(apply_with_keys, output_schema)


def tail_spread(df: DataFrame, by: Grouping = BY_ERA) -> DataFrame:
    """Compare the mean target of each era's top and bottom prediction deciles."""
    groups = Groups.of(df, by)
    input_df = df.select(
        *groups.keys, "target", struct("prediction", "id").alias("place")
    )
    rank = col("place_rank")
    count = col("place_count")
    tail_size = greatest(lit(1), floor(count / DECILES))
    return (
        with_ranks(input_df, groups, "place")
        .groupBy(*groups.keys)
        .agg(
            F.count("*").alias("n_rows"),
            avg(when(rank <= tail_size, col("target"))).alias("bottom_mean"),
            avg(when(rank > count - tail_size, col("target"))).alias("top_mean"),
        )
        .withColumn("spread", col("top_mean") - col("bottom_mean"))
    )


def mean_target_by_decile(
    df: DataFrame, by: Grouping, series_keys: Sequence[str]
) -> DataFrame:
    """Compute the mean target per prediction decile, weighting all eras equally.

    Rows in `df` must have both prediction and target. They are ranked within `by`, and the result
    has one row per combination of `series_keys` and decile.
    """
    groups = Groups.of(df, by)
    decile = expr(
        f"{DECILES} * bigint(2 * prediction_rank - 1) DIV (2 * prediction_count)"
    )
    return (
        with_ranks(
            df.select(*groups.keys, "prediction", "target"), groups, "prediction"
        )
        .groupBy(*groups.keys, decile.cast("int").alias("decile"))
        .agg(F.count("*").alias("n_rows"), avg("target").alias("mean_target"))
        .groupBy(*series_keys, "decile")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.count("*").alias("n_eras"),
            avg("mean_target").alias("mean_target"),
        )
    )
