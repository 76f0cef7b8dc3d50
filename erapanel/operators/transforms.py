"""Per-era normalization transforms. NaN is treated as missing and produces null."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, try_divide, when

from erapanel.functions.missing import nan_to_null
from erapanel.functions.normal import with_normal_quantiles
from erapanel.operators.groups import BY_ERA, Grouping, Groups, join_lookup
from erapanel.operators.ranking import RankKey, names_of, with_ranks
from erapanel.runtime.limits import collect_if_small
from erapanel.runtime.workspace import materialize


def unit_rank(column: str) -> Column:
    """Scale a column's rank from `with_ranks` to the open interval (0, 1)."""
    return (col(f"{column}_rank") - 0.5) / col(f"{column}_count")


def with_normal_scores(
    df: DataFrame, by: Grouping, *columns: RankKey, weight: str | None = None
) -> DataFrame:
    """Add `<column>_normal`, the normal quantile of the unit rank. Columns must not contain NaN."""
    column_names = [name for rank_key in columns for name in names_of(rank_key)]
    tail_counts = {
        f"{name}_normal": (
            f"`{name}_rank` - 0.5D",
            f"`{name}_count` - `{name}_rank` + 0.5D",
        )
        for name in column_names
    }
    scored_df = with_normal_quantiles(
        with_ranks(df, by, *columns, weight=weight), **tail_counts
    )
    return scored_df.drop(
        *(f"{name}_{suffix}" for name in column_names for suffix in ("rank", "count"))
    )


def era_rank(
    df: DataFrame,
    column: str = "prediction",
    by: Grouping = BY_ERA,
    output: str = "unit_rank",
) -> DataFrame:
    """Add the column's tie-aware rank within its era, as (rank - 0.5) / n."""
    ranked_df = with_ranks(df.withColumn("_value", nan_to_null(column)), by, "_value")
    ranked_df = ranked_df.withColumn(output, unit_rank("_value"))
    return ranked_df.drop("_value", "_value_rank", "_value_count")


def era_gaussianize(
    df: DataFrame,
    column: str = "prediction",
    by: Grouping = BY_ERA,
    output: str = "gaussian",
) -> DataFrame:
    """Add the standard normal quantile of the column's unit rank within its era."""
    scored_df = with_normal_scores(
        df.withColumn("_value", nan_to_null(column)), by, "_value"
    )
    return scored_df.withColumn(output, col("_value_normal")).drop(
        "_value", "_value_normal"
    )


def era_center(
    df: DataFrame,
    column: str = "target",
    by: tuple[str, ...] = BY_ERA,
    output: str = "centered",
) -> DataFrame:
    """Add the column minus its era's mean. Only the means are shuffled, not the rows."""
    value = nan_to_null(column)
    means_df = collect_if_small(df.groupBy(*by).agg(avg(value).alias("_mean")))
    return (
        join_lookup(df, means_df, by)
        .withColumn(output, value - col("_mean"))
        .drop("_mean")
    )


def era_orthogonalize(
    df: DataFrame,
    column: str,
    basis_col: str,
    by: Grouping = BY_ERA,
    output: str = "residual",
) -> DataFrame:
    """Add the column's residual after subtracting its per-era projection onto `basis_col`.

    Only rows with both values are used. The result is null for eras where `basis_col` is all zeros.
    """
    groups = Groups.of(df, by)
    value = nan_to_null(column)
    basis = nan_to_null(basis_col)
    with_totals_df = groups.with_totals(
        materialize(df) if groups.oversized else df,
        _overlap=F.sum(value * basis),
        _length=F.sum(when(value.isNotNull(), basis * basis)),
    )
    residual = value - basis * try_divide("_overlap", "_length")
    return with_totals_df.withColumn(output, residual).drop("_overlap", "_length")
