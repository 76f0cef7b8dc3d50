"""Column projections and row filters for panel data."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StringType, StructType

from erapanel.functions.missing import nan_to_null
from erapanel.functions.parsing import parse_number
from erapanel.runtime.batches import pack_columns

PANEL_COLUMNS = ("id", "era", "target")
NON_FEATURE_COLUMNS = (
    *PANEL_COLUMNS,
    "prediction",
    "meta_model",
    "data_type",
    "data_version",
    "split",
    "fold",
    "round_no",
    "fetched_at",
)


def require_columns(df: DataFrame, columns: Sequence[str]) -> None:
    """Raise ValueError if any of the columns is missing. Matching is case-sensitive."""
    missing = sorted(set(columns) - set(df.columns))
    if missing:
        raise ValueError(f"The table lacks the columns {', '.join(missing)}.")


def select_feature_set(
    df: DataFrame, features: Sequence[str], keep: Sequence[str] = PANEL_COLUMNS
) -> DataFrame:
    """Select `keep` followed by `features`, in the given order. NaN targets become null."""
    require_columns(df, [*keep, *features])
    return df.select(*(nan_to_null(c) if c == "target" else c for c in keep), *features)


def features_like(df: DataFrame, substring: str = "feature") -> list[str]:
    """Return the column names that contain `substring`, in schema order."""
    return [name for name in df.columns if substring in name]


def features_except(
    df: DataFrame, exclude: Sequence[str] = NON_FEATURE_COLUMNS
) -> list[str]:
    """Return column names in schema order, by default excluding keys, labels and outputs."""
    return [name for name in df.columns if name not in exclude]


def select_features_like(
    df: DataFrame, substring: str = "feature", keep: Sequence[str] = ("id",)
) -> DataFrame:
    """Select `keep` and every column whose name contains `substring`."""
    return select_feature_set(df, features_like(df, substring), keep)


def feature_array(features: Sequence[str]) -> Column:
    """Combine the given columns, in order, into an array of doubles."""
    elements_sql = ", ".join(f"double(`{name}`)" for name in features)
    return expr(f"array({elements_sql})").cast("array<double>")


def feature_matrix(df: DataFrame, features: Sequence[str] | None = None) -> DataFrame:
    """Replace the feature columns with `features`, an array of their values as doubles."""
    feature_cols = features_except(df) if features is None else features
    return df.withColumn("features", feature_array(feature_cols)).drop(*feature_cols)


def select_scored_columns(df: DataFrame) -> DataFrame:
    """Select the columns needed for evaluation, filling missing columns with null."""
    schema = StructType.fromDDL(
        "id string, era string, prediction double, target double"
    )
    return df.to(schema).select(
        "id", "era", nan_to_null("prediction"), nan_to_null("target")
    )


def filter_split(df: DataFrame, data_type: str = "validation") -> DataFrame:
    """Keep the rows with the given `data_type`, and drop that column."""
    return df.filter(col("data_type") == data_type).drop("data_type")


def drop_missing(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null or NaN in any column of `subset`, which defaults to all columns."""
    return df.na.drop(subset=None if subset is None else list(subset))


def with_packed_tinyints(
    df: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Pack the tinyint columns into an array, apply `transform`, and unpack them as the last columns.

    This reduces shuffle size: a column takes eight bytes in a shuffled row, whereas an array
    element takes only the size of its type.
    """
    tinyint_cols = [name for name, dtype in df.dtypes if dtype == "tinyint"]
    result_df = transform(
        df.withColumn("_bins", pack_columns(tinyint_cols)).drop(*tinyint_cols)
    )
    unpack_exprs = (f"_bins[{i}] AS `{name}`" for i, name in enumerate(tinyint_cols))
    return result_df.selectExpr("*", *unpack_exprs).drop("_bins")


def deduplicate_panel(df: DataFrame) -> DataFrame:
    """Remove duplicate rows from a wide panel."""
    return with_packed_tinyints(df, lambda packed_df: packed_df.distinct()).select(
        df.columns
    )


def coerce_numeric(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Cast columns to double. NaN and non-numeric strings become null."""
    fields = (
        df.schema.fields if columns is None else [df.schema[name] for name in columns]
    )
    return df.withColumns(
        {
            field.name: (
                parse_number(df[field.name])
                if isinstance(field.dataType, StringType)
                else nan_to_null(field.name)
            )
            for field in fields
        }
    )
