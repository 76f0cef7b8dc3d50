"""Era selection: listing, downsampling and embargoes.

Four-digit labels cap the number of eras at 10,000 regardless of row count. The era list is
therefore collected once and applied as a filter that is pushed down to the scan, which avoids
shuffling the panel.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, row_number, when

from erapanel.functions.eras import ERA_FORMAT, era_number
from erapanel.functions.missing import is_present
from erapanel.runtime.limits import collect_bounded, create_local_df

# Targets look four eras ahead, so eras closer than this have overlapping target windows.
TARGET_HORIZON = 4
MAX_ERAS = 10_000


def list_eras(df: DataFrame) -> list[str]:
    """Return the distinct numeric era labels in chronological order."""
    eras_df = (
        df.select("era").distinct().select(when(era_number().isNotNull(), col("era")))
    )
    labels = collect_bounded(eras_df, 2 * MAX_ERAS, "era labels").column(0).drop_null()
    return sorted(labels.to_pylist(), key=int)


def last_era(df: DataFrame, step: int = 1) -> int | None:
    """Return the last era number after downsampling by `step`, or None if there are no eras."""
    eras = select_every_nth(list_eras(df), step)
    return int(eras[-1]) if eras else None


def select_every_nth(eras: Sequence[str], step: int, offset: int = 0) -> list[str]:
    """Return every `step`-th era by position, starting at index `offset`."""
    if not 0 <= offset < step:
        raise ValueError("The era step must be positive, and the offset below it.")
    return list(eras[offset::step])


def era_range(first: int, length: int) -> list[str]:
    """Return the labels of `length` consecutive calendar eras, starting at `first`."""
    return [ERA_FORMAT % number for number in range(first, first + length)]


def filter_eras(df: DataFrame, eras: Sequence[str]) -> DataFrame:
    """Keep all rows of the given eras."""
    return df.filter(col("era").isin(list(eras)))


def downsample_eras(
    df: DataFrame, step: int = TARGET_HORIZON, offset: int = 0
) -> DataFrame:
    """Keep all rows of every `step`-th era by position, ignoring gaps in the numbering."""
    return filter_eras(df, select_every_nth(list_eras(df), step, offset))


def embargo_eras(
    df: DataFrame,
    last_train_era: int | None,
    length: int = TARGET_HORIZON,
    start: int = 0,
) -> DataFrame:
    """Drop `length` calendar eras starting at `last_train_era + start` to avoid target leakage."""
    if last_train_era is None:
        return df
    is_embargoed = col("era").isin(era_range(last_train_era + start, length))
    return df.filter(col("era").isNull() | ~is_embargoed)


def distinct_eras(df: DataFrame) -> DataFrame:
    """Return one row per numeric `era`, with its zero-based chronological index `era_pos`."""
    rows = [(era, position) for position, era in enumerate(list_eras(df))]
    return create_local_df(df.sparkSession, rows, "era string, era_pos int")


def describe_eras(df: DataFrame, by: Sequence[str] = ("data_type",)) -> DataFrame:
    """Return each numeric era's position, row and target counts, and the last era, per group."""
    window = Window.partitionBy(*by)
    return (
        df.groupBy(*by, "era")
        .agg(
            count("*").alias("n_rows"),
            count_if(is_present("target")).alias("n_targets"),
        )
        .withColumn("number", era_number())
        .filter(col("number").isNotNull())
        .select(
            *by,
            "era",
            (row_number().over(window.orderBy("number")) - 1).alias("era_pos"),
            "n_rows",
            "n_targets",
            F.max("number").over(window).alias("last_era"),
        )
    )
