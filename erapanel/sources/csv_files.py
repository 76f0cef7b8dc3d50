"""CSV import and export for external tools. Each task writes a part file to the output directory."""

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql.functions import concat_ws, count_if
from pyspark.sql.types import StructType

# Use RFC 4180 quoting and disable whitespace trimming, so that keys round-trip exactly.
CSV_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# An empty field is always read as null. Setting `nullValue` to a sentinel that never occurs stops
# the reader from also parsing quoted empty strings as null.
_UNUSED_NULL_MARKER = "\ufffe"


def csv_writer(df: DataFrame, header: bool = True) -> DataFrameWriter:
    """Return a writer configured with the library's CSV dialect."""
    return df.write.format("csv").options(header=header, **CSV_OPTIONS)


def _write(df: DataFrame, path: str, header: bool, mode: str) -> DataFrame:
    """Write `df` as CSV and read it back, detecting multiline fields during the write."""
    string_cols = (df[name] for name, dtype in df.dtypes if dtype == "string")
    multiline_count = count_if(concat_ws("", *string_cols).rlike("[\r\n]"))
    observation = Observation()
    csv_writer(df.observe(observation, multiline_count.alias("breaks")), header).save(
        path, mode=mode
    )
    return read_csv(
        df.sparkSession,
        path,
        df.schema,
        header,
        line_breaks=observation.get["breaks"] > 0,
    )


def write_panel_csv(
    df: DataFrame,
    path: str,
    keep_id: bool = True,
    header: bool = True,
    mode: str = "error",
) -> DataFrame:
    """Write a panel as CSV and read it back. `id` comes first, or is dropped if `keep_id` is false.

    `mode` is Spark's save mode.
    """
    other_cols = [name for name in df.columns if name != "id"]
    return _write(
        df.select(["id", *other_cols] if keep_id else other_cols), path, header, mode
    )


def write_scored_csv(df: DataFrame, path: str, mode: str = "error") -> DataFrame:
    """Write all columns of a scored DataFrame as CSV, with `prediction` last, and read it back."""
    other_cols = [name for name in df.columns if name != "prediction"]
    return _write(df.select(*other_cols, "prediction"), path, True, mode)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    header: bool = True,
    line_breaks: bool = True,
) -> DataFrame:
    """Read CSV files written by this module, failing on a header mismatch or malformed record.

    `line_breaks` enables multiline fields, which prevents splitting a file across tasks.
    """
    return spark.read.options(**CSV_OPTIONS).csv(
        path,
        schema,
        header=header,
        enforceSchema=False,
        multiLine=line_breaks,
        nullValue=_UNUSED_NULL_MARKER,
        mode="FAILFAST",
    )
