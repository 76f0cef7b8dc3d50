"""Parse externally produced training CSV files, which may contain malformed records."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    get,
    instr,
    lit,
    octet_length,
    replace,
    substr,
    url_decode,
    when,
)
from pyspark.sql.types import DoubleType, StructField, StructType

from erapanel.functions.parsing import OPTIONAL_WHITESPACE, matches, parse_fields
from erapanel.runtime import files
from erapanel.runtime.limits import create_local_df
from erapanel.runtime.shipping import ship_package

CSV_SUFFIX = ".csv"

_LINES_SCHEMA = "file_path string, line_text string"


def training_prefix(data_version: str, split: str = "train") -> str:
    """Return the training store's path prefix for a data version and split."""
    return f"data/{data_version}/{split}/"


def training_schema(features: Sequence[str]) -> StructType:
    """Return the training file schema: the target followed by the features, all doubles."""
    return StructType(
        [StructField(name, DoubleType()) for name in ["target", *features]]
    )


def data_lines(lines_df: DataFrame, prefix: str) -> DataFrame:
    """Filter to the non-header lines of the CSV files under `prefix`, at any depth."""
    path_filter = col("file_path").startswith(prefix) & col("file_path").endswith(
        CSV_SUFFIX
    )
    return lines_df.filter(path_filter & (col("line_no") != 1))


def parse_lines(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Split `line_text` on every comma and add `well_formed` and the schema's columns.

    Blank lines are skipped. Non-numeric fields become null, as do all fields of a line with the
    wrong field count.
    """
    text = col("line_text")
    parsed_cols = {
        field.name: get("_numbers", index).try_cast(field.dataType)
        for index, field in enumerate(schema)
    }
    n_commas = octet_length(text) - octet_length(replace(text, lit(",")))
    return (
        lines_df.filter(~matches(text, OPTIONAL_WHITESPACE))
        .withColumn("well_formed", n_commas == len(schema) - 1)
        .withColumn("_numbers", when(col("well_formed"), parse_fields(text)))
        .withColumns(parsed_cols)
        .drop("_numbers")
    )


def quarantine_lines(parsed_df: DataFrame, root: str) -> DataFrame:
    """Write lines with the wrong field count, and their source location, to `<root>/quarantine`."""
    source_cols = [
        name
        for name in ("file_path", "line_no", "line_text")
        if name in parsed_df.columns
    ]
    malformed_df = parsed_df.filter(~col("well_formed")).select(source_cols)
    malformed_df.write.mode("overwrite").parquet(f"{root}/quarantine")
    return parsed_df.sparkSession.read.schema(malformed_df.schema).parquet(
        f"{root}/quarantine"
    )


def scan_training_csv(
    spark: SparkSession, root: str, schema: StructType, prefix: str = ""
) -> DataFrame:
    """Recursively read the CSV files under `<root>/<prefix>` and parse them with `parse_lines`.

    Skips the first line of each file as its header and adds `file_path`, relative to `root`.
    Returns an empty DataFrame if the directory does not exist.
    """
    if not files.exists(spark, f"{root}/{prefix}"):
        return parse_lines(create_local_df(spark, [], _LINES_SCHEMA), schema)
    options = {
        "pathGlobFilter": f"*{CSV_SUFFIX}",
        "recursiveFileLookup": True,
        "lineSep": "\n",
    }
    lines_df = spark.read.text(f"{root}/{prefix}", **options).selectExpr(
        "_metadata.file_path",
        "value AS line_text",
        "if(_metadata.file_block_start = 0, _metadata.file_path, '') AS opened_file",
    )
    ship_package(spark)
    fs, root_path = files.resolve(spark, root)
    root_dir = fs.makeQualified(root_path).toUri().getPath().rstrip("/") + "/"
    decoded_path = url_decode(replace("file_path", lit("+"), lit("%2B")))
    relative_path = substr(decoded_path, instr(decoded_path, root_dir) + len(root_dir))
    lines_df = lines_df.mapInArrow(_drop_headers, _LINES_SCHEMA).withColumn(
        "file_path", relative_path
    )
    return parse_lines(lines_df, schema)


def _drop_headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop the first line of each file's first split, since input splits have no line numbers."""
    last_file = pa.array([""])
    for batch in filter(len, batches):
        opened_files = batch["opened_file"]
        previous_files = pa.concat_arrays(
            [last_file.cast(opened_files.type), opened_files[:-1]]
        )
        is_data = pc.or_(
            pc.equal(opened_files, previous_files), pc.equal(opened_files, "")
        )
        last_file = opened_files[-1:]
        yield batch.drop_columns("opened_file").filter(is_data)
