"""Read and write live rounds and their prediction files, both partitioned by `round_no`."""

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, lit

from erapanel.operators.downloads import get_latest_round
from erapanel.sources.csv_files import csv_writer, read_csv

_PREDICTION_SCHEMA = "id string, prediction double, round_no int"


def with_dynamic_overwrite(writer: DataFrameWriter) -> DataFrameWriter:
    """Configure a writer to overwrite only the `round_no` partitions present in its data."""
    partitioned_writer = writer.partitionBy("round_no")
    return partitioned_writer.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    )


def land_live_round(df: DataFrame, root: str, round_no: int | None = None) -> None:
    """Write rows to the given round's partition, or by their `round_no` column if none is given."""
    output_df = df if round_no is None else df.withColumn("round_no", lit(round_no))
    with_dynamic_overwrite(output_df.hint("rebalance", "round_no").write).parquet(root)


def scan_live_round(
    spark: SparkSession, root: str, round_no: int | None = None
) -> DataFrame:
    """Read one landed round, defaulting to the highest `round_no`."""
    landed_df = spark.read.parquet(root)
    selected_round = get_latest_round(landed_df) if round_no is None else round_no
    return landed_df.filter(col("round_no") == selected_round)


def overwrite_current_round(df: DataFrame, working_dir: str) -> DataFrame:
    """Overwrite the current round in the working directory and read it back."""
    path = f"{working_dir}/current_round"
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_round_predictions(df: DataFrame, root: str) -> None:
    """Write distinct `id` and `prediction` rows as CSV, overwriting only the rounds in `df`."""
    predictions_df = (
        df.select("id", "prediction", "round_no")
        .distinct()
        .hint("rebalance", "round_no")
    )
    with_dynamic_overwrite(csv_writer(predictions_df)).save(root)


def read_round_predictions(
    spark: SparkSession, root: str, round_no: int | None = None
) -> DataFrame:
    """Read the prediction files for one round, or for all rounds by default."""
    df = read_csv(spark, root, _PREDICTION_SCHEMA).select(
        "round_no", "id", "prediction"
    )
    return df if round_no is None else df.filter(col("round_no") == round_no)
