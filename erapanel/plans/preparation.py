"""Jobs that transform a raw dataset release into training and validation tables."""

import json
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_if, lit
from pyspark.sql.types import StructType

from erapanel.functions.missing import all_present, is_present
from erapanel.operators import columns, eras, folds, meta_model
from erapanel.operators.eras import TARGET_HORIZON
from erapanel.operators.preparation import prepare_train, prepare_validation
from erapanel.runtime import files
from erapanel.runtime.workspace import new_scratch_path
from erapanel.sources import datasets, training_files
from erapanel.sources.csv_files import write_panel_csv
from erapanel.sources.tables import DEFAULT_FEATURE_SET, DEFAULT_VERSION, Tables

SPLITS = ("train", "validation")


def _version_path(tables: Tables, output: str | None) -> str:
    root = output or new_scratch_path(tables.spark, "prepared")
    return f"{root}/{datasets.validate_folder_name(tables.data_version)}"


def prepare_train_set(
    spark: SparkSession,
    data_dir: str,
    *,
    data_version: str = DEFAULT_VERSION,
    feature_set: str = DEFAULT_FEATURE_SET,
    era_step: int = TARGET_HORIZON,
    output: str | None = None,
) -> DataFrame:
    """Build the training table for one feature set, downsampled by `era_step`, and write it as CSV.

    Writes `train/` and the feature list to `<output>/<data_version>`, and returns the rows read
    back from the CSV.
    """
    tables = Tables(spark, data_dir, data_version)
    features = tables.features(feature_set)
    train_df = prepare_train(tables.train, features, era_step)
    version_dir = _version_path(tables, output)
    feature_file = (
        f"{version_dir}/{datasets.validate_folder_name(f'features_{feature_set}.json')}"
    )
    files.write_bytes(spark, feature_file, json.dumps(features, indent=2).encode())
    return write_panel_csv(train_df, f"{version_dir}/train", mode="overwrite")


def prepare_validation_set(
    spark: SparkSession,
    data_dir: str,
    *,
    data_version: str = DEFAULT_VERSION,
    feature_set: str = DEFAULT_FEATURE_SET,
    era_step: int = TARGET_HORIZON,
    embargo: int = TARGET_HORIZON,
    output: str | None = None,
) -> DataFrame:
    """Build the validation table, downsampled by `era_step` and embargoed, and write it as CSV.

    Writes `<output>/<data_version>/validation/`, and returns the rows read back from the CSV.
    """
    tables = Tables(spark, data_dir, data_version)
    features = tables.features(feature_set)
    validation_df = prepare_validation(
        tables.validation, tables.train, features, era_step, embargo
    )
    path = f"{_version_path(tables, output)}/validation"
    return write_panel_csv(validation_df, path, mode="overwrite")


def export_training_matrix(
    spark: SparkSession,
    data_dir: str,
    *,
    data_version: str = DEFAULT_VERSION,
    feature_set: str = DEFAULT_FEATURE_SET,
    era_step: int = TARGET_HORIZON,
    output: str | None = None,
) -> DataFrame:
    """Export the training table for an external trainer: numeric columns only, target first.

    Writes `<output>/<data_version>/matrix/`, and returns the rows read back from the CSV.
    """
    tables = Tables(spark, data_dir, data_version)
    train_df = prepare_train(tables.train, tables.features(feature_set), era_step)
    matrix_df = columns.coerce_numeric(train_df.drop("id", "era"))
    path = f"{_version_path(tables, output)}/matrix"
    return write_panel_csv(matrix_df, path, keep_id=False, mode="overwrite")


def publish_dataset_version(
    spark: SparkSession,
    data_dir: str,
    *,
    data_version: str = DEFAULT_VERSION,
    feature_set: str = DEFAULT_FEATURE_SET,
    output: str | None = None,
) -> DataFrame:
    """Prepare a release and publish its splits and meta model by version for downstream jobs.

    `output` is the root of the store. Returns a summary of the stored data by split and era.
    """
    tables = Tables(spark, data_dir, data_version)
    root = output or new_scratch_path(spark, "store")
    features = tables.features(feature_set)
    prepared_dfs = (
        prepare_train(tables.train, features),
        prepare_validation(tables.validation, tables.train, features),
    )
    datasets.publish_splits(
        dict(zip(SPLITS, prepared_dfs)), tables.meta, root, data_version
    )
    stored_dfs = (
        datasets.scan_split(spark, root, data_version, split).withColumn(
            "split", lit(split)
        )
        for split in SPLITS
    )
    return (
        reduce(DataFrame.unionByName, stored_dfs)
        .groupBy(lit(data_version).alias("data_version"), "split", "era")
        .agg(
            count("*").alias("n_rows"),
            count("target").alias("n_targets"),
            count_if(all_present(["target", *features])).alias("n_complete"),
            coalesce(F.sum("target"), lit(0.0)).alias("target_sum"),
        )
    )


def read_training_csv(
    spark: SparkSession,
    data_dir: str,
    *,
    data_version: str = DEFAULT_VERSION,
    prefix: str | None = None,
    schema: StructType | str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Parse every CSV line under a prefix into numeric columns, with nulls for unparseable values.

    The prefix defaults to the version's train split, and the schema to the target and the small
    feature set. Lines with the wrong number of fields are returned with `well_formed` set to false,
    and are also written to `<output>/quarantine/`.
    """
    tables = Tables(spark, data_dir, data_version)
    if prefix is None:
        prefix = training_files.training_prefix(data_version)
    if schema is None:
        schema = training_files.training_schema(tables.features())
    elif isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    lines_df = training_files.data_lines(tables.read("training_csv_lines"), prefix)
    parsed_df = training_files.parse_lines(lines_df, schema)
    training_files.quarantine_lines(
        parsed_df, output or new_scratch_path(spark, "training-csv")
    )
    return parsed_df.drop("line_text")


def embargo_following_eras(
    spark: SparkSession,
    data_dir: str,
    *,
    data_version: str = DEFAULT_VERSION,
    start: int = 1,
    length: int = TARGET_HORIZON,
) -> DataFrame:
    """Drop the embargoed eras after the last training era from the full validation set."""
    tables = Tables(spark, data_dir, data_version)
    validation_df = columns.select_feature_set(
        columns.filter_split(tables.validation), []
    )
    return eras.embargo_eras(validation_df, eras.last_era(tables.train), length, start)


def complete_feature_matrix(
    spark: SparkSession,
    data_dir: str,
    *,
    data_version: str = DEFAULT_VERSION,
    feature_set: str = "medium",
) -> DataFrame:
    """Assemble a feature set into an array of doubles, dropping rows with a missing value."""
    tables = Tables(spark, data_dir, data_version)
    features = tables.features(feature_set)
    train_df = columns.select_feature_set(tables.train, features)
    return columns.feature_matrix(
        columns.drop_missing(train_df, ["target", *features]), features
    )


def attach_meta_model(
    spark: SparkSession, data_dir: str, *, data_version: str = DEFAULT_VERSION
) -> DataFrame:
    """Join the meta model's prediction onto each validation row."""
    tables = Tables(spark, data_dir, data_version)
    validation_df = columns.select_feature_set(
        columns.filter_split(tables.validation), []
    )
    return meta_model.attach_meta_model(validation_df, tables.meta)


def assign_folds(
    spark: SparkSession,
    data_dir: str,
    *,
    data_version: str = DEFAULT_VERSION,
    k: int = folds.DEFAULT_FOLDS,
) -> DataFrame:
    """Split the training rows into contiguous cross-validation folds in time order."""
    labeled_df = Tables(spark, data_dir, data_version).train.filter(
        is_present("target")
    )
    return folds.assign_folds(labeled_df.select("id", "era"), k)


def assign_class_folds(
    spark: SparkSession,
    data_dir: str,
    *,
    data_version: str = DEFAULT_VERSION,
    k: int = folds.DEFAULT_FOLDS,
) -> DataFrame:
    """Split the training rows into stratified folds, contiguous within each target level."""
    labeled_df = Tables(spark, data_dir, data_version).train.filter(
        is_present("target")
    )
    return folds.assign_folds(
        labeled_df.select("id", "era", "target"), k, by=["target"]
    )
