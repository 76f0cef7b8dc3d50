"""Jobs that profile the panels: eras, missing values, correlations and drift."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnotnull, lit

from erapanel.functions.missing import all_present, is_present
from erapanel.operators import columns, correlation, eras, profile
from erapanel.operators.downloads import filter_latest_downloads
from erapanel.operators.groups import BY_ERA, Groups
from erapanel.operators.meta_model import attach_meta_model
from erapanel.operators.metrics import per_era_corr
from erapanel.operators.scorecards import scorecard
from erapanel.sources.tables import DEFAULT_FEATURE_SET, DEFAULT_VERSION, Tables

STRONG_CORRELATION = 0.7


def era_catalog(
    spark: SparkSession, data_dir: str, *, data_version: str = DEFAULT_VERSION
) -> DataFrame:
    """List the eras of each data type with their position and row count, and the last era."""
    tables = Tables(spark, data_dir, data_version)
    required_cols = ["data_type", "era", "target"]
    return eras.describe_eras(
        tables.train.select(required_cols).union(
            tables.validation.select(required_cols)
        )
    )


def missing_counts(
    spark: SparkSession, data_dir: str, *, data_version: str = DEFAULT_VERSION
) -> DataFrame:
    """Count the missing values in every numeric column of the train and validation panels."""
    tables = Tables(spark, data_dir, data_version)

    def count_missing(panel_name: str, df: DataFrame) -> DataFrame:
        numeric_cols = ["target", *columns.features_like(df)]
        return profile.missing_counts(df, numeric_cols).select(
            lit(panel_name).alias("panel"), "*"
        )

    return count_missing("train", tables.train).union(
        count_missing("validation", tables.validation)
    )


def validation_correlation_matrix(
    spark: SparkSession,
    data_dir: str,
    *,
    data_version: str = DEFAULT_VERSION,
    feature_set: str = DEFAULT_FEATURE_SET,
) -> DataFrame:
    """Compute the correlation matrix of the target and features on downsampled validation eras."""
    tables = Tables(spark, data_dir, data_version)
    validation_df = eras.downsample_eras(columns.filter_split(tables.validation))
    return correlation.correlation_matrix(
        validation_df, ["target", *tables.features(feature_set)]
    )


def approx_correlation_matrix(
    spark: SparkSession, data_dir: str, *, data_version: str = DEFAULT_VERSION
) -> DataFrame:
    """Correlate all features and the target on the full training panel, for a heat map.

    An approximation would suffice, but the exact matrix needs only one scan and no row shuffle.
    """
    train_df = Tables(spark, data_dir, data_version).train
    matrix_df = correlation.correlation_matrix(
        train_df, [*columns.features_like(train_df), "target"]
    )
    return matrix_df.filter(col("col_a") < col("col_b")).drop("n_rows")


def feature_groups(
    spark: SparkSession,
    data_dir: str,
    *,
    data_version: str = DEFAULT_VERSION,
    threshold: float = STRONG_CORRELATION,
) -> DataFrame:
    """Group strongly correlated features into connected components, for feature selection."""
    train_df = Tables(spark, data_dir, data_version).train
    return correlation.group_correlated_features(
        train_df, columns.features_like(train_df), threshold
    )


def feature_scorecards(
    spark: SparkSession, data_dir: str, *, data_version: str = DEFAULT_VERSION
) -> DataFrame:
    """Score every feature as a prediction, to find those that correlate with the target.

    Rows are pre-aggregated by bin and target, so that ranking processes a few dozen counts per
    feature and era instead of individual rows.
    """
    train_df = Tables(spark, data_dir, data_version).train
    features = columns.features_like(train_df)
    labeled_df = train_df.filter(is_present("target"))
    counts_df = profile.value_counts(labeled_df, features, by=["era", "target"])
    groups = Groups.of(train_df, BY_ERA).repeated("feature", len(features))
    scores_df = per_era_corr(counts_df, groups, prediction="value", weight="copies")
    return scorecard(scores_df, ["feature"], expected=[(name,) for name in features])


def live_feature_drift(
    spark: SparkSession, data_dir: str, *, data_version: str = DEFAULT_VERSION
) -> DataFrame:
    """Compare each feature's distribution in each live round with its training distribution."""
    tables = Tables(spark, data_dir, data_version)
    features = columns.features_like(tables.train)
    live_df = columns.deduplicate_panel(
        filter_latest_downloads(tables.live).select("round_no", "id", *features)
    )
    return profile.feature_drift(live_df, tables.train, features, by=["round_no"])


def meta_model_coverage(
    spark: SparkSession,
    data_dir: str,
    *,
    data_version: str = DEFAULT_VERSION,
    feature_set: str = DEFAULT_FEATURE_SET,
) -> DataFrame:
    """Count validation rows per era: total, matched to the meta model, and usable for CORR/MMC."""
    tables = Tables(spark, data_dir, data_version)
    validation_df = columns.filter_split(tables.validation).select(
        "id",
        "era",
        is_present("target").alias("has_target"),
        all_present(["target", *tables.features(feature_set)]).alias("complete"),
    )
    return (
        attach_meta_model(validation_df, tables.meta, found="matched")
        .groupBy("era")
        .agg(
            count("*").alias("n_rows"),
            count_if("matched").alias("n_matched"),
            count_if("has_target").alias("n_corr"),
            count_if(col("complete") & isnotnull("meta_model")).alias("n_mmc"),
        )
    )
