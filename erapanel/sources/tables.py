"""Input tables, each stored as a `<name>.parquet` file or directory under one data directory."""

import json
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from erapanel.functions.missing import nan_to_null
from erapanel.operators.columns import require_columns
from erapanel.operators.groups import BY_EXPERIMENT_AND_ERA, Groups
from erapanel.runtime import files
from erapanel.runtime.limits import collect_bounded
from erapanel.sources.model_store import MODEL_SCHEMA, ModelCatalog, ModelStore

DEFAULT_VERSION = "v5.0"
DEFAULT_FEATURE_SET = "small"
MANIFEST_FILE = "features.json"
MAX_EXPERIMENTS = 100_000

# Panel features vary by data version, so panel schemas are inferred from the files.
SCHEMAS = {
    "meta_predictions": "id string, meta_model double",
    "experiment_predictions": (
        "id string, experiment string, era string, prediction double, target double"
    ),
    "training_csv_lines": "file_path string, line_no bigint, line_text string",
    "score_requests": (
        "request_id bigint, received_at timestamp, model_name string, content_type string, "
        "body string"
    ),
    "batch_replies": "batch_id bigint, row_ids array<string>, reply string",
    "stored_models": MODEL_SCHEMA,
    "feature_manifests": "data_version string, manifest_json string",
}


def scan_panel(
    spark: SparkSession, path: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read a Parquet panel, optionally selecting `columns`. The `id` key is always included."""
    panel_df = spark.read.parquet(path)
    if columns is None:
        return panel_df
    require_columns(panel_df, columns)
    return panel_df.select(*dict.fromkeys(["id", *columns]))


class Tables:
    """The input tables for one data version.

    A table in `<data_dir>/<data_version>` takes precedence over one directly in `data_dir`, so
    several versions can share a data directory. Models are read from the `stored_models` table,
    or from the `ModelStore` at `model_store` if provided.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        data_version: str = DEFAULT_VERSION,
        model_store: str | None = None,
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.data_version = data_version
        self._model_store = model_store

    def path(self, name: str) -> str:
        """Resolve a table's path, preferring the version-specific location."""
        versioned_path = f"{self.data_dir}/{self.data_version}/{name}.parquet"
        shared_path = f"{self.data_dir}/{name}.parquet"
        return (
            versioned_path if files.exists(self.spark, versioned_path) else shared_path
        )

    def read(self, name: str) -> DataFrame:
        """Read a table. For a non-default version, panels must have every manifest feature."""
        if name in SCHEMAS:
            return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))
        panel_df = scan_panel(self.spark, self.path(name))
        if self.data_version != DEFAULT_VERSION:
            require_columns(
                panel_df, [c for names in self.feature_sets.values() for c in names]
            )
        return panel_df

    @cached_property
    def train(self) -> DataFrame:
        return self.read("train_panel")

    @cached_property
    def validation(self) -> DataFrame:
        return self.read("validation_panel")

    @cached_property
    def live(self) -> DataFrame:
        return self.read("live_downloads")

    @cached_property
    def meta(self) -> DataFrame:
        return self.read("meta_predictions")

    @cached_property
    def predictions(self) -> DataFrame:
        """Experiment predictions with NaN replaced by null. Retried writes leave duplicates."""
        value_cols = [nan_to_null("prediction"), nan_to_null("target")]
        return self.read("experiment_predictions").select(
            "experiment", "id", "era", *value_cols
        )

    def predictions_by_era(self) -> tuple[DataFrame, Groups]:
        """Return deduplicated predictions for ranking, and the (experiment, era) group sizes."""
        groups = Groups.of(self.predictions, BY_EXPERIMENT_AND_ERA)
        return groups.distinct(self.predictions), groups

    @cached_property
    def experiments(self) -> list[str]:
        """The sorted names of all experiments."""
        names_df = self.predictions.select("experiment").distinct()
        return sorted(
            collect_bounded(names_df, MAX_EXPERIMENTS, "experiments")[0].to_pylist()
        )

    @cached_property
    def models(self) -> ModelCatalog:
        return self.read_models()

    def read_models(self) -> ModelCatalog:
        """Read the models and deployments from storage, bypassing the cached `models` property."""
        if self._model_store is not None:
            return ModelStore(self.spark, self._model_store).catalog()
        return ModelCatalog(self.read("stored_models"))

    @cached_property
    def feature_sets(self) -> dict[str, list[str]]:
        """Ordered columns by feature set name, from the version's manifest file or table row."""
        manifest_path = f"{self.data_dir}/{self.data_version}/{MANIFEST_FILE}"
        if files.exists(self.spark, manifest_path):
            manifest_df = self.spark.read.text(manifest_path, wholetext=True).toDF(
                "manifest_json"
            )
        elif files.exists(self.spark, self.path("feature_manifests")):
            manifest_df = self.read("feature_manifests").filter(
                col("data_version") == self.data_version
            )
        else:
            raise LookupError(f"There are no feature manifests in {self.data_dir}.")
        manifest = manifest_df.first()
        if manifest is None:
            raise LookupError(
                f"There is no manifest of the data version {self.data_version}."
            )
        return json.loads(manifest["manifest_json"])["feature_sets"]

    def features(self, feature_set: str = DEFAULT_FEATURE_SET) -> list[str]:
        if feature_set not in self.feature_sets:
            available = ", ".join(self.feature_sets)
            raise LookupError(
                f"Unknown feature set {feature_set!r}; the manifest has {available}."
            )
        return self.feature_sets[feature_set]

    def known_features(self) -> list[str]:
        """Return all features in the manifest or, if there is no manifest, in the stored models."""
        try:
            feature_lists = self.feature_sets.values()
        except LookupError:
            feature_lists = [model.feature_names for model in self.models.all()]
        return sorted(set().union(*feature_lists))
