"""Model persistence and deployment tracking.

Each model is serialized as one Parquet row. A tree is a list of nodes rooted at node 0; a node
with a `leaf_value` is a leaf, and every other node holds the indices of its children.
"""

import itertools
import json
from dataclasses import asdict
from datetime import UTC, datetime

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, flatten, isnotnull, size, when

from erapanel.models.ensemble import (
    LEAF,
    LESS,
    MISSING,
    NOT_LESS,
    TrainingSummary,
    TreeEnsemble,
)
from erapanel.models.params import BoostParams
from erapanel.runtime import files
from erapanel.runtime.batches import as_doubles
from erapanel.runtime.limits import (
    MODEL_NODE_LIMIT,
    LimitExceeded,
    collect_bounded,
    create_local_df,
)
from erapanel.sources.datasets import validate_folder_name

MAX_MODELS = 100_000
# The total node count of a job's models is capped at this multiple of `MODEL_NODE_LIMIT`.
MAX_MODEL_BATCHES = 8

_TREES_TYPE = (
    "array<array<struct<feature_pos: int, threshold: double, "
    "if_less: int, if_not_less: int, if_missing: int, leaf_value: double>>>"
)
_BASE_MODEL_SCHEMA = (
    "model_name string, trained_at timestamp, feature_names array<string>, "
    f"base_score double, trees {_TREES_TYPE}"
)
MODEL_SCHEMA = f"{_BASE_MODEL_SCHEMA}, deployed_at timestamp"

# A classifier's first class is stored like a regressor; `class_scores` holds every class's values.
_CLASS_SCORES_TYPE = (
    "array<struct<level: double, base_score: double, node_values: array<double>>>"
)
_FILE_SCHEMA = (
    f"{_BASE_MODEL_SCHEMA}, training_json string, class_scores {_CLASS_SCORES_TYPE}"
)
_DEPLOYMENT_SCHEMA = "model_name string, deployed_at timestamp"
_SCORECARD_SCHEMA = (
    "model_name string, metric string, n_eras bigint, "
    "mean double, std double, sharpe double, max_drawdown double"
)


def make_timestamped_name(prefix: str, time_format: str = "%Y%m%d-%H%M%S") -> str:
    """Build a model name from the current UTC time, so that names sort chronologically."""
    return f"{prefix}-{datetime.now(UTC):{time_format}}"


def _model_from_row(row: pa.Table) -> TreeEnsemble:
    trees = row["trees"][0].values
    metadata = row.drop_columns("trees").to_pylist()[0]
    nodes = trees.flatten()
    tree_sizes = pc.list_value_length(trees).to_numpy()
    fields = [
        "leaf_value",
        "feature_pos",
        "threshold",
        "if_not_less",
        "if_less",
        "if_missing",
    ]
    value, feature, threshold, *child_offsets = (
        as_doubles(nodes.field(name)) for name in fields
    )
    is_leaf = ~np.isnan(value)
    roots = np.cumsum(tree_sizes) - tree_sizes
    # An invalid child reference becomes a self-loop, so scoring fails for any row that follows it.
    child_offsets = np.array(child_offsets)
    is_valid_feature = (0 <= feature) & (feature < len(metadata["feature_names"]))
    is_valid_child = (
        ~is_leaf
        & is_valid_feature
        & (0 <= child_offsets)
        & (child_offsets < np.repeat(tree_sizes, tree_sizes))
    )
    children = np.where(
        is_valid_child,
        child_offsets + np.repeat(roots, tree_sizes),
        np.arange(len(nodes)),
    )

    outputs = metadata.get("class_scores") or [
        {**metadata, "node_values": np.nan_to_num(value)}
    ]
    training = json.loads(metadata.get("training_json") or "null")
    if training is not None:
        training = TrainingSummary(
            **{**training, "params": BoostParams(**training["params"])}
        )
    return TreeEnsemble(
        feature_names=tuple(metadata["feature_names"]),
        base=np.array([output["base_score"] for output in outputs]),
        roots=roots,
        feature=np.select([is_leaf, is_valid_feature], [LEAF, feature]).astype(np.intp),
        threshold=threshold,
        children=np.ascontiguousarray(children.T, dtype=np.intp),
        value=np.column_stack([output["node_values"] for output in outputs]),
        classes=(
            tuple(o["level"] for o in outputs) if metadata.get("class_scores") else None
        ),
        name=metadata["model_name"],
        training=training,
    )


def _model_to_row(model: TreeEnsemble) -> tuple:
    def serialize_node(index: int, root: int) -> tuple:
        if model.feature[index] == LEAF:
            return None, None, None, None, None, model.value[index, 0]
        child_offsets = model.children[index, [LESS, NOT_LESS, MISSING]] - root
        return model.feature[index], model.threshold[index], *child_offsets, None

    tree_bounds = itertools.pairwise([*model.roots, model.n_nodes])
    trees = [
        [serialize_node(index, root) for index in range(root, end)]
        for root, end in tree_bounds
    ]
    training_json = json.dumps(asdict(model.training)) if model.training else None
    class_scores = (
        list(zip(model.classes, model.base, model.value.T)) if model.classes else None
    )
    now = datetime.now(UTC)
    return (
        model.name,
        now,
        model.feature_names,
        model.base[0],
        trees,
        training_json,
        class_scores,
    )


class ModelCatalog:
    """Loads models from a table with `MODEL_SCHEMA`. On timestamp ties, the greater name is later.

    `table` holds each model's latest deployment. `deployments` optionally holds the full history.
    """

    def __init__(self, table: DataFrame, deployments: DataFrame | None = None):
        self.table, self._deployments = table, deployments

    @property
    def deployed(self) -> DataFrame:
        return self.table.filter(isnotnull("deployed_at"))

    def current(self) -> TreeEnsemble:
        """Return the most recently deployed model."""
        return self._nth_latest(self.deployed, "deployed_at", 0, "current model")

    def previous(self) -> TreeEnsemble:
        """Return the model deployed before the current one."""
        return self._nth_latest(self.deployed, "deployed_at", 1, "previous model")

    def newest(self) -> TreeEnsemble:
        """Return the most recently trained model, deployed or not."""
        return self._nth_latest(self.table, "trained_at", 0, "stored model")

    def named(self, name: str) -> TreeEnsemble:
        """Return the model with exactly this name."""
        matching_df = self.table.filter(col("model_name") == name)
        return self._nth_latest(matching_df, "trained_at", 0, f"model named {name}")

    def all(self) -> list[TreeEnsemble]:
        """Return all stored models, sorted by name."""
        return self._load(self.table)

    def named_in(self, df: DataFrame) -> list[TreeEnsemble]:
        """Return the stored models referenced by the `model_name` column of `df`."""
        names_df = df.select("model_name").distinct()
        return self._load(self.table.join(names_df, "model_name", "left_semi"))

    def deployment_history(self) -> list[tuple[datetime, TreeEnsemble]]:
        """Return the timestamp and model of each deployment, oldest first."""
        deployments = self.deployed if self._deployments is None else self._deployments
        history_df = deployments.select("deployed_at", "model_name")
        models_by_name = {model.name: model for model in self.named_in(history_df)}
        timestamps, names = (
            collect_bounded(history_df, MAX_MODELS, "deployments").to_pydict().values()
        )
        return [
            (deployed_at, models_by_name[name])
            for deployed_at, name in sorted(zip(timestamps, names))
        ]

    def _load(self, models_df: DataFrame) -> list[TreeEnsemble]:
        """Collect the given models to the driver, checking their total node count first."""
        sizes_df = models_df.select("model_name", size(flatten("trees")))
        names, node_counts = (
            collect_bounded(sizes_df, MAX_MODELS, "models").to_pydict().values()
        )
        if sum(node_counts) > self._max_nodes:
            raise LimitExceeded(
                f"These models are too large together; see {MODEL_NODE_LIMIT.setting}."
            )
        rows = (
            self.table.filter(col("model_name").isin(names))
            .toArrow()
            .sort_by("model_name")
        )
        return [_model_from_row(rows.slice(index, 1)) for index in range(rows.num_rows)]

    @property
    def _max_nodes(self) -> int:
        return MAX_MODEL_BATCHES * MODEL_NODE_LIMIT.of(self.table.sparkSession)

    def _nth_latest(
        self, df: DataFrame, time_col: str, offset: int, description: str
    ) -> TreeEnsemble:
        """Load the model at `offset`, newest first. Oversized trees never reach the driver."""
        trees = when(size(flatten("trees")) <= self._max_nodes, col("trees"))
        sorted_df = df.withColumn("trees", trees).orderBy(
            desc(time_col), desc("model_name")
        )
        latest = sorted_df.limit(offset + 1).toArrow()
        if latest.num_rows <= offset:
            raise LookupError(f"There is no {description}.")
        if not latest["trees"][offset].is_valid:
            raise LimitExceeded(
                f"The {description} is too large; see {MODEL_NODE_LIMIT.setting}."
            )
        return _model_from_row(latest.slice(offset))


class ModelStore:
    """A directory of immutable models and an append-only deployment log.

    <root>/models/<name>/model/      the model, its feature order and training metadata
    <root>/models/<name>/scorecard/  its evaluation metrics, if saved
    <root>/deployments/              one row per deployment
    """

    def __init__(self, spark: SparkSession, root: str):
        self._spark, self._root = spark, root

    def save(self, model: TreeEnsemble, name: str) -> str:
        """Save a model and return its name, adding a numeric suffix if `name` is taken."""
        candidates = itertools.chain(
            [name], (f"{name}_{suffix}" for suffix in itertools.count(1))
        )
        unique_name = next(
            n for n in candidates if not files.exists(self._spark, self._folder(n))
        )
        model_df = create_local_df(
            self._spark, [_model_to_row(model.named(unique_name))], _FILE_SCHEMA
        )
        model_df.write.mode("errorifexists").parquet(
            f"{self._folder(unique_name)}/model"
        )
        return unique_name

    def load(self, name: str) -> TreeEnsemble:
        """Load a model from its directory."""
        return ModelCatalog(
            self._read(f"{self._folder(name)}/model", _FILE_SCHEMA)
        ).named(name)

    def deploy(self, name: str) -> None:
        """Verify that a model loads in full, then record it as the current deployment."""
        self.load(name)
        deployment_df = create_local_df(
            self._spark, [(name, datetime.now(UTC))], _DEPLOYMENT_SCHEMA
        )
        deployment_df.write.mode("append").parquet(f"{self._root}/deployments")

    def current(self) -> TreeEnsemble:
        """Return the most recently deployed model."""
        latest = self._log().orderBy(desc("deployed_at"), desc("model_name")).first()
        if latest is None:
            raise LookupError("There is no current model.")
        return self.load(latest["model_name"])

    def save_scorecard(self, name: str, scorecard: DataFrame) -> DataFrame:
        """Write a scorecard to the model's directory and read it back."""
        path = f"{self._folder(name)}/scorecard"
        scorecard.write.mode("errorifexists").parquet(path)
        return self._spark.read.schema(scorecard.schema).parquet(path)

    def scorecard(self, name: str) -> DataFrame:
        """Read the model's saved scorecard, filtered to that model. The result may be empty."""
        scorecard_df = self._read(f"{self._folder(name)}/scorecard", _SCORECARD_SCHEMA)
        return scorecard_df.filter(col("model_name") == name)

    def catalog(self) -> ModelCatalog:
        """Return a catalog of the whole store for scoring and evaluation jobs."""
        models_df = self._read(f"{self._root}/models", _FILE_SCHEMA, "/*/model")
        deployments_df = self._log()
        latest_df = deployments_df.groupBy("model_name").agg(
            F.max("deployed_at").alias("deployed_at")
        )
        return ModelCatalog(
            models_df.join(latest_df, "model_name", "left"), deployments_df
        )

    def _log(self) -> DataFrame:
        return self._read(f"{self._root}/deployments", _DEPLOYMENT_SCHEMA)

    def _folder(self, name: str) -> str:
        return f"{self._root}/models/{validate_folder_name(name)}"

    def _read(self, path: str, schema: str, pattern: str = "") -> DataFrame:
        if not files.exists(self._spark, path):
            return create_local_df(self._spark, [], schema)
        return self._spark.read.schema(schema).parquet(path + pattern)
