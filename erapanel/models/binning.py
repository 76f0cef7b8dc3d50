"""Training set preparation: feature binning and target statistics."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, isnotnull, posexplode

from erapanel.functions.missing import finite_or_null
from erapanel.operators.columns import require_columns
from erapanel.operators.ranking import with_ranks
from erapanel.operators.transforms import unit_rank
from erapanel.runtime.batches import as_doubles, as_matrix, pack_columns
from erapanel.runtime.limits import collect_bounded
from erapanel.runtime.threads import run_concurrently
from erapanel.runtime.workspace import materialize, scratch_scope

MAX_EXACT_VALUES = 256
QUANTILE_BINS = 64
MAX_CLASSES = 100


class NoTrainingRowsError(ValueError):
    """Raised when the training data has no rows with a finite target."""


@dataclass(frozen=True, eq=False)
class BinEncoder:
    """Encodes feature values as bin indices and targets as residuals.

    Bin 0 holds missing values, and bin `b` holds the values from `edges[feature, b]` up to the next
    edge. A cut is a split encoded as `feature * width + b`. It routes bins `b` and above to the
    right, so missing values always go left. Cut 0 routes every row to the right and means no split.

    Attributes:
        features: the feature column names.
        edges: the bin edges, one row per feature, padded with NaN.
        classes: a classifier's class labels, each one-hot encoded as a separate output.
        base: the mean of each output.
    """

    features: tuple[str, ...]
    edges: np.ndarray
    classes: tuple[float, ...] | None
    base: np.ndarray

    @property
    def width(self) -> int:
        return self.edges.shape[1]

    @property
    def bin_type(self) -> np.dtype:
        return np.min_scalar_type(self.width)

    def encode(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return a batch's bin indices (one row per feature) and residuals (one row per output)."""
        target = as_doubles(batch["target"])
        values = as_matrix(batch["cells"]).T
        bins = [
            np.where(
                np.isnan(column), 0, np.searchsorted(edges[1:], column, side="right")
            )
            for edges, column in zip(self.edges, values)
        ]
        outputs = (
            [target]
            if self.classes is None
            else [target == label for label in self.classes]
        )
        return np.array(bins, dtype=self.bin_type), outputs - self.base[:, None]


@dataclass(frozen=True)
class TrainingSet:
    """Training rows (target and packed features) and the squared error of predicting the mean."""

    rows: DataFrame
    coding: BinEncoder
    n_rows: int
    squared_error: float

    @classmethod
    def of(
        cls, df: DataFrame, features: Sequence[str], classify: bool = False
    ) -> "TrainingSet":
        """Filter to rows with a finite target and compute the bin edges.

        A feature with at most `MAX_EXACT_VALUES` distinct values gets one bin per value, so its
        splits are exact. Other features are binned at exact quantiles over all rows. The bins do
        not depend on the column type or on the size or partitioning of the table.
        """
        if not features:
            raise ValueError("A model needs at least one feature.")
        require_columns(df, ["target", *features])
        rows = df.select(finite_or_null("target"), *features).filter(
            isnotnull("target")
        )
        (n_rows, mean, variance), edges_by_feature = run_concurrently(
            df.sparkSession,
            rows.selectExpr("count(*)", "avg(double(target))", "var_pop(target)").first,
            lambda: _bin_edges(rows, features),
        )
        if n_rows == 0:
            raise NoTrainingRowsError("There is no training row with a target.")

        edges = np.full((len(features), 1 + max(map(len, edges_by_feature))), np.nan)
        for row, feature_edges in zip(edges, edges_by_feature):
            row[1 : 1 + len(feature_edges)] = feature_edges

        classes, base = None, np.array([mean])
        if classify:
            counts = collect_bounded(
                rows.groupBy("target").count(), MAX_CLASSES, "classes"
            )
            counts = counts.sort_by("target")
            classes = tuple(counts["target"].to_pylist())
            base = counts["count"].to_numpy() / n_rows
            variance = float(base @ (1 - base))
        coding = BinEncoder(tuple(features), edges, classes, base)
        return cls(
            rows.select("target", pack_columns(features)),
            coding,
            n_rows,
            variance * n_rows,
        )


@scratch_scope()
def _bin_edges(rows: DataFrame, features: Sequence[str]) -> list[np.ndarray]:
    """Return the lower bin edges of each feature in ascending order."""

    def collect_edges(edges_df: DataFrame) -> dict[int, np.ndarray]:
        table = collect_bounded(
            edges_df, (MAX_EXACT_VALUES + 1) * len(features), "bins"
        )
        grouped = table.group_by("feature").aggregate([("value", "list")]).to_pydict()
        return dict(zip(grouped["feature"], map(np.sort, grouped["value_list"])))

    exploded_df = rows.select(
        posexplode(pack_columns(features)).alias("feature", "value")
    )
    counts_df = exploded_df.na.drop().groupBy("feature", "value").count()
    row_number = F.row_number().over(Window.partitionBy("feature").orderBy("value"))
    edges = collect_edges(
        counts_df.withColumn("place", row_number).filter(
            col("place") <= MAX_EXACT_VALUES + 1
        )
    )
    if high_cardinality := [
        feature for feature, values in edges.items() if len(values) > MAX_EXACT_VALUES
    ]:
        counts_df = materialize(counts_df.filter(col("feature").isin(high_cardinality)))
        ranked_df = with_ranks(counts_df, ["feature"], "value", weight="count")
        bins = ranked_df.groupBy("feature", floor(QUANTILE_BINS * unit_rank("value")))
        edges |= collect_edges(bins.agg(F.min("value").alias("value")))
    return [edges.get(feature, np.empty(0)) for feature in range(len(features))]
