"""Single-pass gradient boosting for trees that each use one feature.

Stumps and trees that sample a single column form an additive model: a sum of per-feature functions.
The residual sum of any bin can then be derived from the per-bin target sums and the pairwise bin
co-occurrence counts. Spark aggregates these once, and any number of trees can be fitted from them,
with exactly the same result as scanning all rows for every tree.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from erapanel.models.binning import BinEncoder, TrainingSet
from erapanel.models.params import BoostParams
from erapanel.models.splits import Saplings, Trees
from erapanel.runtime.limits import collect_bounded
from erapanel.runtime.shipping import ship_package

# The co-occurrence matrix is quadratic in the total number of bins across all features. Above this
# limit, `erapanel.models.growth` fits the same model in multiple passes.
MAX_BINS = 1024


def can_fit_from_pair_counts(coding: BinEncoder, params: BoostParams) -> bool:
    """Return whether the model is additive and its total bin count is within `MAX_BINS`."""
    return params.is_additive(len(coding.features)) and coding.edges.size <= MAX_BINS


def grow(data: TrainingSet, settings: Sequence[BoostParams]) -> list[Trees]:
    """Fit one model for each hyperparameter set in `settings`."""
    coding = data.coding
    n_bins = data.coding.edges.size
    ship_package(data.rows.sparkSession)
    totals = np.zeros((n_bins, n_bins + len(coding.base)))
    totals_df = (
        data.rows.mapInArrow(partial(_count_pairs, coding), "cell long, total double")
        .groupBy("cell")
        .agg(F.sum("total").alias("total"))
    )
    cells = collect_bounded(totals_df, totals.size, "pairs of bins")
    totals.flat[cells["cell"].to_numpy()] = cells["total"].to_numpy()
    return [_boost(*np.hsplit(totals, [n_bins]), coding, params) for params in settings]


def _count_pairs(
    coding: BinEncoder, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's bin co-occurrence counts and per-bin residual sums as a sparse matrix."""
    totals = np.zeros((coding.edges.size, coding.edges.size + len(coding.base)))
    for batch in batches:
        bins, residuals = coding.encode(batch)
        one_hot = (bins[:, None] == np.arange(coding.width)[:, None]).astype(float)
        one_hot = one_hot.reshape(coding.edges.size, -1)
        totals += np.hstack([one_hot @ one_hot.T, one_hot @ residuals.T])
    cells = np.flatnonzero(totals)
    yield pa.record_batch({"cell": cells, "total": totals.flat[cells]})


def _boost(
    pair_counts: np.ndarray,
    residuals: np.ndarray,
    coding: BinEncoder,
    params: BoostParams,
) -> Trees:
    """Fit boosted trees from bin aggregates. `residuals` holds the sums by bin and output."""
    width = coding.width
    bins = np.arange(coding.width)
    counts = pair_counts.diagonal().reshape(-1, width)
    trees = []
    for tree_index in range(params.n_trees):
        tree = Saplings.plant(range(tree_index, tree_index + 1), coding, params)
        columns = tree.columns[0]
        sums = residuals.reshape(*counts.shape, -1)
        histograms = np.stack([counts[columns], sums[columns, :, tree.outputs[0]]])
        bin_to_node = np.zeros(width, dtype=int)
        for level in range(params.depth):
            node_mask = bin_to_node == np.arange(2**level)[:, None, None]
            tree = tree.deepen(*histograms[:, None, None] * node_mask, params)
            cuts = tree.cuts[0, 2**level - 1 :]
            bin_to_node = 2 * bin_to_node + (bins >= cuts[bin_to_node] % width)

        feature = tree.cuts[0, 0] // width
        leaf_mask = bin_to_node == np.arange(2**params.depth)[:, None]
        sizes = leaf_mask @ counts[feature]
        values = (
            params.learning_rate
            * (leaf_mask @ sums[feature])
            / np.maximum(sizes, 1)[:, None]
        )
        residuals = (
            residuals - pair_counts[:, feature * width + bins] @ values[bin_to_node]
        )
        trees.append(Trees(tree.cuts, sizes[None], values[None]))
    return Trees.join(trees)
