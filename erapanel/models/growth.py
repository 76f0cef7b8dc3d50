"""Data-parallel gradient boosting that minimizes the number of passes over the data.

Rows stay partitioned on the executors as blocks of bin indices and residuals. In each pass, every
task builds histograms of its rows, Spark aggregates them, and only the chosen splits are sent back.
Growing one level of one tree per pass would take thousands of passes, so three optimizations apply:

* Models trained on the same rows share a pass. They are assigned round-robin to groups (`team`).
  A task holds many rows for one group rather than a few rows for all models, which keeps its
  histograms small relative to its data.
* Consecutive trees are pipelined, each one level behind the previous one. A tree chooses its splits
  from the residuals of the finished trees and of the levels grown so far in the unfinished ones.
  Its leaves are fitted last, to the exact residuals of all earlier trees.
* A classifier starts one tree per class. Each tree's splits are chosen for its class, and its
  leaves update all classes.

Single-feature trees are grown strictly sequentially, as in `erapanel.models.additive`.
"""

import math
from collections.abc import Iterator, Sequence
from contextlib import closing
from dataclasses import dataclass, field
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from erapanel.models.binning import BinEncoder, TrainingSet
from erapanel.models.histograms import BinnedRows, fit_leaves, leaf_sums
from erapanel.models.params import BoostParams
from erapanel.models.splits import Saplings, Trees
from erapanel.runtime.array_sums import ArraySums, sum_over_batches
from erapanel.runtime.batches import rebatch
from erapanel.runtime.limits import LimitExceeded
from erapanel.runtime.shipping import ship_package
from erapanel.runtime.workspace import ScratchTable

MAX_TREES_PER_START = 8
# Tasks reapply newly finished trees in every pass. At this many, rewriting residuals is cheaper.
REWRITE_AFTER_TREES = 40
# Once a pass reapplies this many (row, tree) pairs, the fixed overhead of a rewrite job is
# negligible, so rewriting is worthwhile after far fewer trees.
LARGE_REPLAY_ROWS = 20_000_000
LARGE_REWRITE_AFTER_TREES = 10
MIN_PARTITION_ROWS = 16_000
MAX_BLOCK_ROWS = 40_000
MAX_BLOCK_BYTES = 16 * 2**20
MAX_PARTITION_BYTES = 64 * 2**20
MAX_HISTOGRAM_BYTES = 256 * 2**20

_BLOCK = "team array<bigint>, bins binary, residuals binary"

# Model state sent to tasks, keyed by model index: finished trees not yet applied to the stored
# residuals, and unfinished trees from oldest to newest.
RecentTrees = dict[int, Trees]
GrowingTrees = dict[int, tuple[BoostParams, list[Saplings]]]


@dataclass
class _BoosterState:
    """One model's progress. The stored residuals include `finished[:settled]`."""

    params: BoostParams
    started: int = 0
    settled: int = 0
    growing: list[Saplings] = field(default_factory=list)
    finished: list[Trees] = field(default_factory=list)

    def start_trees(self, coding: BinEncoder) -> None:
        end = min(
            self.started + _trees_per_start(coding, self.params), self.params.n_trees
        )
        can_overlap = self.params.overlap and not self.params.is_additive(
            len(coding.features)
        )
        if self.started < end and (can_overlap or not self.growing):
            self.growing.append(
                Saplings.plant(range(self.started, end), coding, self.params)
            )
            self.started = end


class _TrainingState:
    """State of the models trained together, and the cached row blocks holding their residuals."""

    def __init__(self, data: TrainingSet, settings: Sequence[BoostParams]):
        ship_package(data.rows.sparkSession)
        self.boosters = [_BoosterState(params) for params in settings]
        groups, partitions_per_group = plan_partitions(data, len(settings))
        self._coding = data.coding
        self._n_rows = data.n_rows
        self._shares = partitions_per_group
        rows = data.rows.repartition(partitions_per_group)
        block_dfs = (
            rows.mapInArrow(partial(_encode_blocks, data.coding, group), _BLOCK)
            for group in groups
        )
        self._blocks = reduce(DataFrame.union, block_dfs).persist()
        self._table: ScratchTable | None = None

    def run_pass(self) -> bool:
        """Advance every unfinished tree by one step. Return False if there were none."""
        for booster in self.boosters:
            booster.start_trees(self._coding)
        growing = {
            key: (b.params, b.growing)
            for key, b in enumerate(self.boosters)
            if b.growing
        }
        if not growing:
            return False
        if self._rewriting_pays():
            self._rewrite_residuals()
        results = sum_over_batches(
            self._blocks,
            partial(_compute_partition_stats, self._coding, self._recent(), growing),
            partial(_advance_trees, growing),
            partitions=self._shares,
            tally_bytes=sum(
                _histogram_bytes(self._coding, p) for p, _ in growing.values()
            ),
        )
        for key, (finished, unfinished) in results.items():
            self.boosters[key].finished += finished
            self.boosters[key].growing = unfinished
        return True

    def close(self) -> None:
        self._blocks.unpersist()
        if self._table is not None:
            self._table.drop()

    def _recent(self) -> RecentTrees:
        unapplied = {
            k: b.finished[b.settled :] for k, b in enumerate(self.boosters) if b.growing
        }
        return {key: Trees.join(trees) for key, trees in unapplied.items() if trees}

    def _rewriting_pays(self) -> bool:
        tree_counts = [len(trees.cuts) for trees in self._recent().values()]
        is_large = self._n_rows * sum(tree_counts) >= LARGE_REPLAY_ROWS
        threshold = LARGE_REWRITE_AFTER_TREES if is_large else REWRITE_AFTER_TREES
        return max(tree_counts, default=0) >= threshold

    def _rewrite_residuals(self) -> None:
        """Checkpoint updated residuals to shared storage, so they survive executor loss."""
        update_fn = partial(_update_residuals, self._coding, self._recent())
        table = ScratchTable(self._blocks.mapInArrow(update_fn, _BLOCK))
        self.close()
        self._blocks, self._table = table.rows.persist(), table
        for booster in self.boosters:
            booster.settled = len(booster.finished)


def grow(data: TrainingSet, settings: Sequence[BoostParams]) -> list[Trees]:
    """Fit one model per hyperparameter set, batching models to stay within task memory limits."""
    if (
        sum(_histogram_bytes(data.coding, params) for params in settings)
        > MAX_HISTOGRAM_BYTES
    ):
        if len(settings) == 1:
            raise LimitExceeded(
                "Trees this deep need too large histograms; limit their leaves."
            )
        mid = len(settings) // 2
        return grow(data, settings[:mid]) + grow(data, settings[mid:])
    with closing(_TrainingState(data, settings)) as state:
        while state.run_pass():
            pass
        return [Trees.join(booster.finished) for booster in state.boosters]


def _trees_per_start(coding: BinEncoder, params: BoostParams) -> int:
    if params.is_additive(len(coding.features)):
        return 1
    return min(len(coding.base), MAX_TREES_PER_START)


def _histogram_bytes(coding: BinEncoder, params: BoostParams) -> int:
    n_trees = _trees_per_start(coding, params)
    n_leaves = 2**params.depth
    n_bins = params.columns_per_tree(len(coding.features)) * coding.width
    return 8 * (2 * n_trees * n_leaves * n_bins + math.comb(n_trees, 2) * n_leaves**2)


def _row_bytes(coding: BinEncoder, n_models: int) -> int:
    return len(coding.features) + 8 * n_models * len(coding.base)


def plan_partitions(data: TrainingSet, n_models: int) -> tuple[list[range], int]:
    """Return the model groups and the number of partitions per group.

    Uses enough partitions to bound their size, and to occupy all cores once there are enough rows
    to justify the histogram overhead. Every partition sends all of its group's histograms, so
    splitting models into more groups is preferred over splitting rows into more partitions.
    """

    def min_partitions(group_size: int) -> int:
        return math.ceil(
            data.n_rows * _row_bytes(data.coding, group_size) / MAX_PARTITION_BYTES
        )

    n_cores = data.rows.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(
        2,
        min(n_cores, math.ceil(data.n_rows / MIN_PARTITION_ROWS)),
        min_partitions(n_models),
    )
    n_groups = min(n_models, n_partitions // 2)
    groups = [range(start, n_models, n_groups) for start in range(n_groups)]
    return groups, max(n_partitions // n_groups, min_partitions(len(groups[0])))


def _pack_block(bins: np.ndarray, residuals: dict[int, np.ndarray]) -> pa.RecordBatch:
    raw_residuals = b"".join(array.tobytes() for array in residuals.values())
    columns = {
        "team": [list(residuals)],
        "bins": [bins.tobytes()],
        "residuals": [raw_residuals],
    }
    return pa.record_batch(columns)


def _unpack_blocks(
    coding: BinEncoder, batches: Iterator
) -> Iterator[tuple[np.ndarray, dict]]:
    """Yield each block's bins (features x rows) and its residuals by model (rows x outputs)."""
    for batch in batches:
        for team, raw_bins, raw_residuals in zip(*batch.columns):
            bins = np.frombuffer(raw_bins.as_buffer(), coding.bin_type)
            residuals = np.frombuffer(raw_residuals.as_buffer()).copy()
            by_model = zip(
                team.as_py(), residuals.reshape(len(team), -1, len(coding.base))
            )
            yield bins.reshape(len(coding.features), -1), dict(by_model)


def _encode_blocks(
    coding: BinEncoder, team: range, batches: Iterator
) -> Iterator[pa.RecordBatch]:
    block_rows = min(
        MAX_BLOCK_ROWS, max(1, MAX_BLOCK_BYTES // _row_bytes(coding, len(team)))
    )
    for block in rebatch(batches, block_rows):
        bins, residuals = coding.encode(block)
        yield _pack_block(bins, dict.fromkeys(team, residuals.T))


def _update_residuals(
    coding: BinEncoder, recent: RecentTrees, batches: Iterator
) -> Iterator[pa.RecordBatch]:
    for bins, residuals in _unpack_blocks(coding, batches):
        rows = BinnedRows(bins, coding.width)
        for key in recent.keys() & residuals.keys():
            rows.subtract(residuals[key], recent[key])
        yield _pack_block(bins, residuals)


def _compute_partition_stats(
    coding: BinEncoder, recent: RecentTrees, work: GrowingTrees, batches: Iterator
) -> Iterator:
    for bins, residuals in _unpack_blocks(coding, batches):
        rows = BinnedRows(bins, coding.width)
        for key in work.keys() & residuals.keys():
            params, growing = work[key]
            if key in recent:
                rows.subtract(residuals[key], recent[key])
            yield key, _compute_model_stats(
                rows, residuals[key].T.copy(), growing, params.depth
            )


def _compute_model_stats(
    rows: BinnedRows, residuals: np.ndarray, growing: list, depth: int
) -> ArraySums:
    sums = []
    for trees in growing:
        nodes = rows.route(trees.cuts)
        if trees.depth == depth:
            sums += leaf_sums(nodes, 2**depth, residuals)
        else:
            sums += rows.split_sums(trees, nodes, residuals)
        for output, values, node_indices in zip(trees.outputs, trees.values, nodes):
            residuals[output] -= values.take(node_indices, mode="wrap")
    return sums


def _advance_trees(
    work: GrowingTrees, key: int, sums: ArraySums
) -> tuple[list[Trees], list[Saplings]]:
    """Return a model's finished and deepened trees, given sums in `_compute_model_stats` order."""
    params, growing = work[key]
    finished = []
    if growing[0].depth == params.depth:
        finished = [fit_leaves(growing[0].cuts, sums[:3], params.learning_rate)]
        growing, sums = growing[1:], sums[3:]
    return finished, [
        t.deepen(n, s, params) for t, n, s in zip(growing, sums[::2], sums[1::2])
    ]
