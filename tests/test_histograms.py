"""Tests that the NumPy kernels in training tasks match row-by-row versions across input shapes."""

import tracemalloc

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from erapanel.models.histograms import BinnedRows
from erapanel.models.splits import Saplings

N_FEATURES, N_TREES = 5, 2


@given(
    n_rows=st.integers(1, 1500),
    width=st.sampled_from([1, 2, 8, 257]),
    depth=st.integers(0, 9),
    n_columns=st.integers(1, N_FEATURES),
)
@settings(deadline=None, max_examples=60, database=None, derandomize=True)
def test_routing_and_histograms_match_row_by_row_reference(
    n_rows, width, depth, n_columns
):
    rng = np.random.default_rng(n_rows)
    bins = rng.integers(width, size=(N_FEATURES, n_rows)).astype(
        np.min_scalar_type(width)
    )
    residuals = rng.normal(size=(N_TREES, n_rows))
    trees = Saplings(
        outputs=np.arange(N_TREES),
        columns=np.array(
            [rng.permutation(N_FEATURES)[:n_columns] for _ in range(N_TREES)]
        ),
        cuts=rng.integers(N_FEATURES * width, size=(N_TREES, 2**depth - 1)),
        values=np.zeros((N_TREES, 2**depth)),
    )
    expected_counts, expected_sums = np.zeros((2, N_TREES, 2**depth, n_columns, width))
    for tree, row in np.ndindex(N_TREES, n_rows):
        node = 0
        for _ in range(depth):
            feature, split_bin = divmod(trees.cuts[tree, node], width)
            node = 2 * node + 1 + int(bins[feature, row] >= split_bin)
        indices = (
            tree,
            node - (2**depth - 1),
            range(n_columns),
            bins[trees.columns[tree], row],
        )
        expected_counts[indices] += 1
        expected_sums[indices] += residuals[tree, row]

    rows = BinnedRows(bins, width)
    actual_counts, actual_sums = rows.split_sums(
        trees, rows.route(trees.cuts), residuals
    )
    assert np.array_equal(actual_counts, expected_counts)
    assert np.allclose(actual_sums, expected_sums, rtol=0, atol=1e-10)


def test_routing_deep_trees_uses_under_three_bytes_per_row_and_tree():
    rng = np.random.default_rng(0)
    n_rows = 40_000
    n_trees = 40
    rows = BinnedRows(rng.integers(6, size=(N_FEATURES, n_rows), dtype=np.uint8), 6)
    cuts = rng.integers(N_FEATURES * 6, size=(n_trees, 2**7 - 1))
    tracemalloc.start()
    try:
        rows.route(cuts)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 3 * n_rows * n_trees


@pytest.mark.parametrize(
    "width, n_columns", [(2, 12), (4, 8), (6, 7), (6, 10), (6, 12), (16, 5)]
)
def test_columns_aggregated_in_one_pass_have_separate_histograms(width, n_columns):
    rng = np.random.default_rng(0)
    bins = rng.integers(width, size=(12, 40_000), dtype=np.uint8)
    residuals = rng.random(40_000)
    columns = rng.permutation(12)[:n_columns]
    cuts = np.array([[1]])
    trees = Saplings([0], columns[None], cuts, np.zeros((1, 2)))
    rows = BinnedRows(bins, width)
    counts, sums = rows.split_sums(trees, rows.route(cuts), residuals[None])
    for position, column in enumerate(columns):
        indices = (bins[0] >= 1) * width + bins[column]
        assert np.array_equal(
            counts[0, :, position].ravel(), np.bincount(indices, None, 2 * width)
        )
        assert np.allclose(
            sums[0, :, position].ravel(), np.bincount(indices, residuals, 2 * width)
        )
