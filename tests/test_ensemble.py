"""Tests that batch scoring matches row-by-row scoring."""

import numpy as np
import pytest

from erapanel.models.ensemble import LEAF, TreeEnsemble

N_FEATURES = 4


def random_model(depth: int, n_branches: int = 2) -> TreeEnsemble:
    """Build unbalanced trees that route missing values to a random branch, or the third if any."""
    rng, nodes = np.random.default_rng(depth), []

    def build_subtree(remaining_depth: int) -> int:
        node = len(nodes)
        nodes.append((LEAF, np.nan, [node] * 3))
        if remaining_depth and rng.random() < 0.8:
            children = [build_subtree(remaining_depth - 1) for _ in range(n_branches)]
            nodes[node] = (
                rng.integers(N_FEATURES),
                rng.integers(5),
                [*children, rng.choice(children)][:3],
            )
        return node

    roots = np.array([build_subtree(depth) for _ in range(6)])
    feature_names = tuple("abcd")
    values = rng.normal(size=(len(nodes), 1))
    return TreeEnsemble(
        feature_names, np.zeros(1), roots, *map(np.array, zip(*nodes)), values
    )


@pytest.fixture(scope="module")
def rows() -> np.ndarray:
    values = [0, 1, 2.5, 3, 4, np.nan, np.inf, -np.inf]
    return np.random.default_rng(0).choice(values, (700, N_FEATURES))


@pytest.mark.parametrize("depth, n_ways", [(0, 2), (2, 2), (8, 2), (10, 2), (3, 3)])
def test_batch_predictions_match_single_row_predictions(rows, depth, n_ways):
    full_model = random_model(depth, n_ways)
    for model in (full_model, full_model.without("b")):
        expected = [model.predict(row[None])[0] for row in rows]
        np.testing.assert_array_equal(model.predict(rows), expected)


def test_large_batch_skips_per_row_traversal_of_shallow_trees(rows, monkeypatch):
    monkeypatch.setattr(
        TreeEnsemble, "steps", lambda *_: pytest.fail("The rows were walked.")
    )
    assert np.isfinite(random_model(7).predict(rows)).all()
