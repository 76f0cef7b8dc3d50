"""Multinomial logistic regression on sparse binary features, for a bounded set of examples."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np


@dataclass(frozen=True)
class SparseRows:
    """A sparse binary matrix in coordinate (COO) format."""

    row: np.ndarray
    column: np.ndarray
    n_rows: int

    @classmethod
    def of(cls, columns_by_row: Sequence[Sequence[int]]) -> Self:
        lengths = [len(columns) for columns in columns_by_row]
        column = np.array(
            [column for columns in columns_by_row for column in columns], int
        )
        return cls(np.repeat(np.arange(len(lengths)), lengths), column, len(lengths))


def _sum_by(index: np.ndarray, values: np.ndarray, length: int) -> np.ndarray:
    return np.stack([np.bincount(index, row, length) for row in values])


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    shifted = logits - logits.max(axis=0)
    return shifted - np.log(np.exp(shifted).sum(axis=0))


@dataclass(frozen=True)
class SoftmaxModel:
    """A linear classifier with one row of `weights` and one `bias` per class."""

    weights: np.ndarray
    bias: np.ndarray

    def logits(self, features: SparseRows) -> np.ndarray:
        return (
            _sum_by(features.row, self.weights[:, features.column], features.n_rows)
            + self.bias[:, None]
        )

    def calibrated(self, features: SparseRows, labels: np.ndarray) -> Self:
        """Return a model with a temperature and class 0 offset that maximize held-out likelihood.

        Labels are smoothed as in Platt scaling, so a perfectly classified held-out set does not
        push the probabilities to 0 and 1.
        """
        logits = self.logits(features)
        n_classes = len(self.bias)
        smoothing = 1 / (np.bincount(labels, minlength=n_classes)[labels] + 2)
        targets = np.eye(n_classes)[:, labels] * (1 - smoothing) + smoothing / n_classes
        is_class_zero = np.arange(n_classes) == 0

        def log_likelihood(params: tuple[float, float]) -> float:
            scale, offset = params
            return (
                targets * _log_softmax(scale * logits + offset * is_class_zero[:, None])
            ).sum()

        grid = [
            (scale, offset)
            for scale in 2 ** np.linspace(-2, 2, 17)
            for offset in range(-3, 4)
        ]
        scale, offset = max(grid, key=log_likelihood)
        return type(self)(
            scale * self.weights, scale * self.bias + offset * is_class_zero
        )


def fit_softmax(
    features: SparseRows,
    labels: np.ndarray,
    shape: tuple[int, int],
    *,
    l2: float = 0.1,
    steps: int = 150,
    learning_rate: float = 0.7,
) -> SoftmaxModel:
    """Minimize L2-regularized cross-entropy with AdaGrad. `shape` is `(n_classes, n_features)`."""
    model = SoftmaxModel(np.zeros(shape), np.zeros(shape[0]))
    squared_grad_sums = [np.full(shape, 1e-8), np.full(shape[0], 1e-8)]
    one_hot_labels = np.eye(shape[0])[:, labels]
    for _ in range(steps):
        errors = np.exp(_log_softmax(model.logits(features))) - one_hot_labels
        weight_grad = (
            _sum_by(features.column, errors[:, features.row], shape[1])
            + l2 * model.weights
        )
        for param, grad, squared_grad_sum in zip(
            (model.weights, model.bias),
            (weight_grad, errors.sum(axis=1)),
            squared_grad_sums,
        ):
            squared_grad_sum += grad**2
            param -= learning_rate * grad / np.sqrt(squared_grad_sum)
    return model
