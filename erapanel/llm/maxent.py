"""Batch-level NumPy routines for a hashed maximum-entropy language model.

The model is a hierarchical softmax. Tokens are the leaves of a Huffman tree of classes, and a
token's probability is the product of the decision probabilities along its path. Each decision is a
softmax that reweights the unigram prior using the context's hashed features (based on Mikolov et
al., "Strategies for Training Large Scale Neural Network Language Models", 2011). A leaf may also be
a branch: a group of rare tokens with its own subtree.
"""

import functools
import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pandas as pd

from erapanel.llm.arrays import (
    GOLDEN_GAMMA,
    combine_hashes,
    lengths_to_offsets,
    concat_ranges,
    mix64,
)
from erapanel.llm.chunks import Chunk

START, END = mix64(np.array([-1, -2]))

# Context lags for each feature: a bigram, a trigram, and skip-grams that skip one and two words.
FEATURES = ((1,), (1, 2), (2,), (3,))

_CONTEXT_LENGTH = max(map(max, FEATURES))
_DECISION_BATCH_SIZE = 1000
_CACHE_LINE_BYTES = 128
# Up to this absolute weight, the product of a prior and all feature factors fits in float32.
_MAX_SINGLE_WEIGHT = 60 / len(FEATURES)


class Batch:
    """A tokenized chunk: `tokens`, with `END` after each document, and per-document `counts`."""

    def __init__(self, chunk: Chunk):
        words = chunk.words()
        self.counts = words.counts + 1
        offsets = lengths_to_offsets(self.counts + _CONTEXT_LENGTH)
        self._stream = np.full(offsets[-1], START)
        self._stream[concat_ranges(offsets[:-1] + _CONTEXT_LENGTH, words.counts)] = (
            words.hashes
        )
        self._stream[offsets[1:] - 1] = END
        self._places = concat_ranges(offsets[:-1] + _CONTEXT_LENGTH, self.counts)
        self.tokens = self._stream[self._places].view(np.int64)

    def features(self, selection: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Return context hashes, with a row per `FEATURES` entry and a column per selected token."""
        positions = self._places[selection]
        lagged = {
            lag: self._stream[positions - lag] for lag in range(1, _CONTEXT_LENGTH + 1)
        }
        contexts = np.stack(
            [combine_hashes(lagged[lag] for lag in lags) for lags in FEATURES]
        )
        return contexts ^ mix64(np.arange(len(FEATURES)))[:, None]

    def by_document(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, lengths_to_offsets(self.counts)[:-1])


@dataclass(frozen=True)
class Occurrences:
    """Token occurrences extracted from documents, each with its column of `Batch.features`."""

    tokens: np.ndarray
    contexts: np.ndarray

    def features(self) -> np.ndarray:
        return self.contexts

    def __getitem__(self, places: np.ndarray | slice) -> Self:
        return type(self)(self.tokens[places], self.contexts[:, places])


@dataclass(frozen=True)
class ClassTree:
    """A Huffman tree stored as the parent class and slot of each node (-1 for the root).

    `parents` and `slots` list the leaves first, then the classes. `log_priors` has one row per
    class, holding the log of each slot's fraction of the class count.
    """

    parents: np.ndarray
    slots: np.ndarray
    log_priors: np.ndarray

    @classmethod
    def of(cls, counts: np.ndarray, width: int) -> Self:
        """Build the tree by repeatedly merging the `width` nodes with the lowest counts.

        The first class is padded with zero-count leaves.
        """
        n_classes = max(-(-(len(counts) - 1) // (width - 1)), 1)
        n_leaves = n_classes * (width - 1) + 1
        node_counts = np.zeros(n_leaves + n_classes)
        node_counts[: len(counts)] = counts
        children = np.empty((n_classes, width), int)
        queue = np.arange(n_leaves)
        n_built = 0
        while n_built < n_classes:
            queue = queue[np.argsort(node_counts[queue], kind="stable")]
            n_new = (
                np.searchsorted(
                    node_counts[queue], node_counts[queue[:width]].sum(), "right"
                )
                // width
            )
            new_classes = np.arange(n_built, n_built + n_new)
            children[new_classes] = queue[: n_new * width].reshape(n_new, width)
            node_counts[n_leaves + new_classes] = node_counts[
                children[new_classes]
            ].sum(axis=1)
            queue = np.append(queue[n_new * width :], n_leaves + new_classes)
            n_built = n_built + n_new

        parents, slots = np.full((2, len(node_counts)), -1, np.int32)
        parents[children], slots[children] = np.indices(children.shape)
        with np.errstate(divide="ignore"):
            log_priors = np.log(
                node_counts[children] / np.maximum(node_counts[n_leaves:, None], 1)
            )
        return cls(parents, slots, log_priors.astype(np.float32))

    def paths(self, leaves: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return each path decision's index in `leaves`, class and slot. Leaf -1 is skipped."""
        indices = np.flatnonzero(leaves >= 0)
        nodes = leaves[indices]
        levels = [np.empty((3, 0), np.int64)]
        while len(nodes):
            classes = self.parents.take(nodes)
            levels.append((indices, classes, self.slots.take(nodes)))
            non_root = np.flatnonzero(classes < len(self.log_priors) - 1)
            indices = indices.take(non_root)
            nodes = classes.take(non_root) + np.int64(
                len(self.parents) - len(self.log_priors)
            )
        return tuple(map(np.concatenate, zip(*levels)))


@dataclass(frozen=True)
class _PathDecisions:
    """Softmax decisions on the paths of a batch's `tokens`, as class (`given`) and slot (`chosen`)."""

    tokens: np.ndarray
    buckets: np.ndarray
    given: np.ndarray
    chosen: np.ndarray


@dataclass(frozen=True)
class FactoredSoftmax:
    """A hierarchical softmax over `tokens` and branches, with `weights` by feature bucket and slot.

    `counts` holds the smoothed counts of the tokens, followed by those of any branches. All other
    tokens map to branch `token % n_branches`. Derived values are cached, so the weights must not
    change after first use.
    """

    tokens: np.ndarray
    counts: np.ndarray
    weights: np.ndarray

    @functools.cached_property
    def index(self) -> pd.Index:
        return pd.Index(self.tokens)

    @functools.cached_property
    def _tree(self) -> ClassTree:
        return ClassTree.of(self.counts, self.weights.shape[1])

    @functools.cached_property
    def _factors(self) -> tuple[np.ndarray, np.ndarray]:
        """Exponentiated log priors and weights, precomputed to avoid an `exp` per decision."""
        fits_float32 = (
            max(self.weights.max(), -self.weights.min()) <= _MAX_SINGLE_WEIGHT
        )
        dtype = np.float32 if fits_float32 else np.float64
        # Arrays derived from unpickled weights would miss the `np.add.at` fast path.
        log_factors = self._tree.log_priors, self.weights
        return tuple(
            np.exp(logs, _aligned_zeros(logs.shape, dtype), dtype=dtype)
            for logs in log_factors
        )

    @property
    def n_branches(self) -> int:
        return len(self.counts) - len(self.tokens)

    def _leaves(self, tokens: np.ndarray) -> np.ndarray:
        leaves = self.index.get_indexer(tokens)
        if self.n_branches:
            unmatched = np.flatnonzero(leaves < 0)
            branches = len(self.tokens) + tokens[unmatched] % self.n_branches
            leaves[unmatched] = np.where(self.counts[branches] > 0, branches, -1)
        return leaves

    def _choices(self, batch: Batch | Occurrences) -> _PathDecisions:
        token_indices, classes, slots = self._tree.paths(self._leaves(batch.tokens))
        buckets = np.empty((len(FEATURES), len(token_indices)), np.int64)
        for contexts, hashes in zip(batch.features(), buckets.view(np.uint64)):
            contexts.take(token_indices, out=hashes, mode="clip")
            hashes += classes.view(np.uint64)
            hashes *= GOLDEN_GAMMA
            hashes >>= np.uint64(33)
            hashes *= np.uint64(len(self.weights))
            hashes >>= np.uint64(31)
        return _PathDecisions(token_indices, buckets, classes, slots)

    def _odds(
        self, decisions: _PathDecisions
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield slices of `decisions` with their unnormalized slot probabilities and row sums."""
        priors, factors = self._factors
        ones = np.ones(factors.shape[1], factors.dtype)
        for start in range(0, len(decisions.tokens), _DECISION_BATCH_SIZE):
            span = slice(start, start + _DECISION_BATCH_SIZE)
            odds = priors.take(decisions.given[span], axis=0)
            for buckets in decisions.buckets[:, span]:
                odds *= factors.take(buckets, axis=0, mode="clip")
            yield span, odds, odds @ ones

    def log10_gains(self, batch: Batch | Occurrences) -> np.ndarray:
        """Return the log10 ratio of model probability to unigram prior for each token's leaf."""
        decisions = self._choices(batch)
        width = self.weights.shape[1]
        likelihood = np.empty(len(decisions.tokens))
        for span, odds, totals in self._odds(decisions):
            flat_indices = np.arange(0, odds.size, width) + decisions.chosen[span]
            likelihood[span] = odds.take(flat_indices) / totals
        gains = np.log(likelihood, out=likelihood)
        gains -= self._tree.log_priors.take(decisions.given * width + decisions.chosen)
        return np.bincount(decisions.tokens, gains, len(batch.tokens)) / np.log(10)

    def empty_tallies(self) -> tuple[np.ndarray, np.ndarray]:
        """Return zero-initialized `observed` and `expected` count arrays for `tally`."""
        shape = self.weights.shape
        return np.zeros(shape, np.int32), _aligned_zeros(shape, np.float32)

    def tally(
        self, batch: Batch | Occurrences, observed: np.ndarray, expected: np.ndarray
    ) -> None:
        """Accumulate observed and expected counts by feature bucket and slot, in place.

        `observed - expected` is the gradient of the log-likelihood.
        """
        decisions = self._choices(batch)
        accumulator = _RowAccumulator(expected)
        for buckets in decisions.buckets:
            flat_indices = buckets * observed.shape[1] + decisions.chosen
            np.add.at(observed.ravel(), flat_indices, observed.dtype.type(1))
        for span, odds, totals in self._odds(decisions):
            odds /= totals[:, None]
            for buckets in decisions.buckets[:, span]:
                accumulator.add(buckets, odds.astype(expected.dtype, copy=False))


class _RowAccumulator:
    """Row-wise scatter-add that writes whole rows, using `np.add.at` only for duplicate indices."""

    def __init__(self, table: np.ndarray):
        self._table = table
        self._rows = table.view(np.dtype((np.void, table.strides[0])))
        # Complex addition is component-wise, so a complex view adds two elements per operation.
        dtype = table.dtype if table.shape[1] % 2 else np.result_type(table, 1j)
        self._cells = table.view(dtype)
        self._columns = np.tile(np.arange(self._cells.shape[1]), _DECISION_BATCH_SIZE)
        self._numbers = np.arange(_DECISION_BATCH_SIZE, dtype=np.int16)
        self._last_at = np.empty(len(table), np.int16)

    def add(self, places: np.ndarray, rows: np.ndarray) -> None:
        """Add at most `_DECISION_BATCH_SIZE` rows to the table at the row indices in `places`."""
        sums = self._table.take(places, axis=0, mode="clip")
        row_numbers = self._numbers[: len(rows)]
        sums += rows
        self._rows.put(places, sums.view(self._rows.dtype))
        # For duplicate indices, `put` keeps only the last row, so the rest still need to be added.
        self._last_at.put(places, row_numbers)
        (duplicates,) = (self._last_at.take(places) != row_numbers).nonzero()
        width = self._cells.shape[1]
        flat_indices = (places.take(duplicates) * width).repeat(width)
        flat_indices += self._columns[: len(flat_indices)]
        values = rows.take(duplicates, axis=0).view(self._cells.dtype)
        np.add.at(self._cells.ravel(), flat_indices, values.ravel())


def _aligned_zeros(shape: tuple[int, ...], dtype: type) -> np.ndarray:
    """Return a cache-line-aligned zero array, so each row spans as few cache lines as possible."""
    n_bytes = math.prod(shape) * np.dtype(dtype).itemsize
    buffer = np.zeros(n_bytes + _CACHE_LINE_BYTES, np.uint8)
    return np.ndarray(shape, dtype, buffer, -buffer.ctypes.data % _CACHE_LINE_BYTES)
