"""Sliding-window alignment of two token sequences, used to verify near-duplicate passages."""

from dataclasses import dataclass
from typing import Self

import numpy as np

from erapanel.llm.arrays import (
    mark_run_starts,
    argsort_hashes,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    mix64,
    sliding_min,
)

_WINDOW_BATCH_SIZE = 4096
_EPSILON = 1e-9


@dataclass(frozen=True)
class Alignment:
    """Token-level alignment of the sequence being checked (`own`) against a candidate `source`.

    For each token of `own`, `origin` is its first position in the source (-1 if absent) and `count`
    is its number of occurrences there.
    """

    own: np.ndarray
    source: np.ndarray
    origin: np.ndarray
    count: np.ndarray
    own_recurs: np.ndarray
    source_recurs: np.ndarray

    @classmethod
    def of(cls, own: np.ndarray, source: np.ndarray) -> Self:
        order, is_run_start = argsort_hashes(
            np.concatenate([own, source]).astype(np.uint64)
        )
        codes = np.empty(len(order), np.int32)
        run_starts = np.flatnonzero(is_run_start)
        codes[order] = np.cumsum(is_run_start, dtype=np.int32) - 1
        own, source = np.split(codes, [len(own)])
        own_counts = np.bincount(own, minlength=len(run_starts))
        source_counts = np.diff(run_starts, append=len(order)) - own_counts
        origins = (order.take(run_starts + own_counts, mode="clip") - len(own)).astype(
            np.int32
        )
        origins[source_counts == 0] = -1
        return cls(
            own,
            source,
            origins[own],
            source_counts[own],
            own_counts[own] > 1,
            source_counts[source] > 1,
        )

    def similarity(
        self, starts: np.ndarray, source_starts: np.ndarray, size: int
    ) -> np.ndarray:
        """Return the Jaccard similarity of `own` and `source` windows at the given start positions.

        If neither window has repeated tokens, both sets have `size` elements, and the intersection
        is the tokens whose origin lies in the source window. If every origin has the same offset
        as the window, that is simply all tokens found in the source. Only windows with repeated
        tokens need sorting.
        """
        has_repeats = _any_in_windows(self.own_recurs | (self.count > 1), starts, size)
        has_repeats |= _any_in_windows(self.source_recurs, source_starts, size)
        n_shared, is_aligned = self._shared_in_step(starts, source_starts, size)
        similarity = n_shared / (2 * size - n_shared)
        for batch in _batch_indices(~has_repeats & ~is_aligned):
            positions = _extract_windows(self.origin, starts[batch], size)
            positions -= source_starts[batch, None].astype(np.int32)
            n_shared = np.count_nonzero(positions.view(np.uint32) < size, axis=1)
            similarity[batch] = n_shared / (2 * size - n_shared)
        for batch in _batch_indices(has_repeats):
            similarity[batch] = _jaccard(
                _extract_windows(self.own, starts[batch], size),
                _extract_windows(self.source, source_starts[batch], size),
            )
        return similarity

    def closest_partners(
        self, starts: np.ndarray, size: int, n_shared: int
    ) -> np.ndarray:
        """Return the start of the shortest source span with `n_shared` tokens of each window."""
        positions = np.sort(_extract_windows(self.origin, starts, size), axis=1)
        span_starts = positions[:, : size - n_shared + 1]
        span_ends = positions[:, n_shared - 1 :]
        span_lengths = np.where(
            span_starts < 0, len(self.source), span_ends - span_starts
        )
        return span_starts[np.arange(len(starts)), span_lengths.argmin(axis=1)]

    def _shared_in_step(
        self, starts: np.ndarray, source_starts: np.ndarray, size: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Count shared tokens per window and check if all align exactly with the source window."""
        positions = np.flatnonzero(self.count)
        prefix_counts = lengths_to_offsets(self.count > 0)
        shifts = np.append(self.origin[positions] - positions, 0)
        run_ids = np.cumsum(mark_run_starts(shifts))
        first = prefix_counts[starts]
        end = prefix_counts[starts + size]
        return end - first, (run_ids[first] == run_ids[end - 1]) & (
            shifts[first] == source_starts - starts
        )


def mark_repeated_tokens(
    own: np.ndarray, source: np.ndarray, size: int, threshold: float
) -> np.ndarray:
    """Mark the tokens of each window that matches its aligned window in `source`.

    Both sequences must have at least `size` tokens. Each window is anchored on its token that is
    rarest in the source. Leading and trailing unshared tokens are left unmarked. Nothing is marked
    if all shared tokens together span less than one window.
    """
    own_lengths, source_lengths = np.array([[len(own)], [len(source)]])
    return mark_repeated_tokens_batch(
        own, own_lengths, source, source_lengths, size, threshold
    )


def mark_repeated_tokens_batch(
    own: np.ndarray,
    own_lengths: np.ndarray,
    source: np.ndarray,
    source_lengths: np.ndarray,
    size: int,
    threshold: float,
    realign: bool = False,
) -> np.ndarray:
    """Apply `mark_repeated_tokens` to many pairs, given as concatenated sequences and lengths.

    With `realign`, an unmatched window is retried at the shortest source span containing enough of
    its tokens, so that insertions in the source do not hide a match.
    """
    differs = own_lengths != source_lengths
    mismatches = (
        own[np.repeat(~differs, own_lengths)]
        != source[np.repeat(~differs, source_lengths)]
    )
    differs[~differs] = np.logical_or.reduceat(
        mismatches, lengths_to_offsets(own_lengths[~differs])[:-1]
    )
    mask = np.repeat(~differs, own_lengths)
    if differs.any():
        own = own[~mask]
        source = source[np.repeat(differs, source_lengths)]
        differing_pairs = own, own_lengths[differs], source, source_lengths[differs]
        mask[~mask] = _mark_aligned_matches(*differing_pairs, size, threshold, realign)
    return mask


def _mark_aligned_matches(
    own: np.ndarray,
    own_lengths: np.ndarray,
    source: np.ndarray,
    source_lengths: np.ndarray,
    size: int,
    threshold: float,
    realign: bool,
) -> np.ndarray:
    # Salt each pair so that tokens only match within the same pair.
    salts = mix64(np.arange(len(own_lengths)))
    sides = (own, own_lengths), (source, source_lengths)
    alignment = Alignment.of(
        *(side.astype(np.uint64) + np.repeat(salts, n) for side, n in sides)
    )
    is_shared = alignment.count > 0
    own_offsets = lengths_to_offsets(own_lengths)
    source_offsets = lengths_to_offsets(source_lengths)

    shared_positions = np.append(np.flatnonzero(is_shared), 0)
    shared_offsets = lengths_to_offsets(is_shared)[own_offsets]
    span_lengths = (
        shared_positions[shared_offsets[1:] - 1]
        - shared_positions[shared_offsets[:-1]]
        + 1
    )
    n_windows = np.where(
        (np.diff(shared_offsets) > 0) & (span_lengths >= size),
        own_lengths - size + 1,
        0,
    )
    starts, pair_ids = concat_ranges(own_offsets[:-1], n_windows), segment_ids(
        n_windows
    )

    frequency = np.where(is_shared, alignment.count, len(source) + 1)
    anchors = sliding_min((frequency << 32) + np.arange(len(own)), size)[starts] & (
        2**32 - 1
    )
    starts, pair_ids, anchors = (
        values[is_shared[anchors]] for values in (starts, pair_ids, anchors)
    )
    source_starts = starts + alignment.origin[anchors] - anchors
    min_starts = source_offsets[pair_ids]
    max_starts = source_offsets[pair_ids + 1] - size
    is_match = (
        alignment.similarity(
            starts, np.clip(source_starts, min_starts, max_starts), size
        )
        >= threshold
    )
    if realign:
        n_shared = int(_min_overlap(size, size, threshold))
        needs_retry = ~is_match & (_rolling_count(is_shared, size)[starts] >= n_shared)
        for batch in _batch_indices(needs_retry):
            source_starts[batch] = alignment.closest_partners(
                starts[batch], size, n_shared
            )
        source_starts = np.clip(source_starts, min_starts, max_starts)[needs_retry]
        is_match[needs_retry] = (
            alignment.similarity(starts[needs_retry], source_starts, size) >= threshold
        )
    return _mark_trimmed_windows(is_shared, starts[is_match], size)


def mark_candidate_tokens(
    own: np.ndarray, shared_positions: np.ndarray, size: int, threshold: float
) -> np.ndarray:
    """Mark all tokens `mark_repeated_tokens` could mark if only `shared_positions` are shared.

    This is an upper bound: at best, a source has all of a window's shared tokens and no others.
    """
    is_shared = np.zeros(len(own), bool)
    first_starts = _first_occurrence_starts(own, size)
    is_shared[shared_positions] = True
    similarity = _rolling_distinct_count(
        first_starts, size, is_shared
    ) / _rolling_distinct_count(first_starts, size)
    return _mark_trimmed_windows(
        is_shared, np.flatnonzero(similarity >= threshold), size
    )


def token_chain_bounds(
    tokens: np.ndarray, lengths: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last position of each token's chain.

    A chain links equal tokens that are less than `size` positions apart. `tokens` is a
    concatenation of sequences with the given `lengths`, and chains never cross sequence boundaries.
    """
    salts = np.repeat(mix64(np.arange(len(lengths))), lengths)
    order, is_chain_start = argsort_hashes(tokens.astype(np.uint64) + salts)
    is_chain_start[1:] |= np.diff(order) >= size
    chain_starts = np.flatnonzero(is_chain_start)
    chain_lengths = np.diff(chain_starts, append=len(order))
    first, last = np.empty((2, len(order)), np.int64)
    first[order] = np.repeat(order[chain_starts], chain_lengths)
    last[order] = np.repeat(order[chain_starts + chain_lengths - 1], chain_lengths)
    return first, last


def min_distinct_tokens(
    chain_starts: np.ndarray, lengths: np.ndarray, size: int
) -> np.ndarray:
    """Return the minimum distinct token count over all windows containing each token.

    `chain_starts` is the first array returned by `token_chain_bounds`.
    """
    sequence_ids = segment_ids(lengths)
    n_distinct = _rolling_distinct_count(
        _first_occurrence_starts(chain_starts, size), size
    )
    n_distinct[sequence_ids[: len(n_distinct)] != sequence_ids[size - 1 :]] = size
    return sliding_min(np.pad(n_distinct, size - 1, constant_values=size), size)


def mark_required_tokens(
    own: np.ndarray,
    frequency: np.ndarray,
    min_distinct: np.ndarray,
    passage_ids: np.ndarray,
    size: int,
    threshold: float,
) -> np.ndarray:
    """Mark rare tokens, at least one of which a source needs to match beyond the known passages.

    For each token, `frequency` is 0 if no source contains it, `min_distinct` is its lowest
    `min_distinct_tokens` in any source, and `passage_ids` is its passage (-1 if none). A matching
    window must share one of its rarest tokens (prefix filtering), and a window that extends a
    passage must share a token outside it. The set with the lower total frequency is marked.

    Windows are treated as sets, so repeated tokens count once. Otherwise a long run of one common
    word would appear sufficient for a match, making every text with such a run a candidate source.
    """
    is_shared = frequency > 0
    first_starts = _first_occurrence_starts(own, size)
    n_distinct = _rolling_distinct_count(first_starts, size)
    min_shared = np.full(len(n_distinct), size + 1.0)
    for n_source in np.unique(min_distinct[is_shared])[::-1]:
        required_overlap = _min_overlap(n_distinct, n_source, threshold)
        can_match = (
            _rolling_distinct_count(
                first_starts, size, is_shared & (min_distinct <= n_source)
            )
            >= required_overlap
        )
        min_shared[can_match] = required_overlap[can_match]

    can_match = min_shared <= size
    start_passage = passage_ids[: len(can_match)]
    end_passage = passage_ids[size - 1 :]
    mask = np.zeros(len(own), bool)
    for starts in _batch_indices(
        can_match & ((start_passage < 0) | (start_passage != end_passage))
    ):
        counts = _extract_windows(frequency, starts, size)
        window_passages = _extract_windows(passage_ids, starts, size)
        deduped_counts = counts * (
            _extract_windows(first_starts, starts, size) <= starts[:, None]
        )
        ranks = np.argsort(np.argsort(-deduped_counts, axis=1, kind="stable"), axis=1)
        rarest_counts = deduped_counts * (ranks >= min_shared[starts, None] - 1)
        outside_counts = counts * (
            (window_passages < 0) | (window_passages != window_passages[:, [size // 2]])
        )
        use_outside = outside_counts.sum(axis=1) <= rarest_counts.sum(axis=1)
        windows, offsets = np.nonzero(
            np.where(use_outside[:, None], outside_counts, rarest_counts)
        )
        mask[starts[windows] + offsets] = True

    is_candidate = _mark_trimmed_windows(is_shared, np.flatnonzero(can_match), size)
    full_window_starts = np.flatnonzero(_rolling_count(is_candidate, size) == size)
    return mask & _mark_trimmed_windows(is_candidate, full_window_starts, size)


def _min_overlap(
    n_own: np.ndarray | int, n_source: int, threshold: float
) -> np.ndarray:
    """Return the minimum overlap for two sets of at least these sizes to reach `threshold`."""
    union = np.maximum(n_own, (n_own + n_source) / (1 + threshold))
    return np.maximum(np.ceil(threshold * union - _EPSILON), 1)


def _first_occurrence_starts(tokens: np.ndarray, size: int) -> np.ndarray:
    """For each token, return the start of the earliest window where it is a first occurrence."""
    order, is_run_start = argsort_hashes(mix64(tokens.astype(np.uint64)))
    previous = np.empty(len(order), np.int64)
    previous[order] = np.where(is_run_start, -1, np.roll(order, 1))
    return np.maximum(previous, np.arange(len(order)) - size) + 1


def _rolling_distinct_count(
    first_starts: np.ndarray, size: int, mask: np.ndarray | None = None
) -> np.ndarray:
    """Count distinct tokens per window, given the output of `_first_occurrence_starts`.

    With `mask`, only selected tokens count. Equal tokens in a window must have the same mask value.
    """
    positions = np.arange(len(first_starts)) if mask is None else np.flatnonzero(mask)
    deltas = np.bincount(first_starts[positions], minlength=len(first_starts) + 1)
    deltas[positions + 1] -= 1
    return np.cumsum(deltas)[:-size]


def _rolling_count(mask: np.ndarray, size: int) -> np.ndarray:
    prefix_counts = lengths_to_offsets(mask)
    return prefix_counts[size:] - prefix_counts[:-size]


def _mark_trimmed_windows(
    is_shared: np.ndarray, starts: np.ndarray, size: int
) -> np.ndarray:
    """Mark the windows at `starts`, each from its first to its last shared token."""
    shared_positions = np.flatnonzero(is_shared)
    prefix_counts = lengths_to_offsets(is_shared)
    first = shared_positions[prefix_counts[starts]]
    last = shared_positions[prefix_counts[starts + size] - 1]
    n_starts, n_ends = (
        np.bincount(bounds, minlength=len(is_shared) + 1)
        for bounds in (first, last + 1)
    )
    return np.cumsum(n_starts - n_ends)[:-1] > 0


def _any_in_windows(mask: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    prefix_counts = lengths_to_offsets(mask)
    return prefix_counts[starts + size] > prefix_counts[starts]


def _batch_indices(mask: np.ndarray) -> list[np.ndarray]:
    indices = np.flatnonzero(mask)
    return [
        indices[i : i + _WINDOW_BATCH_SIZE]
        for i in range(0, len(indices), _WINDOW_BATCH_SIZE)
    ]


def _extract_windows(values: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """Copy the windows of `size` values at `starts` into a 2D array, one row per window."""
    shape = len(values) - size + 1, size
    return np.ndarray(shape, values.dtype, values, strides=2 * values.strides)[starts]


def _jaccard(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the row-wise Jaccard similarity, treating each row as a set."""

    def count_distinct(rows: np.ndarray) -> np.ndarray:
        sorted_rows = np.sort(rows, axis=1)
        return 1 + (sorted_rows[:, 1:] != sorted_rows[:, :-1]).sum(axis=1)

    similarity = np.ones(len(a))
    differs = (a != b).any(axis=1)
    a, b = a[differs], b[differs]
    union = count_distinct(np.hstack([a, b]))
    similarity[differs] = (count_distinct(a) + count_distinct(b) - union) / union
    return similarity
