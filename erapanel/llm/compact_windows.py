"""MinHash signatures of all long subsequences of a text, compactly grouped by shared signature.

For a given hash function, the Cartesian tree of a token sequence has the minimum token as its root
and the trees of the tokens on either side as subtrees. A node and its subtree's span form a compact
window: every subsequence within the span that contains the node has that token as its MinHash.
Only about 2n / t of a text's n nodes span t or more tokens (Peng, Wang and Deng,
"Near-Duplicate Sequence Search at Scale for Large Language Model Memorization Evaluation", 2023).
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from erapanel.llm import arrays
from erapanel.llm.chunks import Tokens

_POSITION_MASK = np.uint64(2**31 - 1)


@dataclass(frozen=True)
class CompactWindows:
    """Groups of subsequences that share a `signature`, in text order. Bounds are token positions.

    A group's subsequences lie within [`left`, `right`). Its minimum-length subsequences start at
    positions from `first` up to, but not including, the next group's `first`.
    """

    signature: np.ndarray
    first: np.ndarray
    left: np.ndarray
    right: np.ndarray


def compact_windows(
    tokens: Tokens, n_hashes: int, min_tokens: int
) -> Iterator[CompactWindows]:
    """For each hash function, return the compact windows that span at least `min_tokens` tokens.

    Their Cartesian tree nodes are exactly the sliding-window minima for that length. A node's span
    ends at the nearest smaller token on each side, which is an ancestor and so also such a minimum.
    Adjacent nodes with the same token, which are very common in repetitive text, are merged.
    """
    offsets = arrays.lengths_to_offsets(tokens.counts)
    n_starts = np.maximum(tokens.counts - min_tokens + 1, 0)
    starts = arrays.concat_ranges(offsets[:-1], n_starts)
    start_rows = arrays.segment_ids(n_starts)
    is_doc_start = arrays.mark_run_starts(start_rows)
    positions = np.arange(len(tokens.hashes), dtype=np.uint64)

    def find_nodes(multiplier: np.uint64) -> tuple[np.ndarray, ...]:
        packed = (tokens.hashes * multiplier & ~_POSITION_MASK) | positions
        minima = arrays.sliding_min(packed, min_tokens).take(starts)
        run_firsts = np.flatnonzero(
            is_doc_start | arrays.mark_run_starts(minima & ~_POSITION_MASK)
        )
        run_lasts = np.append(run_firsts, len(starts))[1:] - 1
        first_pos, last_pos = (
            (minima[idx] & _POSITION_MASK).view(np.int64)
            for idx in (run_firsts, run_lasts)
        )
        return minima[run_firsts] & ~_POSITION_MASK, run_firsts, first_pos, last_pos

    # Nearest-smaller searches stop at document boundaries, so all hash functions can be batched.
    nodes_by_hash = list(
        map(find_nodes, arrays.mix64(np.arange(n_hashes)) | np.uint64(1))
    )
    nodes, run_firsts, first_pos, last_pos = map(np.concatenate, zip(*nodes_by_hash))
    prev_idx, _ = arrays.previous_smaller(nodes, ~is_doc_start[run_firsts])
    next_idx, _ = arrays.next_smaller(nodes, ~is_doc_start[run_firsts])
    rows = start_rows[run_firsts]
    fields = (
        tokens.hashes[first_pos],
        starts[run_firsts],
        np.where(prev_idx < 0, offsets[rows], last_pos[prev_idx] + 1),
        np.where(next_idx < 0, offsets[rows + 1], first_pos[next_idx]),
    )
    split_points = np.cumsum([len(hash_nodes) for hash_nodes, *_ in nodes_by_hash])[:-1]
    return map(CompactWindows, *(np.split(field, split_points) for field in fields))


def intersect(band: Sequence[CompactWindows]) -> CompactWindows:
    """Interval-join the windows of an LSH band into groups that agree on every hash function."""
    first = np.sort(np.concatenate([windows.first for windows in band]))
    first = first[arrays.mark_run_starts(first)]
    matches = [
        (windows, np.searchsorted(windows.first, first, "right") - 1)
        for windows in band
    ]
    return CompactWindows(
        arrays.combine_hashes(
            arrays.mix64(windows.signature[idx]) for windows, idx in matches
        ),
        first,
        np.max([windows.left[idx] for windows, idx in matches], axis=0),
        np.min([windows.right[idx] for windows, idx in matches], axis=0),
    )
