"""Bitmap-based traversal of complete binary trees, routing 64 rows per bitwise operation."""

from functools import cache

import numpy as np

# Trees are traversed in batches so that their node bitmaps fit in the CPU cache.
_WORD_BATCH_SIZE = 2**15


def pack_bitmaps(mask: np.ndarray) -> np.ndarray:
    """Pack a boolean mask into 64-bit words along its last axis, which has one entry per row."""
    packed = np.packbits(mask, axis=-1)
    words = np.zeros((*mask.shape[:-1], -(-mask.shape[-1] // 64)), np.uint64)
    words.view(np.uint8)[..., : packed.shape[-1]] = packed
    return words


def route(split_bitmaps: np.ndarray, cuts: np.ndarray, n_rows: int) -> np.ndarray:
    """Return each row's node on the deepest level of each tree, in the smallest dtype that fits.

    Each row of `cuts` is one tree in heap order. Each cut is an index into `split_bitmaps`, whose
    set bits mark the rows that go right.
    """
    n_trees, n_slots = cuts.shape
    nodes = np.zeros((n_trees, n_rows), np.min_scalar_type(n_slots))
    batch_size = max(
        1, _WORD_BATCH_SIZE // max(1, (n_slots + 1) * split_bitmaps.shape[1])
    )
    for start in range(0, n_trees, batch_size):
        batch_cuts = cuts[start : start + batch_size].T
        batch_nodes = nodes[start : start + batch_size]
        node_bitmaps = np.empty(
            (n_slots + 1, len(batch_nodes), split_bitmaps.shape[1]), np.uint64
        )
        node_bitmaps[0] = ~np.uint64(0)
        for level in range(n_slots.bit_length()):
            left = node_bitmaps[: 2**level]
            right = node_bitmaps[2**level : 2 ** (level + 1)]
            split_bitmaps.take(
                batch_cuts[_bitmap_slot_order(level)], axis=0, out=right, mode="wrap"
            )
            right &= left
            right_bits = np.bitwise_or.reduce(right).view(np.uint8)
            batch_nodes += batch_nodes
            batch_nodes += np.unpackbits(right_bits, axis=1, count=n_rows)
            if 2 * len(left) < n_slots:
                left ^= right
    return nodes


@cache
def _bitmap_slot_order(level: int) -> np.ndarray:
    """Return a level's heap indices in bitmap order: all left children, then all right children."""
    if level == 0:
        return np.zeros(1, np.intp)
    return np.concatenate(
        [2 * _bitmap_slot_order(level - 1) + offset for offset in (1, 2)]
    )
