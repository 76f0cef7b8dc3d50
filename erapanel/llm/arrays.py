"""Vectorized steps on NumPy arrays that the text operators use inside their tasks."""

from collections.abc import Iterable, Iterator

import numpy as np

# The increment and the multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Map 64-bit integers one to one to well-mixed unsigned ones."""
    values = values.view(np.uint64) + GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS):
        values ^= values >> np.uint64(shift)
        values *= multiplier
    return values ^ (values >> np.uint64(31))


def combine_hashes(parts: Iterable[np.ndarray]) -> np.ndarray:
    """Hash equally long arrays of well-mixed values element by element. Their order matters."""
    total = np.uint64(0)
    for part in parts:
        total = (total + part) * GOLDEN_GAMMA
    return total


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where pieces of these lengths begin when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The integers of all ranges of the given starts and lengths, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """For each element of pieces laid end to end, the number of its piece."""
    return np.repeat(np.arange(len(lengths)), lengths)


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Mark the rows that differ from the row before in any column."""
    begins = np.zeros(len(columns[0]), bool)
    begins[:1] = True
    for column in columns:
        begins[1:] |= column[1:] != column[:-1]
    return begins


def argsort_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Give the stable order of 64-bit values read as unsigned, and where new values begin in it.

    Sorting is much faster than `argsort`, so places ride along in the low bits. The other bits are
    nearly always enough to order well-mixed values; if they prove not to be, a second sort follows.
    """
    hashes, low = hashes.view(np.uint64), np.uint64(2 ** len(hashes).bit_length() - 1)
    placed = np.sort(hashes & ~low | np.arange(len(hashes), dtype=np.uint64))
    order = (placed & low).view(np.int64)
    ordered = hashes[order]
    if (ordered[1:] < ordered[:-1]).any():
        order = order[np.argsort(ordered, kind="stable")]
        ordered = hashes[order]
    return order, mark_run_starts(ordered)


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every `width` neighbouring values, in a logarithmic number of passes."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def previous_smaller(
    values: np.ndarray, links: np.ndarray, floor: int = 1
) -> tuple[np.ndarray, np.ndarray]:
    """Find each value's nearest smaller one to the left, and the weakest link on the way there.

    `links[i]` joins element `i - 1` to `i`. A link below `floor` cannot be passed; the place is
    then -1 and the link 0. Each search jumps over all that its neighbour has searched already.
    """
    place = np.arange(len(values)) - 1
    weakest = links.copy()
    weakest[:1] = 0
    searching = np.flatnonzero(weakest >= floor)
    while len(searching := searching[values[place[searching]] >= values[searching]]):
        passed = place[searching]
        weakest[searching] = np.minimum(weakest[searching], weakest[passed])
        place[searching] = place[passed]
        searching = searching[weakest[searching] >= floor]
    found = weakest >= floor
    return np.where(found, place, -1), weakest * found


def next_smaller(
    values: np.ndarray, links: np.ndarray, floor: int = 1
) -> tuple[np.ndarray, np.ndarray]:
    """Like `previous_smaller`, but to the right."""
    place, weakest = previous_smaller(values[::-1], np.roll(links, -1)[::-1], floor)
    return np.where(place < 0, -1, len(values) - 1 - place)[::-1], weakest[::-1]


def rebatch_arrays(pieces: Iterable[np.ndarray], size: int) -> Iterator[np.ndarray]:
    """Join consecutive arrays along their last axis until each holds at least `size` values."""
    held, count = [], 0
    for piece in pieces:
        held.append(piece)
        count += piece.size
        if count >= size:
            joined = np.concatenate(held, axis=-1)
            held = []
            count = 0
            yield joined
    if count:
        yield np.concatenate(held, axis=-1)
