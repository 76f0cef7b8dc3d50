"""The array steps that run inside tasks, against their definitions."""

import os

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from erapanel.llm import arrays, tiles
from erapanel.llm.chunks import Chunk, Tokens
from erapanel.llm.compact_windows import compact_windows, intersect
from erapanel.llm.suffixes import longest_previous_factors
from tests.llm import plain

hypothesis_settings = settings(deadline=None, derandomize=True, database=None)
small_int_lists = st.lists(st.integers(0, 5), max_size=40)


@hypothesis_settings
@given(st.lists(st.text("aAbé\x00 \n\x0b\x1c ", max_size=40), min_size=1, max_size=6))
def test_hashes_are_equal_exactly_where_shingles_are(texts):
    chunk = Chunk.of(pa.record_batch({"text": ["sliced away", *texts]})[1:])
    shingles = chunk.words().shingles(2)
    spelled = [
        tuple(plain.lowercase_words(chunk.data[start:end].tobytes().decode()))
        for start, end in zip(shingles.starts, shingles.ends)
    ]
    offsets = arrays.lengths_to_offsets(shingles.counts)
    for text, start, end in zip(texts, offsets, offsets[1:]):
        assert set(spelled[start:end]) == plain.shingles(text, 2)
    assert (
        len(set(zip(spelled, shingles.hashes)))
        == len(set(spelled))
        == len(set(shingles.hashes))
    )


def test_long_words_are_hashed_whole():
    texts = [
        "x" * 1000,
        "x" * 999 + "y",
        "x" * 1001,
        "X" * 1000,
        "a" * 8 + "b" * 8,
        "b" * 8 + "a" * 8,
    ]
    hashes = Chunk.of(pa.record_batch({"text": texts})).words().hashes
    assert len(set(hashes)) == 5 and hashes[0] == hashes[3]


@hypothesis_settings
@given(small_int_lists, st.integers(1, 12))
def test_sliding_minima(values, width):
    expected = [min(values[i : i + width]) for i in range(len(values) - width + 1)]
    assert arrays.sliding_min(np.array(values), width).tolist() == expected


@hypothesis_settings
@given(
    st.lists(
        st.tuples(st.binary(min_size=4, max_size=4), st.integers(0, 4)), max_size=30
    )
)
def test_longest_previous_factors(suffixes):
    rows = [
        (bytes(byte % 2 * 200 for byte in window), rank) for window, rank in suffixes
    ]
    expected = [
        max(
            (len(os.path.commonprefix([a, b])) for b, other in rows if other < rank),
            default=0,
        )
        for a, rank in rows
    ]
    windows = np.frombuffer(b"".join(window for window, _ in rows), np.uint8).reshape(
        -1, 4
    )
    ranks = np.array([rank for _, rank in rows])
    assert longest_previous_factors(windows, ranks).tolist() == expected
    floored = [length * (length >= 3) for length in expected]
    assert longest_previous_factors(windows, ranks, floor=3).tolist() == floored


@hypothesis_settings
@given(st.lists(st.integers(0, 30), min_size=1, max_size=4), st.integers(1, 8))
def test_every_subsequence_of_a_group_has_its_signature(counts, least):
    hashes = arrays.mix64(np.arange(sum(counts)))

    def groups(values: np.ndarray, counts: list[int], least: int):
        tokens = Tokens(values, None, None, np.array(counts))
        return intersect(list(compact_windows(tokens, 2, least)))

    def signature(start: int, end: int):
        return groups(hashes[start:end], [end - start], end - start).signature.item()

    found = groups(hashes, counts, least)
    offsets = arrays.lengths_to_offsets(counts)
    for start in arrays.concat_ranges(
        offsets[:-1], np.maximum(np.array(counts) - least + 1, 0)
    ):
        group = np.searchsorted(found.first, start, "right") - 1
        assert signature(start, start + least) == found.signature[group]
    for value, left, right in zip(found.signature, found.left, found.right):
        assert signature(left, right) == value
        assert left in offsets or signature(left - 1, right) != value
        assert right in offsets or signature(left, right + 1) != value


def test_a_tile_is_the_weighted_product_of_its_sides():
    chance = np.random.default_rng(0)
    density = np.repeat([0.01, 0.5], 1500)
    weights = chance.integers(1, 9, 3000)
    left, right = (chance.random((n_rows, 3000)) < density for n_rows in (70, 50))

    def incidence(matrix: np.ndarray) -> tiles.IncidenceMatrix:
        rows, columns = np.nonzero(matrix)
        return tiles.IncidenceMatrix(len(matrix), rows, columns, weights[columns])

    assert (
        tiles.weighted_overlaps(incidence(left), incidence(right))
        == (left * weights) @ right.T
    ).all()


def test_a_shuffled_path_is_one_component():
    path = np.random.default_rng(0).permutation(500) + 1
    assert tiles.label_components(502, path[1:], path[:-1]).tolist() == [
        0,
        *[1] * 500,
        501,
    ]
