"""Test the Jaccard similarity join and connected components against an all-pairs comparison."""

import random
from fractions import Fraction

import pytest

from erapanel.llm import jaccard
from erapanel.llm.components import connected_components
from erapanel.runtime.limits import create_local_df
from tests.llm import plain
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_corpus_df,
    replace_random_words,
    random_text,
    texts_by_id,
    words,
)
from tests.support import assert_same_rows


def _rows() -> list:
    base = random_text(150, 1)
    header = random_text(20, 2)
    word_pool = words(400, 3)
    long_text = random_text(60_000, 4)
    texts = [
        *(replace_random_words(base, n % 5, n) for n in range(70)),
        *(f"{header}\n{random_text(n, 100 + n)}" for n in range(40)),
        *(" ".join(word_pool[start : start + 100]) for start in range(0, 300, 10)),
        *(random_text(length, 5) for length in (34, 44, 33)),
        *[base.replace(" ", "\t\n")] * 30,
        long_text,
        replace_random_words(long_text, 500, 6),
    ]
    random.Random(0).shuffle(texts)
    return [*EDGE_CASE_ROWS, *enumerate(texts)]


ROWS = _rows()


def test_components_and_link_counts_match_brute_force(spark):
    assert_same_rows(
        jaccard.jaccard_join(create_corpus_df(spark, ROWS)),
        plain.jaccard_join(texts_by_id(ROWS)),
    )


def test_finds_all_links_with_many_tiles_and_shuffle_joins(unbroadcast, monkeypatch):
    monkeypatch.setattr(jaccard, "BAND_ROWS", 8)
    result_df = jaccard.jaccard_join(
        create_corpus_df(unbroadcast, ROWS), width=3, threshold=0.6
    )
    assert_same_rows(
        result_df, plain.jaccard_join(texts_by_id(ROWS), 3, Fraction(3, 5))
    )


def test_components_are_unchanged_without_link_counts(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "BAND_ROWS", 2)
    result_df = jaccard.jaccard_join(create_corpus_df(spark, ROWS), count_links=False)
    assert_same_rows(
        result_df, [row[:-1] for row in plain.jaccard_join(texts_by_id(ROWS))]
    )


def test_connected_components_maps_path_and_hub_nodes_to_min_id(spark):
    path = random.Random(0).sample(range(1, 13), 12)
    edges = [*zip(path, path[1:]), *((999, leaf) for leaf in range(100, 200)), (50, 50)]
    expected = [
        *((n, 1) for n in range(2, 13)),
        *((n, 100) for n in [*range(101, 200), 999]),
    ]
    assert_same_rows(
        connected_components(create_local_df(spark, edges, "a long, b long")), expected
    )


def test_rejects_zero_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        jaccard.jaccard_join(create_corpus_df(spark, []), threshold=0)
