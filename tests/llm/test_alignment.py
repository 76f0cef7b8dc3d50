"""Test window alignment against reference definitions based on Python sets."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from erapanel.llm.alignment import (
    Alignment,
    token_chain_bounds,
    min_distinct_tokens,
    mark_required_tokens,
    mark_candidate_tokens,
    mark_repeated_tokens_batch,
    mark_repeated_tokens,
)

SIZE = 4

hypothesis_settings = settings(
    deadline=None, derandomize=True, database=None, max_examples=300
)
sequences = st.one_of(
    st.lists(st.integers(0, 12), min_size=SIZE, max_size=30),
    st.lists(st.integers(0, 20), min_size=SIZE, unique=True),
)


def jaccard(a: list[int], b: list[int]) -> float:
    return len({*a} & {*b}) / len({*a, *b})


@hypothesis_settings
@given(sequences, sequences)
def test_window_similarity_matches_set_jaccard(doc, source):
    starts, source_starts = np.indices(
        [len(doc) - SIZE + 1, len(source) - SIZE + 1]
    ).reshape(2, -1)
    actual = Alignment.of(np.array(doc), np.array(source)).similarity(
        starts, source_starts, SIZE
    )
    expected = [
        jaccard(doc[a : a + SIZE], source[b : b + SIZE])
        for a, b in zip(starts, source_starts)
    ]
    assert actual.tolist() == expected


@hypothesis_settings
@given(sequences, sequences, st.sampled_from([0.3, 0.6, 1.0]))
def test_marks_similar_windows_from_first_to_last_shared_token(doc, source, threshold):
    expected = set()
    for start in range(len(doc) - SIZE + 1):
        if shared := [pos for pos in range(start, start + SIZE) if doc[pos] in source]:
            pivot = min(shared, key=lambda pos: source.count(doc[pos]))
            source_start = min(
                max(start + source.index(doc[pivot]) - pivot, 0), len(source) - SIZE
            )
            windows = (
                doc[start : start + SIZE],
                source[source_start : source_start + SIZE],
            )
            if doc == source or jaccard(*windows) >= threshold:
                expected.update(range(shared[0], shared[-1] + 1))
    all_shared = [pos for pos, token in enumerate(doc) if token in source]
    spans_full_window = bool(all_shared) and all_shared[-1] - all_shared[0] + 1 >= SIZE
    marked = mark_repeated_tokens(np.array(doc), np.array(source), SIZE, threshold)
    assert set(np.flatnonzero(marked)) == (expected if spans_full_window else set())


@hypothesis_settings
@given(st.lists(st.tuples(sequences, sequences), min_size=1, max_size=5))
def test_batch_alignment_matches_per_pair_alignment(pairs):
    pairs = [
        (np.array(a), np.array(b)) for a, b in [*pairs, (pairs[0][0], pairs[0][0])]
    ]
    docs, sources = (
        (np.concatenate(side), np.array([*map(len, side)])) for side in zip(*pairs)
    )
    expected = np.concatenate([mark_repeated_tokens(a, b, SIZE, 0.3) for a, b in pairs])
    assert np.array_equal(
        mark_repeated_tokens_batch(*docs, *sources, SIZE, 0.3), expected
    )


@hypothesis_settings
@given(
    sequences,
    st.lists(sequences, min_size=1, max_size=5),
    st.tuples(st.integers(0, 15), st.integers(0, 30)),
    st.sampled_from([0.3, 0.6, 1.0]),
)
def test_source_that_extends_passage_contains_required_token(
    doc, other_docs, passage_bounds, threshold
):
    sources = [
        *other_docs,
        doc[:SIZE] + other_docs[0],
        other_docs[-1] + doc[-SIZE - 1 :],
    ]
    tokens = np.concatenate(sources)
    counts = np.array([*map(len, sources)])
    distinct_counts = min_distinct_tokens(
        token_chain_bounds(tokens, counts, SIZE)[0], counts, SIZE
    )
    frequency = np.array([np.count_nonzero(tokens == token) for token in doc])
    min_distinct = np.array(
        [distinct_counts[tokens == token].min(initial=SIZE) for token in doc]
    )
    doc, passage = np.array(doc), np.full(len(doc), -1)
    passage[slice(*passage_bounds)] = 0
    required = mark_required_tokens(
        doc, frequency, min_distinct, passage, SIZE, threshold
    )
    for source in sources:
        marked = mark_repeated_tokens(doc, np.array(source), SIZE, threshold)
        shared = np.flatnonzero(required & np.isin(doc, source))
        for start in range(len(doc) - SIZE + 1):
            if marked[start : start + SIZE].all():
                added = [pos for pos in range(start, start + SIZE) if passage[pos] < 0]
                assert all((abs(shared - pos) < SIZE).any() for pos in added)


@hypothesis_settings
@given(
    st.permutations(range(14)), st.permutations(range(14)), st.sampled_from([0.3, 0.6])
)
def test_realign_marks_windows_similar_to_any_source_window(doc, source, threshold):
    doc, source, expected = doc[:11], source[:11], set()
    for start in range(len(doc) - SIZE + 1):
        window = doc[start : start + SIZE]
        source_windows = (
            source[pos : pos + SIZE] for pos in range(len(source) - SIZE + 1)
        )
        if any(
            jaccard(window, source_window) >= threshold
            for source_window in source_windows
        ):
            shared = [
                start + pos for pos, token in enumerate(window) if token in source
            ]
            expected.update(range(shared[0], shared[-1] + 1))
    inputs = map(np.array, (doc, [len(doc)], source, [len(source)]))
    assert (
        set(
            np.flatnonzero(
                mark_repeated_tokens_batch(*inputs, SIZE, threshold, realign=True)
            )
        )
        == expected
    )


@hypothesis_settings
@given(sequences, st.sets(st.integers(0, 20)), st.sampled_from([0.3, 0.6, 1.0]))
def test_window_is_candidate_when_enough_distinct_tokens_are_seen(doc, seen, threshold):
    expected = set()
    for start in range(len(doc) - SIZE + 1):
        shared = [pos for pos in range(start, start + SIZE) if doc[pos] in seen]
        if (
            jaccard(doc[start : start + SIZE], [doc[pos] for pos in shared])
            >= threshold
        ):
            expected.update(range(shared[0], shared[-1] + 1))
    positions = np.flatnonzero(np.isin(doc, [*seen]))
    assert (
        set(
            np.flatnonzero(
                mark_candidate_tokens(np.array(doc), positions, SIZE, threshold)
            )
        )
        == expected
    )
