"""Test the language model's exact counts, probability normalization and gains on held-out text."""

import random
import tracemalloc
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from erapanel.llm import language_model
from erapanel.llm.chunks import Chunk
from erapanel.llm.language_model import (
    TrainingSettings,
    score_documents,
    train_language_model,
)
from erapanel.llm.maxent import Batch, FactoredSoftmax, Occurrences
from tests.llm import plain
from tests.llm.corpora import EDGE_CASE_ROWS, create_corpus_df, random_text, texts_by_id
from tests.support import assert_same_rows

SETTINGS = TrainingSettings(width=6, n_buckets=2**12, n_steps=3)


def generate_sequential_words(seed: int) -> list[str]:
    """Generate words from a 20-word Markov chain that usually advances to the next word."""
    rng, word_id, tokens = random.Random(seed), 0, []
    for _ in range(100):
        word_id = (word_id + 1) % 20 if rng.random() < 0.9 else rng.randrange(20)
        tokens.append(f"w{word_id}")
    return tokens


TRAINING_ROWS = [
    *((n, " ".join(generate_sequential_words(n))) for n in range(200)),
    *EDGE_CASE_ROWS,
]
HELD_OUT_ROWS = [
    (1000, " ".join(generate_sequential_words(1000))),
    (
        1001,
        " ".join(random.Random(0).sample(generate_sequential_words(1000), 100)).upper(),
    ),
    (1002, random_text(80_000, 1)),
]


@pytest.fixture(scope="module")
def model(unbroadcast):
    return train_language_model(create_corpus_df(unbroadcast, TRAINING_ROWS), SETTINGS)


@pytest.fixture(scope="module")
def scores(unbroadcast, model):
    return score_documents(
        create_corpus_df(unbroadcast, TRAINING_ROWS + HELD_OUT_ROWS), model
    )


def test_base_score_matches_exact_unigram_counts(scores):
    expected = plain.unigram_scores(
        texts_by_id(TRAINING_ROWS), texts_by_id(TRAINING_ROWS + HELD_OUT_ROWS)
    )
    assert_same_rows(scores.drop("score"), expected)


def test_held_out_text_beats_unigram_baseline_unless_shuffled(scores):
    ordered, shuffled = (
        scores.filter("doc_id IN (1000, 1001)").orderBy("doc_id").collect()
    )
    assert ordered.base_score == pytest.approx(shuffled.base_score)
    assert (
        shuffled.score
        < ordered.base_score
        < 0.5 * ordered.base_score
        < ordered.score
        < 0
    )


@pytest.mark.parametrize("context", ["", "w3", "w1 w2 w3", "never seen before"])
def test_next_token_probabilities_sum_to_one(model, context):
    vocabulary = {
        word
        for text in texts_by_id(TRAINING_ROWS).values()
        for word in plain.lowercase_words(text)
    }
    texts = [context, *(f"{context} {word}" for word in [*vocabulary, "unknown"])]
    batch = Batch(Chunk.of(pa.record_batch({"text": texts})))
    counts = dict(model.counts.collect())
    next_positions = np.cumsum(batch.counts) - batch.counts + len(context.split())
    unigram = model.unigram(
        np.array([counts.get(token, 0) for token in batch.tokens[next_positions]])
    )
    assert (
        unigram * 10 ** model.softmax.log10_gains(batch)[next_positions]
    ).sum() == pytest.approx(1)


@pytest.mark.parametrize("n_frequent", [10, 10_000])
def test_context_distinguishes_rare_words_in_large_vocabulary(spark, n_frequent):
    # Synthetic texts: 1,200 common words, plus rare words that each follow a unique cue word.
    common_text = " ".join(f"w{n}" for n in range(1200))
    texts = [
        *[common_text] * 40,
        *(f"cue{n} rare{n}" for n in range(20) for _ in range(30)),
    ]
    settings = TrainingSettings(n_steps=3, n_frequent=n_frequent)
    model = train_language_model(
        create_corpus_df(spark, list(enumerate(texts))), settings
    )
    eval_texts = [
        f"cue{n} rare{(n + shift) % 20} x y z" for shift in (0, 1) for n in range(20)
    ]
    rows = (
        score_documents(create_corpus_df(spark, list(enumerate(eval_texts))), model)
        .orderBy("doc_id")
        .collect()
    )
    for matched, mismatched in zip(rows[:20], rows[20:]):
        assert matched.base_score == pytest.approx(mismatched.base_score)
        assert matched.score > mismatched.score + 0.5


def test_branches_preserve_exact_counts_and_normalization(unbroadcast):
    model = train_language_model(
        create_corpus_df(unbroadcast, TRAINING_ROWS), replace(SETTINGS, n_frequent=22)
    )
    vocabulary = {
        word
        for text in texts_by_id(TRAINING_ROWS).values()
        for word in plain.lowercase_words(text)
    }
    texts = ["", *vocabulary, "unknown"]
    scores_df = score_documents(
        create_corpus_df(unbroadcast, list(enumerate(texts))), model
    )
    expected = plain.unigram_scores(texts_by_id(TRAINING_ROWS), dict(enumerate(texts)))
    assert_same_rows(scores_df.drop("score"), expected)

    batch = Batch(Chunk.of(pa.record_batch({"text": texts})))
    assert batch.tokens[0] in model.softmax.tokens and not model.branches.isEmpty()
    eos_log_prob = np.log10(
        model.unigram(dict(model.counts.collect())[batch.tokens[0]])
    )
    log_probs = np.array([row.score for row in scores_df.orderBy("doc_id").collect()])
    log_probs[1:] -= eos_log_prob + model.softmax.log10_gains(batch)[2::2]
    assert (10**log_probs).sum() == pytest.approx(1)


def test_scores_are_independent_of_row_order_partitioning_and_join_strategy(
    spark, scores
):
    retrained = train_language_model(
        create_corpus_df(spark, TRAINING_ROWS[::-1], partitions=1), SETTINGS
    )
    assert_same_rows(
        score_documents(
            create_corpus_df(spark, TRAINING_ROWS + HELD_OUT_ROWS), retrained
        ),
        scores,
        0.05,
    )


def test_trains_and_scores_on_empty_corpus(spark):
    empty_model = train_language_model(
        create_corpus_df(spark, []), TrainingSettings(width=2, n_buckets=8, n_steps=1)
    )
    assert_same_rows(
        score_documents(create_corpus_df(spark, [(1, "a b")]), empty_model),
        [(1, 3, 0, 0.0, 0.0)],
    )
    assert score_documents(create_corpus_df(spark, []), empty_model).collect() == []


def test_gradient_update_avoids_full_copy(spark):
    settings = TrainingSettings(n_buckets=2**17, n_steps=2)
    tracemalloc.start()
    try:
        model = train_language_model(create_corpus_df(spark, TRAINING_ROWS), settings)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    # The weights, curvature and two gradient terms account for four weight-sized arrays.
    assert peak < 5 * model.softmax.weights.nbytes


def test_gradients_and_curvature_stay_on_executors(spark):
    settings = TrainingSettings(n_buckets=2**18, n_steps=2)
    tracemalloc.start()
    try:
        model = train_language_model(create_corpus_df(spark, TRAINING_ROWS), settings)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert model.softmax.weights.any()
    assert peak < 2 * model.softmax.weights.nbytes


@pytest.mark.parametrize("scale", [1, 20])
def test_batch_tallies_match_per_example_softmax(scale):
    rng = np.random.default_rng(0)
    counts = np.arange(1.0, 5)
    weights = rng.normal(scale=scale, size=(7, 4)).astype(np.float32)
    softmax = FactoredSoftmax(np.arange(4), counts, weights)
    contexts = rng.integers(2**63, size=(4, 60), dtype=np.uint64)
    occurrences = Occurrences(rng.integers(4, size=60), contexts)
    actual = np.zeros((2, 7, 4), np.float32)
    expected = np.zeros((2, 7, 4))
    softmax.tally(occurrences, *actual)
    for i in range(60):
        example_tallies = np.zeros_like(actual)
        softmax.tally(occurrences[i : i + 1], *example_tallies)
        bucket_counts = example_tallies[0].sum(axis=1, dtype=float)
        unnormalized = counts * np.exp(bucket_counts @ weights)
        expected += example_tallies[0], np.outer(
            bucket_counts, unnormalized / unnormalized.sum()
        )
    np.testing.assert_allclose(actual, expected, atol=1e-4)


@pytest.mark.parametrize("width", [3, 4])
def test_bucket_collisions_lose_no_tally_updates(width):
    rng = np.random.default_rng(0)
    weights = rng.normal(size=(7, width)).astype(np.float32)
    softmax = FactoredSoftmax(np.arange(20), np.arange(1.0, 21), weights)
    contexts = rng.integers(2**63, size=(4, 600), dtype=np.uint64)
    occurrences = Occurrences(rng.integers(20, size=600), contexts)
    batched = softmax.empty_tallies()
    sequential = np.zeros((2, 7, width))
    softmax.tally(occurrences, *batched)
    for i in range(600):
        softmax.tally(occurrences[i : i + 1], *sequential)
    np.testing.assert_allclose(batched, sequential, rtol=1e-4)
    np.testing.assert_allclose(*np.sum(batched, axis=2), rtol=1e-4)


def test_gradients_are_computed_on_one_partition_per_core(spark, monkeypatch):
    n_cores = spark.sparkContext.defaultParallelism
    partition_counts = []
    partial_sums = language_model.partial_sums

    def partial_sums_spy(df, *args):
        partition_counts.append(df.rdd.getNumPartitions())
        return partial_sums(df, *args)

    docs_df = create_corpus_df(spark, TRAINING_ROWS[:200]).repartition(2 * n_cores)
    model = train_language_model(docs_df, SETTINGS)
    tokens_per_core = model.n_tokens / SETTINGS.n_steps / n_cores
    monkeypatch.setattr(language_model, "partial_sums", partial_sums_spy)
    monkeypatch.setattr(language_model, "_TOKENS_PER_GRADIENT", tokens_per_core / 2)
    retrained = train_language_model(docs_df, SETTINGS)
    assert partition_counts == [n_cores] * SETTINGS.n_steps
    np.testing.assert_allclose(
        retrained.softmax.weights, model.softmax.weights, atol=1e-3
    )
