"""Test quality statistics against a reference implementation and learned rules on held-out data."""

import random

import numpy as np

from erapanel.llm import quality
from erapanel.llm.decision_lists import DecisionList, learn_decision_list
from erapanel.runtime.limits import create_local_df
from tests.llm import plain
from tests.llm.corpora import EDGE_CASE_ROWS, create_corpus_df, random_text, words
from tests.support import assert_same_rows

# Generators of synthetic low-quality text, each with a distinct quality signal.
JUNK_GENERATORS = (" | ".join, lambda tokens: " ".join(tokens).upper(), "00000 ".join)


def test_counts_and_base_checks_match_reference(spark):
    rng, phrase = random.Random(0), random_text(5, 1)
    texts = [
        *(" ".join(rng.choices(["a", "b", "A\n"], k=length)) for length in range(80)),
        "line\nline\r\nline\n \n \n\n#*$%&|<>^ 😀",
        f"{phrase} {random_text(40, 2)} {phrase}",
        f"{phrase} {random_text(39, 2)} {phrase}",
        f"{random_text(40_000, 3)} {random_text(9_000, 3)}",
    ]
    rows = [*EDGE_CASE_ROWS, *enumerate(texts)]
    result_df = quality.assess_quality(create_corpus_df(spark, rows), DecisionList())
    expected_counts = (
        (doc_id, *plain.compute_quality_counts(text)) for doc_id, text in rows
    )
    assert_same_rows(result_df, [(*row, not row[-1], None) for row in expected_counts])


def test_learned_rules_generalize_to_held_out_documents(spark):
    def make_text(n: int) -> str:
        return (" ".join if n % 4 else JUNK_GENERATORS[n % 3])(words(60 + n, n))

    docs_df = create_corpus_df(spark, [(n, make_text(n)) for n in range(400)])
    labels = [
        *((n, int(n % 4 > 0)) for n in range(200)),
        (0, 0),
        (None, 0),
        (301, None),
        (999, 0),
    ]
    rules = quality.learn_quality_rules(
        docs_df, create_local_df(spark, labels, "doc_id long, quality int")
    )
    filtered_df = quality.drop_low_quality(docs_df, rules)
    assert filtered_df.columns == docs_df.columns
    assert (
        len(
            {row.doc_id for row in filtered_df.collect()}
            ^ {n for n in range(400) if n % 4}
        )
        <= 2
    )


def test_learns_conjunction_despite_label_noise():
    rng = np.random.default_rng(0)
    train, holdout = ({name: rng.random(3000) for name in "abcd"} for _ in range(2))

    def true_labels(features):
        return (features["a"] > 0.6) & (features["b"] <= 0.4) | (features["c"] > 0.9)

    rules = learn_decision_list(
        train, true_labels(train) ^ (rng.random(3000) < 0.03)
    ).rules
    predicted = np.any([rule.covers(holdout) for rule in rules], axis=0)
    assert (predicted == true_labels(holdout)).mean() > 0.98
    assert len(rules) <= 6


def test_learns_no_rules_from_constant_features_or_empty_input(spark):
    assert not learn_decision_list({"a": np.ones(30)}, np.arange(30) % 2 == 0).rules
    empty_labels_df = create_local_df(spark, [], "doc_id long, quality int")
    assert not quality.learn_quality_rules(
        create_corpus_df(spark, []), empty_labels_df
    ).rules
    assert (
        quality.assess_quality(create_corpus_df(spark, []), DecisionList()).collect()
        == []
    )
