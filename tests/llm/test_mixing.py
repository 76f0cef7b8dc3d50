"""Tests for token budget allocation and document selection, using hand-computed budgets."""

import itertools

import pytest
from pyspark.sql.functions import explode, lit, sequence, xxhash64

from erapanel.llm import mixing
from erapanel.llm.mixing import ANY, Mixture, allocate_leaf_budgets, plan_mix
from erapanel.runtime.limits import create_local_df
from tests.llm.corpora import with_conflicting_columns
from tests.support import assert_same_rows

LEVELS = {"domain": "domain", "lang": "lang"}
LEAF_SIZES = {
    ("web", "en"): 1000,
    ("web", "de"): 50,
    ("code", "en"): 150,
    ("code", "de"): 100,
}
WEIGHTS = {("web",): 1, ("code",): 1, (ANY, "en"): 3, ("code", "en"): 1}


@pytest.mark.parametrize(
    "settings, expected",
    [
        pytest.param({"tokens": 400}, [150, 50, 100, 100], id="enough everywhere"),
        pytest.param(
            {"tokens": 480}, [190, 50, 140, 100], id="siblings make up a shortage"
        ),
        pytest.param(
            {"tokens": 900}, [600, 50, 150, 100], id="then the parent's siblings do"
        ),
        pytest.param({"tokens": 9999}, [1000, 50, 150, 100], id="everything runs dry"),
        pytest.param(
            {"tokens": 800, "max_epochs": 2}, [300, 100, 200, 200], id="epochs"
        ),
        pytest.param({"tokens": 7}, [2, 1, 2, 2], id="whole tokens"),
        pytest.param(
            {"weights": {(ANY, "en"): 0}}, [None, 50, None, 100], id="no weight"
        ),
    ],
)
def test_allocate_leaf_budgets(spark, settings, expected):
    leaves_df = create_local_df(
        spark, list(LEAF_SIZES.items()), "path array<string>, leaf_tokens bigint"
    )
    mixture = Mixture(
        **{"levels": LEVELS, "weights": WEIGHTS, "max_epochs": 1, **settings}
    )
    budgets = {
        tuple(row.path): row.budget
        for row in allocate_leaf_budgets(leaves_df, mixture).collect()
    }
    assert [budgets.get(path) for path in LEAF_SIZES] == expected


def test_plan_mix_selects_full_epochs_then_seeded_prefix_per_leaf(
    unbroadcast, monkeypatch
):
    monkeypatch.setattr(mixing, "SLICE_DOCUMENTS", 20)
    sources = ["hot"] * 600 + ["small"] * 100 + [None] * 3
    rows = [(n, "w " * (n % 7 + 1), source) for n, source in enumerate(sources)]
    edge_case_rows = [
        rows[0],
        (None, "no id", "hot"),
        (-1, None, "hot"),
        (-2, " ", "silent"),
    ]
    docs_df = with_conflicting_columns(
        create_local_df(
            unbroadcast,
            rows + edge_case_rows,
            "doc_id long, text string, source string",
        )
    )
    mixture = Mixture(
        {"source": "source"}, {("hot",): 2}, tokens=3045, max_epochs=3, seed=5
    )

    expected = []
    epochs_df = unbroadcast.range(703).withColumn(
        "epoch", explode(sequence(lit(0), lit(2)))
    )
    shuffled_rows = sorted(
        epochs_df.select("epoch", xxhash64(lit(5), "epoch", "id"), "id").collect()
    )
    for source, budget in {"hot": 2018, "small": 1009, None: 18}.items():
        sample_order = [
            (epoch, n) for epoch, _, n in shuffled_rows if sources[n] == source
        ]
        end_offsets = itertools.accumulate(n % 7 + 1 for _, n in sample_order)
        for (epoch, n), end in zip(sample_order, end_offsets):
            if (tokens_taken := n % 7 + 1 - max(end - budget, 0)) > 0:
                expected.append(
                    (n, source or "unknown", epoch, n % 7 + 1, tokens_taken)
                )
    assert_same_rows(plan_mix(docs_df, mixture).drop("draw"), expected)


@pytest.mark.parametrize(
    "settings", [{"weights": {("web",): -1}}, {"weights": {(): 1}}, {"max_epochs": 0}]
)
def test_invalid_mixture_raises(settings):
    with pytest.raises(ValueError):
        Mixture(**settings)
