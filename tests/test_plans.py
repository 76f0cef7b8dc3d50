"""Tests for the physical plan properties that jobs rely on to scale."""

import re

import pytest

from erapanel.operators import exposure
from erapanel.operators.inference import predict
from erapanel.operators.preparation import prepare_validation
from erapanel.plans import evaluation, experiments, preparation, signals
from erapanel.sources.tables import Tables
from tests.support import settings

# The JVM does not JIT-compile methods with more bytecode than this; they run interpreted.
MAX_COMPILED_METHOD_BYTES = 8000


@pytest.fixture
def plan(capsys):
    def explain(df, mode="simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_prepare_and_predict_prune_columns_and_push_down_filters(spark, odd_dir, plan):
    tables = Tables(spark, odd_dir)
    model = tables.models.current()
    df = prepare_validation(tables.validation, tables.train, model.feature_names)
    plan_text = plan(predict(df, model), "formatted")
    assert "Exchange" not in plan_text and "feature_01" not in plan_text
    assert re.search(
        r"PushedFilters:.*EqualTo\(data_type,validation\).*In\(era", plan_text
    )


def test_small_eras_are_deduplicated_ranked_and_scored_in_one_shuffle(
    spark, sample_dir, plan
):
    plan_text = plan(experiments.per_era_corr(spark, sample_dir))
    assert plan_text.count("Exchange") == 1 and "Python" not in plan_text


@pytest.mark.parametrize(
    "job", [experiments.per_era_mmc, signals.era_rank, preparation.assign_folds]
)
def test_no_window_spans_an_oversized_era(cramped, odd_dir, plan, job):
    """Each window must be partitioned by salted slice or have its input filtered to small eras."""
    window_sections = plan(job(cramped, odd_dir)).split("Window [")[1:]
    assert any("_slice_salt" in section.splitlines()[0] for section in window_sections)
    for i, section in enumerate(window_sections):
        input_plan = "".join(window_sections[i:]).partition("_slice_salt")[0]
        assert "_slice_salt" in section.splitlines()[0] or re.search(
            r"NOT \(?xxhash64", input_plan
        )


def test_blend_ranking_reuses_explicit_repartition(spark, sample_dir, plan):
    plan_above_blend = plan(signals.meta_blend_sweep(spark, sample_dir)).partition(
        "Generate"
    )[0]
    plan_below_window = plan_above_blend.rpartition("Window [")[2]
    assert (
        plan_below_window.count("Exchange") == 1
        and "REPARTITION_BY_NUM" in plan_below_window
    )


def test_fit_and_residuals_do_not_repeat_ranking_or_sorting(spark, odd_dir, plan):
    plan_text = plan(signals.neutralize_predictions(spark, odd_dir))
    assert (
        "Window" not in plan_text
        and "Sort [" not in plan_text
        and "REPARTITION" not in plan_text
    )


def test_features_stay_packed_in_all_shuffles_before_fit(
    spark, odd_dir, plan, monkeypatch
):
    original_neutralize = exposure.neutralize
    plans = []

    def neutralize_spy(df, *args):
        plans.append(plan(df, "formatted"))
        return original_neutralize(df, *args)

    monkeypatch.setattr(exposure, "neutralize", neutralize_spy)
    signals.neutralize_predictions(spark, odd_dir)
    shuffle_inputs = "".join(re.findall(r"\) Exchange\nInput.*", plans[0]))
    assert "_bins" in shuffle_inputs and "feature_" not in shuffle_inputs


def test_target_centering_avoids_shuffle(spark, odd_dir, plan):
    assert "hashpartitioning" not in plan(signals.era_center_target(spark, odd_dir))


def test_all_models_share_one_scan_and_one_join(spark, odd_dir, plan):
    plan_text = plan(evaluation.model_leaderboard(spark, odd_dir))
    assert [
        plan_text.count(node) for node in ("FileScan", "ArrowEvalPython", "Join")
    ] == [2, 1, 1]


@pytest.mark.parametrize(
    "job", [experiments.experiment_scorecards, experiments.per_era_mmc]
)
def test_codegen_methods_stay_below_jit_size_limit(either, odd_dir, plan, job):
    with settings(either, {"spark.sql.adaptive.enabled": "false"}):
        method_sizes = re.findall(
            r"maxMethodCodeSize:(\d+)", plan(job(either, odd_dir), "codegen")
        )
    assert max(map(int, method_sizes)) < MAX_COMPILED_METHOD_BYTES
