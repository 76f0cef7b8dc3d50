"""Tests for CORR, MMC, scorecards and other per-era statistics."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import avg, col, exp, when

from erapanel.operators import scorecards
from erapanel.operators.blending import meta_blend_corr
from erapanel.operators.correlation import group_correlated_features, correlation_matrix
from erapanel.operators.exposure import neutralize
from erapanel.operators.metrics import (
    estimate_era_corr,
    per_era_corr,
    per_era_mmc,
    per_era_scores,
)
from erapanel.operators.per_era import apply_per_era
from erapanel.operators.ranking import with_ranks
from erapanel.plans import experiments, signals
from erapanel.plans.sql_parts import SMALL_FEATURE_SET
from erapanel.runtime.limits import GROUP_ROW_LIMIT, create_local_df
from tests import brute_force
from tests.support import assert_same_rows, table_to_rows, settings

# Maps each era to (predictions, targets, meta model predictions).
HAND_COMPUTED_CASES = {
    "0001": (
        [0.1, 0.4, 0.4, 0.7, 0.9],
        [1, 0.5, 0.75, 0.25, 0],
        [0.2, 0.1, 0.5, 0.9, 0.6],
    ),
    "0002": (
        [0.1, 0.2, 0.3, 0.4, 0.5],
        [0, 0.25, 0.5, 0.75, 1],
        [0.3, 0.1, 0.5, 0.2, 0.4],
    ),
    "0003": (
        [0.5, 0.3, 0.3, 0.8, 0.1],
        [0.25, 0.5, 1, 0.5, 0.5],
        [0.4, None, 0.2, 0.6, 0.9],
    ),
    "0004": ([0.2, 0.6, 0.4, 0.9, 0.7], [0.5, 0.25, 0, 1, 0.5], [None] * 5),
}


@pytest.fixture
def scored(spark):
    rows = [
        (era, *row)
        for era, series in HAND_COMPUTED_CASES.items()
        for row in zip(*series)
    ]
    schema = "era string, prediction double, target double, meta_model double"
    return create_local_df(spark, rows, schema)


def test_scores_and_scorecard_match_hand_computed_values(scored):
    scores = per_era_scores(scored)
    expected = [
        ("0001", -0.981057, -0.768248),
        ("0002", 0.996488, 1.134304),
        ("0003", -0.142925, -0.359263),
        ("0004", 0.635515, None),
    ]
    assert_same_rows(scores, expected, tolerance=1e-6)
    # A loss in the first era does not count as a drawdown.
    expected_scorecard = [
        ("corr", 4, 0.127005, 0.760797, 0.166937, 0.142925),
        ("mmc", 3, 0.002265, 0.817701, 0.002769, 0.359263),
    ]
    assert_same_rows(
        scorecards.scorecard(scorecards.unpivot_scores(scores)),
        expected_scorecard,
        tolerance=1e-6,
    )


def test_scores_match_brute_force_reference(either, odd_tables):
    pdf = odd_tables["experiment_predictions"].to_pandas().drop_duplicates()
    pdf = pdf.merge(odd_tables["meta_predictions"].to_pandas(), how="left")
    groups = pdf.groupby(["experiment", "era"])
    expected = [
        (*key, brute_force.corr(era_pdf), brute_force.mmc(era_pdf))
        for key, era_pdf in groups
    ]
    assert_same_rows(
        per_era_scores(either.createDataFrame(pdf), ["experiment", "era"]), expected
    )


def test_corr_depends_only_on_prediction_ranks(scored):
    reversed_scores = per_era_corr(
        scored.withColumn("prediction", -exp(50 * col("prediction")))
    )
    assert_same_rows(
        reversed_scores.withColumn("score", -col("score")), per_era_corr(scored)
    )


def test_mmc_of_meta_model_is_zero(scored):
    scores = per_era_mmc(scored, prediction="meta_model")
    assert_same_rows(scores, [("0001", 5, 0.0), ("0002", 5, 0.0), ("0003", 4, 0.0)])


def test_mmc_does_not_rescale_already_scaled_targets(scored):
    scaled_df = scored.withColumn("target", 4 * col("target") - 2)
    assert_same_rows(per_era_mmc(scaled_df), per_era_mmc(scored))


def test_sharpe_ratio_is_null_for_zero_variance(spark):
    scores = create_local_df(
        spark, [("corr", "0001", -0.5)], "metric string, era string, score double"
    )
    scorecard_df = scorecards.scorecard(scores, expected=[("corr",), ("mmc",)])
    assert_same_rows(
        scorecard_df, [("corr", 1, -0.5, 0.0, None, 0.0), ("mmc", 0, *[None] * 4)]
    )


def test_comparison_flags_lower_returns_or_higher_risk_beyond_margin(spark):
    scorecards_df = create_local_df(
        spark,
        [("a", "corr", 0.30, 0.2, None, 0.1), ("b", "corr", 0.31, 0.1, 3.1, 0.2)],
        "model_name string, metric string, mean double, std double, sharpe double, "
        "max_drawdown double",
    )

    def get_degraded_stats(candidate: str, baseline: str, margin: float) -> set[str]:
        result = scorecards.compare_scorecards(
            scorecards_df, candidate, baseline, margin
        ).collect()
        assert {row.retrain for row in result} == {any(row.degraded for row in result)}
        return {row.stat for row in result if row.degraded}

    assert get_degraded_stats("a", "b", 0.0) == {"mean", "std"}
    assert get_degraded_stats("a", "b", 0.05) == {"std"}
    assert get_degraded_stats("a", "a", 0.0) == set()


def test_near_ties_get_same_leaderboard_rank(spark):
    expected = [
        ("corr", 0.3, 1),
        ("corr", 0.3 - 1e-12, 1),
        ("corr", 0.2, 3),
        ("corr", None, None),
    ]
    scorecards_df = create_local_df(
        spark, [row[:2] for row in expected], "metric string, mean double"
    )
    assert_same_rows(scorecards.with_leaderboard_rank(scorecards_df), expected)


def test_approx_corr_is_within_tolerance_on_edge_case_distributions(spark):
    distributions = {
        "plain": "z + 2 * target",
        "heavy_tails": "1e200D * pow(z + target, 9)",
        "narrow": "5 + 1e-12D * (z + target)",
        "nearly_constant": "if(abs(z) > 2.4, z + target, 0)",
        "skill_only_in_the_tail": "if(z > 3 AND target = 1, 9 + z, z)",
        "skill_only_in_fine_order": "round(z, 2) + 1e-6D * target",
        "constant": "1D",
    }
    base_df = spark.range(30_000).selectExpr(
        "id", "randn(1) AS z", "pmod(hash(id), 5) / 4 AS target"
    )
    cases = ", ".join(
        f"'{name}', double({expr})" for name, expr in distributions.items()
    )
    df = base_df.selectExpr(
        "id < 7 AS tiny", "target", f"explode(map({cases})) AS (era, prediction)"
    )
    exact = table_to_rows(per_era_corr(df, ["era", "tiny"]))
    estimated = table_to_rows(estimate_era_corr(df, ["era", "tiny"]))
    assert set(estimated) != set(exact)
    assert_same_rows(estimated, exact, tolerance=0.005)


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_approx_corr_is_within_tolerance_on_full_tables(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    exact = experiments.per_era_corr(spark, data_dir)
    assert_same_rows(
        experiments.approx_era_corr(spark, data_dir), exact, tolerance=0.005
    )


def test_approx_prediction_profile_is_within_error_bounds(spark, sample_dir):
    pdf = pd.read_parquet(
        f"{sample_dir}/experiment_predictions.parquet"
    ).drop_duplicates()
    profiles = experiments.approx_prediction_profile(spark, sample_dir).collect()
    assert len(profiles) == pdf["experiment"].nunique()
    for experiment, n, n_distinct, *quantiles in profiles:
        values = pdf.loc[pdf["experiment"] == experiment, "prediction"].dropna()
        assert n == len(values)
        assert n_distinct == pytest.approx(values.nunique(), rel=0.05, abs=1)
        for probability, quantile in zip(
            [0.01, 0.25, 0.5, 0.75, 0.99], quantiles, strict=True
        ):
            assert quantile in values.to_numpy()
            assert (values < quantile).sum() <= (probability + 0.002) * n + 1
            assert (values <= quantile).sum() >= (probability - 0.002) * n - 1


def test_blend_preserves_weights_with_null_eras_missing_values_and_duplicates(either):
    values = np.random.default_rng(4).integers(0, 9, (50, 3)) / 8
    pdf = pd.DataFrame(
        [*values, *values[:2]], columns=["prediction", "meta_model", "target"]
    )
    incomplete_rows = [(None, 0.5, 0.5), (0.5, np.nan, 0.5), (0.5, 0.5, None)]
    rows = [
        (era, *row)
        for era in ("0001", None)
        for row in [*pdf.to_numpy(), *incomplete_rows]
    ]
    schema = "era string, prediction double, meta_model double, target double"
    scores = meta_blend_corr(
        create_local_df(either, rows, schema), [1, 0.25, 0, 0.25], ["era"]
    )
    expected, ranks = [], pdf.rank()
    for weight in (0.0, 0.25, 1.0):
        blend = weight * ranks["prediction"] + (1 - weight) * ranks["meta_model"]
        score = brute_force.corr(pdf.assign(prediction=blend))
        expected += [(weight, era, len(pdf), score) for era in ("0001", None)]
    assert scores.columns == ["weight", "era", "n_rows", "score"]
    assert_same_rows(scores, expected)


def test_neutralized_predictions_match_least_squares_residuals(
    either, odd_dir, odd_tables
):
    features = (
        odd_tables["validation_panel"]
        .select(["id", *SMALL_FEATURE_SET])
        .to_pandas()
        .fillna(2)
    )
    pdf = odd_tables["experiment_predictions"].to_pandas().drop_duplicates()
    expected = []
    for _, era_pdf in (
        pdf.dropna(subset="prediction").merge(features).groupby(["experiment", "era"])
    ):
        x = era_pdf[SMALL_FEATURE_SET].assign(constant=1).to_numpy(float)
        y = brute_force.normal_scores(era_pdf["prediction"])
        residuals = y - x @ np.linalg.lstsq(x, y)[0]
        expected += zip(era_pdf["experiment"], era_pdf["id"], era_pdf["era"], residuals)
    assert_same_rows(signals.neutralize_predictions(either, odd_dir), expected)


def test_neutralize_preserves_null_eras_missing_values_and_duplicates_in_any_row_order(
    either,
):
    bins = [0, 1, None, 3, 4] * 10
    values = np.resize(np.random.default_rng(5).normal(size=45), len(bins))
    x = np.array([(1, 2 if bin_value is None else bin_value) for bin_value in bins])
    residuals = values - x @ np.linalg.lstsq(x, values)[0]
    era_rows = [*zip(bins, values, residuals), (1, None, None)]
    expected = [(era, *row) for row in era_rows for era in ("0001", None)]
    df = create_local_df(
        either, [row[:3] for row in expected], "era string, bin tinyint, y double"
    )
    assert_same_rows(neutralize(df, "y", ["bin"]), expected)
    assert neutralize(df.limit(0), "y", ["bin"]).collect() == []


def test_correlation_matrix_uses_pairwise_complete_rows_and_is_numerically_stable(
    spark,
):
    rng = np.random.default_rng(2)
    pdf = pd.DataFrame(rng.integers(0, 99, (400, 3)) / 64, columns=["a", "b", "c"])
    pdf = pdf.mask(rng.random(pdf.shape) < 0.2).assign(flat=0.1, empty=np.nan)
    pdf["flat_beside_a"] = np.where(pdf["a"].isna(), pdf["b"], 0.7)
    df = spark.createDataFrame(pdf.assign(b=pdf["b"] + 2**24)).repartition(5)
    result = correlation_matrix(df, list(pdf)).drop("n_rows")
    expected_corrs = pdf.corr().stack(future_stack=True).items()
    assert_same_rows(
        result,
        [(*pair, None if np.isnan(r) else r) for pair, r in expected_corrs],
        1e-8,
    )


def test_correlated_features_are_grouped_transitively(spark):
    noise = np.random.default_rng(3).normal(size=(2000, 9))
    features = {name: noise[:, i : i + 4].sum(axis=1) for i, name in enumerate("ceadb")}
    df = spark.createDataFrame(
        pd.DataFrame({**features, "d": -features["d"], "lone": noise[:, 8]})
    )
    expected = [(name, "a", 5, 1 if name in "cb" else 2) for name in features]
    assert_same_rows(
        group_correlated_features(df, df.columns, 0.7),
        [*expected, ("lone", "lone", 1, 0)],
    )


def test_apply_per_era_runs_custom_function_regardless_of_era_size(spark, scored):
    def compute_min_max(era_pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(
            {"value": [era_pdf["prediction"].min(), era_pdf["prediction"].max()]}
        )

    expected = [
        (era, agg(series[0]))
        for era, series in HAND_COMPUTED_CASES.items()
        for agg in (min, max)
    ]
    assert_same_rows(apply_per_era(scored, compute_min_max, "value double"), expected)
    with settings(spark, {GROUP_ROW_LIMIT.setting: 4}):
        assert_same_rows(
            apply_per_era(scored, compute_min_max, "value double"), expected
        )


def test_custom_spark_metric_matches_pandas_on_small_and_oversized_eras(
    either, odd_dir
):
    def upper_half_mean_spark(df, groups):
        ranked_df = with_ranks(df, groups, "prediction")
        target = when(
            2 * col("prediction_rank") > col("prediction_count"), col("target")
        )
        return ranked_df.groupBy(*groups.keys).agg(avg(target))

    def upper_half_mean_pandas(era_pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(
            {
                "mean": [
                    era_pdf["target"][
                        2 * era_pdf["prediction"].rank() > len(era_pdf)
                    ].mean()
                ]
            }
        )

    assert_same_rows(
        experiments.per_era_user_metric(either, odd_dir, metric=upper_half_mean_spark),
        experiments.per_era_user_metric(
            either, odd_dir, metric=upper_half_mean_pandas, schema="mean double"
        ),
    )
