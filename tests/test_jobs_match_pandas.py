"""Tests that jobs match independent pandas implementations on the edge-case tables."""

import itertools

import numpy as np
import pandas as pd
import pytest

from erapanel.catalog import JOBS
from erapanel.plans.sql_parts import FEATURES, SMALL_FEATURE_SET
from tests import brute_force
from tests.brute_force import era_corrs, scorecard
from tests.support import assert_same_rows

GROUP = ["experiment", "era"]
SCORING_COLUMNS = ["prediction", "target"]


class Expected:
    """Each public method produces the expected rows for the job of the same name."""

    def __init__(self, tables: dict):
        self._train = tables["train_panel"].to_pandas()
        self._held_out = tables["validation_panel"].to_pandas()
        self._validation = self._held_out.query("data_type == 'validation'")
        self._meta = tables["meta_predictions"].to_pandas()
        self._rows = tables["experiment_predictions"].to_pandas().drop_duplicates()
        live = tables["live_downloads"].to_pandas().drop_duplicates()
        self._live = live[
            live["fetched_at"]
            == live.groupby("round_no")["fetched_at"].transform("max")
        ]
        self._model = tables["stored_models"].to_pylist()[2]

    def _side_by_side(self) -> pd.DataFrame:
        """Pivot predictions to one column per experiment, keeping rows scored by all of them."""
        scored = self._rows.dropna(subset=SCORING_COLUMNS)
        return scored.pivot(index=["era", "id", "target"], columns="experiment")[
            "prediction"
        ].dropna()

    def missing_counts(self):
        for name, panel in (("train", self._train), ("validation", self._held_out)):
            for column in [*FEATURES, "target"]:
                is_null = panel[column].isna()
                yield name, column, len(panel), is_null.sum(), is_null.groupby(
                    panel["era"]
                ).all().sum()

    def era_catalog(self):
        for data_type, rows in pd.concat([self._train, self._held_out]).groupby(
            "data_type"
        ):
            for index, (era, group) in enumerate(rows.groupby("era")):
                yield data_type, era, index, len(group), group["target"].count(), int(
                    rows["era"].max()
                )

    def era_center_target(self):
        centered = self._train["target"] - self._train.groupby("era")[
            "target"
        ].transform("mean")
        powered = np.sign(centered) * centered.abs() ** 1.5
        return zip(self._train["id"], self._train["era"], centered, powered)

    def era_orthogonalize(self):
        for _, group in (
            self._rows.merge(self._meta)
            .dropna(subset=["prediction", "meta_model"])
            .groupby(GROUP)
        ):
            pred, meta = (
                brute_force.normal_scores(group[c])
                for c in ("prediction", "meta_model")
            )
            residuals = pred - meta * (pred @ meta) / (meta @ meta or np.nan)
            yield from zip(group["experiment"], group["id"], group["era"], residuals)

    def experiment_rmse(self):
        for name, rows in self._rows.dropna(subset=SCORING_COLUMNS).groupby(
            "experiment"
        ):
            squared_errors = (rows["prediction"] - rows["target"]) ** 2
            yield name, len(rows), squared_errors.mean() ** 0.5, rows["target"].std(
                ddof=0
            )

    def experiment_accuracy(self):
        for name, rows in self._rows.dropna(subset=SCORING_COLUMNS).groupby(
            "experiment"
        ):
            is_correct = rows["prediction"] == rows["target"]
            for label, group in is_correct.groupby(rows["target"]):
                yield name, label, len(
                    group
                ), group.sum(), group.mean(), is_correct.mean()

    def bulk_score(self):
        rows = self._held_out
        return zip(
            rows["id"],
            rows["era"],
            brute_force.predictions(self._model, rows),
            rows["target"],
        )

    def feature_scorecards(self):
        for name in FEATURES:
            rows = self._train[["era", "target"]].assign(
                prediction=self._train[name].astype(float)
            )
            yield name, *scorecard(era_corrs(rows))

    def live_feature_drift(self):
        for (round_no, rows), name in itertools.product(
            self._live.groupby("round_no"), FEATURES
        ):
            live_freq, train_freq = (
                pdf[name].fillna(99).value_counts(normalize=True)
                for pdf in (rows, self._train)
            )
            distance = live_freq.sub(train_freq, fill_value=0).abs().sum() / 2
            yield round_no, name, len(rows), rows[name].isna().sum(), distance

    def meta_model_coverage(self):
        for era, rows in self._validation.merge(self._meta, how="left").groupby("era"):
            complete_rows = rows.dropna(
                subset=["target", "meta_model", *SMALL_FEATURE_SET]
            )
            n_matched = rows["id"].isin(self._meta["id"]).sum()
            yield era, len(rows), n_matched, rows["target"].count(), len(complete_rows)

    def rolling_scorecards(self):
        for name, rows in self._rows.groupby("experiment"):
            scores = pd.Series(era_corrs(rows), sorted(set(rows["era"]))).dropna()
            for end in range(12, len(scores) + 1):
                _, mean, std, sharpe, _ = scorecard(scores.iloc[end - 12 : end])
                prev_mean = (
                    scores.iloc[end - 24 : end - 12].mean() if end >= 24 else np.nan
                )
                yield name, scores.index[
                    end - 1
                ], mean, std, sharpe, prev_mean, prev_mean - mean > 1e-9

    def era_offset_scorecards(self):
        offsets = {
            era: index % 4
            for index, era in enumerate(sorted(set(self._rows["era"]) - {"X"}))
        }
        for (name, offset), rows in self._rows.groupby(
            ["experiment", self._rows["era"].map(offsets)]
        ):
            yield name, int(offset), *scorecard(era_corrs(rows))

    def best_candidate(self):
        wide = self._side_by_side().sort_index()
        squared_errors = (
            wide.sub(wide.index.get_level_values("target"), axis=0).to_numpy() ** 2
        )
        rmses = np.sqrt(
            [fold.mean(axis=0) for fold in np.array_split(squared_errors, 3)]
        ).T
        for index, (name, fold_rmses) in enumerate(zip(wide, rmses)):
            yield name, len(wide), list(
                fold_rmses
            ), fold_rmses.mean(), index == rmses.mean(axis=1).argmin()

    def rank_decile_targets(self):
        rows = self._rows.dropna(subset=SCORING_COLUMNS)
        predictions = rows.groupby(GROUP)["prediction"]
        deciles = (10 * predictions.rank() - 5) // predictions.transform("size")
        for (name, decile), group in rows.groupby(["experiment", deciles]):
            means = group.groupby("era")["target"].mean()
            yield name, int(decile), len(group), len(means), means.mean()

    def feature_exposure(self):
        rows = self._rows.dropna(subset="prediction").merge(
            self._held_out[["id", *FEATURES]]
        )
        for key, group in rows.groupby(GROUP):
            shifted = group[FEATURES].assign(
                own=group["prediction"] - group["prediction"].min()
            )
            exposures = shifted.corr()["own"].drop("own").abs().dropna()
            yield *key, len(exposures), exposures.max(), (exposures**2).mean() ** 0.5

    def experiment_agreement(self):
        wide = self._rows.pivot(index=["era", "id"], columns="experiment")["prediction"]
        for pair in itertools.combinations(wide, 2):
            era_groups = wide[list(pair)].dropna().groupby("era")
            scores = pd.Series(
                [group.rank().corr().iloc[0, 1] for _, group in era_groups]
            ).dropna()
            yield *pair, len(scores), scores.mean(), scores.min()

    def rank_ensemble(self):
        rows = self._rows.dropna(subset="prediction")
        predictions = rows.groupby(GROUP)["prediction"]
        percentile_ranks = (predictions.rank() - 0.5) / predictions.transform("size")
        for key, group in percentile_ranks.groupby([rows["era"], rows["id"]]):
            yield *key, len(group), group.mean()

    def meta_blend_sweep(self):
        for name, rows in self._rows.merge(self._meta).dropna().groupby("experiment"):
            pred_ranks, meta_ranks = (
                rows.groupby("era")[c].rank() for c in ("prediction", "meta_model")
            )
            for weight in (0.0, 0.25, 0.5, 0.75, 1.0):
                blended = rows.assign(
                    prediction=weight * pred_ranks + (1 - weight) * meta_ranks
                )
                yield name, weight, *scorecard(era_corrs(blended))

    def greedy_ensemble(self):
        ranks, rank_sum = self._side_by_side().groupby("era").rank(), 0
        for step in range(1, 6):
            blends = (
                (rank_sum + ranks[name]).rename("prediction").reset_index()
                for name in ranks
            )
            means = pd.Series(
                [scorecard(era_corrs(blend))[1] for blend in blends], ranks.columns
            )
            best = (means >= means.max() - 1e-9).idxmax()
            rank_sum += ranks[best]
            yield step, best, means[best]

    def feature_ablation(self):
        def mean_corr(rows: pd.DataFrame) -> float:
            return scorecard(
                era_corrs(
                    rows.assign(prediction=brute_force.predictions(self._model, rows))
                )
            )[1]

        rows = brute_force.prepare_validation(self._held_out, self._train)
        for name in self._model["feature_names"]:
            baseline = mean_corr(rows)
            ablated = mean_corr(rows.assign(**{name: None}))
            yield name, baseline, ablated, baseline - ablated

    def rmse_by_boosting_round(self):
        for split, panel in (("train", self._train), ("validation", self._validation)):
            rows = panel.dropna(subset="target")
            for n_trees in range(len(self._model["trees"]) + 1):
                errors = (
                    brute_force.predictions(self._model, rows, n_trees) - rows["target"]
                )
                yield split, n_trees, len(rows), (errors**2).mean() ** 0.5

    def pair_batch_replies(self):
        known_row = tuple(self._held_out.loc[0, ["id", "era", "target"]])
        request_rows = [
            known_row,
            ("unknown", None, None),
            known_row,
            (None, None, None),
        ]
        responses = {
            0: [1.0, 2.0, 3.0, 4.0],
            1: [0.5, None, None, None],
            2: [1.0, None, 3.0, 4.0],
        }
        for batch, position in itertools.product(range(9), range(4)):
            yield batch, position, *request_rows[position], responses.get(
                batch, [None] * 4
            )[position]


@pytest.fixture(scope="module")
def expected(odd_tables) -> Expected:
    return Expected(odd_tables)


@pytest.mark.parametrize(
    "name", [name for name in vars(Expected) if not name.startswith("_")]
)
def test_job_matches_pandas(spark, odd_dir, expected, name):
    rows = [
        [None if cell != cell else cell for cell in row]
        for row in getattr(expected, name)()
    ]
    assert_same_rows(JOBS[name](spark, odd_dir), rows, tolerance=1e-8)


@pytest.mark.parametrize("chosen, place", [(None, 2), ("unused", 3)])
def test_feature_contributions_match_brute_force_shapley_values(
    spark, odd_dir, odd_tables, chosen, place
):
    model = odd_tables["stored_models"].to_pylist()[place]
    live = odd_tables["live_downloads"].to_pylist()
    latest = max((row["round_no"], row["fetched_at"]) for row in live)
    rows = list(
        {
            r["id"]: r for r in live if (r["round_no"], r["fetched_at"]) == latest
        }.values()
    )
    shapley_values = brute_force.shapley_values(
        model, rows, odd_tables["train_panel"].to_pylist()
    )
    predictions = brute_force.predictions(model, pd.DataFrame(rows))
    expected_rows = [
        (
            row["round_no"],
            row["id"],
            name,
            row[name],
            float(contributions[position]),
            baseline,
            prediction,
        )
        for row, (baseline, contributions), prediction in zip(
            rows, shapley_values, predictions
        )
        for position, name in enumerate(model["feature_names"])
    ]
    assert_same_rows(
        JOBS["explain_live_predictions"](spark, odd_dir, model=chosen), expected_rows
    )
