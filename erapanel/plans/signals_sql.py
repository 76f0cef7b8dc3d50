"""DuckDB SQL reference queries for the jobs in `signals`."""

from erapanel.plans import sql_parts as sql

_GROUP_KEYS = "experiment, era"
_PAIR_KEYS = "experiment_a, experiment_b"

ERA_RANK = f"""
    SELECT experiment, id, era, {sql.unit_rank("prediction", _GROUP_KEYS)} AS unit_rank
    FROM {sql.PREDICTIONS}"""

ERA_GAUSSIANIZE = f"""
    SELECT experiment, id, era, gaussian, {sql.signed_power("gaussian")} AS powered
    FROM {sql.with_normal_scores(sql.PREDICTIONS, "prediction", _GROUP_KEYS, "gaussian")}"""

ERA_CENTER_TARGET = f"""
    SELECT *, {sql.signed_power("centered")} AS powered
    FROM (SELECT id, era, target - avg(target) OVER (PARTITION BY era) AS centered FROM {sql.TRAIN})
"""

ERA_ORTHOGONALIZE = f"""
    SELECT experiment, id, era, residual
    FROM {sql.orthogonalize(sql.join_meta_model(sql.PREDICTIONS), _GROUP_KEYS)}"""

# Shift predictions towards zero because DuckDB's `corr` loses precision at large offsets.
FEATURE_EXPOSURE = f"""
    SELECT experiment, era, count(exposure) AS n_features, max(exposure) AS max_exposure,
        sqrt(avg(exposure * exposure)) AS rms_exposure
    FROM (
        SELECT experiment, era, abs({sql.pearson("shifted", "cell")}) AS exposure
        FROM (
            SELECT *, prediction - min(prediction) OVER (PARTITION BY {_GROUP_KEYS}) AS shifted
            FROM {sql.NON_NULL_PREDICTIONS})
        JOIN (SELECT id, name, cell FROM {sql.unpivot_columns("validation_panel", sql.FEATURES)})
            USING (id)
        GROUP BY experiment, era, name)
    GROUP BY experiment, era"""

EXPERIMENT_AGREEMENT = f"""
    WITH shared AS (
        SELECT a.experiment AS experiment_a, b.experiment AS experiment_b, era,
            a.prediction AS x, b.prediction AS y
        FROM {sql.NON_NULL_PREDICTIONS} a JOIN {sql.NON_NULL_PREDICTIONS} b USING (era, id)),
    per_era AS (
        SELECT {_PAIR_KEYS}, {sql.pearson("x_rank", "y_rank")} AS agreement
        FROM (
            SELECT *, {sql.average_rank("x", f"{_PAIR_KEYS}, era")} AS x_rank,
                {sql.average_rank("y", f"{_PAIR_KEYS}, era")} AS y_rank
            FROM shared)
        GROUP BY {_PAIR_KEYS}, era),
    names AS (SELECT DISTINCT experiment FROM experiment_predictions)
    SELECT {_PAIR_KEYS}, count(agreement) AS n_eras, avg(agreement) AS mean_agreement,
        min(agreement) AS min_agreement
    FROM names a(experiment_a) JOIN names b(experiment_b) ON experiment_a < experiment_b
    LEFT JOIN per_era USING ({_PAIR_KEYS}) GROUP BY {_PAIR_KEYS}"""

RANK_ENSEMBLE = f"""
    SELECT era, id, count(*) AS n_models, avg(unit_rank) AS prediction
    FROM ({ERA_RANK}) WHERE unit_rank IS NOT NULL GROUP BY era, id"""

_BLENDS = f"""(
    SELECT experiment, era, target, weight, weight * own + (1 - weight) * meta AS prediction
    FROM (
        SELECT *, unnest([0, 0.25, 0.5, 0.75, 1]::DOUBLE[]) AS weight
        FROM (
            SELECT *, {sql.average_rank("prediction", _GROUP_KEYS)} AS own,
                {sql.average_rank("meta_model", _GROUP_KEYS)} AS meta
            FROM {sql.join_meta_model(sql.LABELED_PREDICTIONS)} WHERE meta_model IS NOT NULL)))"""

META_BLEND_SWEEP = f"""
    SELECT *
    FROM {sql.scorecards(sql.era_corr(_BLENDS, f"{_GROUP_KEYS}, weight"), "experiment, weight")}"""

_ENSEMBLE_STEPS = range(1, 6)
_ENSEMBLE_STEP_TEMPLATE = f"""
    trials_{{step}} AS (
        SELECT experiment, era, id, target, members + own AS prediction
        FROM ranks JOIN members_{{before}} USING (era, id)),
    choice_{{step}} AS MATERIALIZED (
        SELECT {{step}} AS step, experiment, avg(score) AS corr_mean
        FROM {sql.era_corr("trials_{step}", _GROUP_KEYS)} GROUP BY experiment
        QUALIFY corr_mean >= max(corr_mean) OVER () - 1e-9 ORDER BY experiment LIMIT 1),
    members_{{step}} AS MATERIALIZED (
        SELECT era, id, prediction AS members
        FROM trials_{{step}} JOIN choice_{{step}} USING (experiment))"""

GREEDY_ENSEMBLE = f"""
    WITH ranks AS MATERIALIZED (
        SELECT *, {sql.average_rank("prediction", _GROUP_KEYS)} AS own
        FROM (
            SELECT * FROM {sql.LABELED_PREDICTIONS}
            QUALIFY count(*) OVER (PARTITION BY era, id, target)
                = (SELECT count(DISTINCT experiment) FROM experiment_predictions))),
    members_0 AS (SELECT DISTINCT era, id, 0 AS members FROM ranks),
    {",".join(_ENSEMBLE_STEP_TEMPLATE.format(step=step, before=step - 1) for step in _ENSEMBLE_STEPS)}
    {" UNION ALL ".join(f"SELECT * FROM choice_{step}" for step in _ENSEMBLE_STEPS)}"""
