"""DuckDB SQL reference queries for the jobs in `experiments`."""

from erapanel.plans import sql_parts as sql

_GROUP_KEYS = "experiment, era"
_CORR = sql.era_corr(sql.PREDICTIONS, _GROUP_KEYS)
_NON_NULL_SCORES = (
    f"(SELECT experiment, era, score FROM {_CORR} WHERE score IS NOT NULL)"
)

PER_ERA_CORR = f"SELECT * FROM {_CORR}"

PER_ERA_MMC = (
    f"SELECT * FROM {sql.era_mmc(sql.join_meta_model(sql.PREDICTIONS), _GROUP_KEYS)}"
)

_COMPLETE_PREDICTIONS = f"(SELECT *, true AS complete FROM {sql.PREDICTIONS})"

EXPERIMENT_SCORECARDS = f"""
    SELECT * FROM {sql.metric_scorecards(_COMPLETE_PREDICTIONS, "experiment", "experiment_predictions")}"""

DRAWDOWN_SERIES = f"SELECT * FROM {sql.drawdowns(_NON_NULL_SCORES, 'experiment')}"

ROLLING_SCORECARDS = f"""
    SELECT experiment, era, mean, std, CASE WHEN std >= 1e-9 THEN mean / std END AS sharpe,
        earlier_mean, coalesce(earlier_mean - mean > 1e-9, false) AS degraded
    FROM (
        SELECT experiment, era, avg(score) OVER recent AS mean,
            stddev_pop(score) OVER recent AS std,
            if(count(*) OVER earlier = 12, avg(score) OVER earlier, NULL) AS earlier_mean
        FROM {_NON_NULL_SCORES}
        WINDOW recent AS (PARTITION BY experiment ORDER BY era ROWS 11 PRECEDING),
            earlier AS (
                PARTITION BY experiment ORDER BY era ROWS BETWEEN 23 PRECEDING AND 12 PRECEDING)
        QUALIFY count(*) OVER recent = 12)"""

_SCORES_WITH_OFFSET = f"""(
    SELECT *, ((dense_rank() OVER (ORDER BY era) - 1) % 4)::INT AS era_offset
    FROM {_CORR} WHERE regexp_full_match(era, '[0-9]{{4}}'))"""

ERA_OFFSET_SCORECARDS = (
    f"SELECT * FROM {sql.scorecards(_SCORES_WITH_OFFSET, 'experiment, era_offset')}"
)

EXPERIMENT_RMSE = f"""
    SELECT experiment, count(prediction - target) AS n_rows,
        sqrt(avg(pow(prediction - target, 2))) AS rmse,
        stddev_pop(target) FILTER (prediction IS NOT NULL) AS baseline_rmse
    FROM {sql.PREDICTIONS} GROUP BY experiment"""

EXPERIMENT_ACCURACY = f"""
    SELECT *, n_correct / n_rows AS level_accuracy,
        sum(n_correct) OVER levels / sum(n_rows) OVER levels AS accuracy
    FROM (
        SELECT experiment, target, count(*) AS n_rows,
            count(*) FILTER (prediction = target) AS n_correct
        FROM {sql.LABELED_PREDICTIONS} GROUP BY experiment, target)
    WINDOW levels AS (PARTITION BY experiment)"""

BEST_CANDIDATE = f"""
    WITH shared AS (
        SELECT * FROM {sql.LABELED_PREDICTIONS}
        QUALIFY count(*) OVER (PARTITION BY era, id)
            = (SELECT count(DISTINCT experiment) FROM experiment_predictions)),
    folds AS (
        SELECT experiment, fold, count(*) AS n, sqrt(avg(pow(prediction - target, 2))) AS rmse
        FROM (
            SELECT *, ntile(3) OVER (PARTITION BY experiment ORDER BY era, id) AS fold FROM shared)
        GROUP BY experiment, fold),
    candidates AS MATERIALIZED (
        SELECT experiment, sum(n)::BIGINT AS n_rows, list(rmse ORDER BY fold) AS fold_rmse,
            avg(rmse) AS mean_rmse
        FROM folds GROUP BY experiment HAVING sum(n) >= 3)
    SELECT *, experiment = (
        SELECT min(experiment) FROM candidates
        WHERE mean_rmse - 1e-9 <= (SELECT min(mean_rmse) FROM candidates)) AS best
    FROM candidates"""

PER_ERA_USER_METRIC = f"""
    SELECT experiment, era, n_rows, list_avg(targets[:k]) AS bottom_mean,
        list_avg(targets[-k:]) AS top_mean, top_mean - bottom_mean AS spread
    FROM (
        SELECT experiment, era, count(*) AS n_rows, greatest(1, n_rows // 10) AS k,
            list(target ORDER BY prediction, id) AS targets
        FROM {sql.LABELED_PREDICTIONS} GROUP BY {_GROUP_KEYS})"""

RANK_DECILE_TARGETS = f"""
    SELECT experiment, decile, sum(n)::BIGINT AS n_rows, count(*) AS n_eras,
        avg(mean) AS mean_target
    FROM (
        SELECT experiment, era, decile, count(*) AS n, avg(target) AS mean
        FROM (
            SELECT *, ((10 * ({sql.average_rank("prediction", _GROUP_KEYS)} - 0.5))::BIGINT
                // count(*) OVER (PARTITION BY {_GROUP_KEYS}))::INT AS decile
            FROM {sql.LABELED_PREDICTIONS})
        GROUP BY experiment, era, decile)
    GROUP BY experiment, decile"""
