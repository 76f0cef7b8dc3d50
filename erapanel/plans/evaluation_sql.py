"""DuckDB SQL reference queries for the jobs in `evaluation`."""

from erapanel.plans import sql_parts as sql


def _scorecards_sql(models: str) -> str:
    return sql.metric_scorecards(
        sql.scored(sql.PREPARED_VALIDATION, models), "model_name", models
    )


def _statistics_sql(models: str, value_column: str) -> str:
    return f"""(
        SELECT metric, unnest(['mean', 'std', 'sharpe', 'max_drawdown']) AS stat,
            unnest([mean, std, sharpe, max_drawdown]) AS {value_column}
        FROM {_scorecards_sql(models)})"""


EVALUATE_MODEL = (
    f"SELECT * EXCLUDE (model_name) FROM {_scorecards_sql(sql.deployed_model())}"
)

COMPARE_MODELS = f"""
    SELECT *, bool_or(degraded) OVER () AS retrain
    FROM (
        SELECT metric, stat, new_value, old_value, new_value - old_value AS delta,
            coalesce(if(stat IN ('mean', 'sharpe'), -delta, delta) > 1e-9, false) AS degraded
        FROM {_statistics_sql(sql.deployed_model(), "new_value")}
        JOIN {_statistics_sql(sql.deployed_model(skip=1), "old_value")} USING (metric, stat))"""

MODEL_LEADERBOARD = f"""
    WITH cards AS MATERIALIZED {_scorecards_sql("stored_models")}
    SELECT *, if(mean IS NULL, NULL, 1 + (
        SELECT count(*) FROM cards other
        WHERE other.metric = own.metric AND other.mean - own.mean > 1e-9))::INT AS place
    FROM cards own"""

_ABLATED_PREDICTIONS = sql.with_tree_predictions(f"""(
    SELECT * REPLACE (list_transform(cells, lambda cell, i: if(i = gone, NULL, cell)) AS cells)
    FROM (
        SELECT *, unnest(range(len(cells) + 1)) AS gone
        FROM {sql.model_inputs(sql.PREPARED_VALIDATION, sql.deployed_model())}))""")

FEATURE_ABLATION = f"""
    WITH means AS MATERIALIZED (
        SELECT gone, avg(score) AS ablated_corr
        FROM {sql.era_corr(_ABLATED_PREDICTIONS, "gone, era")} GROUP BY gone)
    SELECT *, base_corr - ablated_corr AS corr_loss
    FROM (
        SELECT feature, (SELECT ablated_corr FROM means WHERE gone = 0) AS base_corr, ablated_corr
        FROM (
            SELECT unnest(feature_names) AS feature, generate_subscripts(feature_names, 1) AS gone
            FROM {sql.deployed_model()})
        LEFT JOIN means USING (gone))"""

_SPLITS = f"""(
    SELECT 'train' AS split, * FROM {sql.TRAIN}
    UNION ALL SELECT 'validation', * FROM {sql.VALIDATION})"""

RMSE_BY_BOOSTING_ROUND = f"""
    SELECT split, n_trees::INT AS n_trees, count(target) AS n_rows,
        sqrt(avg(pow(base_score + coalesce(list_sum(leaves[:n_trees]), 0) - target, 2))) AS rmse
    FROM (
        SELECT n_trees, unnest(['train', 'validation']) AS split
        FROM (SELECT unnest(range(len(trees) + 1)) AS n_trees FROM {sql.deployed_model()}))
    LEFT JOIN {sql.scored(_SPLITS)} USING (split) GROUP BY split, n_trees"""
