"""DuckDB reference queries for each streaming job's output once all input has been processed."""

from erapanel.plans import sql_parts as sql
from erapanel.plans.experiments_sql import PER_ERA_CORR
from erapanel.plans.scoring_sql import SCORE_JSON_REQUESTS

STREAM_LIVE_PREDICTIONS = f"""
    SELECT round_no, fetched_at AT TIME ZONE 'UTC' AS fetched_at, id, prediction
    FROM {sql.scored("(SELECT DISTINCT * FROM live_downloads)")}"""

STREAM_ACROSS_DEPLOYMENTS = f"""
    SELECT round_no, fetched_at AT TIME ZONE 'UTC' AS fetched_at, id, model_name, prediction
    FROM {sql.score_as_deployed("(SELECT DISTINCT * FROM live_downloads)")}"""

STREAM_ROUND_CORRECTIONS = f"""
    SELECT round_no, id, fetched_at AT TIME ZONE 'UTC' AS fetched_at, prediction
    FROM {sql.scored(sql.LATEST_DOWNLOADS)}"""

STREAM_REQUEST_SCORES = f"""
    SELECT date_trunc('hour', received_at AT TIME ZONE 'UTC') AS hour_start,
        count(DISTINCT request_id) AS n_requests, count(error) AS n_rejected,
        count(prediction) AS n_predictions, avg(prediction) AS mean_prediction
    FROM ({SCORE_JSON_REQUESTS})
    JOIN (SELECT DISTINCT request_id, received_at FROM score_requests) USING (request_id)
    GROUP BY hour_start"""

STREAM_ERA_CORR = PER_ERA_CORR

STREAM_ERA_ERRORS = f"""
    SELECT experiment, era, count(*) AS n_rows, count(*) - count(prediction) AS n_unscored,
        count(prediction - target) AS n_pairs, avg(prediction - target) AS bias,
        sqrt(avg(pow(prediction - target, 2))) AS rmse
    FROM {sql.PREDICTIONS} GROUP BY experiment, era"""
