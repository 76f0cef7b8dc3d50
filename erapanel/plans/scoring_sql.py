"""DuckDB SQL reference queries for the jobs in `scoring`."""

from erapanel.plans import sql_parts as sql

_CURRENT_DOWNLOAD = f"""(
    SELECT * FROM {sql.LATEST_DOWNLOADS} QUALIFY round_no = max(round_no) OVER ())"""

LAND_LIVE_ROUNDS = f"""
    SELECT round_no, count(*) AS n_rows, round_no = max(round_no) OVER () AS is_current
    FROM {sql.LATEST_DOWNLOADS} GROUP BY round_no"""

REFRESH_LIVE_FEATURES = f"""
    SELECT round_no, id, [{sql.ALL_COLUMNS}]::DOUBLE[] AS features FROM {_CURRENT_DOWNLOAD}"""

SCORE_LIVE_ROUND = (
    f"SELECT round_no, id, prediction FROM {sql.scored(_CURRENT_DOWNLOAD)}"
)

BACKFILL_ROUND_PREDICTIONS = f"""
    SELECT round_no, id, model_name, prediction FROM {
        sql.score_as_deployed(sql.LATEST_DOWNLOADS)
    }"""

BULK_SCORE = f"SELECT id, era, prediction, target FROM {sql.scored(sql.HELD_OUT)}"

_LATEST_MODEL = (
    "(SELECT * FROM stored_models ORDER BY trained_at DESC, model_name DESC LIMIT 1)"
)

PREDICT_IN_BATCHES = (
    f"SELECT id, era, prediction FROM {sql.scored('train_panel', _LATEST_MODEL)}"
)

_NUMBER_TYPES = "['BIGINT', 'UBIGINT', 'DOUBLE', 'NULL']"

PAIR_BATCH_REPLIES = f"""
    SELECT batch_id, (place - 1)::INT AS row_pos, id, era, target, numbers[place] AS prediction
    FROM (
        SELECT batch_id, unnest(row_ids) AS id, generate_subscripts(row_ids, 1) AS place,
            CASE WHEN json_type(parsed) = 'ARRAY'
                AND NOT regexp_matches(reply, '(?i)nan|inf|,\\s*]')
                AND list_has_all({_NUMBER_TYPES}, json_type(parsed, '$[*]'))
            THEN try_cast(parsed AS DOUBLE[]) END AS numbers
        FROM (SELECT DISTINCT *, try_cast(reply AS JSON) AS parsed FROM batch_replies))
    LEFT JOIN {sql.HELD_OUT} USING (id)"""

_REQUESTS = """(
    SELECT * FROM (SELECT DISTINCT * FROM score_requests)
    LEFT JOIN (SELECT model_name, feature_names FROM stored_models) USING (model_name))"""


def _responses_sql(validation_query: str) -> str:
    valid_rows = """(
        SELECT request_id, model_name, generate_subscripts(matrix, 1) - 1 AS row_pos,
            unnest(matrix) AS cells
        FROM checked WHERE error IS NULL)"""
    return f"""
        WITH checked AS MATERIALIZED ({validation_query})
        SELECT request_id, row_pos::INT AS row_pos, prediction, NULL::VARCHAR AS error
        FROM {sql.with_tree_predictions(valid_rows)}
        UNION ALL SELECT request_id, -1, NULL, error FROM checked WHERE error IS NOT NULL"""


SCORE_JSON_REQUESTS = _responses_sql(f"""
    SELECT request_id, model_name, try_cast(parsed AS DOUBLE[][]) AS matrix,
        CASE WHEN content_type IS DISTINCT FROM 'application/json' THEN 'content_type'
            WHEN feature_names IS NULL THEN 'model'
            WHEN list_distinct(json_type(parsed, '$[*]')) = ['ARRAY']
                AND list_has_all({_NUMBER_TYPES}, json_type(parsed, '$[*][*]'))
                AND NOT regexp_matches(body, '(?i:inf)|nan|-NaN|,\\s*]')
                AND list_bool_and([len(cells) = len(feature_names) FOR cells IN matrix])
            THEN NULL ELSE 'body' END AS error
    FROM (SELECT *, try_cast(body AS JSON) AS parsed FROM {_REQUESTS})""")

_CSV_FIELD_PATTERN = r"([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)?"

SCORE_CSV_REQUESTS = _responses_sql(rf"""
    SELECT request_id, model_name,
        [[try_cast(field AS DOUBLE) FOR field IN line] FOR line IN fields] AS matrix,
        CASE WHEN feature_names IS NULL THEN 'model'
            WHEN list_bool_and([len(line) = len(feature_names) FOR line IN fields])
                AND list_bool_and([regexp_full_match(x, '{_CSV_FIELD_PATTERN}') FOR x IN flatten(fields)])
            THEN NULL ELSE 'body' END AS error
    FROM (
        SELECT *, [line FOR line IN string_split_regex(body, '\r?\n') IF line <> ''] AS lines,
            if(lines[1] = array_to_string(feature_names, ','), lines[2:], lines) AS data_lines,
            [string_split(line, ',') FOR line IN data_lines] AS fields
        FROM {_REQUESTS} WHERE content_type = 'text/csv')""")
