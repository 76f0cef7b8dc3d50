"""DuckDB SQL fragments shared by the reference queries.

They follow the definitions as directly as SQL allows and are not optimized for performance. A
relation is a table name or a parenthesized subquery.
"""

from erapanel.functions.normal import radius_sql, upper_quantile_sql

FEATURES = [f"feature_{number:02d}" for number in range(1, 65)]
# The small feature set of version v5.0, in manifest order.
SMALL_FEATURE_SET = [
    f"feature_{number:02d}" for number in (41, 7, 23, 58, 2, 36, 15, 62, 29, 11, 50, 19)
]

ALL_COLUMNS = ", ".join(FEATURES)
SMALL_COLUMNS = ", ".join(SMALL_FEATURE_SET)
SMALL_FEATURES_NOT_NULL = " AND ".join(
    f"{name} IS NOT NULL" for name in SMALL_FEATURE_SET
)


def present(column: str) -> str:
    return f"if(isnan({column}), NULL, {column})"


def downsample_eras(relation: str) -> str:
    return (
        f"(SELECT * FROM {relation} QUALIFY dense_rank() OVER (ORDER BY era) % 4 = 1)"
    )


def join_meta_model(relation: str) -> str:
    return f"""(
        SELECT own.*, {present("meta_model")} AS meta_model
        FROM {relation} own LEFT JOIN meta_predictions USING (id))"""


def feature_array(names_expr: str) -> str:
    """Build an array of doubles from the features named in the SQL list `names_expr`."""
    position = f"list_position({FEATURES}, name)"
    return f"list_transform({names_expr}, lambda name: [{ALL_COLUMNS}][{position}]::DOUBLE)"


def unpivot_columns(relation: str, columns: list[str]) -> str:
    """Unpivot `columns` to long format, with the column name in `name` and its value in `cell`."""
    value_exprs = ", ".join(f"{name}::DOUBLE" for name in columns)
    return f"(SELECT *, unnest({columns}) AS name, unnest([{value_exprs}]) AS cell FROM {relation})"


TRAIN = f"(SELECT * REPLACE ({present('target')} AS target) FROM train_panel)"
HELD_OUT = f"(SELECT * REPLACE ({present('target')} AS target) FROM validation_panel)"
VALIDATION = f"(SELECT * FROM {HELD_OUT} WHERE data_type = 'validation')"
PREPARED_TRAIN = downsample_eras(TRAIN)
PREPARED_VALIDATION = f"""(
    SELECT * FROM {downsample_eras(VALIDATION)}
    WHERE coalesce(era::INT - (SELECT max(era)::INT FROM {PREPARED_TRAIN}), -1) NOT BETWEEN 0 AND 3)
"""
PREDICTIONS = f"""(
    SELECT DISTINCT experiment, id, era,
        {present("prediction")} AS prediction, {present("target")} AS target
    FROM experiment_predictions)"""
NON_NULL_PREDICTIONS = f"(SELECT * FROM {PREDICTIONS} WHERE prediction IS NOT NULL)"
LABELED_PREDICTIONS = f"(SELECT * FROM {NON_NULL_PREDICTIONS} WHERE target IS NOT NULL)"
LATEST_DOWNLOADS = """(
    SELECT DISTINCT * FROM live_downloads
    QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY round_no))"""


def deployed_model(skip: int = 0) -> str:
    return f"""(
        SELECT * FROM stored_models WHERE deployed_at IS NOT NULL
        ORDER BY deployed_at DESC, model_name DESC LIMIT 1 OFFSET {skip})"""


def average_rank(column: str, group_keys: str) -> str:
    min_rank = f"rank() OVER (PARTITION BY {group_keys} ORDER BY {column} NULLS LAST)"
    tie_count = f"nullif(count({column}) OVER (PARTITION BY {group_keys}, {column}), 0)"
    return f"({min_rank} + ({tie_count} - 1) / 2)"


def unit_rank(column: str, group_keys: str) -> str:
    return f"({average_rank(column, group_keys)} - 0.5) / count({column}) OVER (PARTITION BY {group_keys})"


def with_normal_scores(
    relation: str, column: str, group_keys: str, output_col: str
) -> str:
    return f"""(
        SELECT * EXCLUDE (unit, tail, radius),
            sign(unit - 0.5) * {upper_quantile_sql("tail", "radius")} AS {output_col}
        FROM (SELECT *, least(unit, 1 - unit) AS tail, {radius_sql("tail")} AS radius
            FROM (SELECT *, {unit_rank(column, group_keys)} AS unit FROM {relation})))"""


def signed_power(value: str) -> str:
    return f"sign({value}) * pow(abs({value}), 1.5)"


def pearson(x: str, y: str) -> str:
    non_null_filter = f"FILTER ({x} IS NOT NULL AND {y} IS NOT NULL)"
    has_variance = " AND ".join(
        f"min({col}) {non_null_filter} < max({col}) {non_null_filter}" for col in (x, y)
    )
    return f"CASE WHEN {has_variance} THEN corr({x}, {y}) END"


def era_corr(relation: str, group_keys: str) -> str:
    centered = f"""(
        SELECT {group_keys}, if(target IS NULL, NULL, prediction) AS paired,
            target - avg(target) OVER (PARTITION BY {group_keys}) AS centered
        FROM {relation})"""
    return f"""(
        SELECT {group_keys}, count(paired) AS n_rows,
            {pearson(signed_power("g"), signed_power("centered"))} AS score
        FROM {with_normal_scores(centered, "paired", group_keys, "g")} GROUP BY {group_keys})"""


def orthogonalize(relation: str, group_keys: str) -> str:
    non_null_rows = f"(SELECT * FROM {relation} WHERE prediction IS NOT NULL AND meta_model IS NOT NULL)"
    return f"""(
        SELECT *, p - m * sum(p * m) OVER peers / nullif(sum(m * m) OVER peers, 0) AS residual,
            target - avg(target) OVER peers AS centered
        FROM {with_normal_scores(with_normal_scores(non_null_rows, "prediction", group_keys, "p"), "meta_model", group_keys, "m")}
        WINDOW peers AS (PARTITION BY {group_keys}))"""


def era_mmc(relation: str, group_keys: str) -> str:
    return f"""(
        SELECT {group_keys}, count(*) AS n_rows, avg(4 * centered * residual) AS score
        FROM {orthogonalize(f"(SELECT * FROM {relation} WHERE target IS NOT NULL)", group_keys)}
        GROUP BY {group_keys})"""


def drawdowns(scores: str, group_keys: str) -> str:
    running_window = f"OVER (PARTITION BY {group_keys} ORDER BY era)"
    return f"""(
        SELECT *, max(cumulative) {running_window} AS peak, peak - cumulative AS drawdown
        FROM (SELECT *, sum(score) {running_window} AS cumulative FROM {scores}))"""


def scorecards(scores: str, group_keys: str) -> str:
    return f"""(
        SELECT {group_keys}, count(score) AS n_eras, avg(score) AS mean, stddev_pop(score) AS std,
            CASE WHEN std >= 1e-9 THEN mean / std END AS sharpe, max(drawdown) AS max_drawdown
        FROM {drawdowns(scores, group_keys)} GROUP BY {group_keys})"""


def metric_scorecards(relation: str, key_col: str, keys_relation: str) -> str:
    """Build CORR and MMC scorecards for every value of `key_col` in `keys_relation`."""
    scores = f"""(
        WITH joined AS MATERIALIZED {join_meta_model(relation)}
        SELECT {key_col}, 'corr' AS metric, era, score FROM {era_corr("joined", f"{key_col}, era")}
        UNION ALL SELECT {key_col}, 'mmc', era, score FROM {era_mmc(
            "(SELECT * FROM joined WHERE complete)", f"{key_col}, era")}
        UNION ALL SELECT DISTINCT {key_col}, unnest(['corr', 'mmc']), NULL, NULL FROM {keys_relation})"""
    return scorecards(scores, f"{key_col}, metric")


def with_tree_predictions(relation: str) -> str:
    """Add `leaves` and `prediction` to rows with a `model_name` and feature values in `cells`."""
    return f"""(
        WITH RECURSIVE
        inputs AS MATERIALIZED (SELECT *, row_number() OVER () AS input_no FROM {relation}),
        nodes AS MATERIALIZED (
            SELECT model_name, tree_no, generate_subscripts(tree, 1) - 1 AS node_no,
                unnest(tree, recursive := true)
            FROM (SELECT model_name, generate_subscripts(trees, 1) AS tree_no, unnest(trees) AS tree
                FROM stored_models)),
        walk AS (
            SELECT input_no, cells, model_name, tree_no, node_no
            FROM inputs JOIN nodes USING (model_name) WHERE node_no = 0
            UNION ALL
            SELECT input_no, cells, model_name, tree_no,
                CASE WHEN {present("cells[feature_pos + 1]")} IS NULL THEN if_missing
                    WHEN cells[feature_pos + 1] < threshold THEN if_less ELSE if_not_less END
            FROM walk JOIN nodes USING (model_name, tree_no, node_no) WHERE leaf_value IS NULL),
        ends AS (
            SELECT input_no, list(leaf_value ORDER BY tree_no) AS leaves
            FROM walk JOIN nodes USING (model_name, tree_no, node_no)
            WHERE leaf_value IS NOT NULL GROUP BY input_no)
        SELECT inputs.*, leaves, base_score, base_score + list_sum(leaves) AS prediction
        FROM inputs LEFT JOIN ends USING (input_no) LEFT JOIN stored_models USING (model_name))"""


def model_inputs(relation: str, models: str) -> str:
    """Cross join panel rows with models, putting each model's feature vector in `cells`."""
    return f"""(
        SELECT * EXCLUDE ({ALL_COLUMNS}), {feature_array("feature_names")} AS cells,
            list_count(cells) = len(cells) AS complete
        FROM (SELECT *, unnest((SELECT list(model_name) FROM {models})) AS model_name FROM {relation})
        JOIN (SELECT model_name, feature_names FROM stored_models) USING (model_name))"""


def scored(relation: str, models: str = deployed_model()) -> str:
    return with_tree_predictions(model_inputs(relation, models))


def score_as_deployed(downloads: str) -> str:
    return with_tree_predictions(
        f"""(
        SELECT round_no, fetched_at, id, model_name, {feature_array("feature_names")} AS cells
        FROM (
            SELECT *, (
                SELECT model_name FROM stored_models WHERE deployed_at <= fetched_at
                ORDER BY deployed_at DESC, model_name DESC LIMIT 1) AS model_name
            FROM {downloads})
        LEFT JOIN (SELECT model_name, feature_names FROM stored_models) USING (model_name))"""
    )
