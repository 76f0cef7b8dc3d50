"""DuckDB SQL reference queries for the jobs in `profiling`."""

from erapanel.plans import sql_parts as sql

_NUMERIC_COLUMNS = ["target", *sql.FEATURES]
_BOTH_PANELS = f"""(
    SELECT 'train' AS panel, * FROM {sql.TRAIN}
    UNION ALL SELECT 'validation', * FROM {sql.HELD_OUT}
    UNION ALL BY NAME SELECT unnest(['train', 'validation']) AS panel)"""


def _append_null_row(relation: str) -> str:
    """Number the rows and append a null row, so every column is reported even for empty input."""
    return f"""(
        SELECT *, row_number() OVER () AS line FROM {relation} UNION ALL BY NAME SELECT 0 AS line)"""


def _correlations_sql(relation: str, columns: list[str]) -> str:
    return f"""(
        WITH cells AS MATERIALIZED (
            SELECT line, name, cell FROM {sql.unpivot_columns(_append_null_row(relation), columns)})
        SELECT a.name AS col_a, b.name AS col_b, count(a.cell + b.cell) AS n_rows,
            {sql.pearson("a.cell", "b.cell")} AS pearson
        FROM cells a JOIN cells b USING (line) GROUP BY a.name, b.name)"""


ERA_CATALOG = f"""
    SELECT data_type, era,
        (row_number() OVER (PARTITION BY data_type ORDER BY era) - 1)::INT AS era_pos,
        count(*) AS n_rows, count(target) AS n_targets,
        (max(era) OVER (PARTITION BY data_type))::INT AS last_era
    FROM {_BOTH_PANELS} WHERE regexp_full_match(era, '[0-9]{{4}}') GROUP BY data_type, era"""

MISSING_COUNTS = f"""
    SELECT panel, name AS column_name, count(era) AS n_rows, count(era) - count(cell) AS n_missing,
        count(DISTINCT era) - count(DISTINCT era) FILTER (cell IS NOT NULL) AS n_empty_eras
    FROM {sql.unpivot_columns(_BOTH_PANELS, _NUMERIC_COLUMNS)} GROUP BY panel, name"""

VALIDATION_CORRELATION_MATRIX = f"""
    SELECT * FROM {_correlations_sql(sql.downsample_eras(sql.VALIDATION), ["target", *sql.SMALL_FEATURE_SET])}"""

APPROX_CORRELATION_MATRIX = f"""
    SELECT col_a, col_b, pearson FROM {_correlations_sql(sql.TRAIN, _NUMERIC_COLUMNS)} WHERE col_a < col_b"""

FEATURE_GROUPS = f"""
    WITH RECURSIVE
    links AS MATERIALIZED (
        SELECT col_a, col_b FROM {_correlations_sql(sql.TRAIN, sql.FEATURES)}
        WHERE col_a <> col_b AND abs(pearson) >= 0.7),
    reach AS (
        SELECT feature, feature AS other FROM (SELECT unnest({sql.FEATURES}) AS feature)
        UNION SELECT feature, col_b FROM reach JOIN links ON other = col_a)
    SELECT feature, min(other) AS group_name, count(*) AS group_size,
        (SELECT count(*) FROM links WHERE col_a = feature) AS n_links
    FROM reach GROUP BY feature"""

_FEATURES_AS_PREDICTIONS = f"""(
    SELECT name AS feature, era, cell AS prediction, target
    FROM {sql.unpivot_columns(_append_null_row(sql.TRAIN), sql.FEATURES)})"""

FEATURE_SCORECARDS = f"""
    SELECT *
    FROM {sql.scorecards(sql.era_corr(_FEATURES_AS_PREDICTIONS, "feature, era"), "feature")}"""

LIVE_FEATURE_DRIFT = f"""
    WITH live AS (
        SELECT round_no, name, cell, count(*) AS n,
            n / sum(n) OVER (PARTITION BY round_no, name) AS share
        FROM {sql.unpivot_columns(sql.LATEST_DOWNLOADS, sql.FEATURES)} GROUP BY round_no, name, cell),
    trained AS (
        SELECT name, cell, count(*) / sum(count(*)) OVER (PARTITION BY name) AS share
        FROM {sql.unpivot_columns("train_panel", sql.FEATURES)} GROUP BY name, cell),
    gaps AS (
        SELECT round_no, name, cell, sum(n) AS n, sum(share) AS gap
        FROM (SELECT * FROM live
            UNION ALL SELECT round_no, name, cell, 0, -share
            FROM trained JOIN (SELECT DISTINCT round_no, name FROM live) USING (name))
        GROUP BY round_no, name, cell)
    SELECT round_no, name AS feature, sum(n)::BIGINT AS n_rows,
        sum(if(cell IS NULL, n, 0))::BIGINT AS n_missing, sum(abs(gap)) / 2 AS distance
    FROM gaps GROUP BY round_no, name"""

META_MODEL_COVERAGE = f"""
    SELECT era, count(*) AS n_rows,
        count(*) FILTER (id IN (SELECT id FROM meta_predictions)) AS n_matched,
        count(target) AS n_corr,
        count(target + meta_model) FILTER ({sql.SMALL_FEATURES_NOT_NULL}) AS n_mmc
    FROM {sql.join_meta_model(sql.VALIDATION)} GROUP BY era"""
