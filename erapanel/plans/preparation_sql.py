"""DuckDB SQL reference queries for the jobs in `preparation`."""

from erapanel.plans import sql_parts as sql

PREPARE_TRAIN_SET = (
    f"SELECT id, era, target, {sql.SMALL_COLUMNS} FROM {sql.PREPARED_TRAIN}"
)

PREPARE_VALIDATION_SET = f"""
    SELECT id, era, target, {sql.SMALL_COLUMNS} FROM {sql.PREPARED_VALIDATION}"""

EXPORT_TRAINING_MATRIX = f"""
    SELECT target, {", ".join(f"{name}::DOUBLE AS {name}" for name in sql.SMALL_FEATURE_SET)}
    FROM {sql.PREPARED_TRAIN}"""

PUBLISH_DATASET_VERSION = f"""
    SELECT 'v5.0' AS data_version, split, era, count(*) AS n_rows, count(target) AS n_targets,
        count(target) FILTER ({sql.SMALL_FEATURES_NOT_NULL}) AS n_complete,
        coalesce(sum(target), 0) AS target_sum
    FROM (SELECT 'train' AS split, * FROM {sql.PREPARED_TRAIN}
        UNION ALL SELECT 'validation', * FROM {sql.PREPARED_VALIDATION})
    GROUP BY split, era"""

_NUMBER_PATTERN = r"(?i)[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity)"
_PARSED_COLUMNS = ", ".join(
    f"CASE WHEN regexp_full_match(fields[{position}], '{_NUMBER_PATTERN}') "
    f"THEN try_cast(fields[{position}] AS DOUBLE) END AS {name}"
    for position, name in enumerate(["target", *sql.SMALL_FEATURE_SET], start=1)
)

READ_TRAINING_CSV = rf"""
    SELECT file_path, line_no, well_formed, {_PARSED_COLUMNS}
    FROM (
        SELECT *, string_split(line_text, ',') AS parts, len(parts) = 13 AS well_formed,
            if(well_formed, list_transform(parts, lambda x: trim(x, E' \t\r')), NULL) AS fields
        FROM training_csv_lines
        WHERE starts_with(file_path, 'data/v5.0/train/') AND ends_with(file_path, '.csv')
            AND line_no <> 1 AND trim(line_text, E' \t\r') <> '')"""

EMBARGO_FOLLOWING_ERAS = f"""
    SELECT id, era, target FROM {sql.VALIDATION}
    WHERE coalesce(era::INT - (SELECT max(era)::INT FROM train_panel), 0) NOT BETWEEN 1 AND 4"""

COMPLETE_FEATURE_MATRIX = f"""
    SELECT id, era, target, {sql.feature_array("names")} AS features
    FROM (
        SELECT *, (
            SELECT json_extract_string(manifest_json, '$.feature_sets.medium[*]')
            FROM feature_manifests WHERE data_version = 'v5.0') AS names
        FROM {sql.TRAIN})
    WHERE target IS NOT NULL AND list_count(features) = len(features)"""

ATTACH_META_MODEL = (
    f"SELECT id, era, target, meta_model FROM {sql.join_meta_model(sql.VALIDATION)}"
)

ASSIGN_FOLDS = f"""
    SELECT id, era, (ntile(3) OVER (ORDER BY era, id) - 1)::INT AS fold
    FROM {sql.TRAIN} WHERE target IS NOT NULL"""

ASSIGN_CLASS_FOLDS = f"""
    SELECT id, era, target, (ntile(3) OVER (PARTITION BY target ORDER BY era, id) - 1)::INT AS fold
    FROM {sql.TRAIN} WHERE target IS NOT NULL"""
