"""DuckDB SQL reference implementations of the preprocessing queries."""

from riskflow.queries.inputs_sql import (
    COLUMNS,
    COMPLETE,
    FEATURES,
    REFIT_ENCODED_FEATURES,
    HAS_FEATURES,
    IS_COMPLETE,
    ITEMS,
    MERGED,
    NUMERIC,
    TEXT,
    TYPED_RECORDS,
    each,
    freshly_encoded,
    missing,
    saved_classes,
    saved_encoding,
    sentinel,
    build_query,
    texts,
    void,
)

TEXT_CELLS = (
    f"unnest({texts(TEXT)}) AS feature, unnest([{', '.join(TEXT)}]) AS category"
)
NUMERIC_CELLS = f"""unnest({texts(NUMERIC)}) AS feature,
    unnest([{", ".join(NUMERIC)}]::DOUBLE[]) AS x"""
STD = "CASE WHEN min(x) = max(x) THEN 0 ELSE stddev_pop(x) END"

_SCALER = f"""scaler AS (
    SELECT feature, count(*) AS row_count, avg(x) AS mean, {STD} AS std,
           coalesce(nullif({STD}, 0), 1) AS scale
    FROM (SELECT {NUMERIC_CELLS} FROM complete) GROUP BY feature)"""


def _encode_per_run(name: str) -> str:
    return f"round({freshly_encoded(name, 'PARTITION BY workflow_name')}, 9) AS {name}"


def _encode_keeping_unseen(name: str) -> str:
    encoded_expr = saved_encoding(name)
    if name in TEXT:
        encoded_expr = f"coalesce({encoded_expr}, len({saved_classes(name)}))::INTEGER"
    return f"CASE WHEN NOT {missing(name)} THEN {encoded_expr} END AS {name}"


def _is_unseen(name: str) -> str:
    return f"({name} IS NOT NULL AND {saved_encoding(name)} IS NULL)::INTEGER"


CLEAN_APPLICATIONS = build_query(
    COMPLETE, f"SELECT application_id, fraud_bool, {', '.join(FEATURES)} FROM complete"
)

MISSING_VALUE_PROFILE = build_query(
    MERGED,
    f"""gaps AS (
    SELECT data_source,
           [coalesce(fraud_bool NOT IN (0, 1), true), {each(void, FEATURES)}] AS nulls,
           [false, {each(sentinel, FEATURES)}] AS sentinels
    FROM merged)""",
    f"""cells AS (
    SELECT data_source, unnest({texts(["fraud_bool", *FEATURES])}) AS column_name,
           unnest(nulls) AS is_null, unnest(sentinels) AS is_sentinel,
           list_sum((nulls || sentinels)::INTEGER[]) AS gap_count
    FROM gaps)""",
    """SELECT data_source, column_name, count(*) AS row_count,
           count(*) FILTER (is_null) AS null_count,
           count(*) FILTER (is_sentinel) AS sentinel_count,
           count(*) FILTER ((is_null OR is_sentinel) AND gap_count = 1) AS sole_cause_count
    FROM cells GROUP BY ALL""",
)

FIT_LABEL_DICTIONARY = build_query(
    COMPLETE,
    f"""SELECT feature, category,
           (row_number() OVER (PARTITION BY feature ORDER BY category) - 1)::INTEGER AS code,
           count(*) AS row_count
    FROM (SELECT {TEXT_CELLS} FROM complete) GROUP BY feature, category""",
)

FIT_FEATURE_SCALER = build_query(COMPLETE, _SCALER, "SELECT * FROM scaler")

PREPROCESS_APPLICATIONS = build_query(
    COMPLETE,
    f"SELECT application_id, fraud_bool, {REFIT_ENCODED_FEATURES} FROM complete",
)

PREPROCESSING_REPORT = build_query(
    COMPLETE,
    f"""SELECT (SELECT count(*) FROM base_applications) AS original_rows, count(*) AS cleaned_rows,
           (SELECT count(*) FROM base_applications) - count(*) AS rows_dropped,
           round_even(10000 * sum(fraud_bool) / count(*), 0) / 10000 AS fraud_rate,
           {len(TEXT)} AS categorical_features, {len(NUMERIC)} AS numerical_features,
           {len(FEATURES)} AS total_features
    FROM complete""",
)

PREPROCESS_RUN_FOLDERS = build_query(
    TYPED_RECORDS,
    f"""kept AS (
    SELECT * FROM typed_records
    WHERE object_key = 'data/raw/Base.csv' AND list_has_all(header, {texts(COLUMNS)})
      AND {IS_COMPLETE})""",
    f"SELECT workflow_name, line_no, fraud_bool, {each(_encode_per_run, FEATURES)} FROM kept",
)

ENCODE_WITH_SAVED_ENCODERS = build_query(
    ITEMS,
    """saved AS (
    SELECT encoders, scaler FROM model_versions JOIN stored_models USING (model_uri)
    WHERE model_name = 'fraud-detection-model' AND version = 1 AND len(encoders) > 0)""",
    f"""SELECT application_id, fraud_bool, {each(_encode_keeping_unseen, FEATURES)},
           {each(_is_unseen, TEXT, " + ")} AS unseen_count
    FROM (SELECT *, (SELECT encoders FROM saved) AS encoders, (SELECT scaler FROM saved) AS scaler
          FROM items WHERE EXISTS (FROM saved))""",
)

UNSEEN_CATEGORY_REPORT = build_query(
    ITEMS,
    """known AS (
    SELECT model_name, version, unnest(encoders, max_depth := 2)
    FROM model_versions JOIN stored_models USING (model_uri) WHERE status = 'READY')""",
    f"""SELECT model_name, version, feature, category, count(*) AS item_count,
           count(*) / (SELECT count(*) FROM items) AS item_share, min(submitted_at) AS first_seen_at
    FROM (SELECT submitted_at, {TEXT_CELLS} FROM items) JOIN known USING (feature)
    WHERE NOT list_contains(classes, category) GROUP BY model_name, version, feature, category""",
)

PRODUCTION_SHIFT_REPORT = build_query(
    COMPLETE,
    ITEMS,
    _SCALER,
    f"""SELECT month, feature, count(*) AS item_count,
           round(avg((x - mean) / scale), 9) AS scaled_mean,
           round(stddev_pop((x - mean) / scale), 9) AS scaled_std
    FROM (SELECT month, {NUMERIC_CELLS} FROM items WHERE {HAS_FEATURES}) JOIN scaler USING (feature)
    WHERE feature <> 'month' GROUP BY month, feature""",
)
