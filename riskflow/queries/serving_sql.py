"""The scoring and serving queries in DuckDB SQL."""

from riskflow.queries.inputs_sql import (
    FEATURES,
    HAS_FEATURES,
    ITEMS,
    PROBABILITIES,
    each,
    metrics,
    number,
    saved_encoding,
    build_query,
    texts,
)

_IS_SERVED_VERSION = "model_name = 'fraud-detection-model' AND version = 1"


def _build_scored_cte(condition: str) -> str:
    """Build the ``scored`` CTE: all items scored by each stored version matching ``condition``."""
    return f"""{ITEMS}, chosen AS MATERIALIZED (
    SELECT * FROM model_versions JOIN stored_models USING (model_uri) WHERE {condition}),
encoded AS MATERIALIZED (
    SELECT application_id AS id, submitted_at, fraud_bool, model_uri,
           [{each(saved_encoding, FEATURES)}]::DOUBLE[] AS x, {HAS_FEATURES} AS whole
    FROM (SELECT *, unnest((SELECT list(DISTINCT model_uri) FROM chosen)) AS model_uri FROM items)
    JOIN (SELECT model_uri, encoders, scaler FROM stored_models) USING (model_uri)),
vectors AS MATERIALIZED (SELECT * FROM encoded WHERE whole AND list_count(x) = len(x)),
{PROBABILITIES},
scored AS MATERIALIZED (
    SELECT *, id AS application_id, (probability > 0.5)::INTEGER AS prediction,
           CASE WHEN NOT whole THEN 'missing' WHEN probability IS NULL THEN 'unseen'
                ELSE 'scored' END AS outcome
    FROM encoded LEFT JOIN probabilities USING (id, model_uri))"""


SCORED_BY_SERVED_VERSION = _build_scored_cte(
    f"{_IS_SERVED_VERSION} AND status = 'READY'"
)

_VERSION_JOIN_CONDITION = """v.model_name = r.model_name AND v.version =
    CASE WHEN r.model_version SIMILAR TO '[0-9]+' THEN TRY_CAST(r.model_version AS BIGINT) END"""

_RECORDS = f"""requests AS MATERIALIZED (
    SELECT DISTINCT *,
           if(json_valid(body), json_extract(body, '$.dataframe_records[*]'), NULL) AS records
    FROM serving_requests),
request_records AS MATERIALIZED (
    SELECT request_id, record_no::INTEGER AS record_no,
           json_extract_string(record, {texts(f"$.{name}" for name in FEATURES)}) AS given
    FROM (SELECT request_id, unnest(records) AS record, generate_subscripts(records, 1) AS record_no
          FROM requests WHERE len(list_filter(records, lambda r: NOT coalesce(
              json_type(r) = 'OBJECT', false))) = 0)),
numbers AS MATERIALIZED (
    SELECT *, list_transform(given, lambda g: {number("g")}) AS x FROM request_records)"""

RESPONSES = f"""{_RECORDS}, outcomes AS MATERIALIZED (
    SELECT r.request_id, received_at, model_uri,
           CASE WHEN status IS NULL THEN 'not_found' WHEN status <> 'READY' THEN 'not_ready'
                WHEN model_uri NOT IN (SELECT model_uri FROM stored_models) THEN 'no_model'
                WHEN sound IS NULL THEN 'bad_body' WHEN NOT sound THEN 'bad_record'
                ELSE 'ok' END AS outcome
    FROM requests r LEFT JOIN model_versions v ON {_VERSION_JOIN_CONDITION}
    LEFT JOIN (SELECT request_id, bool_and(list_count(x) = len(x)) AS sound
               FROM numbers GROUP BY request_id) n ON n.request_id = r.request_id),
vectors AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY request_id, record_no) AS id
    FROM outcomes JOIN numbers USING (request_id) WHERE outcome = 'ok'),
{PROBABILITIES},
responses AS (
    SELECT request_id, received_at, record_no, outcome, probability,
           (probability > 0.5)::INTEGER AS prediction
    FROM vectors JOIN probabilities USING (id)
    UNION ALL
    SELECT request_id, received_at, 0, outcome, NULL, NULL FROM outcomes WHERE outcome <> 'ok')"""

BATCH_SCORE_PRODUCTION = build_query(
    SCORED_BY_SERVED_VERSION,
    "SELECT application_id, outcome, probability, prediction FROM scored",
)

BACKTEST_STORED_VERSIONS = build_query(
    _build_scored_cte("status = 'READY'"),
    """judged AS (
    SELECT model_uri, fraud_bool AS y, probability AS p FROM scored
    WHERE outcome = 'scored' AND fraud_bool IN (0, 1))""",
    metrics("judged", "model_uri"),
    """SELECT model_name, version, coalesce(row_count, 0) AS scored_rows,
           (SELECT count(*) FROM scored s WHERE s.model_uri = chosen.model_uri
            AND outcome = 'unseen' AND fraud_bool IN (0, 1)) AS skipped_rows,
           coalesce(recall, 0) AS recall, coalesce("precision", 0) AS "precision", roc_auc, log_loss
    FROM chosen LEFT JOIN metrics USING (model_uri)""",
)

VERSION_DISAGREEMENT = build_query(
    _build_scored_cte("model_name = 'fraud-detection-model' AND status = 'READY'"),
    """compared AS (
    SELECT b.model_uri, a.prediction AS kept, b.prediction AS taken,
           abs(a.probability - b.probability) AS gap
    FROM chosen JOIN scored a USING (model_uri) JOIN scored b USING (id)
    WHERE version = 1 AND a.outcome = 'scored' AND b.outcome = 'scored')""",
    """SELECT version, count(gap) AS compared_rows,
           count(*) FILTER (kept = 1 AND taken = 1) AS both_fraud,
           count(*) FILTER (kept = 1 AND taken = 0) AS champion_only,
           count(*) FILTER (kept = 0 AND taken = 1) AS challenger_only,
           count(*) FILTER (kept = 0 AND taken = 0) AS neither,
           avg(gap) AS mean_gap, max(gap) AS max_gap
    FROM chosen LEFT JOIN compared USING (model_uri)
    WHERE version <> 1 AND EXISTS (FROM chosen WHERE version = 1) GROUP BY version""",
)

BOOSTING_ROUND_LOSSES = build_query(
    _build_scored_cte(f"{_IS_SERVED_VERSION} AND family = 'boosted'"),
    """staged AS (
    SELECT tree_no + 1 AS round_no, fraud_bool AS y,
           1 / (1 + exp(-sum(leaf) OVER (PARTITION BY id ORDER BY tree_no))) AS p
    FROM leaves JOIN vectors USING (id) WHERE fraud_bool IN (0, 1))""",
    metrics("staged", "round_no"),
    "SELECT round_no, row_count, log_loss, tp + fp AS predicted_frauds FROM metrics",
)

SERVE_INVOCATIONS = build_query(
    RESPONSES, "SELECT * EXCLUDE (received_at) FROM responses"
)

VERSION_GATE = build_query(
    """asked AS (
    SELECT coalesce(model_name, '') AS model_name, coalesce(model_version, '') AS model_version,
           count(DISTINCT request_id) AS request_count
    FROM serving_requests GROUP BY ALL)""",
    f"""SELECT r.*, version, status, current_stage, model_uri,
           CASE WHEN status IS NULL THEN 'not_found' WHEN status = 'READY' THEN 'ready'
                ELSE 'not_ready' END AS verdict
    FROM asked r LEFT JOIN model_versions v ON v.model_name <> '' AND {_VERSION_JOIN_CONDITION}""",
)

CHECK_REQUEST_SIGNATURE = build_query(
    _RECORDS,
    f"""cells AS (
    SELECT request_id, unnest({texts(FEATURES)}) AS feature, unnest(given) AS g, unnest(x) AS v
    FROM numbers)""",
    f"""SELECT feature, count(request_id) AS record_count,
           count(request_id) - count(g) AS absent_count,
           count(g) - count(v) AS invalid_count, min(v) AS min_value, max(v) AS max_value
    FROM (SELECT unnest({texts(FEATURES)}) AS feature) LEFT JOIN cells USING (feature)
    GROUP BY feature""",
)
