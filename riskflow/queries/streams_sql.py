"""Expected results of the streaming jobs, as DuckDB SQL queries over their full input."""

from riskflow.queries.inputs_sql import (
    IS_COMPLETE,
    ITEMS,
    MERGED,
    PREDICTIONS,
    metrics,
    build_query,
)
from riskflow.queries.label_checks_sql import RANKED_BY_RUN
from riskflow.queries.preprocessing_sql import NUMERIC_CELLS, STD
from riskflow.queries.serving_sql import RESPONSES, SCORED_BY_SERVED_VERSION
from riskflow.queries.tracking_sql import LATEST_METRICS

STREAM_SCORE_PRODUCTION = build_query(
    SCORED_BY_SERVED_VERSION,
    "SELECT application_id, submitted_at, outcome, probability, prediction FROM scored",
)

STREAM_INGEST_PRODUCTION = build_query(
    ITEMS,
    f"""SELECT coalesce(make_timestamp(epoch_us(submitted_at))::DATE::VARCHAR, 'unknown') AS day,
           count(*) AS item_count, count(fraud_bool) AS labelled_count,
           count(*) FILTER (fraud_bool = 1) AS fraud_count,
           count(*) FILTER ({IS_COMPLETE}) AS complete_count,
           count(*) FILTER (fraud_bool = 1) / count(*) AS fraud_ratio
    FROM items GROUP BY 1""",
)

STREAM_REFRESH_TRAINING_TABLE = build_query(
    MERGED,
    """SELECT application_id, * EXCLUDE (application_id) FROM merged
    WHERE data_source = 'new' OR application_id NOT IN (SELECT application_id FROM prod_items)""",
)

STREAM_SCALER_UPDATE = build_query(
    MERGED,
    f"""SELECT feature, count(*) AS row_count, count(*) FILTER (data_source = 'new') AS new_rows,
           avg(x) AS mean, coalesce(nullif({STD}, 0), 1) AS scale
    FROM (SELECT data_source, {NUMERIC_CELLS} FROM merged WHERE {IS_COMPLETE}) GROUP BY feature""",
)

STREAM_SERVE_INVOCATIONS = build_query(
    RESPONSES,
    """SELECT make_timestamp(epoch_us(received_at))::DATE AS day, outcome,
           count(DISTINCT request_id) AS request_count, count(probability) AS scored_records,
           count(*) FILTER (prediction = 1) AS predicted_frauds
    FROM responses GROUP BY ALL""",
)

STREAM_DAILY_METRICS = build_query(
    PREDICTIONS,
    "dated AS (SELECT *, make_timestamp(epoch_us(scored_at))::DATE AS day FROM predictions)",
    metrics("dated", "day, family"),
    """SELECT day, family, tp, fp, fn, tn, "precision", recall, log_loss FROM metrics""",
)

STREAM_TOP_SUSPECTS = build_query(
    RANKED_BY_RUN,
    """SELECT workflow_name, review_rank::INTEGER AS review_rank, score_id, application_id,
           fraud_bool, suspicion
    FROM ranked WHERE review_rank <= 1000""",
)

STREAM_CONFIRM_FLIPS = """
SELECT DISTINCT score_id, workflow_name, application_id,
       CASE s.fraud_bool WHEN 0 THEN 'hidden_fraud' ELSE 'false_accusation' END AS kind,
       scored_at, verified_at
FROM score_log s JOIN trusted_labels t USING (application_id)
WHERE s.fraud_bool IN (0, 1) AND t.fraud_bool = 1 - s.fraud_bool"""

STREAM_UPSERT_RUN_METRICS = build_query(
    LATEST_METRICS, "SELECT * FROM current_readings"
)
