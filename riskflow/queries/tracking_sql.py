"""The run-log and registry queries in DuckDB SQL."""

from riskflow.operators.evaluation import METRICS
from riskflow.operators.runs import DATA_SIZES, TIMINGS
from riskflow.queries.inputs_sql import (
    pairwise_score,
    each,
    build_query,
    compare_metric,
)

LATEST_METRICS = """current_readings AS (
    SELECT * FROM run_metrics WHERE isfinite(metric_value)
    QUALIFY row_number() OVER (PARTITION BY run_id, metric_name
                               ORDER BY step DESC, logged_at DESC, metric_value DESC) = 1)"""


def _pivot_metric(metric: str) -> str:
    return f"max(metric_value) FILTER (metric_name = '{metric}') AS \"{metric}\""


def _parse_data_size(name: str) -> str:
    value = f"list_filter(params, lambda p: p.name = '{name}')[1].setting"
    return f"CASE WHEN {value} SIMILAR TO '[0-9]{{1,18}}' THEN {value}::BIGINT END AS {name}"


def _normalise_metric(metric: str) -> str:
    low, high = (
        f'{agg}("{metric}") OVER (PARTITION BY experiment_name)'
        for agg in ("min", "max")
    )
    return f'coalesce(("{metric}" - {low}) / nullif({high} - {low}, 0), 0.5)'


_RUN_METRIC_VALUES = f"""{LATEST_METRICS}, run_values AS (
    SELECT run_id, {each(_pivot_metric, METRICS + TIMINGS)} FROM current_readings GROUP BY run_id)"""

_ACTIVE_RUNS = f"""{_RUN_METRIC_VALUES}, active AS MATERIALIZED (
    SELECT r.*, coalesce(recall, 0) AS recall, coalesce(roc_auc, 0) AS roc_auc,
           coalesce("precision", 0) AS "precision",
           row_number() OVER (PARTITION BY experiment_name
                              ORDER BY start_time DESC, run_id)::INTEGER AS recency
    FROM tracking_runs r LEFT JOIN run_values USING (run_id) WHERE lifecycle_stage = 'active')"""

# The forest and boosted runs that the comparison would select as of each active run.
_RUN_PAIRS = f"""{_ACTIVE_RUNS}, pools AS (
    SELECT a.run_id, a.experiment_name, a.recency,
           m.run_id AS member, m.model_type, m.recency AS age,
           arg_min(m.run_id, m.recency) FILTER (contains(m.model_type, 'Random Forest'))
               OVER (PARTITION BY a.run_id) AS forest_run_id
    FROM active a JOIN active m
        ON a.experiment_name = m.experiment_name AND m.recency BETWEEN a.recency AND a.recency + 9),
pairs AS (
    SELECT run_id, experiment_name, recency, forest_run_id,
           arg_min(member, age) FILTER (contains(model_type, 'XGBoost')
                                        AND member IS DISTINCT FROM forest_run_id) AS boosted_run_id
    FROM pools GROUP BY ALL),
duels AS (
    SELECT p.*, f AS forest, b AS boosted,
           CASE WHEN f.run_id IS NOT NULL AND b.run_id IS NOT NULL THEN {pairwise_score("f", "b")} END
               AS score
    FROM pairs p LEFT JOIN active f ON f.run_id = forest_run_id
    LEFT JOIN active b ON b.run_id = boosted_run_id)"""

BUILD_RUN_LOG = build_query(
    _RUN_METRIC_VALUES,
    f"""SELECT run_id, experiment_name, model_type, status, start_time, {each(_parse_data_size, DATA_SIZES)},
           {each(lambda metric: f"v.{metric}", METRICS)}
    FROM tracking_runs LEFT JOIN run_values v USING (run_id)""",
)

RUN_TIMING_SUMMARY = build_query(
    _RUN_METRIC_VALUES,
    """SELECT experiment_name,
           CASE WHEN contains(model_type, 'Random Forest') THEN 'forest'
                WHEN contains(model_type, 'XGBoost') THEN 'boosted' ELSE 'other' END AS family,
           count(*) AS run_count, count(train_time_seconds) AS timed_runs,
           avg(train_time_seconds) AS mean_train_seconds,
           max(train_time_seconds) AS max_train_seconds,
           avg(prediction_time_seconds) AS mean_prediction_seconds,
           sum(total_time_seconds) AS total_seconds
    FROM tracking_runs LEFT JOIN run_values USING (run_id)
    WHERE lifecycle_stage = 'active' AND status = 'FINISHED' GROUP BY ALL""",
)

RECENT_RUNS = build_query(
    _ACTIVE_RUNS,
    """SELECT experiment_name, recency, run_id, run_name, model_type, status, start_time
    FROM active WHERE recency <= 10""",
)

LATEST_RUN_PER_FAMILY = build_query(
    _RUN_PAIRS,
    """SELECT p.experiment_name, family, p.run_id, model_type, status, start_time,
           recency, comparable
    FROM (SELECT experiment_name, unnest(['forest', 'boosted']) AS family,
                 unnest([forest_run_id, boosted_run_id]) AS run_id, score IS NOT NULL AS comparable
          FROM duels WHERE recency = 1) p
    LEFT JOIN active USING (run_id)""",
)

METRIC_WINNERS = build_query(
    _RUN_PAIRS,
    f"""SELECT *, {compare_metric("forest_value", "boosted_value")}::DOUBLE AS forest_norm,
           {compare_metric("boosted_value", "forest_value")}::DOUBLE AS boosted_norm,
           CASE WHEN forest_value > boosted_value THEN 'forest' ELSE 'boosted' END AS winner
    FROM (SELECT experiment_name, unnest(['recall', 'roc_auc', 'precision']) AS metric_name,
                 unnest([0.4, 0.4, 0.2]::DOUBLE[]) AS weight,
                 unnest([forest.recall, forest.roc_auc, forest.precision]) AS forest_value,
                 unnest([boosted.recall, boosted.roc_auc, boosted.precision]) AS boosted_value
          FROM duels WHERE recency = 1 AND score IS NOT NULL)""",
)

CANDIDATE_LEADERBOARD = build_query(
    _ACTIVE_RUNS,
    f"""scored AS (
    SELECT *, round(0.4 * {_normalise_metric("recall")} + 0.4 * {_normalise_metric("roc_auc")}
                    + 0.2 * {_normalise_metric("precision")}, 9) AS score
    FROM active WHERE status = 'FINISHED')""",
    """SELECT run_id, experiment_name, recall, roc_auc, "precision", score,
           row_number() OVER (PARTITION BY experiment_name
               ORDER BY score DESC, coalesce(contains(model_type, 'XGBoost'), false) DESC,
                        start_time DESC, run_id) AS place
    FROM scored""",
)

WINNER_HISTORY = build_query(
    _RUN_PAIRS,
    """SELECT run_id, experiment_name, forest_run_id, boosted_run_id, score::DOUBLE AS forest_score,
           CASE WHEN score > 0.5 THEN forest_run_id WHEN score <= 0.5 THEN boosted_run_id END
               AS winner_run_id
    FROM duels""",
)

COMPARE_AND_REGISTER = build_query(
    _RUN_PAIRS,
    """winners AS (
    SELECT *, CASE WHEN score > 0.5 THEN forest ELSE boosted END AS winner,
           experiment_name || '-model' AS model_name
    FROM duels WHERE recency = 1 AND score IS NOT NULL)""",
    """SELECT experiment_name, forest_run_id, boosted_run_id, score::DOUBLE AS forest_score,
           (1 - score)::DOUBLE AS boosted_score, winner.run_id AS winner_run_id, model_name,
           (SELECT coalesce(max(version), 0) + 1 FROM model_versions v
            WHERE v.model_name = winners.model_name) AS version,
           'runs:/' || winner.run_id || CASE WHEN contains(winner.model_type, 'Random Forest')
                                             THEN '/brf_model' ELSE '/xgb_model' END AS model_uri
    FROM winners""",
)

REGISTRY_LINEAGE_AUDIT = build_query(
    _RUN_METRIC_VALUES,
    """SELECT model_name, version,
           CASE WHEN v.run_id IS NULL THEN 'no_run' WHEN r.run_id IS NULL THEN 'unknown_run'
                WHEN lifecycle_stage <> 'active' THEN 'deleted'
                WHEN r.status <> 'FINISHED' THEN 'unfinished' ELSE 'ok' END AS run_state,
           model_uri IN (SELECT model_uri FROM stored_models) AS is_stored,
           recall, roc_auc, "precision", lag(version) OVER history AS previous_version,
           roc_auc - lag(roc_auc) OVER history AS roc_auc_change,
           max(version) OVER (PARTITION BY model_name) + 1 AS next_version
    FROM model_versions v LEFT JOIN tracking_runs r ON r.run_id = v.run_id
    LEFT JOIN run_values m ON m.run_id = v.run_id
    WINDOW history AS (PARTITION BY model_name ORDER BY version)""",
)
