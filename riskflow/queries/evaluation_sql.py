"""DuckDB SQL equivalents of the evaluation queries."""

from riskflow.queries.inputs_sql import (
    PREDICTIONS,
    pairwise_score,
    metrics,
    build_query,
)

_METRICS_BY_MODEL = f"{PREDICTIONS}, {metrics('predictions', 'workflow_name, family')}"

CONFUSION_METRICS = build_query(
    _METRICS_BY_MODEL,
    """SELECT workflow_name, family, tp, fp, fn, tn, accuracy, "precision", recall, f1_score
    FROM metrics""",
)

LOG_LOSS_BY_RUN = build_query(
    _METRICS_BY_MODEL,
    "SELECT workflow_name, family, row_count, log_loss, clipped_count FROM metrics",
)

ROC_AUC_BY_RUN = build_query(
    _METRICS_BY_MODEL,
    "SELECT workflow_name, family, fraud_count, honest_count, roc_auc FROM metrics",
)

CLASSIFICATION_REPORT = build_query(
    PREDICTIONS,
    """counted AS (
    SELECT workflow_name, family, c::VARCHAR AS entry, count(*) FILTER (y = c) AS support,
           count(*) FILTER (guess = c) AS guessed, count(*) FILTER (y = c AND guess = c) AS hits
    FROM (SELECT *, (p > 0.5)::INTEGER AS guess, unnest([0, 1]) AS c FROM predictions)
    GROUP BY workflow_name, family, c)""",
    """classes AS (
    SELECT *, coalesce(hits / nullif(guessed, 0), 0) AS pr,
           coalesce(hits / nullif(support, 0), 0) AS re,
           2 * hits / (support + guessed) AS f1
    FROM counted WHERE support + guessed > 0)""",
    """SELECT workflow_name, family, entry, pr AS "precision", re AS recall, f1 AS f1_score, support
    FROM classes
    UNION ALL
    SELECT workflow_name, family, 'macro avg', avg(pr), avg(re), avg(f1), sum(support)::BIGINT
    FROM classes GROUP BY workflow_name, family
    UNION ALL
    SELECT workflow_name, family, 'weighted avg', weighted_avg(pr, support),
           weighted_avg(re, support), weighted_avg(f1, support), sum(support)::BIGINT
    FROM classes GROUP BY workflow_name, family
    UNION ALL
    SELECT workflow_name, family, 'accuracy', sum(hits) / sum(support), sum(hits) / sum(support),
           sum(hits) / sum(support), sum(support)::BIGINT
    FROM classes GROUP BY workflow_name, family""",
)

ROC_CURVE = build_query(
    PREDICTIONS,
    """points AS (
    SELECT DISTINCT family, p AS threshold, count(*) FILTER (y = 1) OVER above AS tp,
           count(*) FILTER (y = 0) OVER above AS fp
    FROM predictions WINDOW above AS (PARTITION BY family ORDER BY p DESC))""",
    """SELECT *, tp / nullif(max(tp) OVER (PARTITION BY family), 0) AS recall,
           fp / nullif(max(fp) OVER (PARTITION BY family), 0) AS false_positive_rate,
           tp / (tp + fp) AS "precision"
    FROM points""",
)

EVALUATE_AND_PICK_WINNER = build_query(
    _METRICS_BY_MODEL,
    f"""SELECT a.workflow_name, a.family, a.recall, a.precision, a.roc_auc,
           {pairwise_score("a", "b")}::DOUBLE AS score,
           score > 0.5 OR (score = 0.5 AND a.family = 'boosted') AS is_winner
    FROM metrics a JOIN metrics b ON a.workflow_name = b.workflow_name AND a.family <> b.family""",
)

METRICS_UNDER_TRUSTED_LABELS = build_query(
    PREDICTIONS,
    """audited AS (
    SELECT workflow_name, family, p, unnest(['recorded', 'trusted']) AS label_kind,
           unnest([fraud_bool, trusted_label]) AS y, true_flips
    FROM (SELECT *, count(*) FILTER (flip) OVER (PARTITION BY workflow_name, family) AS true_flips
          FROM predictions WHERE trusted_label IN (0, 1)))""",
    metrics("audited", "workflow_name, family, label_kind, true_flips"),
    """SELECT workflow_name, family, label_kind, row_count, true_flips, recall, "precision", roc_auc
    FROM metrics""",
)
