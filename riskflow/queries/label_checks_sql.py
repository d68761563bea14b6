"""DuckDB SQL reference implementations of the label-check queries."""

from riskflow.queries.inputs_sql import (
    BASE,
    FEATURES,
    REFIT_ENCODED_FEATURES,
    IS_COMPLETE,
    MERGED,
    PROBABILITIES,
    SUSPICION,
    TEXT,
    USABLE,
    each,
    freshly_encoded,
    build_query,
    texts,
)


def _build_checked_cte(source: str, key_cols: str) -> str:
    """Build the ``checked`` CTE: complete ``source`` rows, scored by both detectors and ranked."""
    return f"""candidates AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY {key_cols}) AS id FROM {source} WHERE {IS_COMPLETE}),
vectors AS MATERIALIZED (
    SELECT id, x, unnest(['detector/forest', 'detector/boosted']) AS model_uri
    FROM (SELECT id, [{each(freshly_encoded, FEATURES)}]::DOUBLE[] AS x FROM candidates)),
{PROBABILITIES},
detected AS (
    SELECT id, max(probability) FILTER (model_uri = 'detector/forest') AS p_forest,
           max(probability) FILTER (model_uri = 'detector/boosted') AS p_boosted
    FROM probabilities GROUP BY id),
checked AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY suspicion DESC, id) AS review_rank, count(*) OVER () AS n
    FROM (SELECT *, {SUSPICION} AS suspicion FROM candidates JOIN detected USING (id)))"""


def _build_ranked_cte(partition: str = "") -> str:
    """Build the ``ranked`` CTE: valid records ranked by suspicion, with a cumulative flip count."""
    return f"""{USABLE}, ranked AS MATERIALIZED (
    SELECT *, row_number() OVER review AS review_rank, count(*) FILTER (flip) OVER review AS caught,
           count(*) OVER ({partition}) AS n, count(*) FILTER (flip) OVER ({partition}) AS flips
    FROM usable WINDOW review AS ({partition} ORDER BY suspicion DESC, score_id))"""


_CHECKED_BASE = f"{BASE}, {_build_checked_cte('base', 'application_id')}"
RANKED_BY_RUN = _build_ranked_cte("PARTITION BY workflow_name")
_ON_GRID = "review_rank >= 1000 AND review_rank % 500 = 0 AND review_rank < n"
_TUNED_SIZE = f"min(review_rank) FILTER ({_ON_GRID} AND 5 * caught > 4 * flips)"
_REVIEW_SIZES = f"""sizes AS (
    SELECT workflow_name, n AS row_count, flips AS true_flips, coalesce({_TUNED_SIZE}, n // 5) AS k,
           {_TUNED_SIZE} IS NOT NULL AS tuned
    FROM ranked GROUP BY workflow_name, n, flips)"""

DETECTOR_PROBABILITIES = build_query(
    _CHECKED_BASE,
    """SELECT application_id, fraud_bool, p_forest, p_boosted, (p_forest + p_boosted) / 2 AS p_mean
    FROM checked""",
)

LABEL_FLIP_CHECK = build_query(
    _CHECKED_BASE,
    """SELECT b.* REPLACE (if(isnan(b.velocity_4w), NULL, b.velocity_4w) AS velocity_4w),
           suspicion, true AS suspected_flip
    FROM base_applications b JOIN checked USING (application_id) WHERE review_rank <= n // 5""",
)

LABEL_FLIP_CHECK_TUNED = build_query(
    _CHECKED_BASE,
    """audited AS (
    SELECT application_id, review_rank, c.fraud_bool, suspicion, n,
           coalesce(c.fraud_bool = 1 - t.fraud_bool, false) AS true_flip
    FROM checked c LEFT JOIN trusted_labels t USING (application_id))""",
    """progress AS (
    SELECT *, count(*) FILTER (true_flip) OVER (ORDER BY review_rank) AS caught,
           count(*) FILTER (true_flip) OVER () AS flips
    FROM audited)""",
    f"""SELECT * EXCLUDE (n) FROM audited
    WHERE review_rank <= (SELECT coalesce({_TUNED_SIZE}, max(n) // 5) FROM progress)""",
)

CHECK_MERGED_LABELS = build_query(
    MERGED,
    _build_checked_cte("merged", "application_id, data_source"),
    """SELECT data_source, application_id, review_rank, fraud_bool, p_forest, p_boosted, suspicion
    FROM checked WHERE review_rank <= n // 5""",
)

VALIDATION_REPORT_BY_SEGMENT = build_query(
    _CHECKED_BASE,
    f"""SELECT feature, category, count(*) AS checked_rows,
           count(*) FILTER (suspect) AS suspected_rows,
           count(*) FILTER (suspect AND fraud_bool = 1) AS suspected_frauds,
           count(*) FILTER (suspect) / count(*) AS suspected_share
    FROM (SELECT fraud_bool, review_rank <= n // 5 AS suspect,
                 unnest({texts(["all", *TEXT])}) AS feature,
                 unnest(['all', {", ".join(TEXT)}]) AS category FROM checked)
    GROUP BY feature, category""",
)

QUARANTINE_THEN_PREPROCESS = build_query(
    _CHECKED_BASE,
    f"SELECT application_id, fraud_bool, {REFIT_ENCODED_FEATURES} FROM checked WHERE review_rank > n // 5",
)

ALIGN_TRUSTED_LABELS = build_query(
    MERGED,
    """SELECT data_source, application_id, m.fraud_bool AS recorded_label,
           t.fraud_bool AS trusted_label,
           CASE WHEN coalesce(recorded_label, -1) NOT IN (0, 1) THEN 'unlabelled'
                WHEN coalesce(trusted_label, -1) NOT IN (0, 1) THEN 'unverified'
                WHEN recorded_label = trusted_label THEN 'agrees'
                WHEN recorded_label = 0 THEN 'hidden_fraud' ELSE 'false_accusation' END AS verdict,
           verdict IN ('hidden_fraud', 'false_accusation') AS true_flip
    FROM merged m LEFT JOIN trusted_labels t USING (application_id)""",
)

SUSPICION_SCORES = build_query(
    USABLE,
    """SELECT score_id, workflow_name, application_id,
           CASE fraud_bool WHEN 0 THEN m ELSE 1 - m END AS label_error,
           abs(p_forest - p_boosted) AS disagreement, 1 - abs(2 * m - 1) AS near_boundary, suspicion
    FROM (SELECT *, (p_forest + p_boosted) / 2 AS m FROM usable)""",
)

RANK_BY_SUSPICION = build_query(
    RANKED_BY_RUN,
    """SELECT score_id, workflow_name, suspicion,
           row_number() OVER (ORDER BY suspicion DESC, score_id) AS overall_rank,
           review_rank AS run_rank
    FROM ranked""",
)

FLIP_RECALL_CURVE = build_query(
    _build_ranked_cte(),
    f"""SELECT review_rank AS k, caught, flips - caught AS missed,
           coalesce(caught / nullif(flips, 0), 0) AS recall, caught / review_rank AS "precision",
           suspicion AS cutoff
    FROM ranked WHERE {_ON_GRID}""",
)

TUNE_REVIEW_SIZE = build_query(
    RANKED_BY_RUN,
    _REVIEW_SIZES,
    """SELECT workflow_name, row_count, true_flips, k, tuned,
           count(*) FILTER (flip AND review_rank <= k) AS caught
    FROM sizes JOIN ranked USING (workflow_name) GROUP BY ALL""",
)

FLAG_LOGGED_SUSPECTS = build_query(
    RANKED_BY_RUN,
    _REVIEW_SIZES,
    """SELECT s.*, suspicion, coalesce(flagged, false) AS suspected_flip
    FROM (SELECT DISTINCT score_id, workflow_name, application_id, fraud_bool FROM score_log) s
    LEFT JOIN (SELECT score_id, suspicion, review_rank <= k AS flagged
               FROM ranked JOIN sizes USING (workflow_name)) USING (score_id)""",
)

REPEAT_SUSPECTS = build_query(
    RANKED_BY_RUN,
    """SELECT application_id, count(DISTINCT workflow_name) AS runs_scored,
           count(DISTINCT workflow_name) FILTER (flagged) AS runs_flagged,
           max(suspicion) FILTER (flagged) AS top_suspicion,
           max(scored_at) FILTER (flagged) AS last_flagged_at, trusted_label
    FROM (SELECT *, review_rank <= n // 5 AS flagged FROM ranked WHERE application_id IS NOT NULL)
    GROUP BY application_id, trusted_label HAVING runs_flagged >= 2""",
)

APPROX_REVIEW_SIZE = build_query(
    _build_ranked_cte(),
    """SELECT count(*) AS row_count, count(*) FILTER (flip) AS true_flips,
           coalesce(min(review_rank) FILTER (flips > 0 AND 5 * caught >= 4 * flips), count(*) // 5)
               AS k
    FROM ranked""",
)
