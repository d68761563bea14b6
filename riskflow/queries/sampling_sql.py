"""DuckDB reference SQL for merge and split results that do not depend on which rows are sampled."""

from riskflow.queries.inputs_sql import (
    COLUMNS,
    COMPLETE,
    FEATURES,
    ITEMS,
    MERGED,
    TYPED_RECORDS,
    build_query,
    texts,
)

_REPLAY_QUOTA = "round_even(3 * count(*) / 10, 0)::BIGINT"

MERGE_WITH_REPLAY = build_query(
    ITEMS,
    f"""quotas AS (
    SELECT fraud_bool, {_REPLAY_QUOTA} AS quota FROM base_applications
    WHERE fraud_bool IS NOT NULL GROUP BY fraud_bool)""",
    f"""counted AS (
    SELECT count(*) AS new_records, count(*) FILTER (fraud_bool = 1) AS new_fraud_count,
           (SELECT count(DISTINCT name) FROM (SELECT unnest(names) AS name FROM items)
            WHERE list_contains({texts(COLUMNS)}, name))::INTEGER AS new_features,
           (SELECT count(*) FROM base_applications) AS old_records,
           (SELECT coalesce(sum(quota), 0) FROM quotas)::BIGINT AS replayed_records,
           (SELECT coalesce(sum(quota), 0) FROM quotas WHERE fraud_bool = 1)::BIGINT AS old_frauds
    FROM items)""",
    """SELECT new_records, new_features, new_fraud_count,
           new_fraud_count / new_records AS new_fraud_ratio, old_records, replayed_records,
           new_records + replayed_records AS total_records,
           new_fraud_count + old_frauds AS fraud_count, fraud_count / total_records AS fraud_ratio,
           33 AS merged_features
    FROM counted""",
)

MERGE_FULL_REPLAY = build_query(
    MERGED, "SELECT * FROM merged WHERE data_source = 'new' OR fraud_bool IS NOT NULL"
)

MERGE_REPORTS_PER_RUN = build_query(
    TYPED_RECORDS,
    f"""classes AS (
    SELECT workflow_name, object_key, fraud_bool, count(*) AS n, {_REPLAY_QUOTA} AS quota
    FROM typed_records WHERE fraud_bool IS NOT NULL
    GROUP BY workflow_name, object_key, fraud_bool)""",
    """sides AS (
    SELECT workflow_name, object_key, header, record_count,
           list_contains(header, 'fraud_bool') AS labelled,
           coalesce(sum(quota), 0)::BIGINT AS quota,
           coalesce(max(n) FILTER (fraud_bool = 1), 0) AS frauds,
           coalesce(max(quota) FILTER (fraud_bool = 1), 0) AS fraud_quota
    FROM files LEFT JOIN classes USING (workflow_name, object_key)
    GROUP BY workflow_name, object_key, header, record_count)""",
    """SELECT n.workflow_name, n.record_count AS new_records,
           len(list_distinct(n.header))::INTEGER AS new_features,
           CASE WHEN n.labelled THEN n.frauds END AS new_fraud_count,
           o.record_count AS old_records, len(list_distinct(o.header))::INTEGER AS old_features,
           CASE WHEN o.labelled THEN o.quota ELSE coalesce(3 * o.record_count // 10, 0) END
               AS replayed_records,
           new_records + replayed_records AS total_records,
           CASE WHEN o.header IS NULL THEN new_features
                ELSE len(list_distinct(n.header || o.header)) + 1 END::INTEGER AS merged_features,
           CASE WHEN n.labelled OR o.labelled THEN n.frauds + coalesce(o.fraud_quota, 0) END
               AS fraud_count,
           fraud_count / nullif(total_records, 0) AS fraud_ratio
    FROM sides n LEFT JOIN sides o
        ON o.workflow_name = n.workflow_name AND o.object_key = 'data/raw/Base.csv'
    WHERE n.object_key = 'data/raw/Base_new.csv'""",
)

SPLIT_REPORT = build_query(
    COMPLETE,
    """sizes AS (
    SELECT count(*) AS n, count(*) FILTER (fraud_bool = 1) AS frauds, (3 * n + 9) // 10 AS t,
           coalesce(ceil(t * frauds / nullif(n, 0) - 0.5), 0)::BIGINT AS test_frauds
    FROM complete)""",
    """sides AS (
    SELECT 'test' AS split, t AS row_count, test_frauds AS fraud_count FROM sizes
    UNION ALL SELECT 'train', n - t, frauds - test_frauds FROM sizes)""",
    f"""SELECT *, row_count - fraud_count AS honest_count,
           fraud_count / nullif(row_count, 0) AS fraud_rate,
           honest_count / nullif(fraud_count, 0) AS pos_weight, {len(FEATURES)} AS n_features
    FROM sides""",
)
