"""DuckDB SQL equivalents of the ingestion queries."""

from riskflow.queries.inputs_sql import (
    BASE,
    COLUMNS,
    FILES,
    ITEMS,
    TYPED_RECORDS,
    blank,
    each,
    field,
    number,
    build_query,
    texts,
)
from riskflow.schema import APPLICATIONS

_LABEL = number(field("'fraud_bool'"))

LAND_BASE_TABLE = build_query(BASE, "SELECT * FROM base")

FETCH_PRODUCTION_ITEMS = build_query(
    ITEMS, "SELECT * EXCLUDE (submitted_at, names) FROM items"
)

AUDIT_PRODUCTION_ATTRIBUTES = build_query(
    ITEMS,
    f"""declared AS (
    SELECT unnest({texts(COLUMNS)}) AS attribute, unnest(range(1, 33))::INTEGER AS position,
           unnest(counts) AS readable_count
    FROM (SELECT [{each(lambda name: f"count({name})", COLUMNS)}] AS counts FROM items))""",
    """seen AS (
    SELECT attribute, count(*) AS item_count
    FROM (SELECT unnest(list_distinct(names)) AS attribute FROM items) GROUP BY attribute)""",
    """SELECT attribute, position,
           CASE WHEN position IS NULL THEN 'extra' WHEN item_count IS NULL THEN 'missing'
                ELSE 'present' END AS state,
           coalesce(item_count, 0) AS item_count, readable_count
    FROM declared FULL JOIN seen USING (attribute)""",
)

READ_RAW_CSV_FILES = build_query(
    TYPED_RECORDS, "SELECT * EXCLUDE (is_raw, header) FROM typed_records WHERE is_raw"
)

INFER_CSV_COLUMN_ROLES = build_query(
    FILES,
    """cells AS (
    SELECT workflow_name, object_key, i::INTEGER AS position,
           header[i] AS column_name, fields[i] AS v
    FROM (SELECT *, unnest(range(1, len(header) + 1)) AS i FROM records WHERE is_raw))""",
    f"""SELECT workflow_name, object_key, position, column_name,
           CASE WHEN column_name = 'fraud_bool' THEN 'label'
                WHEN bool_and({blank("v")} OR {number("v")} IS NOT NULL) THEN 'numeric'
                WHEN bool_and(coalesce(v IN ('True', 'False'), false)) THEN 'neither'
                ELSE 'categorical' END AS role,
           count(*) FILTER ({blank("v")}) AS blank_count
    FROM cells GROUP BY workflow_name, object_key, position, column_name""",
)

CHECK_REQUIRED_COLUMNS = build_query(
    FILES,
    f"""named AS (
    SELECT *, list_filter(header, lambda n, i: list_position(header, n) = i) AS names,
           {texts(COLUMNS)} AS declared
    FROM files WHERE is_raw)""",
    f"""SELECT workflow_name, object_key,
           list_filter(declared, lambda n: NOT list_contains(names, n)) AS missing_columns,
           list_filter(names, lambda n: NOT list_contains(declared, n)) AS extra_columns,
           list_filter(names, lambda n: list_contains(declared, n))
               = list_filter(declared, lambda n: list_contains(names, n)) AS in_canonical_order,
           list_has_all(names, {texts(APPLICATIONS.required)}) AS strict_ok,
           list_contains(names, 'fraud_bool') AS lenient_ok
    FROM named""",
)

CLEAN_FILES_LENIENTLY = build_query(
    FILES,
    f"""remaining AS (
    SELECT *, list_filter(list_distinct(header),
                          lambda n: NOT list_contains({texts(APPLICATIONS.retired)}, n)) AS names
    FROM files WHERE is_raw)""",
    f"""kept AS (
    SELECT workflow_name, object_key, count(*) AS n, count(*) FILTER ({_LABEL} = 1) AS frauds
    FROM records JOIN (SELECT workflow_name, object_key, names FROM remaining)
        USING (workflow_name, object_key)
    WHERE len(list_filter(names, lambda n: {blank(field("n"))}
        OR (list_contains({texts(APPLICATIONS.sentinels)}, n) AND {number(field("n"))} = -1))) = 0
    GROUP BY workflow_name, object_key)""",
    """SELECT workflow_name, object_key, len(names)::INTEGER AS column_count,
           record_count AS original_rows, coalesce(n, 0) AS cleaned_rows,
           record_count - coalesce(n, 0) AS rows_dropped,
           CASE WHEN list_contains(names, 'fraud_bool') THEN coalesce(frauds, 0) END AS fraud_count
    FROM remaining LEFT JOIN kept USING (workflow_name, object_key)""",
)

CHECK_RUN_INPUTS = build_query(
    FILES,
    """inputs AS (
    SELECT workflow_name,
           max(record_count) FILTER (object_key = 'data/raw/Base_new.csv') AS new_records,
           max(record_count) FILTER (object_key = 'data/raw/Base.csv') AS old_records,
           max(record_count) FILTER (object_key = 'artifacts/preprocessed/data_preprocessed.csv')
               AS preprocessed_records
    FROM files GROUP BY workflow_name)""",
    """SELECT *, CASE WHEN new_records IS NULL THEN 'error' WHEN old_records IS NULL THEN 'new_only'
                   ELSE 'replay' END AS merge_mode,
           old_records IS NOT NULL AS can_preprocess, preprocessed_records IS NOT NULL AS can_train
    FROM inputs""",
)

LOAD_PREPROCESSED_FILES = build_query(
    FILES,
    f"""good AS (
    SELECT workflow_name, object_key, {_LABEL} AS y FROM records
    WHERE object_key = 'artifacts/preprocessed/data_preprocessed.csv'
      AND len(list_filter(header, lambda n: {number(field("n"))} IS NULL)) = 0)""",
    """counted AS (
    SELECT workflow_name, header, record_count,
           count(*) FILTER (y = 1) AS fraud_count, count(*) FILTER (y = 0) AS honest_count
    FROM files LEFT JOIN good USING (workflow_name, object_key)
    WHERE object_key = 'artifacts/preprocessed/data_preprocessed.csv' GROUP BY ALL)""",
    """SELECT workflow_name,
           len(list_filter(list_distinct(header), lambda n: n <> 'fraud_bool'))::INTEGER
               AS feature_count,
           record_count, record_count - fraud_count - honest_count AS bad_count,
           fraud_count, honest_count, honest_count / nullif(fraud_count, 0) AS pos_weight,
           bad_count = 0 AND fraud_count >= 2 AND honest_count >= 2 AS trainable
    FROM counted""",
)

COPY_RUN_FOLDERS = """
SELECT workflow_name, object_key[10:] AS relative_path, count(*) AS line_count,
       sum(strlen(line_text) + 1)::BIGINT AS byte_count,
       arg_min(line_text, line_no) AS first_line, arg_max(line_text, line_no) AS last_line
FROM artifact_lines WHERE starts_with(object_key, 'data/raw/') AND ends_with(object_key, '.csv')
GROUP BY workflow_name, object_key"""
