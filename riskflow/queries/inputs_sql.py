"""Shared DuckDB SQL expressions and CTEs used to build the other ``*_sql`` modules.

The SQL favors simplicity over performance, using global windows and lateral joins, because it is
only a reference for validating the Spark queries on small tables.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from riskflow.functions.values import NULL_MARKERS
from riskflow.schema import APPLICATIONS

TYPES = APPLICATIONS.types
COLUMNS = APPLICATIONS.columns
FEATURES = APPLICATIONS.features
TEXT = APPLICATIONS.text_features
NUMERIC = APPLICATIONS.numeric_features


def build_query(*parts: str) -> str:
    """Build a query from CTE definitions followed by a final ``SELECT``."""
    return "WITH RECURSIVE " + ",\n".join(parts[:-1]) + "\n" + parts[-1]


def each(
    template: Callable[[str], str], names: Iterable[str], separator: str = ", "
) -> str:
    return separator.join(map(template, names))


def texts(values: Iterable[str]) -> str:
    return "[" + each(lambda value: f"'{value}'", values) + "]"


def blank(expr: str) -> str:
    return f"({expr} IS NULL OR list_contains({texts(NULL_MARKERS)}, {expr}))"


def number(expr: str) -> str:
    pattern = r" *[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)? *"
    value = f"TRY_CAST(trim({expr}) AS DOUBLE)"
    return f"if(regexp_full_match({expr}, '{pattern}') AND isfinite({value}), {value}, NULL)"


def cast_to_column_type(name: str, expr: str) -> str:
    """Return SQL that casts a JSON or CSV value to the type of application column ``name``."""
    if TYPES[name] == "string":
        return f"CASE WHEN NOT {blank(expr)} THEN {expr} END AS {name}"
    if TYPES[name] == "double":
        return f"{number(expr)} AS {name}"
    int_expr = f"TRY_CAST(TRY_CAST(trim({expr}) AS DOUBLE) AS INTEGER)"
    return f"CASE WHEN ({number(expr)}) % 1 = 0 THEN {int_expr} END AS {name}"


def void(name: str) -> str:
    if TYPES[name] == "string":
        return blank(name)
    return f"({name} IS NULL OR NOT isfinite({name}::DOUBLE))"


def sentinel(name: str) -> str:
    return (
        f"({name} IS NOT DISTINCT FROM -1)"
        if name in APPLICATIONS.sentinels
        else "false"
    )


def missing(name: str) -> str:
    return f"({void(name)} OR {sentinel(name)})"


HAS_FEATURES = f"NOT ({each(missing, FEATURES, ' OR ')})"
IS_COMPLETE = f"fraud_bool IN (0, 1) AND {HAS_FEATURES}"

BASE = f"""base AS (
    SELECT application_id, {each(lambda c: f"CASE WHEN NOT {void(c)} THEN {c} END AS {c}", COLUMNS)}
    FROM base_applications)"""

COMPLETE = (
    f"complete AS MATERIALIZED (SELECT * FROM base_applications WHERE {IS_COMPLETE})"
)

ITEMS = f"""item_objects AS MATERIALIZED (
    SELECT application_id, submitted_at,
           CASE WHEN NOT json_valid(attributes) THEN '{{}}'
                WHEN json_type(attributes) = 'OBJECT' THEN attributes ELSE '{{}}' END AS object
    FROM prod_items),
item_texts AS MATERIALIZED (
    SELECT *, json_extract_string(object, {texts(f"$.{c}" for c in COLUMNS)}) AS v
    FROM item_objects),
items AS MATERIALIZED (
    SELECT application_id, submitted_at, json_keys(object) AS names,
           {each(lambda c: cast_to_column_type(c, f"v[{COLUMNS.index(c) + 1}]"), COLUMNS)}
    FROM item_texts)"""

MERGED = f"""{BASE}, {ITEMS}, merged AS (
    SELECT 'new' AS data_source, * EXCLUDE (submitted_at, names) FROM items
    UNION ALL SELECT 'old', * FROM base)"""

_QUOTED_FIELD_PATTERN = '"(?:[^"]|"")*"'

FILES = f"""split_lines AS MATERIALIZED (
    SELECT *, list_transform(
        regexp_extract_all(line_text || ',', '({_QUOTED_FIELD_PATTERN}|[^,]*),', 1),
        lambda f: CASE WHEN regexp_full_match(f, '{_QUOTED_FIELD_PATTERN}')
                       THEN replace(f[2:-2], '""', '"') ELSE f END) AS fields
    FROM artifact_lines),
files AS MATERIALIZED (
    SELECT workflow_name, object_key, coalesce(max(fields) FILTER (line_no = 1), []) AS header,
           count(*) FILTER (line_no > 1 AND line_text <> '') AS record_count,
           starts_with(object_key, 'data/raw/') AND ends_with(object_key, '.csv') AS is_raw
    FROM split_lines GROUP BY workflow_name, object_key),
records AS MATERIALIZED (
    SELECT * FROM split_lines JOIN files USING (workflow_name, object_key)
    WHERE line_no > 1 AND line_text <> '')"""


def field(name: str) -> str:
    """Return SQL that looks up a CSV field by header name; ``name`` is a SQL expression."""
    return f"fields[list_position(header, {name})]"


TYPED_RECORDS = f"""{FILES}, typed_records AS MATERIALIZED (
    SELECT workflow_name, object_key, line_no,
           {each(lambda c: cast_to_column_type(c, field(f"'{c}'")), COLUMNS)},
           len(fields) <> len(header) AS ragged, is_raw, header
    FROM records)"""


def freshly_encoded(name: str, partition: str = "") -> str:
    """Return SQL that encodes or standardizes a feature, fitting on all rows or per partition."""
    if name in TEXT:
        return f"(dense_rank() OVER ({partition} ORDER BY {name}) - 1)::INTEGER"
    window = f"OVER ({partition})"
    return f"""CASE WHEN min({name}) {window} = max({name}) {window} THEN 0
               ELSE ({name} - avg({name}) {window}) / stddev_pop({name}) {window} END"""


REFIT_ENCODED_FEATURES = each(
    lambda name: f"{freshly_encoded(name)} AS {name}", FEATURES
)


def saved_encoding(name: str) -> str:
    """Return SQL that applies the row's ``encoders`` or ``scaler``; unseen categories are null."""
    if name in TEXT:
        return f"list_position({saved_classes(name)}, {name}) - 1"
    scaler_stats = f"list_filter(scaler, lambda s: s.feature = '{name}')[1]"
    return f"({name} - {scaler_stats}.mean) / {scaler_stats}.scale"


def saved_classes(name: str) -> str:
    return f"list_filter(encoders, lambda e: e.feature = '{name}')[1].classes"


# Traverse every tree for each row of ``vectors (id, model_uri, x)``.
PROBABILITIES = f"""nodes AS MATERIALIZED (
    SELECT *, list_position({texts(FEATURES)}, feature) AS slot
    FROM (SELECT model_uri, family, unnest(nodes, recursive := true) FROM stored_models)),
walk AS (
    SELECT id, model_uri, tree_no, node_no
    FROM vectors JOIN nodes USING (model_uri) WHERE node_no = 0
    UNION ALL
    SELECT id, model_uri, tree_no, CASE WHEN x[slot] <= threshold THEN low_no ELSE high_no END
    FROM walk JOIN nodes USING (model_uri, tree_no, node_no) JOIN vectors USING (id, model_uri)
    WHERE slot IS NOT NULL),
leaves AS (
    SELECT id, model_uri, family, tree_no, leaf
    FROM walk JOIN nodes USING (model_uri, tree_no, node_no) WHERE feature IS NULL),
probabilities AS MATERIALIZED (
    SELECT id, model_uri,
           if(family = 'forest', avg(leaf), 1 / (1 + exp(-sum(leaf)))) AS probability
    FROM leaves GROUP BY id, model_uri, family)"""

SUSPICION = """round(0.65 * abs(fraud_bool - (p_forest + p_boosted) / 2)
    + 0.25 * abs(p_forest - p_boosted) + 0.10 * (1 - abs(p_forest + p_boosted - 1)), 9)"""

USABLE = f"""usable AS MATERIALIZED (
    SELECT s.*, t.fraud_bool AS trusted_label,
           coalesce(s.fraud_bool = 1 - t.fraud_bool, false) AS flip
    FROM (SELECT DISTINCT *, {SUSPICION} AS suspicion FROM score_log
          WHERE fraud_bool IN (0, 1) AND p_forest BETWEEN 0 AND 1 AND p_boosted BETWEEN 0 AND 1) s
    LEFT JOIN trusted_labels t USING (application_id))"""

PREDICTIONS = f"""{USABLE}, predictions AS (
    SELECT *, fraud_bool AS y, 'forest' AS family, p_forest AS p FROM usable
    UNION ALL SELECT *, fraud_bool, 'boosted', p_boosted FROM usable)"""

_CLIPPED_PROBABILITY = "least(greatest(p, pow(2, -52)), 1 - pow(2, -52))"


def metrics(source: str, group_by: str) -> str:
    """Build the per-group ``metrics`` CTE from labels ``y`` and probabilities ``p``."""
    return f"""counted AS (
    SELECT {group_by}, count(*) AS row_count,
           count(*) FILTER (y = 1) AS fraud_count, count(*) FILTER (y = 0) AS honest_count,
           count(*) FILTER (y = 1 AND p > 0.5) AS tp, count(*) FILTER (y = 0 AND p > 0.5) AS fp,
           count(*) FILTER (y = 1 AND p <= 0.5) AS fn, count(*) FILTER (y = 0 AND p <= 0.5) AS tn,
           avg(-ln(CASE y WHEN 1 THEN {_CLIPPED_PROBABILITY} ELSE 1 - {_CLIPPED_PROBABILITY} END)) AS log_loss,
           count(*) FILTER (p <> {_CLIPPED_PROBABILITY}) AS clipped_count,
           sum(mid_rank) FILTER (y = 1) AS rank_sum
    FROM (SELECT *, rank() OVER (PARTITION BY {group_by} ORDER BY p)
                    + (count(*) OVER (PARTITION BY {group_by}, p) - 1) / 2 AS mid_rank FROM {source})
    GROUP BY {group_by}),
metrics AS (
    SELECT *, (tp + tn) / row_count AS accuracy,
           coalesce(tp / nullif(tp + fp, 0), 0) AS "precision",
           coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
           coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1_score,
           (rank_sum - fraud_count * (fraud_count + 1) / 2)
               / nullif(fraud_count * honest_count, 0) AS roc_auc
    FROM counted)"""


def compare_metric(left: str, right: str) -> str:
    return (
        f"(CASE WHEN {left} > {right} THEN 1 WHEN {left} < {right} THEN 0 ELSE 0.5 END)"
    )


def pairwise_score(left: str, right: str) -> str:
    """Return SQL for the exact weighted score of the row aliased ``left`` against ``right``."""
    weights = {"recall": 0.4, "roc_auc": 0.4, "precision": 0.2}
    terms = (
        f"{weight} * {compare_metric(f'{left}.{m}', f'{right}.{m}')}"
        for m, weight in weights.items()
    )
    return f"({' + '.join(terms)})"
