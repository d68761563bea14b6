"""Read the production store, which holds one schemaless JSON object of attributes per application."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskflow.errors import MissingInputError
from riskflow.functions.literals import bind_once, constant, quoted, create_small_df
from riskflow.functions.parsing import parse_json_object, string_struct_type
from riskflow.operators.cleaning import cast_columns
from riskflow.operators.layout import repartition_small_input
from riskflow.operators.ranking import MIN_ROWS_PER_RANGE, with_rank
from riskflow.schema import APPLICATIONS, RowSchema
from riskflow.sources.scratch import Stored

# Optional output columns of ``conform_items``: all of an item's attribute names, and a presence
# flag for each declared column, in schema order.
ATTRIBUTE_NAMES = "attribute_names"
HAS_COLUMN = "has_column"


def conform_items(
    items: DataFrame, schema: RowSchema = APPLICATIONS, keep: Sequence[str] = ()
) -> DataFrame:
    """Conform items to ``schema``, returning the key, the ``keep`` columns and the declared columns.

    Each column is read from the top-level attribute with exactly the same name, and is null if that
    is missing or cannot be cast. ``keep`` may include columns of ``items``, ``ATTRIBUTE_NAMES`` and
    ``HAS_COLUMN``. Pass a narrower schema to cast fewer values.
    """
    parsed = parse_json_object(F.col("attributes"), string_struct_type(schema.columns))
    json_keys = F.expr(
        "IF(_item IS NULL, array(), array_distinct(json_object_keys(attributes)))"
    )
    has_value = F.expr(
        f"array({', '.join(f'isnotnull(_item.{quoted(c)})' for c in schema.columns)})"
    )
    column_names = constant(schema.columns, "array<string>")
    has_key = bind_once(
        json_keys,
        lambda keys: F.transform(column_names, lambda c: F.array_contains(keys, c)),
    )
    # Only explicit nulls are indistinguishable from missing attributes, so few items need a second parse.
    has_column = F.when(F.col("attributes").contains("null"), has_key).otherwise(
        has_value
    )
    raw_df = (
        repartition_small_input(items, *schema.key)
        .select("*", F.explode(F.array(parsed)).alias("_item"))
        .withColumns({ATTRIBUTE_NAMES: json_keys, HAS_COLUMN: has_column})
        .select(*schema.key, *keep, "_item.*")
    )
    return cast_columns(raw_df, schema.types)


def scan_items(
    items: DataFrame, max_items: int | None, key: Sequence[str] = APPLICATIONS.key
) -> DataFrame:
    """Return up to ``max_items`` items (all if ``None``), with row numbers in ``item_no``.

    Only enough files to reach the limit are read. The rows with the lowest keys in those files are
    selected, so the result is deterministic across task retries.
    """
    if max_items is not None and max_items < 1:
        raise ValueError(f"max_items must be positive or None, not {max_items}")
    scanned = (
        _read_first_files(items, max_items)
        if max_items
        else Stored(items, items.count())
    )
    if scanned.row_count == 0:
        raise MissingInputError("the production store is empty")
    if max_items and max_items <= MIN_ROWS_PER_RANGE:
        limited_df = scanned.rows.orderBy(*key).limit(max_items)
        return limited_df.withColumn("item_no", F.monotonically_increasing_id() + 1)
    ranked_df = with_rank(scanned, key, rank="item_no")
    return ranked_df.filter(F.col("item_no") <= (max_items or scanned.row_count))


def audit_attributes(items: DataFrame, schema: RowSchema = APPLICATIONS) -> DataFrame:
    """Count items per declared or extra attribute, and parseable values per declared column."""
    not_null_sql = ", ".join(f"{quoted(name)} IS NOT NULL" for name in schema.columns)
    position = F.array_position(
        constant(schema.columns, "array<string>"), F.col("attribute")
    )
    # Most items share a few attribute sets, so aggregate before exploding.
    observed_df = (
        conform_items(items, schema, [ATTRIBUTE_NAMES])
        .groupBy(ATTRIBUTE_NAMES, F.expr(f"array({not_null_sql})").alias("readable"))
        .count()
        .withColumn("attribute", F.explode(ATTRIBUTE_NAMES))
    )
    declared_df = create_small_df(
        items.sparkSession,
        [{"attribute": name, "count": 0} for name in schema.columns],
        "attribute string, count bigint",
    )
    return (
        observed_df.unionByName(declared_df, allowMissingColumns=True)
        .withColumn("position", F.nullifzero(position).cast("int"))
        .groupBy("attribute", "position")
        .agg(
            F.sum("count").alias("item_count"),
            F.expr("sum(IF(get(readable, position - 1), count, 0))").alias(
                "readable_count"
            ),
        )
        .selectExpr(
            "attribute",
            "position",
            """CASE WHEN position IS NULL THEN 'extra' WHEN item_count = 0 THEN 'missing'
                    ELSE 'present' END AS state""",
            "item_count",
            "IF(position IS NULL, NULL, readable_count) AS readable_count",
        )
    )


def _read_first_files(items: DataFrame, min_rows: int) -> Stored:
    """Read enough files to reach ``min_rows``, or else the whole table. Counting reads only footers."""
    # ``_metadata.file_path`` omits an empty URI authority.
    files = sorted(uri.replace(":///", ":/", 1) for uri in items.inputFiles())
    num_files = 1
    while num_files < len(files):
        subset_df = items.filter(F.col("_metadata.file_path").isin(files[:num_files]))
        if (row_count := subset_df.count()) >= min_rows:
            return Stored(subset_df, row_count)
        num_files *= 4
    return Stored(items, items.count())
