"""Data quality checks that validate the CSV files of all run folders at once, before use."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskflow.functions.literals import constant
from riskflow.functions.values import (
    has_null,
    is_blank,
    is_finite,
    parse_decimal,
    parse_numbers,
)
from riskflow.schema import APPLICATIONS, RowSchema
from riskflow.sources import run_files
from riskflow.sources.run_files import (
    FILE_KEY,
    missing_header_columns,
    header_positions,
)
from riskflow.sources.scratch import materialize


def infer_column_roles(
    lines_df: DataFrame, label_col: str = APPLICATIONS.label
) -> DataFrame:
    """Infer the preprocessing role of each column in each file from all of its values."""
    column_stats_df = (
        run_files.records(lines_df)
        .select(*FILE_KEY, F.posexplode_outer("fields").alias("place", "value"))
        .filter(f"NOT {is_blank('value')}")
        .groupBy(*FILE_KEY, "place")
        .agg(
            F.count("*").alias("filled"),
            F.expr(f"count_if({is_finite(parse_decimal('value'))})").alias("numbers"),
            F.expr("count_if(value IN ('True', 'False'))").alias("booleans"),
        )
    )
    role = (
        F.when(F.col("column_name") == label_col, "label")
        .when(F.expr("numbers <=> filled"), "numeric")
        .when(F.expr("booleans = record_count"), "neither")
        .otherwise("categorical")
    )
    return (
        run_files.files(lines_df)
        .filter("record_count > 0")
        .select(
            *FILE_KEY,
            "record_count",
            F.posexplode("header").alias("place", "column_name"),
        )
        .join(column_stats_df, [*FILE_KEY, "place"], "left")
        .select(
            *FILE_KEY,
            F.expr("place + 1 AS position"),
            "column_name",
            role.alias("role"),
            F.expr("record_count - zeroifnull(filled) AS blank_count"),
        )
    )


def check_headers(lines_df: DataFrame, schema: RowSchema = APPLICATIONS) -> DataFrame:
    """Compare each file's header with the schema and report which cleaning modes accept it."""
    expected_cols = constant(schema.columns, "array<string>")
    in_order = F.array_intersect("header", expected_cols) == F.array_intersect(
        expected_cols, "header"
    )
    return run_files.files(lines_df).select(
        *FILE_KEY,
        missing_header_columns(schema.columns).alias("missing_columns"),
        F.array_except("header", expected_cols).alias("extra_columns"),
        in_order.alias("in_canonical_order"),
        (F.size(missing_header_columns(schema.required)) == 0).alias("strict_ok"),
        F.array_contains("header", schema.label).alias("lenient_ok"),
    )


def run_inputs(lines_df: DataFrame) -> DataFrame:
    """Report the inputs available in each run folder and the stages that can run on them."""
    input_paths = {
        "new_records": run_files.NEW_DATA_PATH,
        "old_records": run_files.OLD_DATA_PATH,
        "preprocessed_records": run_files.PREPROCESSED_DATA_PATH,
    }
    is_record = F.expr(run_files.IS_RECORD).cast("bigint")
    counts = [
        F.sum(F.when(F.col("object_key") == key, is_record)).alias(name)
        for name, key in input_paths.items()
    ]
    return (
        lines_df.groupBy("workflow_name")
        .agg(*counts)
        .selectExpr(
            "*",
            """CASE WHEN new_records IS NULL THEN 'error' WHEN old_records IS NULL THEN 'new_only'
                    ELSE 'replay' END AS merge_mode""",
            "old_records IS NOT NULL AS can_preprocess",
            "preprocessed_records IS NOT NULL AS can_train",
        )
    )


def check_trainability(
    lines_df: DataFrame, label_col: str = APPLICATIONS.label
) -> DataFrame:
    """Check whether each encoded file is fully numeric and has enough rows of both classes."""
    feature_cols = F.array_except("header", F.array(F.lit(label_col)))
    has_invalid_feature = has_null(parse_numbers("texts"))
    files_df = materialize(run_files.files(lines_df))
    records_df = run_files.records(
        lines_df,
        files_df,
        places=header_positions(feature_cols),
        label_at=header_positions([label_col])[0],
    )
    class_counts_df = (
        records_df.withColumn("texts", F.expr("transform(places, p -> get(fields, p))"))
        .selectExpr(
            *FILE_KEY,
            f"IF({has_invalid_feature}, NULL, {parse_decimal('get(fields, label_at)')}) y",
        )
        .groupBy(*FILE_KEY)
        .agg(
            F.expr("count_if(y = 1) AS fraud_count"),
            F.expr("count_if(y = 0) AS honest_count"),
        )
    )
    return (
        files_df.join(class_counts_df, list(FILE_KEY), "left")
        .fillna(0, ["fraud_count", "honest_count"])
        .withColumn("bad_count", F.expr("record_count - fraud_count - honest_count"))
        .select(
            *FILE_KEY,
            F.size(feature_cols).alias("feature_count"),
            "record_count",
            "bad_count",
            "fraud_count",
            "honest_count",
            F.try_divide("honest_count", "fraud_count").alias("pos_weight"),
            F.expr(
                "bad_count = 0 AND least(fraud_count, honest_count) >= 2 AS trainable"
            ),
        )
    )


def audit_lenient_cleaning(
    lines_df: DataFrame, schema: RowSchema = APPLICATIONS
) -> DataFrame:
    """Count the rows and columns lenient cleaning would retain per file, for any header."""
    retained_cols = F.array_except("header", constant(schema.retired, "array<string>"))
    files_df = materialize(run_files.files(lines_df))
    records_df = run_files.records(
        lines_df,
        files_df,
        places=header_positions(retained_cols),
        sentinels_at=header_positions(list(schema.sentinels)),
        label_at=header_positions([schema.label])[0],
    )
    missing_conditions = [f"exists(places, p -> {is_blank('get(fields, p)')})"]
    missing_conditions += [
        f"{parse_decimal(f'get(fields, sentinels_at[{i}])')} <=> {sentinel}"
        for i, sentinel in enumerate(schema.sentinels.values())
    ]
    cleaned_counts_df = (
        records_df.selectExpr(
            *FILE_KEY,
            f"NOT ({' OR '.join(missing_conditions)}) AS kept",
            f"{parse_decimal('get(fields, label_at)')} = 1 AS fraud",
        )
        .groupBy(*FILE_KEY)
        .agg(
            F.expr("count_if(kept) AS cleaned_rows"),
            F.expr("count_if(kept AND fraud) AS frauds"),
        )
    )
    return (
        files_df.join(cleaned_counts_df, list(FILE_KEY), "left")
        .fillna(0, ["cleaned_rows", "frauds"])
        .select(
            *FILE_KEY,
            F.size(retained_cols).alias("column_count"),
            F.col("record_count").alias("original_rows"),
            "cleaned_rows",
            F.expr("record_count - cleaned_rows AS rows_dropped"),
            F.when(F.array_contains("header", schema.label), F.col("frauds")).alias(
                "fraud_count"
            ),
        )
    )
