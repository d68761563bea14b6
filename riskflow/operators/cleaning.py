"""Cast columns to their declared types and drop rows that are unusable for training."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskflow.errors import MissingColumnsError
from riskflow.functions import values
from riskflow.functions.literals import constant, quoted, create_small_df
from riskflow.operators.layout import with_optimizer_barrier
from riskflow.schema import APPLICATIONS, RowSchema


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Raise ``MissingColumnsError`` if any required columns are missing, listing them all."""
    existing_columns = set(df.columns)
    missing_columns = [name for name in names if name not in existing_columns]
    if missing_columns:
        raise MissingColumnsError(
            f"required columns are absent: {', '.join(missing_columns)}"
        )


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast columns to ``types``; invalid values, NaN, infinities and blank markers become null.

    Sentinels and text are preserved exactly. Columns not in ``types`` are unchanged.
    """
    cast_exprs: dict[str, str] = {}
    string_columns_by_type: dict[str, list[str]] = {}
    for name, source_type in df.dtypes:
        dtype, column = types.get(name), quoted(name)
        if dtype is None or dtype == source_type == "int":
            continue
        if source_type == "string" and dtype != "string":
            columns = string_columns_by_type.setdefault(dtype, [])
            cast_exprs[name] = f"get(_{dtype}s, {len(columns)})"
            columns.append(column)
        else:
            widened_expr = (
                f"try_cast({column} AS {'string' if dtype == 'string' else 'double'})"
            )
            cast_exprs[name] = values.cast_or_null(widened_expr, dtype)
    if not string_columns_by_type:
        return replace_columns(df, cast_exprs)
    array_exprs = (
        f"array({', '.join(columns)}) AS _{dtype}s"
        for dtype, columns in string_columns_by_type.items()
    )
    parse_exprs = {
        f"_{dtype}s": values.parse_numbers(f"_{dtype}s", dtype)
        for dtype in string_columns_by_type
    }
    parsed_df = replace_columns(df.selectExpr("*", *array_exprs), parse_exprs)
    return with_optimizer_barrier(
        replace_columns(parsed_df, cast_exprs).drop(*parse_exprs)
    )


def conform_to_schema(
    df: DataFrame, schema: RowSchema = APPLICATIONS
) -> tuple[DataFrame, list[str]]:
    """Select the key and cast the declared columns in schema order; also list missing columns."""
    available_schema = schema.only(df.columns)
    missing_columns = [
        name for name in schema.columns if name not in available_schema.types
    ]
    selected_df = df.selectExpr(*map(quoted, [*schema.key, *available_schema.columns]))
    return cast_columns(selected_df, available_schema.types), missing_columns


def nullify_missing(df: DataFrame, schema: RowSchema = APPLICATIONS) -> DataFrame:
    """Replace all missing feature values, including sentinels, with null."""
    nullify_exprs = {
        name: f"IF({values.is_missing(name, schema)}, NULL, {quoted(name)})"
        for name in schema.only(df.columns).features
    }
    return replace_columns(df, nullify_exprs)


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in double columns, leaving all other values unchanged."""
    double_columns = (name for name, dtype in df.dtypes if dtype == "double")
    return replace_columns(
        df, {name: f"nanvl({quoted(name)}, NULL)" for name in double_columns}
    )


def filter_complete_rows(df: DataFrame, schema: RowSchema = APPLICATIONS) -> DataFrame:
    """Return rows with a 0/1 label and a value for every available feature, keeping all columns."""
    require_columns(df, [schema.label])
    return df.filter(values.is_complete(schema.only(df.columns)))


def clean(
    df: DataFrame, schema: RowSchema = APPLICATIONS, strict: bool = True
) -> DataFrame:
    """Drop retired columns and incomplete rows.

    Strict mode raises if a retired or sentinel column is missing, since that indicates a source
    schema change. Otherwise, only the label column is required.
    """
    if strict:
        require_columns(df, schema.required)
    return filter_complete_rows(df.drop(*schema.retired), schema)


def count_complete_rows(
    df: DataFrame, schema: RowSchema = APPLICATIONS
) -> tuple[int, int, int]:
    """Return the counts of all rows, complete rows, and complete rows labelled as fraud."""
    is_complete = values.is_complete(schema.only(df.columns))
    labels_df = df.selectExpr(
        f"IF({is_complete}, {quoted(schema.label)}, NULL) AS label"
    )
    return tuple(
        labels_df.selectExpr("count(*)", "count(label)", "count_if(label = 1)").first()
    )


def profile_missing_values(
    df: DataFrame, schema: RowSchema = APPLICATIONS
) -> DataFrame:
    """For the label and each feature, count nulls, sentinels and rows missing only that column."""
    names = [schema.label, *schema.features]
    null_conditions = [f"NOT {values.is_valid_label(quoted(schema.label))}"]
    null_conditions += [
        values.is_null_like(quoted(name), schema.types[name])
        for name in schema.features
    ]
    state_exprs = ", ".join(
        f"IF({is_null}, 'n', IF({values.is_sentinel(name, schema)}, 's', '-'))"
        for name, is_null in zip(names, null_conditions)
    )
    # Most rows share a few missing-value patterns, so aggregate by pattern before exploding.
    pattern_counts = df.groupBy(F.expr(f"concat({state_exprs}) AS pattern")).count()
    zero_count_rows = [{"pattern": "-" * len(names), "count": 0}]
    return (
        pattern_counts.union(
            create_small_df(
                df.sparkSession, zero_count_rows, "pattern string, count bigint"
            )
        )
        .withColumn("gaps", F.expr("length(replace(pattern, '-'))"))
        .selectExpr("*", "posexplode(split(pattern, '')) AS (place, state)")
        .groupBy(F.get(constant(names, "array<string>"), "place").alias("column_name"))
        .agg(
            F.sum("count").alias("row_count"),
            F.expr("sum(IF(state = 'n', count, 0)) AS null_count"),
            F.expr("sum(IF(state = 's', count, 0)) AS sentinel_count"),
            F.expr("sum(IF(state <> '-' AND gaps = 1, count, 0)) AS sole_cause_count"),
        )
    )


def replace_columns(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Replace the given columns with SQL expressions in a single projection."""
    if not expressions:
        return df
    return df.selectExpr(
        *(
            (
                f"{expressions[name]} AS {quoted(name)}"
                if name in expressions
                else quoted(name)
            )
            for name in df.columns
        )
    )
