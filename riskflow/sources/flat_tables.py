"""Load flat tables in any format, casting keys to their declared types and generating missing keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskflow.functions.literals import quoted
from riskflow.operators.joins import lookup_summary
from riskflow.operators.ranking import with_running_totals
from riskflow.schema import APPLICATIONS, RowSchema
from riskflow.sources.formats import ROW, SPLIT, load_in_order
from riskflow.sources.scratch import materialize


def load_keyed(
    spark: SparkSession,
    paths: list[str],
    file_format: str,
    schema: RowSchema = APPLICATIONS,
) -> DataFrame:
    """Load ``paths`` and cast the key columns to their declared types.

    Missing key columns are generated as row numbers starting at 1, ordered by file name and position
    in the file, so the keys do not depend on the input splits.
    """
    df = load_in_order(spark, paths, file_format)
    missing_keys = [name for name in schema.key if name not in df.columns]
    if missing_keys:
        df = materialize(df)
        split_stats = df.groupBy(SPLIT).agg(
            F.count("*").alias("rows"), F.max(ROW).alias("last")
        )
        order_by = [F.col(SPLIT)[field] for field in ("file_path", "file_block_start")]
        running_totals = with_running_totals(
            split_stats, order_by, {"so_far": F.col("rows")}
        )
        offsets = running_totals.selectExpr(SPLIT, "so_far - last AS _shift")
        surrogate_keys = dict.fromkeys(missing_keys, F.col(ROW) + F.col("_shift"))
        df = (
            lookup_summary(df, offsets, [SPLIT], "inner")
            .withColumns(surrogate_keys)
            .drop("_shift")
        )
    key_casts = {
        name: _cast_key(name, schema.key_types[name])
        for name, actual_type in df.dtypes
        if schema.key_types.get(name, actual_type) != actual_type
    }
    return df.withColumns(key_casts).drop(SPLIT, ROW)


def _cast_key(name: str, data_type: str) -> Column:
    column = F.col(quoted(name))
    error_message = F.format_string(
        f"every {name} must be a {data_type}, but one is '%s'", column
    )
    return F.coalesce(column.try_cast(data_type), F.raise_error(error_message))
