"""Read the text files of workflow runs as a table with one row per line.

Every CSV file has its own header. Headers are few, so they are parsed once and joined to the
records, which stay distributed across the cluster regardless of file size.
"""

from __future__ import annotations

import fnmatch
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskflow.errors import MissingInputError
from riskflow.functions.literals import constant, quoted
from riskflow.functions.parsing import parse_csv_line
from riskflow.operators.cleaning import cast_columns
from riskflow.operators.joins import lookup_summary
from riskflow.operators.layout import repartition_small_input
from riskflow.operators.ranking import with_rank
from riskflow.schema import APPLICATIONS, RowSchema
from riskflow.sources import plain_files
from riskflow.sources.files import SharedPath

FILE_KEY = ("workflow_name", "object_key")

# Data paths relative to a run's folder.
RAW_FOLDER = "data/raw/"
OLD_DATA_PATH = "data/raw/Base.csv"
NEW_DATA_PATH = "data/raw/Base_new.csv"
PREPROCESSED_DATA_PATH = "artifacts/preprocessed/data_preprocessed.csv"

IS_RECORD = "line_no > 1 AND line_text <> ''"


def read_run_file_lines(
    spark: SparkSession, root: str, pattern: str = "*"
) -> DataFrame:
    """Read the lines of files under ``root`` whose names match ``pattern``. Each subfolder is a run.

    Large files are read in splits, and hidden files are included. Line endings and byte order
    marks are stripped.
    """
    if not SharedPath(spark, root).is_folder():
        raise MissingInputError(f"no run folders at {root}")
    matches_pattern = F.substring_index("path", "/", -1).rlike(
        "^" + fnmatch.translate(pattern)
    )
    lines = plain_files.read_lines(
        plain_files.list_files(spark, root).filter(matches_pattern), root
    )
    text = F.regexp_replace("line_text", r"\r\z", "")
    text = F.when(F.col("line_no") == 1, F.ltrim(text, F.lit("\ufeff"))).otherwise(text)
    return with_rank(lines, ["split", "row"], ["path"], "line_no").select(
        *(F.split("path", "/", 2)[i].alias(name) for i, name in enumerate(FILE_KEY)),
        "line_no",
        text.alias("line_text"),
    )


def filter_by_path(
    lines: DataFrame, folder: str = RAW_FOLDER, suffix: str = ".csv"
) -> DataFrame:
    """Filter lines to files at any depth under ``folder`` whose names end in ``suffix``."""
    object_key = F.col("object_key")
    return lines.filter(object_key.startswith(folder) & object_key.endswith(suffix))


def named(lines: DataFrame, *object_keys: str) -> DataFrame:
    """Filter lines to files whose key exactly matches one of ``object_keys``."""
    return lines.filter(F.col("object_key").isin(*object_keys))


def parse_headers(lines: DataFrame) -> DataFrame:
    """Parse each file's first line, if present, into a ``header`` array of column names."""
    return lines.filter("line_no = 1").select(
        *FILE_KEY, parse_csv_line(F.col("line_text")).alias("header")
    )


def files(lines: DataFrame) -> DataFrame:
    """Return one row per file with its ``header`` (empty if missing) and ``record_count``."""
    # Group by the first line instead of aggregating it, so the large aggregation stays hash-based.
    return (
        lines.groupBy(
            *FILE_KEY, F.expr("IF(line_no = 1, line_text, NULL) AS first_line")
        )
        .agg(F.expr(f"count_if({IS_RECORD}) AS records"))
        .groupBy(*FILE_KEY)
        .agg(
            F.coalesce(parse_csv_line(F.max("first_line")), F.array()).alias("header"),
            F.sum("records").alias("record_count"),
        )
    )


def records(
    lines: DataFrame, file_metadata: DataFrame | None = None, **header_exprs: Column
) -> DataFrame:
    """Parse each record into ``fields`` and add ``header_exprs``, evaluated once per file ``header``.

    Pass the materialized result of ``files`` as ``file_metadata`` to avoid an extra scan for
    headers. Without it, the added columns are null for files that have no header.
    """
    parsed_df = repartition_small_input(
        lines.filter(IS_RECORD), *FILE_KEY, "line_no"
    ).select(*FILE_KEY, "line_no", parse_csv_line(F.col("line_text")).alias("fields"))
    if not header_exprs:
        return parsed_df
    file_metadata = parse_headers(lines) if file_metadata is None else file_metadata
    header_df = file_metadata.select(
        *FILE_KEY, *(expr.alias(name) for name, expr in header_exprs.items())
    )
    return lookup_summary(parsed_df, header_df, FILE_KEY)


def header_positions(names: Column | Sequence[str]) -> Column:
    """Return the zero-based index of each name's first occurrence in ``header``, or -1 if missing."""
    names = (
        names if isinstance(names, Column) else constant(list(names), "array<string>")
    )
    return F.transform(
        names, lambda name: (F.array_position("header", name) - 1).cast("int")
    )


def missing_header_columns(names: Sequence[str]) -> Column:
    """Return the names missing from ``header``, preserving their order."""
    return F.array_except(constant(list(names), "array<string>"), "header")


def read_records(
    lines: DataFrame,
    schema: RowSchema = APPLICATIONS,
    file_metadata: DataFrame | None = None,
) -> DataFrame:
    """Parse the records of all files into ``schema``, mapping columns by each file's own header.

    ``ragged`` flags records with more or fewer fields than the header.
    """
    records_df = records(
        lines,
        file_metadata,
        places=header_positions(schema.columns),
        width=F.size("header"),
    )
    raw_df = records_df.selectExpr(
        *FILE_KEY,
        "line_no",
        *(
            f"get(fields, places[{i}]) AS {quoted(name)}"
            for i, name in enumerate(schema.columns)
        ),
        "NOT size(fields) <=> width AS ragged",
    )
    return cast_columns(raw_df, schema.types)
