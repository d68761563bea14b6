"""File readers and writers. CSV round-trips all strings, except that empty strings become null."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from riskflow.errors import MissingInputError
from riskflow.sources import csv_files
from riskflow.sources.files import SharedPath

SPLIT, ROW = "_split", "_row"

# Quoted fields may span lines, which makes a file unsplittable, so keep output files small.
_CSV_WRITE_OPTIONS = csv_files.OPTIONS | {
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "maxRecordsPerFile": "1000000",
}
_CSV_READ_OPTIONS = csv_files.OPTIONS | {"lineSep": "\n", "multiLine": "true"}


def build_writer(df: DataFrame, file_format: str) -> DataFrameWriter:
    return df.write.format(file_format).options(
        **(_CSV_WRITE_OPTIONS if file_format == "csv" else {})
    )


def build_reader(spark: SparkSession, file_format: str) -> DataFrameReader:
    """Return a reader for files written with ``build_writer``."""
    return spark.read.format(file_format).options(
        **(_CSV_READ_OPTIONS if file_format == "csv" else {})
    )


def load_optional(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame | None:
    """Load an external table, or return ``None`` if it does not exist.

    CSV and JSON values are read as strings. Each CSV file is parsed using its own header.
    """
    if not SharedPath(spark, path).match_count():
        return None
    return csv_files.union_by_name(_build_scans(spark, [path], file_format))


def load_required(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Like ``load_optional``, but raise ``MissingInputError`` if the table does not exist."""
    df = load_optional(spark, path, file_format)
    if df is None:
        raise MissingInputError(f"no table at {path}")
    return df


def load_in_order(
    spark: SparkSession, paths: Sequence[str], file_format: str
) -> DataFrame:
    """Load required tables, adding each row's input split (``SPLIT``) and row ID (``ROW``).

    Splits sort by file and offset. Row IDs are consecutive within a split.
    """
    for path in paths:
        if not SharedPath(spark, path).match_count():
            raise MissingInputError(f"no table at {path}")
    position_columns = {
        SPLIT: F.struct("_metadata.file_path", "_metadata.file_block_start"),
        ROW: F.monotonically_increasing_id(),
    }
    return csv_files.union_by_name(
        [
            scan.withColumns(position_columns)
            for scan in _build_scans(spark, paths, file_format)
        ]
    )


def _build_scans(
    spark: SparkSession, paths: Sequence[str], file_format: str
) -> list[DataFrame]:
    if file_format == "csv":
        return csv_files.parts(spark, *paths)
    return [spark.read.load(list(paths), file_format, primitivesAsString=True)]
