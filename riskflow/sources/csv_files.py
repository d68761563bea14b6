"""Read external CSV files, which may have different schemas and multiline quoted fields."""

from __future__ import annotations

from collections import defaultdict
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskflow.errors import MissingInputError

OPTIONS = {"header": "true", "encoding": "UTF-8", "escape": '"'}


def parts(spark: SparkSession, *paths: str) -> list[DataFrame]:
    """Return one all-string DataFrame per group of files with the same header and multiline mode.

    A first pass finds each file's header and detects multiline fields from unbalanced quotes on a
    line. Only those files are read with ``multiLine``, which makes them non-splittable.
    """
    line = F.col("value")
    quote_count = F.octet_length(line) - F.octet_length(F.replace(line, F.lit('"')))
    position = F.struct("_metadata.file_block_start", F.monotonically_increasing_id())
    files_df = (
        spark.read.text(list(paths))
        .select(
            F.col("_metadata.file_path").alias("file"), position.alias("place"), line
        )
        .filter(F.trim(line) != "")
        .groupBy("file")
        .agg(F.md5(F.min_by(line, "place")), F.bool_or(quote_count % 2 == 1))
    )
    file_groups = defaultdict(list)
    for file_uri, header_hash, is_multiline in sorted(files_df.collect()):
        file_groups[header_hash, is_multiline].append(_escape_glob(unquote(file_uri)))
    if not file_groups:
        raise MissingInputError(f"no CSV file with a header at {', '.join(paths)}")
    return [
        spark.read.options(**OPTIONS, multiLine=is_multiline).csv(file_paths)
        for (_, is_multiline), file_paths in file_groups.items()
    ]


def union_by_name(dfs: list[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _escape_glob(path: str) -> str:
    """Escape glob metacharacters so that readers treat the path literally."""
    return "".join(
        f"\\{character}" if character in "\\*?[]{}" else character for character in path
    )
