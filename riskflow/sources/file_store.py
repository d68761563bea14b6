"""Store each run's text files as ordered blocks named ``<run>/<path>/%block-<n>``.

Concatenating a file's blocks in order gives its contents. Blocks let multiple tasks write a large
file in parallel. The directory structure mirrors the file path. Only characters and names that a
file system would reject or misinterpret are escaped: '%' and NUL, '/' in a run name, and the names
'', '.' and '..'. Names that are too long are split across nested directories.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskflow.sources import plain_files
from riskflow.sources.run_files import FILE_KEY

LINES_PER_BLOCK = 50_000
_BLOCK = "/%block-"
_ESCAPES = {"%": "%25", "\0": "%00"}
_SLASH, _LITERAL, _CONTINUED = "%2F", "%-", "%+/"
# File systems limit names to 255 bytes, and a UTF-8 character can take up to four bytes.
_FULL_NAME = r"([ -.0-~]{200}|(?=[^/]*[^ -~])[^/]{60})(?=[^/])"
_BEFORE_SPECIAL_NAME = r"(?<![^/])(?=\.{0,2}(/|\z))"


def write_lines(lines: DataFrame, root: str) -> None:
    """Write a DataFrame of lines to the new directory ``root``, ordered by line number."""
    run_name, file_path = map(_escape_name, FILE_KEY)
    path = F.concat_ws("/", F.replace(run_name, F.lit("/"), F.lit(_SLASH)), file_path)
    path = F.regexp_replace(path, _FULL_NAME, f"$1{_CONTINUED}")
    path = F.regexp_replace(path, _BEFORE_SPECIAL_NAME, _LITERAL)
    block = F.expr(f"(line_no - 1) DIV {LINES_PER_BLOCK} AS block")
    sorted_lines = F.array_sort(F.collect_list(F.struct("line_no", "line_text")))[
        "line_text"
    ]
    num_partitions = max(
        int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        lines.sparkSession.sparkContext.defaultParallelism,
    )
    blocks = (
        lines.select(*FILE_KEY, block, "line_no", "line_text")
        .repartition(num_partitions, *FILE_KEY, "block")
        .groupBy(*FILE_KEY, "block")
        .agg(
            F.concat(F.array_join(sorted_lines, "\n", ""), F.lit("\n")).alias("content")
        )
    )
    block_path = F.concat(path, F.lit(_BLOCK), F.format_string("%012d", "block"))
    plain_files.write_files(blocks.select(block_path.alias("path"), "content"), root)


def read_lines(spark: SparkSession, root: str) -> DataFrame:
    """Read a store as a DataFrame of lines. Line numbers are preserved if they had no gaps."""
    lines = plain_files.read_lines(plain_files.list_files(spark, root), root)
    path = F.substring_index("path", _BLOCK, 1)
    for marker in (_LITERAL, _CONTINUED):
        path = F.replace(path, F.lit(marker))
    key_cols = (
        _unescape_name(F.split(path, "/", 2)[index]).alias(name)
        for index, name in enumerate(FILE_KEY)
    )
    block = F.substring_index("path", _BLOCK, -1).cast("long")
    line_in_block = F.row_number().over(
        Window.partitionBy("path").orderBy("split", "row")
    )
    return lines.select(
        *key_cols,
        (block * LINES_PER_BLOCK + line_in_block).alias("line_no"),
        "line_text",
    )


def _escape_name(name: str) -> Column:
    text = F.col(name)
    for character, escape in _ESCAPES.items():
        text = F.replace(text, F.lit(character), F.lit(escape))
    return text


def _unescape_name(text: Column) -> Column:
    for character, escape in reversed([*_ESCAPES.items(), ("/", _SLASH)]):
        text = F.replace(text, F.lit(escape), F.lit(character))
    return text
