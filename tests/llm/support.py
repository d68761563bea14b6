"""Test data builders and helpers for the corpus operators. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskflow.sources.scratch import materialize

# Names that the operators use for their own intermediate and output columns.
CONFLICTING_COLUMN_NAMES = [
    *(
        "row",
        "place",
        "pool",
        "draw",
        "ids",
        "score",
        "words",
        "marks",
        "fingerprint",
        "node",
    ),
    *(
        "repeats",
        "removed",
        "kept",
        "address",
        "payload",
        "vector",
        "cell",
        "part",
        "component_id",
    ),
]


def table(
    spark: SparkSession, rows: Iterable[tuple], schema: str, files: int = 3
) -> DataFrame:
    """Materialize rows across several files, adding columns that collide with operator columns."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    df = spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))
    conflicting_cols = {name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES}
    return materialize(df.withColumns(conflicting_cols).repartition(files))


def documents(spark: SparkSession, rows: Iterable[tuple], files: int = 3) -> DataFrame:
    return table(spark, rows, "doc_id long, text string", files)


def make_random_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary):x}" for _ in range(num_words))


def make_edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Return rows covering nulls, blanks, very long text, duplicate rows and ids, and extreme ids."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\n\x0b\x0c\r "),
        (9004, "one"),
        (9005, make_random_text(1, 60_000)),
        (9006, make_random_text(2, 80)),
        (9006, make_random_text(2, 80)),
        (9007, make_random_text(2, 80)),
        (9008, make_random_text(3, 50)),
        (9008, make_random_text(4, 50)),
        (None, make_random_text(5, 50)),
        (None, make_random_text(5, 50)),
        (None, None),
        (9009, make_random_text(5, 50)),
        (9010, "Über ÉTÉ  日本語\n😀 a\x00b\x1cc " * 30),
        (-(2**63), make_random_text(6, 40)),
        (2**63 - 1, make_random_text(6, 40)),
    ]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Return the rows as a multiset for order-insensitive comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    parent = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for src, dst in edges:
        min_root, max_root = sorted((find_root(src), find_root(dst)))
        parent[max_root] = min_root
    return {node: find_root(node) for node in parent}
