"""Helpers for comparing results with DuckDB, and pure-Python reference implementations."""

from __future__ import annotations

import io
import math
from collections.abc import Iterable, Mapping
from contextlib import contextmanager, redirect_stdout
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskflow.settings import BoostingSettings, ForestSettings, Settings
from riskflow.sources.tables import SCHEMAS

TABLES = ["base_applications", *SCHEMAS]

# For tests of pipeline behaviour. Model quality tests use full-size models.
SMALL_MODEL_SETTINGS = Settings(
    forest=ForestSettings(trees=10, samples=1, max_depth=4),
    boosting=BoostingSettings(rounds=6, max_depth=3),
)


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    # The tree traversal SQL only suits small tables. Cap spilling so large ones fail before filling the disk.
    connection = duckdb.connect(config={"max_temp_directory_size": "1GB"})
    for table in TABLES:
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    return connection


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns and rows match, ignoring row order and comparing floats to about nine digits."""
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    sort_columns = [
        field.name for field in actual.schema if not pa.types.is_floating(field.type)
    ]

    def sort_rows(table: pa.Table) -> list[dict]:
        return sorted(
            table.to_pylist(),
            key=lambda row: [(row[n] is None, row[n]) for n in sort_columns],
        )

    for actual_row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
        mismatches = {
            n: (actual_row[n], expected_row[n])
            for n in actual_row
            if not _values_match(actual_row[n], expected_row[n])
        }
        assert not mismatches, f"{mismatches} in {actual_row}"


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=2e-9)
    return type(actual) is type(expected) and actual == expected


def pairwise_roc_auc(samples: Iterable[tuple[int, float]]) -> float | None:
    """Compute ROC-AUC from (label, probability) samples by comparing every positive-negative pair."""
    samples = list(samples)
    positives, negatives = (
        [p for label, p in samples if label == target_label] for target_label in (1, 0)
    )
    if not positives or not negatives:
        return None
    u_statistic = sum(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )
    return u_statistic / (len(positives) * len(negatives))


def predict_by_tree_traversal(
    family: str, nodes: list[dict], row: Mapping[str, float]
) -> float:
    """Compute the fraud probability for a row by traversing each tree of a stored ensemble."""
    nodes_by_key = {(node["tree_no"], node["node_no"]): node for node in nodes}
    leaves = []
    for tree_no in sorted({node["tree_no"] for node in nodes}):
        node = nodes_by_key[tree_no, 0]
        while node["feature"] is not None:
            branch = (
                "low_no" if row[node["feature"]] <= node["threshold"] else "high_no"
            )
            node = nodes_by_key[tree_no, node[branch]]
        leaves.append(node["leaf"])
    return (
        sum(leaves) / len(leaves)
        if family == "forest"
        else 1 / (1 + math.exp(-sum(leaves)))
    )


@contextmanager
def configured(spark, options: Mapping[str, str]):
    """Override Spark session settings and restore the original values on exit."""
    original_values = {name: spark.conf.get(name) for name in options}
    for name, value in options.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


def make_df(spark, rows: Iterable, schema: str) -> DataFrame:
    """Create a small DataFrame from tuples or dicts and a DDL schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, Mapping) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls last."""
    rows = map(tuple, df.select(*(columns or "*")).collect())
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def held_out_roc_auc(scored_df: DataFrame) -> float:
    return pairwise_roc_auc(
        collect_sorted_tuples(scored_df, "fraud_bool", "probability")
    )


def get_plan_text(df: DataFrame, mode: str = "formatted") -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


@contextmanager
def interrupted(owner: object, function: str):
    """Simulate an application crash by patching ``function`` to raise, and assert the block fails there."""
    with mock.patch.object(
        owner, function, side_effect=InterruptedError("stopped here")
    ):
        with pytest.raises(Exception, match="stopped here"):
            yield
