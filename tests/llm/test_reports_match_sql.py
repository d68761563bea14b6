"""Compare corpus reports that have SQL equivalents with DuckDB, including edge-case rows."""

from __future__ import annotations

import math

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from riskflow.llm import queries, queries_sql
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def folder(data_root, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("corpus")
    documents, embeddings = (
        pq.read_table(data_root / f"sf0.001/{name}.parquet")
        for name in ("documents", "embeddings")
    )
    base_vector = embeddings["embedding"][0].as_py()
    # Each vector in the chain is similar only to its neighbours.
    chain = [[base_vector[0] + 0.3 * step, *base_vector[1:]] for step in range(6)]
    edge_cases = [
        *chain,
        *chain[:2],
        None,
        [0.0] * 64,
        [None, *base_vector[1:]],
        [math.nan, *base_vector[1:]],
    ]
    extra_rows_by_table = {
        "documents": [{"doc_id": 9001, "text": None}, {"doc_id": 9002, "text": "\t "}],
        "embeddings": [
            {"vec_id": 9000 + 10 * n, "embedding": vector, "label": 1}
            for n, vector in enumerate(edge_cases)
        ],
    }
    for table, (name, extra_rows) in zip(
        (documents, embeddings), extra_rows_by_table.items()
    ):
        table = pa.concat_tables(
            [table, pa.Table.from_pylist(extra_rows, table.schema)]
        )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return output_dir


@pytest.mark.parametrize(
    "name", ["embedding_groups", "best_matches", "repeated_passages"]
)
def test_report_matches_reference_sql(spark, folder, name):
    connection = duckdb.connect()
    for file in folder.iterdir():
        connection.read_parquet(str(file)).create_view(file.stem)
    expected = connection.sql(getattr(queries_sql, name.upper())).to_arrow_table()
    assert_same_rows(getattr(queries, name)(spark, str(folder)).toArrow(), expected)
