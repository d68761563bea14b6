"""Tests that every query with reference SQL matches DuckDB on edge-case data."""

import importlib.util

import pytest

from riskflow.queries.catalog import build_catalog
from tests.support import assert_same_rows, connect_duckdb


def get_reference_sql(name: str) -> str | None:
    """Return the constant named after the query from its sibling ``_sql`` module, if any."""
    module_name = f"{build_catalog()[name].__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), name.upper(), None)


@pytest.mark.usefixtures("short_ranges")
@pytest.mark.parametrize(
    "name", [name for name in build_catalog() if get_reference_sql(name)]
)
def test_query_matches_reference_sql(spark, odd, name):
    expected = connect_duckdb(odd.folder).sql(get_reference_sql(name)).to_arrow_table()
    assert expected.num_rows > 0
    assert_same_rows(build_catalog()[name](spark, odd.folder).toArrow(), expected)
