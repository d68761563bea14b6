"""Tests for serving and evaluating stored models regardless of their number or size."""

from unittest import mock

import pytest

from riskflow.models import shelf, stored
from riskflow.operators import drift, encoding, joins
from riskflow.plans import deployment
from riskflow.queries.catalog import build_catalog
from riskflow.schema import APPLICATIONS
from riskflow.settings import MODEL_NAME
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    make_df,
    collect_sorted_tuples,
)
from tests.test_queries_match_sql import get_reference_sql


@pytest.mark.parametrize(
    "name",
    [
        "serve_invocations",
        "stream_serve_invocations",
        "backtest_stored_versions",
        "version_disagreement",
    ],
)
def test_results_are_complete_when_models_exceed_group_node_limit(
    spark, odd, monkeypatch, name
):
    monkeypatch.setattr(shelf, "GROUP_NODES", 100)
    expected = connect_duckdb(odd.folder).sql(get_reference_sql(name)).to_arrow_table()
    assert_same_rows(build_catalog()[name](spark, odd.folder).toArrow(), expected)


def test_only_requested_models_are_loaded(odd):
    requests_df = odd.read("serving_requests").filter(
        f"model_name = '{MODEL_NAME}' AND model_version = '1'"
    )
    with mock.patch.object(stored, "load", wraps=stored.load) as load_spy:
        assert (
            deployment.build_responses(requests_df, odd)
            .filter("outcome = 'ok'")
            .count()
            > 0
        )
    assert [len(call.args[1]) for call in load_spy.call_args_list] == [1]


def test_dictionary_over_inline_limit_falls_back_to_join(odd, monkeypatch):
    def collect_scores() -> list[tuple]:
        return collect_sorted_tuples(
            deployment.score_items(odd.read("prod_items"), odd, MODEL_NAME, 1)
        )

    inline_scores = collect_scores()
    monkeypatch.setattr(encoding, "MAX_INLINE_CATEGORIES", 3)
    assert collect_scores() == inline_scores


def test_reports_all_unseen_categories_for_high_cardinality_feature(
    spark, odd, tmp_path, monkeypatch
):
    monkeypatch.setattr(joins, "ROWS_PER_GRID_LINE", 2)
    schema = APPLICATIONS.only(["source"])
    items_df = spark.range(1511).selectExpr(
        "string(id) AS source", "timestamp(id) AS submitted_at"
    )
    fitted = encoding.fit(items_df.filter("int(source) < 1500"), schema)
    fitted.dictionary.write.parquet(f"{tmp_path}/dictionary")
    model = stored.Model(odd.detectors()["forest"], fitted.encoders)
    model_df = stored.model_to_row(spark, "wide", model, f"{tmp_path}/dictionary")
    model_df.write.parquet(f"{tmp_path}/stored_models.parquet")
    versions_schema = "model_name string, version long, model_uri string, status string"
    versions_df = make_df(
        spark,
        [("m", version, "wide", "READY") for version in range(5)],
        versions_schema,
    )
    stored_models_df = type(odd)(spark, str(tmp_path)).read("stored_models")
    report_df = drift.find_unseen_categories(
        items_df, versions_df, stored_models_df, schema
    )
    expected = [(version, str(n)) for version in range(5) for n in range(1500, 1511)]
    assert collect_sorted_tuples(report_df, "version", "category") == expected
