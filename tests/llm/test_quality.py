"""Tests for the rule ensemble: held-out accuracy, label leakage, determinism and edge cases."""

from __future__ import annotations

import math
import zlib

import pytest
from pyspark.sql import functions as F

from riskflow.llm import quality, queries
from riskflow.llm.quality import RuleEnsemble
from tests.llm.support import to_multiset, documents, make_edge_case_documents, table
from tests.support import pairwise_roc_auc, get_plan_text


@pytest.fixture(scope="module")
def model(spark, project) -> RuleEnsemble:
    return queries.quality_model(spark, project.folder)


def test_held_out_accuracy_and_auc_meet_thresholds(spark, project):
    scores_df = queries.quality_scores(spark, project.folder)
    rows = scores_df.join(project.read("labels"), "doc_id", "left").collect()
    assert len(rows) == project.read("documents").count()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    held_out = [row for row in rows if row.held_out and row.quality is not None]
    assert sum(row.predicted == row.quality for row in held_out) >= 0.95 * len(held_out)
    assert pairwise_roc_auc((row.quality, row.score) for row in held_out) >= 0.97


def test_model_is_independent_of_held_out_labels_and_partitioning(
    spark, project, model, tmp_path
):
    flipped_label_expr = (
        "IF(crc32(string(doc_id)) % 3 = 1, 1 - quality, quality) AS quality"
    )
    labels_df = project.read("labels").selectExpr("doc_id", flipped_label_expr)
    labels_df.union(labels_df).repartition(3).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    docs_df = project.read("documents").select("doc_id", "text")
    docs_df.repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    assert queries.quality_model(spark, str(tmp_path)) == model


def test_model_is_compact_and_round_trips_through_json(model):
    assert 0 < len(model.rules) < 100
    assert RuleEnsemble.from_json(model.to_json()) == model
    assert str(model).count(" if ") == len(model.rules)


def test_compiled_rules_score_edge_cases_without_python_udfs(spark, model):
    docs_df = documents(spark, make_edge_case_documents())

    def compute_expected_score(row) -> float:
        matched_weights = (
            weight
            for weight, rule in model.rules
            if all(
                (row[feature] > threshold) == is_above
                for feature, is_above, threshold in rule
            )
        )
        return 1 / (1 + math.exp(-model.intercept - sum(matched_weights)))

    expected = [
        (r.doc_id, compute_expected_score(r))
        for r in quality.with_statistics(docs_df, "doc_id").collect()
    ]
    scores_df = quality.score(docs_df, model)
    assert to_multiset(
        (doc_id, round(score, 9), prediction)
        for doc_id, score, prediction in scores_df.collect()
    ) == to_multiset(
        (doc_id, round(score, 9), int(score >= 0.5)) for doc_id, score in expected
    )
    assert "Python" not in get_plan_text(scores_df) and "Arrow" not in get_plan_text(
        scores_df
    )
    filtered_df = quality.filter_by_quality(docs_df, model)
    assert filtered_df.dtypes == docs_df.dtypes
    assert to_multiset(filtered_df.select("doc_id")) == to_multiset(
        (doc_id,) for doc_id, score in expected if score >= 0.5
    )


def test_statistics_are_computed_over_full_text(spark):
    rows = [(1, "ab " * 50_000 + "X1#.\nend\nend"), (2, None)]
    long_stats, empty_stats = sorted(
        quality.with_statistics(documents(spark, rows), F.col("doc_id")).collect()
    )
    assert (long_stats.words, long_stats.repeated_line_share) == (50_003, 1 / 3)
    assert (
        long_stats.capital_share
        == long_stats.digit_share
        == long_stats.symbol_share
        == 1 / 150_012
    )
    assert set(empty_stats[1:]) == {0}


@pytest.mark.parametrize(
    "labels, score", [([], 0.5), ([(9004, 1), (9001, None), (1, 0)], 2 / 3)]
)
def test_score_is_constant_when_a_class_is_missing(spark, labels, score):
    docs_df = documents(spark, make_edge_case_documents()[:4])
    constant_model = quality.fit(
        docs_df, table(spark, labels, "doc_id long, quality int")
    )
    assert [
        row.score for row in quality.score(docs_df, constant_model).collect()
    ] == pytest.approx([score] * 4)
    assert quality.score(documents(spark, []), constant_model).count() == 0
