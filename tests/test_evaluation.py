"""Tests that evaluation metrics match their reference definitions."""

import math
import random

import pytest

from riskflow.operators import comparison, evaluation
from riskflow.queries.evaluation import approx_roc_auc
from riskflow.sources import score_log
from tests.support import make_df, pairwise_roc_auc, collect_sorted_tuples

SCHEMA = "family string, label int, probability double"


def groups() -> dict[str, list[tuple[int, float]]]:
    rng = random.Random(0)
    labels = [int(rng.random() < 0.2) for _ in range(300)]
    return {
        "smooth": [(y, (rng.random() + y * rng.random()) / 2) for y in labels],
        "tied": [(y, rng.randint(y, 4) / 4) for y in labels],
        "crowded": [(y, 0.5 + (y + rng.random()) * 1e-12) for y in labels],
        "constant": [(y, 0.5) for y in labels],
        "one class": [(0, 0.1), (0, 1.0)],
    }


@pytest.fixture(scope="module")
def cases(spark):
    return make_df(
        spark,
        [(name, *pair) for name, pairs in groups().items() for pair in pairs],
        SCHEMA,
    )


@pytest.mark.usefixtures("short_ranges")
def test_roc_auc_is_exact(cases):
    actual = dict(
        collect_sorted_tuples(
            evaluation.evaluate(cases, ["family"]), "family", "roc_auc"
        )
    )
    expected = {name: pairwise_roc_auc(pairs) for name, pairs in groups().items()}
    assert actual == pytest.approx(expected, abs=1e-15)


def test_roc_auc_estimate_meets_error_bound_even_for_clustered_scores(cases):
    actual = dict(
        collect_sorted_tuples(
            evaluation.estimate_roc_auc(cases, ["family"]), "family", "roc_auc"
        )
    )
    expected = {name: pairwise_roc_auc(pairs) for name, pairs in groups().items()}
    assert actual == pytest.approx(expected, abs=0.002)


def test_approx_roc_auc_on_score_log_is_within_tolerance(spark, odd):
    predictions_df = score_log.predictions(odd.read("score_log"))
    predictions = collect_sorted_tuples(
        predictions_df, "family", "label", "probability"
    )
    estimates = approx_roc_auc(spark, odd.folder).collect()
    assert len(estimates) == 2
    for family, fraud_count, non_fraud_count, roc_auc in estimates:
        pairs = [(label, p) for name, label, p in predictions if name == family]
        assert (fraud_count, fraud_count + non_fraud_count) == (
            sum(label for label, _ in pairs),
            len(pairs),
        )
        assert roc_auc == pytest.approx(pairwise_roc_auc(pairs), abs=0.002)


def test_rates_are_zero_without_positive_predictions_and_log_loss_is_clipped(spark):
    df = make_df(spark, [("forest", 1, 0.0), ("forest", 0, 0.5)], SCHEMA)
    metrics = evaluation.with_rates(evaluation.aggregate_confusion_counts(df)).first()
    assert (metrics.precision, metrics.recall, metrics.f1_score, metrics.accuracy) == (
        0,
        0,
        0,
        0.5,
    )
    assert metrics.log_loss == pytest.approx(53 * math.log(2) / 2)
    assert metrics.clipped_count == 1


@pytest.mark.parametrize(
    "forest_fraud, verdict",
    [
        (0.4, [("boosted", 0.5, True), ("forest", 0.5, False)]),
        (0.9, [("boosted", 0.2, False), ("forest", 0.8, True)]),
    ],
)
def test_forest_wins_only_with_strictly_higher_score(spark, forest_fraud, verdict):
    rows = [("forest", 1, forest_fraud), ("forest", 0, 0.1)]
    rows += [("boosted", 1, 0.4), ("boosted", 0, 0.1)]
    metrics_df = evaluation.evaluate(make_df(spark, rows, SCHEMA), ["family"])
    comparison_df = comparison.with_comparison_result(metrics_df, ["row_count"])
    assert (
        collect_sorted_tuples(comparison_df, "family", "score", "is_winner") == verdict
    )
