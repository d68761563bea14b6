"""Model evaluation queries over the score log of past runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskflow.functions.literals import create_small_df
from riskflow.functions.values import is_valid_label
from riskflow.models.families import FAMILIES
from riskflow.operators import comparison, evaluation, suspects
from riskflow.queries.inputs import Project
from riskflow.sources import score_log

_MODEL = ["workflow_name", "family"]
_DECIDING = ["recall", "precision", "roc_auc"]


def confusion_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix, accuracy, precision, recall and F1 per run and model family."""
    metrics_df = evaluation.with_rates(_aggregate_predictions(spark, data_dir))
    return metrics_df.select(
        *_MODEL,
        *evaluation.CONFUSION_COLUMNS,
        "accuracy",
        "precision",
        "recall",
        "f1_score",
    )


def log_loss_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute log loss and the number of clipped probabilities per run and model family."""
    metrics_df = evaluation.with_rates(_aggregate_predictions(spark, data_dir))
    return metrics_df.select(*_MODEL, "row_count", "log_loss", "clipped_count")


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class metrics and their averages for each run and model family."""
    return evaluation.class_report(_aggregate_predictions(spark, data_dir), _MODEL)


def roc_auc_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC-AUC per run and model family."""
    metrics_df = evaluation.evaluate(
        _load_predictions(spark, data_dir, "workflow_name"), _MODEL
    )
    return metrics_df.select(*_MODEL, "fraud_count", "honest_count", "roc_auc")


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recall, false positive rate and precision per family and threshold over all runs."""
    return evaluation.roc_points(_load_predictions(spark, data_dir), ["family"])


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model family's ROC-AUC over all runs, to within 0.002."""
    estimates_df = evaluation.estimate_roc_auc(
        _load_predictions(spark, data_dir), ["family"]
    )
    families_df = create_small_df(
        spark, ({"family": name} for name in FAMILIES), "family string"
    )
    return families_df.join(estimates_df, "family", "left").fillna(
        0, ["fraud_count", "honest_count"]
    )


def evaluate_and_pick_winner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the model selection metrics for both models in each run and flag the winner."""
    metrics_df = evaluation.evaluate(
        _load_predictions(spark, data_dir, "workflow_name"), _MODEL
    )
    comparison_df = comparison.with_comparison_result(metrics_df, ["workflow_name"])
    return comparison_df.select(*_MODEL, *_DECIDING, "score", "is_winner")


def metrics_under_trusted_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each run's audited records against both the recorded and the trusted labels."""
    project = Project(spark, data_dir)
    scores_df = suspects.with_trusted_label(
        project.read("score_log"), project.read("trusted_labels")
    )
    audited_df = scores_df.filter(is_valid_label("trusted_label"))
    unpivoted_df = score_log.predictions(
        audited_df, "workflow_name", "trusted_label"
    ).select(
        *_MODEL,
        "probability",
        F.expr("abs(label - trusted_label) AS true_flips"),
        F.expr(
            "stack(2, 'recorded', label, 'trusted', trusted_label) AS (label_kind, label)"
        ),
    )
    metrics_df = evaluation.evaluate(
        unpivoted_df, [*_MODEL, "label_kind"], summed=["true_flips"]
    )
    return metrics_df.select(
        *_MODEL, "label_kind", "row_count", "true_flips", *_DECIDING
    )


def _load_predictions(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return score_log.predictions(Project(spark, data_dir).read("score_log"), *columns)


def _aggregate_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.aggregate_confusion_counts(
        _load_predictions(spark, data_dir, "workflow_name"), _MODEL
    )
