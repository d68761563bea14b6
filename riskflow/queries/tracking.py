"""Queries for the run log, model comparison and the model registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskflow.operators import comparison, registry, runs
from riskflow.plans.tracking import update_run_log
from riskflow.queries.inputs import Project


def build_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the run log: one record per training run with its data sizes and latest metrics."""
    return update_run_log(
        *_load_runs_and_metrics(spark, data_dir), Project(spark, data_dir).output()
    )


def run_timing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize training and prediction times by experiment and model family."""
    return runs.summarize_timings(*_load_runs_and_metrics(spark, data_dir))


def recent_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each experiment's latest runs, which are the candidates for model comparison."""
    return runs.get_recent_runs(Project(spark, data_dir).read("tracking_runs")).select(
        "experiment_name",
        "recency",
        "run_id",
        "run_name",
        "model_type",
        "status",
        "start_time",
    )


def latest_run_per_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each experiment's latest forest and boosted runs, with nulls for a missing run."""
    return comparison.get_latest_per_family(
        Project(spark, data_dir).read("tracking_runs")
    )


def metric_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each experiment's latest forest and boosted runs on each metric."""
    return comparison.compare_by_metric(
        comparison.compare_latest_runs(*_load_runs_and_metrics(spark, data_dir))
    )


def candidate_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each experiment's finished runs by weighted score."""
    return comparison.build_leaderboard(*_load_runs_and_metrics(spark, data_dir))


def winner_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the run that each experiment would have registered after each of its runs."""
    return comparison.history(*_load_runs_and_metrics(spark, data_dir))


def compare_and_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register each experiment's winning run in a copy of the registry and return the winners."""
    tracking = Project(spark, data_dir).new_tracking("model_versions")
    return tracking.register_winners(
        *_load_runs_and_metrics(spark, data_dir)
    ).winners.select(
        "experiment_name",
        "forest_run_id",
        "boosted_run_id",
        "forest_score",
        "boosted_score",
        "winner_run_id",
        "model_name",
        "version",
        "model_uri",
    )


def registry_lineage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each registered version's run state, metrics and change from the previous version."""
    project = Project(spark, data_dir)
    return registry.build_lineage(
        project.read("model_versions"),
        *_load_runs_and_metrics(spark, data_dir),
        project.read("stored_models"),
    )


def _load_runs_and_metrics(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    project = Project(spark, data_dir)
    return project.read("tracking_runs"), project.read("run_metrics")
