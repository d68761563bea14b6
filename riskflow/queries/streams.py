"""Queries that run each streaming job over all available input and return its output."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from riskflow.errors import VersionNotServableError
from riskflow.plans.deployment import SCORES_SCHEMA
from riskflow.queries.inputs import Project
from riskflow.settings import MODEL_NAME, SERVED_VERSION
from riskflow.streaming import monitoring, production, serving

log = logging.getLogger(__name__)


def stream_score_production(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score incoming items with the served version, or return no rows if it is not servable."""
    project = Project(spark, data_dir)
    job = production.Scorer(
        spark, project.output(), project, MODEL_NAME, SERVED_VERSION
    )
    try:
        job.start(project.arriving_items()).awaitTermination()
        scores = job.scores()
    except VersionNotServableError as error:
        log.warning("nothing is scored: %s", error)
        scores = project.no_rows(SCORES_SCHEMA)
    return scores.drop("model_name", "version")


def stream_ingest_production(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest production items and return daily counts of labelled, fraud and complete items."""
    project = Project(spark, data_dir)
    job = production.Ingestion(spark, project.output())
    job.start(project.stream("prod_items")).awaitTermination()
    return job.daily_counts()


def stream_refresh_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all production items into the base table and return the result."""
    project = Project(spark, data_dir)
    job = production.TrainingTable(spark, project.output(), project.base())
    job.start(project.stream("prod_items")).awaitTermination()
    return job.table.read()


def stream_scaler_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the base table's scaler with all complete production items."""
    project = Project(spark, data_dir)
    job = production.RunningScaler(spark, project.output(), project.base())
    job.start(project.arriving_items()).awaitTermination()
    return job.scaler()


def stream_serve_invocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve all requests and return request and predicted fraud counts by day and outcome."""
    project = Project(spark, data_dir)
    job = serving.Endpoint(spark, project.output(), project)
    job.start(project.stream("serving_requests")).awaitTermination()
    return job.daily_counts()


def stream_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily confusion matrix, precision, recall and log loss per model family."""
    project = Project(spark, data_dir)
    job = monitoring.DailyMetrics(spark, project.output())
    job.start(project.stream("score_log")).awaitTermination()
    return job.metrics()


def stream_top_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's review queue of the labels with the highest suspicion scores."""
    project = Project(spark, data_dir)
    job = monitoring.ReviewQueues(spark, project.output())
    job.start(project.stream("score_log")).awaitTermination()
    return job.table.read()


def stream_confirm_flips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert for each logged label that an audit contradicts."""
    project = Project(spark, data_dir)
    job = monitoring.FlipAlerts(spark, project.output())
    events = job.interleave(
        project.stream("score_log"), project.stream("trusted_labels")
    )
    job.start(events).awaitTermination()
    return job.read("alerts")


def stream_upsert_run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert logged metrics and return the latest value for each run and metric."""
    project = Project(spark, data_dir)
    job = monitoring.CurrentMetrics(spark, project.output())
    job.start(project.stream("run_metrics")).awaitTermination()
    return job.table.read()
