"""Queries over training runs and their logged metrics."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskflow.functions.parsing import parse_unsigned_int
from riskflow.functions.values import is_finite
from riskflow.models.families import BOOSTED, FOREST
from riskflow.operators.evaluation import METRICS
from riskflow.operators.ranking import top_n_per_group
from riskflow.settings import COMPARISON_POOL_SIZE

DATA_SIZES = ("n_train", "n_test", "n_features")
TIMINGS = ("train_time_seconds", "prediction_time_seconds", "total_time_seconds")

_METRIC_STRUCT = "struct(step, logged_at, metric_value)"
_MAX_SIZE_DIGITS = 18


def active(runs: DataFrame) -> DataFrame:
    """Return the runs that have not been deleted."""
    return runs.filter("lifecycle_stage = 'active'")


def filter_finished_runs(runs: DataFrame) -> DataFrame:
    """Return the active runs that finished successfully."""
    return active(runs).filter("status = 'FINISHED'")


def latest_first_order() -> list[Column]:
    """Return ascending sort keys that put the latest start time first, breaking ties by run ID."""
    return [-F.unix_micros("start_time"), F.col("run_id")]


def get_recent_runs(runs: DataFrame, limit: int = COMPARISON_POOL_SIZE) -> DataFrame:
    """Return the latest ``limit`` active runs per experiment, with their rank in ``recency``."""
    return top_n_per_group(
        active(runs), latest_first_order(), ["experiment_name"], limit, "recency"
    )


def current_readings(readings: DataFrame) -> DataFrame:
    """Return the latest finite value per run and metric, by step, then timestamp, then value."""
    return (
        readings.filter(is_finite("metric_value"))
        .groupBy("run_id", "metric_name")
        .agg(F.expr(f"max({_METRIC_STRUCT}) AS best"))
        .select(
            "run_id", "metric_name", "best.metric_value", "best.step", "best.logged_at"
        )
    )


def pivot_latest_metrics(readings: DataFrame, metric_names: Iterable[str]) -> DataFrame:
    """Pivot to one row per run with the latest finite value of each metric, or null if missing."""
    metric_names = list(metric_names)
    metric = F.col("metric_name")
    latest = [
        F.max(F.when(metric == n, F.expr(_METRIC_STRUCT)))["metric_value"].alias(n)
        for n in metric_names
    ]
    filtered_df = readings.filter(is_finite("metric_value")).filter(
        metric.isin(metric_names)
    )
    return filtered_df.groupBy("run_id").agg(*latest)


def build_run_log(runs: DataFrame, readings: DataFrame) -> DataFrame:
    """Build one flat record per run with its tags, dataset sizes and latest metrics."""

    def parse_size_param(name: str) -> Column:
        param_value = F.expr(f"get(filter(params, p -> p.name = '{name}'), 0).setting")
        return parse_unsigned_int(param_value, _MAX_SIZE_DIGITS).alias(name)

    metadata_df = runs.select(
        "run_id",
        "experiment_name",
        "model_type",
        "status",
        "start_time",
        *map(parse_size_param, DATA_SIZES),
    )
    return metadata_df.join(pivot_latest_metrics(readings, METRICS), "run_id", "left")


def summarize_timings(runs: DataFrame, readings: DataFrame) -> DataFrame:
    """Aggregate training and prediction times of finished runs by experiment and model family."""
    model_type = F.col("model_type")
    family = F.when(FOREST.matches(model_type), FOREST.name).when(
        BOOSTED.matches(model_type), BOOSTED.name
    )
    return (
        filter_finished_runs(runs)
        .join(pivot_latest_metrics(readings, TIMINGS), "run_id", "left")
        .groupBy("experiment_name", family.otherwise("other").alias("family"))
        .agg(
            F.count("*").alias("run_count"),
            F.count("train_time_seconds").alias("timed_runs"),
            F.avg("train_time_seconds").alias("mean_train_seconds"),
            F.max("train_time_seconds").alias("max_train_seconds"),
            F.avg("prediction_time_seconds").alias("mean_prediction_seconds"),
            F.sum("total_time_seconds").alias("total_seconds"),
        )
    )
