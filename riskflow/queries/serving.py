"""Queries for scoring with registered model versions and validating them before deployment."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskflow.errors import VersionNotServableError
from riskflow.models.families import BOOSTED
from riskflow.models.shelf import ModelCache
from riskflow.operators import registry, scoring, serving
from riskflow.plans import deployment
from riskflow.queries.inputs import Project
from riskflow.schema import APPLICATIONS
from riskflow.settings import MODEL_NAME, SERVED_VERSION

log = logging.getLogger(__name__)

_DISAGREEMENT = """version bigint, compared_rows bigint, both_fraud bigint, champion_only bigint,
    challenger_only bigint, neither bigint, mean_gap double, max_gap double"""
_LOSSES = "round_no int, row_count bigint, log_loss double, predicted_frauds bigint"


def batch_score_production(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all production data with the served version; return no rows if it is not servable."""
    project = Project(spark, data_dir)
    try:
        scores_df = deployment.score_production(
            project.read("prod_items"),
            project,
            MODEL_NAME,
            SERVED_VERSION,
            project.output(),
        ).read()
    except VersionNotServableError as exc:
        log.warning("nothing is scored: %s", exc)
        scores_df = project.no_rows(deployment.SCORES_SCHEMA)
    return scores_df.select("application_id", "outcome", "probability", "prediction")


def backtest_stored_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every deployable model version on labelled production data."""
    project = Project(spark, data_dir)
    model_cache = ModelCache(project.read("stored_models"))
    return scoring.backtest(
        project.complete_production(), project.read("model_versions"), model_cache
    )


def version_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each deployable challenger's predictions with those of the served version."""
    project = Project(spark, data_dir)
    versions_df = project.read("model_versions").filter(
        F.col("model_name") == MODEL_NAME
    )
    model_cache = ModelCache(project.read("stored_models"))
    champion = registry.find_version(versions_df, MODEL_NAME, SERVED_VERSION)
    is_ready = champion is not None and champion.status == registry.READY
    if not is_ready or not model_cache.load([champion.model_uri]):
        return project.no_rows(_DISAGREEMENT)
    challengers_df = versions_df.filter(F.col("version") != SERVED_VERSION)
    production_df = project.production(APPLICATIONS.features)
    return scoring.disagreement(
        production_df, challengers_df, model_cache, champion.model_uri
    ).drop("model_name")


def boosting_round_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the served model's log loss on production data after each boosting round."""
    project = Project(spark, data_dir)
    model = project.served_model()
    if model is None or model.ensemble.family != BOOSTED.name:
        return project.no_rows(_LOSSES)
    return scoring.compute_round_losses(project.complete_production(), model)


def serve_invocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all scoring requests and return the responses."""
    project = Project(spark, data_dir)
    output = deployment.serve(
        project.read("serving_requests"), project, project.output()
    )
    return output.read("responses").drop("received_at")


def version_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each requested model version exists and is ready."""
    project = Project(spark, data_dir)
    requests_df = project.read("serving_requests")
    versions_df = project.read("model_versions")
    return serving.summarize_requested_versions(requests_df, versions_df)


def check_request_signature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate scoring request records against the model signature, reporting per feature."""
    return serving.build_signature_report(
        Project(spark, data_dir).read("serving_requests")
    )
