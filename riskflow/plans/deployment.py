"""Batch scoring and request serving with registered model versions."""

from __future__ import annotations

from typing import Protocol
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskflow.errors import VersionNotServableError
from riskflow.models import stored
from riskflow.models.shelf import ModelCache
from riskflow.operators import scoring, serving
from riskflow.plans.tracking import TrackingStore
from riskflow.schema import APPLICATIONS, RowSchema
from riskflow.sources import production
from riskflow.sources.tables import Tables
from riskflow.sources.versions import Version, VersionedFolder

SCORES_SCHEMA = """application_id bigint, submitted_at timestamp, outcome string,
    probability double, prediction int, model_name string, version bigint"""


class Registry(Protocol):
    """Anything that holds ``model_versions`` and ``stored_models``: tables or a tracking store."""

    def read(self, table: str) -> DataFrame: ...


def open_registry(spark: SparkSession, path: str) -> Registry:
    """The standard tables at ``path`` if they include a registry, else the tracking store there."""
    tables = Tables(spark, path)
    return tables if tables.has("model_versions") else TrackingStore(spark, path)


def score_items(
    items: DataFrame,
    registry: Registry,
    model_name: str,
    version: int,
    schema: RowSchema = APPLICATIONS,
) -> DataFrame:
    """Score a batch or stream of production items with a servable model version."""
    versions = registry.read("model_versions")
    models = registry.read("stored_models")
    model = stored.load_ready_version(versions, models, model_name, version)
    schema = schema.only([*model.encoders.scales, *model.encoders.class_counts])
    if not schema.features:
        raise VersionNotServableError(
            f"version {version} of {model_name} has no encoders for raw items"
        )
    conformed_df = production.conform_items(items, schema, ["submitted_at"])
    return scoring.with_score(conformed_df, model, schema).select(
        *schema.key,
        "submitted_at",
        "outcome",
        "probability",
        "prediction",
        F.lit(model_name).alias("model_name"),
        F.lit(version).cast("bigint").alias("version"),
    )


def score_production(
    items: DataFrame,
    registry: Registry,
    model_name: str,
    version: int,
    output_path: str,
) -> Version:
    """Score all items and publish the results, replacing this model version's previous scores."""
    scores = score_items(items, registry, model_name, version)
    scores_path = f"{output_path}/model={quote(model_name, safe='')}/version={version}"
    with VersionedFolder(items.sparkSession, scores_path).draft() as output:
        output.write(scores)
    return output


def build_responses(requests: DataFrame, registry: Registry) -> DataFrame:
    """Return a response for each request."""
    model_cache = ModelCache(registry.read("stored_models"))
    return serving.responses(requests, registry.read("model_versions"), model_cache)


def get_rejected_requests(responses: DataFrame) -> DataFrame:
    """Return the requests that were not scored, with their rejection reasons."""
    rejected_df = responses.filter("outcome <> 'ok'")
    return rejected_df.selectExpr("request_id", "received_at", "outcome AS reason")


def serve(requests: DataFrame, registry: Registry, output_path: str) -> Version:
    """Process all requests and publish the ``responses`` and ``refused`` tables."""
    with VersionedFolder(requests.sparkSession, output_path).draft() as output:
        output.write(build_responses(requests, registry), "responses")
        output.write(get_rejected_requests(output.read("responses")), "refused")
    return output
