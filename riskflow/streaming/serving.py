"""Streaming job that serves scoring requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskflow.functions.parsing import utc_date
from riskflow.models.shelf import ModelCache
from riskflow.operators import serving
from riskflow.plans.deployment import Registry, get_rejected_requests
from riskflow.session import run_concurrently
from riskflow.sources.versions import Version
from riskflow.streaming.jobs import StatefulJob


class Endpoint(StatefulJob):
    """Responds to each request once and maintains daily counts of outcomes and fraud predictions.

    The registry is reloaded for every batch, so a model version is served as soon as it is ready.
    Models are cached across batches, and duplicate requests are dropped before parsing.
    """

    def __init__(self, spark: SparkSession, path: str, registry: Registry) -> None:
        super().__init__(spark, path)
        self.registry = registry
        self._shelf = ModelCache(registry.read("stored_models"))

    def fresh(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.dropDuplicates(["request_id"])

    def write_entry(self, batch_df: DataFrame, entry: Version) -> None:
        self._shelf.table = self.registry.read("stored_models")
        versions_df = self.registry.read("model_versions")
        entry.write(serving.responses(batch_df, versions_df, self._shelf), "responses")
        responses_df = entry.read("responses")
        counts_df = responses_df.groupBy(
            utc_date("received_at").alias("day"), "outcome"
        ).agg(
            F.expr("count_if(record_no <= 1) AS request_count"),
            F.expr("count(probability) AS scored_records"),
            F.expr("count_if(prediction = 1) AS predicted_frauds"),
        )
        run_concurrently(
            self.spark,
            [
                lambda: entry.write(get_rejected_requests(responses_df), "refused"),
                lambda: self.add_up(entry, counts_df, "daily", ["day", "outcome"]),
            ],
        )

    def daily_counts(self) -> DataFrame:
        return self.log.require().read("daily")
