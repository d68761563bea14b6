"""Batch and streaming readers for the standard tables of a fraud project."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from riskflow.errors import MissingInputError
from riskflow.sources.files import SharedPath
from riskflow.sources.formats import load_required

SCHEMAS = {
    "prod_items": "application_id bigint, submitted_at timestamp, attributes string",
    "trusted_labels": "application_id bigint, fraud_bool int, verified_at timestamp",
    "score_log": (
        "score_id bigint, workflow_name string, application_id bigint, fraud_bool int, "
        "p_forest double, p_boosted double, scored_at timestamp, logged_at timestamp"
    ),
    "artifact_lines": "workflow_name string, object_key string, line_no bigint, line_text string",
    "tracking_runs": (
        "run_id string, experiment_name string, run_name string, model_type string, "
        "status string, lifecycle_stage string, start_time timestamp, end_time timestamp, "
        "params array<struct<name: string, setting: string>>"
    ),
    "run_metrics": (
        "run_id string, metric_name string, metric_value double, step bigint, logged_at timestamp"
    ),
    "model_versions": (
        "model_name string, version bigint, run_id string, model_uri string, status string, "
        "current_stage string, model_type string, description string, created_at timestamp"
    ),
    "stored_models": (
        "model_uri string, family string, "
        "nodes array<struct<tree_no: int, node_no: int, feature: string, threshold: double, "
        "low_no: int, high_no: int, leaf: double>>, "
        "encoders array<struct<feature: string, classes: array<string>>>, "
        "scaler array<struct<feature: string, mean: double, scale: double>>, "
        # Path to a separate table, used when the dictionary is too large to store inline.
        "dictionary_path string"
    ),
    "serving_requests": (
        "request_id bigint, received_at timestamp, model_name string, model_version string, "
        "body string"
    ),
}

# Input bytes per cluster core in a micro-batch. Limits batch size when processing a backlog.
BATCH_BYTES_PER_CORE = 512 * 2**20


@dataclass(frozen=True)
class Tables:
    """A folder in which each table is a Parquet file or folder named ``<table>.parquet``."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        return f"{self.folder.rstrip('/')}/{table}.parquet"

    def has(self, table: str) -> bool:
        return SharedPath(self.spark, self.path(table)).exists()

    def read(self, table: str) -> DataFrame:
        """Read a table with its declared schema.

        The application table has no declared schema, so jobs can detect which columns are present.
        """
        if table in SCHEMAS:
            return self.spark.read.schema(SCHEMAS[table]).parquet(self.path(table))
        return load_required(self.spark, self.path(table))

    def stream(self, table: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a file stream with its declared schema."""
        location = SharedPath(self.spark, self.path(table))
        if not location.exists():
            raise MissingInputError(f"no table at {self.path(table)}")
        reader = self.spark.readStream.schema(SCHEMAS[table])
        if files_per_batch is None:
            num_cores = self.spark.sparkContext.defaultParallelism
            reader = reader.option(
                "maxBytesPerTrigger", num_cores * BATCH_BYTES_PER_CORE
            )
        else:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # A file stream requires a folder or glob, so match a single file with a glob.
        return reader.parquet(
            self.path(table if location.is_folder() else "{" + table + "}")
        )
