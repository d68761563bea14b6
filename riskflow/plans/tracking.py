"""Run log, dataset log, model store and model registry, backed by tables on shared storage."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskflow.errors import RegistrationError
from riskflow.functions.literals import create_small_df
from riskflow.models.families import FAMILIES
from riskflow.operators import comparison, registry
from riskflow.operators import runs as run_log
from riskflow.session import run_concurrently
from riskflow.settings import METRIC_WEIGHTS
from riskflow.sources.formats import load_required
from riskflow.sources.merged import MergeOnReadTable, upsert_by_key
from riskflow.sources.tables import SCHEMAS, Tables
from riskflow.sources.versions import Version, VersionedFolder

log = logging.getLogger(__name__)

TABLES = {
    "tracking_runs": SCHEMAS["tracking_runs"]
    + ", tags map<string, string>, artifact_uri string",
    "run_metrics": SCHEMAS["run_metrics"],
    "model_versions": SCHEMAS["model_versions"] + ", tags map<string, string>",
    "stored_models": SCHEMAS["stored_models"],
    "datasets": (
        "workflow_name string, dataset_name string, context string, location string, "
        "row_count bigint, column_names array<string>, column_types array<string>, "
        "example_count int, digest string"
    ),
}


@dataclass(frozen=True)
class RunRecord:
    """Metadata, parameters and metrics logged for a training run."""

    run_id: str
    experiment: str
    run_name: str
    status: str
    started: datetime
    ended: datetime
    tags: Mapping[str, str]
    params: Mapping[str, object] = field(default_factory=dict)
    metrics: Mapping[str, float | None] = field(default_factory=dict)
    artifact_uri: str | None = None


@dataclass(frozen=True)
class Registration:
    """Model comparison and registration results for each experiment."""

    entry: Version

    @property
    def winners(self) -> DataFrame:
        return self.entry.read("decisions").filter("winner_run_id IS NOT NULL")

    @property
    def failed(self) -> DataFrame:
        """Experiments with no recent run for at least one model family."""
        failed_df = self.entry.read("decisions").filter("winner_run_id IS NULL")
        return failed_df.select("experiment_name", "forest_run_id", "boosted_run_id")

    def require_success(self) -> None:
        if not self.entry.row_count("decisions"):
            raise RegistrationError("there are no active runs to compare")
        if self.entry.facts["failed"]:
            raise RegistrationError(
                f"{self.entry.facts['failed']} experiments lack a recent run of some family; "
                f"see {self.entry.path('decisions')}"
            )


class TrackingStore:
    """Append-only tracking tables. Each entry appends to one or more tables atomically."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self._entries = VersionedFolder(spark, path)

    def read(self, table: str) -> DataFrame:
        df = self._entries.read_all(table, TABLES[table])
        if table == "stored_models" and (
            detector_entry := self._entries.latest(detectors=True)
        ):
            is_detector = F.col("model_uri").isin(
                [family.detector_uri for family in FAMILIES.values()]
            )
            return df.filter(~is_detector).unionByName(detector_entry.read("detectors"))
        return df

    def is_empty(self) -> bool:
        return self._entries.latest() is None

    def replace_detectors(self, detectors_df: DataFrame) -> None:
        """Replace only the label check's detectors, using the two given ``stored_models`` rows."""
        with self._entries.draft(detectors=True) as entry:
            entry.write(detectors_df, "detectors")

    def append(self, token: str, **tables: DataFrame) -> None:
        """Append rows to the given tables, using ``token`` as an idempotency key."""
        if self._entries.latest(token=token) is None:
            with self._entries.draft(token=token) as entry:
                writes = [partial(entry.write, df, name) for name, df in tables.items()]
                run_concurrently(self.spark, writes)

    def copy_from(self, source: Tables, *tables: str) -> None:
        """Import each table at most once, without modifying the source."""
        for table in tables:
            self.append(f"copy of {source.path(table)}", **{table: source.read(table)})

    def log_run(self, record: RunRecord, model_df: DataFrame | None = None) -> None:
        """Log a run, its metrics and its optional ``stored_models`` row, unless already logged."""
        run_row = {
            "run_id": record.run_id,
            "experiment_name": record.experiment,
            "run_name": record.run_name,
            "model_type": record.tags.get("model_type"),
            "status": record.status,
            "lifecycle_stage": "active",
            "start_time": record.started.isoformat(),
            "end_time": record.ended.isoformat(),
            "params": [
                {"name": k, "setting": str(v)} for k, v in record.params.items()
            ],
            "tags": dict(record.tags),
            "artifact_uri": record.artifact_uri,
        }
        common_fields = {
            "run_id": record.run_id,
            "step": 0,
            "logged_at": run_row["end_time"],
        }
        metric_rows = [
            common_fields | {"metric_name": name, "metric_value": value}
            for name, value in record.metrics.items()
        ]
        self.append(
            f"run {record.run_id}",
            tracking_runs=create_small_df(
                self.spark, [run_row], TABLES["tracking_runs"]
            ),
            run_metrics=create_small_df(self.spark, metric_rows, TABLES["run_metrics"]),
            **({} if model_df is None else {"stored_models": model_df}),
        )

    def register_winners(
        self,
        runs_df: DataFrame,
        metrics_df: DataFrame,
        weights: Mapping[str, float] = METRIC_WEIGHTS,
    ) -> Registration:
        """Compare each experiment's latest two models and register the winner as a new version."""
        versions_df = self.read("model_versions")
        comparison_df = comparison.compare_latest_runs(runs_df, metrics_df, weights)
        decisions_df = registry.build_registrations(
            comparison_df, versions_df, weights
        ).selectExpr(
            "* EXCEPT (forest, boosted, winner)",
            *(
                f"{role}.run_id AS {role}_run_id"
                for role in ("forest", "boosted", "winner")
            ),
        )
        with self._entries.draft() as entry:
            aggs = {"failed": F.count_if(F.isnull("winner_run_id"))}
            entry.facts["failed"] = entry.write(
                decisions_df, "decisions", measure=aggs
            )["failed"]
            new_versions_df = (
                entry.read("decisions").filter("is_new").select(*versions_df.columns)
            )
            entry.write(new_versions_df, "model_versions")
        if entry.facts["failed"]:
            log.warning(
                "%d experiments lack a recent run of some family", entry.facts["failed"]
            )
        return Registration(entry)


def load_model_table(spark: SparkSession, path: str) -> DataFrame:
    """The ``stored_models`` of the tracking store at ``path``, or else the Parquet table there."""
    tracking = TrackingStore(spark, path)
    return (
        load_required(spark, path)
        if tracking.is_empty()
        else tracking.read("stored_models")
    )


def update_run_log(runs_df: DataFrame, metrics_df: DataFrame, path: str) -> DataFrame:
    """Upsert one flattened record per run into the table at ``path`` and return the table."""
    table = MergeOnReadTable(runs_df.sparkSession, path, upsert_by_key(["run_id"]))
    table.apply(run_log.build_run_log(runs_df, metrics_df))
    return table.read()
