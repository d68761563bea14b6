"""Training and retraining workflows, from raw data to a registered model.

Stages run in order, and a failure stops the workflow. Rerunning with the same run name resumes
after the last completed stage without merging data or registering a model twice.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskflow.functions.literals import create_small_df
from riskflow.models.families import FAMILIES
from riskflow.plans import stages, training
from riskflow.plans.run_folder import RunFolder
from riskflow.plans.tracking import Registration, TrackingStore
from riskflow.schema import APPLICATIONS, RowSchema
from riskflow.session import run_concurrently
from riskflow.settings import Settings

TRAINING_STAGES = ("land", "check", "preprocess", "train", "register")
RETRAINING_STAGES = (
    "land",
    "fetch",
    "merge",
    "check",
    "preprocess",
    "train",
    "register",
)
_INPUT_STAGES = ("land", "fetch")

_SUMMARY_SCHEMA = """family string, input_rows bigint, suspected_rows bigint, n_train bigint,
    n_test bigint, recall double, precision double, roc_auc double, score double,
    is_winner boolean, new_version bigint"""


@dataclass(frozen=True)
class Sources:
    """Input locations for a workflow. Setting ``production`` selects the retraining workflow."""

    base: str
    detectors: str
    production: str | None = None
    trusted_labels: str | None = None
    base_format: str = "parquet"


class Workflow:
    """A named training or retraining run."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        name: str,
        sources: Sources,
        tracking: TrackingStore,
        settings: Settings = Settings(),
        schema: RowSchema = APPLICATIONS,
    ) -> None:
        self.folder = RunFolder(spark, root, name, schema, resume=True)
        self.sources = sources
        self.tracking = tracking
        self.settings = settings
        self.registration: Registration | None = None

    def run(self, until: str = "register") -> Workflow:
        """Run every unfinished stage up to and including ``until``."""
        run = self.folder
        sources = self.sources
        settings = self.settings
        stage_names = RETRAINING_STAGES if sources.production else TRAINING_STAGES
        if until not in stage_names:
            raise ValueError(
                f"this workflow has the stages {', '.join(stage_names)}, but no {until!r}"
            )
        raw_format = settings.raw_format
        write_options = {"file_format": settings.output_format}
        trusted_labels_path = sources.trusted_labels
        stage_funcs = {
            "land": lambda: stages.land(
                run, sources.base, sources.base_format, raw_format
            ),
            "fetch": lambda: stages.fetch(
                run, sources.production, settings.max_items, raw_format
            ),
            "merge": lambda: stages.merge(
                run, settings.replay_ratio, settings.seed, **write_options
            ),
            "check": lambda: stages.check(
                run, sources.detectors, trusted_labels_path, settings, **write_options
            ),
            "preprocess": lambda: stages.preprocess(
                run, settings.quarantine, **write_options
            ),
            "train": lambda: training.train_both_families(run, settings, self.tracking),
            "register": self._register,
        }
        selected_stages = stage_names[: stage_names.index(until) + 1]
        run_concurrently(
            run.spark,
            (stage_funcs[name] for name in selected_stages if name in _INPUT_STAGES),
        )
        for name in selected_stages:
            if name not in _INPUT_STAGES:
                stage_funcs[name]()
        return self

    def summary(self) -> DataFrame:
        """Return a completed run's row counts, test metrics and comparison result per family."""
        if self.registration is None:
            raise ValueError("the workflow has not been run to its end")
        decision = self.registration.winners.first()
        rows = []
        for family in FAMILIES:
            training_output = self.folder.model(family).require()
            report = training_output.document(training.TRAINING_REPORT)
            family_summary = {
                "family": family,
                "input_rows": self.folder.base.require().row_count(),
                "suspected_rows": self.folder.validated.require().row_count(),
                "score": decision[f"{family}_score"],
                "is_winner": decision.winner_run_id == training_output.facts["run_id"],
                "new_version": decision.version,
            }
            rows.append(
                report["metadata"] | report["evaluation"]["metrics"] | family_summary
            )
        return create_small_df(self.folder.spark, rows, _SUMMARY_SCHEMA)

    def _register(self) -> None:
        run_ids = [
            self.folder.model(family).require().facts["run_id"] for family in FAMILIES
        ]
        runs_df, metrics_df = (
            self.tracking.read(table).filter(F.col("run_id").isin(run_ids))
            for table in ("tracking_runs", "run_metrics")
        )
        registration = self.tracking.register_winners(
            runs_df, metrics_df, self.settings.metric_weights
        )
        registration.require_success()
        self.registration = registration
