"""Shared inputs for the predefined queries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskflow.functions.literals import create_small_df
from riskflow.models import stored
from riskflow.models.ensemble import Ensemble
from riskflow.operators import cleaning, suspects
from riskflow.operators.layout import repartition_small_input
from riskflow.plans import stages
from riskflow.plans.run_folder import RunFolder
from riskflow.plans.tracking import TrackingStore
from riskflow.schema import APPLICATIONS
from riskflow.settings import MODEL_NAME, SERVED_VERSION
from riskflow.sources import production, score_log
from riskflow.sources.scratch import new_scratch_path
from riskflow.sources.tables import Tables

MODEL_COLUMNS = (APPLICATIONS.label, *APPLICATIONS.features)


class Project(Tables):
    """Access to the standard tables, common derived views and scratch paths for job outputs."""

    def base(self) -> DataFrame:
        return self.read("base_applications")

    def complete_base(self) -> DataFrame:
        return cleaning.clean(self.base())

    def production(
        self,
        columns: Sequence[str] = tuple(APPLICATIONS.columns),
        keep: Sequence[str] = (),
    ) -> DataFrame:
        """Return the production items conformed to the given application columns."""
        return production.conform_items(
            self.read("prod_items"), APPLICATIONS.only(columns), keep
        )

    def arriving_items(self) -> DataFrame:
        """Read the production store as a streaming DataFrame."""
        batch_df = self.read("prod_items")
        return repartition_small_input(
            self.stream("prod_items"), *APPLICATIONS.key, sized_like=batch_df
        )

    def complete_production(self) -> DataFrame:
        return cleaning.filter_complete_rows(self.production(MODEL_COLUMNS))

    def scored_records(self, *columns: str) -> DataFrame:
        """Return valid score log records with ``suspicion`` and, if requested, ``true_flip``."""
        df = suspects.with_suspicion(score_log.usable(self.read("score_log")))
        if "true_flip" in columns:
            df = suspects.with_trusted_label(df, self.read("trusted_labels"))
        return score_log.records(df, *columns, "suspicion")

    def detectors(self) -> dict[str, Ensemble]:
        return stored.load_detectors(self.read("stored_models"))

    def served_model(self) -> stored.Model | None:
        """Load the model for the served version, regardless of that version's status."""
        versions_df = self.read("model_versions")
        models_df = self.read("stored_models")
        return stored.load_version(versions_df, models_df, MODEL_NAME, SERVED_VERSION)

    def no_rows(self, schema: str) -> DataFrame:
        return create_small_df(self.spark, [], schema)

    def output(self) -> str:
        return new_scratch_path(self.spark, "output")

    def new_run(self) -> RunFolder:
        return RunFolder(self.spark, self.output(), "adhoc")

    def run_on_base(self) -> RunFolder:
        """Create a run that uses the application table as its base data."""
        run = self.new_run()
        stages.attach_base_table(run, self.path("base_applications"))
        return run

    def new_tracking(self, *tables: str) -> TrackingStore:
        """A new tracking store that starts with a copy of the named tables."""
        tracking = TrackingStore(self.spark, self.output())
        tracking.copy_from(self, *tables)
        return tracking
