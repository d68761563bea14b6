"""The two model families that every workflow trains and compares."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ModelFamily:
    """Identifiers for a model family in stored models, the run log and model URIs."""

    name: str
    model_type: str
    keyword: str
    run_name: str
    artifact: str

    @property
    def detector_uri(self) -> str:
        return f"detector/{self.name}"

    def model_uri(self, run_id: str) -> str:
        return f"runs:/{run_id}/{self.artifact}"

    def matches(self, model_type: Column) -> Column:
        """Return whether a run's free-text tag contains this family's keyword; never null."""
        return F.coalesce(model_type.contains(self.keyword), F.lit(False))


# These tags and artifact names must match those in existing run logs and registries.
FOREST = ModelFamily(
    "forest", "Balanced Random Forest", "Random Forest", "brf_training", "brf_model"
)
BOOSTED = ModelFamily("boosted", "XGBoost", "XGBoost", "xgb_training", "xgb_model")

FAMILIES = {family.name: family for family in (FOREST, BOOSTED)}
