"""Workflow configuration and project defaults."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass, field

from riskflow.functions.literals import to_decimal

SEED = 42
EXPERIMENT = "fraud-detection"
MODEL_SUFFIX = "-model"
MODEL_NAME = EXPERIMENT + MODEL_SUFFIX
SERVED_VERSION = 1
REPLAY_RATIO = 0.3
TEST_SHARE = 0.3
RETRAINING_ITEM_CAP = 10_000
COMPARISON_POOL_SIZE = 10

# Weight of each metric in the model comparison score.
METRIC_WEIGHTS = {"recall": 0.4, "roc_auc": 0.4, "precision": 0.2}


def validate_fraction(name: str, value: float) -> None:
    """Reject a ratio that does not lie between 0 and 1."""
    if not 0 <= value <= 1:
        raise ValueError(f"{name} must lie between 0 and 1, not {value}")


@dataclass(frozen=True)
class SuspicionWeights:
    """Weights of the three terms of the suspicion score."""

    label_error: float = 0.65
    disagreement: float = 0.25
    near_boundary: float = 0.10


@dataclass(frozen=True)
class ReviewPolicy:
    """Policy for sizing the review queue of rows with the highest suspicion scores.

    Sizes ``first_size, first_size + size_step, ...`` are tried until recall on the known label
    flips exceeds ``target_recall``. If no size qualifies, ``fallback_share`` of all rows is used.
    """

    target_recall: float = 0.8
    first_size: int = 1000
    size_step: int = 500
    fallback_share: float = 0.2

    def __post_init__(self) -> None:
        validate_fraction("target_recall", self.target_recall)
        validate_fraction("fallback_share", self.fallback_share)
        if self.first_size < 1 or self.size_step < 1:
            raise ValueError("first_size and size_step must be positive")

    def size_covering(self, row_count: int) -> int:
        """Return the smallest candidate size that is at least ``row_count``."""
        steps = max(0, math.ceil((row_count - self.first_size) / self.size_step))
        return self.first_size + steps * self.size_step

    def fallback_size(self, row_count: int) -> int:
        return math.floor(row_count * to_decimal(self.fallback_share))


@dataclass(frozen=True)
class ForestSettings:
    """Hyperparameters for a balanced random forest of fully grown trees.

    Spark ML limits tree depth to 30. Each tree has its own class-balanced sample, unless
    ``samples`` sets a smaller number for the trees to share. A sample has at most
    ``max_labelled_rows`` rows, which is the only other limit on tree size.
    """

    trees: int = 100
    samples: int | None = None
    max_depth: int = 30
    max_labelled_rows: int = 50_000

    def __post_init__(self) -> None:
        if not 1 <= self.sample_count <= self.trees or self.max_labelled_rows < 2:
            raise ValueError(
                "samples must lie between 1 and the number of trees, and hold two rows"
            )

    @property
    def sample_count(self) -> int:
        return self.trees if self.samples is None else self.samples


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters for gradient-boosted trees with log loss.

    Each level of each tree takes one pass over the data. Inputs larger than ``max_labelled_rows``
    are downsampled to about that size. Sampling favours keeping the minority class, and the
    classes remain equally weighted.
    """

    rounds: int = 100
    max_depth: int = 6
    learning_rate: float = 0.3
    max_labelled_rows: int = 5_000_000


@dataclass(frozen=True)
class Settings:
    """Configuration for a training or retraining workflow."""

    experiment: str = EXPERIMENT
    seed: int = SEED
    raw_format: str = "parquet"
    output_format: str = "parquet"
    max_items: int | None = None
    replay_ratio: float = 1.0
    quarantine: bool = False
    test_share: float = TEST_SHARE
    suspicion: SuspicionWeights = SuspicionWeights()
    review: ReviewPolicy = ReviewPolicy()
    forest: ForestSettings = ForestSettings()
    boosting: BoostingSettings = BoostingSettings()
    metric_weights: Mapping[str, float] = field(default_factory=METRIC_WEIGHTS.copy)

    def __post_init__(self) -> None:
        validate_fraction("replay_ratio", self.replay_ratio)
        validate_fraction("test_share", self.test_share)
