"""Row-level expressions over fraud probabilities."""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskflow.settings import SuspicionWeights

DECISION_THRESHOLD = 0.5
PROBABILITY_FLOOR = sys.float_info.epsilon


def round9(value: Column) -> Column:
    """Round to nine decimal places so that floating-point noise does not affect rankings."""
    return F.rint(value * 1e9) / 1e9 + 0.0


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 if the result is undefined."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def prediction(probability: Column) -> Column:
    """Return 1 if the probability exceeds 0.5, otherwise 0; nulls are preserved."""
    return (probability > DECISION_THRESHOLD).cast("int")


def clip_probability(probability: Column) -> Column:
    """Clip a probability to the open interval (0, 1) so that its logarithm is finite."""
    return F.least(
        F.greatest(probability, F.lit(PROBABILITY_FLOOR)), F.lit(1 - PROBABILITY_FLOOR)
    )


def label_noise_signals(
    label: Column, prob_a: Column, prob_b: Column
) -> dict[str, Column]:
    """Compute three label noise signals, each in [0, 1], from two models' probabilities.

    They measure error against the label, model disagreement and closeness to the decision boundary.
    """
    mean_prob = (prob_a + prob_b) / 2
    return {
        "label_error": F.abs(label - mean_prob),
        "disagreement": F.abs(prob_a - prob_b),
        "near_boundary": 1 - F.abs(2 * mean_prob - 1),
    }


def suspicion(
    signals: dict[str, Column], weights: SuspicionWeights = SuspicionWeights()
) -> Column:
    """Compute the suspicion score as the weighted sum of ``label_noise_signals``."""
    return round9(
        weights.label_error * signals["label_error"]
        + weights.disagreement * signals["disagreement"]
        + weights.near_boundary * signals["near_boundary"]
    )


def is_label_flipped(recorded: Column, trusted: Column) -> Column:
    """Check whether one label is 0 and the other is 1; never null."""
    is_flipped = ((recorded == 0) & (trusted == 1)) | ((recorded == 1) & (trusted == 0))
    return F.coalesce(is_flipped, F.lit(False))
