"""Read the score log, which holds both model families' predictions from past runs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from riskflow.operators.layout import repartition_by_size

PREDICTION_COLUMNS = ("fraud_bool", "p_forest", "p_boosted")
IS_VALID_PREDICTION = (
    "fraud_bool IN (0, 1) AND p_forest BETWEEN 0 AND 1 AND p_boosted BETWEEN 0 AND 1"
)


def usable(log_df: DataFrame) -> DataFrame:
    """Filter to rows with a binary label and two valid probabilities."""
    return log_df.filter(IS_VALID_PREDICTION)


def records(log_df: DataFrame, *columns: str) -> DataFrame:
    """Select ``score_id`` and the given columns, and deduplicate.

    Rows sharing a ``score_id`` are exact duplicates, so only the selected columns need to be shuffled.
    """
    return log_df.select("score_id", *columns).distinct()


def unpivot_by_family(df: DataFrame, *columns: str) -> DataFrame:
    """Unpivot to one row per model ``family``, with the given columns, ``label`` and ``probability``."""
    return df.selectExpr(
        *columns,
        "fraud_bool AS label",
        "stack(2, 'forest', p_forest, 'boosted', p_boosted) AS (family, probability)",
    )


def predictions(log_df: DataFrame, *columns: str) -> DataFrame:
    """Unpivot valid, deduplicated records by family, keeping partition size bounded as the log grows."""
    return unpivot_by_family(
        records(
            repartition_by_size(usable(log_df), "score_id"),
            *columns,
            *PREDICTION_COLUMNS,
        ),
        *columns,
    )
