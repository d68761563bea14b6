"""Detect drift between production data and a model's training data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskflow.functions.scores import round9
from riskflow.models.stored import known_categories
from riskflow.operators.encoding import profile_features, with_scale
from riskflow.operators.joins import grid_join
from riskflow.operators.registry import get_ready_versions
from riskflow.schema import APPLICATIONS, RowSchema
from riskflow.sources.scratch import materialize


def compute_numeric_drift(
    baseline_df: DataFrame,
    production_df: DataFrame,
    period: str = "month",
    schema: RowSchema = APPLICATIONS,
) -> DataFrame:
    """Compute each numeric feature's production mean and std per period, scaled by the baseline.

    Without drift, these are about 0 and 1. Neither input may have missing feature values. Scaling
    is linear, so it is applied to the aggregated moments rather than to every row.
    """
    numeric_schema = schema.only(
        name for name in schema.numeric_features if name != period
    )
    scaler = with_scale(profile_features(baseline_df, numeric_schema)).selectExpr(
        "feature", "mean AS base_mean", "scale AS base_scale"
    )
    # The scaler has one row per feature, so it is small enough to broadcast.
    return (
        with_scale(profile_features(production_df, numeric_schema, [period]))
        .join(F.broadcast(scaler), "feature")
        .select(
            period,
            "feature",
            F.col("row_count").alias("item_count"),
            round9(F.expr("(mean - base_mean) / base_scale")).alias("scaled_mean"),
            round9(F.expr("std / base_scale")).alias("scaled_std"),
        )
    )


def find_unseen_categories(
    production_df: DataFrame,
    versions: DataFrame,
    stored_models: DataFrame,
    schema: RowSchema = APPLICATIONS,
) -> DataFrame:
    """Return the production categories missing from each ready, stored version's encoders."""
    category_structs = [
        F.struct(F.lit(name).alias("feature"), F.col(name).alias("category"))
        for name in schema.text_features
    ]
    category_counts = materialize(
        production_df.select("submitted_at", F.inline(F.array(*category_structs)))
        .groupBy("feature", "category")
        .agg(
            F.count("*").alias("item_count"),
            F.min("submitted_at").alias("first_seen_at"),
        )
    )
    total_items = category_counts.agg(
        F.sum("item_count") / len(category_structs)
    ).scalar()
    ready_versions = get_ready_versions(versions, stored_models)
    known_df = materialize(
        known_categories(stored_models.join(ready_versions, "model_uri", "left_semi"))
    )
    model_features = known_df.select("model_uri", "feature").distinct()
    candidates = grid_join(
        category_counts.filter("category IS NOT NULL"), model_features, ["feature"]
    )
    unseen_df = candidates.join(
        known_df, ["model_uri", "feature", "category"], "left_anti"
    )
    return grid_join(unseen_df, ready_versions, ["model_uri"]).select(
        "model_name",
        "version",
        "feature",
        "category",
        "item_count",
        (F.col("item_count") / total_items).alias("item_share"),
        "first_seen_at",
    )
