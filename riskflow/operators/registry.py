"""Model registry operations: version assignment, readiness checks and run lineage."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from riskflow.errors import VersionNotServableError
from riskflow.functions.parsing import parse_unsigned_int
from riskflow.models.families import BOOSTED, FOREST
from riskflow.operators.joins import lookup, lookup_few, lookup_summary
from riskflow.operators.ranking import with_following
from riskflow.operators.runs import pivot_latest_metrics
from riskflow.settings import METRIC_WEIGHTS, MODEL_SUFFIX

READY = "READY"
SELECTION_METRIC = "aggregate_score"


def get_next_versions(versions_df: DataFrame) -> DataFrame:
    """Return each model's ``next_version``: its highest version plus one, regardless of status."""
    return versions_df.groupBy("model_name").agg(
        (F.max("version") + 1).alias("next_version")
    )


def build_registrations(
    selections_df: DataFrame,
    versions_df: DataFrame,
    weights: Mapping[str, float] = METRIC_WEIGHTS,
) -> DataFrame:
    """Add registry columns and an ``is_new`` flag for each experiment's ``winner``.

    Registration is idempotent: a retry with the same compared runs and winner reuses the existing
    version. A run that wins against a different run gets a new version.
    """
    model_type = F.col("winner.model_type")
    run_id = F.col("winner.run_id")
    forest_uri = F.format_string(FOREST.model_uri("%s"), run_id)
    boosted_uri = F.format_string(BOOSTED.model_uri("%s"), run_id)
    weights_text = ", ".join(
        f"{metric} {weight:.0%}" for metric, weight in weights.items()
    )
    existing_df = (
        versions_df.withColumn("compared_runs", F.col("tags")["compared_runs"])
        .filter("compared_runs IS NOT NULL")
        .groupBy("model_name", "run_id", "compared_runs")
        .agg(F.max("version").alias("known_version"))
    )
    compared_runs = F.to_json(F.array("forest.run_id", "boosted.run_id"))
    tags = {
        "model_type": model_type,
        "selection_metric": F.lit(SELECTION_METRIC),
        "compared_runs": compared_runs,
    }
    registry_cols = {
        "compared_runs": compared_runs,
        "model_name": F.concat("experiment_name", F.lit(MODEL_SUFFIX)),
        "run_id": run_id,
        "model_uri": F.when(FOREST.matches(model_type), forest_uri).otherwise(
            boosted_uri
        ),
        "status": F.lit(READY),
        "current_stage": F.lit("None"),
        "model_type": model_type,
        "description": F.concat(
            model_type, F.lit(f", chosen by its weighted score ({weights_text})")
        ),
        "created_at": F.current_timestamp(),
        "tags": F.map_from_arrays(F.lit(list(tags)), F.array(*tags.values())),
    }
    return (
        selections_df.withColumns(registry_cols)
        .join(get_next_versions(versions_df), "model_name", "left")
        .join(existing_df, ["model_name", "run_id", "compared_runs"], "left")
        .selectExpr(
            "* EXCEPT (compared_runs, known_version, next_version)",
            "coalesce(known_version, next_version, 1) AS version",
            "winner IS NOT NULL AND known_version IS NULL AS is_new",
        )
    )


def find_version(versions_df: DataFrame, model_name: str, version: int) -> Row | None:
    """Return a version's registry record regardless of status, or ``None`` if not found."""
    return versions_df.filter(
        (F.col("model_name") == model_name) & (F.col("version") == version)
    ).first()


def require_ready(versions_df: DataFrame, model_name: str, version: int) -> Row:
    """Return a version's record, raising ``VersionNotServableError`` if missing or not ready."""
    record = find_version(versions_df, model_name, version)
    if record is None:
        raise VersionNotServableError(f"{model_name} has no version {version}")
    if record.status != READY:
        raise VersionNotServableError(
            f"version {version} of {model_name} is {record.status}, not {READY}"
        )
    return record


def get_ready_versions(
    versions_df: DataFrame, stored_models_df: DataFrame
) -> DataFrame:
    """Return ``model_name``, ``version`` and ``model_uri`` of ready versions with stored models."""
    ready_df = versions_df.filter(F.col("status") == READY).select(
        "model_name", "version", "model_uri"
    )
    return lookup(
        ready_df, stored_models_df.select("model_uri"), ["model_uri"], "left_semi"
    )


def with_version_check(requests_df: DataFrame, versions_df: DataFrame) -> DataFrame:
    """Look up each row's ``model_name`` and user-entered ``model_version``; add a ``verdict``."""
    registered_df = versions_df.select(
        "model_name", "version", "status", "current_stage", "model_uri"
    )
    parsed_df = requests_df.withColumn(
        "version", parse_unsigned_int(F.col("model_version"))
    )
    verdict_sql = f"""CASE WHEN status IS NULL THEN 'not_found' WHEN status = '{READY}' THEN 'ready'
                       ELSE 'not_ready' END"""
    return lookup_few(parsed_df, registered_df, ["model_name", "version"]).withColumns(
        {
            "version": F.expr("IF(status IS NULL, NULL, version)"),
            "verdict": F.expr(verdict_sql),
        }
    )


def build_lineage(
    versions_df: DataFrame,
    runs_df: DataFrame,
    metrics_df: DataFrame,
    stored_models_df: DataFrame,
) -> DataFrame:
    """Return each version's run state, run metrics and ROC-AUC change from the previous version."""
    run_details_df = runs_df.selectExpr(
        "run_id",
        """CASE WHEN lifecycle_stage <> 'active' THEN 'deleted'
                WHEN status <> 'FINISHED' THEN 'unfinished' ELSE 'ok' END AS run_state""",
    ).join(pivot_latest_metrics(metrics_df, METRIC_WEIGHTS), "run_id", "full")
    lineage_df = versions_df.select("model_name", "version", "run_id", "model_uri")
    lineage_df = lookup_summary(lineage_df, run_details_df, ["run_id"])
    stored_uris_df = stored_models_df.selectExpr("model_uri", "true AS is_stored")
    lineage_df = lookup(lineage_df, stored_uris_df, ["model_uri"])
    lineage_df = lookup_summary(
        lineage_df, get_next_versions(versions_df), ["model_name"]
    )
    with_previous_df = with_following(
        lineage_df,
        [F.bitwise_not("version")],
        ["model_name"],
        1,
        lambda window: {
            "previous": F.nth_value(F.struct("version", "roc_auc"), 2).over(window)
        },
    )
    return with_previous_df.selectExpr(
        "model_name",
        "version",
        "IF(run_id IS NULL, 'no_run', coalesce(run_state, 'unknown_run')) AS run_state",
        "is_stored IS NOT NULL AS is_stored",
        *METRIC_WEIGHTS,
        "previous.version AS previous_version",
        "roc_auc - previous.roc_auc AS roc_auc_change",
        "next_version",
    )
