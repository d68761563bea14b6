"""Model selection by a weighted sum of min-max normalised metrics.

With two candidates, normalisation gives each metric's full weight to the higher value and splits
it equally on a tie. The forest model wins only with a strictly greater score.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskflow.functions.scores import round9
from riskflow.models.families import BOOSTED, FAMILIES, FOREST
from riskflow.operators import runs as run_log
from riskflow.operators.joins import lookup_summary
from riskflow.operators.ranking import with_following, with_rank
from riskflow.settings import COMPARISON_POOL_SIZE, METRIC_WEIGHTS
from riskflow.sources.scratch import materialize

Weights = Mapping[str, float]

_RUN_COLUMNS = ("run_id", "experiment_name", "model_type", "start_time")


def get_latest_run_pairs(recent_runs: DataFrame) -> DataFrame:
    """Return each experiment's latest ``forest`` and ``boosted`` runs as nullable structs."""
    run = F.struct("recency", *recent_runs.drop("experiment_name", "recency").columns)
    pools = recent_runs.groupBy("experiment_name").agg(
        F.sort_array(F.collect_list(run)).alias("pool")
    )
    return _with_run_pair(pools)


def get_latest_per_family(runs: DataFrame) -> DataFrame:
    """Return one row per experiment and family with its latest run, or nulls if there is none."""
    run_columns = ["run_id", "model_type", "status", "start_time", "recency"]
    pairs = get_latest_run_pairs(
        run_log.get_recent_runs(runs).select("experiment_name", *run_columns)
    )
    return pairs.selectExpr(
        "experiment_name",
        "stack(2, 'forest', forest, 'boosted', boosted) AS (family, run)",
        "forest IS NOT NULL AND boosted IS NOT NULL AS comparable",
    ).select(
        "experiment_name",
        "family",
        *(f"run.{name}" for name in run_columns),
        "comparable",
    )


def compare_latest_runs(
    runs: DataFrame, metrics: DataFrame, weights: Weights = METRIC_WEIGHTS
) -> DataFrame:
    """Add both scores and ``winner`` to each experiment's latest run pair; null without a pair."""
    recent_runs = run_log.get_recent_runs(runs).select(
        "experiment_name", "recency", "run_id", "model_type"
    )
    return _with_winner(
        get_latest_run_pairs(_with_metrics(recent_runs, metrics, weights)), weights
    )


def compare_by_metric(
    comparisons: DataFrame, weights: Weights = METRIC_WEIGHTS
) -> DataFrame:
    """Expand ``compare_latest_runs`` into raw values, normalised values and a winner per metric."""

    def build_metric_struct(metric: str, weight: float) -> Column:
        forest = F.col("forest")[metric]
        boosted = F.col("boosted")[metric]
        return F.struct(
            F.lit(metric).alias("metric_name"),
            F.lit(float(weight)).alias("weight"),
            forest.alias("forest_value"),
            boosted.alias("boosted_value"),
            _pairwise_score(forest, boosted).alias("forest_norm"),
            _pairwise_score(boosted, forest).alias("boosted_norm"),
            F.when(forest > boosted, FOREST.name)
            .otherwise(BOOSTED.name)
            .alias("winner"),
        )

    metric_structs = F.array(
        *(build_metric_struct(metric, weight) for metric, weight in weights.items())
    )
    return comparisons.select(
        "experiment_name", F.inline(F.when(F.col("winner").isNotNull(), metric_structs))
    )


def history(
    runs: DataFrame,
    metrics: DataFrame,
    weights: Weights = METRIC_WEIGHTS,
    pool_size: int = COMPARISON_POOL_SIZE,
) -> DataFrame:
    """Return the comparison result as of each active run."""
    active_runs = run_log.active(runs).select(*_RUN_COLUMNS)
    run_struct = F.struct("run_id", "model_type", *weights)
    pools = with_following(
        _with_metrics(active_runs, metrics, weights),
        run_log.latest_first_order(),
        ["experiment_name"],
        pool_size - 1,
        lambda window: {"pool": F.collect_list(run_struct).over(window)},
    )
    return _with_winner(_with_run_pair(pools), weights).selectExpr(
        "run_id",
        "experiment_name",
        "forest.run_id AS forest_run_id",
        "boosted.run_id AS boosted_run_id",
        "forest_score",
        "winner.run_id AS winner_run_id",
    )


def build_leaderboard(
    runs: DataFrame, metrics: DataFrame, weights: Weights = METRIC_WEIGHTS
) -> DataFrame:
    """Return every finished run with its ``score`` and rank (``place``) within its experiment."""
    finished_runs = run_log.filter_finished_runs(runs).select(*_RUN_COLUMNS)
    candidates = materialize(_with_metrics(finished_runs, metrics, weights))
    metric_ranges = candidates.groupBy("experiment_name").agg(
        *(F.min(metric).alias(f"lowest_{metric}") for metric in weights),
        *(F.max(metric).alias(f"highest_{metric}") for metric in weights),
    )

    def normalise(metric: str) -> Column:
        min_value = F.col(f"lowest_{metric}")
        max_value = F.col(f"highest_{metric}")
        return F.coalesce(
            F.try_divide(F.col(metric) - min_value, max_value - min_value), F.lit(0.5)
        )

    score = _weighted_score({metric: normalise(metric) for metric in weights}, weights)
    scored_df = lookup_summary(
        candidates, metric_ranges, ["experiment_name"], "inner"
    ).select(*candidates.columns, score.alias("score"))
    sort_keys = [
        -F.col("score"),
        ~BOOSTED.matches(F.col("model_type")),
        *run_log.latest_first_order(),
    ]
    return with_rank(scored_df, sort_keys, ["experiment_name"], "place").drop(
        "model_type", "start_time"
    )


def with_comparison_result(
    evaluations: DataFrame, by: Sequence[str], weights: Weights = METRIC_WEIGHTS
) -> DataFrame:
    """Add ``score`` and ``is_winner`` to both families' evaluations of the same rows.

    Recall, ROC-AUC and precision are compared as exact fractions, so rounding cannot create or
    break a tie. Recall and ROC-AUC each have the same denominator for both families.
    """
    pair_window = Window.partitionBy(*by)

    def get_other_value(value: Column) -> Column:
        return F.sum(value).over(pair_window) - value

    tp = F.col("tp")
    auc_numerator = F.zeroifnull("pair_points")
    predicted_pos = F.expr("cast(greatest(tp + fp, 1) AS decimal(18))")
    metric_scores = {
        "recall": _pairwise_score(tp, get_other_value(tp)),
        "roc_auc": _pairwise_score(auc_numerator, get_other_value(auc_numerator)),
        "precision": _pairwise_score(
            tp * get_other_value(predicted_pos), get_other_value(tp) * predicted_pos
        ),
    }
    rank_key = F.struct("score", F.col("family") == BOOSTED.name)
    scored_df = evaluations.withColumn("score", _weighted_score(metric_scores, weights))
    return scored_df.withColumn(
        "is_winner", rank_key == F.max(rank_key).over(pair_window)
    )


def _with_metrics(runs: DataFrame, metrics: DataFrame, weights: Weights) -> DataFrame:
    """Join the latest value of each weighted metric, defaulting to 0 if it was never logged."""
    latest_metrics = run_log.pivot_latest_metrics(metrics, weights)
    return runs.join(latest_metrics, "run_id", "left").fillna(0.0, list(weights))


def _with_run_pair(pools: DataFrame) -> DataFrame:
    """Select each family's latest run from ``pool``, which must be sorted newest first.

    A run tagged with both families is selected at most once.
    """
    forest_runs = F.filter("pool", lambda run: FOREST.matches(run["model_type"]))
    boosted_runs = F.filter(
        "pool",
        lambda run: BOOSTED.matches(run["model_type"])
        & ~run["run_id"].eqNullSafe(F.col("forest.run_id")),
    )
    pairs = pools.withColumn("forest", F.get(forest_runs, 0)).withColumn(
        "boosted", F.get(boosted_runs, 0)
    )
    return pairs.drop("pool")


def _with_winner(pairs: DataFrame, weights: Weights) -> DataFrame:
    def score(family: str, other: str) -> Column:
        return _weighted_score(
            {m: _pairwise_score(F.col(family)[m], F.col(other)[m]) for m in weights},
            weights,
        )

    scores = {
        f"{family}_score": score(family, other)
        for family, other in zip(FAMILIES, reversed(FAMILIES))
    }
    winner_expr = "CASE forest_score > boosted_score WHEN true THEN forest WHEN false THEN boosted END"
    return pairs.withColumns(scores).withColumn("winner", F.expr(winner_expr))


def _pairwise_score(value: Column, other: Column) -> Column:
    return F.when(value > other, 1.0).when(value == other, 0.5).when(value < other, 0.0)


def _weighted_score(metric_scores: Mapping[str, Column], weights: Weights) -> Column:
    return round9(
        sum(weight * metric_scores[metric] for metric, weight in weights.items())
    )
