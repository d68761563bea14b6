"""Exact classification metrics for any number of groups of any size.

All functions take rows with a 0/1 ``label`` and a fraud ``probability``. Fraud is the positive
class and is predicted when the probability exceeds 0.5.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskflow.functions import scores
from riskflow.functions.scores import ratio_or_zero
from riskflow.operators.ranking import with_running_totals
from riskflow.sources.scratch import materialize

CONFUSION_COLUMNS = ("tp", "fp", "fn", "tn")
METRICS = ("accuracy", "precision", "recall", "f1_score", "roc_auc", "log_loss")

_BINS_PER_LOGIT = 128


def aggregate_confusion_counts(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate confusion counts, ``total_loss`` and ``clipped_count``, which are all additive."""
    counts_df = df.selectExpr("*", "label AS frauds", "1 - label AS honest")
    return counts_df.groupBy(*by).agg(*_confusion_aggregates())


def with_rates(confusion_df: DataFrame) -> DataFrame:
    """Add ``row_count`` and the metrics derived from aggregated counts; undefined ratios are 0."""
    tp, fp, fn, tn = map(F.col, CONFUSION_COLUMNS)
    row_count = tp + fp + fn + tn
    return confusion_df.withColumns(
        {
            "row_count": row_count,
            "accuracy": ratio_or_zero(tp + tn, row_count),
            **_class_rates(tp, fp, fn),
            "log_loss": F.try_divide(F.col("total_loss"), row_count),
        }
    )


def evaluate(
    df: DataFrame, by: Sequence[str] = (), summed: Sequence[str] = ()
) -> DataFrame:
    """Compute all metrics and the sums of the ``summed`` columns per group in one input scan.

    ``pair_points`` scores a (fraud, non-fraud) pair 2 if the fraud has the higher probability and 1
    for a tie. It is derived from running totals without enumerating pairs, and is a decimal because
    the pair count can overflow 64 bits. ``roc_auc`` is null if either class is empty.
    """
    points_sql = "sum(IF(honest > 0, cast(honest AS decimal(18)) * (2 * frauds_so_far - frauds), NULL))"
    aggregated_df = (
        _counts_by_threshold(df, by, summed)
        .groupBy(*by)
        .agg(
            *_confusion_aggregates(),
            F.expr(points_sql).alias("pair_points"),
            *(F.sum(c).alias(c) for c in summed),
        )
        .selectExpr("*", "tp + fn AS fraud_count", "fp + tn AS honest_count")
    )
    roc_auc = F.expr("try_divide(double(pair_points), 2D * fraud_count * honest_count)")
    return with_rates(aggregated_df).withColumn("roc_auc", roc_auc)


def roc_points(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ROC curve points, using each distinct probability as an inclusive threshold."""
    return _counts_by_threshold(df, by).selectExpr(
        *by,
        "probability AS threshold",
        "frauds_so_far AS tp",
        "honest_so_far AS fp",
        "try_divide(frauds_so_far, all_frauds) AS recall",
        "try_divide(honest_so_far, all_honest) AS false_positive_rate",
        "frauds_so_far / (frauds_so_far + honest_so_far) AS precision",
    )


def class_report(confusion_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Report precision, recall and F1 per observed class, accuracy, and macro/weighted averages."""
    tp, fp, fn, tn = map(F.col, CONFUSION_COLUMNS)
    row_count = tp + fp + fn + tn
    non_fraud = _class_rates(tn, fn, fp)
    fraud = _class_rates(tp, fp, fn)
    has_non_fraud = row_count > tp
    has_fraud = row_count > tn
    class_count = has_non_fraud.cast("int") + has_fraud.cast("int")

    def build_entry(name: str, rates: dict[str, Column], support: Column) -> Column:
        values = [value.alias(rate) for rate, value in rates.items()]
        return F.struct(F.lit(name).alias("entry"), *values, support.alias("support"))

    # All rates of an absent class are zero, so it contributes nothing to either average.
    macro = {rate: (non_fraud[rate] + fraud[rate]) / class_count for rate in fraud}
    weighted = {
        rate: (non_fraud[rate] * (tn + fp) + fraud[rate] * (tp + fn)) / row_count
        for rate in fraud
    }
    entries = F.array(
        F.when(has_non_fraud, build_entry("0", non_fraud, tn + fp)),
        F.when(has_fraud, build_entry("1", fraud, tp + fn)),
        build_entry("accuracy", dict.fromkeys(fraud, (tp + tn) / row_count), row_count),
        build_entry("macro avg", macro, row_count),
        build_entry("weighted avg", weighted, row_count),
    )
    return confusion_df.filter(row_count > 0).select(
        *by, F.inline(F.array_compact(entries))
    )


def estimate_roc_auc(
    df: DataFrame, by: Sequence[str], tolerance: float = 0.002
) -> DataFrame:
    """Estimate ROC-AUC to within ``tolerance`` from a fixed-size histogram on the logit scale.

    Only pairs in the same bin contribute error, at most 0.5 each, and only if that bin contains
    distinct probabilities. If any group's error bound exceeds the tolerance, exact values are
    returned for all groups.
    """
    clipped = scores.clip_probability(F.col("probability"))
    bins_df = df.groupBy(
        *by, F.floor(F.log(clipped / (1 - clipped)) * _BINS_PER_LOGIT).alias("bin")
    ).agg(
        F.sum("label").alias("frauds"),
        F.expr("sum(1 - label) AS honest"),
        F.expr("min(probability) < max(probability) AS mixed"),
    )
    denominator_sql = "(2D * sum(frauds) * sum(honest))"
    estimates_df = materialize(
        bins_df.withColumn(
            "below", F.sum("honest").over(Window.partitionBy(*by).orderBy("bin"))
        )
        .groupBy(*by)
        .agg(
            F.sum("frauds").alias("fraud_count"),
            F.sum("honest").alias("honest_count"),
            F.expr(
                f"try_divide(sum(frauds * (2D * below - honest)), {denominator_sql}) AS roc_auc"
            ),
            F.expr(
                f"try_divide(sum(IF(mixed, 1D * frauds * honest, 0)), {denominator_sql}) AS max_error"
            ),
        )
    )
    if not estimates_df.filter(F.col("max_error") > tolerance).isEmpty():
        estimates_df = evaluate(df, by)
    return estimates_df.select(*by, "fraud_count", "honest_count", "roc_auc")


def _counts_by_threshold(
    df: DataFrame, by: Sequence[str], summed: Sequence[str] = ()
) -> DataFrame:
    """Return class counts per distinct probability, with running totals in descending order."""
    counts_df = df.groupBy(*by, "probability").agg(
        F.sum("label").alias("frauds"),
        F.expr("sum(1 - label) AS honest"),
        *(F.sum(name).alias(name) for name in summed),
    )
    return with_running_totals(
        counts_df,
        [-F.col("probability")],
        {"frauds_so_far": F.col("frauds"), "honest_so_far": F.col("honest")},
        by,
        totals={"frauds_so_far": "all_frauds", "honest_so_far": "all_honest"},
    )


def _confusion_aggregates() -> list[Column]:
    """Build confusion and loss aggregates over per-probability ``frauds`` and ``honest`` counts."""
    probability = F.col("probability")
    positives = F.col("frauds")
    negatives = F.col("honest")
    prediction = scores.prediction(probability)
    clipped = scores.clip_probability(probability)
    sum_exprs = {
        "tp": positives * prediction,
        "fp": negatives * prediction,
        "fn": positives * (1 - prediction),
        "tn": negatives * (1 - prediction),
        "total_loss": -(positives * F.log(clipped) + negatives * F.log(1 - clipped)),
        "clipped_count": F.when(clipped != probability, positives + negatives),
    }
    return [F.zeroifnull(F.sum(expr)).alias(name) for name, expr in sum_exprs.items()]


def _class_rates(tp: Column, fp: Column, fn: Column) -> dict[str, Column]:
    return {
        "precision": ratio_or_zero(tp, tp + fp),
        "recall": ratio_or_zero(tp, tp + fn),
        "f1_score": ratio_or_zero(2 * tp, 2 * tp + fp + fn),
    }
