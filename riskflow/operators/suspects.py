"""Detect likely label flips and choose how many rows to review."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskflow.functions import scores
from riskflow.functions.literals import to_decimal
from riskflow.functions.values import is_valid_label
from riskflow.operators.joins import lookup
from riskflow.operators.ranking import nth_key, with_running_totals, sort_key, with_rank
from riskflow.schema import APPLICATIONS, RowSchema
from riskflow.settings import ReviewPolicy, SuspicionWeights
from riskflow.sources.scratch import Stored, materialize, store

# The rank error of an approximate percentile is at most the group's row count divided by this.
_PERCENTILE_ACCURACY = 2000


def with_suspicion(
    df: DataFrame,
    label_col: str = APPLICATIONS.label,
    weights: SuspicionWeights = SuspicionWeights(),
) -> DataFrame:
    """Add a ``suspicion`` score computed from the label, ``p_forest`` and ``p_boosted``."""
    signals = scores.label_noise_signals(
        F.col(label_col), F.col("p_forest"), F.col("p_boosted")
    )
    return df.withColumn("suspicion", scores.suspicion(signals, weights))


def with_trusted_label(
    df: DataFrame,
    trusted_df: DataFrame,
    schema: RowSchema = APPLICATIONS,
    repeats: bool = True,
) -> DataFrame:
    """Add the audited ``trusted_label`` (null if unavailable) and a ``true_flip`` flag.

    Pass ``repeats=False`` to skip hot key detection when no application appears often in ``df``.
    """
    join_keys = [name for name in schema.key if name in trusted_df.columns]
    audited_df = trusted_df.select(
        *join_keys, F.col(schema.label).alias("trusted_label")
    )
    joined_df = (
        lookup(df, audited_df, join_keys)
        if repeats
        else df.join(audited_df, join_keys, "left")
    )
    is_flipped = scores.is_label_flipped(F.col(schema.label), F.col("trusted_label"))
    return joined_df.withColumn("true_flip", is_flipped)


def label_audit_status(label_col: str = APPLICATIONS.label) -> Column:
    """Classify the recorded label by comparing it with ``trusted_label``."""
    return F.expr(f"""CASE WHEN NOT {is_valid_label(label_col)} THEN 'unlabelled'
                 WHEN NOT {is_valid_label("trusted_label")} THEN 'unverified'
                 WHEN {label_col} = trusted_label THEN 'agrees'
                 WHEN {label_col} = 0 THEN 'hidden_fraud'
                 ELSE 'false_accusation' END""")


def review_order(key_cols: Sequence[str]) -> list[Column]:
    """Return sort keys that put the highest suspicion first, breaking ties by ascending key."""
    return [-F.col("suspicion"), *map(F.col, key_cols)]


def with_review_rank(
    df: DataFrame | Stored, key_cols: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add ``review_rank`` and the group's ``row_count``."""
    return with_rank(df, review_order(key_cols), group_cols, "review_rank", "row_count")


def in_top_share(policy: ReviewPolicy = ReviewPolicy()) -> Column:
    """Check whether a ranked row is in the top fraction reviewed when no flips are known."""
    return F.col("review_rank") <= _fallback_size(policy)


def with_review_progress(
    df: DataFrame | Stored, key_cols: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Like ``with_review_rank``, plus running (``caught``) and total (``true_flips``) flip counts."""
    return with_running_totals(
        df,
        review_order(key_cols),
        {"review_rank": F.lit(1), "caught": F.col("true_flip")},
        group_cols,
        totals={"review_rank": "row_count", "caught": "true_flips"},
    )


def compute_recall_curve(
    df: DataFrame, key_cols: Sequence[str], policy: ReviewPolicy = ReviewPolicy()
) -> DataFrame:
    """Compute recall and precision at ``k`` for each of the policy's candidate review sizes."""
    return (
        with_review_progress(df, key_cols)
        .filter(_is_candidate_size(policy))
        .selectExpr(
            "review_rank AS k",
            "caught",
            "true_flips - caught AS missed",
            "zeroifnull(try_divide(caught, true_flips)) AS recall",
            "caught / review_rank AS precision",
            "suspicion AS cutoff",
        )
    )


def compute_review_sizes(
    df: DataFrame | Stored,
    key_cols: Sequence[str],
    group_cols: Sequence[str] = (),
    policy: ReviewPolicy = ReviewPolicy(),
) -> DataFrame:
    """Compute each group's review size ``k``, whether it was ``tuned``, and the flips ``caught``.

    A single running total evaluates all candidate sizes. ``last_suspect`` holds the sort keys of
    the ``k``-th row, and is null if ``k`` is 0.
    """
    rank = F.col("review_rank")
    fallback_size = _fallback_size(policy)
    target_flips = F.col("true_flips") * to_decimal(policy.target_recall)
    exceeds_target = _is_candidate_size(policy) & (F.col("caught") > target_flips)
    needs_review = F.col("tuned") | (fallback_size > 0)
    candidate = F.struct(
        (~F.col("tuned")).alias("fell_back"),
        F.when(needs_review, rank).otherwise(0).alias("k"),
        F.when(needs_review, F.col("caught")).otherwise(0).alias("caught"),
        F.when(needs_review, sort_key(review_order(key_cols))).alias("last_suspect"),
    )
    return (
        with_review_progress(df, key_cols, group_cols)
        .withColumn("tuned", exceeds_target)
        .filter(F.col("tuned") | (rank == F.greatest(fallback_size, F.lit(1))))
        .groupBy(*group_cols, "row_count", "true_flips")
        .agg(F.min(candidate).alias("best"))
        .selectExpr(
            *group_cols,
            "row_count",
            "true_flips",
            "best.k",
            "NOT best.fell_back AS tuned",
            "best.caught",
            "best.last_suspect",
        )
    )


def with_flags(
    df: DataFrame, key_cols: Sequence[str], policy: ReviewPolicy = ReviewPolicy()
) -> DataFrame:
    """Flag the top rows by suspicion as ``suspected_flip``, up to the policy's review size.

    The size is tuned against the ``true_flip`` column if present. Each row is compared with the
    cutoff row's sort key, which avoids a global sort.
    """
    materialized, flip_count = _materialize_and_count_flips(df)
    review_size = policy.fallback_size(materialized.row_count)
    required_flips = math.floor(flip_count * to_decimal(policy.target_recall)) + 1
    if required_flips <= flip_count:
        tuned_size = policy.size_covering(
            _compute_min_review_size(required_flips, materialized, flip_count, key_cols)
            .first()
            .k
        )
        review_size = tuned_size if tuned_size < materialized.row_count else review_size
    order = review_order(key_cols)
    is_flagged = F.coalesce(
        sort_key(order) <= nth_key(materialized, order, review_size), F.lit(False)
    )
    return materialized.rows.withColumn("suspected_flip", is_flagged)


def with_flags_by_group(
    df: DataFrame,
    key_cols: Sequence[str],
    group_cols: Sequence[str],
    policy: ReviewPolicy = ReviewPolicy(),
) -> DataFrame:
    """Like ``with_flags``, but per group. Also adds each group's review size ``k``.

    Rows with a null suspicion score are excluded from all counts and never flagged.
    """
    df, row_count = store(df)
    review_sizes = compute_review_sizes(
        Stored(df.filter("suspicion IS NOT NULL"), row_count),
        key_cols,
        group_cols,
        policy,
    )
    within_cutoff = F.coalesce(
        sort_key(review_order(key_cols)) <= F.col("last_suspect"), F.lit(False)
    )
    is_flagged = F.col("suspicion").isNotNull() & within_cutoff
    joined_df = lookup(
        df,
        materialize(review_sizes.select(*group_cols, "k", "last_suspect")),
        group_cols,
    )
    return joined_df.select(*df.columns, "k", is_flagged.alias("suspected_flip"))


def build_segment_report(
    flagged_df: DataFrame, schema: RowSchema = APPLICATIONS
) -> DataFrame:
    """Count checked and suspected rows per categorical feature value, plus an ``all`` total."""
    segments = [F.struct(F.lit("all").alias("feature"), F.lit("all").alias("category"))]
    segments += [
        F.struct(F.lit(name).alias("feature"), F.col(name).alias("category"))
        for name in schema.text_features
    ]
    is_flagged = F.col("suspected_flip")
    return (
        flagged_df.select(schema.label, is_flagged, F.inline(F.array(*segments)))
        .groupBy("feature", "category")
        .agg(
            F.count("*").alias("checked_rows"),
            F.count_if(is_flagged).alias("suspected_rows"),
            F.count_if(is_flagged & (F.col(schema.label) == 1)).alias(
                "suspected_frauds"
            ),
        )
        .withColumn("suspected_share", F.expr("suspected_rows / checked_rows"))
    )


def find_repeat_suspects(
    records: DataFrame, min_runs: int = 2, policy: ReviewPolicy = ReviewPolicy()
) -> DataFrame:
    """Find applications ranked among the top suspects in at least ``min_runs`` workflow runs."""
    is_flagged = in_top_share(policy)
    return (
        with_review_rank(records, ["score_id"], ["workflow_name"])
        .filter("application_id IS NOT NULL")
        .groupBy("application_id", "workflow_name")
        .agg(
            F.max(F.when(is_flagged, F.col("suspicion"))).alias("suspicion"),
            F.max(F.when(is_flagged, F.col("scored_at"))).alias("flagged_at"),
        )
        .groupBy("application_id")
        .agg(
            F.count("*").alias("runs_scored"),
            F.count("suspicion").alias("runs_flagged"),
            F.max("suspicion").alias("top_suspicion"),
            F.max("flagged_at").alias("last_flagged_at"),
        )
        .filter(F.col("runs_flagged") >= min_runs)
    )


def estimate_cutoffs(
    df: DataFrame, group_cols: Sequence[str], policy: ReviewPolicy = ReviewPolicy()
) -> DataFrame:
    """Estimate each group's suspicion cutoff for the fallback share using ``percentile_approx``."""
    df = materialize(df.select(*group_cols, "suspicion"))
    cutoff = F.percentile_approx(
        "suspicion", 1 - policy.fallback_share, _PERCENTILE_ACCURACY
    )
    cutoffs = df.groupBy(*group_cols).agg(
        F.count("*").alias("row_count"), cutoff.alias("cutoff")
    )
    return (
        lookup(df, materialize(cutoffs), group_cols, "inner")
        .filter("suspicion >= cutoff")
        .groupBy(*group_cols, "row_count", "cutoff")
        .agg(F.count("*").alias("flagged_count"))
    )


def compute_pooled_review_size(
    df: DataFrame, key_cols: Sequence[str], policy: ReviewPolicy = ReviewPolicy()
) -> DataFrame:
    """Compute the smallest ``k`` that reaches the target recall overall, ignoring the size grid."""
    materialized, flip_count = _materialize_and_count_flips(
        df.select(*key_cols, "suspicion", "true_flip")
    )
    required_flips = math.ceil(flip_count * to_decimal(policy.target_recall))
    review_size = (
        F.col("k")
        if flip_count
        else F.lit(policy.fallback_size(materialized.row_count))
    )
    output_cols = {
        "row_count": F.lit(materialized.row_count),
        "true_flips": F.lit(flip_count),
        "k": review_size,
    }
    return _compute_min_review_size(
        required_flips, materialized, flip_count, key_cols
    ).select(*(value.cast("bigint").alias(name) for name, value in output_cols.items()))


def _materialize_and_count_flips(df: DataFrame) -> tuple[Stored, int]:
    materialized = store(df)
    is_audited = "true_flip" in df.columns
    return materialized, (
        materialized.rows.filter("true_flip").count() if is_audited else 0
    )


def _compute_min_review_size(
    required_flips: int, materialized: Stored, flip_count: int, key_cols: Sequence[str]
) -> DataFrame:
    """Compute the smallest ``k`` whose top ``k`` rows contain ``required_flips`` true flips."""
    order = review_order(key_cols)
    cutoff_key = nth_key(
        Stored(materialized.rows.filter("true_flip"), flip_count), order, required_flips
    )
    return materialized.rows.filter(sort_key(order) <= cutoff_key).selectExpr(
        "count(*) AS k"
    )


def _fallback_size(policy: ReviewPolicy) -> Column:
    return F.floor(F.col("row_count") * to_decimal(policy.fallback_share)).cast(
        "bigint"
    )


def _is_candidate_size(policy: ReviewPolicy) -> Column:
    offset = f"(review_rank - {policy.first_size})"
    return F.expr(
        f"{offset} >= 0 AND {offset} % {policy.size_step} = 0 AND review_rank < row_count"
    )
