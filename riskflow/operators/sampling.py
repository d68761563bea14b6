"""Seeded random sampling and ordering, independent of input partitioning."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskflow.functions.draws import draw, random_sort_key, uniform_hash
from riskflow.functions.literals import quoted
from riskflow.operators.joins import lookup_summary
from riskflow.operators.ranking import with_rank
from riskflow.schema import APPLICATIONS, RowSchema
from riskflow.settings import SEED, validate_fraction
from riskflow.sources.scratch import store

_BUCKET_BITS = 14


@dataclass(frozen=True)
class StratifiedSampler:
    """Exact stratified sampling without replacement.

    Each row's sort key is a hash of its ``key``, and the lowest sort keys in each stratum are
    selected. One cutoff per stratum defines the sample, so the full rows are never shuffled.
    """

    key: Sequence[str]
    strata: Sequence[str]
    seed: int
    purpose: str

    def cutoffs(self, df: DataFrame, quota_fn: Callable[[Column], Column]) -> DataFrame:
        """Compute each stratum's size (``stratum_rows``), ``quota`` and cutoff (``last_ticket``).

        A histogram of the hashes identifies the bucket containing the cutoff, so only that bucket
        needs to be ranked.
        """
        sort_key = random_sort_key(self.key, self.seed, self.purpose)
        bucket = F.shiftright(sort_key["draw"], 64 - _BUCKET_BITS)
        hashed_df = df.select(
            *self.strata, sort_key.alias("last_ticket"), bucket.alias("_bucket")
        )
        stratum_window = Window.partitionBy(*self.strata)
        preceding_count = F.sum("count").over(
            stratum_window.orderBy("_bucket")
        ) - F.col("count")
        cutoff_buckets = (
            hashed_df.groupBy(*self.strata, "_bucket")
            .count()
            .withColumns(
                {
                    "_earlier": preceding_count,
                    "stratum_rows": F.sum("count").over(stratum_window),
                }
            )
            .withColumn("quota", quota_fn(F.col("stratum_rows")).cast("bigint"))
            .withColumn("_wanted", F.expr("greatest(quota, 1) - _earlier"))
            .filter("_wanted BETWEEN 1 AND count")
        )
        candidates = lookup_summary(
            hashed_df, cutoff_buckets, [*self.strata, "_bucket"], "inner"
        )
        return (
            with_rank(candidates, ["last_ticket"], self.strata, "_place")
            .filter("_place = _wanted")
            .select(*self.strata, "stratum_rows", "quota", "last_ticket")
        )

    def mark(self, df: DataFrame, cutoffs: DataFrame) -> DataFrame:
        """Add ``stratum_rows``, ``quota`` and ``sampled``, dropping rows with a null stratum."""
        within_cutoff = random_sort_key(self.key, self.seed, self.purpose) <= F.col(
            "last_ticket"
        )
        return lookup_summary(df, cutoffs, self.strata, "inner").select(
            *map(quoted, df.columns),
            "stratum_rows",
            "quota",
            ((F.col("quota") > 0) & within_cutoff).alias("sampled"),
        )


def with_quota_sample(
    df: DataFrame,
    key_cols: Sequence[str],
    strata: Sequence[str],
    quota_fn: Callable[[Column], Column],
    seed: int,
    purpose: str,
) -> DataFrame:
    """Flag exactly ``quota_fn(size)`` rows per stratum as ``sampled``; see ``StratifiedSampler``."""
    if not strata:
        single_stratum_df = df.withColumn("_stratum", F.lit(0))
        return with_quota_sample(
            single_stratum_df, key_cols, ["_stratum"], quota_fn, seed, purpose
        ).drop("_stratum")
    sampler = StratifiedSampler(key_cols, strata, seed, purpose)
    return sampler.mark(df, sampler.cutoffs(df, quota_fn))


def with_bernoulli_sample(
    df: DataFrame, key_cols: Sequence[str], ratio: float, seed: int = SEED
) -> DataFrame:
    """Flag each row as ``sampled`` independently, with probability ``ratio``."""
    validate_fraction("ratio", ratio)
    return df.withColumn("sampled", uniform_hash(key_cols, seed, "bernoulli") < ratio)


def count_classes(df: DataFrame, label_col: str) -> tuple[int, int]:
    """Return the non-fraud (0) and fraud (1) row counts."""
    return tuple(
        df.agg(*(F.count_if(F.col(label_col) == value) for value in (0, 1))).first()
    )


def sample_balanced_rows(
    df: DataFrame,
    class_counts: tuple[int, int],
    rows_per_class: int,
    num_samples: int,
    seed: int = SEED,
    schema: RowSchema = APPLICATIONS,
) -> DataFrame:
    """Draw ``num_samples`` independent samples of full rows, numbered from 0 in ``sample_no``.

    Each sample has ``rows_per_class`` rows from each class, drawn without replacement. A hash
    cutoff based on ``class_counts`` slightly oversamples in a single scan, so only those
    candidates are shuffled and trimmed to size.
    """
    # Oversample by eight standard deviations, so the chance of too few rows is below 1e-14.
    expected_rows = rows_per_class + 8 * math.sqrt(rows_per_class) + 40
    cutoff = F.when(
        F.col(schema.label) == 1, expected_rows / class_counts[1]
    ).otherwise(expected_rows / class_counts[0])
    row_hash = uniform_hash([*schema.key, "sample_no"], seed, "balance")
    window = Window.partitionBy("sample_no", schema.label).orderBy(
        row_hash, *schema.key
    )
    return (
        df.withColumn(
            "sample_no", F.explode(F.sequence(F.lit(0), F.lit(num_samples - 1)))
        )
        .filter(row_hash < cutoff)
        .repartition(
            min(num_samples, df.sparkSession.sparkContext.defaultParallelism),
            "sample_no",
        )
        .withColumn("_place", F.row_number().over(window))
        .filter(F.col("_place") <= rows_per_class)
        .drop("_place")
    )


def sample_balanced_keys(
    df: DataFrame, num_samples: int, seed: int = SEED, schema: RowSchema = APPLICATIONS
) -> DataFrame:
    """Return the keys of class-balanced samples, numbered by ``sample_no`` and ``draw_no``.

    Each sample has every minority-class row once, plus an equal number of independent draws with
    replacement from the majority class. Each draw is a random row number joined back to its row,
    so the cost scales with the output size rather than ``num_samples`` times the majority size.
    """
    label = F.col(schema.label)
    materialized = store(df.select(*schema.key, label))
    non_fraud_count, fraud_count = count_classes(materialized.rows, schema.label)
    minority_label = 1 if fraud_count <= non_fraud_count else 0
    minority_count = min(non_fraud_count, fraud_count)
    majority_count = max(non_fraud_count, fraud_count)
    ranked_df = with_rank(materialized, schema.key, [schema.label], "_row")

    minority_df = ranked_df.filter(label == minority_label).select(
        F.explode(F.sequence(F.lit(1), F.lit(num_samples))).alias("sample_no"),
        label,
        F.col("_row").alias("draw_no"),
        *schema.key,
    )
    random_row_number = (
        F.pmod(draw(["sample_no", "draw_no"], seed, "balance"), max(majority_count, 1))
        + 1
    )
    majority_df = (
        df.sparkSession.range(num_samples * minority_count)
        .selectExpr(
            f"int(id % {num_samples} + 1) AS sample_no",
            f"id DIV {num_samples} + 1 AS draw_no",
        )
        .withColumn("_row", random_row_number)
        .join(ranked_df.filter(label != minority_label), "_row")
    )
    return minority_df.unionByName(majority_df.drop("_row"))
