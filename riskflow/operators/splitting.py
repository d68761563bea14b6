"""Stratified train/test splitting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskflow.errors import NotTrainableError
from riskflow.functions.literals import to_decimal
from riskflow.operators.sampling import StratifiedSampler
from riskflow.schema import APPLICATIONS, RowSchema
from riskflow.settings import SEED, TEST_SHARE, validate_fraction
from riskflow.sources.scratch import materialize


def with_split(
    df: DataFrame,
    test_fraction: float = TEST_SHARE,
    seed: int = SEED,
    schema: RowSchema = APPLICATIONS,
) -> DataFrame:
    """Add ``class_rows``, ``class_test_rows`` and ``split`` (train or test) to labelled rows.

    The test set gets ``test_fraction`` of all rows, rounded up, and of each class to within one row.
    """
    labels = materialize(df.select(*schema.key, schema.label))
    cutoffs = materialize(compute_split_cutoffs(labels, test_fraction, seed, schema))
    return with_split_from_cutoffs(
        labels if df.columns == labels.columns else df, cutoffs, seed, schema
    )


def compute_split_cutoffs(
    df: DataFrame, test_fraction: float, seed: int, schema: RowSchema
) -> DataFrame:
    """Compute the two per-class cutoffs that define the split. Scans keys and labels three times."""
    sizes = _compute_split_sizes(df, test_fraction, schema.label).first()
    if min(sizes.honest, sizes.frauds) < 2:
        raise NotTrainableError(
            f"each class needs two rows, but there are {sizes.frauds} frauds "
            f"and {sizes.honest} honest rows"
        )
    quota = F.when(F.col(schema.label) == 1, sizes.test_frauds).otherwise(
        sizes.test_honest
    )
    return _build_sampler(seed, schema).cutoffs(df, lambda _: quota)


def with_split_from_cutoffs(
    df: DataFrame, cutoffs: DataFrame, seed: int, schema: RowSchema
) -> DataFrame:
    """Like ``with_split``, but reuse ``compute_split_cutoffs`` output for the same rows and seed."""
    return (
        _build_sampler(seed, schema)
        .mark(df, cutoffs)
        .withColumnsRenamed({"stratum_rows": "class_rows", "quota": "class_test_rows"})
        .withColumn("split", F.expr("IF(sampled, 'test', 'train')"))
        .drop("sampled")
    )


def summarize_split(
    df: DataFrame, test_fraction: float = TEST_SHARE, schema: RowSchema = APPLICATIONS
) -> DataFrame:
    """Compute each split's size, fraud rate and positive class weight from class counts alone."""
    return (
        _compute_split_sizes(df, test_fraction, schema.label)
        .selectExpr(
            """stack(2, 'train', frauds - test_frauds, honest - test_honest,
                        'test', test_frauds, test_honest) AS (split, fraud_count, honest_count)"""
        )
        .selectExpr(
            "split",
            "fraud_count + honest_count AS row_count",
            "fraud_count",
            "honest_count",
            "try_divide(fraud_count, fraud_count + honest_count) AS fraud_rate",
            "try_divide(honest_count, fraud_count) AS pos_weight",
            f"{len(schema.only(df.columns).features)} AS n_features",
        )
    )


def _build_sampler(seed: int, schema: RowSchema) -> StratifiedSampler:
    return StratifiedSampler(schema.key, [schema.label], seed, "split")


def _compute_split_sizes(
    df: DataFrame, test_fraction: float, label_col: str
) -> DataFrame:
    """Return one row with each class's total and test row counts, using exact arithmetic."""
    validate_fraction("test share", test_fraction)
    # Round the test set's fraud count to the nearest integer, with halves rounded down.
    test_frauds_sql = (
        "(2 * cast(test_rows AS decimal(19)) * frauds + n - 1) DIV nullif(2 * n, 0)"
    )
    return (
        df.agg(
            F.count_if(F.col(label_col) == 0).alias("honest"),
            F.count_if(F.col(label_col) == 1).alias("frauds"),
        )
        .withColumn("n", F.expr("honest + frauds"))
        .withColumn(
            "test_rows", F.ceil(F.col("n") * to_decimal(test_fraction)).cast("bigint")
        )
        .withColumn("test_frauds", F.zeroifnull(F.expr(test_frauds_sql)))
        .withColumn("test_honest", F.expr("test_rows - test_frauds"))
    )
