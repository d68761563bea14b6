"""Retraining sets: all new rows plus a replay sample of old rows to limit catastrophic forgetting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskflow.functions.draws import draw
from riskflow.functions.literals import to_decimal
from riskflow.operators.ranking import MAX_ROWS_PER_RANGE, with_rank
from riskflow.operators.sampling import with_quota_sample
from riskflow.schema import APPLICATIONS, RowSchema
from riskflow.settings import REPLAY_RATIO, SEED, validate_fraction
from riskflow.sources import run_files
from riskflow.sources.scratch import Stored, materialize

SOURCE = "data_source"
SHUFFLE_KEY = "shuffle_key"


def class_quota(rows: Column, ratio: float) -> Column:
    """Return the replay sample size for a class: the exact share, rounded half to even."""
    return F.bround(rows * to_decimal(ratio)).cast("bigint")


def plain_quota(rows: Column, ratio: float) -> Column:
    """Return the replay sample size for unlabelled data: the exact share, rounded down."""
    return F.floor(rows * to_decimal(ratio)).cast("bigint")


def with_replay_sample(
    old: DataFrame,
    ratio: float = REPLAY_RATIO,
    seed: int = SEED,
    schema: RowSchema = APPLICATIONS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Flag a sample of old rows for replay, stratified by class if there is a label column.

    Rows with a null label are excluded. Each group in ``by`` is sampled independently.
    """
    validate_fraction("replay ratio", ratio)
    has_label = schema.label in old.columns
    strata, quota_fn = (
        ([*by, schema.label], class_quota) if has_label else (by, plain_quota)
    )
    return with_quota_sample(
        old, schema.key, strata, lambda n: quota_fn(n, ratio), seed, "replay"
    )


def replayed(
    old: DataFrame,
    ratio: float = REPLAY_RATIO,
    seed: int = SEED,
    schema: RowSchema = APPLICATIONS,
) -> DataFrame:
    """Return the old rows flagged by ``with_replay_sample``. A ratio of 1 skips sampling."""
    if ratio == 1:
        return (
            old.filter(F.col(schema.label).isNotNull())
            if schema.label in old.columns
            else old
        )
    flagged_df = with_replay_sample(old, ratio, seed, schema)
    return flagged_df.filter("sampled").drop("stratum_rows", "quota", "sampled")


def union_with_source(new: DataFrame, old: DataFrame) -> DataFrame:
    """Union both inputs by column name, tagging rows as ``new`` or ``old`` in ``data_source``."""
    tagged_new_df = new.select(F.lit("new").alias(SOURCE), "*")
    tagged_old_df = old.select(F.lit("old").alias(SOURCE), "*")
    return tagged_new_df.unionByName(tagged_old_df, allowMissingColumns=True)


def merge(
    new: DataFrame,
    old: DataFrame | None,
    ratio: float = REPLAY_RATIO,
    seed: int = SEED,
    schema: RowSchema = APPLICATIONS,
) -> DataFrame:
    """Union new and replayed rows, tagged by source; return ``new`` as is if ``old`` is None."""
    validate_fraction("replay ratio", ratio)
    return (
        new
        if old is None
        else union_with_source(new, replayed(old, ratio, seed, schema))
    )


def replace_source_with_shuffle_key(
    merged_df: DataFrame, key_cols: Sequence[str], seed: int = SEED
) -> DataFrame:
    """Replace the source column with a random ``shuffle_key``.

    Sorting by it interleaves the sources. It also distinguishes rows that share an id, which
    downstream sampling and ranking rely on.
    """
    return merged_df.withColumn(
        SHUFFLE_KEY, draw([SOURCE, *key_cols], seed, "shuffle")
    ).drop(SOURCE)


def resolve_row_schema(rows: DataFrame, schema: RowSchema = APPLICATIONS) -> RowSchema:
    """Return the schema, extending its key with ``shuffle_key`` if an earlier merge added it."""
    return (
        schema.keyed_by(*schema.key, SHUFFLE_KEY)
        if SHUFFLE_KEY in rows.columns
        else schema
    )


def sort_by_shuffle_key(
    rows: DataFrame, key_cols: Sequence[str], max_rows: int
) -> DataFrame:
    """Sort by ``shuffle_key``. It is uniform, so its high bits give even ranges without sampling."""
    partition_count = max(
        rows.sparkSession.sparkContext.defaultParallelism,
        max_rows // MAX_ROWS_PER_RANGE,
    )
    scaled_key_sql = f"(shiftright({SHUFFLE_KEY}, 32) + {2**31}) * {partition_count}"
    partitioned_df = rows.repartitionById(
        partition_count, F.expr(f"int(shiftright({scaled_key_sql}, 32))")
    )
    return partitioned_df.sortWithinPartitions(SHUFFLE_KEY, *key_cols)


def with_position(
    merged_df: DataFrame | Stored, key_cols: Sequence[str], seed: int = SEED
) -> DataFrame:
    """Add a 1-based ``position`` to the merged rows in ``shuffle_key`` order."""
    order_by = [draw([SOURCE, *key_cols], seed, "shuffle"), *key_cols, SOURCE]
    return with_rank(merged_df, order_by, rank="position")


def build_merge_reports(
    lines_df: DataFrame, ratio: float = REPLAY_RATIO, schema: RowSchema = APPLICATIONS
) -> DataFrame:
    """Report the expected result of merging the data files in each run folder that has new data.

    Quotas depend only on class sizes, so no rows need to be sampled.
    """
    validate_fraction("replay ratio", ratio)
    lines_df = run_files.named(
        lines_df, run_files.NEW_DATA_PATH, run_files.OLD_DATA_PATH
    )
    label = F.col(schema.label)
    class_size = F.col("count")
    files_df = materialize(run_files.files(lines_df))
    class_stats_df = (
        run_files.read_records(lines_df, schema.only([schema.label]), files_df)
        .filter(label.isNotNull())
        .groupBy(*run_files.FILE_KEY, label)
        .count()
        .groupBy(*run_files.FILE_KEY)
        .agg(
            F.sum(class_quota(class_size, ratio)).alias("class_quotas"),
            F.sum(F.when(label == 1, class_size)).alias("frauds"),
        )
    )
    has_label = F.array_contains("header", schema.label)
    summary = F.struct(
        F.col("record_count").alias("records"),
        F.array_distinct("header").alias("names"),
        F.when(has_label, F.zeroifnull("frauds")).alias("frauds"),
        F.when(has_label, F.zeroifnull("class_quotas"))
        .otherwise(plain_quota(F.col("record_count"), ratio))
        .alias("replayed"),
    )
    input_paths = {"new": run_files.NEW_DATA_PATH, "old": run_files.OLD_DATA_PATH}
    new_frauds = F.col("new.frauds")
    replayed_frauds = class_quota(F.col("old.frauds"), ratio)
    fraud_count = F.coalesce(new_frauds + replayed_frauds, new_frauds, replayed_frauds)
    total_records = F.expr("new.records + zeroifnull(old.replayed)")
    column_count_sql = (
        "IF(old IS NULL, size(new.names), size(array_union(new.names, old.names)) + 1)"
    )
    return (
        files_df.join(class_stats_df, list(run_files.FILE_KEY), "left")
        .groupBy("workflow_name")
        .agg(
            *(
                F.max(F.when(F.col("object_key") == k, summary)).alias(n)
                for n, k in input_paths.items()
            )
        )
        .filter("new IS NOT NULL")
        .select(
            "workflow_name",
            F.col("new.records").alias("new_records"),
            F.array_size("new.names").alias("new_features"),
            new_frauds.alias("new_fraud_count"),
            F.col("old.records").alias("old_records"),
            F.array_size("old.names").alias("old_features"),
            F.zeroifnull("old.replayed").alias("replayed_records"),
            total_records.alias("total_records"),
            F.expr(column_count_sql).alias("merged_features"),
            fraud_count.alias("fraud_count"),
            F.try_divide(fraud_count, total_records).alias("fraud_ratio"),
        )
    )
