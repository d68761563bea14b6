"""Partitioning and query plan tuning helpers that do not affect results."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

# Spark's minimum file split size, which applies regardless of the processing cost per row.
_MIN_SPLIT_BYTES = 4 * 2**20
_BYTES_PER_BUSY_TASK = 128 * 2**10
_UNKNOWN_BYTES = 2**63 - 1

PORTION_BYTES = 6 * 2**20


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimiser's size estimate, which is derived from the input file sizes."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def repartition_small_input(
    rows: DataFrame, *key: str, sized_like: DataFrame | None = None
) -> DataFrame:
    """Repartition a small input to increase parallelism for expensive parsing or scoring.

    An input with enough files or bytes for Spark to split is returned unchanged, without a
    shuffle. So is a stream, unless ``sized_like`` provides a batch view of its files. Rows are
    hash-partitioned by a unique ``key``, or distributed round-robin if none is given.
    """
    sizing_df = rows if sized_like is None else sized_like
    if sizing_df.isStreaming:
        return rows
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimated_bytes(sizing_df)
    partition_count = min(parallelism, size_bytes // _BYTES_PER_BUSY_TASK)
    if size_bytes >= parallelism * _MIN_SPLIT_BYTES or partition_count < 2 * max(
        1, len(sizing_df.inputFiles())
    ):
        return rows
    return rows.repartition(partition_count, *key)


def repartition_by_size(rows: DataFrame, *key: str) -> DataFrame:
    """Repartition by ``key``, targeting about ``PORTION_BYTES`` of source data per partition.

    Spark sizes shuffle partitions by input bytes and does not account for a later step that
    multiplies the rows and holds them in memory. The input is returned unchanged if its size is
    unknown or at most ``PORTION_BYTES`` per core.
    """
    leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    size_bytes = max(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )
    partition_count = math.ceil(size_bytes / PORTION_BYTES)
    if (
        size_bytes >= _UNKNOWN_BYTES
        or partition_count <= rows.sparkSession.sparkContext.defaultParallelism
    ):
        return rows
    return rows.repartition(partition_count, *key)


def with_optimizer_barrier(rows: DataFrame) -> DataFrame:
    """Insert a cheap generator that stops Spark from merging upstream and downstream steps.

    Otherwise the optimiser inlines a parsing expression into every later predicate that references
    its result, and code generation fuses several wide projections into one method. The JVM does not
    JIT-compile methods larger than 8000 bytes, which makes such a stage several times slower.
    """
    return rows.selectExpr("inline(array(struct(*)))")
