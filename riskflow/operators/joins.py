"""Joins that handle data skew, where one key accounts for a large share of the rows."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskflow.operators.layout import estimated_bytes
from riskflow.sources.scratch import store

MAX_BROADCAST_ROWS = 2_000_000
MAX_HOT_KEYS = 1000
MAX_SALTS = 4096
ROWS_PER_SALT = 25_000
ROWS_PER_GRID_LINE = 1000
_PROBE_FRACTION = 0.01
_NEGLIGIBLE_BYTES = 2**20


def lookup(
    facts: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``facts`` with a table that has at most one row per key.

    The table is broadcast if its file size is within ``spark.sql.autoBroadcastJoinThreshold`` and,
    since files can be highly compressed, its row count is within ``MAX_BROADCAST_ROWS``. Otherwise
    both sides are shuffled, and the hot keys of ``facts`` are salted.
    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    if _is_negligible(table) or (
        _is_broadcastable(table) and table.count() <= MAX_BROADCAST_ROWS
    ):
        return facts.join(F.broadcast(table), list(keys), how)
    return salted_join(facts, table, keys, how)


def lookup_summary(
    facts: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``facts`` with a per-key summary of a large table, as in ``lookup``.

    The optimiser cannot estimate how much an aggregation or filter reduces its input. Materializing
    the summary first gives its actual size, which usually avoids shuffling ``facts``.
    """
    if not _is_negligible(summary):
        summary, row_count = store(summary)
        if row_count > MAX_BROADCAST_ROWS or not _is_broadcastable(summary):
            return salted_join(facts, summary, keys, how)
    return facts.join(F.broadcast(summary), list(keys), how)


def lookup_few(facts: DataFrame, table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Run a left ``lookup`` for large ``facts`` that usually reference few keys of a growing table.

    A scan of just the join keys filters the table, so only matching rows need to be broadcast.
    """
    if _is_broadcastable(table):
        return lookup(facts, table, keys)
    referenced_df = table.join(facts.select(*keys).distinct(), list(keys), "left_semi")
    return lookup_summary(facts, referenced_df, keys)


def salted_join(
    facts: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Run a shuffle join that spreads each hot key of ``facts``, including null, over many tasks.

    Sampling only determines which keys to salt; every row is still joined. Matching rows of
    ``table`` are replicated once per salt, and all other keys use salt 0. A stream cannot be
    sampled and is joined without salting; its micro-batch size limits the skew.
    """
    if facts.isStreaming:
        return facts.join(table.hint("merge"), list(keys), how)
    salt_count = F.ceil(F.col("count") / (_PROBE_FRACTION * rows_per_salt))
    hot_keys_df, hot_key_count = store(
        facts.select(F.struct(*keys).alias("_hot_key"))
        .sample(_PROBE_FRACTION, seed=0)
        .groupBy("_hot_key")
        .count()
        .select(
            "_hot_key",
            F.least(salt_count, F.lit(MAX_SALTS)).cast("int").alias("_salts"),
        )
        .filter("_salts > 1")
        .orderBy(F.desc("_salts"))
        .limit(MAX_HOT_KEYS)
    )
    if hot_key_count == 0:
        return facts.join(table.hint("merge"), list(keys), how)

    def with_salt(df: DataFrame, salt_sql: str) -> DataFrame:
        joined_df = df.join(
            F.broadcast(hot_keys_df), F.struct(*keys) == F.col("_hot_key"), "left"
        )
        return joined_df.withColumn("_salt", F.expr(salt_sql)).drop(
            "_hot_key", "_salts"
        )

    # Salting by input partition also spreads duplicate rows, and is stable across task retries.
    left_df = with_salt(facts, "spark_partition_id() % coalesce(_salts, 1)")
    right_df = with_salt(table, "explode(sequence(0, coalesce(_salts, 1) - 1))")
    return left_df.join(right_df.hint("merge"), [*keys, "_salt"], how).drop("_salt")


def grid_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run a many-to-many inner join on low-cardinality keys.

    Each side is hashed into buckets along one axis of a grid and replicated along the other, so
    each cell is joined independently.
    """
    sides = store(left_df), store(right_df)
    bucket_counts = [
        min(math.isqrt(MAX_SALTS), side.row_count // ROWS_PER_GRID_LINE + 1)
        for side in sides
    ]

    def assign_cells(index: int) -> DataFrame:
        bucket = F.pmod(F.hash(*sides[index].rows.columns), F.lit(bucket_counts[index]))
        other_buckets = F.explode(
            F.sequence(F.lit(0), F.lit(bucket_counts[1 - index] - 1))
        )
        return sides[index].rows.select(
            "*", bucket.alias(f"_at{index}"), other_buckets.alias(f"_at{1 - index}")
        )

    return (
        assign_cells(0)
        .join(assign_cells(1), [*keys, "_at0", "_at1"])
        .drop("_at0", "_at1")
    )


def _is_negligible(table: DataFrame) -> bool:
    return estimated_bytes(table) <= _NEGLIGIBLE_BYTES and _is_broadcastable(table)


def _is_broadcastable(table: DataFrame) -> bool:
    sql_conf = table.sparkSession._jsparkSession.sessionState().conf()
    return estimated_bytes(table) <= sql_conf.autoBroadcastJoinThreshold()
