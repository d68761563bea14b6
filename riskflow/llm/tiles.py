"""Split skewed cells of a similarity join into bounded-size tiles that cover every pair.

The rows of a skewed cell are hash-partitioned into parts. Tile ``(low, high)`` receives two parts
and covers the pairs with one row in each; tile ``(part, part)`` covers the pairs within one part.
A cell no larger than two parts remains a single tile.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskflow.operators.joins import lookup_summary

TILE_KEYS = ("low_part", "high_part")


def replicate_to_tiles(
    df: DataFrame,
    cell_keys: Sequence[str],
    id_col: str,
    rows_per_part: int,
    host: str | None = None,
) -> DataFrame:
    """Replicate each row to every tile that needs it, adding ``part`` and ``TILE_KEYS`` columns.

    ``host`` optionally names a boolean column that is true for at least one row of every required
    pair. Non-host (guest) rows go into separate parts, which are never paired with each other.
    """
    is_host = F.col(host) if host else F.lit(True)

    def count_parts(condition: Column) -> Column:
        return F.ceil(F.count_if(condition) / rows_per_part).cast("int")

    skewed_cells = (
        df.groupBy(*cell_keys)
        .agg(
            F.count("*").alias("size"),
            count_parts(is_host).alias("host_parts"),
            count_parts(~is_host).alias("guest_parts"),
        )
        .filter(F.col("size") > 2 * rows_per_part)
        .drop("size")
    )
    host_parts = F.col("host_parts")
    guest_parts = F.col("guest_parts")
    id_hash = F.xxhash64(id_col)
    is_single_tile = host_parts.isNull()
    part = F.when(is_host, F.pmod(id_hash, host_parts)).otherwise(
        host_parts + F.pmod(id_hash, guest_parts)
    )
    n_replicas = (
        F.when(is_single_tile, 1)
        .when(is_host, host_parts + guest_parts)
        .otherwise(host_parts)
    )
    replicated = lookup_summary(df, skewed_cells, cell_keys).select(
        *df.columns,
        F.when(is_single_tile, 0).otherwise(part).cast("int").alias("part"),
        F.explode(F.when(n_replicas > 0, F.sequence(F.lit(0), n_replicas - 1))).alias(
            "partner"
        ),
    )
    tile_key_exprs = F.least("part", "partner"), F.greatest("part", "partner")
    return replicated.withColumns(dict(zip(TILE_KEYS, tile_key_exprs))).drop("partner")
