"""Exact ranks and running totals over groups of any size.

A standard window sorts an entire group in one task. Here rows are range-partitioned by group and
then by sort keys, using sampled boundaries to balance the ranges. Each range is summed in its own
task, and a group that spans several ranges is offset by its totals from the preceding ones. Since
the sort keys are unique, neither a large group nor a heavily tied score can cause skew. Sampling
affects only the partition boundaries, never the result.
"""

from __future__ import annotations

import functools
import itertools
import math
import operator
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from riskflow.functions.literals import constant
from riskflow.sources.scratch import Stored, store

MIN_ROWS_PER_RANGE = 25_000
MAX_ROWS_PER_RANGE = 2_000_000
MAX_RANGES = 2**16
MAX_SAMPLE_ROWS = 1_000_000
NEIGHBOUR_BLOCK_ROWS = 10_000
_SAMPLES_PER_RANGE = 500
_NARROWINGS = 3
_RANGES_PER_NARROWING = 2000
_LONGEST_PUSHED_LIMIT = "spark.sql.optimizer.windowGroupLimitThreshold"

# Sort keys are embedded in later plans as JSON, whose default timestamp formats drop microseconds.
_EXACT_JSON = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

SortKeys = Sequence[Column | str]


def with_rank(
    rows: DataFrame | Stored,
    order_by: SortKeys,
    by: Sequence[str] = (),
    rank: str = "rank",
    size: str | None = None,
    population: Stored | None = None,
) -> DataFrame:
    """Add a 1-based row number per group and, optionally, the group's row count as ``size``."""
    return with_running_totals(
        rows, order_by, {rank: F.lit(1)}, by, size and {rank: size}, population
    )


def with_running_totals(
    rows: DataFrame | Stored,
    order_by: SortKeys,
    value_exprs: Mapping[str, Column],
    by: Sequence[str] = (),
    totals: Mapping[str, str] | None = None,
    population: Stored | None = None,
) -> DataFrame:
    """Add a per-group running total, including the current row, for each of ``value_exprs``.

    Args:
        rows: the input. It is read three times, so it is materialized first unless it already is.
        order_by: ascending sort keys, unique within a group. Negate a number to sort it descending.
        value_exprs: integer expressions to sum, keyed by output column name.
        by: the grouping columns; if empty, all rows form one group.
        totals: maps running total names to additional columns that hold the group's grand total.
        population: the same rows' groups, sort keys and values, if already materialized elsewhere.
            When provided, ``rows`` is read only once.
    """
    if population is None:
        population = rows if isinstance(rows, Stored) else store(rows)
        rows = population.rows
    sum_exprs = {name: F.sum(expr.cast("bigint")) for name, expr in value_exprs.items()}
    range_count = _range_count(population)
    if by and range_count == 1:
        partitioned_df = rows.selectExpr("*", "0 AS _range", "int(NULL) AS _edge")
        edges = []
    else:
        partitioner = _RangePartitioner(population, order_by, by, max(2, range_count))
        partitioned_df = partitioner.assign(rows).repartitionById(
            partitioner.count, "_range"
        )
        edges = partitioner.edge_sums(population.rows, sum_exprs)

    range_window = Window.partitionBy(*by, "_range").orderBy(*order_by)
    running_window = range_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = range_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    new_cols = {}
    for name, sum_expr in sum_exprs.items():
        offset, group_total = _range_offset_and_total(edges, name)
        new_cols[name] = F.zeroifnull(offset) + F.zeroifnull(
            sum_expr.over(running_window)
        )
        if totals and name in totals:
            new_cols[totals[name]] = F.coalesce(
                group_total, F.zeroifnull(sum_expr.over(full_window))
            )
    return partitioned_df.withColumns(new_cols).drop("_range", "_edge")


def nth_key(population: Stored, order_by: SortKeys, place: int) -> Column:
    """Return the ``sort_key`` at 1-based position ``place`` as a literal, or null for position 0.

    Rows are repeatedly split into ranges and counted to narrow the search to the range containing
    that position. Only the final, small range needs to be sorted.
    """
    for _ in range(_NARROWINGS):
        range_count = min(
            population.row_count // MIN_ROWS_PER_RANGE, _RANGES_PER_NARROWING
        )
        if range_count < 2:
            break
        partitioner = _RangePartitioner(population, order_by, (), range_count)
        range_sizes = (
            partitioner.assign(population.rows).groupBy("_range").count().collect()
        )
        for index, size in sorted(range_sizes):
            if place <= size:
                population = Stored(
                    population.rows.filter(partitioner.holds(index)), size
                )
                break
            place -= size
    first_n_df = population.rows.orderBy(*order_by).limit(place)
    nth_df = first_n_df.offset(max(place - 1, 0)).select(
        sort_key(order_by).alias("key")
    )
    json_rows = nth_df.select(F.to_json("key", _EXACT_JSON)).collect()
    return F.from_json(
        F.lit(json_rows[0][0] if json_rows else None).cast("string"),
        nth_df.schema[0].dataType,
    )


def top_n_per_group(
    rows: DataFrame, order_by: SortKeys, by: Sequence[str], count: int, rank: str
) -> DataFrame:
    """Return the top ``count`` rows per group, numbered in ``rank``; sort keys may be descending.

    Only a group's top rows from each input partition reach the final ranking, which avoids skew.
    Spark pushes small limits down automatically; larger ones need an extra shuffle.
    """

    def take_top_n(df: DataFrame, *partition_cols: str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return df.withColumn(rank, row_number).filter(F.col(rank) <= count)

    if count > int(rows.sparkSession.conf.get(_LONGEST_PUSHED_LIMIT)):
        rows = take_top_n(
            rows.withColumn("_origin", F.spark_partition_id()), *by, "_origin"
        )
    return take_top_n(rows.drop("_origin"), *by)


def with_following(
    rows: DataFrame,
    order_by: SortKeys,
    by: Sequence[str],
    following: int,
    columns: Callable[[WindowSpec], dict[str, Column]],
) -> DataFrame:
    """Add ``columns`` computed over each row and the next ``following`` rows of its group.

    Groups are split into blocks of consecutive ranks. The first rows of each block are replicated
    into the previous block, so every row's window frame is available within one task.
    """
    block_size = max(NEIGHBOUR_BLOCK_ROWS, following)
    primary_block_sql = f"(_rank - 1) DIV {block_size}"
    blocks_sql = f"explode(sequence(greatest(_rank - 1 - {following}, 0) DIV {block_size}, {primary_block_sql}))"
    window = (
        Window.partitionBy(*by, "_block").orderBy("_rank").rowsBetween(0, following)
    )
    return (
        with_rank(rows, order_by, by, "_rank")
        .withColumn("_block", F.expr(blocks_sql))
        .withColumns(columns(window))
        .filter(f"_block = {primary_block_sql}")
        .drop("_rank", "_block")
    )


def sort_key(order_by: SortKeys) -> Column:
    """Combine the sort keys into a single struct with the same ordering."""
    keys = (F.col(key) if isinstance(key, str) else key for key in order_by)
    return F.struct(*(key.alias(f"key{i}") for i, key in enumerate(keys)))


class _RangePartitioner:
    """Splits rows into ranges at quantiles of a sample of at most ``MAX_SAMPLE_ROWS`` rows."""

    def __init__(
        self, population: Stored, order_by: SortKeys, by: Sequence[str], count: int
    ) -> None:
        self._by = by
        self._key = sort_key([*by, *order_by])
        keys_df = population.rows.select(self._key.alias("key"))
        sample_size = min(
            count * _SAMPLES_PER_RANGE, MAX_SAMPLE_ROWS, population.row_count
        )
        quantile_sql = f"i -> get(keys, int(i * size(keys) / {count}))"
        bounds_json, bound_count = (
            keys_df.sample(sample_size / max(population.row_count, 1), seed=0)
            .selectExpr("sort_array(collect_list(key)) AS keys")
            .selectExpr(
                f"array_compact(transform(sequence(1L, {count - 1}), {quantile_sql})) AS bounds"
            )
            .select(F.to_json("bounds", _EXACT_JSON), F.size("bounds"))
            .first()
        )
        self._bounds = F.sort_array(
            F.from_json(F.lit(bounds_json), ArrayType(keys_df.schema[0].dataType))
        )
        self.count = bound_count + 1

    def assign(self, rows: DataFrame) -> DataFrame:
        """Add each row's ``_range``, and an ``_edge`` if its group may extend beyond that range.

        The edge is ``2r`` for the group at range ``r``'s lower bound and ``2r + 1`` at its upper.
        """
        assigned_df = rows.withColumns({"_key": self._key, "_range": F.lit(0)})
        range_id = F.col("_range")
        # Binary search for the number of boundaries at or below the key, one projection per bit.
        for bit in reversed(range((self.count - 1).bit_length())):
            at_or_above = F.col("_key") >= F.get(self._bounds, range_id + (2**bit - 1))
            assigned_df = assigned_df.withColumn(
                "_range", F.when(at_or_above, range_id + 2**bit).otherwise(range_id)
            )

        def matches_bound_group(index: Column) -> Column:
            bound = F.get(self._bounds, index)
            conditions = (
                bound[f"key{i}"].eqNullSafe(F.col(name))
                for i, name in enumerate(self._by)
            )
            return functools.reduce(operator.and_, conditions, bound.isNotNull())

        edge = F.when(matches_bound_group(range_id - 1), 2 * range_id).when(
            matches_bound_group(range_id), 2 * range_id + 1
        )
        return assigned_df.drop("_key").withColumn("_edge", edge)

    def holds(self, index: int) -> Column:
        """Return a predicate that matches rows in the range at ``index``."""
        out_of_range = (self._key < F.get(self._bounds, index - 1)) | (
            self._key >= F.get(self._bounds, index)
        )
        return ~F.coalesce(out_of_range, F.lit(False))

    def edge_sums(self, rows: DataFrame, sum_exprs: Mapping[str, Column]) -> list[Row]:
        """Collect each edge's sums and ``group``, sorted by edge; at most two rows per range."""
        bound = F.get(self._bounds, F.expr("shiftright(_edge - 1, 1)"))
        group = F.struct(F.lit(0), *(bound[f"key{i}"] for i in range(len(self._by))))
        edge_rows = (
            self.assign(rows)
            .groupBy("_edge")
            .agg(
                *(
                    F.zeroifnull(sum_expr).alias(name)
                    for name, sum_expr in sum_exprs.items()
                )
            )
            .withColumn("group", group)
            .collect()
        )
        return sorted(edge for edge in edge_rows if edge["_edge"] is not None)


def _range_count(population: Stored) -> int:
    """Choose a range count that limits range size and uses all cores if there are enough rows."""
    parallelism = population.rows.sparkSession.sparkContext.defaultParallelism
    task_waves = math.ceil(population.row_count / (parallelism * MAX_ROWS_PER_RANGE))
    return max(
        1,
        min(
            task_waves * parallelism,
            population.row_count // MIN_ROWS_PER_RANGE,
            MAX_RANGES,
        ),
    )


def _range_offset_and_total(edges: list[Row], name: str) -> tuple[Column, Column]:
    """Return the group's sum over preceding ranges and over all ranges, for rows with an edge."""
    length = edges[-1]["_edge"] + 1 if edges else 0
    offsets, group_totals = [0] * length, [0] * length
    for _, group_edges in itertools.groupby(edges, key=lambda edge: edge["group"]):
        sums = {edge["_edge"]: edge[name] for edge in group_edges}
        total = sum(sums.values())
        for index, offset in zip(sums, itertools.accumulate(sums.values(), initial=0)):
            offsets[index], group_totals[index] = offset, total
    return (
        F.get(constant(offsets, "array<bigint>"), "_edge"),
        F.get(constant(group_totals, "array<bigint>"), "_edge"),
    )
