"""Tests that distributed ranks and running totals match a sort-based Python reference."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

from riskflow.operators import ranking
from riskflow.sources.scratch import store
from tests.support import make_df, get_plan_text, collect_sorted_tuples

SCHEMA = "id long, team string, score double, amount int"


def make_skewed_rows(count: int = 400) -> list[tuple]:
    """Generate rows with about half in one hot group, a null group key and mostly tied scores."""
    rng = random.Random(count)
    teams = ["hot"] * 6 + [None, "", "a", "b", "ｗ", "\U0001f600"]
    scores = [0.5] * 5 + [0.0, 1e-300, 0.1 + 0.2, 0.3, 1.0]
    return [
        (
            n * 7919 % 10007 - 5000,
            rng.choice(teams),
            rng.choice(scores),
            rng.randrange(3),
        )
        for n in range(count)
    ]


def sort_by_score(rows: list[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: (-row[2], row[0]))


def sort_columns() -> list:
    return [-F.col("score"), "id"]


def assert_running_totals(
    spark, rows: list[tuple], group_cols: list[str], num_partitions: int
) -> None:
    expected = []
    for team in {row[1] if group_cols else None for row in rows}:
        group_rows = sort_by_score(
            [row for row in rows if not group_cols or row[1] == team]
        )
        running_totals = list(itertools.accumulate(row[3] for row in group_rows))
        expected += [
            (row[0], i + 1, running_totals[i], running_totals[-1])
            for i, row in enumerate(group_rows)
        ]
    result_df = ranking.with_running_totals(
        make_df(spark, rows, SCHEMA).repartition(num_partitions),
        sort_columns(),
        {"place": F.lit(1), "so_far": F.col("amount")},
        group_cols,
        totals={"so_far": "total"},
    )
    assert collect_sorted_tuples(result_df, "id", "place", "so_far", "total") == sorted(
        expected
    )


@pytest.mark.usefixtures("short_ranges")
@pytest.mark.parametrize("by", [[], ["team"]])
@pytest.mark.parametrize("count, partitions", [(0, 1), (1, 1), (19, 4), (400, 17)])
def test_running_totals_across_ranges(spark, by, count, partitions):
    assert_running_totals(spark, make_skewed_rows(count), by, partitions)


@pytest.mark.parametrize("by", [[], ["team"]])
def test_running_totals_on_small_input(spark, by):
    assert_running_totals(spark, make_skewed_rows(), by, 3)


@pytest.mark.usefixtures("short_ranges")
def test_running_totals_are_exact_with_undersized_sample(spark, monkeypatch):
    monkeypatch.setattr(ranking, "MAX_SAMPLE_ROWS", 2)
    assert_running_totals(spark, make_skewed_rows(), ["team"], 3)


def test_hot_group_with_tied_scores_is_spread_across_partitions(spark):
    df = spark.range(240_000).selectExpr(
        "id", "IF(id % 3 = 0, -1, id % 999) team", "0.5 score"
    )
    ranked_df = ranking.with_rank(df, sort_columns(), ["team"]).withColumn(
        "task", F.spark_partition_id()
    )
    partition_stats_df = ranked_df.groupBy("task").agg(
        F.count("*").alias("rows"), F.max("rank").alias("last")
    )
    partition_sizes, max_ranks = zip(
        *collect_sorted_tuples(partition_stats_df, "rows", "last")
    )
    assert max(max_ranks) == 80_000
    assert max(partition_sizes) < 1.3 * 240_000 / 8


@pytest.mark.usefixtures("short_ranges")
@pytest.mark.parametrize("place", [0, 1, 50, 51, 400])
def test_nth_key_cutoff_selects_exactly_first_n_rows(spark, place):
    population = store(make_df(spark, make_skewed_rows(), SCHEMA))
    cutoff_key = ranking.nth_key(population, sort_columns(), place)
    top_df = population.rows.filter(ranking.sort_key(sort_columns()) <= cutoff_key)
    assert collect_sorted_tuples(top_df, "id") == sorted(
        (row[0],) for row in sort_by_score(make_skewed_rows())[:place]
    )


@pytest.mark.usefixtures("short_ranges")
def test_nth_key_preserves_microsecond_precision(spark):
    population = store(spark.range(50).selectExpr("timestamp_micros(id) AS at"))
    cutoff_key = ranking.nth_key(population, ["at"], 7)
    assert population.rows.filter(ranking.sort_key(["at"]) <= cutoff_key).count() == 7


@pytest.mark.usefixtures("short_ranges")
def test_following_rows_window_spans_block_boundaries(spark):
    rows, expected = make_skewed_rows(60), []
    for team in {row[1] for row in rows}:
        ids = [row[0] for row in sort_by_score(rows) if row[1] == team]
        expected += [(row_id, ids[i : i + 4]) for i, row_id in enumerate(ids)]
    result_df = ranking.with_following(
        make_df(spark, rows, SCHEMA),
        sort_columns(),
        ["team"],
        3,
        lambda window: {"pool": F.collect_list("id").over(window)},
    )
    assert collect_sorted_tuples(result_df, "id", "pool") == sorted(expected)


def test_large_top_n_ranks_hot_group_in_two_stages(spark):
    df = spark.range(0, 30_000, 1, 4).selectExpr("id", "id % 100 > 0 AS hot")
    top_df = ranking.top_n_per_group(df, [F.desc("id")], ["hot"], 1500, "place")
    expected = [
        (row_id, is_hot, rank)
        for is_hot in (False, True)
        for rank, row_id in enumerate(
            (n for n in range(30_000)[::-1] if (n % 100 > 0) == is_hot), 1
        )
        if rank <= 1500
    ]
    assert get_plan_text(top_df, "simple").count("Window [") == 2
    assert sorted(map(tuple, top_df.collect())) == sorted(expected)
