"""Tests that broadcast, shuffle and salted lookups return the same rows as a plain join."""

import pytest
from pyspark.sql import functions as F

from riskflow.operators import joins
from riskflow.sources.scratch import materialize
from tests.support import configured, get_plan_text, collect_sorted_tuples

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture(scope="module")
def facts(spark):
    """Return a skewed fact table where a third of the join keys are equal and a third are null."""
    key_expr = "CASE id % 3 WHEN 0 THEN 8 WHEN 1 THEN NULL ELSE id END AS key"
    return spark.range(0, 30_000, 1, 32).selectExpr("id", key_expr)


@pytest.fixture(scope="module")
def table(spark):
    return materialize(
        spark.range(0, 30_000, 4).selectExpr("id AS key", "-id AS value")
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(facts, table, how):
    salted_df = joins.salted_join(facts, table, ["key"], how, rows_per_salt=500)
    assert collect_sorted_tuples(salted_df) == collect_sorted_tuples(
        facts.join(table, "key", how), *salted_df.columns
    )


def test_salted_join_spreads_hot_keys_across_partitions(spark, facts, table):
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        salted_df = joins.salted_join(facts, table, ["key"], rows_per_salt=500)
        partition_ids_df = salted_df.select(
            "key", "value", F.spark_partition_id().alias("task")
        )
        assert (
            partition_ids_df.groupBy(*partition_ids_df.columns)
            .count()
            .agg(F.max("count"))
            .first()[0]
            < 5000
        )


@pytest.mark.parametrize("join", [joins.lookup, joins.lookup_summary, joins.lookup_few])
def test_lookup_table_is_broadcast_only_within_size_threshold(
    spark, facts, table, join
):
    broadcast_join_df = join(facts, table, ["key"])
    assert "BroadcastHashJoin" in get_plan_text(broadcast_join_df)
    with configured(spark, NO_BROADCAST):
        shuffle_join_df = join(facts, table, ["key"])
        assert "BroadcastHashJoin" not in get_plan_text(shuffle_join_df)
        assert collect_sorted_tuples(shuffle_join_df) == collect_sorted_tuples(
            broadcast_join_df
        )


@pytest.mark.parametrize("join", [joins.lookup, joins.lookup_summary, joins.lookup_few])
def test_small_file_over_row_limit_is_not_broadcast(facts, table, join, monkeypatch):
    monkeypatch.setattr(joins, "_NEGLIGIBLE_BYTES", 0)
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 100)
    assert "BroadcastHashJoin" not in get_plan_text(join(facts, table, ["key"]))
