"""Tests that query results do not depend on executor-local state."""

import pytest

from riskflow.queries.catalog import build_catalog
from tests.support import assert_same_rows


def simulate_executor_loss(spark) -> None:
    """Drop all shuffle output and cached blocks, as Spark does when their host is lost."""
    spark_env = spark._jsc.sc().env()
    block_manager = spark_env.blockManager()
    spark_env.mapOutputTracker().removeOutputsOnHost(
        block_manager.blockManagerId().host()
    )
    for rdd_id in spark._jsc.getPersistentRDDs().keySet().toArray():
        block_manager.removeRdd(rdd_id)


@pytest.mark.usefixtures("short_ranges")
@pytest.mark.parametrize(
    "name", ["rank_by_suspicion", "balanced_training_samples", "fetch_capped_items"]
)
def test_recomputed_partitions_contain_same_rows(spark, odd, name):
    result_df = build_catalog()[name](spark, odd.folder)
    expected = result_df.toArrow()
    simulate_executor_loss(spark)
    assert_same_rows(result_df.toArrow(), expected)
