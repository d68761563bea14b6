"""Tests that corpus results do not depend on executor-local state."""

from __future__ import annotations

import pytest

from riskflow.llm import queries
from tests.support import assert_same_rows
from tests.test_lost_executors import simulate_executor_loss


@pytest.mark.parametrize(
    "report", [queries.packed_pieces, queries.repeated_passages, queries.best_matches]
)
def test_results_are_unchanged_after_executor_loss(spark, data_root, report):
    result_df = report(spark, str(data_root / "sf0.001"))
    expected = result_df.toArrow()
    simulate_executor_loss(spark)
    assert_same_rows(result_df.toArrow(), expected)
