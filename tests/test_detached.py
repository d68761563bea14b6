"""Test the checkpointing that truncates input lineage for the many short jobs run during boosting."""

from pathlib import Path

import pytest
from riskflow.sources import scratch
from tests.support import collect_sorted_tuples
from tests.test_models import points


def test_detached_preserves_row_positions_and_deletes_only_its_own_checkpoint(spark):
    def list_checkpoints() -> set[Path]:
        return set(Path(scratch.get_checkpoint_folder(spark)).glob("*/rdd-*"))

    input_df = spark.range(100).repartition(3, "id").sortWithinPartitions("id")
    position_exprs = "id", "monotonically_increasing_id()"
    initial_checkpoints = list_checkpoints()
    with scratch.detached(input_df) as checkpointed_df:
        with pytest.raises(InterruptedError), scratch.detached(input_df):
            assert len(list_checkpoints() - initial_checkpoints) == 2
            raise InterruptedError
        assert collect_sorted_tuples(
            checkpointed_df.selectExpr(*position_exprs)
        ) == collect_sorted_tuples(input_df.selectExpr(*position_exprs))
    assert list_checkpoints() == initial_checkpoints
