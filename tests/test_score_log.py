"""Tests for partitioning a large score log across tasks."""

from riskflow.operators import layout
from riskflow.sources import score_log
from tests.support import collect_sorted_tuples


def test_partition_size_stays_bounded_as_log_grows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(layout, "PORTION_BYTES", 2**14, raising=False)
    columns = [
        "id AS score_id",
        "int(id % 2) fraud_bool",
        "rand(1) p_forest",
        "rand(2) p_boosted",
    ]
    max_partition_sizes = []
    for count in (10_000, 40_000):
        scores_df = spark.range(0, count, 1, 1).selectExpr(*columns)
        scores_df.union(scores_df).write.parquet(f"{tmp_path}/{count}")
        predictions_df = score_log.predictions(
            spark.read.parquet(f"{tmp_path}/{count}")
        )
        counts_df = (
            predictions_df.selectExpr("spark_partition_id() AS task")
            .groupBy("task")
            .count()
        )
        partition_sizes = [size for _, size in collect_sorted_tuples(counts_df)]
        assert sum(partition_sizes) == 2 * count
        max_partition_sizes.append(max(partition_sizes))
    assert max_partition_sizes[1] < 1.3 * max_partition_sizes[0]
