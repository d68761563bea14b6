"""Tests that streaming jobs match batch results regardless of micro-batching or restarts."""

from itertools import product
from pathlib import Path
from unittest import mock

import numpy as np
import pyarrow.parquet as pq
import pytest

from riskflow.errors import VersionNotServableError
from riskflow.models import stored
from riskflow.queries import streams_sql
from riskflow.settings import MODEL_NAME
from riskflow.sources.tables import Tables
from riskflow.sources.versions import VersionedFolder
from riskflow.streaming import monitoring, production, serving
from tests.support import (
    assert_same_rows,
    configured,
    connect_duckdb,
    collect_sorted_tuples,
)

NUM_DELIVERIES = 3


class StreamFeeder:
    """Feeds tables to a streaming job in shuffled batches, restarting the job for each batch."""

    def __init__(
        self, source: Tables, folder: Path, deliveries: int = NUM_DELIVERIES
    ) -> None:
        self.deliveries = deliveries
        self.source = source
        self.inbox = Tables(source.spark, str(folder / "inbox"))
        self.output = str(folder / "job")

    def deliver(self, table: str, part_index: int) -> int:
        arrow_table = pq.read_table(self.source.path(table))
        row_indices = np.random.default_rng(0).permutation(len(arrow_table))[
            part_index :: self.deliveries
        ]
        folder = Path(self.inbox.path(table))
        folder.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            arrow_table.take(row_indices), folder / f"part-{part_index}.parquet"
        )
        return len(row_indices)

    def forget_commit(self, batch_id: int) -> None:
        """Delete the batch's commit marker from the checkpoint so Spark replays it on restart."""
        for marker in Path(self.output, "checkpoint", "commits").glob(f"*{batch_id}*"):
            marker.unlink()

    def run(self, job_class, tables: list[str], *job_args):
        """Run a job over all batches, replaying the second batch once."""
        for part_index in range(self.deliveries):
            for table in tables:
                self.deliver(table, part_index)
            job = job_class(self.inbox.spark, self.output, *job_args)
            streams = [self.inbox.stream(table) for table in tables]
            stream = job.interleave(*streams) if len(streams) > 1 else streams[0]
            job.start(stream).awaitTermination()
            if part_index == 1:
                self.forget_commit(1)
        return job

    def assert_equals_sql(self, result_df, sql: str) -> None:
        assert_same_rows(
            result_df.toArrow(),
            connect_duckdb(self.source.folder).sql(sql).to_arrow_table(),
        )


@pytest.fixture
def feed(odd, tmp_path) -> StreamFeeder:
    return StreamFeeder(odd, tmp_path)


def test_scoring(feed, odd):
    job = feed.run(production.Scorer, ["prod_items"], odd, MODEL_NAME, 1)
    scores_df = job.scores().drop("model_name", "version")
    feed.assert_equals_sql(scores_df, streams_sql.STREAM_SCORE_PRODUCTION)


def test_scoring_does_not_start_with_an_unknown_version(spark, feed, odd):
    job = production.Scorer(spark, feed.output, odd, MODEL_NAME, 10**6)
    with pytest.raises(VersionNotServableError):
        job.start(odd.stream("prod_items"))


def test_ingestion(feed, odd):
    job = feed.run(production.Ingestion, ["prod_items"])
    feed.assert_equals_sql(job.daily_counts(), streams_sql.STREAM_INGEST_PRODUCTION)
    assert collect_sorted_tuples(job.read("rows")) == collect_sorted_tuples(
        odd.production(keep=["submitted_at"])
    )


def test_training_table(feed, odd):
    job = feed.run(production.TrainingTable, ["prod_items"], odd.base())
    feed.assert_equals_sql(job.table.read(), streams_sql.STREAM_REFRESH_TRAINING_TABLE)


def test_running_scaler(feed, odd):
    job = feed.run(production.RunningScaler, ["prod_items"], odd.base())
    feed.assert_equals_sql(job.scaler(), streams_sql.STREAM_SCALER_UPDATE)


def test_endpoint(feed, odd):
    job = feed.run(serving.Endpoint, ["serving_requests"], odd)
    feed.assert_equals_sql(job.daily_counts(), streams_sql.STREAM_SERVE_INVOCATIONS)
    unscored_df = job.read("responses").filter("outcome <> 'ok'").distinct()
    assert collect_sorted_tuples(
        job.read("refused"), "request_id"
    ) == collect_sorted_tuples(unscored_df, "request_id")


def test_daily_metrics(feed):
    job = feed.run(monitoring.DailyMetrics, ["score_log"])
    feed.assert_equals_sql(job.metrics(), streams_sql.STREAM_DAILY_METRICS)


def test_review_queues(feed):
    job = feed.run(monitoring.ReviewQueues, ["score_log"])
    feed.assert_equals_sql(job.table.read(), streams_sql.STREAM_TOP_SUSPECTS)


def test_flip_alerts(feed):
    job = feed.run(monitoring.FlipAlerts, ["score_log", "trusted_labels"])
    feed.assert_equals_sql(job.read("alerts"), streams_sql.STREAM_CONFIRM_FLIPS)


@pytest.mark.parametrize("kind", ["daily", "alerts", "endpoint"])
def test_handles_late_data_without_reading_previous_output(spark, odd, tmp_path, kind):
    feed = StreamFeeder(odd, tmp_path, deliveries=30 if kind == "daily" else 8)
    job, tables = {
        "daily": (monitoring.DailyMetrics(spark, feed.output), ["score_log"]),
        "alerts": (
            monitoring.FlipAlerts(spark, feed.output),
            ["score_log", "trusted_labels"],
        ),
        "endpoint": (serving.Endpoint(spark, feed.output, odd), ["serving_requests"]),
    }[kind]
    for table, part_index in product(tables, range(feed.deliveries)):
        feed.deliver(table, part_index)
    streams = [feed.inbox.stream(table, files_per_batch=1) for table in tables]
    with (
        configured(spark, {"spark.sql.shuffle.partitions": "2"}),
        mock.patch.object(VersionedFolder, "read_all", side_effect=AssertionError),
        mock.patch.object(stored, "load", wraps=stored.load) as load_spy,
    ):
        query = job.start(job.interleave(*streams) if kind == "alerts" else streams[0])
        query.awaitTermination()

    assert len(query.recentProgress) == feed.deliveries
    for progress in query.recentProgress:
        for state_operator in progress.stateOperators:
            assert (
                state_operator.customMetrics["rocksdbGetCount"]
                <= 10 * progress.numInputRows
            )
    loaded_uris = [uri for call in load_spy.call_args_list for uri in call.args[1]]
    assert len(loaded_uris) == len(set(loaded_uris))
    if kind == "daily":
        feed.assert_equals_sql(job.metrics(), streams_sql.STREAM_DAILY_METRICS)
    elif kind == "alerts":
        feed.assert_equals_sql(job.read("alerts"), streams_sql.STREAM_CONFIRM_FLIPS)
    else:
        feed.assert_equals_sql(job.daily_counts(), streams_sql.STREAM_SERVE_INVOCATIONS)


def test_current_metrics(feed):
    job = feed.run(monitoring.CurrentMetrics, ["run_metrics"])
    feed.assert_equals_sql(job.table.read(), streams_sql.STREAM_UPSERT_RUN_METRICS)
