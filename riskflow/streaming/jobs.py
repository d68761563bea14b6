"""Shared streaming job infrastructure: query startup and a log with one entry per micro-batch.

Late and duplicate records can arrive at any time and no data may be lost, so a watermark cannot be
used to expire state. Permanent state (seen ids, buffered join rows) is therefore keyed state in
RocksDB: it is stored on disk, and each batch reads only its own keys and writes only its changes.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from riskflow.sources.scratch import materialize, scratch_scope
from riskflow.sources.versions import Version, VersionedFolder

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_STATE_CONF = {
    f"{_STATE_STORE_PREFIX}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.boundedMemoryUsage": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
}


def create_checkpointed_writer(
    stream_df: DataFrame, path: str, interval: str | None
) -> DataStreamWriter:
    """Create a checkpointed writer that triggers every ``interval``, or ``availableNow`` if unset."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return stream_df.writeStream.option(
        "checkpointLocation", f"{path}/checkpoint"
    ).trigger(**trigger)


class MicroBatchJob(ABC):
    """Base class for ``foreachBatch`` jobs that write their output under ``path``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")

    @abstractmethod
    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. The last batch may be replayed after a restart."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start or restart the job."""
        return self._writer(stream_df, interval).start()

    def folder(self, name: str) -> VersionedFolder:
        return VersionedFolder(self.spark, f"{self.path}/{name}")

    def _writer(self, stream_df: DataFrame, interval: str | None) -> DataStreamWriter:
        def handle_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.spark):
                self.handle(batch_df, batch_id)

        return create_checkpointed_writer(stream_df, self.path, interval).foreachBatch(
            handle_with_cleanup
        )


class ExactlyOnceJob(MicroBatchJob):
    """A job that commits all outputs of a micro-batch as one log entry, exactly once."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self.log = self.folder("batches")

    @abstractmethod
    def write_entry(self, batch_df: DataFrame, entry: Version) -> None:
        """Write a new micro-batch's tables to ``entry``, which is not yet visible in ``self.log``."""

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        latest_entry = self.log.latest()
        if latest_entry is None or latest_entry.facts["batch_id"] < batch_id:
            with self.log.draft(batch_id=batch_id) as entry:
                self.write_entry(batch_df, entry)

    def read(self, table: str) -> DataFrame:
        """Read an append-only table across all committed batches."""
        return self.log.read_all(table, self.log.require().read(table).schema.toDDL())

    def add_up(
        self,
        entry: Version,
        counts_df: DataFrame,
        table: str,
        group_cols: Sequence[str],
    ) -> None:
        """Add ``counts_df`` to the previous entry's running totals and write them to ``entry``."""
        if latest_entry := self.log.latest():
            sum_exprs = [
                F.sum(name).alias(name) for name in counts_df.drop(*group_cols).columns
            ]
            counts_df = (
                latest_entry.read(table)
                .unionByName(counts_df)
                .groupBy(*group_cols)
                .agg(*sum_exprs)
            )
        entry.write(counts_df, table)


class StatefulJob(ExactlyOnceJob):
    """A job that first applies a stateful transformation, such as deduplication, to its input."""

    @abstractmethod
    def fresh(self, stream_df: DataFrame) -> DataFrame:
        """Apply the stateful transformation, emitting each row for ``write_entry`` once."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        with _use_rocksdb_state_store(self.spark):
            return super().start(self.fresh(stream_df), interval)

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        # Evaluating the batch updates the state store, so do it exactly once, even on a replay.
        super().handle(materialize(batch_df), batch_id)


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply RocksDB state store defaults without overriding user settings.

    A query copies the session config at startup. Each shuffle partition opens its own state
    stores, so the default is one partition per core.
    """
    num_cores = spark.sparkContext.defaultParallelism
    defaults = _ROCKSDB_STATE_CONF | {"spark.sql.shuffle.partitions": str(num_cores)}
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
