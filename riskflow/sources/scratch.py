"""Intermediate tables in the cluster's shared checkpoint folder.

A materialized table truncates lineage, survives executor loss and, unlike a cached one, lets
later scans read only the columns they need.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from riskflow.errors import RiskflowError
from riskflow.sources.files import SharedPath

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)
_application_folders: dict[str, str] = {}


class Stored(NamedTuple):
    """A DataFrame that is cheap to re-read, and its row count."""

    rows: DataFrame
    row_count: int


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; only a local session may leave it unset."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder is None:
        if not sc.master.startswith("local"):
            raise RiskflowError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="riskflow-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path that is deleted when the enclosing ``scratch_scope`` or application ends."""
    return f"{_scope.get() or _get_application_folder(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def new_application_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path that lasts until the application ends, even inside a ``scratch_scope``."""
    return f"{_get_application_folder(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch tables created in the block on exit. Long-running jobs need this to free storage."""
    path = new_scratch_path(spark, "scope")
    folder = SharedPath(spark, path).create_temporary_folder()
    token = _scope.set(path)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.remove()


def store(rows: DataFrame) -> Stored:
    """Materialize ``rows`` to a scratch table, counting them in the same pass."""
    spark = rows.sparkSession
    path = new_scratch_path(spark, "table")
    observation = Observation()
    rows.observe(observation, F.count("*").alias("rows")).write.parquet(path)
    return Stored(spark.read.schema(rows.schema).parquet(path), observation.get["rows"])


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table and return a DataFrame that reads from it."""
    return store(rows).rows


@contextmanager
def detached(rows: DataFrame) -> Iterator[DataFrame]:
    """Yield a temporary checkpoint of ``rows`` with the same partitions and order but no lineage.

    Every task that reads a cached table still deserializes the underlying plan and reports all of
    its metrics. That adds up in a loop of many short jobs; a checkpoint avoids both costs.
    """
    get_checkpoint_folder(rows.sparkSession)
    checkpointed_df = rows.checkpoint()
    # Spark creates a dedicated folder for this checkpoint and would not clean it up.
    checkpoint_path = (
        checkpointed_df._jdf.queryExecution().analyzed().rdd().getCheckpointFile().get()
    )
    folder = SharedPath(rows.sparkSession, checkpoint_path).as_temporary_folder()
    try:
        yield checkpointed_df
    finally:
        folder.remove()


def _get_application_folder(spark: SparkSession) -> str:
    app_id = spark.sparkContext.applicationId
    if app_id not in _application_folders:
        path = f"{get_checkpoint_folder(spark)}/riskflow-{uuid.uuid4().hex}"
        SharedPath(spark, path).create_temporary_folder()
        _application_folders[app_id] = path
    return _application_folders[app_id]
