"""Running Arrow kernels in Spark tasks with bounded memory, and storing the steps between them."""

from __future__ import annotations

import io
import math
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import pairwise
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import riskflow
from riskflow.llm.arrays import changes
from riskflow.sources import scratch
from riskflow.sources.files import SharedPath

Columns = Mapping[str, Any]
Kernel = Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]]

SLICE_BYTES = 2**20
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_shipped_app_ids: set[str] = set()


def map_batches(rows: DataFrame, kernel: Kernel, schema: str | StructType) -> DataFrame:
    """``mapInArrow`` for a kernel that yields NumPy or Arrow columns by name."""
    ship_library(rows.sparkSession)
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in kernel(batches):
            arrays = [
                _as_arrow(columns[field.name], field.type) for field in arrow_schema
            ]
            yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)
        pa.default_memory_pool().release_unused()

    run.__name__ = kernel.__name__
    return rows.mapInArrow(run, schema)


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Whole rows, about ``limit`` bytes or list items of ``column`` at a time."""
    for batch in batches:
        values = batch[column]
        measure = (
            pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        )
        ends = np.cumsum(measure(values).fill_null(0).to_numpy(), dtype=np.int64)
        for start, stop in pairwise(
            [*np.flatnonzero(changes(ends // limit)), len(batch)]
        ):
            yield batch[start:stop]


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch],
    keys: Sequence[str],
    limit: int,
    weight: str | None = None,
) -> Iterator[pa.RecordBatch]:
    """Regroup rows that are sorted by ``keys`` so that no group is split.

    A batch is cut at the first change of group after ``limit`` rows, or that much ``weight``.
    """
    pending: list[pa.RecordBatch] = []
    for arrived in batches:
        batch = pa.concat_batches([*pending, arrived])
        if len(batch) == 0:
            continue
        firsts = np.flatnonzero(changes(*(numbers(batch, key) for key in keys)))
        weights = (
            np.ones(len(batch), np.int64) if weight is None else numbers(batch, weight)
        )
        before = (np.cumsum(weights, dtype=np.int64) - weights)[firsts]
        cuts = firsts[changes(before // limit)]
        for start, stop in pairwise(cuts):
            yield batch[start:stop]
        pending = [batch[cuts[-1] :]]
    yield from pending


def numbers(batch: pa.RecordBatch, column: str) -> np.ndarray:
    """A numeric or boolean column without nulls."""
    return batch[column].to_numpy(zero_copy_only=False)


def grouped(
    rows: DataFrame, keys: Sequence[str], tasks: float, *order: str
) -> DataFrame:
    """Bring equal ``keys`` together for ``whole_groups``, in at least ``tasks`` partitions.

    Adaptive execution would size the partitions by their bytes, which say little about the time
    that a kernel takes.
    """
    partitions = max(
        math.ceil(tasks), rows.sparkSession.sparkContext.defaultParallelism
    )
    return rows.repartition(partitions, *keys).sortWithinPartitions(*keys, *order)


def store_and_clean_shuffle(rows: DataFrame) -> scratch.Stored:
    """``scratch.store``, after which the shuffle files that led to the rows are freed.

    By default Spark frees them only when it happens to collect its garbage, so a job of several
    corpus-sized steps would hold the disk space of them all.
    """
    settings = rows.sparkSession.conf
    before = settings.get(_SHUFFLE_CLEANUP_CONF)
    settings.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return scratch.store(rows)
    finally:
        settings.set(_SHUFFLE_CLEANUP_CONF, before)


def ship_library(spark: SparkSession) -> None:
    """Let executors import this package, once per application."""
    context = spark.sparkContext
    package = Path(riskflow.__file__).parent
    # A package that is no folder came from --py-files, and so is with the executors already.
    if context.applicationId in _shipped_app_ids or not package.is_dir():
        return
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w") as archive:
        for source in sorted(package.rglob("*.py")):
            archive.writestr(
                str(source.relative_to(package.parent)), source.read_bytes()
            )
    target = SharedPath(
        spark, scratch.new_application_scratch_path(spark, "library") + ".zip"
    )
    target.create_bytes(content.getvalue())
    context.addPyFile(target.uri())
    _shipped_app_ids.add(context.applicationId)


def _as_arrow(values: Any, data_type: pa.DataType) -> pa.Array:
    if not isinstance(values, pa.Array):
        return pa.array(values, data_type)
    if values.type == pa.binary() and data_type == pa.string():
        # Like Spark, let a string hold bytes that are not valid UTF-8.
        return values.view(data_type)
    return values.cast(data_type)
