"""Bundle a micro-batch's rows into arrays by key, so stateful operators store fewer state rows.

``collect_list`` is unsuitable: it is itself stateful on a stream, and its arrays are unbounded.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUNDLE_ROWS = 1000
# Micro-batch size scales with the core count, so this also determines the typical bucket size.
_BUCKETS_PER_CORE = 64
_ARROW_BATCHES_PER_CHUNK = 50


def bundle_rows(
    df: DataFrame, key: Sequence[str], output_col: str, size: int = BUNDLE_ROWS
) -> DataFrame:
    """Group by ``key``, collecting the other columns into ``output_col`` arrays of up to ``size`` rows.

    Key columns must be non-null integers. Each row belongs to exactly one bundle, and a key may have
    several bundles. Keys are hashed into buckets, which tasks process in bounded chunks.
    """
    value_columns = df.drop(*key).columns

    def build_bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in itertools.batched(batches, _ARROW_BATCHES_PER_CHUNK):
            table = pa.Table.from_batches(chunk).sort_by(
                [(column, "ascending") for column in key]
            )
            key_values = np.stack([table[column].to_numpy() for column in key])
            is_bundle_start = np.arange(len(table)) % size == 0
            is_bundle_start[1:] |= (key_values[:, 1:] != key_values[:, :-1]).any(axis=0)
            offsets = np.flatnonzero(is_bundle_start)
            values = table.select(value_columns).to_struct_array().combine_chunks()
            bundles = pa.ListArray.from_arrays(np.append(offsets, len(table)), values)
            yield from table.select(key).take(offsets).append_column(
                output_col, bundles
            ).to_batches()

    num_buckets = _BUCKETS_PER_CORE * df.sparkSession.sparkContext.defaultParallelism
    output_schema = df.select(
        *key, F.array(F.struct(*value_columns)).alias(output_col)
    ).schema.toNullable()
    bucketed_df = df.withColumn("_bucket", F.pmod(F.xxhash64(*key), num_buckets))
    return bucketed_df.groupBy("_bucket").applyInArrow(build_bundles, output_schema)
