"""Helpers for embedding tables: DataFrames with an integer ``vec_id`` and numeric ``embedding``."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def vec_id() -> Column:
    return F.col("vec_id").cast("long").alias("vec_id")


def is_finite(vector: Column) -> Column:
    """Return whether a vector is non-empty and has no null, NaN or infinite components."""
    all_finite = F.forall(
        vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))
    )
    return F.coalesce(all_finite & (F.size(vector) > 0), F.lit(False))


def to_matrix(vectors: pa.Array, dtype: type = np.float64) -> np.ndarray:
    """Convert one or more equal-length vectors to a matrix with one row per vector."""
    return (
        vectors.flatten()
        .to_numpy(zero_copy_only=False)
        .astype(dtype)
        .reshape(len(vectors), -1)
    )


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return pairwise squared Euclidean distances between the rows of ``left`` and ``right``."""
    distances = left @ (-2 * right.T)
    distances += np.vecdot(left, left)[:, None]
    distances += np.vecdot(right, right)
    return distances
