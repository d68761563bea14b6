"""Helpers for embedding identifiers and small Python values in query plans."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Mapping
from decimal import Decimal
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def to_decimal(ratio: float) -> Decimal:
    """Convert a ratio to a Decimal via its string form, so that ``0.3 * 15`` is exactly 4.5."""
    return Decimal(str(ratio))


def constant(value: Any, data_type: str) -> Column:
    """Build a nested literal in one call; the optimiser constant-folds it before execution."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating an expensive ``value`` only once even if it is reused."""
    return F.get(F.transform(F.array(value), func), 0)


def create_small_df(
    spark: SparkSession, records: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a small single-partition DataFrame that can be read without a Python worker."""
    records_array = constant(list(records), f"array<struct<{schema}>>")
    return spark.range(0, 1, 1, 1).select(F.inline(records_array))
