"""Helpers for document tables: any DataFrame with an integer ``doc_id`` and a ``text`` column."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskflow.functions.literals import quoted
from riskflow.llm.words import text_or_empty
from riskflow.operators.layout import repartition_small_input


def doc_id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def texts(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text`` (empty if null), partitioned for expensive per-row work."""
    return repartition_small_input(
        documents.select(doc_id(), text_or_empty().alias("text"))
    )


def unicode_texts(documents: DataFrame) -> DataFrame:
    """Return ``texts`` with invalid UTF-8 bytes replaced by U+FFFD."""
    return texts(documents).withColumn("text", F.make_valid_utf8("text"))


def row_as_struct(documents: DataFrame) -> Column:
    """Wrap all columns in a struct to avoid name collisions with an operator's own columns."""
    return F.struct(*map(quoted, documents.columns))
