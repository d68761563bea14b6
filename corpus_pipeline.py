"""Pipeline that turns raw documents into packed training sequences.

Low-quality documents are filtered out first to reduce the input to the more expensive stages. The
pipeline then keeps one document per near-duplicate group, keeps only the first occurrence of each
repeated passage, and packs the remaining text into sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskflow.llm import packing, phrase_dedup, quality, simhash
from riskflow.llm.queries import quality_model
from riskflow.sources.scratch import new_scratch_path, scratch_scope
from riskflow.sources.tables import Tables


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with the quality classifier trained on the labels in ``sf_dir``."""
    return quality.filter_by_quality(docs, quality_model(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each SimHash group."""
    return simhash.deduplicate(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that occur in earlier documents and update ``n_chars`` if present."""
    deduplicated_df = phrase_dedup.deduplicate(docs)
    if "n_chars" not in docs.columns:
        return deduplicated_df
    return deduplicated_df.withColumn(
        "n_chars", F.coalesce(F.length("text"), "n_chars")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into training sequence segments and add a CRC32 checksum of their ``ids``."""
    return packing.pack(docs).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", remove_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet."""
    docs = Tables(spark, sf_dir).read("documents")
    for name, stage in STAGES:
        output_path = new_scratch_path(spark, name)
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(output_path)
        docs = spark.read.parquet(output_path)
    return docs
