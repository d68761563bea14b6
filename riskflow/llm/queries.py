"""Predefined corpus reports that run each operator on a full table and hash any large outputs.

Every function takes a Spark session and a directory of Parquet tables: ``documents``, ``labels``,
``pages`` and ``embeddings``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskflow.llm import (
    archive,
    bpe,
    byte_dedup,
    embedding_dedup,
    packing,
    phrase_dedup,
    quality,
    simhash,
    token_counts,
    top_k,
)
from riskflow.llm.repeats import total_length
from riskflow.llm.words import normalize_whitespace
from riskflow.sources.scratch import new_scratch_path
from riskflow.sources.tables import Tables

CONTEXT_TOKENS = 2048
QUERY_STRIDE = 20


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page as a WARC record, then read the records back and summarize them."""
    page_archive = archive.Archive(spark, new_scratch_path(spark, "archive"))
    page_archive.store_pages(Tables(spark, data_dir).read("pages"))
    return archive.summarize_pages(page_archive.resolved())


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    return bpe.round_trip(Tables(spark, data_dir).read("documents")).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context length."""
    counts = token_counts.count_tokens(Tables(spark, data_dir).read("documents"))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed training sequences, and its checksum."""
    return packing.pack(Tables(spark, data_dir).read("documents")).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether it was held out from training."""
    documents = Tables(spark, data_dir).read("documents")
    scored = quality.score(documents, quality_model(spark, data_dir))
    return scored.select("doc_id", _held_out().alias("held_out"), "score", "predicted")


def quality_model(spark: SparkSession, data_dir: str) -> quality.RuleEnsemble:
    """Train the quality classifier, holding out a third of the labels for evaluation."""
    tables = Tables(spark, data_dir)
    return quality.fit(
        tables.read("documents"), tables.read("labels").filter(~_held_out())
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its near-duplicate group."""
    groups = simhash.near_duplicates(Tables(spark, data_dir).read("documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate spans of at least 100 bytes and summarize the result per document."""
    return byte_dedup.remove_duplicate_bytes(
        Tables(spark, data_dir).read("documents")
    ).select(
        "doc_id",
        "n_bytes",
        total_length("removed").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 13+ words seen in earlier documents and summarize per document."""
    return phrase_dedup.remove_duplicate_passages(
        Tables(spark, data_dir).read("documents")
    ).select(
        "doc_id",
        "n_words",
        total_length("removed").alias("n_removed"),
        F.sha2(normalize_whitespace(F.col("kept")), 256).alias("kept_sha256"),
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's same-label near-duplicate count and the smallest id in its group."""
    return embedding_dedup.find_near_duplicates(
        Tables(spark, data_dir).read("embeddings")
    )


def best_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 20th embedding, return the top 20 other embeddings by integer inner product."""
    vectors = top_k.quantize(Tables(spark, data_dir).read("embeddings"))
    matches = top_k.search(vectors.filter(F.col("vec_id") % QUERY_STRIDE == 0), vectors)
    return matches.withColumn("score", F.col("score").try_cast("long"))


def _held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3).eqNullSafe(1)
