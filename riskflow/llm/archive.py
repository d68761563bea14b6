"""A content-addressed web archive.

    <folder>/payloads   deduplicated payloads, keyed and bucketed by SHA-256
    <folder>/records    each record's raw header and the content address of its payload
    <folder>/layout.json

Records are reconstructed by joining headers to payloads. Since the payloads are bucketed, only the
small headers are shuffled. The few payloads shared by very many records use a separate salted join
to avoid skew. Each payload is verified against its content address on every read.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskflow.errors import MissingInputError
from riskflow.llm import warc
from riskflow.llm.words import text_or_empty
from riskflow.operators.joins import lookup_summary
from riskflow.sources.files import SharedPath
from riskflow.sources.scratch import materialize

RECORDS_PER_SALT = 128
UNKNOWN_DATE = "1970-01-01T00:00:00Z"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_PAYLOAD_SCHEMA = "address string, payload binary, uses long"
_RECORD_SCHEMA = (
    "record_id string, head binary, address string, holds_payload boolean, salt int"
)


@dataclass(frozen=True)
class Archive:
    """A write-once archive directory, considered complete only when ``layout.json`` exists."""

    spark: SparkSession
    folder: str
    records_per_salt: int = RECORDS_PER_SALT

    def store(self, records: DataFrame) -> Archive:
        """Archive WARC records, e.g. from ``warc.read_files``. Null bytes are treated as empty."""
        header, payload = (
            F.coalesce(name, F.lit(b"")).alias(name) for name in ("head", "payload")
        )
        hashed_df = records.select("record_id", header, payload).withColumn(
            "address", _content_address()
        )
        num_buckets = self._write_payloads(hashed_df)
        headers_df = materialize(
            hashed_df.drop("payload").withColumn("holds_payload", F.lit(True))
        )
        return self._write_records(headers_df, num_buckets)

    def store_pages(self, pages: DataFrame, crawled_at: str = UNKNOWN_DATE) -> Archive:
        """Archive one record per row of ``page_id``, ``url`` and ``html``.

        The payload is the UTF-8 encoded HTML, of any length; null is treated as empty. Among pages
        with identical payloads, the one with the smallest id becomes a ``response`` record and the
        others become ``revisit`` records that refer to it. A page with a null id cannot be
        referenced and is always a response; a null URL defaults to ``about:blank``. Duplicate rows
        produce duplicate records. Other columns are ignored.
        """
        payload = text_or_empty("html").cast("binary").alias("payload")
        hashed_df = pages.select(F.col("page_id").cast("long"), "url", payload)
        hashed_df = hashed_df.withColumn("address", _content_address())
        num_buckets = self._write_payloads(hashed_df)
        metadata_df = materialize(
            hashed_df.select(
                "page_id",
                "url",
                "address",
                F.length("payload").alias("payload_bytes"),
                warc.sha1_base32(F.col("payload")).alias("payload_digest"),
            )
        )
        originals_df = (
            metadata_df.groupBy("address")
            .agg(F.min("page_id").alias("original"), F.max("page_id").alias("last"))
            .filter("original < last")
        )
        metadata_df = lookup_summary(
            metadata_df, originals_df.drop("last"), ["address"]
        )
        metadata_df = metadata_df.withColumn(
            "refers_to", F.expr("IF(original < page_id, original, NULL)")
        )
        headers_df = metadata_df.select(
            _record_id(F.col("page_id")).alias("record_id"),
            _build_page_header(crawled_at).alias("head"),
            "address",
            F.col("refers_to").isNull().alias("holds_payload"),
        )
        return self._write_records(headers_df, num_buckets)

    def records(self) -> DataFrame:
        """Return the original ``record_id``, ``head`` and ``payload`` for ``warc.write_files``."""
        payload = F.when(F.col("holds_payload"), F.col("payload")).otherwise(F.lit(b""))
        return self.resolved().select("record_id", "head", payload.alias("payload"))

    def resolved(self) -> DataFrame:
        """Like ``records``, but revisits from ``store_pages`` include the payload they reference.

        ``holds_payload`` is false for those rows. A corrupt or missing payload raises an error.
        """
        layout_path = SharedPath(self.spark, f"{self.folder}/layout.json")
        if not layout_path.exists():
            raise MissingInputError(f"no finished archive at {self.folder}")
        layout = json.loads(layout_path.read_text())
        records_per_salt = layout["records_per_salt"]
        payloads_df = self._payloads(layout["buckets"]).withColumn(
            "payload",
            _payload_or_raise(_content_address() != F.col("address"), "damaged"),
        )
        salts = F.explode(F.sequence(F.lit(0), _salts(records_per_salt) - 1))
        skewed_df = payloads_df.filter(F.col("uses") > records_per_salt).withColumn(
            "salt", salts
        )
        unskewed_df = payloads_df.filter(F.col("uses") <= records_per_salt)
        headers_df = self.spark.read.schema(_RECORD_SCHEMA).parquet(
            f"{self.folder}/records"
        )
        # Build the hash table on the headers so each bucket's payloads are streamed without a sort.
        unsalted_df = (
            headers_df.filter("salt IS NULL")
            .hint("shuffle_hash")
            .join(unskewed_df, "address", "left")
        )
        salted_df = headers_df.filter("salt IS NOT NULL").join(
            skewed_df.hint("merge"), ["address", "salt"], "left"
        )
        payload = _payload_or_raise(F.col("payload").isNull(), "lost").alias("payload")
        return unsalted_df.unionByName(salted_df).select(
            "record_id", "head", payload, "holds_payload"
        )

    def _write_payloads(self, hashed_df: DataFrame) -> int:
        """Write the deduplicated payloads and return the number of buckets.

        Duplicates are combined map-side before the single shuffle, which also buckets the data.
        """
        num_buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        distinct_df = hashed_df.groupBy("address").agg(
            F.first("payload").alias("payload"), F.count("*").alias("uses")
        )
        writer = distinct_df.write.bucketBy(num_buckets, "address")
        with self._table_name() as name:
            writer.saveAsTable(
                name, "parquet", path=self._payload_uri(), compression="zstd"
            )
        return num_buckets

    def _write_records(self, headers_df: DataFrame, num_buckets: int) -> Archive:
        skewed_df = self._payloads(num_buckets).filter(
            F.col("uses") > self.records_per_salt
        )
        headers_df = lookup_summary(
            headers_df, skewed_df.select("address", "uses"), ["address"]
        )
        salt = F.pmod(F.xxhash64("head"), _salts(self.records_per_salt)).cast("int")
        headers_df.withColumn("salt", salt).drop("uses").write.parquet(
            f"{self.folder}/records", compression="zstd"
        )
        layout = {"buckets": num_buckets, "records_per_salt": self.records_per_salt}
        SharedPath(self.spark, f"{self.folder}/layout.json").create_text(
            json.dumps(layout)
        )
        return self

    def _payloads(self, num_buckets: int) -> DataFrame:
        location = self._payload_uri().replace("'", r"\'")
        with self._table_name() as name:
            self.spark.sql(
                f"CREATE TABLE {name} ({_PAYLOAD_SCHEMA}) USING parquet "
                f"CLUSTERED BY (address) INTO {num_buckets:d} BUCKETS LOCATION '{location}'"
            )
            return self.spark.table(name)

    def _payload_uri(self) -> str:
        return SharedPath(self.spark, f"{self.folder}/payloads").qualified()

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a unique table name and drop the table on exit.

        Spark only supports bucketing on catalog tables. Dropping an external table keeps its files.
        """
        name = f"archive_payloads_{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")


def summarize_pages(resolved_df: DataFrame) -> DataFrame:
    """Return the page metadata, payload size and SHA-1 of each record from ``store_pages``."""
    header = F.col("head")
    return resolved_df.select(
        warc.field(header, "Page-ID").cast("long").alias("page_id"),
        F.length("payload").cast("long").alias("payload_bytes"),
        warc.sha1_base32(F.col("payload")).alias("payload_digest"),
        warc.field(header, "WARC-Type").alias("record_type"),
        warc.field(header, "Refers-To-Page-ID").cast("long").alias("refers_to"),
    )


def _content_address() -> Column:
    return F.sha2("payload", 256)


def _salts(records_per_salt: int) -> Column:
    return F.ceil(F.col("uses") / records_per_salt).cast("int")


def _payload_or_raise(is_invalid: Column, reason: str) -> Column:
    message = F.concat(F.lit(f"the archive has a {reason} payload at "), "address")
    return F.when(is_invalid, F.raise_error(message)).otherwise(F.col("payload"))


def _record_id(page_id: Column) -> Column:
    """Build a name-based UUID from the page id and content hash, stable across task retries."""
    digest = F.md5(F.concat_ws(":", page_id, "address"))
    return F.regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _build_page_header(crawled_at: str) -> Column:
    is_revisit = F.col("refers_to").isNotNull()
    http_header = F.format_string(
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n",
        "payload_bytes",
    )
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id(F.col("page_id")),
        "WARC-Date": F.lit(crawled_at),
        "WARC-Target-URI": F.coalesce("url", F.lit("about:blank")),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "payload_digest"),
        "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, _record_id(F.col("refers_to"))),
        "Page-ID": F.col("page_id"),
        "Refers-To-Page-ID": F.col("refers_to"),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.length(http_header)
        + F.when(is_revisit, 0).otherwise(F.col("payload_bytes")),
    }
    return F.concat(warc.header(fields), http_header).cast("binary")
