"""Read and write WARC 1.1 files with one row per record.

Each record has a ``record_id``, a ``head`` and a ``payload``. The head holds all bytes before the
payload: the WARC header and, if the block is an HTTP message, the HTTP header. Concatenating
``head``, ``payload`` and ``RECORD_END`` reproduces the record byte for byte.
"""

from __future__ import annotations

import gzip
import io
import re
from collections.abc import Iterator
from typing import BinaryIO

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskflow.functions.literals import bind_once
from riskflow.llm.tasks import SLICE_BYTES, map_batches

RECORD_END = "\r\n\r\n"
RECORDS_PER_FILE = 10_000

# The base 32 alphabets used by Spark's ``conv`` and by RFC 4648, respectively.
_RADIX_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def sha1_base32(content: Column) -> Column:
    """Return the SHA-1 digest as 32 uppercase Base32 characters, the format WARC tools use."""

    def hex_to_radix32(digest: Column) -> Column:
        chunks = (
            F.conv(F.substring(digest, start, 10), 16, 32) for start in range(1, 41, 10)
        )
        return F.concat(*(F.lpad(chunk, 8, "0") for chunk in chunks))

    return F.translate(
        bind_once(F.sha1(content), hex_to_radix32), _RADIX_DIGITS, _BASE32_DIGITS
    )


def header(fields: dict[str, Column]) -> Column:
    """Build a WARC header string, omitting null fields and percent-encoding line breaks."""

    def format_field(name: str, value: Column) -> Column:
        for character, escape in (("\r", "%0D"), ("\n", "%0A")):
            value = F.replace(value.cast("string"), F.lit(character), F.lit(escape))
        return F.concat(F.lit(f"{name}: "), value)

    lines = (format_field(name, value) for name, value in fields.items())
    return F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines, F.lit("\r\n"))


def field(head: Column, name: str) -> Column:
    """Extract a WARC header field from ``head``, or return null if it is missing."""
    header_text = F.substring_index(head.cast("string"), "\r\n\r\n", 1)
    value = F.regexp_extract(
        header_text, rf"(?i)\n{re.escape(name)}:[ \t]*([^\r\n]*)", 1
    )
    return F.nullif(value, F.lit(""))


def write_files(records: DataFrame, path: str, compress: bool = True) -> None:
    """Write records as WARC files in a new directory, optionally with whole-file gzip compression.

    Spark's text sink writes string bytes unchanged and commits a retried task's files only once.
    Output files are named ``part-*.txt`` or ``part-*.txt.gz``.
    """
    content = F.concat("head", F.coalesce("payload", F.lit(b""))).cast("string")
    writer = records.select(content).write.option("maxRecordsPerFile", RECORDS_PER_FILE)
    writer.text(path, "gzip" if compress else "none", RECORD_END)


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """Read records from plain or gzipped WARC files, failing on malformed or truncated files.

    Each task holds one file's raw bytes at a time and decompresses them record by record.
    """

    def parse_files(batches):
        for batch in batches:
            for file_path, content in zip(batch["path"].to_pylist(), batch["content"]):
                yield from _record_batches(file_path, content.as_py())

    files = spark.read.format("binaryFile").load(path, recursiveFileLookup=True)
    records = map_batches(
        files.select("path", "content"), parse_files, "head binary, payload binary"
    )
    return records.select(
        field(F.col("head"), "WARC-Record-ID").alias("record_id"), "*"
    )


def parse(stream: BinaryIO) -> Iterator[tuple[bytes, bytes]]:
    """Yield ``(head, payload)`` for each record in a WARC stream."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            raise ValueError("a record does not begin with a version line")
        lines = [line]
        while line not in (b"\r\n", b""):
            lines.append(line := stream.readline())
        head = b"".join(lines)
        length_match = re.search(rb"(?i)\ncontent-length:[ \t]*(\d+)", head)
        if length_match is None:
            raise ValueError("a record has no Content-Length")
        block = stream.read(int(length_match[1]))
        if stream.read(len(RECORD_END)) != RECORD_END.encode():
            raise ValueError("a record does not end where its Content-Length says")
        payload_start = 0
        if re.search(rb"(?i)\ncontent-type:[ \t]*application/http", head):
            blank_line = re.search(rb"\r?\n\r?\n", block)
            payload_start = blank_line.end() if blank_line else len(block)
        yield head + block[:payload_start], block[payload_start:]


def _record_batches(file_path: str, content: bytes) -> Iterator[dict[str, list[bytes]]]:
    stream = io.BytesIO(content)
    heads, payloads, batch_bytes = [], [], 0
    try:
        for head, payload in parse(
            gzip.open(stream) if content[:2] == b"\x1f\x8b" else stream
        ):
            heads.append(head)
            payloads.append(payload)
            if (batch_bytes := batch_bytes + len(head) + len(payload)) >= SLICE_BYTES:
                yield {"head": heads, "payload": payloads}
                heads, payloads, batch_bytes = [], [], 0
    except (ValueError, EOFError, gzip.BadGzipFile) as error:
        raise ValueError(f"{file_path} is no valid WARC file: {error}") from error
    yield {"head": heads, "payload": payloads}
