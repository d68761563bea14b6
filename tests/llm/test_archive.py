"""Tests for WARC I/O and the content-addressed archive. All pages and records are synthetic."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from riskflow.errors import MissingInputError
from riskflow.llm import queries, warc
from riskflow.llm.archive import Archive, summarize_pages
from tests.llm.support import to_multiset, table
from tests.support import configured, get_plan_text

PAGE_SCHEMA = "page_id long, url string, html string"
FAKE_WARC_RECORD = (
    "\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
)


def make_edge_case_pages() -> list[tuple]:
    return [
        *((100 + n, f"http://example.org/{n}", "<p>shared</p>") for n in range(40)),
        (1, None, None),
        (2, "http://example.org/a\r\nWARC-Type: revisit", "ü" * 300_000),
        (3, "http://example.org/ü", ""),
        (4, "http://example.org/", FAKE_WARC_RECORD),
        (4, "http://example.org/", FAKE_WARC_RECORD),
        (5, "", FAKE_WARC_RECORD),
        (-6, "http://example.org/", "alone"),
        (None, "http://example.org/", "alone"),
    ]


def expected_summary(pages: list[tuple]) -> list[tuple]:
    first_id_by_payload, rows = {}, []
    for page_id, _, html in sorted(pages, key=lambda page: (page[0] is None, page[0])):
        payload = (html or "").encode()
        original_id = (
            page_id
            if page_id is None
            else first_id_by_payload.setdefault(payload, page_id)
        )
        type_and_ref = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        rows.append((page_id, len(payload), digest, *type_and_ref))
    return rows


def record(record_id: int, content_type: str, block: bytes) -> bytes:
    fields = (
        f"warc-record-id:  <urn:test:{record_id}>\r\nContent-Type: {content_type}\r\n"
    )
    header = f"WARC/1.0\r\n{fields}Content-Length: {len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


def test_deduplicates_payloads_and_exports_valid_warc_files(spark, tmp_path):
    pages = make_edge_case_pages()
    Archive(spark, str(tmp_path / "a b"), 8).store_pages(
        table(spark, pages, PAGE_SCHEMA)
    )
    archive = Archive(spark, str(tmp_path / "a b"))
    assert to_multiset(summarize_pages(archive.resolved())) == to_multiset(
        expected_summary(pages)
    )
    stored_payloads = pq.read_table(tmp_path / "a b/payloads")["payload"].to_pylist()
    assert sorted(stored_payloads) == sorted(
        {(html or "").encode() for _, _, html in pages}
    )

    warc.write_files(archive.records(), str(tmp_path / "files"))
    exported_df = warc.read_files(spark, str(tmp_path / "files"))
    assert to_multiset(exported_df) == to_multiset(archive.records())
    referenced_ids_df = exported_df.select(
        warc.field(F.col("head"), "WARC-Refers-To")
    ).dropna()
    assert (
        referenced_ids_df.count() == 41
        and referenced_ids_df.subtract(exported_df.select("record_id")).isEmpty()
    )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "Bucketed: true" in get_plan_text(archive.resolved())


def test_external_records_round_trip_byte_for_byte(spark, tmp_path):
    payload = bytes(range(256)) * 3 + FAKE_WARC_RECORD.encode()
    records = [
        record(0, "application/warc-fields", b"software: test\r\n"),
        record(
            1,
            "application/http; msgtype=response",
            b"HTTP/1.1 200 OK\r\nA: \xe9\r\n\r\n" + payload,
        ),
        record(
            2, "application/http; msgtype=response", b"HTTP/1.0 404 No\n\n" + payload
        ),
        record(3, "application/http; msgtype=request", b"GET / HTTP/1.1"),
        record(4, "image/png", payload),
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in/plain.warc").write_bytes(b"".join(records[:2]))
    (tmp_path / "in/members.warc.gz").write_bytes(
        b"".join(map(gzip.compress, records[2:]))
    )
    archive = Archive(spark, str(tmp_path / "archive")).store(
        warc.read_files(spark, f"{tmp_path}/in")
    )
    assert (
        pq.read_table(tmp_path / "archive/payloads")["payload"]
        .to_pylist()
        .count(payload)
        == 1
    )
    warc.write_files(
        archive.records().orderBy("record_id"), str(tmp_path / "out"), compress=False
    )
    file_contents = [
        file.read_bytes() for file in sorted((tmp_path / "out").glob("part-*"))
    ]
    assert b"".join(file_contents) == b"".join(records)


@pytest.mark.parametrize("damage", ["damaged", "lost"])
def test_detects_corrupt_or_missing_payload(spark, tmp_path, damage):
    archive = Archive(spark, str(tmp_path / "a")).store_pages(
        table(spark, [(1, "u", "text")], PAGE_SCHEMA)
    )
    for file in (tmp_path / "a/payloads").glob("*.parquet"):
        payloads = pq.read_table(file)
        corrupted = payloads.set_column(
            1, "payload", pa.array([b"test"] * len(payloads), pa.binary())
        )
        pq.write_table(corrupted if damage == "damaged" else payloads[:0], file)
        file.with_name(f".{file.name}.crc").unlink()
    with pytest.raises(Exception, match=f"a {damage} payload"):
        archive.records().collect()


@pytest.mark.parametrize(
    "content", [b"junk", b"WARC/1.1\r\n\r\n", record(1, "a/b", b"12345")[:-6]]
)
def test_rejects_malformed_files(content):
    with pytest.raises(ValueError, match="a record"):
        list(warc.parse(io.BytesIO(content)))


def test_rejects_uncommitted_archive_but_allows_empty_archive(spark, tmp_path):
    archive = Archive(spark, str(tmp_path / "a"))
    with pytest.raises(MissingInputError):
        archive.records()
    assert archive.store_pages(table(spark, [], PAGE_SCHEMA)).records().count() == 0


def test_archived_pages_report_matches_reference_implementation(spark, data_root):
    data_dir = data_root / "sf0.001"
    pages = [
        tuple(page.values())
        for page in pq.read_table(data_dir / "pages.parquet").to_pylist()
    ]
    assert to_multiset(queries.archived_pages(spark, str(data_dir))) == to_multiset(
        expected_summary(pages)
    )
