import base64
import hashlib
from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, substring

from termtide.llm import archive
from termtide.llm.archive import (
    archive_pages,
    archive_records,
    index_pages,
    restore_records,
)
from termtide.llm.queries import archived_pages
from termtide.llm.warc import write_warc_files
from termtide.operators import joins
from tests.compare import assert_rows_equal, rows_of
from tests.llm.corpus import get_physical_plan

PAGES_SCHEMA = "page_id bigint, url string, html string"
# Synthetic pages, some of which mimic WARC record boundaries.
EDGE_CASE_PAGES = [
    (1, "http://a.test/1", "<p>same</p>"),
    (9, "http://a.test/9", "<p>same</p>"),
    (9, "http://a.test/9", "<p>same</p>"),
    (None, None, "<p>same</p>"),
    (2, "", None),
    (3, "http://a.test/ü x\r\nWARC-Type: revisit", ""),
    (4, "http://a.test/4", "ü😀\x00\r\n\r\nWARC/1.1\r\nPage-ID: 77\r\n\r\n"),
    (5, "http://a.test/5", "long " * 400_000),
]


def digest(html: str | None) -> str:
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def read_warc(content: bytes):
    """Yield the header fields and content block of each record, parsed according to the WARC specification."""
    while content:
        header, _, content = content.partition(b"\r\n\r\n")
        version, *lines = header.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        length = int(fields["Content-Length"])
        assert version == "WARC/1.1" and content[length : length + 4] == b"\r\n\r\n"
        yield fields, content[:length]
        content = content[length + 4 :]


def record(warc_type: bytes, content_type: bytes, block: bytes) -> bytes:
    header = b"WARC/1.0\r\nwarc-type:  %s\r\nX-Odd: \xff\r\nContent-Type: %s\r\ncontent-length: %d"
    return (
        header % (warc_type, content_type, len(block))
        + b"\r\n\r\n"
        + block
        + b"\r\n\r\n"
    )


def test_edge_case_pages_round_trip_through_archive_and_warc_files(
    spark, out, tmp_path
):
    pages_df = spark.createDataFrame(EDGE_CASE_PAGES, PAGES_SCHEMA).withColumns(
        {"payload": lit(1), "address": lit(2)}
    )
    archive_pages(pages_df, out, datetime(2024, 5, 6, 7, 8, 9, tzinfo=UTC))
    ref_ids = [9, 9, None, 9, 3, None, None, None]
    expected = [
        (
            page_id,
            len((html or "").encode()),
            digest(html),
            "revisit" if ref_id else "response",
            ref_id,
        )
        for (page_id, _, html), ref_id in zip(EDGE_CASE_PAGES, ref_ids)
    ]
    assert_rows_equal(index_pages(restore_records(spark, out)), expected)
    assert spark.read.parquet(f"{out}/payloads").count() == 4

    write_warc_files(restore_records(spark, out), str(tmp_path / "files"))
    records = [
        parsed
        for path in (tmp_path / "files").glob("part-*")
        for parsed in read_warc(path.read_bytes())
    ]
    payloads = {
        fields["WARC-Record-ID"]: block.partition(b"\r\n\r\n")[2].decode()
        for fields, block in records
    }
    assert len(payloads) == len(EDGE_CASE_PAGES)
    for fields, _ in records:
        payload = payloads[fields.get("WARC-Refers-To", fields["WARC-Record-ID"])]
        assert (
            payload
            == {str(page[0]): page[2] or "" for page in EDGE_CASE_PAGES}[
                fields.get("Page-ID", "None")
            ]
        )
        assert fields["WARC-Payload-Digest"] == f"sha1:{digest(payload)}"
        assert fields["WARC-Date"] == "2024-05-06T07:08:09Z"


def test_external_records_round_trip_byte_for_byte(spark, out, monkeypatch):
    monkeypatch.setattr(joins, "HOT_ROWS", 10)
    body = bytes(range(256))
    responses = [
        b"HTTP/1.1 200 OK\r\nAge: %d\r\n\r\n" % age + body for age in range(40)
    ]
    records = [
        *[record(b"response", b"application/http", response) for response in responses],
        *[record(b"resource", b"image/png", body)] * 2,
        record(b"warcinfo", b"application/warc-fields", b"a: b\r\n\r\nc: d"),
        record(b"request", b"application/http", b"GET / HTTP/1.1\r\n"),
        record(b"revisit", b"application/http", b""),
    ]
    archive_records(
        spark.createDataFrame(
            [(value,) for value in [*records, None]], "record binary"
        ),
        out,
    )
    for table in spark.catalog.listTables(pattern="payloads_*"):
        spark.sql(f"DROP TABLE {table.name}")
    assert_rows_equal(restore_records(spark, out), [(value,) for value in records])
    assert (
        spark.read.parquet(f"{out}/payloads").filter(col("payload") == body).count()
        == 1
    )


def test_restore_detects_corrupted_payload(spark, tmp_path):
    archive_pages(
        spark.createDataFrame(EDGE_CASE_PAGES[:1], PAGES_SCHEMA),
        str(tmp_path / "sound"),
    )
    for name in ("heads", "manifest"):
        spark.read.parquet(str(tmp_path / "sound" / name)).write.parquet(
            str(tmp_path / "damaged" / name)
        )
    (tmp_path / "damaged/payloads").mkdir()
    for path in (tmp_path / "sound/payloads").glob("part-*"):
        stored = pq.read_table(path)
        # Simulate corruption by altering the stored payload.
        corrupted = stored.set_column(
            1, "payload", pa.array([b"<p>some</p>"] * len(stored), pa.binary())
        )
        pq.write_table(corrupted, tmp_path / "damaged/payloads" / path.name)
    with pytest.raises(PySparkException, match="Damaged or absent payload"):
        restore_records(spark, str(tmp_path / "damaged")).collect()


def test_rejects_hash_collisions_and_malformed_records(spark, tmp_path, monkeypatch):
    truncated_df = spark.createDataFrame(
        [(record(b"resource", b"text/plain", b"whole")[:-6],)], "record binary"
    )
    with pytest.raises(Exception, match="Malformed WARC record"):
        archive_records(truncated_df, str(tmp_path / "cut"))
    monkeypatch.setattr(archive, "_address", lambda payload: substring(payload, 1, 0))
    with pytest.raises(Exception, match="share an address"):
        archive_pages(
            spark.createDataFrame(EDGE_CASE_PAGES[:7], PAGES_SCHEMA),
            str(tmp_path / "weak"),
        )


def test_restore_shuffles_headers_but_not_payloads(spark, out, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    archive_pages(spark.createDataFrame(EDGE_CASE_PAGES[:1], PAGES_SCHEMA), out)
    plan = get_physical_plan(restore_records(spark, out))
    assert plan.count("Exchange") == 1 and "Bucketed: true" in plan


def test_empty_archive_restores_no_records(spark, out):
    archive_pages(spark.createDataFrame([], PAGES_SCHEMA), out)
    assert index_pages(restore_records(spark, out)).count() == 0


def test_job_indexes_all_sample_pages(spark, sample_dir):
    pages = rows_of(
        spark.read.parquet(f"{sample_dir}/pages.parquet"), "page_id", "html"
    )
    expected = [
        (page_id, len(html.encode()), digest(html), "response", None)
        for page_id, html in pages
    ]
    assert_rows_equal(archived_pages(spark, sample_dir), expected)


def test_bucket_count_scales_with_stored_bytes(spark, out, monkeypatch):
    monkeypatch.setattr(archive, "BUCKET_BYTES", 100_000)
    archive_pages(spark.createDataFrame(EDGE_CASE_PAGES, PAGES_SCHEMA), out)
    assert spark.read.parquet(f"{out}/manifest").first().buckets == 24
    assert len(restore_records(spark, out).collect()) == len(EDGE_CASE_PAGES)
