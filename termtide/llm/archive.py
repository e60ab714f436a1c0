"""A content-addressed web archive: each payload is stored once, and WARC records are rebuilt by a join.

An archive is a directory of three Parquet tables. ``payloads`` stores the bytes keyed and bucketed by their SHA-256
(the address), so reads shuffle only headers, not payloads. ``heads`` stores the exact headers of every record with
its payload address. ``manifest`` is written last as a commit marker; without it an archive is incomplete and can't
be read.
"""

import hashlib
import math
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    length,
    lit,
    monotonically_increasing_id,
    raise_error,
    sha2,
    struct,
    unhex,
    when,
)

from termtide import scratch
from termtide.folder import Folder
from termtide.llm import warc
from termtide.llm.frames import text_or_empty
from termtide.operators.joins import build_hot_key_condition, salted_join

BUCKET_BYTES = 128 << 20


def archive_pages(
    pages: DataFrame, folder: str, captured_at: datetime | None = None
) -> None:
    """Write a new archive with one record per ``page_id``, ``url``, ``html`` row. ``captured_at`` defaults to now.

    The payload is the full HTML in UTF-8, or empty if null. Among duplicate payloads, the highest page ID becomes the
    response and the other rows become revisits of it. Null IDs sort lowest, and duplicate rows yield exactly one
    response. Other columns are ignored, and empty input produces an empty archive.
    """
    page_payloads = pages.select(
        "page_id", "url", text_or_empty("html").cast("binary").alias("payload")
    )
    captures = page_payloads.select(
        "page_id",
        warc.sanitize_target_uri(col("url")).alias("uri"),
        _address("payload").alias("address"),
        warc.base32_sha1(col("payload")).alias("sha1"),
        length("payload").alias("bytes"),
        monotonically_increasing_id().alias("serial"),
    )
    warc_date = lit(
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    captures = scratch.as_table(
        captures.withColumn(
            "id", warc.make_record_id(warc_date, "uri", "sha1", "serial")
        ),
        "captures",
    )
    responses = captures.groupBy("address").agg(
        F.max(struct("page_id", "uri", "id")).alias("response")
    )
    is_response = col("id") == col("response.id")
    header_fields = {
        "WARC-Type": when(is_response, "response").otherwise("revisit"),
        "WARC-Record-ID": col("id"),
        "WARC-Date": warc_date,
        "WARC-Target-URI": col("uri"),
        "WARC-Payload-Digest": concat(lit("sha1:"), "sha1"),
        "WARC-Profile": when(~is_response, warc.REVISIT_PROFILE),
        "WARC-Refers-To": when(~is_response, col("response.id")),
        "WARC-Refers-To-Target-URI": when(~is_response, col("response.uri")),
        "WARC-Refers-To-Date": when(~is_response, warc_date),
        "Page-ID": col("page_id"),
    }
    headers = salted_join(captures, responses, ["address"], "serial").select(
        warc.build_html_response_head(header_fields, col("bytes"), is_response).alias(
            "head"
        ),
        *[when(is_response, col(name)).alias(name) for name in ("address", "bytes")],
    )
    _write(headers, page_payloads.select("payload"), folder)


def archive_records(records: DataFrame, folder: str) -> None:
    """Write a new archive from complete WARC records of any type in the binary column ``record``.

    ``restore_records`` returns them byte for byte, including duplicates. Null records and other columns are ignored.
    """
    parsed = warc.parse_records(records.select("record").dropna())
    size = length("payload")
    headers = parsed.select(
        "head",
        when(size > 0, _address("payload")).alias("address"),
        size.alias("bytes"),
    )
    _write(headers, parsed.select("payload"), folder)


def restore_records(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild every ``record`` in an archive. A missing payload or a checksum mismatch fails the job."""
    num_buckets = spark.read.parquet(f"{folder}/manifest").first()["buckets"]
    table, location = _get_payload_table(spark, folder)
    escaped_location = location.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} (address binary, payload binary) USING parquet "
        f"CLUSTERED BY (address) INTO {num_buckets} BUCKETS LOCATION '{escaped_location}'"
    )
    headers = spark.read.parquet(f"{folder}/heads")
    joined = _join_payloads(
        headers.filter(col("address").isNotNull()), spark.table(table)
    )
    integrity_error = raise_error(
        concat(lit("Damaged or absent payload "), F.hex("address"))
    )
    verified = when(_address("payload") == col("address"), col("payload")).otherwise(
        integrity_error
    )
    header_only = headers.filter(col("address").isNull()).select("head")
    parts = joined.select("head", verified.alias("payload")).unionByName(
        header_only, allowMissingColumns=True
    )
    return parts.select(warc.build_record(col("head"), col("payload")).alias("record"))


def index_pages(records: DataFrame) -> DataFrame:
    """Return ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type`` and ``refers_to`` per page record.

    Size and digest are computed from the payload. A revisit takes them from the original response, whose page ID is
    in ``refers_to``.
    """
    metadata = warc.parse_records(records.select("record")).select(
        warc.get_header_field("warc_header", "Page-ID").cast("long").alias("page_id"),
        warc.get_header_field("warc_header", "WARC-Type").alias("record_type"),
        warc.get_header_field("warc_header", "WARC-Record-ID").alias("id"),
        warc.get_header_field("warc_header", "WARC-Refers-To").alias("original"),
        length("payload").cast("long").alias("payload_bytes"),
        warc.base32_sha1(col("payload")).alias("payload_digest"),
    )
    metadata = scratch.as_table(metadata, "records")
    payload_cols = ["payload_bytes", "payload_digest"]
    is_revisit = col("record_type") == "revisit"
    responses = metadata.filter(~is_revisit)
    originals = responses.select(
        col("id").alias("original"), col("page_id").alias("refers_to"), *payload_cols
    )
    revisits = salted_join(
        metadata.filter(is_revisit).drop(*payload_cols),
        originals,
        ["original"],
        "id",
        "left",
    )
    index = revisits.unionByName(responses, allowMissingColumns=True)
    return index.select("page_id", *payload_cols, "record_type", "refers_to")


def _join_payloads(headers: DataFrame, payloads: DataFrame) -> DataFrame:
    """Use a bucketed join to avoid shuffling payloads. Only hot keys are redistributed, with a salted join."""
    is_hot = build_hot_key_condition(headers, ["address"])
    if is_hot is None:
        return headers.join(payloads, "address", "left")
    hot_rows = salted_join(
        headers.filter(is_hot), payloads.filter(is_hot), ["address"], "head", "left"
    )
    return (
        headers.filter(~is_hot).join(payloads, "address", "left").unionByName(hot_rows)
    )


def _write(headers: DataFrame, payloads: DataFrame, folder: str) -> None:
    spark = headers.sparkSession
    table, location = _get_payload_table(spark, folder)
    observation = Observation()
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    headers = headers.observe(observation, F.sum("bytes").alias("bytes")).drop("bytes")
    headers.write.parquet(f"{folder}/heads", compression="zstd")
    # Use a multiple of the shuffle partition count so the aggregation leaves each bucket in a single task.
    num_buckets = num_partitions * math.ceil(
        (observation.get["bytes"] or 1) / (num_partitions * BUCKET_BYTES)
    )
    # Detect hash collisions: an address's min and max payloads are equal only if all of its payloads are.
    min_payload = F.min("payload")
    max_payload = F.max("payload")
    verified = when(min_payload == max_payload, min_payload).otherwise(
        raise_error("Different payloads share an address.")
    )
    deduped = payloads.groupBy(_address("payload").alias("address")).agg(
        verified.alias("payload")
    )
    deduped.write.bucketBy(num_buckets, "address").saveAsTable(
        table, "parquet", path=location, compression="zstd"
    )
    spark.range(1, numPartitions=1).select(
        lit(num_buckets).alias("buckets")
    ).write.parquet(f"{folder}/manifest")


def _get_payload_table(spark: SparkSession, folder: str) -> tuple[str, str]:
    """Return the name and location of the external payload table. Spark keeps bucket metadata only in its catalog."""
    location = Folder(spark, f"{folder}/payloads").uri
    return f"payloads_{hashlib.sha256(location.encode()).hexdigest()[:32]}", location


def _address(payload: Column | str) -> Column:
    return unhex(sha2(payload, 256))
