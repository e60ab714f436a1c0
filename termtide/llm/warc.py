"""Column expressions for building and parsing WARC 1.1 records (ISO 28500).

A record consists of a head, a payload and two CRLFs. The head is the WARC header, followed by the HTTP header if the
record holds an HTTP message.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    decode,
    least,
    left,
    length,
    lit,
    lower,
    lpad,
    md5,
    nullif,
    octet_length,
    position,
    raise_error,
    regexp_extract,
    regexp_replace,
    replace,
    sha1,
    struct,
    substring,
    substring_index,
    to_json,
    transform,
    translate,
    when,
)

from termtide.llm.frames import wrap_in_struct, unwrap_struct

CRLF = "\r\n"
BLANK_LINE = CRLF * 2
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# This charset decodes each byte to exactly one character.
BYTE_PRESERVING_CHARSET = "ISO-8859-1"
# The base-32 alphabet that Spark outputs, and the standard RFC 4648 alphabet.
BASE32HEX_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def base32_sha1(payload: Column) -> Column:
    """Return the Base32 SHA-1 digest used in WARC headers, without the algorithm prefix."""

    def hex_to_base32(digest: Column) -> Column:
        groups = [
            lpad(conv(substring(digest, start, 10), 16, 32), 8, "0")
            for start in range(1, 40, 10)
        ]
        return translate(concat(*groups), BASE32HEX_DIGITS, BASE32_DIGITS)

    return transform(array(sha1(payload)), hex_to_base32)[0]


def make_record_id(*key_cols: Column | str) -> Column:
    """Build a name-based UUID from the columns, formatted as a URN in angle brackets."""
    digest = md5(to_json(struct(*key_cols)))
    return regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def sanitize_target_uri(url: Column) -> Column:
    """Percent-encode whitespace to prevent header injection. A null or empty URL becomes ``about:blank``."""
    for character in " \t\r\n":
        url = replace(url, lit(character), lit(f"%{ord(character):02X}"))
    return coalesce(nullif(url, lit("")), lit("about:blank"))


def build_html_response_head(
    fields: Mapping[str, Column], payload_bytes: Column, has_payload: Column
) -> Column:
    """Build the WARC and HTTP headers of an HTML response record, omitting null WARC fields."""
    http_fields = {
        "Content-Type": lit("text/html; charset=utf-8"),
        "Content-Length": payload_bytes,
    }
    http_header = _format_header("HTTP/1.1 200 OK", http_fields)
    block_fields = {
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": octet_length(http_header)
        + when(has_payload, payload_bytes).otherwise(0),
    }
    return concat(
        _format_header("WARC/1.1", {**fields, **block_fields}), http_header
    ).cast("binary")


def build_record(head: Column, payload: Column) -> Column:
    return concat(head, coalesce(payload, lit(b"")), lit(BLANK_LINE.encode()))


def get_header_field(header: Column | str, name: str) -> Column:
    """Return the first value of the named field in a header string, or null if it is missing or empty."""
    return nullif(
        regexp_extract(header, rf"(?i)\r\n{name}:[ \t]*([^\r\n]*)", 1), lit("")
    )


def parse_records(records: DataFrame) -> DataFrame:
    """Parse each binary ``record``, adding its ``warc_header`` string and its exact ``head`` and ``payload`` bytes.

    A record whose length doesn't match its header fails the job, and a null record yields nulls. Existing columns
    with the same names are overwritten.
    """
    record = col("record")
    text = col("text")
    separator_len = len(BLANK_LINE)
    rows = wrap_in_struct(
        records, record=record, text=decode(record, BYTE_PRESERVING_CHARSET)
    )
    rows = rows.withColumn("warc_header", substring_index(text, BLANK_LINE, 1))
    block_start = length("warc_header") + separator_len
    block_end = block_start + get_header_field(
        "warc_header", "Content-Length"
    ).try_cast("int")
    is_valid = (
        text.startswith("WARC/")
        & text.endswith(BLANK_LINE)
        & (length(record) == block_end + separator_len)
    )
    parse_error = raise_error(
        concat(lit("Malformed WARC record: "), left("warc_header", lit(300)))
    )
    rows = rows.withColumn(
        "end", when(is_valid | record.isNull(), block_end).otherwise(parse_error)
    )
    is_http = lower(get_header_field("warc_header", "Content-Type")).startswith(
        "application/http"
    )
    http_end = position(lit(BLANK_LINE), text, block_start + 1) + separator_len - 1
    rows = rows.withColumn(
        "start", when(is_http, least(http_end, "end")).otherwise(block_start)
    )
    output_cols = {
        "head": substring(record, 1, "start"),
        "payload": substring(record, col("start") + 1, col("end") - col("start")),
    }
    return unwrap_struct(
        rows.withColumns(output_cols), "warc_header", "head", "payload"
    )


def write_warc_files(records: DataFrame, output_dir: str) -> None:
    """Write the ``record`` column to a new directory of uncompressed WARC files, one per partition."""
    unterminated = substring("record", 1, length("record") - len(BLANK_LINE)).cast(
        "string"
    )
    records.filter(col("record").isNotNull()).select(unterminated).write.text(
        output_dir, lineSep=BLANK_LINE
    )


def _format_header(first_line: str, fields: Mapping[str, Column]) -> Column:
    lines = [
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    ]
    return concat(concat_ws(CRLF, lit(first_line), *lines), lit(BLANK_LINE))
