"""Web pages as WARC 1.1 archives (ISO 28500), with revisit records and a capture index.

``archives/*.warc.gz`` hold one gzip member per record, so any record can be read by its byte
range. ``index/`` maps URLs to those ranges; see ``capture_index``.
"""

from __future__ import annotations

import gzip
import hashlib
import string
from base64 import b32encode
from collections.abc import Iterator, Mapping
from datetime import datetime, timezone
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    lit,
    sha2,
    shiftright,
    struct,
    when,
)

from salesmart.llm.capture_index import find_captures, write_index
from salesmart.llm.files import create_file, read_range
from salesmart.llm.skew import with_group_values
from salesmart.llm.tasks import Batches, limit_batch_bytes, map_rows
from salesmart.session import fixed_partition_count
from salesmart.sources.folders import Folder
from salesmart.sources.scratch import materialize, temporary_tables
from salesmart.sources.tables import ensure_parallelism

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)
_BLANK_LINE = b"\r\n\r\n"

_BYTE_RANGE_TYPE = "struct<file: string, offset: long, length: long>"
_READ_SPAN_BITS = 20


def _sha1(content: bytes) -> str:
    return b32encode(hashlib.sha1(content).digest()).decode()


def _target_uri(url: str | None) -> str:
    return quote(url or "about:blank", safe=string.punctuation)


def _record_id(*key_parts: object) -> str:
    return f"<{uuid5(NAMESPACE_URL, repr(key_parts)).urn}>"


def _format_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record as one gzip member, omitting headers whose value is ``None``."""
    headers = {
        **headers,
        "WARC-Block-Digest": f"sha1:{_sha1(block)}",
        "Content-Length": len(block),
    }
    header_lines = [
        f"{name}: {value}" for name, value in headers.items() if value is not None
    ]
    header_bytes = "\r\n".join(["WARC/1.1", *header_lines]).encode()
    return gzip.compress(header_bytes + _BLANK_LINE + block + _BLANK_LINE, 6, mtime=0)


def _parse_record(member: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a gzip member into its WARC headers and HTTP message body."""
    header_bytes, _, rest = gzip.decompress(member).partition(_BLANK_LINE)
    headers = dict(
        line.split(": ", 1) for line in header_bytes.decode().split("\r\n")[1:]
    )
    return headers, rest[: int(headers["Content-Length"])].partition(_BLANK_LINE)[2]


def _build_info_record(archive_name: str, warc_date: str) -> bytes:
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(archive_name),
        "WARC-Date": warc_date,
        "WARC-Filename": archive_name.rpartition("/")[2],
        "Content-Type": "application/warc-fields",
    }
    return _format_record(
        headers, b"software: salesmart\r\nformat: WARC File Format 1.1\r\n"
    )


def _build_page_record(page: dict, warc_date: str) -> bytes:
    """Build the response or revisit record for a page.

    Record ids are deterministic, so a revisit can reference a record written by another task.
    """
    payload = page["payload"]
    original = page["original"]
    http_header = _HTTP_HEADER_TEMPLATE % len(payload) + _BLANK_LINE
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page["page_id"], page["url"], page["content"]),
        "WARC-Date": warc_date,
        "WARC-Target-URI": _target_uri(page["url"]),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha1:{_sha1(payload)}",
        "Content-Type": "application/http; msgtype=response",
    }
    if not original:
        return _format_record(headers, http_header + payload)
    revisit_headers = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(
            original["page_id"], original["url"], page["content"]
        ),
        "WARC-Refers-To-Target-URI": _target_uri(original["url"]),
        "WARC-Refers-To-Date": warc_date,
    }
    return _format_record(headers | revisit_headers, http_header)


def _with_revisit_targets(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add an ``original`` column linking each revisit to the page that stores its payload.

    Payloads are deduplicated by SHA-256 because SHA-1 can collide.
    """
    payload = coalesce(col("html").cast("binary"), lit(b"")).alias("payload")
    payloads = ensure_parallelism(
        pages.select(col("page_id").cast("long"), "url", payload)
    )
    grouped = with_group_values(
        payloads.withColumn("content", sha2("payload", 256)),
        ["content"],
        struct("page_id", "url"),
        having=col("copies") > 1,
        copies=count_if(F.length("payload") >= min_revisit_bytes),
        original=F.max(struct("page_id", "url")),
    )
    is_revisit = ~col("page_id").eqNullSafe(col("original.page_id"))
    return grouped.withColumn("original", when(is_revisit, col("original"))).drop(
        "copies"
    )


@temporary_tables()
def write_archives(
    pages: DataFrame,
    path: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    archive_bytes: int = 1 << 30,
    block_lines: int = 1000,
) -> None:
    """Write a WARC record per row of ``page_id``, ``url`` and ``html``, and index the records.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    ``page_id`` is written as a response and the others as revisits. Null ids rank lowest, and all
    rows tied for the largest id are responses. Null HTML is written as an empty payload, and a
    missing URL as ``about:blank``. Fails if the folder already contains an index.
    """
    folder = Folder(pages.sparkSession, path).uri
    captured_at_utc = (captured_at or datetime.now()).astimezone(timezone.utc)
    warc_date = f"{captured_at_utc:%Y-%m-%dT%H:%M:%SZ}"

    def write_records(batches: Batches) -> Iterator[dict]:
        rows = (
            page
            for batch in limit_batch_bytes(batches, "payload")
            for page in batch.to_pylist()
        )
        page = next(rows, None)
        while page:
            archive_name, sink = create_file(folder, "archives", ".warc.gz")
            with sink:
                offset = first_offset = sink.write(
                    _build_info_record(archive_name, warc_date)
                )
                while page and (offset < archive_bytes or offset == first_offset):
                    length = sink.write(_build_page_record(page, warc_date))
                    yield {
                        "url": page["url"],
                        "content": page["content"],
                        "is_revisit": bool(page["original"]),
                        "record": {
                            "file": archive_name,
                            "offset": offset,
                            "length": length,
                        },
                    }
                    page, offset = next(rows, None), offset + length

    schema = (
        f"url string, content string, is_revisit boolean, record {_BYTE_RANGE_TYPE}"
    )
    records = map_rows(
        _with_revisit_targets(pages, min_revisit_bytes), write_records, schema
    )
    captures = with_group_values(
        materialize(records),
        ["content"],
        "record",
        having=col("revisited"),
        revisited=F.max("is_revisit"),
        response=F.min(when(~col("is_revisit"), col("record"))),
    ).select(
        "url", "record", when(col("is_revisit"), col("response")).alias("response")
    )
    write_index(
        captures, f"{path}/index", f"{captured_at_utc:%Y%m%d%H%M%S}", block_lines
    )


def _read_capture(folder: str, record: dict, response: dict | None) -> dict:
    def parse_page_id(headers: Mapping[str, str]) -> int | None:
        return int(headers["WARC-Page-ID"]) if "WARC-Page-ID" in headers else None

    headers, payload = _parse_record(read_range(folder, **record))
    original_headers: dict[str, str] = {}
    if headers["WARC-Type"] == "revisit":
        original_headers, payload = _parse_record(read_range(folder, **response))
    digest = _sha1(payload)
    if headers["WARC-Payload-Digest"] != f"sha1:{digest}":
        raise ValueError(
            f"the payload of the record at {record} does not match its digest"
        )
    return {
        "page_id": parse_page_id(headers),
        "url": headers["WARC-Target-URI"],
        "record_type": headers["WARC-Type"],
        "refers_to": parse_page_id(original_headers),
        "payload_digest": digest,
        "payload": payload,
    }


def fetch_pages(urls: DataFrame, path: str) -> DataFrame:
    """Look up each ``url`` in the index and read all of its archived captures by byte range.

    Returns ``page_id``, ``url``, ``record_type``, ``refers_to`` (the response's ``page_id``, for a
    revisit), ``payload_digest`` (base32 SHA-1) and the full ``payload``. A revisit's payload is
    read from the response it references. Fails if a payload does not match its record's digest.
    """
    spark = urls.sparkSession
    folder = Folder(spark, path).uri

    def read_captures(batches: Batches) -> Iterator[dict]:
        return (
            _read_capture(folder, **row)
            for batch in batches
            for row in batch.to_pylist()
        )

    captures = find_captures(
        urls, f"{path}/index", f"record {_BYTE_RANGE_TYPE}, response {_BYTE_RANGE_TYPE}"
    )
    offset_bucket = shiftright("record.offset", _READ_SPAN_BITS)
    return map_rows(
        captures.repartition(
            fixed_partition_count(spark), "record.file", offset_bucket
        ).sortWithinPartitions("record"),
        read_captures,
        "page_id long, url string, record_type string, refers_to long, payload_digest string,"
        " payload binary",
    )
