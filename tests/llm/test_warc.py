"""Tests that archives are valid WARC and that every page can be fetched through the index."""

import gzip
import hashlib
import json
from base64 import b32encode
from collections import Counter
from datetime import datetime, timezone

import pytest
from pyspark.errors import PythonException

from salesmart.llm.capture_index import url_key
from salesmart.llm.warc import fetch_pages, write_archives
from tests.llm.support import EDGE_CASE_TEXTS, generate_text, with_clashing_columns
from tests.support import table

# Synthetic pages. One payload mimics a WARC record, and one URL attempts header injection.
PAGES = [
    (n, f"https://site{n % 7}.example/{n}", f"<p>{n % 150}</p>") for n in range(200)
]
PAGES += [(1000 + n, "http://hot.example/", f"hot {n % 2}") for n in range(150)]
PAGES += [(300 + n, text, text) for n, text in enumerate(EDGE_CASE_TEXTS)]
PAGES += [
    (
        400,
        "a.example/\r\nWARC-Type: revisit",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n",
    ),
    (401, "http://a.example/long", generate_text(0, 3000) * 150),
    *[(402, "http://a.example/twice", "twice")] * 2,
    (None, "http://a.example/no-id", "twice"),
]


def write_warc_archive(spark, pages, output_dir, **options):
    pages_df = table(spark, "page_id long, url string, html string", pages).repartition(
        3
    )
    capture_time = datetime(2025, 1, 2, 3, 4, 5, tzinfo=timezone.utc)
    write_archives(
        with_clashing_columns(pages_df), str(output_dir), capture_time, **options
    )
    return with_clashing_columns(pages_df)


def sha1(content):
    return b32encode(hashlib.sha1(content).digest()).decode()


def read_warc_records(path):
    with gzip.open(path) as stream:
        while version := stream.readline():
            assert version == b"WARC/1.1\r\n"
            header_lines = iter(stream.readline, b"\r\n")
            headers = dict(
                line.decode().rstrip().split(": ", 1) for line in header_lines
            )
            block = stream.read(int(headers["Content-Length"]))
            assert stream.read(4) == b"\r\n\r\n"
            assert headers["WARC-Block-Digest"] == f"sha1:{sha1(block)}"
            yield headers


@pytest.fixture(scope="module")
def archived(spread_spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("archives")
    return (
        write_warc_archive(
            spread_spark, PAGES, archive_dir, archive_bytes=10_000, block_lines=7
        ),
        archive_dir,
    )


def test_url_key_normalizes_url_and_reverses_host(spark):
    expected_keys = {
        "https://user@WWW.Blog.example.com:443/Post?b=2&a=1#top": "com,example,blog)/post?a=1&b=2",
        "http://example.com:8080": "com,example:8080)/",
        "example.com/a b?": "com,example)/a%20b",
        None: ")/",
    }
    urls_df = table(spark, "url string", [(url,) for url in expected_keys])
    assert dict(urls_df.select("url", url_key("url")).collect()) == expected_keys


def test_fetch_pages_returns_every_page_with_full_payload(archived):
    pages_df, archive_dir = archived
    expected = Counter()
    for page_id, _, html in PAGES:
        canonical_id = max(
            n or 0 for n, _, other_html in PAGES if (other_html or "") == (html or "")
        )
        type_and_ref = (
            ("response", None) if page_id == canonical_id else ("revisit", canonical_id)
        )
        payload = (html or "").encode()
        expected[(page_id, *type_and_ref, sha1(payload), payload)] += 1
    assert (
        Counter(
            map(tuple, fetch_pages(pages_df, str(archive_dir)).drop("url").collect())
        )
        == expected
    )


def test_independent_reader_resolves_every_revisit_to_a_response(archived):
    records_by_file = [
        list(read_warc_records(path)) for path in archived[1].glob("archives/*")
    ]
    assert len(records_by_file) > 8 and all(
        records[0]["WARC-Type"] == "warcinfo" for records in records_by_file
    )
    records = [record for records in records_by_file for record in records[1:]]
    assert len(records) == len(PAGES)
    assert {record["WARC-Date"] for record in records} == {"2025-01-02T03:04:05Z"}
    records_by_id = {record["WARC-Record-ID"]: record for record in records}
    for revisit in (record for record in records if record["WARC-Type"] == "revisit"):
        response = records_by_id[revisit["WARC-Refers-To"]]
        assert response["WARC-Type"] == "response"
        assert response["WARC-Payload-Digest"] == revisit["WARC-Payload-Digest"]


def test_lookup_reads_only_matching_index_block(spark, tmp_path):
    write_warc_archive(spark, PAGES[:200], tmp_path, block_lines=5)
    lookup_key = "example,site3)/10"
    for directory_file in tmp_path.glob("index/directories/*"):
        extents = json.loads(gzip.decompress(directory_file.read_bytes()))
        for first_key, last_key, file_name, offset, length in extents:
            # Zero out all blocks whose key range excludes the lookup key.
            with open(tmp_path / "index" / file_name, "r+b") as index_file:
                index_file.seek(offset)
                index_file.write(
                    b"" if first_key <= lookup_key <= last_key else bytes(length)
                )
    urls_df = table(
        spark,
        "url string",
        [("http://WWW.site3.example/10#top",), ("http://no.test/",)],
    )
    [page] = fetch_pages(urls_df, str(tmp_path)).collect()
    assert (page.page_id, page.refers_to, page.payload) == (10, 160, b"<p>10</p>")


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    pages = [(n, f"http://a.example/{n}", "x" * (3 + n % 2)) for n in range(4)]
    fetched_df = fetch_pages(
        write_warc_archive(spark, pages, tmp_path, min_revisit_bytes=4), str(tmp_path)
    )
    assert {
        row.page_id: row.refers_to for row in fetched_df.collect() if row.refers_to
    } == {1: 3}


def test_fetch_pages_raises_on_corrupt_record(spark, tmp_path):
    pages_df = write_warc_archive(spark, PAGES[:1], tmp_path)
    [archive_path] = tmp_path.glob("archives/*")
    # Corrupt the record by zeroing its trailing bytes.
    archive_path.write_bytes(archive_path.read_bytes()[:-20] + bytes(20))
    with pytest.raises(PythonException):
        fetch_pages(pages_df, str(tmp_path)).collect()


def test_empty_archive_returns_no_pages(spark, tmp_path):
    write_warc_archive(spark, [], tmp_path)
    assert (
        fetch_pages(table(spark, "url string", [("a.example",)]), str(tmp_path)).count()
        == 0
    )
