"""Tests for reading and writing WARC archives. All pages and URLs are synthetic."""

import base64
import gzip
import hashlib
from collections import Counter

import pytest
from pyspark.errors import AnalysisException

from blockgauge.llm import warc
from blockgauge.llm.tables import PAGE_SCHEMA
from blockgauge.llm.warc_records import format_record, iter_gzip_members, parse_record
from tests.llm.texts import with_conflicting_columns
from tests.support import assert_same_rows, read_rows

HANDWRITTEN_WARC = (
    b"WARC/1.0\r\nwarc-type: response\r\nWARC-Target-URI: http://example.com/\r\n"
    b"WARC-Payload-Digest: sha1:VL2MMHO4YXUKFWV63YHTWSBM3GXKSQ2N\r\n"
    b"Content-Type: application/http;msgtype=response\r\nContent-Length: 24\r\n\r\n"
    b"HTTP/1.1 200 OK\r\n\r\nhello\r\n\r\n"
)


def expected_payloads(pages):
    max_id_by_html = {
        html or "": page_id
        for page_id, _, html in sorted(pages, key=lambda page: page[0])
    }
    for page_id, _, html in pages:
        payload = (html or "").encode()
        response_id = max_id_by_html[html or ""]
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        type_and_ref = (
            ("response", None) if response_id == page_id else ("revisit", response_id)
        )
        yield page_id, len(payload), digest, *type_and_ref


def test_parses_handwritten_record_and_detects_corruption():
    record = parse_record(HANDWRITTEN_WARC)
    assert (record["url"], record["payload"]) == ("http://example.com/", b"hello")
    for corrupted in (
        HANDWRITTEN_WARC[:-1],
        HANDWRITTEN_WARC.replace(b"hello", b"jello"),
        b"",
    ):
        with pytest.raises(ValueError):
            parse_record(corrupted)
    with pytest.raises(ValueError):
        list(iter_gzip_members([gzip.compress(HANDWRITTEN_WARC)[:-3]]))


def test_url_encoding_prevents_header_injection():
    record = format_record(
        {"page_id": 1, "url": "http://a/é\r\nPage-ID: 2"}, b"", "2024", None
    )
    assert b"WARC-Target-URI: http://a/%C3%A9%0D%0APage-ID:%202\r\n" in record


def test_coalesces_nearby_byte_ranges():
    locations = [
        ("a", 0),
        ("a", 10),
        ("a", 25),
        ("a", 41),
        ("a", 51),
        ("a", 61),
        ("a", 75),
        ("b", 85),
    ]
    entries = [
        {"file": file, "offset": offset, "length": 10} for file, offset in locations
    ]
    batches = warc.coalesce_ranges(entries, gap_bytes=5, read_bytes=40)
    assert [[e["offset"] for e in batch] for batch in batches] == [
        [0, 10, 25],
        [41, 51, 61],
        [75],
        [85],
    ]


def test_stored_pages_round_trip(spark, typical_dir):
    pages = [tuple(row.values()) for row in read_rows(typical_dir, "pages")]
    assert_same_rows(warc.archived_pages(spark, typical_dir), expected_payloads(pages))


def test_round_trip_with_revisits_and_filtered_index(spark, tmp_path):
    bodies = [
        None,
        "",
        "é😀",
        "é😀",
        "é😀",
        HANDWRITTEN_WARC.decode(),
        "x" * 5_000_000,
        *map(str, range(40)),
    ]
    pages = [
        (n, f"http://example.com/{n}" if n else None, html)
        for n, html in enumerate(bodies)
    ]
    pages_df = with_conflicting_columns(spark.createDataFrame(pages, PAGE_SCHEMA))
    archive_dir = str(tmp_path / "a b")
    index_df = warc.write_archive(pages_df, archive_dir, file_bytes=1_000)
    assert_same_rows(
        warc.resolve_page_payloads(warc.read_records(index_df, archive_dir)),
        expected_payloads(pages),
    )
    filtered_df = warc.read_records(index_df.filter("url RLIKE '/[3-6]$'"), archive_dir)
    payloads = {
        row.page_id: row.payload and row.payload.decode()
        for row in filtered_df.collect()
    }
    assert payloads == {3: None, 4: bodies[4], 5: bodies[5], 6: bodies[6]}
    assert_same_rows(warc.build_index(spark, archive_dir), index_df.collect())
    with pytest.raises(AnalysisException):
        warc.write_archive(pages_df, archive_dir)


def test_handles_null_ids_duplicate_rows_and_small_payloads(spark, tmp_path):
    pages = [
        (7, "u", "same"),
        (7, "u", "same"),
        (None, "v", "same"),
        (1, "w", "s"),
        (2, "w", "s"),
    ]
    archive_dir = str(tmp_path)
    index_df = warc.write_archive(
        spark.createDataFrame(pages, PAGE_SCHEMA), archive_dir, min_revisit_bytes=2
    )
    results = warc.resolve_page_payloads(
        warc.read_records(index_df, archive_dir)
    ).collect()
    assert Counter((row.page_id, row.refers_to) for row in results) == Counter(
        [(7, None), (7, None), (None, 7), (1, None), (2, None)]
    )


def test_handles_empty_input(spark, tmp_path):
    index_df = warc.write_archive(spark.createDataFrame([], PAGE_SCHEMA), str(tmp_path))
    assert (
        warc.resolve_page_payloads(warc.read_records(index_df, str(tmp_path))).collect()
        == []
    )
