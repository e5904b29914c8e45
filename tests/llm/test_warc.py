"""Test WARC round trips, the on-disk format, and handling of third-party and corrupt files."""

from __future__ import annotations

import gzip
import re
import zlib
from base64 import b32encode
from hashlib import sha1
from pathlib import Path
from random import Random

import pytest

from tests.llm.support import with_conflicting_columns
from tests.support import at, values
from tickloom.llm import frames, queries, warc
from tickloom.runtime import create_literal_df

PAGES_SCHEMA = "page_id bigint, url string, html string"
CRAWL_TIME = at("2024-05-01 12:00")

# Synthetic payload that mimics a boundary between two WARC records.
FAKE_WARC_HEADER = "é\x00\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"


def digest(payload: bytes) -> str:
    return b32encode(sha1(payload).digest()).decode()


def archive(spark, rows: list[tuple], output_dir: Path, **options) -> str:
    pages_df = with_conflicting_columns(
        create_literal_df(spark, rows, PAGES_SCHEMA).coalesce(1)
    )
    warc.write_archives(
        warc.pages_to_captures(pages_df, CRAWL_TIME), str(output_dir), **options
    )
    return str(output_dir)


def read_gzip_members(archive_dir: str) -> list[bytes]:
    members = []
    for file in Path(archive_dir).glob("*.warc.gz"):
        remaining = file.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(wbits=31)
            members.append(decompressor.decompress(remaining))
            assert decompressor.eof
            remaining = decompressor.unused_data
    return members


@pytest.mark.parametrize("broadcast_bytes", [frames.BROADCAST_BYTES, 0])
def test_deduplicates_payloads_keeping_lowest_page_id(
    spark, tmp_path, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", broadcast_bytes)
    rng = Random(1)
    common_pages = ["hot"] * 4 + [None, "", FAKE_WARC_HEADER]
    pages = [rng.choice([*common_pages, str(i), str(i % 40)]) for i in range(300)]
    rows = [
        (page_id, rng.choice([None, "http://example.org/"]), page)
        for page_id, page in enumerate(pages)
    ]
    create_literal_df(spark, rng.sample(rows, 300), PAGES_SCHEMA).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    payloads = [(page or "").encode() for page in pages]
    expected = []
    for page_id, payload in enumerate(payloads):
        original_id = payloads.index(payload)
        record = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        expected.append((page_id, len(payload), digest(payload), *record))
    assert values(queries.archive_pages(spark, str(tmp_path))) == expected


def test_revisit_is_separate_gzip_member_referencing_original_response(spark, tmp_path):
    rows = [
        (1, "http://example.org/a b\r\nPage-ID: 9", "<p>same</p>"),
        (2, None, "<p>same</p>"),
    ]
    response, revisit = sorted(
        read_gzip_members(archive(spark, rows, tmp_path / "out"))
    )
    response_headers, revisit_headers = (
        dict(re.findall(r"(\S+): (.*)\r", r.decode())) for r in (response, revisit)
    )
    assert response.endswith(b"\r\n\r\n<p>same</p>\r\n\r\n")
    assert b"<p>" not in revisit
    assert (response_headers["Page-ID"], revisit_headers["WARC-Target-URI"]) == (
        "1",
        "urn:page:2",
    )
    assert (
        revisit_headers["WARC-Refers-To"]
        == response_headers["WARC-Record-ID"]
        != revisit_headers["WARC-Record-ID"]
    )
    assert (
        revisit_headers["WARC-Refers-To-Target-URI"]
        == response_headers["WARC-Target-URI"]
    )
    assert revisit_headers["WARC-Refers-To-Date"] == "2024-05-01T12:00:00Z"
    assert revisit_headers["WARC-Payload-Digest"] == f"sha1:{digest(b'<p>same</p>')}"


def test_handles_small_payloads_duplicate_rows_and_null_ids(spark, tmp_path):
    rows = [(n, None, "long") for n in (None, 5, 5, 6, 6)] + [
        (n, None, "abc") for n in (7, 8)
    ]
    archive_dir = archive(spark, rows, tmp_path / "out", min_payload_bytes=4)
    resolved_df = warc.resolve_revisits(warc.read_archives(spark, archive_dir))
    expected = [(None, 5), (5, None), (5, None), (6, 5), (6, 5), (7, None), (8, None)]
    assert values(resolved_df, "page_id", "original.page_id") == expected


def test_large_payloads_round_trip_and_files_roll_over_at_target_size(spark, tmp_path):
    rng = Random(2)
    pages = [*(rng.randbytes(700_000).hex() for _ in range(4)), "a" * (17 << 20)]
    rows = [(page_id, None, page) for page_id, page in enumerate(pages)]
    records_df = warc.read_archives(
        spark, archive(spark, rows, tmp_path / "out", archive_megabytes=1)
    )
    assert values(records_df, "page_id", "payload") == list(
        enumerate(map(str.encode, pages))
    )
    assert len(set(values(records_df, "archive"))) == 3


def test_deduplicates_across_third_party_archives_and_reports_corruption(
    spark, tmp_path
):
    def make_record(record_type: str, uri: str, payload: bytes) -> bytes:
        block = b"HTTP/1.1 200 OK\r\nServer: x\r\n\r\n" + payload * (
            record_type != "revisit"
        )
        header = (
            f"WARC/1.0\r\nwarc-type: {record_type}\r\nWARC-Target-URI: {uri}\r\n"
            f"WARC-Date: 2024-05-01T00:00:00Z\r\nWARC-Payload-Digest: sha1:{digest(payload)}\r\n"
            f"Content-Type: application/http\r\nContent-Length: {len(block)}\r\n\r\n"
        )
        return header.encode() + block + b"\r\n\r\n"

    crawl_dir = tmp_path / "crawl"
    output_dir = str(tmp_path / "packed")
    crawl_dir.mkdir()
    uncompressed = make_record("warcinfo", "i", b"") + make_record("revisit", "a", b"x")
    uncompressed += make_record("response", "b", b"x") + make_record(
        "revisit", "d", b"elsewhere"
    )
    (crawl_dir / "1.warc").write_bytes(uncompressed)
    # Deliberately truncate the last gzip member.
    members = map(
        gzip.compress,
        (make_record("response", "c", b"x"), make_record("response", "e", b"y")),
    )
    (crawl_dir / "2.warc.gz").write_bytes(b"".join(members)[:-30])

    records_df = warc.read_archives(spark, str(crawl_dir))
    assert (
        records_df.filter("record_type = 'unreadable'")
        .first()
        .archive.endswith("2.warc.gz")
    )
    warc.write_archives(records_df, output_dir)
    resolved_df = warc.resolve_revisits(warc.read_archives(spark, output_dir))
    assert values(
        resolved_df, "url", "record_type", "payload_bytes", "original.url"
    ) == [
        ("a", "revisit", 1, "b"),
        ("b", "response", 1, None),
        ("c", "revisit", 1, "b"),
        ("d", "revisit", None, None),
    ]
    assert all(b"Server: x" in member for member in read_gzip_members(output_dir))


def test_empty_input_produces_no_records(spark, tmp_path):
    records_df = warc.read_archives(spark, archive(spark, [], tmp_path / "out"))
    assert warc.resolve_revisits(records_df).isEmpty()


@pytest.mark.parametrize("whole_megabytes", [128, 0])
def test_streaming_and_whole_file_reads_return_identical_payloads(
    spark, tmp_path, whole_megabytes
):
    def make_record(page_id: int, payload: bytes, content_length: int) -> bytes:
        header = f"WARC/1.1\r\nWARC-Type: response\r\nPage-ID: {page_id}\r\nContent-Length: {content_length}"
        return gzip.compress(b"%b\r\n\r\n%b\r\n\r\n" % (header.encode(), payload))

    rng = Random(3)
    fragments = [
        b"WARC/",
        b"WARC",
        b"WWA",
        b"\r\n",
        b"\xff\x00",
        b"\xef\xbb\xbf",
        b"x" * 999,
    ]
    payloads = [b"".join(rng.choices(fragments, k=n**2)) for n in range(60)]
    members = [
        make_record(page_id, payload, len(payload))
        for page_id, payload in enumerate(payloads)
    ]
    (tmp_path / "1.warc.gz").write_bytes(gzip.compress(b"").join(members[:30]))
    # The last record has a deliberately invalid Content-Length.
    (tmp_path / "2.warc.gz").write_bytes(
        b"".join(members[30:50]) + make_record(99, b"", 10**18)
    )
    (tmp_path / "3.warc").write_bytes(gzip.decompress(b"".join(members[50:])))

    records_df = warc.read_archives(
        spark, str(tmp_path), whole_megabytes=whole_megabytes
    )
    assert values(records_df, "page_id", "payload", "record_type") == [
        (None, None, "unreadable"),
        *((page_id, payload, "response") for page_id, payload in enumerate(payloads)),
    ]
