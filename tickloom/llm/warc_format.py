"""Serialise and parse WARC 1.1 response and revisit records."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterable, Iterator, Mapping
from string import punctuation
from typing import BinaryIO
from urllib.parse import quote

# The standard WARC profile URI for revisit records with an identical payload.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# The prefix of every record. These bytes can also occur inside a payload.
RECORD_START = b"WARC/"

# Spark's maximum size for a single value.
_MAX_BLOCK_BYTES = 2**31 - 1

# An extension field; readers that do not recognise it must ignore it.
_PAGE_ID_HEADER = "Page-ID"


def compute_digest(content: bytes) -> str:
    """Return the SHA-1 digest in uppercase Base32."""
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def write_record(capture: Mapping, compression: int) -> bytes:
    """Serialise a capture as a single gzip member, regenerating all WARC headers.

    A capture without a ``payload`` becomes a revisit record that refers to its ``original``.
    """
    digest = capture["payload_digest"]
    payload = capture["payload"]
    block = (capture["http_head"] or b"") + (payload or b"")
    headers = {
        "WARC-Type": "revisit" if payload is None else "response",
        "WARC-Record-ID": _record_id(capture, digest),
        "WARC-Date": capture["date"],
        "WARC-Target-URI": _target_uri(capture),
        "WARC-Payload-Digest": digest
        and (digest if ":" in digest else f"sha1:{digest}"),
        "WARC-Block-Digest": f"sha1:{compute_digest(block)}",
        _PAGE_ID_HEADER: capture["page_id"],
        "Content-Type": (
            "application/http;msgtype=response" if capture["http_head"] else None
        ),
        "Content-Length": len(block),
    }
    if payload is None:
        headers |= {"WARC-Profile": REVISIT_PROFILE, "WARC-Truncated": "length"}
    if original := capture["original"]:
        headers["WARC-Refers-To"] = _record_id(original, digest)
        headers["WARC-Refers-To-Target-URI"] = _target_uri(original)
        headers["WARC-Refers-To-Date"] = original["date"]
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    record = b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (lines.encode(), block)
    return gzip.compress(record, compression, mtime=0)


def read_captures(parts: Iterable[bytes]) -> Iterator[dict]:
    """Yield the response and revisit records of an uncompressed or gzipped archive.

    ``parts`` holds the archive either whole or split on ``RECORD_START``. A truncated or corrupt
    archive yields a final record of type ``unreadable``.
    """
    stream = io.BufferedReader(_ConcatenatedStream(parts))
    is_gzipped = stream.peek().startswith(b"\x1f\x8b")
    try:
        for headers, block in _parse_records(
            gzip.open(stream) if is_gzipped else stream
        ):
            if headers.get("warc-type") in ("response", "revisit"):
                yield _parse_capture(headers, block)
    except (ValueError, EOFError, gzip.BadGzipFile, zlib.error):
        yield {"record_type": "unreadable"}


class _ConcatenatedStream(io.RawIOBase):
    """A stream that joins parts with ``RECORD_START``, buffering one part at a time."""

    def __init__(self, parts: Iterable[bytes]) -> None:
        delimited_parts = (
            RECORD_START + part if n else part for n, part in enumerate(parts)
        )
        self._parts = filter(None, delimited_parts)
        self._unread = memoryview(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        unread = self._unread or memoryview(next(self._parts, b""))
        size = min(len(buffer), len(unread))
        buffer[:size], self._unread = unread[:size], unread[size:]
        return size


def _target_uri(capture: Mapping) -> str:
    """Return the target URI, escaping spaces and line breaks to prevent header injection."""
    return quote(capture["url"] or f"urn:page:{capture['page_id']}", safe=punctuation)


def _record_id(capture: Mapping, digest: str) -> str:
    """Return a deterministic id, so a revisit can refer to a record written by another task."""
    name = f"{_target_uri(capture)} {capture['date']} {capture['page_id']} {digest}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    for version in filter(bytes.strip, iter(stream.readline, b"")):
        if not version.startswith(RECORD_START):
            raise ValueError("a record does not start with its version")
        headers = {}
        while line := stream.readline().strip():
            name, _, value = line.decode(errors="replace").partition(":")
            headers[name.lower()] = value.strip()
        length = int(headers.get("content-length", ""))
        if not 0 <= length <= _MAX_BLOCK_BYTES:
            raise ValueError("a record has an impossible length")
        if len(block := stream.read(length)) != length:
            raise ValueError("a record is cut off")
        yield headers, block


def _parse_capture(headers: Mapping[str, str], block: bytes) -> dict:
    capture = {
        "record_type": headers["warc-type"],
        "record_id": headers.get("warc-record-id"),
        "page_id": (
            int(headers[_PAGE_ID_HEADER.lower()])
            if _PAGE_ID_HEADER.lower() in headers
            else None
        ),
        "url": headers.get("warc-target-uri"),
        "date": headers.get("warc-date"),
    }
    if capture["record_type"] == "revisit":
        digest = headers.get("warc-payload-digest", "").removeprefix("sha1:")
        return capture | {"http_head": block, "payload_digest": digest or None}
    is_http = block.startswith(b"HTTP/") and "http" in headers.get("content-type", "")
    head, blank_line, payload = (
        block.partition(b"\r\n\r\n") if is_http else (b"", b"", block)
    )
    return capture | {
        "http_head": head + blank_line,
        "payload_digest": compute_digest(payload),
        "payload_bytes": len(payload),
        "payload": payload,
    }
