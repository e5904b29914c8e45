"""Read and write WARC web archives with payload deduplication.

A *capture* is a row of ``page_id``, ``url``, ``date``, ``http_head``, ``payload_digest`` and
``payload``. Only header columns are shuffled, by digest, to find each payload's original capture.
The original is written as a response record and each duplicate as a revisit that refers to it.
Captures come from pages or existing archives, so ``write_archives(read_archives(...), ...)``
deduplicates a crawl across its files.
"""

from __future__ import annotations

import gzip
from collections.abc import Iterable, Iterator
from datetime import datetime
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickloom.llm.batches import chunk_bounds
from tickloom.llm.frames import (
    broadcast_if_small,
    get_group_representatives,
    with_salt,
    checkpoint,
    clean_text_column,
)
from tickloom.llm.spans import let
from tickloom.llm.warc_format import RECORD_START, read_captures, write_record
from tickloom.sinks.files import FileStore

RECORD_SCHEMA = """archive string, record_type string, record_id string, page_id bigint, url string,
    date string, http_head binary, payload_digest string, payload_bytes bigint, payload binary"""

_BLOCK_BYTES = 1 << 20


def pages_to_captures(pages: DataFrame, captured_at: datetime) -> DataFrame:
    """Convert pages (``page_id``, ``url``, ``html``) to captures dated ``captured_at`` (UTC).

    The payload is the UTF-8 encoded HTML, or empty if it is null. No other columns are read.
    """
    payload = clean_text_column("html").cast("binary")
    header_template = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
    return pages.select(
        F.col("page_id").cast("bigint").alias("page_id"),
        "url",
        F.lit(f"{captured_at:%Y-%m-%dT%H:%M:%SZ}").alias("date"),
        F.format_string(header_template, F.length(payload))
        .cast("binary")
        .alias("http_head"),
        let(F.sha1(payload), _base32).alias("payload_digest"),
        payload.alias("payload"),
    )


def write_archives(
    captures: DataFrame,
    output_dir: str,
    *,
    min_payload_bytes: int = 0,
    archive_megabytes: int = 32,
    compression: int = 1,
) -> None:
    """Write one record per capture to ``*.warc.gz`` files in a new directory.

    Payloads of at least ``min_payload_bytes`` are deduplicated: the capture with the smallest
    ``page_id`` becomes the response and the others become revisits. Null ids sort last, and ties
    are broken by date and URL; rows that match on all of these are written identically. A revisit
    whose payload is missing from the input stays a revisit, and a null URL becomes
    ``urn:page:<id>``. Empty input produces a directory with no records.

    Payloads are not shuffled as long as the duplicate digests are small enough to broadcast. Spark
    commits the files, so task retries do not produce duplicate output.
    """
    capture_cols = ("page_id", "url", "date", "http_head", "payload_digest", "payload")
    salted = with_salt(
        captures.select(*capture_cols).dropna("all"), "page_id", "url", "date"
    )
    has_payload = F.col("payload").isNotNull()
    candidates = salted.where(~has_payload | (F.length("payload") >= min_payload_bytes))
    originals = get_group_representatives(
        candidates, ["payload_digest"], F.when(has_payload, _precedence())
    )
    duplicate_digests = checkpoint(
        originals.where("copies > 1").select("payload_digest", "salt", "leader")
    )
    duplicate_digests = broadcast_if_small(
        duplicate_digests, 128 + F.zeroifnull(F.octet_length("leader.url"))
    )

    original = F.col("leader")
    is_revisit = ~has_payload | (
        original.isNotNull() & ~original.eqNullSafe(_precedence())
    )
    dedup_cols = {
        "payload": F.when(~is_revisit, F.col("payload")),
        "original": F.when(is_revisit, original),
    }
    records = salted.join(
        duplicate_digests, ["payload_digest", "salt"], "left"
    ).withColumns(dedup_cols)

    def serialise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            b[i:j] for b in batches for i, j in chunk_bounds(b["payload"], _BLOCK_BYTES)
        )
        members = (
            write_record(row, compression)
            for chunk in chunks
            for row in chunk.to_pylist()
        )
        for block in _batch_by_size((len(member), member) for member in members):
            yield pa.record_batch({"block": [_strip_trailing_zero(b"".join(block))]})

    blocks = records.select(*capture_cols, "original").mapInArrow(
        serialise, "block binary"
    )
    writer = blocks.select(F.col("block").cast("string")).write
    writer.option("maxRecordsPerFile", archive_megabytes).text(
        output_dir, "none", lineSep="\0"
    )
    files = FileStore(captures.sparkSession, output_dir)
    for name in files.names("part-*.txt"):
        if not files.rename(name, name.removesuffix(".txt") + ".warc.gz"):
            raise OSError(f"could not rename {name} in {output_dir}")


def read_archives(
    spark: SparkSession,
    input_dir: str,
    *,
    payloads: bool = True,
    whole_megabytes: int = 128,
) -> DataFrame:
    """Read response and revisit records from the ``*.warc`` and ``*.warc.gz`` files in a directory.

    The output schema is ``RECORD_SCHEMA``. A response's digest is computed from its payload; a
    revisit has its declared digest and no payload. With ``payloads=False``, payloads are omitted
    but their sizes are still reported. A corrupt file yields the records before the corruption,
    followed by one row of type ``unreadable``.

    Uncompressed files, and gzipped files up to ``whole_megabytes``, are loaded into task memory as
    stored. Larger gzipped files are streamed record by record. Spark decompresses these and fails
    the job on a corrupt gzip stream, which it cannot distinguish from a storage failure.
    """
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def iter_sized_records(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, dict]]:
        rows = (row for batch in batches for row in zip(*batch.columns, strict=True))
        for path, parts in groupby(rows, lambda row: row[0].as_py()):
            for capture in read_captures(part.as_py() for _, part in parts):
                payload = capture.get("payload") if payloads else None
                yield 512 + len(payload or b""), capture | {
                    "archive": path,
                    "payload": payload,
                }

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.RecordBatch.from_pylist(rows, schema)
            for rows in _batch_by_size(iter_sized_records(batches))
        )

    return _read_archive_parts(spark, input_dir, whole_megabytes << 20).mapInArrow(
        parse, RECORD_SCHEMA
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return record headers, with each revisit joined to the response that holds its payload.

    A revisit gets that response's ``payload_bytes`` and an ``original`` struct of its ``page_id``,
    ``url``, ``record_id`` and ``archive``. If several responses match, the precedence is the same
    as in :func:`write_archives`. ``original`` is null for responses and unmatched revisits. Columns
    outside ``RECORD_SCHEMA`` are not read.
    """
    header_cols = [
        n
        for n in StructType.fromDDL(RECORD_SCHEMA).names
        if n not in ("http_head", "payload")
    ]
    headers = with_salt(checkpoint(records.select(*header_cols)), "record_id")
    response = F.struct("page_id", "url", "record_id", "archive")
    sort_key = F.struct(_precedence(), "payload_bytes", response.alias("response"))
    record_type = F.col("record_type")
    originals = get_group_representatives(
        headers, ["payload_digest"], F.when(record_type == "response", sort_key)
    )
    joined = headers.join(
        originals.where("copies > 1"), ["payload_digest", "salt"], "left"
    )
    payload_bytes = F.coalesce("payload_bytes", "leader.payload_bytes")
    original = F.when(record_type == "revisit", F.col("leader.response"))
    return joined.withColumn("payload_bytes", payload_bytes).select(
        *header_cols, original.alias("original")
    )


def _read_archive_parts(
    spark: SparkSession, input_dir: str, max_in_memory_bytes: int
) -> DataFrame:
    """Read (path, content) rows. Gzip is not splittable, so a file's parts arrive in order."""
    path = F.col("_metadata.file_path")
    size = F.col("_metadata.file_size")
    is_streamed = path.endswith(".gz") & (size > max_in_memory_bytes)
    files = spark.read.load(input_dir, "binaryFile", pathGlobFilter="*.{warc,warc.gz}")
    parts = spark.read.text(
        input_dir, lineSep=RECORD_START.decode(), pathGlobFilter="*.warc.gz"
    )
    whole_files = files.where(~is_streamed).select(path, "content")
    return whole_files.union(
        parts.where(is_streamed).select(path, F.col("value").cast("binary"))
    )


def _precedence() -> Column:
    return F.struct(F.isnull("page_id").alias("unnamed"), "page_id", "date", "url")


def _base32(sha1_hex: Column) -> Column:
    """Convert each 10 hex digits to 8 Base32 digits, then map Spark's alphabet to WARC's."""
    groups = (
        F.lpad(F.conv(F.substring(sha1_hex, n, 10), 16, 32), 8, "0")
        for n in (1, 11, 21, 31)
    )
    return F.translate(
        F.concat(*groups),
        "0123456789ABCDEFGHIJKLMNOPQRSTUV",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    )


def _batch_by_size(sized_items: Iterable[tuple[int, object]]) -> Iterator[list]:
    batch, total_bytes = [], 0
    for size, item in sized_items:
        batch.append(item)
        if (total_bytes := total_bytes + size) >= _BLOCK_BYTES:
            yield batch
            batch, total_bytes = [], 0
    if batch:
        yield batch


def _strip_trailing_zero(members: bytes) -> bytes:
    """Strip the trailing zero byte, which Spark's text writer adds back as the line separator.

    A gzip member ends with the high byte of its uncompressed size, which is zero below 16 MB. For
    a larger record, an empty member is appended so that the data still ends in zero.
    """
    return (members if members[-1] == 0 else members + gzip.compress(b"", mtime=0))[:-1]
