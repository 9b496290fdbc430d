"""Write web pages as WARC 1.1 archives and read archives in parallel by byte range.

An archive is a sequence of gzip members with one record each. It has no index, so a task that
starts mid-file scans for the gzip magic bytes and decodes each candidate to verify that it is a
record boundary. A task reads the records that start inside its range, wherever they end.

Edge cases:
- Null HTML becomes an empty payload, and a null URL is written as `about:blank`. Whitespace and
  control characters in a URL are percent-encoded.
- Every row produces a record, including duplicates. A row without an id is always a response.
  Different payloads with the same id are deduplicated independently.
- An empty table produces an archive with no records. A corrupt archive raises `DamagedArchive`.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator, Mapping
from datetime import UTC, datetime
from functools import partial
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    lit,
    octet_length,
    sha2,
    unhex,
)
from pyspark.sql.pandas.types import from_arrow_schema

from txnwatch.llm.words import iter_text_chunks
from txnwatch.operators.salting import with_leader
from txnwatch.session import shuffle_partitions
from txnwatch.sources.scratch import IntermediateTables, materialize

RECORD_COLUMNS = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "url": pa.string(),
        "page_id": pa.int64(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)

_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_BLANK_LINE = b"\r\n\r\n"
_UNSAFE_IN_URL = re.compile(r"[\s\x00-\x1f\x7f]")
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# A stored (uncompressed) deflate block holds at most 65,535 bytes. Unlike real records, records
# embedded in another record's payload therefore never form a contiguous sequence longer than this.
_VALIDATION_BYTES = 1 << 16

_READ_BYTES = 1 << 20
_INFLATE_BYTES = 1 << 13
_BATCH_BYTES = 1 << 22


class DamagedArchive(ValueError):
    """Raised when no complete record is found at an expected record boundary."""


class _Record(NamedTuple):
    start: int
    end: int
    headers: dict[str, str]
    block: bytes


def write_warc(
    pages: DataFrame,
    path: str,
    revisit_from_bytes: int = 0,
    fetched_at: datetime | None = None,
) -> None:
    """Write (`page_id`, `url`, `html`) to a new directory of `.warc.gz` files, one per task.

    Identical payloads of at least `revisit_from_bytes` are deduplicated: the largest id is stored
    as a response and the others as revisit records that refer to it. `fetched_at` defaults to now.
    """
    pages = pages.select(
        col("page_id").cast("long"), "url", coalesce("html", lit("")).alias("text")
    ).withColumn("key", unhex(sha2("text", 256)))
    eligible = pages.where(
        isnotnull("page_id") & (octet_length("text") >= revisit_from_bytes)
    )
    with IntermediateTables() as intermediates:
        digests = intermediates.materialize(eligible.select("page_id", "key"))
        with_leaders = with_leader(
            digests, "key", "page_id", F.max("page_id"), how="inner"
        )
        duplicates = with_leaders.where("page_id <> leader").selectExpr(
            "page_id", "key", "leader AS original"
        )
        revisits = materialize(duplicates.distinct())
    date = (
        (fetched_at or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    pages_with_refs = pages.join(revisits, ["page_id", "key"], "left").drop("key")
    members = pages_with_refs.mapInArrow(
        partial(_encode_gzip_members, date=date), "member binary"
    )
    # Spark's text writer commits each file exactly once on any file system, even with task retries.
    # The line separator it appends to each row supplies the member's trailing zero byte.
    members.select(col("member").cast("string")).write.text(path, "none", lineSep="\0")
    with IntermediateTables() as intermediates:
        files = intermediates.materialize(_list_files(pages.sparkSession, path))
        files.mapInArrow(_rename_to_warc, files.schema).write.save(
            format="noop", mode="append"
        )


def read_warc(spark: SparkSession, path: str, range_bytes: int = 1 << 24) -> DataFrame:
    """Read the records of the archives under `path`, split into ranges of `range_bytes`.

    The schema is `RECORD_COLUMNS`. A response's size and base32 SHA-1 digest are computed from its
    payload. A revisit has no payload, so its size and digest come from its headers. Page ids are
    null in archives from other writers. Executors open the files through `pyarrow.fs`.
    """
    start_expr = f"explode(sequence(0, length - 1, {range_bytes}L)) AS start"
    ranges = _list_files(spark, path).selectExpr("path", start_expr)
    return ranges.repartition(shuffle_partitions(spark), "path", "start").mapInArrow(
        partial(_read_ranges, range_bytes=range_bytes),
        from_arrow_schema(RECORD_COLUMNS),
    )


def _list_files(spark: SparkSession, path: str) -> DataFrame:
    return (
        spark.read.format("binaryFile")
        .load(path)
        .where("length > 0")
        .select("path", "length")
    )


def _resolve_filesystem(hadoop_path: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", hadoop_path), safe=":/@"))


def _rename_to_warc(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rename the output files to `.warc.gz`. A retried task skips files already renamed."""
    for batch in batches:
        for fs, file_path in map(_resolve_filesystem, batch["path"].to_pylist()):
            if fs.get_file_info(file_path).is_file:
                fs.move(file_path, f"{file_path.removesuffix('.txt')}.warc.gz")
        yield batch


def _encode_gzip_members(
    batches: Iterator[pa.RecordBatch], date: str
) -> Iterator[pa.RecordBatch]:
    """Encode each page as a gzip member, omitting the last byte (the high byte of its size).

    That byte is nonzero from 16 MiB up, so an empty member is appended to restore the trailing zero.
    """
    for chunk, texts in iter_text_chunks(batches):
        members = []
        for page, html in zip(chunk.drop_columns("text").to_pylist(), texts):
            member = zlib.compress(
                _serialize_record(**page, payload=html.encode(), date=date),
                wbits=_GZIP_WBITS,
            )
            if member[-1]:
                member += zlib.compress(b"", wbits=_GZIP_WBITS)
            members.append(member[:-1])
        yield pa.record_batch({"member": members})


def _serialize_record(
    page_id: int | None,
    url: str | None,
    original: int | None,
    payload: bytes,
    date: str,
) -> bytes:
    digest = _digest(payload)
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _serialize_headers("HTTP/1.1 200 OK", http_headers) + (
        payload if original is None else b""
    )
    headers = {
        "WARC-Type": "response" if original is None else "revisit",
        "WARC-Record-ID": _record_id(page_id, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": _UNSAFE_IN_URL.sub(
            lambda match: quote(match[0]), url or "about:blank"
        ),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page_id,
    }
    if original is not None:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, digest, date),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original,
        }
    headers |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _serialize_headers("WARC/1.1", headers) + block + _BLANK_LINE


def _serialize_headers(start_line: str, headers: Mapping[str, object]) -> bytes:
    lines = (f"{name}: {value}" for name, value in headers.items() if value is not None)
    return "\r\n".join([start_line, *lines]).encode() + _BLANK_LINE


def _record_id(page_id: int | None, digest: str, date: str) -> str:
    """Derive the record id from the page, so a revisit can reference another task's record."""
    name = f"{date}/{page_id}/{digest}"
    return f"<{(uuid.uuid4() if page_id is None else uuid.uuid5(uuid.NAMESPACE_URL, name)).urn}>"


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _read_ranges(
    batches: Iterator[pa.RecordBatch], range_bytes: int
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for split in (split for batch in batches for split in batch.to_pylist()):
        fs, file_path = _resolve_filesystem(split["path"])
        with fs.open_input_file(file_path) as file:
            reader = _ArchiveReader(file, file.size(), split["path"])
            for record in reader.owned(split["start"], split["start"] + range_bytes):
                rows.append(_record_to_row(split["path"], record))
                buffered_bytes += len(record.block) + record.end - record.start
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, RECORD_COLUMNS)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, RECORD_COLUMNS)


def _record_to_row(file: str, record: _Record) -> dict:
    headers = record.headers
    http_headers = {}
    payload = record.block
    if headers.get("content-type", "").startswith("application/http"):
        http_headers, payload = _parse_headers(payload)
    if headers.get("warc-type") == "revisit":
        size = _parse_int(http_headers.get("content-length"))
        digest = headers.get("warc-payload-digest", "").rpartition(":")[2] or None
        payload = None
    else:
        size, digest = len(payload), _digest(payload)
    return {
        "file": file,
        "offset": record.start,
        "record_type": headers.get("warc-type"),
        "record_id": headers.get("warc-record-id"),
        "url": headers.get("warc-target-uri"),
        "page_id": _parse_int(headers.get("page-id")),
        "refers_to": _parse_int(headers.get("refers-to-page-id")),
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": payload,
    }


def _parse_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a WARC or HTTP message into its headers, keyed by lowercase name, and its body."""
    header_bytes, _, body = message.partition(_BLANK_LINE)
    fields = (
        line.partition(":")
        for line in header_bytes.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in fields}, body


def _parse_int(text: str | None) -> int | None:
    return int(text) if text and re.fullmatch(r"-?[0-9]+", text) else None


class _ArchiveReader:
    """Buffered record reader for a single archive file."""

    def __init__(self, file: BinaryIO, size: int, name: str):
        self._file = file
        self._size = size
        self._name = name
        self._buffer, self._buffer_start = b"", 0

    def owned(self, start: int, end: int) -> Iterator[_Record]:
        """Yield the records that start in the byte range [`start`, `end`).

        Reading continues through the next range's validation window. Corruption there would make
        that range silently skip valid records, so it is reported here.
        """
        offset = self._first_start(start, min(end, self._size)) if start else 0
        if offset is None:
            return
        while offset < min(end, self._size):
            record = self._record_at(offset)
            offset = record.end
            if record.headers:
                yield record
        self._prove_chain(offset)

    def _first_start(self, offset: int, end: int) -> int | None:
        while offset < end:
            window = self._read(offset, _INFLATE_BYTES)
            magic_index = window.find(
                _GZIP_MAGIC, 0, end - offset + len(_GZIP_MAGIC) - 1
            )
            if magic_index < 0:
                offset += _INFLATE_BYTES - len(_GZIP_MAGIC) + 1
                continue
            try:
                self._prove_chain(offset + magic_index)
            except DamagedArchive:
                offset += magic_index + 1
            else:
                return offset + magic_index
        return None

    def _prove_chain(self, start: int) -> None:
        offset = start
        while offset < min(start + _VALIDATION_BYTES, self._size):
            offset = self._record_at(offset).end

    def _record_at(self, start: int) -> _Record:
        """Read the member at `start` and validate its checksum and headers (none if it is empty)."""
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        offset = start
        data = bytearray()
        try:
            while (
                not decompressor.eof
                and b"WARC/".startswith(data[:5])
                and offset < self._size
            ):
                chunk = self._read(offset, _INFLATE_BYTES)
                data += decompressor.decompress(chunk)
                offset += len(chunk) - len(decompressor.unused_data)
        except zlib.error as error:
            raise DamagedArchive(
                f"no gzip member at byte {start} of {self._name}"
            ) from error
        headers, body = _parse_headers(bytes(data))
        length = _parse_int(headers.get("content-length"))
        is_complete = length is not None and body[length:] == _BLANK_LINE
        if not decompressor.eof or (
            data and not (data.startswith(b"WARC/") and is_complete)
        ):
            raise DamagedArchive(
                f"no single, whole record at byte {start} of {self._name}"
            )
        return _Record(start, offset, headers, body[:length])

    def _read(self, offset: int, num_bytes: int) -> bytes:
        num_bytes = min(num_bytes, self._size - offset)
        if not 0 <= offset - self._buffer_start <= len(self._buffer) - num_bytes:
            self._file.seek(offset)
            self._buffer, self._buffer_start = self._file.read(_READ_BYTES), offset
        buffer_offset = offset - self._buffer_start
        return self._buffer[buffer_offset : buffer_offset + num_bytes]
