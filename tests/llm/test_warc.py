"""WARC read and write tests. The pages and the corrupt or nested archives are synthetic."""

from __future__ import annotations

import base64
import gzip
import hashlib
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm import corpus
from tests.support import rows_of
from txnwatch.llm.queries import archived_pages
from txnwatch.llm.warc import read_warc, write_warc

SUMMARY_COLUMNS = (
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
)


def pages(spark, rows):
    return corpus.table(
        spark, rows, page_id=pa.int64(), url=pa.string(), html=pa.string()
    )


def summary(
    page_id: int | None, html: str | None, refers_to: int | None = None
) -> tuple:
    payload = (html or "").encode()
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    return (
        page_id,
        len(payload),
        digest,
        "revisit" if refers_to else "response",
        refers_to,
    )


def foreign_member(payload: bytes, level: int = 6) -> bytes:
    header = (
        f"WARC/1.0\r\nwarc-type: resource\r\ncontent-length: {len(payload)}\r\n\r\n"
    )
    return gzip.compress(header.encode() + payload + b"\r\n\r\n", level)


def test_query_round_trips_every_page(spark, typical_source):
    rows = rows_of(pq.read_table(f"{typical_source}/pages.parquet"), "page_id", "html")
    actual = rows_of(archived_pages(spark, typical_source), *SUMMARY_COLUMNS)
    assert sorted(actual) == sorted(summary(*page) for page in rows)


@pytest.mark.parametrize("range_bytes", [333, 20_000, 1 << 24])
def test_reads_each_record_once_regardless_of_split_size(spark, tmp_path, range_bytes):
    rows = [
        (n, f"https://example.org/{n}", corpus.text(n, n * n % 900))
        for n in range(1, 30)
    ]
    rows += [(n, "https://example.org/big", corpus.text(n, 20_000)) for n in (30, 31)]
    output_dir = str(tmp_path / "with space")
    write_warc(pages(spark, rows).repartition(2, "page_id"), output_dir)
    actual = rows_of(
        read_warc(spark, output_dir, range_bytes), "page_id", "url", "payload"
    )
    assert sorted(actual) == [
        (page_id, url, html.encode()) for page_id, url, html in rows
    ]


def test_output_is_standard_gzip_with_well_formed_records(spark, tmp_path):
    rows = [(1, "https://example.org/a b\r\nX: y", "<p>é</p>"), (2, None, "<p>é</p>")]
    write_warc(pages(spark, rows).coalesce(1), str(tmp_path / "out"))
    (file,) = (tmp_path / "out").glob("part-*.warc.gz")
    revisit, response = (
        gzip.decompress(file.read_bytes()).decode().split("WARC/1.1\r\n")[1:]
    )
    record_id = response.partition("WARC-Record-ID: ")[2].partition("\r\n")[0]
    assert f"WARC-Refers-To: {record_id}\r\n" in revisit and "<p>" not in revisit
    assert "WARC-Target-URI: https://example.org/a%20b%0D%0AX:%20y\r\n" in revisit
    header, _, block = response.encode().partition(b"\r\n\r\n")
    assert header.endswith(b"Content-Length: %d" % (len(block) - 4))
    assert block.startswith(b"HTTP/1.1 200") and block.endswith(
        "<p>é</p>\r\n\r\n".encode()
    )


@pytest.mark.parametrize("range_bytes", [3_001, 50_000])
def test_records_nested_in_payload_are_not_parsed_as_top_level(
    spark, tmp_path, range_bytes
):
    inner = b"".join(foreign_member(corpus.text(n, 500).encode()) for n in range(80))
    payloads = [
        b"first",
        b"\x1f\x8b\x08" * 500,
        inner,
        b"between",
        inner[:9_000],
        b"last",
    ]
    (tmp_path / "nested.warc.gz").write_bytes(
        b"".join(foreign_member(p, 0) for p in payloads)
    )
    records = read_warc(spark, str(tmp_path), range_bytes).orderBy("offset")
    assert rows_of(records, "payload") == [(payload,) for payload in payloads]


def test_split_can_start_at_any_byte_offset(spark, tmp_path):
    (tmp_path / "tiny.warc.gz").write_bytes(
        b"".join(map(foreign_member, (b"a", b"", b"c")))
    )
    actual = rows_of(read_warc(spark, str(tmp_path), range_bytes=1), "payload")
    assert sorted(actual) == [(b"",), (b"a",), (b"c",)]


@pytest.mark.parametrize("place", [0.3, 0.999])
def test_raises_on_corrupt_archive(spark, tmp_path, place):
    archive = b"".join(foreign_member(corpus.text(n, 400).encode()) for n in range(100))
    offset = int(place * len(archive))
    (tmp_path / "damaged.warc.gz").write_bytes(
        archive[:offset] + archive[offset + 500 :]
    )
    with pytest.raises(Exception, match="DamagedArchive"):
        read_warc(spark, str(tmp_path), range_bytes=10_000).collect()


def test_handles_edge_case_rows(spark, tmp_path):
    large_html = "<p>" * 6_000_000
    expected = [
        *[
            (1, None, 2),
            (2, "", None),
            (3, "twin", 9),
            (3, "twin", 9),
            (9, "twin", None),
        ],
        *[
            (None, "twin", None),
            (5, large_html, None),
            (6, "\0\r\n\r\nWARC/1.1\r\n", None),
        ],
    ]
    df = pages(
        spark, ((page_id, None, html) for page_id, html, _ in expected)
    ).coalesce(1)
    write_warc(corpus.with_clashing_columns(df), str(tmp_path / "all"))
    actual = rows_of(read_warc(spark, str(tmp_path / "all"), 4_000), *SUMMARY_COLUMNS)
    assert Counter(actual) == Counter(summary(*page) for page in expected)

    write_warc(df.filter("page_id <> 5"), str(tmp_path / "large"), revisit_from_bytes=4)
    revisits = read_warc(spark, str(tmp_path / "large")).filter(
        "record_type = 'revisit'"
    )
    assert rows_of(revisits, "page_id", "payload") == [(3, None), (3, None)]


def test_handles_empty_input(spark, tmp_path):
    write_warc(pages(spark, []), str(tmp_path / "out"))
    assert read_warc(spark, str(tmp_path / "out")).count() == 0
