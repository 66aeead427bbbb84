"""Test WARC archive validity, lossless round trips and chunked streaming."""

import base64
import gzip
import hashlib
import tracemalloc
import zlib
from datetime import datetime
from pathlib import Path

import duckdb
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from payops.llm import warc
from payops.llm.queries import ARCHIVED_PAGES_SQL, archived_pages
from tests.llm.corpus import with_conflicting_columns

PAGES_SCHEMA = "page_id long, url string, html string"
FETCHED_AT = datetime(2025, 1, 2, 3, 4, 5)

# Synthetic text that mimics a WARC record boundary, injected into a page body and a URL.
FRAMING = "\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\nContent-Length: 3\r\n\r\n"


def record(payload: bytes, digest: str = "") -> bytes:
    """Build a synthetic WARC record as a third-party tool might write it."""
    digest = digest or base64.b32encode(hashlib.sha1(payload).digest()).decode()
    header = (
        "WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <urn:test>\r\n"
        f"WARC-Payload-Digest: sha1:{digest}\r\ncontent-length:{len(payload)}\r\n\r\n"
    )
    return header.encode() + payload + b"\r\n\r\n"


def test_archived_pages_match_reference_sql(spark, tmp_path, small_slices):
    htmls = [
        None,
        "",
        FRAMING,
        "é" * 90_000,
        *["é" * 500, "x" * 999] * 3,
        *["hot" * 400] * 150,
    ]
    urls = [None, "", "http://a.example/ü b", "http://b.example/" + FRAMING]
    rows = [(7 - i, urls[i % 4], html) for i, html in enumerate(htmls)]
    pages_df = with_conflicting_columns(
        spark.createDataFrame([*rows, rows[4], rows[-1]], PAGES_SCHEMA)
    )
    pages_df.write.parquet(str(tmp_path / "pages.parquet"))
    connection = duckdb.connect()
    connection.register("pages", pages_df.toArrow())
    expected = connection.sql(ARCHIVED_PAGES_SQL).fetchall()
    assert sorted(map(tuple, archived_pages(spark, str(tmp_path)).collect())) == sorted(
        expected
    )
    assert sum(row[3] == "revisit" for row in expected) == 2 + 150


def test_chunks_have_running_digests_and_round_trip(spark, tmp_path):
    payload = "".join(map(chr, range(1, 400)))
    pages_df = spark.createDataFrame(
        [(1, "u", payload), (None, "u", "x" * 128)], PAGES_SCHEMA
    ).coalesce(1)
    original_dir = str(tmp_path / "first")
    copy_dir = str(tmp_path / "second copy")
    archives_df = warc.write_archives(
        warc.build_page_chunks(pages_df, FETCHED_AT, chunk_bytes=7), original_dir
    )
    assert [archive.records for archive in archives_df.collect()] == [2]

    chunks_df = warc.read_chunks(spark, original_dir, chunk_bytes=64)
    buffer = b""
    for chunk_no, chunk in enumerate(
        chunks_df.filter(warc.extract_header_field("page-id") == "1").collect()
    ):
        buffer += chunk.data
        assert (chunk.chunk_no, chunk.is_last) == (chunk_no, buffer == payload.encode())
        assert (chunk.bytes_so_far, len(chunk.data) <= 64) == (len(buffer), True)
        assert chunk.sha1_so_far == hashlib.sha1(buffer).hexdigest()
    assert buffer == payload.encode()

    warc.write_archives(chunks_df, copy_dir)
    original, copy = (
        next(Path(directory).glob("*.warc.gz")).read_bytes()
        for directory in (original_dir, copy_dir)
    )
    assert gzip.decompress(original) == gzip.decompress(copy)
    gzip_member = zlib.decompressobj(31).decompress(original)
    assert gzip_member.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")
    assert gzip_member.endswith(payload.encode() + b"\r\n\r\n")
    assert b"WARC-Date: 2025-01-02T03:04:05Z\r\n" in gzip_member


def test_large_record_is_streamed_with_bounded_memory(tmp_path):
    path = tmp_path / "huge.warc.gz"
    path.write_bytes(gzip.compress(record(bytes(40 << 20)), 1))
    tracemalloc.start()
    chunk_count = sum(1 for _ in warc.stream_archive(path.as_uri()))
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert chunk_count == (40 << 20) // warc.CHUNK_BYTES and peak_bytes < 2 << 20


def test_corrupt_archives_raise_or_are_reported(spark, tmp_path):
    # Each archive contains one valid record followed by deliberately corrupted data.
    valid_record = record(b"fine")
    (tmp_path / "cut.warc").write_bytes(valid_record + record(b"x" * 50)[:-20])
    (tmp_path / "digest.warc").write_bytes(valid_record + record(b"x", digest="0" * 40))
    (tmp_path / "noise.warc").write_bytes(valid_record + b"not a record")
    rows = warc.read_chunks(spark, str(tmp_path), report_damage=True).collect()
    assert [row.data for row in rows if row.is_last] == [b"fine"] * 3
    assert len({row.archive for row in rows if row.damage}) == 3
    with pytest.raises(PythonException, match="is damaged"):
        warc.read_chunks(spark, str(tmp_path)).collect()


def test_missing_chunk_fails_without_leaving_partial_archive(spark, tmp_path):
    pages_df = spark.createDataFrame([(1, "u", "abcdefghi")], PAGES_SCHEMA)
    chunks_df = warc.build_page_chunks(pages_df, FETCHED_AT, chunk_bytes=3).filter(
        F.col("chunk_no") != 1
    )
    with pytest.raises(PythonException, match="out of order"):
        warc.write_archives(chunks_df, str(tmp_path))
    assert warc.read_chunks(spark, str(tmp_path)).isEmpty()


def test_empty_input_produces_no_records(spark, tmp_path):
    spark.createDataFrame([], PAGES_SCHEMA).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    assert archived_pages(spark, str(tmp_path)).isEmpty()
