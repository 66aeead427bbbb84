"""Read and write web archives (WARC, ISO 28500) as a table of record chunks.

Each record spans one or more rows, numbered by ``chunk_no`` from 0, so neither the writer nor the
reader has to hold a whole payload in memory. A chunk table has these columns:

- ``record_id``, ``chunk_no`` and ``is_last``;
- ``header``, the record's named fields as text, and ``http_head``, the bytes before its payload;
- ``data``, this chunk of the payload.

The reader adds ``bytes_so_far`` and ``sha1_so_far``, the running length and digest of the payload
at the end of the chunk, and ``archive``, the source file.
"""

import base64
import hashlib
import io
import re
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime
from itertools import count
from typing import BinaryIO
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from payops.llm.steps import materialise_until_exit
from payops.operators.skew import salted_lookup_join, summary_join
from payops.sources import files

CHUNK_BYTES = 1 << 16
MAX_HEAD_BYTES = 1 << 24

_BATCH_BYTES = 1 << 22
_RECORD_END = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)

_WRITE_COLUMNS = ("record_id", "chunk_no", "is_last", "header", "http_head", "data")
_READ_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "chunk_no": pa.int32(),
        "is_last": pa.bool_(),
        "header": pa.string(),
        "http_head": pa.binary(),
        "data": pa.binary(),
        "bytes_so_far": pa.int64(),
        "sha1_so_far": pa.string(),
        "archive": pa.string(),
        "damage": pa.string(),
    }
)


def _build_field_pattern(name: str) -> str:
    return rf"(?i)(?:^|\n){re.escape(name)}:[ \t]*([^\r\n]*)"


def extract_header_field(name: str) -> Column:
    """Extract a field from the ``header`` column, returning null if it is missing or empty."""
    return F.nullif(
        F.regexp_extract("header", _build_field_pattern(name), 1), F.lit("")
    )


def _parse_header_field(header: str, name: str) -> str:
    match = re.search(_build_field_pattern(name), header)
    return match[1].strip() if match else ""


def _build_record_id(page_id: Column, digest: Column) -> Column:
    """Build a name-based UUID so that record ids are stable across task retries."""
    name_hash = F.md5(F.concat_ws(":", page_id, digest))
    uuid_pattern = r"(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return F.regexp_replace(name_hash, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def _encode_target_uri(url: Column) -> Column:
    """Percent-encode whitespace in the URL that would break a header line."""
    for character in " \t\r\n":
        url = F.replace(url, F.lit(character), F.lit(quote(character)))
    return F.when(F.octet_length(url) > 0, F.make_valid_utf8(url)).otherwise(
        "about:blank"
    )


def build_page_chunks(
    pages: DataFrame,
    fetched_at: datetime,
    revisit_min_bytes: int = 1000,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Build a chunk table with one WARC record per row of ``page_id``, ``url`` and ``html``.

    Identical payloads of at least ``revisit_min_bytes`` are deduplicated: the page with the largest
    id becomes a response record, and the others become revisit records without a payload. A null
    ``html`` becomes an empty payload, and a null or empty ``url`` becomes about:blank. A page without
    an id is always a response. Duplicate rows are all written, with the same record id.
    ``fetched_at`` must be in UTC.
    """
    page_id = F.col("page_id")
    digest = F.col("digest")
    size = F.col("size")
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    pages = pages.select(
        page_id,
        _encode_target_uri(F.col("url")).alias("uri"),
        payload.alias("payload"),
        F.octet_length(payload).alias("size"),
        F.sha1(payload).alias("digest"),
    )
    originals = (
        pages.where(size >= revisit_min_bytes)
        .groupBy("digest")
        .agg(F.max(page_id).alias("original"), F.min(page_id).alias("least"))
        .where("least < original")
        .drop("least")
    )
    is_revisit = F.coalesce(page_id < F.col("original"), F.lit(False))
    stored_size = F.when(is_revisit, 0).otherwise(size)
    http_head = F.concat(
        F.lit(_HTTP_HEAD), size.cast("string"), F.lit("\r\n\r\n")
    ).cast("binary")
    header_fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": F.col("record_id"),
        "WARC-Date": F.lit(f"{fetched_at:%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": F.col("uri"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), digest),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": F.when(
            is_revisit, _build_record_id(F.col("original"), digest)
        ),
        "Page-ID": page_id,
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.octet_length(http_head) + stored_size,
    }
    header_lines = [
        F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n"))
        for name, value in header_fields.items()
    ]
    records = (
        summary_join(pages, originals, ["digest"], "left")
        .withColumn("record_id", _build_record_id(page_id, digest))
        .select(
            "record_id",
            F.concat_ws("", *header_lines).alias("header"),
            http_head.alias("http_head"),
            F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload")).alias("payload"),
            (F.greatest(stored_size - 1, F.lit(0)) / chunk_bytes)
            .cast("int")
            .alias("last_no"),
        )
    )
    chunk_no = F.col("chunk_no")
    return (
        records.withColumn("chunk_no", F.explode(F.sequence(F.lit(0), "last_no")))
        .withColumn("is_last", chunk_no == F.col("last_no"))
        .withColumn(
            "data", F.substring("payload", chunk_no * chunk_bytes + 1, chunk_bytes)
        )
        .select(*_WRITE_COLUMNS)
    )


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow filesystem and path."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(quote(re.sub(r"^s3[an]:", "s3:", uri), safe=":/@"))


def _check_digest(header: str, sha1: bytes) -> None:
    """Raise if the header declares a SHA-1 digest (hex or base32) that does not match ``sha1``.

    Truncated, segmented and revisit records are exempt because they lack the full payload.
    """
    algorithm, _, declared_digest = (
        _parse_header_field(header, "WARC-Payload-Digest").upper().partition(":")
    )
    if algorithm != "SHA1" or declared_digest in (
        sha1.hex().upper(),
        base64.b32encode(sha1).decode(),
    ):
        return
    is_partial = _parse_header_field(header, "WARC-Truncated") or _parse_header_field(
        header, "WARC-Segment-Number"
    )
    if not is_partial and _parse_header_field(header, "WARC-Type") != "revisit":
        raise ValueError(
            f"the payload of {_parse_header_field(header, 'WARC-Record-ID')} has another digest"
        )


def _write_records(
    chunks: Iterable[tuple], archive: BinaryIO, compression_level: int
) -> int:
    """Write each record as one gzip member and return the record count."""
    record_count, expected_chunk = 0, None
    for record_id, chunk_no, is_last, header, http_head, data in chunks:
        if (record_id, chunk_no) != (expected_chunk or (record_id, 0)):
            raise ValueError(f"chunk {chunk_no} of {record_id} is out of order")
        if chunk_no == 0:
            compressor = zlib.compressobj(compression_level, wbits=31)
            digest = hashlib.sha1()
            remaining_bytes = int(_parse_header_field(header, "Content-Length")) - len(
                http_head
            )
            archive.write(
                compressor.compress(f"WARC/1.1\r\n{header}\r\n".encode() + http_head)
            )
        archive.write(compressor.compress(data))
        digest.update(data)
        remaining_bytes -= len(data)
        expected_chunk = None if is_last else (record_id, chunk_no + 1)
        if is_last:
            if remaining_bytes:
                raise ValueError(
                    f"the chunks of {record_id} do not add up to its length"
                )
            _check_digest(header, digest.digest())
            archive.write(compressor.compress(_RECORD_END) + compressor.flush())
            record_count += 1
    if expected_chunk:
        raise ValueError(f"{expected_chunk[0]} lacks its last chunk")
    return record_count


def write_archives(
    chunks: DataFrame, folder: str, compression_level: int = 1
) -> DataFrame:
    """Write each partition of a chunk table as a new ``.warc.gz`` file in ``folder``.

    A record's chunks must be consecutive within one partition, as produced by ``build_page_chunks``
    and ``read_chunks``; their order, length and digest are validated during the write. Each file is
    written to a temporary path and renamed once complete, and a retried task overwrites its own
    file. ``compression_level`` is the gzip level. Returns ``archive`` and ``records`` for each file.
    """
    spark = chunks.sparkSession
    files.make_folder(spark, folder)
    folder, run_id = files.qualify_path(spark, folder), uuid4().hex[:12]

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        filesystem, parent = _resolve_filesystem(folder)
        filename = f"{run_id}-{task.partitionId():06}.warc.gz"
        temp_path = f"{parent}/.{filename}.{task.taskAttemptId()}"
        rows = (
            row
            for batch in batches
            for start in range(0, len(batch), 256)
            for row in zip(*batch.slice(start, 256).to_pydict().values(), strict=True)
        )
        with filesystem.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as archive:
            record_count = _write_records(rows, archive, compression_level)
        if not record_count:
            filesystem.delete_file(temp_path)
            return
        filesystem.move(temp_path, f"{parent}/{filename}")
        yield pa.record_batch(
            {"archive": [f"{folder}/{filename}"], "records": [record_count]}
        )

    return materialise_until_exit(
        chunks.select(*_WRITE_COLUMNS).mapInArrow(
            write_partition, "archive string, records long"
        )
    )


def _read_head(stream: BinaryIO, limit: int) -> bytes:
    """Read up to and including the first blank line, stopping after at most ``limit`` bytes."""
    lines = []
    while limit and (line := stream.readline(limit)):
        lines.append(line)
        limit -= len(line)
        if line in (b"\r\n", b"\n"):
            break
    return b"".join(lines)


def _read_record(stream: BinaryIO, chunk_bytes: int) -> Iterator[tuple]:
    """Yield one record's chunks from a stream positioned just after its version line."""
    header = (
        _read_head(stream, MAX_HEAD_BYTES).decode(errors="replace").rstrip("\r\n")
        + "\r\n"
    )
    record_id = _parse_header_field(header, "WARC-Record-ID")
    length = _parse_header_field(header, "Content-Length")
    if not length.isdecimal():
        raise ValueError(f"record {record_id} states no length")
    is_http = (
        _parse_header_field(header, "Content-Type")
        .lower()
        .startswith("application/http")
    )
    http_head = _read_head(stream, min(int(length), MAX_HEAD_BYTES)) if is_http else b""
    payload_size = int(length) - len(http_head)
    bytes_read = 0
    digest = hashlib.sha1()
    for chunk_no in count():
        read_size = min(chunk_bytes, payload_size - bytes_read)
        data = stream.read(read_size)
        if len(data) < read_size:
            raise ValueError(f"record {record_id} is cut off")
        bytes_read += read_size
        digest.update(data)
        if is_last := bytes_read == payload_size:
            _check_digest(header, digest.digest())
        yield record_id, chunk_no, is_last, header, http_head, data, bytes_read, digest.hexdigest()
        if is_last:
            return


def stream_archive(
    uri: str, chunk_bytes: int = CHUNK_BYTES, report_damage: bool = False
) -> Iterator[tuple]:
    """Yield the chunks of a single archive in the same row format as ``read_chunks``."""
    filesystem, path = _resolve_filesystem(uri)
    with io.BufferedReader(filesystem.open_input_stream(path), CHUNK_BYTES) as stream:
        try:
            while line := stream.readline(MAX_HEAD_BYTES):
                if line.startswith(b"WARC/"):
                    yield from (
                        (*chunk, uri, None)
                        for chunk in _read_record(stream, chunk_bytes)
                    )
                elif line.strip():
                    raise ValueError("a record does not begin with the version line")
        except (OSError, ValueError) as error:
            if not report_damage:
                raise ValueError(f"{uri} is damaged: {error}") from error
            yield *[None] * (len(_READ_SCHEMA) - 2), uri, str(error)


def read_chunks(
    spark: SparkSession,
    folder: str,
    chunk_bytes: int = CHUNK_BYTES,
    report_damage: bool = False,
) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files in a folder into a chunk table.

    Each file is streamed by a single task. A truncated file or a digest mismatch fails the job. With
    ``report_damage``, that file's output instead ends with a row that has only ``archive`` and
    ``damage`` set, and the corrupt record has no ``is_last`` chunk.
    """

    def to_record_batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch(
            list(map(list, zip(*rows, strict=True))), schema=_READ_SCHEMA
        )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_size = [], 0
        for uri in (uri for batch in batches for uri in batch["path"].to_pylist()):
            for row in stream_archive(uri, chunk_bytes, report_damage):
                rows.append(row)
                buffered_size += sum(
                    len(value) for value in row if isinstance(value, (str, bytes))
                )
                if buffered_size >= _BATCH_BYTES:
                    yield to_record_batch(rows)
                    rows, buffered_size = [], 0
        if rows:
            yield to_record_batch(rows)

    archive_files = spark.read.format("binaryFile").load(
        folder, pathGlobFilter="*.{warc,warc.gz}"
    )
    return archive_files.select("path").mapInArrow(
        read_partition, from_arrow_schema(_READ_SCHEMA)
    )


def resolve_page_records(chunks: DataFrame) -> DataFrame:
    """Return one row per fully read record, resolving each revisit to its response.

    The columns are ``page_id``, ``payload_bytes`` and ``payload_digest`` (both computed from the
    archived payload), ``record_type``, ``refers_to`` (the response's page id) and ``url``. The
    payload columns and ``refers_to`` are null for a revisit whose response is not in ``chunks``.
    """
    records = materialise_until_exit(
        chunks.where("is_last").select(
            "record_id",
            extract_header_field("WARC-Refers-To").alias("response_id"),
            extract_header_field("Page-ID").try_cast("long").alias("page_id"),
            F.col("bytes_so_far").alias("payload_bytes"),
            F.col("sha1_so_far").alias("payload_digest"),
            extract_header_field("WARC-Type").alias("record_type"),
            extract_header_field("WARC-Target-URI").alias("url"),
        )
    )
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    payload_cols = ["payload_bytes", "payload_digest"]
    non_revisits = records.where(~is_revisit)
    responses = non_revisits.select(
        F.col("record_id").alias("response_id"),
        F.col("page_id").alias("refers_to"),
        *payload_cols,
    ).dropDuplicates(["response_id"])
    revisits = records.where(is_revisit).drop(*payload_cols)
    resolved = salted_lookup_join(revisits, responses, ["response_id"], "left")
    return non_revisits.unionByName(resolved, allowMissingColumns=True).select(
        "page_id", *payload_cols, "record_type", "refers_to", "url"
    )
