"""Read and write web pages as WARC 1.1 archives (ISO 28500).

Payloads are deduplicated: a page with the same payload as an earlier one gets a ``revisit`` record
that references the ``response``. Each record is a separate gzip member so it can be indexed by
offset. Archives are accessed through ``pyarrow.fs``, on any shared filesystem it supports.
"""

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from paylens.llm.documents import as_column
from paylens.llm.storage import stored
from paylens.llm.words import text_chunks
from paylens.operators.joins import salted_join
from paylens.sources.folders import Folder

ARCHIVE_BYTES = 256 << 20
ARCHIVE_RECORDS = 50_000

RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "captured_at": pa.timestamp("us", "UTC"),
        "record_type": pa.string(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "refers_to": pa.int64(),
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_NO_URL = "about:blank"
_URL_PUNCTUATION = "%/:?#[]@!$&'()*+,;="
_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_READ_BYTES = 16 << 10
_BATCH_BYTES = 16 << 20


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: Column | str,
    min_revisit_bytes: int = 0,
    archive_bytes: int = ARCHIVE_BYTES,
    compression_level: int = 3,
) -> DataFrame:
    """Write one WARC record per row of ``pages`` (``page_id``, ``url``, ``html``) to ``folder``.

    Returns the manifest: ``archive``, ``records`` and ``bytes`` for each file written. Failed
    tasks may leave orphaned files, but only files from successful tasks are listed. Existing
    files are never overwritten.

    Among pages sharing a payload of at least ``min_revisit_bytes``, the smallest ``page_id`` (nulls
    last) gets the response record. Rows that tie on id, timestamp and URL each get one.
    Null ``html`` defaults to empty, a null URL to ``about:blank`` and a null timestamp to the Unix
    epoch. Pages are never split, extra columns are ignored, and empty input writes no files.
    """
    target = Folder(pages.sparkSession, folder)
    target.make()
    output_path = target.full_path()

    def write_partition(batches):
        records = (
            zlib.compress(_build_record(page, payload), compression_level, _GZIP_WBITS)
            for batch in batches
            for row_slice, payloads in text_chunks(batch["payload"])
            for page, payload in zip(
                batch[row_slice].drop_columns("payload").to_pylist(), payloads
            )
        )
        for first_record in records:
            yield _write_archive(
                output_path, chain([first_record], records), archive_bytes
            )

    captures = _with_original_captures(pages, captured_at, min_revisit_bytes)
    manifest = captures.mapInArrow(
        write_partition, "archive string, records bigint, bytes bigint"
    )
    return stored(manifest, "manifest")


def read_archives(archives: DataFrame) -> DataFrame:
    """Read responses and revisits from each ``archive`` as :data:`RECORD_SCHEMA` plus ``payload``.

    Revisits have a null payload. A corrupt archive or a payload digest mismatch fails the job.
    Records written by other tools have a null ``page_id`` and ``refers_to``.
    """
    schema = RECORD_SCHEMA.append(pa.field("payload", pa.binary()))

    def read_partition(batches):
        rows, buffered_bytes = [], 0
        for archive in iter_archive_paths(batches):
            for record in iter_archive_records(archive):
                rows.append(record)
                buffered_bytes += len(record["payload"] or b"") + record["length"]
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    return repartition_by_archive(archives).mapInArrow(
        read_partition, from_arrow_schema(schema)
    )


def repartition_by_archive(archives: DataFrame) -> DataFrame:
    return archives.select("archive").repartitionByRange(
        max(archives.count(), 1), "archive"
    )


def iter_archive_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[str]:
    return chain.from_iterable(batch["archive"].to_pylist() for batch in batches)


def iter_archive_records(archive: str) -> Iterator[dict]:
    """Stream the response and revisit records of one archive."""
    fs, path = _resolve_uri(archive)
    with fs.open_input_stream(path, compression=None, buffer_size=1 << 20) as stream:
        for offset, length, content in _iter_gzip_members(stream, archive):
            header, _, body = content.partition(_BLANK_LINE)
            fields = _parse_fields(header)
            if fields.get("warc-type") in ("response", "revisit"):
                block = body[: int(fields["content-length"])]
                location = {"archive": archive, "offset": offset, "length": length}
                yield _parse_record(fields, block, location) | location


def _with_original_captures(
    pages: DataFrame, captured_at: Column | str, min_bytes: int
) -> DataFrame:
    """Return each ``payload`` with its ``capture`` and, for revisits, the ``original`` capture."""
    page_id = F.col("page_id").cast("bigint")
    epoch_seconds = F.unix_seconds(as_column(captured_at).cast("timestamp"))
    capture = F.struct(
        page_id.isNull().alias("has_no_id"),
        page_id.alias("page_id"),
        F.coalesce(epoch_seconds, F.lit(0)).alias("seconds"),
        F.coalesce(F.make_valid_utf8("url"), F.lit(_NO_URL)).alias("url"),
    )
    payload = F.coalesce("html", F.lit("")).cast("binary")
    captures = pages.select(capture.alias("capture"), payload.alias("payload"))
    # Deduplicate on SHA-256: the SHA-1 digest stored in WARC is vulnerable to collision attacks.
    captures = captures.withColumn("content", F.unhex(F.sha2("payload", 256)))
    content_hashes = stored(
        captures.where(F.length("payload") >= min_bytes).drop("payload"), "payloads"
    )
    originals = content_hashes.groupBy("content").agg(
        F.min("capture").alias("original"), F.count("*").alias("copies")
    )
    originals = stored(originals.where(F.col("copies") > 1).drop("copies"), "originals")
    captures = salted_join(
        captures, originals, ["content"], "left", like=content_hashes
    )
    original = F.when(F.col("original") != F.col("capture"), F.col("original"))
    return captures.select("capture", original.alias("original"), "payload")


def _build_record(page: dict, payload: bytes) -> bytes:
    digest = _sha1(payload)
    capture = page["capture"]
    original = page["original"]
    record_id, url, date = _get_capture_identity(capture, digest)
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Page-ID": capture["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        field_names = (
            "WARC-Refers-To",
            "WARC-Refers-To-Target-URI",
            "WARC-Refers-To-Date",
        )
        fields |= dict(
            zip(field_names, _get_capture_identity(original, digest), strict=True)
        )
        fields["WARC-Refers-To-Page-ID"] = original["page_id"]
        fields["WARC-Profile"] = _IDENTICAL_PAYLOAD_PROFILE
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    return _frame_record(
        fields,
        _format_fields("HTTP/1.1 200 OK", http_headers)
        + (b"" if original else payload),
    )


def _get_capture_identity(capture: dict, digest: str) -> tuple[str, str, str]:
    """Return the record id, URL and date. The id is deterministic so revisits can recompute it."""
    url = quote(capture["url"], _URL_PUNCTUATION) or _NO_URL
    date = _format_date(datetime.fromtimestamp(capture["seconds"], UTC))
    record_uuid = uuid.uuid5(
        uuid.NAMESPACE_URL, f"{url} {date} {capture['page_id']} {digest}"
    )
    return f"<{record_uuid.urn}>", url, date


def _write_archive(
    folder: str, records: Iterator[bytes], max_bytes: int
) -> pa.RecordBatch:
    """Write records to a new archive until it hits a size limit, leaving the rest unconsumed."""
    archive_uuid = uuid.uuid4()
    archive = f"{folder}/{archive_uuid.hex}.warc.gz"
    warcinfo_fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{archive_uuid.urn}>",
        "WARC-Date": _format_date(datetime.now(UTC)),
        "Content-Type": "application/warc-fields",
    }
    fs, path = _resolve_uri(archive)
    with fs.open_output_stream(path, compression=None, buffer_size=1 << 20) as stream:
        header = _frame_record(warcinfo_fields, b"format: WARC File Format 1.1\r\n")
        bytes_written, count = stream.write(zlib.compress(header, wbits=_GZIP_WBITS)), 0
        for count, record in enumerate(records, 1):
            bytes_written += stream.write(record)
            if bytes_written >= max_bytes or count >= ARCHIVE_RECORDS:
                break
    return pa.record_batch(
        {"archive": [archive], "records": [count], "bytes": [bytes_written]}
    )


def _iter_gzip_members(
    stream: BinaryIO, archive: str
) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and decompressed content of each gzip member."""
    offset, pending = 0, b""
    while pending := pending or stream.read(_READ_BYTES):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        parts = []
        length = 0
        while not decompressor.eof:
            if not (pending := pending or stream.read(_READ_BYTES)):
                raise ValueError(
                    f"{archive} ends inside the record at offset {offset}."
                )
            parts.append(decompressor.decompress(pending))
            length += len(pending) - len(decompressor.unused_data)
            pending = decompressor.unused_data
        yield offset, length, b"".join(parts)
        offset += length


def _parse_record(fields: dict[str, str], block: bytes, location: dict) -> dict:
    def parse_optional_int(value: str | None) -> int | None:
        return None if value is None else int(value)

    http_headers, _, payload = block.partition(_BLANK_LINE)
    algorithm, _, digest = fields.get("warc-payload-digest", "").rpartition(":")
    if fields["warc-type"] == "revisit":
        payload = None
        size = parse_optional_int(_parse_fields(http_headers).get("content-length"))
    else:
        expected_digest = digest
        digest = _sha1(payload)
        size = len(payload)
        if algorithm == "sha1" and expected_digest != digest:
            raise ValueError(f"The payload does not match its digest: {location}.")
    return {
        "page_id": parse_optional_int(fields.get("warc-page-id")),
        "url": fields.get("warc-target-uri", _NO_URL).strip("<>"),
        "captured_at": datetime.fromisoformat(fields["warc-date"]),
        "record_type": fields["warc-type"],
        "payload_digest": digest or None,
        "payload_bytes": size,
        "refers_to": parse_optional_int(fields.get("warc-refers-to-page-id")),
        "payload": payload,
    }


def _frame_record(fields: dict, block: bytes) -> bytes:
    return (
        _format_fields("WARC/1.1", fields | {"Content-Length": len(block)})
        + block
        + _BLANK_LINE
    )


def _format_fields(first_line: str, fields: dict) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([first_line, *lines]).encode() + _BLANK_LINE


def _parse_fields(header: bytes) -> dict[str, str]:
    lines = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in lines}


def _format_date(timestamp: datetime) -> str:
    return timestamp.isoformat(timespec="seconds").replace("+00:00", "Z")


def _sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _resolve_uri(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to a PyArrow filesystem and path."""
    if uri.startswith(("file:", "/")):
        return LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
