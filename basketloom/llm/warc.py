"""WARC archives with one gzip member per record: a parallel writer and a splittable reader.

The reader needs no index. Spark splits every file into byte ranges; a task scans its range for the
gzip magic bytes, validates each candidate by decoding its header, and reads the records that start
inside the range, continuing past the end to finish the last one.
"""

import io
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from basketloom.llm.batches import slice_batches
from basketloom.llm.columns import text_of
from basketloom.llm.files import create_output_folder, open_file, whole_file
from basketloom.plans.limits import task_count
from basketloom.plans.skew import KeyCounts, count_keys

PAGE_ID_HEADER = "warc-page-id"

_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_BLANK_LINE = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URL_ESCAPES = {code: f"%{code:02X}" for code in [*range(33), 127]}
# Deflate writes incompressible data as stored (uncompressed) blocks of at most this many bytes.
_MAX_STORED_BLOCK_BYTES = 65_535
_MAX_HEADER_BYTES = 1 << 24
_BATCH_BYTES = 4 << 20
_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_headers": pa.string(),
        "payload": pa.binary(),
    }
)


def write_warc(
    pages: DataFrame,
    path: str,
    date: datetime | None = None,
    min_revisit_bytes: int = 100,
) -> None:
    """Write one record per ``(page_id, url, html)`` row to a new folder, one file per task.

    The payload is the UTF-8 encoded HTML, or empty if it is null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the lowest ID becomes a response record
    and the others become revisit records. Null IDs sort last, ties are broken by URL, and fully
    duplicate rows produce identical records. The header for a null ID or URL is omitted; spaces and
    control characters in URLs are percent-encoded. ``date`` sets every record's ``WARC-Date`` and
    defaults to the current time.
    """
    folder = create_output_folder(pages.sparkSession, path)
    page = F.struct(F.col("page_id").isNull().alias("unnamed"), "page_id", "url")
    payloads = pages.select(
        page.alias("page"), text_of("html").cast("binary").alias("payload")
    )
    payloads = payloads.withColumn("digest", F.sha2("payload", 256))
    by_digest = payloads.groupBy("digest").agg(
        F.count("*").alias("rows"), F.min("page").alias("first")
    )
    duplicates = KeyCounts.of(by_digest.where(F.col("rows") > 1), ["digest"], "rows")

    is_revisit = (F.length("payload") >= min_revisit_bytes) & (
        F.col("first") != F.col("page")
    )
    records = duplicates.attach(payloads, "left").select(
        "page",
        "payload",
        "digest",
        F.when(is_revisit, F.col("first")).alias("original"),
    )
    timestamp = (
        (date or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    files = records.mapInArrow(
        partial(_write_archive, folder.uri, timestamp), "file STRING"
    )
    files.write.format("noop").mode("append").save()


def read_warc(
    spark: SparkSession, path: str, split_bytes: int | None = None
) -> DataFrame:
    """Read the ``*.warc.gz`` files at a path into a DataFrame with one row per record.

    The columns are ``file``, ``offset``, ``record_type``, ``record_id``, ``refers_to``, ``url``,
    ``headers`` keyed by lowercase name, ``http_headers`` if the record contains an HTTP message,
    and the ``payload`` that follows them. ``split_bytes`` defaults to Spark's file split size and
    does not affect the result. Empty files have no records. Corrupt data, or a gzip member with
    more than one record, raises an error and is never skipped.
    """
    split_bytes = split_bytes or spark._jconf.filesMaxPartitionBytes()
    files = spark.read.load(path, "binaryFile", pathGlobFilter="*.warc.gz").where(
        "length > 0"
    )
    split_starts = F.explode(
        F.sequence(F.lit(0), F.col("length") - 1, F.lit(split_bytes))
    )
    total_bytes = files.agg(F.zeroifnull(F.sum("length"))).first()[0]
    records = (
        files.select(
            F.col("_metadata.file_path").alias("path"), split_starts.alias("start")
        )
        .repartition(task_count(files, total_bytes, max(split_bytes, _BATCH_BYTES)))
        .mapInArrow(
            partial(_read_ranges, split_bytes), from_arrow_schema(_RECORD_SCHEMA)
        )
    )
    headers = F.col("headers")
    return records.select(
        "file",
        "offset",
        headers["warc-type"].alias("record_type"),
        headers["warc-record-id"].alias("record_id"),
        headers["warc-refers-to"].alias("refers_to"),
        headers["warc-target-uri"].alias("url"),
        headers,
        "http_headers",
        "payload",
    )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Add an ``original`` struct with ``columns`` from the record that each revisit refers to.

    The struct is null for all other records. The input is scanned several times, so materialize it
    first, dropping any payloads that aren't needed.
    """
    is_revisit = (
        F.col("record_type").eqNullSafe("revisit") & F.col("refers_to").isNotNull()
    )
    revisits = records.where(is_revisit).drop("original")
    non_revisits = records.where(~is_revisit)
    target_counts = count_keys(revisits, ["refers_to"])
    originals = (
        non_revisits.select(
            F.col("record_id").alias("refers_to"), F.struct(*columns).alias("original")
        )
        .join(target_counts.frame, "refers_to", "left_semi")
        .dropDuplicates(["refers_to"])
    )
    resolved = target_counts.join(revisits, originals, "left")
    return non_revisits.drop("original").unionByName(resolved, allowMissingColumns=True)


def _write_archive(
    folder_uri: str, date: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = chain.from_iterable(batch.to_pylist() for batch in slice_batches(batches))
    first_row = next(rows, None)
    if first_row is None:
        return
    file_name = f"pages-{TaskContext.get().partitionId():06d}.warc.gz"
    with whole_file(folder_uri, file_name) as file:
        for row in chain([first_row], rows):
            file.write(
                zlib.compress(_serialize_record(date=date, **row), wbits=_GZIP_WBITS)
            )
    yield pa.record_batch({"file": [file_name]})


def _serialize_record(
    page: dict, payload: bytes, digest: str, original: dict | None, date: str
) -> bytes:
    def make_record_id(page_info: dict) -> str:
        name = repr((page_info["page_id"], page_info["url"], digest, date))
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"

    def escape_url(page_info: dict) -> str | None:
        return page_info["url"] and page_info["url"].translate(_URL_ESCAPES)

    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _serialize_headers("HTTP/1.1 200 OK", http_headers) + (
        b"" if original else payload
    )
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": make_record_id(page),
        "WARC-Date": date,
        "WARC-Target-URI": escape_url(page),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": make_record_id(original),
            "WARC-Refers-To-Target-URI": escape_url(original),
            "WARC-Refers-To-Date": date,
        }
    return _serialize_headers("WARC/1.1", headers) + block + _BLANK_LINE


def _serialize_headers(first_line: str, headers: dict) -> bytes:
    lines = (f"{name}: {value}" for name, value in headers.items() if value is not None)
    return "\r\n".join([first_line, *lines]).encode() + _BLANK_LINE


class _GzipMember(NamedTuple):
    headers: dict[str, str]
    block: bytes
    end: int


def _read_ranges(
    split_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for split in chain.from_iterable(batch.to_pylist() for batch in batches):
        for offset, member in _read_members_in_range(
            split["path"], split["start"], split_bytes
        ):
            http_headers, payload = None, member.block
            if member.headers.get("content-type", "").startswith("application/http"):
                raw_headers, _, payload = member.block.partition(_BLANK_LINE)
                http_headers = raw_headers.decode("latin-1")
            rows.append((split["path"], offset, member.headers, http_headers, payload))
            buffered_bytes += len(member.block) + member.end - offset
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.record_batch(list(zip(*rows)), schema=_RECORD_SCHEMA)
                rows, buffered_bytes = [], 0
    if rows:
        yield pa.record_batch(list(zip(*rows)), schema=_RECORD_SCHEMA)


def _read_members_in_range(
    uri: str, start: int, length: int
) -> Iterator[tuple[int, _GzipMember]]:
    """Yield ``(offset, member)`` for each record that starts in the given byte range."""
    with open_file(uri) as raw:
        file = io.BufferedReader(raw, 1 << 20)
        size = raw.size()
        end = min(start + length, size)
        candidates = _find_magic_offsets(file, start, end)
        offset = start and next(
            (pos for pos in candidates if _is_record_start(file, pos, size)), size
        )
        while offset < end and (member := _read_member_at(file, offset)):
            yield offset, member
            offset = member.end
        # Fail here, because the task for a later range would silently skip an invalid record.
        if not _is_record_start(file, offset, size):
            raise OSError(
                f"{uri} is damaged, or not gzipped record by record, from {offset} on"
            )


def _find_magic_offsets(file: BinaryIO, start: int, end: int) -> Iterator[int]:
    chunk_size = 1 << 16
    for base in range(start, end, chunk_size):
        file.seek(base)
        chunk = file.read(min(chunk_size, end - base) + len(_GZIP_MAGIC) - 1)
        pos = -1
        while (pos := chunk.find(_GZIP_MAGIC, pos + 1)) >= 0:
            yield base + pos


def _is_record_start(file: BinaryIO, offset: int, size: int) -> bool:
    """Check that valid records extend from ``offset`` to EOF or past the maximum stored block size.

    This rules out false positives from a payload that is itself an archive: its gzip members can
    appear verbatim, but only within a stored deflate block.
    """
    target_offset = min(offset + _MAX_STORED_BLOCK_BYTES + 1, size)
    while offset < target_offset and (member := _read_member_at(file, offset)):
        offset = member.end
    return offset >= target_offset


def _read_member_at(file: BinaryIO, offset: int) -> _GzipMember | None:
    """Parse the gzip member at ``offset``; return None unless it contains exactly one record."""
    file.seek(offset)
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    data = bytearray()

    def decompress_chunk(size: int) -> bool:
        chunk = b"" if decompressor.eof else file.read(size)
        data.extend(decompressor.decompress(chunk))
        return bool(chunk)

    try:
        while _BLANK_LINE not in data:
            may_be_header = len(data) <= _MAX_HEADER_BYTES and b"WARC/".startswith(
                data[:5]
            )
            if not (may_be_header and decompress_chunk(4096)):
                return None
        raw_headers = data[: data.index(_BLANK_LINE) + len(_BLANK_LINE)]
        headers = _parse_headers(raw_headers)
        block_end = len(raw_headers) + int(headers.get("content-length", ""))
        while len(data) <= block_end + len(_BLANK_LINE) and decompress_chunk(16_384):
            pass
    except (zlib.error, ValueError):
        return None
    if not decompressor.eof or len(data) < block_end or data[block_end:].strip(b"\r\n"):
        return None
    end = file.tell() - len(decompressor.unused_data)
    return _GzipMember(headers, bytes(data[len(raw_headers) : block_end]), end)


def _parse_headers(raw_headers: bytearray) -> dict[str, str]:
    """Parse WARC headers into a dict keyed by lowercase name; duplicates keep the last value."""
    unfolded = (
        raw_headers.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
    )
    version, *lines = unfolded.split("\r\n")
    if not version.startswith("WARC/"):
        raise ValueError("not a WARC record")
    fields = (line.split(":", 1) for line in lines if line)
    return {name.lower(): value.strip(" \t") for name, value in fields}
