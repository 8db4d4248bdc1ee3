"""Test WARC round trips, and the splittable reader on synthetic files at various split sizes."""

import gzip
import random
from datetime import UTC, datetime
from itertools import accumulate

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from basketloom.llm.warc import PAGE_ID_HEADER, read_warc, resolve_revisits, write_warc
from basketloom.plans.scratch import store
from tests.brute_force import frame, collect_sorted_tuples
from tests.llm.samples import sort_rows_null_safe, add_conflicting_columns

PAGE_SCHEMA = "page_id BIGINT, url STRING, html STRING"


def make_gzip_member(payload, level=6):
    header = f"WARC/1.0\r\nWARC-Type: resource\r\nNote: a\r\n b\r\ncontent-length: {len(payload)}"
    return gzip.compress(
        header.encode() + b"\r\n\r\n" + payload + b"\r\n\r\n", level, mtime=0
    )


def test_pages_round_trip_as_response_and_revisit_records(spark, tmp_path, any_limits):
    large_html = "é" * 50
    small_html = "x" * 99
    huge_html = "WARC/1.1\r\n\r\n" + "<p>text</p>" * 500_000
    pages = [(n, f"http://example.org/{n}", large_html) for n in range(40, 4, -1)]
    pages += [
        (None, None, large_html),
        pages[-1],
        (1, "u", small_html),
        (2, "u", small_html),
        (3, "u", None),
    ]
    pages += [(4, "u", ""), (0, "a b\r\nContent-Length: 1", huge_html)]
    path = str(tmp_path / "web archive")
    write_warc(
        add_conflicting_columns(frame(spark, pages, PAGE_SCHEMA)).repartition(3), path
    )

    page_id = F.col("headers")[PAGE_ID_HEADER].cast("long")
    records_df = store(read_warc(spark, path, 500).withColumn("page_id", page_id))
    resolved_df = resolve_revisits(records_df, "page_id", "payload")
    payload = F.coalesce("original.payload", "payload").cast("string")
    actual = resolved_df.select(
        "page_id", payload, "record_type", "original.page_id"
    ).collect()
    assert sort_rows_null_safe(actual) == sort_rows_null_safe(
        (
            n,
            html or "",
            *(("revisit", 5) if html == large_html and n != 5 else ("response", None)),
        )
        for n, _, html in pages
    )
    assert (
        records_df.where("page_id = 0").first().url == "a%20b%0D%0AContent-Length:%201"
    )
    assert set(
        collect_sorted_tuples(records_df.where("record_type = 'revisit'"), "payload")
    ) == {(b"",)}


def test_writes_standard_gzip_with_warc_headers(spark, tmp_path):
    pages_df = frame(spark, [(7, "http://example.org/", "<p>é</p>")], PAGE_SCHEMA)
    write_warc(pages_df, str(tmp_path), datetime(2024, 1, 2, tzinfo=UTC))
    (file,) = tmp_path.iterdir()
    header, block = gzip.decompress(file.read_bytes()).split(b"\r\n\r\n", 1)
    assert header.startswith(
        b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:"
    )
    assert b"\r\nWARC-Date: 2024-01-02T00:00:00Z\r\n" in header
    assert header.endswith(b"Content-Length: %d" % (len(block) - 4))
    assert block.endswith("\r\n\r\n<p>é</p>\r\n\r\n".encode())


@pytest.mark.parametrize("split_bytes", [61, 1000, 70_001, None])
def test_reads_each_record_once_when_payloads_contain_archives(
    spark, tmp_path, split_bytes
):
    rng = random.Random(1)
    nested_archive = b"".join(make_gzip_member(rng.randbytes(3000)) for _ in range(50))
    payloads = [
        b"",
        b"\x1f\x8b\x08" * 99,
        gzip.compress(b"no record"),
        make_gzip_member(b"inner"),
        nested_archive,
    ]
    payloads += [rng.randbytes(rng.randrange(2000)) for _ in range(40)] + [
        make_gzip_member(b"")
    ]
    members = [make_gzip_member(payload, level=0) for payload in payloads]
    (tmp_path / "a.warc.gz").write_bytes(b"".join(members))
    (tmp_path / "empty.warc.gz").touch()
    records_df = read_warc(spark, str(tmp_path), split_bytes)
    offsets = accumulate(map(len, members), initial=0)
    assert collect_sorted_tuples(records_df, "offset", "payload") == list(
        zip(offsets, payloads)
    )


def test_handles_split_boundary_inside_gzip_magic_bytes(spark, tmp_path):
    (tmp_path / "a.warc.gz").write_bytes(
        make_gzip_member(b"one") + make_gzip_member(b"two")
    )
    records_df = read_warc(spark, str(tmp_path), split_bytes=1)
    assert collect_sorted_tuples(records_df, "payload", "headers.note") == [
        (b"one", "a b"),
        (b"two", "a b"),
    ]


@pytest.mark.parametrize("split_bytes", [50, None])
def test_corrupt_member_raises_instead_of_being_skipped(spark, tmp_path, split_bytes):
    # The second member is corrupted on purpose.
    (tmp_path / "a.warc.gz").write_bytes(
        make_gzip_member(b"one")
        + make_gzip_member(b"two")[1:]
        + make_gzip_member(b"three")
    )
    with pytest.raises(PythonException, match="is damaged"):
        read_warc(spark, str(tmp_path), split_bytes).collect()


def test_empty_table_round_trips(spark, tmp_path):
    write_warc(frame(spark, [], PAGE_SCHEMA), str(tmp_path))
    assert read_warc(spark, str(tmp_path)).collect() == []
