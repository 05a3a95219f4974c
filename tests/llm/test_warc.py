"""Test WARC round trips and reads across split sizes. The pages and corrupt archives are synthetic."""

import gzip
import random
from pathlib import Path

import pyarrow as pa
import pytest

from tests.llm.support import (
    PAGES_SCHEMA,
    concurrent,
    generate_text,
    create_df_with_conflicting_columns,
)
from tests.support import assert_rows_equal, create_df
from troylake.errors import DataError
from troylake.llm import warc
from troylake.session import scratch_folder


def make_gzip_member(block, compression_level=6):
    header = f"WARC/1.0\r\nWARC-Type: resource\r\nX-Note: one\r\n two\r\nContent-Length: {len(block)}\r\n\r\n"
    return gzip.compress(header.encode() + block + b"\r\n\r\n", compression_level)


def read_member_offsets(data, split_bytes):
    reader = warc._GzipMemberReader("test", pa.BufferReader(data))
    return [
        offset
        for start in range(0, len(data), split_bytes)
        for offset, _ in reader.members(start, start + split_bytes)
    ]


@pytest.mark.parametrize("split_bytes", [1, 2, 7, 100, 10**6])
def test_reads_each_record_exactly_once_despite_nested_archives(split_bytes):
    nested = make_gzip_member(b"inner") + make_gzip_member(b"inner too")
    members = [
        make_gzip_member(b"a"),
        make_gzip_member(nested, 0),
        make_gzip_member(b"\x1f\x8b\x08" * 9 + gzip.compress(b"x"), 0),
        make_gzip_member(nested, 0),
    ]
    assert read_member_offsets(b"".join(members), split_bytes) == [
        sum(map(len, members[:count])) for count in range(4)
    ]


@pytest.mark.parametrize("split_bytes", [50, 5000, 70_000, 10**6])
def test_corrupt_archive_raises_data_error(split_bytes):
    rng = random.Random(0)
    data = b"".join(make_gzip_member(rng.randbytes(9000)) for _ in range(20))
    assert len(read_member_offsets(data, split_bytes)) == 20
    for corrupt_data in (data[:-5], data[1:], data[:100_000] + b"?" + data[100_000:]):
        with pytest.raises(DataError, match="damaged"):
            read_member_offsets(corrupt_data, split_bytes)


@concurrent
def test_round_trip_with_revisits(spark):
    min_dedup_html = "é" * 50
    short_html = "x" * 99
    long_html = generate_text("page", 400_000)
    embedded_header = "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n"
    pages = [
        (3, "http://c.test/", min_dedup_html, "revisit", "2"),
        (2, "http://b.test/", min_dedup_html, "response", None),
        (2, "http://b.test/", min_dedup_html, "response", None),
        (None, None, min_dedup_html, "revisit", "2"),
        (4, "http://d.test/a\r\nPage-ID: 9", short_html, "response", None),
        (5, "", short_html, "response", None),
        (6, None, None, "response", None),
        (7, "http://é.test/", embedded_header, "response", None),
        (8, "http://f.test/", long_html, "response", None),
    ]
    output_dir = scratch_folder(spark, "odd name%41")
    assert warc.write_warc(
        create_df_with_conflicting_columns(spark, PAGES_SCHEMA, pages).repartition(2),
        output_dir,
    ) == len(pages)
    expected = [
        (
            page_id,
            record_type,
            original_id,
            (html or "").encode() * (record_type == "response"),
        )
        for page_id, _, html, record_type, original_id in pages
    ]
    for split_bytes in (300, 1 << 30):
        records_df = warc.read_warc(spark, output_dir, split_bytes)
        actual_df = records_df.selectExpr(
            "int(headers['page-id'])",
            "record_type",
            "headers['refers-to-page-id']",
            "payload",
        )
        assert_rows_equal(actual_df, expected)

    referenced_df = records_df.selectExpr(
        "headers['warc-refers-to'] AS record_id"
    ).join(records_df, "record_id")
    assert_rows_equal(referenced_df.select("url").distinct(), [("http://b.test/",)])
    assert all(
        gzip.decompress(path.read_bytes()).startswith(b"WARC/1.1\r\n")
        for path in Path(output_dir).glob("part-*")
    )
    with pytest.raises(DataError, match="not empty"):
        warc.write_warc(create_df(spark, PAGES_SCHEMA, []), output_dir)


@concurrent
def test_handles_empty_input_and_third_party_archive(spark):
    output_dir = scratch_folder(spark, "warc")
    assert warc.write_warc(create_df(spark, PAGES_SCHEMA, []), output_dir) == 0
    assert warc.read_warc(spark, output_dir).isEmpty()
    Path(output_dir, "other.warc.gz").write_bytes(make_gzip_member(b"\x00\xff"))
    records_df = warc.read_warc(spark, output_dir).selectExpr(
        "record_type", "headers['x-note']", "http_headers", "payload"
    )
    assert_rows_equal(records_df, [("resource", "one two", None, b"\x00\xff")])
