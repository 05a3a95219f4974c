"""Read and write WARC 1.1 archives with one gzip member per record.

The reader does not need an index. Files are divided into byte-range splits; each task scans its split for the gzip
signature, validates candidates by decompressing them and checking for a WARC header, and then reads every record that
starts in the split, even if it ends beyond it. Tasks access files through Arrow file systems: local or mounted
directories, HDFS, S3 and GCS.
"""

from __future__ import annotations

import gzip
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    isnull,
    lit,
    md5,
    sequence,
    sha2,
    struct,
    to_json,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from troylake.errors import DataError
from troylake.operators.relational import broadcast_if_small
from troylake.session import Workspace
from troylake.sources.storage import (
    resolve_arrow_path,
    make_folder,
    glob_paths,
    qualify_path,
    touch,
)

RECORD_SCHEMA = (
    "file string, offset long, record_type string, record_id string, url string, "
    "headers map<string, string>, http_headers map<string, string>, payload binary"
)

# WARC extension fields for a record's page ID and for the page ID that a revisit record refers to.
PAGE_ID = "Page-ID"
REFERS_TO_PAGE_ID = "Refers-To-Page-ID"

_GZIP_SIGNATURE = b"\x1f\x8b\x08"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
# Maximum size of an uncompressed DEFLATE block. An archive nested in a payload can look valid for at most this length.
_MAX_STORED_BLOCK_BYTES = 0xFFFF
_READ_BYTES = 1 << 20
_INFLATE_BYTES = 1 << 14
_BATCH_BYTES = 4 << 20
_ROWS_PER_BATCH = 256


def write_warc(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 100,
) -> int:
    """Write one record per row of `pages` (`page_id`, `url`, `html`) to a new folder and return the record count.

    The payload is the UTF-8 encoded HTML, or empty if the HTML is null. Identical payloads of at least
    `min_revisit_bytes` are deduplicated: the page with the smallest ID (nulls last, ties broken by a URL hash) gets a
    `response` record, and the others get `revisit` records that refer to it. Duplicate rows produce duplicate records.
    Null IDs and URLs are omitted from the header, and other columns are ignored. Empty input produces no archives.

    Each task writes one archive to a hidden temporary file and then renames it, so retries do not duplicate output.
    """
    spark = pages.sparkSession
    if glob_paths(spark, f"{folder}/*"):
        raise DataError(f"refusing to write archives into {folder}, which is not empty")
    make_folder(spark, folder)
    date = (
        (captured_at or datetime.now(timezone.utc))
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    records = pages.select(
        "page_id", "url", coalesce("html", lit("")).cast("binary").alias("payload")
    )
    records = records.withColumn("digest", sha2("payload", 256))
    records = records.withColumn(
        "record_id", md5(to_json(struct("page_id", "url", "digest")))
    )
    original = F.min(
        struct(isnull("page_id").alias("unnamed"), "page_id", "record_id")
    ).alias("original")
    by_digest = records.where(F.length("payload") >= min_revisit_bytes).groupBy(
        "digest"
    )
    with Workspace("revisits") as workspace:
        originals = workspace.spool(
            by_digest.agg(original, F.count("*").alias("count"))
            .where("count > 1")
            .drop("count")
        )
        records = records.join(broadcast_if_small(originals), "digest", "left")
        record_counts = records.mapInArrow(
            partial(_write_archive, qualify_path(spark, folder), date), "records long"
        )
        total = record_counts.agg(F.sum("records")).first()[0] or 0
    touch(spark, f"{folder}/_SUCCESS")
    return total


def read_warc(spark: SparkSession, path: str, split_bytes: int = 8 << 20) -> DataFrame:
    """Read all `.warc.gz` files at or below `path` as `RECORD_SCHEMA` rows, using splits of `split_bytes`.

    Header names are lowercased, and repeated headers keep their last value. The payload is the raw body for HTTP
    records and the entire content block for all others. Empty files and folders yield no records. The result does
    not depend on `split_bytes`. A corrupt archive fails the job with an error that names the file.
    """
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.warc.gz", recursiveFileLookup="true"
    )
    files = (
        reader.load(path)
        .where("length > 0")
        .select(col("_metadata.file_path").alias("file"), "length")
    )
    starts = sequence(lit(0), col("length") - 1, lit(split_bytes).cast("long"))
    splits = files.select("file", explode(starts).alias("start")).withColumn(
        "stop", col("start") + split_bytes
    )
    # The split metadata is tiny, so without an explicit partition count it would be coalesced into one task.
    repartitioned = splits.repartition(
        int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    return repartitioned.mapInArrow(
        partial(_read_splits, to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))),
        RECORD_SCHEMA,
    )


def _write_archive(
    folder: str, date: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    chunks = (
        batch.slice(i, _ROWS_PER_BATCH)
        for batch in batches
        for i in range(0, batch.num_rows, _ROWS_PER_BATCH)
    )
    pages = chain.from_iterable(chunk.to_pylist() for chunk in chunks)
    if (first_page := next(pages, None)) is None:
        return
    task, (file_system, root) = TaskContext.get(), resolve_arrow_path(folder)
    temp_path = f"{root}/.attempt-{task.taskAttemptId()}"
    with file_system.open_output_stream(temp_path, buffer_size=_READ_BYTES) as archive:
        for count, page in enumerate(chain([first_page], pages), 1):
            archive.write(
                gzip.compress(_serialize_record(page, date), compresslevel=6, mtime=0)
            )
    file_system.move(temp_path, f"{root}/part-{task.partitionId():05d}.warc.gz")
    yield pa.record_batch({"records": [count]})


def _serialize_record(page: dict, date: str) -> bytes:
    original = page["original"] or page
    is_revisit = original["record_id"] != page["record_id"]
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(page["payload"]),
    }
    block = _serialize_headers("HTTP/1.1 200 OK", http_headers) + (
        b"" if is_revisit else page["payload"]
    )
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _format_urn(page["record_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": page["url"]
        and re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), page["url"]),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        PAGE_ID: page["page_id"],
    }
    if is_revisit:
        fields["WARC-Profile"] = _REVISIT_PROFILE
        fields["WARC-Refers-To"] = _format_urn(original["record_id"])
        fields[REFERS_TO_PAGE_ID] = original["page_id"]
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _serialize_headers("WARC/1.1", fields) + block + _BLANK_LINE


def _format_urn(record_id: str) -> str:
    return f"<{uuid.UUID(record_id, version=3).urn}>"


def _serialize_headers(start_line: str, fields: dict) -> bytes:
    lines = [
        start_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def _read_splits(
    schema: pa.Schema, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    records, buffered_bytes = [], 0
    for split in chain.from_iterable(batch.to_pylist() for batch in batches):
        name = unquote(split["file"])
        file_system, path = resolve_arrow_path(name)
        with file_system.open_input_file(path) as file:
            for offset, content in _GzipMemberReader(name, file).members(
                split["start"], split["stop"]
            ):
                records.append(
                    {"file": name, "offset": offset, **_parse_record(content, name)}
                )
                buffered_bytes += len(content)
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(records, schema)
                    records, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(records, schema)


def _parse_record(content: bytes, name: str) -> dict:
    headers, body = _split_headers(content)
    length = headers.get("content-length", "")
    if not length.isdecimal() or len(body) < int(length) or body[int(length) :].strip():
        raise DataError(f"{name} has a gzip member that is not exactly one WARC record")
    block = body[: int(length)]
    is_http = headers.get("content-type", "").lower().startswith("application/http")
    http_headers, payload = _split_headers(block) if is_http else (None, block)
    return {
        "record_type": headers.get("warc-type"),
        "record_id": headers.get("warc-record-id"),
        "url": headers.get("warc-target-uri"),
        "headers": headers,
        "http_headers": http_headers,
        "payload": payload,
    }


def _split_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a message into its parsed headers and its body, skipping the start line."""
    head, *rest = re.split(rb"\r?\n\r?\n", message, maxsplit=1)
    lines = re.sub(r"\r?\n[ \t]+", " ", head.decode(errors="replace")).split("\n")
    fields = (line.partition(":") for line in lines[1:])
    return {
        name.strip().lower(): value.strip(" \t\r")
        for name, colon, value in fields
        if colon
    }, b"".join(rest)


class _GzipMemberReader:
    """Buffered reader for the gzip members of an open WARC file."""

    def __init__(self, name: str, file: pa.NativeFile) -> None:
        self.name = name
        self.file = file
        self.size = file.size()
        self.buffer, self.buffer_start = b"", 0

    def members(self, start: int, stop: int) -> Iterator[tuple[int, bytes]]:
        """Yield the offset and content of each record that starts in the byte range `[start, stop)`."""
        stop = min(stop, self.size)
        offset = (
            next(filter(self._begins_records, self._signatures(start, stop)), None)
            if start
            else 0
        )
        if offset is None:
            return
        while offset < stop and (member := self._inflate(offset)):
            yield offset, member[0]
            offset = member[1]
        # Validate the split boundary here, because the next task would skip a corrupt member as a false positive.
        if not self._begins_records(offset):
            raise DataError(f"{self.name} is damaged at or shortly after byte {offset}")

    def _signatures(self, start: int, stop: int) -> Iterator[int]:
        for offset in range(start, stop, _INFLATE_BYTES):
            data = self._read(
                offset, min(_INFLATE_BYTES, stop - offset) + len(_GZIP_SIGNATURE) - 1
            )
            yield from (
                offset + match.start() for match in re.finditer(_GZIP_SIGNATURE, data)
            )

    def _begins_records(self, offset: int) -> bool:
        """Check whether valid records continue from `offset` to EOF, or far enough to rule out a nested archive."""
        lookahead_end = min(offset + _MAX_STORED_BLOCK_BYTES + 1, self.size)
        while offset < lookahead_end and (member := self._inflate(offset)):
            offset = member[1]
        return offset >= lookahead_end

    def _inflate(self, offset: int) -> tuple[bytes, int] | None:
        """Return the member's content and end offset, or None unless it has a WARC header and a valid checksum."""
        inflater = zlib.decompressobj(wbits=31)
        content = bytearray()
        magic = b"WARC/"
        while (
            not inflater.eof
            and magic.startswith(content[:5])
            and (data := self._read(offset, _INFLATE_BYTES))
        ):
            try:
                content += inflater.decompress(data)
            except zlib.error:
                return None
            offset += len(data) - len(inflater.unused_data)
        return (
            (bytes(content), offset)
            if inflater.eof and content.startswith(magic)
            else None
        )

    def _read(self, offset: int, length: int) -> bytes:
        if offset < self.buffer_start or min(
            offset + length, self.size
        ) > self.buffer_start + len(self.buffer):
            self.buffer, self.buffer_start = (
                self.file.read_at(min(_READ_BYTES, self.size - offset), offset),
                offset,
            )
        return self.buffer[
            offset - self.buffer_start : offset - self.buffer_start + length
        ]
