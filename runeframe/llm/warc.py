"""Web archives: writing pages as WARC files, and a reader that saves what damaged files still hold."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import islice
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Payloads of fewer bytes are stored again rather than referred to.
LEAST_REVISIT_BYTES = 100
#: Most records of one file, which a reader task holds in memory.
FILE_RECORDS = 2000
VERSION = b"WARC/1.1\r\n"
MEMBER = b"\x1f\x8b\x08"
#: A gzip member without content. Spark's text writer puts it between the records' own members, so
#: that a written file is an ordinary WARC file with one member for each record.
EMPTY_MEMBER = "\x1f\x8b\x08\x00\x00\x00\x00\x00\x00\xff\x03\x00\x00\x00\x00\x00\x00\x00\x00\x00"

RECORD = "record_id string, record_type string, url string, refers_to string, payload_digest string, payload_bytes bigint, payload binary"
READ_BYTES = 1 << 16
BEGINNING = re.compile(rb"\x1f\x8b\x08|WARC/")


def gzip_member(data: bytes) -> bytes:
    deflate = zlib.compressobj(3, zlib.DEFLATED, 31)
    return deflate.compress(data) + deflate.flush()


def record_bytes(row: dict, date: str) -> bytes:
    """One record: a response with its payload, or a revisit that names the response it repeats. Both
    hold the HTTP headers, so the length of the payload is known for either."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % row["payload_bytes"]
    revisit = row["refers_to"] is not None
    block = http if revisit else http + row["payload"]
    headers = {
        "WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": f"<urn:page:{row['page_id']}>", "WARC-Date": date,
        "WARC-Target-URI": quote(row["url"] or "", safe="!#$%&'()*+,/:;=?@[]~"), "Content-Type": "application/http; msgtype=response",
        "WARC-Payload-Digest": f"sha256:{row['payload_digest']}", "WARC-Block-Digest": f"crc32:{zlib.crc32(block):08x}",
    }
    if revisit:
        headers |= {"WARC-Refers-To": f"<urn:page:{row['refers_to']}>",
                    "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return VERSION + f"{lines}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, path: str, captured_at: datetime) -> None:
    """Write ``pages`` (page_id, url, html) as compressed WARC files under ``path``, a record each.

    The payload is the html in UTF-8; null counts as empty. Of equal payloads of at least
    ``LEAST_REVISIT_BYTES`` bytes, the page with the smallest page_id is stored and the others refer
    to it. Repeated rows are written repeatedly; other columns are ignored. Only digests are grouped,
    combined before they are shuffled, so a payload may have any number of copies."""
    date = captured_at.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce("html", F.lit("")).cast("binary")
    digests = pages.select("page_id", F.sha2(payload, 256).alias("payload_digest"), F.octet_length(payload).cast("long").alias("payload_bytes"))
    firsts = (digests.filter(F.col("payload_bytes") >= LEAST_REVISIT_BYTES).groupBy("payload_digest")
              .agg(F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("copies")).filter("copies > 1"))
    repeats = (digests.join(firsts, "payload_digest").filter("page_id <> first_id").select("page_id", F.col("first_id").alias("refers_to")).distinct())
    rows = pages.join(repeats, "page_id", "left").select(
        "page_id", "url", "refers_to", F.when(F.col("refers_to").isNull(), payload).alias("payload"),
        F.sha2(payload, 256).alias("payload_digest"), F.octet_length(payload).cast("long").alias("payload_bytes"))

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 100):
                yield pa.RecordBatch.from_pydict({"member": [gzip_member(record_bytes(row, date)) for row in batch.slice(at, 100).to_pylist()]})

    # The text writer copies the bytes of a string as they are.
    (rows.mapInArrow(members, "member binary").select(F.col("member").cast("string"))
     .write.option("lineSep", EMPTY_MEMBER).option("encoding", "ISO-8859-1").option("maxRecordsPerFile", FILE_RECORDS).text(path))


def parse_record(data: bytes, start: int) -> tuple[dict, int] | None:
    """The record that begins at ``start`` and where it ends, or None where a check fails."""
    if not data.startswith(b"WARC/", start):
        return None
    head_end = data.find(b"\r\n\r\n", start)
    if head_end < 0:
        return None
    try:
        lines = data[start:head_end].decode().split("\r\n")[1:]
        headers = {name.strip().lower(): value.strip() for name, value in (line.split(":", 1) for line in lines)}
        end = head_end + 4 + int(headers["content-length"])
    except (ValueError, KeyError):
        return None
    block = data[head_end + 4:end]
    check = headers.get("warc-block-digest", "")
    if end < head_end + 4 or data[end:end + 4] != b"\r\n\r\n" or check.startswith("crc32:") and check != f"crc32:{zlib.crc32(block):08x}":
        return None
    http, _, payload = block.partition(b"\r\n\r\n")
    length = next((int(x[15:]) for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:") and x[15:].strip().isdigit()), None)
    kind = headers.get("warc-type")
    return {"record_id": headers.get("warc-record-id"), "record_type": kind, "url": headers.get("warc-target-uri"),
            "refers_to": headers.get("warc-refers-to"), "payload_digest": headers.get("warc-payload-digest"),
            "payload_bytes": length, "payload": None if kind == "revisit" else payload}, end + 4


def inflate_member(data: bytes, start: int) -> tuple[bytes, int] | None:
    """The content of the gzip member that begins at ``start`` and where it ends; None if damaged."""
    inflate, parts, at = zlib.decompressobj(31), [], start
    try:
        while not inflate.eof and at < len(data):
            parts.append(inflate.decompress(data[at:at + READ_BYTES]))
            at = min(at + READ_BYTES, len(data))
    except zlib.error:
        return None
    return (b"".join(parts), at - len(inflate.unused_data)) if inflate.eof else None


def records_at(data: bytes, at: int) -> tuple[list[dict], int] | None:
    """The records of the member or the plain record that begins here, and its end; None where a check fails."""
    if not data.startswith(MEMBER, at):
        record = parse_record(data, at)
        return record and ([record[0]], record[1])
    member = inflate_member(data, at)
    if member is None:
        return None
    records, inner = [], 0
    while inner < len(member[0]):
        record = parse_record(member[0], inner)
        if record is None:
            return None
        records.append(record[0])
        inner = record[1]
    return records, member[1]


def salvage(data: bytes) -> Iterator[tuple[dict | None, int, int]]:
    """Every sound record of an archive with its first byte and end, and every gap (None for a record).

    Where a member, header, length or digest fails its check, the search goes on behind the first
    byte, at the next member or version line that begins a sound record. The bytes passed over are
    one gap."""
    at = gap = 0
    while at < len(data):
        found = records_at(data, at)
        if found is None:
            later = BEGINNING.search(data, at + 1)
            at = later.start() if later else len(data)
            continue
        if gap < at:
            yield None, gap, at
        for record in found[0]:
            yield record, at, found[1]
        at = gap = found[1]
    if gap < len(data):
        yield None, gap, len(data)


def salvage_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("file", pa.string()), ("first_byte", pa.int64()), ("end_byte", pa.int64()),
                        *[(name, pa.string()) for name in ("record_id", "record_type", "url", "refers_to", "payload_digest")],
                        ("payload_bytes", pa.int64()), ("payload", pa.binary())])
    for batch in batches:
        for file, content in zip(batch["path"], batch["content"]):
            rows = ({"file": file.as_py(), "first_byte": start, "end_byte": end, **(record or {})}
                    for record, start, end in salvage(content.as_py()))
            while some := list(islice(rows, 100)):
                yield pa.RecordBatch.from_pylist(some, schema)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """All records of the WARC files under ``path``, plain or compressed by record: file, first_byte,
    end_byte, record_id, record_type, url, refers_to, payload_digest, payload_bytes, payload.

    A damaged stretch is one row with its place and a null record_type, so that it can be kept apart
    and looked into; the records behind it are read as usual. Revisits have a null payload."""
    return spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("path", "content").mapInArrow(
        salvage_batches, f"file string, first_byte bigint, end_byte bigint, {RECORD}")
