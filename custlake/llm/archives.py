"""WARC archives of web pages, and a reader that salvages damaged ones.

Every record is a gzip member of its own, so damage to one leaves the others
readable. Spark's text writer puts the members into files, which can lie in any
store that Spark writes to. The reader checks each record's version line, length, ending
and digest. After a failed check it looks for the next compressed member or
version line, goes on from there, and reports the bytes in between as a gap.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custlake.llm.common import in_batches, rows
from custlake.sources.catalog import fresh_dir

#: Smaller payloads are stored again each time.
MIN_SHARED_BYTES = 100
#: Records in one archive file, so that a task can hold it.
RECORDS_PER_FILE = 4000

#: Bytes that are decompressed at a time.
STEP = 1 << 13

_MEMBER = b"\x1f\x8b\x08"
_VERSION = re.compile(rb"WARC/1\.[01]\r\n")
_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
_KINDS = [
    ("file", pa.string()), ("offset", pa.int64()), ("n_bytes", pa.int64()), ("record_type", pa.string()),
    ("record_id", pa.string()), ("target_uri", pa.string()), ("refers_to", pa.string()),
    ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary()),
]
_DDL = (
    "file string, offset long, n_bytes long, record_type string, record_id string, target_uri string, "
    "refers_to string, payload_digest string, payload_bytes long, payload binary"
)


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A gzip member for every record, without its last byte, which is always zero.

    That byte is the highest one of the record's length. From 16 MB on it is
    not zero, and an empty member follows.
    """

    def each() -> Iterator[tuple]:
        for (record,) in rows(batches):
            member = gzip.compress(record + b"\r\n\r\n", 1, mtime=0)
            if member[-1]:
                member += gzip.compress(b"", mtime=0)
            yield (member[:-1],)

    return in_batches(each(), pa.schema([("value", pa.binary())]), 500)


def write_archives(pages: DataFrame, path: str) -> None:
    """Write a record for every row of ``pages`` (page_id, url, html) to gzip files under ``path``.

    Of equal payloads of at least 100 bytes, the one of the smallest page_id
    is written as a response; others are revisits that name it. A null html
    is an empty payload. Rows equal in page_id and payload are written alike.
    """
    payload = F.coalesce("html", F.lit(""))
    sized = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        F.regexp_replace("url", r"[\r\n]", "").alias("url"),
        payload.alias("payload"),
        F.sha2(payload.cast("binary"), 256).alias("digest"),
        F.octet_length(payload).alias("n"),
    )
    firsts = (
        sized.filter(F.col("n") >= MIN_SHARED_BYTES)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first_id"), F.max("page_id").alias("_last"))
        .filter(F.col("first_id") < F.col("_last"))
        .select("digest", "first_id")
    )
    joined = sized.join(firsts, "digest", "left")
    again = F.coalesce(F.col("page_id") > F.col("first_id"), F.lit(False))
    head = F.concat(F.lit(_HEAD), F.col("n").cast("string"), F.lit("\r\n\r\n"))
    length = F.octet_length(head) + F.when(again, 0).otherwise(F.col("n"))
    profile = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    record = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "),
        F.when(again, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: <urn:page:"),
        F.coalesce(F.col("page_id").cast("string"), F.lit("")),
        F.lit(">\r\nWARC-Date: 2000-01-01T00:00:00Z\r\n"),
        F.coalesce(F.concat(F.lit("WARC-Target-URI: "), "url", F.lit("\r\n")), F.lit("")),
        F.when(
            again,
            F.concat(F.lit("WARC-Refers-To: <urn:page:"), "first_id", F.lit(f">\r\nWARC-Profile: {profile}\r\n")),
        ).otherwise(""),
        F.lit("WARC-Payload-Digest: sha256:"),
        "digest",
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        length.cast("string"),
        F.lit("\r\n\r\n"),
        head,
        F.when(again, "").otherwise(F.col("payload")),
    )
    (
        joined.select(record.cast("binary").alias("value"))
        .mapInArrow(_packed, "value binary")
        .select(F.col("value").cast("string"))  # the writer passes its bytes on as they are
        .write.option("lineSep", "\0")
        .option("compression", "none")
        .option("maxRecordsPerFile", RECORDS_PER_FILE)
        .text(path)
    )


def _inflated(content: bytes, at: int) -> tuple[int, bytes, bool]:
    """(end, data, whether whole) of the compressed member at a place, as far as it can be read."""
    reader, parts = zlib.decompressobj(31), []
    while not reader.eof and at < len(content):
        step = content[at : at + STEP]
        try:
            parts.append(reader.decompress(step))
        except zlib.error:
            break
        at += len(step) - len(reader.unused_data)
    return at, b"".join(parts), reader.eof


def members(content: bytes) -> Iterator[tuple[int, int, bytes | None]]:
    """(start, end, data) of a file's compressed members that hold records or nothing, and of what lies between them.

    In between, data is None: these are plain records, or damage. Compressed
    data inside a plain record is part of it. What a damaged member gave
    before the damage is data too.
    """
    at = outside = 0
    start = content.find(_MEMBER)
    while start >= 0:
        if version := _VERSION.search(content, at, start):
            plain = _record(content, version.start())
            at = plain[0] if plain else version.end()
        else:
            at, data, whole = _inflated(content, start)
            if _VERSION.search(data) or (whole and not data):
                if outside < start:
                    yield outside, start, None
                yield start, at, data
                outside = at
            at = max(at, start + 1)
        if start < at:
            start = content.find(_MEMBER, at)
    if outside < len(content):
        yield outside, len(content), None


def _fields(header: bytes) -> dict[str, str]:
    lines = header.decode("utf-8", "replace").split("\r\n")
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def _record(data: bytes, at: int) -> tuple[int, dict[str, str], bytes] | None:
    """(end, fields, block) of the record at a place, if it is whole.

    It has a version line, its full length, the two line breaks after it,
    and, for a response, a payload of the digest it states.
    """
    version = _VERSION.match(data, at)
    end = data.find(b"\r\n\r\n", at) if version else -1
    if end < 0:
        return None
    fields = _fields(data[version.end() : end])
    length = fields.get("content-length", "")
    stop = end + 4 + int(length) if length.isdecimal() else -1
    block = data[end + 4 : stop]
    if stop >= 0 and data.startswith(b"\r\n\r\n", stop) and _digest_holds(fields, block):
        return stop + 4, fields, block
    return None


def records(data: bytes) -> Iterator[tuple[int, int, dict[str, str] | None, bytes]]:
    """(start, end, fields, block) of the records of plain WARC data; fields is None for a gap."""
    at = gap = 0
    while at < len(data):
        if found := _record(data, at):
            if gap < at:
                yield gap, at, None, b""
            yield at, *found
            at = gap = found[0]
            continue
        following = _VERSION.search(data, at + 1)
        at = following.start() if following else len(data)
    if gap < at:
        yield gap, at, None, b""


def _payload(block: bytes) -> bytes:
    return block[block.find(b"\r\n\r\n") + 4 :]


def _digest_holds(fields: dict[str, str], block: bytes) -> bool:
    stated = fields.get("warc-payload-digest", "")
    if fields.get("warc-type") != "response" or not stated.startswith("sha256:"):
        return True
    return hashlib.sha256(_payload(block)).hexdigest() == stated[7:]


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Every record, and every gap, of the WARC files under ``path``.

    Returns file, offset and n_bytes (in the decompressed data of its member,
    or in the file for what is not compressed), record_type (``gap`` for
    quarantined bytes), record_id, target_uri, refers_to, payload_digest,
    payload_bytes (of the full payload, for revisits too) and payload (null
    for revisits and gaps, or without ``payloads``).
    """

    def salvaged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def each() -> Iterator[tuple]:
            for batch in batches:
                for file, content in zip(batch["path"], batch["content"], strict=True):
                    yield from _file(file.as_py(), content.as_py())

        def _file(file: str, content: bytes) -> Iterator[tuple]:
            for start, end, data in members(content):
                base = start if data is None else 0
                for begin, stop, fields, block in records(content[start:end] if data is None else data):
                    if fields is None:
                        yield (file, base + begin, stop - begin, "gap", *[None] * 6)
                        continue
                    kind, payload = fields.get("warc-type"), _payload(block)
                    size = len(payload)
                    if kind == "revisit":
                        size = int(_fields(block).get("content-length", "0"))
                    yield (
                        file, base + begin, stop - begin, kind, fields.get("warc-record-id"), fields.get("warc-target-uri"),
                        fields.get("warc-refers-to"), fields.get("warc-payload-digest"), size,
                        payload if payloads and kind != "revisit" else None,
                    )

        return in_batches(each(), pa.schema(_KINDS), 500)

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return files.select("path", "content").mapInArrow(salvaged, _DDL)


def archived_pages(pages: DataFrame) -> DataFrame:
    """Archive ``pages`` in a new shared folder, read the archives back, and list the records.

    Returns page_id, payload_bytes, payload_digest, record_type and refers_to
    (the page whose record holds a revisit's payload).
    """
    path = fresh_dir(pages.sparkSession, "archives")
    write_archives(pages, path)
    number = r"^<urn:page:(-?\d+)>$"
    return (
        read_archives(pages.sparkSession, path, payloads=False)
        .filter(F.col("record_type") != "gap")
        .select(
            F.expr(f"TRY_CAST(regexp_extract(record_id, r'{number}', 1) AS LONG)").alias("page_id"),
            "payload_bytes",
            F.substring_index("payload_digest", ":", -1).alias("payload_digest"),
            "record_type",
            F.expr(f"TRY_CAST(regexp_extract(refers_to, r'{number}', 1) AS LONG)").alias("refers_to"),
        )
    )
