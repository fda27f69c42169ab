"""Web archives (WARC): written with one compressed member a record, read back past damage.

The reader checks every record. Where a check fails, it looks for the next
compressed member or version line that starts a sound record, goes on there, and
reports the bytes between as a gap. Of a damaged member, it keeps the sound
records among what can be unpacked.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator
from contextlib import suppress
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from authwatch.llm.tables import staged
from authwatch.session import fresh_path
from authwatch.sources.tables import read_table

#: Payloads shorter than this are stored each time; a revisit record would save little.
REVISIT_BYTES = 1000
#: Records and payload bytes in a file; one task reads a file and holds its bytes.
FILE_RECORDS, FILE_BYTES = 4000, 256 * 2**20

READ_SCHEMA = "archive string, start long, end long, kind string, record_id string, uri string, refers_to string, payload_bytes long, payload_digest string, payload binary"
_ARROW = pa.schema([("archive", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string()), ("record_id", pa.string()), ("uri", pa.string()), ("refers_to", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])

_START = re.compile(rb"\x1f\x8b\x08|WARC/1\.[01]\r\n")
_VERSION = re.compile(rb"WARC/1\.[01]\r\n")
_END = b"\r\n\r\n"
_ALGORITHMS = {"md5", "sha1", "sha224", "sha256", "sha384", "sha512"}


def record_bytes(record_id: str, uri: str | None, payload: bytes, digest: str, date: str, refers_to: str | None = None) -> bytes:
    """One WARC record, uncompressed. With ``refers_to`` it is a revisit and leaves the payload out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    head = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if refers_to else 'response'}",
        f"WARC-Record-ID: <{record_id}>",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{digest}",
        f"WARC-Block-Digest: sha1:{hashlib.sha1(block).hexdigest()}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if uri is not None:
        head.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", uri))
    if refers_to:
        head += [f"WARC-Refers-To: <{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(head).encode() + _END + block + _END


def _members(date: str):
    """Each row's record as a compressed member that ends with a zero byte, which is left for the writer to add."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 200):
                out = []
                for row in batch.slice(start, 200).to_pylist():
                    record = record_bytes(row["record_id"], row["uri"], row["payload"], row["digest"], date, row["refers_to"])
                    member = gzip.compress(record, 5, mtime=0)
                    # A member ends with its length; from 16 MiB on, an empty member after it brings the zero.
                    out.append((member if member[-1] == 0 else member + gzip.compress(b"", mtime=0))[:-1])
                yield pa.record_batch({"member": pa.array(out, pa.binary())})

    return run


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", uri_col: str = "url", payload_col: str = "html", date: str | None = None) -> None:
    """Write a record for each row of ``pages`` into archives below ``path``.

    Of rows whose payloads are equal and have ``REVISIT_BYTES`` bytes or more,
    that with the largest id is stored, and the others are revisits that name it.
    Text payloads are stored in UTF-8, and a null payload is empty. A row with a
    null id is stored whole; so is each of several rows with the largest id.
    """
    payload = F.coalesce(F.col(payload_col).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(id_col).alias("id"), F.col(uri_col).cast("string").alias("uri"), payload.alias("payload")).withColumn("digest", F.sha1("payload"))
    long_ones = rows.where(F.octet_length("payload") >= REVISIT_BYTES)
    repeated = staged(long_ones.groupBy("digest").agg(F.max("id").alias("stored"), F.count("*").alias("n")).where("n > 1").select("digest", "stored"), "repeated")
    name = F.lit("urn:page:")
    records = rows.join(repeated, "digest", "left").select(
        F.coalesce(F.concat(name, F.col("id").cast("string")), F.concat(F.lit("urn:sha1:"), "digest")).alias("record_id"),
        "uri", "payload", "digest",
        F.when(F.col("id") != F.col("stored"), F.concat(name, F.col("stored").cast("string"))).alias("refers_to"),
    )
    when = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    # Pages too large for FILE_RECORDS to fit a file are written apart, as many to a file as the largest allows.
    size, most = F.octet_length("payload"), FILE_BYTES // FILE_RECORDS
    largest = rows.agg(F.max(size)).first()[0] or 0
    for part, fitting in ((size <= most, FILE_RECORDS), (size > most, max(1, FILE_BYTES // max(largest, 1)))):
        if fitting == FILE_RECORDS or largest > most:
            members = records.where(part).mapInArrow(_members(when), "member binary").select(F.col("member").cast("string"))
            members.write.mode("append").option("lineSep", "\x00").option("maxRecordsPerFile", fitting).text(path)


def _digest(named: str) -> tuple[str, str]:
    """The algorithm that a digest names, SHA-1 if none, and its value in lower-case hex, from hex or base 32."""
    name, _, value = named.rpartition(":")
    name, value = name.strip().lower().replace("-", "") or "sha1", value.strip().rstrip("=")
    if name in _ALGORITHMS and len(value) != 2 * hashlib.new(name).digest_size:
        with suppress(ValueError):
            value = base64.b32decode(value.upper() + "=" * (-len(value) % 8)).hex()
    return name, value.lower()


def _agrees(named: str, content: bytes) -> bool:
    """Whether ``content`` has this digest; one of an unknown algorithm can't be checked and passes."""
    name, value = _digest(named)
    return name not in _ALGORITHMS or hashlib.new(name, content).hexdigest() == value


def _parse(data: bytes, at: int) -> tuple[dict, int] | None:
    """The record that starts at ``at`` and its end, or None if any check fails."""
    head_end = data.find(_END, at)
    if not _VERSION.match(data, at) or head_end < 0:
        return None
    lines = data[at:head_end].decode("utf-8", "replace").split("\r\n")[1:]
    head = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    if not head.get("content-length", "").isdigit():
        return None
    start = head_end + 4
    end = start + int(head["content-length"])
    block = data[start:end]
    if data[end : end + 4] != _END or "warc-block-digest" in head and not _agrees(head["warc-block-digest"], block):
        return None
    kind, payload, size = head.get("warc-type", "unknown"), block, len(block)
    if head.get("content-type", "").startswith("application/http"):
        http, _, payload = block.partition(_END)
        length = re.search(rb"(?i)\r\ncontent-length:\s*(\d+)", http)
        size = int(length[1]) if length and kind == "revisit" else len(payload)
    named = head.get("warc-payload-digest")
    if kind != "revisit" and named and not _agrees(named, payload):
        return None
    digest = _digest(named)[1] if named else None if kind == "revisit" else hashlib.sha1(payload).hexdigest()
    name = {k: head[k].strip("<>") if k in head else None for k in ("warc-record-id", "warc-refers-to")}
    return {
        "kind": kind, "record_id": name["warc-record-id"], "refers_to": name["warc-refers-to"], "uri": head.get("warc-target-uri"),
        "payload_bytes": size, "payload_digest": digest, "payload": None if kind == "revisit" else payload,
    }, end + 4


def _inflate(data: bytes, at: int) -> tuple[bytes, int | None]:
    """The content of the compressed member that starts at ``at`` and its end; if it is damaged or cut, what can be unpacked and None."""
    member, parts, here = zlib.decompressobj(31), [], at
    try:
        while not member.eof and here < len(data):
            parts.append(member.decompress(data[here : here + 65536]))
            here = min(here + 65536, len(data))
    except zlib.error:
        # The failed call gave nothing, so its bytes are unpacked again one by one.
        member = zlib.decompressobj(31)
        parts = [member.decompress(data[at:here])]
        with suppress(zlib.error):
            for i in range(here, min(here + 65536, len(data))):
                parts.append(member.decompress(data[i : i + 1]))
        return b"".join(parts), None
    return b"".join(parts), here - len(member.unused_data) if member.eof else None


def _records(content: bytes) -> tuple[list[dict], bool]:
    """The sound records in the content of a member, and whether there is nothing else."""
    found, at, whole = [], 0, True
    while at < len(content):
        if one := _parse(content, at):
            found.append(one[0])
            at = one[1]
        else:
            later, whole = _VERSION.search(content, at + 1), False
            at = later.start() if later else len(content)
    return found, whole


def salvage(data: bytes) -> Iterator[dict]:
    """The sound records of an archive in order, and a ``gap`` for each run of bytes that holds none.

    The sound records of a damaged member are followed by a gap with the same
    start and end. A member whose own end is lost goes on to the next sound one.
    """
    at = sound = 0
    held: list[dict] = []  # records of a member whose end isn't known yet

    def lost(end: int) -> Iterator[dict]:
        if sound < end:
            yield from ({**record, "start": sound, "end": end} for record in held)
            yield {"kind": "gap", "start": sound, "end": end}

    while at < len(data):
        found, end, whole = [], None, True
        if data.startswith(b"\x1f\x8b\x08", at):
            content, end = _inflate(data, at)
            found, whole = _records(content)
        elif one := _parse(data, at):
            found, end = [one[0]], one[1]
        if found or end and whole:
            yield from lost(at)
            sound, held = at, found
        if end and (found or whole):
            yield from ({**record, "start": at, "end": end} for record in found)
            if not whole:
                yield {"kind": "gap", "start": at, "end": end}
            at = sound = end
            held = []
        else:
            later = _START.search(data, at + 1)
            at = later.start() if later else len(data)
    yield from lost(len(data))


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch.column("path"), batch.column("content"), strict=True):
            rows, held = [], 0
            for record in salvage(content.as_py()):
                rows.append({**record, "archive": path.as_py()})
                held += len(record.get("payload") or b"")
                if held > 8_000_000:
                    yield pa.RecordBatch.from_pylist(rows, schema=_ARROW)
                    rows, held = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema=_ARROW)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """All records of the archives below ``path``, compressed or plain, and the gaps between them.

    ``kind`` is the record's type, or ``gap`` for bytes from ``start`` to ``end``
    that hold no sound record, or a damaged member's sound records and more.
    ``start`` and ``end`` of a record are those of its member. Digests are in hex,
    by the algorithm that the record names, or else SHA-1. A revisit has the length and digest of the payload it stands for, but
    no payload. An empty file has no rows.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return files.select("path", "content").mapInArrow(_read, READ_SCHEMA)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """``pages`` written to archives in the shared work folder, and the records read back from there."""
    path = fresh_path(spark, "archives")
    write_archives(read_table(spark, folder, "pages"), path)
    page = lambda name: F.regexp_extract(name, "^urn:page:(-?[0-9]+)$", 1).try_cast("long")
    return read_archives(spark, path).where("kind <> 'gap'").select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", F.col("kind").alias("record_type"), page("refers_to").alias("refers_to")
    )
