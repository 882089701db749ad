"""WARC archives: written through Spark, and read back even where they are damaged.

Each record is a gzip member of its own. The reader checks every member and record. After a failed
check it looks for the next member or version line that passes, goes on from there, and reports the
bytes in between as a gap.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MEMBER, VERSION = b"\x1f\x8b\x08", b"WARC/"
_NEXT = re.compile(rb"\x1f\x8b\x08|(?<=\n)WARC/")
_CONTROL = re.compile(r"[\x00-\x20\x7f]")
IDENTITY = "<urn:page:{}>"
#: Compressed bytes after which a new archive starts; the reader holds one whole archive at a time.
ARCHIVE_BYTES = 1 << 26
#: Compressed bytes given to the decompressor at once.
AT_ONCE = 1 << 16


class Part(NamedTuple):
    """A stretch of an archive: a record with its headers and block, or a gap with its problem."""

    start: int
    end: int
    headers: dict[str, str]
    block: bytes
    problem: str | None


def payload_digest(payload: bytes) -> str:
    """SHA-1 in base32, as WARC headers give it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def to_record(identity: object, url: str | None, payload: bytes, refers_to: object, date: str) -> bytes:
    """A response record, or a revisit without the payload if ``refers_to`` names the record that has it."""
    revisit = refers_to is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    headers = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: {IDENTITY.format('' if identity is None else identity)}",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if url:
        headers.append(f"WARC-Target-URI: {_CONTROL.sub(lambda m: f'%{ord(m[0]):02X}', url)}")
    if revisit:
        headers.append(f"WARC-Refers-To: {IDENTITY.format(refers_to)}")
        headers.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    return "\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archives(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    archive_bytes: int = ARCHIVE_BYTES,
) -> None:
    """Write one record per row of ``pages`` to new archives in the folder ``path``.

    A record that would take an archive past ``archive_bytes`` starts the next one, so only an archive of a
    single record can be larger.

    Of records with equal payloads of at least ``min_revisit_bytes``, the one with the smallest id is a
    response, and the others revisit it. Rows that repeat that id are responses as well. A null text is
    an empty payload. A row without an id has an empty one, and is a response if no equal row has an id.
    An empty table gives archives without records; other columns are ignored.
    """
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(pages[html_col].cast("binary"), F.lit(b""))
    rows = pages.select(pages[id_col].alias("id"), pages[url_col].alias("url"), payload.alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    shared = rows.where(F.length("payload") >= min_revisit_bytes).groupBy("digest").agg(
        F.min("id").alias("first"), F.count(F.lit(1)).alias("copies")
    )
    shared = shared.where("copies > 1").drop("copies")
    other = F.when(~F.col("id").eqNullSafe(F.col("first")), F.col("first"))
    records = rows.join(shared, "digest", "left").select("id", "url", "payload", other.alias("refers_to"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        volume, filled = 0, 0
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                columns = [c.slice(at, 256).to_pylist() for c in batch.columns]
                members, volumes = [], []
                for identity, url, body, refers_to in zip(*columns, strict=True):
                    member = zlib.compress(to_record(identity, url, body, refers_to, date), 6, wbits=31)
                    # The writer puts a zero byte after each member. Nearly every member ends in one, which it
                    # gives up for that; after any other the zero is padding, which gzip readers skip.
                    size = len(member) + (member[-1:] != b"\0")
                    if filled and filled + size > archive_bytes:
                        volume, filled = volume + 1, 0
                    filled += size
                    members.append(member.removesuffix(b"\0") if member[-1:] == b"\0" else member)
                    volumes.append(volume)
                yield pa.RecordBatch.from_arrays([pa.array(members, pa.binary()), pa.array(volumes, pa.int32())], ["member", "volume"])

    members = records.mapInArrow(run, "member binary, volume int").select(F.col("member").cast("string").alias("value"), "volume")
    members.write.partitionBy("volume").option("lineSep", "\0").option("compression", "none").text(path)


def inflate(data: memoryview, start: int) -> tuple[bytes, int, str | None]:
    """The content of the gzip member at ``start``, where it ends, and its problem.

    A damaged member ends at the damage, and its content is what could be unpacked before.
    """
    packed, out, at, step = zlib.decompressobj(31), [], start, AT_ONCE
    while not packed.eof and at < len(data):
        before = packed.copy()
        try:
            out.append(packed.decompress(data[at : at + step]))
            at += step
        except zlib.error as e:
            if step == 1:
                return b"".join(out), at, f"gzip: {e}"
            packed, step = before, max(1, step // 16)  # come closer to the damage
    if not packed.eof:
        return b"".join(out), len(data), "gzip: the member is cut off"
    return b"".join(out), min(at, len(data)) - len(packed.unused_data), None


def parse_record(data: bytes | memoryview, start: int) -> tuple[dict[str, str], bytes, int]:
    """Headers, block and end of the plain record at ``start``; ValueError if a check fails."""
    head_end, width = -1, 1 << 12
    while head_end < 0:
        head = bytes(data[start : start + width])
        head_end = head.find(b"\r\n\r\n")
        if head_end < 0 and len(head) < width:
            raise ValueError("record: the headers are cut off")
        width *= 4
    version, *lines = head[:head_end].decode("utf-8", "replace").split("\r\n")
    if not version.startswith("WARC/"):
        raise ValueError("record: no version line")
    headers = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
    if not (length := headers.get("content-length", "")).isdecimal():
        raise ValueError("record: no length")
    first = start + head_end + 4
    end = first + int(length)
    if bytes(data[end : end + 4]) != b"\r\n\r\n":
        raise ValueError("record: its end is not where its length says")
    block = bytes(data[first:end])
    digest = headers.get("warc-payload-digest", "")
    if digest.startswith("sha1:") and headers.get("warc-type") != "revisit" and payload_digest(payload_of(headers, block)[0]) != digest[5:]:
        raise ValueError("record: the payload doesn't have its digest")
    return headers, block, end + 4


def payload_of(headers: dict[str, str], block: bytes) -> tuple[bytes, int]:
    """The payload in a block, and the length of the full payload, which a revisit's HTTP headers give."""
    if not headers.get("content-type", "").startswith("application/http"):
        return block, len(block)
    http, _, payload = block.partition(b"\r\n\r\n")
    told = re.search(rb"(?im)^content-length:\s*(\d+)", http) if headers.get("warc-type") == "revisit" else None
    return payload, int(told[1]) if told else len(payload)


def salvage(data: bytes | memoryview) -> Iterator[Part]:
    """Every record of an archive that passes its checks, and the gaps between them."""
    view, raw = memoryview(data).cast("B"), data if isinstance(data, bytes) else bytes(data)
    at, gap, problem = 0, None, None
    while at < len(view):
        if gap is None and view[at] in b"\0\r\n":  # padding between members or records
            at += 1
            continue
        try:
            if view[at : at + 3] == MEMBER:
                content, end, damage = inflate(view, at)
                parts = [p._replace(start=at, end=end) for p in salvage(content)]
                if not any(p.problem is None for p in parts):
                    raise ValueError(damage or (parts[0].problem if parts else "gzip: the member is empty"))
                if damage:  # the records before it are whole
                    if gap is not None:
                        yield Part(min(gap, at), at, {}, b"", problem)
                    yield from [p for p in parts if p.problem is None]
                    gap, problem = end, damage
                    following = _NEXT.search(raw, at + 1)
                    at = following.start() if following else len(view)
                    continue
            elif view[at : at + 5] == VERSION:
                headers, block, end = parse_record(view, at)
                parts = [Part(at, end, headers, block, None)]
            else:
                raise ValueError("neither a member nor a version line")
        except ValueError as e:
            gap, problem = (at, str(e)) if gap is None else (gap, problem)
            following = _NEXT.search(raw, at + 1)
            at = following.start() if following else len(view)
            continue
        if gap is not None:  # damage may show only after the next member has begun
            yield Part(min(gap, at), at, {}, b"", problem)
            gap = None
        yield from parts
        at = end
    if gap is not None:
        yield Part(gap, len(view), {}, b"", problem)


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Records and gaps of all archives in a folder, gzipped or plain.

    Returns ``archive, start, end, problem, record_type, record_id, target_uri, payload_digest,
    payload_bytes, refers_to, payload``. A gap has only its place and its ``problem``; records have none.
    ``payload_bytes`` is the length of the full payload, also for revisits. With ``payloads=False`` the
    payloads are checked but not returned.
    """
    names = ("record_type", "record_id", "target_uri", "payload_digest", "refers_to")
    keys = ("warc-type", "warc-record-id", "warc-target-uri", "warc-payload-digest", "warc-refers-to")
    schema = (
        "archive string, start long, end long, problem string, "
        + ", ".join(f"{n} string" for n in names)
        + ", payload_bytes long, payload binary"
    )
    types = [pa.string(), pa.int64(), pa.int64(), *[pa.string()] * 6, pa.int64(), pa.binary()]
    columns = [c.split()[0] for c in schema.split(", ")]

    def to_batch(rows: list[tuple]) -> pa.RecordBatch:
        arrays = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)]
        return pa.RecordBatch.from_arrays(arrays, columns)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive, content in zip(batch.column(0), batch.column(1), strict=True):
                rows, held = [], 0
                for part in salvage(memoryview(content.as_buffer())):
                    payload, length = payload_of(part.headers, part.block) if part.problem is None else (None, None)
                    told = [part.headers.get(k) for k in keys]
                    rows.append((archive.as_py(), part.start, part.end, part.problem, *told, length, payload if payloads else None))
                    held += len(payload or b"") * payloads
                    if len(rows) >= 4096 or held > 1 << 24:
                        yield to_batch(rows)
                        rows, held = [], 0
                if rows:
                    yield to_batch(rows)

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(run, schema)


def page_records(archives: DataFrame) -> DataFrame:
    """The page records of ``read_archives``, with ids as ``write_archives`` was given them.

    Returns ``page_id, payload_bytes, payload_digest, record_type, refers_to``.
    """

    def page(column: str):
        return F.regexp_extract(column, IDENTITY.format("(.+)"), 1).try_cast("long")

    return archives.where("problem is null and record_type in ('response', 'revisit')").select(
        page("record_id").alias("page_id"),
        "payload_bytes",
        F.regexp_replace("payload_digest", "^sha1:", "").alias("payload_digest"),
        "record_type",
        page("refers_to").alias("refers_to"),
    )
