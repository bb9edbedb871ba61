"""Write web pages as WARC archives and read archives back.

``write_archives`` stores one record per page: the first page with a payload
is a ``response``, later ones with the same payload are ``revisit`` records
that name it.  Responses use chunked transfer framing, and a record longer than
``segment_bytes`` continues in ``continuation`` records.  Files are ordinary
gzipped WARC 1.1 files, written by Spark's text writer (a record per line, with
the empty lines that end a record as line end).

``read_archives`` parses such files, groups the segments of a record by the
identifier of its first one, puts them in order, checks their count and total
length, and decodes the transfer framing.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

END = b"\r\n"
CHUNK_BYTES = 1 << 14
BATCH_BYTES = 4 << 20
PART_SCHEMA = "record_id string, segment int, type string, refers_to string, uri string, digest string, total_length long, block binary"
RECORD_SCHEMA = (
    "record_id string, type string, refers_to string, uri string, payload_bytes long, payload_digest string, complete boolean, payload binary"
)


def chunked(payload: bytes) -> bytes:
    """Frame a payload for chunked transfer."""
    pieces = [payload[i : i + CHUNK_BYTES] for i in range(0, len(payload), CHUNK_BYTES)]
    return b"".join(b"%x\r\n%b\r\n" % (len(p), p) for p in pieces) + b"0\r\n\r\n"


def unchunked(body: bytes) -> bytes | None:
    """The payload of a chunked body; None if the framing is broken or incomplete."""
    pieces, at = [], 0
    while (stop := body.find(END, at)) >= 0:
        try:
            size = int(body[at:stop].split(b";")[0], 16)
        except ValueError:
            return None
        if size == 0:
            return b"".join(pieces)
        at = stop + 2 + size
        if size < 0 or body[at : at + 2] != END:
            return None
        pieces.append(body[stop + 2 : at])
        at += 2
    return None


def _record(headers: list[tuple[str, object]], block: bytes) -> bytes:
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers if value is not None)
    return b"WARC/1.1\r\n" + lines.encode() + b"Content-Length: %d\r\n\r\n" % len(block) + block


def page_records(page: dict, segment_bytes: int) -> Iterator[bytes]:
    """The WARC records of one page, without the empty lines that end a record."""
    payload = page["payload"]
    uri = None if page["uri"] is None else quote(page["uri"], safe="%/:=&?~#+!$,;'@()*[]")
    common = [
        ("WARC-Record-ID", f"<{page['record_id']}>"),
        ("WARC-Date", page["date"]),
        ("WARC-Target-URI", uri),
        ("WARC-Payload-Digest", "sha1:" + base64.b32encode(bytes.fromhex(page["sha1"])).decode()),
        ("Content-Type", "application/http;msgtype=response"),
    ]
    head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    if page["refers_to"] is not None:
        yield _record([("WARC-Type", "revisit"), *common, ("WARC-Refers-To", f"<{page['refers_to']}>")], head + b"Content-Length: %d\r\n\r\n" % len(payload))
        return
    block = head + b"Transfer-Encoding: chunked\r\n\r\n" + chunked(payload)
    if len(block) <= segment_bytes:
        yield _record([("WARC-Type", "response"), *common], block)
        return
    yield _record([("WARC-Type", "response"), *common, ("WARC-Segment-Number", 1)], block[:segment_bytes])
    for number, at in enumerate(range(segment_bytes, len(block), segment_bytes), 2):
        last = at + segment_bytes >= len(block)
        headers = [
            ("WARC-Type", "continuation"),
            ("WARC-Record-ID", f"<{page['record_id']}:{number}>"),
            ("WARC-Date", page["date"]),
            ("WARC-Payload-Digest", dict(common)["WARC-Payload-Digest"]),
            ("WARC-Segment-Origin-ID", f"<{page['record_id']}>"),
            ("WARC-Segment-Number", number),
            ("WARC-Segment-Total-Length", len(block) if last else None),
        ]
        yield _record(headers, block[at : at + segment_bytes])


def write_archives(pages: DataFrame, path: str, least_bytes: int = 0, segment_bytes: int = 1 << 14, records_per_file: int = 4096) -> None:
    """Store ``pages`` (page_id, url, html) as gzipped WARC files in the new folder ``path``.

    The payload is the html in UTF-8; null counts as empty.  Among pages with
    equal payloads of at least ``least_bytes`` bytes the smallest page_id is
    the response and the others revisit it.  Rows that repeat both page_id and
    payload are each stored as a response.  A file holds at most
    ``records_per_file`` records of at most ``segment_bytes`` bytes.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    hashed = pages.select("page_id", F.col("url").alias("uri"), payload.alias("payload")).withColumn("sha1", F.sha1("payload"))
    firsts = hashed.where(F.length("payload") >= least_bytes).groupBy("sha1").agg(F.min("page_id").alias("first"))
    name = F.concat(F.lit("urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")))
    first = F.concat(F.lit("urn:page:"), F.col("first").cast("string"))
    rows = hashed.join(firsts, "sha1", "left").select(
        name.alias("record_id"),
        F.when(F.length("payload") >= least_bytes, F.when(~F.col("page_id").eqNullSafe(F.col("first")), first)).alias("refers_to"),
        F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("date"),
        "uri",
        "sha1",
        "payload",
    )

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, size = [], 0
            for at in range(batch.num_rows):
                for record in page_records({n: batch.column(i)[at].as_py() for i, n in enumerate(batch.schema.names)}, segment_bytes):
                    found.append(record)
                    size += len(record)
                if size > BATCH_BYTES:
                    yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary())], ["record"])
                    found, size = [], 0
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary())], ["record"])

    lines = rows.mapInArrow(records, "record binary").select(F.col("record").cast("string").alias("value"))
    lines.write.option("lineSep", "\r\n\r\n").option("compression", "gzip").option("maxRecordsPerFile", records_per_file).text(path)


def parse_file(content: bytes) -> Iterator[dict]:
    """The records of one WARC file, gzipped or not, in order."""
    stream = gzip.GzipFile(fileobj=io.BytesIO(content)) if content[:2] == b"\x1f\x8b" else io.BytesIO(content)
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        headers = {}
        while (line := stream.readline()) not in (END, b""):
            name, _, value = line.decode("utf-8", "replace").partition(":")
            headers[name.strip().lower()] = value.strip()
        block = stream.read(int(headers.get("content-length", 0)))
        plain = lambda name, h=headers: h[name].strip("<>") if name in h else None
        yield {
            "record_id": plain("warc-segment-origin-id") or plain("warc-record-id"),
            "segment": int(headers.get("warc-segment-number", 0)),
            "type": headers.get("warc-type"),
            "refers_to": plain("warc-refers-to"),
            "uri": headers.get("warc-target-uri"),
            "digest": headers.get("warc-payload-digest", "").removeprefix("sha1:") or None,
            "total_length": int(headers["warc-segment-total-length"]) if "warc-segment-total-length" in headers else None,
            "block": block,
        }


def assemble(parts: list[dict]) -> dict:
    """One record from its segments; incomplete ones keep their names but get no payload."""
    parts = sorted(parts, key=lambda p: p["segment"])
    first = parts[0]
    block = b"".join(p["block"] for p in parts)
    whole = len(parts) == 1 and first["segment"] == 0
    whole = whole or [p["segment"] for p in parts] == list(range(1, len(parts) + 1)) and parts[-1]["total_length"] == len(block)
    head, _, body = block.partition(END + END)
    http = {k.strip().lower(): v.strip() for k, _, v in (x.partition(b":") for x in head.split(END)[1:])}
    out = {k: first[k] for k in ("record_id", "type", "refers_to", "uri")}
    if first["type"] == "revisit":
        return out | {"payload_bytes": int(http.get(b"content-length", 0)), "payload_digest": first["digest"], "complete": whole, "payload": None}
    payload = unchunked(body) if http.get(b"transfer-encoding", b"").lower() == b"chunked" else body
    if not whole or payload is None:
        return out | {"payload_bytes": None, "payload_digest": first["digest"], "complete": False, "payload": None}
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    return out | {"payload_bytes": len(payload), "payload_digest": digest, "complete": first["digest"] in (None, digest), "payload": payload}


def split_copies(parts: list[dict]) -> Iterator[list[dict]]:
    """The segments of each record where several were stored under one identifier.

    Different payloads are told apart by their digest, if all segments carry it;
    equal ones have every segment as often as there are copies.
    """
    known = all(p["digest"] for p in parts)
    for digest in sorted({p["digest"] for p in parts}) if known else [None]:
        same = [p for p in parts if not known or p["digest"] == digest]
        whole = {p["segment"]: p for p in same}
        for _ in range(sum(p["segment"] == min(whole) for p in same)):
            yield list(whole.values())


def _batches(rows: Iterator[dict], schema: pa.Schema, sized: str) -> Iterator[pa.RecordBatch]:
    found, size = [], 0
    for row in rows:
        found.append(row)
        size += len(row[sized] or b"")
        if size > BATCH_BYTES or len(found) >= 10_000:
            yield pa.RecordBatch.from_pylist(found, schema)
            found, size = [], 0
    yield pa.RecordBatch.from_pylist(found, schema)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the WARC files in ``path``, segments joined and framing decoded.

    ``complete`` is false where a segment is missing, the total length or the
    digest does not fit, or the framing is broken.
    """
    text, number = pa.string(), pa.int64()
    part = pa.schema(
        [("record_id", text), ("segment", pa.int32()), ("type", text), ("refers_to", text), ("uri", text), ("digest", text), ("total_length", number), ("block", pa.binary())]
    )
    record = pa.schema(
        [("record_id", text), ("type", text), ("refers_to", text), ("uri", text), ("payload_bytes", number), ("payload_digest", text), ("complete", pa.bool_()), ("payload", pa.binary())]
    )

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                yield from _batches(parse_file(content.as_py()), part, "block")

    def join_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _batches((assemble(record) for x in batch.column("parts") for record in split_copies(x.as_py())), record, "payload")

    files = spark.read.format("binaryFile").load(path).select("content")
    parts = files.mapInArrow(parse, PART_SCHEMA)
    # Records are told apart by identifier and, where one is repeated, only segments belong together.
    alone = F.when(F.col("segment") == 0, F.monotonically_increasing_id())
    names = [x.split()[0] for x in PART_SCHEMA.split(", ")]
    grouped = parts.withColumn("alone", alone).groupBy("record_id", "alone").agg(F.collect_list(F.struct(*names)).alias("parts"))
    return grouped.select("parts").mapInArrow(join_segments, RECORD_SCHEMA)
