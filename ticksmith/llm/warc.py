"""Write web pages as WARC archives and read them back, with segmented and repeated records."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticksmith.llm.workers import prepare

END = "\r\n\r\n"
RECORDS_PER_FILE = 4000
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"

_RECORD = "id string, type string, uri string, digest string, refers string, segment int, total long, block binary"
_PAGE = "id string, record_type string, uri string, refers string, payload_bytes long, payload_digest string, payload binary, copies long"


def payload_digest(payload: bytes) -> str:
    """Base32 SHA-1, as the WARC standard writes digests."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def chunked(payload: bytes, size: int) -> bytes:
    """``payload`` in chunked transfer framing."""
    parts = [payload[i:i + size] for i in range(0, len(payload), size)]
    return b"".join(b"%x\r\n%s\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def dechunked(body: bytes) -> bytes:
    """The payload inside chunked framing; fails if the framing is broken or cut short."""
    parts, at = [], 0
    while True:
        line = body.index(b"\r\n", at)
        size = int(body[at:line].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        at = line + 2 + size
        if body[at:at + 2] != b"\r\n":
            raise ValueError("broken chunk in a transfer-encoded payload")
        parts.append(body[line + 2:at])
        at += 2


def _head(fields: list[tuple[str, object]]) -> bytes:
    return ("WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields if v is not None) + "\r\n").encode()


def _name(key: str | None, digest: str) -> str:
    return f"urn:page:{key or ''}:{digest}"


def records(key: str | None, url: str | None, payload: bytes, refers: str | None, date: str, segment_bytes: int,
            chunk_bytes: int = 16_384) -> Iterator[bytes]:
    """The records of one page without their closing line ends: a revisit, or a response and its continuations."""
    digest, uri = payload_digest(payload), quote(url or "urn:none", safe=":/?#[]@!$&'()*+,;=%~")
    name = _name(key, digest)
    common = [("WARC-Date", date), ("WARC-Target-URI", uri), ("WARC-Payload-Digest", f"sha1:{digest}")]
    if refers is not None:
        block = HTTP_HEAD + b"Content-Length: %d\r\n\r\n" % len(payload)
        yield _head([("WARC-Type", "revisit"), ("WARC-Record-ID", f"<{name}>"), *common,
                     ("WARC-Refers-To", f"<{_name(refers, digest)}>"),
                     ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
                     ("Content-Type", "application/http;msgtype=response"), ("Content-Length", len(block))]) + block
        return
    block = HTTP_HEAD + b"Transfer-Encoding: chunked\r\n\r\n" + chunked(payload, chunk_bytes)
    parts = [block[i:i + segment_bytes] for i in range(0, len(block), segment_bytes)]
    several = len(parts) > 1
    yield _head([("WARC-Type", "response"), ("WARC-Record-ID", f"<{name}>"), *common,
                 ("Content-Type", "application/http;msgtype=response"),
                 ("WARC-Segment-Number", 1 if several else None), ("Content-Length", len(parts[0]))]) + parts[0]
    for i, part in enumerate(parts[1:], 2):
        yield _head([("WARC-Type", "continuation"), ("WARC-Record-ID", f"<{name}:{i}>"), ("WARC-Date", date),
                     ("WARC-Target-URI", uri), ("WARC-Segment-Origin-ID", f"<{name}>"), ("WARC-Segment-Number", i),
                     ("WARC-Segment-Total-Length", len(block) if i == len(parts) else None),
                     ("Content-Length", len(part))]) + part


def write(pages: DataFrame, path: str, key: str = "page_id", url: str = "url", payload: str = "html",
          revisit_from: int = 0, segment_bytes: int = 65_536, date: str = "2024-01-01T00:00:00Z") -> None:
    """Write one response or revisit record for each page to compressed archives under ``path``.

    Of pages with equal payloads of at least ``revisit_from`` bytes, the one with the
    smallest key is a response and the others revisit it.  Every row gives a record: rows that repeat
    key and payload give equal ones, and pages without a key revisit those that have one.  A null payload
    is empty, a null address is written as ``urn:none``.  Blocks over ``segment_bytes`` are
    written as several records.  Spark's text writer stores the archives, so ``path``
    may lie in any store that Spark reaches.
    """
    prepare(pages.sparkSession)
    pages = pages.select(F.col(key).alias("key"), F.col(url).alias("url"),
                         F.coalesce(F.col(payload).cast("binary"), F.lit(b"")).alias("payload"))
    pages = pages.withColumn("digest", F.sha1("payload"))
    digests = pages.where(F.length("payload") >= revisit_from).groupBy("digest", "key").agg(F.lit(1).alias("one"))
    firsts = digests.groupBy("digest").agg(F.min("key").alias("refers"), F.count("*").alias("n")).where("n > 1")
    repeats = (digests.join(firsts, "digest").where("NOT key <=> refers")
               .select(F.col("digest").alias("_digest"), F.col("key").alias("_key"), "refers"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(c.to_pylist() for c in batch.columns), strict=True)
            made = [r for k, u, p, first in rows for r in records(k, u, p, first, date, segment_bytes)]
            yield pa.RecordBatch.from_arrays([pa.array(made, pa.binary())], ["record"])

    (pages.join(repeats, (F.col("digest") == F.col("_digest")) & F.col("key").eqNullSafe(F.col("_key")), "left")
     .select(F.col("key").cast("string"), "url", "payload", F.col("refers").cast("string"))
     .mapInArrow(encode, "record binary").select(F.col("record").cast("string"))
     .write.option("lineSep", END).option("compression", "gzip").option("maxRecordsPerFile", RECORDS_PER_FILE)
     .text(path))


def _parse(content: bytes) -> Iterator[dict]:
    """Records of one compressed archive, without keeping it whole in memory."""
    stream = io.BufferedReader(gzip.GzipFile(fileobj=io.BytesIO(content)))
    while line := stream.readline():
        if line.strip() != b"WARC/1.1":
            raise ValueError(f"not the start of a WARC record: {line[:40]!r}")
        fields = {}
        while (line := stream.readline().rstrip(b"\r\n")):
            name, _, value = line.decode().partition(":")
            fields[name.lower()] = value.strip()
        block = stream.read(int(fields["content-length"]))
        if len(block) < int(fields["content-length"]) or stream.read(4) != END.encode():
            raise ValueError(f"record {fields.get('warc-record-id')} is cut short")
        total = fields.get("warc-segment-total-length")
        yield {"id": fields.get("warc-segment-origin-id", fields["warc-record-id"]), "type": fields["warc-type"],
               "uri": fields.get("warc-target-uri"), "digest": fields.get("warc-payload-digest"),
               "refers": fields.get("warc-refers-to"), "segment": int(fields.get("warc-segment-number", 0)),
               "total": int(total) if total else None, "block": block}


def _page(record: dict) -> dict:
    """A whole record's payload, with its framing undone and its digest checked."""
    head, _, body = record["block"].partition(END.encode())
    fields = dict(line.lower().split(b": ", 1) for line in head.split(b"\r\n")[1:])
    digest = record["digest"].removeprefix("sha1:")
    payload = None
    if record["type"] == "revisit":
        size = int(fields[b"content-length"])
    else:
        payload = dechunked(body) if fields.get(b"transfer-encoding") == b"chunked" else body
        size = len(payload)
        if payload_digest(payload) != digest:
            raise ValueError(f"the payload of {record['id']} does not match its digest")
    return {"id": record["id"], "record_type": record["type"], "uri": record["uri"], "refers": record["refers"],
            "payload_bytes": size, "payload_digest": digest, "payload": payload}


def read(spark: SparkSession, path: str) -> DataFrame:
    """One row for each page in the archives under ``path``, its payload whole and checked.

    Segments are grouped by the record that they continue and put in order; a missing
    segment, a wrong total length or a wrong digest fails the job.  Only segmented
    records are shuffled.  A revisit has no payload of its own; ``refers_to`` names the
    page that has it.
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    prepare(spark)
    record_shape, page_shape = (to_arrow_schema(StructType.fromDDL(s)) for s in (_RECORD, _PAGE))

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                yield from _rows((_page(r) | {"copies": 1} for r in _parse(content.as_py()) if not r["segment"]), page_shape)

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                yield from _rows((r for r in _parse(content.as_py()) if r["segment"]), record_shape)

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _rows((_page(_assembled(r["parts"])) | {"copies": r["parts"][0]["copies"]} for r in batch.to_pylist()), page_shape)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content")
    fields = ["segment", "id", "type", "uri", "digest", "refers", "total", "block"]
    # Equal records are put together once and then repeated.
    segments = (files.mapInArrow(parts, _RECORD).groupBy(*fields).agg(F.count("*").alias("copies")).groupBy("id")
                .agg(F.sort_array(F.collect_list(F.struct(*fields, "copies"))).alias("parts")))
    joint = segments.select("parts").mapInArrow(joined, _PAGE)
    pages = files.mapInArrow(whole, _PAGE).unionByName(
        joint.withColumn("_copy", F.explode(F.sequence(F.lit(1), "copies"))).drop("_copy"))

    def page(name: str) -> Column:
        return F.nullif(F.regexp_extract(name, "^<urn:page:(.*):[A-Z2-7]{32}>$", 1), F.lit(""))

    return pages.select(page("id").alias("page_id"), "record_type", "uri", page("refers").alias("refers_to"),
                        "payload_bytes", "payload_digest", "payload")


def _assembled(parts: list[dict]) -> dict:
    """One record from its segments, which must be complete."""
    block = b"".join(p["block"] for p in parts)
    if ([p["segment"] for p in parts] != list(range(1, len(parts) + 1)) or parts[-1]["total"] != len(block)
            or len({p["copies"] for p in parts}) > 1):
        raise ValueError(f"segments of {parts[0]['id']} are missing or have the wrong total length")
    return parts[0] | {"block": block}


def _rows(rows: Iterator[dict], shape: pa.Schema, size: int = 500) -> Iterator[pa.RecordBatch]:
    """Rows as Arrow batches of bounded length."""
    batch = []
    for row in rows:
        batch.append(row)
        if len(batch) == size:
            yield pa.RecordBatch.from_pylist(batch, schema=shape)
            batch = []
    if batch:
        yield pa.RecordBatch.from_pylist(batch, schema=shape)
