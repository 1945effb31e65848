"""Web archives (WARC 1.1): write pages as records, and put segmented records together again.

A page's response is stored as it came over the wire, in chunked transfer
framing. A response too long for one record is cut into segments, the first
one in the response record and the rest in continuation records that name it
as their origin. Readers group segments by origin, order them by number,
check the total length and then take the framing off.
"""

from __future__ import annotations

import gzip
import hashlib
import zlib
from base64 import b32encode
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleskit.llm.common import open_store, small_batches, stored, write_whole

#: Longest block of one record in bytes.
SEGMENT = 1 << 14
#: Bytes of payload in one chunk of the transfer framing.
CHUNK = 1 << 12
RESPONSE_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
#: What the reading task sends on: whole pages, and segments that wait for others.
RECORD = "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary"
SEGMENTS = f"{RECORD}, origin string, segment long, total long"


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as archives name payloads."""
    return b32encode(hashlib.sha1(payload).digest()).decode()


def chunked(payload: bytes, size: int = CHUNK) -> bytes:
    """Payload in chunked transfer framing."""
    parts = (payload[i : i + size] for i in range(0, len(payload), size))
    return b"".join([*(b"%x\r\n%b\r\n" % (len(p), p) for p in parts), b"0\r\n\r\n"])


def unchunked(body: bytes) -> bytes | None:
    """Payload without its chunked transfer framing, or None if the framing is broken."""
    parts, at = [], 0
    while (end := body.find(b"\r\n", at)) >= 0:
        try:
            size = int(body[at:end].partition(b";")[0], 16)
        except ValueError:
            return None
        if size == 0:
            return b"".join(parts)
        at = end + 2 + size
        if size < 0 or body[at : at + 2] != b"\r\n":
            return None
        parts.append(body[end + 2 : at])
        at += 2
    return None


def payload_of(block: bytes) -> bytes | None:
    """Payload of a whole HTTP response, or None if the response is broken."""
    head, found, body = block.partition(b"\r\n\r\n")
    if not found:
        return None
    return unchunked(body) if b"transfer-encoding: chunked" in head.lower() else body


def record(fields: dict[str, object], block: bytes) -> bytes:
    """One record as a gzip member of its own; fields without a value are left out."""
    lines = [f"{k}: {v}" for k, v in fields.items() if v is not None]
    head = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""])
    packer = zlib.compressobj(1, wbits=31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def record_id(page_id: int | None, digest: str) -> str:
    """Identifier of the response that holds a page's payload."""
    return f"<urn:page:{'' if page_id is None else page_id}:{digest}>"


def page_records(page_id: int | None, url: str | None, payload: bytes, first_id: int | None, longest: int = SEGMENT) -> Iterator[bytes]:
    """Records of one page: a revisit if ``first_id`` names an earlier page with the payload, else its response in segments."""
    digest = payload_digest(payload)
    own = {
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Page-ID": page_id,
        "WARC-Target-URI": None if url is None else url.replace("\r", "%0D").replace("\n", "%0A"),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if first_id is not None and first_id != page_id:
        named = {"WARC-Type": "revisit", "WARC-Record-ID": f"<urn:revisit:{'' if page_id is None else page_id}:{digest}>", "WARC-Refers-To": record_id(first_id, digest)}
        profile = {"WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
        yield record(named | own | profile, b"HTTP/1.1 200 OK\r\nContent-Length: %d\r\n\r\n" % len(payload))
        return
    block, origin = RESPONSE_HEAD + chunked(payload), record_id(page_id, digest)
    cuts = range(0, len(block), longest)
    yield record({"WARC-Type": "response", "WARC-Record-ID": origin} | own | {"WARC-Segment-Number": 1 if len(cuts) > 1 else None}, block[:longest])
    for number, start in enumerate(cuts[1:], 2):
        named = {"WARC-Type": "continuation", "WARC-Record-ID": f"{origin[:-1]}:{number}>", "WARC-Date": own["WARC-Date"], "WARC-Segment-Origin-ID": origin}
        total = len(block) if number == len(cuts) else None
        yield record(named | {"WARC-Segment-Number": number, "WARC-Segment-Total-Length": total}, block[start : start + longest])


def read_records(file: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Fields (names in lower case) and block of every record in an archive."""
    while line := file.readline():
        if not line.startswith(b"WARC/"):
            if line.strip():
                raise ValueError("no WARC record where one should start")
            continue
        fields = {}
        while (line := file.readline().rstrip(b"\r\n")):
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.strip().lower()] = value.strip()
        yield fields, file.read(int(fields["content-length"]))


def write_archives(df: DataFrame, folder: str, longest: int = SEGMENT) -> list[str]:
    """Write one record set per row of (page_id, url, html) and return the archives' names.

    Of pages with equal html the one with the smallest page_id gets the
    response; the others get revisit records that refer to it. Rows that
    repeat page_id and html alike all get the same response. NULL html is an
    empty payload; a NULL page_id counts as no id when the smallest is sought.
    Each task writes one archive, also when the table is empty.
    """
    pages = df.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("html"))
    keyed = pages.withColumn("sha", F.unhex(F.sha1("html")))
    # the size of the stored table tells Spark whether it can be broadcast; if not, Spark splits large groups of copies
    repeated = stored(keyed.groupBy("sha").agg(F.min("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1").drop("n"), "repeated-payloads")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()

        def content() -> Iterator[bytes]:
            for batch in small_batches(batches, "html"):
                for row in zip(*(batch.column(c).to_pylist() for c in ("page_id", "url", "html", "first_id")), strict=True):
                    yield from page_records(*row, longest)

        uri = f"{folder}/part-{task.partitionId():06d}.warc.gz"
        write_whole(uri, content(), task.taskAttemptId())
        yield pa.RecordBatch.from_pydict({"file": [uri]})

    return [r.file for r in keyed.join(repeated, "sha", "left").select("page_id", "url", "html", "first_id").mapInArrow(run, "file string").collect()]


def _page(fields: dict[str, str]) -> dict[str, object]:
    number = lambda text: int(text) if text else None
    return {
        "page_id": number(fields.get("warc-page-id")),
        "url": fields.get("warc-target-uri"),
        "record_type": fields["warc-type"],
        "refers_to": number(fields["warc-refers-to"].split(":")[2]) if "warc-refers-to" in fields else None,
        "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha1:"),
    }


def _filled(page: dict[str, object], block: bytes | None) -> dict[str, object]:
    """A response with its payload; without one if it is incomplete or differs from its digest."""
    payload = None if block is None else payload_of(block)
    if payload is None or payload_digest(payload) != page["payload_digest"]:
        return page | {"payload": None, "payload_bytes": None}
    return page | {"payload": payload, "payload_bytes": len(payload)}


def joined_segments(rows: Iterable[dict]) -> Iterator[dict]:
    """Whole pages from segments that come in order of origin and number.

    Repeated records have equal segments; each repeated response gives a page.
    """

    def whole() -> Iterator[dict]:
        complete = total is not None and sum(map(len, blocks)) == total
        filled = _filled(pages[0], b"".join(blocks) if complete else None) if pages else {}
        yield from (filled | page for page in pages)

    pages, blocks, origin, total = [], [], None, None
    for row in rows:
        if row["origin"] != origin:
            yield from whole()
            pages, blocks, origin, total = [], [], row["origin"], None
        if row["segment"] == 1:
            pages.append({k: row[k] for k in ("page_id", "url", "record_type", "refers_to", "payload_digest")})
        if row["segment"] == len(blocks) + 1:
            blocks.append(row["payload"])
            total = row["total"]
    yield from whole()


def _batches(rows: Iterable[dict], schema: pa.Schema, most_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row.get("payload") or b"") + 200
        if size >= most_bytes:
            yield pa.RecordBatch.from_pylist(held, schema=schema)
            held, size = [], 0
    yield pa.RecordBatch.from_pylist(held, schema=schema)


def _schema(fields: str) -> pa.Schema:
    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    return pa.schema([(name, kinds[kind]) for name, kind in (f.split() for f in fields.split(", "))])


def read_archives(spark: SparkSession, files: list[str]) -> DataFrame:
    """One row per page in the archives, segments put together wherever they lie.

    Returns page_id, url, record_type (response or revisit), refers_to (the
    page whose response holds a revisit's payload), payload_digest,
    payload_bytes and payload. Revisits have no payload of their own. A
    response that lacks a segment, has another length than stated, or
    doesn't match its digest has NULL payload and payload_bytes.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[dict]:
            for uri in (f for b in batches for f in b.column("file").to_pylist()):
                fs, path = open_store(uri)
                with fs.open_input_stream(path, compression=None) as raw, gzip.open(raw) as file:
                    for fields, block in read_records(file):
                        number = int(fields.get("warc-segment-number", 0))
                        if fields["warc-type"] == "revisit":
                            length = block.lower().partition(b"content-length:")[2].split(b"\r\n")[0]
                            yield _page(fields) | {"payload_bytes": int(length) if length.strip().isdigit() else None}
                        elif number:
                            origin = fields.get("warc-segment-origin-id", fields["warc-record-id"])
                            total = fields.get("warc-segment-total-length")
                            yield _page(fields) | {"payload": block, "origin": origin, "segment": number, "total": total and int(total)}
                        elif fields["warc-type"] == "response":
                            yield _filled(_page(fields), block)

        yield from _batches(rows(), _schema(SEGMENTS))

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _batches(joined_segments(r for b in batches for r in b.to_pylist()), _schema(RECORD))

    if not files:
        return spark.createDataFrame([], RECORD)
    records = stored(spark.createDataFrame([(f,) for f in files], "file string").repartition(len(files)).mapInArrow(run, SEGMENTS), "archive-records")
    segmented = records.where("segment IS NOT NULL").repartition("origin").sortWithinPartitions("origin", "segment")
    return records.where("segment IS NULL").drop("origin", "segment", "total").union(segmented.mapInArrow(join, RECORD))
