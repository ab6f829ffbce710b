"""Web archives: write pages as WARC records and read them back.

A page's HTTP response is framed in chunks and, when long, split into a first
record and continuation records.  The reader groups continuations by the record
that they continue, orders them by segment number, checks the total length and
takes the chunk framing off again.  Pages with a payload that another page also
has are written as short revisits of it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from postmood.session import new_run_dir

END = b"\r\n\r\n"
#: Bytes of an HTTP response in one record, at most; longer ones continue in further records.
SEGMENT_BYTES = 48_000
CHUNK_BYTES = 16_384
RECORDS_PER_FILE = 400
#: When the records were written; fixed, so that equal pages give equal archives.
WRITTEN = "2024-01-01T00:00:00Z"


def payload_digest(payload: bytes) -> str:
    """SHA-1 in base 32, as archives label payloads."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def chunked(payload: bytes) -> bytes:
    """Frame a payload in chunks as HTTP does."""
    parts = [payload[i:i + CHUNK_BYTES] for i in range(0, len(payload), CHUNK_BYTES)]
    return b"".join(b"%x\r\n%b\r\n" % (len(part), part) for part in parts) + b"0\r\n\r\n"


def dechunked(body: bytes) -> bytes:
    """Take the chunk framing off; a broken frame is an error."""
    parts, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        parts.append(body[end + 2:end + 2 + size])
        at = end + 2 + size
        if len(parts[-1]) != size or body[at:at + 2] != b"\r\n":
            raise ValueError("a chunk is shorter than its frame says")
        at += 2


def record(headers: dict[str, object], block: bytes) -> bytes:
    """One WARC record without the blank lines that end it."""
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"]).encode() + END + block


def page_records(page_id: int, url: str | None, payload: bytes, refers_to: int | None,
                 segment_bytes: int = SEGMENT_BYTES) -> Iterator[bytes]:
    """The records of one page: a revisit, a response, or a response and its continuations."""
    name = f"<urn:page:{page_id}>"
    common = {"WARC-Date": WRITTEN, "WARC-Target-URI": re.sub(r"[\r\n]", "", url or "") or None}
    response = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    if refers_to is not None:
        yield record({"WARC-Type": "revisit", "WARC-Record-ID": name, **common,
                      "WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
                      "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"},
                     response + b"Content-Length: %d\r\n\r\n" % len(payload))
        return
    block = response + b"Transfer-Encoding: chunked\r\n\r\n" + chunked(payload)
    pieces = [block[i:i + segment_bytes] for i in range(0, len(block), segment_bytes)]
    for number, piece in enumerate(pieces, 1):
        first, last, alone = number == 1, number == len(pieces), len(pieces) == 1
        yield record({"WARC-Type": "response" if first else "continuation",
                      "WARC-Record-ID": name if first else f"<urn:page:{page_id}:{number}>", **common,
                      "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}" if first else None,
                      "WARC-Segment-Number": None if alone else number,
                      "WARC-Segment-Origin-ID": None if first else name,
                      "WARC-Segment-Total-Length": len(block) if last and not alone else None}, piece)


def parse_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and block of each record of an archive."""
    at = 0
    while at < len(archive):
        end = archive.index(END, at)
        version, *lines = archive[at:end].decode().split("\r\n")
        if not version.startswith("WARC/"):
            raise ValueError("a record doesn't begin where the last one ends")
        headers = {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
        start, size = end + len(END), int(headers["content-length"])
        yield headers, archive[start:start + size]
        at = start + size + len(END)


def write_archives(pages: DataFrame, path: str, least_bytes: int = 0) -> None:
    """Write ``page_id``, ``url`` and ``html`` as gzipped WARC files below ``path``.

    Of pages with equal payloads of at least ``least_bytes``, that with the
    largest id is written whole and the others revisit it.  A null payload is
    an empty one.
    """
    plain = pages.select("page_id", "url", F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"))
    digested = plain.withColumn("digest", F.sha1("payload"))
    repeated = (digested.where(F.length("payload") >= least_bytes).groupBy("digest")
                .agg(F.max("page_id").alias("whole"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"))
    linked = digested.join(repeated, "digest", "left").select(
        "page_id", "url", "payload", F.when(F.col("whole") != F.col("page_id"), F.col("whole")).alias("refers_to"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                yield pa.RecordBatch.from_arrays([pa.array(list(page_records(**row)), pa.binary())], names=["value"])

    # A text file's lines hold any bytes; the line end used here is the one that ends a record.
    (linked.mapInArrow(run, "value binary").select(F.col("value").cast("string"))
     .write.option("lineSep", END.decode()).option("maxRecordsPerFile", RECORDS_PER_FILE)
     .option("compression", "gzip").text(path))


PAGE = T.StructType([T.StructField("page_id", T.LongType()), T.StructField("payload_bytes", T.LongType()),
                     T.StructField("payload_digest", T.StringType()), T.StructField("record_type", T.StringType()),
                     T.StructField("refers_to", T.LongType()), T.StructField("payload", T.BinaryType())])
PIECE = T.StructType([T.StructField("number", T.LongType()), T.StructField("total", T.LongType()),
                      T.StructField("block", T.BinaryType())])


def _page(name: str) -> int:
    return int(name.split(":")[2].rstrip(">"))


def _restored(page_id: int, block: bytes, labelled: str, keep_payload: bool) -> dict:
    """A page from its whole HTTP response, checked against the digest it was written with."""
    head, _, body = block.partition(END)
    payload = dechunked(body) if b"transfer-encoding: chunked" in head.lower() else body
    if labelled != (digest := payload_digest(payload)):
        raise ValueError(f"page {page_id} doesn't match its digest")
    return {"page_id": page_id, "payload_bytes": len(payload), "payload_digest": digest,
            "record_type": "response", "payload": payload if keep_payload else None}


def _row(headers: dict[str, str], block: bytes, keep_payload: bool) -> dict:
    """A whole page from its only record, or the piece of a page that a segment holds."""
    page_id = _page(headers.get("warc-segment-origin-id", headers["warc-record-id"]))
    digest = headers.get("warc-payload-digest", "").removeprefix("sha1:") or None
    if headers["warc-type"] == "revisit":
        size = re.search(rb"(?i)content-length: *([0-9]+)", block)[1]
        return {"page_id": page_id, "payload_bytes": int(size), "payload_digest": digest,
                "record_type": "revisit", "refers_to": _page(headers["warc-refers-to"])}
    if "warc-segment-number" not in headers:
        return _restored(page_id, block, digest, keep_payload)
    total = headers.get("warc-segment-total-length")
    return {"page_id": page_id, "payload_digest": digest, "piece": {
        "number": int(headers["warc-segment-number"]), "total": total and int(total), "block": block}}


def read_archives(archives: DataFrame, keep_payload: bool = True) -> DataFrame:
    """Pages of gzipped WARC files given as rows with their ``content``; one row per page.

    Revisits carry no payload, only the length and digest of the page they refer
    to.  Without ``keep_payload`` payloads are checked and dropped, so that only
    the segments of long pages are shuffled.
    """
    parsed = T.StructType([*PAGE.fields, T.StructField("piece", PIECE)])
    parsed_arrow, page_arrow = to_arrow_schema(parsed), to_arrow_schema(PAGE)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows = [_row(*found, keep_payload) for found in parse_records(gzip.decompress(content.as_py()))]
                yield pa.RecordBatch.from_pylist(rows, parsed_arrow)

    pages = archives.select("content").mapInArrow(parse, parsed).groupBy("page_id").agg(
        *(F.max(name).alias(name) for name in PAGE.names[1:]), F.collect_list("piece").alias("pieces"))

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pylist()
            for i, row in enumerate(rows):
                if pieces := sorted(row.pop("pieces"), key=lambda piece: piece["number"]):
                    block = b"".join(piece["block"] for piece in pieces)
                    if ([piece["number"] for piece in pieces] != list(range(1, len(pieces) + 1))
                            or len(block) != pieces[-1]["total"]):
                        raise ValueError(f"page {row['page_id']} lacks a segment")
                    rows[i] = _restored(row["page_id"], block, row["payload_digest"], keep_payload)
            yield pa.RecordBatch.from_pylist(rows, page_arrow)

    return pages.mapInArrow(join, PAGE)


def round_trip(pages: DataFrame, least_bytes: int = 0, keep_payload: bool = True) -> DataFrame:
    """Write pages to archives in the session's shared folder and read them back."""
    path = new_run_dir(pages.sparkSession, "archives")
    write_archives(pages, path, least_bytes)
    files = pages.sparkSession.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    return read_archives(files, keep_payload)
