"""Web archives: writing pages as WARC records, and reading them back from their segments.

A response holds the page as an HTTP message with chunked transfer coding.
Blocks longer than a segment are cut: the first record carries segment 1, and
continuation records, which may lie in any archive, carry the rest. Pages with
a payload that an earlier page has become revisit records without payload.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from friendgraph.llm.common import map_arrow, saved
from friendgraph.llm.files import create, open_file
from friendgraph.session import new_work_dir

HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
CHUNK = 8_192
PAGE = "id long, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary, problem string"


def chunked(data: bytes) -> bytes:
    """HTTP chunked transfer coding of a payload."""
    parts = [data[i : i + CHUNK] for i in range(0, len(data), CHUNK)]
    return b"".join(b"%x\r\n%b\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def unchunked(data: bytes) -> bytes:
    """Payload of a chunked HTTP body; raises ValueError where the framing is broken."""
    parts, at = [], 0
    while True:
        end = data.index(b"\r\n", at)
        size = int(data[at:end].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        at = end + 2 + size + 2
        if data[at - 2 : at] != b"\r\n":
            raise ValueError("broken chunk")
        parts.append(data[end + 2 : at - 2])


def digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record(headers: dict[str, object], block: bytes) -> bytes:
    """One record as a gzip member; headers without a value are left out."""
    lines = [f"{k}: {v}" for k, v in (headers | {"Content-Length": len(block)}).items() if v is not None]
    gz = zlib.compressobj(3, wbits=31)
    return gz.compress("\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + block + b"\r\n\r\n") + gz.flush()


def records(path: str) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of every record of an archive of gzip members."""
    with open_file(path) as file:
        rest = b""
        while rest or (rest := file.read(1 << 20)):
            member, parts = zlib.decompressobj(31), []
            while not member.eof:
                if not rest and not (rest := file.read(1 << 20)):
                    raise ValueError(f"{path} ends within a record")
                parts.append(member.decompress(rest))
                rest = member.unused_data
            head, _, block = b"".join(parts).partition(b"\r\n\r\n")
            headers = dict(x.split(": ", 1) for x in head.decode().split("\r\n")[1:])
            yield headers, block[: int(headers["Content-Length"])]


def write_archives(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", segment_bytes: int = 16_384, least_revisit: int = 0) -> DataFrame:
    """Write every page as a record; give the list of archives (``path``).

    Of pages with equal payloads of at least ``least_revisit`` bytes, that
    with the smallest id is a response, the others revisit it. A null page has
    an empty payload, a null address no target. Rows without an id are always
    responses. Rows that share the smallest id are all responses.
    """
    folder = new_work_dir(pages.sparkSession, "warc")
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"), F.coalesce(html_col, F.lit("")).alias("html"))
    rows = rows.withColumn("key", F.sha1(F.col("html").cast("binary")))
    repeated = rows.where(F.octet_length("html") >= least_revisit).groupBy("key").agg(F.min("id").alias("first"), F.max("id").alias("last"))
    firsts = saved(repeated.where("first < last").select("key", "first"), "first-pages")
    rows = rows.join(firsts, "key", "left").select("id", "url", "html", F.when(F.col("id") != F.col("first"), F.col("first")).alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = out = None
        for batch in batches:
            if out is None:
                path, out = create(folder, ".warc.gz")
            for row in batch.to_pylist():
                payload, origin = row["html"].encode(), f"<urn:uuid:{uuid.uuid4()}>"
                revisit = row["refers_to"] is not None
                block = HTTP + (b"" if revisit else chunked(payload))
                headers = {
                    "WARC-Type": "revisit" if revisit else "response",
                    "WARC-Record-ID": origin,
                    "WARC-Date": "1970-01-01T00:00:00Z",
                    "WARC-Target-URI": row["url"] and quote(row["url"], safe="%/:=&?~#+!$,;'@()*[]"),
                    "WARC-Payload-Digest": f"sha1:{digest(payload)}",
                    "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None,
                    "Content-Type": "application/http; msgtype=response",
                    "Page-ID": row["id"],
                    "Page-Refers-To": row["refers_to"],
                    "Page-Payload-Length": len(payload),
                }
                cuts = range(0, len(block), segment_bytes)
                if len(cuts) > 1:
                    headers["WARC-Segment-Number"] = 1
                out.write(record(headers, block[:segment_bytes]))
                for number, at in enumerate(cuts[1:], 2):
                    more = {"WARC-Type": "continuation", "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>", "WARC-Date": headers["WARC-Date"], "WARC-Segment-Origin-ID": origin, "WARC-Segment-Number": number}
                    more["WARC-Segment-Total-Length"] = len(block) if number == len(cuts) else None
                    out.write(record(more, block[at : at + segment_bytes]))
        if out is not None:
            out.close()
            yield pa.record_batch([pa.array([path])], ["path"])

    return saved(rows.mapInArrow(write, "path string"), "archives")


def _page(headers: dict[str, str], block: bytes | None, problem: str | None = None) -> dict:
    """A row of ``PAGE`` from a record's headers and its whole block."""
    number = lambda name: int(headers[name]) if name in headers else None
    out = {"id": number("Page-ID"), "record_type": headers["WARC-Type"], "refers_to": number("Page-Refers-To"), "payload": None, "problem": problem}
    out |= {"payload_bytes": number("Page-Payload-Length"), "payload_digest": headers["WARC-Payload-Digest"].removeprefix("sha1:")}
    if problem is None and headers["WARC-Type"] == "response":
        try:
            payload = unchunked(block.partition(b"\r\n\r\n")[2])
        except ValueError:
            return out | {"problem": "chunks"}
        found = {"payload": payload, "payload_bytes": len(payload), "payload_digest": digest(payload)}
        out |= found if found["payload_digest"] == out["payload_digest"] else {"problem": "digest"}
    return out


def read_archives(archives: DataFrame) -> DataFrame:
    """Every page of a list of archives, put together from its segments (columns: ``PAGE``).

    ``payload`` is null for revisits, whose size and digest are those they
    were written with. ``problem`` says why a response has no payload:
    ``segments`` (one is missing or the total length is wrong), ``chunks``
    (broken framing) or ``digest``.
    """
    spread = archives.select("path").repartition(max(1, archives.count()), "path")

    def batches(rows: Iterator[dict]) -> Iterator[dict]:
        held, size = [], 0
        for row in rows:
            held.append(row)
            size += len(row.get("payload") or row.get("block") or b"")
            if size > 8_000_000 or len(held) == 5_000:
                yield {k: [r[k] for r in held] for k in row}
                held, size = [], 0
        if held:
            yield {k: [r[k] for r in held] for k in held[0]}

    def whole(paths):
        for path in paths.to_pylist():
            yield from batches(_page(h, b) for h, b in records(path) if "WARC-Segment-Number" not in h)

    def segments(paths):
        for path in paths.to_pylist():
            cut = ((h, b) for h, b in records(path) if "WARC-Segment-Number" in h)
            yield from batches({"origin": h.get("WARC-Segment-Origin-ID", h["WARC-Record-ID"]), "number": int(h["WARC-Segment-Number"]), "headers": list(h.items()), "block": b} for h, b in cut)

    def assemble(table: pa.Table) -> pa.Table:
        parts = table.sort_by("number").to_pylist()
        headers, last = dict(parts[0]["headers"]), dict(parts[-1]["headers"])
        block = b"".join(p["block"] for p in parts)
        rows = []
        if parts[0]["number"] == 1:  # without its first record, nothing tells which page it was
            complete = [p["number"] for p in parts] == list(range(1, len(parts) + 1)) and last.get("WARC-Segment-Total-Length") == str(len(block))
            rows = [_page(headers, block, None if complete else "segments")]
        return pa.Table.from_pylist(rows, schema=schema)

    pages = map_arrow(spread, whole, PAGE)
    schema = pa.schema([("id", pa.int64()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary()), ("problem", pa.string())])
    parts = map_arrow(spread, segments, "origin string, number int, headers map<string,string>, block binary")
    return pages.unionByName(parts.groupBy("origin").applyInArrow(assemble, PAGE))
