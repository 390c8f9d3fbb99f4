"""Archives: round trips of odd pages, revisits, and damaged segments."""

from __future__ import annotations

import base64
import hashlib

import pytest

from friendgraph.llm.files import create
from friendgraph.llm.warc import chunked, read_archives, record, records, unchunked, write_archives


def test_round_trip(spark):
    html = ["<p>a</p>", "<p>a</p>", "", None, "é" * 30_000, "é" * 30_000, "x\r\n\r\ny", "0\r\n\r\n", "<p>a</p>"]
    urls = ["http://a.example/", None, "http://b.example/é x\r\ny: z", ""] + ["u"] * 5
    rows = [(9 - i, u, h, "clash") for i, (u, h) in enumerate(zip(urls, html))]
    df = spark.createDataFrame(rows, "page_id long, url string, html string, payload string").repartition(3)
    got = {r["id"]: r for r in read_archives(write_archives(df, segment_bytes=1000)).collect()}
    assert len(got) == len(rows)
    for key, _, text, _ in rows:
        data, r = (text or "").encode(), got[key]
        first = min(k for k, _, t, _ in rows if (t or "") == (text or ""))
        assert (r["payload_bytes"], r["payload_digest"]) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
        assert (r["record_type"], r["refers_to"]) == (("response", None) if key == first else ("revisit", first))
        assert r["problem"] is None and r["payload"] == (data if key == first else None)
    assert read_archives(write_archives(df.limit(0))).count() == 0


def test_missing_segment_is_reported(spark, scratch_dir):
    df = spark.createDataFrame([(1, "u", "x" * 9000), (2, "u", "y" * 50)], "page_id long, url string, html string")
    archives = write_archives(df.coalesce(1), segment_bytes=1000)
    path, out = create(scratch_dir, ".warc.gz")
    for headers, block in records(archives.first()["path"]):
        if headers.get("WARC-Segment-Number") != "4":
            out.write(record({k: v for k, v in headers.items() if k != "Content-Length"}, block))
    out.close()
    got = {r["id"]: (r["problem"], r["payload"]) for r in read_archives(spark.createDataFrame([(path,)], "path string")).collect()}
    assert got == {1: ("segments", None), 2: (None, b"y" * 50)}


def test_chunks():
    assert unchunked(chunked(b"z" * 20_000)) == b"z" * 20_000
    assert unchunked(b"3;name=value\r\nabc\r\n0\r\n\r\n") == b"abc"
    with pytest.raises(ValueError):
        unchunked(b"3\r\nabcd\r\n0\r\n\r\n")
