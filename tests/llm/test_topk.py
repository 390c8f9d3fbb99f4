"""Exact search against sorting all products."""

from __future__ import annotations

import random

from friendgraph.llm import topk
from friendgraph.llm.topk import exact_top_k


def test_equals_sorting_all_products(spark, monkeypatch):
    monkeypatch.setattr(topk, "BLOCK", 40)
    monkeypatch.setattr(topk, "FAN", 2)
    rng = random.Random(4)
    rows = [(i, [rng.randrange(-3, 4) for _ in range(5)]) for i in range(200)]
    rows += [(200, None), (201, [1, None, 1, 1, 1]), (202, []), (203, [1, 2]), (None, [1] * 5), (204, [10**12] * 5), (205, [-(10**12)] * 5), (5, rows[5][1])]
    df = spark.createDataFrame(rows, "id long, vector array<long>").repartition(6)
    got = {}
    for r in exact_top_k(df.where("id % 10 = 5 or id = 204"), df, 7).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["id"], r["score"]))
    usable = {i: v for i, v in rows if i is not None and v and None not in v}
    want = {}
    for q, a in usable.items():
        if q % 10 == 5 or q == 204:
            scores = [(-max(-(2**63), min(2**63 - 1, sum(x * y for x, y in zip(a, b)))), i) for i, b in usable.items() if i != q and len(a) == len(b)]
            want[q] = [(i, -s) for s, i in sorted(scores)[:7]]
    assert got == want


def test_empty_and_few(spark):
    df = spark.createDataFrame([(1, [1, 2]), (2, [3, 4])], "id long, vector array<long>")
    assert [tuple(r) for r in exact_top_k(df, df, 5).orderBy("query_id").collect()] == [(1, 1, 2, 11), (2, 1, 1, 11)]
    assert exact_top_k(df.limit(0), df, 5).count() == 0
    assert exact_top_k(df, df.limit(0), 5).count() == 0
