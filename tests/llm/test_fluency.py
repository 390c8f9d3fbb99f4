"""Stupid-backoff scores against a plain dictionary version."""

from __future__ import annotations

import math
from collections import Counter

import pytest

from friendgraph.llm.fluency import score_fluency


def brute(texts, order, least, backoff):
    docs = [(t or "").lower().split() for t in texts]
    counts = Counter(tuple(d[i : i + n]) for d in docs for n in range(1, order + 1) for i in range(len(d) - n + 1))
    total = sum(map(len, docs))

    def word(d, i, n):
        if n == 1:
            return counts[(d[i],)] / total
        gram = tuple(d[i - n + 1 : i + 1])
        return counts[gram] / counts[gram[:-1]] if counts[gram] >= least else backoff * word(d, i, n - 1)

    return [sum(math.log(word(d, i, min(order, i + 1))) for i in range(len(d))) / len(d) if d else None for d in docs]


@pytest.mark.parametrize("order", [1, 2, 3])
def test_equals_dictionary_version(spark, order):
    # Made-up sentences.
    texts = ["the cat sat on the mat", "The cat sat", "a dog sat on the cat", "the", "", None, "zz yy", "the cat " * 3000, "on the mat on the mat"]
    df = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, score int").repartition(3)
    got = {r["doc_id"]: r["score"] for r in score_fluency(df, order=order).collect()}
    for i, want in enumerate(brute(texts, order, 2, 0.4)):
        assert got[i] == (pytest.approx(want) if want is not None else None)


def test_scrambled_pairs_score_lower(spark):
    # Made-up sentences; the last is made of frequent pairs in an order of its own.
    texts = ["a b c", "x b d"] * 20 + ["a b d"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r["score"] for r in score_fluency(df).collect()}
    assert got[0] > got[40] + 0.3


def test_empty_table(spark):
    assert score_fluency(spark.createDataFrame([], "doc_id long, text string")).count() == 0
