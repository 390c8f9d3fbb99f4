"""Segment search against trying all segments, and accuracy on held-out made-up texts."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from friendgraph.llm.toxicity import fit_toxicity, maximal_segments, toxic_passages, toxicity_score


def all_maximal(values):
    """Take the best segment, then the same to its left and right."""
    spans = [(sum(values[i:j]), -(j - i), i, j) for i in range(len(values)) for j in range(i + 1, len(values) + 1)]
    if not spans or (best := max(spans))[0] <= 0:
        return []
    _, _, i, j = best
    return [*all_maximal(values[:i]), (i, j - 1), *[(a + j, b + j) for a, b in all_maximal(values[j:])]]


def test_finds_every_maximal_segment():
    rng = random.Random(1)
    for _ in range(300):
        values = [rng.choice([-0.25, -0.25, -0.25, rng.uniform(-2, 2)]) for _ in range(rng.randrange(14))]
        scored = [(v, i) for i, v in enumerate(values) if v != -0.25]
        got = maximal_segments([v for v, _ in scored], [i for _, i in scored], 0.25)
        assert [(a, b) for _, a, b in got] == all_maximal(values)
        assert all(abs(s - sum(values[a : b + 1])) < 1e-9 for s, a, b in got)


def test_very_many_segments():
    # A search through all earlier segments would take hours here.
    places = list(range(0, 4_000_000, 10))
    assert len(maximal_segments([0.1] * len(places), places, 0.05)) == len(places)


def test_learns_words_and_their_beginnings(spark):
    rng = random.Random(2)
    vocabulary = [f"{a}{b}{c}" for a in ("ta", "re", "mo", "li") for b in ("no", "ka", "su") for c in ("", "ba", "de", "fi")]

    def made_up(toxic):
        words = rng.choices(vocabulary, k=rng.randrange(3, 200))
        if toxic:
            for _ in range(rng.randrange(1, 4)):
                words.insert(rng.randrange(len(words)), "zzgrub" + "".join(rng.choices("abcdefgh", k=3)))
        return " ".join(words)

    rows = [(i, made_up(i % 8 == 0), int(i % 8 == 0)) for i in range(3000)]
    df = spark.createDataFrame([*rows, (3000, None, 0), (3001, "", 0), (3002, "x", None)], "doc_id long, text string, label int")
    model = fit_toxicity(df, df.where("doc_id < 2000 or doc_id >= 3000"), label_col="label")
    found = df.select("doc_id", "label", toxicity_score(model, "text").alias("s"), F.size(toxic_passages(model, "text")).alias("n")).collect()
    held = [r for r in found if 2000 <= r["doc_id"] < 3000]
    assert sum((r["s"] >= 0.5) == r["label"] for r in held) >= 980
    assert all(r["n"] > 0 for r in held if r["s"] >= 0.5)
    assert all(r["s"] < 0.5 for r in found if r["doc_id"] >= 3000)


def test_without_labels(spark):
    df = spark.createDataFrame([(1, "a b", None)], "doc_id long, text string, toxic int")
    assert df.select(toxicity_score(fit_toxicity(df, df), "text")).first()[0] < 0.5
