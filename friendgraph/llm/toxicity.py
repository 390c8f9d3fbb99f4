"""Toxic passages: maximum-scoring segments of token log-odds, with extreme-value calibration.

Tokens score by how much more often they stand in toxic documents than in
others, with Dirichlet priors: a word's prior comes from the words that begin
alike, theirs from all words. A linear scan finds every maximal segment of
high total score. Chance segments follow an extreme-value law, fitted on clean
documents, which tells how significant each one is for the text's length.
"""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from friendgraph.llm.common import map_arrow, saved

WORD = re.compile(r"[^\W\d_]+")
#: Letters of the beginnings that lend words their prior, longest last.
STEMS = (4, 5, 6)


def features(word: str) -> list[str]:
    """A word's beginnings, shortest first, and the word itself."""
    return [*(word[:n] + "*" for n in STEMS if len(word) > n), word]


def maximal_segments(scores: list[float], places: list[int], gap: float) -> list[tuple[float, int, int]]:
    """All maximal scoring segments (score, first and last place) in linear time.

    ``scores`` stand at ``places``; every token between them scores ``-gap``.
    """
    # Totals before and after a segment, its ends, and the nearest earlier segment that begins lower.
    kept: list[tuple[float, float, int, int, int]] = []
    total, last = 0.0, -1
    for score, place in zip(scores, places):
        total -= gap * (place - last - 1)
        before, total, last = total, total + score, place
        if score <= 0:
            continue
        left, right, start = before, total, place
        at = len(kept) - 1
        while at >= 0 and kept[at][0] >= left:
            at = kept[at][4]
        # Join with the nearest earlier segment that begins lower, as long as it doesn't end higher.
        while at >= 0 and kept[at][1] < right:
            left, _, start, _, lower = kept[at]
            del kept[at:]
            at = lower
        kept.append((left, right, start, place, at))
    return [(right - left, start, end) for left, right, start, end, _ in kept]


class ToxicityModel:
    """Token scores, the extreme-value law of chance segments, and the weights of the final score."""

    def __init__(self, weights: dict[str, float], gap: float = 0.05, scale: float = 1.0, size: float = 1.0, line: tuple[float, float] = (0.0, 1.0)):
        self.weights, self.gap, self.scale, self.size, self.line = weights, gap, scale, size, line
        self.known: dict[str, float] = {}

    def token(self, word: str) -> float:
        """Score of a word: that of its longest known feature; 0 without one."""
        if word not in self.known:
            if len(self.known) > 300_000:
                self.known.clear()
            self.known[word] = next((self.weights[f] for f in reversed(features(word)) if f in self.weights), 0.0)
        return self.known[word]

    def segments(self, text: str | None) -> tuple[int, list[tuple[float, int, int]]]:
        """Number of words, and the maximal segments in words."""
        words = WORD.findall((text or "").lower())
        scored = [(s, i) for i, s in enumerate(map(self.token, words)) if s]
        return len(words), maximal_segments([s for s, _ in scored], [i for _, i in scored], self.gap)

    def evidence(self, text: str | None) -> float:
        """Summed significance of all segments: how far each exceeds what chance gives in a text of this length."""
        words, found = self.segments(text)
        chance = math.log(self.size * max(words, 1) + 1)
        return sum(max(0.0, score / self.scale - chance) for score, _, _ in found)

    def score(self, text: str | None) -> float:
        a, b = self.line
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, a + b * math.log1p(self.evidence(text))))))


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", training_rows: int = 20_000, prior: float = 50.0) -> ToxicityModel:
    """Learn from the texts of ``docs`` that ``labels`` marks by ``id_col`` as toxic (1) or not (0).

    Of the labels, up to ``training_rows`` count, drawn by a hash of their id.
    Null labels and ids are left out. Without texts of both labels, the model
    finds nothing and scores every text as clean.
    """
    drawn = labels.where(f"{label_col} in (0, 1) and {id_col} is not null").select(id_col, F.col(label_col).cast("int").alias("label"))
    drawn = drawn.orderBy(F.xxhash64(id_col), id_col).limit(training_rows)
    rows = docs.select(id_col, F.col(text_col).alias("text")).join(F.broadcast(drawn), id_col).select("text", "label")
    rows = saved(rows, "toxicity-training")
    sizes = dict(rows.groupBy("label").count().collect())
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic or not clean:
        return ToxicityModel({}, line=(-5.0, 0.0))

    def count(texts, labels):
        seen = {0: Counter(), 1: Counter()}
        for text, label in zip(texts.to_pylist(), labels.to_pylist()):
            seen[label].update({f for w in set(WORD.findall((text or "").lower())) for f in features(w)})
        names = list(seen[0].keys() | seen[1].keys())
        yield {"feature": names, "toxic": [seen[1][n] for n in names], "clean": [seen[0][n] for n in names]}

    counts = map_arrow(rows, count, "feature string, toxic long, clean long").groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    table = {r[0]: (r[1], r[2]) for r in counts.where("toxic + clean >= 3").collect()}
    share, weights, odds = toxic / (toxic + clean), {}, {}
    # Shorter features first, as they are the priors of longer ones.
    for name in sorted(table, key=lambda f: (not f.endswith("*"), len(f))):
        a, b = table[name]
        stem = next((odds[f] for f in reversed(features(name.rstrip("*"))[:-1]) if f in odds and f != name), share)
        strength = prior if stem == share else 5.0
        a, b = a + strength * stem, b + strength * (1 - stem)
        odds[name] = min(0.98, max(0.02, a / (a + b)))
        value = math.log(a / b) - math.log(share / (1 - share))
        # Values within chance count as 0, so that ordinary words don't add up.
        weights[name] = value if abs(value) > 3 * math.sqrt(1 / (a + 0.5) + 1 / (b + 0.5)) and value > 0.7 else 0.0
    useful = {f: w for f, w in weights.items() if w or any(weights.get(s) for s in features(f.rstrip("*"))[:-1])}
    model = ToxicityModel(useful)

    def best(texts, labels):
        found = [model.segments(t) for t in texts.to_pylist()]
        yield {"label": labels, "words": [n for n, _ in found], "top": [max((s for s, _, _ in x), default=0.0) for _, x in found]}

    tops = map_arrow(rows, best, "label int, words long, top double").toPandas()
    chance = tops[(tops.label == 0) & (tops.words > 0)]
    # Gumbel law of the best chance segment: its scale from the spread, its size from the mean.
    model.scale = max(0.2, float(chance.top.std(ddof=0)) * math.sqrt(6) / math.pi) if len(chance) else 1.0
    mean = float(chance.top.mean()) / model.scale - 0.5772 if len(chance) else 0.0
    model.size = math.exp(min(20.0, mean)) / max(1.0, float(np.exp(np.log(chance.words).mean()))) if len(chance) else 1.0

    def weigh(texts, labels):
        yield {"label": labels, "x": [math.log1p(model.evidence(t)) for t in texts.to_pylist()]}

    points = map_arrow(rows, weigh, "label int, x double").toPandas()
    design, target, line = np.stack([np.ones(len(points)), points.x], 1), points.label.to_numpy(float), np.zeros(2)
    for _ in range(30):  # Newton steps of a logistic fit, with a weak ridge
        p = 1 / (1 + np.exp(-np.clip(design @ line, -30, 30)))
        line += np.linalg.solve((design * (p * (1 - p))[:, None]).T @ design + 0.1 * np.eye(2), design.T @ (target - p) - 0.1 * line)
    model.line = (float(line[0]), float(line[1]))
    return model


def toxicity_score(model: ToxicityModel, text: str | Column) -> Column:
    """How likely a text is toxic, from 0 to 1; null and empty texts score as clean ones."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return texts.map(model.score).astype(float)

    return score(text)


def toxic_passages(model: ToxicityModel, text: str | Column) -> Column:
    """Every significant segment as ``first`` and ``last`` word (from 0) and ``significance``."""

    @F.pandas_udf("array<struct<first: int, last: int, significance: double>>")
    def passages(texts: pd.Series) -> pd.Series:
        def one(text: str | None) -> list[dict]:
            words, found = model.segments(text)
            chance = math.log(model.size * max(words, 1) + 1)
            return [{"first": a, "last": b, "significance": s / model.scale - chance} for s, a, b in found if s / model.scale > chance]

        return texts.map(one)

    return passages(text)
