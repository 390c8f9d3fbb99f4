"""Secrets in texts: known shapes, and other strings that look random.

Besides keys and passwords of known shapes, long strings of letters and digits
go through a battery of randomness tests over the alphabet of their encoding:
chi-squared uniformity of the symbols, runs above and below the alphabet's
middle, and serial correlation. A generated secret passes; identifiers, words
and paths are refuted. How many refutations to believe is settled for each
encoding and length by false-discovery control over the whole corpus.
"""

from __future__ import annotations

import math
import re
import string

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from friendgraph.llm.common import saved

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
RANDOM = re.compile(r"[A-Za-z0-9+/_-]{24,}")
KINDS = ("assign", "access", "hex", "random")

#: Encodings by their symbols, narrowest first.
ENCODINGS = {
    "hex": string.digits + "ABCDEF",
    "base32": string.ascii_uppercase + "234567",
    "lower36": string.digits + string.ascii_lowercase,
    "upper36": string.digits + string.ascii_uppercase,
    "base62": string.digits + string.ascii_uppercase + string.ascii_lowercase,
    "base64": string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/",
    "base64url": string.ascii_uppercase + string.ascii_lowercase + string.digits + "-_",
}
SPANS = "array<struct<kind: string, start: int, end: int, class: string, p: double>>"


def _tail(z: float) -> float:
    """Chance that a normal deviate is as far from 0."""
    return math.erfc(abs(z) / math.sqrt(2))


def _unlikely(counts: np.ndarray, expected: np.ndarray) -> float:
    """Chance of counts as uneven as these (chi-squared, by the cube-root approximation)."""
    free = len(expected) - 1
    if not free:
        return 1.0
    chi = float(((counts - expected) ** 2 / expected).sum())
    return math.erfc(((chi / free) ** (1 / 3) - 1 + 2 / (9 * free)) / math.sqrt(2 / (9 * free)) / math.sqrt(2)) / 2


def randomness(token: str) -> tuple[str, float]:
    """Encoding and length class of a string, and how likely random symbols are to look as structured as it does."""
    name = next((n for n, symbols in ENCODINGS.items() if set(token) <= set(symbols)), None)
    if name is None:
        return "mixed", 0.0
    size, length = len(ENCODINGS[name]), len(token)
    codes = np.array([ENCODINGS[name].index(c) for c in token], float)
    # Uniform symbols, and as many capitals, small letters and digits as there are in the alphabet.
    kinds = np.array([c.isupper() + 2 * c.islower() + 3 * c.isdigit() for c in ENCODINGS[name]])
    shares = np.bincount(kinds, minlength=4)
    found = np.bincount(kinds[codes.astype(int)], minlength=4)[shares > 0]
    uniform = 2 * min(_unlikely(np.bincount(codes.astype(int), minlength=size), np.full(size, length / size)), _unlikely(found, shares[shares > 0] * length / size))
    high = codes >= size / 2
    a, b = int(high.sum()), int((~high).sum())
    runs = 0.0
    if a and b:
        mean = 1 + 2 * a * b / length
        runs = _tail((1 + int((high[1:] != high[:-1]).sum()) - mean) / math.sqrt(max((mean - 1) * (mean - 2) / (length - 1), 1e-9)))
    spread = codes - codes.mean()
    serial = _tail((spread[1:] @ spread[:-1]) / max(spread @ spread, 1e-9) * math.sqrt(length))
    return f"{name}:{length.bit_length()}", min(1.0, 3 * min(uniform, runs, serial))


def find_spans(text: str) -> list[dict]:
    """Spans of known shapes, and candidates for random ones with their class and p-value."""
    spans = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    spans += [("access", *m.span()) for m in ACCESS.finditer(text)]
    spans += [("hex", *m.span()) for m in HEX.finditer(text)]
    out = [{"kind": k, "start": s, "end": e, "class": None, "p": None} for k, s, e in spans]
    for m in RANDOM.finditer(text):
        token = m[0]
        kinds = (any(c.isdigit() for c in token), any(c.isalpha() for c in token))
        if all(kinds) and not any(s < m.end() and m.start() < e for _, s, e in spans):
            name, p = randomness(token)
            out.append({"kind": "random", "start": m.start(), "end": m.end(), "class": name, "p": p})
    return sorted(out, key=lambda x: (x["start"], KINDS.index(x["kind"])))


def _spans(text: str) -> Column:
    @F.pandas_udf(SPANS)
    def spans(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: find_spans(t or ""))

    return spans(text)


def refuted_below(spans: DataFrame, rate: float) -> dict[str, float]:
    """For each class, the largest p-value at which "random" is refuted, so that at most ``rate`` of the refutations are wrong.

    This is the Benjamini-Hochberg rule on p-values counted in bins, as many
    for any corpus.
    """
    one = spans.select(F.explode("spans").alias("s")).where("s.kind = 'random'")
    bins = one.groupBy(F.col("s.class").alias("class"), F.least(F.lit(300), F.floor(-10 * F.log10(F.col("s.p") + 1e-30))).alias("bin")).count()
    limits, seen = {}, {}
    counts = sorted(((r["class"], -r["bin"], r["count"]) for r in bins.collect()))
    totals: dict[str, int] = {}
    for name, _, n in counts:
        totals[name] = totals.get(name, 0) + n
    for name, negative, n in counts:
        seen[name] = seen.get(name, 0) + n
        upper = 10 ** (negative / 10)
        if upper <= rate * seen[name] / totals[name]:
            limits[name] = upper
    return limits


def _kept(spans: Column, limits: dict[str, float]) -> Column:
    """Known shapes, and the strings whose randomness isn't refuted."""
    limit = F.create_map(*[F.lit(x) for pair in (limits or {"": 0.0}).items() for x in pair])
    return F.filter(spans, lambda s: (s["kind"] != "random") | ((s["class"] != "mixed") & (s["p"] > F.coalesce(limit[s["class"]], F.lit(0.0)))))


def secret_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rate: float = 0.05) -> DataFrame:
    """``id_col, spans`` for every row: secrets as ``kind, start, end`` in code points, the end exclusive.

    Kinds are ``assign`` (a value given to a password, token or key), ``access``
    (cloud access keys), ``hex`` (long hexadecimal strings) and ``random``. They
    come in the order of their start, then of that list. Null and empty texts
    have no spans.
    """
    found = saved(docs.select(F.col(id_col).alias("id"), _spans(text_col).alias("spans")), "secret-spans")
    kept = F.transform(_kept(F.col("spans"), refuted_below(found, rate)), lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return found.select(F.col("id").alias(id_col), kept.alias("spans"))


def redact_secrets(docs: DataFrame, text_col: str = "text", rate: float = 0.05, mask: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text_col`` replaced by ``mask``; other columns and null texts stay."""
    limits = refuted_below(docs.select(_spans(text_col).alias("spans")), rate)

    @F.pandas_udf("string")
    def masked(texts: pd.Series) -> pd.Series:
        def one(text: str | None) -> str | None:
            parts, at = [], 0
            for s in find_spans(text or ""):
                if s["kind"] == "random" and (s["class"] == "mixed" or s["p"] <= limits.get(s["class"], 0.0)):
                    continue
                if s["end"] > at:
                    parts += [text[at : s["start"]], mask] if s["start"] >= at else []
                    at = s["end"]
            return "".join([*parts, text[at:]]) if parts else text

        return texts.map(one)

    return docs.withColumn(text_col, masked(text_col))
