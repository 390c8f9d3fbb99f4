"""Language identification by Bayesian fusion of a text with what is declared around it.

Four kinds of evidence meet: the likelihood of the text's letter sequences, the
language its markup declares, the suffix of its address, and what else its
host publishes. Host priors come from one grouped aggregation and are smoothed
by those of the suffix, which are smoothed by those of all documents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from friendgraph.llm.common import map_arrow, saved

UNKNOWN = "und"
CLASSES = 64
#: Letters count for at most so many independent observations, as neighbours depend on each other.
OBSERVATIONS = 100
#: Letters of a text that are weighed at once.
STRETCH = 100_000
#: Weight, in letters, of a language's letter frequencies after any two characters.
SMOOTHING = 5


def _classes() -> np.ndarray:
    """Class of every character: 0 for what is no letter, 1 to 26 for a to z, the rest shared by other letters."""
    codes = np.arange(0x3000)
    letters = np.array([chr(c).isalpha() for c in codes])
    return np.where(letters, np.where((codes >= 97) & (codes < 123), codes - 96, 27 + codes % 37), 0)


CHARACTERS = _classes()


def letter_runs(text: str | None) -> np.ndarray:
    """Codes of the letters of a text, each with the two characters before it."""
    codes = np.frombuffer((" " + (text or "").lower()).encode("utf-32-le", "replace"), np.uint32)
    c = np.where(codes < 0x3000, CHARACTERS[np.minimum(codes, 0x2FFF)], 27 + codes % 37)
    runs = (c[:-2] * CLASSES + c[1:-1]) * CLASSES + c[2:]
    return runs[c[2:] > 0]


class LanguageModel:
    """Log-probabilities of letters after two characters, for each language and for unknown text."""

    def __init__(self, languages: list[str], logs: np.ndarray):
        self.languages, self.logs = [*languages, UNKNOWN], logs

    def evidence(self, text: str | None, declared: str | None, trust: float) -> np.ndarray:
        """Logarithmic evidence of a text and its declared language for every language."""
        runs = letter_runs(text)
        if not len(runs):
            return np.array([-50.0] * (len(self.languages) - 1) + [0.0])
        out = sum(self.logs[:, runs[i : i + STRETCH]].sum(1, dtype=float) for i in range(0, len(runs), STRETCH))
        out *= min(1.0, OBSERVATIONS / len(runs))
        name = (declared or "").strip().lower().replace("_", "-").split("-")[0]
        if name in self.languages[:-1]:
            others = len(self.languages) - 1
            out += np.log([trust if x == name else (1 - trust) / others for x in self.languages])
        return out


def declared_language(declared: Column) -> Column:
    """Two or three letters that begin a declaration such as ``en-GB``, in lower case; empty without them."""
    return F.lower(F.regexp_extract(declared, r"^\s*([A-Za-z]{2,3})\b", 1))


def fit_languages(docs: DataFrame, text: Column, declared: Column, language_rows: int = 5_000, least_rows: int = 10) -> LanguageModel:
    """Learn every language that ``least_rows`` rows or more declare, however small their share.

    Each is learnt from about ``language_rows`` of its rows at most, drawn by a
    hash of their text.
    """
    rows = docs.select(text.alias("text"), declared_language(declared).alias("language")).where("language <> '' and text is not null")
    sizes = dict(rows.groupBy("language").count().where(F.col("count") >= least_rows).collect())
    rows = rows.where(F.col("language").isin(list(sizes)))
    if large := [x for x, n in sizes.items() if n > language_rows]:
        shares = F.create_map(*[F.lit(y) for x in large for y in (x, int(1_000_000 * language_rows / sizes[x]))])
        rows = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < F.coalesce(shares[F.col("language")], F.lit(1_000_000)))

    def count(texts, names):
        texts, names = texts.to_pylist(), names.to_pylist()
        for language in set(names):
            runs = np.concatenate([letter_runs(t) for t, n in zip(texts, names) if n == language])
            found, counts = np.unique(runs, return_counts=True)
            yield {"language": [language] * len(found), "run": found, "n": counts}

    counts = saved(map_arrow(rows, count, "language string, run int, n long").groupBy("language", "run").agg(F.sum("n").alias("n")), "letter-counts")
    learnt = dict(list(counts.toPandas().groupby("language")))
    languages = sorted(learnt)
    logs = np.full((len(languages) + 1, CLASSES**3), -np.log(CLASSES / 2), np.float32)
    for i, language in enumerate(languages):
        table = np.zeros(CLASSES**3)
        table[learnt[language].run] = learnt[language].n
        table = table.reshape(-1, CLASSES)
        # What is rare after two characters counts by how common it is in the language, so that a few texts are enough.
        letters = table.sum(0) + 0.5
        table = table + SMOOTHING * letters / letters.sum()
        logs[i] = np.log(table / table.sum(1, keepdims=True)).ravel()
    return LanguageModel(languages, logs)


def identify_language(
    docs: DataFrame,
    model: LanguageModel,
    text: Column,
    declared: Column | None = None,
    address_host: Column | None = None,
    trust: float = 0.9,
    smoothing: float = 10.0,
) -> DataFrame:
    """``docs`` with the most likely ``language`` of every row and its ``confidence`` (0 to 1).

    ``declared`` is the language the markup states, of which the model believes
    a share of ``trust``; ``address_host`` is the host, whose last label is the
    address suffix. Evidence that is null is left out. Texts without letters,
    null texts and texts unlike any known language are ``und``. Earlier
    columns named ``language`` or ``confidence`` are replaced.
    """
    size, null = len(model.languages), F.lit(None).cast("string")

    @F.arrow_udf("array<double>")
    def evidence(texts: pa.Array, names: pa.Array) -> pa.Array:
        # One text at a time: a batch of Python strings would take several times the memory of its Arrow form.
        return pa.array([model.evidence(t.as_py(), n.as_py(), trust) for t, n in zip(texts, names)], pa.list_(pa.float64()))

    host = F.lower(F.coalesce(address_host if address_host is not None else null, F.lit("")))
    known = evidence(text, declared if declared is not None else null)
    rows = docs.select(host.alias("host"), known.alias("e"))
    likely = F.transform("e", lambda x: F.exp(x - F.array_max("e")))
    shares = rows.select("host", likely.alias("p")).withColumn("total", F.aggregate("p", F.lit(0.0), lambda a, x: a + x))
    sums = [F.sum(F.col("p")[i] / F.col("total")).alias(f"n{i}") for i in range(size)]
    hosts = saved(shares.groupBy("host").agg(*sums).withColumn("suffix", F.regexp_extract("host", r"([^.]*)$", 1)), "hosts")

    def counts(df):
        return F.array(*[F.col(f"n{i}") for i in range(size)]), [F.sum(f"n{i}").alias(f"n{i}") for i in range(size)]

    def smoothed(own: Column, prior: Column) -> Column:
        total = F.aggregate(own, F.lit(0.0), lambda a, x: a + x)
        return F.zip_with(own, prior, lambda n, p: (n + smoothing * p) / (total + smoothing))

    own, totals = counts(hosts)
    everything = [x or 0.0 for x in hosts.agg(*totals).first()]
    overall = F.array(*[F.lit((x + 0.1) / (sum(everything) + 0.1 * size)) for x in everything])
    suffixes = hosts.groupBy("suffix").agg(*totals).select("suffix", smoothed(own, overall).alias("suffix_prior"))
    priors = saved(hosts.join(suffixes, "suffix").select("host", smoothed(own, F.col("suffix_prior")).alias("prior")), "host-priors")

    names = F.array(*[F.lit(x) for x in model.languages])
    kept = [c for c in docs.columns if c not in ("language", "confidence")]
    nested = docs.select(F.struct(*kept).alias("row"), host.alias("host"), known.alias("e")).join(priors, "host", "left")
    fused = nested.select("row", F.zip_with("e", "prior", lambda e, p: e + F.log(p)).alias("e"))
    best = F.array_max("e")
    chosen = fused.select(
        "row",
        F.element_at(names, F.array_position("e", best).cast("int")).alias("language"),
        (1 / F.aggregate("e", F.lit(0.0), lambda a, x: a + F.exp(x - best))).alias("confidence"),
    )
    return chosen.select("row.*", chosen["language"], chosen["confidence"])


def visible_text(html: str | Column) -> Column:
    """Text of a page without scripts, styles, comments and tags."""
    bare = F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->", " ")
    return F.regexp_replace(bare, r"<[^>]*>", " ")


def markup_language(html: str | Column) -> Column:
    """The language that a page's root element declares; null without one."""
    found = F.regexp_extract(html, r"""(?i)<html\b[^>]*?\blang\s*=\s*["']?([A-Za-z_-]+)""", 1)
    return F.when(found != "", found)


def host_of(url: str | Column) -> Column:
    """Host of an address; null without one."""
    found = F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/@?#]*@)?([^/:?#]+)", 1)
    return F.when(found != "", found)
