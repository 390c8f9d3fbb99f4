"""Language-model scores of documents: stupid backoff over the corpus's own n-gram counts."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from friendgraph.llm.common import ngram_hashes, saved, word_hashes
from friendgraph.llm.counts import with_corpus_counts

#: Of the few million runs of words that are counted together, one in 200,000 shares its key with another.
KEY_BYTES = 5


def _words(grams: int, order: int) -> int:
    """Number of words of a text with so many n-grams of 1 to ``order`` words."""
    spare = order * (order - 1) // 2
    return (grams + spare) // order if grams >= spare else (math.isqrt(8 * grams + 1) - 1) // 2


def score_fluency(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    order: int = 3,
    least_count: int = 2,
    backoff: float = 0.4,
) -> DataFrame:
    """Mean natural logarithm of the stupid-backoff score of the words of every text.

    A word scores c(context, word) / c(context) for the longest context, of up
    to ``order`` - 1 words, with which it was seen ``least_count`` times or
    more in the corpus; each shorter context costs a factor ``backoff``, and
    without one the score is the word's share of all words. Words are runs
    without ASCII white space, in lower case.

    Returns ``id_col, n_words, backed_off`` (words scored without a context)
    and ``score``. Every row of ``docs`` gives one row; null texts and texts
    without words have 0 words and a null score.
    """

    def grams(text: str | None) -> np.ndarray:
        words = word_hashes.of((text or "").encode().lower().split())
        return np.concatenate([ngram_hashes(words, n) for n in range(1, order + 1) if len(words) >= n] or [words])

    def finish(ids: list, hashes: list[np.ndarray], counts: list[np.ndarray]) -> dict:
        sizes, alone, sums = [], [], []
        for c in counts:
            m = _words(len(c), order)
            logs, shorter = np.log(np.maximum(c, 1).astype(float)), None
            score, plain, start = logs[:m].copy(), np.ones(m, bool), 0
            for n in range(1, min(order, m) + 1):
                size = m - n + 1
                own = logs[start : start + size]
                if n > 1:
                    seen = c[start : start + size] >= least_count
                    score[n - 1 :] = np.where(seen, own - shorter[:size], score[n - 1 :] + np.log(backoff))
                    plain[n - 1 :] &= ~seen
                shorter, start = own, start + size
            sizes.append(m)
            alone.append(int(plain.sum()))
            sums.append(float(score.sum()))
        return {"id": ids, "n_words": sizes, "backed_off": alone, "total": sums}

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    parts = saved(with_corpus_counts(rows, grams, finish, f"id {kind}, n_words long, backed_off long, total double", KEY_BYTES), "fluency")
    words = parts.agg(F.sum("n_words")).first()[0] or 1
    mean = (F.col("total") - F.col("backed_off") * F.log(F.lit(float(words)))) / F.col("n_words")
    return parts.select(F.col("id").alias(id_col), "n_words", "backed_off", F.when(F.col("n_words") > 0, mean).alias("score"))
