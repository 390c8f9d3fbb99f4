"""Spelling variants: words one letter apart, and the frequent form that a rare one stands for.

A word's letters are a multiset, which is a binary vector over letters and
their occurrences; one inserted, deleted or replaced letter changes it in two
places at most. The letters are dealt into parts, and every choice of parts
that such a change can leave alone becomes a signature, so two near words share
one. As many words have the same letters, a signature also holds the text
around a third of the word, for each of its thirds. Words meet by an equi-join
of signatures and are compared letter by letter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from friendgraph.llm.common import saved

WORD_RUN = r"[A-Za-zÀ-ÿ]"
FRAMES = 3


def text_words(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_length: int = 7) -> DataFrame:
    """``id_col, word`` for every unbroken run of ``least_length`` letters or more, with A to Z in lower case.

    Letters are those of Latin-1. Null and empty texts have no words.
    """
    runs = F.regexp_extract_all(F.col(text_col), F.lit(f"{WORD_RUN}{{{least_length},}}"), F.lit(0))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return docs.select(F.col(id_col), F.explode(runs).alias("word")).withColumn("word", F.translate("word", upper, upper.lower()))


def _signatures(length: Column, changed_parts: int) -> Column:
    """Signatures of ``word`` against a near word, the shorter of both having ``length`` letters.

    The letters of one of ``changed_parts`` + 1 parts stay as they are.
    """
    parts = changed_parts + 1

    def letters(part: int) -> Column:
        return F.array_join(F.filter(F.array_sort(F.split("word", "")), lambda x: F.ascii(x) % parts == part), "")

    ends = [F.floor(length * i / FRAMES).cast("int") for i in range(FRAMES + 1)]
    around = [(F.substring("word", F.lit(1), start), F.right("word", length - end)) for start, end in zip(ends, ends[1:])]
    return F.array(*[F.xxhash64(F.lit(p), letters(p), F.lit(i), length, *text) for p in range(parts) for i, text in enumerate(around)])


def near_words(words: DataFrame) -> DataFrame:
    """``word, n, near, near_n``, both ways, for any two of the distinct ``words`` (``word, n``) one letter apart."""
    size = F.char_length("word")

    def signed(signatures, *names):
        return words.select(F.explode(signatures).alias("signature"), "word", "n").toDF("signature", *names)

    one_letter = F.levenshtein("word", "near", 1) == 1
    replaced = signed(_signatures(size, 2), "word", "n").join(signed(_signatures(size, 2), "near", "near_n"), "signature").where(F.col("word") < F.col("near"))
    longer = signed(_signatures(size, 1), "word", "n").join(signed(_signatures(size - 1, 1), "near", "near_n"), "signature")
    pairs = saved(replaced.unionByName(longer).where(one_letter).drop("signature").distinct(), "near-words")
    return pairs.unionByName(pairs.select(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n")))


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root`` for ``word, form``: the last of the forms that follow one another from a word.

    Each round doubles the number of forms followed.
    """
    roots, moved = saved(forms.select("word", F.col("form").alias("root")), "roots"), True
    while moved:
        following = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = saved(roots.join(following, "root", "left"), "roots")
        moved = not joined.where("next is not null").isEmpty()
        roots = joined.select("word", F.coalesce("next", "root").alias("root"))
    return roots


def spelling_variants(words: DataFrame, least_length: int = 7, least_count: int = 2, ratio: int = 10) -> DataFrame:
    """The form that every word most likely stands for.

    ``words`` has one row for each occurrence of a ``word``. Words of
    ``least_length`` letters and ``least_count`` occurrences or more count. A
    word's form is the most frequent word that differs by one inserted,
    deleted or replaced letter (of equally frequent ones the first in
    code-point order), if it is ``ratio`` times as frequent or more.

    Returns ``word, form, root, n, n_near, form_n``: ``root`` is the last form
    that forms lead to, the word itself without one; ``n`` and ``form_n`` are
    occurrences, and ``n_near`` counts the words one letter away. Null words are
    left out; without words the result is empty.
    """
    counts = words.where(F.char_length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n"))
    counts = saved(counts.where(F.col("n") >= least_count), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("order"), F.col("near").alias("word"))).alias("best")
    near = near_words(counts).groupBy("word", "n").agg(F.count("*").alias("n_near"), best)
    form_n = -F.col("best.order")
    found = form_n >= ratio * F.col("n")
    near = saved(near.select("word", "n_near", F.when(found, F.col("best.word")).alias("form"), F.when(found, form_n).alias("form_n")), "forms")
    roots = _roots(near.where("form is not null"))
    every = counts.join(near, "word", "left").join(roots, "word", "left")
    return every.select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n")
