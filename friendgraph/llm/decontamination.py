"""Benchmark items in training documents: BM25 search with block-max pruning, then an ordered comparison.

The items are the index, and every passage of every document is a query. Words
weigh by BM25, relative to an item's own total, so a passage that holds all of
an item scores 1. Postings keep the highest weight of each block of items; a
passage looks into a block only if these can add up to the threshold.

Blocks hold items of similar length, and passages are as long as these need.
An item's words count only within a stretch of one and a half times its
length, so words scattered over a long text are no copy.
"""

from __future__ import annotations

import math
import pickle
from collections import defaultdict
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from friendgraph.llm.common import saved
from friendgraph.llm.files import create, open_file
from friendgraph.session import new_work_dir

BLOCK = 8
INDEX_BYTES = 32_000_000
#: Passages and blocks of a text up to this number are added up in a plain array.
DENSE_CELLS = 4_000_000
#: Words as written whose term a task remembers.
REMEMBERED_WORDS = 100_000
FOUND = "array<struct<item_id: {}, first_word: long, score: double, question_overlap: double, answer_overlap: double>>"


def plain(word: str) -> str:
    """A word in lower case without marks at its ends."""
    start, end = 0, len(word)
    while start < end and not word[start].isalnum():
        start += 1
    while end > start and not word[end - 1].isalnum():
        end -= 1
    return word[start:end].lower()


def stretch(words: int) -> tuple[int, int]:
    """Length of the stretches that are compared with an item of so many words, and the step between their starts.

    A copy with up to a quarter more words than the item lies whole in one of them.
    """
    step = max(1, words // 4)
    return words + words // 4 + step, step


class ItemIndex(dict):
    """Inverted index of items; as a dictionary, it gives the term number of a word as written (-1: none)."""

    def __init__(self, items: list[tuple[object, str, str]], frequencies: dict[str, int], total: int, mean: float, least: float, k1: float = 1.2, b: float = 0.75):
        super().__init__()
        self.least = least
        self.entries = [(key, [w for w in map(plain, q.split()) if w], [w for w in map(plain, a.split()) if w]) for key, q, a in items]
        self.entries = sorted((x for x in self.entries if x[1] or x[2]), key=lambda x: len(x[1]) + len(x[2]))
        self.weights = []
        for _, question, answer in self.entries:
            words = question + answer
            norm = k1 * (1 - b + b * len(words) / max(mean, 1))
            own = {w: math.log(1 + (total - frequencies[w] + 0.5) / (frequencies[w] + 0.5)) * words.count(w) * (k1 + 1) / (words.count(w) + norm) for w in set(words)}
            self.weights.append({w: x / sum(own.values()) for w, x in own.items()})
        # Blocks of a group hold items of up to twice the length of its shortest; a stretch lies within two neighbouring spans of the group.
        lengths = np.array([len(q) + len(a) for _, q, a in self.entries], np.int64)
        self.members: list[range] = []
        self.spans, self.first = [], [0]
        start = 0
        while start < len(lengths):
            end = int(np.searchsorted(lengths, 2 * lengths[start]))
            self.members += [range(i, min(end, i + BLOCK)) for i in range(start, end, BLOCK)]
            self.spans.append(stretch(int(lengths[end - 1]))[0])
            self.first.append(len(self.members))
            start = end
        block_of = np.repeat(np.arange(len(self.members)), [len(x) for x in self.members])
        holders = defaultdict(list)
        for i, own in enumerate(self.weights):
            for w in own:
                holders[w].append(i)
        # The most frequent words need no postings while they can't reach half the threshold in any item.
        common = np.zeros(len(self.entries))
        self.terms: dict[str, int] = {}
        starts, blocks, highs = [0], [], []
        frequent = True
        for w in sorted(holders, key=lambda w: (-len(holders[w]), w)):
            weights = [self.weights[i][w] for i in holders[w]]
            if frequent := frequent and len(weights) > 1 and (common[holders[w]] + weights).max() <= least / 2:
                common[holders[w]] += weights
                continue
            top = defaultdict(float)
            for i, x in zip(holders[w], weights):
                top[block_of[i]] = max(top[block_of[i]], x)
            self.terms[w] = len(self.terms)
            blocks += top.keys()
            highs += top.values()
            starts.append(len(blocks))
        self.starts, self.blocks, self.highs = np.array(starts), np.array(blocks, np.int64), np.array(highs)
        self.common = np.maximum.reduceat(common, [x.start for x in self.members]) if len(common) else common

    def __missing__(self, word: str) -> int:
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        self[word] = number = self.terms.get(plain(word), -1)
        return number

    def search(self, text: str | None, least_overlap: float = 0.0) -> list[dict]:
        """Items of which a stretch of the text holds ``least_overlap`` in order, each at its best place."""
        words = (text or "").split()
        terms = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        at = np.flatnonzero(terms >= 0)
        if not len(at):
            return []
        first = self.starts[terms[at]]
        counts = self.starts[terms[at] + 1] - first
        posting = np.repeat(first - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        places, blocks, highs = np.repeat(at, counts), self.blocks[posting], self.highs[posting]
        found: dict[int, dict] = {}
        for span, low, high in zip(self.spans, self.first, self.first[1:]):
            own = slice(None) if len(self.spans) == 1 else (blocks >= low) & (blocks < high)
            for start, block in self._passages(places[own] // span, blocks[own] - low, highs[own], self.common[low:high]):
                self._compare(words, int(start) * span, span, self.members[low + block], least_overlap, found)
        return list(found.values())

    def _passages(self, spans: np.ndarray, blocks: np.ndarray, highs: np.ndarray, common: np.ndarray) -> np.ndarray:
        """First span and block of all passages of two spans whose words can add up to the threshold."""
        if not len(spans):
            return np.empty((0, 2), np.int64)
        width = len(common)
        # A word counts for the passage that starts with its span, and for the one before; row 0 stands before the text.
        cells = np.concatenate([(spans + 1) * width + blocks, spans * width + blocks])
        size, names = (int(spans.max()) + 2) * width, None
        if size > DENSE_CELLS:
            names, cells = np.unique(cells, return_inverse=True)
            size = len(names)
        sums = np.bincount(cells, np.concatenate([highs, highs]), size)
        likely = np.flatnonzero(sums >= self.least / 2 - 1e-9)
        cell = likely if names is None else names[likely]
        keep = (sums[likely] + common[cell % width] >= self.least - 1e-9) & (cell >= width)
        return np.stack([cell[keep] // width - 1, cell[keep] % width], 1)

    def _compare(self, words: list[str], start: int, span: int, items: range, least_overlap: float, found: dict[int, dict]) -> None:
        """Compare items with the stretches that begin in a span, and put what is better than before into ``found``."""
        passage = [plain(w) for w in words[start : start + 2 * span]]
        present = set(passage)
        for i in items:
            weights = self.weights[i]
            if sum(x for w, x in weights.items() if w in present) < self.least - 1e-9:
                continue
            key, question, answer = self.entries[i]
            whole = question + answer
            length, step = stretch(len(whole))
            held = np.cumsum([0, *(w in weights for w in passage)])
            begins = np.arange(-start % step, min(span, len(passage)), step)
            most = np.minimum(held[np.minimum(begins + length, len(passage))] - held[begins], len(whole)) / len(whole)
            for n in np.argsort(-most, kind="stable"):
                if most[n] < least_overlap or i in found and most[n] <= found[i]["overlap"]:
                    break
                part = passage[begins[n] : begins[n] + length]
                own = set(part)
                score = sum(x for w, x in weights.items() if w in own)
                if score < self.least:
                    continue
                match = SequenceMatcher(None, whole, part, autojunk=False).get_matching_blocks()
                size = sum(m.size for m in match)
                if i not in found or size / len(whole) > found[i]["overlap"]:
                    asked = sum(max(0, min(m.a + m.size, len(question)) - m.a) for m in match)
                    found[i] = {"item_id": key, "first_word": start + int(begins[n]) + match[0].b, "score": score, "overlap": size / len(whole)}
                    found[i] |= {"question_overlap": asked / len(question) if question else None, "answer_overlap": (size - asked) / len(answer) if answer else None}


def item_indexes(items: DataFrame, id_col: str = "item_id", question_col: str = "text", answer_col: str | None = None, least_score: float = 0.6) -> list[str]:
    """Files of :class:`ItemIndex` that together hold all items, each of about ``INDEX_BYTES`` of text.

    Tasks build the indexes and write them to the shared checkpoint folder;
    only their paths reach the driver. Word statistics are those of all items.
    Null questions and answers are empty; items without words are left out.
    """
    answer = F.col(answer_col) if answer_col else F.lit(None).cast("string")
    rows = items.select(F.col(id_col).alias("id"), F.coalesce(question_col, F.lit("")).alias("q"), F.coalesce(answer, F.lit("")).alias("a"))
    words = F.transform(F.split(F.concat_ws(" ", "q", "a"), r"\s+"), lambda w: F.lower(F.regexp_replace(w, r"^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$", "")))
    rows = saved(rows.withColumn("words", F.filter(words, lambda w: w != "")), "items")
    total, mean, size = rows.agg(F.count("*"), F.avg(F.size("words")), F.sum(F.octet_length("q") + F.octet_length("a"))).first()
    folder = new_work_dir(items.sparkSession, "item-indexes")

    def build(own: pa.Table, counts: pa.Table) -> pa.Table:
        texts = sorted(((r["id"], r["q"], r["a"]) for r in own.to_pylist()), key=str)
        known = defaultdict(lambda: 1, ((r["word"], r["holders"]) for r in counts.to_pylist()))
        path, out = create(folder, ".index")
        with out:
            pickle.dump(ItemIndex(texts, known, total, mean or 0.0, least_score), out)
        return pa.table({"path": [path]})

    parted = rows.withColumn("part", F.pmod(F.xxhash64("id", "q"), F.lit((size or 0) // INDEX_BYTES + 1)))
    holders = rows.select(F.explode(F.array_distinct("words")).alias("word")).groupBy("word").agg(F.count("*").alias("holders"))
    counts = parted.select(F.col("part").alias("holding"), F.explode("words").alias("word")).distinct().join(holders, "word")
    built = parted.select("part", "id", "q", "a").groupBy("part").cogroup(counts.groupBy("holding")).applyInArrow(build, "path string")
    return sorted(r["path"] for r in built.collect())


def load_index(path: str) -> ItemIndex:
    """An index that :func:`item_indexes` wrote."""
    with open_file(path) as file:
        return pickle.loads(file.read())


def contaminations(index: str, text: str | Column, least_overlap: float = 0.8, id_type: str = "long") -> Column:
    """Items of an index file that a text holds: at least ``least_overlap`` of an item's words, in their order and close together."""

    @F.pandas_udf(FOUND.format(id_type))
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        loaded = load_index(index)
        for texts in batches:
            yield texts.map(lambda t: [x for x in loaded.search(t, least_overlap) if x["overlap"] >= least_overlap])

    return search(text)


def find_contamination(docs: DataFrame, indexes: list[str], id_col: str = "doc_id", text_col: str = "text", least_overlap: float = 0.8) -> DataFrame:
    """A row for every document and benchmark item in it: the first word, the BM25 share, and the overlap of question and answer.

    Null and empty texts hold nothing. Each task searches one of the index files.
    """
    if not indexes:
        return docs.select(F.col(id_col), F.inline(F.array().cast(FOUND.format("long"))))
    parts = [docs.select(F.col(id_col), F.inline(contaminations(index, text_col, least_overlap))) for index in indexes]
    return reduce(DataFrame.unionByName, parts)


def drop_contaminated(docs: DataFrame, indexes: list[str], text_col: str = "text", least_overlap: float = 0.8) -> DataFrame:
    """``docs`` without the rows whose text holds a benchmark item; what is left after each index file but the last is saved."""
    for n, index in enumerate(indexes):
        docs = saved(docs, "uncontaminated") if n else docs
        docs = docs.where(F.size(contaminations(index, text_col, least_overlap)) == 0)
    return docs
