"""Benchmark items in documents against comparing every passage with every item."""

from __future__ import annotations

import random
from difflib import SequenceMatcher

import pytest

from friendgraph.llm import decontamination
from friendgraph.llm.decontamination import drop_contaminated, find_contamination, item_indexes, load_index, stretch


def test_finds_planted_items_only(spark, monkeypatch):
    rng = random.Random(9)
    vocabulary = [f"w{i}" for i in range(1500)] + ["the", "of", "and"] * 200  # made-up prose
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.randrange(6, 50))), None if i % 3 else "So w1 it is.") for i in range(60)]
    items += [(60, None, None), (61, "", ""), (62, "--", None)]
    docs, planted = [], set()
    for d in range(400):
        words = rng.choices(vocabulary, k=rng.randrange(0, 500))
        if d % 4 == 0:
            item = rng.randrange(60)
            copy = f"{items[item][1]} {items[item][2] or ''}".split()
            if len(copy) > 20 and d % 8:
                copy[rng.randrange(len(copy))] = "changed"
            at = rng.randrange(len(words) + 1)
            words[at:at] = [w.upper() + "," for w in copy]
            planted.add((d, item))
        docs.append((d, " ".join(words), "clash"))
    docs += [(400, None, ""), (401, "", ""), (402, "x " * 20_000, ""), (403, docs[0][1], "")]
    planted.add((403, next(i for d, i in planted if d == 0)))
    frame = spark.createDataFrame(docs, "doc_id long, text string, item_id string").drop("item_id").repartition(4)
    table = spark.createDataFrame(items, "item_id long, question string, answer string")
    results = []
    for size in (decontamination.INDEX_BYTES, 4000):
        monkeypatch.setattr(decontamination, "INDEX_BYTES", size)
        indexes = item_indexes(table, question_col="question", answer_col="answer")
        results.append({(r["doc_id"], r["item_id"]) for r in find_contamination(frame, indexes).collect()})
    assert len(indexes) > 1 and results[0] == results[1] == planted
    assert {r[0] for r in drop_contaminated(frame, indexes).select("doc_id").collect()} == {d for d, _, _ in docs} - {d for d, _ in planted}
    assert find_contamination(frame.limit(0), indexes).count() == 0
    assert find_contamination(frame, item_indexes(table.limit(0), question_col="question")).count() == 0
    assert drop_contaminated(frame, item_indexes(table.limit(0), question_col="question")).count() == len(docs)


@pytest.mark.parametrize("cells", [decontamination.DENSE_CELLS, 0])
def test_pruning_loses_nothing(spark, monkeypatch, cells):
    monkeypatch.setattr(decontamination, "DENSE_CELLS", cells)
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(60)]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.randrange(3, 25 if i % 4 == 0 else 9)))) for i in range(40)]
    (path,) = item_indexes(spark.createDataFrame(items, "item_id long, text string"))
    index = load_index(path)
    held = 0
    for n in range(150):
        words = rng.choices(vocabulary, k=60)
        # Every other text holds an item with foreign words in between.
        copy = [x for w in items[n % 40][1].split() for x in ([w, "new"] if rng.random() < 0.3 else [w])]
        at = rng.randrange(60)
        words[at:at] = copy if n % 2 else []
        want = set()
        for (key, question, _), weights in zip(index.entries, index.weights):
            length, step = stretch(len(question))
            for start in range(0, len(words), step):
                passage = words[start : start + length]
                match = SequenceMatcher(None, question, passage, autojunk=False).get_matching_blocks()
                if sum(x for w, x in weights.items() if w in passage) >= index.least and sum(m.size for m in match) >= 0.8 * len(question):
                    want.add(key)
        assert {x["item_id"] for x in index.search(" ".join(words)) if x["overlap"] >= 0.8} == want
        assert {x["item_id"] for x in index.search(" ".join(words), 0.8) if x["overlap"] >= 0.8} == want
        held += len(want)
    assert held > 70


def test_scattered_words_are_no_copy(spark):
    rng = random.Random(5)
    # Made-up prose: the words of the short item stand in order, but twenty words apart.
    short, long = [f"s{i}" for i in range(8)], " ".join(f"l{i}" for i in range(600))
    scattered = " ".join(" ".join([w, *(f"p{rng.randrange(900)}" for _ in range(20))]) for w in short)
    docs = [(0, scattered), (1, f"before {' '.join(short)} after"), (2, f"{scattered} {long}")]
    indexes = item_indexes(spark.createDataFrame([(1, " ".join(short)), (2, long)], "item_id long, text string"))
    got = find_contamination(spark.createDataFrame(docs, "doc_id long, text string"), indexes)
    assert {(r["doc_id"], r["item_id"], r["first_word"]) for r in got.collect()} == {(1, 1, 1), (2, 2, 168)}
