"""The near-duplicate join against all pairs compared one by one."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from friendgraph.llm import signature_join
from friendgraph.llm.signature_join import comparison_groups, near_duplicates, similar_pairs


def brute(rows, words, percent):
    sets = {}
    for key, text in rows:
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = range(max(1, len(found) - words + 1)) if found else []
        sets[key] = {tuple(found[i : i + words]) for i in runs}
    root = {k: k for k in sets}

    def top(x):
        while root[x] != x:
            x = root[x]
        return x

    keys = sorted(sets)
    for i, a in enumerate(keys):
        for b in keys[i + 1 :]:
            common = len(sets[a] & sets[b])
            if common and 100 * common >= percent * len(sets[a] | sets[b]):
                root[max(top(a), top(b))] = min(top(a), top(b))
    return {k: (len(sets[k]), top(k)) for k in keys}


def made_up_texts():
    """Invented word salad with copies that differ in a few words, and odd rows."""
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(400)]
    line = " ".join(rng.choices(vocabulary, k=12))
    texts = []
    for _ in range(40):
        base = rng.choices(vocabulary, k=rng.choice([3, 8, 12, 30, 60, 150]))
        for _ in range(rng.choice([1, 1, 2, 9])):
            copy = list(base)
            for _ in range(rng.randrange(3)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append(" ".join(copy))
        if rng.random() < 0.4:
            texts.append(line + "\n" + " ".join(base))
    odd = [None, "", " \n\t", "One", "one", "ONE two", "one  two", "É é", "é é", "same same same same", "x " * 9000, "x " * 8000]
    return list(enumerate(texts + odd + texts[:5]))


@pytest.mark.parametrize(("words", "percent"), [(3, 90), (5, 80)])
def test_equals_comparing_all_pairs(spark, monkeypatch, words, percent):
    monkeypatch.setattr(signature_join, "BLOCK", 7)  # cuts the larger groups into blocks
    rows = made_up_texts()
    df = spark.createDataFrame([(i, t, "clash") for i, t in rows], "doc_id int, text string, component string").repartition(5)
    got = {r[0]: (r[1], r[2]) for r in near_duplicates(df, words=words, percent=percent).collect()}
    assert got == brute(rows, words, percent)


def test_chains_are_compared_by_shared_runs(spark, monkeypatch):
    monkeypatch.setattr(signature_join, "BLOCK", 10)
    chain = [(i, k) for i in range(300) for k in (i, i + 1)]
    copies = [(i, k) for i in range(1000, 1040) for k in range(5000, 5030)]
    shared = spark.createDataFrame(chain + copies, "id long, key long")
    groups = spark.createDataFrame([(i, 0 if i < 1000 else 1000) for i in {i for i, _ in chain + copies}], "node long, component long")
    places = {r.node: r.places for r in comparison_groups(shared, groups).collect()}
    assert len(places) == 340
    assert all({p.group for p in places[i]} == {i, i + 1} - {0, 300} and {p.blocks for p in places[i]} == {1} for i in range(300))
    assert all([tuple(p) for p in places[i]] == [(1000, 4)] for i in range(1000, 1040))


def test_linked_texts_in_a_chain_are_found(spark, monkeypatch):
    monkeypatch.setattr(signature_join, "BLOCK", 6)
    # Made-up texts: each shares half its words with the next; every tenth has a near copy.
    parts = [" ".join(f"p{i}w{k}" for k in range(30)) for i in range(61)]
    rows = [(i, f"{parts[i]} {parts[i + 1]}") for i in range(60)]
    rows += [(100 + i, rows[i][1] + " end") for i in range(0, 60, 10)]
    got = {r[0]: (r[1], r[2]) for r in near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == brute(rows, 5, 80)


def test_empty_table_and_null_ids(spark):
    schema = "doc_id long, text string"
    assert near_duplicates(spark.createDataFrame([], schema)).count() == 0
    rows = near_duplicates(spark.createDataFrame([(None, "a b c"), (3, "a b c"), (2, "a b c"), (2, "a b c")], schema)).collect()
    assert sorted((r[0] or 0, r[2]) for r in rows) == [(0, None), (2, 2), (2, 2), (3, 2)]


def test_tree_finds_all_pairs_of_two_sides():
    rng = np.random.default_rng(1)
    base = rng.integers(0, 2**63, 80, np.uint64)
    sets = [np.unique(np.concatenate([rng.permutation(base)[:70], rng.integers(0, 2**63, int(rng.integers(0, 9)), np.uint64)])) for _ in range(150)]
    left, right = sets[:60], sets[60:]
    want = {(i, j) for i, a in enumerate(left) for j, b in enumerate(right) if 100 * len(np.intersect1d(a, b)) >= 80 * len(np.union1d(a, b))}
    assert set(map(tuple, similar_pairs(left, right, 80).tolist())) == want != set()
