"""Spelling variants against comparing all words."""

from __future__ import annotations

import random
from collections import Counter

from friendgraph.llm.spelling import spelling_variants, text_words


def one_letter_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_equals_comparing_all_words(spark):
    rng = random.Random(8)
    # Made-up words of few letters, with slips, so that many share their letters.
    stems = ["".join(rng.choice("abcé") for _ in range(rng.randrange(4, 9))) for _ in range(60)]
    words = []
    for stem in stems:
        words += [stem] * rng.choice([2, 3, 30, 400])
        for _ in range(6):
            i = rng.randrange(len(stem))
            slip = rng.choice([stem[:i] + stem[i + 1 :], stem[:i] + rng.choice("abcé") + stem[i:], stem[:i] + "x" + stem[i + 1 :]])
            words += [slip] * rng.choice([1, 2, 3])
    df = spark.createDataFrame([(w, 1, "x") for w in words] + [(None, 2, "x")], "word string, n int, near string").repartition(4)
    counts = {w: n for w, n in Counter(words).items() if len(w) >= 4 and n >= 2}
    form, near_of = {}, {}
    for w, n in counts.items():
        near_of[w] = [v for v in counts if one_letter_apart(w, v)]
        best = min(near_of[w], key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 10 * n else None
    want = set()
    for w, n in counts.items():
        root = w
        while form[root]:
            root = form[root]
        want.add((w, form[w], root, n, len(near_of[w]), counts.get(form[w])))
    got = [tuple(r) for r in spelling_variants(df, least_length=4).collect()]
    assert len(got) == len(want) and set(got) == want
    assert any(f and form[f] for f in form.values())


def test_words_of_texts(spark):
    docs = spark.createDataFrame(
        [(1, "The WEATHER, the Éclairs; naïveté2naïveté short"), (2, None), (3, ""), (4, "ab" * 50_000)], "doc_id long, text string"
    )
    got = [tuple(r) for r in text_words(docs).collect()]
    assert sorted(got) == sorted([(1, "weather"), (1, "Éclairs"), (1, "naïveté"), (1, "naïveté"), (4, "ab" * 50_000)])


def test_without_words(spark):
    assert spelling_variants(spark.createDataFrame([], "word string")).count() == 0
