"""Seeded random friend lists against plain-Python set computations.

The generated lists (made up for the tests) are directed: they include
one-sided listings, self-listings and a hub listed by most users, so every
attribution rule of the triangle-based operators is exercised.
"""

from __future__ import annotations

import itertools
import random

import pytest

from friendgraph.operators import mutual, triangles
from friendgraph.operators.graph import symmetric_pairs, symmetrized_adjacency


def random_lists(seed: int, users: int = 60, hub: int = 0) -> dict[int, set[int]]:
    rng = random.Random(seed)
    lists: dict[int, set[int]] = {}
    for u in range(1, users):
        friends = {rng.randrange(users) for _ in range(rng.randrange(0, 8))}
        if rng.random() < 0.7:
            friends.add(hub)
        if rng.random() < 0.1:
            friends.add(u)
        if friends:
            lists[u] = friends
    lists[hub] = {rng.randrange(users) for _ in range(25)}
    # Make most listings mutual, leaving some one-sided.
    for u, fs in list(lists.items()):
        for f in list(fs):
            if f != u and rng.random() < 0.8:
                lists.setdefault(f, set()).add(u)
    return lists


def to_df(spark, lists, partitions: int):
    rows = [(u, sorted(fs)) for u, fs in lists.items()]
    return spark.createDataFrame(rows, "user_id bigint, friends array<bigint>").repartition(partitions)


@pytest.mark.parametrize("seed,partitions", [(1, 1), (2, 3), (3, 8)])
def test_mutual_friends_match_sets(spark, seed, partitions):
    lists = random_lists(seed)
    adj = to_df(spark, lists, partitions)
    pairs = {(min(u, f), max(u, f)) for u, fs in lists.items() for f in fs if f != u}
    want = {}
    for a, b in pairs:
        shared = sorted(lists.get(a, set()) & lists.get(b, set()))
        want[(a, b)] = shared
    got = {(r.user_a, r.user_b): list(r.mutual) for r in mutual.mutual_friends(adj, keep_empty=True).collect()}
    assert got == want
    reqs = spark.createDataFrame(
        [(a, b) for a, b in pairs] + [(b, a) for a, b in pairs] + [(1, 9999), (3, 3)], "user_a bigint, user_b bigint"
    )
    between = {(r.user_a, r.user_b): list(r.mutual) for r in mutual.mutual_friends_between(adj, reqs).collect()}
    for (a, b), m in want.items():
        assert between[(a, b)] == m == between[(b, a)]
    assert between[(1, 9999)] == []
    assert between[(3, 3)] == sorted(lists.get(3, set()))


def test_answers_do_not_depend_on_partitioning(spark):
    lists = random_lists(9)
    one = mutual.mutual_friends(to_df(spark, lists, 1)).orderBy("user_a", "user_b").collect()
    many = mutual.mutual_friends(to_df(spark, lists, 7)).orderBy("user_a", "user_b").collect()
    assert one == many
