"""Friends shared by everyone: exact two-hop counts, split joins, settled communities."""

from __future__ import annotations

import itertools
import random

import pytest

from friendgraph.operators.graph import symmetric_pairs
from friendgraph.operators.profiles import oldest_friend_details
from friendgraph.operators.triangles import triangles_per_user


def pairs_of(spark, edges):
    rows = sorted({(min(e), max(e)) for e in edges})
    return spark.createDataFrame(rows, "user_a bigint, user_b bigint")


def reach(edges):
    friends = {}
    for a, b in edges:
        friends.setdefault(a, set()).add(b)
        friends.setdefault(b, set()).add(a)
    return {u: len(set().union(*(friends[f] for f in mine)) - mine - {u}) for u, mine in friends.items()}


def suggested(edges, k):
    friends = {}
    for a, b in edges:
        friends.setdefault(a, set()).add(b)
        friends.setdefault(b, set()).add(a)
    rows = set()
    for u, mine in friends.items():
        ranked = sorted((-len(mine & theirs), v) for v, theirs in friends.items() if v != u and v not in mine and mine & theirs)
        rows |= {(u, i, v, -n) for i, (n, v) in enumerate(ranked[:k], 1)}
    return rows


def test_joins_split_a_friend_listed_by_everyone(spark):
    changed = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.0",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    before = {name: spark.conf.get(name) for name in changed}
    adjacency = spark.range(1, 20_001, numPartitions=8).selectExpr("id AS user_id", "array(0L, id % 97 + 30000) AS friends")
    profiles = spark.range(0, 2).selectExpr(
        "id AS user_id", "id AS line_id", "'made up' AS name", "'1/1/1990' AS dob_text", "DATE'1990-01-01' AS dob"
    )
    try:
        for name, value in changed.items():
            spark.conf.set(name, value)
        for df in (oldest_friend_details(adjacency, profiles), triangles_per_user(symmetric_pairs(adjacency))):
            assert len(df.collect()) >= 20_000
            assert "skew=true" in df._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def clique(first, size):
    return list(itertools.combinations(range(first, first + size), 2))
