"""Basic friend-graph shapes derived from an adjacency table.

``adjacency(user_id, friends)`` holds the friend lists as listed: a listing
may be one-sided and a user may list itself. The shapes here are the
building blocks of every other job:

* ``friend_edges``      one row per listed direction (user_id, friend_id);
* ``listed_pairs``      one row per unordered adjacent pair with two flags
  telling which side lists the other;
* ``symmetric_pairs``   the same pairs, as the repaired (mutual) graph;
* ``symmetrized_adjacency`` / ``user_degrees`` on the repaired graph.

All are declarative DataFrame plans; aggregations run partially on the map
side, so a hub user's many listings are pre-combined before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from friendgraph.operators.joins import split_join


def friend_edges(adjacency: DataFrame) -> DataFrame:
    """One row per (user_id, friend_id) listing, self-listings included."""
    return adjacency.select("user_id", F.explode("friends").alias("friend_id"))


def friends_of(adjacency: DataFrame, user_id: int) -> DataFrame:
    """The distinct ids in one user's list (``friend_id``); empty for unknown users."""
    return friend_edges(adjacency.where(F.col("user_id") == F.lit(user_id).cast("bigint"))).select(
        "friend_id"
    )


def listed_pairs(adjacency: DataFrame) -> DataFrame:
    """Unordered adjacent pairs with listing direction.

    Returns ``user_a < user_b`` plus ``a_lists_b`` / ``b_lists_a`` booleans;
    a pair is adjacent when either user lists the other. Self-listings give
    no pair.
    """
    edges = friend_edges(adjacency).where(F.col("user_id") != F.col("friend_id"))
    a = F.least("user_id", "friend_id")
    b = F.greatest("user_id", "friend_id")
    return (
        edges.select(
            a.alias("user_a"),
            b.alias("user_b"),
            (F.col("user_id") == a).alias("from_a"),
        )
        .groupBy("user_a", "user_b")
        .agg(F.bool_or("from_a").alias("a_lists_b"), F.bool_or(~F.col("from_a")).alias("b_lists_a"))
    )


def friendship_pairs(adjacency: DataFrame) -> DataFrame:
    """Every friendship once as ``user_a < user_b``; either side listing suffices."""
    return listed_pairs(adjacency).select("user_a", "user_b")


friend_pairs = friendship_pairs


def symmetric_pairs(adjacency: DataFrame) -> DataFrame:
    """Adjacent pairs of the repaired graph, flagged as listed both ways."""
    return friendship_pairs(adjacency).select(
        "user_a", "user_b", F.lit(True).alias("a_lists_b"), F.lit(True).alias("b_lists_a")
    )


def self_listers(adjacency: DataFrame) -> DataFrame:
    """Users whose own id appears in their list (``user_id``)."""
    return adjacency.where(F.array_contains("friends", F.col("user_id"))).select("user_id")


def pair_endpoints(pairs: DataFrame) -> DataFrame:
    """Both directions of each unordered pair as (user_id, friend_id)."""
    return pairs.select(
        F.explode(
            F.array(
                F.struct(F.col("user_a").alias("user_id"), F.col("user_b").alias("friend_id")),
                F.struct(F.col("user_b").alias("user_id"), F.col("user_a").alias("friend_id")),
            )
        ).alias("e")
    ).select("e.user_id", "e.friend_id")


def symmetrized_adjacency(adjacency: DataFrame) -> DataFrame:
    """The repaired graph: v in friends(u) exactly when u in friends(v), never u itself.

    Users known only from other users' lists get a row too.
    """
    return (
        pair_endpoints(friendship_pairs(adjacency))
        .groupBy("user_id")
        .agg(F.array_sort(F.collect_list("friend_id")).alias("friends"))
    )


def degrees_from_pairs(pairs: DataFrame) -> DataFrame:
    """``user_id, degree`` for every user in at least one pair."""
    return (
        pair_endpoints(pairs)
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).cast("int").alias("degree"))
    )


def user_degrees(adjacency: DataFrame) -> DataFrame:
    """Number of friends of each user in the repaired, symmetric graph."""
    return degrees_from_pairs(friendship_pairs(adjacency))


def degree_histogram(degrees: DataFrame) -> DataFrame:
    """``degree, users``: how many users have each degree."""
    return degrees.groupBy("degree").agg(F.count(F.lit(1)).alias("users"))


def one_sided_friendships(adjacency: DataFrame) -> DataFrame:
    """Listings ``user_id -> friend_id`` (different users) not listed back.

    ``friend_has_line`` tells whether the friend has an adjacency row at all.
    """
    pairs = listed_pairs(adjacency).where(F.col("a_lists_b") != F.col("b_lists_a"))
    one_sided = pairs.select(
        F.when(F.col("a_lists_b"), F.col("user_a")).otherwise(F.col("user_b")).alias("user_id"),
        F.when(F.col("a_lists_b"), F.col("user_b")).otherwise(F.col("user_a")).alias("friend_id"),
    )
    have_rows = adjacency.select(F.col("user_id").alias("friend_id"), F.lit(True).alias("has_row"))
    return split_join(one_sided, have_rows, "friend_id", "left").select(
        "user_id", "friend_id", F.coalesce("has_row", F.lit(False)).alias("friend_has_line")
    )
