"""Mutual (shared) friends of user pairs.

Two families of questions:

* **All adjacent pairs** (``mutual_friends``): answered from the triangles
  of the friend graph (see :mod:`friendgraph.operators.triangles`), so the
  cost is bounded by O(m^1.5) and the answer size, not by squared hub
  degrees.
* **Requested pairs** (``mutual_for_requests``): each request explodes only
  the shorter of the two friend lists and probes the other user's listings
  with a semi join on (user, friend). Lists of users that nobody asks about
  are left out before any list is exploded.

``mutual`` arrays are always distinct, ascending and never null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from friendgraph.operators.graph import friend_edges, friends_of, listed_pairs, self_listers
from friendgraph.operators.joins import split_join
from friendgraph.operators.triangles import triangle_edges


def _empty() -> Column:
    return F.array().cast("array<bigint>")


def _pair(x: Column, y: Column, m: Column) -> Column:
    return F.struct(F.least(x, y).alias("user_a"), F.greatest(x, y).alias("user_b"), m.alias("m"))


def mutual_contributions(adjacency: DataFrame) -> DataFrame:
    """``user_a, user_b, m``: pieces of every adjacent pair's shared friends.

    Each oriented edge (u, v) emits, in one pass: the pair's own shared
    forward friends ``Out+(u) ∩ Out+(v)``, the endpoints themselves when
    self-listed, and the third-vertex credit of the two other pairs of every
    triangle it closes. Every adjacent pair gets exactly one (possibly empty)
    piece of its own, and every shared friend lands in exactly one piece.
    """
    pairs = listed_pairs(adjacency)
    t = triangle_edges(pairs, directed=True, self_listed=self_listers(adjacency))
    u, v = F.col("u"), F.col("v")
    own = F.concat(
        F.array_intersect("out_u", "out_v"),
        F.when(F.col("u_self") & F.col("v_lists_u"), F.array(u)).otherwise(_empty()),
        F.when(F.col("v_self") & F.col("u_lists_v"), F.array(v)).otherwise(_empty()),
    )
    # Triangle (u, v, w): pair {u, w} shares v when u and w both list v ...
    via_v = F.when(F.col("u_lists_v"), F.array_intersect("fwd_u", "in_v")).otherwise(_empty())
    # ... and pair {v, w} shares u when v and w both list u.
    via_u = F.when(F.col("v_lists_u"), F.array_intersect("in_u", "fwd_v")).otherwise(_empty())
    contributions = F.concat(
        F.array(_pair(u, v, own)),
        F.transform(via_v, lambda w: _pair(u, w, F.array(v))),
        F.transform(via_u, lambda w: _pair(v, w, F.array(u))),
    )
    return t.select(F.explode(contributions).alias("c")).select("c.user_a", "c.user_b", "c.m")


def mutual_friends(adjacency: DataFrame, keep_empty: bool = False, legacy: bool = False) -> DataFrame:
    """Shared friends of every adjacent pair: ``user_a < user_b, mutual``.

    A pair is adjacent when either user lists the other; ``mutual`` holds the
    ids found in both users' lists (a self-listed user counts as its own
    friend). Pairs sharing nobody are dropped unless ``keep_empty``.
    ``legacy=True`` gives the legacy report's answers instead (see
    :func:`mutual_friends_legacy`).
    """
    if legacy:
        return mutual_friends_legacy(adjacency)
    rows = mutual_contributions(adjacency)
    if not keep_empty:
        rows = rows.where(F.size("m") > 0)
    return rows.groupBy("user_a", "user_b").agg(
        F.array_sort(F.flatten(F.collect_list("m"))).alias("mutual")
    )


def mutual_friends_legacy(adjacency: DataFrame) -> DataFrame:
    """The legacy all-pairs report's answers, quirks included, for past comparisons.

    Keys are ordered by comparing the ids as decimal strings, so 9 and 10 give
    (10, 9). A pair listed both ways gets the true intersection; a pair listed
    one way gets the listing user's whole list; a self-listing user gets a key
    (u, u) with its own list. Empty lists are dropped.
    """
    pairs = listed_pairs(adjacency)
    two_sided = pairs.where(F.col("a_lists_b") & F.col("b_lists_a")).select("user_a", "user_b")
    both = mutual_friends(adjacency, keep_empty=False).join(two_sided, ["user_a", "user_b"], "left_semi")
    lists = adjacency.select(F.col("user_id").alias("lister"), "friends")
    listers = pairs.where(F.col("a_lists_b") != F.col("b_lists_a")).select(
        "user_a",
        "user_b",
        F.when(F.col("a_lists_b"), F.col("user_a")).otherwise(F.col("user_b")).alias("lister"),
    )
    one_sided = split_join(listers, lists, "lister").select("user_a", "user_b", F.col("friends").alias("mutual"))
    selfs = adjacency.where(F.array_contains("friends", F.col("user_id"))).select(
        F.col("user_id").alias("user_a"), F.col("user_id").alias("user_b"), F.col("friends").alias("mutual")
    )
    merged = both.unionByName(one_sided).unionByName(selfs).where(F.size("mutual") > 0)
    a_first = F.col("user_a").cast("string") <= F.col("user_b").cast("string")
    return merged.select(
        F.when(a_first, F.col("user_a")).otherwise(F.col("user_b")).alias("user_a"),
        F.when(a_first, F.col("user_b")).otherwise(F.col("user_a")).alias("user_b"),
        "mutual",
    )


def clean_requests(requests: DataFrame) -> DataFrame:
    """Distinct ordered (user_a, user_b) requests with both ids present."""
    return (
        requests.where(F.col("user_a").isNotNull() & F.col("user_b").isNotNull())
        .select("user_a", "user_b")
        .distinct()
    )


def requested_lists(adjacency: DataFrame, requests: DataFrame) -> DataFrame:
    """The friend lists of the users named in ``requests`` (``user_a, user_b``)."""
    named = requests.select(F.explode(F.array("user_a", "user_b")).alias("user_id")).distinct()
    return adjacency.join(named, "user_id", "left_semi")


def request_hits(adjacency: DataFrame, requests: DataFrame) -> DataFrame:
    """``user_a, user_b, friend_id``: one row per shared friend of a request.

    Only the shorter of the two lists is exploded; each of its ids is kept
    when the other user lists it too (a semi join on (user, friend)).
    """
    adjacency = requested_lists(adjacency, requests)
    sizes = adjacency.select("user_id", F.size("friends").alias("n"))
    sa = sizes.select(F.col("user_id").alias("user_a"), F.col("n").alias("n_a"))
    sb = sizes.select(F.col("user_id").alias("user_b"), F.col("n").alias("n_b"))
    sized = split_join(split_join(requests, sa, "user_a", "left"), sb, "user_b", "left")
    a_short = F.coalesce("n_a", F.lit(0)) <= F.coalesce("n_b", F.lit(0))
    probe = sized.select(
        "user_a",
        "user_b",
        F.when(a_short, F.col("user_a")).otherwise(F.col("user_b")).alias("s"),
        F.when(a_short, F.col("user_b")).otherwise(F.col("user_a")).alias("t"),
    )
    lists = adjacency.select(F.col("user_id").alias("s"), "friends")
    candidates = split_join(probe, lists, "s").select("user_a", "user_b", "t", F.explode("friends").alias("f"))
    listings = friend_edges(adjacency).select(F.col("user_id").alias("t"), F.col("friend_id").alias("f"))
    return candidates.join(listings, ["t", "f"], "left_semi").select(
        "user_a", "user_b", F.col("f").alias("friend_id")
    )


def mutual_for_requests(adjacency: DataFrame, requests: DataFrame) -> DataFrame:
    """Shared friends of each requested (user_a, user_b), friends or not.

    ``requests`` must hold distinct, non-null ``user_a, user_b``. One row per
    request in the order asked; ``mutual`` is [] when either user is unknown
    and the whole list when both ids are the same user.
    """
    hits = request_hits(adjacency, requests).select("user_a", "user_b", F.array("friend_id").alias("m"))
    every = requests.select("user_a", "user_b", _empty().alias("m"))
    return (
        every.unionByName(hits)
        .groupBy("user_a", "user_b")
        .agg(F.array_sort(F.flatten(F.collect_list("m"))).alias("mutual"))
    )


def mutual_friends_between(adjacency: DataFrame, requests: DataFrame) -> DataFrame:
    """Shared friends of every distinct requested ordered pair (raw requests)."""
    return mutual_for_requests(adjacency, clean_requests(requests))


def mutual_friends_selected(adjacency: DataFrame, requests: DataFrame) -> DataFrame:
    """Shared friends of requested pairs that are adjacent, empty answers kept.

    Requests are taken as unordered pairs (user_a < user_b), answered once;
    a request naming one user twice, or two users who are not adjacent,
    gives no row.
    """
    asked = (
        requests.where(F.col("user_a").isNotNull() & F.col("user_b").isNotNull())
        .where(F.col("user_a") != F.col("user_b"))
        .select(
            F.least("user_a", "user_b").alias("user_a"), F.greatest("user_a", "user_b").alias("user_b")
        )
        .distinct()
    )
    # A pair is adjacent when either user lists the other: probe both directions
    # against the listings instead of building every adjacent pair.
    probes = asked.select(
        "user_a",
        "user_b",
        F.explode(
            F.array(
                F.struct(F.col("user_a").alias("t"), F.col("user_b").alias("f")),
                F.struct(F.col("user_b").alias("t"), F.col("user_a").alias("f")),
            )
        ).alias("p"),
    ).select("user_a", "user_b", "p.t", "p.f")
    listings = friend_edges(requested_lists(adjacency, asked)).select(
        F.col("user_id").alias("t"), F.col("friend_id").alias("f")
    )
    wanted = probes.join(listings, ["t", "f"], "left_semi").select("user_a", "user_b").distinct()
    return mutual_for_requests(adjacency, wanted)


def mutual_friend_ids(adjacency: DataFrame, user_a: int, user_b: int) -> DataFrame:
    """``friend_id`` rows present in both users' lists (distinct)."""
    return friends_of(adjacency, user_a).intersect(friends_of(adjacency, user_b))
