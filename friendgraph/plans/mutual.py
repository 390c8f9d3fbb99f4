"""Mutual-friend queries over the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from friendgraph.operators import mutual as ops
from friendgraph.operators.graph import friend_edges as _friend_edges
from friendgraph.operators.graph import friendship_pairs as _friendship_pairs
from friendgraph.operators.graph import friends_of
from friendgraph.plans import inputs


def friend_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per listed friendship direction."""
    return _friend_edges(inputs.adjacency(spark, tables_dir))


def friendship_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every friendship once as an unordered pair of two different users."""
    return _friendship_pairs(inputs.adjacency(spark, tables_dir))


def friends_of_user(spark: SparkSession, tables_dir: str, user_id: int = inputs.DEFAULT_USER) -> DataFrame:
    """The distinct friends listed for one user."""
    return friends_of(inputs.adjacency(spark, tables_dir), user_id)


def mutual_friend_ids(
    spark: SparkSession,
    tables_dir: str,
    user_a: int = inputs.DEFAULT_USER,
    user_b: int = inputs.DEFAULT_OTHER_USER,
) -> DataFrame:
    """Friends two given users share, one row each."""
    return ops.mutual_friend_ids(inputs.adjacency(spark, tables_dir), user_a, user_b)


def mutual_friends_adjacent_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shared friends of every adjacent pair; pairs sharing nobody left out."""
    return ops.mutual_friends(inputs.adjacency(spark, tables_dir), keep_empty=False)


def mutual_friends_adjacent_pairs_with_empty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shared friends of every adjacent pair, empty answers kept as []."""
    return ops.mutual_friends(inputs.adjacency(spark, tables_dir), keep_empty=True)


def mutual_friends_adjacent_pairs_legacy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The legacy all-pairs answers, quirks included, for comparison with past reports."""
    return ops.mutual_friends_legacy(inputs.adjacency(spark, tables_dir))


def mutual_friends_listed_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shared friends of requested pairs who are friends."""
    return ops.mutual_friends_selected(
        inputs.adjacency(spark, tables_dir), inputs.requests(spark, tables_dir)
    )


def mutual_friends_between_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shared friends of every requested ordered pair, friends or not."""
    return ops.mutual_friends_between(
        inputs.adjacency(spark, tables_dir), inputs.requests(spark, tables_dir)
    )


_PAIRS_SQL = inputs.PARSED_INPUTS_SQL + """
, pairs AS (
  SELECT DISTINCT least(user_id, friend_id) AS user_a, greatest(user_id, friend_id) AS user_b
  FROM listings WHERE user_id <> friend_id
), pair_mutual AS (
  SELECT p.user_a, p.user_b,
         list_sort(list_intersect(coalesce(x.friends, []::BIGINT[]), coalesce(y.friends, []::BIGINT[]))) AS mutual
  FROM pairs p
  LEFT JOIN adjacency x ON x.user_id = p.user_a
  LEFT JOIN adjacency y ON y.user_id = p.user_b
)
"""

FRIEND_EDGES_SQL = inputs.PARSED_INPUTS_SQL + "SELECT user_id, friend_id FROM listings"

FRIENDSHIP_PAIRS_SQL = _PAIRS_SQL + "SELECT user_a, user_b FROM pairs"

FRIENDS_OF_USER_SQL = inputs.PARSED_INPUTS_SQL + f"""
SELECT DISTINCT friend_id FROM listings WHERE user_id = {inputs.DEFAULT_USER}
"""

MUTUAL_FRIEND_IDS_SQL = inputs.PARSED_INPUTS_SQL + f"""
SELECT friend_id FROM listings WHERE user_id = {inputs.DEFAULT_USER}
INTERSECT
SELECT friend_id FROM listings WHERE user_id = {inputs.DEFAULT_OTHER_USER}
"""

MUTUAL_FRIENDS_ADJACENT_PAIRS_SQL = _PAIRS_SQL + "SELECT * FROM pair_mutual WHERE len(mutual) > 0"

MUTUAL_FRIENDS_ADJACENT_PAIRS_WITH_EMPTY_SQL = _PAIRS_SQL + "SELECT * FROM pair_mutual"

MUTUAL_FRIENDS_ADJACENT_PAIRS_LEGACY_SQL = inputs.PARSED_INPUTS_SQL + """
, keyed AS (
  SELECT CASE WHEN CAST(user_id AS VARCHAR) <= CAST(friend_id AS VARCHAR) THEN user_id ELSE friend_id END AS ka,
         CASE WHEN CAST(user_id AS VARCHAR) <= CAST(friend_id AS VARCHAR) THEN friend_id ELSE user_id END AS kb,
         user_id AS lister
  FROM listings
), lists AS (
  SELECT k.ka, k.kb, a.friends FROM keyed k JOIN adjacency a ON a.user_id = k.lister
), reduced AS (
  SELECT ka, kb,
         CASE WHEN count(*) = 1 THEN first(friends)
              ELSE list_intersect(min(friends), max(friends)) END AS m
  FROM lists GROUP BY ka, kb
)
SELECT ka AS user_a, kb AS user_b, list_sort(list_distinct(m)) AS mutual FROM reduced WHERE len(m) > 0
"""

_REQUESTS_SQL = """
, reqs AS (
  SELECT DISTINCT user_a, user_b FROM pair_requests WHERE user_a IS NOT NULL AND user_b IS NOT NULL
), req_mutual AS (
  SELECT r.user_a, r.user_b,
         list_sort(list_intersect(coalesce(x.friends, []::BIGINT[]), coalesce(y.friends, []::BIGINT[]))) AS mutual
  FROM reqs r
  LEFT JOIN adjacency x ON x.user_id = r.user_a
  LEFT JOIN adjacency y ON y.user_id = r.user_b
)
"""

MUTUAL_FRIENDS_BETWEEN_USERS_SQL = inputs.PARSED_INPUTS_SQL + _REQUESTS_SQL + "SELECT * FROM req_mutual"

MUTUAL_FRIENDS_LISTED_PAIRS_SQL = _PAIRS_SQL + _REQUESTS_SQL + """
SELECT DISTINCT least(r.user_a, r.user_b) AS user_a, greatest(r.user_a, r.user_b) AS user_b, p.mutual
FROM reqs r JOIN pair_mutual p
  ON p.user_a = least(r.user_a, r.user_b) AND p.user_b = greatest(r.user_a, r.user_b)
"""
