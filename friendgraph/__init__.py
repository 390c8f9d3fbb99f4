"""friendgraph: friend-graph analytics on Apache Spark.

The main entry points, all lazy DataFrame transformations:

* parsing: :func:`parse_adjacency`, :func:`read_adjacency`,
  :func:`parse_profiles`, :func:`read_profiles`;
* mutual friends: :func:`mutual_friends`, :func:`mutual_friends_selected`,
  :func:`mutual_friends_between`, :func:`mutual_friend_ids`;
* profiles: :func:`mutual_friend_profiles`, :func:`user_ages`,
  :func:`oldest_friend_age`, :func:`top_by_oldest_friend`;
* reports: :func:`write_report` with the layouts in
  :mod:`friendgraph.functions.report`.

Per-query functions over a folder of raw tables live in
:mod:`friendgraph.plans`, streaming jobs in :mod:`friendgraph.streaming`.
"""

from friendgraph.operators.graph import friend_edges, friend_pairs, friends_of, symmetrized_adjacency
from friendgraph.operators.mutual import (
    mutual_friend_ids,
    mutual_friends,
    mutual_friends_between,
    mutual_friends_legacy,
    mutual_friends_selected,
)
from friendgraph.operators.profiles import (
    mutual_friend_profiles,
    oldest_friend_age,
    profiles_for,
    top_by_oldest_friend,
    user_ages,
)
from friendgraph.sources.adjacency import adjacency_rejects, parse_adjacency, read_adjacency
from friendgraph.sources.profiles import parse_profiles, profile_rejects, read_profiles

__all__ = [
    "adjacency_rejects",
    "friend_edges",
    "friend_pairs",
    "friends_of",
    "mutual_friend_ids",
    "mutual_friend_profiles",
    "mutual_friends",
    "mutual_friends_between",
    "mutual_friends_legacy",
    "mutual_friends_selected",
    "oldest_friend_age",
    "parse_adjacency",
    "parse_profiles",
    "profile_rejects",
    "profiles_for",
    "read_adjacency",
    "read_profiles",
    "symmetrized_adjacency",
    "top_by_oldest_friend",
    "user_ages",
]
