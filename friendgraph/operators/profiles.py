"""Profile enrichment: ages, oldest friends and the profiles of shared friends.

Profiles are a lookup keyed by ``user_id`` that is joined to much larger
edge or pair tables. Wherever several profile rows of a friend would only
be reduced again (ages, oldest rows), they are reduced per friend id
*before* the join, so an edge is never multiplied by repeated profiles and
each shuffle carries at most one row per friend. The join placement follows
``strategy`` (see :mod:`friendgraph.operators.joins`). A celebrity friend
makes a hot join key on the edge side; both sides are shuffled for the join,
so adaptive execution can split it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from friendgraph.functions.dates import age_on, legacy_age_on
from friendgraph.operators.graph import friend_edges, friends_of, friendship_pairs, pair_endpoints
from friendgraph.operators.joins import lookup_join, split_join
from friendgraph.operators.mutual import clean_requests, mutual_contributions, request_hits
from friendgraph.operators.topk import top_k, top_k_per_group

DETAIL_STRUCT = "struct<friend_id:bigint,name:string,dob_text:string>"
DETAIL_TYPE = f"array<{DETAIL_STRUCT}>"


def user_ages(profiles: DataFrame, as_of: dt.date) -> DataFrame:
    """``line_id, user_id, dob, age, age_legacy`` for rows with a readable dob."""
    dob = F.col("dob")
    return profiles.where(dob.isNotNull()).select(
        "line_id",
        "user_id",
        "dob",
        age_on(dob, as_of).alias("age"),
        legacy_age_on(dob, as_of).alias("age_legacy"),
    )


def _oldest_age_per_friend(profiles: DataFrame, as_of: dt.date, legacy: bool) -> DataFrame:
    age = legacy_age_on(F.col("dob"), as_of) if legacy else age_on(F.col("dob"), as_of)
    return (
        profiles.where(F.col("dob").isNotNull())
        .groupBy(F.col("user_id").alias("friend_id"))
        .agg(F.max(age).alias("friend_age"))
    )


def oldest_friend_age(
    adjacency: DataFrame,
    profiles: DataFrame,
    as_of: dt.date,
    legacy: bool = False,
    strategy: str = "auto",
) -> DataFrame:
    """``user_id, max_friend_age``: the greatest age among a user's listed friends.

    Self-listing counts; friends without a readable birth date are ignored,
    and a user left with none gives no row.
    """
    ages = _oldest_age_per_friend(profiles, as_of, legacy)
    return (
        lookup_join(friend_edges(adjacency), ages, "friend_id", strategy=strategy)
        .groupBy("user_id")
        .agg(F.max("friend_age").alias("max_friend_age"))
    )


def top_by_oldest_friend(
    adjacency: DataFrame,
    profiles: DataFrame,
    as_of: dt.date,
    k: int = 10,
    legacy: bool = False,
    strategy: str = "auto",
) -> DataFrame:
    """The k users with the oldest friend, joined to their own addresses.

    Ranked by age descending, then user id; the cut comes before the address
    join, so a winner without a profile shortens the result and a winner
    with several profile rows repeats. Only the k winners are broadcast,
    which bounds the broadcast by k rows; the profile table is not shuffled.
    Rows come out ordered by user id.
    """
    ranked = oldest_friend_age(adjacency, profiles, as_of, legacy=legacy, strategy=strategy)
    winners = top_k(ranked, [F.desc("max_friend_age"), F.asc("user_id")], k)
    # At most k winners times their profile rows remain, so the final sort is tiny.
    return (
        profiles.join(F.broadcast(winners), "user_id")
        .select("user_id", "street", "city", "state", "max_friend_age")
        .orderBy("user_id")
    )


def top_by_oldest_friend_per_state(
    adjacency: DataFrame, profiles: DataFrame, as_of: dt.date, k: int = 3
) -> DataFrame:
    """The k users with the oldest friend within each state of their own profiles."""
    ranked = oldest_friend_age(adjacency, profiles, as_of)
    states = profiles.select("user_id", "state").distinct()
    return top_k_per_group(
        ranked.join(states, "user_id"),
        ["state"],
        [F.desc("max_friend_age"), F.asc("user_id")],
        k,
    ).select("state", "rank", "user_id", "max_friend_age")


def _details(profiles: DataFrame) -> DataFrame:
    return profiles.select(
        F.col("user_id").alias("friend_id"),
        F.struct(F.col("user_id").alias("friend_id"), "name", "dob_text").alias("d"),
    )


def _collect_details(rows: DataFrame) -> DataFrame:
    """Group ``user_a, user_b, d`` rows (d may be null) into sorted ``details``."""
    return rows.groupBy("user_a", "user_b").agg(
        F.array_sort(F.collect_list("d")).cast(DETAIL_TYPE).alias("details")
    )


def mutual_friend_profiles(
    adjacency: DataFrame, profiles: DataFrame, requests: DataFrame, strategy: str = "auto"
) -> DataFrame:
    """Name and birth-date text of every shared friend of each requested pair.

    One row per distinct ordered request. Each profile row of a shared friend
    gives one entry (copies included); friends without a profile are left
    out; ``details`` is sorted by (friend_id, name, dob_text) and [] when
    nothing remains.
    """
    reqs = clean_requests(requests)
    hits = request_hits(adjacency, reqs)
    found = lookup_join(hits, _details(profiles), "friend_id", "left", strategy).select(
        "user_a", "user_b", "d"
    )
    every = reqs.select("user_a", "user_b", F.lit(None).cast(DETAIL_STRUCT).alias("d"))
    return _collect_details(every.unionByName(found))


def mutual_friend_profiles_adjacent(
    adjacency: DataFrame, profiles: DataFrame, strategy: str = "auto"
) -> DataFrame:
    """Profiles of the shared friends of every adjacent pair with a shared friend."""
    shared = (
        mutual_contributions(adjacency)
        .select("user_a", "user_b", F.explode("m").alias("friend_id"))
    )
    found = lookup_join(shared, _details(profiles), "friend_id", "left", strategy)
    return _collect_details(found.select("user_a", "user_b", "d"))


def profiles_for(profiles: DataFrame, ids: DataFrame, strategy: str = "auto") -> DataFrame:
    """Profile rows whose ``user_id`` is in ``ids`` (a semi join; rows kept as they are)."""
    return lookup_join(profiles, ids.select("user_id"), "user_id", "left_semi", strategy).select(*profiles.columns)


def profiles_of_friends(
    adjacency: DataFrame, profiles: DataFrame, user_id: int, strategy: str = "auto"
) -> DataFrame:
    """Every profile row of one user's listed friends (semi join)."""
    ids = friends_of(adjacency, user_id).select(F.col("friend_id").alias("user_id"))
    return profiles_for(profiles, ids, strategy)


def edges_with_friend_profiles(adjacency: DataFrame, profiles: DataFrame, strategy: str = "auto") -> DataFrame:
    """Each listing joined to each profile row of the listed friend."""
    prof = profiles.select(
        F.col("user_id").alias("friend_id"), F.col("line_id").alias("profile_line_id"), "name", "city", "dob"
    )
    return lookup_join(friend_edges(adjacency), prof, "friend_id", strategy=strategy).select(
        "user_id", "friend_id", "profile_line_id", "name", "city", "dob"
    )


def oldest_friend_details(adjacency: DataFrame, profiles: DataFrame, strategy: str = "auto") -> DataFrame:
    """Each user's oldest listed friend: earliest dob, then smaller friend id, then line id."""
    best_row = (
        profiles.where(F.col("dob").isNotNull())
        .groupBy(F.col("user_id").alias("friend_id"))
        .agg(F.min(F.struct("dob", "line_id", "name", "dob_text")).alias("p"))
    )
    return (
        lookup_join(friend_edges(adjacency), best_row, "friend_id", strategy=strategy)
        .groupBy("user_id")
        .agg(F.min(F.struct("p.dob", "friend_id", "p.line_id", "p.name", "p.dob_text")).alias("o"))
        .select("user_id", "o.friend_id", "o.name", "o.dob_text", "o.dob")
    )


def repeated_profile_ids(profiles: DataFrame) -> DataFrame:
    """Users with two or more profile rows, telling copies from conflicts."""
    return (
        profiles.groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("profile_rows"),
            F.count_distinct("name", "street", "city", "state", "dob_text").alias("distinct_profiles"),
        )
        .where(F.col("profile_rows") >= 2)
        .select("user_id", "profile_rows", "distinct_profiles", (F.col("distinct_profiles") > 1).alias("conflicting"))
    )


def friends_missing_profiles(adjacency: DataFrame, profiles: DataFrame) -> DataFrame:
    """Graph users (with a line or listed by anyone) that have no profile row."""
    listed = (
        friend_edges(adjacency)
        .select(
            F.col("friend_id").alias("user_id"),
            (F.col("user_id") != F.col("friend_id")).cast("bigint").alias("listed_by"),
            F.lit(False).alias("has_line"),
        )
    )
    own = adjacency.select("user_id", F.lit(0).cast("bigint").alias("listed_by"), F.lit(True).alias("has_line"))
    users = (
        listed.unionByName(own)
        .groupBy("user_id")
        .agg(F.sum("listed_by").alias("listed_by"), F.bool_or("has_line").alias("has_line"))
    )
    return users.join(profiles.select("user_id"), "user_id", "left_anti")


def friend_birthday_reminders(
    adjacency: DataFrame, profiles: DataFrame, as_of: dt.date, days: int = 7
) -> DataFrame:
    """``user_id, friend_id, name, birthday, turns``: friends' birthdays in ``days`` (at most a year) from ``as_of``.

    Either side listing makes a friendship. Someone born on 29 February has
    their birthday on 1 March of a common year. Births themselves are no
    birthdays, and exact copies of a profile remind once.
    """
    dob = F.col("dob")
    turns = age_on(dob, as_of + dt.timedelta(days=days - 1))
    that_year = F.add_months(dob, 12 * F.col("turns"))  # 28 February for a leap day in a common year
    birthdays = (
        profiles.where(turns > age_on(dob, as_of - dt.timedelta(days=1)))
        .withColumn("turns", turns)
        .where(F.col("turns") >= 1)
        .select(
            F.col("user_id").alias("friend_id"),
            "name",
            F.date_add(that_year, F.dayofmonth(dob) - F.dayofmonth(that_year)).alias("birthday"),
            "turns",
        )
        .distinct()
    )
    return lookup_join(pair_endpoints(friendship_pairs(adjacency)), birthdays, "friend_id").select(
        "user_id", "friend_id", "name", "birthday", "turns"
    )


def friendships_between_states(adjacency: DataFrame, profiles: DataFrame) -> DataFrame:
    """Friendships that join every two states, and their share of all pairs of users they could join.

    A user belongs to the states of all their profile rows; a friendship
    counts once for each pair of states it joins. Returns ``state_a <=
    state_b, friendships, users_a, users_b, connectedness``.
    """
    members = profiles.where(F.col("state").isNotNull()).select("user_id", "state").distinct()
    states = members.groupBy("user_id").agg(F.collect_set("state").alias("states"))
    users = members.groupBy("state").agg(F.count(F.lit(1)).alias("users"))
    ends = friendship_pairs(adjacency)
    for side in ("a", "b"):
        ends = split_join(ends, states.select(F.col("user_id").alias(f"user_{side}"), F.col("states").alias(f"states_{side}")), f"user_{side}")

    def joined(s):
        return F.transform("states_b", lambda t: F.struct(F.least(s, t).alias("state_a"), F.greatest(s, t).alias("state_b")))

    ties = ends.select(F.explode(F.array_distinct(F.flatten(F.transform("states_a", joined)))).alias("t"))
    counted = ties.groupBy("t.state_a", "t.state_b").agg(F.count(F.lit(1)).alias("friendships"))
    for side in ("a", "b"):
        counted = counted.join(users.select(F.col("state").alias(f"state_{side}"), F.col("users").alias(f"users_{side}")), f"state_{side}")
    possible = F.col("users_a").cast("double") * F.col("users_b")
    return counted.select("state_a", "state_b", "friendships", "users_a", "users_b", (F.col("friendships") / possible).alias("connectedness"))
