"""Friends that two users share when they become friends, for short and long lists."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from friendgraph.operators.events import shared_friends_at_add


def brute(lists, log):
    lists, out = {u: set(f) for u, f in lists.items()}, {}
    for time, event, user, friend, action in sorted(log):
        of = [lists.setdefault(x, set()) for x in (user, friend)]
        if action == "add":
            out[event] = sorted((of[0] & of[1]) - {user, friend})
        for x, y in ((0, friend), (1, user)):
            (of[x].add if action == "add" else of[x].discard)(y)
    return out


@pytest.mark.parametrize("long_list", [0, 12, 1_000])
def test_equals_replaying_the_log(spark, long_list):
    rng = random.Random(5)
    lists = {u: sorted(rng.sample(range(14), rng.randint(1, 6))) for u in range(12)}
    start = dt.datetime(2024, 1, 1)
    log = []
    for event in range(400):
        # User 0 takes part in many events, and several events share a moment.
        user = 0 if rng.random() < 0.3 else rng.randrange(16)
        friend = rng.choice([x for x in range(16) if x != user])
        log.append((start + dt.timedelta(minutes=rng.randrange(150)), event, user, friend, rng.choice(["add", "add", "remove"])))
    adjacency = spark.createDataFrame([*lists.items()], "user_id long, friends array<long>")
    clean = spark.createDataFrame(log, "event_time timestamp_ntz, event_id long, user_id long, friend_id long, action string")
    got = shared_friends_at_add(adjacency, clean, long_list=long_list).collect()
    assert {r.event_id: r.mutual for r in got} == brute(lists, log) and len(got) == len({r.event_id for r in got})
