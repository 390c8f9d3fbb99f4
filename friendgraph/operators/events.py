"""The friendship change log: cleaning, rejects, and merging into the friend lists.

Events are redelivered (copies share ``event_id``), arrive late, and say
``add``/``remove`` in assorted spellings. Each event id is reduced to its
earliest-ingested copy in one aggregation; events are applied per unordered
pair, where the last event in event time (then event id) decides, so arrival
order never matters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from friendgraph.operators.graph import friend_edges, friendship_pairs, listed_pairs
from friendgraph.operators.joins import split_join
from friendgraph.session import checkpointed

ADD = "add"
REMOVE = "remove"
NULL_FRIEND = "null_friend"
SELF = "self"
BAD_ACTION = "bad_action"


def normalized_action(action: Column) -> Column:
    """Action with surrounding white space removed, lower-cased."""
    return F.lower(F.regexp_replace(action, r"^\s+|\s+\z", ""))


def reject_reason(df: DataFrame) -> Column:
    """Why an event cannot be applied (null when it can); first match wins."""
    return (
        F.when(F.col("friend_id").isNull(), F.lit(NULL_FRIEND))
        .when(F.col("user_id") == F.col("friend_id"), F.lit(SELF))
        .when(~normalized_action(F.col("action")).isin(ADD, REMOVE), F.lit(BAD_ACTION))
    )


def first_copies(events: DataFrame) -> DataFrame:
    """One row per event id, with ``first_ingest_time`` of its earliest copy.

    Copies agree on every field except ``ingest_time``, but a producer may
    have lost ``friend_id`` in some copies; the id any copy carries is kept.
    """
    earliest = F.min(F.struct("ingest_time", "user_id", "action", "event_time"))
    return (
        events.groupBy("event_id")
        .agg(earliest.alias("e"), F.max("friend_id").alias("friend_id"))
        .select(
            "event_id",
            "e.user_id",
            "friend_id",
            "e.action",
            "e.event_time",
            F.col("e.ingest_time").alias("first_ingest_time"),
        )
    )


def classify_events(events: DataFrame) -> DataFrame:
    """First copies with ``reason`` (null for applicable events)."""
    firsts = first_copies(events)
    return firsts.withColumn("reason", reject_reason(firsts))


def clean_events_from(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNull()).select(
        "event_id",
        "user_id",
        "friend_id",
        normalized_action(F.col("action")).alias("action"),
        "event_time",
        "first_ingest_time",
    )


def rejects_from(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNotNull()).select(
        "event_id", "user_id", "friend_id", "action", "event_time", "reason"
    )


def clean_friend_events(events: DataFrame) -> DataFrame:
    """One typed row per applicable event id."""
    return clean_events_from(classify_events(events))


def friend_event_rejects(events: DataFrame) -> DataFrame:
    """One row per event id that cannot be applied, with the reason."""
    return rejects_from(classify_events(events))


def last_event_per_pair(clean: DataFrame) -> DataFrame:
    """``user_a < user_b, last_action, last_time, last_id`` per pair with events."""
    last = F.max(F.struct("event_time", "event_id", "action"))
    return (
        clean.select(
            F.least("user_id", "friend_id").alias("user_a"),
            F.greatest("user_id", "friend_id").alias("user_b"),
            "event_time",
            "event_id",
            "action",
        )
        .groupBy("user_a", "user_b")
        .agg(last.alias("l"))
        .select(
            "user_a",
            "user_b",
            F.col("l.action").alias("last_action"),
            F.col("l.event_time").alias("last_time"),
            F.col("l.event_id").alias("last_id"),
        )
    )


def apply_pair_states(adjacency: DataFrame, pair_states: DataFrame) -> DataFrame:
    """Friend lists after applying each pair's final state to the snapshot.

    ``pair_states`` holds ``user_a, user_b, last_action``. Listings of pairs
    with a state are replaced (both directions for ``add``, none for
    ``remove``); all other listings, one-sided and self ones included, stay.
    """
    listings = friend_edges(adjacency).select(
        "user_id",
        "friend_id",
        F.least("user_id", "friend_id").alias("user_a"),
        F.greatest("user_id", "friend_id").alias("user_b"),
    )
    kept = listings.join(pair_states.select("user_a", "user_b"), ["user_a", "user_b"], "left_anti").select(
        "user_id", "friend_id"
    )
    added = (
        pair_states.where(F.col("last_action") == ADD)
        .select(
            F.explode(
                F.array(
                    F.struct(F.col("user_a").alias("user_id"), F.col("user_b").alias("friend_id")),
                    F.struct(F.col("user_b").alias("user_id"), F.col("user_a").alias("friend_id")),
                )
            ).alias("e")
        )
        .select("e.user_id", "e.friend_id")
    )
    return (
        kept.unionByName(added)
        .groupBy("user_id")
        .agg(F.array_sort(F.collect_list("friend_id")).alias("friends"))
    )


def apply_friend_events(adjacency: DataFrame, events: DataFrame) -> DataFrame:
    """Friend lists at the end of the change log (raw events are cleaned first)."""
    return apply_pair_states(adjacency, last_event_per_pair(clean_friend_events(events)))


def friendship_net_changes(adjacency: DataFrame, events: DataFrame) -> DataFrame:
    """Pairs whose friendship status differs between snapshot and log end.

    Only pairs with events can change, so only they are compared.
    """
    states = last_event_per_pair(clean_friend_events(events))
    before = listed_pairs(adjacency).select("user_a", "user_b", F.lit(True).alias("was_friend"))
    joined = states.join(before, ["user_a", "user_b"], "left")
    was = F.coalesce("was_friend", F.lit(False))
    now = F.col("last_action") == ADD
    return joined.where(was != now).select(
        "user_a", "user_b", F.when(now, F.lit("added")).otherwise(F.lit("removed")).alias("change")
    )


def friendship_periods(adjacency: DataFrame, clean: DataFrame) -> DataFrame:
    """``user_a < user_b, started_at, ended_at``: every unbroken period of friendship.

    ``started_at`` is null for friendships of the snapshot, ``ended_at`` for
    those that last to the end of the log. Of a pair's events at one moment,
    that with the largest id counts. The table answers who were friends at any
    moment t: periods with ``started_at`` null or <= t and ``ended_at`` null or > t.
    """
    snapshot = friendship_pairs(adjacency).select(
        "user_a", "user_b", F.lit(None).cast("timestamp_ntz").alias("event_time"), F.lit(ADD).alias("action")
    )
    moments = (
        clean.groupBy(
            F.least("user_id", "friend_id").alias("user_a"),
            F.greatest("user_id", "friend_id").alias("user_b"),
            "event_time",
        )
        .agg(F.max_by("action", "event_id").alias("action"))
    )
    return _unbroken(snapshot.unionByName(moments), ["user_a", "user_b"])


def _unbroken(changes: DataFrame, keys: list[str]) -> DataFrame:
    """``keys, started_at, ended_at``: from each ``add`` that changes something to the next ``remove``.

    ``changes`` has ``event_time`` (null for the snapshot) and ``action``.
    """
    # The snapshot's null time sorts first.
    w = Window.partitionBy(*keys).orderBy("event_time")
    before = F.coalesce(F.lag("action").over(w), F.lit(REMOVE))
    return (
        changes.withColumn("before", before)
        .where(F.col("action") != F.col("before"))
        .withColumn("ended_at", F.lead("event_time").over(w))
        .where(F.col("action") == ADD)
        .select(*keys, F.col("event_time").alias("started_at"), "ended_at")
    )


def listing_periods(adjacency: DataFrame, clean: DataFrame) -> DataFrame:
    """``user_id, friend_id, started_at, ended_at``: when each user's list held each friend.

    One-sided listings of the snapshot stay one-sided until an event on the
    two users, and users may list themselves. Times are those of
    :func:`friendship_periods`.
    """
    snapshot = friend_edges(adjacency).select(
        "user_id", "friend_id", F.lit(None).cast("timestamp_ntz").alias("event_time"), F.lit(ADD).alias("action")
    )
    both_ways = clean.unionByName(
        clean.withColumns({"user_id": F.col("friend_id"), "friend_id": F.col("user_id")})
    )
    moments = both_ways.groupBy("user_id", "friend_id", "event_time").agg(F.max_by("action", "event_id").alias("action"))
    return _unbroken(snapshot.unionByName(moments), ["user_id", "friend_id"])


def mutual_friends_at_request(periods: DataFrame, requests: DataFrame) -> DataFrame:
    """``request_id, user_a, user_b, requested_at, mutual``: whom both users listed when asked.

    ``periods`` are those of :func:`listing_periods`. Each request starts from
    the user with fewer of them and looks its friends up in the other's, so a
    hub's list is only read for requests between hubs. Copies of a request are
    answered once; those that lack a user aren't answered.
    """
    asked = requests.where("user_a IS NOT NULL AND user_b IS NOT NULL").dropDuplicates(["request_id"])
    sizes = periods.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    sized = asked
    for side in ("a", "b"):
        own = sizes.select(F.col("user_id").alias(f"user_{side}"), F.col("n").alias(f"n_{side}"))
        sized = split_join(sized, own, f"user_{side}", "left")
    a_first = F.coalesce("n_a", F.lit(0)) <= F.coalesce("n_b", F.lit(0))
    probe = sized.select(
        "request_id",
        "requested_at",
        F.when(a_first, F.col("user_a")).otherwise(F.col("user_b")).alias("user_id"),
        F.when(a_first, F.col("user_b")).otherwise(F.col("user_a")).alias("other"),
    )
    listed_then = F.expr(
        "(started_at IS NULL OR started_at <= requested_at) AND (ended_at IS NULL OR ended_at > requested_at)"
    )
    candidates = probe.join(periods, "user_id").where(listed_then).select("request_id", "requested_at", "other", "friend_id")
    shared = candidates.join(periods.withColumnRenamed("user_id", "other"), ["other", "friend_id"]).where(listed_then)
    found = shared.groupBy("request_id").agg(F.array_sort(F.collect_list("friend_id")).alias("mutual"))
    return asked.join(found, "request_id", "left").select(
        "request_id", "user_a", "user_b", "requested_at", F.coalesce("mutual", F.array().cast("array<bigint>")).alias("mutual")
    )


def requests_leading_to_friendship(periods: DataFrame, requests: DataFrame, hours: int = 168) -> DataFrame:
    """``request_id, user_a, user_b, requested_at, became_friends_at`` of requests on users who weren't friends then.

    ``became_friends_at`` is the first start of a friendship of the two within
    ``hours`` after the request, null without one. ``periods`` are those of
    :func:`friendship_periods`. Copies of a request are answered once.
    """
    asked = requests.where("user_a IS NOT NULL AND user_b IS NOT NULL AND user_a <> user_b").dropDuplicates(["request_id"])
    pair = [F.least("user_a", "user_b").alias("low"), F.greatest("user_a", "user_b").alias("high")]
    keyed = asked.select(*pair, "request_id", "user_a", "user_b", "requested_at")
    friends_then = F.expr(
        "(started_at IS NULL OR started_at <= requested_at) AND (ended_at IS NULL OR ended_at > requested_at)"
    )
    soon = F.expr(f"started_at > requested_at AND started_at <= requested_at + INTERVAL '{hours}' HOUR")
    known = periods.select(F.col("user_a").alias("low"), F.col("user_b").alias("high"), "started_at", "ended_at", F.lit(True).alias("known"))
    return (
        keyed.join(known, ["low", "high"], "left")
        .groupBy("request_id", "user_a", "user_b", "requested_at")
        .agg(
            F.count_if(F.col("known") & friends_then).alias("friends_then"),
            F.min(F.when(soon, F.col("started_at"))).alias("became_friends_at"),
        )
        .where(F.col("friends_then") == 0)
        .drop("friends_then")
    )


def activity_sessions(clean: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Bursts of each user's events, with at most ``gap_minutes`` between one and the next.

    Returns ``user_id, session_start, session_end, adds, removes, friends``.
    Events of one stretch of ``gap_minutes`` always belong together, so only
    these stretches are put in order, which are few even for a user with most
    of all events.
    """
    gap = gap_minutes * 60_000_000
    since = F.expr("timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', event_time)")
    events = clean.select("user_id", "friend_id", "action", "event_time", F.floor(since / gap).alias("stretch"))
    stretches = events.groupBy("user_id", "stretch").agg(F.min("event_time").alias("first"), F.max("event_time").alias("last"))
    in_order = Window.partitionBy("user_id").orderBy("stretch")
    before = stretches.withColumn("before", F.lag("last").over(in_order))
    new = F.coalesce(F.expr(f"timestampdiff(MICROSECOND, before, first) > {gap}"), F.lit(True))
    starts = before.withColumn("start", F.when(new, F.col("first")))
    sessions = starts.select("user_id", "stretch", F.last("start", ignorenulls=True).over(in_order).alias("session_start"))
    return (
        events.join(sessions, ["user_id", "stretch"])
        .groupBy("user_id", "session_start")
        .agg(
            F.max("event_time").alias("session_end"),
            F.count_if(F.col("action") == ADD).alias("adds"),
            F.count_if(F.col("action") == REMOVE).alias("removes"),
            F.count_distinct("friend_id").alias("friends"),
        )
    )


def friendship_survival_by_state(periods: DataFrame, clean: DataFrame, profiles: DataFrame) -> DataFrame:
    """Kaplan-Meier estimate of how many new friendships of each state outlast each number of days.

    Takes the ``periods`` of :func:`friendship_periods` that began within the
    log; those without an end count as lasting to its latest event, without
    ending there. A period counts once in every state of either user. Returns
    ``state, days, ended, at_risk, surviving`` for the days on which any ended.
    """
    states = (
        profiles.where(F.col("state").isNotNull()).groupBy("user_id").agg(F.collect_set("state").alias("states"))
    )
    lasted = F.expr("timestampdiff(MICROSECOND, started_at, coalesce(ended_at, log_end))") / F.lit(86_400_000_000)
    new = (
        periods.where(F.col("started_at").isNotNull())
        .withColumn("log_end", clean.agg(F.max("event_time")).scalar())
        .select("user_a", "user_b", F.floor(lasted).cast("int").alias("days"), F.col("ended_at").isNotNull().alias("over"))
    )
    for side in ("a", "b"):
        own = states.select(F.col("user_id").alias(f"user_{side}"), F.col("states").alias(f"states_{side}"))
        new = split_join(new, own, f"user_{side}", "left")
    none = F.array().cast("array<string>")
    every = F.array_union(F.coalesce("states_a", none), F.coalesce("states_b", none))
    counts = (
        new.select(F.explode(every).alias("state"), "days", "over")
        .groupBy("state", "days")
        .agg(F.count_if("over").alias("ended"), F.count(F.lit(1)).alias("n"))
    )
    from_day = Window.partitionBy("state").orderBy(F.desc("days"))
    to_day = Window.partitionBy("state").orderBy("days")
    return (
        counts.withColumn("at_risk", F.sum("n").over(from_day))
        .where(F.col("ended") > 0)
        .withColumn("surviving", F.product(1 - F.col("ended") / F.col("at_risk")).over(to_day))
        .select("state", "days", "ended", "at_risk", "surviving")
    )


def late_friend_events(clean: DataFrame, threshold_seconds: int = 3600) -> DataFrame:
    """Events first ingested more than ``threshold_seconds`` after they happened."""
    delay = F.expr("timestampdiff(MICROSECOND, event_time, first_ingest_time)") / F.lit(1_000_000.0)
    return clean.select("event_id", "event_time", "first_ingest_time", delay.alias("delay_seconds")).where(
        F.col("delay_seconds") > threshold_seconds
    )


def friend_activity_by_user(clean: DataFrame) -> DataFrame:
    """Adds, removes and latest event time per acting user."""
    return clean.groupBy("user_id").agg(
        F.count(F.when(F.col("action") == ADD, 1)).alias("adds"),
        F.count(F.when(F.col("action") == REMOVE, 1)).alias("removes"),
        F.max("event_time").alias("last_event_time"),
    )


def _listed_before_event(period: str = "") -> str:
    """Condition that a period by event covers the state just before the event of the row."""
    at = "struct(event_time, event_id)"
    return f"({period}started_at IS NULL OR {period}started_at < {at}) AND ({period}ended_at IS NULL OR {period}ended_at >= {at})"


def shared_friends_at_add(adjacency: DataFrame, clean: DataFrame, long_list: int = 1_000) -> DataFrame:
    """For every add event, the friends the two users had in common just before it.

    The lists at event e are the snapshot with every earlier event (by event
    time, then event id) applied. They follow from the periods in which each
    list held each friend. An event visits the periods of one user, takes along
    the friends of that moment as one array, and keeps those whom the other
    user listed then too. Users with more than ``long_list`` periods are too
    large for that: friends of the other user are looked up in theirs one by one.
    """
    adds = clean.where(F.col("action") == ADD).select("event_id", "user_id", "friend_id", "event_time")
    periods = checkpointed(_listing_periods_by_event(adjacency, clean))
    long = F.broadcast(periods.groupBy("user_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > long_list))
    for side in ("user_id", "friend_id"):
        own = long.select(F.col("user_id").alias(side), F.col("n").alias(f"n_{side}"))
        adds = adds.join(own, side, "left")
    user_first = F.coalesce("n_user_id", F.lit(0)) <= F.coalesce("n_friend_id", F.lit(0))
    adds = adds.select(
        "event_id",
        "user_id",
        "friend_id",
        "event_time",
        F.when(user_first, F.col("user_id")).otherwise(F.col("friend_id")).alias("first"),
        F.when(user_first, F.col("friend_id")).otherwise(F.col("user_id")).alias("second"),
        F.coalesce("n_user_id", "n_friend_id").isNotNull().alias("any_long"),
    )
    answer = ["event_id", "user_id", "friend_id", "event_time"]
    none = F.array().cast("array<bigint>")

    short_lists = (
        periods.join(long, "user_id", "left_anti")
        .groupBy("user_id")
        .agg(F.collect_list(F.struct("friend_id", "started_at", "ended_at")).alias("periods"))
    )
    found = adds.where(~F.col("any_long"))
    for side in ("first", "second"):
        # No user here has many events, so there are no hot keys to split.
        found = found.join(short_lists.select(F.col("user_id").alias(side), F.col("periods").alias(f"of_{side}")), side, "left")
        listed = f"{_listed_before_event('p.')} AND p.friend_id NOT IN (user_id, friend_id)"
        found = found.withColumn(f"of_{side}", F.expr(f"transform(filter(of_{side}, p -> {listed}), p -> p.friend_id)"))
    shared = F.array_sort(F.coalesce(F.array_intersect("of_first", "of_second"), none))
    among_short = found.select(*answer, shared.alias("mutual"))

    probes = adds.where("any_long")
    theirs = periods.select(F.col("user_id").alias("first"), F.col("friend_id").alias("f"), "started_at", "ended_at")
    candidates = (
        split_join(probes, theirs, "first")
        .where(_listed_before_event())
        .where("f NOT IN (user_id, friend_id)")
        .select("event_id", "event_time", "second", "f")
    )
    others = periods.join(long, "user_id", "left_semi").select(
        F.col("user_id").alias("second"), F.col("friend_id").alias("f"), "started_at", "ended_at"
    )
    hits = candidates.join(others, ["second", "f"]).where(_listed_before_event()).groupBy("event_id").agg(F.array_sort(F.collect_list("f")).alias("mutual"))
    with_long = probes.join(hits, "event_id", "left").select(*answer, F.coalesce("mutual", none).alias("mutual"))
    return among_short.unionByName(with_long)


def _listing_periods_by_event(adjacency: DataFrame, clean: DataFrame) -> DataFrame:
    """Like :func:`listing_periods`, but a period starts and ends at an event: a struct of its time and id."""
    timed = clean.where(F.col("event_time").isNotNull()).select(
        "user_id", "friend_id", F.struct("event_time", "event_id").alias("event_time"), "action"
    )
    snapshot = friend_edges(adjacency).select(
        "user_id", "friend_id", F.lit(None).cast(timed.schema["event_time"].dataType).alias("event_time"), F.lit(ADD).alias("action")
    )
    back = timed.select(F.col("friend_id").alias("user_id"), F.col("user_id").alias("friend_id"), "event_time", "action")
    return _unbroken(snapshot.unionByName(timed).unionByName(back), ["user_id", "friend_id"])
