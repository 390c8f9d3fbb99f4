"""Profile-based queries: ages, oldest friends and shared-friend profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from friendgraph.operators import accounts
from friendgraph.operators import profiles as ops
from friendgraph.plans import inputs
from friendgraph.plans.mutual import _PAIRS_SQL, _REQUESTS_SQL
from friendgraph.sources.profiles import classify_profile_lines
from friendgraph.sources.tables import read_profile_lines, read_table


def user_ages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Age of every profile row with a readable birth date, correct and legacy."""
    return ops.user_ages(inputs.profiles(spark, tables_dir), inputs.AS_OF)


def oldest_friend_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Age of each user's oldest profiled friend."""
    return ops.oldest_friend_age(
        inputs.adjacency(spark, tables_dir), inputs.profiles(spark, tables_dir), inputs.AS_OF
    )


def top_users_by_oldest_friend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten users whose oldest friend is oldest, with their addresses."""
    return ops.top_by_oldest_friend(
        inputs.adjacency(spark, tables_dir), inputs.profiles(spark, tables_dir), inputs.AS_OF, k=10
    )


def top_users_by_oldest_friend_legacy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same ranking with the legacy off-by-one-month age rule."""
    return ops.top_by_oldest_friend(
        inputs.adjacency(spark, tables_dir),
        inputs.profiles(spark, tables_dir),
        inputs.AS_OF,
        k=10,
        legacy=True,
    )


def top_users_by_oldest_friend_per_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three users with the oldest friend in each state."""
    return ops.top_by_oldest_friend_per_state(
        inputs.adjacency(spark, tables_dir), inputs.profiles(spark, tables_dir), inputs.AS_OF, k=3
    )


def mutual_friend_profiles(spark: SparkSession, tables_dir: str, strategy: str = "auto") -> DataFrame:
    """Names and birth dates of the friends each requested pair shares."""
    return ops.mutual_friend_profiles(
        inputs.adjacency(spark, tables_dir),
        inputs.profiles(spark, tables_dir),
        inputs.requests(spark, tables_dir),
        strategy=strategy,
    )


def mutual_friend_profiles_broadcast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shared-friend profiles with the in-memory (broadcast) profile join."""
    return mutual_friend_profiles(spark, tables_dir, strategy="broadcast")


def mutual_friend_profiles_shuffle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shared-friend profiles with the reduce-side (sort-merge) profile join."""
    return mutual_friend_profiles(spark, tables_dir, strategy="shuffle")


def mutual_friend_profiles_adjacent_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names and birth dates of the friends every adjacent pair shares."""
    return ops.mutual_friend_profiles_adjacent(
        inputs.adjacency(spark, tables_dir), inputs.profiles(spark, tables_dir)
    )


def profiles_of_friends(spark: SparkSession, tables_dir: str, user_id: int = inputs.DEFAULT_USER) -> DataFrame:
    """Profile rows of one user's friends."""
    return ops.profiles_of_friends(
        inputs.adjacency(spark, tables_dir), inputs.profiles(spark, tables_dir), user_id
    )


def edges_with_friend_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every listing joined to the listed friend's profile rows."""
    return ops.edges_with_friend_profiles(
        inputs.adjacency(spark, tables_dir), inputs.profiles(spark, tables_dir)
    )


def oldest_friend_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's oldest friend, named, with the birth date."""
    return ops.oldest_friend_details(
        inputs.adjacency(spark, tables_dir), inputs.profiles(spark, tables_dir)
    )


def repeated_profile_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users with more than one profile row."""
    return ops.repeated_profile_ids(inputs.profiles(spark, tables_dir))


def friends_missing_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Graph users without a profile."""
    return ops.friends_missing_profiles(
        inputs.adjacency(spark, tables_dir), inputs.profiles(spark, tables_dir)
    )


def friend_birthday_reminders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Friends with a birthday in the coming week, for every user."""
    return ops.friend_birthday_reminders(
        inputs.adjacency(spark, tables_dir), inputs.profiles(spark, tables_dir), inputs.AS_OF
    )


def friendships_between_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How closely the users of every two states are tied by friendship."""
    return ops.friendships_between_states(inputs.adjacency(spark, tables_dir), inputs.profiles(spark, tables_dir))


_M, _D, _Y = inputs.AS_OF.month, inputs.AS_OF.day, inputs.AS_OF.year

_AGES_SQL = inputs.PARSED_INPUTS_SQL + f"""
, ages AS (
  SELECT line_id, user_id, dob,
         CAST({_Y} - year(dob) - CASE WHEN {_M} < month(dob) OR ({_M} = month(dob) AND {_D} < day(dob))
                                     THEN 1 ELSE 0 END AS INTEGER) AS age,
         CAST({_Y} - year(dob) - 1 + CASE WHEN month(dob) < {_M - 1} OR (month(dob) = {_M - 1} AND day(dob) <= {_D})
                                         THEN 1 ELSE 0 END AS INTEGER) AS age_legacy
  FROM profiles WHERE dob IS NOT NULL
), friend_ages AS (
  SELECT l.user_id, a.age, a.age_legacy FROM listings l JOIN ages a ON a.user_id = l.friend_id
), oldest AS (
  SELECT user_id, max(age) AS max_friend_age, max(age_legacy) AS max_friend_age_legacy
  FROM friend_ages GROUP BY user_id
)
"""

USER_AGES_SQL = _AGES_SQL + "SELECT * FROM ages"

OLDEST_FRIEND_AGE_SQL = _AGES_SQL + "SELECT user_id, max_friend_age FROM oldest"

TOP_USERS_BY_OLDEST_FRIEND_SQL = _AGES_SQL + """
, top AS (SELECT user_id, max_friend_age FROM oldest ORDER BY max_friend_age DESC, user_id LIMIT 10)
SELECT t.user_id, p.street, p.city, p.state, t.max_friend_age FROM top t JOIN profiles p USING (user_id)
"""

TOP_USERS_BY_OLDEST_FRIEND_LEGACY_SQL = _AGES_SQL + """
, top AS (SELECT user_id, max_friend_age_legacy AS max_friend_age FROM oldest
          ORDER BY max_friend_age_legacy DESC, user_id LIMIT 10)
SELECT t.user_id, p.street, p.city, p.state, t.max_friend_age FROM top t JOIN profiles p USING (user_id)
"""

TOP_USERS_BY_OLDEST_FRIEND_PER_STATE_SQL = _AGES_SQL + """
, ranked AS (
  SELECT s.state, o.user_id, o.max_friend_age,
         row_number() OVER (PARTITION BY s.state ORDER BY o.max_friend_age DESC, o.user_id) AS rank
  FROM oldest o JOIN (SELECT DISTINCT user_id, state FROM profiles) s USING (user_id)
)
SELECT state, CAST(rank AS INTEGER) AS rank, user_id, max_friend_age FROM ranked WHERE rank <= 3
"""

_DETAILS_SQL = """
, detail_rows AS (
  SELECT user_id AS friend_id, {'friend_id': user_id, 'name': name, 'dob_text': dob_text} AS d FROM profiles
)
"""

MUTUAL_FRIEND_PROFILES_SQL = inputs.PARSED_INPUTS_SQL + _REQUESTS_SQL + _DETAILS_SQL + """
SELECT r.user_a, r.user_b,
       coalesce((SELECT list(dr.d ORDER BY dr.d.friend_id, dr.d.name, dr.d.dob_text)
                 FROM detail_rows dr WHERE list_contains(r.mutual, dr.friend_id)), []) AS details
FROM req_mutual r
"""

MUTUAL_FRIEND_PROFILES_ADJACENT_PAIRS_SQL = _PAIRS_SQL + _DETAILS_SQL + """
SELECT p.user_a, p.user_b,
       coalesce((SELECT list(dr.d ORDER BY dr.d.friend_id, dr.d.name, dr.d.dob_text)
                 FROM detail_rows dr WHERE list_contains(p.mutual, dr.friend_id)), []) AS details
FROM pair_mutual p WHERE len(p.mutual) > 0
"""

PROFILES_OF_FRIENDS_SQL = inputs.PARSED_INPUTS_SQL + f"""
SELECT * FROM profiles WHERE user_id IN (SELECT friend_id FROM listings WHERE user_id = {inputs.DEFAULT_USER})
"""

EDGES_WITH_FRIEND_PROFILES_SQL = inputs.PARSED_INPUTS_SQL + """
SELECT l.user_id, l.friend_id, p.line_id AS profile_line_id, p.name, p.city, p.dob
FROM listings l JOIN profiles p ON p.user_id = l.friend_id
"""

OLDEST_FRIEND_DETAILS_SQL = inputs.PARSED_INPUTS_SQL + """
, candidates AS (
  SELECT l.user_id, p.user_id AS friend_id, p.name, p.dob_text, p.dob,
         row_number() OVER (PARTITION BY l.user_id ORDER BY p.dob, p.user_id, p.line_id) AS rn
  FROM listings l JOIN profiles p ON p.user_id = l.friend_id WHERE p.dob IS NOT NULL
)
SELECT user_id, friend_id, name, dob_text, dob FROM candidates WHERE rn = 1
"""

REPEATED_PROFILE_IDS_SQL = inputs.PARSED_INPUTS_SQL + """
SELECT user_id, count(*) AS profile_rows,
       count(DISTINCT (name, street, city, state, dob_text)) AS distinct_profiles,
       count(DISTINCT (name, street, city, state, dob_text)) > 1 AS conflicting
FROM profiles GROUP BY user_id HAVING count(*) >= 2
"""

FRIENDS_MISSING_PROFILES_SQL = inputs.PARSED_INPUTS_SQL + """
, graph_users AS (
  SELECT user_id FROM adjacency UNION SELECT friend_id FROM listings
)
SELECT g.user_id,
       (SELECT count(*) FROM listings l WHERE l.friend_id = g.user_id AND l.user_id <> g.user_id) AS listed_by,
       g.user_id IN (SELECT user_id FROM adjacency) AS has_line
FROM graph_users g WHERE g.user_id NOT IN (SELECT user_id FROM profiles)
"""

FRIEND_BIRTHDAY_REMINDERS_SQL = inputs.PARSED_INPUTS_SQL + f"""
, friendships AS (
  SELECT user_id, friend_id FROM listings WHERE user_id <> friend_id
  UNION SELECT friend_id, user_id FROM listings WHERE user_id <> friend_id
), week AS (
  SELECT CAST(DATE '{inputs.AS_OF}' + CAST(i AS INTEGER) AS DATE) AS birthday FROM range(7) r(i)
)
SELECT DISTINCT f.user_id, f.friend_id, p.name, w.birthday,
       CAST(year(w.birthday) - year(p.dob) AS INTEGER) AS turns
FROM friendships f JOIN profiles p ON p.user_id = f.friend_id
JOIN week w ON strftime(w.birthday, '%m-%d') = strftime(p.dob, '%m-%d')
WHERE year(w.birthday) > year(p.dob)
"""

FRIENDSHIPS_BETWEEN_STATES_SQL = inputs.PARSED_INPUTS_SQL + """
, members AS (SELECT DISTINCT user_id, state FROM profiles)
, users AS (SELECT state, count(*) AS users FROM members GROUP BY state)
, ties AS (
  SELECT DISTINCT least(l.user_id, l.friend_id) AS a, greatest(l.user_id, l.friend_id) AS b,
         least(s.state, t.state) AS state_a, greatest(s.state, t.state) AS state_b
  FROM listings l JOIN members s ON s.user_id = l.user_id JOIN members t ON t.user_id = l.friend_id
  WHERE l.user_id <> l.friend_id
)
SELECT state_a, state_b, count(*) AS friendships, any_value(u.users) AS users_a, any_value(v.users) AS users_b,
       count(*) / (any_value(u.users)::DOUBLE * any_value(v.users)) AS connectedness
FROM ties JOIN users u ON u.state = state_a JOIN users v ON v.state = state_b
GROUP BY state_a, state_b
"""


def signups_by_existing_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sign-ups by people who already have an account, so that nobody stands in the graph twice."""
    fields = F.split("line", ",", -1)
    known = classify_profile_lines(read_profile_lines(spark, tables_dir)).where(F.col("user_id").isNotNull())
    details = [F.get(fields, i).alias(name) for i, name in enumerate(accounts.TEXTS, 1)]
    return accounts.existing_accounts(
        read_table(spark, tables_dir, "signups"), known.select("user_id", *details, F.col("dob").alias("birth_date"))
    )
