"""Hand-written rows for the parsing rules and the legacy modes' quirks.

All ids, names, addresses and dates below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from friendgraph.functions import report
from friendgraph.operators import mutual, profiles
from friendgraph.operators.graph import friend_edges, one_sided_friendships, symmetrized_adjacency
from friendgraph.plans.graph import local_clustering_coefficient
from friendgraph.sources.adjacency import adjacency_rejects, format_adjacency_lines, parse_adjacency
from friendgraph.sources.profiles import parse_profiles, profile_rejects
from friendgraph.sources.tables import FRIEND_LINES_SCHEMA

AS_OF = dt.date(2016, 10, 21)

GRAPH = [
    "1\t2,3,9,10",
    "2\t1,3",
    "3\t1,2,",
    "4\t",
    "5",
    "6\t1\tx",
    "7\t1,2",
    "8\t8,11",
    "9\t1,10,10",
    "10\t1,9",
    "11\t8",
]

PROFILES = [
    "1,Ada,x,1 Elm St,Aton,North,x,x,x,10/21/1980",
    "2,Bo,x,2 Oak St,Bton,South,x,x,x,10/22/1980",
    "3,Cy,x,3 Ash St,Cton,East,x,x,x,9/21/1950",
    "7,Di,x,7 Fir St,Dton,West,x,x,x,9/22/1950",
    "8,Ed,x,8 Yew St,Eton,North,x,x,x,12/1/1930",
    "9,Flo,x,9 Bay St,Fton,South,x,x,x,2/29/2000",
    "11,Gus,x,11 Box St,Gton,East,x,x,x,1/5/1990",
]


def lines(spark, texts):
    return spark.createDataFrame(
        [(i, "made-up.txt", t) for i, t in enumerate(texts)], FRIEND_LINES_SCHEMA
    )


@pytest.fixture
def adj(spark):
    return parse_adjacency(lines(spark, GRAPH))


@pytest.fixture
def prof(spark):
    return parse_profiles(lines(spark, PROFILES))


def as_dict(df, key=("user_a", "user_b"), value="mutual"):
    return {tuple(r[k] for k in key): list(r[value]) for r in df.collect()}


def test_unusable_lines_are_dropped_and_lists_cleaned(adj):
    got = {r.user_id: list(r.friends) for r in adj.collect()}
    assert set(got) == {1, 2, 3, 7, 8, 9, 10, 11}
    assert got[3] == [1, 2]
    assert got[9] == [1, 10]
    assert got[8] == [8, 11]
    assert sum(len(v) for v in got.values()) == 17


def test_rejects_name_the_first_failing_rule(spark):
    df = lines(spark, ["", "\t\t", "5", "6\t1\tx", "x\t2", "1\t2,x, 3 ,,y", "u7\t1", "2\t3"])
    got = {r.line: (r.reason, list(r.bad_tokens)) for r in adjacency_rejects(df).collect()}
    assert got == {
        "": ("blank", []),
        "\t\t": ("blank", []),
        "5": ("field_count", []),
        "6\t1\tx": ("field_count", []),
        "x\t2": ("bad_user", []),
        "1\t2,x, 3 ,,y": ("bad_token", ["x", "y"]),
        "u7\t1": ("bad_user", []),
    }


def test_ids_allow_leading_zeros_and_reject_everything_else(spark):
    df = lines(spark, ["1\t2", "01\t3", "1\t007,+4,-5,6.0,٣,99999999999999999999, 8 "])
    got = {r.user_id: list(r.friends) for r in parse_adjacency(df).collect()}
    assert got == {1: [2, 3, 7, 8]}


@pytest.mark.parametrize("line", ["", "7", "1\t2\t3", "x\t2", "1\t2,x"])
def test_strict_mode_fails_on_every_reject(spark, line):
    table = lines(spark, [line, "5\t6"])
    if adjacency_rejects(table).count():
        with pytest.raises(Exception, match="unusable friend line"):
            parse_adjacency(table, strict=True).collect()
    else:  # a user without friends is no fault
        assert [r.user_id for r in parse_adjacency(table, strict=True).collect()] == [5]


def test_clustering_around_a_hub(spark, scratch_dir):
    leaves = ",".join(str(i) for i in range(2, 60_002))
    lines(spark, [f"1\t{leaves}", "2\t3"]).write.parquet(f"{scratch_dir}/friend_lines.parquet")
    got = {r.user_id: r.coefficient for r in local_clustering_coefficient(spark, scratch_dir).collect()}
    assert got == {1: pytest.approx(1 / (60_000 * 59_999 / 2)), 2: 1.0, 3: 1.0}


def test_strict_mode_fails_on_a_bad_token(spark):
    with pytest.raises(PySparkException):
        parse_adjacency(lines(spark, ["1\t2,x"]), strict=True).collect()
    assert [list(r.friends) for r in parse_adjacency(lines(spark, ["1\t2,,3"]), strict=True).collect()] == [[2, 3]]


def test_mutual_friends_default(adj):
    assert as_dict(mutual.mutual_friends(adj)) == {
        (1, 2): [3],
        (1, 3): [2],
        (1, 7): [2],
        (1, 9): [10],
        (1, 10): [9],
        (2, 3): [1],
        (2, 7): [1],
        (8, 11): [8],
        (9, 10): [1],
    }


def test_mutual_friends_legacy_quirks(adj):
    assert as_dict(mutual.mutual_friends_legacy(adj)) == {
        (1, 2): [3],
        (1, 3): [2],
        (1, 7): [1, 2],
        (1, 9): [10],
        (1, 10): [9],
        (2, 3): [1],
        (2, 7): [1, 2],
        (8, 8): [8, 11],
        (10, 9): [1],
        (11, 8): [8],
    }


def test_mutual_with_empty_keeps_every_adjacent_pair(adj):
    got = as_dict(mutual.mutual_friends(adj, keep_empty=True))
    pairs = {(min(u, f), max(u, f)) for u, f in ((r.user_id, r.friend_id) for r in friend_edges(adj).collect()) if u != f}
    assert set(got) == pairs


def test_between_users_keeps_unknown_and_non_adjacent_pairs(spark, adj):
    reqs = spark.createDataFrame([(1, 99), (3, 7), (7, 3), (1, 1), (1, 99)], "user_a bigint, user_b bigint")
    got = as_dict(mutual.mutual_friends_between(adj, reqs))
    assert got == {(1, 99): [], (3, 7): [1, 2], (7, 3): [1, 2], (1, 1): [2, 3, 9, 10]}
    lines_out = {r.value for r in report.format_between(mutual.mutual_friends_between(adj, reqs)).collect()}
    assert "1, 99\t()" in lines_out


def test_listed_pairs_need_adjacency(spark, adj):
    reqs = spark.createDataFrame([(2, 1), (1, 2), (3, 7), (5, 5), (None, 1)], "user_a bigint, user_b bigint")
    assert as_dict(mutual.mutual_friends_selected(adj, reqs)) == {(1, 2): [3]}


def test_profiles_of_shared_friends(spark, adj, prof):
    reqs = spark.createDataFrame([(3, 7), (1, 9)], "user_a bigint, user_b bigint")
    out = {r.value for r in report.format_profiles(profiles.mutual_friend_profiles(adj, prof, reqs)).collect()}
    assert out == {"3 7\t[Ada:10/21/1980, Bo:10/22/1980]", "1 9\t[]"}


def test_ages_correct_and_legacy(prof):
    got = {r.user_id: (r.age, r.age_legacy) for r in profiles.user_ages(prof, AS_OF).collect()}
    assert got == {1: (36, 35), 2: (35, 35), 3: (66, 66), 7: (66, 65), 8: (85, 85), 9: (16, 16), 11: (26, 26)}


def test_oldest_friend_age(adj, prof):
    got = {r.user_id: r.max_friend_age for r in profiles.oldest_friend_age(adj, prof, AS_OF).collect()}
    assert got == {1: 66, 2: 66, 3: 36, 7: 36, 8: 85, 9: 36, 10: 36, 11: 85}


def test_top_k_cuts_before_the_address_join(adj, prof):
    top3 = profiles.top_by_oldest_friend(adj, prof, AS_OF, k=3)
    assert sorted(r.user_id for r in top3.collect()) == [1, 8, 11]
    top8 = profiles.top_by_oldest_friend(adj, prof, AS_OF, k=8)
    assert sorted(r.user_id for r in top8.collect()) == [1, 2, 3, 7, 8, 9, 11]
    text = {r.value for r in report.format_top(top3).collect()}
    assert "(8,(8 Yew St,Eton,North),85.0)" in text


def test_profile_rules(spark):
    rows = [
        "id,first,last,address,city,state,zip,country,user,dob",
        "1,Ada,x,1 Elm St,Aton,North,x,x,x,2/30/1970",
        "2,Bo,x,2 Oak St,Bton,South,x,x,9/1/1980",
        "03,Cy,x,Apt 4, 12 Lane Road,Cton,East,x,x,x,9/21/1950",
        "4,Di,x,4 Fir St,Dton,West,x,x,x,09/05/1950",
    ]
    df = lines(spark, rows)
    got = {r.user_id: (r.street, r.city, r.dob_text, r.dob) for r in parse_profiles(df).collect()}
    assert got[1][3] is None and got[1][2] == "2/30/1970"
    assert 2 not in got
    assert got[3][:2] == ("Apt 4", " 12 Lane Road")
    assert got[4][3] == dt.date(1950, 9, 5)
    reasons = {r.line: r.reason for r in profile_rejects(df).collect()}
    assert reasons[rows[0]] == "bad_user"
    assert reasons[rows[1]] == "bad_date"
    assert reasons[rows[2]] == "too_few_fields"
    with pytest.raises(PySparkException):
        parse_profiles(lines(spark, rows[2:3]), strict=True).collect()


def test_symmetrized_graph_and_one_sided_listings(adj):
    sym = {r.user_id: set(r.friends) for r in symmetrized_adjacency(adj).collect()}
    assert all(u in sym[v] for u, vs in sym.items() for v in vs)
    assert all(u not in vs for u, vs in sym.items())
    one = {(r.user_id, r.friend_id): r.friend_has_line for r in one_sided_friendships(adj).collect()}
    assert one == {(7, 1): True, (7, 2): True}


def test_adjacency_text_round_trip(spark, adj):
    text = format_adjacency_lines(adj)
    again = parse_adjacency(
        text.select(F.monotonically_increasing_id().alias("line_id"), F.lit("t").alias("file_name"), F.col("value").alias("line"))
    )
    assert sorted(map(tuple, adj.collect())) == sorted(map(tuple, again.collect()))
    assert adjacency_rejects(
        text.select(F.lit(0).cast("bigint").alias("line_id"), F.lit("t").alias("file_name"), F.col("value").alias("line"))
    ).count() == 0


SAMPLE_GRAPH = [
    "0\t1,5,20",
    "1\t0,5,20,28193,29826",
    "5\t0,1",
    "20\t0,1,28193",
    "6222\t19263,19272,19280,19281,19282",
    "6245\t28041,28056",
    "19263\t6222,19272",
    "19272\t6222,19263,19280,19281,19282",
    "19280\t6222,19272",
    "19281\t6222,19272",
    "19282\t6222,19272",
    "28041\t6245,28054,28056,28061",
    "28054\t28041,28056",
    "28056\t6245,28041,28054,28061",
    "28061\t28041,28056",
    "28193\t1,20",
    "29826\t1",
]

SAMPLE_ANSWERS = {
    (0, 1): [5, 20],
    (1, 29826): [],
    (20, 28193): [1],
    (6222, 19272): [19263, 19280, 19281, 19282],
    (28041, 28056): [6245, 28054, 28061],
}


def test_sample_pairs_give_the_known_answers(spark):
    adj = parse_adjacency(lines(spark, SAMPLE_GRAPH))
    reqs = spark.createDataFrame(list(SAMPLE_ANSWERS) + [(5, 20)], "user_a bigint, user_b bigint")
    selected = as_dict(mutual.mutual_friends_selected(adj, reqs))
    assert selected == SAMPLE_ANSWERS
    between = as_dict(mutual.mutual_friends_between(adj, reqs))
    assert between == {**SAMPLE_ANSWERS, (5, 20): [0, 1]}
    every = as_dict(mutual.mutual_friends(adj))
    assert {k: v for k, v in every.items() if k in SAMPLE_ANSWERS} == {
        k: v for k, v in SAMPLE_ANSWERS.items() if v
    }
    report_lines = {r.value for r in report.format_pairs(mutual.mutual_friends_selected(adj, reqs)).collect()}
    assert "(1,29826)   " in report_lines and "(0,1)   5,20" in report_lines
