"""Sign-ups by existing users against comparing every sign-up with every profile."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from friendgraph.operators.accounts import DETAILS, _keys, existing_accounts, halves
from friendgraph.plans import profiles
from friendgraph.sources.profiles import classify_profile_lines
from friendgraph.sources.tables import read_profile_lines, read_table
from tests.conftest import data_root


def near(a, b) -> bool:
    if a is None or b is None:
        return False
    if isinstance(a, dt.date):
        return a == b
    a, b = sorted((a.lower().strip(), b.lower().strip()), key=len)
    if not a or len(b) - len(a) > 1:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + (len(a) == len(b)) :] == b[i + 1 :]


def brute(signups, known):
    out = {}
    for signup, user, *new in signups:
        for existing, *old in known:
            agreeing = sum(map(near, new, old))
            if agreeing >= 4 and user != existing:
                out[signup, existing] = max(agreeing, out.get((signup, existing), 0))
    return out


def answers(df):
    rows = [tuple(r) for r in df.collect()]
    assert len({r[:2] for r in rows}) == len(rows)
    return {r[:2]: r[2] for r in rows}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_equals_comparing_all(spark, folder):
    tables_dir = os.path.join(data_root(), folder)
    signups = [tuple(r) for r in read_table(spark, tables_dir, "signups").collect()]
    lines = classify_profile_lines(read_profile_lines(spark, tables_dir)).where("user_id is not null").collect()
    known = [(r.user_id, *r.line.split(",")[1:5], r.dob) for r in lines]
    want = brute(signups, known)
    assert want and answers(profiles.signups_by_existing_users(spark, tables_dir)) == want


def test_each_detail_may_disagree_or_be_missing(spark):
    # Made-up people; every record differs from the first in the way its comment says.
    day = dt.date(1980, 2, 29)
    base = ("Zo\u00eb", "Smith", "12 Elm Road", "Ostor", day)
    signups = [
        (1, 100, *base),
        (2, 101, " ZOE ", "Smth", "12 Elm Roads", "Astor", day),  # one character in every text
        (3, 102, *base[:4], None),  # no date
        (4, 103, *base[:4], dt.date(1999, 1, 1)),  # another date
        (5, 104, "Zo\u00eb", " ", "12 Elm Road", "Ostor", day),  # blank last name
        (6, 105, "Zo\u00eb", "Smith", None, "Ostor", day),  # no street
        (7, 106, "Ann", "Smith", "99 Oak Lane", "Ostor", day),  # two details differ
        (8, 1, *base),  # the account itself
        (9, 107, None, None, None, None, None),
    ]
    known = [(1, *base), (1, *base), (2, "Zo\u00eb", "Jones", "12 Elm Road", "Ostor", day), (3, None, None, None, None, None)]
    texts = ", ".join(f"{c} {'date' if c == 'birth_date' else 'string'}" for c in DETAILS)
    new = spark.createDataFrame(signups, f"signup_id long, user_id long, {texts}")
    old = spark.createDataFrame(known, f"user_id long, {texts}")
    got = answers(existing_accounts(new, old))
    assert got == brute(signups, known)
    assert {s for s, u in got if u == 1} == {1, 2, 3, 4, 5, 6}


def test_long_names_stand_under_few_keys_that_are_never_broadcast(spark, capsys):
    # Made-up people.
    day = dt.date(1980, 2, 29)
    base = ("Anna", "Featherstonehaugh", "1234 Upper Elm Tree Road", "Ostor", day)
    people = spark.createDataFrame([(1, 100, *base)], "signup_id long, user_id long, first_name string, last_name string, street string, city string, birth_date date")
    assert _keys(people.select("signup_id", *DETAILS), "signup_id").count() <= 125
    known = people.select((people.user_id + 1).alias("user_id"), *DETAILS)
    found = existing_accounts(people, known)
    found.explain()
    joins = [line for line in capsys.readouterr().out.splitlines() if "Join [key#" in line]
    assert joins and all("SortMergeJoin" in line for line in joins)
    assert answers(found) == {(1, 101): 5}


def test_halves_meet_after_any_change_of_one_character(spark):
    text = "elm 7"
    changed = {text[:i] + c + text[j:] for i in range(len(text) + 1) for c in ("", "x") for j in (i, i + 1)}
    pairs = spark.createDataFrame([(text, x) for x in changed] + [("a", ""), ("a", "b"), ("ab", "b")], "a string, b string")
    assert pairs.where(~F.arrays_overlap(halves(F.col("a")), halves(F.col("b")))).collect() == []
