"""Birthday reminders around leap days and the turn of the year."""

from __future__ import annotations

import datetime as dt

import pytest

from friendgraph.operators.profiles import friend_birthday_reminders


@pytest.mark.parametrize(
    "as_of, expected",
    [
        (dt.date(2023, 2, 25), [(2, dt.date(2023, 3, 1), 23), (3, dt.date(2023, 3, 1), 22)]),
        (dt.date(2024, 2, 24), [(2, dt.date(2024, 2, 29), 24), (3, dt.date(2024, 3, 1), 23)]),
        (dt.date(2021, 12, 28), [(4, dt.date(2022, 1, 2), 1)]),
        (dt.date(2020, 12, 29), []),
    ],
)
def test_birthdays_in_the_week(spark, as_of, expected):
    # Made-up people: a leap-day birth, one on 1 March (stored twice), one in early January.
    born = [(2, dt.date(2000, 2, 29)), (3, dt.date(2001, 3, 1)), (3, dt.date(2001, 3, 1)), (4, dt.date(2021, 1, 2)), (5, None)]
    profiles = spark.createDataFrame([(u, f"name {u}", d) for u, d in born], "user_id bigint, name string, dob date")
    adjacency = spark.createDataFrame([(1, [1, 2, 3, 4, 5])], "user_id bigint, friends array<bigint>")
    rows = friend_birthday_reminders(adjacency, profiles, as_of).collect()
    assert sorted((r.friend_id, r.birthday, r.turns) for r in rows if r.user_id == 1) == expected
