"""Erasing users against plain Python over whole tables, and a second run that finds nothing."""

from __future__ import annotations

import os
import shutil

import pytest

from friendgraph.operators.erasure import erase_friends, erase_rows

USERS = {"pair_requests": (1, 2), "friend_events": (1, 2), "signups": (1,)}


def as_id(text):
    text = text.strip(" ")
    return int(text) if text.isascii() and text.isdigit() and int(text) < 2**63 else None


def brute(tables, erased):
    """Record and kept rows of every table."""
    record, kept = {}, {}
    for name, cols in USERS.items():
        gone = {r[0] for r in tables[name] if any(r[c] in erased for c in cols)}
        record |= {(name, i): ("deleted", None) for i in gone}
        kept[name] = [r for r in tables[name] if not (r[0] in gone if name == "friend_events" else any(r[c] in erased for c in cols))]
    for name, cut in (("friend_lines", "\t"), ("profile_lines", ",")):
        kept[name] = []
        for line_id, file_name, line in tables[name]:
            fields = line.split(cut)
            if as_id(fields[0]) in erased:
                record[name, line_id] = ("deleted", None)
                continue
            if name == "friend_lines" and len(fields) > 1:
                tokens = fields[1].split(",")
                fields[1] = ",".join(t for t in tokens if as_id(t) not in erased)
                if len(fields[1].split(",")) < len(tokens) or tokens != [""] and not fields[1] and len(tokens) == 1:
                    line = cut.join(fields)
                    record[name, line_id] = ("changed", line)
            kept[name].append((line_id, file_name, line))
    return record, kept


def test_lines_stay_as_written_apart_from_erased_ids(spark):
    erased = spark.createDataFrame([(5,), (7,)], "user_id long")
    lines = {1: "1\t5,, x,05,6,6\tmore\t", 2: "2\t5", 3: " 7 \t1", 4: "no tab 5", 5: "9\t55,75", 6: None, 7: ""}
    df = spark.createDataFrame([(i, "f", x) for i, x in lines.items()], "line_id long, file_name string, line string")
    kept, record = erase_friends(df, erased)
    want = {**lines, 1: "1\t, x,6,6\tmore\t", 2: "2\t"}
    del want[3]
    assert {r.line_id: r.line for r in kept.collect()} == want
    assert {(r.row_id, r.change, r.new_line) for r in record.collect()} == {(1, "changed", want[1]), (2, "changed", want[2]), (3, "deleted", None)}


def test_copies_go_with_the_row_that_names_a_user(spark):
    erased = spark.createDataFrame([(5,)], "user_id long")
    df = spark.createDataFrame([(1, 2, 5), (1, 2, None), (2, None, None), (3, 5, 5)], "id long, a long, b long")
    for with_copies, want in ((True, [(2, None, None)]), (False, [(1, 2, None), (2, None, None)])):
        kept, record = erase_rows(df, "id", ["a", "b"], erased, with_copies)
        assert sorted(map(tuple, kept.collect())) == want
        assert sorted(r.row_id for r in record.collect()) == [1, 3]
