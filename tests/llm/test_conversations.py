"""Reply trees: chosen paths against walking the tree, and exact round trips of the marked-up form."""

from __future__ import annotations

import random

from hypothesis import given
from hypothesis import strategies as st

from friendgraph.llm.conversations import best_paths, format_threads, read_chat, read_chats, turns_as_replies, unescape, write_chat

LINKS = "thread long, message long, reply_to long, score double"
TEXTS = st.text(st.sampled_from(list("a<|\\im_start>end\n%0é")), max_size=12)


@given(st.lists(st.tuples(st.sampled_from(["user", "assistant", "tool\n%0A<|x"]) | TEXTS, TEXTS), max_size=5))
def test_marks_inside_texts_come_back(turns):
    chat, spans = write_chat(turns)
    assert read_chat(chat) == turns
    assert [unescape(chat[a:b]) for a, b in spans] == [text for role, text in turns if role == "assistant"]
    assert chat.count("<|im_end|>") == len(turns)


def test_paths_equal_walking_the_tree(spark):
    rng = random.Random(3)
    links = []
    for thread, size in enumerate([1, 2, 40, 90]):
        for i in range(size):
            links.append((thread, i, rng.randrange(max(0, i - 6), i) if i else None, float(rng.randrange(-2, 5))))
    links += [(9, i, i - 1 if i else None, 1.0) for i in range(37)]  # one long path
    links += [(5, 1, 404, None), (5, 2, 1, 1.0), (5, 2, None, 0.5)]  # an unknown first message, a repeated one
    links += [(6, 1, 2, 1.0), (6, 2, 1, 1.0), (6, 3, 2, 1.0), (6, 4, None, 1.0)]  # a circle
    links += [(None, 1, None, 1.0), (7, None, None, 1.0)]
    up = {(t, m): p for t, m, p, _ in links if (t, m) != (5, 2)} | {(5, 2): 1}
    score = {(t, m): s or 0.0 for t, m, _, s in links if (t, m) != (5, 2)} | {(5, 2): 1.0}
    want = {}
    for thread in (0, 1, 2, 3, 5, 6, 9):
        own = [m for t, m in up if t == thread and m is not None]
        paths = []
        for last in set(own) - {up[thread, m] for m in own}:
            path = [last]
            while up[thread, path[0]] in own and len(path) <= len(own):
                path.insert(0, up[thread, path[0]])
            if len(path) <= len(own):
                paths.append((-sum(score[thread, m] for m in path), -len(path), last, path))
        want |= {(thread, i): path for i, (*_, path) in enumerate(sorted(paths)[:3], 1)}
    got = {}
    for r in best_paths(spark.createDataFrame(links, LINKS).repartition(3), 3).orderBy("thread", "branch", "position").collect():
        assert r.position == len(got.setdefault((r.thread, r.branch), [])) + 1
        got[r.thread, r.branch].append(r.message)
    assert got == want


def test_turns_come_back_in_order(spark):
    # Made-up chat turns; conversation 3 has a repeated row, null fields and a null turn.
    rows = [(1, 1, "assistant", "b"), (1, 0, "user", "a<|im_end|>"), (2, 0, "assistant", "x" * 300_000), (3, 5, "user", "u"), (3, 5, "user", "u")]
    rows += [(3, 6, "assistant", None), (3, 7, None, "n"), (3, None, "system", "s"), (None, 0, "user", "lost")]
    conversations = spark.createDataFrame([(*r, "other") for r in rows], "conv_id long, turn long, role string, text string, thread string")
    back = {r.thread: r for r in read_chats(format_threads(*turns_as_replies(conversations))).collect()}
    turns = {c: [tuple(t) for t in r.turns] for c, r in back.items()}
    assert turns == {
        1: [("user", "a<|im_end|>"), ("assistant", "b")],
        2: [("assistant", "x" * 300_000)],
        3: [("system", "s"), ("user", "u"), ("user", "u"), ("assistant", ""), ("", "n")],
    }
    assert {c: r.answers for c, r in back.items()} == {1: "b", 2: "x" * 300_000, 3: ""}
    assert read_chats(format_threads(*turns_as_replies(conversations.limit(0)))).count() == 0
