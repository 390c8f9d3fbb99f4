"""Reply trees as training conversations.

A thread is a tree of messages. Its paths from the first message to a last
reply are found by joining the messages' links with themselves, each round
following twice as many links; texts only join the paths that are chosen.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from friendgraph.llm.common import map_arrow, saved
from friendgraph.operators.topk import top_k_per_group

START, END = "<|im_start|>", "<|im_end|>\n"


def escape(text: str) -> str:
    """Put a backslash into every ``<|``, and one more into those that have some."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    """The text that :func:`escape` was given."""
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def write_chat(turns: Iterable[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The marked-up conversation of ``turns`` (role, text), and where the assistant's texts stand in it."""
    parts, spans, size = [], [], 0
    for role, text in turns:
        head = f"{START}{escape(role.replace('%', '%25').replace(chr(10), '%0A'))}\n"
        body = escape(text)
        if role == "assistant":
            spans.append((size + len(head), size + len(head) + len(body)))
        parts += [head, body, END]
        size += len(head) + len(body) + len(END)
    return "".join(parts), spans


def read_chat(chat: str) -> list[tuple[str, str]]:
    """The turns of a marked-up conversation."""
    turns = [turn[len(START) :].partition("\n") for turn in chat.split(END)[:-1]]
    return [(unescape(role).replace("%0A", "\n").replace("%25", "%"), unescape(text)) for role, _, text in turns]


def turns_as_replies(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Messages and links (see :func:`format_threads`) of conversations whose rows answer one another by ``turn``.

    Rows with a null turn come first. Different rows of one turn follow each
    other in a fixed order; equal rows are one message, whose rows all stay.
    """
    ids = F.xxhash64("turn", "role", "text")
    rows = conversations.select(F.col("conv_id").alias("thread"), ids.alias("message"), "turn", "role", "text")
    order = Window.partitionBy("thread").orderBy("turn", "role", "message")
    links = rows.select("thread", "message", "turn", "role").distinct().withColumn("reply_to", F.lag("message").over(order))
    return rows.select("thread", "message", "role", "text"), links.select("thread", "message", "reply_to", F.lit(1.0).alias("score"))


def best_paths(links: DataFrame, branches: int = 1) -> DataFrame:
    """``thread, branch, position, message`` of the best paths of every thread.

    ``links`` has ``thread, message, reply_to`` and ``score``; messages that
    reply to nothing known begin a path. A path's score is the sum of its messages';
    the ``branches`` highest are chosen, ties going to the longer path and then
    the smaller last message. Of rows that share a message the highest count.
    Messages without a thread or an id are left out, and so are those that
    reply, directly or not, to a circle of replies.
    """
    one = links.where("thread is not null and message is not null").groupBy("thread", "message").agg(F.max("reply_to").alias("up"), F.max("score").alias("score"))
    one = saved(one, "messages")
    known = one.select("thread", F.col("message").alias("up"), F.lit(True).alias("known"))
    first = one.join(known, ["thread", "up"], "left").select(
        "thread", "message", F.when(F.col("known"), F.col("up")).alias("up"), F.coalesce("score", F.lit(0.0)).alias("score"), F.lit(1).cast("long").alias("depth")
    )
    # The n-th table links messages to the one 2^n before them and sums up what lies between.
    steps, size = [saved(first, "replies")], one.count()
    done = steps[0].where("up is null")
    while 2 ** len(steps) <= 2 * size and not steps[-1].where("up is not null").isEmpty():
        own = steps[-1].where("up is not null")
        before = done.unionByName(own).toDF("thread", "up", "next", "more", "further")
        score, depth = F.col("score") + F.col("more"), F.col("depth") + F.col("further")
        joined = own.join(before, ["thread", "up"]).select("thread", "message", F.col("next").alias("up"), score.alias("score"), depth.alias("depth"))
        steps.append(saved(joined, "replies"))
        done = done.unionByName(steps[-1].where("up is null"))
    answered = steps[0].select("thread", F.col("up").alias("message"))
    last = done.join(answered, ["thread", "message"], "left_anti")
    chosen = top_k_per_group(last, ["thread"], [F.desc("score"), F.desc("depth"), F.asc("message")], branches)
    places = saved(chosen.select("thread", F.col("rank").alias("branch"), F.col("depth").alias("position"), "message"), "places")
    for n in reversed(range(len(steps) - 1)):
        further = places.where(F.col("position") > 2**n).join(steps[n].select("thread", "message", "up"), ["thread", "message"])
        places = saved(places.unionByName(further.select("thread", "branch", (F.col("position") - 2**n).alias("position"), F.col("up").alias("message"))), "places")
    return places


def format_threads(messages: DataFrame, links: DataFrame, branches: int = 1) -> DataFrame:
    """``thread, branch, chat, learnt``: the best paths of every thread, each as one marked-up conversation.

    ``messages`` has ``thread, message, role`` and ``text`` (null: empty);
    rows that share a message follow each other. :func:`best_paths` tells how
    ``links`` make paths. ``learnt`` lists where the assistant's texts
    start and end in ``chat``, in code points: the loss mask for training. Marks
    inside texts are escaped, so that nothing written can end a turn.
    """

    def write(threads, branch, turns):
        chats = [write_chat((t["role"] or "", t["text"] or "") for t in rows) for rows in turns.to_pylist()]
        spans = [[{"start": start, "end": end} for start, end in spans] for _, spans in chats]
        yield {"thread": threads, "branch": branch, "chat": [chat for chat, _ in chats], "learnt": spans}

    turns = F.array_sort(F.collect_list(F.struct("position", "role", "text"))).alias("turns")
    placed = messages.select("thread", "message", "role", "text").join(best_paths(links, branches), ["thread", "message"])
    kind = links.schema["thread"].dataType.simpleString()
    schema = f"thread {kind}, branch int, chat string, learnt array<struct<start: long, end: long>>"
    return map_arrow(placed.groupBy("thread", "branch").agg(turns), write, schema)


def read_chats(chats: DataFrame) -> DataFrame:
    """``thread, branch, turns, answers, chars`` read back from :func:`format_threads`.

    ``turns`` are the roles and texts as they were, ``answers`` is all text
    under the loss mask, and ``chars`` is the length of the marked-up conversation.
    """

    def read(threads, branch, texts, learnt):
        texts = texts.to_pylist()
        turns = [[{"role": role, "text": text} for role, text in read_chat(chat)] for chat in texts]
        answers = ["".join(unescape(chat[s["start"] : s["end"]]) for s in spans) for chat, spans in zip(texts, learnt.to_pylist())]
        yield {"thread": threads, "branch": branch, "turns": turns, "answers": answers, "chars": [len(chat) for chat in texts]}

    kind = chats.schema["thread"].dataType.simpleString()
    schema = f"thread {kind}, branch int, turns array<struct<role: string, text: string>>, answers string, chars long"
    return map_arrow(chats.select("thread", "branch", "chat", "learnt"), read, schema)
