"""Parse friend-list text (``user<TAB>friend,friend,...``) into an adjacency table.

The parser is a single projection over the raw lines followed by one
aggregation on ``user_id`` that unions repeated and split lines. It never
explodes the lines into per-friend rows before the shuffle: each line ships
as one array, and Spark's partial aggregation merges a user's lines on the
map side.

Line rules
    * trailing tab characters are removed, then the line is split at tabs;
    * a line is usable with exactly two fields whose first is an id;
    * the second field is split at commas; empty or all-space tokens are
      ignored, other non-id tokens are dropped (and reported).

Reasons, first match wins: ``blank``, ``field_count``, ``bad_user``,
``bad_token`` (usable line that lost at least one token).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from friendgraph.functions.ids import is_id
from friendgraph.sources.tables import read_text_lines

BLANK = "blank"
FIELD_COUNT = "field_count"
BAD_USER = "bad_user"
BAD_TOKEN = "bad_token"


def _stripped() -> Column:
    return F.regexp_replace(F.col("line"), r"\t+\z", "")


def classify_friend_lines(lines: DataFrame) -> DataFrame:
    """Annotate every raw line with its parse outcome.

    Returns ``line_id, file_name, line, reason, user_id, kept, bad_tokens``
    where ``reason`` is null for lines that are used whole, ``kept`` holds
    the friend ids kept from a usable line (in line order, repeats kept) and
    ``bad_tokens`` the dropped tokens exactly as written.
    """
    stripped = _stripped()
    fields = F.split(stripped, "\t", -1)
    n_fields = F.size(fields)
    user_tok = F.trim(F.get(fields, 0))
    two_fields = n_fields == 2
    tokens = F.when(two_fields, F.split(F.get(fields, 1), ",", -1))
    bad = F.coalesce(
        F.filter(tokens, lambda t: (F.trim(t) != "") & ~is_id(F.trim(t))),
        F.array().cast("array<string>"),
    )
    kept = F.transform(
        F.filter(tokens, lambda t: is_id(F.trim(t))),
        lambda t: F.trim(t).try_cast("bigint"),
    )
    usable = two_fields & is_id(user_tok)
    reason = (
        F.when(stripped == "", F.lit(BLANK))
        .when(~two_fields, F.lit(FIELD_COUNT))
        .when(~is_id(user_tok), F.lit(BAD_USER))
        .when(F.size(bad) > 0, F.lit(BAD_TOKEN))
    )
    return lines.select(
        "line_id",
        "file_name",
        "line",
        reason.alias("reason"),
        F.when(usable, user_tok.try_cast("bigint")).alias("user_id"),
        F.when(usable, kept).alias("kept"),
        F.when(reason == BAD_TOKEN, bad)
        .otherwise(F.array().cast("array<string>"))
        .alias("bad_tokens"),
    )


def _fail_on_reject(classified: DataFrame) -> DataFrame:
    """Make any reject raise when the row is evaluated (strict mode)."""
    message = F.concat(
        F.lit("unusable friend line "),
        F.col("line_id").cast("string"),
        F.lit(" ("),
        F.col("reason"),
        F.lit("): "),
        F.col("line"),
    )
    # On the user id, as lines without one are filtered out by it.
    return classified.withColumn(
        "user_id",
        F.when(F.col("reason").isNotNull(), F.raise_error(message).cast("bigint")).otherwise(F.col("user_id")),
    )


def parse_adjacency(lines: DataFrame, strict: bool = False) -> DataFrame:
    """One row per user: ``user_id BIGINT, friends ARRAY<BIGINT>``.

    ``friends`` is the ascending, distinct union of the ids kept from all of
    the user's usable lines, self-listing included. Users with no kept
    friend, and users only listed by others, get no row. With
    ``strict=True`` the job fails on the first unusable line or dropped token.
    """
    classified = classify_friend_lines(lines)
    if strict:
        classified = _fail_on_reject(classified)
    return (
        classified.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("kept")))).alias("friends"))
        .where(F.size("friends") > 0)
    )


def adjacency_rejects(lines: DataFrame) -> DataFrame:
    """Lines that were unusable or lost tokens, each with its reason."""
    return (
        classify_friend_lines(lines)
        .where(F.col("reason").isNotNull())
        .select("line_id", "file_name", "line", "reason", "bad_tokens")
    )


def format_adjacency_lines(adjacency: DataFrame) -> DataFrame:
    """Render an adjacency table back as ``user<TAB>f1,f2,...`` text lines."""
    ids = F.transform(F.array_sort("friends"), lambda x: x.cast("string"))
    return adjacency.select(
        F.concat(F.col("user_id").cast("string"), F.lit("\t"), F.array_join(ids, ",")).alias("value")
    )


def read_adjacency(spark, path: str, strict: bool = False) -> DataFrame:
    """Read friend-list export text files under ``path`` into an adjacency table."""
    return parse_adjacency(read_text_lines(spark, path), strict=strict)
