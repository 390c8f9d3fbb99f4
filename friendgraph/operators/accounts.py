"""Find people who sign up again although they already have an account.

Two records are of one person when at least four of five details agree: first
name, last name, street, city and birth date. Texts may differ by one
character. Comparing every sign-up with every profile would be quadratic, so
records only meet when they share a key, and the keys miss no match:

* birth dates agree: of street and last name, at most one disagrees, so the
  date with one of the two is a key;
* they don't: all four texts agree, so street and last name are a key.

Texts that differ by one character have a spelling in common once each may
lose one character, so a text stands in a key with all these spellings. Where
that would make a key for every spelling of two texts, the street stands there
with its halves instead: one character spoils only one of them.

Only ids travel with the keys. The details follow once for every two records
that met.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TEXTS = ["first_name", "last_name", "street", "city"]
DETAILS = [*TEXTS, "birth_date"]


def plain_text(text: Column) -> Column:
    """Lower-case text without surrounding white space; null when nothing is left."""
    bare = F.regexp_replace(F.lower(text), r"^[\s\p{Z}]+|[\s\p{Z}]+$", "")
    return F.when(bare != "", bare)


def spellings(text: Column) -> Column:
    """Hashes of a text and of what is left of it without any one of its characters."""
    shorter = F.transform(
        F.sequence(F.lit(1), F.char_length(text)),
        lambda i: F.xxhash64(F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.char_length(text)))),
    )
    return F.array_distinct(F.concat(F.array(F.xxhash64(text)), shorter))


def halves(text: Column) -> Column:
    """Hashes of a text's two halves; texts that differ by one character at most share one of them.

    Lengths may differ by one, so a text is also halved as if it were one shorter.
    """
    size = F.char_length(text)

    def cut(shorter: int) -> list[Column]:
        least = size - shorter
        head = F.floor(least / 2).cast("int")
        return [
            F.xxhash64(F.lit(0), least, F.substring(text, F.lit(1), head)),
            F.xxhash64(F.lit(1), least, F.substring(text, size - (least - head) + 1, least - head)),
        ]

    return F.array(*cut(0), *cut(1))


def _keys(records: DataFrame, record_id: str) -> DataFrame:
    """``key, record_id``: every key of every record; details that are null give no key."""
    street, last = spellings(F.col("street")), spellings(F.col("last_name"))
    dated = [
        F.transform(street, lambda s: F.xxhash64(F.lit(0), "birth_date", s)),
        F.transform(last, lambda n: F.xxhash64(F.lit(1), "birth_date", n)),
    ]
    parts = F.when(F.col("street").isNotNull(), halves(F.col("street")))
    undated = F.flatten(F.transform(parts, lambda s: F.transform(last, lambda n: F.xxhash64(F.lit(2), s, n))))
    none = F.array().cast("array<bigint>")
    dated = [F.when(F.col("birth_date").isNotNull(), x) for x in dated]
    keys = F.concat(*[F.coalesce(x, none) for x in [*dated, undated]])
    return records.select(F.explode(F.array_distinct(keys)).alias("key"), record_id)


def existing_accounts(signups: DataFrame, profiles: DataFrame, least: int = 4) -> DataFrame:
    """``signup_id, existing_id, agreeing`` for sign-ups by people who have an account.

    ``signups`` (``signup_id, user_id``) and ``profiles`` (``user_id``) hold the
    five details. ``agreeing`` is the largest number of details, ``least`` (4 or
    5) or more, in which one profile row of the user agrees. Null and blank
    details agree with nothing, and a sign-up never matches its own account.
    """
    if least not in (4, 5):
        raise ValueError("the keys only find records that agree in four or five details")
    details = [*[plain_text(F.col(c)).alias(c) for c in TEXTS], "birth_date"]
    new = signups.select("signup_id", "user_id", *details).distinct()
    old = profiles.select(F.col("user_id").alias("existing_id"), *details).distinct()
    new, old = (
        records.withColumn(name, F.struct(*[F.xxhash64(F.lit(seed), *records.columns) for seed in (0, 1)]))
        for records, name in ((new, "new"), (old, "old"))
    )
    # Records have many keys, so neither side is ever small enough to be broadcast.
    met = _keys(new, "new").join(_keys(old, "old").hint("merge"), "key").select("new", "old").distinct()
    old = old.withColumnsRenamed({c: f"old_{c}" for c in DETAILS})
    agree = [F.levenshtein(F.col(c), F.col(f"old_{c}"), 1) >= 0 for c in TEXTS] + [F.col("birth_date") == F.col("old_birth_date")]
    agreeing = sum((F.coalesce(x.cast("int"), F.lit(0)) for x in agree), F.lit(0))
    return (
        met.join(new, "new")
        .join(old, "old")
        .where(F.col("user_id") != F.col("existing_id"))
        .select("signup_id", "existing_id", agreeing.alias("agreeing"))
        .where(F.col("agreeing") >= least)
        .groupBy("signup_id", "existing_id")
        .agg(F.max("agreeing").alias("agreeing"))
    )
