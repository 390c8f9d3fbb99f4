"""Erase users from stored tables, and tell which rows that deletes or changes.

Rows are found by joins with the erased ids, so neither the requests nor a
long friend list has to fit one task's lookup. Every function returns the kept
rows and a record of ``row_id, change, new_line``, one row for each id whose
rows were deleted or changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from friendgraph.functions.ids import to_id
from friendgraph.operators.joins import split_join

DELETED = "deleted"
CHANGED = "changed"


def erased_users(requests: DataFrame) -> DataFrame:
    """Distinct ``user_id`` values that ask to be erased; null names nobody."""
    return requests.select("user_id").where(F.col("user_id").isNotNull()).distinct()


def _marked(rows: DataFrame, user, erased: DataFrame) -> DataFrame:
    """``rows`` with ``_named``: whether the ``user`` column is an erased id (never null)."""
    known = erased.select(F.col("user_id").alias("_user"), F.lit(True).alias("_hit"))
    found = split_join(rows.withColumn("_user", user), known, "_user", "left")
    before = F.col("_named") if "_named" in rows.columns else F.lit(False)
    return found.withColumn("_named", before | F.coalesce("_hit", F.lit(False))).drop("_user", "_hit")


def _record(ids: DataFrame, id_col: str, change: str) -> DataFrame:
    return ids.select(F.col(id_col).alias("row_id"), F.lit(change).alias("change"), F.lit(None).cast("string").alias("new_line")).distinct()


def erase_rows(table: DataFrame, id_col: str, user_cols: list[str], erased: DataFrame, with_copies: bool = False) -> tuple[DataFrame, DataFrame]:
    """Delete the rows that name an erased user in any of ``user_cols``.

    ``with_copies`` also deletes the other rows that share the id of such a row.
    """
    marked = table
    for c in user_cols:
        marked = _marked(marked, F.col(c), erased)
    gone = marked.where("_named").select(id_col).distinct()
    kept = split_join(table, gone, id_col, "left_anti") if with_copies else marked.where("not _named")
    return kept.select(*table.columns), _record(gone, id_col, DELETED)


def erase_lines(lines: DataFrame, separator: str, erased: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Delete the raw lines (``line_id``, ``line``) whose first field is the id of an erased user."""
    marked = _marked(lines, to_id(F.trim(F.get(F.split("line", separator, -1), 0))), erased)
    return marked.where("not _named").select(*lines.columns), _record(marked.where("_named"), "line_id", DELETED)


def erase_friends(lines: DataFrame, erased: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Delete erased users' own friend lines, and take them out of the lists of others.

    The tokens that stay, unusable and empty ones too, stay as written.
    """
    others, deleted = erase_lines(lines, "\t", erased)
    others = others.withColumn("_line", F.xxhash64("line"))
    fields = F.split("line", "\t", -1)
    tokens = F.split(F.get(fields, 1), ",", -1)
    listed = others.select("line_id", "_line", F.posexplode(tokens).alias("at", "token"))
    hits = _marked(listed, to_id(F.trim("token")), erased).where("_named")
    # A list of places is no longer than its line.
    hits = hits.groupBy("line_id", "_line").agg(F.collect_set("at").alias("_gone"))
    left = F.array_except(F.sequence(F.lit(0), F.size(tokens) - 1), "_gone")
    friends = F.array_join(F.transform(left, lambda i: F.get(tokens, i)), ",")
    shorter = F.array_join(F.transform(fields, lambda f, i: F.when(i == 1, friends).otherwise(f)), "\t")
    edited = others.join(hits, ["line_id", "_line"], "left").withColumn("_new", F.when(F.col("_gone").isNotNull(), shorter))
    changed = edited.where("_new is not null").groupBy(F.col("line_id").alias("row_id")).agg(F.lit(CHANGED).alias("change"), F.min("_new").alias("new_line"))
    kept = edited.withColumn("line", F.coalesce("_new", "line")).select(*lines.columns)
    return kept, deleted.unionByName(changed)
