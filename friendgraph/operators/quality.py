"""Data-quality summary of a friend-list export: one count per check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from friendgraph.operators.graph import one_sided_friendships
from friendgraph.sources.adjacency import BAD_TOKEN, classify_friend_lines, parse_adjacency


def _checks(df: DataFrame, **values) -> DataFrame:
    """Turn a one-row aggregate into (check, value) rows."""
    return df.agg(
        *[F.coalesce(v, F.lit(0)).cast("bigint").alias(k) for k, v in values.items()]
    ).select(
        F.explode(F.array(*[F.struct(F.lit(k).alias("check"), F.col(k).alias("value")) for k in values])).alias(
            "c"
        )
    ).select("c.check", "c.value")


def graph_quality_report(lines: DataFrame) -> DataFrame:
    """Counts of lines, rejects, dropped tokens, repeats, splits, users, listings, defects."""
    classified = classify_friend_lines(lines)
    rejected = F.col("reason").isNotNull() & (F.col("reason") != BAD_TOKEN)
    line_checks = _checks(
        classified,
        lines=F.count(F.lit(1)),
        unusable_lines=F.count(F.when(rejected, 1)),
        dropped_tokens=F.sum(F.size("bad_tokens")),
        repeated_lines=F.count(F.lit(1)) - F.count_distinct("line"),
    )
    per_user = classified.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_lines")
    )
    split_checks = _checks(per_user, split_users=F.count(F.when(F.col("n_lines") > 1, 1)))
    adjacency = parse_adjacency(lines)
    own = F.array_contains("friends", F.col("user_id"))
    adjacency_checks = _checks(
        adjacency,
        users=F.count(F.lit(1)),
        listings=F.sum(F.size("friends") - F.when(own, 1).otherwise(0)),
        self_listings=F.count(F.when(own, 1)),
    )
    one_sided_checks = _checks(one_sided_friendships(adjacency), one_sided=F.count(F.lit(1)))
    return line_checks.unionByName(split_checks).unionByName(adjacency_checks).unionByName(one_sided_checks)
