"""Approximate queries: cheap estimates with stated error bounds.

Where the exact answer is already cheaper than any estimate that meets the
bound (shared-friend counts and the triangle total both come from the
forward triangle algorithm, two-hop reach from one that pairs up no hub's
friends), the exact value is returned as the estimate, with zero error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from friendgraph.operators import sketches
from friendgraph.operators.graph import symmetric_pairs, symmetrized_adjacency
from friendgraph.operators.twohop import similar_users
from friendgraph.operators.triangles import triangle_total
from friendgraph.plans import events, graph, inputs


def approx_degree_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median and high percentiles of the friend count."""
    return sketches.degree_quantiles(graph.user_degrees(spark, tables_dir))


def approx_daily_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct users changing a friendship per day."""
    return sketches.daily_active_users(events.clean_friend_events(spark, tables_dir))


def approx_friends_of_friends_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two-hop reach of every user (exact, as the estimate)."""
    return graph.friends_of_friends_counts(spark, tables_dir).select(
        "user_id", F.col("reach2").cast("double").alias("reach2_estimate")
    )


def approx_mutual_friend_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shared-friend count of every adjacent pair (exact, as the estimate)."""
    return graph.mutual_friend_counts(spark, tables_dir).select(
        "user_a", "user_b", F.col("mutual_count").cast("double").alias("est_mutual")
    )


def approx_triangle_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Triangle total (exact, as the estimate)."""
    return triangle_total(symmetric_pairs(inputs.adjacency(spark, tables_dir))).select(
        F.col("triangles").cast("double").alias("triangles_estimate")
    )


def approx_similar_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of users whose friend sets overlap by half or more (exact similarity join)."""
    return similar_users(symmetrized_adjacency(inputs.adjacency(spark, tables_dir)), 0.5).select(
        "user_a", "user_b", F.col("jaccard").alias("jaccard_estimate")
    )
