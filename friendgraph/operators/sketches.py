"""Approximate answers from mergeable sketches.

* Degree quantiles: ``percentile_approx`` (Greenwald-Khanna summaries merged
  across partitions) with a rank error far below one percent.
* Distinct users per day: HyperLogLog++ (``approx_count_distinct``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUANTILES = (0.5, 0.9, 0.99, 0.999)


def degree_quantiles(degrees: DataFrame, quantiles=QUANTILES, accuracy: int = 10_000) -> DataFrame:
    """``q, degree``: a degree some user has, within 1/accuracy in rank."""
    qs = [float(q) for q in quantiles]
    return degrees.agg(F.percentile_approx("degree", qs, accuracy).alias("p")).select(
        F.posexplode("p").alias("i", "degree")
    ).select(
        F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("i") + 1).alias("q"),
        F.col("degree").cast("int").alias("degree"),
    )


def daily_active_users(clean_events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """``day, active_estimate``: distinct users taking part in a change each UTC day."""
    ids = clean_events.select(
        F.to_date("event_time").alias("day"), F.explode(F.array("user_id", "friend_id")).alias("uid")
    )
    return ids.groupBy("day").agg(F.approx_count_distinct("uid", rsd).cast("double").alias("active_estimate"))
