"""Top-k selections that never gather a whole group into one task.

* ``top_k``: a global ranking cut to k rows. ``orderBy(...).limit(k)``
  plans as ``TakeOrderedAndProject``: every partition keeps its own best k
  and only those reach the final task, so no global sort happens.
* ``top_k_per_group``: k best rows per group with ``row_number() <= k``.
  Spark inserts a partial ``WindowGroupLimit`` before the shuffle, so even a
  group holding a third of all rows ships only k rows per map partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str | None = None) -> DataFrame:
    """The first ``k`` rows by ``order`` (ties must be broken inside ``order``).

    With ``rank_col`` the rows get their 1-based position in that order.
    """
    best = df.orderBy(*order).limit(k)
    if rank_col is None:
        return best
    # At most k rows remain, so numbering them in one window is bounded.
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def top_k_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, rank_col: str = "rank"
) -> DataFrame:
    """The best ``k`` rows of every group, numbered 1..k in ``rank_col``."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)
