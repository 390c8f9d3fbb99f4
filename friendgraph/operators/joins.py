"""Join strategies for attaching a lookup table (profiles, ages) to a larger one.

``strategy`` is one of

* ``"auto"``      no hint: Spark picks by statistics and, with adaptive
  execution, converts a sort-merge join to a broadcast join only after the
  shuffled side has been measured below the adaptive broadcast threshold;
* ``"broadcast"`` in-memory join: the lookup side is broadcast only after
  one aggregate pass over it has measured an upper bound of its in-memory
  size under ``max_bytes``; beyond that (or when the planner's estimate is
  already far above it) the join warns and uses the shuffle strategy instead
  of risking executor memory;
* ``"shuffle"``   reduce-side join: both sides are hash-partitioned on the
  key and merged (sort-merge join hint).

All three return the same rows.

:func:`split_join` joins to a lookup that was grouped by the join key. Spark
would reuse that grouping and send each key's rows to one task, however many
they are; the function makes it shuffle both sides for the join, which lets
adaptive execution split hot keys.
"""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STRATEGIES = ("auto", "broadcast", "shuffle")

# Lookup sides estimated above this size are never broadcast.
DEFAULT_MAX_BROADCAST_BYTES = 256 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int | None:
    """Catalyst's size estimate of ``df``'s optimized plan, or None if unknown."""
    try:
        return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes().toString())
    except Exception:
        return None


def measured_bytes(df: DataFrame) -> int:
    """An upper bound of ``df``'s in-memory row size, measured in one pass.

    Each row is counted at 8 bytes of header plus 16 per column, plus the
    length of its JSON text, which covers every string, array and nested
    value it holds.
    """
    per_row = 8 + 16 * len(df.columns)
    text = F.octet_length(F.to_json(F.struct(*[F.col(c) for c in df.columns])))
    row = df.agg(F.count(F.lit(1)).alias("n"), F.sum(text).alias("text")).first()
    return int(row["n"] * per_row + (row["text"] or 0))


def fits_broadcast(df: DataFrame, max_bytes: int = DEFAULT_MAX_BROADCAST_BYTES) -> bool:
    """True only when the measured size of ``df`` is at most ``max_bytes``."""
    estimate = estimated_bytes(df)
    if estimate is not None and estimate > 100 * max_bytes:
        return False
    return measured_bytes(df) <= max_bytes


def with_strategy(
    lookup: DataFrame, strategy: str = "auto", max_bytes: int = DEFAULT_MAX_BROADCAST_BYTES
) -> DataFrame:
    """The lookup side of a join, hinted for ``strategy``."""
    if strategy not in STRATEGIES:
        raise ValueError(f"strategy must be one of {STRATEGIES}, got {strategy!r}")
    if strategy == "broadcast":
        if fits_broadcast(lookup, max_bytes):
            return F.broadcast(lookup)
        warnings.warn(f"lookup side exceeds {max_bytes} bytes: joined by shuffling instead of broadcasting")
        return lookup.hint("merge")
    if strategy == "shuffle":
        return lookup.hint("merge")
    return lookup


def split_join(facts: DataFrame, lookup: DataFrame, on: str, how: str = "inner") -> DataFrame:
    """``facts.join(lookup, on, how)`` whose hot keys adaptive execution can split.

    The key's hash joins as a second key. It changes no match, but a side that
    is only partitioned by ``on`` no longer counts as placed for the join.
    """
    key_hash = F.hash(F.col(on))
    left, right = facts.withColumn("_key_hash", key_hash), lookup.withColumn("_key_hash", key_hash)
    return left.join(right, [on, "_key_hash"], how).drop("_key_hash")


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: str,
    how: str = "inner",
    strategy: str = "auto",
    max_bytes: int = DEFAULT_MAX_BROADCAST_BYTES,
) -> DataFrame:
    """``facts.join(lookup, on, how)`` with the lookup side placed by ``strategy``."""
    placed = with_strategy(lookup, strategy, max_bytes)
    return facts.join(placed, on, how) if strategy == "broadcast" else split_join(facts, placed, on, how)
