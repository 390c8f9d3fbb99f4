"""Text layouts of the legacy reports, as column expressions (``value``).

Ids are written in decimal without leading zeros; lists are joined in the
ascending order the result arrays already carry.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _ids(col: str) -> Column:
    return F.array_join(F.transform(F.col(col), lambda x: x.cast("string")), ",")


def format_pairs(df: DataFrame, keep_keys: bool = False) -> DataFrame:
    """``(a,b)   f1,f2``: pair in parentheses, three spaces, the shared ids.

    ``keep_keys`` also keeps ``user_a, user_b`` (for ordered writing).
    """
    keys = ["user_a", "user_b"] if keep_keys else []
    return df.select(
        *keys,
        F.concat(
            F.lit("("),
            F.col("user_a").cast("string"),
            F.lit(","),
            F.col("user_b").cast("string"),
            F.lit(")   "),
            _ids("mutual"),
        ).alias("value")
    )


def format_between(df: DataFrame) -> DataFrame:
    """``a, b<TAB>(f1,f2)``."""
    return df.select(
        F.concat(
            F.col("user_a").cast("string"),
            F.lit(", "),
            F.col("user_b").cast("string"),
            F.lit("\t("),
            _ids("mutual"),
            F.lit(")"),
        ).alias("value")
    )


def format_profiles(df: DataFrame) -> DataFrame:
    """``a b<TAB>[name:dob, name:dob]`` with names and date texts as loaded."""
    entries = F.transform(F.col("details"), lambda d: F.concat(d["name"], F.lit(":"), d["dob_text"]))
    return df.select(
        F.concat(
            F.col("user_a").cast("string"),
            F.lit(" "),
            F.col("user_b").cast("string"),
            F.lit("\t["),
            F.array_join(entries, ", "),
            F.lit("]"),
        ).alias("value")
    )


def format_top(df: DataFrame, keep_keys: bool = False) -> DataFrame:
    """``(id,(street,city,state),86.0)``: the age as a whole number plus ``.0``."""
    keys = ["user_id"] if keep_keys else []
    return df.select(
        *keys,
        F.concat(
            F.lit("("),
            F.col("user_id").cast("string"),
            F.lit(",("),
            F.col("street"),
            F.lit(","),
            F.col("city"),
            F.lit(","),
            F.col("state"),
            F.lit("),"),
            F.col("max_friend_age").cast("string"),
            F.lit(".0)"),
        ).alias("value")
    )
