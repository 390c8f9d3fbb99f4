"""Column expressions for user ids written as text.

An id token is one or more ASCII digits, optionally surrounded by spaces,
whose value fits a signed 64-bit integer. Leading zeros are allowed, so
``007`` and ``7`` name the same user. Everything else (signs, decimals,
words, non-ASCII digits, values past 2**63-1) is not an id.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_ASCII_DIGITS = "0123456789"


def is_id(token: Column) -> Column:
    """True when ``token`` (already trimmed of spaces) is a valid id.

    The digit test deletes ASCII digits with ``translate`` and checks that
    nothing is left, which is several times cheaper per token than a regular
    expression; ``try_cast`` then rejects values outside the 64-bit range.
    """
    return (
        (F.length(token) > 0)
        & (F.length(F.translate(token, _ASCII_DIGITS, "")) == 0)
        & token.try_cast("bigint").isNotNull()
    )


def to_id(token: Column) -> Column:
    """The id value of a trimmed token, or null when it is not an id."""
    return F.when(is_id(token), token.try_cast("bigint"))


def trimmed(col: Column) -> Column:
    """Remove surrounding space characters (and only spaces)."""
    return F.trim(col)
