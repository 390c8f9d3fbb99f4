"""Parse positional, unquoted profile text into typed profile rows.

Fields are split at every comma with no quoting, so an address holding a
comma shifts the later fields right; that is the export's format, and the
parser keeps it rather than guessing. Positions: 0 id, 1 first name,
3 street, 4 city, 5 state, 9 birth date (``M/d/yyyy``). Fields after 9 are
ignored. Each accepted line is one row, so copies and repeated ids give
several rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from friendgraph.functions.dates import parse_mdy
from friendgraph.functions.ids import is_id
from friendgraph.sources.tables import read_text_lines

TOO_FEW_FIELDS = "too_few_fields"
BAD_USER = "bad_user"
BAD_DATE = "bad_date"

PROFILE_COLUMNS = ["line_id", "user_id", "name", "street", "city", "state", "dob_text", "dob"]


def classify_profile_lines(lines: DataFrame) -> DataFrame:
    """Every raw profile line with its parsed fields and reject reason."""
    fields = F.split(F.col("line"), ",", -1)
    user_tok = F.trim(F.get(fields, 0))
    enough = F.size(fields) >= 10
    accepted = enough & is_id(user_tok)
    dob_text = F.when(accepted, F.get(fields, 9))
    dob = parse_mdy(dob_text)
    reason = (
        F.when(~enough, F.lit(TOO_FEW_FIELDS))
        .when(~is_id(user_tok), F.lit(BAD_USER))
        .when(dob.isNull(), F.lit(BAD_DATE))
    )

    def pick(i: int):
        return F.when(accepted, F.get(fields, i))

    return lines.select(
        "line_id",
        "file_name",
        "line",
        reason.alias("reason"),
        F.when(accepted, user_tok.try_cast("bigint")).alias("user_id"),
        pick(1).alias("name"),
        pick(3).alias("street"),
        pick(4).alias("city"),
        pick(5).alias("state"),
        dob_text.alias("dob_text"),
        dob.alias("dob"),
    )


def parse_profiles(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Typed profile rows: ``line_id, user_id, name, street, city, state, dob_text, dob``.

    Lines with fewer than ten fields or a non-id first field (headers
    included) are rejected. ``dob`` is null when the text is not a real
    ``M/d/yyyy`` date. With ``strict=True`` the job fails on the first
    rejected line or unreadable birth date instead.
    """
    classified = classify_profile_lines(lines)
    if strict:
        message = F.concat(
            F.lit("unusable profile line "),
            F.col("line_id").cast("string"),
            F.lit(" ("),
            F.col("reason"),
            F.lit("): "),
            F.col("line"),
        )
        classified = classified.withColumn(
            "user_id",
            F.when(F.col("reason").isNotNull(), F.raise_error(message).cast("bigint")).otherwise(
                F.col("user_id")
            ),
        )
    return classified.where(F.col("user_id").isNotNull()).select(*PROFILE_COLUMNS)


def profile_rejects(lines: DataFrame) -> DataFrame:
    """Profile lines that are rejected or whose birth date cannot be read."""
    return (
        classify_profile_lines(lines)
        .where(F.col("reason").isNotNull())
        .select("line_id", "file_name", "line", "reason")
    )


def read_profiles(spark, path: str, strict: bool = False, cache: bool = False) -> DataFrame:
    """Read profile export text files under ``path``; ``cache`` keeps them for reuse."""
    parsed = parse_profiles(read_text_lines(spark, path), strict=strict)
    return parsed.cache() if cache else parsed
