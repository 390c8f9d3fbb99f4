"""Loading queries: parse the raw exports and list what could not be used."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from friendgraph.plans import inputs
from friendgraph.sources import adjacency as adj
from friendgraph.sources import profiles as prof
from friendgraph.sources.tables import read_friend_lines, read_profile_lines


def load_adjacency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One sorted, distinct friend list per user."""
    return inputs.adjacency(spark, tables_dir)


def adjacency_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Friend-list lines that were unusable or lost tokens, with the reason."""
    return adj.adjacency_rejects(read_friend_lines(spark, tables_dir))


def load_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed profile rows with birth dates read as dates."""
    return inputs.profiles(spark, tables_dir)


def profile_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile lines that were rejected or whose birth date is unreadable."""
    return prof.profile_rejects(read_profile_lines(spark, tables_dir))


LOAD_ADJACENCY_SQL = inputs.PARSED_INPUTS_SQL + "SELECT user_id, friends FROM adjacency"

LOAD_PROFILES_SQL = inputs.PARSED_INPUTS_SQL + "SELECT * FROM profiles"

ADJACENCY_REJECTS_SQL = inputs.PARSED_INPUTS_SQL + r"""
, classified AS (
  SELECT line_id, file_name, line, stripped, fields,
         CASE WHEN len(fields) = 2 THEN string_split(fields[2], ',') END AS toks
  FROM friend_line_parts
), with_bad AS (
  SELECT *, CASE WHEN toks IS NULL THEN []::VARCHAR[] ELSE
           list_filter(toks, lambda t: trim(t) <> '' AND NOT (regexp_full_match(trim(t), '[0-9]+')
                        AND try_cast(trim(t) AS BIGINT) IS NOT NULL)) END AS bad
  FROM classified
), reasons AS (
  SELECT line_id, file_name, line,
         CASE WHEN stripped = '' THEN 'blank'
              WHEN len(fields) <> 2 THEN 'field_count'
              WHEN NOT (regexp_full_match(trim(fields[1]), '[0-9]+')
                        AND try_cast(trim(fields[1]) AS BIGINT) IS NOT NULL) THEN 'bad_user'
              WHEN len(bad) > 0 THEN 'bad_token' END AS reason,
         bad
  FROM with_bad
)
SELECT line_id, file_name, line, reason,
       CASE WHEN reason = 'bad_token' THEN bad ELSE []::VARCHAR[] END AS bad_tokens
FROM reasons WHERE reason IS NOT NULL
"""

PROFILE_REJECTS_SQL = inputs.PARSED_INPUTS_SQL + r"""
SELECT line_id, file_name, line,
       CASE WHEN len(f) < 10 THEN 'too_few_fields'
            WHEN NOT (regexp_full_match(trim(f[1]), '[0-9]+')
                      AND try_cast(trim(f[1]) AS BIGINT) IS NOT NULL) THEN 'bad_user'
            ELSE 'bad_date' END AS reason
FROM profile_parts
WHERE line_id NOT IN (SELECT line_id FROM profiles WHERE dob IS NOT NULL)
"""
