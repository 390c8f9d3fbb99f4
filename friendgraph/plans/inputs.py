"""Parsed inputs shared by the query plans.

Each query reads the raw tables from a folder of Parquet tables
(``friend_lines``, ``profile_lines``, ``pair_requests``, ``friend_events``)
and parses them on the fly, so its work grows with the tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from friendgraph.sources.adjacency import parse_adjacency
from friendgraph.sources.profiles import parse_profiles
from friendgraph.sources.tables import (
    read_friend_events,
    read_friend_lines,
    read_pair_requests,
    read_profile_lines,
)

# The date the reports' ages are computed on.
AS_OF = dt.date(2016, 10, 21)

# Default user parameters of the single-user queries: the celebrity account
# and the first popular account.
DEFAULT_USER = 7
DEFAULT_OTHER_USER = 11


def adjacency(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    return parse_adjacency(read_friend_lines(spark, tables_dir), strict=strict)


def profiles(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    return parse_profiles(read_profile_lines(spark, tables_dir), strict=strict)


def requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_pair_requests(spark, tables_dir)


def events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_friend_events(spark, tables_dir)


# DuckDB statement of the parsing rules, used to check the Spark plans: the
# CTEs ``friend_line_parts``, ``adjacency`` (user_id, friends) and
# ``profiles`` (line_id, user_id, name, street, city, state, dob_text, dob)
# over views named after the raw tables.
PARSED_INPUTS_SQL = r"""
WITH friend_line_parts AS (
  SELECT line_id, file_name, line, stripped,
         string_split(stripped, chr(9)) AS fields
  FROM (SELECT *, regexp_replace(line, '\t+$', '') AS stripped FROM friend_lines)
), usable_lines AS (
  SELECT line_id, CAST(trim(fields[1]) AS BIGINT) AS user_id,
         string_split(fields[2], ',') AS toks
  FROM friend_line_parts
  WHERE len(fields) = 2
    AND regexp_full_match(trim(fields[1]), '[0-9]+')
    AND try_cast(trim(fields[1]) AS BIGINT) IS NOT NULL
), kept_tokens AS (
  SELECT user_id, CAST(trim(tok) AS BIGINT) AS friend_id
  FROM (SELECT user_id, unnest(toks) AS tok FROM usable_lines)
  WHERE regexp_full_match(trim(tok), '[0-9]+') AND try_cast(trim(tok) AS BIGINT) IS NOT NULL
), adjacency AS (
  SELECT user_id, list(DISTINCT friend_id ORDER BY friend_id) AS friends
  FROM kept_tokens GROUP BY user_id
), listings AS (
  SELECT user_id, unnest(friends) AS friend_id FROM adjacency
), profile_parts AS (
  SELECT line_id, file_name, line, string_split(line, ',') AS f FROM profile_lines
), profiles AS (
  SELECT line_id, CAST(trim(f[1]) AS BIGINT) AS user_id, f[2] AS name, f[4] AS street,
         f[5] AS city, f[6] AS state, f[10] AS dob_text,
         CASE WHEN regexp_full_match(f[10], '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
              THEN try_strptime(f[10], '%m/%d/%Y')::DATE END AS dob
  FROM profile_parts
  WHERE len(f) >= 10 AND regexp_full_match(trim(f[1]), '[0-9]+')
    AND try_cast(trim(f[1]) AS BIGINT) IS NOT NULL
)
"""
