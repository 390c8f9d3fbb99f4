"""Text-report queries: the result tables rendered in the legacy line layouts.

Each function returns the ``value`` lines; :func:`write_reports` writes them
as text folders.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from friendgraph.functions import report as fmt
from friendgraph.plans import inputs, mutual, profiles
from friendgraph.sources.adjacency import format_adjacency_lines
from friendgraph.sources.sinks import write_report


def mutual_friends_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(a,b)   f1,f2`` for every adjacent pair with a shared friend."""
    return fmt.format_pairs(mutual.mutual_friends_adjacent_pairs(spark, tables_dir))


def listed_pairs_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(a,b)   f1,f2`` for requested adjacent pairs, empty lists kept."""
    return fmt.format_pairs(mutual.mutual_friends_listed_pairs(spark, tables_dir))


def between_users_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``a, b<TAB>(f1,f2)`` for every requested pair."""
    return fmt.format_between(mutual.mutual_friends_between_users(spark, tables_dir))


def friend_profiles_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``a b<TAB>[name:dob, ...]`` for every requested pair."""
    return fmt.format_profiles(profiles.mutual_friend_profiles(spark, tables_dir))


def top_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(id,(street,city,state),age.0)`` for the oldest-friend top ten."""
    return fmt.format_top(profiles.top_users_by_oldest_friend(spark, tables_dir))


def export_adjacency_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned friend lists as ``user<TAB>f1,f2`` adjacency text."""
    return format_adjacency_lines(inputs.adjacency(spark, tables_dir))


REPORTS = {
    "mutual_friends_report": mutual_friends_report,
    "listed_pairs_report": listed_pairs_report,
    "between_users_report": between_users_report,
    "friend_profiles_report": friend_profiles_report,
    "top_report": top_report,
    "adjacency_text": export_adjacency_text,
}


def write_reports(spark: SparkSession, tables_dir: str, out_dir: str, names: list[str] | None = None) -> None:
    """Write the chosen reports (all by default) as text folders under ``out_dir``."""
    for name in names or list(REPORTS):
        write_report(REPORTS[name](spark, tables_dir), os.path.join(out_dir, name))


_ID_LIST = "coalesce(array_to_string(list_transform(mutual, lambda x: CAST(x AS VARCHAR)), ','), '')"

MUTUAL_FRIENDS_REPORT_SQL = mutual.MUTUAL_FRIENDS_ADJACENT_PAIRS_SQL.replace(
    "SELECT * FROM pair_mutual WHERE len(mutual) > 0",
    f"SELECT '(' || user_a || ',' || user_b || ')   ' || {_ID_LIST} AS value FROM pair_mutual WHERE len(mutual) > 0",
)

LISTED_PAIRS_REPORT_SQL = (
    "WITH listed AS (" + mutual.MUTUAL_FRIENDS_LISTED_PAIRS_SQL.strip() + ")\n"
    + f"SELECT '(' || user_a || ',' || user_b || ')   ' || {_ID_LIST} AS value FROM listed"
)

BETWEEN_USERS_REPORT_SQL = (
    inputs.PARSED_INPUTS_SQL
    + mutual._REQUESTS_SQL
    + f"SELECT user_a || ', ' || user_b || chr(9) || '(' || {_ID_LIST} || ')' AS value FROM req_mutual"
)

FRIEND_PROFILES_REPORT_SQL = (
    "WITH prof AS (" + profiles.MUTUAL_FRIEND_PROFILES_SQL.strip() + ")\n"
    + "SELECT user_a || ' ' || user_b || chr(9) || '[' || "
    + "coalesce(array_to_string(list_transform(details, lambda d: d.name || ':' || d.dob_text), ', '), '') "
    + "|| ']' AS value FROM prof"
)

TOP_REPORT_SQL = (
    "WITH top AS (" + profiles.TOP_USERS_BY_OLDEST_FRIEND_SQL.strip() + ")\n"
    + "SELECT '(' || user_id || ',(' || street || ',' || city || ',' || state || '),' "
    + "|| max_friend_age || '.0)' AS value FROM top"
)

EXPORT_ADJACENCY_TEXT_SQL = inputs.PARSED_INPUTS_SQL + (
    "SELECT user_id || chr(9) || array_to_string(list_transform(friends, lambda x: CAST(x AS VARCHAR)), ',') "
    "AS value FROM adjacency"
)
