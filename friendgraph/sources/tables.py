"""Explicit schemas and readers for the raw input tables.

Every input is read with a declared schema, never an inferred one, so a
renamed or retyped column fails at planning time instead of producing
silently different answers.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

FRIEND_LINES_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line", T.StringType()),
    ]
)

PROFILE_LINES_SCHEMA = FRIEND_LINES_SCHEMA

PAIR_REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("user_a", T.LongType()),
        T.StructField("user_b", T.LongType()),
        T.StructField("requested_at", T.TimestampNTZType()),
    ]
)

FRIEND_EVENTS_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("friend_id", T.LongType()),
        T.StructField("action", T.StringType()),
        T.StructField("event_time", T.TimestampNTZType()),
        T.StructField("ingest_time", T.TimestampNTZType()),
    ]
)

SIGNUPS_SCHEMA = T.StructType(
    [
        T.StructField("signup_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("street", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("birth_date", T.DateType()),
    ]
)

ERASURE_REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("erasure_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("requested_at", T.TimestampNTZType()),
    ]
)

SCHEMAS = {
    "friend_lines": FRIEND_LINES_SCHEMA,
    "profile_lines": PROFILE_LINES_SCHEMA,
    "pair_requests": PAIR_REQUESTS_SCHEMA,
    "friend_events": FRIEND_EVENTS_SCHEMA,
    "signups": SIGNUPS_SCHEMA,
    "erasure_requests": ERASURE_REQUESTS_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the raw input tables with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_friend_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "friend_lines")


def read_profile_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "profile_lines")


def read_pair_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "pair_requests")


def read_friend_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "friend_events")


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read plain text export files as (line_id, file_name, line) rows.

    ``line_id`` is unique and grows with the position of the line inside its
    Spark partition; it is only an identifier, the parsers never rely on it.
    """
    return spark.read.text(path).select(
        F.monotonically_increasing_id().alias("line_id"),
        F.input_file_name().alias("file_name"),
        F.col("value").alias("line"),
    )
