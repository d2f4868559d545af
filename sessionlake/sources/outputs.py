"""Outputs of a transform run, under one output root:

``events/``
    clean events of each day, partitioned by event type, beside the
    quarantine: the rows cleaning removed, with their raw text and reason;
``sessions/``
    session rows of each day.

Clean and rejected rows of a day come out of one classification of the raw
rows and are written by one job, so the raw input is read once. Both are day
tables of one folder: a run replaces its days in both at once.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sessionlake.operators.cleaning import classify
from sessionlake.schemas import SESSION_SCHEMA
from sessionlake.sources import day_tables

EVENTS = "events"
SESSIONS = "sessions"
CLEAN = "clean"
REJECTED = "rejected"

EVENTS_SCHEMA = T.StructType(
    [
        T.StructField("event_time", T.TimestampType(), True),
        T.StructField("product_id", T.StringType(), True),
        T.StructField("category_id", T.StringType(), True),
        T.StructField("category_code", T.StringType(), True),
        T.StructField("brand", T.StringType(), True),
        T.StructField("price", T.DoubleType(), True),
        T.StructField("user_id", T.StringType(), True),
        T.StructField("session_id", T.StringType(), True),
        T.StructField("raw_event_type", T.StringType(), True),
        T.StructField("raw_event_time", T.StringType(), True),
        T.StructField("raw_price", T.StringType(), True),
        T.StructField("reason", T.StringType(), True),
        T.StructField("file_date", T.StringType(), True),
        T.StructField("status", T.StringType(), True),
        T.StructField("event_type", T.StringType(), True),
    ]
)
EVENT_PARTITIONS = ("status", "event_type")


def classify_events(raw: DataFrame, as_of: str | datetime) -> DataFrame:
    """Raw rows with typed values, the first broken rule and a status.

    Raw text of time and price is kept only on rejected rows, so the
    quarantine can give back each removed row exactly as delivered. The event
    type is stored as text too, as a folder name can't tell an empty one from
    NULL; rejected rows aren't split by it, as theirs can be anything.
    """
    classified = classify(raw, as_of)
    rejected = F.col("reason").isNotNull()
    return classified.select(
        F.col("event_ts").alias("event_time"),
        F.col("product_id").cast("string"),
        F.col("category_id").cast("string"),
        F.col("category_code"),
        F.col("brand"),
        F.col("price_value").alias("price"),
        F.col("user_id").cast("string"),
        F.col("user_session").alias("session_id"),
        F.col("event_type").alias("raw_event_type"),
        F.when(rejected, F.col("event_time").cast("string")).alias("raw_event_time"),
        F.when(rejected, F.col("price").cast("string")).alias("raw_price"),
        F.col("reason"),
        F.col("file_date"),
        F.when(rejected, F.lit(REJECTED)).otherwise(F.lit(CLEAN)).alias("status"),
        F.when(~rejected, F.col("event_type")).alias("event_type"),
    )


def write_events(classified: DataFrame, root: str) -> day_tables.Load:
    """Write classified events without showing them to readers yet."""
    return day_tables.write(classified, root, EVENTS, "file_date", EVENT_PARTITIONS)


def replace_events(classified: DataFrame, root: str, day: str | None = None) -> day_tables.Load:
    """Replace ``day``, or every day that ``classified`` holds, with its rows."""
    load = write_events(classified, root)
    day_tables.publish(classified.sparkSession, root, [load], list(load.rows) if day is None else [day])
    return load


def clean_rows(events: DataFrame) -> DataFrame:
    """The clean ones of written events, with ``file_date``."""
    return events.where(F.col("status") == CLEAN).select(
        "event_time",
        F.col("raw_event_type").alias("event_type"),
        "product_id",
        "category_id",
        "category_code",
        "brand",
        "price",
        "user_id",
        "session_id",
        "file_date",
    )


def rejected_rows(events: DataFrame) -> DataFrame:
    """The quarantine among written events: raw text columns and ``reason``."""
    return events.where(F.col("status") == REJECTED).select(
        F.col("raw_event_time").alias("event_time"),
        F.col("raw_event_type").alias("event_type"),
        "product_id",
        "category_id",
        "category_code",
        "brand",
        F.col("raw_price").alias("price"),
        "user_id",
        F.col("session_id").alias("user_session"),
        "file_date",
        "reason",
    )


def read_events(spark: SparkSession, root: str, days: list[str] | None = None) -> DataFrame:
    """Written events, clean and rejected, of all days or of ``days``."""
    return day_tables.read(spark, root, EVENTS, EVENTS_SCHEMA, "file_date", days)


def write_sessions(sessions: DataFrame, root: str) -> day_tables.Load:
    """Write session rows without showing them to readers yet."""
    return day_tables.write(sessions, root, SESSIONS, "etl_date")


def replace_sessions(sessions: DataFrame, root: str, days: list[str]) -> None:
    """Replace the session rows of ``days``; a day without new rows ends empty."""
    load = write_sessions(sessions, root)
    day_tables.publish(sessions.sparkSession, root, [load], days)


def read_sessions(spark: SparkSession, root: str, days: list[str] | None = None) -> DataFrame:
    """Written session rows of all days or of ``days``."""
    return day_tables.read(spark, root, SESSIONS, SESSION_SCHEMA, "etl_date", days)


def scan_session_stats(spark: SparkSession, root: str, day: str) -> DataFrame:
    """A day's written session rows, labelled with the run day as a DATE."""
    return read_sessions(spark, root, [day]).withColumn("etl_date", F.lit(day).cast("date"))
