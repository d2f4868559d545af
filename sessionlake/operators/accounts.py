"""Users followed over all days: visits told apart by pauses, and accounts that share sessions."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sessionlake.functions.times import floor_div
from sessionlake.operators.components import component_roots
from sessionlake.operators.restatement import distinct_clean_events
from sessionlake.operators.sessions import event_count, purchase_count, revenue, session_bounds_columns

PAUSE = timedelta(minutes=30)


def inactivity_sessions(raw: DataFrame, as_of: str | datetime, pause: timedelta = PAUSE) -> DataFrame:
    """Each user's sessions, a new one starting after every pause of at least ``pause``.

    Lines sent again count once, and a missing session id does no harm. Rows in the
    same slot of the clock, one pause long, always belong together. So rows are first
    added up by slot, and only slots are put in order: a user has at most as many of
    them as fit into the calendar, however many events they have.
    """
    micros = pause // timedelta(microseconds=1)
    lines = distinct_clean_events(raw, as_of, needs_session=False)
    slotted = lines.withColumn("slot", floor_div(F.unix_micros("event_time"), micros))
    parts = slotted.groupBy("user_id", "slot", "session_id").agg(
        event_count(), purchase_count(), revenue(), *session_bounds_columns()
    )
    slots = parts.groupBy("user_id", "slot").agg(F.min("session_start").alias("first"), F.max("session_end").alias("last"))
    in_order = Window.partitionBy("user_id").orderBy("slot")
    rest = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
    begun = slots.withColumn("begins", F.when(F.coalesce(rest >= micros, F.lit(True)), F.col("first")))
    placed = begun.select("user_id", "slot", F.max("begins").over(in_order).alias("begins"))
    return (
        parts.join(placed, ["user_id", "slot"])
        .groupBy("user_id", "begins")
        .agg(
            F.max("session_end").alias("session_end"),
            *[F.sum(c).alias(c) for c in ("event_count", "purchase_count", "total_revenue")],
            F.count_distinct("session_id").alias("source_sessions"),
        )
        .withColumnRenamed("begins", "session_start")
    )


def linked_users(clean: DataFrame) -> DataFrame:
    """Every user's group: all who share a session id with them, directly or through others.

    ``group_id`` is the group's smallest user id. A session's users are each linked
    to the smallest of them, not to one another, so a session id that very many
    users share makes no more links than it has users.
    """
    members = clean.select("user_id", "session_id").distinct()
    shared = members.groupBy("session_id").agg(F.min("user_id").alias("a"), F.max("user_id").alias("b")).where("a < b")
    links = members.join(shared.select("session_id", "a"), "session_id").select("a", F.col("user_id").alias("b"))
    roots = component_roots(links).toDF("user_id", "root")
    grouped = (
        members.select("user_id").distinct().join(roots, "user_id", "left")
        .select("user_id", F.coalesce("root", "user_id").alias("group_id"))
    )
    sizes = grouped.groupBy("group_id").agg(F.count("*").alias("group_users"))
    return grouped.join(sizes, "group_id").select("user_id", "group_id", "group_users")
