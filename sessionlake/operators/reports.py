"""Daily KPIs over warehouse session rows, and the dashboard queries.

Input rows have the warehouse types (``WAREHOUSE_SCHEMA``). A day is an
``etl_date``. Conversion counts session rows, not distinct sessions or users;
revenue is summed exactly in decimal and only then rounded to whole units.

The two exact distinct counts per day are planned by Spark as one
aggregation over an ``Expand`` of the rows; the shuffle key includes the
counted id, so one large day does not land on a single reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionlake.functions.numbers import percent_half_up, round_whole_units

DAY = "etl_date"


def _distinct_counts() -> list[Column]:
    return [
        F.count_distinct("session_id").alias("total_sessions"),
        F.count_distinct("user_id").alias("unique_users"),
    ]


def _totals() -> list[Column]:
    return [
        F.sum("event_count").cast("long").alias("total_events"),
        F.sum("purchase_count").cast("long").alias("total_purchases"),
        round_whole_units(F.sum("total_revenue")).alias("total_revenue"),
    ]


def _conversion() -> Column:
    converted = F.count_if(F.coalesce(F.col("converted"), F.lit(False)))
    return percent_half_up(converted, F.count(F.lit(1))).alias("conversion_rate_pct")


def daily_distinct_counts(sessions: DataFrame) -> DataFrame:
    """Exact distinct session ids and user ids per day."""
    return sessions.groupBy(DAY).agg(*_distinct_counts())


def approx_daily_distinct_counts(sessions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct sessions and users per day from HyperLogLog++ sketches.

    Each estimate has relative standard deviation ``rsd``; the sketches are
    fixed-size and merge map-side, so no per-id shuffle is needed.
    """
    return sessions.groupBy(DAY).agg(
        F.approx_count_distinct("session_id", rsd).cast("long").alias("total_sessions"),
        F.approx_count_distinct("user_id", rsd).cast("long").alias("unique_users"),
    )


def daily_totals(sessions: DataFrame) -> DataFrame:
    """Summed events and purchases, and revenue rounded to whole units."""
    return sessions.groupBy(DAY).agg(*_totals())


def daily_conversion_rate(sessions: DataFrame) -> DataFrame:
    """100 × converted rows / all rows per day, exact, half up to 2 places."""
    return sessions.groupBy(DAY).agg(_conversion())


def daily_summary(sessions: DataFrame) -> DataFrame:
    """The daily KPI view, newest day first."""
    return sessions.groupBy(DAY).agg(*_distinct_counts(), *_totals(), _conversion()).orderBy(F.col(DAY).desc())


def series(summary: DataFrame, column: str) -> DataFrame:
    """A dashboard time series: (``time``, ``column``), oldest first."""
    return summary.select(F.col(DAY).alias("time"), F.col(column)).orderBy("time")


def summary_preview(sessions: DataFrame, days: int = 10) -> DataFrame:
    """The daily summary of the latest ``days`` days, newest first.

    The days are found first, so that only their rows are aggregated.
    """
    latest = sessions.select(DAY).distinct().orderBy(F.col(DAY).desc()).limit(days)
    return daily_summary(sessions.join(latest, DAY, "left_semi"))


def recent_days_summary(sessions: DataFrame, days: int = 7) -> DataFrame:
    """The daily summary of the latest ``days`` days without the event total."""
    return summary_preview(sessions, days).drop("total_events")


def sessions_for_day(sessions: DataFrame, day: str, rows: int = 5) -> DataFrame:
    """The first ``rows`` session rows of ``day`` by session id (code points).

    ``user_id`` breaks ties, so the choice is total even if the key repeats.
    """
    return (
        sessions.where(F.col(DAY) == F.lit(day).cast("date"))
        .orderBy(F.col("session_id").asc(), F.col("user_id").asc())
        .limit(rows)
    )
