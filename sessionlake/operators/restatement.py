"""Daily KPIs restated by the day on which events happened."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionlake.functions.times import utc_day
from sessionlake.operators.cleaning import classify
from sessionlake.operators.conform import conform_session_schema
from sessionlake.operators.reports import daily_summary
from sessionlake.operators.sessions import raw_session_stats, session_stats
from sessionlake.schemas import EVENT_COLUMNS

FIGURES = {
    "sessions": "total_sessions",
    "events": "total_events",
    "purchases": "total_purchases",
    "revenue": "total_revenue",
}


def distinct_clean_events(raw: DataFrame, as_of: str | datetime, needs_session: bool = True) -> DataFrame:
    """Clean events under the UTC day of their time, lines that were sent again counted once.

    Lines are the same if all nine event columns hold the same text, in
    whatever files. Each line is parsed once, before repeats are removed.
    """
    kept = classify(raw, as_of, needs_session=needs_session).where("reason is null")
    lines = kept.groupBy(*EVENT_COLUMNS).agg(F.any_value("event_ts").alias("event_ts"), F.any_value("price_value").alias("price_value"))
    return lines.select(
        F.col("event_ts").alias("event_time"),
        "event_type",
        "product_id",
        F.col("price_value").alias("price"),
        "user_id",
        F.col("user_session").alias("session_id"),
        utc_day(F.col("event_ts")).cast("string").alias("file_date"),
    )


def kpi_restatement(raw: DataFrame, as_of: str | datetime) -> DataFrame:
    """Per day, the figures first reported by file day beside those by true event day.

    A day that only one side has counts 0 on the other.
    """
    reported = daily_summary(conform_session_schema(raw_session_stats(raw, as_of), as_of))
    restated = daily_summary(conform_session_schema(session_stats(distinct_clean_events(raw, as_of), as_of), as_of))

    def side(summary: DataFrame, name: str) -> DataFrame:
        return summary.select(F.col("etl_date").alias("day"), F.lit(True).alias(name), *[F.col(c).alias(f"{name}_{f}") for f, c in FIGURES.items()])

    both = side(reported, "reported").join(side(restated, "restated"), "day", "full")
    return both.select(
        "day",
        *[
            F.when(F.col(name).isNull(), F.lit(0).cast(both.schema[f"{name}_{figure}"].dataType)).otherwise(F.col(f"{name}_{figure}")).alias(f"{name}_{figure}")
            for figure in FIGURES
            for name in ("reported", "restated")
        ],
    )
