"""Session rollup of clean events.

Sessions arrive pre-labelled in the events; a session row is one
(day, session_id, user_id) group of clean rows. The day is a batch label (the
file day), never derived from event times, so a session crossing midnight or
with late rows gives one row per file day with that day's partial totals. The
group key is wider than the warehouse key (session_id, etl_date): two users
sharing a session id give two rows, and the key check reports the clash.

All measures are algebraic (count, sum, min, max), so Spark aggregates them
partially on the map side before the shuffle: a very large session (a
crawler's daily session) collapses to one partial row per task instead of
landing whole on one reducer.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sessionlake.functions.numbers import duration_minutes
from sessionlake.functions.times import instant_literal, whole_seconds
from sessionlake.operators.cleaning import PURCHASE, classify
from sessionlake.schemas import SESSION_COLUMNS

DAY_KEY = "file_date"
SESSION_KEY = ["session_id", "user_id"]


def _is_purchase() -> Column:
    return F.col("event_type") == F.lit(PURCHASE)


def event_count() -> Column:
    """Rows in the group, each repeated row counted."""
    return F.count(F.lit(1)).alias("event_count")


def purchase_count() -> Column:
    """Rows typed exactly ``purchase``; 0 when none."""
    return F.count_if(F.coalesce(_is_purchase(), F.lit(False))).cast("long").alias("purchase_count")


def revenue() -> Column:
    """Sum of purchase prices, a NULL price counting as 0; 0.0 without any."""
    amount = F.when(_is_purchase(), F.coalesce(F.col("price"), F.lit(0.0))).otherwise(F.lit(0.0))
    return F.coalesce(F.sum(amount), F.lit(0.0)).alias("total_revenue")


def session_bounds_columns() -> list[Column]:
    """First and last event time of the group."""
    return [F.min("event_time").alias("session_start"), F.max("event_time").alias("session_end")]


def _keyed(clean: DataFrame, day_key: str | None) -> tuple[DataFrame, list[str]]:
    """Clean rows with ids as text, and the grouping key."""
    keyed = clean.withColumn("user_id", F.col("user_id").cast("string"))
    keys = ([day_key] if day_key else []) + SESSION_KEY
    return keyed, keys


def session_measures(clean: DataFrame, day_key: str | None = DAY_KEY) -> DataFrame:
    """The five measures per (day, session_id, user_id) in one aggregation."""
    keyed, keys = _keyed(clean, day_key)
    return keyed.groupBy(*keys).agg(
        event_count(), purchase_count(), revenue(), *session_bounds_columns()
    )


def session_event_count(clean: DataFrame, day_key: str | None = DAY_KEY) -> DataFrame:
    """Clean rows per group, repeats counted."""
    keyed, keys = _keyed(clean, day_key)
    return keyed.groupBy(*keys).agg(event_count())


def session_purchase_count(clean: DataFrame, day_key: str | None = DAY_KEY) -> DataFrame:
    """Exact ``purchase`` rows per group; 0 without any."""
    keyed, keys = _keyed(clean, day_key)
    return keyed.groupBy(*keys).agg(purchase_count())


def session_revenue(clean: DataFrame, day_key: str | None = DAY_KEY) -> DataFrame:
    """Summed purchase prices per group (NULL price as 0); 0.0 without any."""
    keyed, keys = _keyed(clean, day_key)
    return keyed.groupBy(*keys).agg(revenue())


def session_bounds(clean: DataFrame, day_key: str | None = DAY_KEY) -> DataFrame:
    """First and last event time per group."""
    keyed, keys = _keyed(clean, day_key)
    return keyed.groupBy(*keys).agg(*session_bounds_columns())


def session_derived_columns(sessions: DataFrame) -> DataFrame:
    """(Re)compute ``session_duration_min`` and ``converted``.

    Duration is the whole-second span / 60, rounded half up to 2 places;
    fractions of a second are dropped before subtracting, so one event gives
    0 and a negative span stays negative. ``converted`` is
    ``purchase_count > 0`` (NULL when the count is NULL).
    """
    wall = isinstance(sessions.schema["session_start"].dataType, T.TimestampNTZType)
    start = whole_seconds(F.col("session_start"), wall_clock=wall)
    end = whole_seconds(F.col("session_end"), wall_clock=wall)
    return sessions.withColumns(
        {
            "session_duration_min": duration_minutes(start, end),
            "converted": F.col("purchase_count") > F.lit(0),
        }
    )


def session_audit_columns(
    sessions: DataFrame, as_of: str | datetime, etl_date: str | None = None, day_key: str = DAY_KEY
) -> DataFrame:
    """Add the batch audit columns: NULL ``device``, ``etl_date`` and ``loaded_at``.

    ``etl_date`` is the given run day, or the group's file day when several
    days are rolled up at once; it is a batch label, never an event time.
    ``loaded_at`` is the run's one fixed time ``as_of`` in every row.
    """
    label = F.lit(etl_date) if etl_date is not None else F.col(day_key)
    return sessions.withColumns(
        {
            "device": F.lit(None).cast("string"),
            "etl_date": label.cast("string"),
            "loaded_at": instant_literal(as_of),
        }
    )


def session_stats(
    clean: DataFrame, as_of: str | datetime, etl_date: str | None = None, day_key: str = DAY_KEY
) -> DataFrame:
    """Roll clean events up into the twelve-column session table.

    With ``etl_date`` given, ``clean`` holds one day's rows and that label is
    used; otherwise rows are grouped per ``day_key`` value, which becomes the
    label, so any number of days roll up in one aggregation.
    """
    grouped_day = None if etl_date is not None else day_key
    measures = session_measures(clean, grouped_day)
    audited = session_audit_columns(session_derived_columns(measures), as_of, etl_date, day_key)
    return audited.select(*SESSION_COLUMNS)


def raw_session_measures(raw: DataFrame, as_of: str | datetime, day_key: str | None = DAY_KEY) -> DataFrame:
    """The five measures straight from raw rows, cleaning folded into the aggregates.

    Each raw row is classified once (one parse of its time and price); the
    aggregates count, sum and bound only the rows cleaning keeps, and groups
    without a kept row are dropped afterwards. The result equals
    ``session_measures(clean_events(raw))``, but the parse is not repeated in
    a filter before the aggregation.
    """
    classified = classify(raw, as_of).select(
        *([F.col(day_key)] if day_key else []),
        F.col("user_session").alias("session_id"),
        F.col("user_id").cast("string").alias("user_id"),
        F.col("event_type"),
        F.col("event_ts"),
        F.col("price_value"),
        F.col("reason").isNull().alias("kept"),
    )
    kept = F.col("kept")
    bought = kept & F.coalesce(_is_purchase(), F.lit(False))
    keys = ([day_key] if day_key else []) + SESSION_KEY
    measures = classified.groupBy(*keys).agg(
        F.count_if(kept).alias("event_count"),
        F.count_if(bought).cast("long").alias("purchase_count"),
        F.coalesce(
            F.sum(F.when(bought, F.coalesce(F.col("price_value"), F.lit(0.0))).otherwise(F.lit(0.0))), F.lit(0.0)
        ).alias("total_revenue"),
        F.min(F.when(kept, F.col("event_ts"))).alias("session_start"),
        F.max(F.when(kept, F.col("event_ts"))).alias("session_end"),
    )
    return measures.where(F.col("event_count") > 0)


def raw_session_stats(
    raw: DataFrame, as_of: str | datetime, etl_date: str | None = None, day_key: str = DAY_KEY
) -> DataFrame:
    """``session_stats`` of the clean rows of ``raw``, from one parse per row."""
    grouped_day = None if etl_date is not None else day_key
    measures = raw_session_measures(raw, as_of, grouped_day)
    audited = session_audit_columns(session_derived_columns(measures), as_of, etl_date, day_key)
    return audited.select(*SESSION_COLUMNS)
