"""Event cleaning: rename, typed price and time, required fields, purchase
rule and future filter.

Every operator is a ``DataFrame -> DataFrame`` function over raw rows. Raw
text columns are read with the ``try_`` forms, so malformed values become
NULL instead of failing the job. Columns that are already typed (a lake
slice) pass through unchanged, so the same cleaning serves day files and
lake slices. Nothing is de-duplicated, trimmed or case folded: only the
exact lower-case ``purchase`` is a purchase.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sessionlake.functions.numbers import price_value
from sessionlake.functions.times import (
    STRICT_PATTERN,
    from_utc_wall_clock,
    instant_literal,
    strict_event_time,
)

PURCHASE = "purchase"

# Reasons a raw row is rejected, in the order they are tested.
REJECT_REASONS = ["missing_session", "missing_user", "bad_time", "bad_purchase", "future"]


def _dtype(df: DataFrame, name: str) -> T.DataType:
    return df.schema[name].dataType


def typed_price(df: DataFrame, column: str = "price") -> Column:
    """The price column of ``df`` as a double (see ``price_value``)."""
    return price_value(F.col(column), _dtype(df, column))


def typed_event_time(df: DataFrame, column: str = "event_time", pattern: str = STRICT_PATTERN) -> Column:
    """The event time of ``df`` as an instant; text is parsed strictly."""
    dtype = _dtype(df, column)
    if isinstance(dtype, T.TimestampType):
        return F.col(column)
    if isinstance(dtype, T.TimestampNTZType):
        return from_utc_wall_clock(F.col(column))
    return strict_event_time(F.col(column), pattern)


def rename_session(df: DataFrame) -> DataFrame:
    """Rename ``user_session`` to ``session_id``; values and rows unchanged."""
    return df.withColumnRenamed("user_session", "session_id")


def cast_price(df: DataFrame) -> DataFrame:
    """Replace the price text by its double value (malformed text -> NULL)."""
    return df.withColumn("price", typed_price(df))


def parse_event_time(df: DataFrame, pattern: str = STRICT_PATTERN) -> DataFrame:
    """Replace the event time text by the strictly parsed UTC instant."""
    return df.withColumn("event_time", typed_event_time(df, pattern=pattern))


def purchase_rule_keeps(event_type: Column, price: Column) -> Column:
    """The purchase rule as a two-valued predicate.

    A row drops when its type is exactly ``purchase`` or NULL and its price is
    at or below zero or NULL. ``NaN`` counts as above every number, so a
    ``NaN`` purchase stays. Any other type stays at any price.
    """
    purchase_or_unknown = F.coalesce(event_type == F.lit(PURCHASE), F.lit(True))
    no_positive_price = F.coalesce(price <= F.lit(0.0), F.lit(True))
    return ~(purchase_or_unknown & no_positive_price)


def filter_required_fields(df: DataFrame) -> DataFrame:
    """Keep rows whose ``session_id``, ``user_id`` and ``event_time`` are set.

    Expects the renamed session column and a parsed event time.
    """
    return df.where(F.col("session_id").isNotNull() & F.col("user_id").isNotNull() & F.col("event_time").isNotNull())


def filter_invalid_purchases(df: DataFrame) -> DataFrame:
    """Drop purchases (and rows of unknown type) without a positive price.

    Expects a double ``price`` column.
    """
    return df.where(purchase_rule_keeps(F.col("event_type"), F.col("price")))


def filter_future_events(df: DataFrame, as_of: str | datetime) -> DataFrame:
    """Keep events at or before the run's fixed current time ``as_of``.

    Expects a parsed ``event_time``; an unparsed (NULL) time drops.
    """
    return df.where(F.col("event_time") <= instant_literal(as_of))


def with_typed_values(df: DataFrame, pattern: str = STRICT_PATTERN) -> DataFrame:
    """Raw rows plus ``event_ts`` and ``price_value``, each parsed once.

    Later steps refer to these columns instead of repeating the parse; since
    they are referenced several times, Catalyst keeps this projection apart
    instead of copying the parse into every consumer.
    """
    return df.withColumns({"event_ts": typed_event_time(df, pattern=pattern), "price_value": typed_price(df)})


def _reason(as_of: str | datetime, needs_session: bool) -> Column:
    return (
        F.when(F.col("user_session").isNull() & F.lit(needs_session), F.lit("missing_session"))
        .when(F.col("user_id").isNull(), F.lit("missing_user"))
        .when(F.col("event_ts").isNull(), F.lit("bad_time"))
        .when(~purchase_rule_keeps(F.col("event_type"), F.col("price_value")), F.lit("bad_purchase"))
        .when(F.col("event_ts") > instant_literal(as_of), F.lit("future"))
    )


def classify(
    df: DataFrame, as_of: str | datetime, pattern: str = STRICT_PATTERN, needs_session: bool = True
) -> DataFrame:
    """Raw rows with ``event_ts``, ``price_value`` and ``reason``.

    ``reason`` is the first cleaning rule the row breaks, in the order of
    ``REJECT_REASONS``, or NULL for a row that cleaning keeps. Without
    ``needs_session`` a missing session breaks no rule.
    """
    return with_typed_values(df, pattern).withColumn("reason", _reason(as_of, needs_session))


def clean_events(df: DataFrame, as_of: str | datetime, pattern: str = STRICT_PATTERN) -> DataFrame:
    """The full cleaning as one projection and one filter.

    Renames ``user_session`` to ``session_id``, reads price and time, and
    keeps rows with a session, a user and a time at or before ``as_of`` that
    pass the purchase rule. Every other column is passed through as is.
    """
    kept = classify(df, as_of, pattern).where(F.col("reason").isNull())
    columns = [
        F.col("event_ts").alias("event_time") if c == "event_time"
        else F.col("price_value").alias("price") if c == "price"
        else F.col(c).alias("session_id") if c == "user_session"
        else F.col(c)
        for c in df.columns
    ]
    return kept.select(*columns)


def rejected_rows(df: DataFrame, as_of: str | datetime, pattern: str = STRICT_PATTERN) -> DataFrame:
    """Every raw row that cleaning removes, unchanged, with its ``reason``.

    Kept rows (``clean_events``) plus these rows are exactly the input.
    """
    return classify(df, as_of, pattern).where(F.col("reason").isNotNull()).select(*df.columns, "reason")
