"""The prices of products over time."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sessionlake.functions.times import instant_literal, utc_day


def price_history(events: DataFrame, as_of: str | datetime) -> DataFrame:
    """Per product, the periods in which its price stayed the same.

    Needs ``product_id``, ``event_time`` and a double ``price``. Events of any type
    show a price; missing, infinite and unreadable ones, those at or below zero and
    events after ``as_of`` don't count. A day's price is its latest, the lowest of
    several at that moment. A period lasts until the day before the next one, the
    last one has no end. Each product is put in order by its days, not its events.
    """
    priced = events.where((F.col("price") > 0) & (F.col("price") < float("inf")) & (F.col("event_time") <= instant_literal(as_of)))
    latest = F.max(F.struct("event_time", (-F.col("price")).alias("below_zero")))
    days = priced.groupBy("product_id", utc_day(F.col("event_time")).alias("valid_from")).agg(latest.alias("latest"))
    days = days.select("product_id", "valid_from", (-F.col("latest.below_zero")).alias("price"))
    in_order = Window.partitionBy("product_id").orderBy("valid_from")
    changes = days.withColumn("before", F.lag("price").over(in_order)).where("before IS NULL OR before <> price")
    valid_to = F.date_sub(F.lead("valid_from").over(in_order), 1)
    return changes.select("product_id", "valid_from", valid_to.alias("valid_to"), "price")
