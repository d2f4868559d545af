"""Follow carts while raw day files keep arriving, and list what was left in them.

Each file day is boiled down to one row per user and product: when it was last put
into the cart, and when it was last bought or taken out. The list compares the
latest of both over all days. It is therefore right after every file, whatever the
order of files: a purchase that comes late still settles its cart, and a file that
comes again only replaces its own day.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from sessionlake.functions.times import as_instant, instant_literal
from sessionlake.operators.cleaning import PURCHASE, clean_events
from sessionlake.sources import day_tables
from sessionlake.streaming.file_sessions import start_file_stream

CARTS = "carts"
CARTS_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("added_at", T.TimestampType()),
        T.StructField("settled_at", T.TimestampType()),
        T.StructField("file_date", T.StringType()),
    ]
)
SETTLING = (PURCHASE, "remove_from_cart")
WAIT = timedelta(hours=24)


def cart_times(clean: DataFrame) -> DataFrame:
    """Per file day, user and product, the last time it was added and the last time it was settled."""
    added, settled = F.col("event_type") == "cart", F.col("event_type").isin(*SETTLING)
    return (
        clean.where(added | settled)
        .groupBy("user_id", "product_id", "file_date")
        .agg(F.max(F.when(added, F.col("event_time"))).alias("added_at"), F.max(F.when(settled, F.col("event_time"))).alias("settled_at"))
        .select(*CARTS_SCHEMA.fieldNames())
    )


def start_cart_stream(
    spark: SparkSession,
    input_dir: str,
    output_root: str,
    checkpoint_dir: str,
    as_of: str | datetime,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start following carts; with ``available_now`` it stops when idle."""
    as_of = as_instant(as_of)

    def keep(raw: DataFrame, days: list[str]) -> None:
        load = day_tables.write(cart_times(clean_events(raw, as_of)), output_root, CARTS, "file_date")
        day_tables.publish(raw.sparkSession, output_root, [load], days)

    return start_file_stream(spark, input_dir, checkpoint_dir, keep, available_now, max_files_per_trigger)


def abandoned_carts(spark: SparkSession, output_root: str, as_of: str | datetime, wait: timedelta = WAIT) -> DataFrame:
    """Products that lay in a user's cart for at least ``wait`` at ``as_of``, by all files so far."""
    carts = day_tables.read(spark, output_root, CARTS, CARTS_SCHEMA, "file_date")
    latest = carts.groupBy("user_id", "product_id").agg(F.max("added_at").alias("added_at"), F.max("settled_at").alias("settled_at"))
    left = F.col("settled_at").isNull() | (F.col("settled_at") < F.col("added_at"))
    return latest.where(left & (F.col("added_at") <= instant_literal(as_instant(as_of) - wait))).drop("settled_at")
