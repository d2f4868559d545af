"""Table layouts used across the library.

Raw day files carry nine text columns; the lake and the clean events carry
typed ones; the session table exists in two forms: the one the rollup
produces (``SESSION_COLUMNS`` with Spark's natural types) and the warehouse
form (``WAREHOUSE_SCHEMA``) with fixed SQL types.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The nine event columns of a delivered day file, in file order.
EVENT_COLUMNS = [
    "event_time",
    "event_type",
    "product_id",
    "category_id",
    "category_code",
    "brand",
    "price",
    "user_id",
    "user_session",
]

RAW_EVENT_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in EVENT_COLUMNS])

# Raw rows as stored in a table of delivered files: the nine columns plus the
# day of the file that held the row.
RAW_TABLE_COLUMNS = EVENT_COLUMNS + ["file_date"]

RAW_TABLE_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in RAW_TABLE_COLUMNS])

# Clean events: typed time and price, the session column renamed.
CLEAN_COLUMNS = [
    "event_time",
    "event_type",
    "product_id",
    "category_id",
    "category_code",
    "brand",
    "price",
    "user_id",
    "session_id",
]

# Typed bulk export: ids kept as text, price a double, time an instant.
TYPED_EVENT_SCHEMA = T.StructType(
    [
        T.StructField("event_time", T.TimestampType(), True),
        T.StructField("event_type", T.StringType(), True),
        T.StructField("product_id", T.StringType(), True),
        T.StructField("category_id", T.StringType(), True),
        T.StructField("category_code", T.StringType(), True),
        T.StructField("brand", T.StringType(), True),
        T.StructField("price", T.DoubleType(), True),
        T.StructField("user_id", T.StringType(), True),
        T.StructField("user_session", T.StringType(), True),
    ]
)

# Session rows as the rollup produces them, in output order.
SESSION_COLUMNS = [
    "session_id",
    "user_id",
    "device",
    "event_count",
    "purchase_count",
    "total_revenue",
    "session_start",
    "session_end",
    "session_duration_min",
    "converted",
    "etl_date",
    "loaded_at",
]

SESSION_SCHEMA = T.StructType(
    [
        T.StructField("session_id", T.StringType(), True),
        T.StructField("user_id", T.StringType(), True),
        T.StructField("device", T.StringType(), True),
        T.StructField("event_count", T.LongType(), True),
        T.StructField("purchase_count", T.LongType(), True),
        T.StructField("total_revenue", T.DoubleType(), True),
        T.StructField("session_start", T.TimestampType(), True),
        T.StructField("session_end", T.TimestampType(), True),
        T.StructField("session_duration_min", T.DoubleType(), True),
        T.StructField("converted", T.BooleanType(), True),
        T.StructField("etl_date", T.StringType(), True),
        T.StructField("loaded_at", T.TimestampType(), True),
    ]
)

# The warehouse session table. Its key is (session_id, etl_date); the four
# NOT NULL columns are session_id, user_id, etl_date and loaded_at.
WAREHOUSE_SCHEMA = T.StructType(
    [
        T.StructField("session_id", T.StringType(), True),
        T.StructField("user_id", T.StringType(), True),
        T.StructField("device", T.StringType(), True),
        T.StructField("event_count", T.IntegerType(), True),
        T.StructField("purchase_count", T.IntegerType(), True),
        T.StructField("total_revenue", T.DecimalType(12, 2), True),
        T.StructField("session_start", T.TimestampNTZType(), True),
        T.StructField("session_end", T.TimestampNTZType(), True),
        T.StructField("session_duration_min", T.DecimalType(8, 2), True),
        T.StructField("converted", T.BooleanType(), True),
        T.StructField("etl_date", T.DateType(), True),
        T.StructField("loaded_at", T.TimestampNTZType(), True),
    ]
)

WAREHOUSE_KEY = ["session_id", "etl_date"]
WAREHOUSE_REQUIRED = ["session_id", "user_id", "etl_date", "loaded_at"]

# The daily KPI view.
SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("etl_date", T.DateType(), True),
        T.StructField("total_sessions", T.LongType(), True),
        T.StructField("unique_users", T.LongType(), True),
        T.StructField("total_events", T.LongType(), True),
        T.StructField("total_purchases", T.LongType(), True),
        T.StructField("total_revenue", T.DecimalType(22, 0), True),
        T.StructField("conversion_rate_pct", T.DecimalType(5, 2), True),
    ]
)


def without(schema: T.StructType, *names: str) -> T.StructType:
    """The schema minus the named fields."""
    return T.StructType([f for f in schema.fields if f.name not in names])
