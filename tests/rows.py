"""Small raw rows built by the tests.

All values are made up for the tests; some are deliberately malformed
(bad times, unreadable prices, missing ids) to exercise the cleaning rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sessionlake.schemas import RAW_TABLE_COLUMNS

RAW_DDL = ", ".join(f"{c} string" for c in RAW_TABLE_COLUMNS)


DAY = "2024-06-30"
PLAIN = {"event_type": "view", "price": "0.00", "user_id": "u1", "user_session": "s1"}


def raw_row(day=DAY, time=None, **values):
    """A row of a day's file that cleaning keeps: a free view in the early evening.

    ``time`` is the whole text of its time; ``session``, ``user``, ``product``,
    ``category`` and ``code`` stand for the columns with longer names.
    """
    short = {"session": "user_session", "user": "user_id", "product": "product_id", "category": "category_id", "code": "category_code"}
    row = PLAIN | {short.get(name, name): value for name, value in values.items()}
    row |= {"event_time": f"{day} 18:20:05+00:00" if time is None else time, "file_date": day}
    return tuple(row.get(column) for column in RAW_TABLE_COLUMNS)


def raw_frame(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, RAW_DDL)
