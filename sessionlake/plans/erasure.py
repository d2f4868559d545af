"""Erasing users from all stored data, day by day.

Only days that hold rows of these users are written again, without them; the
files of other days stay as they are. Their old files remain on disk until the
loads that ``day_tables.unused_loads`` lists are deleted.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sessionlake.plans.loads import refresh_daily_summary
from sessionlake.sources import day_tables, warehouse

ERASED = "store string, day string, rows_removed bigint, rows_left bigint"


class UserNotErased(RuntimeError):
    """Rows of an erased user are left."""


@dataclass(frozen=True)
class Store:
    """A day table with a ``user_id`` column."""

    root: str
    table: str
    schema: T.StructType
    day_column: str


def erase_from(store: Store, users: DataFrame) -> DataFrame:
    """Remove all rows of ``users`` (column ``user_id``, text); one row per changed day (``ERASED``).

    Ids are compared as text. Rows without a user stay, and so do repeated rows.
    """
    spark = users.sparkSession
    erased = users.select(F.col("user_id").alias("erased_user")).distinct()

    def rows_of_users(how: str, days: list[str | None] | None = None) -> DataFrame:
        rows = day_tables.read(spark, store.root, store.table, store.schema, store.day_column, days)
        return rows.join(erased, F.col("user_id").cast("string") == F.col("erased_user"), how)

    removed = {
        None if day is None else str(day): n
        for day, n in rows_of_users("left_semi").groupBy(store.day_column).count().collect()
    }
    if not removed:
        return spark.createDataFrame([], ERASED)
    days = list(removed)
    load = day_tables.write(rows_of_users("left_anti", days), store.root, store.table, store.day_column, sort_by=("user_id",))
    day_tables.publish(spark, store.root, [load], days)
    if not rows_of_users("left_semi", days).isEmpty():
        raise UserNotErased(f"{store.table} still holds rows of erased users")
    report = [(store.table, day, removed[day], load.rows.get(day, 0)) for day in days]
    return spark.createDataFrame(report, ERASED)


def erase_users(stores: list[Store], users: DataFrame, summary_root: str | None = None) -> DataFrame:
    """Erase ``users`` from all ``stores``; one row per store and changed day (``ERASED``).

    With ``summary_root`` the stored daily summary follows the days that change in
    the warehouse table. Erasing the same users again changes nothing.
    """
    reports = []
    for store in stores:
        reports.append(erase_from(store, users))
        if summary_root and store.table == warehouse.TABLE:
            days = [r["day"] for r in reports[-1].collect()]
            if days:
                refresh_daily_summary(warehouse.read_warehouse(users.sparkSession, store.root), summary_root, days)
    return reduce(DataFrame.union, reports)
