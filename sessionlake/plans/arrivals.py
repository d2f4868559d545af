"""Adding arriving day files to an event lake that already holds rows."""

from __future__ import annotations

import logging
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionlake.operators.lake import typed_events, with_event_date
from sessionlake.plans.erasure import Store
from sessionlake.sources import day_tables

log = logging.getLogger(__name__)

NUMBERED = ("product_id", "category_id", "user_id")


@dataclass(frozen=True)
class Merged:
    """Rows added by a merge, and the rows and days that the lake holds after it."""

    added: int
    rows: int
    days: int


def _whole_number(text: Column) -> Column:
    return F.when(text.rlike(r"^[+-]?[0-9]+\z"), text.try_cast("bigint"))


def lake_rows(raw: DataFrame) -> DataFrame:
    """Raw rows as the lake keeps them: typed, ids as numbers, under the UTC day of their time."""
    typed = typed_events(raw)
    return with_event_date(typed.withColumns({name: _whole_number(F.col(name)) for name in NUMBERED}))


def rows_to_add(arrived: DataFrame, held: DataFrame) -> DataFrame:
    """Each distinct row of ``arrived`` that ``held`` lacks; both have the same columns.

    Rows are shuffled before they are grouped. Nearly all differ, so grouping them
    where they are read as well would only hold all rows of a file in memory.
    """
    both = arrived.withColumn("held", F.lit(False)).union(held.withColumn("held", F.lit(True)))
    grouped = both.repartition(*arrived.columns).groupBy(*arrived.columns).agg(F.bool_or("held").alias("held"))
    return grouped.where("NOT held").select(*arrived.columns)


def merge_files(raw: DataFrame, lake: Store) -> Merged:
    """Add the rows of one or more day files to the days on which they happened.

    A row is added once, and not at all if the lake has one that is equal in every
    column. Nothing that the lake holds is changed or removed, so files can come in
    any order and again. Only days that receive rows are written, and these rows
    become visible together.
    """
    spark, columns = raw.sparkSession, lake.schema.fieldNames()
    started = day_tables.contents(spark, lake.root)
    arrived = lake_rows(raw).select(*columns)
    days = [row[0] for row in arrived.select(lake.day_column).distinct().collect()]
    held = day_tables.read(spark, lake.root, lake.table, lake.schema, lake.day_column, days)
    load = replace(day_tables.write(rows_to_add(arrived, held), lake.root, lake.table, lake.day_column), started=started)
    day_tables.publish(spark, lake.root, [load], list(load.rows), replaces=False)
    now = day_tables.contents(spark, lake.root)
    rows = sum(n for (table, _), loads in now.loads.items() if table == lake.table for n in loads.values())
    merged = Merged(sum(load.rows.values()), rows, len([day for day in now.days(lake.table) if day]))
    log.info("%s rows added; the lake holds %s rows on %s days", merged.added, merged.rows, merged.days)
    return merged
