"""Parquet tables kept by day, whose changes become visible all at once.

A folder holds one or more such tables:

``<table>/load=<load>/<day column>=<day>/``
    the rows that one load wrote for a day; never changed afterwards;
``lists/number=<number>/``
    a complete list of the loads that hold each day's rows, of all tables.

Writing a load changes nothing for readers. Publishing it writes the next list,
and only the newest list counts: a reader sees either all of a change or none of
it, and a run that stops before leaves the tables as they were. Lists are ordered
by their numbers, never by clocks. A number can be taken only once, and a change
to a day that another one has changed since it started fails.

Loads that the newest list doesn't name stay, since readers may still use them;
``unused_loads`` finds them for a clean-up.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sessionlake.sources.workdir import folder_names, move_to_new

NULL_DAY = "__HIVE_DEFAULT_PARTITION__"
LISTED = "table string, day string, load string, rows bigint"


class ChangedMeanwhile(RuntimeError):
    """A day was changed by someone else while this change was being made."""


@dataclass(frozen=True)
class Contents:
    """One list: its number and, for each table and day, the loads with their rows."""

    number: int
    loads: dict[tuple[str, str | None], dict[str, int]]

    def days(self, table: str) -> list[str | None]:
        """The days of ``table`` that hold rows, in order."""
        return sorted((day for name, day in self.loads if name == table), key=lambda day: day or "")


@dataclass(frozen=True)
class Load:
    """Written rows of one load, and what the folder held when it was started."""

    table: str
    name: str
    rows: dict[str | None, int]
    started: Contents


def contents(spark: SparkSession, root: str) -> Contents:
    """What the tables hold now; reads the newest list alone."""
    numbers = [int(name.split("=")[1]) for name in folder_names(spark, f"{root}/lists") if name.startswith("number=")]
    if not numbers:
        return Contents(0, {})
    loads: dict[tuple[str, str | None], dict[str, int]] = {}
    for table, day, load, rows in spark.read.schema(LISTED).parquet(f"{root}/lists/number={max(numbers)}").collect():
        loads.setdefault((table, day), {})[load] = rows
    return Contents(max(numbers), loads)


def write(
    rows: DataFrame,
    root: str,
    table: str,
    day_column: str,
    partition_by: tuple[str, ...] = (),
    sort_by: tuple[str, ...] = (),
    rows_per_file: int = 0,
) -> Load:
    """Write ``rows`` as a load that no reader sees yet.

    The ``rebalance`` hint lets adaptive execution split a large day over
    several tasks and put small ones together.
    """
    spark, name, folders = rows.sparkSession, uuid.uuid4().hex, [day_column, *partition_by]
    started = contents(spark, root)
    placed = rows.hint("rebalance", *folders)
    if sort_by:
        placed = placed.sortWithinPartitions(*folders, *sort_by)
    path = f"{root}/{table}/load={name}"
    placed.write.option("maxRecordsPerFile", rows_per_file).partitionBy(*folders).parquet(path)
    counts = spark.read.schema(rows.schema).parquet(path).groupBy(day_column).count().collect()
    return Load(table, name, {None if day is None else str(day): n for day, n in counts}, started)


def read_load(spark: SparkSession, root: str, load: Load, schema: T.StructType) -> DataFrame:
    """The rows of one load, published or not."""
    return spark.read.schema(schema).parquet(f"{root}/{load.table}/load={load.name}").select(*schema.fieldNames())


def publish(spark: SparkSession, root: str, loads: list[Load], days: list[str | None], replaces: bool = True) -> None:
    """Make ``days`` hold the rows of ``loads``, or add them to what the days hold.

    This applies to the tables that ``loads`` were written for. Raises
    ``ChangedMeanwhile`` if one of the days was changed since the first load started.
    """
    changed = {(load.table, day) for load in loads for day in days}
    started = min((load.started for load in loads), key=lambda seen: seen.number)
    while changed:
        now = contents(spark, root)
        others = [key for key in changed if now.loads.get(key) != started.loads.get(key)]
        if others:
            raise ChangedMeanwhile(f"changed by another load: {sorted(map(str, others))}")
        held = dict(now.loads)
        for table, day in changed:
            kept = {} if replaces else held.get((table, day), {})
            held[table, day] = kept | {load.name: load.rows[day] for load in loads if load.table == table and load.rows.get(day)}
        listed = [(*key, load, rows) for key, names in held.items() for load, rows in names.items()]
        draft = f"{root}/lists/.{uuid.uuid4().hex}"
        spark.createDataFrame(listed, LISTED).coalesce(1).write.parquet(draft)
        if move_to_new(spark, draft, f"{root}/lists/number={now.number + 1}"):
            return


def read(
    spark: SparkSession, root: str, table: str, schema: T.StructType, day_column: str, days: list[str] | None = None
) -> DataFrame:
    """A table as it is now, or only ``days`` of it; other days' folders aren't listed.

    Later changes don't touch the files of the result.
    """
    folders = [
        f"{root}/{table}/load={load}/{day_column}={day or NULL_DAY}"
        for (name, day), loads in contents(spark, root).loads.items()
        if name == table and (days is None or day in days)
        for load in loads
    ]
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", f"{root}/{table}").parquet(*folders).select(*schema.fieldNames())


def create_live_view(spark: SparkSession, root: str, table: str, schema: T.StructType, day_column: str, view: str) -> None:
    """Let SQL read a table under a name that follows later changes.

    The view is SQL text, so each query looks up the newest list and the folders
    anew. It needs a table that once held rows.
    """
    lists = f"parquet.`{root}/lists`"
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY VIEW {view} AS
        SELECT {", ".join(f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}" for f in schema.fields)}
        FROM parquet.`{root}/{table}`
        LEFT SEMI JOIN (
            SELECT load AS listed_load, CAST(day AS DATE) AS listed_day FROM {lists}
            WHERE table = '{table}' AND number = (SELECT max(number) FROM {lists})
        ) ON load = listed_load AND {day_column} = listed_day""")


def unused_loads(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Loads of a table (``load``) that hold no day's rows now, or not yet: replaced, stopped or still running."""
    used = {load for (name, _), loads in contents(spark, root).loads.items() if name == table for load in loads}
    written = {name.removeprefix("load=") for name in folder_names(spark, f"{root}/{table}") if name.startswith("load=")}
    return spark.createDataFrame([(load,) for load in sorted(written - used)], "load string")
