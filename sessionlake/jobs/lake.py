"""Jobs over the event lake (``lake_events``) and bulk ingest into a lake."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlake.functions.dates import parse_day
from sessionlake.operators import lake as lake_ops
from sessionlake.operators.runs import run_targets
from sessionlake.plans import slicing
from sessionlake.schemas import EVENT_COLUMNS
from sessionlake.sources import csv_files, workdir
from sessionlake.sources import lake as lake_io
from sessionlake.sources.tables import job_runs, lake_events, shop_events

log = logging.getLogger(__name__)

SOURCE_DAY = "2025-03-17"
TARGET_DAY = "2025-03-19"


def lake_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per lake day, the NULL day included."""
    return lake_ops.lake_profile(lake_events(spark, tables_dir))


def list_lake_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lake's days, ascending; an empty lake is an error."""
    return lake_io.list_lake_dates(lake_events(spark, tables_dir))


def scan_lake_day(spark: SparkSession, tables_dir: str, day: str = SOURCE_DAY) -> DataFrame:
    """Every lake row of one day."""
    return lake_io.scan_lake_day(lake_events(spark, tables_dir), parse_day(day).isoformat())


def rebase_event_date(
    spark: SparkSession, tables_dir: str, source: str = SOURCE_DAY, target: str = TARGET_DAY
) -> DataFrame:
    """One lake day's rows moved onto another date."""
    day_rows = lake_io.scan_lake_day(lake_events(spark, tables_dir), parse_day(source).isoformat())
    return lake_ops.rebase_event_date(day_rows, parse_day(target).isoformat())


def nearest_lake_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nearest lake day of every valid requested run day."""
    days = lake_ops.lake_days(lake_events(spark, tables_dir))
    if days.isEmpty():
        raise lake_io.EmptyLakeError("the lake holds no day")
    return lake_ops.nearest_days(run_targets(job_runs(spark, tables_dir)), days)


def slice_day(
    spark: SparkSession, tables_dir: str, target: str = TARGET_DAY, export_dir: str | None = None
) -> DataFrame:
    """One day's events with nearest-day fallback, also exported as CSV."""
    out = export_dir or workdir.fresh_dir(spark, "slice")
    sliced = slicing.slice_day(lake_events(spark, tables_dir), target, export_dir=out)
    log.info("slice %s: source %s, fallback %s, written to %s", sliced.target, sliced.source, sliced.fallback, sliced.csv_path)
    return sliced.rows


def slice_days_for_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid requested day's slice, in one job."""
    return slicing.slice_days_for_runs(lake_events(spark, tables_dir), job_runs(spark, tables_dir))


def export_day_csv(spark: SparkSession, tables_dir: str, day: str = SOURCE_DAY, out_dir: str | None = None) -> DataFrame:
    """Write one lake day as ``events_<day>.csv`` and read the file back as text."""
    out = out_dir or workdir.fresh_dir(spark, "export")
    day = parse_day(day).isoformat()
    path = csv_files.export_day_csv(lake_io.scan_lake_day(lake_events(spark, tables_dir), day), out, day)
    return csv_files.read_text_csv(spark, path)


def write_event_lake(spark: SparkSession, tables_dir: str, lake_root: str | None = None) -> DataFrame:
    """Write the typed bulk rows as a day-partitioned lake and read it back."""
    root = lake_root or workdir.fresh_dir(spark, "lake")
    typed = lake_ops.with_event_date(lake_ops.typed_events(shop_events(spark, tables_dir)))
    lake_io.write_event_lake(typed.select(*EVENT_COLUMNS, "date"), root)
    return lake_io.read_lake(spark, root).select(*EVENT_COLUMNS, "date")


def bulk_ingest_lake(spark: SparkSession, tables_dir: str, lake_root: str | None = None) -> DataFrame:
    """Ingest every raw row into a day-partitioned lake; rows per day.

    The report covers the days that were written, also where the lake holds
    others. It reads their partition column alone, and its totals (rows and days) are logged.
    """
    root = lake_root or workdir.fresh_dir(spark, "lake")
    typed = lake_ops.with_event_date(lake_ops.typed_events(shop_events(spark, tables_dir)))
    written = lake_io.write_event_lake(typed.select(*EVENT_COLUMNS, "date"), root)
    profile = lake_ops.lake_profile(written.select("date"))
    totals = profile.agg(F.sum("rows").alias("rows"), F.count("date").alias("days")).first()
    log.info("ingested %s rows into %s days at %s", totals["rows"], totals["days"], root)
    return profile
