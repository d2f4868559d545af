"""Jobs that run the day transform and its writers over raw day-file rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlake.functions.dates import parse_day
from sessionlake.jobs import AS_OF
from sessionlake.operators.sessions import raw_session_stats
from sessionlake.plans.transform import run_transform
from sessionlake.schemas import CLEAN_COLUMNS, SESSION_COLUMNS
from sessionlake.sources import outputs, workdir
from sessionlake.sources.tables import shop_events

DAY = "2025-04-07"


def transform_day(
    spark: SparkSession, tables_dir: str, day: str = DAY, as_of: str = AS_OF, out_root: str | None = None
) -> DataFrame:
    """Run one file day through cleaning, the drop-rate check and the rollup.

    Writes the day's clean events (by event type, beside the quarantine) and
    session rows, replacing that day's earlier output, and returns the
    session rows read back.
    """
    root = out_root or workdir.fresh_dir(spark, "transform")
    run = run_transform(shop_events(spark, tables_dir), root, as_of, day=parse_day(day).isoformat())
    return run.sessions().select(*SESSION_COLUMNS)


def backfill_days(spark: SparkSession, tables_dir: str, as_of: str = AS_OF, out_root: str | None = None) -> DataFrame:
    """Run the transform for every file day in one job; all session rows."""
    root = out_root or workdir.fresh_dir(spark, "backfill")
    run = run_transform(shop_events(spark, tables_dir), root, as_of)
    return run.sessions().select(*SESSION_COLUMNS)


def write_clean_events(
    spark: SparkSession, tables_dir: str, day: str = DAY, as_of: str = AS_OF, out_root: str | None = None
) -> DataFrame:
    """Write one day's clean events by event type and read them back."""
    root = out_root or workdir.fresh_dir(spark, "events")
    day = parse_day(day).isoformat()
    raw = shop_events(spark, tables_dir).where(F.col("file_date") == F.lit(day))
    outputs.replace_events(outputs.classify_events(raw, as_of), root, day)
    return outputs.clean_rows(outputs.read_events(spark, root, [day])).select(*CLEAN_COLUMNS)


def write_session_stats(
    spark: SparkSession, tables_dir: str, day: str = DAY, as_of: str = AS_OF, out_root: str | None = None
) -> DataFrame:
    """Write one day's session rows and read them back."""
    root = out_root or workdir.fresh_dir(spark, "sessions")
    day = parse_day(day).isoformat()
    raw = shop_events(spark, tables_dir).where(F.col("file_date") == F.lit(day))
    outputs.replace_sessions(raw_session_stats(raw, as_of, etl_date=day), root, [day])
    return outputs.read_sessions(spark, root, [day]).select(*SESSION_COLUMNS)
