"""Reading the input tables of a run.

A tables folder holds one Parquet dataset per table, named ``<table>.parquet``:
``shop_events`` (delivered day files as text), ``lake_events`` (the typed
event lake), ``stored_sessions`` (the warehouse session table) and
``job_runs`` (daily run attempts).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    """The path of a table in a tables folder."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of a tables folder."""
    return spark.read.parquet(table_path(tables_dir, name))


def shop_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows of the delivered day files: nine text columns and ``file_date``."""
    return read_table(spark, tables_dir, "shop_events")


def lake_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed event lake; ``date`` is the UTC day of ``event_time``."""
    return read_table(spark, tables_dir, "lake_events")


def stored_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Warehouse session rows loaded by earlier runs."""
    return read_table(spark, tables_dir, "stored_sessions")


def job_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attempts of the daily job with their requested days and load counts."""
    return read_table(spark, tables_dir, "job_runs")
