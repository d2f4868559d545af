"""Jobs over the warehouse session table (``stored_sessions``) and the run
log (``job_runs``): daily KPIs, dashboard queries and load checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sessionlake.operators import customers, quality, reports, runs, sessions
from sessionlake.sources import warehouse
from sessionlake.sources.tables import job_runs, stored_sessions

DAY = "2025-04-07"


def daily_distinct_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct sessions and users per warehouse day."""
    return reports.daily_distinct_counts(stored_sessions(spark, tables_dir))


def approx_daily_distinct_counts(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Distinct sessions and users per warehouse day from HyperLogLog sketches."""
    return reports.approx_daily_distinct_counts(stored_sessions(spark, tables_dir), rsd)


def daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summed events, purchases and whole-unit revenue per warehouse day."""
    return reports.daily_totals(stored_sessions(spark, tables_dir))


def daily_conversion_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Converted share of session rows per warehouse day, in percent."""
    return reports.daily_conversion_rate(stored_sessions(spark, tables_dir))


def daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily KPI view over the whole warehouse, newest day first."""
    return reports.daily_summary(stored_sessions(spark, tables_dir))


def series_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dashboard series: sessions per day, oldest first."""
    return reports.series(daily_summary(spark, tables_dir), "total_sessions")


def series_conversion_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dashboard series: conversion rate per day, oldest first."""
    return reports.series(daily_summary(spark, tables_dir), "conversion_rate_pct")


def series_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dashboard series: whole-unit revenue per day, oldest first."""
    return reports.series(daily_summary(spark, tables_dir), "total_revenue")


def series_unique_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dashboard series: distinct users per day, oldest first."""
    return reports.series(daily_summary(spark, tables_dir), "unique_users")


def recent_days_summary(spark: SparkSession, tables_dir: str, days: int = 7) -> DataFrame:
    """Dashboard table: the latest days without the event total."""
    return reports.recent_days_summary(stored_sessions(spark, tables_dir), days)


def summary_preview(spark: SparkSession, tables_dir: str, days: int = 10) -> DataFrame:
    """The latest days of the summary with every column."""
    return reports.summary_preview(stored_sessions(spark, tables_dir), days)


def sessions_for_day(spark: SparkSession, tables_dir: str, day: str = DAY, rows: int = 5) -> DataFrame:
    """The first session rows of one day by session id."""
    return reports.sessions_for_day(stored_sessions(spark, tables_dir), day, rows)


def scan_warehouse(spark: SparkSession, tables_dir: str, day: str = DAY) -> DataFrame:
    """One day of the warehouse table, filtered at the source."""
    return warehouse.scan_warehouse(stored_sessions(spark, tables_dir), day)


def session_derived_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Duration and converted flag recomputed from stored bounds and counts."""
    derived = sessions.session_derived_columns(stored_sessions(spark, tables_dir))
    return derived.select("session_id", "etl_date", "session_duration_min", "converted")


def load_reconciliation(spark: SparkSession, tables_dir: str, fail: bool = False) -> DataFrame:
    """Rows each day's load reported sending against rows stored that day.

    With ``fail`` a mismatch raises an error naming the days; otherwise the
    report is returned for inspection.
    """
    sent = quality.rows_sent_per_day(job_runs(spark, tables_dir))
    report = quality.load_reconciliation(sent, stored_sessions(spark, tables_dir))
    if fail:
        quality.assert_reconciled(report)
    return report


def validate_run_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each run's requested day, parsed or with the reason it is unusable."""
    return runs.validate_run_dates(job_runs(spark, tables_dir))


def user_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What share of each week's new users came back in each later week."""
    return customers.user_retention(stored_sessions(spark, tables_dir))


def purchase_propensity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every known user is to buy within the next seven days."""
    return customers.purchase_propensity(stored_sessions(spark, tables_dir))
