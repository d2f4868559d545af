"""Checks on requested run days."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionlake.functions.dates import calendar_day, day_reason


def validate_run_dates(job_runs: DataFrame) -> DataFrame:
    """Each run's requested day: the DATE when usable, else why not.

    ``reason`` is NULL for a valid day, ``empty`` for empty text and
    ``not_a_date`` otherwise. Nothing is trimmed.
    """
    text = F.col("logical_ds")
    return job_runs.select("run_id", "logical_ds", calendar_day(text).alias("run_date"), day_reason(text).alias("reason"))


def run_targets(job_runs: DataFrame) -> DataFrame:
    """Distinct valid requested days as DATE column ``target_date``."""
    return (
        job_runs.select(calendar_day(F.col("logical_ds")).alias("target_date"))
        .where(F.col("target_date").isNotNull())
        .distinct()
    )
