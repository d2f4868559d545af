"""The day transform and the multi-day backfill.

Both read raw rows once: the scan classifies every row (clean or rejected,
with the first broken rule) and one write stores clean events by day and
event type beside the quarantine. The session rollup then reads the written
clean events, and the run's counts come from the written rows, so the raw
input is never scanned twice. One ``as_of`` serves every step.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionlake.functions.times import as_instant
from sessionlake.operators.quality import DROP_RATE_WARN_THRESHOLD, drop_rate_report, warn_high_drop_rates
from sessionlake.operators.sessions import session_stats
from sessionlake.sources import day_tables, outputs

log = logging.getLogger(__name__)


@dataclass
class TransformRun:
    """Where a run wrote, which days it processed and its per-day report."""

    out_root: str
    days: list[str]
    report: DataFrame
    flagged_days: list[str]

    def sessions(self) -> DataFrame:
        spark = self.report.sparkSession
        return outputs.read_sessions(spark, self.out_root, self.days)

    def clean_events(self) -> DataFrame:
        spark = self.report.sparkSession
        return outputs.clean_rows(outputs.read_events(spark, self.out_root, self.days))


def run_transform(
    raw: DataFrame,
    out_root: str,
    as_of: str | datetime,
    day: str | None = None,
    threshold: float = DROP_RATE_WARN_THRESHOLD,
) -> TransformRun:
    """Clean, check and roll up raw rows of one day or of every day they hold.

    ``raw`` has the nine text columns and ``file_date``. With ``day`` given,
    only that day's rows are used; otherwise every day in ``raw`` is processed
    in the same jobs. Each processed day ends holding exactly this run's rows,
    and readers see earlier output until all new rows are written. The per-day
    report (one row per day) is kept as a small local table. Days whose drop
    rate exceeds ``threshold`` raise a ``DropRateWarning``; the run never fails
    on it.
    """
    as_of = as_instant(as_of)
    spark = raw.sparkSession
    root = out_root.rstrip("/")
    if day is not None:
        raw = raw.where(F.col("file_date") == F.lit(day))

    events_load = outputs.write_events(outputs.classify_events(raw, as_of), root)
    days = [day] if day is not None else sorted(d for d in events_load.rows if d is not None)
    events = day_tables.read_load(spark, root, events_load, outputs.EVENTS_SCHEMA)
    sessions = session_stats(outputs.clean_rows(events), as_of, etl_date=day)
    sessions_load = outputs.write_sessions(sessions, root)
    clean = events.where(F.col("status") == outputs.CLEAN).groupBy("file_date").count().collect()
    day_tables.publish(spark, root, [events_load, sessions_load], days)

    clean_rows = dict(map(tuple, clean))
    counts = [(d, events_load.rows.get(d, 0), clean_rows.get(d, 0), sessions_load.rows.get(d, 0)) for d in days]
    counted = spark.createDataFrame(counts, "file_date string, raw_rows bigint, clean_rows bigint, session_rows bigint")
    report = drop_rate_report(counted, threshold)
    flagged = [r["file_date"] for r in warn_high_drop_rates(report)]
    log.info("transform read %s raw rows of %d day(s)", sum(events_load.rows.values()), len(days))
    return TransformRun(root, days, report, flagged)
