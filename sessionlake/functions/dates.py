"""Calendar day validation."""

from __future__ import annotations

import re
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exactly four digits, a dash, two digits, a dash and two digits.
DAY_SHAPE = r"^\d{4}-\d{2}-\d{2}$"
_DAY_RE = re.compile(r"\d{4}-\d{2}-\d{2}")


def calendar_day(text: Column) -> Column:
    """``YYYY-MM-DD`` text naming a real calendar day, as a DATE; else NULL.

    Nothing is trimmed: a leading space, ``2025-3-9`` or ``2025-03-32`` give
    NULL.
    """
    return F.when(text.rlike(DAY_SHAPE), F.try_to_date(text, "yyyy-MM-dd"))


def day_reason(text: Column) -> Column:
    """Why a requested day is unusable: NULL when valid, else a short code."""
    return (
        F.when(calendar_day(text).isNotNull(), F.lit(None).cast("string"))
        .when(text == "", F.lit("empty"))
        .otherwise(F.lit("not_a_date"))
    )


def parse_day(value: str | date) -> date:
    """Validate a run's target day given as ``YYYY-MM-DD`` text.

    Raises ``ValueError`` for anything else, before any Spark work starts.
    """
    if isinstance(value, date):
        return value
    if not isinstance(value, str) or not _DAY_RE.fullmatch(value):
        raise ValueError(f"not a YYYY-MM-DD day: {value!r}")
    return date.fromisoformat(value)
