"""Time parsing and time-zone independent conversions.

All results here are the same whatever ``spark.sql.session.timeZone`` is:
text is parsed only with an explicit offset, and instants are turned into
UTC days or UTC wall-clock times through epoch arithmetic instead of the
session zone.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# The strict pattern of delivered event times, e.g. 2020-09-24 10:00:00+00:00.
STRICT_PATTERN = "yyyy-MM-dd HH:mm:ssxxx"
# The exact text shape that pattern accepts; guards against any leniency of
# the formatter (surrounding text, short fields).
STRICT_SHAPE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}[+-]\d{2}:\d{2}\z"

# Lenient shape used by bulk ingest: date, space or T, time, optional
# fraction, then optionally Z, " UTC" or an offset (none means UTC).
LENIENT_SHAPE = r"^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(\.(\d+))?(Z| UTC|[+-]\d{2}:\d{2})?\z"
_LENIENT_PATTERN = "yyyy-MM-dd HH:mm:ss.SSSSSSxxx"

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND



def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def strict_event_time(text: Column, pattern: str = STRICT_PATTERN) -> Column:
    """Parse event time text with ``pattern``; any other form gives NULL.

    With the default pattern only ``YYYY-MM-DD HH:MM:SS±HH:MM`` naming a real
    date and time parses; a ``UTC`` or ``Z`` suffix, fractions, a ``T``, a
    missing offset and impossible dates or times give NULL, never an error.
    """
    parsed = F.try_to_timestamp(text, F.lit(pattern))
    if pattern == STRICT_PATTERN:
        return F.when(text.rlike(STRICT_SHAPE), parsed)
    return parsed


def lenient_event_time(text: Column) -> Column:
    """Parse the lenient bulk-export forms of an event time to a UTC instant.

    Fractions are kept to the microsecond. A value that is not a real date
    and time, or does not have the shape, gives NULL.

    Once the anchored shape has matched, the parts sit at known places: the
    date in characters 1-10, the clock in 12-19, then an optional fraction
    and an optional zone at the very end (``Z``, `` UTC`` or a six-character
    offset). They are cut out with plain string functions, so the regex runs
    once per row.
    """
    tail = text.substr(F.lit(20), F.length(text))
    zone = (
        F.when(tail.endswith("Z"), F.lit("Z"))
        .when(tail.endswith(" UTC"), F.lit(" UTC"))
        .when((F.length(tail) >= 6) & F.substring(text, -6, 1).isin("+", "-"), F.substring(text, -6, 6))
        .otherwise(F.lit(""))
    )
    fraction = F.when(tail.startswith("."), tail.substr(F.lit(2), F.length(tail) - F.lit(1) - F.length(zone)))
    offset = F.when((zone == "") | (zone == "Z") | (zone == " UTC"), F.lit("+00:00")).otherwise(zone)
    micros = F.rpad(F.substring(F.coalesce(fraction, F.lit("")), 1, 6), 6, "0")
    normalised = F.concat(F.substring(text, 1, 10), F.lit(" "), F.substring(text, 12, 8), F.lit("."), micros, offset)
    return F.when(text.rlike(LENIENT_SHAPE), F.try_to_timestamp(normalised, F.lit(_LENIENT_PATTERN)))


def floor_div(value: Column, divisor: int) -> Column:
    """Exact floor division of a bigint column by a positive constant.

    The dividend is made a multiple of the divisor first, so the quotient is
    an exact integer even where a plain division would round.
    """
    remainder = F.pmod(value, F.lit(divisor))
    return ((value - remainder) / F.lit(divisor)).cast("long")


def utc_day(ts: Column) -> Column:
    """The UTC calendar day of an instant, as a DATE."""
    return F.date_from_unix_date(floor_div(F.unix_micros(ts), MICROS_PER_DAY).cast("int"))


def utc_day_text(ts: Column) -> Column:
    """The UTC calendar day of an instant as ``YYYY-MM-DD`` text."""
    return utc_day(ts).cast("string")


def epoch_micros_ntz(wall: Column) -> Column:
    """Microseconds since the epoch of a wall-clock (NTZ) time read as UTC."""
    return F.timestamp_diff("MICROSECOND", _epoch_ntz(), wall)


def to_utc_wall_clock(ts: Column) -> Column:
    """An instant as its UTC wall-clock time (TIMESTAMP_NTZ)."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), _epoch_ntz())


def from_utc_wall_clock(wall: Column) -> Column:
    """A UTC wall-clock time (TIMESTAMP_NTZ) as an instant (TIMESTAMP)."""
    return F.timestamp_micros(epoch_micros_ntz(wall))


def whole_seconds(ts: Column, wall_clock: bool = False) -> Column:
    """Epoch seconds with the fraction dropped (floor)."""
    if wall_clock:
        return floor_div(epoch_micros_ntz(ts), MICROS_PER_SECOND)
    return F.unix_seconds(ts)


def instant_text(ts: Column) -> Column:
    """An instant written as ``YYYY-MM-DD HH:MM:SS+00:00`` in UTC."""
    return F.concat(F.date_format(to_utc_wall_clock(ts), "yyyy-MM-dd HH:mm:ss"), F.lit("+00:00"))


def move_to_day(ts: Column, day: Column) -> Column:
    """Move an instant onto ``day`` (a DATE), keeping its UTC time of day."""
    shift = F.datediff(day, utc_day(ts)).cast("long") * F.lit(MICROS_PER_DAY)
    return F.timestamp_micros(F.unix_micros(ts) + shift)


def as_instant(value: str | datetime | None) -> datetime:
    """Normalise a run's fixed current time to an aware UTC datetime.

    Accepts an aware datetime, a naive one (taken as UTC), text such as
    ``2025-06-01 00:00:00`` or ``2025-06-01T00:00:00+00:00``, or None for
    the current time. A run converts it once at its start, so every step
    sees the same instant.
    """
    if value is None:
        return datetime.now(timezone.utc)
    if isinstance(value, str):
        text = value.strip().replace(" UTC", "+00:00").replace("Z", "+00:00")
        value = datetime.fromisoformat(text)
    if value.tzinfo is None:
        return value.replace(tzinfo=timezone.utc)
    return value.astimezone(timezone.utc)


def instant_literal(value: str | datetime) -> Column:
    """A TIMESTAMP literal for a run's fixed current time."""
    return F.lit(as_instant(value)).cast("timestamp")


def wall_clock_literal(value: str | datetime) -> Column:
    """A TIMESTAMP_NTZ literal holding the UTC wall clock of ``value``."""
    text = as_instant(value).strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(text).cast("timestamp_ntz")
