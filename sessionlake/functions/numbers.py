"""Reading prices and exact rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A decimal or exponent number with an optional sign, or NaN / Infinity.
NUMBER_SHAPE = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$|^([+-]?Infinity|NaN)$"
# White space ignored around a price: space, tab, newline, vertical tab,
# form feed and carriage return.
_WHITE_SPACE = " \t\n\x0b\f\r"


def price_value(price: Column, dtype: T.DataType | None = None) -> Column:
    """Read price text as a double; malformed text gives NULL, never an error.

    Surrounding white space is ignored; ``1e3`` reads as 1000, ``NaN`` and
    ``Infinity`` as those values, while ``n/a``, ``12,50`` and empty text give
    NULL. Already numeric input (``dtype`` numeric) passes through as a double.
    """
    if dtype is not None and isinstance(dtype, T.NumericType):
        return price.cast("double")
    trimmed = F.btrim(price, F.lit(_WHITE_SPACE))
    return F.when(trimmed.rlike(NUMBER_SHAPE), trimmed.try_cast("double"))


def duration_minutes(start_seconds: Column, end_seconds: Column) -> Column:
    """Whole-second span in minutes, rounded half up to 2 places, as a double.

    The division runs in decimal arithmetic, so the rounding is exact.
    """
    span = (end_seconds - start_seconds).cast(T.DecimalType(20, 0))
    return F.round(span / F.lit(60).cast(T.DecimalType(20, 0)), 2).cast("double")


def percent_half_up(part: Column, whole: Column) -> Column:
    """100 × part / whole rounded half up to 2 places, as DECIMAL(5,2).

    Integer arithmetic keeps it exact: round(10000·k / n) half up equals
    floor((20000·k + n) / (2·n)). NULL when ``whole`` is 0 or NULL.
    """
    k = part.cast("long")
    n = F.nullif(whole.cast("long"), F.lit(0))
    hundredths = F.floor((k * 20000 + n) / (n * 2)).cast("long")
    return (hundredths.cast(T.DecimalType(12, 0)) / F.lit(100)).cast(T.DecimalType(5, 2))


def round_whole_units(amount: Column) -> Column:
    """Round an exact decimal amount half away from zero to whole units."""
    return F.round(amount, 0).cast(T.DecimalType(22, 0))
