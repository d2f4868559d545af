from datetime import date, datetime, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from sessionlake.functions import dates, numbers, times


def _one(spark, expr, value, ddl="s string"):
    return spark.createDataFrame([(value,)], ddl).select(expr(F.col("s")).alias("r")).first()["r"]


def _utc(*parts):
    return datetime(*parts, tzinfo=timezone.utc)


def _as_utc(value):
    return value.astimezone(timezone.utc) if value.tzinfo else value.replace(tzinfo=timezone.utc)


# Made-up time and price texts for the tests, many deliberately malformed.
@pytest.mark.parametrize(
    "text, expected",
    [
        ("2024-06-30 10:00:00+00:00", _utc(2024, 6, 30, 10, 0, 0)),
        ("2021-03-04 05:06:07+09:00", _utc(2021, 3, 3, 20, 6, 7)),
        ("2025-06-01 00:00:00-00:00", _utc(2025, 6, 1)),
        ("2025-04-01 10:00:00 UTC", None),
        ("2025-04-01T10:00:00Z", None),
        ("2025-04-01 10:00:00.5+00:00", None),
        ("2025-04-01 10:00:00", None),
        ("2025-04-31 10:00:00+00:00", None),
        ("2025-04-01 25:61:00+00:00", None),
        (" 2025-04-01 10:00:00+00:00", None),
        ("", None),
        (None, None),
        ("1743500000", None),
    ],
)
def test_strict_event_time(spark, text, expected):
    got = _one(spark, times.strict_event_time, text)
    assert (got and _as_utc(got)) == expected


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2025-04-01 10:00:00+00:00", _utc(2025, 4, 1, 10)),
        ("2025-04-01 10:00:00 UTC", _utc(2025, 4, 1, 10)),
        ("2025-04-01T10:00:00Z", _utc(2025, 4, 1, 10)),
        ("2025-04-01 10:00:00", _utc(2025, 4, 1, 10)),
        ("2025-04-01 10:00:00.366746+00:00", _utc(2025, 4, 1, 10, 0, 0, 366746)),
        ("2025-04-01 10:00:00.5", _utc(2025, 4, 1, 10, 0, 0, 500000)),
        ("2021-03-04 05:06:07+09:00", _utc(2021, 3, 3, 20, 6, 7)),
        ("2025-02-29 00:00:00", None),
        ("not-a-time", None),
        ("", None),
    ],
)
def test_lenient_event_time(spark, text, expected):
    got = _one(spark, times.lenient_event_time, text)
    assert (got and _as_utc(got)) == expected


def test_utc_day_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Seoul")
    try:
        df = spark.createDataFrame([("2021-03-04 05:06:07+09:00",)], "s string")
        ts = times.lenient_event_time(F.col("s"))
        row = df.select(
            times.utc_day_text(ts).alias("day"),
            times.to_utc_wall_clock(ts).alias("wall"),
            times.instant_text(ts).alias("text"),
            times.move_to_day(ts, F.lit("2021-05-01").cast("date")).alias("moved"),
        ).first()
    finally:
        spark.conf.unset("spark.sql.session.timeZone")
    assert row["day"] == "2021-03-03"
    assert row["wall"] == datetime(2021, 3, 3, 20, 6, 7)
    assert row["text"] == "2021-03-03 20:06:07+00:00"
    assert _as_utc(row["moved"]) == _utc(2021, 5, 1, 20, 6, 7)


@pytest.mark.parametrize(
    "text, expected",
    [
        ("9.99", 9.99),
        ("1e3", 1000.0),
        (" 19.99", 19.99),
        ("\t7\n", 7.0),
        ("-5.00", -5.0),
        ("n/a", None),
        ("12,50", None),
        ("", None),
        (None, None),
        ("1d", None),
        ("99999999999.99", 99999999999.99),
    ],
)
def test_price_value(spark, text, expected):
    assert _one(spark, numbers.price_value, text) == expected


def test_price_nan_and_infinity(spark):
    import math

    assert math.isnan(_one(spark, numbers.price_value, "NaN"))
    assert _one(spark, numbers.price_value, "Infinity") == float("inf")


@pytest.mark.parametrize(
    "k, n, expected",
    [(23, 4000, Decimal("0.58")), (1, 2, Decimal("50.00")), (1, 3, Decimal("33.33")), (2, 3, Decimal("66.67")),
     (0, 7, Decimal("0.00")), (7, 7, Decimal("100.00")), (0, 0, None)],
)
def test_percent_half_up(spark, k, n, expected):
    df = spark.createDataFrame([(k, n)], "k long, n long")
    assert df.select(numbers.percent_half_up(F.col("k"), F.col("n")).alias("p")).first()["p"] == expected


@pytest.mark.parametrize("amount, expected", [("2.50", 3), ("-2.50", -3), ("2.49", 2), ("20.00", 20)])
def test_round_whole_units(spark, amount, expected):
    df = spark.createDataFrame([(Decimal(amount),)], "a decimal(12,2)")
    assert df.select(numbers.round_whole_units(F.col("a")).alias("r")).first()["r"] == Decimal(expected)


def test_duration_minutes_is_exact(spark):
    df = spark.createDataFrame([(0, 300), (0, 1), (10, 0), (0, 0)], "a long, b long")
    got = [r["d"] for r in df.select(numbers.duration_minutes(F.col("a"), F.col("b")).alias("d")).collect()]
    assert got == [5.0, 0.02, -0.17, 0.0]


@pytest.mark.parametrize(
    "text, expected, reason",
    [
        ("2025-03-19", date(2025, 3, 19), None),
        ("2024-02-29", date(2024, 2, 29), None),
        ("2025-04", None, "not_a_date"),
        ("2025/03/07", None, "not_a_date"),
        ("2025-3-9", None, "not_a_date"),
        ("2025-03-32", None, "not_a_date"),
        (" 2025-03-22", None, "not_a_date"),
        ("", None, "empty"),
    ],
)
def test_calendar_day(spark, text, expected, reason):
    df = spark.createDataFrame([(text,)], "s string")
    row = df.select(dates.calendar_day(F.col("s")).alias("d"), dates.day_reason(F.col("s")).alias("r")).first()
    assert (row["d"], row["r"]) == (expected, reason)


def test_parse_day_rejects_non_dates():
    assert dates.parse_day("2025-03-19") == date(2025, 3, 19)
    for bad in ["2025-04", "2025-3-9", " 2025-03-22", "2025-03-32", "2020-09"]:
        with pytest.raises(ValueError):
            dates.parse_day(bad)


def test_as_instant_forms():
    want = _utc(2025, 6, 1)
    assert times.as_instant("2025-06-01 00:00:00") == want
    assert times.as_instant("2025-06-01T00:00:00Z") == want
    assert times.as_instant("2025-06-01 09:00:00+09:00") == want
    assert times.as_instant(datetime(2025, 6, 1)) == want
