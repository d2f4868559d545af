from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from sessionlake.operators import cleaning, sessions
from tests.rows import raw_frame, raw_row

AS_OF = "2025-01-01 00:00:00+00:00"


def test_session_across_midnight_gives_one_row_per_file_day(spark):
    rows = [
        raw_row(time="2024-06-30 23:59:00+00:00", day="2024-06-30"),
        raw_row(time="2024-07-01 00:01:00+00:00", day="2024-07-01"),
        raw_row(time="2024-06-29 23:00:00+00:00", day="2024-07-01"),
    ]
    stats = sessions.session_stats(cleaning.clean_events(raw_frame(spark, rows), AS_OF), AS_OF)
    got = sorted((r["etl_date"], r["event_count"]) for r in stats.collect())
    assert got == [("2024-06-30", 1), ("2024-07-01", 2)]


def test_duplicates_count_twice_and_nan_revenue(spark):
    rows = [raw_row(event_type="purchase", price="10.00")] * 2 + [
        raw_row(event_type="purchase", price="NaN", session="s2")
    ]
    stats = {r["session_id"]: r for r in sessions.session_stats(cleaning.clean_events(raw_frame(spark, rows), AS_OF), AS_OF).collect()}
    assert (stats["s1"]["event_count"], stats["s1"]["purchase_count"], stats["s1"]["total_revenue"]) == (2, 2, 20.0)
    assert stats["s2"]["total_revenue"] != stats["s2"]["total_revenue"]


def test_duration_drops_fractions_before_subtracting(spark):
    df = spark.createDataFrame(
        [(datetime(2020, 1, 1, 0, 0, 0, 900000), datetime(2020, 1, 1, 0, 1, 0, 100000), 1)],
        "session_start timestamp_ntz, session_end timestamp_ntz, purchase_count int",
    )
    row = sessions.session_derived_columns(df).first()
    assert (row["session_duration_min"], row["converted"]) == (1.0, True)


def test_rollup_aggregates_partially_before_the_shuffle(spark):
    rows = [raw_row(time=f"2024-06-30 10:{m:02d}:00+00:00") for m in range(30)]
    stats = sessions.session_stats(cleaning.clean_events(raw_frame(spark, rows), AS_OF), AS_OF)
    plan = stats._jdf.queryExecution().executedPlan().toString()
    assert "partial_count" in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    assert stats.where(F.col("event_count") == 30).count() == 1


def test_rollup_does_not_depend_on_partitioning(spark):
    rows = [
        raw_row(time=f"2024-06-30 10:{m:02d}:00+00:00", session=f"s{m % 7}", user=f"u{m % 3}",
                event_type="purchase" if m % 5 == 0 else "view", price=f"{m}.25")
        for m in range(60)
    ]
    raw = raw_frame(spark, rows)
    base = sorted(map(tuple, sessions.session_stats(cleaning.clean_events(raw, AS_OF), AS_OF).collect()))
    for parts in (1, 3, 11):
        spark.conf.set("spark.sql.shuffle.partitions", str(parts))
        try:
            again = sessions.session_stats(cleaning.clean_events(raw.repartition(parts), AS_OF), AS_OF)
            assert sorted(map(tuple, again.collect())) == base
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "4")


def test_fused_rollup_equals_filter_then_rollup(spark):
    rows = [
        raw_row(),
        raw_row(),
        raw_row(event_type="purchase", price="NaN", session="s2"),
        raw_row(event_type="purchase", price="0", session="s2"),
        raw_row(event_type=None, price="4.50", session="s2"),
        raw_row(session=None),
        raw_row(user=None, session="s3"),
        raw_row(time="2025-04-01 10:00:00 UTC", session="s3"),
        raw_row(time="2099-01-01 00:00:00+00:00", session="s4"),
        raw_row(day="2024-07-01", time="2024-06-29 08:00:00+00:00"),
    ]
    raw = raw_frame(spark, rows)

    def norm(df):
        return sorted(tuple("nan" if isinstance(v, float) and v != v else v for v in r) for r in df.collect())

    assert norm(sessions.raw_session_stats(raw, AS_OF)) == norm(sessions.session_stats(cleaning.clean_events(raw, AS_OF), AS_OF))
    assert {r["session_id"] for r in sessions.raw_session_stats(raw, AS_OF).collect()} == {"s1", "s2"}
