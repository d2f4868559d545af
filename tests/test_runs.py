"""Writers, the day transform and warehouse loads: round trips and re-runs."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from sessionlake.operators import cleaning, sessions
from sessionlake.plans.transform import run_transform
from sessionlake.schemas import SESSION_COLUMNS
from sessionlake.sources import outputs
from tests.rows import raw_frame, raw_row

AS_OF = "2025-01-01 00:00:00+00:00"


def _day_rows(spark, day, types=("view", "purchase", "cart")):
    rows = [
        raw_row(time=f"{day} 10:0{i}:00+00:00", event_type=t, price="5.00", session=f"s{i % 2}", day=day)
        for i, t in enumerate(types)
    ]
    return raw_frame(spark, rows)


def _replace_events(spark, root, day, types):
    outputs.replace_events(outputs.classify_events(_day_rows(spark, day, types), AS_OF), root, day)


def _types(spark, root, day):
    return sorted(str(r["event_type"]) for r in outputs.clean_rows(outputs.read_events(spark, root, [day])).collect())


def test_clean_events_rewrite_leaves_no_stale_type(spark, tmp_path):
    root = str(tmp_path / "events")
    _replace_events(spark, root, "2024-06-30", ("view", "purchase", "cart"))
    _replace_events(spark, root, "2024-07-01", ("view", "a/b"))
    _replace_events(spark, root, "2024-06-30", ("", " view", None))
    assert _types(spark, root, "2024-06-30") == ["", " view", "None"]
    _replace_events(spark, root, "2024-06-30", ())
    assert _types(spark, root, "2024-06-30") == []
    assert _types(spark, root, "2024-07-01") == ["a/b", "view"]


def test_quarantine_holds_raw_rows(spark, tmp_path):
    # Made-up rows for the test, three of them deliberately malformed.
    root = str(tmp_path / "events")
    rows = [raw_row(), raw_row(price=" n/a", event_type="purchase"), raw_row(time="bad", event_type=None)]
    rows.append(raw_row(time="", event_type=""))
    outputs.replace_events(outputs.classify_events(raw_frame(spark, rows), AS_OF), root)
    back = outputs.rejected_rows(outputs.read_events(spark, root)).collect()
    assert {(tuple(r)[:-1], r["reason"]) for r in back} == {
        (rows[1], "bad_purchase"), (rows[2], "bad_time"), (rows[3], "bad_time")
    }


def test_session_write_replaces_the_day(spark, tmp_path):
    root = str(tmp_path / "sessions")
    clean = cleaning.clean_events(_day_rows(spark, "2024-06-30"), AS_OF)
    stats = sessions.session_stats(clean, AS_OF, etl_date="2024-06-30")
    outputs.replace_sessions(stats, root, ["2024-06-30"])
    outputs.replace_sessions(stats, root, ["2024-06-30"])
    assert outputs.read_sessions(spark, root, ["2024-06-30"]).count() == 2
    outputs.replace_sessions(stats.limit(0), root, ["2024-06-30"])
    assert outputs.read_sessions(spark, root, ["2024-06-30"]).count() == 0
    scanned = outputs.scan_session_stats(spark, root, "2024-06-30")
    assert scanned.schema["etl_date"].dataType.simpleString() == "date"


def test_multi_day_run_equals_union_of_single_days(spark, tmp_path):
    raw = _day_rows(spark, "2024-06-30").unionByName(_day_rows(spark, "2024-07-01", ("view",))).unionByName(
        raw_frame(spark, [raw_row(time="2024-06-30 23:00:00+00:00", day="2024-07-01", session="s0")])
    )
    whole = run_transform(raw, str(tmp_path / "all"), AS_OF)
    assert whole.days == ["2024-06-30", "2024-07-01"]
    singles = [run_transform(raw, str(tmp_path / d), AS_OF, day=d).sessions() for d in whole.days]
    union = singles[0].unionByName(singles[1])
    assert sorted(map(tuple, whole.sessions().select(*SESSION_COLUMNS).collect())) == sorted(
        map(tuple, union.select(*SESSION_COLUMNS).collect())
    )
    counts = {r["file_date"]: tuple(r)[1:] for r in whole.report.collect()}
    assert counts["2024-07-01"][:2] == (2, 2)
    event_total = whole.sessions().agg(F.sum("event_count")).first()[0]
    assert event_total == whole.clean_events().count()


def test_multi_day_rerun_empties_a_day_that_lost_all_rows(spark, tmp_path):
    root = str(tmp_path / "run")
    raw = _day_rows(spark, "2024-06-30").unionByName(_day_rows(spark, "2024-07-01"))
    run_transform(raw, root, AS_OF)
    broken = _day_rows(spark, "2024-06-30").unionByName(
        raw_frame(spark, [raw_row(day="2024-07-01", session=None), raw_row(day="2024-07-01", user=None)])
    )
    again = run_transform(broken, root, AS_OF)
    per_day = {r["etl_date"]: r["count"] for r in again.sessions().groupBy("etl_date").count().collect()}
    assert per_day == {"2024-06-30": 2}
    report = {r["file_date"]: (r["raw_rows"], r["clean_rows"]) for r in again.report.collect()}
    assert report == {"2024-06-30": (3, 3), "2024-07-01": (2, 0)}


def test_multi_day_rerun_drops_vanished_event_types(spark, tmp_path):
    root = str(tmp_path / "run")
    first = _day_rows(spark, "2024-06-30", ("view", " purchase", "a/b", "cart")).unionByName(
        raw_frame(spark, [raw_row(event_type=None, price="1.00"), raw_row(day="2024-07-01")])
    )
    run_transform(first, root, AS_OF)
    again = run_transform(_day_rows(spark, "2024-06-30", ("view",)).unionByName(
        raw_frame(spark, [raw_row(day="2024-07-01")])), root, AS_OF)
    types = sorted(r["event_type"] for r in again.clean_events().where("file_date = '2024-06-30'").collect())
    assert types == ["view"]
    assert again.clean_events().where("file_date = '2024-07-01'").count() == 1


def _scans(spark, action) -> int:
    """How often ``action`` reads the rows of a table that counts its reads."""
    reads = spark.sparkContext.accumulator(0)

    def counted(part):
        reads.add(1)
        yield from part

    plain = _day_rows(spark, "2024-02-03").coalesce(1)
    action(spark.createDataFrame(plain.rdd.mapPartitions(counted), plain.schema))
    return reads.value
