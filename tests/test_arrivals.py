"""Day files that arrive late, again and in any order. All rows are made up."""

from collections import Counter

import pytest
from pyspark.sql import types as T

from sessionlake.plans import arrivals
from sessionlake.plans.erasure import Store
from sessionlake.sources import day_tables
from sessionlake.streaming import carts
from tests.rows import raw_frame, raw_row
from tests.test_streaming import _drop_day_file

IDS = {name: T.LongType() for name in arrivals.NUMBERED}
LAKE = T.StructType([
    T.StructField("event_time", T.TimestampType()),
    *[T.StructField(c, IDS.get(c, T.StringType())) for c in ("event_type", "product_id", "category_id", "category_code", "brand")],
    T.StructField("price", T.DoubleType()),
    T.StructField("user_id", T.LongType()),
    *[T.StructField(c, T.StringType()) for c in ("user_session", "date")],
])
D1, D2, D3 = "2024-03-01", "2024-03-02", "2024-03-03"


def _filled_lake(spark, root, rows) -> Store:
    load = day_tables.write(arrivals.lake_rows(raw_frame(spark, rows)).select(*LAKE.fieldNames()), root, "lake", "date")
    day_tables.publish(spark, root, [load], list(load.rows))
    return Store(root, "lake", LAKE, "date")


def _rows(spark, lake) -> Counter:
    return Counter(map(str, day_tables.read(spark, lake.root, lake.table, lake.schema, lake.day_column).collect()))


@pytest.mark.parametrize("order", [(0, 1, 2, 0), (2, 1, 1, 0)])
def test_files_join_their_true_days_whatever_their_order(spark, tmp_path, order):
    held = [raw_row(day=D1, user="1"), raw_row(day=D1, user="1"), raw_row(day=D3, user="9", price="NaN")]
    late = raw_row(day=D2, time=f"{D1} 23:00:00+00:00", user="2")
    files = [
        [raw_row(day=D1, user="1"), raw_row(day=D1, user="1.5"), raw_row(day=D1, user="99999999999999999999")],
        [late, late, raw_row(day=D2, time="soon", user="3")],
        [raw_row(day=D3, user="9", price="NaN"), (*late[:-1], D3)],
    ]
    lake = _filled_lake(spark, str(tmp_path / "lake"), held)
    before, third_day = _rows(spark, lake), day_tables.contents(spark, lake.root).loads["lake", D3]
    for n in order:
        merged = arrivals.merge_files(raw_frame(spark, files[n]), lake)
    added = _rows(spark, lake) - before
    assert not before - _rows(spark, lake)
    unread = raw_row(day=D1, user=None)
    new = arrivals.lake_rows(raw_frame(spark, [unread, late, files[1][2]])).select(*LAKE.fieldNames())
    assert added == Counter(map(str, new.collect()))
    assert (merged.rows, merged.days) == (6, 2)
    assert day_tables.contents(spark, lake.root).loads["lake", D3] == third_day
    assert arrivals.merge_files(raw_frame(spark, []), lake).added == 0


def test_rows_are_shuffled_before_they_are_grouped(spark):
    rows = [raw_row(day=D1, user="1", price=price) for price in ("-0.0", "0", "NaN", "NaN", "2")]
    arrived = arrivals.lake_rows(raw_frame(spark, rows)).select(*LAKE.fieldNames())
    new = arrivals.rows_to_add(arrived, arrived.where("price = 2"))
    above, *below = new._jdf.queryExecution().executedPlan().toString().split("Exchange ")
    assert "Aggregate" in above
    assert len(below) == 1 and "Aggregate" not in below[0]
    assert sorted(str(row.price) for row in new.collect()) == ["0.0", "nan"]


def test_late_files_settle_carts(spark, tmp_path):
    folder, out, checkpoint = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "checkpoint")

    def row(kind, user, day, clock="12:00:00", product="p"):
        return raw_row(event_type=kind, user=user, product=product, day=day, time=f"{day} {clock}+00:00", price="1")

    def listed(day, rows):
        _drop_day_file(spark, folder, day, rows)
        carts.start_cart_stream(spark, folder, out, checkpoint, f"{D3} 12:00:00+00:00").awaitTermination()
        return {(r.user_id, r.product_id, r.added_at.timestamp()) for r in carts.abandoned_carts(spark, out, f"{D3} 12:00:00+00:00").collect()}

    noon = {day: carts.as_instant(f"{day} 12:00:00").timestamp() for day in (D1, D2)}
    second = [row("cart", "late", D2), row("cart", "a", D2), row("cart", "a", D2), row("cart", "new", D2, "12:00:01"), row("Cart", "b", D2)]
    assert listed(D2, second) == {("late", "p", noon[D2]), ("a", "p", noon[D2])}
    first = [row("cart", "old", D1), row("purchase", "a", D1), row("remove_from_cart", "old", D1, product="other")]
    assert listed(D1, first) == {("late", "p", noon[D2]), ("a", "p", noon[D2]), ("old", "p", noon[D1])}
    assert listed(D3, [row("purchase", "late", D3, "09:00:00"), row("remove_from_cart", "old", D3)]) == {("a", "p", noon[D2])}
