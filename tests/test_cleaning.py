from collections import Counter

import pytest
from pyspark.sql import types as T

from sessionlake.operators import cleaning
from tests.rows import raw_frame, raw_row

AS_OF = "2025-01-01 00:00:00+00:00"


def test_ids_must_be_present_but_may_be_blank(spark):
    people = [(s, u) for s in ("visit", "", None) for u in ("user", " ", None)]
    out = cleaning.clean_events(raw_frame(spark, [raw_row(session=s, user=u) for s, u in people]), AS_OF)
    assert Counter((r["session_id"], r["user_id"]) for r in out.collect()) == Counter(
        (s, u) for s, u in people if s is not None and u is not None
    )
    assert "user_session" not in out.columns


# The purchase rule, cell by cell: (event_type, price text) -> kept. The
# values are made up for the test, unreadable prices on purpose.
PURCHASE_RULE = [
    ("purchase", "5.00", True),
    ("purchase", "0.00", False),
    ("purchase", "n/a", False),
    ("purchase", None, False),
    ("purchase", "NaN", True),
    ("view", "5.00", True),
    ("view", "-1.00", True),
    ("view", None, True),
    (None, "5.00", True),
    (None, "0.00", False),
    (None, None, False),
    (" purchase", "0.00", True),
    ("PURCHASE", None, True),
]


@pytest.mark.parametrize("event_type, price, kept", PURCHASE_RULE)
def test_purchase_rule(spark, event_type, price, kept):
    df = raw_frame(spark, [raw_row(event_type=event_type, price=price)])
    assert cleaning.filter_invalid_purchases(cleaning.cast_price(df)).count() == int(kept)


def test_future_filter_keeps_as_of_and_drops_one_second_later(spark):
    rows = [raw_row(time="2025-01-01 00:00:00+00:00"), raw_row(time="2025-01-01 00:00:01+00:00"),
            raw_row(time="2025-01-01 08:59:59+09:00")]
    kept = cleaning.clean_events(raw_frame(spark, rows), AS_OF).count()
    assert kept == 2


def test_exact_duplicates_are_all_kept(spark):
    assert cleaning.clean_events(raw_frame(spark, [raw_row()] * 3), AS_OF).count() == 3


def test_no_trimming_or_case_folding(spark):
    rows = [raw_row(event_type=" view", brand="Brand "), raw_row(user=" u1", brand="brand")]
    got = cleaning.clean_events(raw_frame(spark, rows), AS_OF).select("event_type", "brand", "user_id").collect()
    assert sorted(tuple(r) for r in got) == [(" view", "Brand ", "u1"), ("view", "brand", " u1")]


def test_clean_plus_rejected_is_the_input(spark):
    rows = [
        raw_row(),
        raw_row(),
        raw_row(session=None),
        raw_row(user=None, session=None),
        raw_row(user=None),
        raw_row(time="2025-04-01 10:00:00 UTC"),
        raw_row(event_type="purchase", price="-1"),
        raw_row(time="2099-01-01 00:00:00+00:00", event_type="purchase", price="0"),
        raw_row(time="2099-01-01 00:00:00+00:00"),
        raw_row(event_type=None, price=None),
    ]
    df = raw_frame(spark, rows)
    rejected = cleaning.rejected_rows(df, AS_OF)
    reasons = Counter(r["reason"] for r in rejected.collect())
    assert reasons == Counter(
        {"missing_session": 2, "missing_user": 1, "bad_time": 1, "bad_purchase": 3, "future": 1}
    )
    kept = cleaning.clean_events(df, AS_OF).count()
    assert kept + rejected.count() == len(rows)
    back = rejected.drop("reason").collect()
    assert all(tuple(r) in rows for r in back)


def test_typed_input_passes_through(spark):
    from datetime import datetime

    df = spark.createDataFrame(
        [(datetime(2020, 9, 24, 10), "purchase", 5.0, 7, "s1"), (datetime(2020, 9, 24, 11), "purchase", 0.0, 7, "s1")],
        "event_time timestamp, event_type string, price double, user_id bigint, user_session string",
    )
    out = cleaning.clean_events(df, AS_OF)
    assert out.count() == 1
    assert out.schema["event_time"].dataType == T.TimestampType()
