"""Visits by pauses, linked accounts and price periods on made-up rows."""

import random
from collections import defaultdict
from datetime import date, datetime, timedelta, timezone

from sessionlake.operators import accounts, prices
from tests.rows import raw_frame, raw_row

AS_OF = "2024-09-01 00:00:00+00:00"


def _at(moment: datetime) -> str:
    return moment.strftime("%Y-%m-%d %H:%M:%S+00:00")


def test_visits_end_with_a_pause_of_half_an_hour(spark):
    draw = random.Random(8)
    start = datetime(2024, 6, 30, 22, tzinfo=timezone.utc)
    moments = [(f"u{draw.randrange(3)}", start + timedelta(minutes=draw.randrange(0, 2400, 10)), draw.choice(["s", "t", None])) for _ in range(150)]
    rows = [raw_row(user=user, time=_at(at), session=session) for user, at, session in moments]
    found = accounts.inactivity_sessions(raw_frame(spark, rows + rows[:60]), AS_OF).collect()

    visits = defaultdict(list)
    for user, at, session in sorted(set(moments), key=lambda row: row[:2]):
        if not visits[user] or at - visits[user][-1][-1][0] >= timedelta(minutes=30):
            visits[user].append([])
        visits[user][-1].append((at, session))
    expected = {
        (user, visit[0][0].timestamp(), visit[-1][0].timestamp(), len(visit), len({s for _, s in visit} - {None}))
        for user, all_visits in visits.items()
        for visit in all_visits
    }
    assert {(r.user_id, r.session_start.timestamp(), r.session_end.timestamp(), r.event_count, r.source_sessions) for r in found} == expected
    assert len(found) == len(expected)


def test_a_visit_adds_up_its_purchases_over_midnight_and_files(spark):
    bought = {"event_type": "purchase", "user": "a"}
    rows = [
        raw_row(time="2024-06-30 23:50:00+00:00", price="2.50", session=None, **bought),
        raw_row(day="2024-07-02", time="2024-07-01 00:19:59+00:00", price="4", **bought),
        raw_row(day="2024-07-02", time="2024-07-01 00:49:59+00:00", price="NaN", **bought),
        raw_row(day="2024-07-02", time="2024-07-01 00:49:59+00:00", price="0", **bought),
    ]
    found = accounts.inactivity_sessions(raw_frame(spark, rows), AS_OF).orderBy("session_start").collect()
    assert [(r.event_count, r.purchase_count, str(r.total_revenue), r.source_sessions) for r in found] == [(2, 2, "6.5", 1), (1, 1, "nan", 1)]
    assert accounts.inactivity_sessions(raw_frame(spark, []), AS_OF).count() == 0


def test_accounts_are_linked_over_any_number_of_steps(spark):
    chain = [(f"c{n:02}", f"s{n + step}") for n in range(40) for step in (0, 1)]
    crowd = [(f"m{n:03}", "shared") for n in range(300)]
    rows = [*chain, *crowd, *crowd[:9], ("alone", "own"), ("Alone", "own "), ("m007", "b"), ("B", "b")]
    random.Random(3).shuffle(rows)
    found = accounts.linked_users(spark.createDataFrame(rows, "user_id string, session_id string")).collect()
    groups = {r.user_id: (r.group_id, r.group_users) for r in found}
    expected = {f"c{n:02}": ("c00", 40) for n in range(40)} | {f"m{n:03}": ("B", 301) for n in range(300)}
    assert groups == expected | {"B": ("B", 301), "alone": ("alone", 1), "Alone": ("Alone", 1)}
    assert len(found) == len(groups)
    assert accounts.linked_users(spark.createDataFrame([], "user_id string, session_id string")).count() == 0


def test_prices_last_until_they_change(spark):
    rows = [
        ("p", "2024-01-01 08:00:00", 5.0), ("p", "2024-01-01 09:00:00", 7.0), ("p", "2024-01-01 09:00:00", 6.0),
        ("p", "2024-01-04 23:59:59", 6.0), ("p", "2024-01-05 00:00:00", 8.0), ("p", "2024-01-09 10:00:00", 6.0),
        ("p", "2024-01-07 00:00:00", 0.0), ("p", "2024-01-07 00:00:00", float("nan")), ("p", "2024-01-07 00:00:00", float("inf")),
        ("p", "2024-09-01 00:00:01", 1.0), ("p", None, 2.0), ("q", "2024-09-01 00:00:00", 3.0), ("q", "2024-08-01 00:00:00", None),
    ]
    typed = [(p, at and datetime.fromisoformat(at + "+00:00"), price) for p, at, price in rows * 2]
    events = spark.createDataFrame(typed, "product_id string, event_time timestamp, price double")
    found = {tuple(r) for r in prices.price_history(events, AS_OF).collect()}
    assert found == {
        ("p", date(2024, 1, 1), date(2024, 1, 4), 6.0), ("p", date(2024, 1, 5), date(2024, 1, 8), 8.0),
        ("p", date(2024, 1, 9), None, 6.0), ("q", date(2024, 9, 1), None, 3.0),
    }
