"""Funnel, co-purchases, cohorts and propensity against plain versions on made-up rows."""

from collections import Counter, defaultdict
from datetime import date, datetime, timedelta, timezone

import numpy as np
import pytest

from sessionlake.operators import customers, shopping

CLEAN = "event_time timestamp, event_type string, session_id string, user_id string, category_id string, category_code string, product_id string"


@pytest.fixture(scope="module")
def events() -> list[tuple]:
    """Rows over few ids and seconds, so that visits are mixed up, repeated and simultaneous."""
    draw = np.random.default_rng(4)
    start = datetime(2024, 5, 1, tzinfo=timezone.utc)
    kinds = ["view", "cart", "purchase", "purchase", "remove_from_cart", " view", None]
    rows = [
        (
            start + timedelta(seconds=int(draw.integers(6))), str(draw.choice(kinds)) if draw.random() > 0.05 else None,
            f"s{draw.integers(12)}", f"u{draw.integers(4)}", f"c{draw.integers(3)}", draw.choice(["b", "a", None]), f"p{draw.integers(9)}",
        )
        for _ in range(700)
    ]
    return rows + rows[:50]


def test_funnel_matches_plain_counting(spark, events):
    visits, codes = defaultdict(list), defaultdict(set)
    for at, kind, session, user, category, code, _ in events:
        visits[category, session, user].append((at, kind))
        codes[category].add(code)
    counts = defaultdict(lambda: [0, 0, 0])
    for (category, *_), visit in visits.items():
        reached = None
        for step, kind in enumerate(("view", "cart", "purchase")):
            times = [at for at, k in visit if k == kind and (reached is None or at >= reached)]
            if not times:
                break
            reached = min(times)
            counts[category][step] += 1
    expected = {(c, min(codes[c] - {None}, default=None), *n) for c, n in counts.items()}
    assert {tuple(r) for r in shopping.category_funnel(spark.createDataFrame(events, CLEAN)).collect()} == expected
    assert shopping.category_funnel(spark.createDataFrame([], CLEAN)).count() == 0


@pytest.mark.parametrize(("k", "at_once"), [(10, 200), (3, 2)])
def test_products_bought_together_match_plain_counting(spark, events, k, at_once):
    baskets = defaultdict(set)
    for _, kind, _, user, _, _, product in events:
        if kind == "purchase":
            baskets[user].add(product)
    baskets["buys all"] = {f"p{n}" for n in range(40)}
    pairs = Counter((a, b) for basket in baskets.values() for a in basket for b in basket if a != b)
    expected = set()
    for product in {a for a, _ in pairs}:
        ranked = sorted((-n, b) for (a, b), n in pairs.items() if a == product)[:k]
        expected |= {(product, b, -n, rank) for rank, (n, b) in enumerate(ranked, 1)}
    rows = events + [(events[0][0], "purchase", "s", "buys all", "c", None, f"p{n}") for n in range(40)]
    found = shopping.bought_together(spark.createDataFrame(rows, CLEAN), k, at_once).collect()
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)


SESSIONS = "user_id string, etl_date date, purchase_count int, converted boolean"


@pytest.fixture(scope="module")
def sessions() -> list[tuple]:
    draw = np.random.default_rng(8)
    rows = []
    for user in range(300):
        eager = draw.random()
        for _ in range(draw.integers(1, 9)):
            bought = int(draw.poisson(eager))
            day = date(2024, 3, 1) + timedelta(days=int(draw.integers(45)))
            rows.append((f"u{user}", day, bought if draw.random() > 0.05 else None, bool(bought) if draw.random() > 0.05 else None))
    return [*rows, ("u1", date(2024, 3, 1), -50, False), ("new", date(2024, 4, 14), 1, True)]


def plain_features(rows: list[tuple], day: date) -> list[float] | None:
    rows = [r for r in rows if r[1] < day]
    if not rows:
        return None
    bought = max(0, sum(r[2] or 0 for r in rows))
    return [1.0, np.log(1 + len(rows)), np.log(1 + bought), (day - max(r[1] for r in rows)).days / 7]


def test_propensity_has_the_least_loss(spark, sessions):
    by_user = defaultdict(list)
    for row in sessions:
        by_user[row[0]].append(row)
    latest = max(r[1] for r in sessions)
    start = latest - timedelta(days=6)
    known = {user: f for user, rows in by_user.items() if (f := plain_features(rows, start))}
    x = np.array(list(known.values()))
    y = np.array([any(r[3] and r[1] >= start for r in by_user[user]) for user in known], float)
    w = np.zeros(4)
    for _ in range(100_000):  # plain gradient descent, another way to the same weights
        gradient = x.T @ (1 / (1 + np.exp(-x @ w)) - y) / len(y) + 0.001 * w
        w -= 0.5 * gradient
    assert np.abs(gradient).max() < 1e-8
    found = {r[0]: r[1] for r in customers.purchase_propensity(spark.createDataFrame(sessions, SESSIONS)).collect()}
    expected = {u: 1 / (1 + np.exp(-np.dot(plain_features(rows, latest + timedelta(days=1)), w))) for u, rows in by_user.items()}
    assert found == pytest.approx(expected, rel=1e-4)


def test_propensity_without_anyone_to_learn_from(spark):
    one_day = spark.createDataFrame([("a", date(2024, 3, 1), 3, True), ("b", date(2024, 3, 1), None, None)], SESSIONS)
    assert {tuple(r) for r in customers.purchase_propensity(one_day).collect()} == {("a", 0.5), ("b", 0.5)}
    assert customers.purchase_propensity(one_day.limit(0)).count() == 0


def test_retention_matches_plain_counting(spark, sessions):
    weeks = defaultdict(set)
    for user, day, *_ in sessions:
        weeks[user].add(day - timedelta(days=day.weekday()))
    users = Counter((min(seen), (week - min(seen)).days // 7) for seen in weeks.values() for week in seen)
    expected = {(cohort, later, n, n / users[cohort, 0]) for (cohort, later), n in users.items()}
    found = {tuple(r) for r in customers.user_retention(spark.createDataFrame(sessions, SESSIONS)).collect()}
    assert found == expected
    assert sum(n for _, later, n, _ in found if later == 0) == len(weeks)
