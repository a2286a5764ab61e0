"""Repurchase scores: ranking of buyers, blindness to later lines, and small inputs."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from tillroll.operators import cleaning, repurchase
from tillroll.schemas import CLEAN_SCHEMA

START = dt.datetime(2020, 1, 1, 12)


def made_up_sales(rng: random.Random) -> list[tuple]:
    """Invented customers who each buy at a pace of their own until they quit."""
    rows = []
    for customer in range(400):
        pace, day, quits = rng.choice([10, 25, 60]), rng.randrange(150), rng.choice([150, 300, 900])
        while day < min(400, quits):
            rows.append((f"{len(rows)}", "A", "x", 1, START + dt.timedelta(days=day), Decimal(5), customer,
                         "EIRE", "Sale"))
            day += 1 + int(rng.expovariate(1 / pace))
    rows.append(("0", "A", "x", 1, START + dt.timedelta(days=399), Decimal(5), 1000, "EIRE", "Sale"))
    return rows


def scores(spark, rows: list[tuple]) -> dict:
    sales = cleaning.identified_sales(spark.createDataFrame(rows, CLEAN_SCHEMA))
    return {(r.AsOf, r.CustomerID): (r.Score, r.Bought)
            for r in repurchase.repurchase_scores(sales).collect()}


def test_buyers_score_above_others_without_a_look_ahead(spark):
    rng = random.Random(1)
    rows = made_up_sales(rng)
    found = scores(spark, rows)
    end = (START + dt.timedelta(days=400)).date()
    test = end - dt.timedelta(days=60)
    for as_of in (test, end):
        assert {c for d, c in found if d == as_of} == {r[6] for r in rows if r[4].date() < as_of}
    later = {r[6] for r in rows if r[4].date() >= test}
    outcome = {c: v for (d, c), v in found.items() if d == test}
    assert all(0 <= s <= 1 and b == (c in later) for c, (s, b) in outcome.items())
    assert all(0 <= s <= 1 and b is None for (d, _), (s, b) in found.items() if d == end)
    pairs = [(x > y) + (x == y) / 2 for x, b in outcome.values() if b for y, c in outcome.values() if not c]
    assert sum(pairs) / len(pairs) > 0.8

    # Other customers and amounts after the test date leave the scores of that date alone.
    changed = [(*r[:3], 9, r[4], Decimal(70), 5000 - r[6], *r[7:]) if r[4].date() >= test else r for r in rows]
    again = scores(spark, changed)
    assert all(abs(again[test, c][0] - s) < 1e-5 for c, (s, _) in outcome.items())


def test_few_or_no_sales(spark):
    one = made_up_sales(random.Random(2))[-1]
    assert list(scores(spark, [one]).values()) == [(0.5, None)]
    assert scores(spark, []) == {}
