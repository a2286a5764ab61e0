"""Demand forecasts: error against plain guesses, blindness to later lines, and small inputs."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from tillroll.operators import forecast
from tillroll.schemas import CLEAN_SCHEMA

START = dt.datetime(2020, 1, 1, 12)
DAYS = 200


def made_up_sales(rng: random.Random) -> list[tuple]:
    """Invented products, each with a daily chance to sell and a usual quantity."""
    rows = []
    for product in range(150):
        chance, size = rng.choice([0.02, 0.1, 0.6]), rng.choice([2, 10, 40])
        for day in range(rng.randrange(100), DAYS):
            if rng.random() < chance:
                rows.append(line(f"P{product}", day, 1 + rng.randrange(2 * size)))
    return [*rows, line("P0", DAYS - 1, 1), line("POST", 150, 5)]


def line(code: str, day: int, units: int) -> tuple:
    return (f"{code}-{day}", code, "x", units, START + dt.timedelta(days=day), Decimal(1), 1, "EIRE", "Sale")


def forecasts(spark, rows: list[tuple]) -> dict:
    found = forecast.demand_forecast(spark.createDataFrame(rows, CLEAN_SCHEMA)).collect()
    result = {(r.AsOf, r.StockCode, r.WeekStart): (r.Forecast, r.Units) for r in found}
    assert len(result) == len(found)
    return result


def test_forecasts_beat_plain_guesses_without_a_look_ahead(spark):
    rows = made_up_sales(random.Random(3))
    found = forecasts(spark, rows)
    end = (START + dt.timedelta(days=DAYS)).date()
    test = end - dt.timedelta(days=28)
    sold = {}
    for r in rows:
        sold[r[1], r[4].date()] = sold.get((r[1], r[4].date()), 0) + r[3]

    def week(code: str, start: dt.date) -> int:
        return sum(sold.get((code, start + dt.timedelta(days=i)), 0) for i in range(7))

    for as_of in (test, end):
        codes = {r[1] for r in rows if r[4].date() < as_of} - {"POST"}
        weeks = [as_of + dt.timedelta(days=7 * i) for i in range(4)]
        assert {k for k in found if k[0] == as_of} == {(as_of, c, w) for c in codes for w in weeks}
    outcome = {(c, w): v for (d, c, w), v in found.items() if d == test}
    assert all(f >= 0 and u == week(c, w) for (c, w), (f, u) in outcome.items())
    assert all(f >= 0 and u is None for (d, _, _), (f, u) in found.items() if d == end)
    error = sum(abs(f - u) for f, u in outcome.values())
    assert error < 0.95 * sum(u for _, u in outcome.values())
    assert error < 0.95 * sum(abs(week(c, w - dt.timedelta(days=28)) - u) for (c, w), (_, u) in outcome.items())

    # Other quantities after the test date leave the forecasts of that date alone.
    changed = [(*r[:3], r[3] * 7, *r[4:]) if r[4].date() >= test else r for r in rows]
    again = forecasts(spark, changed)
    assert all(again[test, c, w][0] == f for (c, w), (f, _) in outcome.items())


def test_few_or_no_sales(spark):
    assert forecasts(spark, []) == {}
    found = forecasts(spark, [line("A", 0, 8)])
    assert [(f, u) for f, u in found.values()] == [(2.0, None)] * 4
