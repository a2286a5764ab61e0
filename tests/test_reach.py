"""Estimated reach of any span of months against exact counts."""

from __future__ import annotations

import datetime as dt

from conftest import data_dir
from tillroll.operators import cleaning, reach
from tillroll.plans import jobs


def test_every_span_is_within_five_percent(spark):
    lines = cleaning.sales(jobs.clean_lines(spark, data_dir("sf0.1"))).selectExpr(
        "trunc(InvoiceDate, 'month') AS month", "Country", "CustomerID", "InvoiceNo").distinct().toPandas()
    months = sorted(lines.month.unique())
    expected = {}
    for i, first in enumerate(months):
        for last in months[i:]:
            span = lines[(lines.month >= first) & (lines.month <= last)]
            for country, part in [("All", span), *span.groupby("Country")]:
                expected[country, first, last] = part.CustomerID.nunique(), part.InvoiceNo.nunique()
    found = {tuple(r[:3]): tuple(r[3:]) for r in jobs.reach_by_period(spark, data_dir("sf0.1")).collect()}
    assert found.keys() == expected.keys()
    assert all(abs(x - y) <= 0.05 * y for k, exact in expected.items() for x, y in zip(found[k], exact))


def test_lines_without_country_or_customer_count_overall_only(spark):
    day = dt.datetime(2020, 1, 5)
    sales = spark.createDataFrame([("1", None, None, day), ("2", "EIRE", None, day), ("3", "EIRE", 7, day)],
                                  "InvoiceNo string, Country string, CustomerID long, InvoiceDate timestamp_ntz")
    january = day.date().replace(day=1)
    found = sorted(map(tuple, reach.reach_by_period(reach.monthly_sketches(sales)).collect()))
    assert found == [("All", january, january, 1, 3), ("EIRE", january, january, 1, 2)]
    assert reach.reach_by_period(reach.monthly_sketches(sales.where("false"))).collect() == []
