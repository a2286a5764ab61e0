"""Dashboard filters on the measures agree with a plain join-then-filter."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from tillroll.operators import measures
from tillroll.plans import jobs


@pytest.fixture(scope="module")
def model(spark):
    m = jobs._Model(spark, data_dir("sf0.01"))
    return m.fact_sales(), m.fact_returns(), m.dim_customer().checkpoint(eager=True)


def brute_totals(sales, returns, dim, segment=None, country=None, month=None):
    def pick(fact):
        rows = fact.join(dim.select("CustomerID", "Segment", "Country"), "CustomerID", "left")
        if segment is not None:
            rows = rows.filter(F.col("Segment") == segment)
        if country is not None:
            rows = rows.filter(F.col("Country") == country)
        if month is not None:
            rows = rows.filter((F.col("DateKey") / 100).cast("int") == month)
        return rows.agg(F.sum(F.col("Revenue").cast("decimal(38,2)")).cast("double"),
                        F.count_distinct("InvoiceNo")).first()
    s, r = pick(sales), pick(returns)
    return (s[0] or 0.0), (r[0] or 0.0), s[1], r[1]


@pytest.mark.parametrize("segment,country,month", [
    ("Champions", None, None), (None, "United Kingdom", None), (None, None, 202311),
    ("Unknown", None, None), ("At Risk", "United Kingdom", 202306),
])
def test_kpi_filters(model, segment, country, month):
    sales, returns, dim = model
    row = measures.kpi_totals(sales, returns, dim, segment, country, month).first()
    gross, back, orders, rets = brute_totals(sales, returns, dim, segment, country, month)
    assert math.isclose(row["GrossRevenue"], gross, abs_tol=1e-6)
    assert math.isclose(row["ReturnsRevenue"], back, abs_tol=1e-6)
    assert (row["Orders"], row["Returns"]) == (orders, rets)


def test_orders_by_hour_for_a_segment(model):
    sales, _, dim = model
    got = {r["Hour"]: r["Orders"] for r in measures.kpi_orders_by_hour(sales, dim, "Champions").collect()}
    champions = dim.filter(F.col("Segment") == "Champions").select("CustomerID")
    expected = {r[0]: r[1] for r in sales.join(champions, "CustomerID").groupBy("Hour")
                .agg(F.count_distinct("InvoiceNo")).collect()}
    assert got == expected


def test_months_and_days_of_a_segment_add_up_to_its_totals(model):
    sales, returns, dim = model
    gross, back, orders, rets = brute_totals(sales, returns, dim, "Champions", "United Kingdom")
    months = measures.kpi_month_over_month(sales, returns, dim, "Champions", "United Kingdom").collect()
    assert math.isclose(sum(r["NetRevenue"] for r in months), gross - back, abs_tol=1e-3)
    assert (sum(r["Orders"] for r in months), sum(r["Returns"] for r in months)) == (orders, rets)
    dates = sales.select("DateKey", F.lit(None).cast("date").alias("Date")).distinct()
    days = measures.daily_revenue_orders(sales, returns, dates, dim, "Champions", "United Kingdom").collect()
    assert math.isclose(sum(r["NetRevenue"] for r in days), gross - back, abs_tol=1e-3)
    assert sum(r["Orders"] for r in days) == orders


def test_campaign_brief_for_guests_segment(model):
    sales, returns, dim = model
    from tillroll.functions.segments import segment_catalogue

    row = measures.campaign_brief(dim, segment_catalogue(sales.sparkSession), sales, returns, "Unknown").first()
    gross, back, orders, _ = brute_totals(sales, returns, dim, "Unknown")
    assert math.isclose(row["NetRevenue"], gross - back, abs_tol=1e-6)
    assert row["Customers"] == dim.filter(F.col("Segment") == "Unknown").count()


@pytest.mark.parametrize("country,month", [("United Kingdom", 202311), ("France", None), (None, 202306)])
def test_campaign_page_for_one_market_and_month(spark, model, country, month):
    sales, returns, dim = model
    folder = data_dir("sf0.01")
    gross, back, orders, _ = brute_totals(sales, returns, dim, "Champions", country, month)
    brief = jobs.campaign_brief(spark, folder, "Champions", country, month).first()
    assert math.isclose(brief["NetRevenue"], gross - back, abs_tol=1e-6)
    assert brief["AvgOrderValue"] is None if not orders else math.isclose(brief["AvgOrderValue"], gross / orders)
    profile = jobs.segment_profiles(spark, folder, country, month).filter("Segment = 'Champions'").collect()
    assert [p["AvgOrderValue"] for p in profile] == [brief["AvgOrderValue"]] * len(profile)
    products = jobs.segment_top_products(spark, folder, "Champions", 100_000, country, month).collect()
    assert math.isclose(sum(p["Revenue"] for p in products), gross, abs_tol=1e-6)
    markets = {r["Country"]: r["NetRevenue"] for r in jobs.segment_net_revenue_by_country(
        spark, folder, "Champions", month).collect()}
    assert math.isclose(markets.get(country, 0) if country else sum(markets.values()), gross - back, abs_tol=1e-6)
