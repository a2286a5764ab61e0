"""Approximate queries stay within their stated error bounds."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from tillroll.operators import approx, cleaning, rfm
from tillroll.plans import jobs


@pytest.fixture(scope="module")
def identified(spark):
    return cleaning.identified_sales(jobs.clean_lines(spark, data_dir("sf0.1"))).checkpoint(eager=True)


def test_approximate_scores_stay_near_exact_ranks(identified):
    got = approx.approx_customer_scores(identified)
    exact = rfm.customer_segmentation(identified)
    joined = got.alias("a").join(exact.alias("e"), "CustomerID")
    scores = ("R_Score", "F_Score", "M_Score")
    worst = joined.agg(*[F.max(F.abs(F.col(f"a.{c}") - F.col(f"e.{c}"))) for c in scores]).first()
    moved = joined.agg(*[F.count_if(F.col(f"a.{c}") != F.col(f"e.{c}")) for c in scores]).first()
    n = exact.count()
    assert max(worst) <= 1
    assert max(moved) <= 4 * 0.005 * n  # each of four cuts is off by 0.5% of the customers at most
    assert got.count() == n
    assert got.filter(F.col("RFM_Score") != F.col("R_Score") + F.col("F_Score") + F.col("M_Score")).count() == 0


def test_country_reach_within_five_percent(spark):
    sales = cleaning.sales(jobs.clean_lines(spark, data_dir("sf0.1")))
    est = {r[0]: (r[1], r[2]) for r in approx.approx_country_reach(sales).collect()}
    exact = sales.filter(F.col("Country").isNotNull()).groupBy("Country").agg(
        F.count_distinct("CustomerID"), F.count_distinct("InvoiceNo")).collect()
    assert set(est) == {r[0] for r in exact}
    for country, customers, orders in exact:
        assert abs(est[country][0] - customers) <= 0.05 * customers
        assert abs(est[country][1] - orders) <= 0.05 * orders


def test_order_value_quantiles_within_one_percent_of_rank(spark):
    sales = cleaning.sales(jobs.clean_lines(spark, data_dir("sf0.1")))
    got = approx.approx_order_value_quantiles(sales).collect()
    values = sales.groupBy("InvoiceNo").agg(
        F.sum(F.col("Quantity").cast("decimal(20,0)") * F.col("UnitPrice")).cast("double").alias("v"))
    n = values.count()
    for row in got:
        below = values.filter(F.col("v") < row["Value"]).count()
        upto = values.filter(F.col("v") <= row["Value"]).count()
        target = math.ceil(row["P"] * n)
        # Some rank of the returned value (ties span below+1..upto) lies within 1% of n.
        assert below + 1 - 0.01 * n <= target <= upto + 0.01 * n


@pytest.mark.parametrize("n", [1, 6, 76, 83, 153])
def test_cut_points_are_exact_for_few_customers(spark, n):
    # Half a percent of these customers is less than one, so no rank may be off.
    metrics = spark.range(n).selectExpr("id AS CustomerID", "id % 7 AS Recency", "id AS Monetary",
                                        "1 AS Frequency")
    cuts = approx._cut_points(metrics, n)
    for name, order in (("Recency", lambda i: (i % 7, i)), ("Monetary", lambda i: (i, i)),
                        ("Frequency", lambda i: (1, i))):
        ranked = sorted(range(n), key=order)
        assert [(v, c) for v, c in cuts[name]] == [
            order(ranked[b * (n - 1) // 5]) for b in range(1, 5)]
