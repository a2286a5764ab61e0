"""Approximate variants for very large inputs: approximate score cut points,
sketch-based distinct counts and quantiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import line_value
from tillroll.operators.rfm import customer_metrics, with_segment

# Relative accuracy of each cut point's rank: off by at most 1 / ACCURACY of the customers.
ACCURACY = 2_000
METRICS = ("Recency", "Frequency", "Monetary")


def _cut_points(metrics: DataFrame, n: int) -> dict[str, list[tuple[float, int]]]:
    """Per metric, the (value, CustomerID) ending each of the first four quintile buckets.

    Three passes of partial aggregates over all customers, without a sort: the value at each cut,
    how many customers lie below and at it, and the CustomerID that splits those at it. Shares lie
    half a place below the wanted one, so that rounding can't move them to the next.
    """
    if n == 0:
        return {m: [] for m in METRICS}
    ranks = [(b * (n - 1)) // 5 + 1 for b in range(1, 5)]
    value = {m: F.col(m).cast("double") for m in METRICS}
    at = metrics.agg(*[F.percentile_approx(value[m], [(k - 0.5) / n for k in ranks], ACCURACY).alias(m)
                       for m in METRICS]).first()
    cuts = [(m, k, cut) for m in METRICS for k, cut in zip(ranks, at[m])]
    sizes = metrics.agg(*[F.count_if(test) for m, _, cut in cuts
                          for test in (value[m] < cut, value[m] == cut)]).first()
    shares = [min(1.0, max(0.0, (k - below - 0.5) / tied))
              for (_, k, _), below, tied in zip(cuts, sizes[::2], sizes[1::2])]
    ids = metrics.agg(*[F.percentile_approx(F.when(value[m] == cut, F.col("CustomerID")), share, ACCURACY)
                        for (m, _, cut), share in zip(cuts, shares)]).first()
    found = [(cut, last) for (_, _, cut), last in zip(cuts, ids)]
    return {m: found[4 * i:4 * i + 4] for i, m in enumerate(METRICS)}


def _bucket(metric: str, cuts: list[tuple[float, int]]) -> Column:
    v = F.col(metric).cast("double")
    above = [F.when((v > F.lit(cv)) | ((v == F.lit(cv)) & (F.col("CustomerID") > F.lit(cid))), 1)
             .otherwise(0) for cv, cid in cuts]
    return (F.lit(1) + sum(above, F.lit(0))).cast("int")


def approx_customer_scores(identified_sales: DataFrame) -> DataFrame:
    """Customer scores from approximate quintile cut points.

    Metrics are exact. Each customer is scored by comparing its (metric,
    CustomerID) with four cut points per metric: a projection with no sort or
    shuffle of the customer table. Only the cut points reach the driver.
    """
    metrics = customer_metrics(identified_sales).select(
        "CustomerID", "Recency", "Monetary", "Frequency").checkpoint(eager=True)
    cuts = _cut_points(metrics, metrics.count())
    scored = metrics.select(
        "CustomerID", "Recency", "Monetary", "Frequency",
        (F.lit(6) - _bucket("Recency", cuts["Recency"])).cast("int").alias("R_Score"),
        _bucket("Frequency", cuts["Frequency"]).alias("F_Score"),
        _bucket("Monetary", cuts["Monetary"]).alias("M_Score"),
    )
    return with_segment(scored, ["CustomerID"])


def approx_country_reach(sales: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Sketch estimates of distinct customers and orders per invoice country."""
    return sales.filter(F.col("Country").isNotNull()).groupBy("Country").agg(
        F.approx_count_distinct("CustomerID", rsd).alias("Customers"),
        F.approx_count_distinct("InvoiceNo", rsd).alias("Orders"))


ORDER_VALUE_PROBS = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]


def approx_order_value_quantiles(sales: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate order-value percentiles; each value is an actual order value."""
    values = sales.groupBy("InvoiceNo").agg(F.sum(line_value()).cast("double").alias("_v"))
    probs = F.array(*[F.lit(p) for p in ORDER_VALUE_PROBS])
    q = values.agg(F.percentile_approx("_v", probs, accuracy).alias("_q"))
    return q.select(F.explode(F.arrays_zip(probs.alias("P"), F.col("_q").alias("Value"))).alias("r")).select(
        F.col("r.P").alias("P"), F.col("r.Value").alias("Value"))
