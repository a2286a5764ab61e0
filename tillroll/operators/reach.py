"""Distinct customers and orders for any span of months, from stored monthly sketches.

Distinct counts can't be added up: a customer of two months counts once. A sketch of each month's
customers can be merged with those of other months, and so can those of countries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A sketch has 2**PRECISION registers; its estimates are mostly within 0.6% and rarely beyond 2%.
PRECISION = 15
EVERYWHERE = "All"


def monthly_sketches(sales: DataFrame) -> DataFrame:
    """Month, Country and the sketches Customers and Orders of its sale lines.

    Country is null for lines without one and ``EVERYWHERE`` for all lines together.
    """
    per_country = sales.groupBy(F.trunc("InvoiceDate", "month").alias("Month"), "Country").agg(
        F.hll_sketch_agg("CustomerID", PRECISION).alias("Customers"),
        F.hll_sketch_agg("InvoiceNo", PRECISION).alias("Orders"))
    return per_country.unionByName(_merged(per_country, "Month").withColumn("Country", F.lit(EVERYWHERE)))


def _merged(sketches: DataFrame, *keys: str) -> DataFrame:
    return sketches.groupBy(*keys).agg(*[F.hll_union_agg(c).alias(c) for c in ("Customers", "Orders")])


def reach_by_period(sketches: DataFrame) -> DataFrame:
    """Estimated Customers and Orders of every span of months, by country and overall.

    ``sketches`` is a stored table of ``monthly_sketches``; no line is read again. One row per
    Country, FromMonth and ToMonth (both included) with at least one sale.
    """
    span = sketches.agg(F.min("Month").alias("first"), F.max("Month").alias("last"))
    month = F.expr("INTERVAL 1 MONTH")
    starts = span.select("last", F.explode(F.sequence("first", "last", month)).alias("FromMonth"))
    spans = starts.select("FromMonth", F.explode(F.sequence("FromMonth", "last", month)).alias("ToMonth"))
    # One row for each span and month in it, so that sketches join on the month.
    spans = spans.withColumn("Month", F.explode(F.sequence("FromMonth", "ToMonth", month)))
    rows = _merged(sketches.where("Country IS NOT NULL").join(spans, "Month"), "Country", "FromMonth", "ToMonth")
    return rows.select("Country", "FromMonth", "ToMonth",
                       *[F.hll_sketch_estimate(c).alias(c) for c in ("Customers", "Orders")])
