"""Revenue, orders and customers by invoice country and by country and segment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import line_value, round_even
from tillroll.functions.segments import SEGMENTS
from tillroll.operators.cleaning import CLEAN_RETAIL_SQL
from tillroll.operators.rfm import CUSTOMER_SEGMENTATION_SQL


def country_revenue(sales: DataFrame) -> DataFrame:
    """Per invoice country (guests included): Revenue, Orders, Customers, RevenueShare.

    Lines are first reduced to one row per (country, invoice, customer), so the
    two distinct counts expand invoice-level rows, not lines.
    """
    per_invoice = (
        sales.filter(F.col("Country").isNotNull())
        .groupBy("Country", "InvoiceNo", "CustomerID")
        .agg(F.sum(line_value()).alias("_value"))
    )
    per_country = per_invoice.groupBy("Country").agg(
        F.sum("_value").cast("double").alias("Revenue"),
        F.count_distinct("InvoiceNo").alias("Orders"),
        F.count_distinct("CustomerID").alias("Customers"),
    )
    # The share needs the total over at most a few hundred country rows.
    total = F.sum("Revenue").over(Window.partitionBy())
    return per_country.select(
        "Country", "Revenue", "Orders", "Customers",
        round_even(F.try_divide(F.col("Revenue") * 100.0, total), 2).alias("RevenueShare"),
    )


def top_countries(country_rows: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` countries with the highest revenue, ranked; shares stay over all countries."""
    order = [F.col("Revenue").desc(), F.col("Country").asc()]
    top = country_rows.orderBy(*order).limit(n)
    return top.withColumn("Rank", F.row_number().over(Window.orderBy(*order)).cast("int")).select(
        "Rank", "Country", "Revenue", "Orders", "Customers", "RevenueShare")


def segment_by_country(identified_sales: DataFrame, rfm: DataFrame) -> DataFrame:
    """Customers and revenue per (Country, Segment) over identified sales.

    Lines are summed per (country, customer) before the join with the customer
    table, so a very large account joins as a handful of rows.
    """
    per_customer = (
        identified_sales.filter(F.col("Country").isNotNull())
        .groupBy("Country", "CustomerID")
        .agg(F.sum(line_value()).alias("_value"))
    )
    joined = per_customer.join(rfm.select("CustomerID", "Segment"), "CustomerID")
    return joined.groupBy("Country", "Segment").agg(
        F.count(F.lit(1)).alias("Customers"),
        F.sum("_value").cast("double").alias("Revenue"),
    )


def segment_mix_top_countries(seg_country: DataFrame, n: int = 5) -> DataFrame:
    """Segment mix of the ``n`` countries with most customers, each row scaled to 100%."""
    sizes = seg_country.groupBy("Country").agg(F.sum("Customers").alias("_size"))
    w = Window.orderBy(F.col("_size").desc(), F.col("Country").asc())
    top = sizes.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") <= n)
    grid = top.withColumn("Segment", F.explode(F.array(*[F.lit(x) for x in SEGMENTS])))
    counts = seg_country.select("Country", "Segment", "Customers")
    out = grid.join(counts, ["Country", "Segment"], "left")
    return out.select(
        "Country", "Segment",
        F.coalesce(F.col("Customers"), F.lit(0)).cast("long").alias("Customers"),
        (F.coalesce(F.col("Customers"), F.lit(0)) * 100.0 / F.col("_size")).alias("SharePct"),
    )


_SALES_SQL = f"SELECT * FROM ({CLEAN_RETAIL_SQL}) AS c WHERE TransactionType = 'Sale'"

# Reference SQL (DuckDB) over a view named retail_lines.
COUNTRY_REVENUE_SQL = f"""
WITH c AS (
  SELECT Country, CAST(sum(Quantity * UnitPrice) AS DOUBLE) AS Revenue,
         count(DISTINCT InvoiceNo) AS Orders, count(DISTINCT CustomerID) AS Customers
  FROM ({_SALES_SQL}) AS s WHERE Country IS NOT NULL GROUP BY Country)
SELECT *, round_even(100.0 * Revenue / sum(Revenue) OVER (), 2) AS RevenueShare FROM c
"""

TOP_COUNTRIES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY Revenue DESC, Country) AS INT) AS Rank,
       Country, Revenue, Orders, Customers, RevenueShare
FROM ({COUNTRY_REVENUE_SQL}) AS c
QUALIFY Rank <= 10
"""

SEGMENT_BY_COUNTRY_SQL = f"""
SELECT s.Country, r.Segment, count(DISTINCT s.CustomerID) AS Customers,
       CAST(sum(s.Quantity * s.UnitPrice) AS DOUBLE) AS Revenue
FROM ({_SALES_SQL}) AS s JOIN ({CUSTOMER_SEGMENTATION_SQL}) AS r USING (CustomerID)
WHERE s.Country IS NOT NULL
GROUP BY s.Country, r.Segment
"""
