"""Top products per segment and the description-by-segment revenue matrix."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import SERVICE_CODES, line_value, round_decimal_even
from tillroll.functions.segments import SEGMENTS
from tillroll.operators.cleaning import CLEAN_RETAIL_SQL
from tillroll.operators.rfm import CUSTOMER_SEGMENTATION_SQL
from tillroll.settings import ensure_checkpoint_dir


#: An account with more than this share of all orders is large; so there are at most a thousand.
LARGE_ACCOUNT = 0.001


def with_segments(orders: DataFrame, rfm: DataFrame, spread_by: str = "InvoiceNo") -> DataFrame:
    """Joins rows that have a CustomerID with the Segment of scored customers.

    Rows of large accounts get theirs from a broadcast table of these few accounts. In the join of all
    others they are spread by ``spread_by`` over keys that match nothing, so no task gets them all.
    """
    scores = rfm.select("CustomerID", "Segment", "Frequency")
    total = scores.agg(F.sum("Frequency")).first()[0] or 0
    large = scores.where(F.col("Frequency") > LARGE_ACCOUNT * total).select(
        "CustomerID", F.col("Segment").alias("_large"))
    spread = F.when(F.col("_large").isNull(), "").otherwise(F.col(spread_by))
    return (orders.join(F.broadcast(large), "CustomerID", "left").withColumn("_spread", spread)
            .join(scores.select("CustomerID", "Segment", F.lit("").alias("_spread")), ["CustomerID", "_spread"], "left")
            .withColumn("Segment", F.coalesce("_large", "Segment")).where("Segment IS NOT NULL")
            .drop("_large", "_spread"))


def product_affinity(identified_sales: DataFrame, rfm: DataFrame, top_n: int = 10) -> DataFrame:
    """Per segment, the ``top_n`` (StockCode, Description) groups by revenue.

    Service codes and lines without a description are left out; gift cards
    stay. Lines are summed per (customer, product) before the join with the
    customer table. Ranking uses the exact revenue (ties to code, then
    description); the kept revenue is then rounded half to even to 2 decimals.
    Orders and customers are counted for the top products alone.
    """
    ensure_checkpoint_dir(identified_sales.sparkSession)
    group = ["Segment", "StockCode", "Description"]
    lines = identified_sales.filter(
        F.col("Description").isNotNull() & ~F.col("StockCode").isin(SERVICE_CODES)
    )
    bought = lines.groupBy("CustomerID", "StockCode", "Description").agg(
        F.sum(line_value()).alias("_value"), F.sum("Quantity").alias("_qty")
    )
    groups = with_segments(bought, rfm, "StockCode").groupBy(*group).agg(
        F.sum("_value").alias("_revenue"), F.sum("_qty").cast("long").alias("Quantity"))
    w = Window.partitionBy("Segment").orderBy(
        F.col("_revenue").desc(), F.col("StockCode").asc(), F.col("Description").asc()
    )
    # At most top_n rows for each segment.
    top = groups.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") <= top_n).checkpoint()
    kept = F.broadcast(top.select("StockCode", "Description").distinct())
    orders = lines.join(kept, ["StockCode", "Description"]).select("CustomerID", *group[1:], "InvoiceNo").distinct()
    counts = with_segments(orders, rfm).groupBy(*group).agg(
        F.count_distinct("InvoiceNo").alias("Orders"), F.count_distinct("CustomerID").alias("Customers"))
    return top.join(counts, group).select(
        "Segment", "StockCode", "Description",
        round_decimal_even(F.col("_revenue"), 2).alias("Revenue"),
        "Quantity", "Orders", "Customers",
    )


def product_segment_matrix(affinity: DataFrame) -> DataFrame:
    """Revenue of each top product (by description) in each of the eleven segments.

    ``affinity`` is product_affinity with N = 5. Cells outside a segment's top
    list are 0 even if the product sold there.
    """
    products = affinity.select("Description").distinct()
    grid = products.withColumn("Segment", F.explode(F.array(*[F.lit(x) for x in SEGMENTS])))
    cells = affinity.groupBy("Description", "Segment").agg(F.sum("Revenue").alias("_rev"))
    out = grid.join(cells, ["Description", "Segment"], "left")
    return out.select(
        "Description", "Segment", F.coalesce(F.col("_rev"), F.lit(0.0)).alias("Revenue")
    )


def _service_list() -> str:
    return ", ".join("'" + c + "'" for c in SERVICE_CODES)


def product_affinity_sql(top_n: int = 10) -> str:
    """Reference SQL (DuckDB) for product_affinity over a view named retail_lines."""
    return f"""
WITH s AS (
  SELECT * FROM ({CLEAN_RETAIL_SQL}) AS c
  WHERE TransactionType = 'Sale' AND CustomerID IS NOT NULL AND Description IS NOT NULL
    AND StockCode NOT IN ({_service_list()})),
g AS (
  SELECT r.Segment, s.StockCode, s.Description, sum(s.Quantity * s.UnitPrice) AS rev,
         CAST(sum(s.Quantity) AS BIGINT) AS Quantity, count(DISTINCT s.InvoiceNo) AS Orders,
         count(DISTINCT s.CustomerID) AS Customers
  FROM s JOIN ({CUSTOMER_SEGMENTATION_SQL}) AS r USING (CustomerID)
  GROUP BY r.Segment, s.StockCode, s.Description)
SELECT Segment, StockCode, Description, CAST(round_even(rev, 2) AS DOUBLE) AS Revenue,
       Quantity, Orders, Customers
FROM g
QUALIFY row_number() OVER (PARTITION BY Segment ORDER BY rev DESC, StockCode, Description)
        <= {top_n}
"""


PRODUCT_AFFINITY_SQL = product_affinity_sql(10)
