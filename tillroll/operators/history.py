"""Customer scores over time: monthly snapshots and segment migration."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import line_value, month_label
from tillroll.operators.rfm import customer_segmentation, score_metrics


def monthly_snapshots(identified_sales: DataFrame) -> DataFrame:
    """Scores of every customer as of the end of each month of the data.

    Lines are reduced to one row per customer and month (last purchase, spend)
    and one per customer and invoice (the month it first appears), then
    expanded over the months from each customer's first month to the last
    month of the data and accumulated with a window per customer (a dozen or
    so rows each). Ranking runs once for all snapshots, grouped by snapshot.
    """
    month = F.trunc("InvoiceDate", "month")
    per_month = identified_sales.groupBy("CustomerID", month.alias("_month")).agg(
        F.max("InvoiceDate").alias("_last"), F.sum(line_value()).alias("_value"))
    first_seen = identified_sales.groupBy("CustomerID", "InvoiceNo").agg(
        F.trunc(F.min("InvoiceDate"), "month").alias("_month"))
    new_orders = first_seen.groupBy("CustomerID", "_month").agg(F.count(F.lit(1)).alias("_orders"))
    activity = per_month.join(new_orders, ["CustomerID", "_month"], "left")
    last_month = activity.select(F.max("_month")).scalar()
    starts = activity.groupBy("CustomerID").agg(F.min("_month").alias("_start"))
    grid = starts.select("CustomerID", F.explode(
        F.sequence("_start", last_month, F.expr("INTERVAL 1 MONTH"))).alias("_month"))
    cells = grid.join(activity, ["CustomerID", "_month"], "left")
    upto = Window.partitionBy("CustomerID").orderBy("_month").rowsBetween(Window.unboundedPreceding, 0)
    cells = cells.select(
        "CustomerID", "_month",
        F.max("_last").over(upto).alias("_last"),
        F.sum("_value").over(upto).alias("_value"),
        F.sum(F.coalesce(F.col("_orders"), F.lit(0))).over(upto).alias("Frequency"),
    )
    anchors = cells.groupBy("_month").agg(F.max("_last").alias("_anchor"))
    metrics = cells.join(F.broadcast(anchors), "_month").select(
        month_label(F.col("_month")).alias("SnapshotMonth"), "CustomerID",
        F.timestamp_diff("DAY", F.col("_last"), F.col("_anchor")).alias("Recency"),
        F.col("_value").cast("double").alias("Monetary"),
        F.col("Frequency").cast("long").alias("Frequency"),
    )
    return score_metrics(metrics, by="SnapshotMonth")


def segment_migration(identified_sales: DataFrame, cutoff=None) -> DataFrame:
    """Customers and spend per (segment before the cutoff, segment now).

    ``cutoff`` defaults to the first day of the month of the latest line.
    Customers without lines before the cutoff come from 'New'.
    """
    if cutoff is None:
        cutoff = identified_sales.select(F.trunc(F.max("InvoiceDate"), "month")).scalar()
    else:
        cutoff = F.lit(cutoff).cast("date")
    before = customer_segmentation(identified_sales.filter(F.col("InvoiceDate") < cutoff))
    after = customer_segmentation(identified_sales)
    moved = after.select("CustomerID", F.col("Segment").alias("ToSegment"), "Monetary").join(
        before.select("CustomerID", F.col("Segment").alias("FromSegment")), "CustomerID", "left")
    return moved.groupBy(F.coalesce(F.col("FromSegment"), F.lit("New")).alias("FromSegment"),
                         "ToSegment").agg(
        F.count(F.lit(1)).alias("Customers"),
        F.sum(F.col("Monetary").cast("decimal(38,4)")).cast("double").alias("Monetary"))


# ---- reference SQL (DuckDB) over a view named retail_lines ------------------

def _snapshots_sql() -> str:
    from tillroll.operators.rfm import _identified_sales_sql, _scored_sql

    lines = f"""
WITH s AS ({_identified_sales_sql()}),
m AS (SELECT CAST(t.d AS DATE) AS mon FROM generate_series(
        (SELECT date_trunc('month', min(InvoiceDate)) FROM s),
        (SELECT date_trunc('month', max(InvoiceDate)) FROM s), INTERVAL 1 MONTH) AS t(d))
SELECT strftime(m.mon, '%Y-%m') AS SnapshotMonth, s.*
FROM s JOIN m ON s.InvoiceDate < m.mon + INTERVAL 1 MONTH
"""
    return _scored_sql(lines, extra_keys="SnapshotMonth")


MONTHLY_RFM_SNAPSHOTS_SQL = _snapshots_sql()


def _migration_sql() -> str:
    from tillroll.operators.rfm import _identified_sales_sql, _scored_sql

    ident = _identified_sales_sql()
    cut = f"(SELECT date_trunc('month', max(InvoiceDate)) FROM ({ident}) AS z)"
    before = _scored_sql(f"SELECT * FROM ({ident}) AS b WHERE InvoiceDate < {cut}")
    after = _scored_sql(ident)
    return f"""
SELECT coalesce(b.Segment, 'New') AS FromSegment, a.Segment AS ToSegment, count(*) AS Customers,
       CAST(sum(CAST(a.Monetary AS DECIMAL(38,4))) AS DOUBLE) AS Monetary
FROM ({after}) AS a LEFT JOIN ({before}) AS b USING (CustomerID)
GROUP BY ALL
"""


SEGMENT_MIGRATION_SQL = _migration_sql()
