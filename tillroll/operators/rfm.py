"""Recency, frequency and monetary scoring and segment assignment.

Customers are scored from identified sale lines. Each metric is ranked over
all customers (ties broken by ascending CustomerID) and the rank is cut into
five equal-frequency buckets. Recency counts whole 24-hour periods back from
the latest identified sale, so the most recent customers get recency score 5.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import line_value, round_even
from tillroll.functions.ranking import quintile_bucket, with_rank
from tillroll.functions.segments import segment_of

RFM_COLUMNS = [
    "CustomerID", "Recency", "Monetary", "Frequency",
    "R_Score", "F_Score", "M_Score", "RFM_Score", "Segment",
]


def customer_metrics(identified_sales: DataFrame) -> DataFrame:
    """CustomerID, LastPurchase, Recency, MonetaryExact (decimal), Monetary, Frequency.

    One aggregation pass: partial aggregation runs before the shuffle, and the
    distinct invoice count is split into a (customer, invoice) stage so a very
    large account does not land whole in one task.
    """
    per_customer = identified_sales.groupBy("CustomerID").agg(
        F.max("InvoiceDate").alias("LastPurchase"),
        F.sum(line_value()).alias("MonetaryExact"),
        F.count_distinct("InvoiceNo").alias("Frequency"),
    )
    anchor = identified_sales.select(F.max("InvoiceDate")).scalar()
    return per_customer.select(
        "CustomerID",
        "LastPurchase",
        F.timestamp_diff("DAY", F.col("LastPurchase"), anchor).alias("Recency"),
        "MonetaryExact",
        F.col("MonetaryExact").cast("double").alias("Monetary"),
        F.col("Frequency").cast("long").alias("Frequency"),
    )


def score_metrics(metrics: DataFrame, by: str | None = None) -> DataFrame:
    """Adds R_Score, F_Score, M_Score, RFM_Score and Segment to customer metrics.

    The three metrics are stacked into one long table and ranked in a single
    distributed sort, grouped by metric (and by ``by``, e.g. a snapshot, when
    given); a group-by on the customer turns the ranks back into columns.
    """
    keys = ([by] if by else []) + ["CustomerID"]
    stacked = metrics.select(
        *keys,
        F.explode(F.array(
            F.struct(F.lit("R").alias("m"), F.col("Recency").cast("double").alias("v")),
            F.struct(F.lit("F").alias("m"), F.col("Frequency").cast("double").alias("v")),
            F.struct(F.lit("M").alias("m"), F.col("Monetary").alias("v")),
        )).alias("x"),
    ).select(*keys, F.col("x.m").alias("_metric"), F.col("x.v").alias("_value"))
    group = F.concat_ws("|", F.col(by), F.col("_metric")) if by else F.col("_metric")
    stacked = stacked.withColumn("_group", group)
    ranked = with_rank(
        stacked, [F.col("_value").asc(), F.col("CustomerID").asc()],
        rank_col="_k", group_col="_group", size_col="_n",
    ).withColumn("_bucket", quintile_bucket(F.col("_k"), F.col("_n")))

    def pick(metric: str, col: str):
        return F.max(F.when(F.col("_metric") == metric, F.col(col)))

    scored = ranked.groupBy(*keys).agg(
        pick("R", "_value").cast("long").alias("Recency"),
        pick("M", "_value").alias("Monetary"),
        pick("F", "_value").cast("long").alias("Frequency"),
        (F.lit(6) - pick("R", "_bucket")).cast("int").alias("R_Score"),
        pick("F", "_bucket").cast("int").alias("F_Score"),
        pick("M", "_bucket").cast("int").alias("M_Score"),
    )
    return with_segment(scored, keys)


def with_segment(scored: DataFrame, keys: list[str]) -> DataFrame:
    """Adds RFM_Score and Segment to rows carrying the three scores."""
    return scored.select(
        *keys, "Recency", "Monetary", "Frequency", "R_Score", "F_Score", "M_Score",
        (F.col("R_Score") + F.col("F_Score") + F.col("M_Score")).alias("RFM_Score"),
        segment_of(F.col("R_Score"), F.col("F_Score")).alias("Segment"),
    )


def customer_segmentation(identified_sales: DataFrame) -> DataFrame:
    """The customer table: one scored and segmented row per identified customer."""
    return score_metrics(customer_metrics(identified_sales))


def segment_summary(rfm: DataFrame) -> DataFrame:
    """Per segment: customers, mean recency, frequency and spend, revenue and share.

    Means and the total are rounded half to even to one decimal; the share is
    taken from the rounded totals. The share needs the grand total of at most
    eleven rows, so it is a window over the already aggregated table.
    """
    per = rfm.groupBy("Segment").agg(
        F.count(F.lit(1)).alias("Customers"),
        round_even(F.avg("Recency"), 1).alias("AvgRecency"),
        round_even(F.avg("Frequency"), 1).alias("AvgFrequency"),
        round_even(F.avg("Monetary"), 1).alias("AvgMonetary"),
        round_even(F.sum(F.col("Monetary").cast("decimal(38,4)")), 1).alias("TotalRevenue"),
    )
    total = F.sum("TotalRevenue").over(Window.partitionBy())
    return per.withColumn(
        "RevenueShare", round_even(F.try_divide(F.col("TotalRevenue") * 100.0, total), 1)
    )


def _segment_case(r: str, f: str) -> str:
    from tillroll.functions.segments import SEGMENT_GRID

    whens = " ".join(
        f"WHEN {r} = {score} AND {f} = {i + 1} THEN '{name.replace(chr(39), chr(39) * 2)}'"
        for score, names in SEGMENT_GRID.items() for i, name in enumerate(names)
    )
    return f"CASE {whens} END"


def _scored_sql(lines: str, extra_keys: str = "") -> str:
    """Scoring SQL over a relation of identified sale lines (DuckDB).

    ``extra_keys`` partitions the scoring, e.g. by snapshot.
    """
    by = f"{extra_keys}, " if extra_keys else ""
    part = f"PARTITION BY {extra_keys}" if extra_keys else ""
    return f"""
WITH m AS (
  SELECT {by}CustomerID, max(InvoiceDate) AS last_ts,
         CAST(sum(Quantity * UnitPrice) AS DOUBLE) AS Monetary,
         count(DISTINCT InvoiceNo) AS Frequency
  FROM ({lines}) AS l GROUP BY {by}CustomerID),
a AS (
  SELECT *, (epoch_us(max(last_ts) OVER ({part})) - epoch_us(last_ts)) // 86400000000 AS Recency,
         count(*) OVER ({part}) AS n
  FROM m),
k AS (
  SELECT *, row_number() OVER ({part} ORDER BY Recency, CustomerID) AS kr,
            row_number() OVER ({part} ORDER BY Frequency, CustomerID) AS kf,
            row_number() OVER ({part} ORDER BY Monetary, CustomerID) AS km
  FROM a),
b AS (
  SELECT *,
    6 - CASE WHEN n = 1 THEN 1 ELSE greatest(1, (5 * (kr - 1) + n - 2) // (n - 1)) END AS R_Score,
    CASE WHEN n = 1 THEN 1 ELSE greatest(1, (5 * (kf - 1) + n - 2) // (n - 1)) END AS F_Score,
    CASE WHEN n = 1 THEN 1 ELSE greatest(1, (5 * (km - 1) + n - 2) // (n - 1)) END AS M_Score
  FROM k)
SELECT {by}CustomerID, CAST(Recency AS BIGINT) AS Recency, Monetary,
       CAST(Frequency AS BIGINT) AS Frequency,
       CAST(R_Score AS INT) AS R_Score, CAST(F_Score AS INT) AS F_Score,
       CAST(M_Score AS INT) AS M_Score, CAST(R_Score + F_Score + M_Score AS INT) AS RFM_Score,
       {_segment_case('R_Score', 'F_Score')} AS Segment
FROM b
"""


def _identified_sales_sql() -> str:
    from tillroll.operators.cleaning import CLEAN_RETAIL_SQL

    return (f"SELECT * FROM ({CLEAN_RETAIL_SQL}) AS c "
            "WHERE TransactionType = 'Sale' AND CustomerID IS NOT NULL")


# Reference SQL (DuckDB) for the customer table over a view named retail_lines.
CUSTOMER_SEGMENTATION_SQL = _scored_sql(_identified_sales_sql())

SEGMENT_SUMMARY_SQL = f"""
WITH s AS (
  SELECT Segment, count(*) AS Customers,
         round_even(avg(Recency), 1) AS AvgRecency,
         round_even(avg(Frequency), 1) AS AvgFrequency,
         round_even(avg(Monetary), 1) AS AvgMonetary,
         round_even(CAST(sum(CAST(Monetary AS DECIMAL(38,4))) AS DOUBLE), 1) AS TotalRevenue
  FROM ({CUSTOMER_SEGMENTATION_SQL}) AS r GROUP BY Segment)
SELECT *, round_even(100.0 * TotalRevenue / sum(TotalRevenue) OVER (), 1) AS RevenueShare FROM s
"""
