"""Audit of the delivery feed, and reference SQL for what deliveries add to the clean table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.schemas import LOG_COLUMNS
from tillroll.sources.feed import parse_line_feed
from tillroll.streaming.arrivals import same_line, within_dates_of

_DAY_MICROS = 86_400_000_000


def feed_batch_audit(feed: DataFrame, raw_log: DataFrame) -> DataFrame:
    """Per batch: lines, rejected, late and re-sent rows, first and last arrival.

    A row is late when its invoice date lies more than 24 hours before its
    arrival, the arrival taken as UTC wall-clock time. A row is re-sent when
    its eight typed values occur in the log, in an earlier batch, or earlier in
    the same batch (all copies but one).
    """
    accepted, rejected = parse_line_feed(feed)
    totals = feed.groupBy("BatchId").agg(
        F.count(F.lit(1)).alias("Lines"), F.min("ArrivedAt").alias("FirstArrival"),
        F.max("ArrivedAt").alias("LastArrival"))
    rejects = rejected.groupBy("BatchId").agg(F.count(F.lit(1)).alias("Rejected"))
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    invoice_micros = F.timestamp_diff("MICROSECOND", epoch, F.col("InvoiceDate"))
    late = (F.unix_micros(F.col("ArrivedAt")) - invoice_micros) > _DAY_MICROS
    copies = accepted.groupBy(*LOG_COLUMNS, "BatchId").agg(
        F.count(F.lit(1)).alias("_copies"), F.sum(F.when(late, 1).otherwise(0)).alias("_late"))
    log_keys = within_dates_of(raw_log.select(*LOG_COLUMNS), accepted).dropDuplicates().withColumn("_in_log", F.lit(True))
    keyed = copies.join(log_keys, same_line(copies, log_keys), "left").select(
        *[copies[c] for c in LOG_COLUMNS], copies["BatchId"], "_copies", "_late",
        F.coalesce(F.col("_in_log"), F.lit(False)).alias("_in_log"))
    first_batch = F.min("BatchId").over(Window.partitionBy(*LOG_COLUMNS))
    keyed = keyed.withColumn("_first", first_batch)
    resent = F.when(F.col("_in_log") | (F.col("BatchId") > F.col("_first")), F.col("_copies")).otherwise(
        F.col("_copies") - 1)
    per_batch = keyed.groupBy("BatchId").agg(
        F.sum("_late").cast("long").alias("Late"), F.sum(resent).cast("long").alias("Resent"))
    out = totals.join(rejects, "BatchId", "left").join(per_batch, "BatchId", "left")
    return out.select(
        "BatchId", F.col("Lines").cast("long"),
        F.coalesce(F.col("Rejected"), F.lit(0)).cast("long").alias("Rejected"),
        F.coalesce(F.col("Late"), F.lit(0)).cast("long").alias("Late"),
        F.coalesce(F.col("Resent"), F.lit(0)).cast("long").alias("Resent"),
        "FirstArrival", "LastArrival")


# ---- reference SQL (DuckDB) over views retail_lines and line_arrivals -----------

def _merged_sql() -> str:
    from tillroll.operators.cleaning import clean_sql
    from tillroll.sources.feed import PARSE_LINE_FEED_SQL

    cols = ", ".join(LOG_COLUMNS)
    union = f"(SELECT {cols} FROM retail_lines UNION ALL SELECT {cols} FROM ({PARSE_LINE_FEED_SQL}) AS p)"
    return clean_sql(union)


MERGE_ARRIVALS_INTO_CLEAN_SQL = _merged_sql()

UPSERT_CUSTOMER_METRICS_SQL = f"""
SELECT CustomerID, min(InvoiceDate) AS FirstPurchase, max(InvoiceDate) AS LastPurchase,
       CAST(sum(Quantity * UnitPrice) AS DOUBLE) AS Monetary, count(DISTINCT InvoiceNo) AS Frequency
FROM ({MERGE_ARRIVALS_INTO_CLEAN_SQL}) AS c
WHERE TransactionType = 'Sale' AND CustomerID IS NOT NULL GROUP BY CustomerID
"""


def _audit_sql() -> str:
    from tillroll.sources.feed import PARSE_LINE_FEED_SQL

    cols = ", ".join(LOG_COLUMNS)
    same = " AND ".join(f"a.{c} IS NOT DISTINCT FROM l.{c}" for c in LOG_COLUMNS)
    return f"""
WITH acc AS ({PARSE_LINE_FEED_SQL}),
k AS (SELECT {cols}, BatchId, count(*) AS copies,
             count(*) FILTER (WHERE epoch_us(ArrivedAt) - epoch_us(InvoiceDate) > 86400000000)
               AS late
      FROM acc GROUP BY ALL),
g AS (SELECT *, min(BatchId) OVER (PARTITION BY {cols}) AS first_batch,
             EXISTS (SELECT 1 FROM retail_lines AS l WHERE {same.replace('a.', 'k.')}) AS in_log
      FROM k),
b AS (SELECT BatchId, sum(late) AS Late,
             sum(CASE WHEN in_log OR BatchId > first_batch THEN copies ELSE copies - 1 END) AS Resent
      FROM g GROUP BY BatchId),
t AS (SELECT BatchId, count(*) AS Lines, min(ArrivedAt) AS FirstArrival, max(ArrivedAt) AS LastArrival
      FROM line_arrivals GROUP BY BatchId),
r AS (SELECT BatchId, count(*) AS n FROM line_arrivals GROUP BY BatchId)
SELECT t.BatchId, t.Lines, CAST(t.Lines - coalesce((SELECT count(*) FROM acc WHERE acc.BatchId = t.BatchId), 0)
         AS BIGINT) AS Rejected,
       CAST(coalesce(b.Late, 0) AS BIGINT) AS Late, CAST(coalesce(b.Resent, 0) AS BIGINT) AS Resent,
       t.FirstArrival, t.LastArrival
FROM t LEFT JOIN b USING (BatchId)
"""


FEED_BATCH_AUDIT_SQL = _audit_sql()
