"""The delivery feed as a stream: clean lines, and tables kept up to date with them.

Structured Streaming's checkpoints are the only record of what has been taken in, and its Parquet
sink shows the rows of finished micro-batches only. So a stop at any point loses and repeats
nothing. The stored rows come from the feed alone: each line once for every delivery that brought
it. Which of them are new is worked out against the log as it is now, so a replaced log is followed.

Tables derived from the lines take in each micro-batch by writing new rows for the keys that it
changes, under its number; the row with the highest number counts. A micro-batch that is run again
after a stop writes the same rows again, which changes nothing. Nothing is dropped for lateness.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.columns import line_value
from tillroll.operators.cleaning import (RETURN, SALE, identified_sales, label_transactions, normalise_keys,
                                         valid_line)
from tillroll.schemas import CLEAN_SCHEMA, FEED_SCHEMA, LOG_COLUMNS, RAW_SCHEMA
from tillroll.sources.feed import parse_line_feed
from tillroll.sources.tables import read_or_none

LINES_SCHEMA = T.StructType(RAW_SCHEMA.fields + [T.StructField("BatchId", T.LongType())])
REJECTS_SCHEMA = T.StructType(FEED_SCHEMA.fields + [T.StructField("Reason", T.StringType())])


def _start(rows: DataFrame, root: str, name: str) -> StreamingQuery:
    return (rows.writeStream.format("parquet").trigger(availableNow=True)
            .option("checkpointLocation", posixpath.join(root, "checkpoints", name))
            .start(posixpath.join(root, name)))


def take_in_deliveries(spark: SparkSession, feed_path: str, root: str,
                       max_files_per_trigger: int | None = None) -> None:
    """Stores the lines of all delivery files that are there now and weren't taken in before.

    ``feed_path`` is a folder or pattern of files in the feed schema. Rows that don't parse are
    kept apart. The state store knows every line of a delivery, so one sent again isn't stored again.
    """
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    accepted, rejected = parse_line_feed(reader.parquet(feed_path))
    queries = [_start(accepted.select(*LINES_SCHEMA.fieldNames()).dropDuplicates(), root, "lines"),
               _start(rejected.select(*REJECTS_SCHEMA.fieldNames()), root, "rejects")]
    for query in queries:
        query.awaitTermination()


def rejected_rows(spark: SparkSession, root: str) -> DataFrame:
    """Feed rows that did not parse, with the reason."""
    return spark.read.schema(REJECTS_SCHEMA).parquet(posixpath.join(root, "rejects"))


def same_line(left: DataFrame, right: DataFrame) -> Column:
    """Null-safe equality on all eight columns."""
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in LOG_COLUMNS])


def within_dates_of(log: DataFrame, lines: DataFrame) -> DataFrame:
    """The log's rows between the earliest and the latest invoice date of ``lines``.

    These two values go to the driver, so that the filter reaches the log's Parquet scan.
    """
    low, high = lines.agg(F.min("InvoiceDate"), F.max("InvoiceDate")).first()
    if low is None:
        return log.where("false")
    return log.where(F.col("InvoiceDate").between(
        *[F.lit(str(bound)).cast("timestamp_ntz") for bound in (low, high)]))


def delivered_lines(spark: SparkSession, root: str, log: DataFrame) -> DataFrame:
    """Every valid line that deliveries brought and ``log`` (as written) lacks, once and cleaned.

    FirstBatchId is the smallest BatchId that any copy of the line came with.
    """
    stored = spark.read.schema(LINES_SCHEMA).parquet(posixpath.join(root, "lines")).where(valid_line())
    lines = stored.groupBy(*LOG_COLUMNS).agg(F.min("BatchId").alias("FirstBatchId"))
    known = within_dates_of(log.select(*LOG_COLUMNS), stored)
    new = lines.join(known, same_line(lines, known), "left_anti")
    return new.transform(normalise_keys).transform(label_transactions).select(
        *CLEAN_SCHEMA.fieldNames(), "FirstBatchId")


class KeyedTable:
    """A table with one row per key, revised for the keys that new delivered lines belong to."""

    def __init__(self, spark: SparkSession, root: str, name: str, schema: T.StructType):
        self.spark, self.root, self.name, self.schema = spark, root, name, schema
        self.key = schema.fieldNames()[0]
        self.path = posixpath.join(root, name)

    def current(self) -> DataFrame:
        """The latest row of every key."""
        versions = T.StructType(self.schema.fields + [T.StructField("version", T.LongType())])
        rows = read_or_none(self.spark, self.path, versions)
        if rows is None:
            return self.spark.createDataFrame([], self.schema)
        latest = rows.groupBy(self.key).agg(F.max_by(F.struct(*self.schema.fieldNames()), "version").alias("row"))
        return latest.select("row.*")

    def take_in(self, lines_root: str, key: Column, revise: Callable[[DataFrame], DataFrame]) -> None:
        """Revises the keys of all lines stored under ``lines_root`` since the last time.

        ``key`` gives a line's key, and ``revise`` the rows as they should be for a table of keys.
        Only rows that differ from the current ones are written.
        """
        def write(batch: DataFrame, number: int) -> None:
            rows = revise(batch.select(key.alias(self.key)).distinct()).select(*self.schema.fieldNames())
            changed = rows.exceptAll(self.current())
            changed.write.mode("append").parquet(f"{self.path}/version={number}")

        lines = self.spark.readStream.schema(LINES_SCHEMA).parquet(posixpath.join(lines_root, "lines"))
        (lines.writeStream.foreachBatch(write).trigger(availableNow=True)
         .option("checkpointLocation", posixpath.join(self.root, "checkpoints", self.name))
         .start().awaitTermination())


DAYS_SCHEMA = T.StructType([
    T.StructField("InvoiceDay", T.DateType()), T.StructField("SalesValue", T.DoubleType()),
    T.StructField("ReturnsValue", T.DoubleType()), T.StructField("NetValue", T.DoubleType()),
    T.StructField("Orders", T.LongType()), T.StructField("Returns", T.LongType())])


def daily_totals(lines: DataFrame) -> DataFrame:
    """Per invoice day: sales and returns value, net value, orders and return invoices."""
    sale, back = F.col("TransactionType") == SALE, F.col("TransactionType") == RETURN
    sales_value = F.coalesce(F.sum(F.when(sale, line_value())), F.lit(0))
    returns_value = F.coalesce(F.sum(F.when(back, -line_value())), F.lit(0))
    return lines.groupBy(F.to_date("InvoiceDate").alias("InvoiceDay")).agg(
        sales_value.cast("double").alias("SalesValue"),
        returns_value.cast("double").alias("ReturnsValue"),
        (sales_value - returns_value).cast("double").alias("NetValue"),
        F.count_distinct(F.when(sale, F.col("InvoiceNo"))).alias("Orders"),
        F.count_distinct(F.when(back, F.col("InvoiceNo"))).alias("Returns"),
    )


def keep_days(spark: SparkSession, lines_root: str, root: str, log: DataFrame) -> DataFrame:
    """Totals per invoice day of the delivered lines, with the days of new lines revised."""
    table = KeyedTable(spark, root, "days", DAYS_SCHEMA)
    day = F.to_date("InvoiceDate")

    def revise(days: DataFrame) -> DataFrame:
        lines = delivered_lines(spark, lines_root, log).withColumn("InvoiceDay", day)
        return daily_totals(lines.join(days, "InvoiceDay", "left_semi"))

    table.take_in(lines_root, day, revise)
    return table.current()


CUSTOMERS_SCHEMA = T.StructType([
    T.StructField("CustomerID", T.LongType()), T.StructField("FirstPurchase", T.TimestampNTZType()),
    T.StructField("LastPurchase", T.TimestampNTZType()), T.StructField("Spend", T.DecimalType(38, 4)),
    T.StructField("Frequency", T.LongType())])


def customer_summary(identified: DataFrame) -> DataFrame:
    """First and last purchase, exact spend and distinct orders of every customer."""
    return identified.groupBy("CustomerID").agg(
        F.min("InvoiceDate").alias("FirstPurchase"), F.max("InvoiceDate").alias("LastPurchase"),
        F.sum(line_value()).cast("decimal(38,4)").alias("Spend"),
        F.count_distinct("InvoiceNo").alias("Frequency"))


def keep_customers(spark: SparkSession, lines_root: str, root: str, log: DataFrame, clean: DataFrame,
                   summary: DataFrame) -> DataFrame:
    """The summary of all customers, with those of new delivered lines revised.

    ``clean`` holds the clean lines of ``log`` and ``summary`` their ``customer_summary``. A revised
    row adds the delivered lines to the customer's row there, so no line of the log is added up again.
    """
    table = KeyedTable(spark, root, "customers", CUSTOMERS_SCHEMA)
    orders = ["CustomerID", "InvoiceNo"]

    def revise(customers: DataFrame) -> DataFrame:
        lines = identified_sales(delivered_lines(spark, lines_root, log)).join(customers, "CustomerID", "left_semi")
        known = identified_sales(clean).select(*orders).join(customers, "CustomerID", "left_semi")
        new_orders = lines.select(*orders).distinct().join(known, orders, "left_anti").groupBy("CustomerID").agg(
            F.count("*").alias("new_orders"))
        before = summary.select("CustomerID", *[F.col(c).alias(f"_{c}") for c in summary.columns[1:]])
        return customer_summary(lines).join(new_orders, "CustomerID", "left").join(before, "CustomerID", "left").select(
            "CustomerID", F.least("FirstPurchase", "_FirstPurchase").alias("FirstPurchase"),
            F.greatest("LastPurchase", "_LastPurchase").alias("LastPurchase"),
            (F.col("Spend") + F.coalesce("_Spend", F.lit(0))).cast("decimal(38,4)").alias("Spend"),
            (F.coalesce("_Frequency", F.lit(0)) + F.coalesce("new_orders", F.lit(0))).alias("Frequency"))

    table.take_in(lines_root, F.col("CustomerID"), revise)
    revised = table.current()
    return revised.unionByName(summary.join(revised, "CustomerID", "left_anti")).select(
        "CustomerID", "FirstPurchase", "LastPurchase", F.col("Spend").cast("double").alias("Monetary"), "Frequency")


# ---- reference SQL (DuckDB) over views retail_lines and line_arrivals -----------

def _stream_lines_sql() -> str:
    from tillroll.operators.cleaning import CLEAN_RETAIL_SQL
    from tillroll.sources.feed import PARSE_LINE_FEED_SQL

    cols = ", ".join(LOG_COLUMNS)
    same = " AND ".join(f"d.{c} IS NOT DISTINCT FROM l.{c}" for c in LOG_COLUMNS)
    # Cleaning rules applied to the distinct new feed lines, keeping the first batch.
    clean = CLEAN_RETAIL_SQL.replace("retail_lines", "fresh")
    return f"""
WITH d AS (SELECT {cols}, min(BatchId) AS FirstBatchId FROM ({PARSE_LINE_FEED_SQL}) AS p GROUP BY ALL),
fresh AS (SELECT * FROM d WHERE NOT EXISTS (SELECT 1 FROM retail_lines AS l WHERE {same})),
c AS ({clean.replace("SELECT InvoiceNo,", "SELECT FirstBatchId, InvoiceNo,", 1).replace(
        "CustomerID, Country FROM fresh", "CustomerID, Country, FirstBatchId FROM fresh")})
SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country,
       TransactionType, FirstBatchId FROM c
"""


STREAM_CLEAN_ARRIVALS_SQL = _stream_lines_sql()

STREAM_DAILY_NET_REVENUE_SQL = f"""
WITH s AS ({STREAM_CLEAN_ARRIVALS_SQL}),
a AS (SELECT CAST(InvoiceDate AS DATE) AS InvoiceDay,
             coalesce(sum(Quantity * UnitPrice) FILTER (WHERE TransactionType = 'Sale'), 0) AS sv,
             coalesce(sum(-Quantity * UnitPrice) FILTER (WHERE TransactionType = 'Return'), 0) AS rv,
             count(DISTINCT InvoiceNo) FILTER (WHERE TransactionType = 'Sale') AS o,
             count(DISTINCT InvoiceNo) FILTER (WHERE TransactionType = 'Return') AS r
      FROM s GROUP BY ALL)
SELECT InvoiceDay, CAST(sv AS DOUBLE) AS SalesValue, CAST(rv AS DOUBLE) AS ReturnsValue,
       CAST(sv - rv AS DOUBLE) AS NetValue, o AS Orders, r AS Returns
FROM a
"""
