"""Customers whose segment a delivery changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import line_value
from tillroll.functions.segments import segment_of

NEW = "New"
#: Stands for the log before the first delivery.
BEFORE = 0
#: Rows by customer and delivery that one task makes at once.
STATES = 1_000_000
#: Bits of the customer numbers that one pass over the metrics settles.
STEP = 8


def metrics_after_deliveries(log_sales: DataFrame, delivered_sales: DataFrame) -> DataFrame:
    """BatchId, CustomerID, Recency, Monetary and Frequency of all customers after each delivery.

    Both tables hold identified sales; ``delivered_sales`` has the FirstBatchId of each line. The
    rows of BatchId ``BEFORE`` are those of the log alone, and a delivery without new sales has none.
    Lines are added up once per customer and delivery; what follows are running totals.
    """
    sales = log_sales.withColumn("BatchId", F.lit(BEFORE).cast("long")).unionByName(
        delivered_sales.withColumnRenamed("FirstBatchId", "BatchId"))
    per_order = sales.groupBy("CustomerID", "InvoiceNo", "BatchId").agg(
        F.max("InvoiceDate").alias("last"), F.sum(line_value()).alias("spend"))
    # An order that gets further lines later counts from its first delivery on.
    first = F.min("BatchId").over(Window.partitionBy("CustomerID", "InvoiceNo"))
    changes = per_order.withColumn("new", F.col("BatchId") == first).groupBy("CustomerID", "BatchId").agg(
        F.max("last").alias("last"), F.sum("spend").alias("spend"), F.count_if("new").alias("orders")).checkpoint()
    # One row for each delivery, numbered in turn, with the latest purchase up to then.
    in_turn = Window.partitionBy(F.lit(0)).orderBy("BatchId")
    deliveries = changes.groupBy("BatchId").agg(F.max("last").alias("last")).select(
        "BatchId", F.row_number().over(in_turn).alias("turn"), F.max("last").over(in_turn).alias("anchor")).checkpoint()
    turns = deliveries.count()
    order = Window.partitionBy("CustomerID").orderBy("turn")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # A customer's rows stay in one partition from here on, so they are never shuffled.
    states = changes.repartition(1 + changes.count() * turns // STATES, "CustomerID").join(
        F.broadcast(deliveries.select("BatchId", "turn")), "BatchId").select(
        "CustomerID", "turn", F.lead("turn").over(order).alias("next"), F.max("last").over(so_far).alias("last"),
        F.sum("spend").over(so_far).alias("spend"), F.sum("orders").over(so_far).alias("Frequency"))
    # A customer's state holds for all deliveries up to the next one that changes it.
    every = states.withColumn("end", F.coalesce(F.col("next") - 1, F.lit(turns))).select(
        "CustomerID", "last", "spend", "Frequency", F.explode(F.sequence("turn", "end")).alias("turn"))
    return every.join(F.broadcast(deliveries), "turn").select(
        "BatchId", "CustomerID", F.timestamp_diff("DAY", F.col("last"), F.col("anchor")).alias("Recency"),
        F.col("spend").cast("double").alias("Monetary"), "Frequency")


def _last_of_fifths(metrics: DataFrame) -> DataFrame:
    """Per delivery, where the first four fifths of customers end: arrays R and F of (value, CustomerID).

    Customers are in the order of Recency or Frequency, then CustomerID. Counts by value tell the value
    at each of these places. Counts by the leading bits of the numbers of its customers, then by
    further bits, lead to the customer. Only counts are shuffled.
    """
    low, high = metrics.agg(F.min("CustomerID"), F.max("CustomerID")).first()
    rows = metrics.select("BatchId", (F.col("CustomerID") - F.lit(low or 0)).alias("_id"), F.inline(F.array(
        F.struct(F.lit("R").alias("metric"), F.col("Recency").alias("value")),
        F.struct(F.lit("F").alias("metric"), F.col("Frequency").alias("value")))))

    def at_place(counts: DataFrame, by: list[str], order: str, place: Column) -> DataFrame:
        """The rows of ``counts`` that hold the ``place``-th customer, and its place within the row."""
        to = F.sum("_n").over(Window.partitionBy(*by).orderBy(order))
        return counts.withColumn("_to", to).withColumn("_place", place - F.col("_to") + F.col("_n")).where(
            F.col("_place").between(1, F.col("_n"))).drop("_n", "_to")

    group = ["BatchId", "metric"]
    values = rows.groupBy(*group, "value").agg(F.count(F.lit(1)).alias("_n"))
    values = values.withColumn("_all", F.sum("_n").over(Window.partitionBy(*group))).withColumn(
        "fifth", F.explode(F.array(*map(F.lit, range(1, 5)))))
    ends = at_place(values, [*group, "fifth"], "value", 1 + F.floor(F.col("fifth") * (F.col("_all") - 1) / 5)).select(
        *group, "fifth", "value", F.lit(0).cast("long").alias("_bits"), "_place").checkpoint()
    left = (high - low).bit_length() if high is not None else 0
    while left:
        step = min(STEP, left)
        key = [*group, "value", "_bits"]
        counts = rows.withColumn("_bits", F.shiftright("_id", left)).join(
            F.broadcast(ends.select(*key).distinct()), key).groupBy(
            *key, F.shiftright("_id", left - step).alias("_next")).agg(F.count(F.lit(1)).alias("_n"))
        ends = at_place(ends.withColumnRenamed("_place", "_wanted").join(counts, key), [*key, "fifth"], "_next",
                        F.col("_wanted")).select(
            *group, "fifth", "value", F.col("_next").alias("_bits"), "_place").checkpoint()
        left -= step
    end = F.struct("value", (F.col("_bits") + F.lit(low or 0)).alias("id"))
    return ends.groupBy("BatchId").agg(*[
        F.array(*[F.max(F.when((F.col("metric") == m) & (F.col("fifth") == i), end)) for i in range(1, 5)]).alias(m)
        for m in ("R", "F")])


def segment_alerts(metrics: DataFrame) -> DataFrame:
    """One row per delivery and customer whose segment differs from the one before the delivery.

    ``metrics`` as from ``metrics_after_deliveries``. FromSegment is ``New`` for a customer who had
    no purchase before. Segments also change when other customers' purchases move the ranks.
    """
    def fifth(value: str, ends: str) -> Column:
        this = F.struct(F.col(value).alias("value"), F.col("CustomerID").alias("id"))
        return sum([F.when(this > F.col(ends)[i], 1).otherwise(0) for i in range(4)], F.lit(1))

    scored = metrics.join(F.broadcast(_last_of_fifths(metrics)), "BatchId").withColumn(
        "Segment", segment_of(6 - fifth("Recency", "R"), fifth("Frequency", "F")))
    before = F.lag("Segment").over(Window.partitionBy("CustomerID").orderBy("BatchId"))
    return scored.withColumn("FromSegment", F.coalesce(before, F.lit(NEW))).where(
        (F.col("BatchId") != BEFORE) & (F.col("FromSegment") != F.col("Segment"))).select(
        "BatchId", "CustomerID", "FromSegment", F.col("Segment").alias("ToSegment"), "Recency", "Monetary", "Frequency")
