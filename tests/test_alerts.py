"""Segment changes after each delivery, against scoring the whole log anew each time."""

from __future__ import annotations

from pyspark.sql import functions as F

from conftest import data_dir
from tillroll.operators import alerts, cleaning, rfm
from tillroll.plans import jobs


def segments(sales) -> dict:
    return {r.CustomerID: (r.Segment, r.Recency, r.Monetary, r.Frequency)
            for r in rfm.customer_segmentation(sales).collect()}


def test_alerts_equal_scoring_after_each_delivery(spark):
    folder = data_dir("sf0.01")
    log = cleaning.identified_sales(jobs.clean_lines(spark, folder))
    new = cleaning.identified_sales(jobs.stream_clean_arrivals(spark, folder))
    # A few large deliveries instead of many small ones; one line of an order comes with a later one.
    new = new.withColumn("FirstBatchId", 10 * (1 + F.pmod(F.xxhash64("InvoiceNo"), F.lit(3))) + F.when(
        F.col("Quantity") == 1, 1).otherwise(0)).checkpoint()
    found = alerts.segment_alerts(alerts.metrics_after_deliveries(log, new)).collect()
    now, expected = segments(log), set()
    for batch in sorted(r[0] for r in new.select("FirstBatchId").distinct().collect()):
        before, now = now, segments(log.unionByName(new.where(F.col("FirstBatchId") <= batch).drop("FirstBatchId")))
        expected |= {(batch, c, before[c][0] if c in before else "New", *row)
                     for c, row in now.items() if c not in before or before[c][0] != row[0]}
    assert {tuple(r) for r in found} == expected and len(found) == len(expected) > 20


def test_alerts_lead_from_the_log_to_all_deliveries(spark):
    folder = data_dir("sf0.01")
    state = {c: row[0] for c, row in segments(cleaning.identified_sales(jobs.clean_lines(spark, folder))).items()}
    rows = jobs.segment_alerts(spark, folder).collect()
    for r in sorted(rows, key=lambda r: r.BatchId):
        assert state.get(r.CustomerID, "New") == r.FromSegment != r.ToSegment
        state[r.CustomerID] = r.ToSegment
    merged = cleaning.identified_sales(jobs.merge_arrivals_into_clean(spark, folder))
    assert state == {c: row[0] for c, row in segments(merged).items()}
