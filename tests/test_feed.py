"""Feed parsing, idempotent merging and incremental customer upserts."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from conftest import data_dir
from fixture_lines import fixture_log
from tillroll.operators import cleaning
from tillroll.operators.differences import row_changes
from tillroll.plans import feed_merge, jobs
from tillroll.schemas import FEED_SCHEMA, LOG_COLUMNS
from tillroll.sources.feed import parse_line_feed
from tillroll.sources.retail_log import read_line_arrivals, read_retail_lines
from tillroll.streaming import arrivals

UTC = dt.timezone.utc


def feed_row(inv, qty, price, date, cust="12345.0", code="85123A", batch=2024010100):
    return (inv, code, "HEART HOLDER", qty, date, price, cust, "United Kingdom", batch,
            dt.datetime(2024, 1, 1, 8, 0, tzinfo=UTC))


def test_parse_rules(spark):
    # Made-up delivery rows, each exercising one parsing rule.
    rows = [
        feed_row("1", " 6 ", "2.55", "2023-12-01 08:26:00"),          # padded number
        feed_row("2", "6.0", "2.5500", "2023-12-01 08:26:00", "nan"),  # trailing .0, guest
        feed_row("3", "1O", "2.55", "2023-12-01 08:26:00"),           # letter O in quantity
        feed_row("4", "6", "N/A", "2023-12-01 08:26:00"),             # unparseable price
        feed_row("5", "6", "2.55", "01/12/2023 08:26"),               # other date layout
        feed_row("6", "6", "2.55", "2023-13-45 25:61:00"),            # impossible date
        feed_row("7", "", "2.55", "2023-12-01 08:26:00"),             # missing quantity
        feed_row("", "6", "2.55", "2023-12-01 08:26:00"),             # missing invoice
        feed_row("9", "6", "2.55555", "2023-12-01 08:26:00"),         # five decimals
        feed_row("10", "-3", "2.55", "2023-12-01 08:26:00", " 17850 "),  # signed, padded customer
    ]
    accepted, rejected = parse_line_feed(spark.createDataFrame(rows, FEED_SCHEMA))
    got = {r["InvoiceNo"]: r for r in accepted.collect()}
    assert sorted(got) == ["1", "10", "2"]
    assert got["1"]["Quantity"] == 6 and got["2"]["CustomerID"] is None
    assert got["10"]["Quantity"] == -3 and got["10"]["CustomerID"] == 17850
    assert got["1"]["InvoiceDate"] == dt.datetime(2023, 12, 1, 8, 26)
    assert rejected.count() == 7
    assert set(rejected.columns) >= set(LOG_COLUMNS) | {"Reason"}


@pytest.fixture(scope="module")
def sources(spark):
    folder = data_dir("sf0.01")
    return read_retail_lines(spark, folder), read_line_arrivals(spark, folder)


def _brute_force_clean(spark, raw, feed):
    accepted, _ = parse_line_feed(feed)
    return cleaning.clean_retail(raw.unionByName(accepted.select(*LOG_COLUMNS)))


def _deliver(feed, folder, name):
    """Adds one delivery file to a folder of deliveries."""
    feed.coalesce(1).write.parquet(os.path.join(folder, name))


def _merged(spark, raw, root):
    new = arrivals.delivered_lines(spark, root, raw)
    return cleaning.clean_retail(raw).unionByName(new.drop("FirstBatchId"))


def _equal(left, right):
    """No row of either table is missing in the other, repeated rows counted."""
    return row_changes(left, right).first()[2:] == (0, 0)


def test_merge_equals_cleaning_the_union_however_lines_are_delivered(spark, sources, tmp_path):
    raw, feed = sources
    folder, root = str(tmp_path / "feed"), str(tmp_path / "state")
    batches = sorted(r[0] for r in feed.select("BatchId").distinct().collect())
    cut = batches[len(batches) // 2]
    _deliver(feed.filter(F.col("BatchId") < cut), folder, "first")
    arrivals.take_in_deliveries(spark, folder + "/*", root)
    assert _equal(_merged(spark, raw, root), _brute_force_clean(spark, raw, feed.filter(F.col("BatchId") < cut)))
    # The second delivery sends the last batch of the first one again, with the rest.
    again = batches[len(batches) // 2 - 1]
    _deliver(feed.filter(F.col("BatchId") >= again), folder, "second")
    stored = [0]
    for _ in range(2):
        arrivals.take_in_deliveries(spark, folder + "/*", root)
        assert _equal(_merged(spark, raw, root), _brute_force_clean(spark, raw, feed))
        stored.append(spark.read.parquet(root + "/lines").count())
    accepted, rejected = parse_line_feed(feed)
    # Neither the batch sent twice nor the run without new files stored anything more.
    assert stored[1] == stored[2] == accepted.select(*LOG_COLUMNS, "BatchId").distinct().count()
    assert _equal(arrivals.rejected_rows(spark, root).distinct(), rejected.distinct())


def test_first_batch_is_the_smallest_even_if_it_comes_last(spark, tmp_path):
    folder, root = str(tmp_path / "feed"), str(tmp_path / "state")
    for name, batch in (("a", 30), ("b", 10), ("c", 20)):
        row = feed_row("7001", "2", "1.50", "2024-01-02 10:00:00", batch=batch)
        _deliver(spark.createDataFrame([row], FEED_SCHEMA), folder, name)
        arrivals.take_in_deliveries(spark, folder + "/*", root)
    lines = arrivals.delivered_lines(spark, root, fixture_log(spark)).collect()
    assert [(r.InvoiceNo, r.FirstBatchId) for r in lines] == [("7001", 10)]


def test_a_replaced_log_is_followed(spark, tmp_path):
    folder = str(tmp_path)
    log = fixture_log(spark).checkpoint()
    delivered = [feed_row("7001", "2", "1.50", "2011-01-02 10:00:00", cust="1"),
                 feed_row("7002", "3", "1.50", "2011-01-03 10:00:00", cust="2")]
    feed = spark.createDataFrame(delivered, FEED_SCHEMA)
    feed.write.parquet(f"{folder}/line_arrivals.parquet")
    typed = parse_line_feed(feed)[0].select(*LOG_COLUMNS)
    # First the whole log, then a part of it that holds a delivered line by now, then with another file.
    part = log.filter("CustomerID <= 2").union(typed.limit(1)).checkpoint()
    for mode, written, now in (("overwrite", log, log), ("overwrite", part, part),
                               ("append", log.limit(5), part.union(log.limit(5)))):
        written.write.mode(mode).parquet(f"{folder}/retail_lines.parquet")
        clean = cleaning.clean_retail(now.union(typed))
        assert _equal(jobs.merge_arrivals_into_clean(spark, folder), clean)
        lines = jobs.stream_clean_arrivals(spark, folder)
        assert lines.count() == typed.join(now, arrivals.same_line(typed, now), "left_anti").count()
        days = {r.InvoiceDay: r.Orders for r in jobs.stream_daily_net_revenue(spark, folder).collect()}
        assert days == {r[0]: 1 for r in lines.select(F.to_date("InvoiceDate")).collect()}
        customers = {r.CustomerID: (r.Frequency, r.Monetary)
                     for r in jobs.upsert_customer_metrics(spark, folder).collect()}
        assert customers == {r.CustomerID: (r.Frequency, float(r.Spend)) for r in arrivals.customer_summary(
            cleaning.identified_sales(clean)).collect()}


def _customers(spark, root, raw):
    clean = cleaning.clean_retail(raw)
    summary = arrivals.customer_summary(cleaning.identified_sales(clean))
    return arrivals.keep_customers(spark, root, root, raw, clean, summary)


def test_incremental_customer_summary_equals_full_rebuild(spark, sources, tmp_path):
    raw, feed = sources
    folder, root = str(tmp_path / "feed"), str(tmp_path / "state")
    batches = sorted(r[0] for r in feed.select("BatchId").distinct().collect())
    for name, part in (("first", feed.filter(F.col("BatchId") < batches[40])), ("all", feed)):
        _deliver(part, folder, name)
        arrivals.take_in_deliveries(spark, folder + "/*", root)
        got = _customers(spark, root, raw).collect()
    ident = cleaning.identified_sales(_brute_force_clean(spark, raw, feed))
    expected = ident.groupBy("CustomerID").agg(
        F.min("InvoiceDate"), F.max("InvoiceDate"),
        F.sum(F.col("Quantity").cast("decimal(20,0)") * F.col("UnitPrice")).cast("double"),
        F.count_distinct("InvoiceNo")).collect()
    assert_same_rows([tuple(r) for r in got], [tuple(r) for r in expected],
                     ["CustomerID", "FirstPurchase", "LastPurchase", "Monetary", "Frequency"])


def test_only_customers_with_new_lines_get_a_new_row(spark, tmp_path):
    folder, root, log = str(tmp_path / "feed"), str(tmp_path / "state"), fixture_log(spark)
    row = feed_row("7001", "2", "1.50", "2024-01-02 10:00:00", cust="5")
    for name in ("new", "again"):
        _deliver(spark.createDataFrame([row], FEED_SCHEMA), folder, name)
        arrivals.take_in_deliveries(spark, folder + "/*", root)
        got = {r["CustomerID"]: r["Frequency"] for r in _customers(spark, root, log).collect()}
        assert got == {1: 2, 2: 1, 3: 1, 4: 1, 5: 3}
        assert [r["CustomerID"] for r in spark.read.parquet(root + "/customers").collect()] == [5]


def test_batch_audit_counts_every_line(spark, sources):
    raw, feed = sources
    audit = feed_merge.feed_batch_audit(feed, raw)
    totals = audit.agg(F.sum("Lines"), F.sum("Rejected")).first()
    assert totals[0] == feed.count()
    assert totals[1] == parse_line_feed(feed)[1].count()
    assert audit.filter(F.col("Resent") + F.col("Rejected") > F.col("Lines")).count() == 0
