"""The arrival stream: same final result in one run or across a restart."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from compare import assert_same_rows
from conftest import data_dir
from tillroll.plans import jobs, oracles
from tillroll.sources.retail_log import read_line_arrivals, read_retail_lines
from tillroll.streaming import arrivals
from conftest import duck_for


def _split_feed(spark, folder, tmp_path):
    """Writes the feed as two delivery files, earlier and later batches."""
    feed = read_line_arrivals(spark, folder)
    batches = sorted(r[0] for r in feed.select("BatchId").distinct().collect())
    cut = batches[len(batches) // 2]
    deliveries = str(tmp_path / "deliveries")
    feed.filter(F.col("BatchId") < cut).coalesce(1).write.parquet(os.path.join(deliveries, "d1"))
    feed.filter(F.col("BatchId") >= cut).coalesce(1).write.parquet(os.path.join(deliveries, "d2"))
    return deliveries


def _assert_complete(folder, lines, daily):
    con = duck_for(folder)
    for df, sql in ((lines, oracles.ORACLES["stream_clean_arrivals"]),
                    (daily, oracles.ORACLES["stream_daily_net_revenue"])):
        assert_same_rows([tuple(r) for r in df.collect()], con.execute(sql).fetchall(), df.columns)


def test_restart_neither_loses_nor_repeats_lines(spark, tmp_path):
    folder = data_dir("sf0.01")
    deliveries = _split_feed(spark, folder, tmp_path)
    log = read_retail_lines(spark, folder)
    root = str(tmp_path / "out")
    # The second delivery lands after the first run has stopped.
    hidden = str(tmp_path / "later")
    os.rename(os.path.join(deliveries, "d2"), hidden)
    arrivals.take_in_deliveries(spark, deliveries + "/*", root)
    before = arrivals.delivered_lines(spark, root, log).count()
    arrivals.keep_days(spark, root, root, log)
    os.rename(hidden, os.path.join(deliveries, "d2"))
    for _ in range(2):
        arrivals.take_in_deliveries(spark, deliveries + "/*", root, max_files_per_trigger=1)
    lines = arrivals.delivered_lines(spark, root, log)
    assert 0 < before < lines.count()
    _assert_complete(folder, lines, arrivals.keep_days(spark, root, root, log))


def test_failed_and_repeated_micro_batches_leave_the_same_days(spark, tmp_path, monkeypatch):
    folder, root = data_dir("sf0.01"), str(tmp_path / "out")
    log = read_retail_lines(spark, folder)
    arrivals.take_in_deliveries(spark, os.path.join(folder, "[l]ine_arrivals.parquet"), root)

    def lost(lines):
        raise RuntimeError("executor lost")

    monkeypatch.setattr(arrivals, "daily_totals", lost)
    with pytest.raises(StreamingQueryException):
        arrivals.keep_days(spark, root, root, log)
    monkeypatch.undo()
    days = arrivals.keep_days(spark, root, root, log)
    lines = arrivals.delivered_lines(spark, root, log)
    _assert_complete(folder, lines, days)
    # A stop between writing a micro-batch and noting it: the batch runs again under its number.
    os.rename(root + "/checkpoints/days", root + "/checkpoints/before")
    _assert_complete(folder, lines, arrivals.keep_days(spark, root, root, log))
    assert spark.read.parquet(root + "/days").count() == days.count()


def test_feed_folder_gives_the_same_stream_as_a_feed_file(spark, tmp_path):
    source = data_dir("sf0.001")
    for name in ("retail_lines", "country_codes"):
        os.symlink(os.path.join(source, f"{name}.parquet"), tmp_path / f"{name}.parquet")
    feed = spark.read.parquet(os.path.join(source, "line_arrivals.parquet"))
    feed.repartition(3).write.parquet(str(tmp_path / "line_arrivals.parquet"))
    from_file = jobs.stream_clean_arrivals(spark, source).count()
    assert from_file > 0
    assert jobs.stream_clean_arrivals(spark, str(tmp_path)).count() == from_file
