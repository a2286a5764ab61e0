"""CSV copies of tables, differences between tables, and publishing exports with deliveries."""

from __future__ import annotations

import datetime as dt
import itertools
import math
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fixture_lines import ROWS, UK, fixture_log, ts
from tillroll.functions.columns import strip_space
from tillroll.operators import cleaning, quality
from tillroll.operators.differences import row_changes
from tillroll.plans import csv_report, deliveries, refresh
from tillroll.schemas import CLEAN_SCHEMA, EXPORT_TABLES, FEED_SCHEMA, LOG_COLUMNS
from tillroll.sources.tables import TableStore

# Texts that careless CSV handling changes.
TEXTS = [None, "", " ", " a ", "\ta", "a,b", '"', '""', 'a"b', '"\n"', '",\n"', "\\", '\\"', "a\\", "\\n",
         "\n", "a\nb", "\r", "a\r\nb", "\r\n", "é ß", "﻿𝒳", " ", "null", "NULL", "\\N", "#x", "'"]


def test_csv_gives_back_every_value(spark, tmp_path):
    pairs = itertools.product(TEXTS, TEXTS)
    moment = dt.datetime(2011, 1, 2, 3, 4, 5, 678901)
    rows = [("1", a, b, i, moment, Decimal("0.0001") * i, None if i % 3 else i, a, b)
            for i, (a, b) in enumerate(pairs)]
    table = spark.createDataFrame(rows, CLEAN_SCHEMA)
    store = TableStore(spark, str(tmp_path / "tables"))
    store.write("lines", table, "csv")
    back = store.read("lines", CLEAN_SCHEMA, "csv")
    assert back.schema == CLEAN_SCHEMA
    assert sorted(map(tuple, back.collect()), key=lambda r: r[3]) == rows
    # Doubles keep every digit.
    numbers = spark.createDataFrame([(0.1 + 0.2,), (1e-300,), (5e22,), (None,)], "x double").withColumn(
        "y", F.lit("z"))
    store.write("numbers", numbers, "csv")
    assert row_changes(numbers, store.read("numbers", numbers.schema, "csv")).first()[2:] == (0, 0)


def test_changes_count_repeated_rows(spark):
    before = [("a", 1), ("a", 1), ("a", 1), (None, 2), ("b", None), ("", 3)]
    after = [("a", 1), ("c", 1), (None, 2), (None, 2), ("b", None), (None, 3)]
    old, new = (spark.createDataFrame(rows, "k string, n int") for rows in (before, after))
    added, removed = Counter(after) - Counter(before), Counter(before) - Counter(after)
    assert tuple(row_changes(old, new).first()) == (6, 6, added.total(), removed.total())
    assert tuple(row_changes(old, old.where("false")).first()) == (6, 0, 0, 6)
    assert tuple(row_changes(old.where("false"), old.where("false")).first()) == (0, 0, 0, 0)


def test_only_orders_that_differ_are_compared_line_by_line(spark):
    old = spark.range(90).selectExpr("id % 9 AS k", "id AS n")
    # Order 3 loses a line and gets another, order 4 gets a copy of a line, and order 9 is new.
    new = old.where("n != 3").union(spark.createDataFrame([(3, 100), (4, 4), (9, 1), (9, 1)], "k long, n long"))
    found = row_changes(old, new)
    assert tuple(found.first()) == (90, 93, 4, 1)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "LeftSemi" in plan[plan.index("hashpartitioning(_key"):]


def test_differences_shuffle_keys_instead_of_texts(spark):
    table = spark.range(9).withColumn("text", F.repeat(F.lit("x"), 1000))
    plan = row_changes(table, table)._jdf.queryExecution().executedPlan().toString()
    keys = [line for line in plan.splitlines() if "hashpartitioning" in line]
    assert len(keys) == 1 and "text" not in keys[0]


def test_row_bounds_follow_the_distinct_lines(spark):
    log = fixture_log(spark)
    rows = len({tuple(r) for r in log.collect()})
    assert quality.default_row_bounds(log.union(log)) == (math.ceil(rows * 0.95), rows)


def test_round_trip_check_finds_a_changed_value(spark):
    codes = spark.createDataFrame([("A", "x "), ("B", "y")], "Segment string, Description string")
    trimmed = codes.withColumn("Description", strip_space(F.col("Description")))
    report = csv_report.round_trip_checks(spark, {"dim_segment": codes, "dim_date": codes},
                                          {"dim_segment": trimmed, "dim_date": codes}).collect()
    assert [(r.CheckNo, r.CheckName) for r in report] == list(enumerate(EXPORT_TABLES, 29))
    assert {r.CheckName for r in report if r.Passed} == {"dim_date"}
    assert next(r.Observed for r in report if r.CheckName == "dim_segment") == "rows=2 added=1 removed=1"


def as_delivered(row: tuple, batch: int) -> tuple:
    return (*[None if v is None else str(v) for v in row], batch, dt.datetime(2011, 4, 1))


def test_deliveries_are_published_together_or_not_at_all(spark, tmp_path):
    folder, root = str(tmp_path / "input"), str(tmp_path / "published")
    # A product without any name would fail a check.
    log = fixture_log(spark).where("Description IS NOT NULL")
    log.write.parquet(f"{folder}/retail_lines.parquet")
    spark.createDataFrame([(UK, "UK"), ("France", "FR")], "Country string, CountryCode string").write.parquet(
        f"{folder}/country_codes.parquet")
    new = ("1020", "20", " LAMP\n", 2, ts("2011-04-01 09:00"), Decimal("9.50"), 7, UK)
    # Delivered: a new line twice, a line that the log holds, and one whose quantity is no number.
    sent = [as_delivered(r, b) for r, b in ((new, 1), (new, 2), (ROWS[2], 2))]
    sent.append(as_delivered((*new[:3], "1O", *new[4:]), 2))
    arrivals = f"{folder}/line_arrivals.parquet"
    spark.createDataFrame(sent, FEED_SCHEMA).write.parquet(arrivals)

    # So few lines are left clean that the usual bounds on rows don't hold.
    first = deliveries.publish_with_deliveries(spark, folder, root, row_bounds=(1, 100))
    clean = refresh.read_exports(spark, first)["clean_retail"]
    expected = cleaning.clean_retail(log.union(spark.createDataFrame([new], log.schema)))
    assert row_changes(expected, clean).first()[2:] == (0, 0)
    assert [r.Reason for r in TableStore(spark, first).read(deliveries.QUARANTINE).collect()] == ["bad_quantity"]
    # The same deliveries again build nothing.
    assert deliveries.publish_with_deliveries(spark, folder, root) == first

    spark.createDataFrame([as_delivered((*new[:3], 5, *new[4:]), 3)], FEED_SCHEMA).write.mode("append").parquet(arrivals)
    with pytest.raises(refresh.QualityCheckFailed):
        deliveries.publish_with_deliveries(spark, folder, root, row_bounds=(1, 2))
    assert deliveries.published_exports(spark, root) == first
    second = deliveries.publish_with_deliveries(spark, folder, root, row_bounds=(1, 100))
    assert second != first
    after = refresh.read_exports(spark, second)["clean_retail"].select(LOG_COLUMNS)
    assert row_changes(clean.select(LOG_COLUMNS), after).first()[2:] == (1, 0)
