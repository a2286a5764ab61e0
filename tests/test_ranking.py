"""The distributed rank, running sum and statistics helpers against brute force."""

from __future__ import annotations

import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tillroll.functions.ranking import quintile_bucket, with_rank, with_running_sum
from tillroll.functions.stats import box_stats, exact_quantiles, histogram


def qcut_buckets(n: int) -> list[int]:
    """Buckets pandas gives ranks 1..n when cutting them into five quantile bins."""
    return list(pd.qcut(pd.Series(range(1, n + 1)), q=5, labels=[1, 2, 3, 4, 5]).astype(int))


@pytest.mark.parametrize("n", list(range(2, 41)) + [97, 250, 1001])
def test_bucket_formula_matches_quantile_cuts(spark, n):
    df = spark.range(1, n + 1).select(F.col("id").alias("k"), F.lit(n).alias("n"))
    got = [r[0] for r in df.orderBy("k").select(quintile_bucket(F.col("k"), F.col("n"))).collect()]
    assert got == qcut_buckets(n)


def test_bucket_of_single_customer_is_one(spark):
    df = spark.createDataFrame([(1, 1)], "k long, n long")
    assert df.select(quintile_bucket(F.col("k"), F.col("n"))).first()[0] == 1


def test_seven_and_eight_ranks(spark):
    for n, expected in ((7, [1, 1, 2, 3, 4, 5, 5]), (8, [1, 1, 2, 3, 3, 4, 5, 5])):
        df = spark.range(1, n + 1).select(F.col("id").alias("k"), F.lit(n).alias("n"))
        got = [r[0] for r in df.orderBy("k").select(quintile_bucket(F.col("k"), F.col("n"))).collect()]
        assert got == expected


def _random_rows(seed: int, n: int):
    rnd = random.Random(seed)
    # Many ties on the value, a few groups, some negative values.
    return [(i, rnd.choice(["a", "b", "c"]), float(rnd.randint(-5, 20)), rnd.randint(0, 9)) for i in range(n)]


@pytest.mark.parametrize("partitions", [1, 3, 16])
def test_rank_matches_window(spark, partitions):
    rows = _random_rows(7, 2000)
    df = spark.createDataFrame(rows, "id long, g string, v double, w long").repartition(partitions)
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        ranked = with_rank(df, [F.col("v").asc(), F.col("id").asc()], "k", group_col="g", size_col="n")
        got = {(r["id"]): (r["k"], r["n"]) for r in ranked.collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    pdf = pd.DataFrame(rows, columns=["id", "g", "v", "w"]).sort_values(["g", "v", "id"])
    pdf["k"] = pdf.groupby("g").cumcount() + 1
    pdf["n"] = pdf.groupby("g")["id"].transform("count")
    assert got == {r.id: (r.k, r.n) for r in pdf.itertuples()}


def test_rank_descending_without_groups(spark):
    rows = _random_rows(3, 500)
    df = spark.createDataFrame(rows, "id long, g string, v double, w long")
    ranked = with_rank(df, [F.col("v").desc(), F.col("id").asc()], "k")
    expected = df.withColumn("k", F.row_number().over(Window.orderBy(F.col("v").desc(), "id")))
    assert sorted(ranked.select("id", "k").collect()) == sorted(expected.select("id", "k").collect())


@pytest.mark.parametrize("partitions", [1, 5])
def test_running_sum_matches_cumsum(spark, partitions):
    rows = _random_rows(11, 3000)
    df = spark.createDataFrame(rows, "id long, g string, v double, w long")
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        out = with_running_sum(df, [F.col("v").asc(), F.col("id").asc()], ["w"], ["cum"], group_col="g")
        got = {r["id"]: r["cum"] for r in out.collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    pdf = pd.DataFrame(rows, columns=["id", "g", "v", "w"]).sort_values(["g", "v", "id"])
    pdf["cum"] = pdf.groupby("g")["w"].cumsum()
    assert got == dict(zip(pdf["id"], pdf["cum"]))


def test_exact_quantiles_match_numpy(spark):
    rows = _random_rows(5, 1500) + [(9999, "d", 42.0, 1)]  # a one-value group
    df = spark.createDataFrame(rows, "id long, g string, v double, w long")
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.99, 1.0]
    got = {(r["g"], r["P"]): r["Q"] for r in exact_quantiles(df, "v", probs, "g").collect()}
    pdf = pd.DataFrame(rows, columns=["id", "g", "v", "w"])
    for g, part in pdf.groupby("g"):
        for p in probs:
            assert math.isclose(got[(g, p)], float(np.quantile(part["v"], p)), rel_tol=1e-12, abs_tol=1e-12)


def test_histogram_matches_numpy(spark):
    values = [random.Random(2).uniform(-3, 17) for _ in range(800)] + [17.0, -3.0]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = histogram(df, "x", 20, min(values), max(values)).orderBy("Bin").collect()
    counts, edges = np.histogram(values, bins=20)
    assert [r["Count"] for r in got] == list(counts)
    assert all(math.isclose(r["BinStart"], e, abs_tol=1e-9) for r, e in zip(got, edges[:-1]))


def test_histogram_of_constant_values_widens_range(spark):
    df = spark.createDataFrame([(4.0,), (4.0,)], "x double")
    got = histogram(df, "x", 4, 4.0, 4.0).orderBy("Bin").collect()
    counts, edges = np.histogram([4.0, 4.0], bins=4)
    assert [r["Count"] for r in got] == list(counts)
    assert math.isclose(got[0]["BinStart"], edges[0]) and math.isclose(got[-1]["BinEnd"], edges[-1])


def test_box_stats_whiskers_and_outliers(spark):
    values = [1.0, 2.0, 2.0, 3.0, 4.0, 5.0, 100.0, -50.0]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    r = box_stats(df, "x").first()
    q1, q3 = np.quantile(values, 0.25), np.quantile(values, 0.75)
    lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
    assert r["Q1"] == q1 and r["Q3"] == q3 and r["Median"] == np.median(values)
    assert r["LowerWhisker"] == min(v for v in values if v >= lo)
    assert r["UpperWhisker"] == max(v for v in values if v <= hi)
    assert r["Outliers"] == sum(1 for v in values if v < lo or v > hi)


def test_running_sums_hold_without_a_broadcast(spark):
    rows = spark.range(20_000).select(
        F.col("id"), (F.col("id") % 3).cast("string").alias("g"), (F.col("id") % 97).alias("v"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        got = with_running_sum(rows, [F.col("id")], ["v"], ["s"], group_col="g").collect()
        plain = with_running_sum(rows, [F.col("id")], ["v"], ["s"]).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    sums, total = {}, 0
    expected, expected_plain = {}, {}
    for i in range(20_000):
        sums[i % 3] = sums.get(i % 3, 0) + i % 97
        total += i % 97
        expected[i], expected_plain[i] = sums[i % 3], total
    assert {r.id: r.s for r in got} == expected
    assert {r.id: r.s for r in plain} == expected_plain


def test_histogram_follows_its_own_edges(spark):
    values = spark.createDataFrame([(float(v),) for v in range(1, 48)], "v double")
    bins = histogram(values, "v", 30, 1.0, 47.0).collect()
    for b in bins:
        last = b.Bin == 30
        assert b.Count == sum(b.BinStart <= v < b.BinEnd or (last and v >= b.BinStart)
                              for v in range(1, 48))
