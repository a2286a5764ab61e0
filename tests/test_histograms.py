"""Histograms capped at a quantile."""

from __future__ import annotations

from tillroll.functions.stats import capped_histogram


def counts(spark, values: list[float], bins: int) -> dict[int, int]:
    rows = capped_histogram(spark.createDataFrame([(v,) for v in values], "v double"), "v", bins).collect()
    return {r.Bin: r.Count for r in rows if r.Count}


def test_values_above_a_cap_that_equals_the_minimum_join_it(spark):
    assert counts(spark, [1.0] * 995 + [3.0] * 5, 30) == {16: 1000}


def test_larger_values_count_as_the_cap(spark):
    assert counts(spark, [float(i % 100) for i in range(1000)] + [1e6], 10) == {
        **{b: 100 for b in range(1, 10)}, 10: 101}
