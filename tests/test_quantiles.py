"""Exact quantiles against NumPy, and how they are planned."""

from __future__ import annotations

import numpy as np

from tillroll.functions.stats import exact_quantiles

PROBS = [0.0, 0.01, 0.25, 0.5, 0.9, 0.99, 1.0]


def test_quantiles_equal_numpy(spark):
    rng = np.random.default_rng(1)
    groups = {
        "long tail": rng.lognormal(0, 3, 60_000), "ties": rng.integers(0, 4, 30_000),
        "mostly one": np.where(rng.random(20_000) < 0.995, 7, rng.random(20_000)),
        "one": [3.5], "two": [-1.0, 2.0], "small": rng.random(37),
    }
    rows = [(name, float(v)) for name, values in groups.items() for v in values]
    rows += [("small", None), ("none", None)]
    table = spark.createDataFrame(rows, "g string, v double").repartition(16)
    found = {(r.g, r.P): r.Q for r in exact_quantiles(table, "v", PROBS, "g").collect()}
    expected = {(name, p): np.quantile(values, p) for name, values in groups.items() for p in PROBS}
    assert found.keys() == expected.keys()
    assert all(np.isclose(found[k], q, rtol=1e-12) for k, q in expected.items())


def test_only_values_near_the_quantile_are_sorted(spark):
    found = exact_quantiles(spark.range(1000), "id", [0.5])
    assert "rangepartitioning" not in found._jdf.queryExecution().toString()
    assert found.first().Q == 499.5
    assert exact_quantiles(spark.range(0), "id", [0.5]).collect() == []
