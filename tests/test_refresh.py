"""Full refresh, reading exports back, and the check report over stored exports."""

from __future__ import annotations

import pytest

from conftest import data_dir
from tillroll.operators import quality
from tillroll.plans import jobs, refresh
from tillroll.schemas import EXPORT_TABLES


def test_reload_refresh_and_report(spark):
    folder = data_dir("sf0.001")
    first = {r["TableName"]: r["Present"] for r in jobs.reload_exports(spark, folder).collect()}
    assert first == {name: True for name in EXPORT_TABLES}
    assert {r["CheckNo"] for r in jobs.full_refresh(spark, folder).collect()} == set(range(1, 29))
    after = {r["TableName"]: r["Rows"] for r in jobs.reload_exports(spark, folder).collect()}
    assert after["clean_retail"] == jobs.clean_lines(spark, folder).count()
    assert after["dim_segment"] == 12
    rows = {r["CheckNo"]: r["Passed"] for r in jobs.quality_report(spark, folder).collect()}
    assert rows == {n: True for n in range(1, 29)}
    # Exports keep the declared column order.
    root = refresh.exports_root(spark, folder)
    rmf = refresh.read_exports(spark, root)["customer_rmf"]
    assert rmf.columns[:3] == ["CustomerID", "Recency", "Monetary"]


def test_refresh_fails_outside_given_row_bounds(spark):
    folder = data_dir("sf0.001")
    count = jobs.clean_lines(spark, folder).count()
    with pytest.raises(refresh.QualityCheckFailed) as failure:
        refresh.full_refresh(spark, folder, row_bounds=(count + 1, count + 2))
    assert [r["CheckNo"] for r in failure.value.failed] == [2]


def test_missing_columns_fail_their_check(spark):
    folder = data_dir("sf0.001")
    clean, scores = jobs.clean_lines(spark, folder), jobs.scored_customers(spark, folder)
    source = {c.no: c.passed for c in quality.source_checks(clean.drop("Country"), (0, clean.count()))}
    assert source == {1: False, 2: True, 3: True, 4: True, 5: True}
    assert not quality.rfm_checks(scores.drop("Recency"))[0].passed
