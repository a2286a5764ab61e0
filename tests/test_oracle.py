"""Every job with reference SQL gives the same rows as DuckDB running that SQL."""

from __future__ import annotations

import pytest

from compare import assert_same_rows
from conftest import data_dir
from tillroll.plans import jobs
from tillroll.plans import oracles

CASES = sorted(oracles.ORACLES)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_matches_reference_sql(spark, duck_sf001, duck_odd, name, scale):
    con = duck_sf001 if scale == "sf0.01" else duck_odd
    job = getattr(jobs, name)
    result = job(spark, data_dir(scale))
    expected = con.execute(oracles.ORACLES[name])
    expected_cols = [d[0] for d in expected.description]
    expected_rows = expected.fetchall()
    assert result.columns == expected_cols
    assert_same_rows([tuple(r) for r in result.collect()], expected_rows, result.columns)
