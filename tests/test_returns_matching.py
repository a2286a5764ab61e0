"""Returned units undo the first open purchase, as taking them one entry at a time does."""

from __future__ import annotations

from collections import defaultdict

import pytest

from conftest import data_dir
from tillroll.plans import jobs


def _one_by_one(lines):
    """Matches returns with a queue of open purchases per customer and product."""
    entries = defaultdict(int)
    for r in lines:
        if r["CustomerID"] is not None:
            entries[r["CustomerID"], r["StockCode"], r["TransactionType"], r["InvoiceDate"], r["InvoiceNo"]] += abs(
                r["Quantity"])
    sold, back = defaultdict(list), []
    for (customer, code, kind, date, invoice), units in sorted(entries.items()):
        if kind == "Sale":
            sold[customer, code].append([date, invoice, units])
        else:
            back.append((customer, code, date, invoice, units))
    out = []
    for customer, code, date, invoice, units in back:
        for purchase in sold[customer, code]:
            taken = min(units, purchase[2]) if purchase[0] <= date else 0
            if taken:
                purchase[2] -= taken
                units -= taken
                out.append((customer, code, invoice, date, purchase[1], purchase[0], taken, (date - purchase[0]).days))
        if units:
            out.append((customer, code, invoice, date, None, None, units, None))
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_returns_match_as_one_by_one(spark, scale):
    expected = _one_by_one(jobs.clean_lines(spark, data_dir(scale)).collect())
    got = [tuple(r) for r in jobs.match_returns_to_sales(spark, data_dir(scale)).collect()]
    assert any(row[4] for row in got) and any(row[4] is None for row in got)
    assert sorted(got, key=str) == sorted(expected, key=str)
