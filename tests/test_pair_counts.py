"""Partners of products are added up in parts, whatever the size of the parts."""

from __future__ import annotations

import collections

import pyarrow as pa
import pytest

from tillroll.operators import baskets

#: Numbers of products, below their count of orders.
CODES = [((7 * i) % 11 + 20 << 32) + i for i in range(1, 12)]
BASKETS = [(i % 3, [CODES[(i * k) % 11] for k in range(1 + i % 7)]) for i in range(1, 60) if i % 11]


def batches(size: int) -> list[pa.RecordBatch]:
    rows = [{"Month": month, "_product": product, "_all": held} for month, held in BASKETS for product in held]
    schema = pa.schema([("Month", pa.int32()), ("_product", pa.int64()), ("_all", pa.list_(pa.int64()))])
    return pa.Table.from_pylist(rows, schema).to_batches(max_chunksize=size)


def counted(group: list[str], best: int | None, size: int) -> dict:
    return {tuple(row[c] for c in group): list(zip(row["_partner"], row["_orders"]))
            for batch in baskets._partner_lists(group, best)(iter(batches(size))) for row in batch.to_pylist()}


@pytest.mark.parametrize("pairs", [5, 1_000_000])
def test_parts_add_up(monkeypatch, pairs):
    monkeypatch.setattr(baskets, "PAIRS", pairs)
    expected = collections.Counter((m, a, b) for m, held in BASKETS for a in held for b in held if a != b)
    found = counted(["Month", "_product"], None, 4)
    assert {(*key, b): n for key, partners in found.items() for b, n in partners} == expected


@pytest.mark.parametrize("pairs", [5, 1_000_000])
def test_most_similar_partners_come_first(monkeypatch, pairs):
    monkeypatch.setattr(baskets, "PAIRS", pairs)
    together = collections.Counter((a, b) for _, held in BASKETS for a in held for b in held if a != b)
    found = counted(["_product"], 3, 4)
    for a in CODES:
        ranked = sorted((-n / ((a >> 32) + (b >> 32) - n), b & 0xFFFFFFFF, b, n)
                        for (x, b), n in together.items() if x == a)
        assert found[(a,)] == [(b, n) for _, _, b, n in ranked[:3]]


def test_no_baskets_have_no_partners():
    assert list(baskets._partner_lists(["_product"], 3)(iter([]))) == []
