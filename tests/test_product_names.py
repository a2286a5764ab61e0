"""Joining descriptions that differ only in spelling, against comparing all pairs."""

from __future__ import annotations

import datetime as dt
import random

from tillroll.operators.product_names import unify_product_names

DAY = dt.datetime(2020, 1, 1)


def alike(a: str, b: str) -> bool:
    """At most one character added, dropped or replaced, or two neighbours swapped."""
    if [c for c in a if c in "0123456789"] != [c for c in b if c in "0123456789"]:
        return False
    drops = {a[:i] + a[i + 1:] for i in range(len(a))}
    swaps = {a[:i] + a[i + 1] + a[i] + a[i + 2:] for i in range(len(a) - 1)}
    replaced = len(a) == len(b) and sum(x != y for x, y in zip(a, b)) <= 1
    return replaced or b in drops | swaps or a in {b[:i] + b[i + 1:] for i in range(len(b))}


def names(spark, rows: list[tuple]) -> dict:
    lines = spark.createDataFrame(rows, "StockCode string, Description string, InvoiceDate timestamp_ntz")
    return {(r.StockCode, r.Description): (r.StandardName, r.Lines, r.Names)
            for r in unify_product_names(lines).collect()}


def test_typing_errors_merge_and_other_products_do_not(spark):
    texts = ["RED MUG"] * 5 + ["RED MUGG", "RED  mug ", "RDE MUG", "RED MUGGS", "RED MUG 2", "RED MUG 3",
                               "BLUE MUG", "", None]
    found = names(spark, [("A", t, DAY) for t in texts] + [("B", "RED MUGG", DAY)])
    merged = {d for (code, d), (name, _, _) in found.items() if code == "A" and name == "RED MUG"}
    assert merged == {"RED MUG", "RED MUGG", "RED  mug ", "RDE MUG", "RED MUGGS"}
    assert found["A", "RED MUG"] == ("RED MUG", 5, 5)
    assert found["B", "RED MUGG"] == ("RED MUGG", 1, 1)


def test_groups_equal_those_of_all_pairs(spark):
    rng = random.Random(1)
    rows = []
    for code in "ABCDEF":
        for _ in range(120):
            rows.append((code, "".join(rng.choice("XY1Ü") for _ in range(rng.randrange(3, 9))), DAY))
    found = names(spark, rows)
    for code in "ABCDEF":
        left, groups = {d for c, d in found if c == code}, []
        while left:
            group = [left.pop()]
            for member in group:
                near = {d for d in left if alike(member, d)}
                left -= near
                group += near
            groups.append(group)
        for group in groups:
            best = min(group, key=lambda d: (-found[code, d][1], d))
            assert {found[code, d][0] for d in group} == {best}
            assert {found[code, d][2] for d in group} == {len(groups)}
