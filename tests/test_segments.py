"""Every cell of the recency x frequency grid maps to the stated segment."""

from __future__ import annotations

from pyspark.sql import functions as F

from tillroll.functions.segments import SEGMENTS, segment_catalogue, segment_of


def expected_segment(r: int, f: int) -> str:
    """The segment rules as stated for the customer table, checked in order."""
    if r >= 4 and f >= 4:
        return "Champions"
    if r == 3 and f >= 4:
        return "Loyal Customers"
    if r >= 4 and f in (2, 3):
        return "Potential Loyalists"
    if r == 5 and f == 1:
        return "New Customers"
    if r == 4 and f == 1:
        return "Promising"
    if r == 3 and f in (2, 3):
        return "Need Attention"
    if r == 3 and f == 1:
        return "About to Sleep"
    if r <= 2 and f in (3, 4):
        return "At Risk"
    if r <= 2 and f == 5:
        return "Can't Lose Them"
    if r == 2 and f <= 2:
        return "Hibernating"
    return "Lost"


def test_all_25_cells(spark):
    cells = spark.createDataFrame([(r, f) for r in range(1, 6) for f in range(1, 6)], "r int, f int")
    got = {(row["r"], row["f"]): row["s"]
           for row in cells.select("r", "f", segment_of(F.col("r"), F.col("f")).alias("s")).collect()}
    assert got == {(r, f): expected_segment(r, f) for r in range(1, 6) for f in range(1, 6)}
    assert set(got.values()) == set(SEGMENTS)


def test_catalogue_order_and_texts(spark):
    rows = segment_catalogue(spark).orderBy("SortOrder").collect()
    assert [r["Segment"] for r in rows] == SEGMENTS + ["Unknown"]
    assert [r["SortOrder"] for r in rows] == list(range(1, 13))
    assert all(r["Description"] and r["RecommendedAction"] for r in rows)
