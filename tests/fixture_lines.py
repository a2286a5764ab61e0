"""A small made-up invoice log covering the cleaning and scoring edge cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tillroll.schemas import RAW_SCHEMA


def ts(text: str) -> dt.datetime:
    return dt.datetime.strptime(text, "%Y-%m-%d %H:%M")


UK = "United Kingdom"

# Invented lines, one per case: the purpose is in the trailing comment.
ROWS = [
    ("1001", "10a ", "MUG", 2, ts("2011-01-10 09:00"), Decimal("5.00"), 1, UK),       # code becomes 10A
    ("1001", "10a ", "MUG", 2, ts("2011-01-10 09:00"), Decimal("5.00"), 1, UK),       # exact copy, dropped
    ("1001", "10A", "MUG", 2, ts("2011-01-10 09:00"), Decimal("5.00"), 1, UK),        # equal only after trim, kept
    ("1002", "POST", "POSTAGE", 1, ts("2011-01-20 10:00"), Decimal("18.00"), 2, "France"),  # service code
    ("1003", "20", "LAMP", 1, ts("2011-02-05 12:00"), Decimal("0.125"), 3, "Mexico"),  # sub-penny, code MEX
    ("1004", "10A", "MUG RED", 4, ts("2011-02-07 12:00"), Decimal("5.00"), 4, "EIRE"),  # minority description
    ("1005", "gift_10", "VOUCHER", 1, ts("2011-03-08 09:00"), Decimal("10.00"), 1, UK),  # 23 h before the anchor
    ("1006", "20", "LAMP", 3, ts("2011-02-09 08:00"), Decimal("10.00"), 5, UK),        # repeat buyer
    ("1007", "20", "LAMP", 1, ts("2011-03-09 08:00"), Decimal("10.00"), 5, UK),        # recency anchor
    ("1008", "30", None, 1, ts("2011-03-20 15:00"), Decimal("2.00"), None, UK),        # later guest sale
    ("C1009", "20", "LAMP", -1, ts("2011-03-10 11:00"), Decimal("10.00"), 6, "Germany"),  # return-only customer
    ("1010", "20", "LAMP", -5, ts("2011-03-11 11:00"), Decimal("1.00"), None, UK),     # write-off, dropped
    ("A1011", "B", "ADJUSTMENT", 1, ts("2011-03-12 11:00"), Decimal("100.00"), None, UK),  # adjustment
    ("1012", "20", "LAMP", 1, ts("2011-03-13 11:00"), Decimal("0.00"), 2, "France"),   # zero price
    ("C1013", "20", "LAMP", 1, ts("2011-03-14 11:00"), Decimal("10.00"), 2, "France"),  # positive return
]


def fixture_log(spark):
    return spark.createDataFrame(ROWS, RAW_SCHEMA)
