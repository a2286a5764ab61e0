"""The RFM segment grid and the segment catalogue."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Segment for each recency score (rows) and frequency score 1..5 (columns).
SEGMENT_GRID = {
    5: ("New Customers", "Potential Loyalists", "Potential Loyalists", "Champions", "Champions"),
    4: ("Promising", "Potential Loyalists", "Potential Loyalists", "Champions", "Champions"),
    3: ("About to Sleep", "Need Attention", "Need Attention", "Loyal Customers", "Loyal Customers"),
    2: ("Hibernating", "Hibernating", "At Risk", "At Risk", "Can't Lose Them"),
    1: ("Lost", "Lost", "At Risk", "At Risk", "Can't Lose Them"),
}

# The eleven scored segments in catalogue order (SortOrder 1..11).
SEGMENTS = [
    "Champions", "Loyal Customers", "Potential Loyalists", "New Customers", "Promising",
    "Need Attention", "About to Sleep", "At Risk", "Can't Lose Them", "Hibernating", "Lost",
]
UNKNOWN = "Unknown"

# How each segment's customers buy, and what a marketer should do for them.
SEGMENT_TEXTS = {
    "Champions": (
        "Order more often than nearly everyone else and ordered again just now.",
        "Show them new ranges before anyone else and ask them for reviews; spare them discounts."),
    "Loyal Customers": (
        "Order regularly, though their latest order is a while back.",
        "Remind them of what they usually reorder and thank them with a perk on the next order."),
    "Potential Loyalists": (
        "Came back a few times and are buying at the moment.",
        "Suggest products that go with their past orders, and offer a loyalty scheme."),
    "New Customers": (
        "Placed their first order or two within the latest days of trading.",
        "Welcome them, make sure the first delivery went well and point out the core range."),
    "Promising": (
        "Bought once or twice not long ago and have yet to form a habit.",
        "Give them a reason for another order soon, such as free delivery for a short time."),
    "Need Attention": (
        "Buy now and then, and their usual time for an order is passing.",
        "Send a seasonal selection with a deadline while they still remember the shop."),
    "About to Sleep": (
        "Tried the shop briefly and have been quiet since.",
        "Present bestsellers at a small saving; stop after two messages without an answer."),
    "At Risk": (
        "Used to order repeatedly but have stayed away for a long time.",
        "Ask what went wrong, by phone for large accounts, and offer to put it right."),
    "Can't Lose Them": (
        "Were among the most frequent buyers, then stopped.",
        "Have an account manager call each of them with terms made for that customer."),
    "Hibernating": (
        "Placed few orders, the latest of them many months ago.",
        "Leave them out of regular mailings; write once or twice a year at peak season."),
    "Lost": (
        "Bought a little long ago and show no sign of returning.",
        "Spend nothing on them beyond one last offer, then remove them from the mailing list."),
    UNKNOWN: (
        "Buy as guests, so orders can't be traced to a person or company.",
        "Invite them at checkout to open an account, with faster reordering as the benefit."),
}


def segment_of(r_score: Column, f_score: Column) -> Column:
    """Segment name for a recency and a frequency score, looked up in the grid."""
    pairs = chain.from_iterable(
        (F.lit(r * 10 + f + 1), F.lit(name))
        for r, names in SEGMENT_GRID.items()
        for f, name in enumerate(names)
    )
    return F.element_at(F.create_map(*pairs), r_score * 10 + f_score)


def segment_catalogue(spark: SparkSession, include_unknown: bool = True) -> DataFrame:
    """The segment dimension: Segment, SortOrder, Description, RecommendedAction."""
    names = SEGMENTS + ([UNKNOWN] if include_unknown else [])
    rows = [(name, i + 1, *SEGMENT_TEXTS[name]) for i, name in enumerate(names)]
    return spark.createDataFrame(
        rows, "Segment string, SortOrder int, Description string, RecommendedAction string"
    )
