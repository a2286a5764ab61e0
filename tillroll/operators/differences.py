"""Differences between two versions of a table, counting repeated rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.settings import ensure_checkpoint_dir

#: Groups of rows that are sent to every task at most, at 8 bytes each.
BROADCAST_GROUPS = 2_000_000


def row_keys(df: DataFrame) -> list[Column]:
    """Two 64-bit hashes of all columns, nulls included: equal for equal rows.

    Among a trillion different rows, the chance that any two share both is below one in a hundred trillion.
    """
    values = [F.col(c) for c in df.columns] + [F.col(c).isNull() for c in df.columns]
    return [F.xxhash64(*values).alias("_key"), F.xxhash64(F.lit(1), *values).alias("_key2")]


def row_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """One row: RowsBefore, RowsAfter, and how many rows were Added and Removed.

    Both tables have the same columns. Rows are equal if all columns are, nulls equal too. Copies
    of a row count one by one, so RowsAfter = RowsBefore + Added - Removed. Rows with the same value
    in the first column, such as the lines of an order, are compared as a whole first, by the sums of
    their keys. Only where both tables have such rows and the sums differ, keys are compared one by one.
    """
    ensure_checkpoint_dir(before.sparkSession)
    after = after.select(*before.columns)
    group = F.xxhash64(before.columns[0]).alias("_group")
    both = before.select(group, *row_keys(before), F.lit(-1).alias("_side")).unionByName(
        after.select(group, *row_keys(after), F.lit(1).alias("_side")))
    was, now = F.count_if(F.col("_side") < 0), F.count_if(F.col("_side") > 0)
    # Sums of 32-bit halves can't overflow.
    halves = [half for key in ("_key", "_key2") for half in (
        F.shiftright(key, 32), F.col(key).bitwiseAND(F.lit(0xFFFFFFFF)))]
    groups = both.groupBy("_group").agg(
        was.alias("_before"), now.alias("_after"), *[F.sum(F.col("_side") * half).alias(f"_sum{i}")
                                                     for i, half in enumerate(halves)]).select(
        "_group", "_before", "_after", F.greatest(*[F.abs(f"_sum{i}") for i in range(4)]).alias("_differ")).checkpoint()
    mixed = groups.where("_differ > 0 AND _before > 0 AND _after > 0").select("_group")
    if mixed.count() <= BROADCAST_GROUPS:
        mixed = F.broadcast(mixed)
    single = both.join(mixed, "_group", "left_semi").groupBy("_key", "_key2").agg(
        was.alias("_before"), now.alias("_after"))
    more = F.col("_after") - F.col("_before")
    nothing = F.lit(0).cast("long")
    one_sided = (F.col("_before") == 0) | (F.col("_after") == 0)
    parts = groups.select("_before", "_after", F.when(one_sided, F.col("_after")).otherwise(0).alias("_added"),
                          F.when(one_sided, F.col("_before")).otherwise(0).alias("_removed")).unionByName(
        single.select(nothing.alias("_before"), nothing.alias("_after"), F.greatest(more, nothing).alias("_added"),
                      F.greatest(-more, nothing).alias("_removed")))
    return parts.agg(*[F.coalesce(F.sum(c), nothing).alias(name) for c, name in (
        ("_before", "RowsBefore"), ("_after", "RowsAfter"), ("_added", "Added"), ("_removed", "Removed"))])
