"""Exact quantiles, equal-width histograms and box-plot statistics.

Quantiles interpolate linearly between order statistics at position
(n - 1) * p. Rather than sorting all values, or holding a whole group in one
task as an exact percentile aggregate does, a sketch first gives a narrow range
that surely holds the wanted position. One pass then counts the values below
that range and each value within it, and only the latter are put in order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import round_even
from tillroll.settings import ensure_checkpoint_dir

#: The sketch places values within 1 / ACCURACY of all; ranges reach ten times as far each way.
ACCURACY = 10_000
MARGIN = 10 / ACCURACY

_ALL = "_all"


def _grouped(df: DataFrame, group_col: str | None) -> tuple[DataFrame, str]:
    if group_col:
        return df, group_col
    return df.withColumn(_ALL, F.lit(0)), _ALL


def exact_quantiles(df: DataFrame, value_col: str, probs: Sequence[float],
                    group_col: str | None = None) -> DataFrame:
    """(group_col, P, Q) rows: the linearly interpolated p-quantile of each group.

    Null values are ignored; a group without values yields no rows. Groups must be few.
    """
    data, g = _grouped(df, group_col)
    ensure_checkpoint_dir(df.sparkSession)
    values = (data.select(g, F.col(value_col).cast("double").alias("_v"))
              .where(F.col("_v").isNotNull()).checkpoint())
    edges = [min(1.0, max(0.0, float(p) + side * MARGIN)) for p in probs for side in (-1, 1)]
    ranges = values.groupBy(g).agg(F.count(F.lit(1)).alias("_n"),
                                   F.percentile_approx("_v", edges, ACCURACY).alias("_edge"))
    ranges = ranges.select(g, "_n", F.inline(F.array(*[
        F.struct(F.lit(float(p)).alias("P"), F.col("_edge")[2 * i].alias("_low"),
                 F.col("_edge")[2 * i + 1].alias("_high")) for i, p in enumerate(probs)])))
    # Values below the range are one count, and so are those above it. The wanted position can lie
    # one before or after the range, so these counts carry the value next to it.
    v, side = F.col("_v"), F.col("_side")
    counts = (values.join(F.broadcast(ranges), g)
              .groupBy(g, "P", "_n", F.when(v < F.col("_low"), -1).when(v > F.col("_high"), 1).otherwise(0)
                       .alias("_side"), F.when(v.between(F.col("_low"), F.col("_high")), v).alias("_key"))
              .agg(F.count(F.lit(1)).alias("_c"), F.min("_v").alias("_min"), F.max("_v").alias("_max")))
    counts = counts.withColumn("_cum", F.sum("_c").over(Window.partitionBy(g, "P").orderBy("_side", "_key")))
    place = (F.col("_n") - 1) * F.col("P")
    lower, upper = F.floor(place), F.ceil(place)

    def at(position):
        return F.min(F.when(F.col("_cum") > position, F.when(side < 0, F.col("_max")).otherwise(F.col("_min"))))

    outside = (((side < 0) & (F.col("_cum") > lower + 1))
               | ((side > 0) & (F.col("_cum") - F.col("_c") < upper)))
    found = counts.groupBy(g, "P").agg(at(lower).alias("_lower"), at(upper).alias("_upper"),
                                       F.first(place - lower).alias("_part"), F.bool_or(outside).alias("_outside"))
    # The sketch's error bound rules this out; a wrong figure would be worse than a failed job.
    q = F.when(F.col("_outside"), F.raise_error(F.lit(
        "An approximate quantile was off by more than its bound"))).otherwise(
        F.col("_lower") + (F.col("_upper") - F.col("_lower")) * F.col("_part"))
    return found.select(*([F.col(g)] if group_col else []), "P", q.alias("Q"))


def quantile_columns(quantiles: DataFrame, names: dict[float, str], group_col: str | None = None) -> DataFrame:
    """Turns (group, P, Q) rows into one row per group with a column per probability."""
    keys = [group_col] if group_col else []
    aggs = [F.max(F.when(F.col("P") == p, F.col("Q"))).alias(name) for p, name in names.items()]
    if keys:
        return quantiles.groupBy(*keys).agg(*aggs)
    return quantiles.agg(*aggs)


def histogram(values: DataFrame, value_col: str, bins: int, lo: float | None, hi: float | None,
              count_name: str = "Count") -> DataFrame:
    """Equal-width histogram of ``value_col`` over [lo, hi], all bins present.

    Values above ``hi`` count as ``hi``; each bin is closed on the left and the
    last also on the right. When lo equals hi the range then widens by 0.5 each
    side. With no values (lo is None) every bin is empty.
    """
    if lo is None or hi is None:
        lo, hi = 0.0, 0.0
    lo, hi = float(lo), float(hi)
    cap = hi
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    width = (hi - lo) / bins
    v = F.least(F.col(value_col).cast("double"), F.lit(cap))
    b = F.least(F.floor((v - F.lit(lo)) / F.lit(width)).cast("long") + 1, F.lit(bins))
    # Division can put a value on an edge one bin off; the reported edges decide.
    b = (F.when(v < F.lit(lo) + (b - 1) * F.lit(width), b - 1)
         .when((b < bins) & (v >= F.lit(lo) + b * F.lit(width)), b + 1).otherwise(b))
    counts = (values.filter(F.col(value_col).isNotNull()).groupBy(b.alias("Bin"))
              .agg(F.count(F.lit(1)).alias("_n")))
    spine = values.sparkSession.range(1, bins + 1).select(F.col("id").alias("Bin"))
    out = spine.join(F.broadcast(counts), "Bin", "left")
    return out.select(
        F.col("Bin").cast("int").alias("Bin"),
        (F.lit(lo) + (F.col("Bin") - 1) * F.lit(width)).alias("BinStart"),
        (F.lit(lo) + F.col("Bin") * F.lit(width)).alias("BinEnd"),
        F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias(count_name),
    )


def value_range(values: DataFrame, value_col: str) -> tuple[float | None, float | None]:
    row = values.agg(F.min(F.col(value_col).cast("double")), F.max(F.col(value_col).cast("double"))).first()
    return row[0], row[1]


def capped_histogram(values: DataFrame, value_col: str, bins: int, cap_p: float = 0.99,
                     count_name: str = "Count") -> DataFrame:
    """Histogram from the minimum to the ``cap_p`` quantile; larger values become the cap."""
    cap_row = exact_quantiles(values, value_col, [cap_p]).first()
    low, _ = value_range(values, value_col)
    return histogram(values, value_col, bins, low, cap_row["Q"] if cap_row else None, count_name)


def box_stats(df: DataFrame, value_col: str, group_col: str | None = None) -> DataFrame:
    """Q1, Median, Q3, whiskers and outlier count of a value, per group.

    Whiskers are the most extreme values within 1.5 x IQR of the quartiles.
    """
    data, g = _grouped(df, group_col)
    q = quantile_columns(exact_quantiles(data, value_col, [0.25, 0.5, 0.75], g),
                         {0.25: "Q1", 0.5: "Median", 0.75: "Q3"}, g)
    q = q.withColumn("_iqr", F.col("Q3") - F.col("Q1")).withColumn(
        "_low", F.col("Q1") - 1.5 * F.col("_iqr")).withColumn("_high", F.col("Q3") + 1.5 * F.col("_iqr"))
    v = F.col(value_col).cast("double")
    joined = data.filter(F.col(value_col).isNotNull()).join(F.broadcast(q), g)
    extremes = joined.groupBy(g).agg(
        F.min(F.when(v >= F.col("_low"), v)).alias("LowerWhisker"),
        F.max(F.when(v <= F.col("_high"), v)).alias("UpperWhisker"),
        F.sum(F.when((v < F.col("_low")) | (v > F.col("_high")), 1).otherwise(0)).cast("long")
        .alias("Outliers"),
    )
    out = q.join(extremes, g)
    cols = ([F.col(g)] if group_col else []) + ["Q1", "Median", "Q3", "LowerWhisker", "UpperWhisker",
                                                 "Outliers"]
    return out.select(*cols)


def summary_stats(values: DataFrame, value_col: str, digits: int | None = None) -> DataFrame:
    """One row: Count, Mean, Std (sample), Min, P25, Median, P75, Max of a column.

    Quartiles interpolate linearly; ``digits`` rounds every statistic but Count
    half to even.
    """
    v = F.col(value_col).cast("double")
    moments = values.agg(F.count(v).alias("Count"), F.avg(v).alias("Mean"),
                         F.stddev_samp(v).alias("Std"), F.min(v).alias("Min"), F.max(v).alias("Max"))
    q = quantile_columns(exact_quantiles(values, value_col, [0.25, 0.5, 0.75]),
                         {0.25: "P25", 0.5: "Median", 0.75: "P75"})
    # Two one-row aggregates stacked and folded into one row.
    parts = moments.unionByName(q, allowMissingColumns=True)
    row = parts.agg(*[F.max(c).alias(c) for c in ["Count", "Mean", "Std", "Min", "Max",
                                                    "P25", "Median", "P75"]])
    stats = ["Mean", "Std", "Min", "P25", "Median", "P75", "Max"]

    def fmt(c: str):
        col = F.when(F.col("Count") >= 2, F.col(c)) if c == "Std" else F.col(c)
        return (round_even(col, digits) if digits is not None else col).alias(c)
    return row.select(F.col("Count").cast("long").alias("Count"), *[fmt(c) for c in stats])
