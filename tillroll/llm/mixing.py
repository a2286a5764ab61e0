"""Mixes sources to target shares along a curriculum that changes during training.

Each source has a weight schedule over training time 0 to 1. Its integral sets how many words the
source gives in all; inverting the cumulative integral turns a word's place in the source's own
stream into a place in training. Documents are then range-sorted by that position.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Relative weights of sources in code point order, repeating.
WEIGHTS = (5.0, 2.0, 1.0)
#: How a source's weight changes from the start to the end of training, around its mean: heavy
#: sources fade, light ones grow.
SLOPES = (-0.5, 0.0, 0.5)
#: Documents that one window sorts; larger sources get more windows.
WINDOW_DOCS = 50_000


def word_counts(docs: DataFrame) -> DataFrame:
    """(doc_id, source, size): words of each whole text, split at ASCII white space."""

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        return pd.Series([len(t.encode("utf-8", "surrogatepass").split()) if t else 0
                          for t in texts], dtype="int64")

    return docs.select("doc_id", "source", count("text").alias("size"))


def source_targets(sizes: DataFrame, share: float, most: float,
                   weights: tuple[float, ...] = WEIGHTS,
                   slopes: tuple[float, ...] = SLOPES) -> DataFrame:
    """(source, source_size, target, slope): words each source should give.

    The mix holds `share` times all words, dealt by weight. A source gives `most` times its own
    size at most; what it can't give is dealt to the others by weight, until all fit.
    """
    own = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    # These windows run over one row per source.
    place = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    pick = lambda values: F.element_at(F.array(*map(F.lit, values)),
                                       (place % len(values) + 1).cast("int"))
    rows = own.select("source", "source_size", pick(weights).alias("weight"),
                      pick(slopes).alias("slope"), (F.col("source_size") * most).alias("limit"))
    # Sources reach their limits in the order of limit / weight. With the first k at theirs, the
    # others get level * weight; the right k is the first whose level is below the next limit.
    ratio = F.col("limit") / F.col("weight")
    order = Window.orderBy(ratio, F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    total = F.sum("source_size").over(everything) * share
    level = ((total - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
             / (F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))))
    rows = rows.withColumn("level", level).withColumn("fits", F.col("level") <= ratio)
    final = F.min(F.when(F.col("fits"), F.struct(ratio, F.col("level")))).over(everything)["level"]
    target = F.least(F.col("limit"), F.coalesce(final * F.col("weight"), F.col("limit")))
    return rows.select("source", "source_size", target.alias("target"), "slope")


def _training_time(part: Column, slope: Column) -> Column:
    """When a source with weight 1 + slope * (2t - 1) has given this part of its words.

    Solves slope * t^2 + (1 - slope) * t = part for t, in a form that also holds for slope 0.
    """
    b = 1 - slope
    return 2 * part / (b + F.sqrt(F.greatest(b * b + 4 * slope * part, F.lit(0.0))))


def mix_sources(docs: DataFrame, share: float = 1.5, most: int = 2, seed: int = 0) -> DataFrame:
    """Decides how often, and when in training, each document is read.

    Takes doc_id (unique), source and text. Returns one row per document: doc_id, source, size
    (words), source_size, target (words its source should give), taken (words it gives, repeats
    counted) and positions (training time of each reading, 0 to 1; empty if it isn't read).

    A source's documents form a stream in an order drawn by hash, repeated as needed; a reading is
    taken if its middle lies before the target, so each source ends within half a document of
    it, and no document is read more than `most` times. Null sources are one source; null and
    empty texts have size 0 and are not read. The same rows and seed give the same mix.
    """
    sizes = (word_counts(docs)
             .withColumn("draw", F.xxhash64(F.lit(seed), F.col("doc_id"))).checkpoint())
    targets = source_targets(sizes, share, most).checkpoint()
    # Running sums in two steps, so that a large source spreads over many windows.
    windows = max(1, -(-sizes.count() // WINDOW_DOCS)) * 8
    rows = sizes.withColumn("window", F.floor((F.col("draw") / 2.0**64 + 0.5) * windows))
    key = F.struct(F.col("source").isNull().alias("none"), F.coalesce("source", F.lit("")).alias("s"))
    sums = rows.groupBy(key.alias("key"), "window").agg(F.sum("size").alias("words"))
    earlier = (Window.partitionBy("key").orderBy("window")
               .rowsBetween(Window.unboundedPreceding, -1))
    offsets = sums.select("key", "window",
                          F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("offset"))
    inside = (Window.partitionBy("key", "window").orderBy("draw", "doc_id")
              .rowsBetween(Window.unboundedPreceding, -1))
    placed = (rows.withColumn("key", key)
              .withColumn("inside", F.coalesce(F.sum("size").over(inside), F.lit(0)))
              .join(offsets, ["key", "window"])
              .join(targets.select(key.alias("key"), "source_size", "target", "slope"), "key"))
    middle = F.col("offset") + F.col("inside") + F.col("size") / 2
    readings = F.filter(
        F.transform(F.sequence(F.lit(0), F.lit(most - 1)),
                    lambda turn: middle + turn * F.col("source_size")),
        lambda at: (at < F.col("target")) & (F.col("size") > 0))
    times = F.transform("readings", lambda at: _training_time(at / F.col("target"), F.col("slope")))
    return (placed.withColumn("readings", readings)
            .select("doc_id", "source", "size", "source_size", "target",
                    (F.size("readings") * F.col("size")).alias("taken"),
                    times.alias("positions")))


def training_order(docs: DataFrame, share: float = 1.5, most: int = 2) -> DataFrame:
    """The documents in the order training reads them: one row per reading, with its position."""
    mix = mix_sources(docs, share, most).select(
        "doc_id", F.posexplode("positions").alias("reading", "position"))
    columns = [c for c in docs.columns if c not in ("reading", "position")]
    return (docs.select(*columns).join(mix, "doc_id")
            .select(*columns, "reading", "position").orderBy("position", "doc_id"))
