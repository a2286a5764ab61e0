"""Exact global ranks and running sums without a single-partition window.

A window ordered over a whole table runs in one task. Instead the table is
sorted once (range partitioning spreads it over the cluster) and checkpointed to
the shared checkpoint folder, so partition contents stay fixed even if a task is
retried. A small table with one row per partition and group then supplies the
offset of every partition, and each row's position inside its partition comes
from ``monotonically_increasing_id`` (partition index in the upper 31 bits, row
number in the lower 33). Running sums need the values of the rows before, so
they are added per partition with Arrow batches in ``mapInPandas``.

Groups (``group_col``) must be few, such as metric names or months: the offset
table has at most one row per partition plus one per group. Spark chooses how
to join it, and nothing relies on the order in which the join returns rows.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.settings import ensure_checkpoint_dir

_ROW_BITS = 33
_ROW_MASK = (1 << _ROW_BITS) - 1


def _sorted_checkpoint(df: DataFrame, group_col: str | None, order: Sequence[Column]) -> DataFrame:
    ensure_checkpoint_dir(df.sparkSession)
    keys = ([F.col(group_col).asc()] if group_col else []) + list(order)
    return df.orderBy(*keys).checkpoint(eager=True)


def _join_keys(group_col: str | None) -> list[str]:
    return ["_pid"] + ([group_col] if group_col else [])


def with_rank(
    df: DataFrame,
    order: Sequence[Column],
    rank_col: str = "Rank",
    group_col: str | None = None,
    size_col: str | None = None,
) -> DataFrame:
    """Adds the exact 1-based row number of each row in ``order`` within its group.

    ``order`` must make rows distinct (end it with a key) for the result to be
    repeatable. ``size_col`` optionally receives the group's row count.
    """
    sorted_df = _sorted_checkpoint(df, group_col, order)
    tagged = (
        sorted_df.withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_pid", F.shiftright("_mid", _ROW_BITS))
        .withColumn("_local", F.col("_mid").bitwiseAND(F.lit(_ROW_MASK)))
    )
    part = [group_col] if group_col else []
    stats = tagged.groupBy("_pid", *part).agg(
        F.min("_local").alias("_first"), F.count(F.lit(1)).alias("_cnt")
    )
    before = Window.partitionBy(*part).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    stats = stats.withColumn("_before", F.coalesce(F.sum("_cnt").over(before), F.lit(0)))
    if size_col:
        stats = stats.withColumn(size_col, F.sum("_cnt").over(Window.partitionBy(*part)))
    joined = tagged.join(stats, on=_join_keys(group_col), how="inner")
    out = joined.withColumn(rank_col, F.col("_before") + F.col("_local") - F.col("_first") + 1)
    return out.drop("_mid", "_pid", "_local", "_first", "_cnt", "_before")


def _running_sum_batches(group_col: str | None, value_cols: list[str], out_cols: list[str]):
    dropped = [f"_prior_{v}" for v in value_cols] + ["_pid", "_mid"]
    keys = ["_pid"] + ([group_col] if group_col else [])

    def run(batches):
        last_key = None
        carry = np.zeros(len(value_cols), dtype=np.int64)
        for pdf in batches:
            if pdf.empty:
                yield pdf.drop(columns=dropped)
                continue
            values = pdf[value_cols].to_numpy(dtype=np.int64)
            key = pdf[keys]
            block = (key != key.shift()).any(axis=1).cumsum().to_numpy()
            sums = pd.DataFrame(values).groupby(block).cumsum().to_numpy(dtype=np.int64)
            if last_key == tuple(key.iloc[0]):
                sums[block == block[0]] += carry
            carry = sums[-1].copy()
            last_key = tuple(key.iloc[-1])
            prior = pdf[[f"_prior_{v}" for v in value_cols]].to_numpy(dtype=np.int64)
            result = pdf.drop(columns=dropped)
            for i, name in enumerate(out_cols):
                result[name] = sums[:, i] + prior[:, i]
            yield result

    return run


def with_running_sum(
    df: DataFrame,
    order: Sequence[Column],
    value_cols: Sequence[str],
    out_cols: Sequence[str],
    group_col: str | None = None,
) -> DataFrame:
    """Adds inclusive running sums of integer columns in ``order`` within groups.

    Values must be whole numbers (counts, or money scaled to an integer) so the
    sums are exact and independent of partitioning.
    """
    value_cols, out_cols = list(value_cols), list(out_cols)
    sorted_df = _sorted_checkpoint(df, group_col, order)
    for v in value_cols:
        sorted_df = sorted_df.withColumn(v, F.col(v).cast("long"))
    tagged = sorted_df.withColumn("_mid", F.monotonically_increasing_id()).withColumn(
        "_pid", F.shiftright("_mid", _ROW_BITS))
    part = [group_col] if group_col else []
    stats = tagged.groupBy("_pid", *part).agg(*[F.sum(v).alias(f"_tot_{v}") for v in value_cols])
    before = Window.partitionBy(*part).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    for v in value_cols:
        stats = stats.withColumn(
            f"_prior_{v}", F.coalesce(F.sum(f"_tot_{v}").over(before), F.lit(0)).cast("long")
        ).drop(f"_tot_{v}")
    # A join may mix the rows of several sorted partitions; each is put back in order.
    joined = tagged.join(stats, on=_join_keys(group_col), how="inner").sortWithinPartitions(
        *_join_keys(group_col), "_mid")
    # Keep the sorted column order; the join moves its keys to the front.
    joined = joined.select(*tagged.columns, *[f"_prior_{v}" for v in value_cols])
    out_schema = T.StructType(
        [f for f in tagged.schema.fields if f.name not in ("_pid", "_mid")]
        + [T.StructField(c, T.LongType()) for c in out_cols]
    )
    return joined.mapInPandas(_running_sum_batches(group_col, value_cols, out_cols), out_schema)


def quintile_bucket(rank: Column, n: Column, buckets: int = 5) -> Column:
    """Equal-frequency bucket of a 1-based rank among n, as quantile cuts give it.

    bucket = max(1, ceil(buckets * (k - 1) / (n - 1))), and 1 when n = 1.
    """
    k = rank.cast("long")
    m = n.cast("long")
    raw = F.floor((F.lit(buckets) * (k - 1) + m - 2) / (m - 1))
    return F.when(m <= 1, F.lit(1)).otherwise(F.greatest(F.lit(1), raw)).cast("int")
