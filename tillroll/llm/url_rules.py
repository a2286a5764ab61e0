"""Allows or blocks URLs by nested host and path rules, with one sorted sweep.

A host read from its end, as in `org.example.www.`, begins with the keys of all domains above it.
So a rule covers an interval of keys, and intervals of rules nest or lie apart. URLs and rules are
range-partitioned by key; a sweep over each sorted range keeps the rules that are open at the
current key on a stack, and the longest whose path fits decides.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def split_url(url: str) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL column; both empty without `://`."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    path = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)
    return (F.coalesce(F.translate(host, _UPPER, _LOWER), F.lit("")), F.coalesce(path, F.lit("")))


def host_key(host: Column) -> Column:
    """The host's labels from the last to the first, each followed by a dot."""
    return F.when(host == "", F.lit("")).otherwise(
        F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit(".")))


def _sweep(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows sorted by range, key and kind, each rule before the URLs that it covers."""
    here, stack = None, []
    for frame in frames:
        rules, verdicts = [], []
        for bucket, key, is_url, path, rule, verdict in zip(
                frame["range"], frame["key"], frame["is_url"], frame["path"], frame["rule"],
                frame["verdict"]):
            if bucket != here:
                here, stack = bucket, []
            while stack and not key.startswith(stack[-1][0]):
                stack.pop()
            if is_url:
                fits = [s for s in stack if path.startswith(s[1])]
                best = max(fits, key=lambda s: (len(s[2]), len(s[0])), default=None)
                rules.append(best and best[2])
                verdicts.append(best and best[3])
            else:
                stack.append((key, path, rule, verdict))
        urls = frame[frame["is_url"]]
        yield pd.DataFrame({"page_id": urls["page_id"].astype("int64"), "host": urls["host"],
                            "path": urls["path"], "rule": pd.Series(rules, urls.index, object),
                            "verdict": pd.Series(verdicts, urls.index, object)})


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """The verdict of the longest rule that fits each page's URL.

    Takes pages (page_id long, url) and rules (host, path, verdict); other columns are ignored. A
    rule fits its host and all subdomains if the URL's path starts with the rule's. Of equally
    long rules the one with the longer host wins. Returns page_id, host, path, rule (its host and
    path; null if none fits) and verdict (`default` if none fits), one row per page row. Null URLs
    and URLs without `://` have an empty host and path, which no rule fits. Rules with a null or
    empty host are ignored; of repeated rules, the first verdict in alphabetical order counts.
    """
    host, path = split_url("url")
    urls = (pages.select("page_id", host.alias("host"), path.alias("path"))
            .withColumn("key", host_key(F.col("host"))))
    # Cuts that deal the URLs out evenly. Path and id split a host that holds many of them.
    place = F.concat_ws("\x01", "key", "path", F.col("page_id").cast("string"))
    count = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = sorted(r.first for r in urls.select(place.alias("place"))
                  .repartitionByRange(count, "place")
                  .groupBy(F.spark_partition_id()).agg(F.min("place").alias("first"))
                  .collect())[1:]

    @F.pandas_udf("int")
    def range_of(places: pd.Series) -> pd.Series:
        return pd.Series([bisect_right(cuts, p) for p in places], dtype="int32")

    @F.pandas_udf("array<int>")
    def ranges_under(keys: pd.Series) -> pd.Series:
        """Every range that can hold a key starting with the rule's."""
        return pd.Series([list(range(bisect_left(cuts, k), bisect_right(cuts, k + "\U0010ffff") + 1))
                          for k in keys])

    rule_path = F.coalesce("path", F.lit(""))
    own_host = F.translate("host", _UPPER, _LOWER)
    known = (rules.where("host != ''")
             .select(host_key(own_host).alias("key"), rule_path.alias("path"),
                     F.concat(own_host, rule_path).alias("rule"), "verdict")
             .groupBy("key", "path", "rule").agg(F.min("verdict").alias("verdict")))
    columns = ["range", "key", "is_url", "path", "rule", "verdict", "page_id", "host"]
    nothing = F.lit(None).cast("string")
    swept = (urls.withColumns({"range": range_of(place), "is_url": F.lit(True), "rule": nothing,
                               "verdict": nothing}).select(columns)
             .union(known.withColumns({"range": F.explode(ranges_under("key")),
                                       "is_url": F.lit(False), "page_id": F.lit(0).cast("long"),
                                       "host": F.lit("")}).select(columns))
             .repartition("range").sortWithinPartitions("range", "key", "is_url"))
    judged = swept.mapInPandas(_sweep, "page_id long, host string, path string, rule string, "
                                       "verdict string")
    return judged.withColumn("verdict", F.coalesce("verdict", F.lit(default)))
