"""Reports over the scored customer table: counts, shares, distributions, curves."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import round_even, safe_pct
from tillroll.functions.ranking import with_running_sum
from tillroll.functions.segments import SEGMENTS
from tillroll.functions.stats import box_stats, histogram, value_range


def _catalogue(spark) -> DataFrame:
    return spark.createDataFrame([(i + 1, s) for i, s in enumerate(SEGMENTS)], "SortOrder int, Segment string")


def segment_counts(rfm: DataFrame) -> DataFrame:
    """Customers in each of the eleven segments, in catalogue order, zero-filled."""
    per = rfm.groupBy("Segment").agg(F.count(F.lit(1)).alias("_n"))
    return _catalogue(rfm.sparkSession).join(F.broadcast(per), "Segment", "left").select(
        "SortOrder", "Segment", F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias("Customers"))


def segment_revenue_share(rfm: DataFrame) -> DataFrame:
    """Total spend of each segment and its share of all customer spend (1 decimal)."""
    exact = F.col("Monetary").cast("decimal(38,4)")
    per = rfm.groupBy("Segment").agg(F.sum(exact).alias("_m"))
    total = rfm.select(F.sum(exact)).scalar()
    out = _catalogue(rfm.sparkSession).join(F.broadcast(per), "Segment", "left")
    monetary = F.coalesce(F.col("_m"), F.lit(0))
    return out.select("Segment", monetary.cast("double").alias("Monetary"),
                      round_even(safe_pct(monetary, total), 1).alias("SharePct"))


def rfm_points(rfm: DataFrame) -> DataFrame:
    """Per-customer recency, frequency, monetary value and segment."""
    return rfm.select("CustomerID", "Recency", "Frequency", "Monetary", "Segment")


def _stacked(rfm: DataFrame) -> DataFrame:
    return rfm.select(F.explode(F.array(
        F.struct(F.lit("Recency").alias("Metric"), F.col("Recency").cast("double").alias("v"), "Segment"),
        F.struct(F.lit("Frequency").alias("Metric"), F.col("Frequency").cast("double").alias("v"), "Segment"),
        F.struct(F.lit("Monetary").alias("Metric"), F.col("Monetary").alias("v"), "Segment"),
    )).alias("x")).select("x.Metric", "x.v", "x.Segment")


def rfm_histograms(rfm: DataFrame, bins: int = 50) -> DataFrame:
    """50 equal-width bins over the full range of each metric."""
    parts = []
    for metric in ("Recency", "Frequency", "Monetary"):
        values = rfm.select(F.col(metric).cast("double").alias("v"))
        lo, hi = value_range(values, "v")
        parts.append(histogram(values, "v", bins, lo, hi, "Customers").select(
            F.lit(metric).alias("Metric"), "*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def segment_box_stats(rfm: DataFrame) -> DataFrame:
    """Quartiles and whiskers of each metric within each segment."""
    stacked = _stacked(rfm).withColumn("_g", F.concat_ws("\u0001", "Segment", "Metric"))
    stats = box_stats(stacked, "v", "_g")
    parts = F.split(F.col("_g"), "\u0001")
    return stats.select(parts.getItem(0).alias("Segment"), parts.getItem(1).alias("Metric"),
                        "Q1", "Median", "Q3", "LowerWhisker", "UpperWhisker")


def revenue_concentration(rfm: DataFrame, p: float = 80.0) -> DataFrame:
    """Cumulative revenue share over customers ranked by spend, marking where it reaches p%.

    Ranks and running totals come from one distributed sort; the threshold is
    the smallest rank whose cumulative share is at least p.
    """
    units = (F.col("Monetary").cast("decimal(38,4)") * 10000).cast("decimal(38,0)").cast("long")
    base = rfm.select("CustomerID", "Monetary", units.alias("_units"), F.lit(1).alias("_one"))
    cum = with_running_sum(base, [F.col("Monetary").desc(), F.col("CustomerID").asc()],
                           ["_units", "_one"], ["_cum", "Rank"])
    totals = rfm.agg(F.count(F.lit(1)).alias("n"), F.sum(units).alias("t"))
    n, total = totals.select("n").scalar(), totals.select("t").scalar()
    reached = F.col("_cum").cast("decimal(38,0)") * 100 >= F.lit(p).cast("decimal(12,6)") * total.cast(
        "decimal(38,0)")
    threshold = cum.select(F.min(F.when(reached, F.col("Rank")))).scalar()
    return cum.select(
        "CustomerID", F.col("Rank").cast("long").alias("Rank"),
        (F.col("Rank") * 100.0 / n).alias("CustomerPct"),
        (F.col("_cum").cast("double") * 100.0 / total.cast("double")).alias("CumulativeRevenuePct"),
        F.coalesce(F.col("Rank") == threshold, F.lit(False)).alias("IsThreshold"))


# ---- reference SQL (DuckDB) over a view named retail_lines ------------------

def _rfm_sql() -> str:
    from tillroll.operators.rfm import CUSTOMER_SEGMENTATION_SQL

    return f"({CUSTOMER_SEGMENTATION_SQL})"


def _catalogue_sql() -> str:
    rows = ", ".join(f"({i + 1}, '{s.replace(chr(39), chr(39) * 2)}')" for i, s in enumerate(SEGMENTS))
    return f"(VALUES {rows}) AS cat(SortOrder, Segment)"


SEGMENT_COUNTS_SQL = f"""
SELECT CAST(SortOrder AS INT) AS SortOrder, cat.Segment, CAST(coalesce(n, 0) AS BIGINT) AS Customers
FROM {_catalogue_sql()} LEFT JOIN (SELECT Segment, count(*) AS n FROM {_rfm_sql()} AS r GROUP BY Segment) AS c
  ON c.Segment = cat.Segment
"""

SEGMENT_REVENUE_SHARE_SQL = f"""
WITH r AS {_rfm_sql()},
s AS (SELECT Segment, sum(CAST(Monetary AS DECIMAL(38,4))) AS m FROM r GROUP BY Segment)
SELECT cat.Segment, CAST(coalesce(m, 0) AS DOUBLE) AS Monetary,
       round_even(100.0 * CAST(coalesce(m, 0) AS DOUBLE)
                  / (SELECT CAST(sum(CAST(Monetary AS DECIMAL(38,4))) AS DOUBLE) FROM r), 1) AS SharePct
FROM {_catalogue_sql()} LEFT JOIN s ON s.Segment = cat.Segment
"""

RFM_POINTS_SQL = f"SELECT CustomerID, Recency, Frequency, Monetary, Segment FROM {_rfm_sql()} AS r"

RFM_HISTOGRAMS_SQL = " UNION ALL ".join(f"""
SELECT * FROM (
WITH v AS (SELECT CAST({m} AS DOUBLE) AS x FROM {_rfm_sql()} AS r),
b AS (SELECT min(x) AS lo0, max(x) AS hi0 FROM v),
g AS (SELECT CASE WHEN hi0 = lo0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
             CASE WHEN hi0 = lo0 THEN hi0 + 0.5 ELSE hi0 END AS hi FROM b),
c AS (SELECT least(CAST(floor((least(x, hi) - lo) / ((hi - lo) / 50)) AS BIGINT) + 1, 50) AS bin,
             count(*) AS n FROM v, g GROUP BY bin)
SELECT '{m}' AS Metric, CAST(s.bin AS INT) AS Bin, lo + (s.bin - 1) * ((hi - lo) / 50) AS BinStart,
       lo + s.bin * ((hi - lo) / 50) AS BinEnd, CAST(coalesce(c.n, 0) AS BIGINT) AS Customers
FROM range(1, 51) AS s(bin) CROSS JOIN g LEFT JOIN c ON c.bin = s.bin)""" for m in ("Recency", "Frequency", "Monetary"))

SEGMENT_BOX_STATS_SQL = f"""
WITH v AS (
  SELECT Segment, 'Recency' AS Metric, CAST(Recency AS DOUBLE) AS x FROM {_rfm_sql()} AS a
  UNION ALL SELECT Segment, 'Frequency', CAST(Frequency AS DOUBLE) FROM {_rfm_sql()} AS b
  UNION ALL SELECT Segment, 'Monetary', Monetary FROM {_rfm_sql()} AS c),
q AS (SELECT Segment, Metric, quantile_cont(x, 0.25) AS Q1, quantile_cont(x, 0.5) AS Median,
             quantile_cont(x, 0.75) AS Q3 FROM v GROUP BY ALL),
f AS (SELECT *, Q1 - 1.5 * (Q3 - Q1) AS lo, Q3 + 1.5 * (Q3 - Q1) AS hi FROM q)
SELECT f.Segment, f.Metric, Q1, Median, Q3, min(x) FILTER (WHERE x >= lo) AS LowerWhisker,
       max(x) FILTER (WHERE x <= hi) AS UpperWhisker
FROM f JOIN v USING (Segment, Metric) GROUP BY ALL
"""

REVENUE_CONCENTRATION_SQL = f"""
WITH r AS (SELECT CustomerID, CAST(Monetary AS DECIMAL(38,4)) AS m FROM {_rfm_sql()} AS x),
c AS (SELECT CustomerID, row_number() OVER (ORDER BY m DESC, CustomerID) AS Rank,
             sum(m) OVER (ORDER BY m DESC, CustomerID ROWS UNBOUNDED PRECEDING) AS cum,
             sum(m) OVER () AS total, count(*) OVER () AS n FROM r),
t AS (SELECT min(Rank) AS th FROM c WHERE cum * 100 >= 80 * total)
SELECT CustomerID, CAST(Rank AS BIGINT) AS Rank, 100.0 * Rank / n AS CustomerPct,
       100.0 * CAST(cum AS DOUBLE) / CAST(total AS DOUBLE) AS CumulativeRevenuePct,
       coalesce(Rank = (SELECT th FROM t), false) AS IsThreshold
FROM c
"""


def _segment_mix_sql(n: int = 5) -> str:
    from tillroll.operators.geography import SEGMENT_BY_COUNTRY_SQL

    return f"""
WITH s AS ({SEGMENT_BY_COUNTRY_SQL}),
z AS (SELECT Country, sum(Customers) AS size FROM s GROUP BY Country),
t AS (SELECT * FROM z QUALIFY row_number() OVER (ORDER BY size DESC, Country) <= {n})
SELECT t.Country, cat.Segment, CAST(coalesce(s.Customers, 0) AS BIGINT) AS Customers,
       100.0 * coalesce(s.Customers, 0) / t.size AS SharePct
FROM t CROSS JOIN {_catalogue_sql()} LEFT JOIN s ON s.Country = t.Country AND s.Segment = cat.Segment
"""


SEGMENT_MIX_TOP_COUNTRIES_SQL = _segment_mix_sql()


def _product_matrix_sql() -> str:
    from tillroll.operators.products import product_affinity_sql

    return f"""
WITH a AS ({product_affinity_sql(5)}),
d AS (SELECT DISTINCT Description FROM a)
SELECT d.Description, cat.Segment, coalesce(sum(a.Revenue), 0.0) AS Revenue
FROM d CROSS JOIN {_catalogue_sql()} LEFT JOIN a ON a.Description = d.Description AND a.Segment = cat.Segment
GROUP BY ALL
"""


PRODUCT_SEGMENT_MATRIX_SQL = _product_matrix_sql()
