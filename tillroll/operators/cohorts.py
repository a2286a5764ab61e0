"""Monthly acquisition cohorts and their retention.

A customer's cohort is the calendar month of their first identified sale; the
offset of a later sale is the number of calendar months since then. Customer
activity is first reduced to distinct (customer, month) pairs, at most one row
per customer and month, so everything after that step is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import line_value, month_label, round_even
from tillroll.operators.cleaning import CLEAN_RETAIL_SQL
from tillroll.schemas import COHORT_OFFSETS


def customer_months(identified_sales: DataFrame) -> DataFrame:
    """CustomerID, Month and exact Revenue of every month in which a customer bought."""
    return identified_sales.groupBy("CustomerID", F.trunc("InvoiceDate", "month").alias("Month")).agg(
        F.sum(line_value()).cast("decimal(38,4)").alias("Revenue"))


def cohort_activity(identified_sales: DataFrame) -> DataFrame:
    """CohortMonth (date), MonthsElapsed, ActiveCustomers per observed cell."""
    return monthly_activity(customer_months(identified_sales))


def monthly_activity(months: DataFrame) -> DataFrame:
    """``cohort_activity`` from a table of ``customer_months``."""
    first = F.min("Month").over(Window.partitionBy("CustomerID"))
    cells = months.withColumn("_cohort", first).withColumn(
        "MonthsElapsed", F.months_between("Month", "_cohort").cast("int")
    )
    return cells.groupBy(F.col("_cohort").alias("CohortMonth"), "MonthsElapsed").agg(
        F.count(F.lit(1)).alias("ActiveCustomers")
    )


def cohort_counts(activity: DataFrame, max_offset: int = COHORT_OFFSETS) -> DataFrame:
    """One row per cohort, Month_0..Month_<max_offset> active customers, zero-filled."""
    cols = [
        F.coalesce(F.sum(F.when(F.col("MonthsElapsed") == k, F.col("ActiveCustomers"))),
                   F.lit(0)).cast("long").alias(f"Month_{k}")
        for k in range(max_offset + 1)
    ]
    return activity.groupBy("CohortMonth").agg(*cols).select(
        month_label(F.col("CohortMonth")).alias("CohortMonth"), *[f"Month_{k}" for k in range(max_offset + 1)]
    )


def cohort_retention(counts: DataFrame, max_offset: int = COHORT_OFFSETS) -> DataFrame:
    """Month_k_Pct = 100 x Month_k / Month_0, rounded half to even to 1 decimal."""
    return counts.select(
        "CohortMonth",
        *[
            round_even(F.try_divide(F.col(f"Month_{k}") * 100.0, F.col("Month_0")), 1)
            .alias(f"Month_{k}_Pct")
            for k in range(max_offset + 1)
        ],
    )


def cohort_retention_long(activity: DataFrame, horizon: str = "cohort") -> DataFrame:
    """One row per cohort and observable offset, zeros included.

    Offsets run from 0 to the largest offset seen in any cohort. A cell is
    observable when CohortMonth + offset is not after the horizon: the latest
    cohort month by default, or with ``horizon='activity'`` the latest month
    with an identified sale. ``activity`` is small (cohorts x offsets), so it is
    best materialised before this call.
    """
    if horizon not in ("cohort", "activity"):
        raise ValueError("horizon must be 'cohort' or 'activity'")
    sizes = activity.filter(F.col("MonthsElapsed") == 0).select(
        "CohortMonth", F.col("ActiveCustomers").alias("CohortSize")
    )
    last = (F.max("CohortMonth") if horizon == "cohort"
            else F.max(F.add_months("CohortMonth", F.col("MonthsElapsed"))))
    bounds = activity.agg(F.max("MonthsElapsed").alias("_max_offset"), last.alias("_horizon"))
    max_offset = bounds.select("_max_offset").scalar()
    horizon_month = bounds.select("_horizon").scalar()
    cells = sizes.withColumn("MonthsElapsed", F.explode(F.sequence(F.lit(0), max_offset))).filter(
        F.add_months("CohortMonth", F.col("MonthsElapsed")) <= horizon_month
    )
    out = cells.join(activity, ["CohortMonth", "MonthsElapsed"], "left")
    active = F.coalesce(F.col("ActiveCustomers"), F.lit(0)).cast("long")
    return out.select(
        month_label(F.col("CohortMonth")).alias("CohortMonth"),
        F.col("MonthsElapsed").cast("int").alias("MonthsElapsed"),
        F.col("CohortSize").cast("long").alias("CohortSize"),
        active.alias("ActiveCustomers"),
        round_even(F.try_divide(active * 100.0, F.col("CohortSize")), 1).alias("RetentionPct"),
    )


def retention_matrix(long_table: DataFrame, offsets: int = 12) -> DataFrame:
    """Cohort x offset grid of RetentionPct for offsets 0..offsets-1; unobservable cells null."""
    cols = [
        F.max(F.when(F.col("MonthsElapsed") == k, F.col("RetentionPct"))).alias(f"Month_{k}")
        for k in range(offsets)
    ]
    return long_table.groupBy("CohortMonth").agg(*cols)


def comeback_by_gap(months: DataFrame) -> DataFrame:
    """How many customers return after each number of silent months, and what they then spend.

    ``months`` is a table of ``customer_months``. For each month after the first, every earlier
    customer has been away for the whole months since the last one with a purchase. One row per
    Month and MonthsAway: Customers, CameBack and CameBackPct (those active in the month), and their
    Revenue in it. Customers are counted per pair of successive active months first, so silent
    months are filled in on a few rows rather than for each customer.
    """
    following = Window.partitionBy("CustomerID").orderBy("Month")
    spans = months.select(
        F.col("Month").alias("last"), F.lead("Month").over(following).alias("next"),
        F.lead("Revenue").over(following).alias("value"),
    ).groupBy("last", "next").agg(F.count(F.lit(1)).alias("n"), F.sum("value").alias("value"))
    # A span without a next purchase runs to the end of the data.
    end = F.coalesce("next", F.max(F.greatest("last", "next")).over(Window.partitionBy()))
    spans = spans.withColumn("end", end).where(F.col("end") > F.col("last"))
    filled = spans.withColumn("Month", F.explode(F.sequence(
        F.add_months("last", 1), F.col("end"), F.expr("INTERVAL 1 MONTH"))))
    back = F.col("Month") == F.col("next")
    counted = filled.groupBy("Month", (F.months_between("Month", "last") - 1).cast("int").alias("MonthsAway")).agg(
        F.sum("n").alias("Customers"), F.coalesce(F.sum(F.when(back, F.col("n"))), F.lit(0)).alias("CameBack"),
        F.coalesce(F.sum(F.when(back, F.col("value"))), F.lit(0)).cast("double").alias("Revenue"))
    return counted.select("Month", "MonthsAway", "Customers", "CameBack",
                          (100.0 * F.col("CameBack") / F.col("Customers")).alias("CameBackPct"), "Revenue")


COMEBACK_BY_GAP_SQL = f"""
WITH m AS (SELECT CustomerID, CAST(date_trunc('month', InvoiceDate) AS DATE) AS month,
                  sum(Quantity * UnitPrice) AS value
           FROM ({CLEAN_RETAIL_SQL}) AS c
           WHERE TransactionType = 'Sale' AND CustomerID IS NOT NULL GROUP BY ALL),
s AS (SELECT CAST(unnest(generate_series(min(month) + INTERVAL 1 MONTH, max(month), INTERVAL 1 MONTH)) AS DATE) AS month
      FROM m),
e AS (SELECT s.month, m.CustomerID, max(m.month) AS latest FROM s JOIN m ON m.month < s.month GROUP BY ALL)
SELECT e.month AS Month, CAST(datediff('month', latest, e.month) - 1 AS INT) AS MonthsAway,
       count(*) AS Customers, count(m.month) AS CameBack, 100.0 * count(m.month) / count(*) AS CameBackPct,
       CAST(coalesce(sum(m.value), 0) AS DOUBLE) AS Revenue
FROM e LEFT JOIN m ON m.CustomerID = e.CustomerID AND m.month = e.month GROUP BY ALL
"""

_CELLS_SQL = f"""
WITH m AS (
  SELECT DISTINCT CustomerID, date_trunc('month', InvoiceDate) AS mon
  FROM ({CLEAN_RETAIL_SQL}) AS c
  WHERE TransactionType = 'Sale' AND CustomerID IS NOT NULL),
f AS (SELECT *, min(mon) OVER (PARTITION BY CustomerID) AS cohort FROM m)
SELECT CAST(cohort AS DATE) AS cohort, CAST(date_diff('month', cohort, mon) AS INT) AS k,
       count(*) AS active
FROM f GROUP BY ALL
"""

# Reference SQL (DuckDB) for the cohort tables over a view named retail_lines.
COHORT_COUNTS_SQL = f"""
SELECT strftime(cohort, '%Y-%m') AS CohortMonth,
       {", ".join(f"CAST(coalesce(sum(active) FILTER (WHERE k = {k}), 0) AS BIGINT) AS Month_{k}"
                  for k in range(COHORT_OFFSETS + 1))}
FROM ({_CELLS_SQL}) AS x GROUP BY cohort
"""

COHORT_RETENTION_SQL = f"""
SELECT CohortMonth,
       {", ".join(f"round_even(100.0 * Month_{k} / Month_0, 1) AS Month_{k}_Pct"
                  for k in range(COHORT_OFFSETS + 1))}
FROM ({COHORT_COUNTS_SQL}) AS c
"""


def cohort_long_sql(horizon: str = "cohort") -> str:
    last = ("(SELECT max(cohort) FROM cells)" if horizon == "cohort"
            else "(SELECT max(cohort + to_months(k)) FROM cells)")
    return f"""
WITH cells AS ({_CELLS_SQL}),
sizes AS (SELECT cohort, active AS size FROM cells WHERE k = 0),
grid AS (
  SELECT cohort, size, CAST(g.k AS INT) AS k
  FROM sizes, range(0, (SELECT max(k) FROM cells) + 1) AS g(k)
  WHERE cohort + to_months(CAST(g.k AS INT)) <= {last})
SELECT strftime(grid.cohort, '%Y-%m') AS CohortMonth, grid.k AS MonthsElapsed,
       CAST(size AS BIGINT) AS CohortSize, CAST(coalesce(active, 0) AS BIGINT) AS ActiveCustomers,
       round_even(100.0 * coalesce(active, 0) / size, 1) AS RetentionPct
FROM grid LEFT JOIN cells ON grid.cohort = cells.cohort AND grid.k = cells.k
"""


COHORT_RETENTION_LONG_SQL = cohort_long_sql("cohort")

RETENTION_MATRIX_SQL = f"""
SELECT CohortMonth,
       {", ".join(f"max(RetentionPct) FILTER (WHERE MonthsElapsed = {k}) AS Month_{k}"
                  for k in range(12))}
FROM ({COHORT_RETENTION_LONG_SQL}) AS l GROUP BY CohortMonth
"""
