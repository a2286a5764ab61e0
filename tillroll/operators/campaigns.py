"""Campaign pages: the figures of every choice of segment, country and month, worked out ahead."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.measures import GUEST, UNKNOWN, _money, _tagged_facts
from tillroll.operators.model import DIM_CUSTOMER_SQL, DIM_PRODUCT_SQL, FACT_RETURNS_SQL, FACT_SALES_SQL

CHOICE = ["Segment", "Country", "MonthYearKey"]
PROFILE = ["Recency", "Frequency", "Monetary"]


def _choices(rows: DataFrame) -> DataFrame:
    """Repeats each row for every selection it belongs to: its own values, and all of each kind."""
    for column, values in (("Segment", F.array("Segment", F.lit("All"))),
                           ("Country", F.array("Country", F.lit("All"))),
                           ("MonthYearKey", F.array("MonthYearKey", F.lit(0)))):
        rows = rows.withColumn(column, F.explode(values))
    return rows


def _same(left: DataFrame, right: DataFrame, *names: str):
    """Equality of columns that can be null."""
    condition = F.lit(True)
    for name in names:
        condition = condition & left[name].eqNullSafe(right[name])
    return condition


def campaign_pages(fact_sales: DataFrame, fact_returns: DataFrame, dim_customer: DataFrame,
                   dim_product: DataFrame, n: int = 10) -> DataFrame:
    """A row for all lines of each selection (Rank 0), and one for each of its ``n`` best sellers.

    A selection is one segment or ``All``, one country or ``All``, and one month or 0 for all.
    Revenue and units add up, so they are summed at the finest level and rolled up. Invoices and
    customers have to be merged before they are counted; for products, only those of best sellers are.
    """
    month = F.floor(F.col("DateKey") / 100).cast("int").alias("MonthYearKey")
    per_invoice = _tagged_facts(fact_sales, fact_returns).groupBy(
        "CustomerID", "InvoiceNo", "StockCode", month, "_sale").agg(
        F.sum(_money()).alias("_rev"), F.sum("Quantity").alias("_qty"))
    known = per_invoice.filter(F.col("CustomerID") != GUEST).join(
        dim_customer.select("CustomerID", "Segment", "Country", *PROFILE), "CustomerID")
    guests = per_invoice.filter(F.col("CustomerID") == GUEST).select(
        "*", F.lit(UNKNOWN).alias("Segment"), F.lit(UNKNOWN).alias("Country"))
    rows = known.unionByName(guests, allowMissingColumns=True)

    sums = ["_gross", "_back", "_sold", "_returned"]
    sale = F.col("_sale")
    finest = rows.groupBy(*CHOICE, "StockCode").agg(
        F.sum(F.when(sale, F.col("_rev"))).alias("_gross"), F.sum(F.when(~sale, F.col("_rev"))).alias("_back"),
        F.sum(F.when(sale, F.col("_qty"))).alias("_sold"), F.sum(F.when(~sale, F.col("_qty"))).alias("_returned"))
    codes = _choices(finest).groupBy(*CHOICE, "StockCode").agg(*[F.sum(c).alias(c) for c in sums])
    best = Window.partitionBy(*CHOICE).orderBy(F.col("_gross").desc(), "StockCode")
    top = (codes.filter("_gross is not null").withColumn("Rank", F.row_number().over(best))
           .filter(F.col("Rank") <= n))
    # Summed over products first, so that few rows are repeated for each selection.
    whole = _choices(finest.groupBy(*CHOICE).agg(*[F.sum(c).alias(c) for c in sums])).groupBy(*CHOICE).agg(
        *[F.sum(c).alias(c) for c in sums]).withColumn("Rank", F.lit(0))
    pages = whole.unionByName(top, allowMissingColumns=True)

    # What is counted: each invoice, and the customer of a sale with their scores.
    nobody = [F.lit(None).cast("double").alias(c) for c in PROFILE]
    invoice = F.struct(F.when(sale, "order").otherwise("return").alias("kind"), F.col("InvoiceNo").alias("id"), *nobody)
    customer = F.struct(F.lit("customer").alias("kind"), F.col("CustomerID").cast("string").alias("id"),
                        *[F.col(c).cast("double").alias(c) for c in PROFILE])
    counted = F.when(sale & (F.col("CustomerID") != GUEST), F.array(invoice, customer)).otherwise(F.array(invoice))
    things = rows.select(*CHOICE, "StockCode", F.inline(counted))
    all_codes = _choices(things.drop("StockCode").distinct()).withColumn("StockCode", F.lit(None).cast("string"))
    each = _choices(things.distinct())
    # Few rows for each selection, however many lines there are; lines of other products aren't shuffled.
    sellers = F.broadcast(top.select(*CHOICE, "StockCode"))
    each = each.join(sellers, _same(each, sellers, *CHOICE, "StockCode"), "left_semi")
    ids = all_codes.unionByName(each).groupBy(*CHOICE, "StockCode", "kind", "id").agg(
        *[F.max(c).alias(c) for c in PROFILE])
    kind = F.col("kind")
    counts = ids.groupBy(*CHOICE, "StockCode").agg(
        F.count_if(kind == "order").alias("_orders"), F.count_if(kind == "return").alias("_returns"),
        F.count_if(kind == "customer").alias("Customers"), *[F.avg(c).alias(f"Avg{c}") for c in PROFILE])

    joined = pages.join(counts, _same(pages, counts, *CHOICE, "StockCode")).select(
        *[pages[c] for c in pages.columns], *[counts[c] for c in counts.columns if c not in pages.columns])
    named = joined.join(dim_product.select("StockCode", "Description"), "StockCode", "left")

    def money(name: str):
        return F.coalesce(F.col(name), F.lit(0))

    def ratio(part: str, base: str):
        return F.try_divide(money(part).cast("double"), money(base).cast("double"))

    return named.select(
        *CHOICE, F.col("Rank").cast("int").alias("Rank"), "StockCode", "Description",
        money("_gross").cast("double").alias("GrossRevenue"),
        (money("_gross") - money("_back")).cast("double").alias("NetRevenue"), "Customers",
        ratio("_gross", "_orders").alias("AvgOrderValue"), ratio("_back", "_gross").alias("ReturnRateValue"),
        ratio("_returned", "_sold").alias("ReturnRateUnits"), ratio("_returns", "_orders").alias("ReturnRateOrders"),
        *[f"Avg{c}" for c in PROFILE])


# Reference SQL (DuckDB) over views retail_lines and country_codes.
CAMPAIGN_PAGES_SQL = f"""
WITH f AS (SELECT *, true AS sale FROM ({FACT_SALES_SQL}) AS s
           UNION ALL SELECT *, false AS sale FROM ({FACT_RETURNS_SQL}) AS r),
j AS (SELECT f.*, CASE WHEN f.CustomerID = -1 THEN 'Unknown' ELSE d.Segment END AS s,
             CASE WHEN f.CustomerID = -1 THEN 'Unknown' ELSE d.Country END AS c, d.Recency, d.Frequency, d.Monetary
      FROM f JOIN ({DIM_CUSTOMER_SQL}) AS d USING (CustomerID)),
x AS (SELECT *, unnest([s, 'All']) AS Segment FROM j),
y AS (SELECT * EXCLUDE (Country), unnest([c, 'All']) AS Country FROM (SELECT *, c AS Country FROM x)),
z AS (SELECT *, unnest([DateKey // 100, 0]) AS MonthYearKey FROM y),
w AS (SELECT * EXCLUDE (StockCode), unnest([StockCode, NULL]) AS StockCode FROM z),
g AS (SELECT Segment, Country, MonthYearKey, StockCode, count(*) FILTER (WHERE sale) AS sales,
             coalesce(sum(Revenue::DECIMAL(38,2)) FILTER (WHERE sale), 0) AS gross,
             coalesce(sum(Revenue::DECIMAL(38,2)) FILTER (WHERE NOT sale), 0) AS back,
             coalesce(sum(Quantity) FILTER (WHERE sale), 0) AS sold,
             coalesce(sum(Quantity) FILTER (WHERE NOT sale), 0) AS returned,
             count(DISTINCT InvoiceNo) FILTER (WHERE sale) AS orders,
             count(DISTINCT InvoiceNo) FILTER (WHERE NOT sale) AS returns,
             list_distinct(list({{'c': CustomerID, 'r': Recency, 'f': Frequency, 'm': Monetary}})
               FILTER (WHERE sale AND CustomerID <> -1)) AS who
      FROM w GROUP BY ALL),
k AS (SELECT *, CASE WHEN StockCode IS NULL THEN 0 ELSE row_number() OVER (
               PARTITION BY Segment, Country, MonthYearKey, StockCode IS NULL ORDER BY gross DESC, StockCode) END AS Rank
      FROM g WHERE sales > 0 OR StockCode IS NULL)
SELECT Segment, Country, MonthYearKey, Rank::INT AS Rank, k.StockCode, p.Description, gross::DOUBLE AS GrossRevenue,
       (gross - back)::DOUBLE AS NetRevenue, coalesce(len(who), 0) AS Customers,
       gross::DOUBLE / nullif(orders, 0) AS AvgOrderValue, back::DOUBLE / nullif(gross::DOUBLE, 0) AS ReturnRateValue,
       returned::DOUBLE / nullif(sold, 0) AS ReturnRateUnits, returns::DOUBLE / nullif(orders, 0) AS ReturnRateOrders,
       list_avg(list_transform(who, lambda e: e.r)) AS AvgRecency,
       list_avg(list_transform(who, lambda e: e.f)) AS AvgFrequency,
       list_avg(list_transform(who, lambda e: e.m::DOUBLE)) AS AvgMonetary
FROM k LEFT JOIN ({DIM_PRODUCT_SQL}) AS p ON p.StockCode = k.StockCode WHERE Rank <= 10
"""
