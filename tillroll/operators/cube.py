"""Dashboard figures for every choice of segment, country and month."""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.measures import GUEST, UNKNOWN, _money, _tagged_facts
from tillroll.operators.model import DIM_CUSTOMER_SQL, FACT_RETURNS_SQL, FACT_SALES_SQL
from tillroll.settings import ensure_checkpoint_dir

#: Invoices and customers that one task adds up.
ROWS = 100_000
SELECTION = ["Segment", "Country", "MonthYearKey", "Chart", "Item"]


def _selections() -> list[Column]:
    """The selections of a row, each with ``first``: whether no earlier row of its kind and id is in it."""
    def month(day: Column) -> Column:
        return F.floor(day / 100).cast("int")

    day, found = F.col("DateKey"), []
    for segment, country in itertools.product((True, False), repeat=2):
        same = ["kind", "id"] + ["Segment"] * segment + ["Country"] * country
        before = F.lag(day).over(Window.partitionBy(*same).orderBy("DateKey", "Hour"))
        same_hour = F.lag(day).over(Window.partitionBy(*same, "Hour").orderBy("DateKey"))
        for chart, item, last in (("total", F.lit(0), before), ("hour", F.col("Hour"), same_hour), ("day", day, before)):
            for one_month in (True, False):
                first = last.isNull()
                if chart == "day":
                    first = first | (last != day)
                elif one_month:
                    first = first | (month(last) != month(day))
                found.append(F.struct(
                    (F.col("Segment") if segment else F.lit("All")).alias("Segment"),
                    (F.col("Country") if country else F.lit("All")).alias("Country"),
                    (month(day) if one_month else F.lit(0)).alias("MonthYearKey"),
                    F.lit(chart).alias("Chart"), item.cast("int").alias("Item"), first.alias("first")))
    return found


def dashboard_cube(fact_sales: DataFrame, fact_returns: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """One total row, and one per hour and day, for each selection with fact lines.

    A selection is one segment or ``All``, one country or ``All``, and one month
    or 0 for all. Lines are summed per invoice first. Each invoice then counts
    once as an order or return and once for its customer in every selection it
    belongs to: at the first of its rows there. So rows are added up by selection
    where they are, and no table of ids by selection is ever held or shuffled.
    """
    ensure_checkpoint_dir(fact_sales.sparkSession)
    sale = F.col("_sale")
    per_invoice = _tagged_facts(fact_sales, fact_returns).groupBy(
        "CustomerID", "InvoiceNo", "DateKey", "Hour", "_sale").agg(F.sum(_money()).alias("_value"))
    known = per_invoice.filter(F.col("CustomerID") != GUEST).join(
        dim_customer.select("CustomerID", "Segment", "Country", "Recency"), "CustomerID")
    guests = per_invoice.filter(F.col("CustomerID") == GUEST).select(
        "*", F.lit(UNKNOWN).alias("Segment"), F.lit(UNKNOWN).alias("Country"))
    place = ["Segment", "Country", "DateKey", "Hour"]
    # What is counted: the invoice with its value, and the customer of a sale.
    invoices = known.unionByName(guests, allowMissingColumns=True).select(
        F.when(sale, "order").otherwise("return").alias("kind"), F.col("InvoiceNo").alias("id"), *place,
        F.col("_value").alias("value"))
    customers = known.filter(sale).groupBy("CustomerID", *place).agg(
        F.max("Recency").cast("double").alias("recency")).select(
        F.lit("customer").alias("kind"), F.col("CustomerID").cast("string").alias("id"), *place, "recency")
    counted = invoices.unionByName(customers, allowMissingColumns=True).checkpoint()
    rows = counted.repartition(1 + counted.count() // ROWS, "kind", "id").select("kind", "value", "recency", F.array(*_selections()).alias("_in")).select(
        "kind", "value", "recency", F.inline("_in"))

    def of(kind: str, value: str):
        return F.when(F.col("kind") == kind, F.col(value))

    def number(kind: str):
        return F.count_if((F.col("kind") == kind) & F.col("first"))

    gross = F.coalesce(F.sum(of("order", "value")), F.lit(0))
    cube = rows.groupBy(*SELECTION).agg(
        gross.cast("double").alias("GrossRevenue"),
        (gross - F.coalesce(F.sum(of("return", "value")), F.lit(0))).cast("double").alias("NetRevenue"),
        number("order").alias("Orders"), number("return").alias("Returns"), number("customer").alias("Customers"),
        F.avg(F.when(F.col("first"), of("customer", "recency"))).alias("AvgRecency"))
    months = Window.partitionBy("Segment", "Country", "Chart", "Item").orderBy("MonthYearKey")
    count = F.floor(F.col("MonthYearKey") / 100) * 12 + F.col("MonthYearKey") % 100
    follows = (F.col("Chart") == "total") & (F.col("MonthYearKey") > 0) & (count - F.lag(count).over(months) == 1)

    def change(name: str):
        before = F.lag(name).over(months)
        return F.when(follows, F.try_divide(100.0 * (F.col(name) - before), before.cast("double"))).alias(
            f"{name}ChangePct")

    return cube.select("*", change("NetRevenue"), change("Orders"), change("Returns"))


# Reference SQL (DuckDB) over views retail_lines and country_codes.
DASHBOARD_CUBE_SQL = f"""
WITH f AS (SELECT *, true AS sale FROM ({FACT_SALES_SQL}) AS s
           UNION ALL SELECT *, false AS sale FROM ({FACT_RETURNS_SQL}) AS r),
j AS (SELECT f.*, CASE WHEN f.CustomerID = -1 THEN 'Unknown' ELSE d.Segment END AS s,
             CASE WHEN f.CustomerID = -1 THEN 'Unknown' ELSE d.Country END AS c, d.Recency
      FROM f JOIN ({DIM_CUSTOMER_SQL}) AS d USING (CustomerID)),
x AS (SELECT *, unnest([s, 'All']) AS Segment FROM j),
y AS (SELECT *, unnest([c, 'All']) AS Country FROM x),
z AS (SELECT *, unnest([DateKey // 100, 0]) AS MonthYearKey FROM y),
w AS (SELECT * EXCLUDE (Country, Segment), Segment, Country,
             unnest([{{'k': 'total', 'i': 0}}, {{'k': 'hour', 'i': Hour}}, {{'k': 'day', 'i': DateKey}}]) AS u FROM z),
g AS (SELECT Segment, Country, MonthYearKey, u.k AS Chart, u.i AS Item,
             coalesce(sum(Revenue::DECIMAL(38,2)) FILTER (WHERE sale), 0) AS gross,
             coalesce(sum(Revenue::DECIMAL(38,2)) FILTER (WHERE NOT sale), 0) AS back,
             count(DISTINCT InvoiceNo) FILTER (WHERE sale) AS Orders,
             count(DISTINCT InvoiceNo) FILTER (WHERE NOT sale) AS Returns,
             count(DISTINCT CustomerID) FILTER (WHERE sale AND CustomerID <> -1) AS Customers,
             list_avg(list_transform(list_distinct(list({{'c': CustomerID, 'r': Recency}})
               FILTER (WHERE sale AND CustomerID <> -1)), lambda e: e.r)) AS AvgRecency
      FROM w GROUP BY ALL),
t AS (SELECT Segment, Country, Chart, gross - back AS net, Orders, Returns,
             strptime(MonthYearKey::VARCHAR, '%Y%m') + INTERVAL 1 MONTH AS following
      FROM g WHERE Chart = 'total' AND MonthYearKey > 0)
SELECT g.Segment, g.Country, MonthYearKey, g.Chart, Item, gross::DOUBLE AS GrossRevenue,
       (gross - back)::DOUBLE AS NetRevenue, g.Orders, g.Returns, Customers, AvgRecency,
       100 * ((gross - back)::DOUBLE - net::DOUBLE) / nullif(net::DOUBLE, 0) AS NetRevenueChangePct,
       100.0 * (g.Orders - t.Orders) / nullif(t.Orders, 0) AS OrdersChangePct,
       100.0 * (g.Returns - t.Returns) / nullif(t.Returns, 0) AS ReturnsChangePct
FROM g LEFT JOIN t ON g.Chart = 'total' AND g.Segment = t.Segment AND g.Country IS NOT DISTINCT FROM t.Country
  AND MonthYearKey::VARCHAR = strftime(following, '%Y%m')
"""
