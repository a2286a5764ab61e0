"""Dashboard measures over the dimensional model.

Definitions: gross revenue is the sum of sales-fact revenue, returned revenue
the sum of returns-fact revenue (already positive), net revenue their
difference; orders and returns are distinct invoice numbers of each fact. Sums
of the rounded line revenues are exact (decimal) before becoming doubles.

Facts are always reduced to customer or invoice level before they meet the
customer dimension, so guests (customer -1) and very large accounts never
reach a join line by line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.segments import UNKNOWN
from tillroll.operators.model import GUEST

_CENTS = "decimal(38,2)"


def _money(col: str = "Revenue") -> Column:
    return F.col(col).cast(_CENTS)


def _tagged_facts(fact_sales: DataFrame, fact_returns: DataFrame) -> DataFrame:
    cols = ["InvoiceNo", "StockCode", "CustomerID", "DateKey", "Hour", "Quantity", "Revenue"]
    return fact_sales.select(*cols, F.lit(True).alias("_sale")).unionByName(
        fact_returns.select(*cols, F.lit(False).alias("_sale"))
    )


def _invoice_totals(facts: DataFrame, *keys: str) -> DataFrame:
    """One row per (keys, invoice, side) with its revenue.

    Distinct order counts then become plain row counts, so lines are shuffled
    once on the invoice instead of being expanded per distinct count.
    """
    return facts.groupBy(*keys, "InvoiceNo", "_sale").agg(F.sum(_money()).alias("_rev"))


def in_month(facts: DataFrame, month: int | None) -> DataFrame:
    """The fact rows of one month (yyyyMM), or all of them."""
    return facts if month is None else facts.filter((F.col("DateKey") / 100).cast("int") == month)


def of_country(dim_customer: DataFrame, country: str | None) -> DataFrame:
    """The customers whose home country it is, or all of them."""
    return dim_customer if country is None else dim_customer.filter(F.col("Country") == country)


def filter_facts(facts: DataFrame, keys: list[str], dim_customer: DataFrame | None = None,
                 segment: str | None = None, country: str | None = None,
                 month: int | None = None) -> DataFrame:
    """Revenue of one segment, customer country and/or month (yyyyMM) by ``keys``.

    Segment and country are those of the row's customer in the customer
    dimension; guests are customer -1 with segment and country Unknown. Lines
    are summed per customer and ``keys`` before they meet the dimension;
    without a segment or country they stay as they are.
    """
    facts = in_month(facts, month)
    if segment is None and country is None:
        return facts
    if segment is not None and segment != UNKNOWN or country is not None and country != UNKNOWN:
        # Guests (customer -1) belong to segment and country Unknown only: drop
        # them before the join rather than shuffle them all to one partition.
        facts = facts.filter(F.col("CustomerID") != GUEST)
    chosen = dim_customer
    if segment is not None:
        chosen = chosen.filter(F.col("Segment") == segment)
    if country is not None:
        chosen = chosen.filter(F.col("Country") == country)
    sums = facts.groupBy("CustomerID", *keys).agg(F.sum(_money()).alias("Revenue"))
    return sums.join(chosen.select("CustomerID"), "CustomerID", "left_semi")


def kpi_totals(fact_sales: DataFrame, fact_returns: DataFrame, dim_customer: DataFrame | None = None,
               segment: str | None = None, country: str | None = None,
               month: int | None = None) -> DataFrame:
    """One row: GrossRevenue, ReturnsRevenue, NetRevenue, Orders, Returns."""
    facts = filter_facts(_tagged_facts(fact_sales, fact_returns), ["InvoiceNo", "_sale"],
                         dim_customer, segment, country, month)
    invoices = _invoice_totals(facts)
    sale = F.col("_sale")
    gross = F.coalesce(F.sum(F.when(sale, F.col("_rev"))), F.lit(0).cast(_CENTS))
    back = F.coalesce(F.sum(F.when(~sale, F.col("_rev"))), F.lit(0).cast(_CENTS))
    return invoices.agg(
        gross.cast("double").alias("GrossRevenue"),
        back.cast("double").alias("ReturnsRevenue"),
        (gross - back).cast("double").alias("NetRevenue"),
        F.count(F.when(sale, F.lit(1))).alias("Orders"),
        F.count(F.when(~sale, F.lit(1))).alias("Returns"),
    )


def _change(col: str) -> Column:
    prev = F.lag(col).over(Window.orderBy("MonthYearKey"))
    return F.try_divide((F.col(col) - prev).cast("double") * 100.0, F.nullif(prev, F.lit(0)).cast("double"))


def kpi_month_over_month(fact_sales: DataFrame, fact_returns: DataFrame,
                         dim_customer: DataFrame | None = None, segment: str | None = None,
                         country: str | None = None) -> DataFrame:
    """Monthly NetRevenue, Orders and Returns with change against the previous month.

    Optionally for one segment or country. Months without facts inside the
    range appear with zeros. The per-month table has one row per month, so its
    ordered window is small.
    """
    key = F.col("DateKey")
    month = F.make_date((key / 10000).cast("int"), F.pmod((key / 100).cast("int"), F.lit(100)), F.lit(1))
    facts = filter_facts(_tagged_facts(fact_sales, fact_returns), ["InvoiceNo", "_sale", "DateKey"],
                         dim_customer, segment, country).withColumn("_month", month)
    sale = F.col("_sale")
    monthly = _invoice_totals(facts, "_month").groupBy("_month").agg(
        (F.coalesce(F.sum(F.when(sale, F.col("_rev"))), F.lit(0))
         - F.coalesce(F.sum(F.when(~sale, F.col("_rev"))), F.lit(0))).alias("_net"),
        F.count(F.when(sale, F.lit(1))).alias("_orders"),
        F.count(F.when(~sale, F.lit(1))).alias("_returns"),
    )
    spine = monthly.agg(F.min("_month").alias("a"), F.max("_month").alias("b")).select(
        F.explode(F.sequence("a", "b", F.expr("INTERVAL 1 MONTH"))).alias("_month"))
    table = spine.join(monthly, "_month", "left").select(
        (F.year("_month") * 100 + F.month("_month")).cast("int").alias("MonthYearKey"),
        F.coalesce(F.col("_net"), F.lit(0)).cast("double").alias("NetRevenue"),
        F.coalesce(F.col("_orders"), F.lit(0)).cast("long").alias("Orders"),
        F.coalesce(F.col("_returns"), F.lit(0)).cast("long").alias("Returns"),
    )
    return table.select(
        "*",
        _change("NetRevenue").alias("NetRevenueChangePct"),
        _change("Orders").alias("OrdersChangePct"),
        _change("Returns").alias("ReturnsChangePct"),
    )


def kpi_orders_by_hour(fact_sales: DataFrame, dim_customer: DataFrame | None = None,
                       segment: str | None = None, country: str | None = None) -> DataFrame:
    """Distinct sales orders per hour of day, optionally for one segment or country."""
    facts = filter_facts(fact_sales, ["InvoiceNo", "Hour"], dim_customer, segment, country)
    return facts.groupBy("Hour").agg(F.count_distinct("InvoiceNo").alias("Orders"))


def net_revenue_by_country(fact_sales: DataFrame, fact_returns: DataFrame,
                           dim_customer: DataFrame, segment: str | None = None) -> DataFrame:
    """Net revenue by the customer's home country, ranked; guests fall under Unknown.

    ``segment`` keeps only that segment's customers, as the campaign view does.
    """
    facts = _tagged_facts(fact_sales, fact_returns)
    per_customer = facts.groupBy("CustomerID").agg(
        F.sum(F.when(F.col("_sale"), _money()).otherwise(-_money())).alias("_net"))
    if segment is None:
        joined = per_customer.join(dim_customer.select("CustomerID", "Country"), "CustomerID", "left")
    else:
        members = dim_customer.filter(F.col("Segment") == segment).select("CustomerID", "Country")
        joined = per_customer.join(members, "CustomerID")
    per_country = joined.groupBy("Country").agg(F.sum("_net").cast("double").alias("NetRevenue"))
    w = Window.orderBy(F.col("NetRevenue").desc(), F.col("Country").asc_nulls_last())
    return per_country.select(F.row_number().over(w).cast("int").alias("Rank"), "Country", "NetRevenue")


def daily_revenue_orders(fact_sales: DataFrame, fact_returns: DataFrame, dim_date: DataFrame,
                         dim_customer: DataFrame | None = None, segment: str | None = None,
                         country: str | None = None) -> DataFrame:
    """Net revenue and distinct sales orders per day that has a fact row.

    Optionally for one segment or country. The date dimension covers one calendar span (a few hundred days per year
    of data), so it is broadcast.
    """
    facts = filter_facts(_tagged_facts(fact_sales, fact_returns), ["InvoiceNo", "_sale", "DateKey"],
                         dim_customer, segment, country)
    sale = F.col("_sale")
    daily = _invoice_totals(facts, "DateKey").groupBy("DateKey").agg(
        F.sum(F.when(sale, F.col("_rev")).otherwise(-F.col("_rev"))).cast("double").alias("NetRevenue"),
        F.count(F.when(sale, F.lit(1))).alias("Orders"),
    )
    dates = F.broadcast(dim_date.select("DateKey", "Date"))
    return daily.join(dates, "DateKey", "left").select("DateKey", "Date", "NetRevenue", "Orders")


def _per_invoice(facts: DataFrame) -> DataFrame:
    return facts.groupBy("CustomerID", "InvoiceNo").agg(
        F.sum(_money()).alias("_rev"), F.sum("Quantity").alias("_qty"))


def segment_profiles(dim_customer: DataFrame, fact_sales: DataFrame) -> DataFrame:
    """Size, share, mean recency, frequency and spend, and order value per scored segment."""
    scored = dim_customer.filter(F.col("Segment") != UNKNOWN)
    sizes = scored.groupBy("Segment").agg(
        F.count(F.lit(1)).alias("Customers"),
        F.avg("Recency").alias("AvgRecency"),
        F.avg("Frequency").alias("AvgFrequency"),
        F.avg("Monetary").alias("AvgMonetary"),
    )
    # Guests are never scored, so their invoices are dropped before the join.
    invoices = _per_invoice(fact_sales.filter(F.col("CustomerID") != GUEST)).join(
        scored.select("CustomerID", "Segment"), "CustomerID")
    values = invoices.groupBy("Segment").agg(
        F.sum("_rev").alias("_rev"), F.count_distinct("InvoiceNo").alias("_orders"))
    total = F.sum("Customers").over(Window.partitionBy())
    return sizes.join(values, "Segment", "left").select(
        "Segment", "Customers",
        (F.col("Customers") * 100.0 / total).alias("CustomerSharePct"),
        "AvgRecency", "AvgFrequency", "AvgMonetary",
        F.try_divide(F.col("_rev").cast("double"), F.col("_orders").cast("double")).alias("AvgOrderValue"),
    )


def campaign_brief(dim_customer: DataFrame, dim_segment: DataFrame, fact_sales: DataFrame,
                   fact_returns: DataFrame, segment: str = "Champions") -> DataFrame:
    """One-row brief of a segment: text, size, net revenue, order value, return rates, recency."""
    members = dim_customer.filter(F.col("Segment") == segment)
    facts = _tagged_facts(fact_sales, fact_returns)
    if segment != UNKNOWN:
        facts = facts.filter(F.col("CustomerID") != GUEST)
    per_invoice = facts.groupBy("CustomerID", "InvoiceNo", "_sale").agg(
        F.sum(_money()).alias("_rev"), F.sum("Quantity").alias("_qty"))
    mine = per_invoice.join(members.select("CustomerID"), "CustomerID", "left_semi")
    text = dim_segment.filter(F.col("Segment") == segment).select("Description", "RecommendedAction")
    # Members, their invoices and the catalogue text, stacked and folded into one row.
    stacked = (members.select("CustomerID", "Recency", F.lit("member").alias("_kind"))
               .unionByName(mine.withColumn("_kind", F.lit("invoice")), allowMissingColumns=True)
               .unionByName(text.withColumn("_kind", F.lit("text")), allowMissingColumns=True))
    member, invoice, sale = F.col("_kind") == "member", F.col("_kind") == "invoice", F.col("_sale")
    row = stacked.agg(
        F.count(F.when(member, F.lit(1))).alias("Customers"),
        F.avg(F.when(member, F.col("Recency"))).alias("AvgRecency"),
        F.coalesce(F.sum(F.when(invoice & sale, F.col("_rev"))), F.lit(0)).alias("_gross"),
        F.coalesce(F.sum(F.when(invoice & ~sale, F.col("_rev"))), F.lit(0)).alias("_back"),
        F.coalesce(F.sum(F.when(invoice & sale, F.col("_qty"))), F.lit(0)).alias("_sold"),
        F.coalesce(F.sum(F.when(invoice & ~sale, F.col("_qty"))), F.lit(0)).alias("_returned"),
        F.count_distinct(F.when(invoice & sale, F.col("InvoiceNo"))).alias("_orders"),
        F.count_distinct(F.when(invoice & ~sale, F.col("InvoiceNo"))).alias("_return_invoices"),
        F.max(F.when(F.col("_kind") == "text", F.col("Description"))).alias("Description"),
        F.max(F.when(F.col("_kind") == "text", F.col("RecommendedAction"))).alias("RecommendedAction"),
    )

    def ratio(a: str, b: str) -> Column:
        return F.try_divide(F.col(a).cast("double"), F.col(b).cast("double"))

    return row.select(
        F.lit(segment).alias("Segment"), "Description", "RecommendedAction", "Customers",
        (F.col("_gross") - F.col("_back")).cast("double").alias("NetRevenue"),
        ratio("_gross", "_orders").alias("AvgOrderValue"),
        ratio("_back", "_gross").alias("ReturnRateValue"),
        ratio("_returned", "_sold").alias("ReturnRateUnits"),
        ratio("_return_invoices", "_orders").alias("ReturnRateOrders"),
        "AvgRecency",
    )


def segment_top_products(fact_sales: DataFrame, dim_customer: DataFrame, dim_product: DataFrame,
                         segment: str = "Champions", n: int = 10) -> DataFrame:
    """The ``n`` stock codes with the highest sales revenue in one segment."""
    members = dim_customer.filter(F.col("Segment") == segment).select("CustomerID")
    if segment != UNKNOWN:
        fact_sales = fact_sales.filter(F.col("CustomerID") != GUEST)
    per_customer = fact_sales.groupBy("CustomerID", "StockCode").agg(
        F.sum(_money()).alias("_rev"), F.sum("Quantity").alias("_qty"))
    mine = per_customer.join(members, "CustomerID", "left_semi")
    per_code = mine.groupBy("StockCode").agg(F.sum("_rev").alias("_rev"), F.sum("_qty").alias("_qty"))
    # Distributed top-n: each task keeps n rows before the final merge.
    top = per_code.orderBy(F.col("_rev").desc(), F.col("StockCode").asc()).limit(n)
    w = Window.orderBy(F.col("_rev").desc(), F.col("StockCode").asc())
    top = top.withColumn("Rank", F.row_number().over(w).cast("int"))
    named = top.join(dim_product.select("StockCode", "Description", "ProductType"), "StockCode", "left")
    return named.select(
        "Rank", "StockCode", "Description", "ProductType",
        F.col("_rev").cast("double").alias("Revenue"), F.col("_qty").cast("long").alias("Quantity"))


def segment_country_top_products(fact_sales: DataFrame, dim_customer: DataFrame, dim_product: DataFrame,
                                 segment: str | None = None, country: str | None = None,
                                 n: int = 10) -> DataFrame:
    """The ``n`` best-selling stock codes of each segment in each home country.

    ``segment`` and ``country`` narrow the result to one of each. Guests count as
    one customer of segment and country Unknown.
    """
    members = dim_customer.select("CustomerID", "Segment", "Country")
    for column, wanted in (("Segment", segment), ("Country", country)):
        if wanted is not None:
            members = members.filter(F.col(column) == wanted)
    per_customer = fact_sales.groupBy("CustomerID", "StockCode").agg(
        F.sum(_money()).alias("_rev"), F.sum("Quantity").alias("_qty"))
    codes = per_customer.join(members, "CustomerID").groupBy("Country", "Segment", "StockCode").agg(
        F.sum("_rev").alias("_rev"), F.sum("_qty").alias("_qty"))
    best = Window.partitionBy("Country", "Segment").orderBy(F.col("_rev").desc(), "StockCode")
    top = codes.withColumn("Rank", F.row_number().over(best)).filter(F.col("Rank") <= n)
    return top.join(dim_product.select("StockCode", "Description", "ProductType"), "StockCode", "left").select(
        "Country", "Segment", "Rank", "StockCode", "Description", "ProductType",
        F.col("_rev").cast("double").alias("Revenue"), F.col("_qty").cast("long").alias("Quantity"))


def _facts_sql() -> str:
    from tillroll.operators.model import FACT_RETURNS_SQL, FACT_SALES_SQL

    return (f"SELECT *, true AS sale FROM ({FACT_SALES_SQL}) AS s "
            f"UNION ALL SELECT *, false AS sale FROM ({FACT_RETURNS_SQL}) AS r")


# Reference SQL (DuckDB) over views retail_lines and country_codes.
KPI_TOTALS_SQL = f"""
WITH f AS ({_facts_sql()})
SELECT CAST(coalesce(sum(CAST(Revenue AS DECIMAL(38,2))) FILTER (WHERE sale), 0) AS DOUBLE) AS GrossRevenue,
       CAST(coalesce(sum(CAST(Revenue AS DECIMAL(38,2))) FILTER (WHERE NOT sale), 0) AS DOUBLE) AS ReturnsRevenue,
       CAST(coalesce(sum(CAST(Revenue AS DECIMAL(38,2))) FILTER (WHERE sale), 0)
          - coalesce(sum(CAST(Revenue AS DECIMAL(38,2))) FILTER (WHERE NOT sale), 0) AS DOUBLE) AS NetRevenue,
       count(DISTINCT InvoiceNo) FILTER (WHERE sale) AS Orders,
       count(DISTINCT InvoiceNo) FILTER (WHERE NOT sale) AS Returns
FROM f
"""

KPI_ORDERS_BY_HOUR_SQL = f"""
WITH f AS ({_facts_sql()})
SELECT Hour, count(DISTINCT InvoiceNo) AS Orders FROM f WHERE sale GROUP BY Hour
"""

DAILY_REVENUE_ORDERS_SQL = f"""
WITH f AS ({_facts_sql()})
SELECT DateKey, strptime(CAST(DateKey AS VARCHAR), '%Y%m%d')::DATE AS Date,
       CAST(sum(CASE WHEN sale THEN CAST(Revenue AS DECIMAL(38,2))
                     ELSE -CAST(Revenue AS DECIMAL(38,2)) END) AS DOUBLE) AS NetRevenue,
       count(DISTINCT InvoiceNo) FILTER (WHERE sale) AS Orders
FROM f GROUP BY DateKey
"""

KPI_MONTH_OVER_MONTH_SQL = f"""
WITH f AS ({_facts_sql()}),
m AS (
  SELECT DateKey // 100 AS mk,
         sum(CASE WHEN sale THEN CAST(Revenue AS DECIMAL(38,2))
                  ELSE -CAST(Revenue AS DECIMAL(38,2)) END) AS net,
         count(DISTINCT InvoiceNo) FILTER (WHERE sale) AS orders,
         count(DISTINCT InvoiceNo) FILTER (WHERE NOT sale) AS rets
  FROM f GROUP BY ALL),
s AS (
  SELECT CAST(year(d) * 100 + month(d) AS INT) AS MonthYearKey
  FROM generate_series(
    (SELECT strptime(CAST(min(mk) AS VARCHAR), '%Y%m') FROM m),
    (SELECT strptime(CAST(max(mk) AS VARCHAR), '%Y%m') FROM m), INTERVAL 1 MONTH) AS t(d)),
t AS (
  SELECT MonthYearKey, CAST(coalesce(net, 0) AS DOUBLE) AS NetRevenue,
         CAST(coalesce(orders, 0) AS BIGINT) AS Orders, CAST(coalesce(rets, 0) AS BIGINT) AS Returns
  FROM s LEFT JOIN m ON m.mk = s.MonthYearKey)
SELECT *,
  100.0 * (NetRevenue - lag(NetRevenue) OVER w) / nullif(lag(NetRevenue) OVER w, 0) AS NetRevenueChangePct,
  100.0 * (Orders - lag(Orders) OVER w) / nullif(lag(Orders) OVER w, 0) AS OrdersChangePct,
  100.0 * (Returns - lag(Returns) OVER w) / nullif(lag(Returns) OVER w, 0) AS ReturnsChangePct
FROM t WINDOW w AS (ORDER BY MonthYearKey)
"""


def _net_by_country_sql(segment: str | None = None) -> str:
    from tillroll.operators.model import DIM_CUSTOMER_SQL

    where = "" if segment is None else "WHERE d.Segment = '" + segment.replace("'", "''") + "'"
    return f"""
WITH f AS ({_facts_sql()}), d AS ({DIM_CUSTOMER_SQL}),
c AS (
  SELECT d.Country,
         CAST(sum(CASE WHEN sale THEN CAST(Revenue AS DECIMAL(38,2))
                       ELSE -CAST(Revenue AS DECIMAL(38,2)) END) AS DOUBLE) AS NetRevenue
  FROM f LEFT JOIN d USING (CustomerID) {where} GROUP BY d.Country)
SELECT CAST(row_number() OVER (ORDER BY NetRevenue DESC, Country ASC NULLS LAST) AS INT) AS Rank,
       Country, NetRevenue
FROM c
"""


NET_REVENUE_BY_COUNTRY_SQL = _net_by_country_sql()
SEGMENT_NET_REVENUE_BY_COUNTRY_SQL = _net_by_country_sql("Champions")


def _star_sql() -> str:
    from tillroll.operators.model import DIM_CUSTOMER_SQL

    return f"WITH f AS ({_facts_sql()}), d AS ({DIM_CUSTOMER_SQL})"


SEGMENT_PROFILES_SQL = f"""
{_star_sql()},
s AS (SELECT Segment, count(*) AS Customers, avg(Recency) AS AvgRecency, avg(Frequency) AS AvgFrequency,
             avg(Monetary) AS AvgMonetary FROM d WHERE Segment <> 'Unknown' GROUP BY Segment),
v AS (SELECT d.Segment, sum(CAST(f.Revenue AS DECIMAL(38,2))) AS rev, count(DISTINCT f.InvoiceNo) AS o
      FROM f JOIN d USING (CustomerID) WHERE f.sale AND d.Segment <> 'Unknown' GROUP BY d.Segment)
SELECT s.Segment, Customers, 100.0 * Customers / sum(Customers) OVER () AS CustomerSharePct,
       AvgRecency, AvgFrequency, AvgMonetary, CAST(rev AS DOUBLE) / o AS AvgOrderValue
FROM s LEFT JOIN v USING (Segment)
"""


def campaign_brief_sql(segment: str = "Champions") -> str:
    from tillroll.functions.segments import SEGMENT_TEXTS

    desc, action = SEGMENT_TEXTS[segment]
    q = segment.replace("'", "''")
    return f"""
{_star_sql()},
m AS (SELECT CustomerID, Recency FROM d WHERE Segment = '{q}'),
x AS (SELECT f.* FROM f WHERE CustomerID IN (SELECT CustomerID FROM m)),
a AS (SELECT coalesce(sum(CAST(Revenue AS DECIMAL(38,2))) FILTER (WHERE sale), 0) AS g,
             coalesce(sum(CAST(Revenue AS DECIMAL(38,2))) FILTER (WHERE NOT sale), 0) AS r,
             coalesce(sum(Quantity) FILTER (WHERE sale), 0) AS sq,
             coalesce(sum(Quantity) FILTER (WHERE NOT sale), 0) AS rq,
             count(DISTINCT InvoiceNo) FILTER (WHERE sale) AS so,
             count(DISTINCT InvoiceNo) FILTER (WHERE NOT sale) AS ro FROM x)
SELECT '{q}' AS Segment, '{desc.replace("'", "''")}' AS Description,
       '{action.replace("'", "''")}' AS RecommendedAction,
       (SELECT count(*) FROM m) AS Customers, CAST(g - r AS DOUBLE) AS NetRevenue,
       CAST(g AS DOUBLE) / nullif(so, 0) AS AvgOrderValue, CAST(r AS DOUBLE) / nullif(CAST(g AS DOUBLE), 0) AS ReturnRateValue,
       CAST(rq AS DOUBLE) / nullif(sq, 0) AS ReturnRateUnits, CAST(ro AS DOUBLE) / nullif(so, 0) AS ReturnRateOrders,
       (SELECT avg(Recency) FROM m) AS AvgRecency
FROM a
"""


CAMPAIGN_BRIEF_SQL = campaign_brief_sql()


def _segment_top_products_sql(segment: str = "Champions", n: int = 10) -> str:
    from tillroll.operators.model import DIM_PRODUCT_SQL

    q = segment.replace("'", "''")
    return f"""
{_star_sql()}, p AS ({DIM_PRODUCT_SQL}),
t AS (SELECT StockCode, sum(CAST(Revenue AS DECIMAL(38,2))) AS rev, sum(Quantity) AS qty
      FROM f WHERE sale AND CustomerID IN (SELECT CustomerID FROM d WHERE Segment = '{q}')
      GROUP BY StockCode QUALIFY row_number() OVER (ORDER BY rev DESC, StockCode) <= {n})
SELECT CAST(row_number() OVER (ORDER BY rev DESC, t.StockCode) AS INT) AS Rank, t.StockCode,
       p.Description, p.ProductType, CAST(rev AS DOUBLE) AS Revenue, CAST(qty AS BIGINT) AS Quantity
FROM t LEFT JOIN p USING (StockCode)
"""


SEGMENT_TOP_PRODUCTS_SQL = _segment_top_products_sql()


def _segment_country_top_products_sql() -> str:
    from tillroll.operators.model import DIM_CUSTOMER_SQL, DIM_PRODUCT_SQL, FACT_SALES_SQL

    return f"""
WITH g AS (SELECT c.Country, c.Segment, f.StockCode, sum(f.Revenue::DECIMAL(38,2)) AS rev,
                  sum(f.Quantity)::BIGINT AS Quantity
           FROM ({FACT_SALES_SQL}) AS f JOIN ({DIM_CUSTOMER_SQL}) AS c USING (CustomerID) GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY Country, Segment ORDER BY rev DESC, StockCode) AS Rank FROM g)
SELECT Country, Segment, Rank, StockCode, Description, ProductType, rev::DOUBLE AS Revenue, Quantity
FROM r LEFT JOIN ({DIM_PRODUCT_SQL}) AS p USING (StockCode) WHERE Rank <= 10
"""


SEGMENT_COUNTRY_TOP_PRODUCTS_SQL = _segment_country_top_products_sql()
