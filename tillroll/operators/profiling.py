"""Profiling and exploratory reports over the raw log and the clean sales.

Three inputs recur: the raw log as loaded; its distinct rows (all eight
columns equal, nulls equal, kept once, stock code as written); and clean sale
lines. Every report is a handful of aggregates, computed in one pass where
possible; only report rows reach the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import (
    AUDITED_SERVICE_CODES, line_value, round_even, safe_pct)
from tillroll.functions.ranking import with_running_sum
from tillroll.functions.stats import (
    box_stats, capped_histogram, exact_quantiles, histogram, quantile_columns, summary_stats)
from tillroll.operators.cleaning import dedupe_lines, filter_valid_lines, label_transactions

WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def _count_if(cond: Column) -> Column:
    return F.coalesce(F.sum(F.when(cond, 1).otherwise(0)), F.lit(0)).cast("long")


def sales_as_written(distinct_rows: DataFrame) -> DataFrame:
    """Clean sale lines with the stock code exactly as written in the log."""
    lines = label_transactions(filter_valid_lines(distinct_rows))
    return lines.filter(F.col("TransactionType") == "Sale")


# ---- raw log --------------------------------------------------------------


def table_overview(raw: DataFrame) -> DataFrame:
    """Per column: position, Spark SQL type, non-null count and the table's row count."""
    fields = raw.schema.fields
    row = raw.agg(F.count(F.lit(1)).alias("_rows"),
                  *[F.count(F.col(f.name)).alias(f"_nn{i}") for i, f in enumerate(fields)])
    stacked = F.explode(F.array(*[
        F.struct(F.lit(f.name).alias("ColumnName"), F.lit(i + 1).alias("Position"),
                 F.lit(f.dataType.simpleString().lower()).alias("DataType"),
                 F.col(f"_nn{i}").alias("NonNull"))
        for i, f in enumerate(fields)]))
    return row.select(stacked.alias("c"), "_rows").select(
        "c.ColumnName", "c.Position", "c.DataType", F.col("c.NonNull").cast("long").alias("NonNull"),
        F.col("_rows").cast("long").alias("Rows"))


def null_profile(raw: DataFrame) -> DataFrame:
    """Per column: null count and percentage of rows (2 decimals)."""
    names = raw.columns
    row = raw.agg(F.count(F.lit(1)).alias("_rows"),
                  *[_count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(names)])
    stacked = F.explode(F.array(*[
        F.struct(F.lit(c).alias("ColumnName"), F.col(f"_n{i}").alias("Nulls"))
        for i, c in enumerate(names)]))
    return row.select(stacked.alias("c"), "_rows").select(
        "c.ColumnName", "c.Nulls", round_even(safe_pct(F.col("c.Nulls"), F.col("_rows")), 2).alias("NullPct"))


def describe_columns(raw: DataFrame, columns=("Quantity", "UnitPrice", "CustomerID")) -> DataFrame:
    """Count, mean, sample std, min, quartiles and max of numeric columns."""
    stacked = raw.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("Metric"), F.col(c).cast("double").alias("v")) for c in columns
    ])).alias("x")).select("x.Metric", "x.v")
    moments = stacked.groupBy("Metric").agg(
        F.count("v").alias("Count"), F.avg("v").alias("Mean"), F.stddev_samp("v").alias("Std"),
        F.min("v").alias("Min"), F.max("v").alias("Max"))
    quarts = quantile_columns(exact_quantiles(stacked, "v", [0.25, 0.5, 0.75], "Metric"),
                              {0.25: "P25", 0.5: "P50", 0.75: "P75"}, "Metric")
    names = F.broadcast(raw.sparkSession.createDataFrame([(c,) for c in columns], "Metric string"))
    out = names.join(moments, "Metric", "left").join(quarts, "Metric", "left")
    return out.select(
        "Metric", F.coalesce(F.col("Count"), F.lit(0)).cast("long").alias("Count"), "Mean",
        F.when(F.col("Count") >= 2, F.col("Std")).alias("Std"), "Min", "P25", "P50", "P75", "Max")


def duplicate_report(raw: DataFrame) -> DataFrame:
    """Rows before and after removing exact copies, surplus copies and their share."""
    before = raw.select(F.count(F.lit(1))).scalar()
    after = dedupe_lines(raw).agg(F.count(F.lit(1)).alias("RowsAfter"))
    return after.select(
        before.cast("long").alias("RowsBefore"), F.col("RowsAfter").cast("long"),
        (before - F.col("RowsAfter")).cast("long").alias("Duplicates"),
        round_even(safe_pct(before - F.col("RowsAfter"), before), 2).alias("DuplicatePct"))


def invoice_customer_conflicts(raw: DataFrame) -> DataFrame:
    """Distinct invoices and those whose lines carry more than one customer number."""
    per_invoice = raw.groupBy("InvoiceNo").agg(F.count_distinct("CustomerID").alias("_c"))
    return per_invoice.agg(
        F.count("InvoiceNo").alias("Invoices"), _count_if(F.col("_c") > 1).alias("ConflictingInvoices")
    ).withColumn("AnyConflict", F.col("ConflictingInvoices") > 0)


# ---- distinct rows --------------------------------------------------------


def negative_quantity_breakdown(distinct_rows: DataFrame) -> DataFrame:
    """Negative-quantity rows split into credit notes and other cases."""
    neg = F.col("Quantity") < 0
    c_inv = F.coalesce(F.col("InvoiceNo").startswith("C"), F.lit(False))
    row = distinct_rows.agg(
        F.count(F.lit(1)).alias("_rows"), _count_if(neg).alias("NegativeRows"),
        _count_if(neg & c_inv).alias("NegativeC"), _count_if(neg & ~c_inv).alias("NegativeOther"),
        _count_if(neg & ~c_inv & F.col("CustomerID").isNull()).alias("_other_guest"),
        _count_if(F.col("Quantity") > 0).alias("PositiveRows"))
    return row.select(
        "NegativeRows", round_even(safe_pct(F.col("NegativeRows"), F.col("_rows")), 2).alias("NegativePct"),
        "NegativeC", "NegativeOther",
        round_even(safe_pct(F.col("_other_guest"), F.col("NegativeOther")), 2).alias("OtherNoCustomerPct"),
        "PositiveRows")


def units_per_order(distinct_rows: DataFrame, bins: int = 50) -> DataFrame:
    """50-bin histogram of units per invoice (positive quantities), capped at p99."""
    return capped_histogram(_units_per_invoice(distinct_rows), "_units", bins, 0.99, "Invoices")


def _units_per_invoice(distinct_rows: DataFrame) -> DataFrame:
    return (distinct_rows.filter(F.col("Quantity") > 0).groupBy("InvoiceNo")
            .agg(F.sum("Quantity").alias("_units")))


def units_per_order_summary(distinct_rows: DataFrame) -> DataFrame:
    """Count, mean, std, min, quartiles and max of units per invoice (1 decimal)."""
    return summary_stats(_units_per_invoice(distinct_rows), "_units", 1)


def unit_price_summary(distinct_rows: DataFrame) -> DataFrame:
    """Summary of unit prices of ordinary sale lines, positive quantity and price (2 decimals)."""
    lines = distinct_rows.filter((F.col("Quantity") > 0) & (F.col("UnitPrice") > 0))
    return summary_stats(lines, "UnitPrice", 2)


def order_value_summary(sales: DataFrame) -> DataFrame:
    """Summary of order values (exact sum per invoice) over clean sales (2 decimals)."""
    return summary_stats(_order_values(sales), "_value", 2)


def price_anomalies(distinct_rows: DataFrame) -> DataFrame:
    """Positive-quantity rows with negative, zero and positive price."""
    pos = distinct_rows.filter(F.col("Quantity") > 0)
    p = F.col("UnitPrice")
    return pos.agg(_count_if(p < 0).alias("NegativePrice"), _count_if(p == 0).alias("ZeroPrice"),
                   _count_if(p > 0).alias("PositivePrice"))


def adjustment_invoices(distinct_rows: DataFrame) -> DataFrame:
    """Rows whose invoice number starts with an upper-case A."""
    return distinct_rows.filter(F.col("InvoiceNo").startswith("A"))


def unit_price_distribution(distinct_rows: DataFrame, top: int = 19) -> DataFrame:
    """Ordinary sale lines per one-pound price bin 0..19; 19 holds every price from 19 up."""
    lines = distinct_rows.filter((F.col("Quantity") > 0) & (F.col("UnitPrice") > 0))
    counts = lines.groupBy(F.least(F.floor("UnitPrice"), F.lit(top)).cast("int").alias("Bin")).agg(
        F.count(F.lit(1)).alias("_n"))
    spine = distinct_rows.sparkSession.range(0, top + 1).select(F.col("id").cast("int").alias("Bin"))
    return spine.join(F.broadcast(counts), "Bin", "left").select(
        "Bin", F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias("Lines"))


def guest_order_share(distinct_rows: DataFrame) -> DataFrame:
    """Share of all invoices that hold a positive guest purchase line."""
    guest = (F.col("CustomerID").isNull() & (F.col("Quantity") > 0) & (F.col("UnitPrice") > 0))
    row = distinct_rows.agg(
        F.count_distinct(F.when(guest, F.col("InvoiceNo"))).alias("GuestInvoices"),
        F.count_distinct("InvoiceNo").alias("AllInvoices"))
    return row.withColumn(
        "GuestOrderPct", round_even(safe_pct(F.col("GuestInvoices"), F.col("AllInvoices")), 2))


def missing_customer_by_month(distinct_rows: DataFrame) -> DataFrame:
    """Per calendar month: rows and the percentage without a customer number."""
    return distinct_rows.groupBy(F.trunc("InvoiceDate", "month").alias("Month")).agg(
        F.count(F.lit(1)).alias("Lines"),
        safe_pct(_count_if(F.col("CustomerID").isNull()), F.count(F.lit(1))).alias("MissingPct"))


def returns_summary(distinct_rows: DataFrame) -> DataFrame:
    """Credit-note invoices, lines and value, and value as a share of sold value."""
    c_inv = F.coalesce(F.col("InvoiceNo").startswith("C"), F.lit(False))
    returned = F.abs(F.col("Quantity")).cast("decimal(20,0)") * F.col("UnitPrice")
    row = distinct_rows.agg(
        F.count_distinct(F.when(c_inv, F.col("InvoiceNo"))).alias("ReturnInvoices"),
        _count_if(c_inv).alias("ReturnLines"),
        F.coalesce(F.sum(F.when(c_inv, returned)), F.lit(0)).alias("_ret"),
        F.coalesce(F.sum(F.when(~c_inv & (F.col("Quantity") > 0), line_value())), F.lit(0)).alias("_sold"))
    return row.select(
        "ReturnInvoices", "ReturnLines", F.col("_ret").cast("double").alias("ReturnValue"),
        F.col("_sold").cast("double").alias("SoldValue"),
        safe_pct(F.col("_ret"), F.col("_sold")).alias("ReturnValuePct"))


def _top_by(df: DataFrame, key: str, value: str, n: int) -> DataFrame:
    """Global top-n with ranks: each task keeps n rows before the final merge."""
    order = [F.col(value).desc(), F.col(key).asc()]
    top = df.orderBy(*order).limit(n)
    return top.withColumn("Rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_returned_products(distinct_rows: DataFrame, n: int = 10) -> DataFrame:
    """Descriptions with the highest returned value on credit notes."""
    c_inv = F.coalesce(F.col("InvoiceNo").startswith("C"), F.lit(False))
    returned = F.abs(F.col("Quantity")).cast("decimal(20,0)") * F.col("UnitPrice")
    per = distinct_rows.filter(c_inv & F.col("Description").isNotNull()).groupBy("Description").agg(
        F.sum(returned).alias("_v"))
    return _top_by(per, "Description", "_v", n).select(
        "Rank", "Description", F.col("_v").cast("double").alias("ReturnedValue"))


def service_code_audit(distinct_rows: DataFrame, codes=tuple(AUDITED_SERVICE_CODES)) -> DataFrame:
    """Per listed service code (upper-cased, not trimmed): rows and first description."""
    code = F.upper(F.col("StockCode"))
    rows = distinct_rows.filter(code.isin(list(codes))).withColumn("Code", code)
    described = F.col("Description").isNotNull()
    return rows.groupBy("Code").agg(
        F.count(F.lit(1)).alias("Lines"),
        F.min_by(F.when(described, F.col("Description")),
                 F.when(described, F.struct(F.col("InvoiceDate"), F.col("Description")))).alias("FirstDescription"))


def description_conflicts(distinct_rows: DataFrame) -> DataFrame:
    """Upper-cased codes and those carrying more than one distinct description."""
    per = (distinct_rows.filter(F.col("Description").isNotNull())
           .groupBy(F.upper(F.col("StockCode")).alias("Code"))
           .agg(F.count_distinct("Description").alias("_d")))
    return per.agg(F.count("Code").alias("Codes"), _count_if(F.col("_d") > 1).alias("ConflictingCodes"))


# ---- clean sales ----------------------------------------------------------


def sales_overview(sales_written: DataFrame) -> DataFrame:
    """Lines, orders, products (as written), customers, countries, dates and revenue.

    Each distinct count reads its own column only; counted together, every line would be shuffled
    once for each of them.
    """
    totals = sales_written.agg(
        F.count(F.lit(1)).alias("Lines"), F.min("InvoiceDate").alias("FirstDate"),
        F.max("InvoiceDate").alias("LastDate"), F.sum(line_value()).cast("double").alias("Revenue"))
    for column, name in (("InvoiceNo", "Orders"), ("StockCode", "Products"), ("CustomerID", "Customers"),
                         ("Country", "Countries")):
        totals = totals.unionByName(sales_written.agg(F.count_distinct(column).alias(name)),
                                    allowMissingColumns=True)
    return totals.agg(*[F.max(c).alias(c) for c in (
        "Lines", "Orders", "Products", "Customers", "Countries", "FirstDate", "LastDate", "Revenue")])


def top_products(sales: DataFrame, n: int = 10) -> DataFrame:
    """Descriptions with the highest sales revenue, service lines included."""
    per = sales.filter(F.col("Description").isNotNull()).groupBy("Description").agg(
        F.sum(line_value()).alias("_v"))
    return _top_by(per, "Description", "_v", n).select(
        "Rank", "Description", F.col("_v").cast("double").alias("Revenue"))


def monthly_revenue(sales: DataFrame) -> DataFrame:
    """Revenue and orders per month over the whole span, empty months as zero."""
    per = sales.groupBy(F.trunc("InvoiceDate", "month").alias("Month")).agg(
        F.sum(line_value()).alias("_v"), F.count_distinct("InvoiceNo").alias("_o"))
    spine = per.agg(F.min("Month").alias("a"), F.max("Month").alias("b")).select(
        F.explode(F.sequence("a", "b", F.expr("INTERVAL 1 MONTH"))).alias("Month"))
    return spine.join(per, "Month", "left").select(
        "Month", F.coalesce(F.col("_v"), F.lit(0)).cast("double").alias("Revenue"),
        F.coalesce(F.col("_o"), F.lit(0)).cast("long").alias("Orders"))


def orders_by_weekday(sales: DataFrame) -> DataFrame:
    """Distinct orders per weekday, Monday (1) to Sunday (7), zero-filled."""
    per = sales.groupBy((F.weekday("InvoiceDate") + 1).alias("DayOfWeek")).agg(
        F.count_distinct("InvoiceNo").alias("_o"))
    days = sales.sparkSession.createDataFrame(
        [(i + 1, d) for i, d in enumerate(WEEKDAYS)], "DayOfWeek int, DayName string")
    return days.join(F.broadcast(per), "DayOfWeek", "left").select(
        "DayOfWeek", "DayName", F.coalesce(F.col("_o"), F.lit(0)).cast("long").alias("Orders"))


def orders_by_hour(sales: DataFrame) -> DataFrame:
    """Distinct orders per hour of day that has sales."""
    return sales.groupBy(F.hour("InvoiceDate").cast("int").alias("Hour")).agg(
        F.count_distinct("InvoiceNo").alias("Orders"))


def _orders_per_customer(sales: DataFrame) -> DataFrame:
    return (sales.filter(F.col("CustomerID").isNotNull()).groupBy("CustomerID")
            .agg(F.count_distinct("InvoiceNo").alias("_orders")))


def repeat_buyers(sales: DataFrame) -> DataFrame:
    """Identified customers with one order and with more, and their shares."""
    per = _orders_per_customer(sales)
    row = per.agg(_count_if(F.col("_orders") == 1).alias("one"),
                  _count_if(F.col("_orders") > 1).alias("many"), F.count(F.lit(1)).alias("all"))
    return row.select(F.explode(F.array(
        F.struct(F.lit("One-time").alias("BuyerType"), F.col("one").alias("Customers"),
                 safe_pct(F.col("one"), F.col("all")).alias("SharePct")),
        F.struct(F.lit("Repeat").alias("BuyerType"), F.col("many").alias("Customers"),
                 safe_pct(F.col("many"), F.col("all")).alias("SharePct")),
    )).alias("r")).select("r.BuyerType", F.col("r.Customers").cast("long").alias("Customers"), "r.SharePct")


def orders_per_customer(sales: DataFrame, bins: int = 30) -> DataFrame:
    """30-bin histogram of orders per identified customer, capped at p99."""
    return capped_histogram(_orders_per_customer(sales), "_orders", bins, 0.99, "Customers")


def _order_values(sales: DataFrame) -> DataFrame:
    return sales.groupBy("InvoiceNo").agg(F.sum(line_value()).cast("double").alias("_value"))


def order_value_distribution(sales: DataFrame, bins: int = 40) -> DataFrame:
    """40-bin histogram of order values capped at p99, with the uncapped summary."""
    values = _order_values(sales).checkpoint(eager=True)
    q = quantile_columns(exact_quantiles(values, "_value", [0.5, 0.99]),
                         {0.5: "_median", 0.99: "_p99"}).first()
    summary = values.agg(F.avg("_value").alias("m"), F.min("_value").alias("lo"),
                         F.max("_value").alias("hi")).first()
    hist = histogram(values, "_value", bins, summary["lo"], q["_p99"], "Orders")

    def two(x):
        return round_even(F.lit(x).cast("double"), 2)

    return hist.select("*", two(summary["m"]).alias("Mean"), two(q["_median"]).alias("Median"),
                       two(q["_p99"]).alias("P99"), two(summary["hi"]).alias("Max"))


def outlier_box_stats(sales: DataFrame) -> DataFrame:
    """Quartiles, whiskers and outlier counts for quantity, unit price and line revenue."""
    stacked = sales.select(F.explode(F.array(
        F.struct(F.lit("Quantity").alias("Metric"), F.col("Quantity").cast("double").alias("v")),
        F.struct(F.lit("UnitPrice").alias("Metric"), F.col("UnitPrice").cast("double").alias("v")),
        F.struct(F.lit("Revenue").alias("Metric"), line_value().cast("double").alias("v")),
    )).alias("x")).select("x.Metric", "x.v")
    return box_stats(stacked, "v", "Metric")


def extreme_lines(clean_sales: DataFrame, n: int = 5) -> DataFrame:
    """Sale lines with the largest quantities and the highest prices, ranked."""
    tie = [F.col("InvoiceDate").asc(), F.col("InvoiceNo").asc_nulls_last(),
           F.col("StockCode").asc_nulls_last(), F.col("Description").asc_nulls_last()]
    cols = clean_sales.columns

    def top(by: str) -> DataFrame:
        order = [F.col(by).desc(), *tie]
        # Distributed top-n over the lines, then ranks over the n survivors.
        kept = clean_sales.orderBy(*order).limit(n)
        ranked = kept.withColumn("Rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
        return ranked.select(F.lit(by).alias("By"), "Rank", *cols)

    return top("Quantity").unionByName(top("UnitPrice"))


def pareto_share(sales: DataFrame, p: float = 80.0) -> DataFrame:
    """Share of customers whose cumulative revenue, biggest first, stays within p%."""
    per = (sales.filter(F.col("CustomerID").isNotNull()).groupBy("CustomerID")
           .agg(F.sum(line_value()).alias("_v")))
    # Money has four decimals, so ten-thousandths of a pound are exact integers.
    per = per.withColumn("_units", (F.col("_v") * 10000).cast("decimal(38,0)").cast("long"))
    cum = with_running_sum(per, [F.col("_v").desc(), F.col("CustomerID").asc()], ["_units"], ["_cum"])
    total = per.select(F.sum("_units")).scalar()
    return cum.agg(
        F.count(F.lit(1)).alias("Customers"),
        _count_if(F.col("_cum").cast("decimal(38,0)") * 100
                  <= F.lit(p).cast("decimal(12,6)") * total.cast("decimal(38,0)")).alias("WithinP"),
    ).withColumn("SharePct", safe_pct(F.col("WithinP"), F.col("Customers")))


# ---- reference SQL (DuckDB) over a view named retail_lines ------------------

def _raw_columns():
    from tillroll.schemas import RAW_SCHEMA

    return [(f.name, f.dataType.simpleString().lower()) for f in RAW_SCHEMA.fields]


_DISTINCT = "(SELECT DISTINCT * FROM retail_lines)"
_SALES_WRITTEN = (f"(SELECT * FROM {_DISTINCT} AS d WHERE UnitPrice > 0 AND "
                  "((regexp_full_match(InvoiceNo, '[0-9]+') AND Quantity > 0) OR "
                  "(regexp_full_match(InvoiceNo, 'C[0-9]+') AND Quantity < 0)) "
                  "AND NOT InvoiceNo LIKE 'C%')")


def _clean_sales() -> str:
    from tillroll.operators.cleaning import CLEAN_RETAIL_SQL

    return f"(SELECT * FROM ({CLEAN_RETAIL_SQL}) AS c WHERE TransactionType = 'Sale')"


def _capped_histogram_sql(values: str, col: str, bins: int, count_name: str) -> str:
    """Histogram from the minimum to the 99th percentile over a relation of values."""
    return f"""
WITH v AS ({values}),
b AS (SELECT min({col}) AS lo0, quantile_cont({col}, 0.99) AS hi0 FROM v),
r AS (SELECT CASE WHEN hi0 = lo0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
             CASE WHEN hi0 = lo0 THEN hi0 + 0.5 ELSE hi0 END AS hi FROM b),
c AS (SELECT least(CAST(floor((least({col}, hi0) - lo) / ((hi - lo) / {bins})) AS BIGINT) + 1, {bins}) AS bin,
             count(*) AS n FROM v, b, r GROUP BY bin)
SELECT CAST(g.bin AS INT) AS Bin, lo + (g.bin - 1) * ((hi - lo) / {bins}) AS BinStart,
       lo + g.bin * ((hi - lo) / {bins}) AS BinEnd, CAST(coalesce(c.n, 0) AS BIGINT) AS {count_name}
FROM range(1, {bins} + 1) AS g(bin) CROSS JOIN r LEFT JOIN c ON c.bin = g.bin
"""


TABLE_OVERVIEW_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS ColumnName, {i + 1} AS Position, '{dtype}' AS DataType, "
    f"count({name}) AS NonNull, count(*) AS Rows FROM retail_lines"
    for i, (name, dtype) in enumerate(_raw_columns()))

NULL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS ColumnName, count(*) - count({name}) AS Nulls, "
    f"round_even(100.0 * (count(*) - count({name})) / count(*), 2) AS NullPct FROM retail_lines"
    for name, _ in _raw_columns())

DESCRIBE_COLUMNS_SQL = " UNION ALL ".join(f"""
SELECT '{c}' AS Metric, count(v) AS Count, avg(v) AS Mean,
       CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS Std, min(v) AS Min,
       quantile_cont(v, 0.25) AS P25, quantile_cont(v, 0.5) AS P50, quantile_cont(v, 0.75) AS P75,
       max(v) AS Max
FROM (SELECT CAST({c} AS DOUBLE) AS v FROM retail_lines)""" for c in ("Quantity", "UnitPrice", "CustomerID"))

DUPLICATE_REPORT_SQL = f"""
SELECT count(*) AS RowsBefore, (SELECT count(*) FROM {_DISTINCT}) AS RowsAfter,
       count(*) - (SELECT count(*) FROM {_DISTINCT}) AS Duplicates,
       round_even(100.0 * (count(*) - (SELECT count(*) FROM {_DISTINCT})) / count(*), 2) AS DuplicatePct
FROM retail_lines
"""

INVOICE_CUSTOMER_CONFLICTS_SQL = """
SELECT count(InvoiceNo) AS Invoices, CAST(count(*) FILTER (WHERE c > 1) AS BIGINT) AS ConflictingInvoices,
       count(*) FILTER (WHERE c > 1) > 0 AS AnyConflict
FROM (SELECT InvoiceNo, count(DISTINCT CustomerID) AS c FROM retail_lines GROUP BY InvoiceNo)
"""

NEGATIVE_QUANTITY_BREAKDOWN_SQL = f"""
WITH d AS {_DISTINCT},
a AS (SELECT count(*) AS rows, count(*) FILTER (WHERE Quantity < 0) AS neg,
             count(*) FILTER (WHERE Quantity < 0 AND InvoiceNo LIKE 'C%') AS negc,
             count(*) FILTER (WHERE Quantity < 0 AND NOT coalesce(InvoiceNo LIKE 'C%', false)) AS nego,
             count(*) FILTER (WHERE Quantity < 0 AND NOT coalesce(InvoiceNo LIKE 'C%', false)
                                AND CustomerID IS NULL) AS nego_guest,
             count(*) FILTER (WHERE Quantity > 0) AS pos FROM d)
SELECT neg AS NegativeRows, round_even(100.0 * neg / rows, 2) AS NegativePct, negc AS NegativeC,
       nego AS NegativeOther, round_even(100.0 * nego_guest / nullif(nego, 0), 2) AS OtherNoCustomerPct,
       pos AS PositiveRows
FROM a
"""

UNITS_PER_ORDER_SQL = _capped_histogram_sql(
    f"SELECT InvoiceNo, CAST(sum(Quantity) AS DOUBLE) AS u FROM {_DISTINCT} AS d WHERE Quantity > 0 "
    "GROUP BY InvoiceNo", "u", 50, "Invoices")

PRICE_ANOMALIES_SQL = f"""
SELECT count(*) FILTER (WHERE UnitPrice < 0) AS NegativePrice,
       count(*) FILTER (WHERE UnitPrice = 0) AS ZeroPrice,
       count(*) FILTER (WHERE UnitPrice > 0) AS PositivePrice
FROM {_DISTINCT} AS d WHERE Quantity > 0
"""

ADJUSTMENT_INVOICES_SQL = f"SELECT * FROM {_DISTINCT} AS d WHERE InvoiceNo LIKE 'A%'"

UNIT_PRICE_DISTRIBUTION_SQL = f"""
SELECT CAST(g.b AS INT) AS Bin, CAST(coalesce(c.n, 0) AS BIGINT) AS Lines
FROM range(0, 20) AS g(b) LEFT JOIN (
  SELECT least(CAST(floor(UnitPrice) AS BIGINT), 19) AS b, count(*) AS n
  FROM {_DISTINCT} AS d WHERE Quantity > 0 AND UnitPrice > 0 GROUP BY ALL) AS c ON c.b = g.b
"""

GUEST_ORDER_SHARE_SQL = f"""
SELECT count(DISTINCT InvoiceNo) FILTER (WHERE CustomerID IS NULL AND Quantity > 0 AND UnitPrice > 0)
         AS GuestInvoices,
       count(DISTINCT InvoiceNo) AS AllInvoices,
       round_even(100.0 * count(DISTINCT InvoiceNo) FILTER (WHERE CustomerID IS NULL AND Quantity > 0
         AND UnitPrice > 0) / count(DISTINCT InvoiceNo), 2) AS GuestOrderPct
FROM {_DISTINCT} AS d
"""

MISSING_CUSTOMER_BY_MONTH_SQL = f"""
SELECT CAST(date_trunc('month', InvoiceDate) AS DATE) AS Month, count(*) AS Lines,
       100.0 * count(*) FILTER (WHERE CustomerID IS NULL) / count(*) AS MissingPct
FROM {_DISTINCT} AS d GROUP BY ALL
"""

RETURNS_SUMMARY_SQL = f"""
WITH a AS (
  SELECT count(DISTINCT InvoiceNo) FILTER (WHERE InvoiceNo LIKE 'C%') AS ri,
         count(*) FILTER (WHERE InvoiceNo LIKE 'C%') AS rl,
         coalesce(sum(abs(Quantity) * UnitPrice) FILTER (WHERE InvoiceNo LIKE 'C%'), 0) AS rv,
         coalesce(sum(Quantity * UnitPrice) FILTER (WHERE NOT coalesce(InvoiceNo LIKE 'C%', false)
                                                    AND Quantity > 0), 0) AS sv
  FROM {_DISTINCT} AS d)
SELECT ri AS ReturnInvoices, rl AS ReturnLines, CAST(rv AS DOUBLE) AS ReturnValue,
       CAST(sv AS DOUBLE) AS SoldValue, 100.0 * CAST(rv AS DOUBLE) / nullif(CAST(sv AS DOUBLE), 0) AS ReturnValuePct
FROM a
"""

TOP_RETURNED_PRODUCTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY v DESC, Description) AS INT) AS Rank, Description,
       CAST(v AS DOUBLE) AS ReturnedValue
FROM (SELECT Description, sum(abs(Quantity) * UnitPrice) AS v FROM {_DISTINCT} AS d
      WHERE InvoiceNo LIKE 'C%' AND Description IS NOT NULL GROUP BY Description)
QUALIFY Rank <= 10
"""

SERVICE_CODE_AUDIT_SQL = f"""
SELECT upper(StockCode) AS Code, count(*) AS Lines,
       arg_min(Description, (InvoiceDate, Description)) FILTER (WHERE Description IS NOT NULL) AS FirstDescription
FROM {_DISTINCT} AS d
WHERE upper(StockCode) IN ({", ".join("'" + c + "'" for c in AUDITED_SERVICE_CODES)})
GROUP BY upper(StockCode)
"""

DESCRIPTION_CONFLICTS_SQL = f"""
SELECT count(*) AS Codes, CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS ConflictingCodes
FROM (SELECT upper(StockCode) AS code, count(DISTINCT Description) AS n FROM {_DISTINCT} AS d
      WHERE Description IS NOT NULL GROUP BY ALL)
"""

SALES_OVERVIEW_SQL = f"""
SELECT count(*) AS Lines, count(DISTINCT InvoiceNo) AS Orders, count(DISTINCT StockCode) AS Products,
       count(DISTINCT CustomerID) AS Customers, count(DISTINCT Country) AS Countries,
       min(InvoiceDate) AS FirstDate, max(InvoiceDate) AS LastDate,
       CAST(sum(Quantity * UnitPrice) AS DOUBLE) AS Revenue
FROM {_SALES_WRITTEN} AS s
"""

TOP_PRODUCTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY v DESC, Description) AS INT) AS Rank, Description,
       CAST(v AS DOUBLE) AS Revenue
FROM (SELECT Description, sum(Quantity * UnitPrice) AS v FROM {_clean_sales()} AS s
      WHERE Description IS NOT NULL GROUP BY Description)
QUALIFY Rank <= 10
"""

MONTHLY_REVENUE_SQL = f"""
WITH m AS (SELECT CAST(date_trunc('month', InvoiceDate) AS DATE) AS Month,
                  sum(Quantity * UnitPrice) AS v, count(DISTINCT InvoiceNo) AS o
           FROM {_clean_sales()} AS s GROUP BY ALL),
g AS (SELECT CAST(t.d AS DATE) AS Month FROM generate_series(
        (SELECT min(Month) FROM m), (SELECT max(Month) FROM m), INTERVAL 1 MONTH) AS t(d))
SELECT g.Month, CAST(coalesce(v, 0) AS DOUBLE) AS Revenue, CAST(coalesce(o, 0) AS BIGINT) AS Orders
FROM g LEFT JOIN m USING (Month)
"""

ORDERS_BY_WEEKDAY_SQL = f"""
SELECT CAST(g.d AS INT) AS DayOfWeek,
       ['Monday','Tuesday','Wednesday','Thursday','Friday','Saturday','Sunday'][g.d] AS DayName,
       CAST(coalesce(o, 0) AS BIGINT) AS Orders
FROM range(1, 8) AS g(d) LEFT JOIN (
  SELECT isodow(InvoiceDate) AS d, count(DISTINCT InvoiceNo) AS o FROM {_clean_sales()} AS s GROUP BY ALL
) AS c ON c.d = g.d
"""

ORDERS_BY_HOUR_SQL = f"""
SELECT CAST(hour(InvoiceDate) AS INT) AS Hour, count(DISTINCT InvoiceNo) AS Orders
FROM {_clean_sales()} AS s GROUP BY ALL
"""

REPEAT_BUYERS_SQL = f"""
WITH c AS (SELECT CustomerID, count(DISTINCT InvoiceNo) AS o FROM {_clean_sales()} AS s
           WHERE CustomerID IS NOT NULL GROUP BY CustomerID),
a AS (SELECT count(*) FILTER (WHERE o = 1) AS one, count(*) FILTER (WHERE o > 1) AS many,
             count(*) AS n FROM c)
SELECT 'One-time' AS BuyerType, one AS Customers, 100.0 * one / nullif(n, 0) AS SharePct FROM a
UNION ALL SELECT 'Repeat', many, 100.0 * many / nullif(n, 0) FROM a
"""

ORDERS_PER_CUSTOMER_SQL = _capped_histogram_sql(
    f"SELECT CustomerID, CAST(count(DISTINCT InvoiceNo) AS DOUBLE) AS o FROM {_clean_sales()} AS s "
    "WHERE CustomerID IS NOT NULL GROUP BY CustomerID", "o", 30, "Customers")

ORDER_VALUE_DISTRIBUTION_SQL = f"""
WITH ov AS (SELECT InvoiceNo, CAST(sum(Quantity * UnitPrice) AS DOUBLE) AS v
            FROM {_clean_sales()} AS s GROUP BY InvoiceNo),
h AS ({_capped_histogram_sql("SELECT * FROM ov", "v", 40, "Orders")}),
st AS (SELECT round_even(avg(v), 2) AS Mean, round_even(quantile_cont(v, 0.5), 2) AS Median,
              round_even(quantile_cont(v, 0.99), 2) AS P99, round_even(max(v), 2) AS Max FROM ov)
SELECT h.*, st.* FROM h CROSS JOIN st
"""


def _box_sql(values: str, keys: str) -> str:
    return f"""
WITH v AS ({values}),
q AS (SELECT {keys}, quantile_cont(x, 0.25) AS Q1, quantile_cont(x, 0.5) AS Median,
             quantile_cont(x, 0.75) AS Q3 FROM v GROUP BY {keys}),
f AS (SELECT *, Q1 - 1.5 * (Q3 - Q1) AS lo, Q3 + 1.5 * (Q3 - Q1) AS hi FROM q)
SELECT f.{keys.replace(', ', ', f.')}, Q1, Median, Q3, min(x) FILTER (WHERE x >= lo) AS LowerWhisker,
       max(x) FILTER (WHERE x <= hi) AS UpperWhisker,
       count(*) FILTER (WHERE x < lo OR x > hi) AS Outliers
FROM f JOIN v USING ({keys}) GROUP BY ALL
"""


OUTLIER_BOX_STATS_SQL = _box_sql(
    f"SELECT 'Quantity' AS Metric, CAST(Quantity AS DOUBLE) AS x FROM {_clean_sales()} AS a "
    f"UNION ALL SELECT 'UnitPrice', CAST(UnitPrice AS DOUBLE) FROM {_clean_sales()} AS b "
    f"UNION ALL SELECT 'Revenue', CAST(Quantity * UnitPrice AS DOUBLE) FROM {_clean_sales()} AS c",
    "Metric")

EXTREME_LINES_SQL = " UNION ALL ".join(f"""
SELECT * FROM (
  SELECT '{by}' AS By, CAST(row_number() OVER (ORDER BY {by} DESC, InvoiceDate, InvoiceNo NULLS LAST,
         StockCode NULLS LAST, Description NULLS LAST) AS INT) AS Rank, *
  FROM {_clean_sales()} AS s QUALIFY Rank <= 5)""" for by in ("Quantity", "UnitPrice"))

PARETO_SHARE_SQL = f"""
WITH c AS (SELECT CustomerID, sum(Quantity * UnitPrice) AS v FROM {_clean_sales()} AS s
           WHERE CustomerID IS NOT NULL GROUP BY CustomerID),
r AS (SELECT *, sum(v) OVER (ORDER BY v DESC, CustomerID ROWS UNBOUNDED PRECEDING) AS cum,
             sum(v) OVER () AS total FROM c)
SELECT count(*) AS Customers, count(*) FILTER (WHERE cum * 100 <= 80 * total) AS WithinP,
       100.0 * count(*) FILTER (WHERE cum * 100 <= 80 * total) / count(*) AS SharePct
FROM r
"""


def _summary_sql(values: str, col: str, digits: int) -> str:
    stats = {"Mean": f"avg({col})", "Std": f"CASE WHEN count({col}) >= 2 THEN stddev_samp({col}) END",
             "Min": f"min({col})", "P25": f"quantile_cont({col}, 0.25)",
             "Median": f"quantile_cont({col}, 0.5)", "P75": f"quantile_cont({col}, 0.75)",
             "Max": f"max({col})"}
    cols = ", ".join(f"round_even(CAST({e} AS DOUBLE), {digits}) AS {k}" for k, e in stats.items())
    return f"SELECT count({col}) AS Count, {cols} FROM ({values}) AS v"


UNITS_PER_ORDER_SUMMARY_SQL = _summary_sql(
    f"SELECT InvoiceNo, CAST(sum(Quantity) AS DOUBLE) AS u FROM {_DISTINCT} AS d WHERE Quantity > 0 "
    "GROUP BY InvoiceNo", "u", 1)

UNIT_PRICE_SUMMARY_SQL = _summary_sql(
    f"SELECT CAST(UnitPrice AS DOUBLE) AS p FROM {_DISTINCT} AS d WHERE Quantity > 0 AND UnitPrice > 0",
    "p", 2)

ORDER_VALUE_SUMMARY_SQL = _summary_sql(
    f"SELECT InvoiceNo, CAST(sum(Quantity * UnitPrice) AS DOUBLE) AS v FROM {_clean_sales()} AS s "
    "GROUP BY InvoiceNo", "v", 2)
