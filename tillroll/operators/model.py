"""The dimensional model: sales and returns facts around date, customer,
product and segment dimensions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import (
    SERVICE_CODES, month_label, round_decimal_even, round_even)
from tillroll.functions.segments import UNKNOWN
from tillroll.operators.cleaning import RETURN, SALE
from tillroll.operators.rfm import RFM_COLUMNS

FACT_COLUMNS = ["InvoiceNo", "StockCode", "CustomerID", "DateKey", "Hour", "Quantity",
                "UnitPrice", "Revenue"]
GUEST = -1


def date_key(ts: Column) -> Column:
    """yyyyMMdd as an integer."""
    return (F.year(ts) * 10000 + F.month(ts) * 100 + F.dayofmonth(ts)).cast("int")


def dim_date(clean: DataFrame) -> DataFrame:
    """Every day from the first of the earliest month to 31 December of the latest year."""
    bounds = clean.agg(
        F.trunc(F.min("InvoiceDate"), "month").alias("_start"),
        F.make_date(F.year(F.max("InvoiceDate")), F.lit(12), F.lit(31)).alias("_end"),
    )
    days = bounds.select(F.explode(F.sequence("_start", "_end", F.expr("INTERVAL 1 DAY"))).alias("Date"))
    d = F.col("Date")
    return days.select(
        date_key(d).alias("DateKey"),
        d,
        F.year(d).alias("Year"),
        F.quarter(d).alias("Quarter"),
        F.month(d).alias("Month"),
        F.date_format(d, "MMMM").alias("MonthName"),
        F.date_format(d, "MMM-yyyy").alias("MonthYear"),
        (F.year(d) * 100 + F.month(d)).cast("int").alias("MonthYearKey"),
        (F.weekday(d) + 1).cast("int").alias("DayOfWeek"),
        F.date_format(d, "EEEE").alias("DayName"),
    )


def _mode(value: str, count: str, first_seen: str) -> Column:
    """Most frequent value, ties to the earliest seen, then the smallest value."""
    return F.min_by(F.col(value), F.struct(-F.col(count), F.col(first_seen), F.col(value)))


def dim_customer(clean: DataFrame, rfm: DataFrame, country_codes: DataFrame) -> DataFrame:
    """Every identified customer with home country, purchase dates, cohort and scores.

    Home country is the most frequent country over the customer's sale and
    return lines. Lines are reduced to (customer, country) pairs first, so a
    very large account never crosses a shuffle line by line. Return-only
    customers keep null scores and segment Unknown; customer -1 stands for
    guests. ``country_codes`` is a fixed lookup of a few dozen rows.
    """
    known = clean.filter(F.col("CustomerID").isNotNull())
    is_sale = F.col("TransactionType") == SALE
    pairs = known.groupBy("CustomerID", "Country").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("InvoiceDate").alias("_first"),
        F.min(F.when(is_sale, F.col("InvoiceDate"))).alias("_first_sale"),
        F.max(F.when(is_sale, F.col("InvoiceDate"))).alias("_last_sale"),
    )
    named = F.col("Country").isNotNull()
    per_customer = pairs.groupBy("CustomerID").agg(
        F.min_by(
            F.when(named, F.col("Country")),
            F.when(named, F.struct(-F.col("_n"), F.col("_first"), F.col("Country"))),
        ).alias("Country"),
        F.to_date(F.min("_first_sale")).alias("FirstPurchaseDate"),
        F.to_date(F.max("_last_sale")).alias("LastPurchaseDate"),
    )
    codes = F.broadcast(country_codes.select("Country", F.col("CountryCode").alias("_code")))
    with_code = per_customer.join(codes, "Country", "left").withColumn(
        "CountryCode", F.coalesce(F.col("_code"), F.upper(F.substring("Country", 1, 3)))
    )
    scored = with_code.join(rfm.select(*RFM_COLUMNS), "CustomerID", "left")
    customers = scored.select(
        "CustomerID", "Recency", "Monetary", "Frequency", "R_Score", "F_Score", "M_Score",
        "RFM_Score",
        F.coalesce(F.col("Segment"), F.lit(UNKNOWN)).alias("Segment"),
        round_even(F.try_divide(F.col("Monetary"), F.col("Frequency")), 2).alias("AvgOrderValue"),
        "Country", "CountryCode", "FirstPurchaseDate", "LastPurchaseDate",
        month_label(F.col("FirstPurchaseDate")).alias("CohortMonth"),
    )
    sentinel = customers.sparkSession.createDataFrame(
        [(GUEST, UNKNOWN, UNKNOWN, "UNK")], "CustomerID bigint, Segment string, Country string, CountryCode string"
    )
    return customers.unionByName(sentinel, allowMissingColumns=True).select(*customers.columns)


def product_type(code: Column) -> Column:
    return (
        F.when(code.startswith("GIFT"), F.lit("Gift Voucher"))
        .when(code.isin(SERVICE_CODES), F.lit("Postage & Fees"))
        .otherwise(F.lit("Merchandise"))
    )


def require_listed_segments(catalogue: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """The segment catalogue; raises ``ValueError`` if a customer's segment is missing from it."""
    missing = dim_customer.select("Segment").distinct().join(catalogue, "Segment", "left_anti").collect()
    if missing:
        raise ValueError(f"Segments without a catalogue entry: {sorted(str(r[0]) for r in missing)}")
    return catalogue


def dim_product(clean: DataFrame) -> DataFrame:
    """One row per described stock code: its usual description and product type."""
    described = clean.filter(F.col("Description").isNotNull())
    pairs = described.groupBy("StockCode", "Description").agg(
        F.count(F.lit(1)).alias("_n"), F.min("InvoiceDate").alias("_first")
    )
    per_code = pairs.groupBy("StockCode").agg(_mode("Description", "_n", "_first").alias("Description"))
    return per_code.select("StockCode", "Description", product_type(F.col("StockCode")).alias("ProductType"))


def _fact(lines: DataFrame) -> DataFrame:
    quantity = F.abs(F.col("Quantity"))
    revenue = quantity.cast("decimal(20,0)") * F.col("UnitPrice")
    return lines.select(
        "InvoiceNo", "StockCode",
        F.coalesce(F.col("CustomerID"), F.lit(GUEST)).cast("long").alias("CustomerID"),
        date_key(F.col("InvoiceDate")).alias("DateKey"),
        F.hour("InvoiceDate").cast("int").alias("Hour"),
        quantity.cast("long").alias("Quantity"),
        "UnitPrice",
        round_decimal_even(revenue, 2).alias("Revenue"),
    )


def fact_sales(clean: DataFrame) -> DataFrame:
    """One row per clean sale line; guests under customer -1; narrow, no shuffle."""
    return _fact(clean.filter(F.col("TransactionType") == SALE))


def fact_returns(clean: DataFrame) -> DataFrame:
    """One row per clean return line with positive quantity and revenue."""
    return _fact(clean.filter(F.col("TransactionType") == RETURN))


def _clean_sql() -> str:
    from tillroll.operators.cleaning import CLEAN_RETAIL_SQL

    return CLEAN_RETAIL_SQL


def _fact_sql(kind: str) -> str:
    return f"""
SELECT InvoiceNo, StockCode, coalesce(CustomerID, -1) AS CustomerID,
       CAST(strftime(InvoiceDate, '%Y%m%d') AS INT) AS DateKey,
       CAST(hour(InvoiceDate) AS INT) AS Hour, abs(Quantity) AS Quantity, UnitPrice,
       CAST(round_even(abs(Quantity) * UnitPrice, 2) AS DOUBLE) AS Revenue
FROM ({_clean_sql()}) AS c WHERE TransactionType = '{kind}'
"""


# Reference SQL (DuckDB) for the model tables over views retail_lines and country_codes.
FACT_SALES_SQL = _fact_sql("Sale")
FACT_RETURNS_SQL = _fact_sql("Return")

DIM_DATE_SQL = f"""
WITH b AS (
  SELECT CAST(date_trunc('month', min(InvoiceDate)) AS DATE) AS s,
         make_date(year(max(InvoiceDate)), 12, 31) AS e
  FROM ({_clean_sql()}) AS c),
d AS (SELECT CAST(t.d AS DATE) AS d FROM b, generate_series(b.s, b.e, INTERVAL 1 DAY) AS t(d))
SELECT CAST(strftime(d, '%Y%m%d') AS INT) AS DateKey, d AS Date, CAST(year(d) AS INT) AS Year,
       CAST(quarter(d) AS INT) AS Quarter, CAST(month(d) AS INT) AS Month,
       strftime(d, '%B') AS MonthName, strftime(d, '%b-%Y') AS MonthYear,
       CAST(year(d) * 100 + month(d) AS INT) AS MonthYearKey, CAST(isodow(d) AS INT) AS DayOfWeek,
       strftime(d, '%A') AS DayName
FROM d
"""

DIM_PRODUCT_SQL = f"""
WITH p AS (
  SELECT StockCode, Description, count(*) AS n, min(InvoiceDate) AS first_ts
  FROM ({_clean_sql()}) AS c WHERE Description IS NOT NULL GROUP BY ALL)
SELECT StockCode, arg_min(Description, (-n, first_ts, Description)) AS Description,
       CASE WHEN StockCode LIKE 'GIFT%' THEN 'Gift Voucher'
            WHEN StockCode IN ({", ".join("'" + c + "'" for c in SERVICE_CODES)}) THEN 'Postage & Fees'
            ELSE 'Merchandise' END AS ProductType
FROM p GROUP BY StockCode
"""


def _dim_customer_sql() -> str:
    from tillroll.operators.rfm import CUSTOMER_SEGMENTATION_SQL

    return f"""
WITH k AS (SELECT * FROM ({_clean_sql()}) AS c WHERE CustomerID IS NOT NULL),
pc AS (SELECT CustomerID, Country, count(*) AS n, min(InvoiceDate) AS first_ts
       FROM k WHERE Country IS NOT NULL GROUP BY ALL),
home AS (SELECT CustomerID, arg_min(Country, (-n, first_ts, Country)) AS Country
         FROM pc GROUP BY CustomerID),
life AS (SELECT CustomerID,
                CAST(min(InvoiceDate) FILTER (WHERE TransactionType = 'Sale') AS DATE) AS f,
                CAST(max(InvoiceDate) FILTER (WHERE TransactionType = 'Sale') AS DATE) AS l
         FROM k GROUP BY CustomerID),
r AS ({CUSTOMER_SEGMENTATION_SQL})
SELECT life.CustomerID, r.Recency, r.Monetary, r.Frequency, r.R_Score, r.F_Score, r.M_Score,
       r.RFM_Score, coalesce(r.Segment, 'Unknown') AS Segment,
       round_even(r.Monetary / r.Frequency, 2) AS AvgOrderValue,
       home.Country, coalesce(cc.CountryCode, upper(substring(home.Country, 1, 3))) AS CountryCode,
       life.f AS FirstPurchaseDate, life.l AS LastPurchaseDate,
       strftime(life.f, '%Y-%m') AS CohortMonth
FROM life LEFT JOIN home USING (CustomerID) LEFT JOIN r USING (CustomerID)
     LEFT JOIN country_codes AS cc ON cc.Country = home.Country
UNION ALL
SELECT -1, NULL, NULL, NULL, NULL, NULL, NULL, NULL, 'Unknown', NULL, 'Unknown', 'UNK', NULL,
       NULL, NULL
"""


DIM_CUSTOMER_SQL = _dim_customer_sql()
