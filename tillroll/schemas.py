"""Declared schemas of the input log, the delivery feed and every export.

Schemas are never inferred: sources are read with these types and exports are
read back with them, so a mistyped column fails early.
"""

from __future__ import annotations

import re

from pyspark.sql import types as T

LOG_COLUMNS = [
    "InvoiceNo", "StockCode", "Description", "Quantity",
    "InvoiceDate", "UnitPrice", "CustomerID", "Country",
]

MONEY = T.DecimalType(18, 4)

RAW_SCHEMA = T.StructType([
    T.StructField("InvoiceNo", T.StringType()),
    T.StructField("StockCode", T.StringType()),
    T.StructField("Description", T.StringType()),
    T.StructField("Quantity", T.LongType()),
    T.StructField("InvoiceDate", T.TimestampNTZType()),
    T.StructField("UnitPrice", MONEY),
    T.StructField("CustomerID", T.LongType()),
    T.StructField("Country", T.StringType()),
])

CLEAN_SCHEMA = T.StructType(RAW_SCHEMA.fields + [T.StructField("TransactionType", T.StringType())])

FEED_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in LOG_COLUMNS]
    + [T.StructField("BatchId", T.LongType()), T.StructField("ArrivedAt", T.TimestampType())]
)

PARSED_FEED_SCHEMA = T.StructType(
    RAW_SCHEMA.fields
    + [T.StructField("BatchId", T.LongType()), T.StructField("ArrivedAt", T.TimestampType())]
)

COUNTRY_CODES_SCHEMA = T.StructType([
    T.StructField("Country", T.StringType()),
    T.StructField("CountryCode", T.StringType()),
])


_TYPES = {
    "string": T.StringType(), "bigint": T.LongType(), "int": T.IntegerType(),
    "double": T.DoubleType(), "date": T.DateType(), "boolean": T.BooleanType(),
    "timestamp": T.TimestampType(), "timestamp_ntz": T.TimestampNTZType(),
    "decimal(18,4)": MONEY,
}


def _ddl(spec: str) -> T.StructType:
    """Builds a nullable StructType from ``"name type, name type"`` text."""
    fields = []
    for part in re.split(r",\s*(?![^()]*\))", spec):
        name, type_name = part.strip().split(" ", 1)
        fields.append(T.StructField(name, _TYPES[type_name.strip()]))
    return T.StructType(fields)


RFM_SCHEMA = _ddl(
    "CustomerID bigint, Recency bigint, Monetary double, Frequency bigint, R_Score int, "
    "F_Score int, M_Score int, RFM_Score int, Segment string"
)

COHORT_OFFSETS = 12


def _months(suffix: str, type_name: str) -> str:
    return ", ".join(f"Month_{k}{suffix} {type_name}" for k in range(COHORT_OFFSETS + 1))


# Column names, order and types of the tables a full refresh writes.
EXPORT_SCHEMAS: dict[str, T.StructType] = {
    "clean_retail": CLEAN_SCHEMA,
    "customer_rmf": RFM_SCHEMA,
    "country_revenue": _ddl(
        "Country string, Revenue double, Orders bigint, Customers bigint, RevenueShare double"),
    "segment_by_country": _ddl("Country string, Segment string, Customers bigint, Revenue double"),
    "product_affinity": _ddl(
        "Segment string, StockCode string, Description string, Revenue double, Quantity bigint, "
        "Orders bigint, Customers bigint"),
    "cohort_counts": _ddl("CohortMonth string, " + _months("", "bigint")),
    "cohort_retention": _ddl("CohortMonth string, " + _months("_Pct", "double")),
    "cohort_retention_long": _ddl(
        "CohortMonth string, MonthsElapsed int, CohortSize bigint, ActiveCustomers bigint, "
        "RetentionPct double"),
    "dim_date": _ddl(
        "DateKey int, Date date, Year int, Quarter int, Month int, MonthName string, "
        "MonthYear string, MonthYearKey int, DayOfWeek int, DayName string"),
    "dim_customer": _ddl(
        "CustomerID bigint, Recency bigint, Monetary double, Frequency bigint, R_Score int, "
        "F_Score int, M_Score int, RFM_Score int, Segment string, AvgOrderValue double, "
        "Country string, CountryCode string, FirstPurchaseDate date, LastPurchaseDate date, "
        "CohortMonth string"),
    "dim_segment": _ddl(
        "Segment string, SortOrder int, Description string, RecommendedAction string"),
    "dim_product": _ddl("StockCode string, Description string, ProductType string"),
    "fact_sales": _ddl(
        "InvoiceNo string, StockCode string, CustomerID bigint, DateKey int, Hour int, "
        "Quantity bigint, UnitPrice decimal(18,4), Revenue double"),
    "fact_returns": _ddl(
        "InvoiceNo string, StockCode string, CustomerID bigint, DateKey int, Hour int, "
        "Quantity bigint, UnitPrice decimal(18,4), Revenue double"),
}

EXPORT_TABLES = list(EXPORT_SCHEMAS)
