"""Parsing the text delivery feed into the log's typed schema.

Every feed column arrives as text. Identifiers and names keep their text
(an empty string becomes null). Numbers and the invoice date are trimmed of
surrounding white space of any kind; an empty value or a ``nan`` customer
becomes null. A row is rejected when a non-empty value does not parse, or when
the invoice number, quantity, price or date is missing. Parsing is a single
projection of column expressions, so it runs inside whole-stage code
generation with no Python in the path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import strip_space
from tillroll.schemas import LOG_COLUMNS

QUANTITY_TEXT = r"^[+-]?[0-9]+(\.0)?$"
CUSTOMER_TEXT = r"^[+-]?[0-9]+(\.0)?$"
PRICE_TEXT = r"^[+-]?([0-9]+(\.[0-9]{0,4})?|\.[0-9]{1,4})$"
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def _blank_to_null(col: Column) -> Column:
    return F.when(col == "", F.lit(None)).otherwise(col)


def _trimmed(name: str) -> Column:
    return _blank_to_null(strip_space(F.col(name)))


def _integer_part(text: Column) -> Column:
    return F.regexp_extract(text, r"^([+-]?[0-9]+)", 1)


def _parse_date(text: Column) -> Column:
    part = [F.substring(text, start, length).cast("int")
            for start, length in ((1, 4), (6, 2), (9, 2), (12, 2), (15, 2), (18, 2))]
    return F.when(text.rlike(DATE_TEXT) & (part[5] < 60), F.try_make_timestamp_ntz(*part))


def with_parsed_columns(feed: DataFrame) -> DataFrame:
    """Adds typed ``_p_*`` columns and a ``_reject`` reason (null when accepted).

    Three stacked projections (trimmed text, typed values, reason) keep every
    expression evaluated once per row.
    """
    cust = _trimmed("CustomerID")
    text = feed.select(
        "*",
        _trimmed("Quantity").alias("_t_qty"),
        _trimmed("UnitPrice").alias("_t_price"),
        F.when(F.lower(cust) == "nan", F.lit(None)).otherwise(cust).alias("_t_cust"),
        _trimmed("InvoiceDate").alias("_t_date"),
    )
    qty, price, cust, date = (F.col(c) for c in ("_t_qty", "_t_price", "_t_cust", "_t_date"))
    typed = text.select(
        "*",
        _blank_to_null(F.col("InvoiceNo")).alias("_p_InvoiceNo"),
        _blank_to_null(F.col("StockCode")).alias("_p_StockCode"),
        _blank_to_null(F.col("Description")).alias("_p_Description"),
        F.when(qty.rlike(QUANTITY_TEXT), _integer_part(qty).try_cast("bigint")).alias("_p_Quantity"),
        _parse_date(date).alias("_p_InvoiceDate"),
        F.when(price.rlike(PRICE_TEXT), price.try_cast("decimal(18,4)")).alias("_p_UnitPrice"),
        F.when(cust.rlike(CUSTOMER_TEXT), _integer_part(cust).try_cast("bigint")).alias("_p_CustomerID"),
        _blank_to_null(F.col("Country")).alias("_p_Country"),
    )
    reject = (
        F.when(qty.isNotNull() & F.col("_p_Quantity").isNull(), F.lit("bad_quantity"))
        .when(price.isNotNull() & F.col("_p_UnitPrice").isNull(), F.lit("bad_price"))
        .when(cust.isNotNull() & F.col("_p_CustomerID").isNull(), F.lit("bad_customer"))
        .when(date.isNotNull() & F.col("_p_InvoiceDate").isNull(), F.lit("bad_date"))
        .when(F.col("_p_InvoiceNo").isNull(), F.lit("missing_invoice"))
        .when(qty.isNull(), F.lit("missing_quantity"))
        .when(price.isNull(), F.lit("missing_price"))
        .when(date.isNull(), F.lit("missing_date"))
    )
    # The partition id is nondeterministic; filters that also test it stay above
    # this projection instead of having every parsing expression inlined into them.
    return typed.select("*", reject.alias("_reject"), F.spark_partition_id().alias("_part")).drop(
        "_t_qty", "_t_price", "_t_cust", "_t_date")


def _parsed_once(cond):
    return cond & (F.col("_part") >= 0)


def accepted_rows(parsed: DataFrame) -> DataFrame:
    """Typed rows in the log's schema plus BatchId and ArrivedAt."""
    return parsed.filter(_parsed_once(F.col("_reject").isNull())).select(
        *[F.col(f"_p_{c}").alias(c) for c in LOG_COLUMNS], "BatchId", "ArrivedAt")



def rejected_rows(parsed: DataFrame) -> DataFrame:
    """Rejected rows with their original text and the reason."""
    return parsed.filter(_parsed_once(F.col("_reject").isNotNull())).select(
        *LOG_COLUMNS, "BatchId", "ArrivedAt", F.col("_reject").alias("Reason"))


def parse_line_feed(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted typed rows, rejected text rows)."""
    parsed = with_parsed_columns(feed)
    return accepted_rows(parsed), rejected_rows(parsed)


PARSE_LINE_FEED_SQL = r"""
WITH t AS (
  SELECT *,
    nullif(regexp_replace(Quantity, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g'), '') AS q,
    nullif(regexp_replace(UnitPrice, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g'), '') AS p,
    CASE WHEN lower(nullif(regexp_replace(CustomerID, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g'), '')) = 'nan'
         THEN NULL ELSE nullif(regexp_replace(CustomerID, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g'), '') END AS c,
    nullif(regexp_replace(InvoiceDate, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g'), '') AS d
  FROM line_arrivals),
v AS (
  SELECT *,
    CASE WHEN regexp_full_match(q, '[+-]?[0-9]+(\.0)?')
         THEN TRY_CAST(regexp_extract(q, '^([+-]?[0-9]+)', 1) AS BIGINT) END AS pq,
    CASE WHEN regexp_full_match(p, '[+-]?([0-9]+(\.[0-9]{0,4})?|\.[0-9]{1,4})')
         THEN TRY_CAST(p AS DECIMAL(18,4)) END AS pp,
    CASE WHEN regexp_full_match(c, '[+-]?[0-9]+(\.0)?')
         THEN TRY_CAST(regexp_extract(c, '^([+-]?[0-9]+)', 1) AS BIGINT) END AS pc,
    CASE WHEN regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN TRY_STRPTIME(d, '%Y-%m-%d %H:%M:%S') END AS pd
  FROM t)
SELECT nullif(InvoiceNo, '') AS InvoiceNo, nullif(StockCode, '') AS StockCode,
       nullif(Description, '') AS Description, pq AS Quantity, pd AS InvoiceDate, pp AS UnitPrice,
       pc AS CustomerID, nullif(Country, '') AS Country, BatchId, ArrivedAt
FROM v
WHERE NOT (q IS NOT NULL AND pq IS NULL) AND NOT (p IS NOT NULL AND pp IS NULL)
  AND NOT (c IS NOT NULL AND pc IS NULL) AND NOT (d IS NOT NULL AND pd IS NULL)
  AND nullif(InvoiceNo, '') IS NOT NULL AND q IS NOT NULL AND p IS NOT NULL AND d IS NOT NULL
"""
