"""Raw invoice lines to clean sales and returns.

Rules: drop exact copies (all eight columns equal, nulls equal); strip and
upper-case the stock code; keep a line only when its price is positive and it
is either a digit-only invoice with positive quantity (a sale) or a ``C`` plus
digits invoice with negative quantity (a return). Everything else (write-offs,
adjustments, give-aways, malformed invoice numbers) is dropped, and
``quarantine`` lists those lines with the first rule they break.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import is_return_invoice, is_sale_invoice, normalise_code
from tillroll.schemas import LOG_COLUMNS

SALE = "Sale"
RETURN = "Return"
#: Lines that one task compares.
LINES = 500_000


def dedupe_lines(raw: DataFrame) -> DataFrame:
    """One copy of every group of lines equal on all eight columns.

    The lines of an invoice are brought together first: they share most of their values, so they
    shuffle and are stored in less space. The longer the log, the more tasks share it, so that each
    remembers about as many lines.
    """
    return raw.select(*LOG_COLUMNS).repartition(1 + raw.count() // LINES, "InvoiceNo").dropDuplicates()


def normalise_keys(df: DataFrame) -> DataFrame:
    return df.withColumn("StockCode", normalise_code(F.col("StockCode")))


def valid_line() -> Column:
    price_ok = F.coalesce(F.col("UnitPrice") > 0, F.lit(False))
    sale = is_sale_invoice(F.col("InvoiceNo")) & F.coalesce(F.col("Quantity") > 0, F.lit(False))
    ret = is_return_invoice(F.col("InvoiceNo")) & F.coalesce(F.col("Quantity") < 0, F.lit(False))
    return price_ok & (sale | ret)


def filter_valid_lines(df: DataFrame) -> DataFrame:
    return df.filter(valid_line())


def label_transactions(df: DataFrame) -> DataFrame:
    kind = F.when(F.col("InvoiceNo").startswith("C"), F.lit(RETURN)).otherwise(F.lit(SALE))
    return df.withColumn("TransactionType", kind)


def clean_retail(raw: DataFrame) -> DataFrame:
    """De-duplicate, normalise codes, keep valid lines and label them.

    De-duplication runs before normalisation, so two lines differing only in the
    padding of their code both survive.
    """
    return raw.transform(dedupe_lines).transform(normalise_keys).transform(
        filter_valid_lines).transform(label_transactions)


def sales(clean: DataFrame) -> DataFrame:
    return clean.filter(F.col("TransactionType") == SALE)


def returns(clean: DataFrame) -> DataFrame:
    return clean.filter(F.col("TransactionType") == RETURN)


def identified_sales(clean: DataFrame) -> DataFrame:
    return sales(clean).filter(F.col("CustomerID").isNotNull())


def split_transactions(clean: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(sales, returns, line counts per TransactionType)."""
    counts = clean.groupBy("TransactionType").agg(F.count(F.lit(1)).alias("Lines"))
    return sales(clean), returns(clean), counts


def rejection_reason() -> Column:
    """First cleaning rule a (de-duplicated) raw line breaks, or null if none."""
    inv = F.col("InvoiceNo")
    qty = F.col("Quantity")
    return (
        F.when(F.col("UnitPrice").isNull() | (F.col("UnitPrice") <= 0), F.lit("bad_price"))
        .when(F.coalesce(inv.startswith("A"), F.lit(False)), F.lit("adjustment"))
        .when(is_sale_invoice(inv) & (qty.isNull() | (qty <= 0)), F.lit("sale_not_positive"))
        .when(is_return_invoice(inv) & (qty.isNull() | (qty >= 0)), F.lit("return_not_negative"))
        .when(~is_sale_invoice(inv) & ~is_return_invoice(inv), F.lit("bad_invoice"))
    )


def quarantine(raw: DataFrame) -> DataFrame:
    """Every raw line cleaning drops, with ``Reason``.

    Surplus copies of a repeated line are ``duplicate``; the kept copy appears
    only if it breaks a rule. One grouping pass over all eight columns gives
    both the copy count and the rule, so the log is shuffled once.
    """
    groups = raw.select(*LOG_COLUMNS).groupBy(*LOG_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    groups = groups.withColumn("_reason", rejection_reason())
    # One row per surplus copy, plus the kept copy when it is rejected.
    reasons = F.array_repeat(F.lit("duplicate"), (F.col("_copies") - 1).cast("int"))
    reasons = F.when(
        F.col("_reason").isNotNull(), F.concat(reasons, F.array(F.col("_reason")))
    ).otherwise(reasons)
    return groups.select(*LOG_COLUMNS, F.explode(reasons).alias("Reason"))


# Reference SQL (DuckDB) for the clean table over a view named retail_lines.
# The character class is the white space Python's str.strip removes.
_CLEAN_TEMPLATE = r"""
SELECT InvoiceNo,
       upper(regexp_replace(StockCode,
             '^[\s\x{000B}\x{001C}-\x{001F}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{000B}\x{001C}-\x{001F}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$',
             '', 'g')) AS StockCode,
       Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country,
       CASE WHEN InvoiceNo LIKE 'C%' THEN 'Return' ELSE 'Sale' END AS TransactionType
FROM (SELECT DISTINCT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice,
                      CustomerID, Country FROM {source}) AS d
WHERE UnitPrice > 0
  AND ((regexp_full_match(InvoiceNo, '[0-9]+') AND Quantity > 0)
    OR (regexp_full_match(InvoiceNo, 'C[0-9]+') AND Quantity < 0))
"""



def clean_sql(source: str) -> str:
    """Reference cleaning SQL over any relation with the eight log columns."""
    return _CLEAN_TEMPLATE.replace("{source}", source)


CLEAN_RETAIL_SQL = clean_sql("retail_lines")

# Reference SQL for the quarantine of rejected raw lines.
QUARANTINE_SQL = r"""
WITH g AS (
  SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID,
         Country, count(*) AS copies
  FROM retail_lines GROUP BY ALL),
r AS (
  SELECT *, CASE
      WHEN UnitPrice IS NULL OR UnitPrice <= 0 THEN 'bad_price'
      WHEN InvoiceNo LIKE 'A%' THEN 'adjustment'
      WHEN regexp_full_match(InvoiceNo, '[0-9]+') AND (Quantity IS NULL OR Quantity <= 0)
        THEN 'sale_not_positive'
      WHEN regexp_full_match(InvoiceNo, 'C[0-9]+') AND (Quantity IS NULL OR Quantity >= 0)
        THEN 'return_not_negative'
      WHEN InvoiceNo IS NULL OR NOT (regexp_full_match(InvoiceNo, '[0-9]+')
           OR regexp_full_match(InvoiceNo, 'C[0-9]+')) THEN 'bad_invoice'
    END AS reason
  FROM g)
SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country,
       'duplicate' AS Reason
FROM r, range(copies - 1)
UNION ALL
SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country,
       reason
FROM r WHERE reason IS NOT NULL
"""

SPLIT_TRANSACTIONS_SQL = f"""
SELECT TransactionType, count(*) AS Lines FROM ({CLEAN_RETAIL_SQL}) AS c GROUP BY TransactionType
"""
