"""Column-level rules: text normalisation, invoice patterns, money and rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-value matches. \A and \z anchor the full string; Java's $ would accept a
# trailing newline, which must fail.
SALE_INVOICE = r"\A[0-9]+\z"
RETURN_INVOICE = r"\AC[0-9]+\z"

# White-space characters stripped from codes and numbers, as Python's str.strip
# strips them: tab, line feed, vertical tab, form feed, carriage return, the
# separators U+001C..U+001F, space, next line, no-break space, ogham space mark,
# the spaces U+2000..U+200A, line and paragraph separators, narrow no-break
# space, medium mathematical space, ideographic space.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)

# Non-product stock codes: postage, fees, manual adjustments and charges.
SERVICE_CODES = ["POST", "DOT", "C2", "M", "S", "B", "BANK CHARGES", "AMAZONFEE", "CRUK", "D"]
# The profiling audit also lists padding lines.
AUDITED_SERVICE_CODES = SERVICE_CODES + ["PADS"]


def strip_space(col: Column) -> Column:
    """Removes white space of any kind from both ends."""
    return F.btrim(col, F.lit(WHITE_SPACE))


def normalise_code(col: Column) -> Column:
    """Stock code without surrounding white space, upper-cased; null stays null."""
    return F.upper(strip_space(col))


def is_sale_invoice(col: Column) -> Column:
    return F.coalesce(col.rlike(SALE_INVOICE), F.lit(False))


def is_return_invoice(col: Column) -> Column:
    return F.coalesce(col.rlike(RETURN_INVOICE), F.lit(False))


def line_value(quantity: str = "Quantity", price: str = "UnitPrice") -> Column:
    """Exact line value Quantity x UnitPrice as a decimal."""
    return F.col(quantity).cast("decimal(20,0)") * F.col(price)


def exact_sum(col: Column) -> Column:
    """Sum in decimal so totals do not depend on partitioning, returned as double."""
    return F.sum(col).cast("double")


def round_even(col: Column, digits: int) -> Column:
    """Rounds half to even.

    Exact decimals round exactly; doubles are scaled, rounded to the nearest
    even integer and scaled back, which is how array libraries round.
    """
    scale = float(10 ** digits)
    return F.rint(col.cast("double") * F.lit(scale)) / F.lit(scale)


def round_decimal_even(col: Column, digits: int) -> Column:
    """Half-to-even rounding of an exact decimal, returned as double."""
    return F.bround(col, digits).cast("double")


def safe_pct(num: Column, den: Column) -> Column:
    """100 x num / den as double; null when den is 0 or null."""
    return F.try_divide(num.cast("double") * F.lit(100.0), den.cast("double"))


def month_label(col: Column) -> Column:
    return F.date_format(col, "yyyy-MM")
