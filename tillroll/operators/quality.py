"""Run-time checks on the exported tables, one report row per check.

Checks are grouped in four sections: the clean source table, the customer
scores, the cohort tables and the dimensional model. Each table is scanned by
a single aggregate that evaluates all of its checks together; only the small
result reaches the driver. A section whose tables are missing yields one
failed row instead of its checks; a clean or customer table that lacks a column
fails the column check, and its other checks see nulls there. Null values pass
the sign and range checks (3, 5, 7, 13, 25) and fail the equality checks (8, 12, 14).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.columns import SALE_INVOICE
from tillroll.functions.segments import SEGMENTS
from tillroll.operators.differences import row_keys
from tillroll.operators.rfm import RFM_COLUMNS
from tillroll.schemas import CLEAN_SCHEMA, LOG_COLUMNS

#: Share of the log's distinct rows that cleaning may leave.
KEPT_SHARE = (0.95, 1.0)
MAX_SEGMENT_SHARE = 0.60

REPORT_SCHEMA = "CheckNo int, Section string, CheckName string, Passed boolean, Observed string"


@dataclass
class CheckResult:
    no: int
    section: str
    name: str
    passed: bool
    observed: str


def _count_if(cond: Column) -> Column:
    return F.sum(F.when(cond, 1).otherwise(0))


def _violations(df: DataFrame, **conds: Column) -> dict[str, int]:
    """Evaluates named violation conditions in one aggregate pass."""
    row = df.agg(*[F.coalesce(_count_if(c), F.lit(0)).alias(k) for k, c in conds.items()]).first()
    return {k: int(row[k]) for k in conds}


def default_row_bounds(raw: DataFrame) -> tuple[int, int]:
    """Bounds on the clean table's rows that follow the size of the log."""
    lines = raw.select(*LOG_COLUMNS)
    rows = lines.select(*row_keys(lines)).distinct().count()
    return math.ceil(rows * KEPT_SHARE[0]), math.floor(rows * KEPT_SHARE[1])


def _complete(df: DataFrame, columns: list[str]) -> tuple[DataFrame, list[str]]:
    """The table with null in place of each column it lacks, and the names of those columns."""
    missing = [c for c in columns if c not in df.columns]
    return df.select("*", *[F.lit(None).alias(c) for c in missing]), missing


def source_checks(clean: DataFrame, row_bounds: tuple[int, int]) -> list[CheckResult]:
    lo, hi = row_bounds
    clean, missing = _complete(clean, CLEAN_SCHEMA.fieldNames())
    qty, kind = F.col("Quantity"), F.col("TransactionType")
    stats = clean.agg(
        F.count(F.lit(1)).alias("rows"),
        _count_if(((kind == "Sale") & (qty <= 0)) | ((kind == "Return") & (qty >= 0))).alias("signs"),
        _count_if((kind == "Return") & ~F.coalesce(F.col("InvoiceNo").startswith("C"), F.lit(False))).alias("not_c"),
        _count_if(F.col("UnitPrice") <= 0).alias("price"),
    ).first()
    rows = int(stats["rows"])

    def n(x):
        return int(x or 0)

    return [
        CheckResult(1, "source", "source_columns", not missing, f"missing={missing}"),
        CheckResult(2, "source", "source_row_count", lo <= rows <= hi, f"rows={rows} bounds={lo}-{hi}"),
        CheckResult(3, "source", "transaction_quantity_signs", n(stats["signs"]) == 0,
                    f"violations={n(stats['signs'])}"),
        CheckResult(4, "source", "returns_are_c_invoices", n(stats["not_c"]) == 0,
                    f"violations={n(stats['not_c'])}"),
        CheckResult(5, "source", "no_non_positive_price", n(stats["price"]) == 0,
                    f"violations={n(stats['price'])}"),
    ]


def rfm_checks(rfm: DataFrame) -> list[CheckResult]:
    rfm, missing = _complete(rfm, RFM_COLUMNS)
    scores = [F.col("R_Score"), F.col("F_Score"), F.col("M_Score")]
    out_of_range = F.lit(False)
    for s in scores:
        out_of_range = out_of_range | F.coalesce((s < 1) | (s > 5), F.lit(False))
    total_ok = F.coalesce(F.col("RFM_Score") == scores[0] + scores[1] + scores[2], F.lit(False))
    any_null = F.lit(False)
    for c in RFM_COLUMNS:
        any_null = any_null | F.col(c).isNull()
    bad_segment = F.col("Segment").isNotNull() & ~F.col("Segment").isin(SEGMENTS)
    v = _violations(rfm, range=out_of_range, total=~total_ok, nulls=any_null, segment=bad_segment)
    shares = rfm.filter(F.col("Segment").isNotNull()).groupBy("Segment").count().agg(
        F.max("count").alias("top"), F.sum("count").alias("all")).first()
    top, everyone = int(shares["top"] or 0), int(shares["all"] or 0)
    share = top / everyone if everyone else 0.0
    return [
        CheckResult(6, "rfm", "rfm_columns", not missing, f"missing={missing}"),
        CheckResult(7, "rfm", "rfm_score_range", v["range"] == 0, f"violations={v['range']}"),
        CheckResult(8, "rfm", "rfm_score_calculation", v["total"] == 0, f"violations={v['total']}"),
        CheckResult(9, "rfm", "rfm_no_nulls", v["nulls"] == 0, f"rows_with_nulls={v['nulls']}"),
        CheckResult(10, "rfm", "rfm_valid_segments", v["segment"] == 0, f"violations={v['segment']}"),
        CheckResult(11, "rfm", "rfm_segment_distribution", share <= MAX_SEGMENT_SHARE,
                    f"largest_share={share:.4f}"),
    ]


def cohort_checks(retention: DataFrame, long_table: DataFrame) -> list[CheckResult]:
    pct_cols = [c for c in retention.columns if c.endswith("_Pct")]
    if "Month_0_Pct" in retention.columns:
        m0 = _violations(retention, bad=~F.coalesce(F.col("Month_0_Pct") == 100, F.lit(False)))["bad"]
        m0_ok, m0_obs = m0 == 0, f"violations={m0}"
    else:
        m0_ok, m0_obs = False, "Month_0_Pct missing"
    out = F.lit(False)
    for c in pct_cols:
        out = out | F.coalesce((F.col(c) < 0) | (F.col(c) > 100), F.lit(False))
    rng = _violations(retention, bad=out)["bad"]
    at0 = F.col("MonthsElapsed") == 0
    consistent = F.coalesce(
        (F.col("ActiveCustomers") == F.col("CohortSize")) & (F.col("RetentionPct") == 100), F.lit(False))
    lc = _violations(long_table, bad=at0 & ~consistent)["bad"]
    return [
        CheckResult(12, "cohort", "cohort_month0", m0_ok, m0_obs),
        CheckResult(13, "cohort", "cohort_retention_range", rng == 0, f"violations={rng}"),
        CheckResult(14, "cohort", "cohort_long_consistency", lc == 0, f"violations={lc}"),
    ]


def _orphans(fact: DataFrame, key: str, dim: DataFrame, small_dim: bool = False) -> int:
    """Fact rows whose key is absent from the dimension.

    Facts are counted per key first, so a hot key (guests) is one row in the join.
    """
    per_key = fact.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    keys = dim.select(key).distinct()
    if small_dim:
        keys = F.broadcast(keys)
    missing = per_key.join(keys, per_key[key].eqNullSafe(keys[key]), "left_anti")
    return int(missing.agg(F.coalesce(F.sum("_rows"), F.lit(0))).first()[0])


def model_checks(tables: dict[str, DataFrame], clean: DataFrame | None) -> list[CheckResult]:
    sales, rets = tables["fact_sales"], tables["fact_returns"]
    dcust, ddate, dprod, dseg = (tables["dim_customer"], tables["dim_date"], tables["dim_product"],
                                 tables["dim_segment"])
    out: list[CheckResult] = []
    no = 15
    for fact_name, fact in (("fact_sales", sales), ("fact_returns", rets)):
        for key, dim, small in (("CustomerID", dcust, False), ("DateKey", ddate, True),
                                ("StockCode", dprod, False)):
            orphans = _orphans(fact, key, dim, small)
            out.append(CheckResult(no, "model", f"fk_{fact_name}_{key}", orphans == 0,
                                   f"orphan_rows={orphans}"))
            no += 1
    seg_orphans = _orphans(dcust, "Segment", dseg, small_dim=True)
    out.append(CheckResult(21, "model", "fk_dim_customer_segment", seg_orphans == 0,
                           f"orphan_rows={seg_orphans}"))
    has_sentinel = dcust.filter(F.col("CustomerID") == -1).limit(1).count() > 0
    out.append(CheckResult(22, "model", "unknown_sentinel", has_sentinel, f"present={has_sentinel}"))
    if clean is not None:
        kinds = {r["TransactionType"]: int(r["count"])
                 for r in clean.groupBy("TransactionType").count().collect()}
    else:
        kinds = {}
    for no, (name, fact, kind) in zip((23, 24), (("fact_sales", sales, "Sale"),
                                                  ("fact_returns", rets, "Return"))):
        rows = fact.count()
        expected = kinds.get(kind, 0)
        out.append(CheckResult(no, "model", f"{name}_row_count", rows == expected,
                               f"rows={rows} clean={expected}"))
    neg = _violations(rets, bad=(F.col("Quantity") < 0) | (F.col("Revenue") < 0))["bad"]
    out.append(CheckResult(25, "model", "returns_positive_magnitude", neg == 0, f"violations={neg}"))
    d = ddate.agg(F.count(F.lit(1)).alias("n"), F.count_distinct("Date").alias("u"),
                  F.min("Date").alias("a"), F.max("Date").alias("b")).first()
    span = (d["b"] - d["a"]).days + 1 if d["a"] is not None else 0
    contiguous = d["n"] == d["u"] and d["n"] == span
    out.append(CheckResult(26, "model", "dim_date_contiguous", bool(contiguous),
                           f"rows={d['n']} distinct={d['u']} span={span}"))
    p = dprod.agg(F.count(F.lit(1)).alias("n"), F.count_distinct("StockCode").alias("u"),
                  F.count_distinct(F.upper("StockCode")).alias("ui")).first()
    out.append(CheckResult(27, "model", "dim_product_unique_key", p["n"] == p["u"] == p["ui"],
                           f"rows={p['n']} distinct={p['u']} distinct_upper={p['ui']}"))
    bad_inv = _violations(sales, bad=~F.coalesce(F.col("InvoiceNo").rlike(SALE_INVOICE), F.lit(False)))["bad"]
    out.append(CheckResult(28, "model", "sales_invoices_numeric", bad_inv == 0, f"violations={bad_inv}"))
    return out


_SECTIONS = {
    "source": (1, ["clean_retail"]),
    "rfm": (6, ["customer_rmf"]),
    "cohort": (12, ["cohort_retention", "cohort_retention_long"]),
    "model": (15, ["fact_sales", "fact_returns", "dim_customer", "dim_date", "dim_product",
                   "dim_segment"]),
}


def quality_report(spark: SparkSession, tables: dict[str, DataFrame | None],
                   row_bounds: tuple[int, int]) -> DataFrame:
    """All checks over the given tables (None for a missing table), as a report."""
    results: list[CheckResult] = []
    for section, (first_no, needed) in _SECTIONS.items():
        absent = [t for t in needed if tables.get(t) is None]
        if absent:
            results.append(CheckResult(first_no, section, "tables_present", False, f"missing={absent}"))
            continue
        if section == "source":
            results += source_checks(tables["clean_retail"], row_bounds)
        elif section == "rfm":
            results += rfm_checks(tables["customer_rmf"])
        elif section == "cohort":
            results += cohort_checks(tables["cohort_retention"], tables["cohort_retention_long"])
        else:
            results += model_checks(tables, tables.get("clean_retail"))
    rows = [(r.no, r.section, r.name, bool(r.passed), r.observed) for r in results]
    return spark.createDataFrame(rows, REPORT_SCHEMA)
