"""Full refresh: rebuild every export from the raw log, write, read back, validate.

Each export is written as a new committed version; nothing is overwritten.
The clean table is written first and every later export is derived from the
written copy, so the de-duplication shuffle over the whole log runs once and
later stages restart from stored files rather than from the raw log. The
customer table is handled the same way. Validation reads the exports back from
storage with their declared schemas, so it also tests the stored form.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.segments import segment_catalogue
from tillroll.operators import cleaning, cohorts, geography, model, products, quality, rfm
from tillroll.plans import stored
from tillroll.schemas import EXPORT_SCHEMAS, EXPORT_TABLES
from tillroll.settings import dataset_dir, ensure_checkpoint_dir
from tillroll.sources.exports import read_export, write_export
from tillroll.sources.retail_log import read_country_codes, read_retail_lines, table_path
from tillroll.sources.tables import TableStore, new_id


# The commit log's entry for a set of exports written in full.
COMPLETE = "all exports"


class QualityCheckFailed(RuntimeError):
    """Raised after a refresh whose exports fail at least one check."""

    def __init__(self, failed: list):
        self.failed = failed
        names = ", ".join(f"{r['CheckNo']} {r['CheckName']} ({r['Observed']})" for r in failed)
        super().__init__(f"{len(failed)} quality check(s) failed: {names}")


def export_inputs(data_dir: str) -> list[str]:
    return [table_path(data_dir, name) for name in ("retail_lines", "country_codes")]


def exports_root(spark: SparkSession, data_dir: str) -> str:
    return posixpath.join(dataset_dir(spark, data_dir), "exports")


def build_exports(log: DataFrame, country_codes: DataFrame, root: str, fmt: str = "parquet",
                  top_n: int = 10) -> None:
    """Builds the 14 export tables of a log under ``root``, each as a new committed version."""
    spark = log.sparkSession
    ensure_checkpoint_dir(spark)

    def put(name: str, df: DataFrame) -> DataFrame:
        return write_export(spark, root, name, df.select(*EXPORT_SCHEMAS[name].fieldNames()), fmt)

    clean = put("clean_retail", cleaning.clean_retail(log))
    identified = cleaning.identified_sales(clean)
    scored = rfm.customer_segmentation(identified)
    scored = put("customer_rmf", scored.orderBy(F.col("RFM_Score").desc(), F.col("CustomerID")))
    sales = cleaning.sales(clean)
    put("country_revenue", geography.country_revenue(sales).orderBy(F.col("Revenue").desc()))
    put("segment_by_country", geography.segment_by_country(identified, scored)
        .orderBy("Country", F.col("Revenue").desc()))
    put("product_affinity", products.product_affinity(identified, scored, top_n)
        .orderBy("Segment", F.col("Revenue").desc()))
    activity = cohorts.cohort_activity(identified).checkpoint(eager=True)
    counts = cohorts.cohort_counts(activity)
    put("cohort_counts", counts.orderBy("CohortMonth"))
    put("cohort_retention", cohorts.cohort_retention(counts).orderBy("CohortMonth"))
    put("cohort_retention_long", cohorts.cohort_retention_long(activity)
        .orderBy("CohortMonth", "MonthsElapsed"))
    put("dim_date", model.dim_date(clean).orderBy("DateKey"))
    put("dim_customer", model.dim_customer(clean, scored, country_codes))
    put("dim_segment", segment_catalogue(spark))
    put("dim_product", model.dim_product(clean))
    put("fact_sales", model.fact_sales(clean))
    put("fact_returns", model.fact_returns(clean))


def write_exports(spark: SparkSession, data_dir: str, root: str, fmt: str = "parquet",
                  top_n: int = 10) -> None:
    """Builds the exports of the log in ``data_dir`` and notes which input they were built from."""
    signature = stored.signature_of(spark, export_inputs(data_dir))
    build_exports(read_retail_lines(spark, data_dir), read_country_codes(spark, data_dir), root, fmt, top_n)
    TableStore(spark, root).commit(COMPLETE, new_id(), signature)


def current_exports(spark: SparkSession, data_dir: str) -> str:
    """The folder of this input's exports; builds them if there are none or the input has changed."""
    root = exports_root(spark, data_dir)
    complete = TableStore(spark, root).current(COMPLETE)
    if complete is None or complete[1] != stored.signature_of(spark, export_inputs(data_dir)):
        write_exports(spark, data_dir, root)
    return root


def read_exports(spark: SparkSession, root: str, fmt: str = "parquet") -> dict[str, DataFrame | None]:
    return {name: read_export(spark, root, name, fmt) for name in EXPORT_TABLES}


def validate(log: DataFrame, root: str, fmt: str = "parquet",
             row_bounds: tuple[int, int] | None = None) -> DataFrame:
    """The check report over the exports stored under ``root``.

    ``row_bounds`` limits the clean table's rows; by default it follows the size of ``log``.
    """
    spark = log.sparkSession
    tables = read_exports(spark, root, fmt)
    for name in ("clean_retail", "customer_rmf"):  # their checks report a missing column themselves
        if tables[name] is None:
            tables[name] = TableStore(spark, root).read(name, fmt=fmt)
    bounds = row_bounds or quality.default_row_bounds(log)
    return quality.quality_report(spark, tables, bounds)


def full_refresh(spark: SparkSession, data_dir: str, root: str | None = None,
                 fmt: str = "parquet", row_bounds: tuple[int, int] | None = None,
                 top_n: int = 10) -> DataFrame:
    """Rebuilds all exports, validates the stored copies and returns the report.

    Raises ``QualityCheckFailed`` when any check fails; the exports written
    before that stay in place for inspection.
    """
    root = root or exports_root(spark, data_dir)
    write_exports(spark, data_dir, root, fmt, top_n)
    return require_passed(validate(read_retail_lines(spark, data_dir), root, fmt, row_bounds))


def require_passed(report: DataFrame) -> DataFrame:
    """The report, if every check passed; raises ``QualityCheckFailed`` otherwise."""
    failed = [r.asDict() for r in report.filter(~F.col("Passed")).collect()]
    if failed:
        raise QualityCheckFailed(failed)
    return report


def reload_exports(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """Which exports are present under ``root`` and how many rows each holds."""
    rows = []
    for name, df in read_exports(spark, root, fmt).items():
        rows.append((name, df is not None, df.count() if df is not None else None))
    return spark.createDataFrame(rows, "TableName string, Present boolean, Rows bigint")
