"""Validates the exports as CSV files and proves that no value changes on the way."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import quality
from tillroll.operators.differences import row_changes
from tillroll.plans import refresh
from tillroll.schemas import EXPORT_TABLES
from tillroll.sources.exports import write_export


def quality_report_csv(log: DataFrame, exports: str, csv_root: str,
                       row_bounds: tuple[int, int] | None = None) -> DataFrame:
    """The check report over CSV copies of the stored ``exports``, then one check per table.

    Each table is written under ``csv_root`` and read back with its declared types. The further
    checks, in section ``round trip``, pass if the table read back holds exactly the rows written,
    repeats counted. Failed checks are reported, not raised.
    """
    spark = log.sparkSession
    written = {name: df for name, df in refresh.read_exports(spark, exports).items() if df is not None}
    for name, df in written.items():
        write_export(spark, csv_root, name, df, "csv")
    report = refresh.validate(log, csv_root, "csv", row_bounds)
    return report.unionByName(round_trip_checks(spark, written, refresh.read_exports(spark, csv_root, "csv")))


def round_trip_checks(spark: SparkSession, written: dict[str, DataFrame],
                      back: dict[str, DataFrame | None]) -> DataFrame:
    """A report row for each export: whether the table read back equals the one written."""
    checks = []
    for no, name in enumerate(EXPORT_TABLES, 29):
        if written.get(name) is None or back.get(name) is None:
            checks.append(spark.createDataFrame(
                [(no, "round trip", name, False, "missing")], quality.REPORT_SCHEMA))
            continue
        changes = row_changes(written[name], back[name])
        checks.append(changes.select(
            F.lit(no).alias("CheckNo"), F.lit("round trip").alias("Section"), F.lit(name).alias("CheckName"),
            ((F.col("Added") == 0) & (F.col("Removed") == 0)).alias("Passed"),
            F.format_string("rows=%d added=%d removed=%d", "RowsBefore", "Added", "Removed").alias("Observed")))
    return functools.reduce(DataFrame.unionByName, checks)
