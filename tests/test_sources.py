"""Sources are read with declared schemas and refuse mismatches."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from tillroll.schemas import RAW_SCHEMA
from tillroll.plans import jobs
from tillroll.sources.retail_log import SchemaMismatch, read_retail_lines, read_transactions


def test_log_rows_unchanged(spark):
    df = read_retail_lines(spark, data_dir("odd"))
    assert df.schema == RAW_SCHEMA
    assert df.count() == spark.read.parquet(data_dir("odd") + "/retail_lines.parquet").count()


def test_missing_or_mistyped_column_is_refused(spark, tmp_path):
    good = read_retail_lines(spark, data_dir("sf0.001"))
    missing = str(tmp_path / "missing")
    good.drop("Country").write.parquet(missing)
    with pytest.raises(SchemaMismatch, match="missing Country"):
        read_transactions(spark, missing)
    mistyped = str(tmp_path / "mistyped")
    good.withColumn("Quantity", F.col("Quantity").cast("string")).write.parquet(mistyped)
    with pytest.raises(SchemaMismatch, match="Quantity"):
        read_transactions(spark, mistyped)


def test_one_file_without_a_column_is_refused(spark, tmp_path):
    good = read_retail_lines(spark, data_dir("sf0.001"))
    log = str(tmp_path / "a day" / "retail_lines.parquet")
    good.withColumn("CustomerID", F.lit(None).cast(good.schema["CustomerID"].dataType)).write.parquet(log)
    good.write.mode("append").parquet(log)
    folder = str(tmp_path / "a day")
    assert jobs.ingest_retail_lines(spark, folder).count() == 2 * good.count()
    good.drop("Country").write.mode("append").parquet(log)
    with pytest.raises(SchemaMismatch, match="missing Country"):
        jobs.ingest_retail_lines(spark, folder)


def test_extra_columns_are_dropped_and_csv_uses_declared_types(spark, tmp_path):
    good = read_retail_lines(spark, data_dir("sf0.001"))
    extra = str(tmp_path / "extra")
    good.withColumn("Note", F.lit("x")).write.parquet(extra)
    assert read_transactions(spark, extra).columns == RAW_SCHEMA.fieldNames()
    csv = str(tmp_path / "csv")
    good.write.option("header", "true").csv(csv)
    back = read_transactions(spark, csv, "csv")
    assert back.schema == RAW_SCHEMA and back.count() == good.count()
