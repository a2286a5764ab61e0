"""Reading the invoice-line log and the country-code lookup with declared schemas."""

from __future__ import annotations

import posixpath
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.schemas import COUNTRY_CODES_SCHEMA, FEED_SCHEMA, LOG_COLUMNS, RAW_SCHEMA


class SchemaMismatch(ValueError):
    """A source lacks a declared column or stores it with another type."""


def table_path(data_dir: str, name: str) -> str:
    return posixpath.join(data_dir.rstrip("/"), f"{name}.parquet")


def _check_columns(found: T.StructType, expected: T.StructType, source: str) -> None:
    have = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in expected.fields:
        if field.name not in have:
            problems.append(f"missing {field.name}")
        elif have[field.name] != field.dataType:
            problems.append(
                f"{field.name} is {have[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{source}: " + "; ".join(problems))


def read_declared(spark: SparkSession, path: str | list[str], schema: T.StructType,
                  fmt: str = "parquet", **options) -> DataFrame:
    """Reads a path, or several, with a declared schema and never infers types.

    Parquet carries its own types: they are compared with the declaration and a
    missing or mistyped column raises ``SchemaMismatch`` before any data is
    read. Text formats are parsed with the declared schema in FAILFAST mode.
    Extra columns are dropped.
    """
    if fmt == "parquet":
        found = spark.read.format(fmt).load(path).schema
        _check_columns(found, schema, path if isinstance(path, str) else path[0])
        return spark.read.schema(schema).format(fmt).load(path).select(*schema.fieldNames())
    reader = spark.read.schema(schema).option("mode", "FAILFAST")
    if fmt == "csv":
        reader = reader.option("header", "true")
    return reader.options(**options).format(fmt).load(path).select(*schema.fieldNames())


def check_every_file(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Raises ``SchemaMismatch`` if any Parquet file under ``path`` lacks a declared column.

    Spark reads such a column as null, so only files in which some column is
    null throughout have their own schema looked up. This scans the data once.
    """
    filled = [F.count(F.col(c)) for c in schema.fieldNames()]
    suspects = (spark.read.schema(schema).parquet(path)
                .groupBy(F.col("_metadata.file_path").alias("file"))
                .agg(F.least(*filled).alias("filled")).filter("filled = 0"))
    for row in suspects.toLocalIterator():
        file = unquote(row.file)
        _check_columns(spark.read.parquet(file).schema, schema, file)


def read_transactions(spark: SparkSession, path: str, fmt: str = "parquet", **options) -> DataFrame:
    """The eight-column invoice-line log, every row unchanged."""
    return read_declared(spark, path, RAW_SCHEMA, fmt, **options)


def read_retail_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_transactions(spark, table_path(data_dir, "retail_lines"))


def read_line_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_declared(spark, table_path(data_dir, "line_arrivals"), FEED_SCHEMA)


def read_country_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_declared(spark, table_path(data_dir, "country_codes"), COUNTRY_CODES_SCHEMA)


def log_columns(df: DataFrame) -> DataFrame:
    return df.select(*[F.col(c) for c in LOG_COLUMNS])


# Reference SQL (DuckDB): the log as stored, every row unchanged.
INGEST_RETAIL_LINES_SQL = (
    "SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country "
    "FROM retail_lines"
)
