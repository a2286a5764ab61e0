"""Export tables: written as committed versions and read back with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tillroll.schemas import EXPORT_SCHEMAS
from tillroll.sources.tables import TableStore


def write_export(spark: SparkSession, root: str, name: str, df: DataFrame,
                 fmt: str = "parquet") -> DataFrame:
    """Writes a new version of an export (CSV gets a header row) and returns a scan of it."""
    return TableStore(spark, root).write(name, df, fmt)


def read_export(spark: SparkSession, root: str, name: str, fmt: str = "parquet",
                schema: T.StructType | None = None) -> DataFrame | None:
    """The current version of an export read with its declared schema, or None when absent.

    A table lacking a declared column counts as absent.
    """
    schema = schema or EXPORT_SCHEMAS[name]
    store = TableStore(spark, root)
    if fmt == "parquet":
        found = store.read(name)
        if found is None or any(f.name not in found.columns for f in schema.fields):
            return None
        return store.read(name, schema).select(*schema.fieldNames())
    found = store.read(name, schema, fmt)
    return None if found is None else found.select(*schema.fieldNames())
