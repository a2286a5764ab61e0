"""Append-only table storage with a commit log.

Every write of a table goes to a new version folder (``<root>/<table>/v=<id>``)
that did not exist before, and becomes current only when a row naming it is
appended to the commit log (``<root>/_commits``). Readers take the latest
committed version, so they never see a half-written table, a failed write
leaves nothing behind that anyone reads, and no file is ever deleted or
overwritten. Older versions stay in place for audit or rollback.
"""

from __future__ import annotations

import datetime as dt
import posixpath
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

# CSV with doubled quotes, in which every text comes back as it was: nothing between two commas is
# null, "" is an empty text, and line breaks, backslashes and outer white space stay as they are.
CSV_OPTIONS = {
    "header": "true", "quote": '"', "escape": '"', "lineSep": "\n", "nullValue": "",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd", "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
# One task reads a CSV file as a whole, as its texts may hold line breaks; so files are kept small.
CSV_ROWS_PER_FILE = 500_000

LOG_SCHEMA = "Table string, Version string, Signature string, CommittedAt timestamp"


def new_id() -> str:
    """A unique id that sorts by creation time."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:12]}"


def read_or_none(spark: SparkSession, path: str, schema: T.StructType | str | None = None,
                 fmt: str = "parquet", **options) -> DataFrame | None:
    try:
        reader = spark.read.options(**options)
        if schema is not None:
            reader = reader.schema(schema)
        return reader.format(fmt).load(path)
    except AnalysisException:
        return None


def write_csv(df: DataFrame, path: str) -> None:
    """Writes a new folder of CSV files with headers that ``read_csv`` restores exactly."""
    (df.write.mode("errorifexists").options(**CSV_OPTIONS, emptyValue='""',
                                            maxRecordsPerFile=CSV_ROWS_PER_FILE).csv(path))


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    """A table written by ``write_csv`` with its declared types; None if there is none.

    Headers must match the declared columns and every value must parse.
    """
    # The parser would turn an empty text into null, so it marks empty texts instead.
    mark = uuid.uuid4().hex
    found = read_or_none(spark, path, schema, "csv", **CSV_OPTIONS, emptyValue=mark, multiLine="true",
                         mode="FAILFAST", enforceSchema="false")
    if found is None:
        return None
    return found.select(*[
        F.when(F.col(f.name) == mark, "").otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, T.StringType) else F.col(f.name) for f in schema.fields])


def append_rows(spark: SparkSession, path: str, rows: list[tuple], schema: str) -> None:
    """Appends a few bookkeeping rows as a new file; nothing existing is touched."""
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(path)


class TableStore:
    """Versioned tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log_path = posixpath.join(self.root, "_commits")

    def _log(self) -> DataFrame | None:
        return read_or_none(self.spark, self.log_path, LOG_SCHEMA)

    def current(self, name: str) -> tuple[str, str | None] | None:
        """(version, signature) of the latest committed version, or None."""
        log = self._log()
        if log is None:
            return None
        row = log.filter(F.col("Table") == name).orderBy(F.col("Version").desc()).select(
            "Version", "Signature").first()
        return None if row is None else (row[0], row[1])

    def version_path(self, name: str, version: str) -> str:
        return posixpath.join(self.root, name, f"v={version}")

    def write(self, name: str, df: DataFrame, fmt: str = "parquet",
              signature: str | None = None) -> DataFrame:
        """Writes ``df`` as a new version, commits it and returns a scan of it."""
        version = new_id()
        path = self.version_path(name, version)
        if fmt == "csv":
            write_csv(df, path)
        else:
            df.write.mode("errorifexists").format(fmt).save(path)
        self.commit(name, version, signature)
        return self._scan(path, df.schema, fmt)

    def commit(self, name: str, version: str, signature: str | None = None) -> None:
        """Makes a version that is completely written the current one."""
        append_rows(self.spark, self.log_path,
                    [(name, version, signature, dt.datetime.now(dt.timezone.utc))], LOG_SCHEMA)

    def read(self, name: str, schema: T.StructType | None = None, fmt: str = "parquet") -> DataFrame | None:
        """The latest committed version, read with ``schema`` when given; None if absent."""
        found = self.current(name)
        if found is None:
            return None
        return self._scan(self.version_path(name, found[0]), schema, fmt)

    def _scan(self, path: str, schema: T.StructType | None, fmt: str) -> DataFrame | None:
        if fmt == "csv":
            return read_csv(self.spark, path, schema)
        return read_or_none(self.spark, path, schema, fmt)
